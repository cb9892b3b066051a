"""Builders of small hand-made survey tables for edge-case tests."""

from __future__ import annotations

import contextlib
import io

from enquete.sources.contracts import STAR_SCHEMAS
from enquete.sources.star import Star

DEFAULT_UNITS = [("U1", "Reitoria", "Campus A"), ("U2", "Pró-Reitoria", "Campus B")]
DEFAULT_COURSES = [(1, "Medicina", "Saúde"), (2, "Direito", "Humanas")]
DEFAULT_DISCIPLINES = [(10, "Anatomia", 1, "Morfologia", 100, "Presencial"),
                       (20, "Penal", 2, "Direito Público", 200, "EaD")]
DEFAULT_CATEGORIES = [("Infra", "Infraestrutura"), ("Did", "Didática")]
DEFAULT_QUESTIONS = [(1, 1, "Infra", "Salas?"), (2, 2, "Did", "Aulas?")]


def answer(resposta, id_pergunta=1, unit="U1", tipo="Avaliação Institucional", disc=10, curso=1,
           form=1, ano=2024):
    """One answer row in contract order."""
    return (form, id_pergunta, resposta, disc, curso, tipo, "pergunta", unit, ano)


def star(spark, answers, units=DEFAULT_UNITS, courses=DEFAULT_COURSES,
         disciplines=DEFAULT_DISCIPLINES, categories=DEFAULT_CATEGORIES,
         questions=DEFAULT_QUESTIONS) -> Star:
    """A star schema built from rows (no size memo: tables have no path)."""
    data = {"f_avaliacao": answers, "d_unidade": units, "d_curso": courses,
            "d_disciplina": disciplines, "d_tipo_pergunta": categories, "d_pergunta": questions}
    return Star(spark, {n: spark.createDataFrame(rows, STAR_SCHEMAS[n]) for n, rows in data.items()})




def plan_text(df, mode: str = "formatted") -> str:
    """The text ``DataFrame.explain`` prints."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()
