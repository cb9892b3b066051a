"""Selections of answers: survey type, unit and academic hierarchy.

A selection parameter of ``None`` means "no filter" and adds no predicate at
all, so Catalyst sees only the filters that matter and pushes them to the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The unit picker's choice meaning "all units".
ALL_UNITS = "Todos"
# Sentinels of the discipline filter's option lists.
ALL_OPTIONS = "Todos"
ALL_DISCIPLINES = "Todas"

# The three survey-type texts of the dashboard tabs.
INSTITUTIONAL = "Institucional"
COURSES = "Cursos"
DISCIPLINES = "Disciplinas"
SURVEY_TABS = (INSTITUTIONAL, COURSES, DISCIPLINES)


def type_matches(p: str | None, col: str = "tipo_pergunta") -> Column | None:
    """Case-sensitive contains-match of the survey type; only '%' and '_' in p are wildcards."""
    if p is None:
        return None
    escaped = p.replace("\\", "\\\\")
    return F.col(col).like(f"%{escaped}%")


def unit_matches(u: str | None, col: str = "sigla_lotacao") -> Column | None:
    """Exact unit equality; None or 'Todos' selects every answer, null units included."""
    if u is None or u == ALL_UNITS:
        return None
    return F.col(col) == F.lit(u)


def where_all(df: DataFrame, *conditions: Column | None) -> DataFrame:
    """Apply the given predicates, skipping absent ones."""
    for c in conditions:
        if c is not None:
            df = df.where(c)
    return df


def select_answers(fact: DataFrame, p: str | None = None, u: str | None = None) -> DataFrame:
    """Answers of survey type containing ``p`` in unit ``u``."""
    return where_all(fact, type_matches(p), unit_matches(u))


@dataclass(frozen=True)
class Hierarchy:
    """A selection of the sector → department → course → discipline hierarchy.

    Each level is an exact value or ``None`` for no filter on that level.
    """

    setor: str | None = None
    departamento: str | None = None
    curso: str | None = None
    disciplina: str | None = None

    # Columns of the hierarchy paths the levels compare with.
    LEVEL_COLUMNS = (("setor", "setor_curso"), ("departamento", "departamento"),
                     ("curso", "curso"), ("disciplina", "nome_disciplina"))

    def conditions(self, columns: dict[str, str] | None = None) -> list[Column]:
        cols = dict(self.LEVEL_COLUMNS)
        cols.update(columns or {})
        return [F.col(cols[level]) == F.lit(getattr(self, level))
                for level, _ in self.LEVEL_COLUMNS if getattr(self, level) is not None]

    def apply(self, df: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
        return where_all(df, *self.conditions(columns))
