"""Discipline dashboard: the same figures for a selection of the academic
hierarchy sector → department → course → discipline.

Answers reach the hierarchy through their discipline and that discipline's own
course (not the answer's course code); repeated dimension keys multiply
answers. No survey-type filter applies. Each level parameter is an exact value
or None for no filter on that level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enquete.operators import metrics
from enquete.operators.scope import Hierarchy
from enquete.plans.sql_terms import (
    NARROW, NEGATIVE, NEUTRAL_CLASS, POSITIVE, THREE_POINT, WIDE, count_if, rounded,
)
from enquete.sources import load_star

HIER_TABLES = ("f_avaliacao", "d_disciplina", "d_curso")
AXIS_HIER_TABLES = HIER_TABLES + ("d_pergunta", "d_tipo_pergunta")


def _levels(setor, departamento, curso, disciplina) -> Hierarchy:
    return Hierarchy(setor, departamento, curso, disciplina)


def axis_scores_hier(spark: SparkSession, root: str, setor: str | None = None,
                     departamento: str | None = None, curso: str | None = None,
                     disciplina: str | None = None) -> DataFrame:
    """Axis scores of a hierarchy selection."""
    star = load_star(spark, root, AXIS_HIER_TABLES)
    return metrics.axis_scores_hier(star, _levels(setor, departamento, curso, disciplina))


def overall_score_hier(spark: SparkSession, root: str, setor: str | None = None,
                       departamento: str | None = None, curso: str | None = None,
                       disciplina: str | None = None) -> DataFrame:
    """Overall score of a hierarchy selection with its status colour."""
    return metrics.overall(axis_scores_hier(spark, root, setor, departamento, curso, disciplina))


def composition_hier(spark: SparkSession, root: str, setor: str | None = None,
                     departamento: str | None = None, curso: str | None = None,
                     disciplina: str | None = None) -> DataFrame:
    """All, positive, neutral and negative counts of a hierarchy selection."""
    star = load_star(spark, root, HIER_TABLES)
    return metrics.composition_hier(star, _levels(setor, departamento, curso, disciplina))


def ranking_hier(spark: SparkSession, root: str, setor: str | None = None,
                 departamento: str | None = None, curso: str | None = None,
                 disciplina: str | None = None) -> DataFrame:
    """Top eight discipline names of a hierarchy selection by rounded mean narrow score."""
    star = load_star(spark, root, HIER_TABLES)
    return metrics.ranking_hier(star, _levels(setor, departamento, curso, disciplina))


def score_rows_hier(spark: SparkSession, root: str, setor: str | None = None,
                    departamento: str | None = None, curso: str | None = None,
                    disciplina: str | None = None) -> DataFrame:
    """Row-level three-point scores of a hierarchy selection (fan-out included)."""
    star = load_star(spark, root, HIER_TABLES)
    return metrics.score_rows_hier(star, _levels(setor, departamento, curso, disciplina))


def score_mean_hier(spark: SparkSession, root: str, setor: str | None = None,
                    departamento: str | None = None, curso: str | None = None,
                    disciplina: str | None = None) -> DataFrame:
    """Mean three-point score, its count and the five histogram counts in one row."""
    star = load_star(spark, root, HIER_TABLES)
    summary = metrics.score_summary_hier(star, _levels(setor, departamento, curso, disciplina))
    return metrics.score_mean_bins(summary)


def hier_dashboard_refresh(spark: SparkSession, root: str, setor: str | None = None,
                           departamento: str | None = None, curso: str | None = None,
                           disciplina: str | None = None) -> DataFrame:
    """All headline figures of the discipline dashboard in one row."""
    star = load_star(spark, root, AXIS_HIER_TABLES)
    return metrics.hier_headline(star, _levels(setor, departamento, curso, disciplina))


# ---------------------------------------------------------------- reference SQL

_HIER_JOIN = """FROM f_avaliacao f
  JOIN d_disciplina d ON f.cod_disciplina = d.cod_disciplina
  JOIN d_curso k ON d.cod_curso = k.cod_curso"""

def _F(term: str) -> str:
    """A scale term on the answer table's qualified answer column."""
    return term.replace("resposta", "f.resposta")

AXIS_SCORES_HIER_SQL = f"""
SELECT eixo, {rounded('AVG(s)')} AS score FROM (
  SELECT c.grupo_pergunta AS eixo, {_F(WIDE)} AS s {_HIER_JOIN}
  JOIN d_pergunta q ON f.id_pergunta = q.id_pergunta
  JOIN d_tipo_pergunta c ON q.tipo_pergunta = c.tipo_pergunta
) GROUP BY eixo HAVING COUNT(s) > 0
"""

OVERALL_SCORE_HIER_SQL = f"""
SELECT m AS media_geral,
       CASE WHEN m < 60 THEN 'red' WHEN m <= 75 THEN 'yellow' ELSE 'green' END AS status,
       n AS n_eixos
FROM (SELECT COALESCE(CAST(trunc(AVG(score)) AS INTEGER), 0) AS m, CAST(COUNT(*) AS INTEGER) AS n
      FROM ({AXIS_SCORES_HIER_SQL}))
"""

COMPOSITION_HIER_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS total, {count_if(_F(POSITIVE))} AS concordo,
       {count_if(_F(NEUTRAL_CLASS))} AS neutro, {count_if(_F(NEGATIVE))} AS discordo
{_HIER_JOIN}
"""

RANKING_HIER_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY valor DESC, label ASC NULLS LAST) AS INTEGER) AS posicao,
       label, valor FROM (
  SELECT d.nome_disciplina AS label, {rounded('AVG(' + _F(NARROW) + ')')} AS valor {_HIER_JOIN}
  GROUP BY d.nome_disciplina HAVING COUNT({_F(NARROW)}) > 0
) ORDER BY valor DESC, label ASC NULLS LAST LIMIT 8
"""

SCORE_ROWS_HIER_SQL = f"""
SELECT nota FROM (SELECT {_F(THREE_POINT)} AS nota {_HIER_JOIN}) WHERE nota IS NOT NULL
"""

SCORE_MEAN_HIER_SQL = f"""
SELECT COALESCE(AVG(nota), 0.0)::DOUBLE AS media, COUNT(nota)::BIGINT AS n_notas,
       [COUNT(*) FILTER (WHERE nota < 20), COUNT(*) FILTER (WHERE nota >= 20 AND nota < 40),
        COUNT(*) FILTER (WHERE nota >= 40 AND nota < 60), COUNT(*) FILTER (WHERE nota >= 60 AND nota < 80),
        COUNT(*) FILTER (WHERE nota >= 80)]::BIGINT[] AS bins
FROM ({SCORE_ROWS_HIER_SQL})
"""

HIER_DASHBOARD_REFRESH_SQL = f"""
SELECT o.media_geral, c.total, c.concordo, c.neutro, c.discordo, m.media AS media_notas, o.n_eixos
FROM ({OVERALL_SCORE_HIER_SQL}) o, ({COMPOSITION_HIER_SQL}) c, ({SCORE_MEAN_HIER_SQL}) m
"""
