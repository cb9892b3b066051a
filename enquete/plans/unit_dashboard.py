"""Unit dashboard: axis scores, overall score, composition, rankings and the
three-point score distribution for a survey-type text ``p`` and a unit ``u``
('Todos' or None = every answer, null units included).

Each function takes a SparkSession and the dataset root holding the stored
tables (``<root>/<table>.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enquete.operators import metrics
from enquete.operators.scope import ALL_UNITS, INSTITUTIONAL
from enquete.plans.sql_terms import (
    NARROW, NEGATIVE, NEUTRAL_CLASS, POSITIVE, THREE_POINT, WIDE, count_if, rounded,
)
from enquete.sources import load_star

AXIS_TABLES = ("f_avaliacao", "d_pergunta", "d_tipo_pergunta")


def _star(spark, root, *names):
    return load_star(spark, root, names)


def axis_scores_all(spark: SparkSession, root: str) -> DataFrame:
    """Rounded mean wide score per evaluation axis over all stored answers."""
    return metrics.axis_scores(_star(spark, root, *AXIS_TABLES))


def axis_scores_unit(spark: SparkSession, root: str, u: str | None = ALL_UNITS) -> DataFrame:
    """Axis scores of one unit code ('Todos' = all answers); survey type ignored."""
    return metrics.axis_scores(_star(spark, root, *AXIS_TABLES), None, u)


def axis_scores_unit_typed(spark: SparkSession, root: str, p: str = INSTITUTIONAL,
                           u: str | None = ALL_UNITS) -> DataFrame:
    """Axis scores of a unit restricted to survey types containing ``p``, with scored counts."""
    return metrics.axis_scores(_star(spark, root, *AXIS_TABLES), p, u, with_counts=True)


def axis_bands(spark: SparkSession, root: str, u: str | None = ALL_UNITS,
               direction: str = "desc") -> DataFrame:
    """Axis scores of a unit with priority band, numbered by score in ``direction``."""
    return metrics.axis_bands(axis_scores_unit(spark, root, u), direction)


def overall_score(spark: SparkSession, root: str, u: str | None = ALL_UNITS) -> DataFrame:
    """Unweighted mean of a unit's rounded axis scores, truncated, with status colour."""
    return metrics.overall(axis_scores_unit(spark, root, u))


def composition_unit(spark: SparkSession, root: str, p: str = INSTITUTIONAL,
                     u: str | None = ALL_UNITS) -> DataFrame:
    """All, positive, neutral and negative answer counts of a selection."""
    return metrics.composition(_star(spark, root, "f_avaliacao"), p, u)


def composition_shares(spark: SparkSession, root: str, p: str = INSTITUTIONAL,
                       u: str | None = ALL_UNITS) -> DataFrame:
    """Percent of the selection's total per answer class, to one decimal."""
    return metrics.composition_shares(composition_unit(spark, root, p, u))


def ranking_unit(spark: SparkSession, root: str, p: str = INSTITUTIONAL,
                 u: str | None = ALL_UNITS) -> DataFrame:
    """Top eight managing bodies by rounded mean narrow score."""
    return metrics.ranking_unit(_star(spark, root, "f_avaliacao", "d_unidade"), p, u)


def ranking_course(spark: SparkSession, root: str, p: str = "Cursos",
                   u: str | None = ALL_UNITS) -> DataFrame:
    """Top eight course names by rounded mean narrow score (answer's own course)."""
    return metrics.ranking_course(_star(spark, root, "f_avaliacao", "d_curso"), p, u)


def ranking_discipline(spark: SparkSession, root: str, p: str = "Disciplinas",
                       u: str | None = ALL_UNITS) -> DataFrame:
    """Top eight discipline names by rounded mean narrow score."""
    return metrics.ranking_discipline(_star(spark, root, "f_avaliacao", "d_disciplina"), p, u)


def ranking_dispatch(spark: SparkSession, root: str, p: str = INSTITUTIONAL,
                     u: str | None = ALL_UNITS) -> DataFrame:
    """The ranking the dashboard shows for survey-type text ``p``, with its title."""
    star = _star(spark, root, "f_avaliacao", "d_unidade", "d_curso", "d_disciplina")
    return metrics.ranking_dispatch(star, p, u)


def score_rows(spark: SparkSession, root: str, p: str = INSTITUTIONAL,
               u: str | None = ALL_UNITS) -> DataFrame:
    """Row-level three-point scores (100, 50, 0) of a selection."""
    return metrics.score_rows(_star(spark, root, "f_avaliacao"), p, u)


def score_mean(spark: SparkSession, root: str, p: str = INSTITUTIONAL,
               u: str | None = ALL_UNITS) -> DataFrame:
    """Mean three-point score of a selection (0.0 when nothing is scored) and its count."""
    return metrics.score_mean(metrics.score_summary(_star(spark, root, "f_avaliacao"), p, u))


def score_histogram(spark: SparkSession, root: str, p: str = INSTITUTIONAL,
                    u: str | None = ALL_UNITS) -> DataFrame:
    """Five-bin histogram over 0-100 of a selection's three-point scores."""
    return metrics.histogram(metrics.score_summary(_star(spark, root, "f_avaliacao"), p, u))


def histogram_bin_colors(spark: SparkSession, root: str, p: str = INSTITUTIONAL,
                         u: str | None = ALL_UNITS) -> DataFrame:
    """Histogram bins with the chart colour of each bin's centre."""
    return metrics.histogram_colors(score_histogram(spark, root, p, u))


def unit_dashboard_refresh(spark: SparkSession, root: str, p: str = INSTITUTIONAL,
                           u: str | None = ALL_UNITS) -> DataFrame:
    """All headline figures of the unit dashboard in one row, from one pass over the answers."""
    return metrics.unit_headline(_star(spark, root, *AXIS_TABLES), p, u)


# ---------------------------------------------------------------- reference SQL

_AXIS_JOIN = """FROM f_avaliacao f
  JOIN d_pergunta q ON f.id_pergunta = q.id_pergunta
  JOIN d_tipo_pergunta c ON q.tipo_pergunta = c.tipo_pergunta"""

AXIS_SCORES_ALL_SQL = f"""
SELECT eixo, {rounded('AVG(s)')} AS score FROM (
  SELECT c.grupo_pergunta AS eixo, {WIDE.replace('resposta', 'f.resposta')} AS s {_AXIS_JOIN}
) GROUP BY eixo HAVING COUNT(s) > 0
"""

AXIS_SCORES_UNIT_SQL = AXIS_SCORES_ALL_SQL

AXIS_SCORES_UNIT_TYPED_SQL = f"""
SELECT eixo, {rounded('AVG(s)')} AS score, COUNT(s) AS pontuadas FROM (
  SELECT c.grupo_pergunta AS eixo, {WIDE.replace('resposta', 'f.resposta')} AS s {_AXIS_JOIN}
  WHERE f.tipo_pergunta LIKE '%Institucional%'
) GROUP BY eixo HAVING COUNT(s) > 0
"""

AXIS_BANDS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY score DESC, eixo ASC NULLS LAST) AS INTEGER) AS posicao,
       eixo, score,
       CASE WHEN score < 60 THEN 'Crítico' WHEN score <= 75 THEN 'Importante' ELSE 'Médio' END AS faixa
FROM ({AXIS_SCORES_ALL_SQL})
"""

OVERALL_SCORE_SQL = f"""
SELECT m AS media_geral,
       CASE WHEN m < 60 THEN 'red' WHEN m <= 75 THEN 'yellow' ELSE 'green' END AS status,
       n AS n_eixos
FROM (SELECT COALESCE(CAST(trunc(AVG(score)) AS INTEGER), 0) AS m, CAST(COUNT(*) AS INTEGER) AS n
      FROM ({AXIS_SCORES_ALL_SQL}))
"""

COMPOSITION_UNIT_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS total, {count_if(POSITIVE)} AS concordo,
       {count_if(NEUTRAL_CLASS)} AS neutro, {count_if(NEGATIVE)} AS discordo
FROM f_avaliacao WHERE tipo_pergunta LIKE '%Institucional%'
"""

COMPOSITION_SHARES_SQL = f"""
WITH c AS ({COMPOSITION_UNIT_SQL}),
parts AS (
  SELECT 'Concordo' AS classe, concordo AS quantidade, total FROM c UNION ALL
  SELECT 'Neutro', neutro, total FROM c UNION ALL
  SELECT 'Discordo', discordo, total FROM c)
SELECT classe, quantidade,
       (CASE WHEN 2 * r > total OR (2 * r = total AND q % 2 = 1) THEN q + 1 ELSE q END) / 10.0
         AS percentual
FROM (SELECT *, (1000 * quantidade) // total AS q, (1000 * quantidade) % total AS r
      FROM parts WHERE total > 0)
"""


def _ranking_sql(p: str, dim: str, key: str, label: str) -> str:
    return f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY valor DESC, label ASC NULLS LAST) AS INTEGER) AS posicao,
       label, valor FROM (
  SELECT d.{label} AS label, {rounded('AVG(' + NARROW.replace('resposta', 'f.resposta') + ')')} AS valor
  FROM f_avaliacao f JOIN {dim} d ON f.{key} = d.{key}
  WHERE f.tipo_pergunta LIKE '%{p}%'
  GROUP BY d.{label} HAVING COUNT({NARROW.replace('resposta', 'f.resposta')}) > 0
) ORDER BY valor DESC, label ASC NULLS LAST LIMIT 8
"""


RANKING_UNIT_SQL = _ranking_sql("Institucional", "d_unidade", "sigla_lotacao", "unidade_gestora")
RANKING_COURSE_SQL = _ranking_sql("Cursos", "d_curso", "cod_curso", "curso")
RANKING_DISCIPLINE_SQL = _ranking_sql("Disciplinas", "d_disciplina", "cod_disciplina",
                                      "nome_disciplina")
RANKING_DISPATCH_SQL = f"SELECT 'Satisfação por Unidade' AS titulo, * FROM ({RANKING_UNIT_SQL})"

SCORE_ROWS_SQL = f"""
SELECT nota FROM (SELECT {THREE_POINT} AS nota FROM f_avaliacao
                  WHERE tipo_pergunta LIKE '%Institucional%') WHERE nota IS NOT NULL
"""

SCORE_MEAN_SQL = f"""
SELECT COALESCE(AVG(nota), 0.0)::DOUBLE AS media, COUNT(nota)::BIGINT AS n_notas FROM ({SCORE_ROWS_SQL})
"""

SCORE_HISTOGRAM_SQL = f"""
SELECT b.bin::INTEGER AS bin, (20 * b.bin)::DOUBLE AS inicio, (20 * b.bin + 20)::DOUBLE AS fim,
       COUNT(r.nota)::BIGINT AS quantidade
FROM range(5) b(bin)
LEFT JOIN ({SCORE_ROWS_SQL}) r ON LEAST(FLOOR(r.nota / 20), 4) = b.bin
GROUP BY b.bin
"""

HISTOGRAM_BIN_COLORS_SQL = f"""
SELECT bin, (20 * bin + 10)::DOUBLE AS centro,
       CASE WHEN 20 * bin + 10 < 40 THEN '#dc3545' WHEN 20 * bin + 10 < 60 THEN '#adb5bd'
            ELSE '#198754' END AS cor, quantidade
FROM ({SCORE_HISTOGRAM_SQL})
"""

UNIT_DASHBOARD_REFRESH_SQL = f"""
SELECT o.media_geral, c.total, c.concordo, c.neutro, c.discordo, m.media AS media_notas, o.n_eixos
FROM ({OVERALL_SCORE_SQL}) o, ({COMPOSITION_UNIT_SQL}) c, ({SCORE_MEAN_SQL}) m
"""
