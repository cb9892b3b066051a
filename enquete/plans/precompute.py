"""Written tables for reuse: the enriched answer table and the nightly
precompute of every dashboard result for every selection.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enquete.functions import narrow_score, strip_spaces, three_point_score, wide_score
from enquete.operators import joins, selections
from enquete.operators.stats import compact_answers
from enquete.plans.sql_terms import NARROW, THREE_POINT, WIDE
from enquete.sources import load_star
from enquete.sources.shared import fresh_path
from enquete.sources.star import Star

# Result tables of the precompute job and the batch operator producing each.
PRECOMPUTED = {
    "axis_units": selections.axis_units,
    "overall_units": selections.overall_units,
    "composition_units": selections.composition_units,
    "unit_rankings": selections.unit_rankings,
    "histogram_units": selections.histogram_units,
    "axis_cube": selections.axis_cube,
    "composition_cube": selections.composition_cube,
    "ranking_cube": selections.ranking_cube,
    "score_mean_cube": selections.score_mean_cube,
}

# Reduced answer tables: their keys, and the jobs that read them. Questions are kept
# apart from courses and disciplines, since all keys together are about as many as
# the answers. The axis cube is alone in needing (discipline, axis), which it reduces
# the answers to by itself.
REDUCED = {
    "_by_question": (("sigla_lotacao", "id_pergunta"), ("axis_units", "overall_units")),
    "_by_place": (("sigla_lotacao", "tipo_pergunta", "cod_curso", "cod_disciplina"),
                  ("composition_units", "unit_rankings", "histogram_units", "composition_cube",
                   "ranking_cube", "score_mean_cube")),
}


def enrich_answers(star: Star) -> DataFrame:
    """Every answer with its axis, discipline, hierarchy and all answer scales.

    Left joins keep answers without a match (nulls); several matches give one
    row each. Answer text is shuffled only for dimensions too large to broadcast.
    """
    axis = (star["d_pergunta"].select("id_pergunta", F.col("tipo_pergunta").alias("__cat"))
            .join(star["d_tipo_pergunta"].select(F.col("tipo_pergunta").alias("__cat"),
                                                       F.col("grupo_pergunta").alias("eixo")),
                  "__cat", "left").drop("__cat"))
    disciplines = star["d_disciplina"].select("cod_disciplina", "nome_disciplina", "departamento",
                                              "modalidade", F.col("cod_curso").alias("__curso"))
    courses = star["d_curso"].select(F.col("cod_curso").alias("__curso"),
                                           F.col("curso").alias("curso_disciplina"),
                                           F.col("setor_curso").alias("setor"))
    t = strip_spaces("resposta")
    answers = star.fact.select("id_pesquisa", "id_pergunta", "resposta", "tipo_pergunta", "sigla_lotacao",
                               "cod_curso", "ano", "cod_disciplina", t.alias("__t"))
    paths = disciplines.join(courses, "__curso", "left").drop("__curso")
    joined = joins.with_labels(joins.with_labels(answers, axis, "id_pergunta"), paths, "cod_disciplina")
    return joined.select(
        "id_pesquisa", "id_pergunta", "resposta", "tipo_pergunta", "sigla_lotacao", "cod_curso", "ano",
        "eixo", "nome_disciplina", "departamento", "modalidade", "curso_disciplina", "setor",
        wide_score("__t", trimmed=True).alias("score_amplo"),
        narrow_score("__t", trimmed=True).alias("score_restrito"),
        three_point_score("__t", trimmed=True).alias("nota"))


# Files a task keeps open at once, one per survey year. Rows of further years are sorted first.
OPEN_FILES = 40


@contextmanager
def open_files(spark: SparkSession, most: int) -> Iterator[None]:
    """Partitioned writes meanwhile keep a file per partition open instead of sorting their rows."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, most)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def write_enriched(star: Star, path: str) -> DataFrame:
    """Write the enriched answer table partitioned by survey year and read it back.

    Wide rows are written as they come, without a sort by year that would spill them.
    Fails if ``path`` already holds a table: nothing existing is replaced.
    """
    enriched = enrich_answers(star)
    with open_files(star.spark, OPEN_FILES):
        enriched.write.partitionBy("ano").parquet(path)
    return star.spark.read.parquet(path).select(*enriched.columns)


def answers_enriched(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the enriched answer table (to ``output`` or a new shared folder) and return it."""
    star = load_star(spark, root, ("f_avaliacao", "d_curso", "d_disciplina", "d_pergunta",
                                   "d_tipo_pergunta"))
    return write_enriched(star, output or fresh_path(spark, "answers_enriched"))


def reduce_answers(star: Star, output: str) -> dict[str, Star]:
    """Write the ``REDUCED`` tables under ``output``; returns the star each of their jobs reads."""
    stars = {}
    for name, (keys, jobs) in REDUCED.items():
        path = f"{output}/{name}"
        compact_answers(star.fact, keys).write.parquet(path)
        reduced = Star(star.spark, {**star.tables, "f_avaliacao": star.spark.read.parquet(path)})
        stars |= dict.fromkeys(jobs, reduced)
    return stars


def precompute(star: Star, output: str) -> DataFrame:
    """Write every batch result under ``output`` from three scans of the answers.

    The answers are first reduced to statistics tables (``REDUCED``), each keyed only
    by what its jobs group by. Returns (tabela, linhas, caminho) per written table. Fails if ``output``
    already holds any of these tables: each run writes to a new folder, and
    nothing existing is replaced.
    """
    spark = star.spark
    output = output.rstrip("/")
    reduced = reduce_answers(star, output)
    rows = []
    for name, job in PRECOMPUTED.items():
        path = f"{output}/{name}"
        job(reduced.get(name, star)).write.parquet(path)
        rows.append((name, path))
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("linhas"))
             .select(F.lit(n).alias("tabela"), "linhas", F.lit(p).alias("caminho")) for n, p in rows]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_precompute_all(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Nightly job: every dashboard result for every unit and hierarchy selection, written."""
    star = load_star(spark, root)
    return precompute(star, output or fresh_path(spark, "dashboard_results"))


# ---------------------------------------------------------------- reference SQL

def _t(c: str) -> str:
    return c.replace("resposta", "f.resposta")

ANSWERS_ENRICHED_SQL = f"""
SELECT f.id_pesquisa, f.id_pergunta, f.resposta, f.tipo_pergunta, f.sigla_lotacao, f.cod_curso, f.ano,
       c.grupo_pergunta AS eixo, d.nome_disciplina, d.departamento, d.modalidade,
       k.curso AS curso_disciplina, k.setor_curso AS setor,
       {_t(WIDE)}::INTEGER AS score_amplo, {_t(NARROW)}::INTEGER AS score_restrito, {_t(THREE_POINT)} AS nota
FROM f_avaliacao f
LEFT JOIN d_pergunta q ON f.id_pergunta = q.id_pergunta
LEFT JOIN d_tipo_pergunta c ON q.tipo_pergunta = c.tipo_pergunta
LEFT JOIN d_disciplina d ON f.cod_disciplina = d.cod_disciplina
LEFT JOIN d_curso k ON d.cod_curso = k.cod_curso
"""
