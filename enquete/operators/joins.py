"""Join paths from answers to dimensions.

Two routes reach a course: the answer's own ``cod_curso`` (unit dashboards,
volume report) and the discipline's ``cod_curso`` (hierarchy dashboards). All
joins are inner equi-joins unless named otherwise; repeated dimension keys
multiply answers, which is part of the metrics' meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enquete.sources.star import Star, fits_broadcast


def question_axis(star: Star) -> DataFrame:
    """(id_pergunta, grupo_pergunta): question → category → axis, every match kept."""
    questions = star["d_pergunta"].select("id_pergunta", "tipo_pergunta")
    categories = star["d_tipo_pergunta"].select("tipo_pergunta", "grupo_pergunta")
    return questions.join(categories, "tipo_pergunta").select("id_pergunta", "grupo_pergunta")


def discipline_paths(star: Star, levels=None) -> DataFrame:
    """(cod_disciplina, setor_curso, departamento, curso, nome_disciplina) per discipline row.

    The course is the discipline's own ``cod_curso``. With ``levels`` (a
    :class:`~enquete.operators.scope.Hierarchy`) the paths are filtered before
    any answer is touched.
    """
    disciplines = star["d_disciplina"].select("cod_disciplina", "nome_disciplina", "cod_curso",
                                              "departamento")
    courses = star["d_curso"].select("cod_curso", "curso", "setor_curso")
    paths = disciplines.join(courses, "cod_curso").select(
        "cod_disciplina", "setor_curso", "departamento", "curso", "nome_disciplina")
    return levels.apply(paths) if levels is not None else paths


def unit_bodies(star: Star) -> DataFrame:
    """(sigla_lotacao, unidade_gestora) for each unit row."""
    return star["d_unidade"].select("sigla_lotacao", "unidade_gestora")


def answer_courses(star: Star) -> DataFrame:
    """(cod_curso, curso) for the answer's own course code."""
    return star["d_curso"].select("cod_curso", "curso")


def discipline_names(star: Star) -> DataFrame:
    """(cod_disciplina, nome_disciplina) for each discipline row."""
    return star["d_disciplina"].select("cod_disciplina", "nome_disciplina")


def with_labels(answers: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Left join of ``labels`` to answers by ``key``.

    Labels are broadcast when small enough, so that answers stay where they are. Else
    answers without a key are left out of the join: they would all meet in one task.
    """
    if fits_broadcast(labels):
        return answers.join(F.broadcast(labels), key, "left")
    keyed = answers.where(F.col(key).isNotNull()).join(labels, key, "left")
    return keyed.unionByName(answers.where(F.col(key).isNull()), allowMissingColumns=True)


def key_multiplicity(dim: DataFrame, key: str) -> DataFrame:
    """(key, __m): how many dimension rows carry each key, for row-level fan-out."""
    return dim.groupBy(key).agg(F.count(F.lit(1)).alias("__m"))


def repeat_by_multiplicity(df: DataFrame) -> DataFrame:
    """Repeat each row ``__m`` times (dimension fan-out of a row-level result)."""
    return df.withColumn("__r", F.explode(F.sequence(F.lit(1), F.col("__m")))).drop("__r", "__m")
