"""Filter options: hierarchy paths, unit picker, cascading option lists and
category presence.

Option lists come from the discipline and course tables, which grow with the
data, so they are numbered by a distributed global sort; only the unit list
(a fixed table) is numbered in one ordered partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enquete.operators.ordering import number_rows
from enquete.operators.scope import ALL_DISCIPLINES, ALL_OPTIONS, ALL_UNITS
from enquete.sources.star import Star

PATH_COLUMNS = ("setor", "departamento", "curso", "nome_disciplina")


def hierarchy_paths(star: Star) -> DataFrame:
    """Distinct (setor, departamento, curso, nome_disciplina) of disciplines with a known course."""
    disciplines = star["d_disciplina"].select("cod_curso", "departamento", "nome_disciplina")
    courses = star["d_curso"].select("cod_curso", "curso", F.col("setor_curso").alias("setor"))
    return disciplines.join(courses, "cod_curso").select(*PATH_COLUMNS).distinct()


def numbered_options(values: DataFrame, column: str, sentinel: str) -> DataFrame:
    """Sentinel at posicao 0, then the distinct non-null values in code-point order."""
    distinct = values.select(F.col(column).alias("opcao")).where(F.col("opcao").isNotNull()).distinct()
    numbered = number_rows(distinct, [F.col("opcao")]).select("posicao", "opcao")
    head = values.sparkSession.range(1).select(F.lit(0).alias("posicao"), F.lit(sentinel).alias("opcao"))
    return head.unionByName(numbered)


def unit_list(star: Star) -> DataFrame:
    """'Todos' at posicao 0, then each distinct unit code of the unit table (null last).

    The unit table has the same few dozen rows at every data size.
    """
    codes = star["d_unidade"].select("sigla_lotacao").distinct()
    numbered = codes.select(
        F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("sigla_lotacao").asc_nulls_last()))
        .cast("int").alias("posicao"), "sigla_lotacao")
    head = star.spark.range(1).select(F.lit(0).alias("posicao"), F.lit(ALL_UNITS).alias("sigla_lotacao"))
    return head.unionByName(numbered)


def _is(col: str, value: str | None) -> Column:
    """Exact equality that a null or empty choice can never satisfy."""
    return F.col(col) == F.lit(value) if value is not None else F.lit(False)


def department_options(paths: DataFrame, setor: str | None) -> DataFrame:
    """Departments under a sector; null, empty or 'Todos' means every sector."""
    if setor not in (None, "", ALL_OPTIONS):
        paths = paths.where(_is("setor", setor))
    return numbered_options(paths, "departamento", ALL_OPTIONS)


def _cascade(paths: DataFrame, **chosen: str | None) -> DataFrame:
    """Paths matching each chosen level; 'Todos' leaves a level open, null or '' matches nothing."""
    conds = [_is(col, v) for col, v in chosen.items() if v != ALL_OPTIONS]
    return paths.where(reduce(lambda a, b: a & b, conds)) if conds else paths


def course_options(paths: DataFrame, setor: str | None, departamento: str | None) -> DataFrame:
    return numbered_options(_cascade(paths, setor=setor, departamento=departamento), "curso",
                            ALL_OPTIONS)


def discipline_options(paths: DataFrame, setor: str | None, departamento: str | None,
                       curso: str | None) -> DataFrame:
    return numbered_options(_cascade(paths, setor=setor, departamento=departamento, curso=curso),
                            "nome_disciplina", ALL_DISCIPLINES)


def all_options(paths: DataFrame) -> DataFrame:
    """Every option list: (nivel, parent setor, departamento, curso, opcao).

    A parent level is 'Todos' or a non-null value occurring in some path. One cube over
    the path gives all lists: the deepest column a grouping holds is the option, those
    above it are its parents, and a parent left out is 'Todos'.
    """
    names = dict(zip(PATH_COLUMNS, ("setor", "departamento", "curso", "disciplina"), strict=True))
    grouped = paths.cube(*PATH_COLUMNS).agg(*[(F.grouping(c) == 0).alias(f"__has_{c}") for c in PATH_COLUMNS])
    has = [F.col(f"__has_{c}") for c in PATH_COLUMNS]
    named = reduce(lambda a, b: a & b, [~h | F.col(c).isNotNull() for h, c in zip(has, PATH_COLUMNS, strict=True)])
    any_of = lambda flags: reduce(lambda a, b: a | b, flags)
    deepest_first = list(zip(has, PATH_COLUMNS, strict=True))[::-1]
    parents = [F.when(any_of(has[i + 1:]), F.when(has[i], F.col(c)).otherwise(ALL_OPTIONS)).alias(c)
               for i, c in enumerate(PATH_COLUMNS[:-1])]
    return grouped.where(named & any_of(has)).select(
        F.coalesce(*[F.when(h, F.lit(names[c])) for h, c in deepest_first]).alias("nivel"), *parents,
        F.coalesce(*[F.when(h, F.col(c)) for h, c in deepest_first]).alias("opcao"))


def question_types_presence(star: Star) -> DataFrame:
    """Categories used by questions versus the category table."""
    used = star["d_pergunta"].groupBy("tipo_pergunta").agg(F.count(F.lit(1)).alias("n_perguntas"))
    known = star["d_tipo_pergunta"].select("tipo_pergunta").distinct().withColumn("__k", F.lit(True))
    joined = used.join(known, used.tipo_pergunta == known.tipo_pergunta, "full_outer")
    return joined.select(F.coalesce(used.tipo_pergunta, known.tipo_pergunta).alias("tipo_pergunta"),
                         used.n_perguntas.isNotNull().alias("em_perguntas"),
                         F.coalesce(known["__k"], F.lit(False)).alias("em_tipos"),
                         F.coalesce(used.n_perguntas, F.lit(0)).cast("long").alias("n_perguntas"))


def unit_code_usage(star: Star) -> DataFrame:
    """Answers per unit code of the answers, with whether (and how often) the unit table has it."""
    used = star.fact.groupBy("sigla_lotacao").agg(F.count(F.lit(1)).alias("respostas"))
    rows = star["d_unidade"].groupBy("sigla_lotacao").agg(F.count(F.lit(1)).alias("__n"))
    joined = used.join(rows, used.sigla_lotacao == rows.sigla_lotacao, "left")
    n = F.coalesce(rows["__n"], F.lit(0)).cast("long")
    return joined.select(used.sigla_lotacao, "respostas", (n > 0).alias("cadastrada"),
                         n.alias("linhas_unidade"))
