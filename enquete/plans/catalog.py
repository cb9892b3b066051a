"""Filter options and pickers of the dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enquete.operators import catalog
from enquete.operators.scope import ALL_OPTIONS
from enquete.sources import load_star

PATH_TABLES = ("d_disciplina", "d_curso")


def _paths(spark, root):
    return catalog.hierarchy_paths(load_star(spark, root, PATH_TABLES))


def hierarchy_paths(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sector, department, course, discipline paths the filters offer."""
    return _paths(spark, root)


def unit_list(spark: SparkSession, root: str) -> DataFrame:
    """Unit codes a user can pick, sorted, 'Todos' first."""
    return catalog.unit_list(load_star(spark, root, ("d_unidade",)))


def options_sector(spark: SparkSession, root: str) -> DataFrame:
    """'Todos' then the distinct non-null sectors."""
    return catalog.numbered_options(_paths(spark, root), "setor", ALL_OPTIONS)


def options_department(spark: SparkSession, root: str, setor: str | None = ALL_OPTIONS) -> DataFrame:
    """'Todos' then the departments under a sector (null, '' or 'Todos' = every sector)."""
    return catalog.department_options(_paths(spark, root), setor)


def options_course(spark: SparkSession, root: str, setor: str | None = ALL_OPTIONS,
                   departamento: str | None = ALL_OPTIONS) -> DataFrame:
    """'Todos' then the courses under a sector and department."""
    return catalog.course_options(_paths(spark, root), setor, departamento)


def options_discipline(spark: SparkSession, root: str, setor: str | None = ALL_OPTIONS,
                       departamento: str | None = ALL_OPTIONS,
                       curso: str | None = ALL_OPTIONS) -> DataFrame:
    """'Todas' then the discipline names under a sector, department and course."""
    return catalog.discipline_options(_paths(spark, root), setor, departamento, curso)


def options_all(spark: SparkSession, root: str) -> DataFrame:
    """Every cascading option list for every parent selection."""
    return catalog.all_options(_paths(spark, root))


def question_types_presence(spark: SparkSession, root: str) -> DataFrame:
    """Question categories used by questions versus those of the category table."""
    return catalog.question_types_presence(load_star(spark, root, ("d_pergunta", "d_tipo_pergunta")))


def unit_code_usage(spark: SparkSession, root: str) -> DataFrame:
    """Answers per unit code, flagged when the unit table lacks the code."""
    return catalog.unit_code_usage(load_star(spark, root, ("f_avaliacao", "d_unidade")))


# ---------------------------------------------------------------- reference SQL

HIERARCHY_PATHS_SQL = """
SELECT DISTINCT k.setor_curso AS setor, d.departamento, k.curso, d.nome_disciplina
FROM d_disciplina d JOIN d_curso k ON d.cod_curso = k.cod_curso
"""

UNIT_LIST_SQL = """
SELECT 0 AS posicao, 'Todos' AS sigla_lotacao
UNION ALL
SELECT CAST(ROW_NUMBER() OVER (ORDER BY sigla_lotacao ASC NULLS LAST) AS INTEGER), sigla_lotacao
FROM (SELECT DISTINCT sigla_lotacao FROM d_unidade)
"""


def _options_sql(column: str, where: str = "TRUE", sentinel: str = "Todos") -> str:
    return f"""
SELECT 0 AS posicao, '{sentinel}' AS opcao
UNION ALL
SELECT CAST(ROW_NUMBER() OVER (ORDER BY v) AS INTEGER), v FROM (
  SELECT DISTINCT {column} AS v FROM ({HIERARCHY_PATHS_SQL}) WHERE {column} IS NOT NULL AND {where})
"""


OPTIONS_SECTOR_SQL = _options_sql("setor")
OPTIONS_DEPARTMENT_SQL = _options_sql("departamento")
OPTIONS_COURSE_SQL = _options_sql("curso")
OPTIONS_DISCIPLINE_SQL = _options_sql("nome_disciplina", sentinel="Todas")

OPTIONS_ALL_SQL = f"""
WITH p AS ({HIERARCHY_PATHS_SQL}),
s AS (SELECT DISTINCT setor FROM p WHERE setor IS NOT NULL UNION ALL SELECT 'Todos'),
sd AS (SELECT DISTINCT s.setor, p.departamento FROM s JOIN p ON s.setor = 'Todos' OR s.setor = p.setor
       WHERE p.departamento IS NOT NULL
       UNION ALL SELECT DISTINCT s.setor, 'Todos' FROM s JOIN p ON s.setor = 'Todos' OR s.setor = p.setor),
sdc AS (SELECT DISTINCT sd.setor, sd.departamento, p.curso FROM sd JOIN p
          ON (sd.setor = 'Todos' OR sd.setor = p.setor)
         AND (sd.departamento = 'Todos' OR sd.departamento = p.departamento)
        WHERE p.curso IS NOT NULL
        UNION ALL SELECT DISTINCT sd.setor, sd.departamento, 'Todos' FROM sd JOIN p
          ON (sd.setor = 'Todos' OR sd.setor = p.setor)
         AND (sd.departamento = 'Todos' OR sd.departamento = p.departamento))
SELECT 'setor' AS nivel, NULL::VARCHAR AS setor, NULL::VARCHAR AS departamento,
       NULL::VARCHAR AS curso, setor AS opcao FROM s WHERE setor <> 'Todos'
UNION ALL
SELECT DISTINCT 'departamento', s.setor, NULL, NULL, p.departamento FROM s JOIN p
  ON s.setor = 'Todos' OR s.setor = p.setor WHERE p.departamento IS NOT NULL
UNION ALL
SELECT DISTINCT 'curso', sd.setor, sd.departamento, NULL, p.curso FROM sd JOIN p
  ON (sd.setor = 'Todos' OR sd.setor = p.setor)
 AND (sd.departamento = 'Todos' OR sd.departamento = p.departamento)
 WHERE p.curso IS NOT NULL
UNION ALL
SELECT DISTINCT 'disciplina', sdc.setor, sdc.departamento, sdc.curso, p.nome_disciplina FROM sdc JOIN p
  ON (sdc.setor = 'Todos' OR sdc.setor = p.setor)
 AND (sdc.departamento = 'Todos' OR sdc.departamento = p.departamento)
 AND (sdc.curso = 'Todos' OR sdc.curso = p.curso)
 WHERE p.nome_disciplina IS NOT NULL
"""

QUESTION_TYPES_PRESENCE_SQL = """
WITH u AS (SELECT tipo_pergunta, COUNT(*) AS n FROM d_pergunta GROUP BY tipo_pergunta),
k AS (SELECT DISTINCT tipo_pergunta FROM d_tipo_pergunta)
SELECT COALESCE(u.tipo_pergunta, k.tipo_pergunta) AS tipo_pergunta, u.n IS NOT NULL AS em_perguntas,
       k.tipo_pergunta IS NOT NULL AS em_tipos, COALESCE(u.n, 0)::BIGINT AS n_perguntas
FROM u FULL OUTER JOIN k ON u.tipo_pergunta = k.tipo_pergunta
"""

UNIT_CODE_USAGE_SQL = """
WITH u AS (SELECT sigla_lotacao, COUNT(*) AS respostas FROM f_avaliacao GROUP BY sigla_lotacao),
d AS (SELECT sigla_lotacao, COUNT(*) AS n FROM d_unidade GROUP BY sigla_lotacao)
SELECT u.sigla_lotacao, u.respostas::BIGINT AS respostas, COALESCE(d.n, 0) > 0 AS cadastrada,
       COALESCE(d.n, 0)::BIGINT AS linhas_unidade
FROM u LEFT JOIN d ON u.sigla_lotacao = d.sigla_lotacao
"""
