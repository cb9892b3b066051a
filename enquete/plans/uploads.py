"""Upload jobs over the landing rows of uploaded workbooks: contract checks,
cleaning, deduplication, appends, volume and lateness reports, and the
snapshot check of the stored tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enquete.operators import ingest
from enquete.operators.audit import answer_sheet_rows
from enquete.sources import STAR_SCHEMAS, load_star
from enquete.sources.contracts import ANSWER_COLUMNS, REQUIRED_SHEETS, SHEET_OF_TABLE, landing_name
from enquete.sources.landing import conform_landing, landing_path, read_landing
from enquete.sources.shared import fresh_path, shared_dir
from enquete.sources.star import table_path

# Dimension tables a workbook carries as sheets besides its answer sheet.
DIMENSION_TABLES = ("d_curso", "d_disciplina", "d_pergunta", "d_tipo_pergunta", "d_unidade")

_CONTRACT = ", ".join(ANSWER_COLUMNS)


def _landing(spark, root):
    return conform_landing(read_landing(spark, landing_path(root)))


def required_sheet_check(spark: SparkSession, root: str) -> DataFrame:
    """Per workbook, the required sheets it lacks and whether it is valid."""
    return ingest.required_sheets(_landing(spark, root))


def required_column_check(spark: SparkSession, root: str) -> DataFrame:
    """Which answer-sheet contract columns the landing data has."""
    return ingest.required_columns(read_landing(spark, landing_path(root)))


def clean_batch(spark: SparkSession, root: str) -> DataFrame:
    """Answer-sheet rows in the contract columns, blank rows dropped, repeats kept."""
    return ingest.clean(_landing(spark, root))


def dedup_batch(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows with workbook, exact repeats inside each workbook removed."""
    return ingest.dedup_per_workbook(_landing(spark, root))


def ingest_upload_batch(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Run the upload job into the answer table at ``store`` and return its report.

    Without ``store`` the rows go to a new answer table under the shared folder.
    """
    store = store or fresh_path(spark, "f_avaliacao")
    return ingest.ingest_upload(_landing(spark, root), store)


def ingest_new_rows_only(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Append the cleaned upload rows that are not stored yet, and return them.

    With ``store`` the rows are compared with that answer table and appended to it.
    Without, they are compared with the answer table under ``root``, which is left as
    it is, and appended to a new table under the shared folder. The rows are
    checkpointed first, since the job may read the table it appends to.
    """
    landing = _landing(spark, root)
    shared_dir(spark)
    stored = spark.read.parquet(store) if store else load_star(spark, root, ("f_avaliacao",)).fact
    rows = ingest.new_rows(landing, stored).checkpoint()
    if not rows.isEmpty():
        ingest.append_answers(rows, store or fresh_path(spark, "f_avaliacao"))
    return rows


def ingest_dimension_sheets(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Append the dimension sheets of uploaded workbooks to the dimension tables.

    Each dimension has a landing table of its own; its rows under the sheet's exact name
    count. The job fails naming every absent sheet, then the first sheet lacking contract
    columns, before anything is written; then each table is projected to its
    contract, blank rows dropped, repeats inside each workbook dropped, and the
    rest appended to ``<target_root>/<table>.parquet`` (a new folder under the
    shared folder when ``target_root`` is not given). Returns rows appended per table.
    """
    sheets = {}
    for t in DIMENSION_TABLES:
        try:
            sheets[t] = spark.read.parquet(table_path(root, landing_name(t))).where(F.col("aba") == SHEET_OF_TABLE[t])
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
    contracts = {t: STAR_SCHEMAS[t].fieldNames() for t in DIMENSION_TABLES}
    return ingest.ingest_sheets(sheets, target_root or fresh_path(spark, "dimensoes"), contracts)


def load_star_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each stored table, failing on a missing table or column."""
    star = load_star(spark, root)
    counts = [star[t].agg(F.count(F.lit(1)).alias("linhas")).select(F.lit(t).alias("tabela"), "linhas")
              for t in STAR_SCHEMAS]
    return reduce(DataFrame.unionByName, counts)


def upload_volume_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Rows per workbook and answer sheet (sheet names marked as answer sheets)."""
    rows = answer_sheet_rows(_landing(spark, root))
    return rows.groupBy("arquivo", "aba").agg(F.count(F.lit(1)).alias("linhas"))


def late_upload_report(spark: SparkSession, root: str) -> DataFrame:
    """Workbooks uploaded after higher-numbered ones and answers loaded years late."""
    return ingest.late_upload_report(_landing(spark, root))


# ---------------------------------------------------------------- reference SQL

_SHEET = "FROM carga_avaliacao WHERE aba = 'fAvaliacao'"
_NOT_BLANK = " OR ".join(f"{c} IS NOT NULL" for c in _CONTRACT.split(", "))

CLEAN_BATCH_SQL = f"SELECT {_CONTRACT} {_SHEET} AND ({_NOT_BLANK})"
DEDUP_BATCH_SQL = f"SELECT DISTINCT arquivo, {_CONTRACT} {_SHEET} AND ({_NOT_BLANK})"

INGEST_UPLOAD_BATCH_SQL = f"""
WITH r AS (SELECT arquivo, COUNT(*) AS lidas, COUNT(*) FILTER (WHERE NOT ({_NOT_BLANK})) AS vazias
           {_SHEET} GROUP BY arquivo),
d AS (SELECT arquivo, COUNT(*) AS inseridas FROM (SELECT DISTINCT arquivo, {_CONTRACT} {_SHEET}
      AND ({_NOT_BLANK})) GROUP BY arquivo)
SELECT r.arquivo, r.lidas::BIGINT AS linhas_lidas, r.vazias::BIGINT AS linhas_vazias,
       (r.lidas - r.vazias - COALESCE(d.inseridas, 0))::BIGINT AS linhas_repetidas,
       COALESCE(d.inseridas, 0)::BIGINT AS linhas_inseridas
FROM r LEFT JOIN d ON r.arquivo = d.arquivo
"""

INGEST_NEW_ROWS_ONLY_SQL = f"""
SELECT DISTINCT {_CONTRACT} {_SHEET} AND ({_NOT_BLANK})
EXCEPT
SELECT {_CONTRACT} FROM f_avaliacao
"""

REQUIRED_SHEET_CHECK_SQL = f"""
SELECT arquivo, faltando, len(faltando) = 0 AS valido FROM (
  SELECT arquivo, list_filter([{', '.join(f"CASE WHEN bool_or(aba = '{s}') THEN NULL ELSE '{s}' END" for s in REQUIRED_SHEETS)}],
                              lambda x: x IS NOT NULL) AS faltando
  FROM carga_avaliacao GROUP BY arquivo)
"""

REQUIRED_COLUMN_CHECK_SQL = f"""
SELECT (ordinality)::INTEGER AS ordem, coluna,
       coluna IN (SELECT column_name FROM (DESCRIBE carga_avaliacao)) AS presente
FROM unnest([{', '.join("'" + c + "'" for c in _CONTRACT.split(', '))}]) WITH ORDINALITY AS u(coluna, ordinality)
"""

def _sheet_count_sql(table: str) -> str:
    names = STAR_SCHEMAS[table].fieldNames()
    return (f"SELECT '{table}' AS tabela, COUNT(*)::BIGINT AS linhas FROM (SELECT DISTINCT arquivo, {', '.join(names)} "
            f"FROM {landing_name(table)} WHERE aba = '{SHEET_OF_TABLE[table]}' AND ({' OR '.join(f'{c} IS NOT NULL' for c in names)}))")


INGEST_DIMENSION_SHEETS_SQL = " UNION ALL ".join(map(_sheet_count_sql, DIMENSION_TABLES))

LOAD_STAR_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabela, COUNT(*)::BIGINT AS linhas FROM {t}" for t in STAR_SCHEMAS)

UPLOAD_VOLUME_BY_FILE_SQL = """
SELECT arquivo, aba, COUNT(*)::BIGINT AS linhas FROM carga_avaliacao
WHERE lower(aba) LIKE '%avalia%' OR lower(aba) LIKE '%fato%' GROUP BY arquivo, aba
"""

LATE_UPLOAD_REPORT_SQL = """
WITH w AS (SELECT arquivo, MIN(carregado_em) AS primeiro,
             TRY_CAST(NULLIF(regexp_extract(lower(arquivo), 'respostas_(\\d+)', 1), '') AS BIGINT) AS numero,
             MAX(year(carregado_em) - ano)::INTEGER AS anos_atraso_max,
             COUNT(*) FILTER (WHERE year(carregado_em) - ano >= 2)::BIGINT AS respostas_antigas
           FROM carga_avaliacao GROUP BY arquivo)
SELECT a.arquivo, a.numero, a.primeiro,
       COALESCE(EXISTS (SELECT 1 FROM w b WHERE b.numero > a.numero AND b.primeiro < a.primeiro), FALSE)
         AS atrasado, a.anos_atraso_max, a.respostas_antigas
FROM w a
"""
