"""Upload ingestion: contract checks, cleaning, per-workbook dedup and append.

A landing DataFrame holds one row per spreadsheet row of an uploaded workbook
(``arquivo``, ``aba``, ``linha``, ``carregado_em``, the nine contract columns
and extras). The answer sheet of a workbook is the sheet named exactly
``fAvaliacao``. Cleaning keeps the contract columns in contract order, drops
rows whose nine values are all null, and drops exact repeats inside a workbook
(nulls equal, text exact); equal rows of different workbooks both stay.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from enquete.functions.times import utc_date
from enquete.operators.ordering import fixed, min_before
from enquete.sources.contracts import (
    ANSWER_COLUMNS, ANSWER_SHEET, REQUIRED_SHEETS, STAR_SCHEMAS, ContractError,
)
from enquete.sources.landing import missing_contract_columns, require_contract
from enquete.sources.star import bounded_broadcast

LOG = logging.getLogger(__name__)


def all_null(columns=ANSWER_COLUMNS) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNull() for c in columns])


def answer_sheet(landing: DataFrame) -> DataFrame:
    """Rows of the answer sheet (sheet name exactly 'fAvaliacao')."""
    return landing.where(F.col("aba") == F.lit(ANSWER_SHEET))


def clean(landing: DataFrame, keep=()) -> DataFrame:
    """Answer-sheet rows projected to ``keep`` plus the contract columns, blank rows dropped."""
    require_contract(landing)
    return answer_sheet(landing).select(*keep, *ANSWER_COLUMNS).where(~all_null())


def dedup_per_workbook(landing: DataFrame) -> DataFrame:
    """Cleaned rows with arquivo, one per distinct (arquivo, nine values)."""
    return clean(landing, keep=("arquivo",)).dropDuplicates(["arquivo", *ANSWER_COLUMNS])


def distinct_upload_rows(landing: DataFrame) -> DataFrame:
    """Distinct answer-sheet rows per workbook, blank ones included, with how often each stands there."""
    require_contract(landing)
    return (answer_sheet(landing).groupBy("arquivo", *ANSWER_COLUMNS)
            .agg(F.count(F.lit(1)).alias("n")))


def upload_report(tuples: DataFrame) -> DataFrame:
    """Per workbook with answer-sheet rows: read, blank, repeated and inserted rows.

    ``tuples`` comes from :func:`distinct_upload_rows`. Both aggregations combine
    map-side, so a workbook holding a third of all rows is not gathered into one task.
    """
    blank = all_null()
    per_file = tuples.groupBy("arquivo").agg(
        F.sum("n").cast("long").alias("linhas_lidas"),
        F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).cast("long").alias("linhas_vazias"),
        F.count(F.when(~blank, 1)).cast("long").alias("linhas_inseridas"))
    return per_file.select(
        "arquivo", "linhas_lidas", "linhas_vazias",
        (F.col("linhas_lidas") - F.col("linhas_vazias") - F.col("linhas_inseridas")).alias("linhas_repetidas"),
        "linhas_inseridas")


def new_rows(landing: DataFrame, stored: DataFrame) -> DataFrame:
    """Cleaned upload tuples (distinct over the whole upload) not already stored.

    Stored rows are first narrowed to the survey forms the upload mentions
    (a semi join on ``id_pesquisa``, nulls equal) and made distinct,
    which collapses a tuple stored many times map-side, so the full-tuple
    null-safe anti join only shuffles distinct stored rows that could match.
    """
    batch = clean(landing).dropDuplicates(list(ANSWER_COLUMNS))
    forms = bounded_broadcast(answer_sheet(landing).select(F.col("id_pesquisa").alias("form")).distinct())
    candidates = stored.select(*ANSWER_COLUMNS).join(
        forms, F.col("id_pesquisa").eqNullSafe(F.col("form")), "left_semi").dropDuplicates()
    cond = [batch[c].eqNullSafe(candidates[c]) for c in ANSWER_COLUMNS]
    return batch.join(candidates, cond, "left_anti")


def required_sheets(landing: DataFrame) -> DataFrame:
    """Per workbook, the required sheets it lacks (in contract order) and validity."""
    has = [F.max(F.col("aba") == F.lit(s)).alias(f"__has_{i}") for i, s in enumerate(REQUIRED_SHEETS)]
    per_file = landing.groupBy("arquivo").agg(*has)
    lacking = F.array(*[F.when(~F.col(f"__has_{i}"), F.lit(s)) for i, s in enumerate(REQUIRED_SHEETS)])
    faltando = F.filter(lacking, lambda x: x.isNotNull())
    return per_file.select("arquivo", faltando.alias("faltando")).withColumn(
        "valido", F.size("faltando") == 0)


def required_columns(landing: DataFrame) -> DataFrame:
    """One row per contract column: its order, name and presence in the landing schema."""
    missing = set(missing_contract_columns(landing))
    rows = [(i + 1, c, c not in missing) for i, c in enumerate(ANSWER_COLUMNS)]
    return landing.sparkSession.createDataFrame(rows, "ordem int, coluna string, presente boolean")


def workbook_number() -> Column:
    """Digits after 'respostas_' in the workbook name (case-insensitive), null if none or too long."""
    digits = F.regexp_extract(F.lower(F.col("arquivo")), r"respostas_(\d+)", 1)
    return F.when(digits != "", digits.try_cast("long"))


def late_workbooks(firsts: DataFrame) -> DataFrame:
    """Flag workbooks whose first upload is later than that of a higher-numbered workbook.

    ``firsts`` has one row per workbook (arquivo, numero, primeiro). The earliest
    first upload among strictly higher numbers is a running minimum over one
    row per distinct number in descending order, computed by a distributed
    global sort (see :mod:`enquete.operators.ordering`).
    """
    per_number = firsts.where(F.col("numero").isNotNull()).groupBy("numero").agg(
        F.min("primeiro").alias("__first"))
    higher = min_before(per_number, [F.col("numero").desc()], "__first", "__higher").drop("__first")
    joined = firsts.join(higher, "numero", "left")
    late = F.coalesce(F.col("__higher") < F.col("primeiro"), F.lit(False))
    return joined.withColumn("atrasado", late).drop("__higher")


def late_upload_report(landing: DataFrame) -> DataFrame:
    """Per workbook: number, first upload, lateness and answers loaded years after their survey.

    The per-workbook table is fixed once (see :func:`enquete.operators.ordering.fixed`),
    so the global sort of workbook numbers and the final join both read it instead
    of scanning the uploads twice.
    """
    lag = F.year(utc_date("carregado_em")) - F.col("ano")
    per_file = landing.groupBy("arquivo").agg(
        F.min("carregado_em").alias("primeiro"),
        F.max(F.when(F.col("ano").isNotNull(), lag)).cast("int").alias("anos_atraso_max"),
        F.count(F.when(lag >= 2, 1)).cast("long").alias("respostas_antigas"))
    firsts = fixed(per_file.withColumn("numero", workbook_number()))
    return late_workbooks(firsts).select("arquivo", "numero", "primeiro", "atrasado",
                                         "anos_atraso_max", "respostas_antigas")


def append_answers(answers: DataFrame, store_path: str) -> None:
    """Append contract-ordered answer rows to the answer table at ``store_path`` by name."""
    answers.select(*ANSWER_COLUMNS).write.mode("append").parquet(store_path)


def ingest_upload(landing: DataFrame, store_path: str) -> DataFrame:
    """The whole upload job; returns the per-workbook report and logs the total.

    Fails naming every missing contract column before anything is written,
    skips the write when no row survives cleaning, and appends the cleaned,
    per-workbook deduplicated rows to the answer table. The uploads are read and
    shuffled once; what is appended and what is reported both come from that
    result. The write commits through Spark's output committer, so a lost executor
    re-runs its tasks without leaving partial files behind.
    """
    tuples = fixed(distinct_upload_rows(landing))
    rows = tuples.where(~all_null())
    total = 0
    if not rows.isEmpty():
        written = Observation("appended_answers")
        append_answers(rows.observe(written, F.count(F.lit(1)).alias("n")), store_path)
        total = written.get["n"]
    LOG.info("%d answer rows appended to %s", total, store_path)
    return upload_report(tuples)


def ingest_sheets(sheets: dict[str, DataFrame], root: str, contracts: dict, dedup: bool = True,
                  workbook: str = "arquivo") -> DataFrame:
    """Append every contract table of uploaded workbooks (table name → sheet rows) under ``root``.

    ``contracts`` maps table name to its column list, in contract order. Fails
    naming all missing tables, then at the first table (in contract order)
    lacking columns, before anything is written; extra tables and columns are
    ignored. Each table is projected (declared types for stored tables), rows
    whose contract values are all null are dropped, exact repeats are dropped
    inside each workbook when the sheet rows carry a ``workbook`` column (else
    inside the whole batch), and the rest is appended by column name when rows
    remain. The appended rows are counted while they are written. Returns
    (tabela, linhas) per table.
    """
    absent = [t for t in contracts if t not in sheets]
    if absent:
        raise ContractError(f"missing sheets: {', '.join(absent)}")
    for table, cols in contracts.items():
        lacking = [c for c in cols if c not in sheets[table].columns]
        if lacking:
            raise ContractError(f"sheet {table} lacks columns: {', '.join(lacking)}")
    counts = []
    spark = next(iter(sheets.values())).sparkSession
    for table, cols in contracts.items():
        sheet = sheets[table]
        declared = {f.name: f.dataType for f in STAR_SCHEMAS[table].fields} if table in STAR_SCHEMAS else {}
        typed = [F.col(c).cast(declared[c]).alias(c) if c in declared else F.col(c) for c in cols]
        by = [workbook] if workbook in sheet.columns else []
        rows = sheet.select(*by, *typed).where(~all_null(cols))
        if dedup:
            rows = rows.dropDuplicates([*by, *cols])
        rows = rows.select(*cols)
        if rows.isEmpty():
            counts.append((table, 0))
            continue
        written = Observation(f"appended_{table}")
        (rows.observe(written, F.count(F.lit(1)).alias("n"))
         .write.mode("append").parquet(f"{root.rstrip('/')}/{table}.parquet"))
        counts.append((table, written.get["n"]))
    return spark.createDataFrame(counts, "tabela string, linhas bigint")
