"""Whole workbooks: six sheets that are stored together, and dimensions kept up to date.

A workbook's sheet is its rows under the sheet's exact name. Sheets arrive as one landing
table for each stored table, every row with its workbook (``arquivo``), sheet (``aba``)
and upload time (``carregado_em``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enquete.operators.ingest import all_null
from enquete.operators.ordering import fixed
from enquete.sources.contracts import ANSWER_COLUMNS, REQUIRED_SHEETS, SHEET_OF_TABLE, STAR_SCHEMAS, ContractError
from enquete.sources.star import bounded_broadcast


def require_columns(sheets: dict[str, DataFrame]) -> None:
    """Fail naming every column that the sheets lack, by table."""
    lacking = {t: [c for c in ("arquivo", "aba", *STAR_SCHEMAS[t].fieldNames()) if c not in rows.columns]
               for t, rows in sheets.items()}
    if any(lacking.values()):
        raise ContractError("; ".join(f"sheet {SHEET_OF_TABLE[t]} lacks columns: {', '.join(c)}" for t, c in lacking.items() if c))


def check_workbooks(sheets: dict[str, DataFrame]) -> DataFrame:
    """Every workbook with the required sheets that it lacks: arquivo, aceito and faltando."""
    found = reduce(DataFrame.unionByName, [
        rows.select("arquivo", F.when(F.col("aba") == SHEET_OF_TABLE[t], SHEET_OF_TABLE[t]).alias("aba")).distinct()
        for t, rows in sheets.items()])
    present = found.groupBy("arquivo").agg(F.collect_set("aba").alias("present"))  # six at most
    lacking = F.array_except(F.array(*map(F.lit, REQUIRED_SHEETS)), "present")
    return present.select("arquivo", (F.size(lacking) == 0).alias("aceito"), lacking.alias("faltando"))


def sheet_rows(rows: DataFrame, table: str, workbooks: DataFrame) -> DataFrame:
    """Distinct rows of a table's sheet in each of ``workbooks``, blank ones dropped, with their workbook."""
    fields = STAR_SCHEMAS[table].fields
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in fields]
    sheet = rows.where(F.col("aba") == SHEET_OF_TABLE[table]).join(workbooks, "arquivo", "left_semi").select("arquivo", *columns)
    return sheet.where(~all_null([f.name for f in fields])).distinct()


def accepted_rows(sheets: dict[str, DataFrame], checked: DataFrame) -> dict[str, DataFrame]:
    """The rows that complete workbooks add to each table."""
    complete = bounded_broadcast(checked.where("aceito").select("arquivo"))
    return {t: sheet_rows(rows, t, complete) for t, rows in sheets.items()}


def newest_rows(rows: DataFrame, table: str) -> DataFrame:
    """Distinct uploaded rows of each key, from the workbook that brought the key last.

    Of workbooks with the same upload time the greatest name counts. The table's first
    column is its key; rows without one are left out.
    """
    names = STAR_SCHEMAS[table].fieldNames()
    keyed = rows.where((F.col("aba") == SHEET_OF_TABLE[table]) & F.col(names[0]).isNotNull())
    last = keyed.groupBy(names[0]).agg(F.max(F.struct("carregado_em", "arquivo")).alias("last")).select(names[0], "last.arquivo")
    return keyed.join(last, [names[0], "arquivo"], "left_semi").select(*names).distinct()


def merge_rows(stored: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Stored rows of keys that weren't uploaded, and all uploaded rows. The first column is the key."""
    key = uploaded.columns[0]
    return stored.join(uploaded.select(key).distinct(), key, "left_anti").unionByName(uploaded)


def merge_report(stored: DataFrame, uploaded: DataFrame, table: str) -> DataFrame:
    """What a merge does to every key: tabela, chave, linhas and origem.

    ``linhas`` is the key's rows after the merge; ``origem`` is 'mantida' (not uploaded),
    'nova' (not stored before), 'igual' (the same distinct rows) or 'alterada'. Rows
    without a key stay and aren't reported.
    """
    names = uploaded.columns
    tagged = stored.select(*names, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        uploaded.select(*names, F.lit(0).alias("old"), F.lit(1).alias("new")))
    by_row = tagged.where(F.col(names[0]).isNotNull()).groupBy(*names).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    by_key = by_row.groupBy(names[0]).agg(F.sum("old").alias("old"), F.sum("new").alias("new"),
                                          F.bool_and((F.col("old") > 0) == (F.col("new") > 0)).alias("same"))
    origin = (F.when(F.col("new") == 0, "mantida").when(F.col("old") == 0, "nova")
              .when(F.col("same"), "igual").otherwise("alterada"))
    return by_key.select(F.lit(table).alias("tabela"), F.col(names[0]).cast("string").alias("chave"),
                         F.when(F.col("new") > 0, F.col("new")).otherwise(F.col("old")).alias("linhas"), origin.alias("origem"))


def dimension_versions(stored: DataFrame, rows: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Every state that a table's keys had over the uploads: one row per version, and the versions' rows.

    The stored rows of a key are its first version. A workbook's rows of a key, in order of
    upload time and then name, make the next one if they differ from those before. Versions
    have the key, ``versao``, ``desde`` (null for stored rows), ``ate`` (null for the last)
    and ``linhas``. Rows are compared by 128 bits of digest, so that no key's rows are
    gathered.
    """
    names = STAR_SCHEMAS[table].fieldNames()
    key = names[0]
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in STAR_SCHEMAS[table].fields]
    uploaded = rows.where(F.col("aba") == SHEET_OF_TABLE[table]).select("arquivo", "carregado_em", *typed)
    before = stored.select(F.lit(None).cast("string").alias("arquivo"), F.lit(None).cast("timestamp").alias("carregado_em"), *names)
    states = fixed(uploaded.unionByName(before).where(F.col(key).isNotNull())
                   .groupBy("arquivo", *names).agg(F.max("carregado_em").alias("at")))
    blanks = [F.col(c).isNull() for c in names]
    delivered = states.groupBy(key, "arquivo").agg(
        F.max("at").alias("desde"), F.count(F.lit(1)).alias("linhas"),
        F.bit_xor(F.xxhash64(*names, *blanks)).alias("a"), F.bit_xor(F.xxhash64(F.lit(1), *blanks, *names)).alias("b"))
    order = Window.partitionBy(key).orderBy(F.col("arquivo").isNotNull(), "desde", "arquivo")
    content = F.struct("linhas", "a", "b")
    versions = fixed(delivered.withColumn("changed", ~content.eqNullSafe(F.lag(content).over(order))).where("changed").select(
        key, "arquivo", F.row_number().over(order).alias("versao"), "desde", F.lead("desde").over(order).alias("ate"), "linhas"))
    periods = versions.select(F.col(key).alias("_key"), F.col("arquivo").alias("_file"), "versao", "desde", "ate")
    history = states.join(periods, (F.col(key) == F.col("_key")) & F.col("arquivo").eqNullSafe(F.col("_file")))
    return versions.drop("arquivo"), history.select(*names, "versao", "desde", "ate")


def repair_answers(answers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Answers without repeated rows, and what was removed per survey year.

    Only a 64-bit digest of every row is shuffled. Rows whose digest occurs once stay where
    they are; the few others are compared in full.
    """
    digest = F.xxhash64(*ANSWER_COLUMNS)
    repeated = bounded_broadcast(fixed(answers.groupBy(digest.alias("digest")).count().where("count > 1").select("digest")))
    marked = answers.select(*ANSWER_COLUMNS, digest.alias("digest"))
    groups = fixed(marked.join(repeated, "digest", "left_semi").groupBy(*ANSWER_COLUMNS).agg(F.count(F.lit(1)).alias("n")))
    kept = marked.join(repeated, "digest", "left_anti").select(*ANSWER_COLUMNS).unionByName(groups.select(*ANSWER_COLUMNS))

    removed = groups.where("n > 1").groupBy(F.col("ano").alias("year")).agg(
        F.sum(F.col("n") - 1).alias("removed"), F.countDistinct("id_pesquisa").alias("forms"))
    years = answers.groupBy("ano").agg(F.count(F.lit(1)).alias("linhas_antes"))
    gone = F.coalesce("removed", F.lit(0))
    report = years.join(F.broadcast(removed), F.col("ano").eqNullSafe(F.col("year")), "left").select(
        "ano", "linhas_antes", gone.alias("linhas_removidas"), (F.col("linhas_antes") - gone).alias("linhas_depois"),
        F.coalesce("forms", F.lit(0)).alias("formularios_afetados"))
    return kept, report
