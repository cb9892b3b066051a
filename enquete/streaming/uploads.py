"""Upload rows read as a stream.

Landing files (one row per spreadsheet row, ``LANDING_SCHEMA``) arrive in a
landing folder in upload order. Every job keeps its progress and state in a
checkpoint folder, so a stopped job restarts where it left off: the file source
remembers the files it has read, the deduplication state remembers the rows it
has appended, and the sinks are exactly-once (the file sink's commit log, or
results appended under their micro-batch number, of which readers take the latest).

The upload stream is the only job that deduplicates. Its state is keyed by
workbook plus a SHA-256 digest of the nine contract values (length-prefixed,
nulls marked), a fixed 40-odd bytes per distinct row instead of the full answer
texts, and it has no watermark: a workbook read again months later must still
collapse onto its first reading. Per micro-batch the state costs work in
proportion to the batch, and the state itself grows with the distinct upload
rows, so large deployments should run with Spark's RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``), which keeps state on local
disk with checkpointed changelogs. The running composition and axis-score
streams read the upload stream's committed answer table as a stream, so their
only state is their aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from enquete.functions import round_half_even, strip_spaces, wide_score
from enquete.functions.times import utc_date
from enquete.functions.vocab import NEUTRAL, WIDE_NEGATIVE, WIDE_POSITIVE
from enquete.operators import joins
from enquete.operators.audit import is_answer_sheet
from enquete.plans import sql_terms
from enquete.operators.ingest import all_null, answer_sheet, late_workbooks, workbook_number
from enquete.sources.contracts import ANSWER_COLUMNS, ANSWER_SCHEMA, LANDING_SCHEMA
from enquete.sources.landing import lacking_columns, require_contract_of_files
from enquete.sources.star import Star


# Compressed bytes a micro-batch takes unless the caller limits its files. A batch's fixed
# cost is that of its state partitions, so many small files are read together.
BATCH_BYTES = 64 << 20


def _limited(reader: DataStreamReader, max_files: int | None) -> DataStreamReader:
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader.option("maxBytesPerTrigger", BATCH_BYTES)


# State partitions that the upload stream has at least, if there are as many shuffle partitions:
# its state grows, and so may the cluster.
GROWING_STATE_PARTITIONS = 24


@contextmanager
def _few_state_partitions(spark: SparkSession, least: int = 1) -> Iterator[None]:
    """Streams first started in here keep their state in as many partitions as there are cores, or ``least``.

    Never in more than there are shuffle partitions. Every micro-batch reads and commits the
    files of all state partitions, also of empty ones. A restarted stream keeps the number it has.
    """
    setting = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, min(int(usual), max(least, spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(setting, usual)


def read_upload_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None,
                       set_aside: bool = False, arrival: bool = False) -> DataFrame:
    """Landing rows of every file under ``landing_dir`` as a stream, declared schema.

    ``arrival`` adds ``__arrival``, by which rows of earlier files come first.

    Every file's columns are checked when it arrives. Without ``set_aside`` the stream fails
    naming the file and what it lacks, before it starts if the file is already there. With it,
    such files are left out whole; :func:`set_aside_stream` names them.
    """
    if not set_aside:
        require_contract_of_files(spark, landing_dir)
    reader = _limited(spark.readStream.schema(LANDING_SCHEMA).option("recursiveFileLookup", "true"), max_files_per_trigger)
    # The location is cut off before any state is kept.
    rows = reader.parquet(landing_dir).withColumn("__file", F.col("_metadata.file_path"))
    if arrival:
        at = F.unix_micros("_metadata.file_modification_time").cast("string")
        rows = rows.withColumn("__arrival", F.concat(F.lpad(at, 20, "0"), "__file"))
    rows = rows.withColumn("__lacking", lacking_columns(F.col("__file")))
    complete = F.size("__lacking") == 0
    if not set_aside:
        complete = F.when(complete, True).otherwise(F.raise_error(F.concat(
            F.lit("upload file "), "__file", F.lit(" lacks contract columns: "), F.array_join("__lacking", ", "))).cast("boolean"))
    return rows.where(complete).drop("__file", "__lacking")


def set_aside_stream(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                     available_now: bool = True) -> StreamingQuery:
    """Append every arriving file that lacks contract columns to ``table_dir``: file and faltando."""
    # Only the files' names are used, so their content isn't read.
    files = (spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
             .option("recursiveFileLookup", "true").load(landing_dir).select(F.col("_metadata.file_path").alias("file")))
    bad = files.withColumn("faltando", lacking_columns(F.col("file"))).where(F.size("faltando") > 0)
    writer = (bad.writeStream.format("parquet").option("path", table_dir).option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def row_digest(columns=ANSWER_COLUMNS) -> Column:
    """SHA-256 of the values, each length-prefixed and nulls marked, so tuples never alias."""
    parts = []
    for c in columns:
        text = F.col(c).cast("string")
        parts.append(F.when(F.col(c).isNull(), F.lit("N"))
                     .otherwise(F.concat(F.lit("V"), F.length(text).cast("string"), F.lit(":"), text)))
    return F.sha2(F.concat(*parts), 256)


def distinct_answer_rows(stream: DataFrame) -> DataFrame:
    """Answer-sheet rows, blank rows dropped, each (workbook, nine values) once over the stream.

    With a column ``__arrival``, the row of smallest arrival in the micro-batch that first has it stays.
    """
    keyed = answer_sheet(stream).where(~all_null()).withColumn("__digest", row_digest())
    keys = ["arquivo", "__digest"]
    if "__arrival" in keyed.columns:
        keyed = _earliest(keyed, keys).drop("__arrival")
    return keyed.dropDuplicates(keys).drop("__digest")


def _earliest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Of a micro-batch's rows with equal ``keys``, the one of smallest ``__arrival``.

    Streams can't be sorted, and deduplication keeps whichever row it meets first. Each
    task holds its share of one micro-batch.
    """
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            part = pa.Table.from_batches(held).sort_by("__arrival")
            numbered = part.select(keys).append_column("at", pa.array(range(part.num_rows), pa.int64()))
            first = numbered.group_by(keys).aggregate([("at", "min")])
            yield from part.take(first["at_min"]).to_batches()

    return rows.repartition(*keys).mapInArrow(pick, rows.schema)


# The upload stream's answer table: workbook plus the nine contract columns.
ANSWER_TABLE_SCHEMA = T.StructType([T.StructField("arquivo", T.StringType(), True)]
                                   + list(ANSWER_SCHEMA.fields))


def ingest_stream(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                  max_files_per_trigger: int | None = None, available_now: bool = True,
                  set_aside: bool = False, keep: tuple[str, ...] = ()) -> StreamingQuery:
    """Append each distinct (workbook, nine values) row once to the parquet table ``sink_dir``.

    ``keep`` names further landing columns to store, as they stand in the earliest file that has the row.

    ``set_aside`` says what happens to files without all contract columns, see
    :func:`read_upload_stream`.
    """
    rows = distinct_answer_rows(read_upload_stream(spark, landing_dir, max_files_per_trigger, set_aside, arrival=bool(keep)))
    writer = (rows.select("arquivo", *ANSWER_COLUMNS, *keep).writeStream.format("parquet")
              .option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    with _few_state_partitions(spark, GROWING_STATE_PARTITIONS):
        return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_answer_stream(spark: SparkSession, answers_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The upload stream's answer table as a stream: only files its commit log lists, each once."""
    return _limited(spark.readStream.schema(ANSWER_TABLE_SCHEMA), max_files_per_trigger).parquet(answers_dir)


# Column numbering the complete results a running-aggregate table holds, one per micro-batch.
RESULT_BATCH = "lote"


def _to_table(result: DataFrame, finish, table_dir: str, checkpoint_dir: str, available_now: bool,
              mode: str = "complete") -> StreamingQuery:
    """Run an aggregate, appending ``finish(batch)`` to ``table_dir`` each batch.

    Each micro-batch appends its result under its batch number (partition column
    ``lote``): all groups in mode ``complete``, changed ones in mode ``update``.
    Nothing written before is replaced. A batch replayed after a failure appends the
    same result under the same number, so :func:`read_running_result` (the latest
    number, rows distinct) is exact for complete results.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (finish(batch).withColumn(RESULT_BATCH, F.lit(batch_id).cast("long"))
         .write.mode("append").partitionBy(RESULT_BATCH).parquet(table_dir))

    writer = (result.writeStream.outputMode(mode).foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    with _few_state_partitions(result.sparkSession):
        return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_running_result(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest complete result a running-aggregate stream appended to ``table_dir``.

    Only the newest batch number's partition is read (the number comes from a
    column-free aggregate over the partition values).
    """
    table = spark.read.parquet(table_dir)
    latest = table.agg(F.max(RESULT_BATCH)).first()[0]
    return table.where(F.col(RESULT_BATCH) == F.lit(latest)).drop(RESULT_BATCH).distinct()


def _flag(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def composition_by_unit_stream(spark: SparkSession, answers_dir: str, table_dir: str,
                               checkpoint_dir: str, max_files_per_trigger: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Running composition per unit of the upload stream's answer table (``answers_dir``)."""
    rows = read_answer_stream(spark, answers_dir, max_files_per_trigger)
    t = strip_spaces("resposta")
    agg = rows.groupBy("sigla_lotacao").agg(
        F.count(F.lit(1)).alias("total"), _flag(t.isin(*WIDE_POSITIVE)).alias("concordo"),
        _flag(t.isin(*NEUTRAL)).alias("neutro"), _flag(t.isin(*WIDE_NEGATIVE)).alias("discordo"))
    return _to_table(agg, lambda b: b, table_dir, checkpoint_dir, available_now)


def axis_scores_stream(spark: SparkSession, star: Star, answers_dir: str, table_dir: str,
                       checkpoint_dir: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Running axis scores of the upload stream's answer table (question tables are static)."""
    rows = read_answer_stream(spark, answers_dir, max_files_per_trigger)
    scored = rows.select("id_pergunta", wide_score("resposta").alias("s")).where(
        F.col("s").isNotNull() & F.col("id_pergunta").isNotNull())
    joined = scored.join(joins.question_axis(star), "id_pergunta")
    agg = joined.groupBy("grupo_pergunta").agg(F.sum("s").cast("long").alias("soma"),
                                                F.count("s").alias("pontuadas"))

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(F.col("grupo_pergunta").alias("eixo"), "soma", "pontuadas",
                            round_half_even(F.col("soma") / F.col("pontuadas")).alias("score"))

    return _to_table(agg, finish, table_dir, checkpoint_dir, available_now)


def volume_by_day_stream(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Running upload volume per workbook, UTC day and kind of sheet; see :func:`read_volume_by_day`.

    Each batch appends only the counts and earliest upload times that it changed, so
    its work grows with the batch and not with the stream's past.
    """
    stream = read_upload_stream(spark, landing_dir, max_files_per_trigger)
    state = (stream.groupBy("arquivo", utc_date("carregado_em").alias("dia"),
                            F.coalesce(is_answer_sheet(), F.lit(False)).alias("de_respostas"))
             .agg(F.count(F.lit(1)).alias("n"), F.min("carregado_em").alias("primeiro")))
    return _to_table(state, lambda b: b, table_dir, checkpoint_dir, available_now, mode="update")


def read_volume_by_day(spark: SparkSession, table_dir: str) -> DataFrame:
    """Answer-sheet rows per UTC upload day with distinct workbooks and late rows.

    Counts only grow and earliest times only fall, so a group's latest state is its
    largest count and smallest time. Lateness is decided here, as a workbook that
    arrives late can make days long past late.
    """
    state = (spark.read.parquet(table_dir).groupBy("arquivo", "dia", "de_respostas")
             .agg(F.max("n").alias("n"), F.min("primeiro").alias("primeiro")))
    firsts = (state.groupBy("arquivo").agg(F.min("primeiro").alias("primeiro"))
              .withColumn("numero", workbook_number()))
    late = late_workbooks(firsts).select("arquivo", "atrasado")
    return state.where("de_respostas").join(late, "arquivo").groupBy("dia").agg(
        F.sum("n").cast("long").alias("linhas"), F.countDistinct("arquivo").alias("arquivos"),
        F.coalesce(F.sum(F.when(F.col("atrasado"), F.col("n"))), F.lit(0)).cast("long").alias("atrasadas"))


# ---------------------------------------------------------------- reference SQL
# Final states of the streaming jobs, written as batch queries over the whole
# upload table.

_CONTRACT = ", ".join(ANSWER_COLUMNS)
_NOT_BLANK = " OR ".join(f"{c} IS NOT NULL" for c in ANSWER_COLUMNS)
_DISTINCT_ROWS = (f"SELECT DISTINCT arquivo, {_CONTRACT} FROM carga_avaliacao "
                  f"WHERE aba = 'fAvaliacao' AND ({_NOT_BLANK})")

INGEST_UPLOAD_STREAM_SQL = _DISTINCT_ROWS


STREAM_COMPOSITION_BY_UNIT_SQL = f"""
SELECT sigla_lotacao, COUNT(*)::BIGINT AS total, {sql_terms.count_if(sql_terms.POSITIVE)} AS concordo,
       {sql_terms.count_if(sql_terms.NEUTRAL_CLASS)} AS neutro,
       {sql_terms.count_if(sql_terms.NEGATIVE)} AS discordo
FROM ({_DISTINCT_ROWS}) GROUP BY sigla_lotacao
"""

STREAM_AXIS_SCORES_UPLOADS_SQL = f"""
SELECT eixo, SUM(s)::BIGINT AS soma, COUNT(s)::BIGINT AS pontuadas,
       {sql_terms.rounded('SUM(s) / COUNT(s)')} AS score FROM (
  SELECT c.grupo_pergunta AS eixo, {sql_terms.wide('u.resposta')} AS s
  FROM ({_DISTINCT_ROWS}) u JOIN d_pergunta q ON u.id_pergunta = q.id_pergunta
  JOIN d_tipo_pergunta c ON q.tipo_pergunta = c.tipo_pergunta)
GROUP BY eixo HAVING COUNT(s) > 0
"""

STREAM_UPLOAD_VOLUME_BY_DAY_SQL = """
WITH w AS (SELECT arquivo, MIN(carregado_em) AS primeiro,
             TRY_CAST(NULLIF(regexp_extract(lower(arquivo), 'respostas_(\\d+)', 1), '') AS BIGINT) AS numero
           FROM carga_avaliacao GROUP BY arquivo),
l AS (SELECT a.arquivo, EXISTS (SELECT 1 FROM w b WHERE b.numero > a.numero AND b.primeiro < a.primeiro)
        AS atrasado FROM w a)
SELECT CAST(r.carregado_em AS DATE) AS dia, COUNT(*)::BIGINT AS linhas,
       COUNT(DISTINCT r.arquivo)::BIGINT AS arquivos,
       COUNT(*) FILTER (WHERE l.atrasado)::BIGINT AS atrasadas
FROM carga_avaliacao r JOIN l ON r.arquivo = l.arquivo
WHERE lower(r.aba) LIKE '%avalia%' OR lower(r.aba) LIKE '%fato%'
GROUP BY CAST(r.carregado_em AS DATE)
"""
