"""Uploaded workbooks as landing rows.

Each row is one spreadsheet row of an uploaded workbook: origin columns
(``arquivo``, ``aba``, ``linha``, ``carregado_em``), the nine answer-contract
columns and any extra columns. Landing data is read with the declared schema,
never inferred.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyarrow import parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enquete.sources.contracts import ANSWER_COLUMNS, LANDING_SCHEMA, ContractError
from enquete.sources.star import table_path

# Tasks carry the functions of this module, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LANDING_TABLE = "carga_avaliacao"

# Where pyarrow can't open a store, Spark hands over this much of each file's end.
TAIL_BYTES = 4 << 20


def landing_path(root: str) -> str:
    return table_path(root, LANDING_TABLE)


def _footer(size: int, read) -> pq.FileMetaData | None:
    """A Parquet file's footer, None if it is damaged. ``read(n, at)`` gives ``n`` bytes from ``at``.

    Errors of the store itself are raised, so that Spark tries the task again.
    """
    end = read(8, size - 8) if size >= 12 else b""
    length = int.from_bytes(end[:4], "little")
    if end[4:] != b"PAR1" or length > size - 12:
        return None
    footer = read(length, size - 8 - length)
    try:
        return pq.read_metadata(pa.BufferReader(b"PAR1" + footer + end))
    except (pa.ArrowException, OSError):
        return None


def _open_footer(uri: str) -> pq.FileMetaData | None:
    store, path = fs.FileSystem.from_uri(uri)
    with store.open_input_file(path) as f:
        return _footer(f.size(), lambda n, at: f.read_at(n, at))


def _opens(uri: str) -> bool:
    try:
        fs.FileSystem.from_uri(uri)
    except (pa.ArrowException, OSError, ValueError):
        return False
    return True


def upload_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file at ``path``: file, columns and n_rows, both null if its footer is damaged.

    Tasks read the footers; the folder's own schema comes from one file and says nothing
    about the others.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    file = F.col("_metadata.file_path").alias("file")
    direct = _opens(path if "://" in path or path.startswith("file:") else f"file://{path}")
    listed = found.select(file) if direct else found.select(
        file, "length", F.substring("content", -TAIL_BYTES, TAIL_BYTES).alias("tail"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if "tail" in rows:
                footers = [_footer(len(t), lambda n, at, t=t: t[at:at + n]) for t in rows["tail"]]
            else:
                footers = [_open_footer(f) for f in rows["file"]]
            yield pd.DataFrame({"file": rows["file"], "columns": [f and f.schema.to_arrow_schema().names for f in footers],
                                "n_rows": pd.array([f and f.num_rows for f in footers], dtype="Int64")})

    return listed.mapInPandas(read, "file string, columns array<string>, n_rows bigint")


def lacking_columns(file: Column) -> Column:
    """The contract columns that a landing file lacks, in contract order, for the file's location.

    Each task opens a file once. Null for a file with a damaged footer.
    """
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, list[str] | None] = {}
        for files in batches:
            for f in files.unique():
                if f not in known:
                    footer = _open_footer(f)
                    known[f] = footer and [c for c in ANSWER_COLUMNS if c not in footer.schema.to_arrow_schema().names]
            yield files.map(known)

    return F.pandas_udf(read, "array<string>")(file)


def _layouts(spark: SparkSession, path: str) -> list[set[str]]:
    """The different sets of columns that files at ``path`` have. Fails naming every damaged file."""
    layouts = upload_files(spark, path).groupBy("columns").agg(F.sort_array(F.collect_list(
        F.when(F.col("columns").isNull(), F.col("file")))).alias("damaged")).collect()
    damaged = [f for r in layouts for f in r["damaged"]]
    if damaged:
        raise ContractError(f"unreadable upload files: {', '.join(damaged)}")
    return [set(r["columns"]) for r in layouts]


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Landing rows at ``path`` with the columns that all of its files have.

    A column that one file lacks is left out, so that contract checks name it
    instead of reading nulls. Fails naming every file whose footer is damaged.
    :func:`readable_volume` goes on past damaged files.
    """
    declared = spark.read.schema(LANDING_SCHEMA).option("recursiveFileLookup", "true").parquet(path)
    if len(declared.inputFiles()) == 1:  # the folder's schema is the file's
        try:
            return spark.read.parquet(path)
        except Exception:
            _layouts(spark, path)
            raise
    layouts = _layouts(spark, path)
    rows = spark.read.parquet(path)
    shared = set.intersection(*layouts) if layouts else set(rows.columns)
    return rows.select(*[c for c in rows.columns if c in shared])


def readable_volume(spark: SparkSession, path: str, counted: Column) -> DataFrame:
    """Every upload file at ``path`` with whether all of it can be read: file, legivel and linhas.

    ``linhas`` counts the rows for which ``counted`` holds, null for a damaged file. Files
    with a damaged footer, or a part that doesn't fit its checksum or can't be unpacked,
    are named and don't stop the others. Spark gives the rows before the damage too; so a
    file is sound only if as many rows come as its footer says.
    """
    rows = (spark.read.schema(LANDING_SCHEMA).option("recursiveFileLookup", "true").option("ignoreCorruptFiles", "true")
            .option("parquet.page.verify-checksum.enabled", "true").parquet(path))
    # Any digest will do; it makes Spark read every column, not only those that ``counted`` needs.
    complete = F.xxhash64(*rows.columns) >= -(1 << 63)
    read = rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count_if(complete).alias("n_read"), F.count_if(counted).alias("n_counted"))
    sound = F.coalesce(F.col("n_rows") == F.coalesce("n_read", F.lit(0)), F.lit(False))
    return upload_files(spark, path).join(read, "file", "left").select(
        "file", sound.alias("legivel"), F.when(sound, F.coalesce("n_counted", F.lit(0))).alias("linhas"))


def missing_contract_columns(df: DataFrame) -> list[str]:
    """Contract columns of the answer sheet absent from ``df`` (exact, case-sensitive names)."""
    present = set(df.columns)
    return [c for c in ANSWER_COLUMNS if c not in present]


def require_contract(df: DataFrame) -> None:
    """Fail naming every missing contract column, before anything is read or written."""
    missing = missing_contract_columns(df)
    if missing:
        raise ContractError(f"answer sheet lacks contract columns: {', '.join(missing)}")


def require_contract_of_files(spark: SparkSession, path: str) -> None:
    """Fail naming every contract column that a file at ``path`` lacks."""
    layouts = _layouts(spark, path)
    lacking = [c for c in ANSWER_COLUMNS if any(c not in columns for columns in layouts)]
    if lacking:
        raise ContractError(f"upload files lack contract columns: {', '.join(lacking)}")


def conform_landing(df: DataFrame) -> DataFrame:
    """Landing rows with the declared types; columns outside the schema are kept as they are."""
    declared = {f.name: f.dataType for f in LANDING_SCHEMA.fields}
    return df.select(*[F.col(c).cast(declared[c]).alias(c) if c in declared else F.col(c)
                       for c in df.columns])
