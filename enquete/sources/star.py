"""Open the stored star schema with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from enquete.sources.contracts import STAR_SCHEMAS, ContractError

# Largest estimated size of a table that is broadcast.
BROADCAST_MAX_BYTES = 64 << 20


def table_path(root: str, name: str) -> str:
    """Location of a stored table under a dataset root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table, checking its columns against the contract."""
    return conform(spark.read.parquet(table_path(root, name)), name)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Apply a table's declared schema to a read, failing on missing columns.

    The file's own schema is read first so that a missing column fails with its
    name instead of silently becoming a null column; the declared types are
    then applied by selection (a no-op cast when the file already has them).
    """
    schema = STAR_SCHEMAS[name]
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ContractError(f"table {name} lacks columns: {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _row_bytes(df: DataFrame) -> int:
    """Estimated bytes of one row: 16 per fixed-size value, 64 per other value."""
    return sum(16 if isinstance(f.dataType, (T.NumericType, T.BooleanType, T.DatetimeType)) else 64
               for f in df.schema.fields)


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``df`` is small enough to broadcast, counting no more rows than that takes."""
    most = max_rows or BROADCAST_MAX_BYTES // max(_row_bytes(df), 1)
    return df.limit(most + 1).count() <= most


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` hinted for broadcast when it is small enough, else as it is.

    For key sets derived from dimensions (a selection's discipline codes, an
    upload's forms): without table statistics Spark estimates a join's output as
    the product of its inputs, so such sets are never broadcast by plan and the
    answers they filter would be shuffled first. The bound is in bytes unless
    ``max_rows`` is given. The check runs a job that reads no more rows than the bound.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


@dataclass
class Star:
    """The six survey tables as DataFrames.

    They are joined without hints: Spark knows the size of stored tables and broadcasts
    those below ``spark.sql.autoBroadcastJoinThreshold``.
    """

    spark: SparkSession
    tables: dict[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    @property
    def fact(self) -> DataFrame:
        return self.tables["f_avaliacao"]


def load_star(spark: SparkSession, root: str, names=None) -> Star:
    """Open the stored tables under ``root`` (``root/<table>.parquet``).

    Fails naming every absent table, then naming a table's missing columns.
    """
    names = tuple(names or STAR_SCHEMAS)
    raw, absent = {}, []
    for n in names:
        try:
            raw[n] = spark.read.parquet(table_path(root, n))
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            absent.append(n)
    if absent:
        raise ContractError(f"missing tables: {', '.join(absent)}")
    return Star(spark, {n: conform(df, n) for n, df in raw.items()})
