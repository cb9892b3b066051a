"""Positions and running minima in a global order, without gathering rows in one task.

A window with an ``orderBy`` and no ``partitionBy`` moves every row to a single
task. Here the rows are instead sorted by a range-partitioned global sort and
tagged with ``monotonically_increasing_id`` (partition index in the upper 31
bits, row index inside the partition in the lower 33), and the tagged rows are
checkpointed to the shared folder so the tags stay fixed when tasks re-run.
Without a shared folder the tagged rows are cached instead: every use then reads
one cached copy built from a single range partitioning, and a lost cached block
is recomputed from those same partition bounds and sorted by the same total
order, so its tags come out the same.
A table with one row per sort partition then carries each partition's offset
(or running minimum); it is as small as the number of partitions and is
broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enquete.sources.shared import has_shared_dir, shared_dir

_PART, _IDX, _ID = "__part", "__idx", "__id"
_ROW_BITS = 33


def fixed(df: DataFrame, checkpoint: bool | None = None) -> DataFrame:
    """``df`` computed once for every later use: checkpointed to the shared folder when
    one is configured (or ``checkpoint`` is true), else cached."""
    spark = df.sparkSession
    if checkpoint is None:
        checkpoint = has_shared_dir(spark)
    if checkpoint:
        shared_dir(spark)
        return df.checkpoint()
    return df.persist()


def _in_order(df: DataFrame, order: list[Column], checkpoint: bool | None = None) -> DataFrame:
    """``df`` globally sorted by ``order`` with (partition, index-in-partition) tags, fixed.

    The tags are fixed by a checkpoint to the shared folder when one is
    configured (or ``checkpoint`` is true), else by caching.
    """
    tagged = fixed(df.orderBy(*order).withColumn(_ID, F.monotonically_increasing_id()), checkpoint)
    return tagged.select(*[F.col(c) for c in df.columns],
                         F.shiftright(F.col(_ID), _ROW_BITS).alias(_PART),
                         F.col(_ID).bitwiseAND(F.lit((1 << _ROW_BITS) - 1)).alias(_IDX))


def _per_partition(tagged: DataFrame, agg: Column, name: str, running) -> DataFrame:
    """One row per sort partition: ``running`` of ``agg`` over the partitions before it.

    The window runs over as many rows as the sort has partitions.
    """
    parts = tagged.groupBy(_PART).agg(agg.alias("__v"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(parts.select(_PART, running(F.col("__v")).over(before).alias(name)))


def number_rows(df: DataFrame, order: list[Column], name: str = "posicao", start: int = 1,
                checkpoint: bool | None = None) -> DataFrame:
    """``df`` with ``name`` = start, start + 1, ... in ``order`` (ties in any fixed order)."""
    tagged = _in_order(df, order, checkpoint)
    offsets = _per_partition(tagged, F.count(F.lit(1)), "__offset", F.sum)
    position = F.coalesce(F.col("__offset"), F.lit(0)) + F.col(_IDX) + F.lit(start)
    return tagged.join(offsets, _PART).select(*df.columns, position.cast("int").alias(name))


def min_before(df: DataFrame, order: list[Column], value: str, name: str,
               checkpoint: bool | None = None) -> DataFrame:
    """``df`` with ``name`` = the smallest ``value`` over rows strictly earlier in ``order``.

    Null when no earlier row has a value. Rows must be totally ordered by
    ``order`` for "earlier" to be well defined. Inside a sort partition the
    minimum is a window over that partition's rows, which one task already holds.
    """
    tagged = _in_order(df, order, checkpoint)
    earlier_parts = _per_partition(tagged, F.min(value), "__before", F.min)
    inside = Window.partitionBy(_PART).orderBy(_IDX).rowsBetween(Window.unboundedPreceding, -1)
    within = tagged.withColumn("__within", F.min(value).over(inside))
    return within.join(earlier_parts, _PART).select(
        *df.columns, F.least(F.col("__within"), F.col("__before")).alias(name))
