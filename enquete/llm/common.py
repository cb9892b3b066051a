"""Helpers the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enquete.sources.shared import shared_dir

# Separators of ASCII text: blank, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = r"[\x20\x09-\x0D]+"


def whole(text: str | Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later uses read the files, so a lost executor costs no earlier work.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def join_groups(rows: DataFrame, groups: DataFrame, key: str, spread_by: list[str],
                extra: Column | None = None, salts: int = 32) -> DataFrame:
    """Left join of ``groups`` to ``rows`` by ``key``, each key's rows dealt over ``salts`` tasks.

    One key may hold a large share of all rows, while ``groups`` has few rows for it.
    Those are repeated once per salt, so no task gets more than its part of a key.
    Spark estimates their size without the repeats, so they are merged by key and never
    broadcast. ``extra`` is a further condition for a match.
    """
    salt = F.pmod(F.xxhash64(*spread_by), F.lit(salts)).cast("int")
    dealt = groups.withColumnRenamed(key, "_key").withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    same = (F.col(key) == F.col("_key")) & (F.col("_salt") == F.col("_part"))
    return (rows.withColumn("_salt", salt).join(dealt.hint("merge"), same if extra is None else same & extra, "left")
            .drop("_salt", "_key", "_part"))
