"""Exact duplicates by progressive refinement: length, prefix hash, full hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enquete.llm.common import ASCII_SPACE, join_groups, settled, whole


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 prefix_chars: int = 256, buckets: int = 1 << 17,
                 hash_all: bool = False) -> DataFrame:
    """One row per document with the copy that stays of its group of equal texts.

    Texts are equal when they differ in ASCII white space only. A first pass groups
    texts by length and hash of their first ``prefix_chars`` characters. Groups of
    one are settled there. The others mark one of ``buckets`` buckets, a table whose
    size is bounded by that number and which is broadcast, and the second pass
    hashes the full content of marked texts alone. No text is shuffled.

    Of equal texts, the longest original stays, then the smallest id. Null texts
    count as empty, and all empty texts are one group. Rows that repeat an id get
    the same answer each. ``hash_all`` also hashes the texts that have no equal, for
    callers that store digests; without it their ``content_hash`` is null.

    Returns doc_id, keep_id, group_size, kept, content_hash.
    """
    content = F.regexp_replace(whole(text_col), ASCII_SPACE, "")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.length(whole(text_col)).alias("n_chars"),
                       content.alias("content"))
    rows = rows.select("*", F.length("content").alias("size"),
                       F.xxhash64(F.substring("content", 1, prefix_chars)).alias("prefix"))
    bucket = F.pmod(F.xxhash64("size", "prefix"), F.lit(buckets)).cast("int").alias("bucket")
    marked = (rows.groupBy("size", "prefix").count().where("count > 1")
              .select(bucket).distinct().withColumn("marked", F.lit(True)))

    read_fully = F.lit(True) if hash_all else F.col("marked").isNotNull()
    hashed = settled(
        rows.select("doc_id", "n_chars", "content", bucket)
        .join(F.broadcast(marked), "bucket", "left")
        .select("doc_id", "n_chars", "marked",
                F.when(read_fully, F.sha2("content", 256)).alias("content_hash")))

    best = F.min(F.struct((-F.col("n_chars")).alias("longest"), "doc_id"))["doc_id"]
    groups = (hashed.where("marked").groupBy("content_hash")
              .agg(best.alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1"))
    grouped = join_groups(hashed.where("marked"), groups, "content_hash", ["doc_id"])
    alone = hashed.where("marked is null").select(
        "*", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    return grouped.unionByName(alone, allowMissingColumns=True).select(
        "doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id"))
        .otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "content_hash")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the copies ``exact_copies`` drops; a row stored twice stays once.

    Where rows of different texts share an id, all stay if one of them does. Only rows
    that share an id are compared as a whole.
    """
    dropped = (exact_copies(docs, id_col, text_col).groupBy(F.col("doc_id").alias("_dropped"))
               .agg(F.bool_or("kept").alias("kept")).where("not kept"))
    kept = docs.join(dropped, docs[id_col].eqNullSafe(dropped["_dropped"]), "left_anti")

    stored_twice = settled(docs.groupBy(F.col(id_col).alias("_id")).count().where("count > 1").select("_id"))
    if stored_twice.isEmpty():
        return kept
    repeated = kept[id_col].eqNullSafe(stored_twice["_id"])
    return kept.join(stored_twice, repeated, "left_anti").unionByName(
        kept.join(stored_twice, repeated, "left_semi").dropDuplicates([id_col, text_col]))
