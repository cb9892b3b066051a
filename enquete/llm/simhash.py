"""Near duplicates by SimHash fingerprints, candidates filtered on a ring of segments."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enquete.llm.common import join_groups, settled, whole
from enquete.llm.components import components

SEGMENTS, SEGMENT_BITS = 16, 4
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str, shingle: int = 3, block: int = 1 << 16) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z count as a-z and words end at ASCII white space. A text of fewer words is one
    shingle; one without words gives 0. Bits are counted block by block, so memory
    does not grow with the text's length.
    """
    words = text.encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(len(words) - shingle + 1, 1)
    ends = ends[-n:].tolist()
    starts = starts[:n].tolist()
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, block):
        hashes = [xxhash.xxh64_intdigest(joined[s:e], 42)
                  for s, e in zip(starts[at:at + block], ends[at:at + block], strict=True)]
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (signed 64-bit) of every row; null texts count as empty."""
    texts = docs.select(F.col(id_col).alias("doc_id"), whole(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"doc_id": rows["doc_id"],
                                "fingerprint": np.array([fingerprint(t, shingle) for t in rows["text"]], dtype=np.int64)})

    return texts.mapInPandas(sign, f"doc_id {kind}, fingerprint bigint")


def _rotated(value: Column, segments: Column) -> Column:
    """The 64 bits turned left by a number of segments."""
    by = segments * SEGMENT_BITS
    return F.when(by == 0, value).otherwise(F.call_function("shiftleft", value, by).bitwiseOR(
        F.call_function("shiftrightunsigned", value, F.lit(64) - by)))


def near_links(values: DataFrame, max_bits: int = 2, pair_limit: int = 32) -> DataFrame:
    """Links between distinct fingerprints that differ in at most ``max_bits`` (1 or 2) bits.

    The 64 bits form a ring of 16 segments. Two fingerprints within ``max_bits`` have a
    segment from which every chain of k segments differs in at most
    k * ``max_bits`` / 16 bits, rounded down. So the first 7 segments of that chain (15
    for one bit) are equal: they are the key under which candidates meet, once per
    segment of the ring. Longer chains are then held against their budgets and only
    pairs that keep all of them get the full comparison.

    Keys with more than ``pair_limit`` fingerprints make no pairs. There, each
    fingerprint is filed under itself and everything one bit away, and those that meet
    are linked to the smallest among them, so the work is in proportion to the rows.

    Returns a and b; linked values are connected, not necessarily paired directly.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    exact = -(-SEGMENTS // max_bits) - 1
    mask = ~((1 << (64 - exact * SEGMENT_BITS)) - 1)
    turned = values.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))).alias("turn"))
    turned = turned.withColumn("ring", _rotated(F.col("fingerprint"), F.col("turn")))
    keyed = turned.withColumn("key", F.xxhash64("turn", F.col("ring").bitwiseAND(F.lit(mask))))
    sizes = keyed.groupBy("key").count().where("count > 1")
    met = settled(join_groups(keyed, sizes, "key", ["fingerprint"]).where("count is not null"))

    few = met.where(F.col("count") <= pair_limit)
    left = few.select("key", "turn", F.col("fingerprint").alias("a"), F.col("ring").alias("ring_a"))
    right = few.select("key", F.col("fingerprint").alias("b"), F.col("ring").alias("ring_b"))
    differing = F.col("ring_a").bitwiseXOR(F.col("ring_b"))
    in_budget = F.lit(True)
    for chain in range(exact + 1, SEGMENTS + 1):
        head = F.call_function("shiftrightunsigned", differing, F.lit(64 - chain * SEGMENT_BITS))
        in_budget &= F.bit_count(head) <= chain * max_bits // SEGMENTS
    pairs = left.join(right, "key").where(F.col("a") > F.col("b")).where(in_budget).select("a", "b")

    # One bit away in the part of the ring that the key leaves open, or nowhere.
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1).cast("long") * (1 << bit) for bit in range(64 - exact * SEGMENT_BITS)])
    many = met.where(F.col("count") > pair_limit).select(
        "turn", "ring", "fingerprint", F.explode(F.transform(flips, lambda f: F.col("ring").bitwiseXOR(f))).alias("near"))
    # Two values within one bit meet at one of them, two within two bits also between them.
    centre = F.col("fingerprint") if max_bits == 2 else F.when(F.col("near") == F.col("ring"), F.col("fingerprint"))
    first = many.groupBy("turn", "near").agg(F.min(centre).alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    spot = F.xxhash64("turn", "near")
    through = join_groups(many.select(spot.alias("spot"), F.col("fingerprint").alias("a")),
                          first.select(spot.alias("spot"), "b"), "spot", ["a"]).where("b is not null and a != b")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return pairs.unionByName(through.select("a", "b")).where(close).distinct()


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                max_bits: int = 2) -> DataFrame:
    """One row per document: doc_id, fingerprint and component_id.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    component_id is the smallest id reachable over links. Equal fingerprints form one
    node first, so groups of copies cost one fingerprint. Null and empty texts have
    fingerprint 0. Rows that repeat an id give a row each.
    """
    signed = settled(fingerprints(docs, id_col, text_col, shingle))
    nodes = settled(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = components(near_links(nodes, max_bits)).select(F.col("id").alias("fingerprint"), "component")
    labelled = nodes.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = join_groups(labelled.select("fingerprint", "component"), least, "component", ["fingerprint"])
    return join_groups(signed, named.select("fingerprint", "component_id"), "fingerprint", ["doc_id"])


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with the document of smallest id of each group of near copies.

    Where rows of different texts share an id, all stay if one of them does.
    """
    found = near_copies(docs, id_col, text_col, **options)
    dropped = (found.groupBy(F.col("doc_id").alias("_dropped"))
               .agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("copy")).where("copy"))
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")
