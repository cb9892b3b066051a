"""The text operators applied to the stored tables, one function per job.

Each takes a session and a dataset root and reads whole tables.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enquete.llm import (
    credentials, exact_copies, id_files, language, leaks, licences, pieces, quality, repeated_passages, simhash,
)
from enquete.sources.shared import fresh_path
from enquete.sources.star import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts of every document, the copy that stays, and the text's digest."""
    return exact_copies.exact_copies(_table(spark, root, "documents"), hash_all=True).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("content_hash").alias("text_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with its words covered and slots changed."""
    return leaks.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def _spans_text(spans: Column) -> Column:
    kinds = F.array(*[F.lit(p.kind) for p in credentials.PARTS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["rank"] + 1), s["start"], s["end"])), ",")


def credential_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts of the sure kinds, their digest, and all spans."""
    found = credentials.find_credentials(_table(spark, root, "documents"))
    sure = F.filter("spans", lambda s: s["rank"] < len(credentials.SURE_PARTS))
    ranks = F.col("spans.rank")
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, i))).cast("long").alias(f"n_{p.kind}")
              for i, p in enumerate(credentials.SURE_PARTS)]
    return found.select("doc_id", *counts, F.sha2(_spans_text(sure), 256).alias("base_sha256"),
                        _spans_text(F.col("spans")).alias("spans"))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = licences.find_licences(_table(spark, root, "documents"))
    labels = F.array_distinct(F.col("places.label"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").cast("long").alias("first_word"),
        F.array_max("places.start").cast("long").alias("last_word"),
        F.array_join(F.sort_array(labels), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(labels, F.col("notices"))), ",").alias("labels"), "score")


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document by a scorer that needs no labels, and whether it is kept."""
    docs = _table(spark, root, "documents")
    return quality.rate(docs, quality.fit(docs))


def without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, those repeated from earlier documents, and the rest's digest."""
    return repeated_passages.remove_repeats(_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its group of near copies."""
    return simhash.near_copies(_table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _vocabulary(name: str, path: str | None) -> bytes:
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], name)).read_bytes()


def piece_model(path: str | None = None) -> bytes:
    """Content of a SentencePiece model file, by default the one in $TOKENIZER_DIR."""
    return _vocabulary("piece_bpe_32k.model", path)


def byte_tokenizer(path: str | None = None) -> bytes:
    """Content of a byte-level tokenizer file, by default the one in $TOKENIZER_DIR."""
    return _vocabulary("byte_bpe_50k.json", path)


def training_id_files(spark: SparkSession, root: str, output: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the ids of every document to binary files at ``output``; what the files hold for each.

    Without ``output`` they go to a new folder under the shared folder.
    """
    output = output or fresh_path(spark, "ids")
    id_files.write_ids(_table(spark, root, "documents"), output, byte_tokenizer(), end_id)
    return id_files.checksums(spark, output)


def text_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document as vocabulary ids, and whether they give the text back."""
    return pieces.encode_texts(_table(spark, root, "documents"), piece_model())


def text_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document. A quarter of the documents, told by id, is never learnt from."""
    docs = _table(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language.fit(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
