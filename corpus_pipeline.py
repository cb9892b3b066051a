"""From raw documents to training ids: every stage reads what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enquete.llm import exact_copies, jobs, leaks, pieces, quality, simhash
from enquete.sources.shared import fresh_path
from enquete.sources.star import table_path


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality scorer, fitted to these documents, accepts."""
    return quality.drop_poor(docs, quality.fit(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_copies.drop_exact_copies(docs)


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def unleaked_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item."""
    return leaks.drop_leaked(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def training_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as vocabulary ids."""
    return pieces.encode_texts(docs, jobs.piece_model())


STAGES = [
    ("quality", good_texts),
    ("exact copies", distinct_texts),
    ("near copies", distinct_fingerprints),
    ("benchmark leaks", unleaked_texts),
    ("pieces", training_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written to the shared folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        written = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
