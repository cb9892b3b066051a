"""The nightly precompute: same results as the jobs by themselves, from small reduced tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrameWriter

from enquete.operators import joins
from enquete.plans import precompute
from enquete.sources import load_star
from tests.conftest import data_root, rows_of


def test_tables_equal_their_jobs(spark, small_root):
    star = load_star(spark, small_root)
    written = precompute.precompute(star, os.path.join(tempfile.mkdtemp(prefix="results-"), "t")).collect()
    assert [r["tabela"] for r in written] == list(precompute.PRECOMPUTED)
    for name, n, path in written:
        want = precompute.PRECOMPUTED[name](star)
        got = rows_of(spark.read.parquet(path).select(*want.columns))
        assert got == rows_of(want), name
        assert n == sum(got.values())


def test_reduced_tables_are_much_smaller_than_the_answers(spark):
    star = load_star(spark, data_root("sf0.1"))
    stars = precompute.reduce_answers(star, os.path.join(tempfile.mkdtemp(prefix="reduced-"), "t"))
    reduced = {id(s): s.fact for s in stars.values()}
    assert sum(t.count() for t in reduced.values()) < 0.15 * star.fact.count()


def test_enriched_answers_are_written_without_a_sort(spark, small_root, monkeypatch):
    spark.sql("CREATE TABLE by_year (n INT, ano INT) USING parquet PARTITIONED BY (ano)")
    sorts = lambda: "Sort" in spark.sql("EXPLAIN INSERT INTO by_year SELECT 1, CAST(id AS INT) FROM range(9)").first()[0]
    write, while_writing = DataFrameWriter.parquet, []

    def parquet(self, *args, **options):
        while_writing.append(sorts())
        write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    star = load_star(spark, small_root)
    monkeypatch.setattr(precompute, "OPEN_FILES", 2)  # fewer than there are years
    written = precompute.write_enriched(star, os.path.join(tempfile.mkdtemp(prefix="enriched-"), "t"))
    assert rows_of(written) == rows_of(precompute.enrich_answers(star))
    assert while_writing == [False] and sorts()


def test_labels_join_alike_with_and_without_a_broadcast(spark, monkeypatch):
    answers = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (None, "c")], "k int, v string")
    labels = spark.createDataFrame([(1, "x"), (1, "y"), (3, "z"), (None, "w")], "k int, label string")
    want = sorted([(1, "a", "x"), (1, "a", "y"), (2, "b", None), (None, "c", None), (None, "c", None)], key=str)
    for fits in (True, False):
        monkeypatch.setattr(joins, "fits_broadcast", lambda labels, fits=fits: fits)
        assert sorted(map(tuple, joins.with_labels(answers, labels, "k").collect()), key=str) == want
