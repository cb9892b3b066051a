"""Distributed positions and running minima equal their one-task definitions."""

from __future__ import annotations

import contextlib
import datetime
import random

import pytest
from pyspark.sql import functions as F

from enquete.operators.ingest import late_workbooks
from enquete.operators.ordering import min_before, number_rows


@contextlib.contextmanager
def many_partitions(spark, n="7"):
    """Keep every sort partition (no adaptive coalescing), so offsets cross partitions."""
    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")
    old = {k: spark.conf.get(k) for k in keys}
    spark.conf.set(keys[0], n)
    spark.conf.set(keys[1], "false")
    try:
        yield
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("checkpoint", [True, False], ids=["checkpointed", "cached"])
def test_number_rows_matches_sorted_positions(spark, checkpoint):
    rnd = random.Random(7)
    values = sorted({"".join(rnd.choice("abcÁé z") for _ in range(rnd.randint(0, 6))) for _ in range(600)})
    df = spark.createDataFrame([(v,) for v in reversed(values)], "opcao string")
    with many_partitions(spark):
        got = number_rows(df, [F.col("opcao")], checkpoint=checkpoint).collect()
    assert sorted((r["posicao"], r["opcao"]) for r in got) == list(enumerate(values, start=1))


def test_number_rows_of_nothing(spark):
    df = spark.createDataFrame([], "opcao string")
    assert number_rows(df, [F.col("opcao")]).count() == 0


@pytest.mark.parametrize("checkpoint", [True, False], ids=["checkpointed", "cached"])
def test_min_before_matches_brute_force(spark, checkpoint):
    rnd = random.Random(11)
    rows = [(k, rnd.choice([None, rnd.randint(0, 1000)])) for k in rnd.sample(range(10_000), 900)]
    df = spark.createDataFrame(rows, "k long, v long")
    with many_partitions(spark):
        got = {r["k"]: r["m"] for r in min_before(df, [F.col("k").desc()], "v", "m", checkpoint).collect()}
    for k, _ in rows:
        earlier = [v for k2, v in rows if k2 > k and v is not None]
        assert got[k] == (min(earlier) if earlier else None), k


def test_late_workbooks_brute_force(spark):
    rnd = random.Random(3)
    start = datetime.datetime(2024, 1, 1)
    firsts = [(f"respostas_{n}.xlsx", n, start + datetime.timedelta(hours=rnd.randint(0, 5000)))
              for n in rnd.sample(range(500), 300)]
    # Workbooks without a number, and two names sharing one number.
    firsts += [("sem_numero.xlsx", None, start), ("Respostas_7 (revisado).xlsx", 7, start)]
    df = spark.createDataFrame(firsts, "arquivo string, numero long, primeiro timestamp")
    with many_partitions(spark):
        got = {r["arquivo"]: r["atrasado"] for r in late_workbooks(df).collect()}
    for name, n, first in firsts:
        want = n is not None and any(n2 is not None and n2 > n and f2 < first for _, n2, f2 in firsts)
        assert got[name] == want, name


def test_workbook_number_too_long_for_bigint_is_null(spark):
    from enquete.operators.ingest import workbook_number
    names = [("respostas_12.xlsx",), ("RESPOSTAS_007 (2).xlsx",), ("respostas_99999999999999999999.xlsx",),
             ("respostas_.xlsx",), ("outro.xlsx",), (None,)]
    df = spark.createDataFrame(names, "arquivo string")
    got = [r["n"] for r in df.select(workbook_number().alias("n")).collect()]
    assert got == [12, 7, None, None, None, None]
