"""Upload streams stopped and restarted reach the batch result."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from enquete.sources import load_star
from enquete.sources.contracts import LANDING_SCHEMA
from enquete.streaming import uploads
from tests.conftest import assert_same, data_root


@pytest.fixture(scope="module")
def landing_runs(spark):
    """Write the upload table as landing files in two arrivals (split at a fixed time)."""
    root = data_root("sf0.001")
    base = tempfile.mkdtemp(prefix="landing-")
    rows = spark.read.parquet(os.path.join(root, "carga_avaliacao.parquet"))
    cutoff = rows.agg(F.percentile_approx("carregado_em", 0.5)).first()[0]
    halves = [rows.where(F.col("carregado_em") < cutoff), rows.where(F.col("carregado_em") >= cutoff)]

    def run(start, on_answers=False, read=uploads.read_running_result):
        """Run ``start(source, table, checkpoint)`` after each arrival; return the table.

        With ``on_answers`` the source is the answer table of an upload stream run
        before it on the same arrival; otherwise it is the landing folder.
        """
        work = tempfile.mkdtemp(prefix="stream-")
        land, table, ck, answers, ck_in = (os.path.join(work, d) for d in
                                           ("landing", "table", "checkpoint", "answers", "ingest"))
        for i, half in enumerate(halves):
            half.repartition(2).write.parquet(os.path.join(land, f"arrival_{i}"))
            if on_answers:
                uploads.ingest_stream(spark, land, answers, ck_in, max_files_per_trigger=1).awaitTermination()
            start(answers if on_answers else land, table, ck).awaitTermination()
        return read(spark, table)

    return root, run


def test_ingest_stream_equals_batch_dedup(spark, landing_runs):
    root, run = landing_runs
    out = run(lambda land, table, ck: uploads.ingest_stream(spark, land, table, ck, max_files_per_trigger=1),
              read=lambda spark, table: spark.read.parquet(table))
    assert_same(out, root, uploads.INGEST_UPLOAD_STREAM_SQL)


def test_composition_stream(spark, landing_runs):
    root, run = landing_runs
    out = run(lambda answers, table, ck: uploads.composition_by_unit_stream(spark, answers, table, ck, 4),
              on_answers=True)
    assert_same(out, root, uploads.STREAM_COMPOSITION_BY_UNIT_SQL)


def test_axis_stream(spark, landing_runs):
    root, run = landing_runs
    star = load_star(spark, root, ("d_pergunta", "d_tipo_pergunta"))
    out = run(lambda answers, table, ck: uploads.axis_scores_stream(spark, star, answers, table, ck, 4),
              on_answers=True)
    assert_same(out, root, uploads.STREAM_AXIS_SCORES_UPLOADS_SQL)


def test_volume_by_day_stream(spark, landing_runs):
    root, run = landing_runs
    leftovers = []

    def start(land, table, ck):
        leftovers.append(_checkpoints(spark))
        return uploads.volume_by_day_stream(spark, land, table, ck, 1)

    def read(spark, table):
        assert _checkpoints(spark) == leftovers[0]
        written = spark.read.parquet(table)
        last = written.agg(F.max(uploads.RESULT_BATCH)).first()[0]
        # Each micro-batch writes only the groups it changed.
        groups = written.select("arquivo", "dia", "de_respostas").distinct().count()
        assert written.where(F.col(uploads.RESULT_BATCH) == last).count() < groups
        return uploads.read_volume_by_day(spark, table)

    assert_same(run(start, read=read), root, uploads.STREAM_UPLOAD_VOLUME_BY_DAY_SQL)


def _checkpoints(spark) -> list[str]:
    return sorted(glob.glob(os.path.join(spark.conf.get("spark.checkpoint.dir"), "*", "*")))


def test_running_result_is_the_latest_batch_once(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="running-"), "t")
    rows = [(0, "U1", 5), (0, "U2", 3),  # batch 0
            (1, "U1", 7),  # batch 1, attempt that failed half-way
            (1, "U1", 7), (1, "U2", 4)]  # batch 1 replayed in full
    df = spark.createDataFrame(rows, f"{uploads.RESULT_BATCH} long, sigla_lotacao string, total long")
    df.write.partitionBy(uploads.RESULT_BATCH).parquet(table)
    got = sorted(tuple(r) for r in uploads.read_running_result(spark, table).collect())
    assert got == [("U1", 7), ("U2", 4)]


def test_files_that_arrive_without_a_contract_column(spark, monkeypatch):
    """A later file lacks columns: it stops the stream, or is named and left out whole."""
    rows = spark.read.parquet(os.path.join(data_root("sf0.001"), "carga_avaliacao.parquet")).where("aba = 'fAvaliacao'")
    work = tempfile.mkdtemp(prefix="stream-")
    path = lambda name: os.path.join(work, name)
    parts = [rows.where(f"pmod(linha, 3) = {i}") for i in range(3)]

    def run(name, **options):
        uploads.ingest_stream(spark, path("landing"), path(name), path(name + "-checkpoint"), **options).awaitTermination()

    parts[0].coalesce(1).write.parquet(path("landing/first"))
    run("strict")
    run("lenient", set_aside=True)
    parts[1].drop("resposta", "ano").coalesce(1).write.parquet(path("landing/bad"))
    parts[2].coalesce(1).write.parquet(path("landing/last"))
    with pytest.raises(Exception, match="lack contract columns: resposta, ano"):
        run("strict")
    monkeypatch.setattr(uploads, "require_contract_of_files", lambda *_: None)  # as if it came after the start
    with pytest.raises(Exception, match="lacks contract columns: resposta, ano"):
        run("strict")
    for _ in range(2):  # a restart changes nothing
        run("lenient", set_aside=True)
        uploads.set_aside_stream(spark, path("landing"), path("bad"), path("bad-checkpoint")).awaitTermination()
    named = spark.read.parquet(path("bad")).collect()
    assert [r["faltando"] for r in named] == [["resposta", "ano"]] and "/landing/bad/" in named[0]["file"]
    want = uploads.distinct_answer_rows(parts[0].union(parts[2])).select("arquivo", *uploads.ANSWER_COLUMNS)
    stored = spark.read.parquet(path("lenient"))
    assert stored.count() == want.count() and stored.exceptAll(want).isEmpty()


def _batches(checkpoint) -> int:
    return len(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")))


def test_many_small_files_are_read_together_and_the_earliest_row_stays(spark):
    """Both streams take one micro-batch for 12 files; every row is in 11 of them, and the earliest has 10."""
    rows = spark.read.parquet(os.path.join(data_root("sf0.001"), "carga_avaliacao.parquet")).where("aba = 'fAvaliacao'").limit(40)
    rows = rows.localCheckpoint()
    work = tempfile.mkdtemp(prefix="stream-")
    path = lambda name: os.path.join(work, name)
    for i in range(12):
        day = F.lit(f"2025-01-{12 - i:02d} 00:00:00").cast("timestamp")
        part = rows.limit(10) if i == 11 else rows
        part.withColumn("carregado_em", day).coalesce(1).write.parquet(path(f"landing/{i:02d}"))
        for file in glob.glob(path(f"landing/{i:02d}/*.parquet")):
            os.utime(file, (1_700_000_000 - 60 * i,) * 2)  # the file written last is the earliest
    uploads.ingest_stream(spark, path("landing"), path("answers"), path("in"), keep=("carregado_em",)).awaitTermination()
    stored = spark.read.parquet(path("answers"))
    n, n_first = (uploads.distinct_answer_rows(part).count() for part in (rows, rows.limit(10)))
    days = stored.groupBy(F.dayofmonth("carregado_em")).count().collect()
    assert {tuple(r) for r in days} == {(1, n_first), (2, n - n_first)}
    uploads.composition_by_unit_stream(spark, path("answers"), path("units"), path("out")).awaitTermination()
    assert uploads.read_running_result(spark, path("units")).agg(F.sum("total")).first()[0] == stored.count()
    assert _batches(path("in")) <= 2 and _batches(path("out")) <= 2


def test_running_results_keep_their_state_in_few_partitions(spark):
    """More shuffle partitions than cores don't mean more state files; the setting stays as it was."""
    work = tempfile.mkdtemp(prefix="stream-")
    rows = [("w.xlsx", 1, i, "Sim", 1, 1, "t", "p", f"U{i % 3}", 2025) for i in range(30)]  # made up for the test
    spark.createDataFrame(rows, uploads.ANSWER_TABLE_SCHEMA).write.parquet(os.path.join(work, "answers"))
    setting, cores = "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    usual = spark.conf.get(setting)
    spark.conf.set(setting, 3 * cores)
    try:
        uploads.composition_by_unit_stream(spark, *(os.path.join(work, d) for d in ("answers", "units", "out"))).awaitTermination()
        assert spark.conf.get(setting) == str(3 * cores)
    finally:
        spark.conf.set(setting, usual)
    assert len(glob.glob(os.path.join(work, "out", "state", "0", "[0-9]*"))) == cores
    units = uploads.read_running_result(spark, os.path.join(work, "units"))
    assert {(r["sigla_lotacao"], r["total"], r["concordo"]) for r in units.collect()} == {(f"U{i}", 10, 10) for i in range(3)}


def test_upload_stream_keeps_its_state_in_bounded_partitions(spark):
    """Far more shuffle partitions than cores don't mean more state files in every micro-batch, nor lost rows."""
    work = tempfile.mkdtemp(prefix="stream-")
    landing, answers, checkpoint = (os.path.join(work, d) for d in ("landing", "answers", "in"))
    values = {"aba": "fAvaliacao", "arquivo": "w.xlsx", "resposta": "Sim"}  # made up for the test
    rows = [tuple(i % 20 if f.name == "id_pesquisa" else values.get(f.name) for f in LANDING_SCHEMA.fields) for i in range(40)]
    spark.createDataFrame(rows, LANDING_SCHEMA).write.parquet(landing)
    setting, most = "spark.sql.shuffle.partitions", max(uploads.GROWING_STATE_PARTITIONS, spark.sparkContext.defaultParallelism)
    usual = spark.conf.get(setting)
    spark.conf.set(setting, 3 * most)
    try:
        uploads.ingest_stream(spark, landing, answers, checkpoint).awaitTermination()
        assert spark.conf.get(setting) == str(3 * most)
    finally:
        spark.conf.set(setting, usual)
    assert len(glob.glob(os.path.join(checkpoint, "state", "0", "[0-9]*"))) == most
    assert sorted(r["id_pesquisa"] for r in spark.read.parquet(answers).collect()) == list(range(20))
