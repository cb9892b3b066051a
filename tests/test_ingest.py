"""Upload ingestion: contract checks, cleaning, dedup, appends (rows made up for the tests)."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from enquete.operators import ingest
from enquete.plans import uploads
from enquete.sources.contracts import ANSWER_COLUMNS, LANDING_SCHEMA, STAR_SCHEMAS, ContractError
from enquete.sources.star import load_star
from tests.conftest import data_root

ANSWER = (7, 1, "Sim", 10, 1, "Avaliação Institucional", "p", "U1", 2024)
BLANK = (None,) * 9


def landing(spark, rows):
    """Landing rows: (arquivo, aba, linha, nine values, observacao)."""
    full = [(a, b, i, None, *v, o) for i, (a, b, v, o) in enumerate(rows)]
    return spark.createDataFrame(full, LANDING_SCHEMA)


def test_missing_contract_column_fails_before_writing(spark):
    df = landing(spark, [("w1", "fAvaliacao", ANSWER, None)]).drop("resposta", "ano")
    target = tempfile.mkdtemp(prefix="store-")
    with pytest.raises(ContractError, match="resposta, ano"):
        ingest.ingest_upload(df, os.path.join(target, "f"))
    assert not os.path.exists(os.path.join(target, "f"))


def test_clean_dedup_and_report(spark):
    rows = [("w1", "fAvaliacao", ANSWER, None), ("w1", "fAvaliacao", ANSWER, None),
            ("w1", "fAvaliacao", BLANK, "obs"), ("w1", "Rascunho", ANSWER, None),
            ("w1", "fAvaliacao ", ANSWER, None), ("w2", "fAvaliacao", ANSWER, None)]
    df = landing(spark, rows)
    assert ingest.clean(df).count() == 3
    assert ingest.dedup_per_workbook(df).count() == 2
    report = sorted(tuple(r) for r in ingest.upload_report(ingest.distinct_upload_rows(df)).collect())
    assert report == [("w1", 3, 1, 1, 1), ("w2", 1, 0, 0, 1)]


def test_clean_is_idempotent(spark):
    df = landing(spark, [("w1", "fAvaliacao", ANSWER, None), ("w1", "fAvaliacao", BLANK, None)])
    once = ingest.clean(df)
    again = ingest.clean(once.select(F.lit("w1").alias("arquivo"), F.lit("fAvaliacao").alias("aba"),
                                     *ANSWER_COLUMNS))
    assert sorted(once.collect()) == sorted(again.collect())


def test_ingest_appends_and_skips_empty(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="store-"), "f_avaliacao")
    df = landing(spark, [("w1", "fAvaliacao", ANSWER, None)])
    ingest.ingest_upload(df, store)
    ingest.ingest_upload(df, store)  # a re-upload doubles answers
    assert spark.read.parquet(store).count() == 2
    blank = landing(spark, [("w3", "fAvaliacao", BLANK, None)])
    report = ingest.ingest_upload(blank, store).collect()
    assert [tuple(r) for r in report] == [("w3", 1, 1, 0, 0)]
    assert spark.read.parquet(store).count() == 2


def test_new_rows_only_is_rerunnable(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="store-"), "f_avaliacao")
    other = (8, 2, "Não", None, 1, "Avaliação de Cursos", "p", None, 2023)
    df = landing(spark, [("w1", "fAvaliacao", ANSWER, None), ("w2", "fAvaliacao", ANSWER, None),
                         ("w2", "fAvaliacao", other, None)])
    spark.createDataFrame([ANSWER], STAR_SCHEMAS["f_avaliacao"]).write.parquet(store)
    first = ingest.new_rows(df, spark.read.parquet(store))
    assert [tuple(r) for r in first.collect()] == [other]
    ingest.append_answers(first, store)
    assert ingest.new_rows(df, spark.read.parquet(store)).count() == 0


def test_required_sheets_and_columns(spark):
    df = landing(spark, [("w1", "fAvaliacao", ANSWER, None), ("w1", "dCurso", BLANK, None)])
    got = ingest.required_sheets(df).collect()[0]
    assert got["faltando"] == ["dDisciplina", "dPergunta", "dTipoPergunta", "dUnidade"]
    assert got["valido"] is False
    cols = ingest.required_columns(df.drop("pergunta")).collect()
    assert [(r["coluna"], r["presente"]) for r in cols if not r["presente"]] == [("pergunta", False)]


def test_late_workbooks(spark):
    from datetime import datetime
    rows = [("Respostas_2.xlsx", "fAvaliacao", 0, datetime(2024, 1, 1), *ANSWER, None),
            ("respostas_1.xlsx", "fAvaliacao", 0, datetime(2024, 2, 1), *ANSWER, None),
            ("outro.xlsx", "fAvaliacao", 0, datetime(2024, 3, 1), *ANSWER, None)]
    df = spark.createDataFrame(rows, LANDING_SCHEMA)
    got = {r["arquivo"]: (r["numero"], r["atrasado"], r["anos_atraso_max"])
           for r in ingest.late_upload_report(df).collect()}
    assert got == {"Respostas_2.xlsx": (2, False, 0), "respostas_1.xlsx": (1, True, 0),
                   "outro.xlsx": (None, False, 0)}


def test_ingest_sheets_contract(spark):
    contracts = {"d_curso": ["cod_curso", "curso", "setor_curso"],
                 "d_unidade": ["sigla_lotacao", "unidade_gestora", "lotacao"]}
    courses = spark.createDataFrame([(1, "Medicina", "Saúde", "x"), (1, "Medicina", "Saúde", "x"),
                                     (None, None, None, "y")], "cod_curso long, curso string, setor_curso string, extra string")
    with pytest.raises(ContractError, match="missing sheets: d_unidade"):
        ingest.ingest_sheets({"d_curso": courses}, "/nonexistent", contracts)
    units = spark.createDataFrame([("U1", "Reitoria")], "sigla_lotacao string, unidade_gestora string")
    with pytest.raises(ContractError, match="d_unidade lacks columns: lotacao"):
        ingest.ingest_sheets({"d_curso": courses, "d_unidade": units}, "/nonexistent", contracts)
    root = tempfile.mkdtemp(prefix="sheets-")
    units = units.withColumn("lotacao", F.lit("A"))
    counts = ingest.ingest_sheets({"d_curso": courses, "d_unidade": units}, root, contracts)
    assert sorted(tuple(r) for r in counts.collect()) == [("d_curso", 1), ("d_unidade", 1)]
    assert spark.read.parquet(os.path.join(root, "d_curso.parquet")).count() == 1


def test_ingest_sheets_dedups_inside_each_workbook(spark):
    contracts = {"d_curso": ["cod_curso", "curso", "setor_curso"]}
    # Course sheet rows of two workbooks, made up for the test.
    rows = [("a.xlsx", 1, "Medicina", "Saúde"), ("a.xlsx", 1, "Medicina", "Saúde"),
            ("b.xlsx", 1, "Medicina", "Saúde"), ("b.xlsx", None, None, None), ("b.xlsx", 2, None, None)]
    sheet = spark.createDataFrame(rows, "arquivo string, cod_curso int, curso string, setor_curso string")
    root = tempfile.mkdtemp(prefix="sheets-")
    counts = ingest.ingest_sheets({"d_curso": sheet}, root, contracts)
    assert [tuple(r) for r in counts.collect()] == [("d_curso", 3)]
    stored = spark.read.parquet(os.path.join(root, "d_curso.parquet"))
    assert dict(stored.dtypes)["cod_curso"] == "bigint"
    assert sorted(stored.collect(), key=str) == sorted(
        [(1, "Medicina", "Saúde"), (1, "Medicina", "Saúde"), (2, None, None)], key=str)


def test_load_star_reports_missing_tables_and_columns(spark):
    root = tempfile.mkdtemp(prefix="star-")
    with pytest.raises(ContractError, match="missing tables: f_avaliacao, d_curso"):
        load_star(spark, root, ("f_avaliacao", "d_curso"))
    spark.createDataFrame([(1, "x")], "cod_curso long, curso string").write.parquet(
        os.path.join(root, "d_curso.parquet"))
    with pytest.raises(ContractError, match="d_curso lacks columns: setor_curso"):
        load_star(spark, root, ("d_curso",))


def test_snapshot_counts(spark):
    from enquete.plans.uploads import load_star_snapshot
    got = {r["tabela"]: r["linhas"] for r in load_star_snapshot(spark, data_root("sf0.001")).collect()}
    assert set(got) == set(STAR_SCHEMAS) and got["f_avaliacao"] > 0


def test_upload_job_appends_the_per_workbook_distinct_rows(spark):
    from collections import Counter

    from tests.conftest import duck

    root = data_root("sf0.001")
    store = os.path.join(tempfile.mkdtemp(prefix="store-"), "f_avaliacao")
    report = uploads.ingest_upload_batch(spark, root, store).collect()
    stored = spark.read.parquet(store)
    assert stored.columns == list(ANSWER_COLUMNS)
    want = duck(root).execute(f"SELECT {', '.join(ANSWER_COLUMNS)} FROM ({uploads.DEDUP_BATCH_SQL})").fetchall()
    assert Counter(tuple(r) for r in stored.collect()) == Counter(want)
    assert sum(r["linhas_inseridas"] for r in report) == len(want)


def test_rerunnable_upload_appends_nothing_the_second_time(spark):
    root = data_root("sf0.001")
    store = os.path.join(tempfile.mkdtemp(prefix="store-"), "f_avaliacao")
    spark.read.parquet(os.path.join(root, "f_avaliacao.parquet")).write.parquet(store)
    before = spark.read.parquet(store).count()
    first = uploads.ingest_new_rows_only(spark, root, store).count()
    assert first > 0 and spark.read.parquet(store).count() == before + first
    assert uploads.ingest_new_rows_only(spark, root, store).count() == 0
    assert spark.read.parquet(store).count() == before + first


def _landing_folder(spark):
    """A new dataset root whose uploads are one file of real landing rows."""
    root = tempfile.mkdtemp(prefix="landing-")
    rows = spark.read.parquet(os.path.join(data_root("sf0.001"), "carga_avaliacao.parquet"))
    rows.coalesce(1).write.parquet(os.path.join(root, "carga_avaliacao.parquet"))
    return root, rows


def test_damaged_upload_files_are_named(spark):
    from enquete.sources.landing import landing_path, read_landing

    root, _ = _landing_folder(spark)
    with open(os.path.join(landing_path(root), "part-99999-damaged.parquet"), "wb") as f:
        f.write(b"made up for the test: not a parquet file")
    with pytest.raises(ContractError, match="part-99999-damaged"):
        read_landing(spark, landing_path(root))


def test_a_file_without_a_contract_column_stops_the_upload(spark):
    from enquete.sources.landing import landing_path
    from enquete.streaming.uploads import read_upload_stream

    root, rows = _landing_folder(spark)
    store = os.path.join(root, "store")
    assert all(r["presente"] for r in uploads.required_column_check(spark, root).collect())
    rows.drop("resposta").coalesce(1).write.mode("append").parquet(landing_path(root))
    with pytest.raises(ContractError, match="resposta"):
        uploads.ingest_upload_batch(spark, root, store)
    assert not os.path.exists(store)
    assert [r["coluna"] for r in uploads.required_column_check(spark, root).collect() if not r["presente"]] == ["resposta"]
    with pytest.raises(ContractError, match="resposta"):
        read_upload_stream(spark, landing_path(root))


def test_reported_rows_are_the_stored_rows(spark):
    root, _ = _landing_folder(spark)
    store = os.path.join(root, "store")
    report = uploads.ingest_upload_batch(spark, root, store)
    assert report.agg(F.sum("linhas_inseridas")).first()[0] == spark.read.parquet(store).count()


def test_upload_years_are_utc_years(spark):
    rows = spark.createDataFrame([("respostas_1.xlsx", 1767229200, 2025)], "arquivo string, s long, ano int")
    landing = rows.select("arquivo", F.timestamp_seconds("s").alias("carregado_em"), "ano")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/Sao_Paulo"):  # 1 January 2026, 01:00 UTC
            spark.conf.set("spark.sql.session.timeZone", name)
            assert ingest.late_upload_report(landing).first()["anos_atraso_max"] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)



def test_volume_of_sound_files_beside_damaged_ones(spark):
    """One file is damaged at its end, one in its data, one is no Parquet file; one has no rows."""
    from enquete.plans.audit import unreadable_upload_report

    root, rows = _landing_folder(spark)
    folder = os.path.join(root, "days")
    for name, part in (("sound", rows), ("footer", rows), ("page", rows), ("empty", rows.where("false"))):
        part.coalesce(1).write.parquet(os.path.join(folder, name))
    for name, at in (("footer", lambda n: n - 30), ("page", lambda n: n // 2)):
        file = next(Path(folder, name).glob("*.parquet"))
        content = bytearray(file.read_bytes())
        content[at(len(content))] ^= 255
        file.write_bytes(content)
    Path(folder, "text.parquet").write_text("made up for the test: not a parquet file")
    got = {r["file"].split("/days/")[1].split("/")[0]: (r["legivel"], r["linhas"])
           for r in unreadable_upload_report(spark, folder).collect()}
    n = rows.where("lower(aba) like '%avalia%' or lower(aba) like '%fato%'").count()
    assert got == {"sound": (True, n), "footer": (False, None), "page": (False, None), "empty": (True, 0), "text.parquet": (False, None)}
