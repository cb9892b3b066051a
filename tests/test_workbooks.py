"""Whole workbooks, merged dimensions and the repaired answer table (rows made up for the tests)."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from enquete.operators import workbooks as ops
from enquete.plans import workbooks
from enquete.sources.contracts import ANSWER_COLUMNS, STAR_SCHEMAS, ContractError, landing_name
from enquete.sources.versions import latest_version, publish, read_change, read_version
from tests.conftest import data_root, rows_of


def store_path():
    return os.path.join(tempfile.mkdtemp(prefix="store-"), "store")


def counts(spark, store):
    return {t: read_version(spark, store, t).count() for t in workbooks.COUNTED}


def courses(spark, *rows):
    return spark.createDataFrame(rows, STAR_SCHEMAS["d_curso"])


def test_complete_workbooks_are_added_to_all_tables(spark):
    root, store = data_root("odd"), store_path()
    report = workbooks.ingest_workbooks(spark, root, store).collect()
    assert any(not r["aceito"] and r["faltando"] and r["total"] == 0 for r in report) and any(r["total"] for r in report)
    once = counts(spark, store)
    assert once == {t: sum(r[c] for r in report) for t, c in workbooks.COUNTED.items()}
    assert read_version(spark, store, "f_avaliacao").columns == list(ANSWER_COLUMNS)
    workbooks.ingest_workbooks(spark, root, store)
    assert counts(spark, store) == {t: 2 * n for t, n in once.items()} and latest_version(spark, store) == 2


def test_a_run_stopped_between_two_tables_leaves_nothing(spark, monkeypatch):
    root, store = data_root("sf0.001"), store_path()
    publish(spark, store, {t: spark.createDataFrame([], STAR_SCHEMAS[t]) for t in workbooks.COUNTED})
    real = ops.sheet_rows

    def stopping(rows, table, accepted):
        found = real(rows, table, accepted)
        return found.withColumn("arquivo", F.raise_error(F.lit("stopped"))) if table == "d_tipo_pergunta" else found

    monkeypatch.setattr(ops, "sheet_rows", stopping)
    with pytest.raises(Exception, match="stopped"):
        workbooks.ingest_workbooks(spark, root, store)
    assert len(os.listdir(os.path.join(store, "d_curso"))) == 2  # its rows were written already
    assert set(counts(spark, store).values()) == {0} and latest_version(spark, store) == 1


def test_missing_columns_are_named_before_anything_is_written(spark):
    root, store = tempfile.mkdtemp(prefix="root-"), store_path()
    for table in workbooks.COUNTED:
        rows = spark.read.parquet(os.path.join(data_root("sf0.001"), f"{landing_name(table)}.parquet"))
        lost = {"d_curso": ["curso"], "f_avaliacao": ["ano", "resposta"]}.get(table, [])
        rows.drop(*lost).limit(5).write.parquet(os.path.join(root, f"{landing_name(table)}.parquet"))
    with pytest.raises(ContractError, match="dCurso lacks columns: curso; sheet fAvaliacao lacks columns: resposta, ano"):
        workbooks.ingest_workbooks(spark, root, store)
    assert not os.path.exists(store)


def test_a_second_merge_changes_nothing(spark):
    root, store = data_root("odd"), store_path()
    first = workbooks.merge_dimension_sheets(spark, root, store)
    assert {r["origem"] for r in first.select("origem").distinct().collect()} == {"mantida", "nova", "igual", "alterada"}
    tables = {t: read_version(spark, store, t) for t in workbooks.DIMENSIONS}
    lines = {(r["tabela"], r["chave"]): r["linhas"] for r in first.collect()}
    assert sum(lines.values()) == sum(t.count() for t in tables.values())
    second = workbooks.merge_dimension_sheets(spark, root, store)
    assert second.where("origem in ('nova', 'alterada')").count() == 0
    assert {(r["tabela"], r["chave"]): r["linhas"] for r in second.collect()} == lines


def test_the_newest_workbook_supplies_all_rows_of_a_key(spark):
    day = lambda d: datetime(2025, 1, d)
    rows = [("a", "dCurso", day(1), 1, "Old", None), ("b", "dCurso", day(2), 1, "New", None), ("b", "dCurso", day(1), 1, "New too", None),
            ("c", "dCurso", day(2), 2, "Tie", None), ("d", "dCurso", day(2), 2, "Last", None), ("d", "dCurso", day(2), 2, "Last", None),
            ("e", "Dcurso", day(9), 1, "Other sheet", None), ("e", "dCurso", day(9), None, "No key", None)]
    sheet = spark.createDataFrame(rows, "arquivo string, aba string, carregado_em timestamp, cod_curso long, curso string, setor_curso string")
    newest = ops.newest_rows(sheet, "d_curso")
    assert sorted(r["curso"] for r in newest.collect()) == ["Last", "New", "New too"]
    stored = courses(spark, (1, "New", None), (1, "New too", None), (1, "New", None), (3, "Kept", "S"), (3, "Kept", "S"), (None, "No key", None))
    report = {r["chave"]: (r["linhas"], r["origem"]) for r in ops.merge_report(stored, newest, "d_curso").collect()}
    assert report == {"1": (2, "igual"), "2": (1, "nova"), "3": (2, "mantida")}
    assert ops.merge_rows(stored, newest).count() == 6


def test_a_second_repair_removes_nothing(spark):
    root, store = data_root("odd"), store_path()
    first = workbooks.repair_answer_store(spark, root, store).collect()
    assert sum(r["linhas_removidas"] for r in first) > 0
    repaired = read_version(spark, store, "f_avaliacao")
    assert repaired.count() == repaired.distinct().count() == sum(r["linhas_depois"] for r in first)
    assert all(r["linhas_removidas"] == r["formularios_afetados"] == 0 for r in workbooks.repair_answer_store(spark, root, store).collect())


def test_versions_stay_readable(spark):
    store = store_path()
    with pytest.raises(ContractError, match="missing tables: d_curso"):
        read_version(spark, store, "d_curso")
    publish(spark, store, {"d_curso": courses(spark, (1, "a", None))})
    publish(spark, store, {"d_curso": courses(spark, (2, "b", None))})
    publish(spark, store, {"d_curso": courses(spark, (3, "c", None))}, replace=True)
    publish(spark, store, {"d_curso": courses(spark, (4, "d", None))})
    assert [sorted(r["cod_curso"] for r in read_version(spark, store, "d_curso", v).collect()) for v in (1, 2, 3, None)] == [[1], [1, 2], [3], [3, 4]]


def test_a_second_refresh_changes_nothing(spark):
    root, store = data_root("odd"), store_path()
    tables = (*workbooks.DIMENSIONS, "f_avaliacao")
    content = lambda: {t: rows_of(read_version(spark, store, t)) for t in tables}
    scores = rows_of(workbooks.refresh_from_uploads(spark, root, store))
    first = content()
    refused = read_change(spark, store, "workbooks_recusados", 1).collect()
    assert refused and all(r["faltando"] for r in refused)
    assert sum(first["f_avaliacao"].values()) > spark.read.parquet(os.path.join(root, "f_avaliacao.parquet")).count()
    assert rows_of(workbooks.refresh_from_uploads(spark, root, store)) == scores and content() == first


def test_history_has_every_state_of_a_key(spark):
    day = lambda d: datetime(2025, 1, d)
    rows = [("a", "dCurso", day(1), 1, "Old", None), ("b", "dCurso", day(3), 1, "New", None), ("b", "dCurso", day(2), 1, "New", None),
            ("c", "dCurso", day(4), 1, "New", None), ("e", "dCurso", day(5), 1, "Old", None), ("d", "dCurso", day(5), 1, None, "Old"),
            ("a", "dCurso", day(1), 2, "Only uploaded", None), ("a", "dcurso", day(1), 3, "Other sheet", None), ("a", "dCurso", day(1), None, "No key", None)]
    sheet = spark.createDataFrame(rows, "arquivo string, aba string, carregado_em timestamp, cod_curso long, curso string, setor_curso string")
    versions, history = ops.dimension_versions(courses(spark, (1, "Old", None), (1, "Old", None), (4, "Kept", "S")), sheet, "d_curso")
    found = {(r["cod_curso"], r["versao"]): (r["desde"], r["ate"], r["linhas"]) for r in versions.collect()}
    assert found == {(1, 1): (None, day(3), 1), (1, 2): (day(3), day(5), 1), (1, 3): (day(5), day(5), 1), (1, 4): (day(5), None, 1),
                     (2, 1): (day(1), None, 1), (4, 1): (None, None, 1)}
    states = {(r["cod_curso"], r["versao"]): (r["curso"], r["setor_curso"]) for r in history.collect()}
    assert states == {(1, 1): ("Old", None), (1, 2): ("New", None), (1, 3): (None, "Old"), (1, 4): ("Old", None),
                      (2, 1): ("Only uploaded", None), (4, 1): ("Kept", "S")}


def test_history_tables_are_published(spark):
    store = store_path()
    report = rows_of(workbooks.dimension_history(spark, data_root("sf0.001"), store).groupBy("tabela").sum("linhas"))
    assert report == Counter({(t, read_change(spark, store, f"{t}_historico", 1).count()): 1 for t in workbooks.DIMENSIONS})
