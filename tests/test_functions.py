"""Answer scales, trimming, rounding and bands on hand-made values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from enquete.functions import (
    answer_class, answer_form, audit_level, audit_status, bin_color, histogram_bin, narrow_score,
    priority_band, round_half_even, share_percent, status_color, strip_spaces, three_point_score,
    wide_score,
)
from tests.helpers import plan_text


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    (" Sim ", "Sim"), ("\u00a0Sim", "Sim"), ("Sim\u2003", "Sim"), ("\tSim", "\tSim"),
    ("Concordo  Totalmente", "Concordo  Totalmente"), ("", ""), (None, None)])
def test_strip_spaces_removes_only_space_separators(spark, text, expected):
    assert one(spark, strip_spaces("v"), text) == expected


@pytest.mark.parametrize("text,wide,narrow,nota,klass", [
    ("Concordo", 100, 100, 100.0, "positivo"), (" Sim ", 100, 100, 100.0, "positivo"),
    ("\u00a0Sim", 100, 100, 100.0, "positivo"), ("Bom", 100, None, None, "positivo"),
    ("Ótimo", 100, None, None, "positivo"), ("Não", 0, 0, 0.0, "negativo"),
    ("Na\u0303o", None, None, None, None),  # decomposed (N, a, combining tilde, o)
    ("sim", None, None, None, None), ("Neutro", None, None, 50.0, "neutro"),
    ("Desconheço", None, None, 50.0, "neutro"), ("Indiferente", None, None, None, "neutro"),
    ("Regular", None, None, None, None), (None, None, None, None, None)])
def test_scales(spark, text, wide, narrow, nota, klass):
    assert one(spark, wide_score("v"), text) == wide
    assert one(spark, narrow_score("v"), text) == narrow
    assert one(spark, three_point_score("v"), text) == nota
    assert one(spark, answer_class("v"), text) == klass


@pytest.mark.parametrize("text,level", [
    ("Concordo Totalmente", 5), ("Concordo", 4), ("CONCORDO", 4), ("Concordo Parcialmente", 4),
    ("Neutro", 3), ("Discordo", 2), ("Discordo Totalmente", 1), ("Sim", None),
    ("comentário longo: discordo do horário", 2)])
def test_audit_level_first_rule_wins(spark, text, level):
    assert one(spark, audit_level("v"), text) == level
    status = one(spark, audit_status("v"), text)
    assert status == (f"Capturado ({level})" if level else "⚠️ NÃO CAPTURADO (NULL)")


@pytest.mark.parametrize("mean,expected", [(0.5, 0), (1.5, 2), (2.5, 2), (59.5, 60), (60.4, 60)])
def test_round_half_even(spark, mean, expected):
    assert one(spark, round_half_even("v"), mean, "v double") == expected


@pytest.mark.parametrize("score,band,status", [
    (59, "Crítico", "red"), (60, "Importante", "yellow"), (75, "Importante", "yellow"),
    (76, "Médio", "green")])
def test_bands(spark, score, band, status):
    assert one(spark, priority_band("v"), score, "v int") == band
    assert one(spark, status_color("v"), score, "v int") == status


@pytest.mark.parametrize("part,total,expected", [
    (49, 400, 12.2), (247, 2000, 12.4), (1, 3, 33.3), (2, 3, 66.7), (0, 5, 0.0), (5, 5, 100.0)])
def test_share_percent_exact_halves_to_even(spark, part, total, expected):
    df = spark.createDataFrame([(part, total)], "p long, t long")
    assert df.select(share_percent("p", "t")).first()[0] == expected


def test_share_percent_of_empty_total_is_null(spark):
    df = spark.createDataFrame([(0, 0)], "p long, t long")
    assert df.select(share_percent("p", "t")).first()[0] is None


@pytest.mark.parametrize("value,bin_", [(0.0, 0), (19.9, 0), (20.0, 1), (50.0, 2), (99.0, 4), (100.0, 4)])
def test_histogram_bin(spark, value, bin_):
    assert one(spark, histogram_bin("v"), value, "v double") == bin_


@pytest.mark.parametrize("centre,color", [(10.0, "#dc3545"), (30.0, "#dc3545"), (50.0, "#adb5bd"),
                                          (70.0, "#198754"), (90.0, "#198754")])
def test_bin_color(spark, centre, color):
    assert one(spark, bin_color("v"), centre, "v double") == color


@pytest.mark.parametrize("text,form", [
    ("CONCORDO", "concordo"), ("Nao", "nao"), ("Na\u0303o", "nao"), ("Ótimo\t", "otimo"),
    ("  Concordo \u00a0 Totalmente ", "concordo totalmente"), ("Péssimo", "pessimo")])
def test_answer_form(spark, text, form):
    assert one(spark, answer_form("v"), text) == form


def test_no_python_in_scale_expressions(spark):
    df = spark.createDataFrame([("Sim",)], "v string").select(
        wide_score("v"), narrow_score("v"), three_point_score("v"), answer_class("v"),
        audit_status("v"), answer_form("v"), F.lit(1))
    plan = plan_text(df)
    for word in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython"):
        assert word not in plan
