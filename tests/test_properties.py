"""Properties: text functions equal plain-Python definitions on generated text, and
counts that must add up do, on the smallest and odd datasets."""

from __future__ import annotations

import os
import unicodedata

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from enquete.functions import (
    answer_class, answer_form, audit_level, strip_spaces, three_point_score, wide_score,
)
from enquete.functions.vocab import (
    NARROW_NEGATIVE, NARROW_POSITIVE, NEUTRAL, THREE_POINT_NEUTRAL, WIDE_NEGATIVE, WIDE_POSITIVE,
)
from enquete.operators import audit, metrics
from enquete.operators.scope import Hierarchy
from enquete.sources import load_star
from tests.conftest import data_root

# Unicode White_Space characters (PropList.txt).
WHITE_SPACE = set("\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000") | {
    chr(c) for c in range(0x2000, 0x200B)}
SPACES = sorted(WHITE_SPACE)

# Letters, accents (precomposed and combining), digits, punctuation and every kind of space.
ALPHABET = st.sampled_from(list("aoeisnrtmcdCDSNÃãÕõÁáÉéÍíÓóÚúÇçÊêÔô0 9.,-/")
                           + ["\u0303", "\u0301", "\u0327"] + SPACES)
KNOWN_LOOKALIKES = list(WIDE_POSITIVE + WIDE_NEGATIVE + NEUTRAL) + [
    "Na\u0303o", "nao", "CONCORDO", "Discordo totalmente", "NEUTRO"]
ANSWERS = st.one_of(
    st.text(ALPHABET, max_size=12),
    st.builds(lambda pre, word, post: pre + word + post, st.text(st.sampled_from(SPACES), max_size=3),
              st.sampled_from(KNOWN_LOOKALIKES), st.text(st.sampled_from(SPACES), max_size=3)))


def py_strip(text: str) -> str:
    """Remove leading and trailing characters of general category Zs."""
    start, end = 0, len(text)
    while start < end and unicodedata.category(text[start]) == "Zs":
        start += 1
    while end > start and unicodedata.category(text[end - 1]) == "Zs":
        end -= 1
    return text[start:end]


def py_form(text: str) -> str:
    """NFD, combining marks removed, lower case, white-space runs as one space, trimmed."""
    no_marks = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c))
    out, space = [], False
    for c in no_marks.lower():
        if c in WHITE_SPACE:
            space = True
            continue
        if space and out:
            out.append(" ")
        space = False
        out.append(c)
    return "".join(out)


def py_audit_level(text: str) -> int | None:
    """Case-insensitive containment on the raw text, first rule wins."""
    low = text.lower()
    if "concordo totalmente" in low:
        return 5
    if "concordo" in low and "totalmente" not in low:
        return 4
    if "neutro" in low:
        return 3
    if "discordo" in low and "totalmente" not in low:
        return 2
    if "discordo totalmente" in low:
        return 1
    return None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ANSWERS, min_size=1, max_size=120))
def test_text_functions_equal_their_definitions(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = df.select("v", strip_spaces("v").alias("s"), answer_form("v").alias("f"),
                    wide_score("v").alias("w"), three_point_score("v").alias("n"),
                    answer_class("v").alias("c"), audit_level("v").alias("a")).collect()
    for row in got:
        t = row["v"]
        s = py_strip(t)
        assert row["s"] == s, repr(t)
        assert row["f"] == py_form(t), repr(t)
        assert row["w"] == (100 if s in WIDE_POSITIVE else 0 if s in WIDE_NEGATIVE else None), repr(t)
        assert row["n"] == (100.0 if s in NARROW_POSITIVE else 50.0 if s in THREE_POINT_NEUTRAL
                            else 0.0 if s in NARROW_NEGATIVE else None), repr(t)
        assert row["c"] == ("positivo" if s in WIDE_POSITIVE else "neutro" if s in NEUTRAL
                            else "negativo" if s in WIDE_NEGATIVE else None), repr(t)
        assert row["a"] == py_audit_level(t), repr(t)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def star(spark, request):
    root = data_root(request.param)
    if not os.path.exists(root):
        pytest.skip(f"no {request.param} dataset")
    return load_star(spark, root)


def test_histogram_counts_sum_to_scored_rows(spark, star):
    for p in ("Institucional", "Cursos", None):
        hist = metrics.histogram(metrics.score_summary(star, p, None))
        total = hist.agg(F.sum("quantidade")).first()[0]
        assert total == metrics.score_rows(star, p, None).count(), p
    hist = metrics.histogram(metrics.score_summary_hier(star, Hierarchy()))
    assert hist.agg(F.sum("quantidade")).first()[0] == metrics.score_rows_hier(star, Hierarchy()).count()


def test_orphans_matched_and_null_keys_add_up_to_all_answers(spark, star):
    orphans = {r["coluna"]: r["orfaos"] for r in audit.orphan_counts(star).collect()}
    total = star.fact.count()
    for _, column, dim, key in audit.RELATIONS:
        keys = star[dim].select(F.col(key).alias(column)).distinct()
        matched = star.fact.join(keys, column, "left_semi").count()
        nulls = star.fact.where(F.col(column).isNull()).count()
        assert orphans[column] + matched + nulls == total, column


def py_share(part: int, total: int) -> float | None:
    """100 * part / total to one decimal, exact halves to even, computed on fractions."""
    from fractions import Fraction
    if total == 0:
        return None
    tenths = Fraction(1000 * part, total)
    whole, rest = divmod(tenths, 1)
    if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and whole % 2 == 1):
        whole += 1
    return int(whole) / 10


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(0, 10**12).flatmap(lambda t: st.tuples(st.integers(0, t), st.just(t))),
                min_size=1, max_size=200))
def test_share_percent_equals_exact_rounding(spark, pairs):
    from enquete.functions import share_percent
    pairs += [(1, 8), (49, 400), (1, 2000), (0, 0)]  # exact halves (12.5, 12.25, 0.05) and an empty total
    df = spark.createDataFrame(pairs, "part long, total long")
    for row in df.select("part", "total", share_percent("part", "total").alias("p")).collect():
        assert row["p"] == py_share(row["part"], row["total"]), (row["part"], row["total"])


def py_round_half_even(value) -> int:
    from fractions import Fraction
    whole, rest = divmod(Fraction(value), 1)
    if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and whole % 2 == 1):
        whole += 1
    return int(whole)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(1, 10**9).flatmap(lambda n: st.tuples(st.integers(0, n), st.just(n))),
                min_size=1, max_size=200))
def test_rounded_mean_equals_exact_rounding(spark, pairs):
    from fractions import Fraction

    from enquete.operators.stats import rounded_mean
    pairs += [(1, 200), (3, 200), (119, 200), (1, 8)]  # means 0.5, 1.5, 59.5 and 12.5
    df = spark.createDataFrame([(100 * k, n) for k, n in pairs], "wide_sum long, wide_n long")
    for row in df.select("wide_sum", "wide_n", rounded_mean().alias("r")).collect():
        want = py_round_half_even(Fraction(row["wide_sum"], row["wide_n"]))
        assert row["r"] == want, (row["wide_sum"], row["wide_n"])
