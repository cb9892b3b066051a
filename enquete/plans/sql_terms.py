"""Shared terms of the reference SQL (DuckDB dialect) the queries are tested against.

Each query module keeps its own SQL beside its code; these are the answer
scales written the plain way, one CASE per answer row, over tables registered
as views under their stored names.
"""

from enquete.functions.vocab import (
    NARROW_NEGATIVE, NARROW_POSITIVE, NEUTRAL, THREE_POINT_NEUTRAL, WIDE_NEGATIVE, WIDE_POSITIVE,
)


def in_list(values) -> str:
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


def trimmed(col: str = "resposta") -> str:
    """Answer without leading/trailing Unicode space separators."""
    return rf"regexp_replace({col}, '^\p{{Zs}}+|\p{{Zs}}+$', '', 'g')"


def wide(col: str = "resposta") -> str:
    t = trimmed(col)
    return f"(CASE WHEN {t} IN {in_list(WIDE_POSITIVE)} THEN 100 WHEN {t} IN {in_list(WIDE_NEGATIVE)} THEN 0 END)"


def narrow(col: str = "resposta") -> str:
    t = trimmed(col)
    return f"(CASE WHEN {t} IN {in_list(NARROW_POSITIVE)} THEN 100 WHEN {t} IN {in_list(NARROW_NEGATIVE)} THEN 0 END)"


def three_point(col: str = "resposta") -> str:
    t = trimmed(col)
    return (f"(CASE WHEN {t} IN {in_list(NARROW_POSITIVE)} THEN 100.0::DOUBLE "
            f"WHEN {t} IN {in_list(THREE_POINT_NEUTRAL)} THEN 50.0::DOUBLE "
            f"WHEN {t} IN {in_list(NARROW_NEGATIVE)} THEN 0.0::DOUBLE END)")


def is_positive(col: str = "resposta") -> str:
    return f"({trimmed(col)} IN {in_list(WIDE_POSITIVE)})"


def is_neutral(col: str = "resposta") -> str:
    return f"({trimmed(col)} IN {in_list(NEUTRAL)})"


def is_negative(col: str = "resposta") -> str:
    return f"({trimmed(col)} IN {in_list(WIDE_NEGATIVE)})"


def count_if(cond: str) -> str:
    return f"CAST(COALESCE(SUM(CASE WHEN {cond} THEN 1 ELSE 0 END), 0) AS BIGINT)"


def rounded(expr: str) -> str:
    return f"CAST(round_even({expr}, 0) AS INTEGER)"


WIDE = wide()
NARROW = narrow()
THREE_POINT = three_point()
TRIMMED = trimmed()
POSITIVE, NEUTRAL_CLASS, NEGATIVE = is_positive(), is_neutral(), is_negative()
