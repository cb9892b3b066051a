"""Rounding, bands and chart classes derived from scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score cut-offs shared by the priority band and the status colour.
CRITICAL_BELOW = 60
IMPORTANT_UP_TO = 75

# Histogram: five equal bins over [0, 100], the last one closed at 100.
HISTOGRAM_BINS = 5
HISTOGRAM_WIDTH = 20

# Bin colours by bin centre: red below 40, grey below 60, green otherwise.
RED = "#dc3545"
GREY = "#adb5bd"
GREEN = "#198754"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(col: Column | str) -> Column:
    """Round a mean to an integer, exact halves to the even neighbour (0.5 → 0, 2.5 → 2)."""
    return F.bround(_col(col), 0).cast("int")


def priority_band(score: Column | str) -> Column:
    """'Crítico' below 60, 'Importante' up to 75, 'Médio' above."""
    s = _col(score)
    return (F.when(s < CRITICAL_BELOW, F.lit("Crítico"))
            .when(s <= IMPORTANT_UP_TO, F.lit("Importante"))
            .when(s.isNotNull(), F.lit("Médio")))


def status_color(score: Column | str) -> Column:
    """Card colour of an overall score: 'red' below 60, 'yellow' up to 75, else 'green'."""
    s = _col(score)
    return (F.when(s < CRITICAL_BELOW, F.lit("red"))
            .when(s <= IMPORTANT_UP_TO, F.lit("yellow"))
            .otherwise(F.lit("green")))


def histogram_bin(value: Column | str) -> Column:
    """Bin 0..4 of a 0-100 value; 100 falls in the last bin."""
    v = _col(value)
    return F.least(F.floor(v / HISTOGRAM_WIDTH), F.lit(HISTOGRAM_BINS - 1)).cast("int")


def bin_color(center: Column | str) -> Column:
    """Colour class of a histogram bin by its centre."""
    c = _col(center)
    return F.when(c < 40, F.lit(RED)).when(c < 60, F.lit(GREY)).otherwise(F.lit(GREEN))


def share_percent(part: Column | str, total: Column | str) -> Column:
    """Exact 100 * part / total to one decimal, halves to even; null when total is 0.

    Computed on integers (tenths of a percent with the remainder) so that no
    binary or decimal intermediate rounding can move an exact half.
    """
    p, t = _col(part).cast("long"), _col(total).cast("long")
    scaled = p * 1000
    r = F.pmod(scaled, t)
    q = ((scaled - r) / t).cast("long")
    up = (2 * r > t) | ((2 * r == t) & (q % 2 == 1))
    tenths = q + F.when(up, 1).otherwise(0)
    return F.when(t > 0, tenths / 10.0)
