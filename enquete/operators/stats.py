"""Answer statistics: per-key sums and counts of every scale.

Dashboard metrics are means and counts, so the fact table is first reduced to
per-key sufficient statistics (score sums and counts) and only then joined to
dimensions and re-aggregated. The partial aggregation runs map-side before the
shuffle, which makes a hot key (a unit holding a third of all answers) cost the
same as any other, and the joins that follow see a handful of rows per key
instead of every answer. An answer matching several dimension rows still counts
once per match, because each match repeats the key's statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enquete.functions import (
    NARROW_NEGATIVE, NARROW_POSITIVE, NEUTRAL, THREE_POINT_NEUTRAL, WIDE_NEGATIVE,
    WIDE_POSITIVE, narrow_score, round_half_even, strip_spaces, three_point_score, wide_score,
)

T = "__t"  # the trimmed answer, computed once per row

# Statistic columns of each measure.
MEASURES: dict[str, tuple[str, ...]] = {
    "rows": ("n",),
    "wide": ("wide_sum", "wide_n"),
    "narrow": ("narrow_sum", "narrow_n"),
    "three_point": ("nota_sum", "nota_n", "nota_100", "nota_50", "nota_0"),
    "classes": ("n_pos", "n_neu", "n_neg"),
}


def _flag(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def _row_aggs(measure: str) -> list[Column]:
    t = F.col(T)
    if measure == "rows":
        return [F.count(F.lit(1)).alias("n")]
    if measure == "wide":
        s = wide_score(t, trimmed=True)
        return [F.sum(s).cast("long").alias("wide_sum"), F.count(s).alias("wide_n")]
    if measure == "narrow":
        v = narrow_score(t, trimmed=True)
        return [F.sum(v).cast("long").alias("narrow_sum"), F.count(v).alias("narrow_n")]
    if measure == "three_point":
        pos, mid, neg = t.isin(*NARROW_POSITIVE), t.isin(*THREE_POINT_NEUTRAL), t.isin(*NARROW_NEGATIVE)
        return [F.sum(three_point_score(t, trimmed=True)).alias("nota_sum"),
                _flag(pos | mid | neg).alias("nota_n"),
                _flag(pos).alias("nota_100"), _flag(mid).alias("nota_50"), _flag(neg).alias("nota_0")]
    if measure == "classes":
        return [_flag(t.isin(*WIDE_POSITIVE)).alias("n_pos"), _flag(t.isin(*NEUTRAL)).alias("n_neu"),
                _flag(t.isin(*WIDE_NEGATIVE)).alias("n_neg")]
    raise ValueError(f"unknown measure {measure}")


def stat_columns(*measures: str) -> list[str]:
    return [c for m in measures for c in MEASURES[m]]


def with_trimmed(answers: DataFrame, *keys: str | Column) -> DataFrame:
    """Keys plus the trimmed answer: the only columns statistics need from a scan."""
    return answers.select(*keys, strip_spaces("resposta").alias(T))


ALL_MEASURES = tuple(MEASURES)


def is_compact(df: DataFrame) -> bool:
    """Whether ``df`` already holds answer statistics (see :func:`compact_answers`)."""
    return all(c in df.columns for c in stat_columns(*ALL_MEASURES))


def compact_answers(answers: DataFrame, keys) -> DataFrame:
    """Every statistic of every scale per ``keys``: a reusable reduced answer table.

    Any metric grouped by a subset of ``keys`` can be computed from it exactly
    (sums and counts re-aggregate), so one scan of the answers can feed many jobs.
    """
    return answer_stats(answers, keys, *ALL_MEASURES)


def answer_stats(answers: DataFrame, keys, *measures: str) -> DataFrame:
    """Group answers by ``keys`` into the statistic columns of ``measures``.

    ``keys`` are column names or aliased expressions of the answer table.
    ``answers`` may also be a compact statistics table whose keys include
    ``keys``; its statistics are then re-aggregated.
    """
    keys = list(keys)
    if is_compact(answers):
        return answers.groupBy(*keys).agg(*sum_stats(*measures))
    trimmed = with_trimmed(answers, *keys)
    names = [k if isinstance(k, str) else trimmed.columns[i] for i, k in enumerate(keys)]
    aggs = [a for m in measures for a in _row_aggs(m)]
    return trimmed.groupBy(*names).agg(*aggs)


def sum_stats(*measures: str) -> list[Column]:
    """Re-aggregation of statistic columns (after a join or for coarser keys)."""
    return [F.sum(c).cast("double" if c == "nota_sum" else "long").alias(c)
            for c in stat_columns(*measures)]


def zero_filled(df: DataFrame, *measures: str) -> DataFrame:
    """Counts of an empty selection as 0 instead of null (sums of scores stay null)."""
    cols = [c for c in stat_columns(*measures) if c not in ("wide_sum", "narrow_sum", "nota_sum")]
    return df.fillna(0, subset=cols)


def wide_mean(prefix: str = "wide") -> Column:
    """Unrounded mean of a score from its sum and count; null without scored answers."""
    return F.when(F.col(f"{prefix}_n") > 0, F.col(f"{prefix}_sum") / F.col(f"{prefix}_n"))


def rounded_mean(prefix: str = "wide") -> Column:
    """Mean of a score rounded half to even to an integer; null without scored answers."""
    return round_half_even(wide_mean(prefix))


def three_point_mean() -> Column:
    """Mean three-point score, 0.0 when nothing is scored."""
    return F.coalesce(F.when(F.col("nota_n") > 0, F.col("nota_sum") / F.col("nota_n")), F.lit(0.0))


def histogram_counts() -> Column:
    """Five bin counts over [0, 100]; three-point values fall only in bins 0, 2 and 4."""
    zero = F.lit(0).cast("long")
    return F.array(F.coalesce(F.col("nota_0"), zero), zero, F.coalesce(F.col("nota_50"), zero),
                   zero, F.coalesce(F.col("nota_100"), zero))
