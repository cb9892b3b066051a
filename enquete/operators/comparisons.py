"""Fair comparisons of courses: adjusted for their questions, and tested against chance."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enquete.operators import metrics
from enquete.operators.ordering import fixed, number_rows
from enquete.operators.stats import answer_stats
from enquete.sources.star import Star

# The least squares end when the remaining errors are this small a part of the first ones.
TOLERANCE = 1e-12
# Fewer forms than this say too little about chance.
MIN_FORMS = 30
# Expected share of false ones among the flagged differences.
FALSE_DISCOVERIES = 0.05


class QuestionSums:
    """Sums over all courses with one number per question, worked out by Spark tasks.

    The answers are reduced to one row per course, with its questions, their scored
    answers and score sums. Only vectors as long as the question list reach the driver.
    """

    def __init__(self, answers: DataFrame) -> None:
        known = answers.where(F.col("cod_curso").isNotNull() & F.col("id_pergunta").isNotNull())
        cells = fixed(answer_stats(known, ["cod_curso", "id_pergunta"], "wide").where("wide_n > 0"))
        self.courses = fixed(cells.groupBy("cod_curso").agg(F.collect_list(F.struct("id_pergunta", "wide_n", "wide_sum")).alias("c")).select(
            "cod_curso", F.col("c.id_pergunta").alias("questions"), F.col("c.wide_n").alias("n"), F.col("c.wide_sum").alias("total")))
        asked = cells.groupBy("id_pergunta").agg(F.sum("wide_n").alias("n")).toPandas().sort_values("id_pergunta")
        self.questions, self.n = asked["id_pergunta"].to_numpy(), asked["n"].to_numpy(dtype=np.float64)

    def _gather(self, of_course, combine, start: np.ndarray) -> np.ndarray:
        """``start``, with what ``of_course(places, n, total)`` gives to places of the question list combined into it."""
        questions = self.questions

        def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            places, values = [], []
            for rows in batches:
                for own, n, total in zip(rows["questions"], rows["n"], rows["total"], strict=True):
                    place, value = of_course(np.searchsorted(questions, own), n, total)
                    places.append(place)
                    values.append(value)
            if places:
                made = pd.DataFrame({"place": np.concatenate(places), "value": np.concatenate(values).astype(np.float64)})
                yield made.groupby("place", as_index=False)["value"].agg(combine)

        found = self.courses.mapInPandas(work, "place bigint, value double").groupBy("place").agg(
            getattr(F, combine)("value").alias("value")).toPandas()
        out = start.copy()
        out[found["place"].to_numpy(dtype=np.int64)] = found["value"].to_numpy()
        return out

    def errors(self, values: np.ndarray, scores: float = 1.0) -> np.ndarray:
        """Per question, the sum of errors left by question ``values`` when every course takes its best value.

        ``scores`` = 0 leaves the answers out, which gives the part that depends on ``values``.
        """
        def of_course(place, n, total):
            left = scores * total - n * values[place]
            return place, left - n * (left.sum() / n.sum())

        return self._gather(of_course, "sum", np.zeros(len(values)))

    def groups(self) -> np.ndarray:
        """Per question the group it belongs to; courses that share questions join them."""
        alone = np.arange(len(self.questions))
        group = alone
        while True:
            def of_course(place, n, total, group=group):
                own = np.unique(group[place])
                return own, np.full(len(own), own[0])

            lowest = self._gather(of_course, "min", alone.astype(np.float64)).astype(np.int64)
            if (lowest == alone).all():
                return group
            while (lowest[lowest] != lowest).any():
                lowest = lowest[lowest]
            group = lowest[group]

    def question_values(self) -> np.ndarray:
        """The question values of the least squares, by conjugate gradients."""
        values = np.zeros(len(self.questions))
        left = self.errors(values)
        step = scaled = left / self.n
        size = first = float(left @ scaled)
        for _ in range(10 * len(values)):
            if size <= TOLERANCE ** 2 * first:
                break
            change = -self.errors(step, scores=0.0)
            length = size / float(step @ change)
            values = values + length * step
            left = left - length * change
            scaled = left / self.n
            size, before = float(left @ scaled), size
            step = scaled + size / before * step
        return values


def adjusted_course_scores(answers: DataFrame) -> DataFrame:
    """Mean wide score per course, and the same corrected for how well its questions do everywhere.

    Every score is explained as a course's value plus a question's value with least squared
    errors. Courses are comparable within a group (``grupo``, its smallest course) that
    shares questions; there the question values average 0 over the answers. Answers without
    course, question or score are left out.
    """
    sums = QuestionSums(answers)
    questions, values, group = sums.questions, sums.question_values(), sums.groups()
    if len(questions):
        mean = np.bincount(group, sums.n * values) / np.maximum(np.bincount(group, sums.n), 1)
        values = values - mean[group]

    def adjust(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for course, own, n, total in zip(*(rows[c] for c in ("cod_curso", "questions", "n", "total")), strict=True):
                place = np.searchsorted(questions, own)
                out.append((course, n.sum(), total.sum() / n.sum(), (total - n * values[place]).sum() / n.sum(), group[place[0]]))
            yield pd.DataFrame(out, columns=["cod_curso", "respostas", "media", "ajustada", "joined"])

    adjusted = sums.courses.mapInPandas(adjust, "cod_curso bigint, respostas bigint, media double, ajustada double, joined bigint")
    names = adjusted.groupBy("joined").agg(F.min("cod_curso").alias("grupo"))
    return adjusted.join(names, "joined").drop("joined")


def _chance(z: Column) -> Column:
    """Probability that a normal value lies at least as far from 0 as ``z``."""
    def beyond(values: pd.Series) -> pd.Series:
        return values.map(lambda v: math.erfc(abs(v) / math.sqrt(2)))

    return F.pandas_udf(beyond, "double")(z)


def _variance(c: dict[str, Column]) -> Column:
    """Variance of a mean score whose answers come in forms, from sums over the forms.

    It is exactly 0 when all forms have the same mean.
    """
    mean = c["hits"] / c["n"]
    squares = c["hits2"] - 2 * mean * c["hits_n"] + mean * mean * c["n2"]
    forms = c["forms"] / F.greatest(c["forms"] - 1, F.lit(1))
    return F.when(c["low"] < c["high"], 10_000 * forms * squares / (c["n"].cast("double") * c["n"])).otherwise(0.0)


def course_differences(star: Star) -> DataFrame:
    """Each course's score per axis against all other courses, and whether it truly stands out.

    A respondent's answers go together, so chance is measured between forms. ``destaque``
    flags differences so that about one in twenty flagged ones is false (Benjamini and
    Hochberg's rule). ``z`` and ``destaque`` are null with fewer than 30 forms on either
    side or without any variation. The comparison runs over one row per course and axis.
    """
    per_form = metrics.axis_stats_by(star, star.fact, "cod_curso", "id_pesquisa").where(F.col("grupo_pergunta").isNotNull())
    hits, n = (F.col("wide_sum") / 100).cast("long"), F.col("wide_n")  # a score is 100 or 0
    sums = {"forms": F.count(F.lit(1)), "n": F.sum(n), "hits": F.sum(hits), "hits2": F.sum(hits * hits),
            "hits_n": F.sum(hits * n), "n2": F.sum(n * n)}
    share = hits / n
    courses = per_form.groupBy("cod_curso", F.col("grupo_pergunta").alias("eixo")).agg(
        *[c.alias(name) for name, c in sums.items()], F.min(share).alias("low"), F.max(share).alias("high"))

    axis = Window.partitionBy("eixo")
    before = axis.orderBy("cod_curso").rowsBetween(Window.unboundedPreceding, -1)
    after = axis.orderBy("cod_curso").rowsBetween(1, Window.unboundedFollowing)
    own = {c: F.col(c) for c in (*sums, "low", "high")}
    others = {c: F.col(f"other_{c}") for c in own}
    compared = courses.select("*", *[(F.sum(c).over(axis) - F.col(c)).alias(f"other_{c}") for c in sums],
                              F.least(F.min("low").over(before), F.min("low").over(after)).alias("other_low"),
                              F.greatest(F.max("high").over(before), F.max("high").over(after)).alias("other_high"))
    mean = lambda c: F.when(c["n"] > 0, 100 * c["hits"] / c["n"])
    enough = (own["forms"] >= MIN_FORMS) & (others["forms"] >= MIN_FORMS) & (
        (own["low"] < own["high"]) | (others["low"] < others["high"]))
    spread = F.sqrt(_variance(own) + _variance(others))
    scored = fixed(compared.select("cod_curso", "eixo", F.col("forms").alias("formularios"), mean(own).alias("media"),
                                   mean(others).alias("media_outros"),
                                   F.when(enough, (mean(own) - mean(others)) / spread).alias("z"))
                   .withColumn("p", F.when(F.col("z").isNotNull(), _chance(F.coalesce("z", F.lit(0.0))))))

    tested = scored.where("z is not null").select("p")
    allowed = FALSE_DISCOVERIES * F.col("place") / max(tested.count(), 1)
    last = number_rows(tested, [F.col("p")], "place").where(F.col("p") <= allowed).agg(F.max("p")).first()[0]
    return scored.withColumn("destaque", F.col("p") <= F.lit(-1.0 if last is None else last)).drop("p")
