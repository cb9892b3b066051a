"""Spelling variants: rare words that are one edit away from a much commoner one.

Two words one edit apart share one of the two halves of the shorter word, moved by at most
one place. So every word is filed under its two halves, and every word also looks
for its own parts that could be such a half: of a word as long as itself or one shorter,
at the same place or one further on. Words that meet are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enquete.llm.common import settled, whole

LETTERS = r"[A-Za-zÀ-ÿ]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and word: every run of Latin letters of every text, A-Z in lower case.

    Repeats stay; null and empty texts have none.
    """
    lower = F.translate(whole(text_col), _UPPER, _UPPER.lower())
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))


def _part(word: Column, at: Column, size: Column) -> Column:
    return F.substring(word, at + 1, size)


def _halves(words: DataFrame) -> DataFrame:
    """Both halves of every word: its length, where the half starts, the half and the rest."""
    word, length = F.col("word"), F.length("word")
    cut = F.floor(length / 2).cast("int")
    halves = F.array(F.struct(F.lit(0).alias("at"), _part(word, F.lit(0), cut).alias("half"), _part(word, cut, length).alias("rest")),
                     F.struct(cut.alias("at"), _part(word, cut, length).alias("half"), _part(word, F.lit(0), cut).alias("rest")))
    return words.select(word.alias("a"), F.col("n").alias("n_a"), length.alias("length"), F.explode(halves).alias("h")).select(
        "a", "n_a", "length", "h.*")


def _grams(words: DataFrame) -> DataFrame:
    """The parts of every word that could be half of a word as long or one shorter."""
    word, own = F.col("word"), F.length("word")

    def gram(shorter: int, second: bool, moved: int) -> Column:
        length = own - shorter
        cut = F.floor(length / 2).cast("int")
        at, size = (cut, length - cut) if second else (F.lit(0), cut)
        rest = F.concat(_part(word, F.lit(0), at + moved), _part(word, at + moved + size, own))
        return F.struct(length.alias("length"), at.alias("at"), _part(word, at + moved, size).alias("half"), rest.alias("rest"),
                        F.lit(shorter).alias("shorter"))

    parts = [gram(shorter, second, moved) for shorter in (0, 1) for second in (False, True) for moved in range(shorter + 1)]
    return words.select(word.alias("b"), F.col("n").alias("n_b"), F.explode(F.array(*parts)).alias("g")).select("b", "n_b", "g.*")


def _without_one(rest: Column) -> Column:
    """The text without its first, second, ... character."""
    return F.transform(F.sequence(F.lit(1), F.length(rest)),
                       lambda i: F.concat(F.substring(rest, F.lit(1), i - 1), F.substring(rest, i + 1, F.length(rest))))


KEY = ["length", "at", "half"]


def near_words(words: DataFrame, crowd: int = 100) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced character: a, n_a, b, n_b.

    ``words`` has distinct words of two characters or more with their counts n. Each
    pair comes once, the shorter word as a. Where more than ``crowd`` words share a half,
    they meet only if their other halves agree but for one character as well, so no
    group makes all its pairs and none is left out.
    """
    halves, grams = _halves(words), _grams(words)
    crowds = settled(grams.groupBy(*KEY).count().where(F.col("count") > crowd).drop("count"))

    few = halves.join(crowds, KEY, "left_anti").join(grams.withColumnRenamed("rest", "rest_b"), KEY)
    # Rests of equal length agree without the character at one place; a longer one without any one.
    placed = lambda rest: F.transform(_without_one(rest), lambda t, i: F.concat(i.cast("string"), F.lit(" "), t))
    rest = F.col("rest")
    left = halves.join(crowds, KEY, "left_semi").withColumn(
        "match", F.explode(F.array_append(placed(rest), F.concat(F.lit("+"), rest)))).drop("rest")
    right = grams.join(crowds, KEY, "left_semi").withColumn("match", F.explode(F.when(
        F.col("shorter") == 0, placed(rest)).otherwise(F.transform(_without_one(rest), lambda t: F.concat(F.lit("+"), t))))).drop("rest")
    columns = ["a", "n_a", "b", "n_b", "shorter"]
    met = few.select(*columns).unionByName(left.join(right, [*KEY, "match"]).select(*columns))
    once = (F.col("shorter") == 1) | (F.col("a") < F.col("b"))
    return met.where(once & (F.levenshtein("a", "b", 1) == 1)).drop("shorter").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """word and root: where the forms lead. Each round doubles the steps taken."""
    steps = settled(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        steps = settled(steps.join(ahead, "root", "left").select("word", F.coalesce("_next", "root").alias("root"),
                                                                 F.col("_next").isNotNull().alias("_moved")))
        if steps.where("_moved").isEmpty():
            return steps.drop("_moved")
        steps = steps.drop("_moved")


def spelling_variants(occurrences: DataFrame, word_col: str = "word", least_length: int = 6, least_count: int = 5,
                      ratio: int = 5) -> DataFrame:
    """The commoner form of every word: word, n, n_near, form, form_n and root.

    Counts the words of ``occurrences`` (null ones don't count) and keeps those of
    ``least_length`` characters and ``least_count`` occurrences or more. A word's form is
    the commonest word one edit away (of equally common ones the first in order of code
    points), if that is at least ``ratio`` times as common; else null. ``root`` is where
    following the forms ends: the word itself if it has none. ``ratio`` must be over 1.
    """
    if ratio <= 1:
        raise ValueError("ratio must be over 1")
    words = settled(occurrences.where(F.length(word_col) >= max(least_length, 2)).groupBy(F.col(word_col).alias("word"))
                    .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count))
    pairs = settled(near_words(words))
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= ratio * F.col("n")
    rated = settled(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.near")).alias("form"),
        F.when(common, -F.col("best.less")).alias("form_n")))
    roots = _roots(rated.where("form is not null"))
    return rated.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
