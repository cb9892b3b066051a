"""Text quality learnt without labels: voting heuristics, their accuracies, a linear scorer."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enquete.llm.common import whole
from enquete.llm.ngrams import hashed_ngrams

BAD, UNSURE, GOOD = 0, 1, 2
BUCKETS = 1024

# Kind of each byte: 0 control, 1 blank, 2 line end, 3 lower or non-ASCII, 4 upper,
# 5 digit, 6 sentence mark, 7 other sign.
_KIND = np.full(256, 7, dtype=np.uint8)
_KIND[:32] = 0
_KIND[[9, 11, 12, 13, 32]] = 1
_KIND[10] = 2
_KIND[97:123] = 3
_KIND[128:] = 3
_KIND[65:91] = 4
_KIND[48:58] = 5
_KIND[[ord(c) for c in ".,;:?!'\"()-"]] = 6

# Measure, and the bounds that make it vote: from the first on bad, up to the second
# good, between them unsure.
LABELLERS = (
    ("signs", 0.06, 0.02),          # signs that sentences don't need, of all characters
    ("signed words", 0.3, 0.1),     # words with such a sign
    ("no letters", 0.35, 0.2) ,     # characters other than letters, blanks left out
    ("marks", 0.12, 0.06),          # sentence marks, of all characters
    ("repeats", 0.2, 0.05),         # words equal to the one before
    ("capitals", 0.5, 0.2),         # upper-case letters, of ASCII letters
    ("lone signs", 0.08, 0.02),     # words without letter or digit
    ("few words", 0.8, 0.6),        # words that came before in their block, in the worst block
    ("controls", 0.01, 0.001),      # control characters
)
# Added to every total, so that a few characters or words can't look bad.
CHARS, WORDS = 40, 10
# Words in a block. Long texts repeat more words than short ones, blocks don't.
BLOCK = 200
# The scorer sees which of these a measure reaches: beyond good, half way to bad, and bad.
# A worse text reaches all that a milder one does.
STEPS = np.array([(np.nextafter(good, 1), (good + bad) / 2, bad) for _, bad, good in LABELLERS])
# A bad vote makes a text at least e ** SURE times less likely to be good, as good texts hardly
# ever reach the bad bounds. Else a fault that only one labeller sees would pass for good.
SURE = 7


def measures(text: str, patterns: bool = True) -> tuple[np.ndarray, np.ndarray | None]:
    """The labellers' measures of a text, and hashed frequencies of its character patterns."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    kinds = _KIND[np.frombuffer(raw, dtype=np.uint8)]
    many = np.bincount(kinds, minlength=8)
    n_chars, n_words = len(kinds) + CHARS, len(words) + WORDS
    word_no = np.cumsum((kinds == 1) | (kinds == 2))
    repeats = sum(map(eq, words, words[1:]))
    # Runs of one kind count once, so patterns show how kinds follow each other.
    runs = kinds[np.flatnonzero(np.diff(kinds, prepend=255))]
    spaced = np.concatenate([[1], runs, [1]])
    alone = (spaced[1:-1] >= 6) & (spaced[:-2] <= 2) & (spaced[2:] <= 2)
    blocks = (words[i:i + BLOCK] for i in range(0, len(words), BLOCK))
    few_words = max(((len(b) - len(set(b))) / (len(b) + WORDS) for b in blocks), default=0.0)
    values = np.array([
        many[7] / n_chars, len(np.unique(word_no[kinds == 7])) / n_words, many[5:].sum() / (many[3:].sum() + CHARS),
        many[6] / n_chars, repeats / n_words, many[4] / (many[3] + many[4] + CHARS), alone.sum() / n_words,
        few_words, many[0] / n_chars])
    if not patterns:
        return values, None
    seen = hashed_ngrams(runs, (1, 2, 3, 4), BUCKETS - 128).astype(np.float32) / (len(runs) + WORDS)
    steps = (values[:, None] >= STEPS).astype(np.float32).reshape(-1)
    return values, np.concatenate([seen, steps, np.zeros(128 - len(steps), dtype=np.float32)])


def votes(values: np.ndarray) -> str:
    """One digit per labeller: 0 bad, 1 unsure, 2 good."""
    return "".join(str(BAD if v >= bad else GOOD if v <= good else UNSURE)
                   for v, (_, bad, good) in zip(values, LABELLERS, strict=True))


def weigh_votes(patterns: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Chance of being good for each vote pattern, by expectation maximisation.

    Starts from the number of bad votes. Each round estimates how often each labeller
    casts each vote on good and on bad texts, then the chances that follow from it.
    """
    cast = np.array([[int(v) for v in p] for p in patterns])
    n = np.array(list(patterns.values()), dtype=float)
    good = np.array([0.9, 0.3, 0.05])[np.minimum((cast == BAD).sum(1), 2)]
    for _ in range(rounds):
        share = np.clip((n * good).sum() / n.sum(), 0.01, 0.99)
        odds = np.full(len(n), np.log(share / (1 - share)))
        for labeller in cast.T:
            for vote in (BAD, UNSURE, GOOD):
                on = labeller == vote
                in_good = ((n * good)[on].sum() + 1) / ((n * good).sum() + 3)
                in_bad = ((n * (1 - good))[on].sum() + 1) / ((n * (1 - good)).sum() + 3)
                evidence = np.log(in_good / in_bad)
                odds[on] += min(evidence, -SURE) if vote == BAD else evidence
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return dict(zip(patterns, good.tolist(), strict=True))


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias, -30, 30))))


def _train(rows: np.ndarray, good: np.ndarray, rounds: int = 250, rate: float = 0.5, decay: float = 1e-5) -> QualityModel:
    """Logistic weights for soft labels, with a step size per weight."""
    good = good.astype(np.float32)
    weights, bias = np.zeros(rows.shape[1], dtype=np.float32), np.float32(0)
    seen = np.full(rows.shape[1] + 1, 1e-8, dtype=np.float32)
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(rows @ weights + bias, -30, 30))) - good
        slope = np.append(rows.T @ error / len(rows) + decay * weights, error.mean())
        seen += slope ** 2
        step = rate * slope / np.sqrt(seen)
        weights -= step[:-1]
        bias -= step[-1]
    return QualityModel(weights, bias)


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = 4000) -> QualityModel:
    """Learn from the texts alone.

    The votes of all texts are counted by pattern, of which there are at most
    3 ** len(LABELLERS). The scorer learns their posterior labels from the
    ``sample_rows`` texts of smallest id hash.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), whole(text_col).alias("text"))

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            cast = rows["text"].map(lambda t: votes(measures(t, patterns=False)[0]))
            yield cast.value_counts().rename_axis("votes").reset_index(name="n")

    counted = texts.select("text").mapInPandas(vote, "votes string, n bigint").groupBy("votes").agg(F.sum("n").alias("n"))
    patterns = {r["votes"]: r["n"] for r in counted.collect()}
    if not patterns:
        return QualityModel(np.zeros(BUCKETS), 0.0)
    chances = weigh_votes(dict(sorted(patterns.items())))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            both = [measures(t) for t in rows["text"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "votes": [votes(v) for v, _ in both],
                                "features": [f.astype(np.float32).tobytes() for _, f in both]})

    order = F.xxhash64("chosen")
    chosen = texts.select(F.col("doc_id").alias("chosen")).distinct().orderBy(order, "chosen").limit(sample_rows)
    # An id may stand for many rows, so the rows are limited as well.
    sample = (texts.join(F.broadcast(chosen), F.col("doc_id").eqNullSafe(F.col("chosen")), "left_semi")
              .mapInPandas(describe, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, votes string, features binary")
              .orderBy("doc_id", "features").limit(sample_rows).toPandas())
    rows = np.stack([np.frombuffer(f, dtype=np.float32) for f in sample["features"]])
    return _train(rows, sample["votes"].map(chances).to_numpy())


def rate(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text",
         threshold: float = 0.5) -> DataFrame:
    """doc_id, score (0 to 1) and kept, whether the score reaches ``threshold``.

    Texts without a word, null ones included, have score 0.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), whole(text_col).alias("text"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            scores = [model.score(measures(t)[1]) if t and not t.isspace() else 0.0 for t in rows["text"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "score": scores, "kept": [s >= threshold for s in scores]})

    return texts.mapInPandas(score, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double, kept boolean")


def drop_poor(docs: DataFrame, model: QualityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that ``rate`` rejects; all columns stay as they are."""
    def keep(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([bool(t) and not t.isspace() and model.score(measures(t)[1]) >= threshold for t in texts],
                            dtype=bool)

    return docs.where(F.pandas_udf(keep, "boolean")(whole(text_col)))
