"""Language of texts: sparse multinomial regression on TF-IDF character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enquete.llm.ngrams import code_points, hashed_ngrams

ORDERS, BUCKETS = (1, 2, 3), 4096
UNKNOWN = "und"
SAMPLE_PARTS = 16


def _counts(text: str) -> np.ndarray:
    """Bucket counts of the text's letters and blanks in lower case."""
    codes = code_points(text.lower())
    plain = codes < 128
    letter = ~plain | ((codes >= 97) & (codes <= 122))
    codes = np.where(letter, codes, 32)
    return hashed_ngrams(codes[(codes != 32) | np.append(True, codes[:-1] != 32)], ORDERS, BUCKETS)


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length 1, with logarithmic counts."""
    rows = np.log1p(counts) * idf
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    """Weights per bucket and language; scores are calibrated by ``temperature``."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        if text is None or not self.languages or not any(c.isalpha() for c in text):
            return UNKNOWN, 0.0
        chances = _softmax(_weighted(_counts(text), self.idf) @ self.weights / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(min(chances[best], 1.0))


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def follow_the_leader(rows: np.ndarray, labels: np.ndarray, n_labels: int, epochs: int = 6, alpha: float = 2.0,
                      beta: float = 1.0, l1: float = 0.02, l2: float = 0.02, batch: int = 8) -> np.ndarray:
    """Multinomial weights by the follow-the-regularised-leader rule with per-weight
    rates; ``l1`` keeps weights at zero until enough gradient speaks for them."""
    leader = np.zeros((rows.shape[1], n_labels))
    squares = np.zeros_like(leader)
    weights = np.zeros_like(leader)
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for some in np.array_split(order.permutation(len(rows)), max(1, len(rows) // batch)):
            x = rows[some]
            error = _softmax(x @ weights)
            error[np.arange(len(some)), labels[some]] -= 1
            slope = x.T @ error
            grown = squares + slope ** 2
            leader += slope - (np.sqrt(grown) - np.sqrt(squares)) / alpha * weights
            squares = grown
            weights = np.where(np.abs(leader) <= l1, 0.0, -(leader - np.sign(leader) * l1)
                               / ((beta + np.sqrt(squares)) / alpha + l2))
    return weights


def _temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the labels are likeliest."""
    choices = np.geomspace(0.02, 20, 120)
    chance = [np.log(np.maximum(_softmax(scores / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in choices]
    return float(choices[int(np.argmax(chance))])


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        per_language: int = 500) -> LanguageModel:
    """Learn from labelled texts; rows without text or label are left out.

    Document frequencies come from all labelled texts. Weights come from at most
    ``per_language`` texts of each language, those of smallest id hash; a fifth of
    them sets the temperature instead.
    """
    known = labelled.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                            F.col(lang_col).alias("lang")).where("text is not null and lang is not null")

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, n = np.zeros(BUCKETS, dtype=np.int64), 0
        for rows in batches:
            for text in rows["text"]:
                seen += _counts(text) > 0
                n += 1
        yield pd.DataFrame({"bucket": np.arange(-1, BUCKETS), "n": np.append(n, seen)})

    totals = (known.select("text").mapInPandas(frequencies, "bucket int, n bigint")
              .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas().set_index("bucket")["n"])
    n_texts = int(totals.get(-1, 0))
    if not n_texts:
        return LanguageModel([], np.zeros(BUCKETS), np.zeros((BUCKETS, 0)))
    idf = np.log((1 + n_texts) / (1 + totals.reindex(range(BUCKETS), fill_value=0).to_numpy())) + 0.1

    # Ranked within parts of a language first, so that no task meets rows of every file.
    def lowest(rows: DataFrame, *by: str) -> DataFrame:
        drawn = Window.partitionBy(*by).orderBy("drawn", "doc_id")
        return rows.withColumn("place", F.row_number().over(drawn)).where(F.col("place") <= per_language).drop("place")

    drawn = F.xxhash64("doc_id")
    dealt = known.select("doc_id", "lang", drawn.alias("drawn"), F.pmod(drawn, F.lit(SAMPLE_PARTS)).alias("part"))
    chosen = lowest(lowest(dealt, "lang", "part"), "lang").select(F.col("doc_id").alias("chosen")).distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"lang": rows["lang"], "counts": [
                np.minimum(_counts(t), 65535).astype(np.uint16).tobytes() for t in rows["text"]]})

    # An id may stand for many rows, so the rows are limited as well.
    fewest = F.row_number().over(Window.partitionBy("lang").orderBy("counts"))
    sample = (known.join(F.broadcast(chosen), F.col("doc_id").eqNullSafe(F.col("chosen")), "left_semi")
              .select("lang", "text").mapInPandas(count, "lang string, counts binary")
              .withColumn("place", fewest).where(F.col("place") <= per_language).toPandas()
              .sort_values(["lang", "counts"], ignore_index=True))
    languages = sorted(sample["lang"].unique())
    labels = sample["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy()
    rows = _weighted(np.stack([np.frombuffer(c, dtype=np.uint16) for c in sample["counts"]]), idf)
    calibrates = np.arange(len(rows)) % 5 == 4
    weights = follow_the_leader(rows[~calibrates], labels[~calibrates], len(languages))
    model = LanguageModel(languages, idf, weights)
    if calibrates.any():
        model.temperature = _temperature(rows[calibrates] @ weights, labels[calibrates])
    return model


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row.

    Texts that are null or have no letter get 'und' and score 0.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            named = [model.predict(t) for t in rows["text"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "lang_pred": [n for n, _ in named],
                                "score": [float(s) for _, s in named]})

    return texts.mapInPandas(name, f"doc_id {kind}, lang_pred string, score double")
