"""Passages that stand in an earlier document, found with suffix automata and removed."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enquete.llm.common import settled, whole

GRAM = 4
_WEIGHTS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)


class SuffixAutomaton:
    """All runs of words of the passages added so far, in space linear in their words."""

    def __init__(self) -> None:
        self.steps: list[dict[str, int]] = [{}]
        self.shorter = [-1]
        self.longest = [0]

    def _state(self, steps: dict[str, int], longest: int, shorter: int) -> int:
        self.steps.append(steps)
        self.longest.append(longest)
        self.shorter.append(shorter)
        return len(self.steps) - 1

    def _split(self, at: int, word: str, target: int) -> int:
        """The state for the runs of ``target`` that end a run of ``at`` and ``word``."""
        if self.longest[target] == self.longest[at] + 1:
            return target
        part = self._state(dict(self.steps[target]), self.longest[at] + 1, self.shorter[target])
        self.shorter[target] = part
        while at >= 0 and self.steps[at].get(word) == target:
            self.steps[at][word] = part
            at = self.shorter[at]
        return part

    def add(self, words: list[str]) -> None:
        last = 0
        for word in words:
            known = self.steps[last].get(word)
            if known is not None:
                last = self._split(last, word, known)
                continue
            new, at = self._state({}, self.longest[last] + 1, 0), last
            while at >= 0 and word not in self.steps[at]:
                self.steps[at][word] = new
                at = self.shorter[at]
            if at >= 0:
                self.shorter[new] = self._split(at, word, self.steps[at][word])
            last = new

    def match_lengths(self, words: list[str]) -> list[int]:
        """For each word, the length of the longest known run that ends there."""
        steps, shorter, longest = self.steps, self.shorter, self.longest
        at, length, found = 0, 0, []
        for word in words:
            while at and word not in steps[at]:
                at = shorter[at]
                length = longest[at]
            if word in steps[at]:
                at = steps[at][word]
                length += 1
            found.append(length)
        return found


def _stretches(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of windows that share an anchor: anchor, first window, last window.

    A window's anchor is its four-word run of smallest hash, so equal windows have
    equal anchors wherever they stand. Text that repeats the same few words over and
    over has the same anchor again and again and is one stretch.
    """
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    n = len(words) - GRAM + 1
    grams = sum((hashed[i:i + n] * w for i, w in enumerate(_WEIGHTS)), np.zeros(n, np.uint64))
    grams ^= grams >> np.uint64(31)
    grams *= _WEIGHTS[1]
    sights = np.lib.stride_tricks.sliding_window_view(grams, window - GRAM + 1)
    anchors = sights.min(axis=1)
    first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    return anchors[first].view(np.int64), first, np.append(first[1:], len(sights)) - 1


def _words(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").split()


def _per_text(batches: Iterator[pd.DataFrame], rows_of, most: int = 100_000) -> Iterator[pd.DataFrame]:
    """The rows that ``rows_of`` makes of each text (columns by name), with its doc_id and
    digest, put together to frames of about ``most`` rows."""
    def frame(of: list[int], made: list[dict]) -> pd.DataFrame:
        own = texts[["doc_id", "digest"]].iloc[of].reset_index(drop=True)
        return own.assign(**{c: np.concatenate([m[c] for m in made]) for c in made[0]})

    for texts in batches:
        of, made = [], []
        for row, text in enumerate(texts["text"]):
            for columns in rows_of(text):
                of += [row] * len(next(iter(columns.values())))
                made.append(columns)
                if len(of) >= most:
                    yield frame(of, made)
                    of, made = [], []
        if made:
            yield frame(of, made)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """doc_id, text and the text's digest, which tells rows of one id apart."""
    text = whole(text_col)
    return docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("digest"))


def _blocks(words: list[bytes], window: int, size: int = 1 << 16) -> Iterator[tuple[int, list[bytes]]]:
    """A long text in blocks that share all but one word of a window."""
    for at in range(0, max(len(words) - window + 1, 0), size):
        yield at, words[at:at + size + window - 1]


def repeated_ranges(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13,
                    filter_bits: int = 27, shard_anchors: int = 1000) -> DataFrame:
    """Word ranges of each document that stand in a document of smaller id.

    1. Every document's anchors are counted. A bit table of 2 ** ``filter_bits`` bits
       marks those of several documents; its size does not grow with the documents,
       and a bit set for another anchor only costs work.
    2. Stretches around marked anchors go to the shard of their anchor. A shard reads
       them by ascending id and holds a suffix automaton of those before: where the
       longest known run has ``window`` words or more, they are repeated. Only
       stretches with something new enter the automaton, so copies don't grow it. There
       is a shard for about ``shard_anchors`` shared anchors.

    Rows without an id are one document before all others.

    Returns doc_id, digest (of the row's text), start and end (words from 0, end
    exclusive); ranges may overlap.
    """
    spark = docs.sparkSession
    texts = _texts(docs, id_col, text_col)
    kind = texts.schema["doc_id"].dataType.simpleString()

    def anchors(text: str) -> Iterator[dict]:
        for _, block in _blocks(_words(text), window):
            yield {"anchor": np.unique(_stretches(block, window)[0])}

    counted = texts.mapInPandas(lambda b: _per_text(b, anchors), f"anchor bigint, doc_id {kind}, digest bigint").groupBy("anchor").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.bool_or(F.col("doc_id").isNull()).alias("no_id")).where(
        "low < high or no_id and low is not null")
    slot = F.shiftrightunsigned("anchor", 64 - filter_bits)
    marks = counted.groupBy(F.shiftright(slot, 6).alias("cell")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))).alias("bits"))
    table = np.zeros(1 << (filter_bits - 6), dtype=np.int64)
    cells = marks.toPandas()
    table[cells["cell"].to_numpy(dtype=np.int64)] = cells["bits"].to_numpy(dtype=np.int64)
    marked = spark.sparkContext.broadcast(table)
    n_shards = int(np.bitwise_count(table.view(np.uint64)).sum()) // shard_anchors + 1

    def stretches(text: str) -> Iterator[dict]:
        bits = marked.value.view(np.uint64)
        for at, block in _blocks(_words(text), window):
            anchor, first, last = _stretches(block, window)
            place = anchor.view(np.uint64) >> np.uint64(64 - filter_bits)
            shared = (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1)
            some = np.flatnonzero(shared)
            passages = np.empty(len(some), dtype=object)
            passages[:] = [b" ".join(block[first[i]:last[i] + window]) for i in some]
            yield {"shard": anchor[some] % n_shards, "start": first[some] + at, "passage": passages}

    def repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, doc, known, waiting = None, None, SuffixAutomaton(), []
        for rows in batches:
            found = []
            ids = rows["doc_id"].astype(object).where(rows["doc_id"].notna(), None)
            for row_shard, doc_id, digest, start, passage in zip(
                    rows["shard"], ids, rows["digest"], rows["start"], rows["passage"], strict=True):
                if row_shard != shard:
                    shard, doc, known, waiting = row_shard, doc_id, SuffixAutomaton(), []
                if doc_id != doc:  # a document is not held against itself
                    for words in waiting:
                        known.add(words)
                    doc, waiting = doc_id, []
                words = passage.split()
                lengths = known.match_lengths(words)
                ends = [i for i in range(window - 1, len(words)) if lengths[i] >= window]
                if len(ends) <= len(words) - window:
                    waiting.append(words)
                for i in ends:
                    if found and found[-1][:2] == [doc_id, digest] and found[-1][3] == start + i:
                        found[-1][3] += 1
                    else:
                        found.append([doc_id, digest, start + i - window + 1, start + i + 1])
            yield pd.DataFrame(found, columns=["doc_id", "digest", "start", "end"])

    dealt = texts.mapInPandas(lambda b: _per_text(b, stretches), f"shard bigint, start bigint, passage binary, doc_id {kind}, digest bigint")
    return (dealt.repartition("shard").sortWithinPartitions("shard", "doc_id", "digest", "start")
            .mapInPandas(repeats, f"doc_id {kind}, digest bigint, start bigint, end bigint"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13) -> DataFrame:
    """One row per document without the passages that stand in an earlier one.

    Every word that a repeated window covers goes; windows are judged on the texts as
    given. Kept words are joined by one blank. Null texts have no words. Rows that
    repeat an id are one document and never held against each other; so are rows
    without an id, which come before all others.

    Returns doc_id, n_words, n_removed, kept_text.
    """
    texts = _texts(docs, id_col, text_col)
    kind = texts.schema["doc_id"].dataType.simpleString()
    # Equal rows find the same ranges, so each is kept once.
    ranges = settled(repeated_ranges(docs, id_col, text_col, window))
    by_row = ranges.groupBy(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest")).agg(
        F.collect_set(F.struct("start", "end")).alias("ranges")).select(
        "_id", "_digest", F.col("ranges.start").alias("starts"), F.col("ranges.end").alias("ends"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for doc_id, text, starts, ends in zip(*(rows[c] for c in ("doc_id", "text", "starts", "ends")), strict=True):
                words = _words(text)
                if starts is None:
                    out.append((doc_id, len(words), 0, b" ".join(words)))
                    continue
                depth = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(depth, np.asarray(starts), 1)
                np.add.at(depth, np.asarray(ends), -1)
                keep = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
                out.append((doc_id, len(words), len(words) - len(keep), b" ".join([words[i] for i in keep])))
            frame = pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept_text"])
            yield frame.assign(kept_text=frame["kept_text"].map(lambda b: b.decode("utf-8", "surrogatepass")))

    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest"))
    return texts.join(by_row, same, "left").select("doc_id", "text", "starts", "ends").mapInPandas(
        cut, f"doc_id {kind}, n_words bigint, n_removed bigint, kept_text string")
