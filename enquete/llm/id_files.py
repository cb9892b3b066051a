"""Token ids of texts in binary files: documents in order of id, end to end.

A table of ids is a folder of Parquet files. Each row is a frame (see ``id_coder``):
the binary form of up to four million ids, and which documents they belong to. Spark's
own writer commits the files, so a lost executor leaves neither gaps nor repeats, and
any store that Spark reaches will do. ``part`` and ``frame`` give the order.
"""

from __future__ import annotations

import string
import sys
import zlib
from collections.abc import Callable, Iterator
from itertools import compress, pairwise
from types import ModuleType

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enquete.llm.common import whole
from enquete.llm.id_coder import BLOCK, LANES, decode_frame, encode_frame

FRAME_IDS, FRAME_DOCS = BLOCK * LANES, 100_000

# What a byte and the next one share here tells whether a tokenizer cuts between them anyway. 1: before a blank that
# follows another sign; 2: between an ASCII letter and a sign or white space. 4: they may end a wide white space.
LETTERS, SIGNS = string.ascii_letters.encode(), (string.punctuation.replace("'", "") + "\t\n\r").encode()
SPACES = [c.encode() for c in map(chr, range(128, 1 << 14)) if c.isspace()]
LEFT = bytes((b > 32) + 2 * (b in LETTERS) + 4 * any(s[-2] == b for s in SPACES) for b in range(256))
RIGHT = bytes((b == 32) + 2 * (b in SIGNS) + 4 * any(s[-1] == b for s in SPACES) for b in range(256))
# Parts that can be joined: they start with a blank and don't end with white space.
JOINED = r"(?s)^ .*[^\x00-\x20\x{85}\pZ]$"
# New parts encoded at a time, as the tokenizer takes much memory for each.
SOME = 1 << 15


def once_per_worker(name: str, make: Callable[[], object]) -> object:
    """What ``make`` gives, made once for each Python worker.

    Tasks bring their own copy of this package with them, so its variables last no
    longer than a task.
    """
    kept = sys.modules.setdefault("_enquete_worker", ModuleType("_enquete_worker")).__dict__
    if name not in kept:
        kept[name] = make()
    return kept[name]


def _cut(data: bytes, texts: np.ndarray) -> np.ndarray:
    """Where the parts of joined texts start, and the end; ``texts`` has the same for the texts."""
    left, right = (np.frombuffer(data.translate(table), dtype=np.uint8) for table in (LEFT, RIGHT))
    shared = left[:-1] & right[1:]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:-1] = shared & 3
    cut[2:-1] &= shared[:-1] < 4
    cut[texts] = True
    return np.flatnonzero(cut).astype(np.int32)


class WordEncoder:
    """Ids of texts by a byte-level tokenizer, as little-endian 32-bit numbers.

    Such a tokenizer never joins a blank to what stands before it, nor a letter to a
    sign behind it, apostrophes aside. So texts are cut there. Parts not met before are
    encoded together, each by itself, and looked up from then on. Beyond ``most`` parts
    all are forgotten; long ones are forgotten at once.
    """

    def __init__(self, tokenizer: bytes, most: int = 1 << 20) -> None:
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_buffer(tokenizer), most
        self.tokenizer.encode_special_tokens = True  # their names in a text are text
        self._forget()
        # Bytes of text that each id stands for: byte-level tokens have a character for each.
        vocabulary = self.tokenizer.get_vocab()
        self.lengths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def _forget(self) -> None:
        self.known, self.ids = pa.array([], pa.binary()), pa.array([], pa.list_(pa.uint32()))

    def _learn(self, parts: pa.BinaryArray) -> pa.ListArray:
        # Parts are joined where a text would be cut again, and told apart by their bytes.
        joined = pc.match_substring_regex(parts.cast(pa.string()), JOINED).to_numpy(zero_copy_only=False)
        order = np.argsort(~joined, kind="stable")
        parts = parts.take(pa.array(order))
        wanted = np.append(0, np.cumsum(pc.binary_length(parts).to_numpy()))
        inner, outer = parts.buffers()[2][:wanted[joined.sum()]], parts[joined.sum():].cast(pa.string()).to_pylist()
        given = [inner.to_pybytes().decode(), *outer]
        found = self.tokenizer.encode_batch_fast([given], is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found[0].ids, dtype=np.uint32)
        reached = np.append(0, np.cumsum(self.lengths[ids]))
        starts = np.searchsorted(reached, wanted)
        if self.tokenizer.normalizer is not None or reached[-1] != wanted[-1] or (reached[starts] != wanted).any():
            # The tokenizer changes texts, so bytes don't tell.
            given = parts.cast(pa.string()).to_pylist()
            single = self.tokenizer.encode(given, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(single.ids, dtype=np.uint32)
            starts = np.append(0, np.cumsum(np.bincount(np.array(single.word_ids, dtype=np.int64), minlength=len(given))))
        return pa.ListArray.from_arrays(starts.astype(np.int32), ids).take(pa.array(np.argsort(order)))

    def encode(self, texts: list[str]) -> list[bytes]:
        given = [text.encode() for text in texts]
        data, borders = b"".join(given), np.cumsum([0, *map(len, given)])
        starts = _cut(data, borders)
        parts = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)])
        # Known parts come first, so they keep their places among the different ones.
        places = pa.concat_arrays([self.known, parts]).dictionary_encode()
        if len(new := places.dictionary[len(self.known):]):
            learnt = pa.concat_arrays([self._learn(new[at:at + SOME]) for at in range(0, len(new), SOME)])
            ids = pa.concat_arrays([self.ids, learnt])
        else:
            ids = self.ids
        found = ids.take(places.indices[len(self.known):])
        values, ends = found.values.to_numpy(), found.offsets.to_numpy()[np.searchsorted(starts, borders)].tolist()
        if len(ids) > self.most:
            self._forget()
        elif len(new):
            short = pc.less_equal(pc.binary_length(new), 64)
            self.known = pa.concat_arrays([self.known, new.filter(short)])
            self.ids = pa.concat_arrays([self.ids, learnt.filter(short)])
        return [values[a:b].tobytes() for a, b in pairwise(ends)]


def _encoded(batches: Iterator[pd.DataFrame], words: WordEncoder, most: int = 1 << 23) -> Iterator[tuple[object, bytes]]:
    """Ids of every text, for about ``most`` characters at a time."""
    for rows in batches:
        for _, part in rows.groupby(rows["text"].str.len().cumsum() // most):
            yield from zip(part["doc_id"].array, words.encode(part["text"].tolist()), strict=True)


def _frames(texts: Iterator[tuple[object, bytes]], end: bytes) -> Iterator[pd.DataFrame]:
    """Frames of a task's texts in the order they come."""
    part, frame, start = TaskContext.get().partitionId(), 0, 0
    held: list[bytes] = []
    docs: list[tuple] = []
    room = 4 * FRAME_IDS

    def packed() -> pd.DataFrame:
        ids, starts, sizes, after = zip(*docs, strict=True)
        data = np.frombuffer(b"".join(held), dtype="<u4")
        return pd.DataFrame({"part": [part], "frame": [frame], "n_ids": [len(data)], "docs": [list(ids)],
                             "starts": [list(starts)], "sizes": [list(sizes)], "after": [list(after)],
                             "data": [encode_frame(data)]})

    for doc, ids in texts:
        ids += end
        at = 0
        while at < len(ids):
            piece = ids[at:at + room]
            at += len(piece)
            held.append(piece)
            docs.append((None if pd.isna(doc) else doc, start, len(piece) // 4, (len(ids) - at) // 4))
            room -= len(piece)
            if not room or len(docs) == FRAME_DOCS:
                yield packed()
                held.clear()
                docs.clear()
                frame, room = frame + 1, 4 * FRAME_IDS
        start += len(ids) // 4
    if docs:
        yield packed()


def write_ids(docs: DataFrame, path: str, tokenizer: bytes, end_id: int, id_col: str = "doc_id",
              text_col: str = "text") -> None:
    """Encode every text, put ``end_id`` behind it and write all ids to a new table at ``path``.

    ``tokenizer`` is the content of a tokenizer file of the byte-level kind. Documents
    stand in ascending order of id, rows without an id first; rows that share an id all
    count, in order of a hash of their text. Null texts are empty. Texts are dealt to
    tasks by ranges of ids, so order needs no task that sees everything.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), whole(text_col).alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = once_per_worker(f"words {zlib.crc32(tokenizer)}", lambda: WordEncoder(tokenizer))
        return _frames(_encoded(batches, words), end)

    kind = texts.schema["doc_id"].dataType.simpleString()
    frames = texts.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        encode, f"part int, frame int, n_ids bigint, docs array<{kind}>, starts array<bigint>, sizes array<bigint>, "
        "after array<bigint>, data binary")
    frames.write.option("compression", "none").parquet(path)


def read_ids(spark: SparkSession, path: str, summary: Callable[[np.ndarray, int], object] = lambda ids, after: ids,
             kind: str = "array<bigint>") -> DataFrame:
    """The documents of a table of ids: doc_id, start, size, after and ids.

    ``start`` counts the ids of all documents before. A document that reaches over several
    frames has a row for each, ``after`` being how many of its ids follow. ``ids`` holds a
    row's ids, or what ``summary`` makes of them and ``after``, of Spark type ``kind``.
    Fails if a frame is damaged.
    """
    frames = spark.read.parquet(path)
    # One row for each task that wrote, from the counts alone.
    sizes = frames.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    before = np.cumsum([0] + [r["n"] for r in sizes]).tolist()
    offsets = spark.createDataFrame([(r["part"], n) for r, n in zip(sizes, before)], "part int, before bigint")
    doc = frames.schema["docs"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for row in rows.itertuples():
                ids = decode_frame(row.data)
                ends = np.cumsum(row.sizes)
                found = [summary(ids[e - n:e], a) for n, e, a in zip(row.sizes, ends, row.after, strict=True)]
                yield pd.DataFrame({"part": row.part, "doc_id": pd.Series(list(row.docs), dtype=object), "start": row.starts,
                                    "size": row.sizes, "after": row.after, "ids": found})

    pieces = frames.select("part", "docs", "starts", "sizes", "after", "data").mapInPandas(
        decode, f"part int, doc_id {doc}, start bigint, size bigint, after bigint, ids {kind}")
    return pieces.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "size", "after", "ids")


def _times(matrix: list[int], value: int) -> int:
    """Product of a matrix and a vector of single bits; columns are 32-bit numbers."""
    product = 0
    for column in matrix:
        if value & 1:
            product ^= column
        value >>= 1
    return product


def crc32_before(crc: int, n: int) -> int:
    """What data with this CRC-32 adds to that of a longer text in which ``n`` bytes follow it.

    The CRC-32 of joined parts is the exclusive or of what each part adds.
    """
    # One zero bit shifts the register; squaring the matrix doubles the number of bits.
    matrix = [0xEDB88320] + [1 << i for i in range(31)]
    bits = 8 * n
    while bits:
        if bits & 1:
            crc = _times(matrix, crc)
        matrix = [_times(matrix, column) for column in matrix]
        bits >>= 1
    return crc


def checksums(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document of a table of ids.

    The checksum is the CRC-32 of all the document's ids as little-endian 32-bit numbers.
    """
    parts = read_ids(spark, path, lambda ids, after: crc32_before(zlib.crc32(ids), 4 * after), "bigint")
    return parts.groupBy("doc_id", "start").agg(F.sum("size").alias("n_tokens"), F.bit_xor("ids").alias("ids_crc32"))
