"""Texts as ids of a SentencePiece vocabulary, and back without loss."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enquete.llm.common import whole

BLANK = "▁"
LEAST = float("-inf")


class _Words(dict):
    """Ids of words; short words are remembered, and all forgotten once there are ``most``."""

    def __init__(self, encode: Callable[[str], list[int]], most: int = 1 << 19) -> None:
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = tuple(self.encode(word))
        if len(word) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[word] = ids
        return ids


class PieceCodec:
    """Encodes and decodes with the pieces and scores of a byte-pair model.

    The model's segmentation is the one in which any two neighbours, merged from
    characters by score, come out as the same two pieces. So the best path needs no
    global search: a piece may follow another only if the two are stable together, and
    exactly one piece ending at a place continues a path. ``stream`` walks the text,
    keeps the path ends of the last ``longest`` characters (no piece reaches further
    back) and commits ids as soon as all of them lead through one boundary.

    A blank becomes the vocabulary's blank sign, one is put in front, and characters
    without a piece become their UTF-8 bytes. So does the blank sign itself when it
    stands in a text, which keeps decoding exact.
    """

    def __init__(self, pieces: list[str], scores: list[float], kinds: list[str]) -> None:
        """``kinds``: 'piece', 'byte' or 'special' for each id. Every character of a piece is a piece."""
        self.pieces = pieces
        ids = {p: i for i, (p, kind) in enumerate(zip(pieces, kinds, strict=True)) if kind == "piece"}
        self.piece_scores = {p: scores[i] for p, i in ids.items()}
        self.bytes = {int(p[3:5], 16): i for i, (p, kind) in enumerate(zip(pieces, kinds, strict=True)) if kind == "byte"}
        values = {i: bytes([b]) for b, i in self.bytes.items()}
        self.written = [p.replace(BLANK, " ").encode() if kind == "piece" else values.get(i, b"")
                        for i, (p, kind) in enumerate(zip(pieces, kinds, strict=True))]
        self.longest = max(map(len, ids), default=1)
        # Finds all pieces that end at each place of a text.
        self.endings = ahocorasick.Automaton()
        for piece, i in ids.items():
            self.endings.add_word(piece, (len(piece), i))
        self.endings.make_automaton()
        self.pieceless = re.compile("([^" + "".join(re.escape(p) for p in ids if len(p) == 1) + "])")
        # Nothing merges between a letter and another character, or before a blank, if no
        # piece holds such a pair. The parts of a text cut there are independent.
        letters = "".join(p for p in ids if len(p) == 1 and p.isalpha()) or "a"
        self.words_of = re.compile(f"{BLANK}*[{letters}]+|{BLANK}*[^{letters}{BLANK}]+|{BLANK}+")
        self.by_word = all(map(self.words_of.fullmatch, ids))
        self.stable = lru_cache(1 << 20)(self._stable)
        self.words = _Words(self._part)

    @classmethod
    def load(cls, model: bytes) -> PieceCodec:
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        ids = range(source.get_piece_size())
        kinds = ["byte" if source.is_byte(i) else "special" if source.is_control(i) or source.is_unknown(i)
                 or source.is_unused(i) else "piece" for i in ids]
        return cls([source.id_to_piece(i) for i in ids], [source.get_score(i) for i in ids], kinds)

    def _stable(self, left: int, right: int) -> bool:
        """Whether merging the characters of both pieces, best score first, ends in these two."""
        pair = [self.pieces[left], self.pieces[right]]
        parts, seam, scores = list("".join(pair)), len(pair[0]), self.piece_scores
        while True:
            pairs = [scores.get(a + b, LEAST) for a, b in zip(parts, parts[1:])]
            best = max(pairs, default=LEAST)
            if best == LEAST:
                return parts == pair
            at = pairs.index(best)
            if at == seam - 1:  # a merge across the seam
                return False
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            seam -= at < seam

    def stream(self, text: str) -> Iterator[int]:
        """Ids of a text made of known characters, in memory bounded by the longest piece."""
        stable, window = self.stable, 2 * self.longest
        # By path end since the last commit: the piece that ends there and its length.
        last, sizes, done, found = [-1], [0], 0, -1
        for at, (size, piece) in self.endings.iter(text):
            if at == found:  # the piece that ends here is known
                continue
            left = last[-size]
            if left >= 0 and not stable(left, piece):
                continue
            found = at
            last.append(piece)
            sizes.append(size)
            if at - done >= window:
                meet = self._meeting(sizes)
                yield from _path(last, sizes, meet)
                del last[:meet], sizes[:meet]
                done += meet

        yield from _path(last, sizes, len(last) - 1)

    def _meeting(self, sizes: list[int]) -> int:
        """The last boundary that the paths to all ends in reach of a later piece share."""
        ends = set(range(len(sizes) - self.longest, len(sizes)))
        while len(ends) > 1:
            last = max(ends)
            ends.remove(last)
            ends.add(last - sizes[last])
        return ends.pop()

    def _part(self, text: str) -> list[int]:
        """Ids of a text whose blanks are blank signs."""
        ids: list[int] = []
        # Every second part is a character without a piece; nothing merges across it.
        for i, part in enumerate(self.pieceless.split(text)):
            ids += self._as_bytes(part) if i % 2 else self.stream(part)
        return ids

    def _as_bytes(self, char: str) -> list[int]:
        return [self.bytes[b] for b in char.encode("utf-8", "surrogatepass")]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; an empty text has none."""
        ids: list[int] = []
        # Blank signs of the text itself are cut out and written as bytes.
        for i, part in enumerate((" " + text).split(BLANK) if text else ()):
            if i:
                ids += self._as_bytes(BLANK)
            part = part.replace(" ", BLANK)
            ids.extend(chain.from_iterable(map(self.words.__getitem__, self.words_of.findall(part)))
                       if self.by_word else self._part(part))
        return np.array(ids, dtype=np.int32)

    def decode(self, ids) -> str:
        """The text whose ids these are; special ids stand for nothing."""
        return b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


def _path(last: list[int], sizes: list[int], end: int) -> list[int]:
    """The pieces that lead to ``end``."""
    ids = []
    while end > 0:
        ids.append(last[end])
        end -= sizes[end]
    return ids[::-1]


_CODECS: dict[bytes, PieceCodec] = {}


def _codec(model: bytes) -> PieceCodec:
    """The model's codec, made once per worker so that its memory of words lasts."""
    if model not in _CODECS:
        _CODECS[model] = PieceCodec.load(model)
    return _CODECS[model]


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                 most: int = 200) -> DataFrame:
    """doc_id, ids, n_ids and restored of every row, for a model file's content.

    ``restored`` tells whether decoding the ids gives the text back, which holds for
    every text. Null and empty texts have no ids.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), whole(text_col).alias("text"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(model)
        for rows in batches:
            for at in range(0, len(rows), most):
                part = rows.iloc[at:at + most]
                ids = [codec.encode(t) for t in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "ids": ids, "n_ids": [len(i) for i in ids],
                                    "restored": [codec.decode(i.tolist()) == t
                                                 for i, t in zip(ids, part["text"], strict=True)]})

    return texts.mapInPandas(encode, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>, "
                             "n_ids bigint, restored boolean")
