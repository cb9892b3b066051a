"""Compact binary form of id sequences: a range coder driven by mixed predictions.

A frame holds up to ``LANES`` blocks of ``BLOCK`` ids. Three predictions are mixed for
every id: how frequent each id is in the frame (order 0), and which id followed the
last one (order 1) and the last two (order 2) when they last stood in this block. The
weight of an order follows how often it has been right lately. Every block starts with
fresh predictions and has code words of its own with their CRC-32, so it can be checked
and decoded by itself. All blocks of a frame are coded side by side, one id of each at
a time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

BLOCK, LANES = 4096, 1024
MAGIC = 0x31464449  # "IDF1"

# An id's interval is cut from a range of up to 2^62. Below 2^30, 32 bits are moved out.
STATE, WORD = 62, 32
LOW = STATE - WORD
# Order 0 counts in 2^18ths; the three predictions share 16 parts of that size.
COUNT_BITS, SHARES = 18, 16
SLOTS = 1024
TURN = 32  # ids of each block that the encoder looks up before it codes them


class Damaged(ValueError):
    """A frame or block whose content doesn't fit its checksum."""


class _Predictions:
    """What the last one and two ids foretell, for all blocks of a frame at once.

    A slot keeps the id that last followed a context and, in its lowest 3 bits, the
    weight of that prediction: it rises with every hit, falls with every miss, and at
    0 or 1 the next miss puts another id in its place.
    """

    def __init__(self, blocks: int) -> None:
        self.slots = np.zeros(2 * SLOTS * blocks, dtype=np.int32)
        self.places = np.arange(2 * blocks).reshape(2, blocks)
        self.contexts = np.zeros((2, blocks), dtype=np.int32)
        self.stride = 2 * blocks

    def foretell(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Predicted ids and their shares (0 to 7 of 16) for the first ``n`` blocks, a row for each order."""
        self.slot = (self.contexts[:, :n] & (SLOTS - 1)) * self.stride + self.places[:, :n]
        self.entry = self.slots[self.slot]
        self.share = self.entry & 7
        self.id = self.entry >> 3
        return self.id, self.share

    def learn(self, ids: np.ndarray) -> None:
        self.slots[self.slot] = _learnt(self.entry, ids << 3)
        self.contexts[1, :len(ids)] = self.contexts[0, :len(ids)] * 40503 + ids * 9973
        self.contexts[0, :len(ids)] = ids

    def follow(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Foretell and learn several ids of every block, a row for each in turn."""
        last = np.concatenate([self.contexts[:1], ids])
        both = np.concatenate([self.contexts[1:], last[:-1] * 40503 + ids * 9973])
        self.contexts = np.stack([last[-1], both[-1]])
        slots = (np.stack([last[:-1], both[:-1]], axis=1) & (SLOTS - 1)) * self.stride + self.places
        entries = np.empty(slots.shape, dtype=np.int32)
        for slot, entry, mark in zip(slots, entries, ids << 3):
            entry[:] = self.slots[slot]
            self.slots[slot] = _learnt(entry, mark)
        entries = entries.transpose(1, 0, 2)
        return entries >> 3, entries & 7


def _learnt(entry: np.ndarray, mark: np.ndarray) -> np.ndarray:
    """Slots after an id, given as ``mark`` with weight 0, has followed."""
    return np.where(entry ^ mark < 8, np.minimum(entry + 2, entry | 7), np.where(entry & 7 > 1, entry - 2, mark))


def _ranked(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ids in ascending order, and each id's place among them."""
    top = int(ids.max())
    if top >= 1 << 22:
        return np.unique(ids, return_inverse=True)
    seen = np.zeros(top + 1, dtype=np.int32)
    seen[ids] = 1
    return np.flatnonzero(seen).astype("<u4"), (np.cumsum(seen, dtype=np.int32) - 1)[ids]


def _counts(ranks: np.ndarray, distinct: int) -> np.ndarray:
    """Frequencies that sum to 2^18, at least 1 each."""
    seen = np.bincount(ranks, minlength=distinct)
    spare = (1 << COUNT_BITS) - distinct
    counts = 1 + seen * spare // max(len(ranks), 1)
    counts[np.argmax(seen)] += (1 << COUNT_BITS) - counts.sum()
    return counts.astype(np.int32)


def _mixed(found, shares, rest, ids, counts, starts) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of the ids' intervals under the mixed predictions."""
    below, same = (found < ids) * shares, (found == ids) * shares
    return starts[ids] * rest + below[0] + below[1], counts[ids] * rest + same[0] + same[1]


def _steps(n: int) -> Iterator[tuple[int, int]]:
    """Place in the block, and how many blocks reach it; only the last block may be shorter."""
    blocks = -(-n // BLOCK)
    full = n - (blocks - 1) * BLOCK
    for at in range(min(n, BLOCK)):
        yield at, blocks if at < full else blocks - 1


def encode_frame(ids: np.ndarray) -> bytes:
    """The binary form of 1 to ``BLOCK * LANES`` unsigned 32-bit ids."""
    n = len(ids)
    if not 0 < n <= BLOCK * LANES:
        raise ValueError(f"a frame holds 1 to {BLOCK * LANES} ids, not {n}")
    ids = np.ascontiguousarray(ids, dtype="<u4")
    known, ranks = _ranked(ids)
    if len(known) > 1 << (COUNT_BITS - 1):
        raise ValueError(f"a frame holds at most {1 << (COUNT_BITS - 1)} different ids")
    counts = _counts(ranks, len(known))
    starts = np.cumsum(counts, dtype=np.int32) - counts
    blocks = -(-n // BLOCK)
    table = np.zeros(blocks * BLOCK, dtype=np.int32)
    table[:n] = ranks
    table = np.ascontiguousarray(table.reshape(blocks, BLOCK).T)

    predictions = _Predictions(blocks)
    low, size = np.zeros(blocks, dtype=np.int64), np.full(blocks, 1 << STATE, dtype=np.int64)
    steps, end = min(n, BLOCK), n - (blocks - 1) * BLOCK
    words = np.zeros((steps + 2, blocks), dtype=np.int64)
    written = np.zeros(words.shape, dtype=bool)
    for first in range(0, steps, TURN):
        now = table[first:min(first + TURN, steps)]
        found, shares = predictions.follow(now)
        mixed = _mixed(found, shares << COUNT_BITS, SHARES - shares[0] - shares[1], now, counts, starts)
        for at, (start, count) in enumerate(zip(*(m.astype(np.int64) for m in mixed)), first):
            part = size >> (COUNT_BITS + 4)
            low += part * start
            size = part * count
            words[at], written[at] = low, size < (1 << LOW)
            full = np.flatnonzero(written[at])
            low[full] = (low[full] & ((1 << LOW) - 1)) << WORD
            size[full] <<= WORD
            if at == end - 1:
                last = low[-1]
    # The last block may be shorter; what was coded behind its end doesn't count.
    low[-1], written[end:, -1] = last, False
    words >>= LOW
    words[-2], words[-1], written[-2:] = low >> LOW, (low & ((1 << LOW) - 1)) << (WORD - LOW), True

    stream = words.T[written.T]
    while (carry := stream >> WORD).any():
        stream &= (1 << WORD) - 1
        stream[:-1] += carry[1:]
    stream, lengths = stream.astype("<u4"), written.sum(axis=0)
    parts = [np.diff(known, prepend=0), counts, lengths, _checks(stream, lengths)]
    head = zlib.compress(np.concatenate(parts).astype("<u4").tobytes())
    sizes = np.array([MAGIC, n, len(known), len(head)], dtype="<u4").tobytes()
    return sizes + zlib.crc32(sizes + head).to_bytes(4, "little") + head + stream.tobytes()


def _checks(stream: np.ndarray, lengths: np.ndarray) -> list[int]:
    """CRC-32 of every block's code words."""
    ends = np.cumsum(lengths).tolist()
    return [zlib.crc32(stream[a:b]) for a, b in zip([0, *ends], ends)]


def decode_frame(frame: bytes) -> np.ndarray:
    """The ids of a frame; fails if any of its blocks is damaged."""
    magic, n, distinct, head_size, check = np.frombuffer(frame, dtype="<u4", count=5).tolist()
    head = frame[20:20 + head_size]
    if magic != MAGIC or zlib.crc32(frame[:16] + head) != check:
        raise Damaged("the frame's head is damaged")
    blocks = -(-n // BLOCK)
    steps, counts, lengths, checks = np.split(np.frombuffer(zlib.decompress(head), dtype="<u4").astype(np.int64),
                                              [distinct, 2 * distinct, 2 * distinct + blocks])
    known = np.cumsum(steps).astype("<u4")
    counts = counts.astype(np.int32)
    starts = np.cumsum(counts, dtype=np.int32) - counts
    holder = np.repeat(np.arange(distinct, dtype=np.int32), counts)

    stream = np.frombuffer(frame, dtype="<u4", offset=20 + head_size)
    if len(stream) != lengths.sum():
        raise Damaged("the frame is cut short")
    if bad := [i for i, (a, b) in enumerate(zip(_checks(stream, lengths), checks.tolist(), strict=True)) if a != b]:
        raise Damaged(f"damaged blocks: {bad}")
    stream = stream.astype(np.int64)
    # The first 62 bits fill the state; from then on each refill is 32 bits from there.
    ahead = np.append(stream[1:], 0)
    refills = np.append(((stream & 3) << LOW) | (ahead >> 2), 0)
    at_word = np.cumsum(lengths) - lengths
    value = (stream[at_word] << LOW) | (ahead[at_word] >> 2)
    at_word += 1

    predictions = _Predictions(blocks)
    size = np.full(blocks, 1 << STATE, dtype=np.int64)
    table = np.zeros((BLOCK, blocks), dtype=np.int32)
    for at, live in _steps(n):
        found, shares = predictions.foretell(live)
        rest, shares = SHARES - shares[0] - shares[1], shares << COUNT_BITS
        first = starts[found] * rest
        first[0] += (found[1] < found[0]) * shares[1]
        part = size[:live] >> (COUNT_BITS + 4)
        spot = np.minimum(value[:live] // part, (SHARES << COUNT_BITS) - 1).astype(np.int32)
        # Take out what orders 1 and 2 add; the rest lies in the interval of order 0.
        for order in (0, 1):
            spot -= np.minimum(np.maximum(spot - first[order], 0), shares[order])
        now = table[at, :live] = holder[spot // rest]
        start, count = _mixed(found, shares, rest, now, counts, starts)
        predictions.learn(now)
        value[:live] -= part * start
        size[:live] = part * count
        full = np.flatnonzero(size[:live] < (1 << LOW))
        value[full] = (value[full] << WORD) | refills[at_word[full]]
        size[full] <<= WORD
        at_word[full] += 1
    return known[table.T.reshape(-1)[:n]]
