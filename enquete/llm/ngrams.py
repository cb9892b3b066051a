"""Hashed character n-grams of texts."""

from __future__ import annotations

import numpy as np

_WEIGHTS = (1, 0x01000193, 0x5BD1E995, 0x27D4EB2F, 0x165667B1)


def hashed_ngrams(codes: np.ndarray, orders: tuple[int, ...], buckets: int, block: int = 1 << 20) -> np.ndarray:
    """How often the n-grams of a sequence of codes fall into each bucket.

    Long sequences are read block by block, so memory does not grow with them.
    """
    counts = np.zeros(buckets, dtype=np.int64)
    for n in orders:
        for at in range(0, max(len(codes) - n + 1, 0), block):
            part = codes[at:at + block + n - 1].astype(np.uint64)
            size = len(part) - n + 1
            mixed = np.full(size, n, dtype=np.uint64)
            for i in range(n):
                mixed = (mixed * np.uint64(0x9E3779B1)) ^ (part[i:i + size] * np.uint64(_WEIGHTS[i]))
            mixed ^= mixed >> np.uint64(15)
            counts += np.bincount((mixed % np.uint64(buckets)).astype(np.int64), minlength=buckets)
    return counts


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
