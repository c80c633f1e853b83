"""Hashed character n-grams of many texts at once, in numpy."""

from __future__ import annotations

import numpy as np

#: Characters handled at a time.
STEP = 1 << 20


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points in one array, and where each text begins (and the end)."""
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=bounds[1:])
    joined = "".join(texts).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(joined, np.uint32), bounds


def hashed_ngrams(chars: np.ndarray, order: int, bits: int) -> np.ndarray:
    """Bucket of the n-gram that begins at each character (the last have none)."""
    size = max(0, len(chars) - order + 1)
    h = np.full(size, 2166136261 + order, np.uint32)
    for k in range(order):
        h ^= chars[k : k + size]
        h *= np.uint32(16777619)
        h ^= h >> np.uint32(15)
    return h >> np.uint32(32 - bits)


def table_sums(table: np.ndarray, chars: np.ndarray, bounds: np.ndarray, order: int) -> np.ndarray:
    """Per text, the sum of the table's rows for the n-grams that lie inside it.

    Works through the characters in steps, so one long text needs no more
    memory for its n-grams than many short ones.
    """
    bits = len(table).bit_length() - 1
    start = bounds[:-1]
    end = np.maximum(start, bounds[1:] - order + 1)
    out = np.zeros((len(start), *table.shape[1:]))
    for at in range(0, len(chars), STEP):
        values = table[hashed_ngrams(chars[at : at + STEP + order - 1], order, bits)]
        a, b = (np.clip(x - at, 0, len(values)) for x in (start, end))
        some = np.flatnonzero(b > a)
        if len(some):
            # Ranges [a, b) alternate with the gaps between them.
            edges = np.stack([a[some], b[some]], axis=1).ravel()
            padded = np.concatenate([values, np.zeros((1, *table.shape[1:]), table.dtype)])
            out[some] += np.add.reduceat(padded, edges, axis=0, dtype=np.float64)[::2]
    return out


def chunks(texts: list[str], chars: int = STEP):
    """Consecutive slices of the texts with about so many characters each."""
    at = size = 0
    for k, text in enumerate(texts):
        if k > at and size + len(text) > chars:
            yield slice(at, k)
            at, size = k, 0
        size += len(text)
    if at < len(texts):
        yield slice(at, len(texts))
