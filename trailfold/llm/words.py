"""Words of many texts at once, as hashes and numbers in numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text handled at a time; a longer text is a piece of its own.
PIECE = 1 << 22


class Words(NamedTuple):
    #: 64-bit hash of each distinct word.
    hashes: np.ndarray
    #: The words in order, as positions in `hashes`.
    codes: np.ndarray
    #: Where each text begins in `codes`, and the end.
    bounds: np.ndarray


def word_hash(word: str) -> int:
    """A word's hash as a signed 64-bit integer."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(word)).astype(np.int64))


def split_words(texts: pa.Array) -> Words:
    """Words between ASCII white space, with A to Z in lower case; null is empty."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    found = lists.flatten().dictionary_encode()
    words = found.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64).view(np.int64)
    codes, bounds = found.indices.to_numpy(), lists.offsets.to_numpy()
    # White space at either end of a text leaves an empty word there.
    blank = np.flatnonzero(words == "")
    if len(blank):
        real = codes != blank[0]
        bounds = np.concatenate([[0], np.cumsum(real)])[bounds - bounds[0]]
        codes = codes[real] - (codes[real] > blank[0])
        hashes = np.delete(hashes, blank)
    return Words(hashes, codes, bounds - bounds[0])


def pieces(batch: pa.RecordBatch, text: int = 0, size: int = PIECE):
    """Consecutive slices of a batch with about so many bytes of text each."""
    lengths = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
