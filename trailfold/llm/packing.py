"""Pack tokenized documents into windows of near-equal length.

Documents are cut into pieces, and groups of pieces are dealt into windows by
the multiway differencing method of Karmarkar and Karp: the two partial
partitions with the largest imbalance are merged so that the fullest part of
one meets the emptiest of the other, until one partition is left. If a part
exceeds the window, the group gets one window more and is dealt again.

Each task tokenizes and packs the documents of its own partition, so nothing
is shuffled; a lost task packs the same documents into the same windows.
"""

from __future__ import annotations

import base64
import heapq
import os
import zlib
from functools import cache
from itertools import count

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailfold.llm.batches import ddl, record_batch

WINDOW = 2048
#: Longest piece that is dealt; small ones even out better.
PIECE = 512
#: Windows that a group of pieces fills, and tokens it leaves free in each.
GROUP, SLACK = 64, 2
END_OF_TEXT = 1
#: Characters without a word boundary that make a text one for the steady tokenizer.
LONG_RUN = 1000
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """A byte-level BPE vocabulary, read from its .json and .tiktoken files.

    Both hold the same ids. The rank file encodes several times faster, the
    other stays fast on very long runs of letters or spaces and knows the added
    tokens, strings such as <|endoftext|> that are one id wherever they occur.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(os.path.splitext(path)[0] + ".tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.steady = Tokenizer.from_file(path)
        self.added = [token.content for token in self.steady.get_added_tokens_decoder().values()]

    def encode(self, text: str) -> np.ndarray:
        blocks = range(0, len(text) - LONG_RUN + 1, LONG_RUN)
        long_run = any(len(text[at : at + LONG_RUN].split(None, 1)) < 2 for at in blocks)
        if long_run or any(token in text for token in self.added):
            return np.array(self.steady.encode(text, add_special_tokens=False).ids, np.int32)
        return np.array(self.fast.encode_ordinary(text), np.int32)


@cache
def tokenizer_at(path: str) -> ByteTokenizer:
    """Loaded once for all tasks of a worker."""
    return ByteTokenizer(path)


def difference(sizes: list[int], parts: int) -> np.ndarray:
    """The part of each piece, by Karmarkar and Karp's multiway differencing."""
    serial = count()
    heap = []
    for k, size in enumerate(sizes):
        sums = np.zeros(parts, np.int64)
        sums[0] = size
        heap.append((-size, next(serial), sums, np.array([k]), np.array([0])))
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, _, a, a_items, a_parts), (_, _, b, b_items, b_parts) = heapq.heappop(heap), heapq.heappop(heap)
        # Sums fall from part 0 on; b is turned round so that opposites meet.
        sums = a + b[::-1]
        order = np.argsort(-sums, kind="stable")
        place = np.empty(parts, np.int64)
        place[order] = np.arange(parts)
        sums = sums[order]
        items = np.concatenate([a_items, b_items])
        at = np.concatenate([place[a_parts], place[parts - 1 - b_parts]])
        heapq.heappush(heap, (int(sums[-1] - sums[0]), next(serial), sums - sums[-1], items, at))
    out = np.zeros(len(sizes), np.int64)
    if heap:
        out[heap[0][3]] = heap[0][4]
    return out


def deal(sizes: list[int], window: int) -> np.ndarray:
    """The window of each piece, none above the capacity."""
    parts = max(1, -(-sum(sizes) // window))
    while True:
        part = difference(sizes, parts)
        if np.bincount(part, weights=sizes, minlength=parts).max(initial=0) <= window:
            return part
        parts += 1


PIECES = {
    "doc_id": "long", "start": "long", "length": "long", "ids_crc32": "long", "doc_tokens": "long",
    "sequence_id": "long", "offset": "long", "ids": "array<int>",
}


def _pack(tokenizer_path: str, window: int, with_ids: bool):
    def laid_out(pieces: list[tuple], part: np.ndarray, first_sequence: int):
        """Pieces with their window and place in it, as columns."""
        rows, filled = [], {}
        for (doc_id, start, ids, total), p in zip(pieces, part.tolist(), strict=True):
            at = filled.get(p, 0)
            filled[p] = at + len(ids)
            crc = zlib.crc32(ids.astype("<u4").tobytes())
            rows.append((doc_id, start, len(ids), crc, total, first_sequence + p, at, ids if with_ids else None))
        return record_batch(PIECES, list(zip(*rows, strict=True)))

    def run(batches):
        tokenizer = tokenizer_at(tokenizer_path)
        # Windows are numbered within the task's own range of ids.
        sequence = TaskContext.get().partitionId() << 33
        group, size, goal = [], 0, GROUP * (window - SLACK)
        for batch in batches:
            for row in range(batch.num_rows):
                doc_id, text = (c[row].as_py() for c in batch.columns)
                ids = np.append(tokenizer.encode(text or ""), np.int32(END_OF_TEXT))
                full = len(ids) // window * window
                if full:
                    whole = [(doc_id, at, ids[at : at + window], len(ids)) for at in range(0, full, window)]
                    yield laid_out(whole, np.arange(len(whole)), sequence)
                    sequence += len(whole)
                start = full
                while start < len(ids):
                    end = min(len(ids), start + PIECE, start + goal - size)
                    group.append((doc_id, start, ids[start:end], len(ids)))
                    size, start = size + end - start, end
                    if size == goal:
                        part = deal([len(p[2]) for p in group], window)
                        yield laid_out(group, part, sequence)
                        sequence += int(part.max()) + 1
                        group, size = [], 0
        if group:
            yield laid_out(group, deal([len(p[2]) for p in group], window), sequence)

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = WINDOW,
    with_ids: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document, with the window and place it went to.

    A document's ids are those of its text followed by the end-of-text id, so
    null and empty texts are one piece of one id. `ids` holds a piece's ids if
    asked for, else null.
    """
    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    return rows.mapInArrow(_pack(tokenizer_path, window, with_ids), ddl(PIECES))
