"""Near-duplicate documents by SimHash, linked through pigeonring filtering.

A document's fingerprint has one bit per bit position of its shingles' 64-bit
hashes: set where more than half of them have it set. Documents link when
their fingerprints differ in few bits, and linked documents form components.

Candidates come from the pigeonring principle (Qin and Xiao, "Pigeonring: A
Principle for Faster Thresholded Similarity Search", PVLDB 2018). Cut the
fingerprint into a ring of eight bytes. If two fingerprints differ in at most
k bits, then from some byte on every chain of l consecutive bytes differs in
at most l*k/8 bits. For k = 3 that leaves two equal bytes followed by three
that hold one difference at most, hence two more equal ones: 32 bits to join
on exactly. The chain budgets are then checked in full before the complete
Hamming distance is.

Many texts share few fingerprints, so links are searched between distinct
fingerprints only. A crowded join key (thousands of near copies of one page)
is dealt into blocks; every pair of blocks meets in one task, which returns each
component as a star and not all the pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailfold.llm.batches import map_columns
from trailfold.operators.graph import star_components
from trailfold.session import ensure_checkpoint_dir

BYTES = 8
HASH_SEED = 42
#: Fingerprints that one block of a crowded join key holds.
BLOCK = 1024
#: Links that one task reduces at a time.
PART = 1_000_000


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the shingles (repeats count) of a text in lower-case ASCII.

    Words are separated by ASCII white space. A shorter text is one shingle;
    a text without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    counts, total = np.zeros(64, np.int64), max(1, len(words) - shingle_words + 1)
    for at in range(0, total, 65536):
        hashes = np.array(
            [
                xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), HASH_SEED)
                for i in range(at, min(at + 65536, total))
            ],
            dtype="<u8",
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(doc_id, fp) with the 64 bits of the fingerprint as a signed long."""

    def step(ids, texts):
        prints = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return ids, prints.view(np.int64)

    return map_columns(
        docs.select(F.col(id_col).cast("long"), F.col(text_col)), step, {"doc_id": "long", "fp": "long"}
    )


def text_fingerprint(text: Column, shingle_words: int) -> Column:
    """The same fingerprint as a column beside the others of a table."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return prints(text)


def chain_budgets(max_bits: int) -> list[int]:
    """Differences allowed in the first 1 to 8 bytes of a viable chain."""
    return [length * max_bits // BYTES for length in range(1, BYTES + 1)]


def join_masks(max_bits: int) -> list[list[int]]:
    """Byte offsets within a chain that must be equal, one list per way.

    The bytes with budget 0 are equal. Of the n following ones that share a
    budget of 1, at least n - 1 are equal: one way for each that may differ.
    """
    budgets = chain_budgets(max_bits)
    fixed, loose = budgets.count(0), budgets.count(1)
    if not fixed:
        raise ValueError("at most 7 differing bits can be searched with 8 segments")
    tail = range(fixed, fixed + loose)
    return [[*range(fixed), *kept] for kept in combinations(tail, max(0, loose - 1))]


def _rotated(fp: Column, start: int) -> Column:
    """The fingerprint turned so that the chain begins at its lowest byte."""
    if not start:
        return fp
    return F.shiftrightunsigned(fp, 8 * start).bitwiseOR(F.shiftleft(fp, 64 - 8 * start))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _join_keys(prints: DataFrame, max_bits: int) -> DataFrame:
    """(way, key, fp): equal way and key make two fingerprints candidates."""
    ways = []
    for start in range(BYTES):
        for kept in join_masks(max_bits):
            mask = _signed(sum(0xFF << 8 * b for b in kept))
            ways.append(F.struct(F.lit(len(ways)).alias("way"), _rotated(F.col("fp"), start).bitwiseAND(F.lit(mask)).alias("key")))
    return prints.select("fp", F.inline(F.array(*ways)))


def _link_blocks(max_bits: int):
    """The components within groups of fingerprints, each as a star."""
    budgets = np.array(chain_budgets(max_bits))

    def viable(diff: np.ndarray) -> np.ndarray:
        """Pairs with a start from which every chain keeps to its budget."""
        per_byte = np.bitwise_count(diff.view(np.uint8).reshape(-1, BYTES)).astype(np.int16)
        ok = np.zeros(len(diff), bool)
        for start in range(BYTES):
            ok |= (np.cumsum(np.roll(per_byte, -start, axis=1), axis=1) <= budgets).all(axis=1)
        return ok

    def stars(prints: np.ndarray):
        """Each linked print with the first one of its component.

        Breadth first: a print is compared once with those not yet reached.
        """
        left = prints
        while len(left) > 1:
            first, queue, left = left[0], [left[0]], left[1:]
            while queue and len(left):
                one = queue.pop()
                close = np.flatnonzero(np.bitwise_count(left ^ one) <= max_bits)
                close = close[viable(left[close] ^ one)]
                for other in left[close]:
                    yield int(first), int(other)
                queue += list(left[close])
                left = np.delete(left, close)

    def run(batches):
        for batch in batches:
            links = [
                pair
                for group in batch.column(0).to_pylist()
                for pair in stars(np.array(group, np.int64).view(np.uint64))
            ]
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return run


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within reach.

    Two fingerprints of at most `max_bits` differing bits are always joined
    by a path of links, though not always by one of their own.
    """
    keys = _join_keys(prints, max_bits)
    crowds = keys.groupBy("way", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    crowds = crowds.select("way", "key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    # Every fingerprint of a crowded key goes to each pair of blocks that has its own.
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    met = (
        keys.join(crowds, ["way", "key"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy("way", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .agg(F.collect_set("fp").alias("prints"))
        .where(F.size("prints") > 1)
    )
    # The same group often meets under several keys; once is enough.
    groups = met.select(F.array_sort("prints").alias("prints")).distinct()
    return groups.mapInArrow(_link_blocks(max_bits), "a long, b long")


def _contract(batches):
    """Components of one part of the links, each as a star around one member."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = x = root[up]
        return x

    for batch in batches:
        for a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    pairs = [(x, find(x)) for x in list(root) if root[x] != x]
    yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], names=["u", "v"])


def contracted(edges: DataFrame) -> DataFrame:
    """Links with the same components as those given, but far fewer.

    Parts of at most PART links are reduced on their own, so that little is
    left for the rounds that join components across parts.
    """
    edges = edges.checkpoint()
    parts = -(-edges.count() // PART) or 1
    return edges.repartition(parts).mapInArrow(_contract, "u long, v long")


def linked_prints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> tuple[DataFrame, DataFrame]:
    """(doc_id, fp) of every row, and (fp, first_id, root) of every distinct fingerprint.

    first_id is the smallest id with that fingerprint; the fingerprints of a
    component have the same root.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    prints = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    edges = links(prints.select("fp"), max_bits)
    member = star_components(contracted(edges)).select(F.col("node").alias("fp"), "root")
    return rows, prints.join(member, "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row.

    component_id is the smallest id that links reach, the row's own included.
    Null and empty texts have fingerprint zero and link like any other; rows
    without an id keep a component of their own fingerprint's smallest id.
    """
    rows, grouped = linked_prints(docs, id_col, text_col, shingle_words, max_bits)
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = grouped.join(smallest, "root").select("fp", "component_id")
    return rows.join(component, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
