"""Short codes for embedding vectors: product quantization in exact integers.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in the codebook of its position. Codebooks start from the
vectors with the smallest ids and move to the means of their parts, as in
k-means ("Product Quantization for Nearest Neighbor Search", Jegou et al., 2011).

Every component becomes an integer first, so a result never depends on the
order of additions or on the machine. The dot products still run as float64
matrix products: integers are split into limbs so short that no sum of limb
products passes 2^53, where float64 is exact, and the limb products are put
together again in 64-bit integers.
"""

from __future__ import annotations

import hashlib
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailfold.llm.batches import ddl, record_batch
from trailfold.session import ensure_checkpoint_dir

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Vectors whose distances are computed at a time.
STEP = 4096


def limbs(values: np.ndarray, width: int) -> list[np.ndarray]:
    """Integers as float64 limbs of `width` bits, lowest first; the last is signed."""
    out, most = [], int(max(values.max(initial=0), -values.min(initial=0)))
    while most >> width:
        out.append((values & ((1 << width) - 1)).astype(np.float64))
        values, most = values >> width, (most >> width) + 1
    return [*out, values.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """`a @ b.T` of two int64 matrices by float64 products, exact if it fits in 64 bits."""
    width = (53 - (a.shape[1] - 1).bit_length()) // 2
    out = np.zeros((len(a), len(b)), np.int64)
    right = limbs(b, width)
    for i, x in enumerate(limbs(a, width)):
        for j, y in enumerate(right):
            if width * (i + j) < 64:
                out += (x @ y.T).astype(np.int64) << (width * (i + j))
    return out


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of the nearest entries for each row, and its squared distance."""
    offset = (book * book).sum(axis=1) - 2 * exact_products(parts, book)
    best = offset.argmin(axis=1)
    return best, offset[np.arange(len(parts)), best] + (parts * parts).sum(axis=1)


def to_integers(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Vectors (rows) as integers of shape (part, row, position within the part).

    Lengths that `parts` doesn't divide are filled up with zeros. Components
    are limited to what keeps a vector's squared distances within 64 bits,
    about half a million for 64 components.
    """
    rows, dims = vectors.shape
    size = -(-dims // parts)
    most = isqrt((1 << 60) // (size * parts))
    whole = np.clip(np.floor(vectors.astype(np.float64) * SCALE), -most, most).astype(np.int64)
    whole = np.pad(whole, ((0, 0), (0, size * parts - dims)))
    return whole.reshape(rows, parts, size).transpose(1, 0, 2)


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: F.abs(x) < float("inf"))


def _sums(books: np.ndarray, dims: int, columns: dict[str, str]):
    """Per partition: count and sum of the parts that each entry attracts."""

    def run(batches):
        parts, entries, size = books.shape
        total = np.zeros((parts, entries, size + 1), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, STEP):
                whole = to_integers(_matrix(batch.column(0).slice(at, STEP), dims), parts)
                for p in range(parts):
                    best, _ = nearest(whole[p], books[p])
                    np.add.at(total[p], best, np.pad(whole[p], ((0, 0), (1, 0)), constant_values=1))
        part, entry = np.nonzero(total[:, :, 0])
        yield record_batch(columns, (part, entry, *total[part, entry].T))

    return run


def _codes(books: np.ndarray, dims: int, columns: dict[str, str]):
    def run(batches):
        parts = len(books)
        for batch in batches:
            for at in range(0, batch.num_rows, STEP):
                ids, label, vectors = (c.slice(at, STEP) for c in batch.columns)
                whole = to_integers(_matrix(vectors, dims), parts)
                found = [nearest(whole[p], books[p]) for p in range(parts)]
                digits = np.stack([best for best, _ in found], axis=1).astype(np.uint8).tobytes().hex()
                code = [digits[i : i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
                error = sum(distance for _, distance in found)
                yield pa.RecordBatch.from_arrays([ids, label, pa.array(code), pa.array(error)], names=list(columns))

    return run


def train(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[np.ndarray, int]:
    """Codebooks (part, entry, position) from rows of (id, vector), and the vectors' length.

    They start as the parts of the vectors with the smallest ids and follow the
    means (rounded down) of all vectors; an entry that attracts none stays.
    """
    if not 0 < entries <= 256:
        raise ValueError("an entry's number takes two hexadecimal digits, so a codebook has 1 to 256 entries")
    first = rows.orderBy("id", "vector").limit(entries).collect()
    dims = len(first[0].vector) if first else 0
    if any(len(r.vector) != dims for r in first):
        first = rows.where(F.size("vector") == dims).orderBy("id", "vector").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64), 0
    books = to_integers(np.array([r.vector for r in first]), parts)
    names = [f"s{k}" for k in range(books.shape[2])]
    columns = {"part": "long", "entry": "long", "n": "long", **dict.fromkeys(names, "long")}
    vectors = rows.where(F.size("vector") == dims).select("vector")
    for _ in range(rounds):
        sums = vectors.mapInArrow(_sums(books, dims, columns), ddl(columns)).groupBy("part", "entry")
        found = sums.agg(*(F.sum(c).alias(c) for c in ("n", *names))).toPandas()
        books = books.copy()
        if len(found):
            books[found["part"], found["entry"]] = found[names].to_numpy() // found[["n"]].to_numpy()
    return books, dims


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress(
    table: DataFrame,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) for every usable vector.

    `code` names the nearest entry of each part in two hexadecimal digits,
    `error` is the squared distance to them and `label_error` its sum over the
    rows of the same label, null being one of them (null if it passes 64 bits).

    Vectors that are null, empty, or hold nulls or non-finite components are
    left out, as are those not as long as the one with the smallest id. Rows
    that repeat an id each have their own result.
    """
    ensure_checkpoint_dir(table.sparkSession)
    rows = table.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    rows = rows.where(usable(F.col("vector")))
    books, dims = train(rows.select("id", "vector"), parts, entries, rounds)
    kinds = dict(rows.dtypes)
    columns = {"vec_id": kinds["id"], "label": kinds["label"], "code": "string", "error": "long"}
    coded = rows.where(F.size("vector") == dims).mapInArrow(_codes(books, dims, columns), ddl(columns)).checkpoint()
    # Written before the join: a common label can then be split between tasks.
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error")).checkpoint()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books_digest(books)).alias("codebooks_sha256")
    )
