"""Remove byte strings that occur more than once, by sorting suffixes across the cluster.

A string of 200 bytes is a repeat if it also starts anywhere else, in the same
text or another. Comparing the suffixes at every byte would shuffle the corpus
many times over, so suffixes are sampled by their content. Every window of 200
bytes picks the string of 32 bytes inside it whose hash is smallest.
Neighbouring windows mostly pick the same one and form a run; equal windows
always pick the same one. Each run is one sampled suffix with two leading
tokens: the string it picked, and all the bytes that it covers.

Sampled splitters deal the suffixes into ranges of their leading tokens. Each
range is sorted by multikey quicksort, neighbours are compared, and so are the
ends of adjoining ranges. A run whose bytes occur again is a repeat as a whole;
one whose picked string does not occur again holds no repeat. Runs in between
stay in doubt and go through the same steps with longer picked strings, which
sample more densely, and at last with the windows themselves, which settles
them. Texts without a run in doubt leave early.

Tokens are hashes compared in place of the bytes, 128 bits together. All
strings are judged on the input, not on what is left of it.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailfold.llm.batches import ddl, map_columns, record_batch
from trailfold.session import ensure_checkpoint_dir

LENGTH = 200
#: Lengths of the picked strings, one round each; the last is the window itself.
PICKS = (32, 180, LENGTH)
#: Bytes of a text handled at a time, and the bits that hold a place in them.
STEP, PLACE_BITS = 1 << 20, 21
#: Texts whose suffixes are sorted in one place to find the splitters, about.
SAMPLE_DOCS = 2000
#: Suffixes that one range holds, about; they are sorted in memory.
RANGE_SUFFIXES = 4_000_000
#: Below this many suffixes a range is sorted by column and not split further.
SMALL = 4096


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


# Powers of an odd number and of its inverse modulo 2^64.
_FACTOR = 0x9E3779B97F4A7C15
_UP = _powers(_FACTOR, STEP + LENGTH)
_DOWN = _powers(pow(_FACTOR, -1, 1 << 64), STEP + LENGTH)


def string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` bytes from each place on."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _UP[: len(data)], out=sums[1:])
    h = (sums[size:] - sums[:-size]) * _DOWN[: len(data) - size + 1]
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ h >> np.uint64(32)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` consecutive values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    forward = np.minimum.accumulate(rows, axis=1).ravel()
    backward = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:count], forward[width - 1 : width - 1 + count])


def window_runs(text: bytes, doubt: list[int], pick: int) -> np.ndarray:
    """Rows (first window, end, hash of the picked string) of the runs in doubt.

    `doubt` holds disjoint ranges of windows, flattened.
    """
    rows = []
    for at in range(doubt[0], doubt[-1], STEP):
        count = min(STEP, doubt[-1] - at)
        hashes = string_hashes(np.frombuffer(text, np.uint8, count + LENGTH - 1, at), pick)
        place = np.arange(len(hashes), dtype=np.uint64)
        ranked = hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | place
        best = sliding_minimum(ranked, LENGTH - pick + 1) & np.uint64((1 << PLACE_BITS) - 1)
        new = np.r_[True, best[1:] != best[:-1], True]
        bounds = np.clip(np.array(doubt) - at, 0, count)
        new[bounds] = True
        starts = np.flatnonzero(new)
        inside = np.searchsorted(bounds, starts[:-1], side="right") % 2 == 1
        first, end = starts[:-1][inside], starts[1:][inside]
        picked = hashes[best[first].astype(np.int64)].view(np.int64)
        rows.append(np.stack([first + at, end + at, picked], axis=1))
    return np.concatenate(rows)


def sampled_suffixes(text: bytes, doubt: list[int], pick: int) -> np.ndarray:
    """Rows (picked string, body, first window, end) of a text's runs in doubt."""
    runs, view = window_runs(text, doubt, pick), memoryview(text)
    body = [xxhash.xxh3_64_intdigest(view[a : b + LENGTH - 1]) for a, b in runs[:, :2].tolist()]
    return np.column_stack([runs[:, 2], np.array(body, np.uint64).view(np.int64), runs[:, :2]])


def _suffixes(pick: int, splitters: np.ndarray, columns: dict[str, str]):
    """The suffixes of all texts, each with the range that its tokens fall in."""
    steps = np.rec.fromarrays(splitters.T, names="picked,body")

    def dealt(found: list[np.ndarray], ids: list, keys: list):
        rows = np.concatenate(found)
        of = np.repeat(np.arange(len(found)), [len(f) for f in found])
        tokens = np.rec.fromarrays(rows[:, :2].T, dtype=steps.dtype)
        low, high = (np.searchsorted(steps, tokens, side=side) for side in ("left", "right"))
        # A token that fills several ranges is spread over them.
        spread = low + (rows[:, 2] + of) % (high - low + 1)
        same = pa.array(ids, pa.int64()).take(pa.array(of)), np.array(keys, np.int32)[of]
        return record_batch(columns, (spread, rows[:, 0], rows[:, 1], *same, rows[:, 2], rows[:, 3]))

    def run(batches):
        unpack, found, ids, keys, size = zstandard.ZstdDecompressor().decompress, [], [], [], 0
        for batch in batches:
            for doc_id, key, packed, doubt in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if doubt:
                    found.append(sampled_suffixes(unpack(packed), doubt, pick))
                    ids.append(doc_id)
                    keys.append(key)
                    size += len(found[-1])
                if size >= 1 << 16:
                    yield dealt(found, ids, keys)
                    found, ids, keys, size = [], [], [], 0
        if found:
            yield dealt(found, ids, keys)

    return run


def sampled_splitters(sample: DataFrame, pick: int, every: int, least: int) -> np.ndarray:
    """Tokens that divide all suffixes into even ranges, at least `least` of them.

    `sample` holds one text of `every` so many. It shows which tokens many
    suffixes share, and how many suffixes there are. Other tokens are hashes,
    so evenly spaced ones serve where few texts are left to sample.
    """
    columns = {"picked": "long", "body": "long"}

    def step(packed, doubts):
        unpack = zstandard.ZstdDecompressor().decompress
        found = [sampled_suffixes(unpack(t), d, pick)[:, :2] for t, d in zip(packed, doubts, strict=True) if d]
        return np.concatenate([np.zeros((0, 2), np.int64), *found]).T

    tokens = map_columns(sample.select("packed", "doubt"), step, columns).toPandas().to_numpy(np.int64)
    ranges = max(least, -(-len(tokens) * every // RANGE_SUFFIXES))
    spaced = np.linspace(-(2.0**63), 2.0**63, ranges, endpoint=False).astype(np.int64)
    tokens = np.concatenate([tokens, np.stack([spaced, np.zeros_like(spaced)], axis=1)])
    tokens = tokens[np.lexsort(tokens.T[::-1])]
    return tokens[[len(tokens) * k // ranges for k in range(1, ranges)]]


def multikey_quicksort(columns: list[np.ndarray], rows: np.ndarray | None = None) -> np.ndarray:
    """Order of the rows by the first column, then the next, and so on.

    Three-way partition: rows equal to the pivot go on to the next column.
    """
    rows = np.arange(len(columns[0])) if rows is None else rows
    if len(rows) <= SMALL or len(columns) == 1:
        return rows[np.lexsort([c[rows] for c in reversed(columns)])]
    keys = columns[0][rows]
    pivot = np.partition(keys[:: len(keys) // 255], 128)[128]
    less, more = keys < pivot, keys > pivot
    return np.concatenate(
        [
            multikey_quicksort(columns, rows[less]),
            multikey_quicksort(columns[1:], rows[~(less | more)]),
            multikey_quicksort(columns, rows[more]),
        ]
    )


def _compare(columns: dict[str, str]):
    """Sort one range of suffixes and compare neighbours.

    Returns the suffixes that are repeats as a whole, and those in doubt: one
    of each body where several share their picked string. A repeat stays among
    them, as others may hold a part of it.
    """

    def run(batches):
        filled = [b for b in batches if b.num_rows]
        if not filled:
            return
        table = pa.Table.from_batches(filled)
        picked, body = (table.column(k).to_numpy() for k in (1, 2))
        order = multikey_quicksort([picked, body])
        picked, body = picked[order], body[order]
        new_pick = np.r_[True, picked[1:] != picked[:-1]]
        new_body = new_pick | np.r_[True, body[1:] != body[:-1]]
        whole = ~(new_body & np.r_[new_body[1:], True])
        group = np.cumsum(new_pick) - 1
        bodies = np.bincount(group, weights=new_body)
        # The groups at either end may go on in the next range.
        bodies[[0, -1]] += 1
        doubt = new_body & (bodies[group] > 1)
        at_end = np.zeros(len(order), bool)
        at_end[[0, -1]] = True
        kept = whole | doubt
        rest = table.take(pa.array(order[kept])).combine_chunks()
        flags = [pa.array(x[kept]) for x in (whole, doubt, at_end)]
        out = pa.Table.from_arrays([*(c.combine_chunks() for c in rest.columns), *flags], names=list(columns))
        yield from out.to_batches(max_chunksize=1 << 16)

    return run


def repeated_suffixes(suffixes: DataFrame, ranges: int) -> DataFrame:
    """(doc_id, text_key, first, end, whole, doubt) of suffixes that are repeats or in doubt."""
    columns = {**SUFFIX, "whole": "boolean", "doubt": "boolean", "at_end": "boolean"}
    ranges = suffixes.repartitionById(ranges, F.col("range"))
    found = ranges.mapInArrow(_compare(columns), ddl(columns)).checkpoint()
    # Two suffixes for each range at most.
    ends = found.where("at_end").groupBy("picked", "body").agg((F.count(F.lit(1)) > 1).alias("met"))
    return found.join(F.broadcast(ends), ["picked", "body"], "left").select(
        "doc_id", "text_key", "first", "end", (F.col("whole") | (F.col("at_end") & F.coalesce("met", F.lit(False)))).alias("whole"), "doubt"
    )


SUFFIX = {"range": "int", "picked": "long", "body": "long", "doc_id": "long", "text_key": "int", "first": "int", "end": "int"}
STATE = {
    "doc_id": "long", "text_key": "int", "packed": "binary", "doubt": "array<int>", "repeats": "array<int>",
    "n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept_sha256": "string",
}


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Disjoint ranges that cover the same numbers; touching ones become one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def _pairs(flat: list[int]) -> list[tuple[int, int]]:
    return list(zip(flat[::2], flat[1::2], strict=True))


def _flat(ranges: list[tuple[int, int]]) -> list[int]:
    return [x for r in ranges for x in r]


def _settle(doc_ids, text_keys, packed, repeats, found, last: bool):
    """Take in a round's findings; texts without a window in doubt get their result."""
    unpack, rows = zstandard.ZstdDecompressor().decompress, []
    for doc_id, key, data, known, runs in zip(doc_ids, text_keys, packed, repeats, found, strict=True):
        runs = runs or []
        known = merged(_pairs(known) + [(r["first"], r["end"] + LENGTH - 1) for r in runs if r["whole"]])
        doubt = [] if last else merged([(r["first"], r["end"]) for r in runs if r["doubt"]])
        if doubt:
            rows.append((doc_id, key, data, _flat(doubt), _flat(known), None, None, None, None))
            continue
        text, digest, done = unpack(data), hashlib.sha256(), 0
        for a, b in known:
            digest.update(memoryview(text)[done:a])
            done = b
        digest.update(memoryview(text)[done:])
        removed = sum(b - a for a, b in known)
        rows.append((doc_id, key, None, None, None, len(text), removed, len(known), digest.hexdigest()))
    return list(zip(*rows, strict=True))


def _packed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every text compressed, with all its windows in doubt."""

    def step(ids, keys, texts):
        pack, data = zstandard.ZstdCompressor().compress, [(t or "").encode() for t in texts]
        doubt = [[0, len(t) - LENGTH + 1] if len(t) >= LENGTH else [] for t in data]
        return ids, keys, [pack(t) for t in data], doubt, [[]] * len(ids)

    columns = dict(list(STATE.items())[:5])
    return map_columns(docs.select(F.col(id_col).cast("long"), F.hash(text_col), F.col(text_col)), step, columns)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) for every row.

    Null texts count as empty. Rows that are repeated in full are repeats of
    each other like any other equal texts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    spark = docs.sparkSession
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    state, results = _packed(docs, id_col, text_col), []
    every = max(1, docs.count() // SAMPLE_DOCS)
    sampled = F.pmod(F.xxhash64(id_col), F.lit(every)) == 0
    sample = _packed(docs.where(sampled), id_col, text_col)
    for pick in PICKS:
        splitters = sampled_splitters(sample, pick, every, least)
        suffixes = state.select("doc_id", "text_key", "packed", "doubt").mapInArrow(
            _suffixes(pick, splitters, SUFFIX), ddl(SUFFIX)
        )
        found = (
            repeated_suffixes(suffixes, len(splitters) + 1)
            .groupBy("doc_id", "text_key")
            .agg(F.collect_list(F.struct("first", "end", "whole", "doubt")).alias("found"))
            .select(F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_key"), "found")
        )
        same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_key") == F.col("of_key"))
        joined = state.join(found, same, "left").select("doc_id", "text_key", "packed", "repeats", "found")
        last = pick == LENGTH
        state = map_columns(joined, lambda *c, last=last: _settle(*c, last), STATE).checkpoint()
        results.append(state.where("packed is null").select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"))
        state = state.where("packed is not null")
        sample = state.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    return reduce(DataFrame.unionAll, results)
