"""Find benchmark passages in documents with Wu-Manber multi-pattern search.

Texts are compared as words: runs of ASCII letters (in lower case), ASCII
digits and any non-ASCII characters. The patterns are all windows of ten
consecutive words of the benchmark items; an item of fewer words is one
window. The search reads a document's words as Wu and Manber's algorithm
("A Fast Algorithm for Multi-pattern Searching", 1994) reads characters: the
last two words under the window look up how far it can shift without missing
a pattern, a shift of zero selects the patterns that end in those two words,
and comparing them in full confirms an occurrence.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailfold.llm.batches import map_columns

#: Characters of benchmark text that one pass over the documents searches for.
#: They bound what is broadcast; a larger benchmark takes more passes.
PASS_CHARS = 20_000_000

# Upper case to lower case, letters and digits stay, the rest of ASCII separates.
_WORD_BYTES = bytes(
    ord(chr(b).lower()) if chr(b).isalnum() or b >= 128 else 32 for b in range(128)
) + bytes(range(128, 256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class ShiftTable:
    """Wu-Manber tables of patterns that are all `length` words long."""

    def __init__(self, length: int, patterns: dict[tuple, set[str]]):
        self.length = length
        self.block = min(2, length)
        self.longest = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.ending: dict[tuple, dict[tuple, set[str]]] = defaultdict(dict)
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                block = pattern[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.longest), length - end)
            self.ending[pattern[-self.block :]][pattern] = items

    def search(self, words: list[bytes]):
        """(start, items) of every occurrence."""
        shift, longest, block, length = self.shift, self.longest, self.block, self.length
        end, total = length, len(words)
        while end <= total:
            last = tuple(words[end - block : end])
            step = shift.get(last, longest)
            if not step:
                items = self.ending[last].get(tuple(words[end - length : end]))
                if items is not None:
                    yield end - length, items
                step = 1
            end += step


def build_tables(items: list[tuple[str | None, str | None]], window: int) -> list[ShiftTable]:
    """One shift table for each length among the items' windows.

    A window that only items without an id have is a pattern of no items.
    """
    by_length: dict[int, dict[tuple, set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = tuple(words_of(text))
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            by_length[length][words[start : start + length]] |= {item} - {None}
    return [ShiftTable(length, dict(patterns)) for length, patterns in sorted(by_length.items())]


def _merged(spans: list[int]) -> list[int]:
    """Sorted, disjoint [start, end) pairs, flattened, from overlapping ones."""
    out: list[int] = []
    for start, end in sorted(zip(spans[::2], spans[1::2], strict=True)):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def benchmark_passes(benchmark: DataFrame, id_col: str, text_col: str) -> list[DataFrame]:
    """The benchmark's rows in parts of bounded size, each for one pass."""
    rows = benchmark.select(F.col(id_col).cast("string"), F.col(text_col))
    chars = rows.agg(F.sum(F.length(text_col))).first()[0] or 0
    passes = int(-(-chars // PASS_CHARS)) or 1
    part = F.pmod(F.xxhash64(rows[0], rows[1]), F.lit(passes))
    return [rows.where(part == p) for p in range(passes)]


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """(doc_id, n_words, n_hit, items) for every row of the documents.

    n_hit counts the words inside any occurrence of a window; `items` holds
    the ids of the items that occur, sorted as strings. Null texts have no
    words; benchmark rows without an id count in n_hit but not in `items`.
    """
    found = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<long>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    passes = benchmark_passes(benchmark, item_id_col, item_text_col)
    for k, part in enumerate(passes):
        tables = docs.sparkSession.sparkContext.broadcast(build_tables([tuple(r) for r in part.collect()], window))
        found = _search(found, tables, last=k == len(passes) - 1)
    hit = F.aggregate(
        F.sequence(F.lit(1), F.size("spans"), F.lit(2)),
        F.lit(0).cast("long"),
        lambda total, i: total + F.element_at("spans", i + 1) - F.element_at("spans", i),
    )
    n_hit = F.when(F.size("spans") == 0, F.lit(0).cast("long")).otherwise(hit)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), "items")


def _search(found: DataFrame, tables, last: bool) -> DataFrame:
    """Add one part's occurrences; the last pass drops the text."""

    def step(ids, texts, counts, spans, items):
        for k, text in enumerate(texts):
            words, new, seen = words_of(text), list(spans[k]), set(items[k])
            for table in tables.value:
                for start, of_items in table.search(words):
                    new += [start, start + table.length]
                    seen |= of_items
            counts[k] = len(words)
            if len(new) > len(spans[k]):
                spans[k], items[k] = _merged(new), sorted(seen)
        return ids, [None] * len(ids) if last else texts, counts, spans, items

    columns = {"doc_id": "long", "text": "string", "n_words": "long", "spans": "array<long>", "items": "array<string>"}
    return map_columns(found, step, columns)


def keep_clean(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The rows without any benchmark passage, with all their columns."""
    for part in benchmark_passes(benchmark, item_id_col, item_text_col):
        tables = docs.sparkSession.sparkContext.broadcast(build_tables([tuple(r) for r in part.collect()], window))
        docs = docs.where(~_contains(tables)(F.col(text_col)))
    return docs


def _contains(tables):
    @F.pandas_udf("boolean")
    def contains(texts: pd.Series) -> pd.Series:
        found = (any(any(True for _ in t.search(words)) for t in tables.value) for words in map(words_of, texts))
        return pd.Series(list(found), dtype=bool)

    return contains
