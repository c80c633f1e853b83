"""Phrases whose words belong together, found by dynamic itemset counting.

The texts are cut into shards that are scanned in a cycle. Words are counted
from the first scan on. A longer phrase joins in as soon as both phrases that
are one word shorter have reached the threshold, even if they are still being
counted, and it stays until it has seen every shard once ("Dynamic Itemset
Counting and Implication Rules for Market Basket Data", Brin, Motwani, Ullman
and Tsur, 1997). Counts are therefore exact, and no list of all phrases is made.

Which phrases have reached the threshold is passed to the tasks as a table of
bits with a fixed size. A bit that another phrase has set lets some phrases in
that could be left out; they are counted like all others and then dropped.

Phrases are counted under 64-bit hashes, separately for each language. A
hundred million phrases have a chance of about one in 4,000 that any two of
them share a hash.
"""

from __future__ import annotations

from collections import deque
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailfold.llm.batches import ddl, record_batch
from trailfold.llm.words import pieces
from trailfold.session import ensure_checkpoint_dir, shared_dir

#: Bytes of text counted at a time: the more, the fewer phrases come up again.
PIECE = 1 << 24
#: With more shards, longer phrases join earlier, but unfinished counts are rewritten more often.
SHARDS = 2
#: The first shard's texts are this many times those in which phrases are looked up first.
FIRST_LOOK = 8
LONGEST = 4
UNKNOWN = "und"
#: The table of frequent phrases has two to the power of this many bits.
BITS = 25
#: Parts of a language's phrases that are ranked on their own first.
RANKED_PARTS = 64
#: Characters that end a run of words; they and A to Z are replaced before words are split.
BREAKS = ".,;:!?\n\x0b\x0c\r"
_UPPER = "".join(map(chr, range(65, 91)))
_PLAIN = bytes.maketrans((BREAKS + _UPPER + "\t").encode(), ("." * len(BREAKS) + _UPPER.lower() + " ").encode())


def _runs(piece: pa.RecordBatch):
    """For each language of a batch: its words in order, with "." between runs of them."""
    langs, texts = piece.column(0), piece.column(1)
    for lang in langs.unique().to_pylist():
        own = texts.filter(pc.equal(langs, lang))
        joined = b".".join(x.as_buffer().to_pybytes() for x in own)
        spaced = joined.translate(_PLAIN).replace(b".", b" . ").decode()
        found = pc.ascii_split_whitespace(pa.array([f"{spaced} ."])).flatten().dictionary_encode()
        words = found.dictionary.to_numpy(zero_copy_only=False)
        yield lang, words, found.indices.to_numpy()


def _phrases(lang: str, words: np.ndarray, codes: np.ndarray, longest: int):
    """For each length: hash of the phrase that ends at each word, and where there is one."""
    seed = xxhash.xxh3_64_intdigest(lang)
    own = np.array([xxhash.xxh3_64_intdigest(w, seed) for w in words], np.uint64)[codes]
    real = ((words != ".") & (words != ""))[codes]
    ending, some = own, real
    for _ in range(longest):
        yield ending, some
        before = np.concatenate([ending[:1], ending[:-1]])
        ending = (before * np.uint64(0x9E3779B97F4A7C15) + own) * np.uint64(0xD6E8FEB86659FD93)
        ending ^= ending >> np.uint64(32)
        some = np.concatenate([[False], some[:-1]]) & real


def _empty_key(lang: str) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest("", xxhash.xxh3_64_intdigest(lang))).astype(np.int64))


def _frequent(bits: np.ndarray, keys: np.ndarray, some: np.ndarray, shorter: np.ndarray | None) -> np.ndarray:
    """Where a phrase ends that has its bit, as have both phrases one word shorter."""
    found = some if shorter is None else _joined(some, shorter)
    found = np.flatnonzero(found)
    place = keys[found] >> np.uint64(62 - len(bits).bit_length())
    out = np.zeros(len(some), bool)
    out[found] = (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return out


def _joined(some: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Where both phrases end that are one word shorter: here, and a word before."""
    return some & shorter & np.concatenate([[False], shorter[:-1]])


def bit_table(phrases: DataFrame) -> np.ndarray:
    """The bits of all `key` values, put together in Spark, 64 to a row."""
    place = F.shiftrightunsigned("key", 64 - BITS)
    rows = phrases.groupBy(F.shiftrightunsigned(place, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - BITS}) & 63 as int))")).alias("bits")
    )
    found, bits = rows.toPandas(), np.zeros(1 << (BITS - 6), np.int64)
    bits[found["at"].to_numpy(np.int64)] = found["bits"]
    return bits.view(np.uint8)


def _count(shared, with_words: bool, longest: int, columns: dict[str, str]):
    """Counts of the phrases that joined less than a cycle ago.

    Those are the ones whose two shorter phrases are frequent now, but were
    not both when this shard was scanned last. The empty phrase occurs once
    for every word.
    """

    def run(batches):
        now, cycle_ago = shared.value
        for batch in batches:
            for piece in pieces(batch, 1, PIECE):
                for lang, words, codes in _runs(piece):
                    frequent = [None, None]
                    for length, (keys, some) in enumerate(_phrases(lang, words, codes, longest), 1):
                        if length == 1:
                            chosen = some & with_words
                            if with_words:
                                yield record_batch(columns, ([_empty_key(lang)], [0], [int(some.sum())]))
                        else:
                            chosen = _joined(some, frequent[0]) & ~_joined(some, frequent[1])
                        found, n = np.unique(keys[chosen], return_counts=True)
                        yield record_batch(columns, (found.view(np.int64), np.full(len(found), length), n))
                        frequent = [_frequent(bits, keys, some, f) for bits, f in zip((now, cycle_ago), frequent)]

    return run


def _names(shared, longest: int, columns: dict[str, str]):
    """The text of every phrase that has its bit in both tables, once for each partition.

    The first table has the frequent phrases, the second those without a text so far.
    """

    def run(batches):
        (bits, missing), named = shared.value, {}
        for batch in batches:
            for piece in pieces(batch, 1, PIECE):
                for lang, words, codes in _runs(piece):
                    yield record_batch(columns, ([_empty_key(lang)], [lang], [""]))
                    frequent = None
                    for length, (keys, some) in enumerate(_phrases(lang, words, codes, longest), 1):
                        frequent = _frequent(bits, keys, some, frequent)
                        places = np.flatnonzero(_frequent(missing, keys, frequent, None))
                        found, first = np.unique(keys[places], return_index=True)
                        known = named.get((lang, length), found[:0])
                        new = ~np.isin(found, known, assume_unique=True)
                        found, first = found[new], first[new]
                        named[lang, length] = np.sort(np.concatenate([known, found]))
                        parts = [words[codes[places[first] - k]] for k in reversed(range(length))]
                        phrases = list(map(" ".join, zip(*parts, strict=True)))
                        yield record_batch(columns, (found.view(np.int64), [lang] * len(found), phrases))

    return run


def _with_names(texts: DataFrame, counts: DataFrame, slices: range, longest: int, folder: str) -> DataFrame:
    """(lang, phrase, n) for the (key, n) of all frequent phrases.

    A frequent phrase turns up in most parts of the texts. It is looked up in
    one slice of them after the other, and only until it is found, so that
    its text is not sent from every partition that holds it.
    """
    spark, columns = texts.sparkSession, {"key": "long", "lang": "string", "phrase": "string"}
    bits = wanted = bit_table(counts)
    missing, named = counts, []
    for place in slices:
        shared = spark.sparkContext.broadcast((bits, wanted))
        found = texts.where(F.col("slice") == place).select("lang", "text").mapInArrow(_names(shared, longest, columns), ddl(columns))
        missing.join(found.distinct(), "key", "left").write.parquet(f"{folder}/names_{place}")
        shared.destroy()
        looked_up = spark.read.schema("key long, n long, lang string, phrase string").parquet(f"{folder}/names_{place}")
        named.append(looked_up.where("phrase is not null").select("lang", "phrase", "n"))
        missing = looked_up.where("phrase is null").select("key", "n")
        wanted = bit_table(missing)
        if not wanted.any():
            break
    return reduce(DataFrame.unionByName, named)


def count_phrases(
    docs: DataFrame,
    least: int,
    longest: int = LONGEST,
    shards: int = SHARDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """(lang, phrase, n) of all phrases of up to `longest` words that occur `least` times or more.

    Words are separated by spaces and tabs; phrases don't reach across line
    ends or any of `.,;:!?`. A to Z count as lower case. A null language is
    `und`, a null text has no words. The empty phrase has the number of all words.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = shared_dir(spark, "phrases")
    number = F.xxhash64(id_col)
    rows = docs.where(F.col(text_col).isNotNull()).select(
        F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"),
        F.col(text_col).alias("text"),
        F.when(F.pmod(number, F.lit(shards * FIRST_LOOK)) == 0, -1).otherwise(F.pmod(number, F.lit(shards))).cast("int").alias("slice"),
    )
    rows.write.partitionBy("slice").option("compression", "zstd").parquet(f"{folder}/texts")
    # Slice -1 is the part of the first shard in which phrases are looked up first.
    texts = spark.read.schema("lang string, text string, slice int").parquet(f"{folder}/texts")
    columns = {"key": "long", "length": "int", "n": "long"}
    counted = "key long, length int, since int, n long"
    unfinished = spark.createDataFrame([], counted)
    # What was frequent before each scan of the last cycle; nothing was before the first.
    frequent = deque([np.zeros(1 << (BITS - 3), np.uint8)], shards + 1)
    scan, finished = 0, []
    while scan < shards or not np.array_equal(frequent[-1], frequent[0]):
        shared = spark.sparkContext.broadcast((frequent[-1], frequent[0]))
        shard = texts.where(F.greatest("slice", F.lit(0)) == scan % shards).select("lang", "text")
        new = shard.mapInArrow(_count(shared, scan < shards, longest, columns), ddl(columns))
        new = new.select("key", "length", F.lit(scan).alias("since"), "n")
        sums = unfinished.unionByName(new).groupBy("key").agg(F.max("length").alias("length"), F.min("since").alias("since"), F.sum("n").alias("n"))
        # After a full cycle only frequent phrases are kept.
        whole = F.col("since") <= scan - shards + 1
        sums = sums.where(~whole | (F.col("n") >= least)).withColumn("whole", whole)
        sums.write.parquet(f"{folder}/scan_{scan}")
        shared.destroy()
        sums = spark.read.schema(f"{counted}, whole boolean").parquet(f"{folder}/scan_{scan}")
        finished.append(sums.where("whole").select("key", "n"))
        unfinished = sums.where("not whole").drop("whole")
        reached = sums.where((F.col("n") >= least) & F.col("length").between(1, longest - 1))
        frequent.append(frequent[-1] | bit_table(reached))
        scan += 1
    every = unfinished.where(F.col("n") >= least).select("key", "n")
    for more in finished:
        every = every.unionByName(more)
    return _with_names(texts, every, range(-1, shards), longest, folder)


def _part(first: Column, size: Column) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def collocations(
    docs: DataFrame,
    least: int = 30,
    top: int = 2000,
    inside: int = 80,
    longest: int = LONGEST,
    shards: int = SHARDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Each language's `top` phrases of two words or more: (lang, rank, phrase, a, l, r, n, score).

    `a` is how often the phrase occurs, `l` and `r` how often its two parts do
    where it is cut, and the score 2,000,000 a / (l + r), rounded down. Of all
    cuts the one with the lowest score counts, the earliest of equal ones. `n`
    is the number of all words. Phrases are left out if a longer one with
    `inside` percent of their occurrences or more contains them. Equal scores
    are ordered by `a`, then by the phrase's bytes.
    """
    counted = count_phrases(docs, least, longest, shards, id_col, text_col, lang_col)
    phrases = counted.where("phrase like '% %'").withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "words", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("first"), _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest")
    )
    parts = counted.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    scored = cuts.join(parts, ["lang", "first"]).join(parts.toDF("lang", "rest", "r"), ["lang", "rest"])
    scored = scored.withColumn("score", F.expr("2000000 * cast(a as decimal(20)) div (l + r)"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # Runs of two words or more inside longer phrases.
    place = F.explode(F.expr("flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1), p -> struct(p, s))))"))
    longer = phrases.where("size > 2").select("lang", "n", "words", place.alias("at"))
    longer = longer.select("lang", _part(F.col("at.p"), F.col("at.s")).alias("phrase"), "n")
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("longer_n"))
    kept = best.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer_n") < inside * F.col("a"), F.lit(True)))
    # A language's best are the best of its parts, so no task ranks all its phrases.
    order = F.desc("cut.score"), F.desc("a"), F.col("phrase")
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    for group in (["lang", part], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    words = counted.where("phrase = ''").select("lang", "n")
    return kept.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
