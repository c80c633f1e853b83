"""Document fingerprints by SpotSigs, in Spark's built-in functions only.

Common words (articles, prepositions, forms of "to be") are anchors. Each
anchor contributes one signature: the chain of content words that follows it.
Boilerplate has few anchors, so the signatures describe the running text
("SpotSigs: Robust and Efficient Near Duplicate Detection in Large Web
Collections", Theobald, Siddharth and Paepcke, SIGIR 2008).

A fingerprint is the set of a text's signatures, hashed to 32 bits each. Sets
are compared by Jaccard similarity. Sets that reach a similarity of t differ
in size by a factor of t at most, so partitioning them by size leaves only
neighbouring partitions to compare, and a pair whose sizes rule out t is
dropped before its sets are intersected.

Null texts count as empty and have an empty fingerprint. In a text without
any anchored chain, such as a table, every word starts one; a text too short
for a chain is a signature of its own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Articles, pronouns, prepositions, conjunctions and auxiliary verbs of English,
# German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from had has have he her his in is it its not of on or she that the their "
    "they this to was were what which will with you "
    "als auch auf aus bei das dem den der des die durch ein eine einer es für im ist mit nach nicht oder sich "
    "sie sind und von vor war werden wie wird zu zum zur über "
    "au aux avec ce ces dans de des du elle est et eux il ils je la le les leur mais ne nous par pas pour qui que "
    "sa se ses son sont sur un une vous y "
    "al con como del el ella en era esta este fue las lo los más me mi muy no o para pero por si sin su sus una uno"
).split()
CHAIN = 2
#: Neighbours that one group of documents holds when texts are put in order.
GROUP_BITS, LEVEL_BITS = 10, 18


def marked_words(text: Column) -> Column:
    """Content words between single spaces; `~` before those that follow an anchor."""
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    anchors = F.regexp_replace(words, f" (?:{'|'.join(sorted(set(ANCHORS)))})(?= )", "~")
    return F.regexp_replace(anchors, "~+ ", " ~")


def signatures(marked: Column) -> Column:
    """Sorted, distinct hashes of the chains in a text of marked words."""
    chain = "[^ ~]+" + " ~?[^ ~]+" * (CHAIN - 1)
    chains = F.regexp_extract_all(marked, F.lit(f"~(?=({chain}))"), F.lit(1))
    return F.array_sort(F.array_distinct(F.transform(chains, lambda c: F.hash(F.translate(c, "~", "")))))


def with_fingerprint(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add a text's set of signatures as an array of integers."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    df = df.withColumn("_marked", marked_words(text)).withColumn(out_col, signatures(F.col("_marked")))
    every = signatures(F.regexp_replace("_marked", " ~?(?=[^ ])", " ~"))
    df = df.withColumn(out_col, F.when(F.size(out_col) > 0, F.col(out_col)).otherwise(every))
    whole = F.when(text == "", F.array().cast("array<int>")).otherwise(F.array(F.hash(text)))
    return df.withColumn(out_col, F.when(F.size(out_col) > 0, F.col(out_col)).otherwise(whole)).drop("_marked")


def similarity(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two sets; 0 where their sizes rule out `at_least`."""
    smaller, larger = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return (
        F.when(larger == 0, 1.0)
        .when((smaller == 0) | (smaller < at_least * larger), 0.0)
        .otherwise(common / (smaller + larger - common))
    )


def similar_pairs(fingerprints: DataFrame, at_least: float = 0.8) -> DataFrame:
    """(a, b, similarity) for distinct sets of at least that similarity.

    `fingerprints` has columns (doc_id, fingerprint); each distinct set is
    represented by its smallest id. Two sets that are similar enough share
    one of their rarest signatures, so only those are joined, within the same
    or neighbouring partitions of size.
    """
    sets = fingerprints.where(F.size("fingerprint") > 0).groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    sets = sets.select("id", "fingerprint", F.size("fingerprint").alias("n"))
    single = sets.select("id", "n", F.explode("fingerprint").alias("sig"))
    rarity = single.groupBy("sig").agg(F.count(F.lit(1)).alias("docs"))
    ranked = single.join(rarity, "sig").withColumn(
        "rank", F.row_number().over(Window.partitionBy("id").orderBy("docs", "sig"))
    )
    needed = F.col("n") - F.ceil(F.col("n") * at_least - 1e-9) + 1
    size_part = F.floor(F.log("n") / -math.log(at_least)).cast("int")
    rare = ranked.where(F.col("rank") <= needed).select("id", "n", "sig", size_part.alias("part"))
    probe = rare.select(F.col("id").alias("a"), F.col("n").alias("n_a"), "sig", F.explode(F.array("part", F.col("part") + 1)).alias("part"))
    found = probe.join(rare.select(F.col("id").alias("b"), F.col("n").alias("n_b"), "sig", "part"), ["sig", "part"])
    sized = (F.col("n_a") <= F.col("n_b")) & (F.col("n_a") >= at_least * F.col("n_b") - 1e-9)
    pairs = found.where((F.col("a") != F.col("b")) & sized)
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    of = lambda name: sets.select(F.col("id").alias(name), F.col("fingerprint").alias(f"set_{name}"))
    scored = pairs.join(of("a"), "a").join(of("b"), "b")
    return scored.select("a", "b", similarity(F.col("set_a"), F.col("set_b"), at_least).alias("similarity")).where(
        F.col("similarity") >= at_least - 1e-9
    )


def _previous(keys: DataFrame, shifts: tuple[int, ...]) -> DataFrame:
    """(k, before): for each key the value v of the next smaller key.

    Keys meet in groups of bounded width; only the groups, and in the end at
    most 2^18 of them, are ordered as a whole.
    """
    if not shifts:
        return keys.select("k", F.lag("v").over(Window.orderBy("k")).alias("before"))
    group = F.shiftright("k", shifts[0])
    own = keys.select("k", group.alias("g"), F.lag("v").over(Window.partitionBy(group).orderBy("k")).alias("own"))
    groups = _previous(keys.groupBy(group.alias("k")).agg(F.max("v").alias("v")), shifts[1:])
    return own.join(groups.withColumnRenamed("k", "g"), "g").select("k", F.coalesce("own", "before").alias("before"))


def in_groups(docs: DataFrame, id_col: str) -> DataFrame:
    """Deal rows into groups of neighbouring ids, for `with_next`.

    Each group also gets a copy of the first row of the group that follows,
    the last one that of the first, so no task needs more than one group to
    know every row's successor.
    """
    group = F.shiftright(id_col, GROUP_BITS)
    ids = docs.select(F.col(id_col)).where(F.col(id_col).isNotNull())
    last = ids.agg(F.max(group)).first()[0]
    firsts = ids.groupBy(group.alias("k")).agg(F.min(id_col).alias("first_id"))
    before = _previous(firsts.select("k", F.col("k").alias("v")), (LEVEL_BITS, LEVEL_BITS))
    copies = firsts.join(before, "k").select("first_id", F.coalesce("before", F.lit(last).cast("long")).alias("copy_to"))
    rows = docs.join(copies, docs[id_col] == copies["first_id"], "left")
    own = F.struct(group.alias("group"), F.lit(False).alias("copy"))
    copy = F.struct(F.col("copy_to").alias("group"), F.lit(True).alias("copy"))
    places = F.when(F.col("copy_to").isNull(), F.array(own)).otherwise(F.array(own, copy))
    return rows.select(*docs.columns, F.inline(places)).repartition("group")


def with_next(grouped: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Add next_<column> of the row with the next larger id; the last row gets the first's."""
    order = Window.partitionBy("group").orderBy("copy", id_col)
    following = [F.lead(c).over(order).alias(f"next_{c}") for c in columns]
    return grouped.select("*", *following).where(~F.col("copy")).drop("group", "copy")


def compare_with_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited form of it, and compare them.

    The edited text has its second half replaced by the start of the next
    document's text. Returned per row: doc_id, n_chars, edited_sha256, both
    fingerprints, and the similarity of the text's fingerprint to the edited
    text's (near_edited) and to the next document's (near_next).
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Fingerprints are taken where the rows already are, so only texts are shuffled.
    rows = with_next(with_fingerprint(in_groups(texts, "doc_id"), "text", "own"), "doc_id", ["text", "own"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.length("text") - half), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half)
    )
    rows = rows.withColumn("edited", edited)
    rows = with_fingerprint(rows, "edited", "other")
    written = lambda c: F.array_join(F.col(c).cast("array<string>"), " ")
    return rows.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        written("own").alias("fingerprint"),
        written("other").alias("edited_fingerprint"),
        similarity(F.col("own"), F.col("other")).alias("near_edited"),
        similarity(F.col("own"), F.col("next_own")).alias("near_next"),
    )
