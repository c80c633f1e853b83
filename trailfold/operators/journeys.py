"""What visitors do one after the other: funnels, accounts over time, frequent paths.

Each report would be easy with a visitor's whole history in one place. A
crawler's history doesn't fit there, so histories are cut into chunks. A chunk
is summarised in one row, and the summaries of a visitor settle what a chunk
can't know by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailfold.functions.strings import CATEGORY_MARK, KEYWORD_MARK, PRODUCT_MARK
from trailfold.operators.activity import SECONDS_PER_DAY, distinct_events, utc_date, with_event_time
from trailfold.operators.sequence import DEFAULT_CHUNK_BITS, annotate_fold, line_chunk
from trailfold.session import ensure_checkpoint_dir

#: Seconds of event time in a chunk of a day.
FUNNEL_CHUNK = 256


def _latest(value: Column, window) -> Column:
    """The last value before a row that isn't null."""
    return F.last(value, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, -1))


def event_funnels(events: DataFrame, within_seconds: int = 1800) -> DataFrame:
    """Per UTC day: visitors that searched, then opened a category, then viewed a product.

    Both later steps must come within `within_seconds` of the search. The first
    category after a search and the first product after that are the earliest
    way through, so they decide.
    """
    e = with_event_time(distinct_events(events)).where(F.col("event_time").isNotNull())
    secs = F.unix_seconds("event_time")
    kind = F.substring("token", 1, 2)
    e = e.select("app_id", "line_id", secs.alias("t"), kind.alias("kind"), utc_date("event_time").alias("event_date"))
    e = e.withColumn("chunk", F.floor(F.pmod("t", F.lit(SECONDS_PER_DAY)) / FUNNEL_CHUNK).cast("int"))
    # From the latest event to the earliest, "before" a row is what comes after it in time.
    back = Window.partitionBy("app_id", "event_date", "chunk").orderBy(F.desc("t"), F.desc("line_id"))
    time_of = lambda mark: F.when(F.col("kind") == mark, F.col("t"))
    e = e.withColumn("product", _latest(time_of(PRODUCT_MARK), back))
    step = F.when(F.col("kind") == CATEGORY_MARK, F.struct(F.col("t").alias("category"), "product"))
    e = e.withColumn("next", _latest(step, back))
    search = F.col("kind") == KEYWORD_MARK
    soon = lambda end: F.coalesce(end - F.col("t") <= within_seconds, F.lit(False))
    opened = search & soon(F.col("next.category"))
    chunks = e.groupBy("app_id", "event_date", "chunk").agg(
        F.max(search).alias("searched"),
        F.max(opened).alias("opened"),
        F.max(opened & soon(F.col("next.product"))).alias("viewed"),
        # The latest search that lacks a step reaches furthest into later chunks.
        F.max(F.when(search & F.col("next").isNull(), F.col("t"))).alias("lacks_category"),
        F.max(F.when(opened & F.col("next.product").isNull(), F.col("t"))).alias("lacks_product"),
        F.min_by(step, F.when(step.isNotNull(), F.struct("t", "line_id"))).alias("step"),
        F.min(time_of(PRODUCT_MARK)).alias("first_product"),
    )
    later = Window.partitionBy("app_id").orderBy(F.desc("event_date"), F.desc("chunk"))
    chunks = chunks.withColumn("product", _latest(F.col("first_product"), later))
    whole = F.struct(F.col("step.category"), F.coalesce("step.product", "product").alias("product"))
    chunks = chunks.withColumn("next", _latest(F.when(F.col("step").isNotNull(), whole), later))
    in_time = lambda end, start: F.coalesce(F.col(end) - F.col(start) <= within_seconds, F.lit(False))
    days = chunks.where("searched").groupBy("event_date", "app_id").agg(
        F.max(F.col("opened") | in_time("next.category", "lacks_category")).alias("opened"),
        F.max(F.col("viewed") | in_time("product", "lacks_product") | in_time("next.product", "lacks_category")).alias("viewed"),
    )
    return days.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("searched"),
        F.count_if("opened").alias("opened_category"),
        F.count_if("viewed").alias("viewed_product"),
    )


def account_at_event(events: DataFrame, chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    """Each event with its visitor's account at the time: (line_id, app_id, user_id, basis).

    The event's own account comes first, then that of the nearest earlier event
    with one, then that of the nearest later one; `basis` says which (own,
    earlier, later, none).
    """
    e = distinct_events(events.select("line_id", "app_id", "user_id")).withColumn("chunk", line_chunk("line_id", chunk_bits))
    part = Window.partitionBy("app_id", "chunk")
    e = e.select(
        "*",
        _latest(F.col("user_id"), part.orderBy("line_id")).alias("earlier"),
        _latest(F.col("user_id"), part.orderBy(F.desc("line_id"))).alias("later"),
    )
    named = F.when(F.col("user_id").isNotNull(), F.col("line_id"))
    chunks = e.groupBy("app_id", "chunk").agg(F.min_by("user_id", named).alias("first"), F.max_by("user_id", named).alias("last"))
    across = Window.partitionBy("app_id")
    chunks = chunks.select(
        "app_id",
        "chunk",
        _latest(F.col("last"), across.orderBy("chunk")).alias("chunks_before"),
        _latest(F.col("first"), across.orderBy(F.desc("chunk"))).alias("chunks_after"),
    )
    earlier, later = F.coalesce("earlier", "chunks_before"), F.coalesce("later", "chunks_after")
    basis = F.when(F.col("user_id").isNotNull(), "own").when(earlier.isNotNull(), "earlier").when(later.isNotNull(), "later")
    return e.join(chunks, ["app_id", "chunk"]).select(
        "line_id", "app_id", F.coalesce("user_id", earlier, later).alias("user_id"), basis.otherwise("none").alias("basis")
    )


def _next_places(wanted: DataFrame, places: DataFrame) -> DataFrame:
    """(app_id, path, end): where each visitor's path ends once its next token is added.

    `wanted` has a visitor's paths and their next tokens. Most tokens come only
    after the path so far, and their first place is the one. Others are looked up
    in `places`, which has all places of the tokens that a visitor has several times.
    """
    path = F.concat_ws(",", "path", "token").alias("path")
    simple = F.col("first") > F.col("end")
    searched = wanted.where(~simple).select("app_id", "token", F.col("end").alias("at"), path)
    known = places.select("app_id", "token", F.col("line_id").alias("at"), F.lit(None).alias("path"))
    place = F.when(F.col("path").isNull(), F.col("at"))
    # A path may end at a place of its own next token: the following one counts then.
    back = Window.partitionBy("app_id", "token").orderBy(F.desc("at"), F.col("path").isNull())
    found = searched.unionByName(known).withColumn("end", _latest(place, back)).where("path is not null")
    return wanted.where(simple).select("app_id", path, F.col("first").alias("end")).unionByName(found.select("app_id", "path", "end"))


def frequent_paths(events: DataFrame, min_share: float = 0.005, chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    """Paths of two or more tokens that at least `min_share` of all visitors follow.

    A visitor follows a path if its collapsed history has the tokens in this
    order, with or without others between. Output: path, tokens, visitors.

    Paths grow by a token at a time. For each visitor and frequent path only the
    earliest place where the path is complete is kept; a token extends it if the
    visitor has that token later on. Only paths found to be frequent grow on.

    Only frequent tokens and paths are broadcast. More visitors don't make them
    more, as each then needs more visitors too.
    """
    ensure_checkpoint_dir(events.sparkSession)
    history = annotate_fold(
        events.select("line_id", "app_id", "token"),
        ["app_id"],
        [F.col("line_id")],
        line_chunk("line_id", chunk_bits),
        F.col("token"),
        carry=("line_id",),
    )
    history = history.where("fresh").select("app_id", F.col("value").alias("token"), "line_id").checkpoint()
    least = min_share * history.select(F.count_distinct("app_id")).first()[0]
    enough = lambda rows, *keys: rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("visitors")).where(F.col("visitors") >= least)
    # A token has at least as many rows as visitors, so rare ones go before visitors are told apart.
    spans = history.join(F.broadcast(enough(history, "token")), "token", "left_semi").groupBy("app_id", "token")
    spans = spans.agg(F.min("line_id").alias("first"), F.max("line_id").alias("last")).checkpoint()
    frequent = F.broadcast(enough(spans, "token").select("token").checkpoint())
    several = spans.where(F.col("first") < F.col("last"))
    places = history.join(frequent, "token", "left_semi").join(several, ["app_id", "token"], "left_semi").checkpoint()
    following = spans.join(frequent, "token", "left_semi")
    ends = following.select("app_id", F.col("token").alias("path"), F.col("first").alias("end"))
    result = events.sparkSession.createDataFrame([], "path string, tokens int, visitors long")
    size = 1
    while True:
        size += 1
        later = F.col("last") > F.col("end")
        found = enough(ends.join(following, "app_id").where(later), "path", "token").checkpoint()
        if found.isEmpty():
            return result
        result = result.unionByName(found.select(F.concat_ws(",", "path", "token").alias("path"), F.lit(size).alias("tokens"), "visitors"))
        found = F.broadcast(found.drop("visitors"))
        # Without its first token a frequent path is frequent too, so the last token of a longer one is among those found now.
        following = spans.join(found, "token", "left_semi")
        longer = ends.join(found, "path", "left_semi").join(following, "app_id").where(later)
        ends = _next_places(longer.join(found, ["path", "token"]), places).checkpoint()
