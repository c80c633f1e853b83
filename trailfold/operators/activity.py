"""Reports over accepted visitor events.

Inputs are accepted actions (see `trailfold.operators.parse`) with any extra
columns the report needs. Most reports count each line once: a line delivered
twice arrives as two identical rows, so `distinct_events` keeps one row per
line_id before counting. All reports are grouped aggregations with map-side
partial aggregation, which keeps a hot visitor or product from landing
whole in one task; order-dependent reports go through the chunked folds of
`trailfold.operators.sequence`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailfold.functions.strings import (
    CATEGORY_MARK,
    KEYWORD_MARK,
    PRODUCT_MARK,
    token_kind,
    token_value,
)
from trailfold.functions.times import parse_event_time
from trailfold.operators.sequence import DEFAULT_CHUNK_BITS, annotate_fold, line_chunk, time_chunk

SECONDS_PER_DAY = 86400


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per line_id.

    Copies of a delivered line are identical in every column, and every
    column here is computed from the row alone, so a plain distinct over the
    row is the same as keeping one row per line_id. It plans as a hash
    aggregation with map-side combining, where dropping duplicates by one
    key would sort every row to pick the other columns.
    """
    return events.distinct()


def with_event_time(events: DataFrame, text_col: str = "log_time") -> DataFrame:
    return events.withColumn("event_time", parse_event_time(text_col))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(t) / SECONDS_PER_DAY).cast("int"))


def with_kind(events: DataFrame) -> DataFrame:
    return events.withColumn("kind", token_kind("token")).withColumn("value", token_value("token"))


def _count_kind(mark: str) -> Column:
    return F.count_if(F.col("token").startswith(mark))


def event_time_parse(events: DataFrame) -> DataFrame:
    """line_id and parsed event_time of each distinct accepted line."""
    return distinct_events(events.select("line_id", "log_time")).select(
        "line_id", parse_event_time("log_time").alias("event_time")
    )


def action_counts_daily(events: DataFrame) -> DataFrame:
    """Events and distinct visitors per UTC event day (null when unparsed) and kind."""
    e = with_kind(with_event_time(distinct_events(events)))
    return e.groupBy(utc_date("event_time").alias("event_date"), "kind").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("app_id").alias("visitors")
    )


def _top(df: DataFrame, order: list[Column], n: int, cols: list[str]) -> DataFrame:
    """First n rows in `order` with a gapless 1-based rank.

    `orderBy(...).limit(n)` plans a per-partition top-n and a final merge of
    at most n rows per partition, so only n rows ever meet in one task.
    """
    top = df.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *cols)


def top_products(events: DataFrame, n: int = 100) -> DataFrame:
    """The n products with the most distinct visitors (ties: events, then code)."""
    e = distinct_events(events.select("line_id", "app_id", "token")).where(F.col("token").startswith(PRODUCT_MARK))
    per = e.groupBy(token_value("token").alias("product_id")).agg(
        F.count_distinct("app_id").alias("visitors"), F.count(F.lit(1)).alias("events")
    )
    order = [F.col("visitors").desc(), F.col("events").desc(), F.col("product_id").asc()]
    return _top(per, order, n, ["product_id", "visitors", "events"])


def top_keywords(events: DataFrame, n: int = 100) -> DataFrame:
    """The n most frequent search keywords (ties: visitors, then keyword)."""
    e = distinct_events(events.select("line_id", "app_id", "token")).where(F.col("token").startswith(KEYWORD_MARK))
    per = e.groupBy(token_value("token").alias("keyword")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("app_id").alias("visitors")
    )
    order = [F.col("events").desc(), F.col("visitors").desc(), F.col("keyword").asc()]
    return _top(per, order, n, ["keyword", "events", "visitors"])


def category_visitor_counts(events: DataFrame) -> DataFrame:
    e = distinct_events(events.select("line_id", "app_id", "token")).where(F.col("token").startswith(CATEGORY_MARK))
    return e.groupBy(token_value("token").alias("category_code")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("app_id").alias("visitors")
    )


def visitor_daily_activity(events: DataFrame) -> DataFrame:
    """Per visitor and UTC event day: events by kind and first/last event time."""
    e = with_event_time(distinct_events(events))
    return e.groupBy("app_id", utc_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        _count_kind(PRODUCT_MARK).alias("products"),
        _count_kind(CATEGORY_MARK).alias("categories"),
        _count_kind(KEYWORD_MARK).alias("keywords"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


def ip_visitor_fanout(events: DataFrame) -> DataFrame:
    e = distinct_events(events).where(F.col("ip").isNotNull())
    return e.groupBy("ip").agg(
        F.count_distinct("app_id").alias("visitors"),
        F.count_distinct("user_id").alias("accounts"),
        F.count(F.lit(1)).alias("events"),
    )


def channel_mix(events: DataFrame, channel_col: str = "f1") -> DataFrame:
    """Accounts, visitors and events per account channel (raw field 1)."""
    e = distinct_events(events).where(F.col("user_id").isNotNull())
    return e.groupBy(F.col(channel_col).alias("channel")).agg(
        F.count_distinct("user_id").alias("accounts"),
        F.count_distinct("app_id").alias("visitors"),
        F.count(F.lit(1)).alias("events"),
    )


def account_visitor_links(events: DataFrame) -> DataFrame:
    e = distinct_events(events.where(F.col("user_id").isNotNull()))
    return e.groupBy("user_id", "app_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
    )


def visitor_summary(events: DataFrame) -> DataFrame:
    """One row per visitor: span, accounts used and events per kind."""
    e = distinct_events(events)
    return e.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count_distinct("user_id").alias("accounts"),
        _count_kind(PRODUCT_MARK).alias("products"),
        _count_kind(CATEGORY_MARK).alias("categories"),
        _count_kind(KEYWORD_MARK).alias("keywords"),
    )


def active_days(events: DataFrame) -> DataFrame:
    """Distinct (app_id, event_date) of events with a readable time."""
    e = with_event_time(events.select("app_id", "log_time")).where(F.col("event_time").isNotNull())
    return e.select("app_id", utc_date("event_time").alias("event_date")).distinct()


def visitor_retention(events: DataFrame) -> DataFrame:
    """How many visitors of each first-seen day come back so many days later."""
    first = F.min("event_date").over(Window.partitionBy("app_id"))
    days = active_days(events).select(first.alias("cohort_date"), F.date_diff("event_date", first).alias("day_no"))
    counts = days.groupBy("cohort_date", "day_no").agg(F.count(F.lit(1)).alias("visitors"))
    # Every visitor of a cohort is active on its day 0.
    size = F.max("visitors").over(Window.partitionBy("cohort_date"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("visitors") / F.col("cohort_size"))


def keyword_variants(events: DataFrame, keyword_col: str = "f9") -> DataFrame:
    """Keywords written in several ways that differ in case or outer spaces only."""
    e = distinct_events(events.select("line_id", "token", keyword_col)).where(F.col("token").startswith(KEYWORD_MARK))
    spellings = e.groupBy(F.lower(token_value("token")).alias("keyword"), F.col(keyword_col).alias("variant")).agg(
        F.count(F.lit(1)).alias("events")
    )
    several = F.count(F.lit(1)).over(Window.partitionBy("keyword")) > 1
    return spellings.withColumn("_several", several).where("_several").drop("_several")


def new_visitors_daily(events: DataFrame) -> DataFrame:
    """Per UTC day: visitors first seen that day, and visitors active that day."""
    days = active_days(events)
    first = (
        days.groupBy("app_id")
        .agg(F.min("event_date").alias("event_date"))
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("new_visitors"))
    )
    active = days.groupBy("event_date").agg(F.count(F.lit(1)).alias("active_visitors"))
    return first.join(active, "event_date", "left")


def late_arrivals(events: DataFrame, min_delay_seconds: int = 3600) -> DataFrame:
    """Accepted lines received more than `min_delay_seconds` after their event time."""
    e = with_event_time(distinct_events(events)).where(F.col("event_time").isNotNull())
    delay = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("event_time"))
    # The whole delay decides; only the reported seconds are rounded down.
    return e.where(delay > min_delay_seconds * 1_000_000).select(
        "line_id", "source_file", "event_time", "received_at", F.floor(delay / 1_000_000).cast("long").alias("delay_seconds")
    )


def hot_visitors(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Visitor keys holding at least `min_share` of all accepted events."""
    e = distinct_events(events.select("line_id", "app_id"))
    per = e.groupBy("app_id").agg(F.count(F.lit(1)).alias("events"))
    # The total is summed from the per-visitor counts, so the scalar subquery
    # reuses the same aggregation instead of scanning the input again.
    total = per.select(F.sum("events")).scalar()
    share = (F.col("events") / total).cast("double")
    return per.select("app_id", "events", share.alias("share")).where(F.col("share") >= min_share)


def product_category_map(events: DataFrame, category_col: str = "f8") -> DataFrame:
    """Each product's most frequent raw category field among its product events.

    Only events whose raw category field is present (not '-' and not blank)
    count; ties go to the smallest category by code point.
    """
    from trailfold.functions.strings import ABSENT, blank

    e = distinct_events(events).where(
        F.col("token").startswith(PRODUCT_MARK)
        & (F.col(category_col) != ABSENT)
        & ~blank(F.col(category_col))
    )
    pairs = e.groupBy(
        token_value("token").alias("product_id"), F.col(category_col).alias("category_code")
    ).agg(F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy("product_id").orderBy(F.col("events").desc(), F.col("category_code"))
    return (
        pairs.select(
            "*",
            F.row_number().over(w).alias("_rn"),
            F.count(F.lit(1)).over(Window.partitionBy("product_id")).alias("categories"),
        )
        .where("_rn = 1")
        .select("product_id", "category_code", "events", "categories")
    )


# Order-dependent reports --------------------------------------------------


def _transitions(events: DataFrame, chunk_bits: int) -> DataFrame:
    """Consecutive (from, to) token pairs of each visitor's collapsed history."""
    a = annotate_fold(
        events.select("line_id", "app_id", "token"),
        ["app_id"],
        [F.col("line_id")],
        line_chunk("line_id", chunk_bits),
        F.col("token"),
        carry=("line_id",),
    )
    return a.where(F.col("fresh") & F.col("prev_value").isNotNull()).select(
        "app_id", F.col("prev_value").alias("from_token"), F.col("value").alias("to_token")
    )


def token_transitions(events: DataFrame, chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    t = _transitions(events, chunk_bits)
    return t.groupBy("from_token", "to_token").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("app_id").alias("visitors")
    )


def search_then_product(events: DataFrame, chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    """Products that directly follow a search keyword in collapsed histories."""
    t = _transitions(events, chunk_bits).where(
        F.col("from_token").startswith(KEYWORD_MARK) & F.col("to_token").startswith(PRODUCT_MARK)
    )
    return t.groupBy(
        token_value("from_token").alias("keyword"), token_value("to_token").alias("product_id")
    ).agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("app_id").alias("visitors"))


def visitor_account_changes(events: DataFrame, chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    """Runs of consecutive events under one account, per visitor in line_id order."""
    e = distinct_events(events.where(F.col("user_id").isNotNull()).select("line_id", "app_id", "user_id"))
    a = annotate_fold(
        e,
        ["app_id"],
        [F.col("line_id")],
        line_chunk("line_id", chunk_bits),
        F.col("user_id"),
        carry=("line_id",),
        weight=F.lit(1),
        is_new=lambda prev, cur: cur != prev,
    )
    run_no = (F.col("before") + F.col("fresh").cast("long")).cast("int")
    return a.groupBy("app_id", run_no.alias("run_no")).agg(
        F.first("value").alias("user_id"),
        F.min("line_id").alias("from_line_id"),
        F.max("line_id").alias("to_line_id"),
        F.count(F.lit(1)).alias("events"),
    )


def visitor_sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each visitor's timed events, split by gaps over `gap_seconds`.

    Chunks last a few minutes, so even a crawler's events are ordered in many
    small groups; the fold supplies each chunk's predecessor time.
    """
    e = with_event_time(events).where(F.col("event_time").isNotNull())
    e = distinct_events(e.select("line_id", "app_id", "token", "event_time"))
    secs = F.unix_seconds(F.col("event_time"))
    a = annotate_fold(
        # Brought together here, the rows of a chunk are shuffled once for both levels of the fold.
        e.withColumn("chunk", time_chunk(secs)).repartition("app_id", "chunk"),
        ["app_id"],
        [secs, F.col("line_id")],
        F.col("chunk"),
        secs,
        carry=("token", "event_time"),
        weight=F.lit(1),
        is_new=lambda prev, cur: (cur - prev) > gap_seconds,
    )
    session_no = (F.col("before") + F.col("fresh").cast("long")).cast("int")
    return a.groupBy("app_id", session_no.alias("session_no")).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("token").alias("distinct_tokens"),
    )
