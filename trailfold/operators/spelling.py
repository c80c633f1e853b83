"""Rare search keywords matched to the frequent ones that were probably meant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailfold.functions.strings import KEYWORD_MARK, token_value
from trailfold.operators.activity import distinct_events
from trailfold.session import ensure_checkpoint_dir


def _segment(length: str, number: str) -> tuple[Column, Column]:
    """Start (from 0) and size of one of a word's limit + 1 even segments."""
    start = F.expr(f"{number} * {length} div (allowed + 1)").cast("int")
    return start, F.expr(f"({number} + 1) * {length} div (allowed + 1)").cast("int") - start


def _key(start: Column, size: Column) -> Column:
    """Segments may be long; their hash is enough, as every pair is compared afterwards."""
    return F.xxhash64(F.substring("keyword", start + 1, size)).alias("piece")


def close_keywords(rare: DataFrame, frequent: DataFrame) -> DataFrame:
    """All pairs (keyword, events, correction, correction_events, distance) within the allowed distance.

    `rare` has (keyword, events, size, allowed), `frequent` (keyword, events, size).
    If a frequent keyword is cut into one segment more than there may be
    changes, one segment is left as it is, and at most so many places away from
    its own. So keywords are joined on segments instead of all with all.
    """
    index = frequent.select("*", F.explode(F.array(F.lit(1), F.lit(2))).alias("allowed"))
    index = index.select("*", F.explode(F.expr("sequence(0, allowed)")).alias("number"))
    index = index.select(
        "allowed", F.col("size").alias("length"), "number", _key(*_segment("size", "number")),
        F.col("keyword").alias("correction"), F.col("events").alias("correction_events"),
    )
    wanted = rare.select("*", F.explode(F.expr("sequence(size - allowed, size + allowed)")).alias("length"))
    wanted = wanted.select("*", F.explode(F.expr("sequence(0, allowed)")).alias("number"))
    start, size = _segment("length", "number")
    wanted = wanted.select("*", F.greatest(F.lit(0), start - F.col("allowed")).alias("low"), size.alias("width"), start.alias("start"))
    wanted = wanted.withColumn("high", F.least(F.col("size") - F.col("width"), F.col("start") + F.col("allowed"))).where("low <= high")
    wanted = wanted.select("*", F.explode(F.sequence("low", "high")).alias("place"))
    wanted = wanted.select("allowed", "length", "number", _key(F.col("place"), F.col("width")), "keyword", "events")
    pairs = wanted.join(index, ["allowed", "length", "number", "piece"]).where("keyword != correction")
    distance = F.levenshtein("keyword", "correction", 2)
    return pairs.withColumn("distance", distance).where(F.col("distance").between(0, F.col("allowed"))).drop("length", "number", "piece", "allowed")


def keyword_corrections(events: DataFrame, times: int = 10) -> DataFrame:
    """Keywords with a similar one that is at least `times` as frequent, case aside.

    Keywords of 3 to 5 characters may differ in one character, longer ones in
    two. The nearest similar keyword wins, then the most frequent, then the
    first by code point. Output: keyword, events, correction,
    correction_events, distance.
    """
    ensure_checkpoint_dir(events.sparkSession)
    searches = distinct_events(events.select("line_id", "token")).where(F.col("token").startswith(KEYWORD_MARK))
    counts = searches.groupBy(F.lower(token_value("token")).alias("keyword")).agg(F.count(F.lit(1)).alias("events"))
    counts = counts.withColumn("size", F.char_length("keyword")).checkpoint()
    rare = counts.where("size >= 3").withColumn("allowed", F.when(F.col("size") <= 5, 1).otherwise(2))
    pairs = close_keywords(rare, counts.where(F.col("events") >= times))
    pairs = pairs.where(F.col("correction_events") >= times * F.col("events"))
    best = F.min(F.struct("distance", (-F.col("correction_events")).alias("order"), "correction")).alias("best")
    return pairs.groupBy("keyword", "events").agg(best).select(
        "keyword", "events", "best.correction", (-F.col("best.order")).alias("correction_events"), "best.distance"
    )
