"""Bounded-memory estimates for reports that would otherwise keep exact sets.

Distinct counts use mergeable HLL sketches (Apache DataSketches, built into
Spark): a sketch is sparse while a group is small and never grows past
2^lg_k registers, so a report over millions of products or days stays within
fixed memory per group and the per-task partial sketches merge in the
shuffle. Quantiles use Spark's percentile_approx (a Greenwald-Khanna style
summary) with a rank error of 1/accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailfold.functions.strings import KEYWORD_MARK, PRODUCT_MARK, len16, token_value
from trailfold.operators.activity import distinct_events, utc_date, with_event_time

# HLL sketch sizes. Relative standard error is about 1.04 / sqrt(2^lg_k):
# 0.81% at lg_k 14 (products, asked to stay within 5%) and 0.41% at lg_k 16
# (days, asked to stay within 2%); both bounds sit five standard errors out.
PRODUCT_LG_K = 14
DAY_LG_K = 16


def visitors_per_product(events: DataFrame, lg_k: int = PRODUCT_LG_K) -> DataFrame:
    """Estimated distinct visitors per product; the set of products is exact."""
    e = events.where(F.col("token").startswith(PRODUCT_MARK))
    return e.groupBy(token_value("token").alias("product_id")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("app_id", lg_k)).cast("double").alias("visitors_estimate")
    )


def daily_visitors(events: DataFrame, lg_k: int = DAY_LG_K) -> DataFrame:
    """Estimated distinct visitors per UTC event day (timed events only)."""
    e = with_event_time(events).where(F.col("event_time").isNotNull())
    return e.groupBy(utc_date("event_time").alias("event_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("app_id", lg_k)).cast("double").alias("visitors_estimate")
    )


def frequent_keywords(events: DataFrame, support: float = 0.001) -> DataFrame:
    """Keywords holding at least `support` of all keyword events.

    One aggregation pass: per-keyword counts are combined map-side and the
    total is summed from those counts in a scalar subquery that reuses the
    same aggregation, so the estimate is the exact count and every keyword at
    or above the support is listed.
    """
    e = distinct_events(events.where(F.col("token").startswith(KEYWORD_MARK)).select("line_id", "token"))
    per = e.groupBy(token_value("token").alias("keyword")).agg(F.count(F.lit(1)).alias("n"))
    total = per.select(F.sum("n")).scalar()
    return per.where(F.col("n") >= total * support).select(
        "keyword", F.col("n").cast("double").alias("events_estimate")
    )


def profile_length_quantiles(profiles: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Profile count, approximate median, p90 and p99 length, and exact maximum."""
    length = len16(F.col("profile"))
    q = F.percentile_approx(length, [0.5, 0.9, 0.99], accuracy)
    return profiles.agg(
        F.count(F.lit(1)).alias("profiles"),
        q.alias("_q"),
        F.max(length).alias("max_length"),
    ).select(
        "profiles",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
        F.col("max_length").cast("int").alias("max_length"),
    )
