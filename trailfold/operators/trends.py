"""Reports on how activity changes over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailfold.functions.strings import ABSENT, blank
from trailfold.operators.activity import distinct_events, with_event_time

WEEK = 7 * 86400


def fading_interests(events: DataFrame, as_of: str, half_life: int = WEEK, category_col: str = "f8") -> DataFrame:
    """Each visitor's interest in each category: (app_id, category_code, events, interest).

    An event adds 1 at the time `as_of` and half as much for every `half_life`
    seconds before it. Sums of separate days can simply be added. Products
    count for the category that their line names.
    """
    e = with_event_time(distinct_events(events)).where((F.col(category_col) != ABSENT) & ~blank(F.col(category_col)))
    age = F.unix_seconds(F.to_timestamp(F.lit(as_of))) - F.unix_seconds("event_time")
    return e.where(age > 0).groupBy("app_id", F.col(category_col).alias("category_code")).agg(
        F.count(F.lit(1)).alias("events"), F.sum(F.pow(F.lit(0.5), age / half_life)).alias("interest")
    )


def traffic_anomalies(events: DataFrame, spreads: float = 5.0) -> DataFrame:
    """Hours with far more or fewer events than usual: (event_hour, events, baseline, spread, unusual).

    An hour is compared with the same hour of other days, working days and
    weekends apart. Usual is the median of these; the spread is the median
    distance from it, 1 at least. Medians are not moved by the odd hours
    themselves. Every hour of a day with events has a row.
    """
    e = with_event_time(distinct_events(events)).where(F.col("event_time").isNotNull())
    counts = e.groupBy(F.floor(F.unix_seconds("event_time") / 3600).alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    days = counts.select(F.floor(F.col("hour") / 24).alias("day")).distinct()
    hours = days.select("day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("of_day"))
    hours = hours.withColumn("hour", F.col("day") * 24 + F.col("of_day")).join(counts, "hour", "left")
    # Day 0 was a Thursday.
    weekend = F.pmod(F.col("day") + 3, F.lit(7)) >= 5
    peers = Window.partitionBy("of_day", weekend)
    hours = hours.withColumn("events", F.coalesce("n", F.lit(0)))
    hours = hours.withColumn("baseline", F.median("events").over(peers))
    off = F.abs(F.col("events") - F.col("baseline"))
    hours = hours.withColumn("spread", F.median(off).over(peers))
    return hours.select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("event_hour"),
        "events",
        "baseline",
        "spread",
        (off > spreads * F.greatest("spread", F.lit(1.0))).alias("unusual"),
    )
