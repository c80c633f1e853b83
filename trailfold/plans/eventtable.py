"""A typed event table kept by event day, so that later analyses skip the raw text.

`append_events` turns log lines into events and appends those the table does
not hold yet. Events lie under the day they happened, not the day they
arrived; events without a readable time have no day but are kept. Copies of a
line have the same time, so only the days that a batch touches are searched
for known lines. A load that stopped midway is simply repeated: what it had
already stored counts as known. Loads into one table must not run side by side.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailfold.operators import activity, parse
from trailfold.sources.tables import path_exists

EVENTS_SCHEMA = (
    "line_id long, event_date date, event_time timestamp, received_at timestamp, "
    "app_id string, user_id string, ip string, kind string, value string"
)


def typed_events(lines: DataFrame) -> DataFrame:
    """One typed row per distinct accepted line, with the columns of EVENTS_SCHEMA."""
    accepted = parse.accepted_events(
        lines.select("line_id", "received_at", "line"), keep=("received_at", "log_time", "ip")
    )
    events = activity.with_kind(activity.with_event_time(activity.distinct_events(accepted)))
    return events.select(
        "line_id",
        activity.utc_date("event_time").alias("event_date"),
        "event_time",
        "received_at",
        "app_id",
        "user_id",
        "ip",
        "kind",
        "value",
    )


def read_events(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.schema(EVENTS_SCHEMA).parquet(os.path.join(out_root, "events")).select(
        *[field.split()[0] for field in EVENTS_SCHEMA.split(", ")]
    )


def append_events(spark: SparkSession, lines: DataFrame, out_root: str) -> None:
    """Append new events to `out_root/events`, rejected lines to `out_root/quarantine`."""
    rejected = parse.rejected_lines(lines)
    rejected.write.parquet(os.path.join(out_root, "quarantine", f"load={uuid.uuid4().hex}"))
    events, table = typed_events(lines), os.path.join(out_root, "events")
    if path_exists(spark, table):
        stored = read_events(spark, out_root).select("line_id", "event_date")
        days = events.select("event_date").distinct()
        known = stored.join(days, "event_date", "left_semi").unionByName(stored.where(F.col("event_date").isNull()))
        events = events.join(known.select("line_id"), "line_id", "left_anti")
    # Rebalancing gives each day a few files of even size, also a crowded day.
    writer = events.hint("rebalance", "event_date").write.mode("append").partitionBy("event_date")
    # Tells a lookup by visitor which files can't hold one.
    writer.option("parquet.bloom.filter.enabled#app_id", "true").parquet(table)


def visitor_events(spark: SparkSession, out_root: str, app_ids: list[str]) -> DataFrame:
    """All events of a few visitors, those without a day included.

    The keys are compared as they are written. Row groups whose Bloom filter
    rules all of them out are skipped.
    """
    return read_events(spark, out_root).where(F.col("app_id").isin(app_ids))
