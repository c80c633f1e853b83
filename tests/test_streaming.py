"""Streaming jobs over several deliveries equal the batch jobs, across restarts."""

from __future__ import annotations

import os

import pytest
from helpers import rows_of_spark
from pyspark.sql import functions as F

from trailfold.plans import jobs
from trailfold.streaming import jobs as sj


def _landing(spark, data_dir, scratch, name, parts=4, only=None, newest_first=False):
    """Write the sf0.001 log lines as `parts` delivery files in line_id order,
    with every re-delivered copy moved into the following delivery. `only`
    limits which deliveries are written now (the rest can follow later)."""
    root = os.path.join(data_dir, "sf0.001")
    lines = jobs.scan_logs(spark, root)
    w = F.row_number().over(__import__("pyspark.sql", fromlist=["Window"]).Window.partitionBy("line_id").orderBy("line_no"))
    numbered = lines.withColumn("_copy", w)
    bounds = numbered.agg(F.min("line_id"), F.max("line_id")).first()
    span = (bounds[1] - bounds[0]) // parts + 1
    batch = F.floor((F.col("line_id") - bounds[0]) / span) + F.col("_copy") - 1
    folder = os.path.join(scratch, name, "log_lines.parquet")
    pdf = numbered.withColumn("_b", F.least(batch, F.lit(parts))).toPandas()
    os.makedirs(folder, exist_ok=True)
    for b in sorted(pdf["_b"].unique(), reverse=newest_first):
        if only is not None and b not in only:
            continue
        part = pdf[pdf["_b"] == b].drop(columns=["_copy", "_b"])
        spark.createDataFrame(part, lines.schema).coalesce(1).write.parquet(os.path.join(folder, f"d{b:03d}"))
    return os.path.join(scratch, name), root


def test_profiles_stream_resumes(spark, data_dir, scratch):
    land, root = _landing(spark, data_dir, scratch, "p")
    state = os.path.join(scratch, "p_state")
    first = sj.profiles_streaming(spark, land, state_dir=state, max_files_per_trigger=2)
    assert first.count() > 0
    # A second run with the same state resumes and finds nothing new.
    again = sj.profiles_streaming(spark, land, state_dir=state, max_files_per_trigger=2)
    assert rows_of_spark(again) == rows_of_spark(jobs.profiles_capped(spark, root))


@pytest.mark.parametrize("newest_first", [False, True])
def test_reject_counts_stream(spark, data_dir, scratch, newest_first):
    land, root = _landing(spark, data_dir, scratch, f"r{newest_first}", newest_first=newest_first)
    got = sj.streaming_reject_counts(spark, land, max_files_per_trigger=1)
    batch = (
        jobs.rejected_lines(spark, root).groupBy("reason").agg(F.count_distinct("line_id").alias("lines"))
    )
    assert rows_of_spark(got) == rows_of_spark(batch)


@pytest.mark.parametrize("newest_first", [False, True])
def test_dedup_stream(spark, data_dir, scratch, newest_first):
    land, root = _landing(spark, data_dir, scratch, f"d{newest_first}", newest_first=newest_first)
    state = os.path.join(scratch, f"d{newest_first}_state")
    sj.streaming_dedup_lines(spark, land, state_dir=state, max_files_per_trigger=1)
    # A second run resumes from the saved state and adds nothing.
    got = sj.streaming_dedup_lines(spark, land, state_dir=state, max_files_per_trigger=1)
    assert rows_of_spark(got) == rows_of_spark(jobs.scan_logs(spark, root).dropDuplicates(["line_id"]))


def test_hourly_stream_totals(spark, data_dir, scratch):
    land, root = _landing(spark, data_dir, scratch, "h")
    got = sj.streaming_hourly_actions(spark, land, max_files_per_trigger=1)
    assert got.count() > 0
    # Closed hours never hold more events than the batch count for that hour.
    daily = jobs.action_counts_daily(spark, root).agg(F.sum("events")).first()[0]
    assert got.agg(F.sum("events")).first()[0] <= daily


def test_profiles_stream_picks_up_later_deliveries(spark, data_dir, scratch):
    land, root = _landing(spark, data_dir, scratch, "late", only={0, 1})
    state = os.path.join(scratch, "late_state")
    sj.profiles_streaming(spark, land, state_dir=state, max_files_per_trigger=1)
    # The remaining deliveries (holding re-delivered copies of earlier lines)
    # arrive after the stop; the next run continues from the saved state.
    _landing(spark, data_dir, scratch, "late", only={2, 3, 4})
    after = sj.profiles_streaming(spark, land, state_dir=state, max_files_per_trigger=1)
    assert rows_of_spark(after) == rows_of_spark(jobs.profiles_capped(spark, root))


def test_hourly_closed_hours_are_exact(spark, data_dir):
    # One delivery: nothing arrives behind the watermark, so every hour the
    # watermark closes must hold exactly the batch count for that hour.
    root = os.path.join(data_dir, "sf0.001")
    got = sj.streaming_hourly_actions(spark, root)
    ev = jobs._events(spark, root, keep=("log_time",)).distinct()
    from trailfold.operators.activity import with_event_time
    from trailfold.functions.strings import token_kind

    batch = (
        with_event_time(ev)
        .where(F.col("event_time").isNotNull())
        .groupBy(F.date_trunc("hour", "event_time").alias("hour_start"), token_kind("token").alias("kind"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    emitted = got.select("hour_start", "kind", "events")
    assert emitted.count() > 0
    assert emitted.exceptAll(batch).count() == 0


def test_one_wrong_date_closes_no_hour(spark, data_dir, scratch):
    land, _ = _landing(spark, data_dir, scratch, "clean")
    right = rows_of_spark(sj.streaming_hourly_actions(spark, land, max_files_per_trigger=1))
    land, root = _landing(spark, data_dir, scratch, "misdated")
    # A made-up line that claims to come from the year 2099, delivered first.
    text = "u1,web,00000000000000aa,10.0.0.1,2099-01-01 00:00:00,GET,P000001,200,-,-"
    line = jobs.scan_logs(spark, root).limit(1).withColumn("line_id", F.lit(10**12)).withColumn("line", F.lit(text))
    folder = os.path.join(land, "log_lines.parquet", "d000a")
    line.coalesce(1).write.parquet(folder)
    for name in os.listdir(folder):
        os.utime(os.path.join(folder, name), (1, 1))
    state = os.path.join(scratch, "misdated_state")
    assert rows_of_spark(sj.streaming_hourly_actions(spark, land, state_dir=state, max_files_per_trigger=1)) == right
    assert spark.read.parquet(os.path.join(state, "misdated")).where("line_id = 1000000000000").count() == 1
