"""Catch-up runs of the streaming jobs over a folder of log-line files.

Each function reads `<root>/log_lines.parquet` (a file or a folder of
delivery files) as a stream, processes everything available, stops, and
returns the job's current result as a batch DataFrame. Pass the same
`state_dir` on every run to resume from saved progress; without one, a fresh
folder under the cluster's checkpoint directory is used.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trailfold.operators import profiles
from trailfold.session import shared_dir
from trailfold.streaming import logstream


def _paths(spark: SparkSession, name: str, state_dir: str | None) -> tuple[str, str]:
    base = state_dir or shared_dir(spark, name)
    return os.path.join(base, "checkpoint"), os.path.join(base, "out")


def _source(spark: SparkSession, root: str, max_files_per_trigger: int | None) -> DataFrame:
    # A stream source must name a folder or a glob; the braces make this a
    # glob, so the table may be one Parquet file or a folder of deliveries.
    path = os.path.join(root, "{log_lines.parquet}")
    return logstream.read_line_stream(spark, path, max_files_per_trigger)


def streaming_reject_counts(
    spark: SparkSession, root: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    ckpt, out = _paths(spark, "reject_counts", state_dir)
    stream = logstream.reject_counts(_source(spark, root, max_files_per_trigger))
    logstream.run_to_completion(stream, ckpt, out_dir=out, mode="complete")
    return logstream.latest_epoch(spark, out, "reason string, lines long")


def streaming_dedup_lines(
    spark: SparkSession, root: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    ckpt, out = _paths(spark, "dedup_lines", state_dir)
    stream = logstream.dedup_lines(_source(spark, root, max_files_per_trigger))
    logstream.run_to_completion(stream, ckpt, sink_path=out)
    return spark.read.parquet(out).select("line_id", "source_file", "line_no", "received_at", "line")


def streaming_hourly_actions(
    spark: SparkSession, root: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Closed hours; events dated after their arrival go to `<state>/misdated`."""
    ckpt, out = _paths(spark, "hourly_actions", state_dir)
    stream = logstream.hourly_actions(_source(spark, root, max_files_per_trigger))
    logstream.run_to_completion(stream, ckpt, sink_path=out)
    misdated = logstream.misdated_actions(_source(spark, root, max_files_per_trigger))
    logstream.run_to_completion(misdated, ckpt + "_misdated", sink_path=os.path.join(os.path.dirname(out), "misdated"))
    return spark.read.parquet(out)


def profiles_streaming(
    spark: SparkSession, root: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Current capped profiles after folding every available line into the visitors' state.

    Rejected lines go to `<state>/quarantine` through a second query on the
    same source.
    """
    ckpt, out = _paths(spark, "profiles", state_dir)
    source = _source(spark, root, max_files_per_trigger)
    logstream.run_to_completion(source, ckpt, each_batch=logstream.keep_profiles(out))
    q_ckpt, q_out = ckpt + "_quarantine", os.path.join(os.path.dirname(out), "quarantine")
    logstream.run_to_completion(logstream.rejected_stream(source), q_ckpt, sink_path=q_out)
    return profiles.profile_table(profiles.build_profiles(logstream.profile_state(spark, out)))
