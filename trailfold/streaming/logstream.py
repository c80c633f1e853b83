"""Structured Streaming versions of the log jobs.

Lines arrive as files in a landing folder (one file per delivery). The jobs
read that folder as a stream with the declared log-line schema and keep
their results current:

* `dedup_lines`: each line_id passes once (the state holds a bit per id);
* `reject_counts`: running count of distinct rejected lines per reason;
* `hourly_actions`: accepted events per event-time hour and kind, emitted
  when the watermark closes the hour;
* `keep_profiles`: every batch is folded like a nightly run, together with the
  few earlier actions that settle each visitor's profile, so a re-delivered
  line changes nothing and the state never grows past the cap.

Every query writes through a checkpoint folder: after a stop it resumes from
the last committed batch, and batch outputs are appended under
`epoch=<batch id>`; a replayed batch repeats identical rows, which the
readers drop, so nothing is lost or counted twice.
"""

from __future__ import annotations

import os
import sys
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trailfold.functions.strings import token_kind
from trailfold.operators.activity import with_event_time
from trailfold.operators.parse import accepted_events, classify_lines
from trailfold.operators.profiles import decisive_actions
from trailfold.operators.sequence import DEFAULT_CAP
from trailfold.sources.tables import LOG_LINES_SCHEMA, complete_folders

# How late an event may arrive (by event time) before its hour is closed.
DEFAULT_EVENT_DELAY = "36 hours"


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of log lines from Parquet files under `path` (declared schema).

    Files in sub-folders count too, so each delivery may be its own folder.
    """
    reader = spark.readStream.schema(LOG_LINES_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


SEEN_BITS = 16


def _unseen(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Rows of one range of line ids that no earlier row had; one bit per id is kept."""
    if state.exists:
        seen = np.unpackbits(np.frombuffer(state.get[0], np.uint8))
    else:
        seen = np.zeros(1 << SEEN_BITS, np.uint8)
    for rows in batches:
        place = (rows["line_id"] & ((1 << SEEN_BITS) - 1)).to_numpy(np.int64)
        new = (seen[place] == 0) & ~rows["line_id"].duplicated().to_numpy()
        seen[place] = 1
        yield rows[new].drop(columns="_ids")
    state.update((np.packbits(seen).tobytes(),))


def dedup_lines(lines: DataFrame) -> DataFrame:
    """Each line_id once, however late and in whatever order its copies arrive.

    The state is exact and small: a bit for every line id, in groups of 65,536
    neighbouring ids, so no group grows with the stream.
    """
    grouped = lines.withColumn("_ids", F.shiftright("line_id", SEEN_BITS)).groupBy("_ids")
    return grouped.applyInPandasWithState(
        _unseen, lines.schema, "seen binary", "append", GroupStateTimeout.NoTimeout
    )


def reject_counts(lines: DataFrame) -> DataFrame:
    """Running (reason, lines) over distinct rejected line ids."""
    rejected = classify_lines(lines.select("line_id", "line")).where(F.col("reason").isNotNull())
    # Only rejected ids are remembered, a small part of the stream.
    once = rejected.select("line_id", "reason").dropDuplicates(["line_id"])
    return once.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


def rejected_stream(lines: DataFrame) -> DataFrame:
    """Rejected rows with their reason, for a quarantine sink."""
    c = classify_lines(lines)
    return c.where(F.col("reason").isNotNull()).select(*lines.columns, "reason")


def _timed_events(lines: DataFrame) -> DataFrame:
    kept = accepted_events(lines.select("line_id", "received_at", "line"), keep=("received_at", "log_time"))
    return with_event_time(kept).where(F.col("event_time").isNotNull())


def hourly_actions(lines: DataFrame, delay: str = DEFAULT_EVENT_DELAY) -> DataFrame:
    """Accepted events per event-time hour and kind, closed by the watermark.

    The time comes from the log text. Events dated after their arrival are
    left to `misdated_actions`, so that one wrong date cannot close all hours.
    """
    ev = _timed_events(lines).where(F.col("event_time") <= F.col("received_at")).withWatermark("event_time", delay)
    ev = ev.dropDuplicatesWithinWatermark(["line_id"])
    hours = F.window("event_time", "1 hour")
    return ev.groupBy(hours.alias("hour"), token_kind("token").alias("kind")).agg(
        F.count(F.lit(1)).alias("events")
    ).select(
        F.col("hour.start").alias("hour_start"),
        F.col("hour.end").alias("hour_end"),
        "kind",
        "events",
    )


def misdated_actions(lines: DataFrame) -> DataFrame:
    """Accepted events whose time lies after their arrival, or has no arrival to compare."""
    late = F.col("event_time") <= F.col("received_at")
    return _timed_events(lines).where(~F.coalesce(late, F.lit(False)))


# The state of `dedup_lines` is kept in Python workers. Pickling this module's
# functions by value means executors need pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ACTION_SCHEMA = "line_id long, app_id string, user_id string, token string"


def profile_state(spark: SparkSession, state_dir: str, before: int | None = None) -> DataFrame:
    """The decisive actions of all visitors after the latest batch (or the latest one `before`)."""
    done = {n: path for n, path in complete_folders(spark, state_dir, "epoch").items() if before is None or n < before}
    if not done:
        return spark.createDataFrame([], ACTION_SCHEMA)
    return spark.read.schema(ACTION_SCHEMA).parquet(done[max(done)])


def keep_profiles(state_dir: str, cap: int = DEFAULT_CAP):
    """A batch function that carries every visitor's decisive actions forward.

    Each batch goes through the same chunked fold as a nightly run, so no task
    holds all events of one visitor. The state is written anew as
    `epoch=<batch id>-<tag>` and counts once it is complete; a batch that is
    repeated after a stop starts from the state before it.
    """

    def fold(batch: DataFrame, epoch_id: int) -> None:
        actions = accepted_events(batch.select("line_id", "line"))
        earlier = profile_state(batch.sparkSession, state_dir, before=epoch_id)
        state = decisive_actions(actions.unionByName(earlier), cap=cap)
        state.write.parquet(os.path.join(state_dir, f"epoch={epoch_id}-{uuid.uuid4().hex[:12]}"))

    return fold


def _epoch_writer(out_dir: str):
    # Appends only: a batch replayed after a failure writes the same rows
    # again into its epoch folder, and the readers below drop such repeats.
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("append").parquet(os.path.join(out_dir, f"epoch={epoch_id}"))

    return write


def run_to_completion(
    stream: DataFrame,
    checkpoint: str,
    out_dir: str | None = None,
    mode: str = "append",
    sink_path: str | None = None,
    each_batch=None,
):
    """Process everything available now, then stop; resumable from `checkpoint`.

    With `sink_path` the rows go to an exactly-once Parquet file sink; with
    `out_dir` each batch's rows go to `out_dir/epoch=<id>`; `each_batch` is a
    function of (batch, batch id) that does its own writing.
    """
    w = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    if sink_path:
        q = w.format("parquet").option("path", sink_path).trigger(availableNow=True).start()
    else:
        q = w.foreachBatch(each_batch or _epoch_writer(out_dir)).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def latest_epoch(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The rows of the last batch written by an epoch writer (complete mode)."""
    df = spark.read.schema(schema + ", epoch long").parquet(out_dir)
    last = df.select(F.max("epoch")).scalar()
    return df.where(F.col("epoch") == last).drop("epoch").distinct()
