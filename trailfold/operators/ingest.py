"""Ingest bookkeeping: run reports, file reconciliation, ledger and store checks.

These reports look at the delivery side of the logs (files, duplicate
deliveries, earlier ingest runs) and at the profile table that earlier runs
appended to. All are grouped aggregations and key joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailfold.operators.parse import classify_lines

STATUS_DONE = "done"
STATUS_FAILED = "failed"
STATUS_RUNNING = "running"


def accepted_line_counts(lines: DataFrame) -> DataFrame:
    """Per source file: rows, accepted and rejected rows, and distinct lines.

    accepted + rejected = rows holds by construction: every row gets exactly
    one verdict from `classify_lines`.
    """
    c = classify_lines(lines.select("line_id", "source_file", "line"))
    return c.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.count_distinct("line_id").alias("distinct_lines"),
    )


def reject_reason_summary(lines: DataFrame) -> DataFrame:
    """Distinct rejected lines per source file and reason."""
    c = classify_lines(lines.select("line_id", "source_file", "line"))
    return (
        c.where(F.col("reason").isNotNull())
        .groupBy("source_file", "reason")
        .agg(F.count_distinct("line_id").alias("lines"))
    )


def duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """Lines delivered in two or more rows, with their copy count."""
    return (
        lines.groupBy("line_id")
        .agg(
            F.first("source_file").alias("source_file"),
            F.first("line_no").alias("line_no"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("copies") >= 2)
    )


def file_line_reconciliation(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Reported line count of each file against the lines stored for it."""
    stored = lines.groupBy(F.col("source_file").alias("file_path")).agg(
        F.count_distinct("line_id").alias("distinct_lines"),
        F.count(F.lit(1)).alias("delivered_rows"),
    )
    listed = files.select("file_path", F.col("line_count").alias("reported_lines"), F.lit(True).alias("_listed"))
    j = listed.join(stored, "file_path", "full_outer")
    status = (
        F.when(F.col("_listed").isNull(), F.lit("unlisted"))
        .when(F.col("reported_lines").isNull(), F.lit("unreported"))
        .when(F.col("reported_lines") == F.coalesce(F.col("distinct_lines"), F.lit(0)), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return j.select(
        "file_path",
        "reported_lines",
        F.coalesce(F.col("distinct_lines"), F.lit(0)).alias("distinct_lines"),
        F.coalesce(F.col("delivered_rows"), F.lit(0)).alias("delivered_rows"),
        status.alias("status"),
    )


def _status_rank():
    # Tie order among attempts that started at the same time: done wins,
    # then failed, then running.
    s = F.col("status")
    return F.when(s == STATUS_DONE, 3).when(s == STATUS_FAILED, 2).when(s == STATUS_RUNNING, 1).otherwise(0)


def ledger_file_status(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per file: attempts, whether any is done, the latest status, pending, listed."""
    per = ledger.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.bool_or(F.col("status") == STATUS_DONE).alias("done"),
        F.max_by("status", F.struct("started_at", _status_rank().alias("r"))).alias("last_status"),
    )
    listed = files.select("file_path", F.lit(True).alias("listed"))
    j = listed.join(per, "file_path", "full_outer")
    done = F.coalesce(F.col("done"), F.lit(False))
    return j.select(
        "file_path",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
        done.alias("done"),
        "last_status",
        (~done).alias("pending"),
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
    )


def ingest_run_report(ledger: DataFrame) -> DataFrame:
    """Per earlier ingest run: files, attempts, outcomes, lines read, time span."""
    return ledger.groupBy("run_id").agg(
        F.count_distinct("file_path").alias("files"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == STATUS_DONE).alias("done"),
        F.count_if(F.col("status") == STATUS_FAILED).alias("failed"),
        F.count_if(F.col("status") == STATUS_RUNNING).alias("running"),
        F.coalesce(F.sum("lines_read"), F.lit(0)).cast("long").alias("lines_read"),
        F.min("started_at").alias("started_at"),
        F.when(F.count_if(F.col("finished_at").isNull()) == 0, F.max("finished_at")).alias(
            "finished_at"
        ),
    )


def done_files(ledger: DataFrame) -> DataFrame:
    """Files that some ingest run finished reading."""
    return ledger.where(F.col("status") == STATUS_DONE).select("file_path").distinct()


def pending_lines(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Log lines of files that no ingest run has finished (left anti join)."""
    done = done_files(ledger).withColumnRenamed("file_path", "source_file")
    return lines.join(done, "source_file", "left_anti")


def stored_duplicate_visitors(stored: DataFrame) -> DataFrame:
    """Visitors that the append-only profile table holds more than once."""
    return (
        stored.groupBy("app_id")
        .agg(
            F.count(F.lit(1)).alias("stored_rows"),
            F.count_distinct("profile").alias("distinct_profiles"),
            F.count_distinct("run_id").alias("runs"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )
        .where(F.col("stored_rows") >= 2)
    )


def stored_profile_latest(stored: DataFrame) -> DataFrame:
    """The most recently appended stored row of each visitor."""
    latest = stored.groupBy("app_id").agg(
        F.max_by(F.struct("row_id", "run_id", "user_id", "profile"), "row_id").alias("r")
    )
    return latest.select("app_id", "r.row_id", "r.run_id", "r.user_id", "r.profile")
