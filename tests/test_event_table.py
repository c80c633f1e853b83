"""The event table takes each line once, over repeated and overlapping loads."""

from __future__ import annotations

import os
import tempfile

from helpers import rows_of_spark
from pyspark.sql import functions as F

from trailfold.plans import eventtable, jobs


def test_loads_store_each_line_once(spark, data_dir, scratch):
    root, out = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="events-", dir=scratch)
    lines = jobs.scan_logs(spark, root)
    expected = rows_of_spark(eventtable.typed_events(lines))
    # The second load repeats a third of the first, the last one repeats all.
    for part in (lines.where("line_id % 3 < 2"), lines.where("line_id % 3 > 0"), lines):
        eventtable.append_events(spark, part, out)
    stored = eventtable.read_events(spark, out)
    assert rows_of_spark(stored) == expected
    assert stored.where(F.col("event_date").isNull()).count() > 0
    rejected = spark.read.parquet(os.path.join(out, "quarantine")).select("line_id").distinct().count()
    assert stored.count() + rejected == lines.select("line_id").distinct().count()


def test_days_are_folders(spark, data_dir, scratch):
    root, out = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="events-", dir=scratch)
    eventtable.append_events(spark, jobs.scan_logs(spark, root), out)
    day = eventtable.read_events(spark, out).where("event_date = date'2026-10-03'")
    assert "PartitionFilters: [isnotnull(event_date" in day._jdf.queryExecution().executedPlan().toString()
    assert day.count() > 0


def test_no_lines(spark, data_dir, scratch):
    out = tempfile.mkdtemp(prefix="events-", dir=scratch)
    none = jobs.scan_logs(spark, os.path.join(data_dir, "sf0.001")).where("false")
    for _ in range(2):
        eventtable.append_events(spark, none, out)
        assert eventtable.read_events(spark, out).count() == 0
