"""JDBC appends, approximate reports and plan shape."""

from __future__ import annotations

import os
import uuid
from pyspark.sql import functions as F

from trailfold.functions.strings import len16
from trailfold.plans import jobs
from trailfold.sources.tables import read_log_lines

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def test_approx_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    acts = jobs.actions(spark, root)
    exact = {
        r.p: r.n
        for r in acts.where(F.col("token").startswith("!!"))
        .groupBy(F.substring("token", 3, 99).alias("p"))
        .agg(F.count_distinct("app_id").alias("n"))
        .collect()
    }
    est = {r.product_id: r.visitors_estimate for r in jobs.approx_visitors_per_product(spark, root).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[p] - exact[p]) <= 0.05 * exact[p] for p in exact)
    q = jobs.approx_profile_length_quantiles(spark, root).first()
    lengths = sorted(r.n for r in jobs.profiles_capped(spark, root).select(len16(F.col("profile")).alias("n")).collect())
    assert q.profiles == len(lengths) and q.max_length == lengths[-1]
    for qq, p in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
        le = sum(1 for x in lengths if x <= p) / len(lengths)
        lt = sum(1 for x in lengths if x < p) / len(lengths)
        assert le >= qq - 0.01 and lt <= qq + 0.01


def test_daily_estimates_and_keywords(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    est = {r.event_date: r.visitors_estimate for r in jobs.approx_daily_visitors(spark, root).collect()}
    exact = {
        r.event_date: r.new_visitors + 0
        for r in jobs.new_visitors_daily(spark, root).select("event_date", F.col("active_visitors").alias("new_visitors")).collect()
    }
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.02 * exact[d] for d in exact)
    kws = {r.keyword: r.events_estimate for r in jobs.approx_top_keywords(spark, root).collect()}
    counts = {r.keyword: r.events for r in jobs.top_keywords(spark, root).collect()}
    n = jobs.actions(spark, root).where(F.col("token").startswith("@@")).dropDuplicates(["line_id"]).count()
    for k, c in counts.items():
        if c >= 0.001 * n:
            assert k in kws and abs(kws[k] - c) <= 0.0005 * n


def test_profile_plan_is_lean(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = jobs.profiles_capped(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert plan.count("split(") == 1
    scan = read_log_lines(spark, os.path.join(root, "log_lines.parquet")).select("line")
    assert "ReadSchema: struct<line:string>" in scan._jdf.queryExecution().executedPlan().toString()
