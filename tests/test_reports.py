"""Reports on hand-made events, with the boundary cases worked out by hand."""

from __future__ import annotations

import re

from helpers import rows_of_spark

from trailfold.operators import activity, ingest

COLUMNS = "line_id long, app_id string, user_id string, token string, log_time string, received_at timestamp, source_file string, f9 string"


def _events(spark, rows):
    """Events from (line_id, app_id, token, log_time, received_at, raw keyword)."""
    full = [(i, a, None, t, at, None, "f", k) for i, a, t, at, _, k in rows]
    df = spark.createDataFrame(full, COLUMNS.replace("received_at timestamp", "received_at string"))
    came = spark.createDataFrame([(r[0], r[4]) for r in rows], "line_id long, came string").distinct()
    return df.drop("received_at").join(came, "line_id").withColumn("received_at", came["came"].cast("timestamp")).drop("came")


def test_late_by_a_fraction_of_a_second(spark):
    at = "2026-10-01 10:00:00"
    came = ["2026-10-01 11:00:00", "2026-10-01 11:00:00.5", "2026-10-01 11:00:01", "2026-10-01 09:00:00"]
    events = _events(spark, [(k, "v", "!!P1", at, c, "-") for k, c in enumerate(came)])
    late = activity.late_arrivals(events)
    assert rows_of_spark(late.select("line_id", "delay_seconds")) == [(1, 3600), (2, 3601)]


def test_retention_by_hand(spark):
    days = [("a", "01"), ("a", "01"), ("a", "03"), ("b", "01"), ("c", "02"), ("c", "03"), ("d", "-")]
    events = _events(
        spark,
        [(k, v, "!!P1", f"2026-10-{d} 23:59:59" if d != "-" else "-", "2026-10-09 00:00:00", "-") for k, (v, d) in enumerate(days)],
    )
    got = activity.visitor_retention(events).selectExpr("day(cohort_date)", "day_no", "visitors", "cohort_size", "retention")
    assert rows_of_spark(got) == [(1, 0, 2, 2, 1), (1, 2, 1, 2, 0.5), (2, 0, 1, 1, 1), (2, 1, 1, 1, 1)]


def test_keyword_spellings_by_hand(spark):
    raw = ["Red Hat", "red hat", " red hat ", "red hat", "red  hat", "blue"]
    events = _events(
        spark, [(k, "v", "@@" + w.strip(" "), "-", "2026-10-09 00:00:00", w) for k, w in enumerate(raw)]
    )
    got = rows_of_spark(activity.keyword_variants(events.unionAll(events)))
    assert got == [("red hat", " red hat ", 1), ("red hat", "Red Hat", 1), ("red hat", "red hat", 2)]


def _log(spark, columns: str, rows: list[tuple]):
    """Events numbered in order, every row delivered twice."""
    df = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "line_id long, " + columns)
    return df.unionAll(df)


def test_session_continues_at_exactly_half_an_hour(spark):
    times = [("v", "10:00:00"), ("v", "10:30:00"), ("v", "11:00:01"), ("w", "10:00:00")]
    rows = [(v, "!!P1", f"2026-10-01 {t}") for v, t in times] + [("w", "!!P2", "-")]
    got = activity.visitor_sessions(_log(spark, "app_id string, token string, log_time string", rows))
    assert rows_of_spark(got.select("app_id", "session_no", "events", "distinct_tokens")) == [
        ("v", 1, 2, 1),
        ("v", 2, 1, 1),
        ("w", 1, 1, 1),
    ]


def test_sessions_shuffle_the_events_of_a_chunk_once(spark):
    rows = [("v", "!!P1", "2026-10-01 10:00:00"), (None, "!!P1", "2026-10-01 10:00:00"), ("v", None, "2026-10-01 10:00:09"), ("v", "!!P1", None)]
    got = activity.visitor_sessions(_log(spark, "app_id string, token string, log_time string", rows))
    assert [(r.app_id, r.session_no, r.events, r.distinct_tokens) for r in got.collect()] == [("v", 1, 2, 1)]
    plan = got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    by_chunk = [x for x in plan.splitlines() if re.search(r"Exchange hashpartitioning\(app_id#\d+, _?chunk#", x)]
    # The other one brings the chunks' summaries back to the events.
    assert len([x for x in by_chunk if "ReusedExchange" not in x]) == 2


def test_product_ranks_break_ties_by_events_then_code(spark):
    seen = ["a P3", "b P3", "a P1", "b P1", "a P2", "b P2", "b P2", "a  P1", "a P0"]
    events = _log(spark, "app_id string, token string", [(s[0], "!!" + s[2:]) for s in seen] + [("a", "@@P1")])
    ranked = [(1, "P2", 2, 3), (2, "P1", 2, 2), (3, "P3", 2, 2), (4, " P1", 1, 1), (5, "P0", 1, 1)]
    assert rows_of_spark(activity.top_products(events)) == ranked
    assert rows_of_spark(activity.top_products(events, n=2)) == ranked[:2]


def test_hot_visitor_at_exactly_the_share(spark):
    events = _log(spark, "app_id string", [("a",), ("a",), ("b",), ("-",)])
    assert rows_of_spark(activity.hot_visitors(events, min_share=0.5)) == [("a", 2, 0.5)]


def test_category_of_a_product_ignores_absent_ones(spark):
    rows = [("!!P1", "C2"), ("!!P1", "C1"), ("!!P1", "-"), ("!!P1", " "), ("!!P2", "-"), ("##C9", "C9"), ("!!P3", " C1")]
    assert rows_of_spark(activity.product_category_map(_log(spark, "token string, f8 string", rows))) == [
        ("P1", "C1", 1, 2),
        ("P3", " C1", 1, 1),
    ]


def test_account_runs_skip_events_without_account(spark):
    rows = [("v", u) for u in ["a@x", "a@x", None, "a@x", "b@x", "a@x"]]
    got = activity.visitor_account_changes(_log(spark, "app_id string, user_id string", rows))
    assert rows_of_spark(got.select("run_no", "user_id", "from_line_id", "to_line_id", "events")) == [
        (1, "a@x", 0, 3, 3),
        (2, "b@x", 4, 4, 1),
        (3, "a@x", 5, 5, 1),
    ]


def test_transitions_stay_within_a_visitor(spark):
    path = ["v@@k", "v@@k", "w!!P9", "v!!P1", "v##C", "v!!P1", "v@@k", "v!!P1", "w@@k"]
    events = _log(spark, "app_id string, token string", [(p[0], p[1:]) for p in path])
    assert rows_of_spark(activity.token_transitions(events)) == [
        ("!!P1", "##C", 1, 1),
        ("!!P1", "@@k", 1, 1),
        ("!!P9", "@@k", 1, 1),
        ("##C", "!!P1", 1, 1),
        ("@@k", "!!P1", 2, 1),
    ]
    assert rows_of_spark(activity.search_then_product(events)) == [("k", "P1", 2, 1)]


def test_days_change_at_midnight_utc(spark):
    times = ["2026-10-01 23:59:59", "02/Oct/2026:00:00:00 +0000", "2026-10-02 00:00:00", " 2026-10-02 00:00:00", "2026-02-30 00:00:00"]
    events = _log(spark, "app_id string, token string, log_time string", [("v", "!!P1", t) for t in times])
    got = activity.action_counts_daily(events).selectExpr("coalesce(day(event_date), 0)", "kind", "events", "visitors")
    assert rows_of_spark(got) == [(0, "product", 2, 1), (1, "product", 1, 1), (2, "product", 2, 1)]
    assert rows_of_spark(activity.new_visitors_daily(events).selectExpr("day(event_date)", "new_visitors", "active_visitors")) == [(1, 1, 1)]


def test_addresses_and_channels_without_nulls(spark):
    rows = [("a", "u@web", "::1", "web"), ("b", None, "::1", "web"), ("b", "@", None, ""), ("b", "u@web", "::1", "web")]
    events = _log(spark, "app_id string, user_id string, ip string, f1 string", rows)
    assert rows_of_spark(activity.ip_visitor_fanout(events)) == [("::1", 2, 1, 3)]
    assert rows_of_spark(activity.channel_mix(events)) == [("", 1, 1, 1), ("web", 1, 2, 2)]


def test_files_against_ledger_and_lines(spark):
    ledger = spark.createDataFrame(
        [
            (1, "f1", "2026-10-02 01:00:00", "2026-10-02 01:05:00", "failed", 10),
            (1, "f1", "2026-10-02 01:00:00", "2026-10-02 01:06:00", "done", 20),
            (1, "f2", "2026-10-02 02:00:00", None, "running", None),
            (2, "f2", "2026-10-03 02:00:00", "2026-10-03 02:01:00", "failed", None),
        ],
        "run_id long, file_path string, started_at string, finished_at string, status string, lines_read long",
    )
    files = spark.createDataFrame([("f1", 2), ("f3", None), ("f4", 5), ("f5", 0)], "file_path string, line_count long")
    assert rows_of_spark(ingest.ledger_file_status(files.where("file_path != 'f5'"), ledger)) == [
        ("f1", 2, True, "done", False, True),
        ("f2", 2, False, "failed", True, False),
        ("f3", 0, False, None, True, True),
        ("f4", 0, False, None, True, True),
    ]
    report = ingest.ingest_run_report(ledger)
    assert rows_of_spark(report.drop("started_at")) == [
        (1, 2, 3, 1, 1, 1, 30, None),
        (2, 1, 1, 0, 1, 0, 0, "2026-10-03 02:01:00"),
    ]
    lines = spark.createDataFrame([(1, "f1"), (1, "f1"), (2, "f1"), (3, "f2"), (4, "f4")], "line_id long, source_file string")
    assert rows_of_spark(ingest.file_line_reconciliation(lines, files)) == [
        ("f1", 2, 2, 3, "match"),
        ("f2", None, 1, 1, "unlisted"),
        ("f3", None, 0, 0, "unreported"),
        ("f4", 5, 1, 1, "mismatch"),
        ("f5", 0, 0, 0, "match"),
    ]
