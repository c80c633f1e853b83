"""Table-level jobs: each takes (spark, folder of input tables) -> DataFrame.

These are the entry points a scheduler or a notebook calls. They read the
stored tables (`<folder>/<name>.parquet`) with declared schemas and chain
the operators of `trailfold.operators`; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailfold.operators import activity, approx, cooccurrence, graph, ingest, journeys, parse, profiles, segments, spelling, trends
from trailfold.plans import eventtable
from trailfold.session import shared_dir
from trailfold.sources import textlogs
from trailfold.sources.tables import Tables


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).log_lines()


def _ids(lines: DataFrame) -> DataFrame:
    return lines.select("line_id", "line")


def actions(spark: SparkSession, root: str) -> DataFrame:
    """Accepted actions (line_id, app_id, user_id, token) of all log lines."""
    return parse.accepted_events(_ids(_lines(spark, root)))


# Reading and line-level checks -------------------------------------------


def scan_logs(spark: SparkSession, root: str) -> DataFrame:
    return _lines(spark, root)


def drop_blank_lines(spark: SparkSession, root: str) -> DataFrame:
    return parse.drop_blank_lines(_ids(_lines(spark, root)))


def field_count_filter(spark: SparkSession, root: str) -> DataFrame:
    return parse.field_count_filter(_ids(_lines(spark, root)))


def split_fields(spark: SparkSession, root: str) -> DataFrame:
    return parse.split_fields(_ids(_lines(spark, root)))


def key_by_app_id(spark: SparkSession, root: str) -> DataFrame:
    return parse.key_by_app_id(_ids(_lines(spark, root)))


def parse_events(spark: SparkSession, root: str) -> DataFrame:
    return parse.parse_events(_ids(_lines(spark, root)))


def compose_user_id(spark: SparkSession, root: str) -> DataFrame:
    return parse.compose_user_id(parse_events(spark, root))


def normalize_ip(spark: SparkSession, root: str) -> DataFrame:
    return parse.normalize_ip(parse_events(spark, root))


def select_action(spark: SparkSession, root: str) -> DataFrame:
    return parse.select_action(parse_events(spark, root))


def trim_keyword(spark: SparkSession, root: str) -> DataFrame:
    return parse.trim_keyword(parse_events(spark, root))


def require_app_id(spark: SparkSession, root: str) -> DataFrame:
    return parse.require_app_id(parse_events(spark, root))


def tag_tokens(spark: SparkSession, root: str) -> DataFrame:
    return parse.tag_tokens(parse_events(spark, root))


def to_actions(spark: SparkSession, root: str) -> DataFrame:
    return parse.to_actions(parse_events(spark, root))


def drop_unconvertible(spark: SparkSession, root: str) -> DataFrame:
    return parse.drop_unconvertible(_ids(_lines(spark, root)))


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    return parse.rejected_lines(_ids(_lines(spark, root)))


# Folds over each visitor's actions ----------------------------------------


def collapse_repeats(spark: SparkSession, root: str) -> DataFrame:
    return profiles.collapse_repeats(actions(spark, root))


def cap_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.cap_profile(actions(spark, root))


def concat_tokens(spark: SparkSession, root: str) -> DataFrame:
    return profiles.concat_tokens(actions(spark, root))


def last_user_id(spark: SparkSession, root: str) -> DataFrame:
    return profiles.last_user_id(actions(spark, root))


def group_by_app_id(spark: SparkSession, root: str) -> DataFrame:
    return profiles.group_by_app_id(actions(spark, root))


def profiles_capped(spark: SparkSession, root: str) -> DataFrame:
    """The nightly profile: capped fold of every visitor's accepted actions."""
    return profiles.profile_table(profiles.build_profiles(actions(spark, root)))


def profiles_uncapped(spark: SparkSession, root: str) -> DataFrame:
    return profiles.profile_table(profiles.build_profiles(actions(spark, root), cap=None))


def profile_table(spark: SparkSession, root: str) -> DataFrame:
    return profiles.profile_table(profiles_capped(spark, root))


def last_token(spark: SparkSession, root: str) -> DataFrame:
    return profiles.last_token(profiles_capped(spark, root))


def profile_tokens(spark: SparkSession, root: str) -> DataFrame:
    return profiles.profile_tokens(profiles_capped(spark, root))


def profile_cap_loss(spark: SparkSession, root: str) -> DataFrame:
    """Per visitor: collapsed tokens, tokens kept under the cap, tokens dropped."""
    return profiles.cap_loss(actions(spark, root))


def merge_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Merge the stored partial profiles of each visitor in append order."""
    stored = Tables(spark, root).stored_profiles()
    return profiles.profile_table(profiles.merge_profiles(stored, order_col="row_id"))


def daily_partials_merged(spark: SparkSession, root: str) -> DataFrame:
    """Capped profiles per visitor and log file, merged in arrival order."""
    a = parse.accepted_events(_lines(spark, root).select("line_id", "source_file", "line"), keep=("source_file",))
    return profiles.profile_table(profiles.merge_file_partials(a))


def profiles_capped_event_order(spark: SparkSession, root: str) -> DataFrame:
    """Capped profiles folded by event time (untimed events last) instead of arrival."""
    a = activity.with_event_time(_events(spark, root, keep=("log_time",)))
    return profiles.profile_table(profiles.build_profiles(a, order=profiles.event_time_order()))


def profile_store_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The profile table after upserting this batch: one merged row per visitor."""
    stored = Tables(spark, root).stored_profiles()
    return profiles.profile_table(profiles.upsert_profiles(stored, profiles_capped(spark, root)))


def profile_changes_vs_store(spark: SparkSession, root: str) -> DataFrame:
    return profiles.compare_with_store(profiles_capped(spark, root), merge_profiles(spark, root))


def resume_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Capped profiles of the lines whose files no ingest run has finished."""
    t = Tables(spark, root)
    pending = ingest.pending_lines(t.log_lines(), t.ingest_ledger())
    return profiles.profile_table(profiles.build_profiles(parse.accepted_events(_ids(pending))))


# Reports over accepted events ----------------------------------------------


def _events(spark: SparkSession, root: str, keep: tuple[str, ...] = (), keep_fields: tuple[int, ...] = ()) -> DataFrame:
    lines = _lines(spark, root)
    base = [c for c in ("line_id", "source_file", "received_at") if c in keep or c == "line_id"]
    return parse.accepted_events(
        lines.select(*base, "line"),
        keep=tuple(c for c in keep if c in ("source_file", "received_at", "log_time", "ip")),
        keep_fields=keep_fields,
    )


def event_time_parse(spark: SparkSession, root: str) -> DataFrame:
    return activity.event_time_parse(_events(spark, root, keep=("log_time",)))


def event_table_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The typed event table, divided by event day, after loading all lines into a new one."""
    table = shared_dir(spark, "event_table")
    eventtable.append_events(spark, _lines(spark, root), table)
    return eventtable.read_events(spark, table)


def action_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    return activity.action_counts_daily(_events(spark, root, keep=("log_time",)))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    return activity.top_products(_events(spark, root))


def top_keywords(spark: SparkSession, root: str) -> DataFrame:
    return activity.top_keywords(_events(spark, root))


def category_visitor_counts(spark: SparkSession, root: str) -> DataFrame:
    return activity.category_visitor_counts(_events(spark, root))


def visitor_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return activity.visitor_daily_activity(_events(spark, root, keep=("log_time",)))


def ip_visitor_fanout(spark: SparkSession, root: str) -> DataFrame:
    return activity.ip_visitor_fanout(_events(spark, root, keep=("ip",)))


def channel_mix(spark: SparkSession, root: str) -> DataFrame:
    return activity.channel_mix(_events(spark, root, keep_fields=(1,)))


def account_visitor_links(spark: SparkSession, root: str) -> DataFrame:
    return activity.account_visitor_links(_events(spark, root))


def visitor_summary(spark: SparkSession, root: str) -> DataFrame:
    return activity.visitor_summary(_events(spark, root, keep=("received_at",)))


def new_visitors_daily(spark: SparkSession, root: str) -> DataFrame:
    return activity.new_visitors_daily(_events(spark, root, keep=("log_time",)))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return activity.late_arrivals(_events(spark, root, keep=("log_time", "received_at", "source_file")))


def visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    return activity.visitor_retention(_events(spark, root, keep=("log_time",)))


def keyword_variants(spark: SparkSession, root: str) -> DataFrame:
    return activity.keyword_variants(_events(spark, root, keep_fields=(9,)))


def hot_visitors(spark: SparkSession, root: str) -> DataFrame:
    return activity.hot_visitors(_events(spark, root))


def product_category_map(spark: SparkSession, root: str) -> DataFrame:
    return activity.product_category_map(_events(spark, root, keep_fields=(8,)))


def token_transitions(spark: SparkSession, root: str) -> DataFrame:
    return activity.token_transitions(_events(spark, root))


def search_then_product(spark: SparkSession, root: str) -> DataFrame:
    return activity.search_then_product(_events(spark, root))


def visitor_account_changes(spark: SparkSession, root: str) -> DataFrame:
    return activity.visitor_account_changes(_events(spark, root))


def visitor_sessions(spark: SparkSession, root: str) -> DataFrame:
    return activity.visitor_sessions(_events(spark, root, keep=("log_time",)))


# Delivery, ledger and store reports ----------------------------------------


def accepted_line_counts(spark: SparkSession, root: str) -> DataFrame:
    return ingest.accepted_line_counts(_lines(spark, root))


def reject_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    return ingest.reject_reason_summary(_lines(spark, root))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return ingest.duplicate_deliveries(_lines(spark, root))


def file_line_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.file_line_reconciliation(t.log_lines(), t.log_files())


def ledger_file_status(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.ledger_file_status(t.log_files(), t.ingest_ledger())


def ingest_run_report(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_run_report(Tables(spark, root).ingest_ledger())


def stored_duplicate_visitors(spark: SparkSession, root: str) -> DataFrame:
    return ingest.stored_duplicate_visitors(Tables(spark, root).stored_profiles())


def stored_profile_latest(spark: SparkSession, root: str) -> DataFrame:
    return ingest.stored_profile_latest(Tables(spark, root).stored_profiles())


# Graph, co-occurrence, segments and estimates ------------------------------


def identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return graph.identity_clusters(actions(spark, root))


def coviewed_products(spark: SparkSession, root: str) -> DataFrame:
    return cooccurrence.coviewed_products(actions(spark, root))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten unseen products per visitor, by how often they go with those it viewed."""
    return cooccurrence.recommend_products(actions(spark, root))


def visitor_interest_clusters(spark: SparkSession, root: str) -> DataFrame:
    return segments.interest_clusters(collapse_repeats(spark, root))


def approx_visitors_per_product(spark: SparkSession, root: str) -> DataFrame:
    return approx.visitors_per_product(actions(spark, root))


def approx_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    return approx.daily_visitors(_events(spark, root, keep=("log_time",)))


def approx_top_keywords(spark: SparkSession, root: str) -> DataFrame:
    return approx.frequent_keywords(actions(spark, root))


def approx_profile_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.profile_length_quantiles(profiles_capped(spark, root))


# Straight from log files ---------------------------------------------------


def profiles_from_text(spark: SparkSession, paths, cap: int | None = profiles.DEFAULT_CAP) -> DataFrame:
    """Capped profiles straight from raw text or gzip log files.

    Lines fold in file order (file path, split, position); chunks are the
    input splits, so a hot visitor is folded split by split.
    """
    raw = textlogs.read_text_logs(spark, paths).withColumnRenamed("seq", "line_id")
    acts = parse.accepted_events(raw.select("line_id", "line"))
    return profiles.profile_table(profiles.build_profiles(acts, cap=cap, order=textlogs.file_order("line_id")))


# Journeys and trends --------------------------------------------------------


def event_funnels(spark: SparkSession, root: str) -> DataFrame:
    return journeys.event_funnels(_events(spark, root, keep=("log_time",)))


def account_at_event(spark: SparkSession, root: str) -> DataFrame:
    return journeys.account_at_event(_events(spark, root))


def frequent_paths(spark: SparkSession, root: str) -> DataFrame:
    return journeys.frequent_paths(_events(spark, root))


def fading_interests(spark: SparkSession, root: str, as_of: str = "2026-10-15 00:00:00 UTC") -> DataFrame:
    return trends.fading_interests(_events(spark, root, keep=("log_time",), keep_fields=(8,)), as_of)


def traffic_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return trends.traffic_anomalies(_events(spark, root, keep=("log_time",)))


def keyword_corrections(spark: SparkSession, root: str) -> DataFrame:
    return spelling.keyword_corrections(_events(spark, root))


def visitor_lookup(spark: SparkSession, root: str, app_ids: list[str] | None = None) -> DataFrame:
    """All events of the given visitors; without any given, of the last 20 stored profiles'."""
    if app_ids is None:
        latest = Tables(spark, root).stored_profiles().orderBy(F.desc("row_id")).limit(20)
        app_ids = [r.app_id for r in latest.select("app_id").collect()]
    table = shared_dir(spark, "event_table")
    eventtable.append_events(spark, _lines(spark, root), table)
    return eventtable.visitor_events(spark, table, app_ids)
