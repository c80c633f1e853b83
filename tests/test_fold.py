"""Profile folds against a plain Python left fold, with tiny chunks.

The Spark folds cut each visitor's history into chunks; these tests use
chunks of one to four rows so that every chunk seam, first-row fix-up and
cross-chunk length offset is exercised, and compare with a direct fold.
Token values are made up for the test.
"""

from __future__ import annotations

import random

import pytest
from helpers import rows_of_spark
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trailfold.operators import profiles, sequence
from trailfold.operators.sequence import fold_values

from pyspark.sql import functions as F


def utf16(s: str) -> int:
    return len(s.encode("utf-16-le")) // 2


def blank(s) -> bool:
    ws = set("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f     　") | {
        chr(c) for c in range(0x2000, 0x200B) if c != 0x2007
    }
    return s is None or all(ch in ws for ch in s)


def fold_tokens(events, cap=100):
    """events: [(line_id, user, token)] of one visitor in order."""
    profile, user, prev = [], None, None
    for _, u, tok in events:
        if u is not None:
            user = u
        if tok != prev:
            length = sum(utf16(t) for t in profile) + max(len(profile) - 1, 0)
            if cap is None or not profile or length <= cap:
                profile.append(tok)
        prev = tok
    return user, ",".join(profile)


def fold_partials(parts, cap=100):
    """parts: [(order, user, profile)] of one visitor in order (first starts it)."""
    user, acc = parts[0][1], parts[0][2]
    for _, u, p in parts[1:]:
        if not blank(u):
            user = u
        if p == acc.split(",")[-1]:
            continue
        if utf16(acc) <= cap:
            acc = acc + "," + p
    return user, acc


SEQUENCES = [
    ("one_event", [(None, "!!A")], (None, "!!A")),
    ("run_collapses", [(None, "!!A"), (None, "!!A"), (None, "##B"), (None, "##B")], (None, "!!A,##B")),
    ("revisit_kept", [(None, "!!A"), (None, "##B"), (None, "!!A")], (None, "!!A,##B,!!A")),
    ("marker_and_case", [(None, "!!A"), (None, "##A"), (None, "##a")], (None, "!!A,##A,##a")),
    ("last_user_wins", [("b@2", "!!A"), ("a@1", "!!B"), (None, "!!C")], ("a@1", "!!A,!!B,!!C")),
    ("user_on_repeat", [(None, "!!A"), ("a@1", "!!A")], ("a@1", "!!A")),
    ("at_100_appends", [(None, "@@" + "x" * 98), (None, "!!A"), (None, "!!B")], (None, "@@" + "x" * 98 + ",!!A")),
    ("at_101_frozen", [(None, "@@" + "x" * 99), (None, "!!A")], (None, "@@" + "x" * 99)),
    ("commas_count", [(None, "@@" + "x" * 95), (None, "!!A"), (None, "!!B")], (None, "@@" + "x" * 95 + ",!!A")),
    ("repeat_is_free", [(None, "@@" + "x" * 98), (None, "@@" + "x" * 98), (None, "!!A")], (None, "@@" + "x" * 98 + ",!!A")),
    ("never_truncated", [(None, "!!A"), (None, "@@" + "x" * 300), (None, "!!B")], (None, "!!A,@@" + "x" * 300)),
    ("user_after_cap", [("a@1", "@@" + "x" * 99), ("b@2", "!!A")], ("b@2", "@@" + "x" * 99)),
    ("cjk_is_one_unit", [(None, "@@" + "鞋" * 98), (None, "!!A")], (None, "@@" + "鞋" * 98 + ",!!A")),
    ("emoji_is_two", [(None, "@@" + "\U0001f600" * 50), (None, "!!A")], (None, "@@" + "\U0001f600" * 50)),
]

MERGES = [
    ("single_token_seam", [(None, "!!A,!!B"), (None, "!!B")], (None, "!!A,!!B")),
    ("multi_token_seam", [(None, "!!A,!!B"), (None, "!!B,!!C")], (None, "!!A,!!B,!!B,!!C")),
    ("appended_whole", [("a@1", "@@" + "x" * 98), (None, "!!A,!!B")], ("a@1", "@@" + "x" * 98 + ",!!A,!!B")),
    ("left_frozen", [("a@1", "@@" + "x" * 99), ("b@2", "!!A,!!B")], ("b@2", "@@" + "x" * 99)),
    ("three_partials", [(None, "!!A,!!B"), (None, "!!B"), (None, "!!B")], (None, "!!A,!!B")),
    ("blank_user_keeps", [("a@1", "!!A"), (" ", "!!B")], ("a@1", "!!A,!!B")),
]


def _actions(spark, seqs):
    rows = []
    line = 0
    for key, events in seqs:
        for user, tok in events:
            line += 1
            rows.append((line, key, user, tok))
    return spark.createDataFrame(rows, "line_id long, app_id string, user_id string, token string")


@pytest.mark.parametrize("bits", [0, 1, 2, 20])
def test_sequence_cases(spark, bits):
    acts = _actions(spark, [(name, ev) for name, ev, _ in SEQUENCES])
    got = {r.app_id: (r.user_id, r.profile) for r in profiles.build_profiles(acts, chunk_bits=bits).collect()}
    for name, _, expected in SEQUENCES:
        assert got[name] == expected, name


@pytest.mark.parametrize("bits", [0, 1, 20])
def test_merge_cases(spark, bits):
    rows = []
    rid = 0
    for name, parts, _ in MERGES:
        for user, prof in parts:
            rid += 1
            rows.append((rid, 1, name, user, prof))
    stored = spark.createDataFrame(rows, "row_id long, run_id long, app_id string, user_id string, profile string")
    got = {r.app_id: (r.user_id, r.profile) for r in profiles.merge_profiles(stored, chunk_bits=bits).collect()}
    for name, _, expected in MERGES:
        assert got[name] == expected, name


TOKENS = ["!!A", "!!B", "##A", "##a", "@@k", "@@" + "x" * 40, "@@\U0001f600\U0001f600", "!!鞋"]


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["v1", "v2", "-"]),
            st.sampled_from([None, "a@1", "b@2"]),
            st.sampled_from(TOKENS),
            st.booleans(),
        ),
        min_size=1,
        max_size=80,
    ),
    st.sampled_from([0, 1, 3]),
)
def test_random_histories(spark, events, bits):
    rows, line = [], 0
    for key, user, tok, dup in events:
        line += 1
        rows.append((line, key, user, tok))
        if dup:
            rows.append((line, key, user, tok))
    random.Random(line).shuffle(rows)
    acts = spark.createDataFrame(rows, "line_id long, app_id string, user_id string, token string")
    by_key = {}
    for r in sorted(rows):
        by_key.setdefault(r[1], []).append((r[0], r[2], r[3]))
    capped = {r.app_id: (r.user_id, r.profile) for r in profiles.build_profiles(acts, chunk_bits=bits).collect()}
    full = {r.app_id: (r.user_id, r.profile) for r in profiles.build_profiles(acts, cap=None, chunk_bits=bits).collect()}
    for key, ev in by_key.items():
        assert capped[key] == fold_tokens(ev), key
        assert full[key] == fold_tokens(ev, cap=None), key
        assert full[key][1].startswith(capped[key][1])
    kept = profiles.cap_profile(acts, chunk_bits=bits).groupBy("app_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_id", "token"))), lambda x: x["token"]), ",").alias("p")
    )
    for r in kept.collect():
        assert r.p == capped[r.app_id][1]


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["v1", "v2"]),
            st.sampled_from([None, "", " ", "a@1", "b@2"]),
            st.sampled_from(["!!A", "!!B", "!!A,!!B", "!!B,!!C", "", "@@" + "x" * 60]),
        ),
        min_size=1,
        max_size=30,
    ),
    st.sampled_from([0, 2]),
)
def test_random_partials(spark, parts, bits):
    rows = [(i + 1, 1, k, u, p) for i, (k, u, p) in enumerate(parts)]
    stored = spark.createDataFrame(rows, "row_id long, run_id long, app_id string, user_id string, profile string")
    got = {r.app_id: (r.user_id, r.profile) for r in profiles.merge_profiles(stored, chunk_bits=bits).collect()}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[2], []).append((r[0], r[3], r[4]))
    for key, ps in by_key.items():
        assert got[key] == fold_partials(ps), key


def test_fold_values_any_order(spark):
    # Fold order comes from the order columns, not from the row order.
    rows = [(3, "k", "!!C"), (1, "k", "!!A"), (2, "k", "!!B")]
    df = spark.createDataFrame(rows, "o long, k string, v string")
    out = fold_values(df, ["k"], [F.col("o")], F.col("o"), F.col("v")).collect()
    assert out[0].profile == "!!A,!!B,!!C"


def test_decisive_actions_stand_for_the_history(spark):
    rnd = random.Random(3)
    rows = [
        (i, f"v{rnd.randrange(6)}", rnd.choice([None, None, f"u{rnd.randrange(9)}"]), "!!" + rnd.choice(["a", "b", "c" * 30, "d" * 9]))
        for i in range(240)
    ]
    schema = "line_id long, app_id string, user_id string, token string"
    state = spark.createDataFrame([], schema)
    for start in range(0, 240, 60):
        # Every batch brings back some lines of the batches before it.
        again = rnd.sample(rows[:start], start // 5)
        batch = spark.createDataFrame(rows[start : start + 60] + again, schema)
        kept = profiles.decisive_actions(state.unionByName(batch), chunk_bits=4).collect()
        assert len(kept) <= 6 * 28
        state = spark.createDataFrame(kept, schema)
        whole = spark.createDataFrame(rows[: start + 60], schema)
        assert rows_of_spark(profiles.build_profiles(state)) == rows_of_spark(profiles.build_profiles(whole))


def test_decisive_actions_read_their_input_once(spark):
    rows = [(1, "v", "u1", "!!P1"), (2, "v", None, "!!P1"), (2, "v", None, "!!P1"), (3, None, "u2", "!!P2"), (4, "w", None, "##C1")]
    actions = spark.createDataFrame(rows, "line_id long, app_id string, user_id string, token string")
    kept = profiles.decisive_actions(actions)
    found = {tuple(r) for r in kept.collect()}
    assert {r for r in found if r[1] is not None} == {rows[0], rows[1], rows[4]}
    profile = profiles.build_profiles(spark.createDataFrame(list(found), actions.schema))
    assert {tuple(r) for r in profile.collect()} == {("v", "u1", "!!P1"), ("w", None, "##C1")}
    plan = kept._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Scan ExistingRDD") == 1


def test_chunk_summaries_leave_carried_values_behind(spark):
    df = spark.createDataFrame([(1, "k", "!!A", None), (2, "k", "!!A", "c")], "line_id long, app_id string, token string, c string")
    parts = (["app_id"], [F.col("line_id")], F.col("line_id"), F.col("token"))
    rows = sequence._in_chunk(sequence._prepare(df, *parts, None, ("c",)), ["app_id"])
    summaries = sequence._chunk_summaries(rows, ["app_id"], False, None, collect=False, carry=("c",))
    assert dict(summaries.dtypes)["_carried"] == "boolean"
    # Both levels of the fold still read the input once.
    fold = sequence.annotate_fold(df, *parts, carry=("c",))
    assert sorted((r.line_id, r.c, r.fresh) for r in fold.withColumnRenamed("_ord", "line_id").collect()) == [(1, None, True), (2, "c", False)]
    final = fold.select("c", "fresh")
    final.collect()
    assert final._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("Scan ExistingRDD") == 1
