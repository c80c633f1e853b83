"""Single-line cases: field count, action choice, keys, tokens and reasons.

All lines below are made up for the test.
"""

from __future__ import annotations

import pytest

from trailfold.operators import parse

# (name, line, expected) where expected is (app_id, user_id, token) for an
# accepted line or the reject reason.
CASES = [
    ("product", "u,c,d1,192.0.2.1,t,x,P1,x,-,-", ("d1", "u@c", "!!P1")),
    ("category", "u,c,d1,-,t,x,-,x,C1,-", ("d1", "u@c", "##C1")),
    ("keyword_trimmed", "u,c,d1,-,t,x,-,x,-, red hat\t", ("d1", "u@c", "@@red hat")),
    ("product_wins", "u,c,d1,-,t,x,P1,x,C1,kw", ("d1", "u@c", "!!P1")),
    ("category_wins", "u,c,d1,-,t,x,-,x,C1,kw", ("d1", "u@c", "##C1")),
    ("product_not_trimmed", "u,c,d1,-,t,x, P1 ,x,-,-", ("d1", "u@c", "!! P1 ")),
    ("left_half_absent", "-,c,d1,-,t,x,P1,x,-,-", ("d1", None, "!!P1")),
    ("right_half_absent", "u,-,d1,-,t,x,P1,x,-,-", ("d1", None, "!!P1")),
    ("both_halves_empty", ",,d1,-,t,x,P1,x,-,-", ("d1", "@", "!!P1")),
    ("dash_is_a_key", "u,c,-,-,t,x,P1,x,-,-", ("-", "u@c", "!!P1")),
    ("key_not_trimmed", "u,c, d1,-,t,x,P1,x,-,-", (" d1", "u@c", "!!P1")),
    ("nbsp_is_a_key", "u,c, ,-,t,x,P1,x,-,-", (" ", "u@c", "!!P1")),
    ("trailing_commas", "u,c,d1,-,t,x,P1,x,-,-,,,", ("d1", "u@c", "!!P1")),
    ("padded_dash_keyword", "u,c,d1,-,t,x,-,x,-,- ", ("d1", "u@c", "@@-")),
    ("wide_space_kept", "u,c,d1,-,t,x,-,x,-,　kw", ("d1", "u@c", "@@　kw")),
    ("carriage_return", "u,c,d1,-,t,x,-,x,-,kw\r", ("d1", "u@c", "@@kw")),
    ("emoji_keyword", "u,c,d1,-,t,x,-,x,-,\U0001f600 hi", ("d1", "u@c", "@@\U0001f600 hi")),
    ("null_line", None, "field_count"),
    ("empty_line", "", "field_count"),
    ("only_commas", ",,,,,,,,,", "field_count"),
    ("nine_fields", "u,c,d1,-,t,x,P1,x,-", "field_count"),
    ("eleven_fields", "u,c,d1,-,t,x,P1,x,-,-,z", "field_count"),
    ("empty_tenth_field", "u,c,d1,-,t,x,P1,x,-,", "field_count"),
    ("quoted_comma", 'u,c,d1,-,t,x,-,x,-,"a,b"', "field_count"),
    ("all_actions_absent", "u,c,d1,-,t,x,-,x,-,-", "no_action"),
    ("no_action_no_key", "u,c,,-,t,x,-,x,-,-", "no_action"),
    ("empty_key", "u,c,,-,t,x,P1,x,-,-", "blank_app_id"),
    ("tab_key", "u,c,\t,-,t,x,P1,x,-,-", "blank_app_id"),
    ("ideographic_space_key", "u,c,　,-,t,x,P1,x,-,-", "blank_app_id"),
    ("empty_product_masks", "u,c,d1,-,t,x,,x,C1,kw", "blank_action"),
    ("blank_category_masks", "u,c,d1,-,t,x,-,x, ,kw", "blank_action"),
    ("space_keyword", "u,c,d1,-,t,x,-,x,-, ", "blank_action"),
    ("wide_space_keyword", "u,c,d1,-,t,x,-,x,-,　", "blank_action"),
    ("control_keyword", "u,c,d1,-,t,x,-,x,-,\u0001", "blank_action"),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [(i, c[1]) for i, c in enumerate(CASES)]
    lines = spark.createDataFrame(rows, "line_id long, line string")
    got = parse.classify_lines(lines).select("line_id", "app_id", "user_id", "token", "reason").collect()
    return {r.line_id: r for r in got}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[0] for c in CASES])
def test_line(classified, i):
    _, _, expected = CASES[i]
    r = classified[i]
    if isinstance(expected, str):
        assert r.reason == expected
    else:
        assert r.reason is None
        assert (r.app_id, r.user_id, r.token) == expected


def test_accepted_plus_rejected_is_input(spark):
    rows = [(i, c[1]) for i, c in enumerate(CASES)] * 2
    lines = spark.createDataFrame(rows, "line_id long, line string")
    acc = parse.drop_unconvertible(lines).count()
    rej = parse.rejected_lines(lines).count()
    assert acc + rej == len(rows)
    assert parse.accepted_events(lines).count() == acc


def test_blank_lines_dropped(spark):
    rows = [(1, None), (2, ""), (3, " \t"), (4, " "), (5, " "), (6, "x"), (7, "　 ")]
    lines = spark.createDataFrame(rows, "line_id long, line string")
    kept = sorted(r.line_id for r in parse.drop_blank_lines(lines).collect())
    assert kept == [4, 5, 6]


def test_split_keeps_fields_verbatim(spark):
    lines = spark.createDataFrame([(1, ",,d1, ip ,t,x,-,x,-,kw\r,,")], "line_id long, line string")
    r = parse.split_fields(lines).collect()[0]
    assert (r.account_left, r.account_right, r.app_id, r.ip, r.keyword) == ("", "", "d1", " ip ", "kw\r")
