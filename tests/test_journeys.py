"""Journeys across chunk borders against plain scans of each visitor; all events are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from trailfold.operators import journeys, trends

SCHEMA = "line_id long, app_id string, user_id string, token string, log_time string"


@pytest.fixture(scope="module")
def rows():
    """Events of 40 visitors and a crawler over two days, some lines delivered twice."""
    draw = random.Random(9)
    tokens = ["!!P1", "!!P2", "##C1", "##C2", "@@red hat", "@@é"]
    out = []
    for k in range(900):
        visitor = "crawler" if draw.random() < 0.3 else f"v{draw.randint(0, 39)}"
        seconds = 20 * 3600 + draw.randint(0, 8 * 3600)  # around midnight
        day, rest = divmod(seconds, 86400)
        time = f"2026-10-0{1 + day} {rest // 3600:02}:{rest // 60 % 60:02}:{rest % 60:02}" if draw.random() < 0.98 else "-"
        account = f"u{draw.randint(0, 2)}@web" if draw.random() < 0.1 else None
        out.append((k * 3, visitor, account, draw.choice(tokens), time))
    return out + out[::50]


def _seconds(time: str) -> int:
    day, clock = time.split(" ")
    h, m, s = map(int, clock.split(":"))
    return int(day[-1]) * 86400 + h * 3600 + m * 60 + s


def _histories(rows):
    out = defaultdict(list)
    for row in sorted(set(rows), key=lambda r: r[0]):
        out[row[1]].append(row)
    return out


def test_funnels_equal_a_scan(spark, rows):
    days = defaultdict(lambda: [set(), set(), set()])
    for visitor, events in _histories([r for r in rows if r[4] != "-"]).items():
        events = sorted((_seconds(r[4]), r[0], r[3][:2], r[4][:10]) for r in events)
        for i, (t, _, kind, day) in enumerate(events):
            if kind == "@@":
                soon = [e for e in events[i + 1 :] if e[0] <= t + 1800]
                opened = next((k for k, e in enumerate(soon) if e[2] == "##"), None)
                viewed = opened is not None and any(e[2] == "!!" for e in soon[opened:])
                for step, reached in enumerate((True, opened is not None, viewed)):
                    days[day][step] |= {visitor} if reached else set()
    got = journeys.event_funnels(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {str(r[0]): list(r[1:]) for r in got} == {d: [len(x) for x in steps] for d, steps in days.items()}
    assert len(got) == 2


@pytest.mark.parametrize("bits", [4, 20])
def test_accounts_equal_a_scan(spark, rows, bits):
    wanted = set()
    for visitor, events in _histories(rows).items():
        for i, (line, _, own, _, _) in enumerate(events):
            earlier = next((r[2] for r in reversed(events[:i]) if r[2]), None)
            later = next((r[2] for r in events[i + 1 :] if r[2]), None)
            basis = "own" if own else "earlier" if earlier else "later" if later else "none"
            wanted.add((line, visitor, own or earlier or later, basis))
    got = [tuple(r) for r in journeys.account_at_event(spark.createDataFrame(rows, SCHEMA), bits).collect()]
    assert len(got) == len(wanted) and set(got) == wanted


@pytest.mark.parametrize(("share", "bits"), [(0.2, 4), (0.5, 20)])
def test_paths_equal_a_search(spark, rows, share, bits):
    histories = {}
    for visitor, events in _histories(rows).items():
        tokens = [r[3] for r in events]
        histories[visitor] = [t for i, t in enumerate(tokens) if not i or t != tokens[i - 1]]

    def follows(path, history):
        places = iter(history)
        return all(token in places for token in path)

    every, wanted, paths = sorted({r[3] for r in rows}), Counter(), [()]
    while paths:
        found = {(*p, t): sum(follows((*p, t), h) for h in histories.values()) for p in paths for t in every}
        paths = [p for p, n in found.items() if n >= share * len(histories)]
        wanted.update({(",".join(p), len(p), found[p]): 1 for p in paths if len(p) > 1})
    got = journeys.frequent_paths(spark.createDataFrame(rows, SCHEMA), share, bits).collect()
    assert max(r.tokens for r in got) > 2
    assert Counter(map(tuple, got)) == wanted


def test_paths_look_up_only_tokens_that_come_again(spark, rows, monkeypatch):
    looked_up, search = [], journeys._next_places

    def watched(wanted, places):
        looked_up.append({(r.app_id, r.token) for r in places.collect()})
        return search(wanted, places)

    monkeypatch.setattr(journeys, "_next_places", watched)
    # "!!P9" comes again and again, but too few visitors have it.
    rows = [*rows, *((3000 + k, "crawler", None, ("!!P9", "##C9")[k % 2], "-") for k in range(40))]
    plain = journeys.frequent_paths(spark.createDataFrame(rows, SCHEMA), 0.8).collect()
    tokens = defaultdict(list)
    for visitor, events in _histories(rows).items():
        for before, event in zip([None, *events], events):
            if not before or before[3] != event[3]:
                tokens[visitor, event[3]].append(event[0])
    again = {key for key, places in tokens.items() if len(places) > 1 and key[1] not in ("!!P9", "##C9")}
    assert looked_up and all(seen == again for seen in looked_up)
    # Rows without a visitor or, at the end of a history, without a token add nothing.
    odd = [(9000, None, None, "!!P1", "-"), (9001, "crawler", None, None, "-"), (9001, "crawler", None, None, "-")]
    assert Counter(journeys.frequent_paths(spark.createDataFrame(rows + odd, SCHEMA), 0.8).collect()) == Counter(plain)


def test_no_events(spark, rows):
    none = spark.createDataFrame([], SCHEMA + ", f8 string")
    for report in (journeys.event_funnels, journeys.account_at_event, journeys.frequent_paths, trends.traffic_anomalies):
        assert report(none).collect() == []
    assert trends.fading_interests(none, "2026-10-15 00:00:00 UTC").collect() == []


def test_interest_halves_and_adds_up(spark):
    rows = [(1, "v", None, "!!P1", "2026-10-01 00:00:00", "C1"), (2, "v", None, "##C1", "2026-10-08 00:00:00", "C1")]
    rows += [(3, "v", None, "##C1", "2026-10-15 00:00:00", "C1"), (4, "v", None, "!!P1", "2026-10-08 00:00:00", "-")]
    got = trends.fading_interests(spark.createDataFrame(rows, SCHEMA + ", f8 string"), "2026-10-15 00:00:00 UTC").collect()
    assert [tuple(r) for r in got] == [("v", "C1", 2, 0.75)]


def test_an_outage_and_a_spike_stand_out(spark):
    rows = []
    for day in range(5, 10):  # Monday to Friday
        for hour in range(24):
            n = {(7, 3): 0, (8, 4): 90}.get((day, hour), 20 + day % 3)
            rows += [(len(rows) + k, "v", None, "!!P1", f"2026-10-{day:02} {hour:02}:00:{k % 60:02}") for k in range(n)]
    got = trends.traffic_anomalies(spark.createDataFrame(rows, SCHEMA)).where("unusual").collect()
    assert sorted((r.event_hour.day, r.event_hour.hour, r.events) for r in got) == [(7, 3, 0), (8, 4, 90)]
