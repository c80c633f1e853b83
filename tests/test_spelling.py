"""Keyword corrections against a comparison of all pairs; the keywords are made up for the test."""

from __future__ import annotations

import random

from trailfold.operators import spelling


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_equals_comparing_all_pairs(spark):
    draw = random.Random(2)
    words = ["ab", "cap", "caps", "scarf", "red hat", "winter coat", "é🙂é🙂é🙂", "x" * 900, "mützen", "aaaaaaa"]
    counts = {w: draw.choice([10, 40, 200]) for w in words}
    for _ in range(600):
        word = list(draw.choice(words))
        for _ in range(draw.randint(1, 3)):
            at = draw.randrange(len(word) + 1)
            word[at : at + draw.randint(0, 1)] = draw.choice(["", "a", "é", "x", "🙂"])
        word = "".join(word)
        if word and word.strip() == word:
            counts[word] = counts.get(word, 0) + draw.choice([1, 1, 1, 3])
    tokens = [f"@@{w.title() if k % 2 else w}" for w, n in counts.items() for k in range(n)] + ["!!P1", "##hat"]
    rows = [*enumerate(tokens), (0, tokens[0])]
    wanted = set()
    for word, n in counts.items():
        allowed = 0 if len(word) < 3 else 1 if len(word) <= 5 else 2
        near = [(_distance(word, w), -m, w) for w, m in counts.items() if w != word and m >= 10 * n and abs(len(w) - len(word)) <= 2]
        near = [x for x in near if x[0] <= allowed]
        if near:
            distance, m, correction = min(near)
            wanted.add((word, n, correction, -m, distance))
    got = spelling.keyword_corrections(spark.createDataFrame(rows, "line_id long, token string")).collect()
    assert len(wanted) > 100
    assert len(got) == len(wanted) and {tuple(r) for r in got} == wanted


def test_no_searches(spark):
    assert spelling.keyword_corrections(spark.createDataFrame([(1, "!!P1")], "line_id long, token string")).collect() == []
