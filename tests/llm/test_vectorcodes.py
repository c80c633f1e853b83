"""Vector codes against plain Python integers; all vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from trailfold.llm import vectorcodes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string, part long, of int"


def _brute(rows, parts=16, entries=64, rounds=2):
    """(id, code, error, label error) and codebooks, with Python's own integers."""
    fine = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    fine.sort(key=lambda r: r[0])
    size = len(fine[0][1]) // parts
    cut = [[[math.floor(256 * x) for x in v[p * size : (p + 1) * size]] for p in range(parts)] for _, v, _ in fine]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def assign(part, book):
        gaps = [sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)) for entry in book]
        return gaps.index(min(gaps)), min(gaps)

    for _ in range(rounds):
        for p in range(parts):
            near = [assign(c[p], books[p])[0] for c in cut]
            for e in range(len(books[p])):
                own = [c[p] for c, n in zip(cut, near, strict=True) if n == e]
                if own:
                    books[p][e] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    final = [[assign(c[p], books[p]) for p in range(parts)] for c in cut]
    errors = [sum(e for _, e in f) for f in final]
    by_label = {}
    for (_, _, label), e in zip(fine, errors, strict=True):
        by_label[label] = by_label.get(label, 0) + e
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {
        (i, "".join(f"{n:02x}" for n, _ in f), e, by_label[label], digest)
        for (i, _, label), f, e in zip(fine, final, errors, strict=True)
    }


def _table(spark, rows):
    return spark.createDataFrame([(*r, None, None, 1, 2) for r in rows], SCHEMA).repartition(5)


def _vectors(draw: random.Random, n: int, dims: int = 32):
    return [(3 * k, np.float32([draw.gauss(0, 0.2) for _ in range(dims)]).tolist(), draw.choice([1, 2, None])) for k in range(n)]


def test_codes_equal_plain_integers(spark):
    draw = random.Random(1)
    rows = _vectors(draw, 300)
    rows[5] = (15, None, 1)
    rows[6] = (18, [None, *rows[6][1][1:]], 1)
    rows[7] = (21, [float("nan"), *rows[7][1][1:]], None)
    rows[8] = (24, [float("-inf"), *rows[8][1][1:]], None)
    rows += [(2000 + k, rows[0][1], 4) for k in range(50)]  # copies
    rows += [(3000, [1000.0] * 32, 4), (3001, [-70000.5] * 32, None)]  # two limbs
    got = {tuple(r) for r in vectorcodes.compress(_table(spark, rows)).collect()}
    assert got == _brute(rows)


def test_few_and_no_vectors(spark):
    few = _vectors(random.Random(2), 3)
    assert {tuple(r) for r in vectorcodes.compress(_table(spark, few)).collect()} == _brute(few)
    assert vectorcodes.compress(_table(spark, [(1, None, 1), (2, [], 1)])).collect() == []
    assert vectorcodes.compress(_table(spark, few).limit(0)).collect() == []


def test_odd_lengths_repeats_and_huge_components(spark):
    rows = [(1, [0.5] * 20, 1), (1, [0.25] * 20, 1), (2, [3e38] * 20, 1), (3, [0.5] * 16, 1)]
    got = vectorcodes.compress(_table(spark, rows)).collect()
    assert sorted(r.vec_id for r in got) == [1, 1, 2]  # the vector of another length is left out
    assert [r.error for r in got] == [0, 0, 0]


def test_products_are_exact_up_to_64_bits():
    draw = np.random.default_rng(3)
    for bits in (5, 24, 25, 26, 29):
        a, b = (draw.integers(-(1 << bits), 1 << bits, (n, 7)) for n in (40, 9))
        a[0], b[0] = 1 << bits, -(1 << bits)
        exact = [[sum(x * y for x, y in zip(r, s, strict=True)) for s in b.tolist()] for r in a.tolist()]
        assert vectorcodes.exact_products(a, b).tolist() == exact
