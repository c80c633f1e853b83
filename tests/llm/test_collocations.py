"""Collocations against a plain count of every phrase; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from trailfold.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n long, key string, shard int"


def _plain(rows, least, top, inside=80, longest=4):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for _, text, lang in rows:
        lang = lang or "und"
        lower = (text or "").encode().lower().decode()
        for run in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", run)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, found in counts.items():
        listed = [(p, a) for p, a in found.items() if len(p) > 1 and a >= least]
        ranked = []
        for p, a in listed:
            cuts = [(2000000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            within = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if not any(len(q) > len(p) and 100 * b >= inside * a and within(q) for q, b in listed):
                ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def _table(spark, rows):
    return spark.createDataFrame([(*r, None, 1, "k", 9) for r in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(6)
    vocabulary = "KA lo mi re tu é sa ven dor pil".split()
    idioms = ["ka lo mi re", "ven dor", "tu sa\ttu", "x y z", "a a a a a a"]

    def text(size):
        parts = [draw.choice(idioms) if draw.random() < 0.3 else draw.choice(vocabulary) for _ in range(size)]
        return "".join(p + draw.choice([" ", " ", " ", "  ", ", ", ".", "\n", "\x0b", " "]) for p in parts)

    out = [(k, text(draw.choice([2, 40, 300])), draw.choice(["aa", "aa", "aa", "bb", None])) for k in range(60)]
    out += [(100 + k, out[3][1], "aa") for k in range(20)]
    return out + [(200, None, "aa"), (201, "", None), (202, " . ,", "cc"), (203, "x y", "dd"), (203, "x y", "dd"), (None, "ka lo", "aa")]


@pytest.mark.parametrize(("least", "top", "shards"), [(5, 2000, 3), (30, 7, 2), (2, 50, 1)])
def test_equals_a_plain_count(spark, rows, least, top, shards):
    got = collocations.collocations(_table(spark, rows), least=least, top=top, shards=shards)
    assert sorted(map(tuple, got.collect())) == _plain(rows, least, top)


def test_bits_set_by_other_phrases_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(collocations, "BITS", 9)
    got = collocations.collocations(_table(spark, rows), least=8)
    assert sorted(map(tuple, got.collect())) == _plain(rows, 8, 2000)


def test_a_phrase_is_not_named_by_every_partition_that_holds_it(spark, monkeypatch):
    sent, names = spark.sparkContext.accumulator(0), collocations._names

    def counted(*args):
        def run(batches):
            for batch in names(*args)(batches):
                sent.add(sum(phrase != "" for phrase in batch.column(2).to_pylist()))
                yield batch

        return run

    monkeypatch.setattr(collocations, "_names", counted)
    monkeypatch.setattr(collocations, "FIRST_LOOK", 32)
    rows = [(k, "ka lo mi re", "aa") for k in range(640)]
    table = spark.createDataFrame([(*r, None, 1, "k", 9) for r in rows], SCHEMA).repartition(20)
    # One file a task, so that there are as many partitions as in a large table.
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        found = collocations.count_phrases(table, least=30).where("phrase != ''").count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert found == 10
    assert sent.value <= 20 * found


def test_no_rows(spark, rows):
    assert collocations.collocations(_table(spark, rows).limit(0)).collect() == []
