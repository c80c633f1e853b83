"""Language-model scores against a plain suffix tree of dictionaries; all texts are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from trailfold.llm import suffixtree

SCHEMA = "doc_id long, text string, word long, n long, score string, text_key string"


def _tokens(text: str | None) -> list[str]:
    return [w.decode() for w in (text or "").encode().lower().split()] + ["\n"]


class PlainTree:
    """Counts every phrase and looks contexts up from the longest to the shortest."""

    def __init__(self, texts, least_share, depth):
        self.counts, self.depth = Counter(), depth
        for t in map(_tokens, texts):
            for size in range(1, depth + 2):
                self.counts.update(tuple(t[i : i + size]) for i in range(len(t) - size + 1))
        words = {p: n for p, n in self.counts.items() if len(p) == 1}
        self.total, self.distinct = sum(words.values()), len(words)
        least = max(2, math.ceil(least_share * self.total))
        self.next = defaultdict(dict)
        for p, n in self.counts.items():
            if len(p) > 1 and self.counts[p[:-1]] >= least:
                self.next[p[:-1]][p[-1]] = n
        self.states = {}
        for context in sorted(self.next, key=len):
            total, every = self.counts[context], self.next[context]
            after = {w: n for w, n in every.items() if n >= least}
            expected = {w: self.chance(w, context[1:]) for w in after}
            other = total - sum(after.values())
            gain = sum(n * math.log(n / total / expected[w]) for w, n in after.items())
            gain += other * math.log(other / total / (1 - sum(expected.values()))) if other else 0
            if gain > len(after) * math.log(total) / 2:
                self.states[context] = suffixtree.DISCOUNT * len(every) / total

    def chance(self, word, context):
        if not context:
            return (self.counts[(word,)] + 1) / (self.total + self.distinct + 1)
        shorter = self.chance(word, context[1:])
        if context not in self.states:
            return shorter
        own = self.next[context].get(word, suffixtree.DISCOUNT)
        return (own - suffixtree.DISCOUNT) / self.counts[context] + self.states[context] * shorter

    def score(self, text):
        t = _tokens(text)
        return sum(math.log10(self.chance(w, tuple(t[max(0, i - self.depth) : i]))) for i, w in enumerate(t))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    draw = random.Random(4)
    follow = {w: draw.sample("ka lo mi re tu sa ven dor".split(), 3) for w in "ka lo mi re tu sa ven dor".split()}

    def walk(size):
        word, out = "ka", []
        for _ in range(size):
            word = draw.choice(follow[word]) if draw.random() < 0.9 else f"x{draw.randint(0, 500)}"
            out.append(word)
            word = word if word in follow else "mi"
        return " ".join(out)

    out = {k: walk(draw.choice([3, 50, 300])) for k in range(80)}
    out |= {100: None, 101: "", 102: " \t\r\n", 103: " KA\x0blo É\x1c é  ", 104: out[5], 105: out[5], 106: walk(30_000)}
    return out


def _table(spark, rows):
    return spark.createDataFrame([(k, t, 1, 2, None, "x") for k, t in rows], SCHEMA).repartition(5)


@pytest.mark.parametrize(("share", "least_gain"), [(1e-6, 0.1), (0.002, 0.05)])
def test_scores_equal_the_plain_tree(spark, texts, share, least_gain, monkeypatch):
    monkeypatch.setattr(suffixtree, "pieces", lambda batch, text=0: (batch.slice(i, 3) for i in range(0, batch.num_rows, 3)))
    learned = {k: t for k, t in texts.items() if k % 5}
    tree, counts = suffixtree.train(_table(spark, learned.items()), least_share=share)
    plain = PlainTree(learned.values(), share, suffixtree.DEPTH)
    assert any(len(s) == 2 for s in plain.states)
    assert (tree.tokens, tree.distinct) == (plain.total, plain.distinct)
    got = {r.doc_id: r for r in suffixtree.text_scores(_table(spark, texts.items()), tree, counts).collect()}
    assert set(got) == set(texts)
    for k, text in texts.items():
        t = _tokens(text)
        assert (got[k].n_tokens, got[k].n_known) == (len(t), sum(plain.counts[(w,)] > 0 for w in t))
        assert got[k].base_score == pytest.approx(sum(math.log10(plain.chance(w, ())) for w in t), rel=1e-9)
        assert got[k].score == pytest.approx(plain.score(text), rel=1e-9)
    held_out = [got[k] for k in texts if not k % 5]
    # Logarithms of probabilities: nearer to zero is likelier.
    assert sum(r.score for r in held_out) > (1 - least_gain) * sum(r.base_score for r in held_out)
    for context in list(plain.states)[:20]:
        every = [w for (w,) in (p for p in plain.counts if len(p) == 1)]
        assert sum(plain.chance(w, context) for w in [*every, "never seen"]) == pytest.approx(1)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, "ka lo"), (1, "ka lo"), (1, "mi mi x"), (None, "ka"), (None, None)]
    tree, counts = suffixtree.train(_table(spark, rows))
    got = suffixtree.text_scores(_table(spark, rows), tree, counts).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == [(0, 1), (0, 2), (1, 3), (1, 3), (1, 4)]
    assert all(r.n_known == r.n_tokens for r in got)
    assert suffixtree.text_scores(_table(spark, rows).limit(0), tree, counts).collect() == []
    tree, counts = suffixtree.train(_table(spark, rows).limit(0))
    got = suffixtree.text_scores(_table(spark, rows), tree, counts).collect()
    assert {(r.n_known, r.base_score, r.score) for r in got} == {(0, 0.0, 0.0)}


def test_rare_next_words_of_a_frequent_context_keep_their_counts(spark):
    rows = [(k, f"ka {'lo' if k < 90 else 'mi' if k < 96 else f'x{k}'}") for k in range(100)]
    tree, rare = suffixtree.train(_table(spark, rows), least_share=0.05)
    new = [(1, "ka mi"), (2, "re mi")]
    got = {r.doc_id: r.score for r in suffixtree.text_scores(_table(spark, new), tree, rare).collect()}
    plain = PlainTree([t for _, t in rows], 0.05, suffixtree.DEPTH)
    assert plain.counts[("ka", "mi")] < 0.05 * plain.total and ("ka",) in plain.states
    assert 10 ** got[1] > 0.05 * plain.chance("ka", ()) * plain.chance("\n", ("ka", "mi"))
    assert got == {k: pytest.approx(plain.score(t), rel=1e-9) for k, t in new}


def test_training_texts_among_the_scored_ones_are_read_once(spark, texts):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        docs = _table(spark, texts.items())
        learned = F.col("doc_id") % 5 != 0
        tree, rare = suffixtree.train(docs.where(learned), least_share=0.002)
        runs = [suffixtree.text_scores(docs, tree, rare), suffixtree.text_scores(docs, tree, learned=learned)]
        one, other = ({r.doc_id: r for r in run.collect()} for run in runs)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    plain = PlainTree([t for k, t in texts.items() if k % 5], 0.002, suffixtree.DEPTH)
    for k, text in texts.items():
        assert one[k].score == pytest.approx(plain.score(text), rel=1e-9)
        assert tuple(one[k]) == pytest.approx(tuple(other[k]), rel=1e-9)
