"""Toxic spans and document scores from a linear-chain conditional random field.

The field labels every word as clean or toxic. Its features are the word and
its stem (the first letters); its transitions let toxic words support their
neighbours. Training words are labelled from document labels: in toxic
documents, words and stems that far more of these documents hold than of the
clean ones, and not by chance, are toxic. Forward and
backward messages give each word's marginal probability, the marginals give
the offending spans, and a logistic curve fitted on documents that the field
did not see turns a document's marginals into its score.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailfold.llm.batches import map_columns
from trailfold.llm.samples import labelled_texts

WORD = re.compile(r"[^\W\d_]+")
STEM = 5
#: Labelled texts of each class that train the model, at most.
MAX_PER_CLASS = 2500
#: A word or stem counts as toxic from so many times the clean documents' rate
#: on, if the log-likelihood ratio of the two rates is so large.
LEAST_RATIO, LEAST_EVIDENCE = 5.0, 15.0
ROUNDS = 40
#: Messages along the chain are passed on until none changes by more than this share.
SETTLED = 1e-10
SPAN_MARGINAL = 0.5
#: A missed toxic text weighs as much as so many clean ones called toxic.
MISS_COST = 3.0


class ToxicityModel(NamedTuple):
    words: dict[str, float]
    stems: dict[str, float]
    bias: float
    #: Log-potentials of going from state i (row) to state j: 0 clean, 1 toxic.
    moves: np.ndarray
    #: Score from a document's evidence: intercept, evidence, log of its words.
    curve: np.ndarray

    def potential(self, word: str) -> float:
        return self.bias + self.words.get(word, 0.0) + self.stems.get(word[:STEM], 0.0)


def messages(
    potentials: np.ndarray,
    begins: np.ndarray,
    moves: np.ndarray,
    start: tuple[np.ndarray, np.ndarray] | None = None,
    settled: float = SETTLED,
) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward odds of the toxic state at every word.

    All documents lie in one array; `begins` marks their first words. Each
    step passes every message one word on, until the messages stand still.
    They are exact then: only exact messages reproduce themselves. Messages
    fade with distance, so that takes few steps, and never more than the
    longest document has words; messages of a similar field as `start` save
    some of them.
    """
    (t00, t01), (t10, t11) = np.exp(moves)
    own = np.exp(np.clip(potentials, -30, 30))
    ends = np.r_[begins[1:], True] if len(begins) else begins
    forward, backward = start or (own, np.ones(len(own)))
    moving = len(own) > 0
    while moving:
        before = np.r_[1.0, forward[:-1]]
        ahead = own * np.where(begins, 1.0, (t01 + t11 * before) / (t00 + t10 * before))
        after = np.r_[(own * backward)[1:], 1.0]
        back = np.where(ends, 1.0, (t10 + t11 * after) / (t00 + t01 * after))
        moving = max(np.abs(ahead / forward - 1).max(), np.abs(back / backward - 1).max()) > settled
        forward, backward = ahead, back
    return forward, backward


def marginals(potentials: np.ndarray, begins: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Probability that each word is toxic, given its whole document."""
    forward, backward = messages(potentials, begins, moves)
    odds = forward * backward
    return odds / (1 + odds)


def _move_shares(forward, backward, own, begins, moves) -> np.ndarray:
    """Expected number of each transition."""
    (t00, t01), (t10, t11) = np.exp(moves)
    inner = ~begins[1:]
    left, right = forward[:-1][inner], (own * backward)[1:][inner]
    total = t00 + t01 * right + t10 * left + t11 * left * right
    up, down = (t01 * right / total).sum(), (t10 * left / total).sum()
    return np.array([[(t00 / total).sum(), up], [down, (t11 * left * right / total).sum()]])


def toxic_terms(docs: list[set[str]], labels: np.ndarray) -> set[str]:
    """Terms that mark toxic documents, each document given as the set of its terms."""
    seen = [Counter(t for d, y in zip(docs, labels, strict=True) if y == v for t in d) for v in (0, 1)]
    clean, toxic = (max(1, int((labels == v).sum())) for v in (0, 1))
    found = set()
    for term, n in seen[1].items():
        other = seen[0][term]
        if n / toxic >= LEAST_RATIO * other / clean:
            mean = (n + other) / (clean + toxic)
            evidence = 2 * n * np.log(n / (toxic * mean))
            if other:
                evidence += 2 * other * np.log(other / (clean * mean))
            if evidence >= LEAST_EVIDENCE:
                found.add(term)
    return found


def _fit_field(docs: list[list[str]], labels: np.ndarray) -> tuple[dict, dict, float, np.ndarray]:
    """Weights of the field, by gradient ascent on the labelled words' likelihood."""
    words = toxic_terms([set(d) for d in docs], labels)
    stems = toxic_terms([{w[:STEM] for w in d} for d in docs], labels)
    flat = [w for d in docs for w in d]
    begins = np.zeros(len(flat), bool)
    begins[np.cumsum([0, *map(len, docs[:-1])])] = True
    truth = np.array([y == 1 and (w in words or w[:STEM] in stems) for d, y in zip(docs, labels, strict=True) for w in d])
    # Only toxic words and stems carry weights; all others share the bias.
    vocabulary = [{t: k + 1 for k, t in enumerate(sorted(terms))} for terms in (words, stems)]
    ids = [np.array([vocabulary[0].get(w, 0) for w in flat]), np.array([vocabulary[1].get(w[:STEM], 0) for w in flat])]
    weights = [np.zeros(len(v) + 1) for v in vocabulary]
    squares = [np.full(len(v) + 1, 1e-6) for v in vocabulary]
    bias, bias_square, moves, move_square = -3.0, 1e-6, np.zeros((2, 2)), np.full((2, 2), 1e-6)
    inner = ~begins[1:]
    seen_moves = np.array([[np.sum((truth[:-1] == i) & (truth[1:] == j) & inner) for j in (0, 1)] for i in (0, 1)])
    passed = None
    for _ in range(ROUNDS):
        potentials = bias + weights[0][ids[0]] + weights[1][ids[1]]
        passed = forward, backward = messages(potentials, begins, moves, passed, settled=1e-4)
        odds = forward * backward
        wrong = truth - odds / (1 + odds)
        for k in (0, 1):
            slope = np.bincount(ids[k], weights=wrong, minlength=len(weights[k])) - 0.5 * weights[k]
            slope[0] = 0
            squares[k] += slope**2
            weights[k] += slope / np.sqrt(squares[k])
        bias_square += wrong.sum() ** 2
        bias += wrong.sum() / np.sqrt(bias_square)
        own = np.exp(np.clip(potentials, -30, 30))
        slope = seen_moves - _move_shares(forward, backward, own, begins, moves) - moves
        move_square += slope**2
        moves = np.clip(moves + 0.3 * slope / np.sqrt(move_square), -1.5, 1.5)
    named = [{w: float(weights[k][i]) for w, i in vocabulary[k].items()} for k in (0, 1)]
    return named[0], named[1], float(bias), moves


def _evidence(p: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Per document: minus the log-probability that all of its words are clean."""
    return np.add.reduceat(-np.log1p(-np.minimum(p, 1 - 1e-6)), np.flatnonzero(begins))


def _fit_curve(evidence: np.ndarray, lengths: np.ndarray, labels: np.ndarray, share: float) -> np.ndarray:
    """Logistic regression by Newton's method, with classes as frequent as in use and misses costlier."""
    x = np.stack([np.ones(len(labels)), np.log1p(evidence), np.log1p(lengths)], axis=1)
    mean = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
    weight = np.where(labels == 1, MISS_COST * share / mean, (1 - share) / (1 - mean))
    curve, ridge = np.zeros(3), np.diag([1e-3, 1e-3, 1.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (weight * (labels - p)) - ridge @ curve
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge
        step = np.linalg.solve(bend, slope)
        curve += step * min(1.0, 4 / np.abs(step).max())
    return curve


def words_of(text: str | None) -> list[str]:
    return [w.lower() for w in WORD.findall(text or "")]


def fit(texts: list[str], labels: np.ndarray, share: float) -> ToxicityModel:
    """Train on labelled texts: the field on two thirds of them, the curve on the rest."""
    nothing = ToxicityModel({}, {}, -10.0, np.zeros((2, 2)), np.array([-5.0, 1.0, 0.0]))
    docs = [words_of(t) for t in texts]
    some = np.array([k for k, d in enumerate(docs) if d], int)
    docs, labels = [docs[k] for k in some], labels[some]
    held = np.arange(len(docs)) % 3 == 0
    field = [k for k in range(len(docs)) if not held[k]]
    if len(set(labels[held].tolist())) < 2 or len(set(labels[field].tolist())) < 2:
        return nothing
    model = nothing._replace(**dict(zip(("words", "stems", "bias", "moves"), _fit_field([docs[k] for k in field], labels[field]), strict=True)))
    own = [docs[k] for k in np.flatnonzero(held)]
    evidence = _evidence(*tag(model, Potentials(model), own))
    return model._replace(curve=_fit_curve(evidence, np.array([len(d) for d in own]), labels[held], share))


class Potentials(dict):
    """Potentials of words met so far, up to a bounded number."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        value = self.model.potential(word)
        if len(self) < 500_000:
            self[word] = value
        return value


def tag(model: ToxicityModel, potentials: Potentials, docs: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of all words of non-empty documents, and where documents begin."""
    values = np.array([potentials[w] for d in docs for w in d])
    begins = np.zeros(len(values), bool)
    begins[np.cumsum([0, *map(len, docs[:-1])])] = True
    return marginals(values, begins, model.moves), begins


def _scores(model: ToxicityModel, evidence: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    x = model.curve[0] + model.curve[1] * np.log1p(evidence) + model.curve[2] * np.log1p(lengths)
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def score(model: ToxicityModel, potentials: Potentials, texts: list[str | None]) -> tuple[list[float], list[list[int]]]:
    """Score of each text, and its toxic spans as flattened code point ranges."""
    docs = [words_of(t) for t in texts]
    scores = _scores(model, np.zeros(len(docs)), np.zeros(len(docs)))
    spans: list[list[int]] = [[] for _ in docs]
    some = [k for k, d in enumerate(docs) if d]
    if some:
        p, begins = tag(model, potentials, [docs[k] for k in some])
        scores[some] = _scores(model, _evidence(p, begins), np.array([len(docs[k]) for k in some]))
        starts = np.flatnonzero(begins)
        toxic = np.flatnonzero(p >= SPAN_MARGINAL)
        for j in np.unique(np.searchsorted(starts, toxic, side="right") - 1):
            end = starts[j + 1] if j + 1 < len(starts) else len(p)
            flagged = p[starts[j] : end] >= SPAN_MARGINAL
            places = [m.span() for m in WORD.finditer(texts[some[j]])]
            spans[some[j]] = [x for k in np.flatnonzero(flagged) for x in places[k]]
    return scores.tolist(), spans


def train(docs: DataFrame, labels: DataFrame, label_col: str = "toxic") -> ToxicityModel:
    """Train on up to MAX_PER_CLASS labelled texts of each class.

    Rows with a null text, id or label teach nothing. Without texts of both
    classes, every document gets the same low score.
    """
    sample, share = labelled_texts(docs, labels, label_col, MAX_PER_CLASS)
    return fit(sample["text"].tolist(), sample["label"].to_numpy(), share)


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score, toxic_spans) for every row; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    met: list[Potentials] = []

    def step(ids, texts):
        if not met:
            met.append(Potentials(shared.value))
        return ids, *score(shared.value, met[0], texts)

    columns = {"doc_id": "long", "score": "double", "toxic_spans": "array<int>"}
    return map_columns(docs.select(F.col(id_col).cast("long"), F.col(text_col)), step, columns)
