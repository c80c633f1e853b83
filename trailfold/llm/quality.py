"""Text quality by supervised subword embeddings.

Words and character n-grams are hashed into one table of learned vectors, as
are pairs of equal words that stand close together, which mark texts that
repeat themselves. A document is the average of its features' vectors, and a softmax over that
average gives its class ("Bag of Tricks for Efficient Text Classification",
Joulin et al., 2017). Vectors and softmax are trained together by stochastic
gradient descent in numpy on a bounded sample of labelled texts.

Because averaging is linear, the trained vectors reduce to one number per
feature, so scoring a corpus reads a table of 2^18 floats.
"""

from __future__ import annotations

from typing import NamedTuple
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailfold.llm import ngrams
from trailfold.llm.batches import map_columns
from trailfold.llm.samples import labelled_texts

BITS = 18
ORDERS = (2, 3, 4)
DIMENSIONS = 8
#: A word that equals the one so many places before it is a feature of its own.
REPEATS = (1, 2, 3, 4)
EPOCHS = 12
LEARNING_RATE = 1.0
#: Labelled texts of each class that train the model, at most.
MAX_PER_CLASS = 3000


class QualityModel(NamedTuple):
    #: What each feature adds to the log-odds of label 1, before averaging.
    weights: np.ndarray
    bias: float


def _word_buckets(text: str) -> np.ndarray:
    """Buckets of all words, then of all repetitions."""
    words = text.encode("utf-8", "surrogatepass").split()
    hashes = np.fromiter(map(crc32, words), np.uint32, len(words))
    repeats = [np.full((hashes[d:] == hashes[:-d]).sum(), crc32(b"repeated %d" % d), np.uint32) for d in REPEATS]
    return np.concatenate([hashes, *repeats]) >> np.uint32(32 - BITS)


def _features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature buckets of a text and their shares."""
    chars, _ = ngrams.code_points([text])
    parts = [ngrams.hashed_ngrams(chars, order, BITS) for order in ORDERS]
    found, counts = np.unique(np.concatenate([_word_buckets(text), *parts]), return_counts=True)
    return found, (counts / max(1, counts.sum())).astype(np.float32)


def fit(texts: list[str], labels: np.ndarray, share: float, seed: int = 7) -> QualityModel:
    """Train vectors and softmax by gradient descent, one text at a time.

    `share` is how frequent label 1 is where the model will be used; each
    class weighs as much as it does there.
    """
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(1 << BITS, np.float32), 20.0 * float(np.mean(labels) - 0.5) if len(labels) else 0.0)
    draw = np.random.default_rng(seed)
    vectors = draw.normal(0, 1 / DIMENSIONS, (1 << BITS, DIMENSIONS)).astype(np.float32)
    output = np.zeros((DIMENSIONS, 2), np.float32)
    bias = np.zeros(2, np.float32)
    examples = [_features(t) for t in texts]
    weight = np.where(labels == 1, share / labels.mean(), (1 - share) / (1 - labels.mean()))
    steps = EPOCHS * len(examples)
    for done in range(steps):
        if done % len(examples) == 0:
            order = draw.permutation(len(examples))
        k = order[done % len(examples)]
        found, part = examples[k]
        mean = part @ vectors[found]
        logits = mean @ output + bias
        wrong = np.exp(logits - logits.max())
        wrong /= wrong.sum()
        wrong[labels[k]] -= 1
        wrong *= LEARNING_RATE * (1 - done / steps) * weight[k]
        # A feature's share in the average would make its step vanish in long
        # texts; the root keeps frequent features ahead of rare ones.
        vectors[found] -= np.sqrt(part)[:, None] * (output @ wrong)
        output -= np.outer(mean, wrong)
        bias -= wrong
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def score(model: QualityModel, texts: list[str | None]) -> np.ndarray:
    """Probability of label 1 for each text; null counts as empty."""
    out = []
    for part in ngrams.chunks([t or "" for t in texts]):
        own = [t or "" for t in texts[part]]
        chars, bounds = ngrams.code_points(own)
        words = [_word_buckets(t) for t in own]
        total = np.array([model.weights[w].sum(dtype=np.float64) for w in words])
        count = np.array([float(len(w)) for w in words])
        for order in ORDERS:
            total += ngrams.table_sums(model.weights, chars, bounds, order)
            count += np.maximum(0, np.diff(bounds) - order + 1)
        out.append(1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + model.bias, -50, 50))))
    return np.concatenate(out) if out else np.zeros(0)


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality") -> QualityModel:
    """Train on up to MAX_PER_CLASS labelled texts of each class.

    Rows with a null text, id or label teach nothing. With texts of one class
    only, every document is counted to it; with none, scores are 0.5.
    """
    sample, share = labelled_texts(docs, labels, label_col, MAX_PER_CLASS)
    return fit(sample["text"].tolist(), sample["label"].to_numpy(), share)


def quality_scores(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) for every row; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_columns(
        docs.select(F.col(id_col).cast("long"), F.col(text_col)),
        lambda ids, texts: (ids, score(shared.value, texts)),
        {"doc_id": "long", "score": "double"},
    )
