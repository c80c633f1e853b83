"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of labelled texts per language inside Spark and
brings only the finished count matrix (languages x buckets) to one place. Its
log-probabilities are broadcast, and texts are scored in numpy batches.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailfold.llm import ngrams
from trailfold.llm.batches import ddl, map_columns, record_batch

UNKNOWN = "und"
ORDERS = (1, 2, 3)
BITS = 15
#: About as many labelled texts of a language, chosen by a hash of their id, train the model.
MAX_TRAINING_DOCS = 40_000
SMOOTHING = 0.5


class LanguageModel(NamedTuple):
    languages: list[str]
    #: Log-probability of each n-gram bucket (row) in each language (column).
    weights: np.ndarray
    prior: np.ndarray


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _bucket_counts(columns: dict[str, str]):
    """Per partition: how often each language has each n-gram bucket."""

    def run(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                chars, _ = ngrams.code_points([text.lower()])
                own = counts.setdefault(lang, np.zeros(1 << BITS, np.int64))
                for order in ORDERS:
                    own += np.bincount(ngrams.hashed_ngrams(chars, order, BITS), minlength=1 << BITS)
        for lang, own in counts.items():
            some = np.flatnonzero(own)
            yield record_batch(columns, ([lang] * len(some), some, own[some]))

    return run


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit on rows with text and language, a hashed sample of each language that has many.

    The prior follows the counts of all labelled rows.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    totals = {r[0]: r[1] for r in rows.groupBy(lang_col).agg(F.count(F.lit(1))).collect()}
    place = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 40))
    for lang, total in totals.items():
        if total > MAX_TRAINING_DOCS:
            rows = rows.where((F.col(lang_col) != lang) | (place < (MAX_TRAINING_DOCS << 40) // total))
    columns = {"lang": "string", "bucket": "long", "n": "long"}
    counted = (
        rows.select(lang_col, text_col)
        .mapInArrow(_bucket_counts(columns), ddl(columns))
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(totals)
    table = np.zeros((1 << BITS, len(languages)))
    table[counted["bucket"], [languages.index(x) for x in counted["lang"]]] = counted["n"]
    smooth = table + SMOOTHING
    weights = np.log(smooth / smooth.sum(axis=0)) if languages else smooth
    docs = np.array([totals[x] for x in languages], float)
    prior = np.log(docs / docs.sum())
    return LanguageModel(languages, weights.astype(np.float32), prior)


def score(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """The likeliest language, the first by name of equal ones, and its posterior probability for each text."""
    langs, scores = [], []
    for part in ngrams.chunks([t or "" for t in texts]):
        own = [(t or "").lower() for t in texts[part]]
        chars, bounds = ngrams.code_points(own)
        total = np.tile(model.prior, (len(own), 1))
        for order in ORDERS:
            total += ngrams.table_sums(model.weights, chars, bounds, order)
        odds = np.exp(total - total.max(axis=1, keepdims=True))
        best = odds.argmax(axis=1)
        langs += [model.languages[b] for b in best]
        scores += (1 / odds.sum(axis=1)).tolist()
    known = [has_letter(t) for t in texts]
    return (
        [x if k else UNKNOWN for x, k in zip(langs, known, strict=True)],
        [x if k else 0.0 for x, k in zip(scores, known, strict=True)],
    )


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) for every row.

    `und` with score 0 stands for texts that are null or have no letter, and
    for all texts if the model learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def step(ids, texts):
        if not shared.value.languages:
            return ids, [UNKNOWN] * len(ids), [0.0] * len(ids)
        return ids, *score(shared.value, texts)

    columns = {"doc_id": "long", "lang_pred": "string", "score": "double"}
    return map_columns(docs.select(F.col(id_col).cast("long"), F.col(text_col)), step, columns)


def keep_identified(
    docs: DataFrame, model: LanguageModel, languages: list[str] | None = None, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The rows in a wanted language, with the predicted one as their language.

    All languages are wanted if none are given. Texts without a letter have no
    language and are dropped. If the model learned no language, nothing can be
    told about the others: they keep the language they came with, and a choice
    of languages goes by that.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def language(texts: pd.Series, own: pd.Series) -> pd.Series:
        if shared.value.languages:
            own = score(shared.value, texts.tolist())[0]
        return pd.Series([(x or UNKNOWN) if has_letter(t) else None for x, t in zip(own, texts, strict=True)], dtype=object)

    own = F.col(lang_col) if lang_col in docs.columns else F.lit(None).cast("string")
    # The one-element array keeps the prediction from being made once for each use.
    found = docs.select("*", F.explode(F.array(language(F.col(text_col), own))).alias("_language"))
    found = found.where(F.col("_language").isin(languages) if languages is not None else F.col("_language").isNotNull())
    if lang_col in docs.columns:
        kept = F.col("_language") if model.languages else F.col(lang_col)
        found = found.withColumn(lang_col, kept)
    return found.select(*docs.columns)
