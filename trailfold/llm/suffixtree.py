"""Language-model scores from a probabilistic suffix tree over words.

The tree's states are contexts: the last one, two or three words before the
next one. A context is looked at if it makes up at least a set share of all
tokens, and becomes a state if its next words differ enough from what the next
shorter context predicts, by a likelihood-ratio test ("The Power of Amnesia",
Ron, Singer and Tishby, 1996). A word's probability comes from the longest
state that ends before it. Each state leaves some probability to the next
shorter one, down to single words counted with one added.

All texts are counted, and so is every next word of a context. The share bounds
the contexts, and thus what every task keeps in memory: no more than one over
the share can reach it. Phrases below the share have no bound. They are never
gathered: their occurrences are shuffled by phrase and counted where they meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailfold.llm.batches import ARROW, ddl, record_batch
from trailfold.llm.words import Words, pieces, split_words, word_hash
from trailfold.session import ensure_checkpoint_dir

#: Least share of all tokens that a context makes up.
LEAST_SHARE = 1e-6
#: Words in the longest context.
DEPTH = 3
#: What a state takes from the count of each next word for the shorter context.
DISCOUNT = 0.75
#: What an occurrence is for: to be scored, to be scored and counted, or only to be counted.
SCORED, BOTH, COUNTED = 0, 1, 2
PHRASE = {"phrase": "long", "word": "long", "n": "long"}
#: Follows the last word of each text. No word holds white space.
END = word_hash("\n")


class Tree(NamedTuple):
    """The frequent phrases of the training texts, by length, and what follows them."""

    tokens: int
    distinct: int
    #: Hashes of the frequent words in order; a word's place is its number.
    words: np.ndarray
    #: For each length from 2 on: number of the phrase without its last word, times the number of words, plus the last word.
    phrases: list[np.ndarray]
    #: For each length from 1 on: log10 of the last word's probability after the others.
    chance: list[np.ndarray]
    #: For each length from 1 on: the share that the phrase, as a context, leaves to the next shorter one.
    left: list[np.ndarray]
    #: For each length from 1 on: how often the phrase occurs.
    n: list[np.ndarray]
    #: For each length from 1 on: number of the phrase without its first word.
    suffix: list[np.ndarray]


class Contexts(NamedTuple):
    """A tree's contexts of all lengths in one row of numbers; the last entry stands for none."""

    #: Where the numbers of each length begin, from length 1 on.
    begin: np.ndarray
    length: np.ndarray
    n: np.ndarray
    #: Probability of the last word after the others.
    chance: np.ndarray
    left: np.ndarray
    #: The context without its first word, -1 for single words.
    suffix: np.ndarray


def _contexts(tree: Tree) -> Contexts:
    sizes = [len(x) for x in tree.left]
    begin = np.concatenate([[0], np.cumsum(sizes)])
    whole = lambda parts, none: np.concatenate([*parts[: len(sizes)], [none]])
    return Contexts(
        begin,
        np.append(np.repeat(np.arange(len(sizes)) + 1, sizes), 0),
        whole(tree.n, 1),
        10 ** whole(tree.chance, 0.0),
        whole(tree.left, 1.0),
        whole([np.full(sizes[0], -1), *(a + b for a, b in zip(begin, tree.suffix[1:]))], -1),
    )


def _places(ordered: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted value in an ordered array, -1 where it is missing."""
    if not len(ordered):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return np.where(ordered[at] == wanted, at, -1)


def _tokens(texts: pa.Array) -> Words:
    """The texts' words, each text with END after it."""
    hashes, codes, bounds = split_words(texts)
    codes = np.insert(codes, bounds[1:], len(hashes))
    return Words(np.append(hashes, END), codes, bounds + np.arange(len(bounds)))


def _phrase_numbers(words: np.ndarray, phrases: list[np.ndarray], own: np.ndarray, starts: np.ndarray) -> Iterator[tuple]:
    """For each length: the phrase before each token (a context) and the one that ends with it, by number.

    `own` has the number of each token, -1 for rare words; -1 also stands for
    phrases that are not frequent or would begin in the text before.
    """
    ending = own
    for length in range(len(phrases) + 1):
        before = np.concatenate([[-1], ending[:-1]])
        before[starts] = -1
        some = np.flatnonzero((before >= 0) & (ending >= 0))
        yield before, ending, some
        if length < len(phrases):
            longer = np.full(len(own), -1)
            longer[some] = _places(phrases[length], before[some] * len(words) + own[some])
            ending = longer


def _word_counts(batches):
    for batch in batches:
        for piece in pieces(batch):
            hashes, codes, _ = _tokens(piece.column(0))
            yield record_batch({"word": "long", "n": "long"}, (hashes, np.bincount(codes, minlength=len(hashes))))


def _phrase_counts(shared):
    """Counts of all words that follow the tree's longest contexts.

    `phrase` is the phrase's number; for a rare last word it is -1 less the context's, with the word's hash.
    """

    def run(batches):
        words, phrases = shared.value
        for batch in batches:
            for piece in pieces(batch):
                hashes, codes, bounds = _tokens(piece.column(0))
                own = _places(words, hashes)[codes]
                *_, (before, _, _) = _phrase_numbers(words, phrases, own, bounds[:-1])
                some = before >= 0
                context, code, known = before[some], codes[some], own[some] >= 0
                found, n = np.unique(context[known] * len(words) + own[some][known], return_counts=True)
                yield record_batch(PHRASE, (found, np.zeros(len(found), np.int64), n))
                found, n = np.unique(context[~known] * len(hashes) + code[~known], return_counts=True)
                context, code = np.divmod(found, len(hashes))
                yield record_batch(PHRASE, (-1 - context, hashes[code], n))

    return run


def _next_words(
    key: np.ndarray, n: np.ndarray, size: int, context_n: np.ndarray, parent: np.ndarray, rare_kinds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each phrase's last word, and the share each context leaves to the shorter one.

    `parent` has the probabilities that the shorter contexts give, `rare_kinds`
    the number of different next words that are not among the phrases; the test
    takes these as one. A context that says nothing new follows the shorter one
    entirely: it leaves everything.
    """
    context = key // size
    total = lambda values: np.bincount(context, values, minlength=len(context_n)).astype(float)
    kinds, listed = total(np.ones(len(key))), total(n)
    other, expected = context_n - listed, np.maximum(1 - total(parent), 1e-12)
    gain = total(n * np.log(n / context_n[context] / parent))
    gain += np.where(other > 0, other * np.log(np.maximum(other, 1) / context_n / expected), 0)
    state = (kinds > 0) & (gain > kinds * np.log(context_n) / 2)
    left = np.where(state, DISCOUNT * (kinds + rare_kinds) / context_n, 1.0)
    chance = np.where(state[context], (n - DISCOUNT) / context_n[context] + left[context] * parent, parent)
    return chance, left


def train(texts: DataFrame, text_col: str = "text", least_share: float = LEAST_SHARE, depth: int = DEPTH) -> tuple[Tree, DataFrame]:
    """The suffix tree of all texts, and the places where the texts hold phrases that are too rare for it.

    Contexts grow by a word in each pass over the texts. The rare phrases are
    worked out when texts are scored.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    texts, context = texts.select(text_col), texts.sparkSession.sparkContext
    counts = texts.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    least = max(2, int(np.ceil(least_share * tokens)))
    frequent = counts.where((F.col("n") >= least) | (F.col("word") == END)).toPandas().sort_values("word")
    words, n = frequent["word"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)
    size = max(1, len(words))
    phrases, left, every_n, suffixes = [], [], [n], [np.full(len(n), -1)]
    chance = [(n + 1) / (tokens + distinct + 1)]
    for _ in range(depth):
        shared = context.broadcast((words, phrases))
        found = texts.mapInArrow(_phrase_counts(shared), "phrase long, word long, n long").groupBy("phrase", "word").agg(F.sum("n").alias("n"))
        # Frequent phrases stay; of the others, each context keeps the number.
        phrase = F.col("phrase")
        rest = F.when(phrase < 0, phrase).otherwise(F.expr(f"-1 - phrase div {size}"))
        found = found.groupBy(F.when((phrase >= 0) & (F.col("n") >= least), phrase).otherwise(rest).alias("phrase"))
        found = found.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds")).toPandas().sort_values("phrase")
        shared.destroy()
        key, longer_n, kinds = (found[c].to_numpy(np.int64) for c in ("phrase", "n", "kinds"))
        rare_kinds = np.zeros(len(n), np.int64)
        rare_kinds[-1 - key[key < 0]] = kinds[key < 0]
        key, longer_n = key[key >= 0], longer_n[key >= 0]
        before, last = np.divmod(key, size)
        # The phrase without its first word is frequent too, so it has a number.
        suffix = last if not phrases else _places(phrases[-1], suffixes[-1][before] * size + last)
        probability, rest = _next_words(key, longer_n, size, n, chance[-1][suffix], rare_kinds)
        phrases, chance, left = [*phrases, key], [*chance, probability], [*left, rest]
        every_n, suffixes, n = [*every_n, longer_n], [*suffixes, suffix], longer_n
        if not len(key):
            break
    tree = Tree(tokens, distinct, words, phrases, [np.log10(c) for c in chance], left, every_n, suffixes)
    learned = texts.select(F.lit(None).cast("long"), F.lit(0).cast("long"), F.lit(COUNTED), text_col)
    return tree, _occurrences(learned, context.broadcast(tree)).where("text IS NULL")


def _occurrences(texts: DataFrame, shared) -> DataFrame:
    """A row for each text with the sums over what the tree holds, and one for each token that it does not hold.

    `texts` has an id, a key, the role of the text's tokens and the text.
    A token's row has the longest state before it and the shortest rare phrase
    that ends with it (`tail`): a rare word's hash, made negative, or the number
    of the frequent phrase without the first word, times the number of words, plus that word.
    """

    def run(batches):
        tree = shared.value
        begin = _contexts(tree).begin
        for batch in batches:
            for piece in pieces(batch, text=3):
                hashes, codes, bounds = _tokens(piece.column(3))
                starts, own = bounds[:-1], _places(tree.words, hashes)[codes]
                base = np.where(own >= 0, np.append(tree.chance[0], 0)[own], 0)
                score, context = base, np.full(len(own), -1)
                tail, rare = hashes[codes] | np.iinfo(np.int64).min, own < 0
                steps = list(_phrase_numbers(tree.words, tree.phrases, own, starts))
                for length, ((before, shorter, _), (_, ending, _)) in enumerate(zip(steps, steps[1:])):
                    # Only states need to know the next word; other contexts follow the shorter one.
                    state = np.append(tree.left[length], 1)[before] < 1
                    context = np.where(state, begin[length] + before, context)
                    # Here the phrase turns rare, so all of its longer forms lie in this group.
                    turns = (before >= 0) & (shorter >= 0) & (ending < 0)
                    tail = np.where(turns, (begin[length] + shorter) * len(tree.words) + np.roll(own, length + 1), tail)
                    rare = rare | (state & (ending < 0))
                    score = np.where(ending >= 0, np.append(tree.chance[length + 1], 0)[ending], score)
                at = np.flatnonzero(rare)
                text = np.repeat(np.arange(len(starts)), np.diff(bounds))[at]
                key, role = piece.column(1).to_numpy(), piece.column(2).to_numpy()
                none = np.zeros(len(starts), np.int32)
                sums = lambda values: pa.array(np.add.reduceat(values, starts))
                whole = pa.StructArray.from_arrays(
                    [piece.column(0), pa.array(np.diff(bounds)), sums((own >= 0).astype(np.int64)), sums(base), sums(np.where(rare, 0, score))],
                    names=["doc_id", "tokens", "known", "base", "model"],
                )
                columns = (key, key, none, none), (key[text], tail[at], context[at], role[text])
                for (k, t, *small), last in zip(columns, (whole, pa.nulls(len(at), whole.type))):
                    arrays = [pa.array(k), pa.array(t), *(pa.array(c.astype(np.int32)) for c in small), last]
                    yield pa.RecordBatch.from_arrays(arrays, names=["key", "tail", "context", "role", "text"])

    whole = "struct<doc_id: long, tokens: long, known: long, base: double, model: double>"
    return texts.mapInArrow(run, f"key long, tail long, context int, role int, text {whole}")


def _rare_chances(tree: Tree, contexts: Contexts, tail: np.ndarray, context: np.ndarray, n: np.ndarray) -> tuple:
    """For each token: how often its tail was learned, and its probability. Rows are in the order of their tails."""
    group = np.cumsum(np.diff(tail, prepend=tail[:1]) != 0)
    total = np.bincount(group, n)[group]
    inner = np.where(tail < 0, -1, tail // max(1, len(tree.words)))
    chance = np.where(inner >= 0, contexts.chance[inner], (total + 1) / (tree.tokens + tree.distinct + 1))
    levels = []
    for length in range(len(tree.left), 0, -1):
        here = contexts.length[context] == length
        levels.append(np.where(here, context, -1))
        context = np.where(here, contexts.suffix[context], context)
    for length, at in enumerate(reversed(levels), 1):
        some = np.flatnonzero((at >= 0) & (contexts.length[inner] <= length) & (contexts.left[at] < 1))
        state = at[some]
        _, phrase = np.unique(group[some] * len(contexts.n) + state, return_inverse=True)
        seen = np.bincount(phrase, n[some])[phrase] if len(some) else np.zeros(0)
        chance[some] = np.maximum(seen - DISCOUNT, 0) / contexts.n[state] + contexts.left[state] * chance[some]
    return total, chance


def _rare_scores(shared, columns: dict[str, str]):
    """Scores of the tokens that the tree does not hold, from rows in the order of tails, counted ones first.

    Only the counted rows of one tail are kept from batch to batch, and these
    are fewer than a frequent phrase has. Rows with the sums of texts pass through.
    """

    def run(batches):
        tree = shared.value
        contexts = _contexts(tree)
        kept = None
        for batch in chain(batches, [None]):
            rows = [] if kept is None else [kept]
            if batch is not None:
                whole = batch.filter(batch.column(4).is_valid())
                if whole.num_rows:
                    sums = whole.column(4).flatten()
                    yield pa.RecordBatch.from_arrays([whole.column(0), *sums, pa.array(np.ones(len(whole), np.int64))], names=list(columns))
                rows.append([c.to_numpy() for c in batch.filter(batch.column(4).is_null()).columns[:4]])
            if not rows or not sum(len(r[0]) for r in rows):
                continue
            key, tail, context, role = rows = [np.concatenate(c) for c in zip(*rows)]
            last = np.searchsorted(tail, tail[-1])
            # More counted rows of the last tail may follow unless one without a count has come.
            done = len(key) if batch is None or role[-1] == SCORED else last
            total, chance = _rare_chances(tree, contexts, tail[:done], context[:done], (role[:done] != SCORED).astype(np.int64))
            out = np.flatnonzero(role[:done] != COUNTED)
            word, none = tail[out] < 0, np.zeros(len(out), np.int64)
            base = np.where(word, np.log10((total[out] + 1) / (tree.tokens + tree.distinct + 1)), 0)
            values = key[out], pa.nulls(len(out), pa.int64()), none, word & (total[out] > 0), base, np.log10(chance[out]), none
            yield pa.RecordBatch.from_arrays([pa.array(v).cast(ARROW[kind]) for v, kind in zip(values, columns.values())], names=list(columns))
            role[:done] = np.where(role[:done] == BOTH, COUNTED, role[:done])
            kept = [c[last:][role[last:] != SCORED] for c in rows]

    return run


def text_scores(
    docs: DataFrame, tree: Tree, rare: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text", learned: Column | None = None
) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) for every row.

    Scores are log10 probabilities of the whole text and its end: `base_score`
    from single words, `score` from the tree. n_known counts tokens that occur
    in the training texts. A null text is empty. Repeated rows each have theirs.

    `rare` is what `train` returns beside the tree. If `docs` holds all training
    texts, `learned` can tell which rows they are instead; that spares a pass.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tree)
    role = F.lit(SCORED) if learned is None else F.when(learned, BOTH).otherwise(SCORED)
    rows = _occurrences(docs.select(F.col(id_col).cast("long"), F.xxhash64(id_col, text_col), role, text_col), shared)
    rows = rows if rare is None else rows.unionByName(rare)
    columns = {"key": "long", "doc_id": "long", "tokens": "long", "known": "long", "base": "double", "model": "double", "copies": "long"}
    rows = rows.repartition("tail").sortWithinPartitions("tail", F.desc("role")).mapInArrow(_rare_scores(shared, columns), ddl(columns))
    # Rows with the same id and text fall into one group; each gets its share of the sums.
    each = lambda total: F.sum(total) / F.sum("copies")
    whole = rows.groupBy("key").agg(
        F.max("doc_id").alias("doc_id"),
        each("tokens").cast("long").alias("n_tokens"),
        each("known").cast("long").alias("n_known"),
        each("base").alias("base_score"),
        each("model").alias("score"),
        F.sum("copies").cast("int").alias("copies"),
    )
    return whole.select("doc_id", "n_tokens", "n_known", "base_score", "score", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).drop("col")
