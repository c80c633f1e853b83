"""Ordered per-visitor folds that stay parallel when one visitor is huge.

A visitor profile is a left fold over the visitor's events in order: a value
equal to the last token of the value before it is skipped ("fresh" values are
the others), and fresh values are appended while the profile built so far is
at most `cap` UTF-16 units long. The straightforward plan, one window
partitioned by visitor, puts every event of a visitor into one task; a crawler
key holding a tenth of all lines would then hold a tenth of the job.

Instead each visitor's ordered events are cut into chunks (a caller-supplied
chunk column that is non-decreasing in the fold order, for example
`line_id >> 20`). The fold runs in two levels:

1. Within each (key, chunk) a window computes the in-chunk predecessor, the
   in-chunk freshness and running weights. Only the chunk's first row has an
   unknown predecessor. Each chunk is summarised by its first and last value,
   its total fresh weight, its last non-blank account and a bounded list of
   its first fresh values.
2. A window over the chunk summaries of a key (one row per chunk, small even
   for hot keys) supplies every chunk's predecessor value and the profile
   length before it, which settles the first row of each chunk and the cap.

Both levels are plain Spark windows and aggregates: no Python, no driver-side
loop, and no group larger than one chunk of one key.

Weights: a value of length n adds n + 1 units (the value and a comma) to the
running sum P, so the profile length is P - 1 and "at most cap long" is
P <= cap + 1, with P = 0 for the empty profile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailfold.functions.strings import blank, last_token, len16

# Lines per chunk of a visitor's arrival-ordered events. Hot visitors are
# split into chunks of at most this many of their events; every visitor adds
# at most one summary row per chunk it appears in.
DEFAULT_CHUNK_BITS = 20

# Chunks of time-ordered events last 256 seconds: a visitor has at most 338 of
# them a day, however many events it sends.
TIME_CHUNK_BITS = 8

# Profile length limit of the nightly job, in UTF-16 units.
DEFAULT_CAP = 100

_ORD = "_ord"
_CHUNK = "_chunk"
_V = "_v"
_U = "_u"
_W = "_w"


def line_chunk(order_col: str = "line_id", bits: int = DEFAULT_CHUNK_BITS) -> Column:
    """Chunk id for a fold ordered by an increasing id column."""
    return F.shiftright(F.col(order_col), bits)


def time_chunk(seconds: Column, bits: int = TIME_CHUNK_BITS) -> Column:
    """Chunk id for a fold ordered by epoch seconds."""
    return F.shiftright(seconds, bits)


def _prepare(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    chunk: Column,
    value: Column,
    user: Column | None,
    carry: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    w = (len16(value) + 1) if weight is None else weight
    cols = [F.col(k) for k in keys]
    # A single order column is sorted as is (prefix sort); several become
    # one struct, compared field by field.
    ordering = order[0] if len(order) == 1 else F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
    cols += [ordering.alias(_ORD), order[0].alias("_o0")]
    cols += [chunk.alias(_CHUNK), value.alias(_V), w.cast("long").alias(_W)]
    if user is not None:
        cols.append(user.alias(_U))
    cols += [F.col(c) for c in carry]
    # Rows without a key or chunk cannot be folded (and a join on them
    # would drop them); filtering here, once, also keeps every later branch
    # over these rows identical so Spark can share their shuffle.
    present = F.col(_CHUNK).isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    return df.select(*cols).where(present)


def _differs(prev: Column, cur: Column) -> Column:
    """Default freshness test: the value differs from the previous value's last token."""
    return cur != last_token(prev)


def _in_chunk(df: DataFrame, keys: Sequence[str], is_new=_differs) -> DataFrame:
    """Level 1: in-chunk predecessor, freshness and running fresh weight."""
    w = Window.partitionBy(*keys, _CHUNK).orderBy(_ORD)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.row_number().over(w) == 1
    prev = F.lag(_V).over(w)
    staged = df.select(
        "*",
        first.alias("_is_first"),
        prev.alias("_prev_in"),
        F.first(_W).over(upto).alias("_first_w"),
    ).withColumn(
        "_fresh_in", F.col("_is_first") | is_new(F.col("_prev_in"), F.col(_V))
    )
    rest_w = F.when(F.col("_fresh_in") & ~F.col("_is_first"), F.col(_W)).otherwise(0)
    return staged.select(
        "*",
        F.coalesce(F.sum(rest_w).over(before), F.lit(0)).alias("_cum_in"),
        F.sum(F.col("_fresh_in").cast("int")).over(upto).alias("_fresh_rank"),
    )


def _chunk_summaries(
    a: DataFrame,
    keys: Sequence[str],
    with_user: bool,
    cap: int | None,
    collect: bool = True,
    min_weight: int = 1,
    user_test=None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Level 1 aggregate: one row per (key, chunk).

    With `collect`, also gathers the first fresh values of the chunk, as many
    as a profile of `cap` units can take.
    """
    is_first = F.col("_is_first")
    fresh_rest = F.col("_fresh_in") & ~is_first
    aggs = [
        F.max(F.when(is_first, F.col(_V))).alias("_first_v"),
        F.max(F.when(is_first, F.col(_W))).alias("_first_w"),
        F.max_by(_V, _ORD).alias("_last_v"),
        F.coalesce(F.sum(F.when(fresh_rest, F.col(_W))), F.lit(0)).cast("long").alias("_rest_w"),
        F.min("_o0").alias("_start"),
    ]
    if carry:
        aggs.append(F.max(F.struct(*carry)).isNotNull().alias("_carried"))
    if collect:
        # Every fresh value adds at least `min_weight` units and a value is
        # appended only while P <= cap + 1, so at most
        # (cap + 1) // min_weight + 1 values are appended in total; one more
        # covers a first row that turns out not to be fresh.
        limit = (cap + 1) // min_weight + 2
        keep = F.col("_fresh_in") & (F.col("_fresh_rank") <= limit)
        flagged = F.struct(
            F.col(_ORD).alias("o"),
            F.col(_V).alias("v"),
            F.col("_cum_in").alias("c"),
            is_first.alias("f"),
        )
        aggs.append(F.array_sort(F.collect_list(F.when(keep, flagged))).alias("_cands"))
    if with_user:
        named = ~blank(F.col(_U)) if user_test is None else user_test(F.col(_U))
        aggs += [
            F.max(F.when(named, F.col(_ORD))).alias("_user_ord"),
            F.max_by(_U, F.when(named, F.col(_ORD))).alias("_user"),
            F.max(F.when(is_first, F.col(_U))).alias("_first_u"),
        ]
    return a.groupBy(*keys, _CHUNK).agg(*aggs)


def _across_chunks(s: DataFrame, keys: Sequence[str], is_new=_differs) -> DataFrame:
    """Level 2: predecessor value and profile weight before every chunk."""
    w = Window.partitionBy(*keys).orderBy(_CHUNK)
    staged = s.select(
        "*",
        F.lag("_last_v").over(w).alias("_prev_last"),
        (F.row_number().over(w) == 1).alias("_key_first"),
    ).withColumn(
        "_first_fresh",
        F.col("_key_first") | is_new(F.col("_prev_last"), F.col("_first_v")),
    )
    chunk_w = F.col("_rest_w") + F.when(F.col("_first_fresh"), F.col("_first_w")).otherwise(0)
    return staged.withColumn("_chunk_w", chunk_w).withColumn(
        "_offset",
        F.coalesce(
            F.sum("_chunk_w").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    )


def _fold_user(keys: Sequence[str]) -> list[Column]:
    """Last non-blank account of a key, else the account of its first row."""
    return [
        F.coalesce(
            F.max_by("_user", "_user_ord"),
            F.min_by("_first_u", _CHUNK),
        ).alias("user_id")
    ]


def fold_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    chunk: Column,
    value: Column,
    user: Column | None = None,
    cap: int | None = DEFAULT_CAP,
    profile_name: str = "profile",
    with_start: bool = False,
    min_weight: int = 1,
    user_test=None,
) -> DataFrame:
    """Fold each key's values, in `order`, into one comma-joined profile.

    A value equal to the last token of the previous value is skipped. With a
    `cap`, a value is appended only while the profile is empty or at most
    `cap` UTF-16 units long; values are never cut. With `user`, the result
    has `user_id`: the last non-blank user in order, else the first row's.

    `chunk` must be non-decreasing along `order` within a key; `order` must
    have no nulls. Output: keys, [user_id], profile, and with `with_start`
    also `start`, the smallest value of the first order column.

    `min_weight` is a lower bound on every value's weight (length + 1); a
    larger bound shrinks the per-chunk candidate lists. `user_test` decides
    which users count as named (default: not blank).
    """
    if cap is None:
        pieces = _whole_chunks(df, keys, order, chunk, value, user, user_test)
        parts = F.array_sort(
            F.collect_list(F.struct(F.col(_CHUNK).alias("c"), F.col("_piece").alias("p")))
        )
        profile = F.array_join(F.flatten(F.transform(parts, lambda x: x["p"])), ",")
    else:
        a = _in_chunk(_prepare(df, keys, order, chunk, value, user), keys)
        summaries = _chunk_summaries(
            a, keys, user is not None, cap, min_weight=min_weight, user_test=user_test
        )
        s = _across_chunks(summaries, keys)
        # P before a candidate: the chunk's offset, plus for later rows the
        # first row's weight (when it is fresh) and the in-chunk running sum.
        limit = cap + 1
        first_fresh, offset = F.col("_first_fresh"), F.col("_offset")
        first_part = F.when(first_fresh, F.col("_first_w")).otherwise(0)
        kept = F.filter(
            F.col("_cands"),
            lambda c: F.when(c["f"], first_fresh & (offset <= limit)).otherwise(
                offset + first_part + c["c"] <= limit
            ),
        )
        pieces = s.select(*keys, _CHUNK, "_start", kept.alias("_piece"), *_user_cols(user))
        nonempty = F.when(F.size("_piece") > 0, F.col("_piece"))
        profile = F.array_join(
            F.transform(F.array_sort(F.flatten(F.collect_list(nonempty))), lambda x: x["v"]), ","
        )
        profile = F.coalesce(profile, F.lit(""))
    aggs = ([] if user is None else _fold_user(keys)) + [profile.alias(profile_name)]
    if with_start:
        aggs.append(F.min("_start").alias("start"))
    return pieces.groupBy(*keys).agg(*aggs)


def _whole_chunks(df, keys, order, chunk, value, user, user_test) -> DataFrame:
    """All fresh values of every (key, chunk), for profiles without a cap.

    Freshness comes from the row-level fold, whose window over a key's chunks
    sees no value lists. Rows are gathered where they already lie.
    """
    account = F.lit(None).cast("string") if user is None else user
    rows = annotate_fold(df.withColumn(_U, account), keys, order, chunk, value, carry=(_U,))
    named = ~blank(F.col(_U)) if user_test is None else user_test(F.col(_U))
    item = F.struct(F.col(_ORD).alias("o"), F.col("value").alias("v"))
    fresh = F.array_sort(F.collect_list(F.when(F.col("fresh"), item)))
    first = F.min(_ORD)
    return rows.groupBy(*keys, _CHUNK).agg(
        F.transform(fresh, lambda x: x["v"]).alias("_piece"),
        (first if len(order) == 1 else first["o0"]).alias("_start"),
        F.max(F.when(named, F.col(_ORD))).alias("_user_ord"),
        F.max_by(_U, F.when(named, F.col(_ORD))).alias("_user"),
        F.min_by(_U, _ORD).alias("_first_u"),
    )


def _user_cols(user: Column | None) -> list[str]:
    return [] if user is None else ["_user", "_user_ord", "_first_u"]


def annotate_fold(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    chunk: Column,
    value: Column,
    carry: Sequence[str] = (),
    weight: Column | None = None,
    is_new=_differs,
) -> DataFrame:
    """Row-level view of the fold: every input row with its place in it.

    Output: keys, `carry` columns, order and chunk, `value`, `prev_value` (the previous row's
    value, null for a key's first row), `fresh` (the row is not skipped as a
    repeat) and `before` (the running weight P of the fresh rows before this
    row, so `fresh & (before <= cap + 1)` marks the values a capped profile
    keeps).
    """
    prepared = _prepare(df, keys, order, chunk, value, None, carry, weight)
    a = _in_chunk(prepared, keys, is_new)
    summaries = _chunk_summaries(a, keys, False, None, collect=False, carry=carry)
    s = _across_chunks(summaries, keys, is_new).select(
        *keys, _CHUNK, "_prev_last", "_first_fresh", "_offset", "_carried"
    )
    # Sort-merge join: the rows are already partitioned and sorted by
    # (key, chunk) from the level-1 window, so only the chunk table moves.
    # The always-true test on `_carried` keeps the carried columns in the
    # summary branch, so both branches read the same shuffled rows and Spark
    # runs that shuffle (and the scan and parse below it) once. Being a flag,
    # it adds next to nothing to the summaries, which are shuffled too.
    j = a.join(s.hint("merge"), on=[*keys, _CHUNK], how="inner").where("_carried")
    first = F.col("_is_first")
    first_part = F.when(F.col("_first_fresh"), F.col("_first_w")).otherwise(0)
    return j.select(
        *keys,
        *carry,
        F.col(_ORD),
        F.col(_CHUNK),
        F.col(_V).alias("value"),
        F.when(first, F.col("_prev_last")).otherwise(F.col("_prev_in")).alias("prev_value"),
        F.when(first, F.col("_first_fresh")).otherwise(F.col("_fresh_in")).alias("fresh"),
        (F.col("_offset") + F.when(first, F.lit(0)).otherwise(first_part + F.col("_cum_in"))).alias(
            "before"
        ),
    )
