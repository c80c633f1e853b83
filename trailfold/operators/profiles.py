"""Per-visitor profiles from accepted actions.

Accepted actions are rows (line_id, app_id, user_id, token). A visitor's
actions fold in line_id (arrival) order: a token equal to the visitor's
previous token is a repeat and is skipped, the other tokens are appended
while the profile is at most 100 UTF-16 units long (the soft cap), and the
visitor's account is the last non-null account seen, repeats and capped
events included. Rows delivered twice are identical and fold as repeats.

All folds go through `trailfold.operators.sequence`, which splits hot
visitors into chunks so no single task holds a whole crawler's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailfold.functions.strings import last_token as last_token_of
from trailfold.functions.strings import len16 as len16_of
from trailfold.functions.strings import token_kind, token_value
from trailfold.operators.sequence import (
    DEFAULT_CAP,
    DEFAULT_CHUNK_BITS,
    annotate_fold,
    fold_values,
    line_chunk,
    time_chunk,
)

# Order value that sorts after every event time (in epoch seconds).
_AFTER_ALL_TIMES = 1 << 40
# Order value that sorts after every stored row id.
_LAST_ROW = (1 << 63) - 1


def _arrival(bits: int) -> tuple[list[Column], Column]:
    return [F.col("line_id")], line_chunk("line_id", bits)


def event_time_order(bits: int = DEFAULT_CHUNK_BITS) -> tuple[list[Column], Column]:
    """Fold order by event time, ties by line_id; untimed events last by line_id.

    Requires columns event_time and line_id. Chunks are a few minutes long for
    timed events and line_id ranges for untimed ones, so a key's chunks follow
    the fold order.
    """
    secs = F.unix_seconds(F.col("event_time"))
    order = [F.coalesce(secs, F.lit(_AFTER_ALL_TIMES)), F.col("line_id")]
    chunk = F.when(
        secs.isNull(), F.lit(_AFTER_ALL_TIMES) + F.shiftright(F.col("line_id"), bits)
    ).otherwise(time_chunk(secs))
    return order, chunk


def annotate_actions(
    actions: DataFrame,
    order: tuple[list[Column], Column] | None = None,
    carry: tuple[str, ...] = ("line_id",),
    chunk_bits: int = DEFAULT_CHUNK_BITS,
) -> DataFrame:
    """Actions with their fold state: prev_value, fresh and before (see sequence)."""
    ordering, chunk = order or _arrival(chunk_bits)
    return annotate_fold(
        actions, ["app_id"], ordering, chunk, F.col("token"), carry=carry
    ).withColumnRenamed("value", "token")


def collapse_repeats(actions: DataFrame, chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    """Actions whose token differs from the visitor's previous token."""
    return (
        annotate_actions(actions, chunk_bits=chunk_bits)
        .where("fresh")
        .select("line_id", "app_id", "token")
    )


def cap_profile(
    actions: DataFrame, cap: int = DEFAULT_CAP, chunk_bits: int = DEFAULT_CHUNK_BITS
) -> DataFrame:
    """The actions whose tokens make up each visitor's capped profile."""
    return (
        annotate_actions(actions, chunk_bits=chunk_bits)
        .where(F.col("fresh") & (F.col("before") <= cap + 1))
        .select("line_id", "app_id", "token")
    )


def decisive_actions(
    actions: DataFrame, cap: int = DEFAULT_CAP, chunk_bits: int = DEFAULT_CHUNK_BITS
) -> DataFrame:
    """The few actions that settle each visitor's profile, now and later.

    These are the actions in the capped profile, the latest action and the
    latest one with an account: at most 28 for a cap of 100, since a token takes
    four units or more. Folded together with later actions they give the same
    profile as the whole history does, and copies of earlier lines change
    nothing. So they can stand for the history between runs.
    """
    action = F.struct("line_id", "app_id", "user_id", "token")
    # Both parts below read these rows as they are dealt out here, so the input is read only once.
    actions = actions.select("line_id", "app_id", "user_id", "token", line_chunk("line_id", chunk_bits).alias("chunk"))
    actions = actions.where(F.col("app_id").isNotNull() & F.col("chunk").isNotNull()).repartition("app_id", "chunk")
    kept = annotate_actions(actions, ([F.col("line_id")], F.col("chunk")), carry=("line_id", "user_id")).where(
        F.col("fresh") & (F.col("before") <= cap + 1)
    )
    latest = actions.groupBy("app_id").agg(
        F.array(F.max(action), F.max(F.when(F.col("user_id").isNotNull(), action))).alias("latest")
    )
    latest = latest.select(F.explode("latest").alias("a")).where(F.col("a").isNotNull()).select("a.*")
    return kept.select("line_id", "app_id", "user_id", "token").unionByName(latest).distinct()


def concat_tokens(actions: DataFrame, chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    """Every token of each visitor in line_id order, comma-joined, no collapsing.

    Tokens are first gathered per (visitor, chunk) and then the chunk lists
    are joined in chunk order, so a hot visitor is gathered by many tasks.
    """
    chunk = line_chunk("line_id", chunk_bits)
    per_chunk = (
        actions.select("app_id", chunk.alias("_chunk"), "line_id", "token")
        .groupBy("app_id", "_chunk")
        .agg(
            F.transform(
                F.array_sort(F.collect_list(F.struct("line_id", "token"))), lambda x: x["token"]
            ).alias("_tokens")
        )
    )
    parts = F.array_sort(F.collect_list(F.struct(F.col("_chunk").alias("c"), F.col("_tokens").alias("t"))))
    return per_chunk.groupBy("app_id").agg(
        F.array_join(F.flatten(F.transform(parts, lambda x: x["t"])), ",").alias("profile")
    )


def last_user_id(actions: DataFrame) -> DataFrame:
    """Per visitor, the account of its latest action that has one (else null)."""
    return actions.groupBy("app_id").agg(
        F.max_by("user_id", F.when(F.col("user_id").isNotNull(), F.col("line_id"))).alias("user_id")
    )


def group_by_app_id(actions: DataFrame) -> DataFrame:
    """Each visitor key with at least one accepted action."""
    return actions.select("app_id").distinct()


def build_profiles(
    actions: DataFrame,
    cap: int | None = DEFAULT_CAP,
    order: tuple[list[Column], Column] | None = None,
    keys: tuple[str, ...] = ("app_id",),
    chunk_bits: int = DEFAULT_CHUNK_BITS,
    with_start: bool = False,
) -> DataFrame:
    """Fold actions into profiles (keys, user_id, profile).

    `cap=None` keeps every non-repeated token. `order` swaps arrival order for
    another fold order, such as `event_time_order()`. `keys` may add columns
    to the visitor key, for example the source file for per-file partials;
    `with_start` adds `start`, the first line_id of each profile.
    """
    ordering, chunk = order or _arrival(chunk_bits)
    return fold_values(
        actions,
        list(keys),
        ordering,
        chunk,
        F.col("token"),
        user=F.col("user_id"),
        cap=cap,
        with_start=with_start,
        # A token is a two-character marker, at least one character and a
        # comma; accepted actions carry null rather than blank accounts.
        min_weight=4,
        user_test=lambda u: u.isNotNull(),
    )


def merge_profiles(
    partials: DataFrame,
    order_col: str = "row_id",
    cap: int | None = DEFAULT_CAP,
    chunk_bits: int = DEFAULT_CHUNK_BITS,
) -> DataFrame:
    """Merge each visitor's partial profiles, in `order_col` order, into one.

    The first partial starts the result; a later partial replaces the account
    when its own is not blank, is skipped when its whole profile equals the
    last token so far, and is otherwise appended whole while the result is at
    most `cap` units long. Output: app_id, user_id, profile.
    """
    return fold_values(
        partials,
        ["app_id"],
        [F.col(order_col)],
        F.shiftright(F.col(order_col), chunk_bits),
        F.col("profile"),
        user=F.col("user_id"),
        cap=cap,
    )


def profile_table(profiles: DataFrame) -> DataFrame:
    """The fixed output schema of the profile table: app_id, user_id, profile."""
    return profiles.select(
        F.col("app_id").cast("string"),
        F.col("user_id").cast("string"),
        F.col("profile").cast("string"),
    )


def last_token(profiles: DataFrame) -> DataFrame:
    return profiles.select("app_id", last_token_of(F.col("profile")).alias("token"))


def profile_tokens(profiles: DataFrame) -> DataFrame:
    """One row per token of each profile, with 1-based position and kind."""
    exploded = profiles.select(
        "app_id", F.posexplode(F.split(F.col("profile"), ",", -1)).alias("pos", "token")
    )
    return exploded.select(
        "app_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        token_kind(F.col("token")).alias("kind"),
        token_value(F.col("token")).alias("value"),
    )


def merge_file_partials(
    actions: DataFrame, cap: int = DEFAULT_CAP, chunk_bits: int = DEFAULT_CHUNK_BITS
) -> DataFrame:
    """Capped profiles per (source_file, visitor), merged in arrival order.

    Each file's partial is ordered by its first line_id. This mirrors loading
    each day's files separately and merging the results; at a file seam the
    outcome can differ from folding all lines at once (a partial is compared
    whole with the last token before it).
    """
    partials = build_profiles(
        actions, cap=cap, keys=("source_file", "app_id"), chunk_bits=chunk_bits, with_start=True
    )
    return merge_profiles(partials, order_col="start", cap=cap, chunk_bits=chunk_bits)


def upsert_profiles(
    stored: DataFrame, fresh: DataFrame, cap: int = DEFAULT_CAP, chunk_bits: int = DEFAULT_CHUNK_BITS
) -> DataFrame:
    """One merged row per visitor: stored rows in row_id order, then the new profile.

    `stored` has (row_id, app_id, user_id, profile); `fresh` has (app_id,
    user_id, profile). Visitors without a new profile keep the merge of their
    stored rows; new visitors get their new profile.
    """
    newest = fresh.select(
        F.lit(1).alias("_batch"),
        F.lit(0).cast("long").alias("row_id"),
        "app_id",
        "user_id",
        "profile",
    )
    old = stored.select(F.lit(0).alias("_batch"), "row_id", "app_id", "user_id", "profile")
    rows = old.unionByName(newest)
    chunk = F.when(F.col("_batch") == 1, F.lit(_AFTER_ALL_TIMES)).otherwise(
        F.shiftright(F.col("row_id"), chunk_bits)
    )
    return fold_values(
        rows,
        ["app_id"],
        # Stored rows by row_id, the new profile after all of them; one long
        # keeps the sort on a single primitive key.
        [F.when(F.col("_batch") == 1, F.lit(_LAST_ROW)).otherwise(F.col("row_id"))],
        chunk,
        F.col("profile"),
        user=F.col("user_id"),
        cap=cap,
    )


def compare_with_store(fresh: DataFrame, stored_merged: DataFrame) -> DataFrame:
    """Classify each visitor: new, absent, unchanged or changed against the store."""
    n = fresh.select("app_id", F.col("user_id").alias("_nu"), F.col("profile").alias("new_profile"))
    o = stored_merged.select(
        "app_id", F.col("user_id").alias("_su"), F.col("profile").alias("stored_profile")
    )
    j = o.join(n, "app_id", "full_outer")
    # Which side a row came from is read off the profile columns, which are
    # never null on their own side.
    has_new = F.col("new_profile").isNotNull()
    has_old = F.col("stored_profile").isNotNull()
    change = (
        F.when(~has_old, F.lit("new"))
        .when(~has_new, F.lit("absent"))
        .when(
            (F.col("new_profile") == F.col("stored_profile")) & F.col("_nu").eqNullSafe(F.col("_su")),
            F.lit("unchanged"),
        )
        .otherwise(F.lit("changed"))
    )
    return j.select("app_id", change.alias("change"), "stored_profile", "new_profile")


def cap_loss(actions: DataFrame, cap: int = DEFAULT_CAP, chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    """How much of each visitor's collapsed history the length cap leaves out.

    Per visitor: tokens after repeat collapsing, tokens the capped profile
    keeps, tokens dropped by the cap, and the capped profile's length in
    UTF-16 units. Useful for choosing the cap.
    """
    a = annotate_actions(actions, carry=("line_id",), chunk_bits=chunk_bits)
    kept = F.col("fresh") & (F.col("before") <= cap + 1)
    w = len16_of(F.col("token")) + 1
    return a.groupBy("app_id").agg(
        F.count_if("fresh").alias("collapsed_tokens"),
        F.count_if(kept).alias("kept_tokens"),
        F.count_if(F.col("fresh") & ~kept).alias("dropped_tokens"),
        (F.coalesce(F.sum(F.when(kept, w)), F.lit(0)) - 1).cast("int").alias("capped_length"),
    )
