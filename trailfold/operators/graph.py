"""Connected components of the visitor-account graph, as Spark joins.

Nodes are visitor keys and account ids; every accepted event with an account
links the two. Components follow chains of any length: two visitors that
never shared an account directly are joined through a third.

The components come from the alternating large-star / small-star rounds of
Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components
in MapReduce and Beyond" (SoCC 2014). Each round is a grouped minimum and a
join over the edge list. The minima are written before the join, because
adaptive execution splits a hub node (an account shared by many visitors)
between tasks only if both sides of a join come straight from a shuffle. The rounds converge in O(log^2 n) steps to a star per component
around its smallest node. Every round's edges are checkpointed to the
cluster's checkpoint folder so lineage stays short and a lost executor only
repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailfold.session import ensure_checkpoint_dir


def _sym(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    s = _sym(edges)
    m = s.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint()
    # Repeated edges are harmless here: the small-star step that always
    # follows takes minima and returns a distinct edge set.
    return (
        s.where(F.col("v") > F.col("u"))
        .join(m, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    s = _sym(edges).where(F.col("v") <= F.col("u"))
    m = s.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint()
    j = s.join(m, "u")
    out = j.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        j.select("u", F.col("m").alias("v"))
    )
    return out.where(F.col("u") != F.col("v")).distinct()


def _signature(edges: DataFrame) -> tuple:
    """Count and two independent hash sums of a set of distinct edges."""
    one, two = F.xxhash64("u", "v"), F.xxhash64("v", F.lit(1), "u")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(one), F.bit_xor(two)).first())


def star_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Map every node with an edge to the smallest node of its component.

    `edges` has columns (u, v) of one type. Output: (node, root). Stops when a
    round leaves the edge set unchanged. Each round reads its input edges
    several times, so every round is checkpointed: that keeps the plan from
    growing per round and bounds recomputation after a lost executor.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.where(F.col("u") != F.col("v")).distinct().checkpoint()
    before = _signature(e)
    for _ in range(max_rounds):
        e = _small_star(_large_star(e)).checkpoint()
        after = _signature(e)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    # At convergence every edge joins a node to its component's minimum.
    stars = e.select(
        F.greatest("u", "v").alias("node"), F.least("u", "v").alias("root")
    )
    roots = stars.select(F.col("root").alias("node"), F.col("root"))
    return stars.unionByName(roots).distinct()


def identity_clusters(events: DataFrame) -> DataFrame:
    """Cluster of every visitor key: (app_id, cluster_id, visitors, accounts).

    cluster_id is the smallest visitor key of the component by code point;
    a visitor without accounts is a cluster of its own.

    Account nodes are contracted first: every account is replaced by the
    smallest visitor it was seen with, which turns the two-sided graph into
    a visitor-only graph with the same components and usually far fewer
    edges, so the star rounds start close to the answer.
    """
    ensure_checkpoint_dir(events.sparkSession)
    # Everything below derives from these pairs, so the events are read once.
    pairs = events.select("app_id", "user_id").distinct().checkpoint()
    visitors = pairs.select("app_id").distinct()
    links = pairs.where(F.col("user_id").isNotNull())
    anchor = links.groupBy("user_id").agg(F.min("app_id").alias("anchor"))
    edges = (
        links.join(anchor, "user_id")
        .where(F.col("app_id") != F.col("anchor"))
        .select(F.col("app_id").alias("u"), F.col("anchor").alias("v"))
    )
    comp = star_components(edges)
    root_of = comp.select(F.col("node").alias("app_id"), F.col("root").alias("cluster_id"))
    member = visitors.join(root_of, "app_id", "left").select(
        "app_id", F.coalesce("cluster_id", "app_id").alias("cluster_id")
    )
    accounts = (
        anchor.join(root_of.withColumnRenamed("app_id", "anchor"), "anchor", "left")
        .select(F.coalesce("cluster_id", "anchor").alias("cluster_id"))
        .groupBy("cluster_id")
        .agg(F.count(F.lit(1)).alias("accounts"))
    )
    # As in the rounds: a giant cluster is split only if its size is written first.
    member = member.checkpoint()
    sizes = member.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("visitors"))
    sizes = sizes.join(accounts, "cluster_id", "left").checkpoint()
    return (
        member.join(sizes, "cluster_id")
        .select(
            "app_id",
            "cluster_id",
            F.col("visitors").cast("long").alias("visitors"),
            F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"),
        )
    )
