"""Graph operators on edge tables: connected components, reporting-chain walks and
subtree totals. Each round is one or two joins; rounds are checkpointed so the lineage
stays short, and the number of rounds grows with the logarithm of chain length or with the
component diameter, not with the number of rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.session import scratch_root


def connected_components(memberships: DataFrame, node: str, token: str) -> DataFrame:
    """(node, component): nodes sharing a token are linked, transitively; a component is
    named by its smallest node.

    ``memberships`` holds (node, token) rows; a node without tokens may appear with a NULL
    token and forms its own component. Each token links its nodes to the smallest of them, so
    the links are no more than the rows.
    """
    held = memberships.where(F.col(token).isNotNull()).select(node, token)
    first = held.groupBy(token).agg(F.min(node).alias("_first"))
    links = held.join(first, token).select(F.col(node).alias("a"), F.col("_first").alias("b"))
    roots = link_components(links)
    return (memberships.select(node).distinct().join(roots, F.col(node) == F.col("_node"), "left")
            .select(node, F.coalesce("_root", node).alias("component")))


def link_components(links: DataFrame) -> DataFrame:
    """(_node, _root) for every node ``a`` or ``b`` of a link: the smallest node it is connected
    with. Nodes without links to others are left out.

    Alternates two steps until nothing changes: each node's larger neighbours, then its smaller
    ones, are linked to the smallest neighbour. The rounds grow with the logarithm of the
    longest chain. The minimum per node is an aggregate, so no node's links meet in one task.
    """
    scratch_root(links.sparkSession)
    state = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, before = state.checkpoint(), None
    while True:
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("l"))
        state = small.select("l.a", "l.b").where("a <> b").distinct().checkpoint()
        now = state.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return state.select(F.col("a").alias("_node"), F.col("b").alias("_root"))
        before = now


def chain_walk(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """Follow parent links to the end: (node, depth, top, status).

    ``status`` is 'ok' when the chain ends at a NULL parent, 'broken' when it ends at a
    parent missing from ``nodes``, and 'cycle' when it comes back to a visited node (then
    depth and top are NULL). Pointer jumping doubles the distance covered each round, so a
    chain of length m takes about log2(m) rounds.
    """
    scratch_root(nodes.sparkSession)
    base = nodes.select(node, parent).dropDuplicates([node])
    ids = base.select(F.col(node).alias("_id"))
    flagged = base.join(ids, base[parent] == ids["_id"], "left")
    has_next = F.col("_id").isNotNull()
    state = flagged.select(
        node,
        F.when(has_next, F.col(parent)).otherwise(F.col(node)).alias("_to"),
        F.when(has_next, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("_dist"),
        (~has_next).alias("_done"),
        F.when(F.col(parent).isNull(), "ok").when(~has_next, "broken").alias("_end")).checkpoint()
    total = max(state.count(), 1)
    rounds = int(math.ceil(math.log2(total))) + 2
    for _ in range(rounds):
        if state.where(~F.col("_done")).limit(1).count() == 0:
            break
        nxt = state.select(F.col(node).alias("_to"), F.col("_to").alias("_to2"),
                           F.col("_dist").alias("_d2"), F.col("_done").alias("_done2"),
                           F.col("_end").alias("_end2"))
        joined = state.join(nxt, "_to", "left")
        moving = ~F.col("_done")
        state = joined.select(
            node,
            F.when(moving, F.col("_to2")).otherwise(F.col("_to")).alias("_to"),
            F.when(moving, F.col("_dist") + F.col("_d2")).otherwise(F.col("_dist")).alias("_dist"),
            F.when(moving, F.col("_done2")).otherwise(F.col("_done")).alias("_done"),
            F.when(moving, F.col("_end2")).otherwise(F.col("_end")).alias("_end")).checkpoint()
    done = F.col("_done")
    return state.select(node, F.when(done, F.col("_dist")).cast("int").alias("depth"),
                        F.when(done, F.col("_to")).alias("top"),
                        F.when(done, F.col("_end")).otherwise("cycle").alias("status"))


def ancestor_pairs(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """(node, ancestor) for every distinct member reachable by following parent links,
    the node itself excluded unless it lies on a cycle.

    Built by doubling: the ancestors within 2^(k+1) links are those within 2^k plus the
    ancestors within 2^k of the 2^k-th ancestor. The result has one row per node and
    ancestor, so its size is the sum of chain lengths.
    """
    scratch_root(nodes.sparkSession)
    base = nodes.select(node, parent).dropDuplicates([node])
    ids = base.select(F.col(node).alias("_id"))
    step = (base.join(ids, base[parent] == ids["_id"])
            .select(F.col(node).alias("_x"), F.col(parent).alias("_p"))).checkpoint()
    pairs = step.select("_x", F.col("_p").alias("_a")).checkpoint()
    total = max(base.count(), 1)
    for _ in range(int(math.ceil(math.log2(total))) + 1):
        if step.limit(1).count() == 0:
            break
        reach = step.join(pairs.withColumnRenamed("_x", "_p"), "_p").select("_x", "_a")
        pairs = pairs.unionByName(reach).distinct().checkpoint()
        step = (step.join(step.select(F.col("_x").alias("_p"), F.col("_p").alias("_pp")), "_p")
                .select("_x", F.col("_pp").alias("_p"))).checkpoint()
    return pairs.select(F.col("_x").alias(node), F.col("_a").alias("ancestor"))
