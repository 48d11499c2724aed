"""Iterative algorithms on a directed edge list with ``source``, ``target`` and ``weight`` columns.

Each pass runs several iterations and then checkpoints to shared storage, which truncates lineage
and tolerates executor loss. Only the final result is retained there.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.files import temporary_tables
from triplake.operators.joins import broadcast_if_small
from triplake.operators.schemas import union_by_name
from triplake.session import materialize

_WALK_STEPS_PER_PASS = 12
_PATH_STEPS_PER_PASS = 3
_TRANSITIONS_PER_TASK = 1_000_000

# A path's cost packs its weight into the high bits and its edge count into the low bits, so a
# single min() compares by weight and breaks ties by edge count.
_EDGE_COUNT_BITS = 20


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank ``score`` of each non-null ``node``.

    The random walk follows an edge with probability ``damping``. Otherwise, or at a dangling node,
    it teleports to a random node. Iteration stops once the L1 norm of an iteration's score deltas
    is within ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    node_count = nodes.count()
    scores = nodes.select("node", F.lit(1 / max(node_count, 1)).alias("score"))
    if not node_count:
        return scores
    with temporary_tables(nodes.sparkSession) as checkpoint:
        transitions = broadcast_if_small(
            checkpoint(_build_transitions(nodes, edges, damping, node_count))
        )
        num_partitions = math.ceil(transitions.count() / _TRANSITIONS_PER_TASK)
        # Deltas follow the same recurrence as the scores, so propagating both avoids a join.
        first_step = _propagate_scores(
            scores.withColumn("change", F.col("score")), transitions
        )
        scores = union_by_name(
            [first_step, scores.select("node", (-F.col("score")).alias("change"))]
        )
        residual = float("inf")
        while residual > tolerance:
            scores = scores.repartition(num_partitions, "node")
            for _ in range(_WALK_STEPS_PER_PASS):
                scores = _propagate_scores(scores, transitions)
            scores = checkpoint(scores)
            real_node_sum = F.sum(F.when(F.col("node").isNotNull(), F.col("score")))
            residual, total = scores.agg(F.sum(F.abs("change")), real_node_sum).first()
        normalized_score = (F.col("score") / total).alias("score")
        return materialize(
            scores.filter("node IS NOT NULL").select("node", normalized_score)
        )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum path ``weight`` for each connected pair, breaking ties by fewest ``edges``.

    Weights must be positive integers. Each iteration extends the frontier (the paths improved by
    the previous iteration) by one edge, until the frontier is empty. Paths are partitioned by
    source, which stays fixed across iterations.
    """
    cost = F.shiftleft(F.col("weight").cast("bigint"), _EDGE_COUNT_BITS) + 1
    paths = edges.select(
        "source", "target", cost.alias("cost"), F.lit(True).alias("new")
    )
    extensions = paths.selectExpr(
        "source AS target", "new", "target AS next", "cost AS extra"
    )
    self_loops = edges.selectExpr(
        "target", "explode(array(true, false)) AS new", "target AS next"
    )
    previous_cost = F.min(F.when(F.col("extra").isNull(), F.col("cost")))
    min_cost = F.least(previous_cost, F.min(F.col("cost") + F.col("extra")))
    with temporary_tables(edges.sparkSession) as checkpoint:
        next_hops = broadcast_if_small(
            checkpoint(union_by_name([extensions, self_loops.distinct()]))
        )
        while not paths.filter("new").isEmpty():
            paths = paths.repartition(
                edges.sparkSession.sparkContext.defaultParallelism, "source"
            )
            for _ in range(_PATH_STEPS_PER_PASS):
                paths = (
                    paths.join(next_hops, ["target", "new"])
                    .filter("source != next")
                    .groupBy("source", F.col("next").alias("target"))
                    .agg(
                        min_cost.alias("cost"),
                        (~min_cost.eqNullSafe(previous_cost)).alias("new"),
                    )
                )
            paths = checkpoint(paths)
        weight = F.shiftright("cost", _EDGE_COUNT_BITS).alias("weight")
        edge_count = (
            (F.col("cost") % (1 << _EDGE_COUNT_BITS)).cast("int").alias("edges")
        )
        return materialize(paths.select("source", "target", weight, edge_count))


def _propagate_scores(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    return (
        scores.join(transitions, F.expr("node <=> source"))
        .groupBy(F.expr("target AS node"))
        .agg(
            F.expr("sum(score * chance) AS score"),
            F.expr("sum(change * chance) AS change"),
        )
    )


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, damping: float, node_count: int
) -> DataFrame:
    """Build transition probabilities (``chance``), routing teleports through a virtual null node.

    This needs two transitions per node instead of one per node pair, and preserves the relative
    scores of the real nodes. The virtual node has a self-loop to prevent oscillation.
    """
    self_loop_prob = 0.25
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    edge_transitions = edges.join(out_weights, "source").select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("leaving")).alias("chance"),
    )
    to_virtual = (
        nodes.select(F.col("node").alias("source"))
        .join(out_weights, "source", "left")
        .select(
            "source",
            F.when(F.isnull("leaving"), 1.0).otherwise(1 - damping).alias("chance"),
        )
    )
    per_node_prob = F.lit((1 - self_loop_prob) / node_count)
    from_virtual = nodes.select(
        F.col("node").alias("target"), per_node_prob.alias("chance")
    )
    self_loop = nodes.sparkSession.range(1, numPartitions=1).select(
        F.lit(self_loop_prob).alias("chance")
    )
    return union_by_name([edge_transitions, to_virtual, from_virtual, self_loop])
