"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.files import Materializer
from triplake.operators.joins import skew_safe_join

_MAX_NODES_IN_MEMORY = 200_000


def find_component_roots(
    input_edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node of its component.

    ``input_edges`` has columns ``node`` and ``other``: structs of the same type, without nulls. Each
    task first contracts its edges locally, which resolves most small components. In practice the
    rest converge in a logarithmic number of iterations. No step collects all edges of one node.
    """
    schema = input_edges.select("node", "other").schema
    rebalanced_edges = input_edges.select("node", "other").hint("rebalance", "other")
    edges = materialize(rebalanced_edges.mapInArrow(_contract_edges, schema))
    for use_large_star in cycle((False, True)):
        symmetric_edges = edges.union(edges.select("other", "node"))
        min_neighbours = materialize(
            symmetric_edges.groupBy("node")
            .agg(F.min("other").alias("least"), F.count("*").alias("degree"))
            .filter("least < node AND degree > 1")
        )
        # Converged to a star forest once every node with a smaller neighbour has degree 1.
        if min_neighbours.isEmpty():
            return edges.toDF("node", "root")
        edges = materialize(
            (_large_star if use_large_star else _small_star)(
                edges, min_neighbours
            ).distinct()
        )


def _large_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined_df = skew_safe_join(
        edges, least.selectExpr("node AS other", "least"), ["other"], "left"
    )
    return joined_df.select("node", F.coalesce("least", "other").alias("other"))


def _small_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    joined_df = skew_safe_join(edges, least.select("node", "least"), ["node"], "left")
    node = F.when(F.col("least") < F.col("other"), F.col("other")).otherwise(
        F.col("node")
    )
    return joined_df.select(
        node.alias("node"), F.coalesce("least", "other").alias("other")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Use union-find to contract edges into equivalent stars, each rooted at its minimum node."""
    parents: dict[tuple, tuple] = {}

    def find_root(node: tuple) -> tuple:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    def build_star_edges(schema: pa.Schema) -> pa.RecordBatch:
        nodes = list(parents)
        return pa.record_batch(
            {"node": nodes, "other": list(map(find_root, nodes))}, schema=schema
        )

    for batch in batches:
        endpoints = (
            zip(*(field.to_pylist() for field in column.flatten()))
            for column in batch.columns
        )
        for edge in zip(*endpoints):
            smaller_root, larger_root = sorted(map(find_root, edge))
            if smaller_root != larger_root:
                parents[larger_root] = smaller_root
        if len(parents) > _MAX_NODES_IN_MEMORY:
            yield build_star_edges(batch.schema)
            parents.clear()
    if parents:
        yield build_star_edges(batch.schema)
