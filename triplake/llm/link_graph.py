"""Trust and distrust scores propagated over the host link graph.

Trust is personalised PageRank from trusted seeds, assuming good hosts link to good ones (TrustRank).
Distrust propagates from blocked seeds over reversed edges, penalising hosts that link to spam.
"""

from __future__ import annotations

from functools import reduce
from itertools import count, islice
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.files import temporary_tables
from triplake.operators.joins import skew_safe_join
from triplake.session import materialize

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)??href\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)

# Sum this many iterations into one table to keep the query plan bounded on long runs.
_ITERATIONS_PER_AGGREGATION = 16


def extract_host(url: Column) -> Column:
    """Extract the lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, _URL_PATTERN, 1), F.lit("")))


def extract_path(url: Column) -> Column:
    """Extract the URL path, without the query or fragment; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, 2), F.lit(""))


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct (``source``, ``target``) host pairs from ``html``, excluding self-links.

    A link counts once however many pages contain it, and is deduplicated before the shuffle.
    """
    targets = F.explode(F.regexp_extract_all(pages["html"], F.lit(_LINK_HOST_PATTERN)))
    links = pages.select(
        extract_host(pages["url"]).alias("source"), targets.alias("target")
    )
    links = links.withColumn("target", _ascii_lower(F.col("target")))
    return links.filter("source != '' AND source != target").distinct()


def compute_host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    steps: int | None = None,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reached from the seeds.

    ``seeds`` has a ``host`` column and a ``trusted`` flag, which is false for blocked hosts. Each
    seed starts with a mass of 1, so scores do not shrink as the crawl grows. In each iteration, a
    host multiplies the mass it last received by ``damping`` and splits it evenly among its
    neighbours. The accumulated mass equals personalised PageRank up to a constant factor.

    Stops when the remaining iterations could add at most ``tolerance`` to the sum of all scores,
    or after ``steps`` iterations if that limit is set.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("need 0 <= damping < 1 and tolerance > 0")
    forward_edges = links.selectExpr(
        "true AS trusted", "source AS host", "target AS next"
    )
    edges = forward_edges.union(links.selectExpr("false", "target", "source"))
    join_keys = ["trusted", "host"]
    with temporary_tables(links.sparkSession) as checkpoint:
        edges = checkpoint(edges)
        edges_with_degree = checkpoint(
            skew_safe_join(
                edges, checkpoint(edges.groupBy(*join_keys).count()), join_keys
            )
        )
        score_delta = checkpoint(
            seeds.select(*join_keys).dropna().distinct().withColumn("mass", F.lit(1.0))
        )
        score_deltas, total_mass = [score_delta], F.sum("mass").alias("mass")
        for _ in islice(count(), steps):
            # Each iteration retains at most the fraction ``damping`` of the previous one's mass.
            if (score_delta.agg(total_mass).first()[0] or 0) * damping / (
                1 - damping
            ) <= tolerance:
                break
            incoming_mass = F.sum(F.col("mass") * damping / F.col("count"))
            contributions = (
                skew_safe_join(edges_with_degree, score_delta, join_keys)
                .groupBy("trusted", "next")
                .agg(incoming_mass)
            )
            score_delta = checkpoint(contributions.toDF(*join_keys, "mass"))
            score_deltas.append(score_delta)
            if len(score_deltas) == _ITERATIONS_PER_AGGREGATION:
                score_deltas = [
                    checkpoint(
                        reduce(DataFrame.union, score_deltas)
                        .groupBy(*join_keys)
                        .agg(total_mass)
                    )
                ]
        agg_exprs = (
            F.expr("sum(if(trusted, mass, 0)) AS trust"),
            F.expr("sum(if(trusted, 0, mass)) AS distrust"),
        )
        return materialize(
            reduce(DataFrame.union, score_deltas).groupBy("host").agg(*agg_exprs)
        )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
