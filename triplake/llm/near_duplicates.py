"""Near-duplicate document clustering by weighted Jaccard similarity of word shingles.

1. Compute a BagMinHash signature for each text. Texts with identical bags become a single node.
2. Group nodes into LSH buckets, where all members match on a full band of the signature.
3. Verify each bucket's members against its most central node using the exact multiset overlap.
   This is linear in the bucket size and connects almost every group of duplicates.
4. If a bucket still spans several clusters, any two members may be similar. Find those pairs with
   an exact join on their rarest shingles, avoiding an all-pairs comparison, and verify them too.

A cluster is a connected component of verified edges. Buckets are never capped, and every edge is
verified.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.files import Materializer, temporary_tables
from triplake.llm.bag_minhash import ShingleBags, band_keys
from triplake.llm.components import find_component_roots
from triplake.llm.documents import (
    doc_id_column,
    doc_key_column,
    select_key_and_text,
    only,
    without,
)
from triplake.llm.texts import (
    TextBatch,
    list_array,
    matrix_to_list_array,
    struct_array,
    make_text_udf,
)
from triplake.operators.joins import broadcast_if_small, salted_join, skew_safe_join
from triplake.session import materialize

_INT64_MAX = (1 << 63) - 1
_BAG_SCHEMA = "size bigint, parts array<struct<shingle: bigint, weight: bigint>>"

# Relax bounds by this much so that rounding error never prunes a pair exactly at the threshold.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold has a 1 in 17,000 chance of sharing no bucket.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_width: int = 6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_width) < 1
        ):
            raise ValueError("need 0 < threshold <= 1, and positive sizes")


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's cluster assignment: ``doc``, ``doc_id``, ``class_id`` and ``is_first``.

    ``class_id`` is the minimum id in the cluster, and ``is_first`` flags the document with that id.
    Words are split on whitespace, with A-Z lowercased. A text shorter than one shingle only matches
    texts with the same words, and all null, empty and blank texts form one cluster. Null ids sort
    last within a cluster. Duplicate rows get the same result.
    """
    sortable_id = F.coalesce(doc_id_column(docs), F.lit(_INT64_MAX)).alias("doc_id")
    docs = docs.select(doc_key_column(docs).alias("given"), sortable_id, "text")
    signature_udf = make_text_udf(
        partial(_compute_signatures, config), "bag array<bigint>, bands array<bigint>"
    )
    with temporary_tables(docs.sparkSession) as checkpoint:
        signatures = docs.select(
            "given",
            doc_key_column(docs).alias("node"),
            signature_udf("text").alias("signature"),
        )
        signatures = checkpoint(signatures.select("given", "node", "signature.*"))
        unique_bags = checkpoint(
            signatures.groupBy("bag").agg(
                F.min("node").alias("node"),
                F.first("bands").alias("bands"),
                F.count("*").alias("copies"),
            )
        )
        roots = _find_cluster_roots(docs, unique_bags, config, checkpoint)
        duplicate_bags = unique_bags.filter("copies > 1").selectExpr(
            "bag", "node AS original"
        )
        nodes = skew_safe_join(signatures, duplicate_bags, ["bag"], "left")
        nodes = nodes.selectExpr(
            "given", "node AS own", "coalesce(original, node) AS node"
        )
        root = F.coalesce("root", "node")
        clusters = skew_safe_join(nodes, roots, ["node"], "left").select(
            F.col("given").alias("doc"),
            "given.doc_id",
            F.nullif(root["doc_id"], F.lit(_INT64_MAX)).alias("class_id"),
            (root == F.col("own")).alias("is_first"),
        )
        return materialize(clusters)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to a single row for the first document of each cluster, keeping all columns."""
    clusters = cluster_near_duplicates(docs, config)
    key_counts = clusters.groupBy("doc", "is_first").count()
    duplicate_keys = materialize(key_counts.filter("NOT is_first OR count > 1"))
    unique_docs = without(docs, duplicate_keys)
    duplicate_roots = duplicate_keys.filter("is_first")
    if duplicate_roots.isEmpty():
        return unique_docs
    root_docs = only(docs, duplicate_roots)
    root_docs = root_docs.select(
        doc_key_column(root_docs).alias("doc"), F.struct("*").alias("row")
    )
    deduplicated = root_docs.groupBy("doc").agg(
        F.min_by("row", F.col("row").cast("string")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _find_cluster_roots(
    docs: DataFrame,
    unique_bags: DataFrame,
    config: SimilarityConfig,
    checkpoint: Materializer,
) -> DataFrame:
    node_buckets = unique_bags.select("node", F.explode("bands").alias("bucket"))
    shared_buckets = checkpoint(
        node_buckets.groupBy("bucket").count().filter("count > 1")
    )
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
    members = checkpoint(
        skew_safe_join(node_buckets, shared_buckets, ["bucket"]).select(
            "bucket", "node", centrality
        )
    )
    texts = checkpoint(
        select_key_and_text(
            only(docs, members.selectExpr("node AS doc"))
        ).dropDuplicates(["doc"])
    )

    centre = F.max(F.struct("centrality", "node"))["node"].alias("other")
    centre_pairs = skew_safe_join(
        members, checkpoint(members.groupBy("bucket").agg(centre)), ["bucket"]
    )
    edges = checkpoint(
        _verify_pairs(checkpoint(_deduplicate_pairs(centre_pairs)), texts, config)
    )
    roots = find_component_roots(edges, checkpoint)

    # Each centre was compared with its whole bucket, so only non-centre pairs can be missing.
    clustered = skew_safe_join(
        centre_pairs.filter("node != other"), roots, ["node"], "left"
    )
    clustered = clustered.withColumn("class", F.xxhash64(F.coalesce("root", "node")))
    is_mixed = (F.min("class") != F.max("class")).alias("is_mixed")
    mixed_buckets = checkpoint(
        clustered.groupBy("bucket").agg(is_mixed).filter("is_mixed")
    )
    mixed_bucket_members = skew_safe_join(clustered, mixed_buckets, ["bucket"])
    unresolved_nodes = checkpoint(
        mixed_bucket_members.select("node", "class", "centrality").distinct()
    )
    if unresolved_nodes.isEmpty():
        return roots
    unresolved_texts = texts.toDF("node", "text").join(
        broadcast_if_small(unresolved_nodes), "node"
    )
    new_edges = checkpoint(
        _verify_pairs(
            _find_cross_cluster_candidates(unresolved_texts, config, checkpoint),
            texts,
            config,
        )
    )
    return (
        roots
        if new_edges.isEmpty()
        else find_component_roots(new_edges.union(roots), checkpoint)
    )


def _find_cross_cluster_candidates(
    texts: DataFrame, config: SimilarityConfig, checkpoint: Materializer
) -> DataFrame:
    """Return pairs of nodes from different clusters that could meet the similarity threshold.

    Uses prefix filtering. With shingles sorted rarest first, the overlap of two bags is bounded by
    each bag's remaining weight from their first shared shingle onwards. For a similar pair, that
    shingle must therefore be among each bag's rarest.
    """
    bag_udf = make_text_udf(partial(_build_shingle_bags, config), _BAG_SCHEMA)
    bags = checkpoint(texts.withColumn("bag", bag_udf("text")).drop("text"))
    node_shingles = bags.select(
        "node", "class", "centrality", "bag.size", F.inline("bag.parts")
    )
    shingle_stats = node_shingles.groupBy("shingle").agg(
        (F.min("class") != F.max("class")).alias("is_contested"),
        F.count("*").alias("holders"),
        F.min("size").alias("least_size"),
        F.max_by("class", "centrality").alias("main_class"),
    )
    most_frequent_first = Window.partitionBy("node").orderBy(
        F.desc("holders"), "shingle"
    )
    # Similar bags overlap by at least this fraction of their combined size.
    min_overlap_ratio = config.threshold / (1 + config.threshold) - _TOLERANCE
    size, suffix_weight = F.col("size"), F.col("rest")
    min_partner_size = F.greatest("least_size", size * config.threshold)
    prefixes = checkpoint(
        salted_join(
            node_shingles, checkpoint(shingle_stats.filter("is_contested")), ["shingle"]
        )
        .withColumn("is_main", F.col("class") == F.col("main_class"))
        .withColumn("rest", F.sum("weight").over(most_frequent_first))
        .filter(suffix_weight >= min_overlap_ratio * (size + min_partner_size))
        .select("shingle", "node", "class", "size", "rest", "is_main")
    )
    # Nodes in a shingle's main cluster join only to other clusters, to avoid self-joining a large
    # cluster. The smaller bag of a pair must satisfy the bound even against a bag of equal size.
    smaller_bag_prefixes = prefixes.filter(
        suffix_weight >= 2 * min_overlap_ratio * size
    ).select(
        "shingle", F.col("is_main").alias("meets_main"), F.struct("*").alias("partner")
    )
    partner_is_main = F.explode(
        F.array_distinct(F.array(F.lit(False), ~F.col("is_main")))
    )
    joined = skew_safe_join(
        prefixes.withColumn("meets_main", partner_is_main),
        smaller_bag_prefixes,
        ["shingle", "meets_main"],
    )
    candidates = joined.filter(
        "class != partner.class AND partner.size <= size"
    ).filter(
        F.least("rest", "partner.rest")
        >= min_overlap_ratio * (size + F.col("partner.size"))
    )
    endpoints = F.greatest("node", "partner.node"), F.least("node", "partner.node")
    return checkpoint(
        _deduplicate_pairs(candidates.select(*endpoints).toDF("node", "other"))
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.filter("node != other").select("node", "other").distinct()


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    with_other_text = salted_join(pairs, texts.toDF("other", "other_text"), ["other"])
    with_both_texts = salted_join(with_other_text, texts.toDF("node", "text"), ["node"])
    jaccard = make_text_udf(partial(_compute_similarity, config), "double")(
        "text", "other_text"
    )
    return with_both_texts.filter(jaccard >= config.threshold).select("node", "other")


def _compute_signatures(config: SimilarityConfig, texts: TextBatch) -> pa.StructArray:
    bags = ShingleBags.of(texts, config.shingle_words)
    bands = band_keys(bags.signatures(config.bands * config.band_width), config.bands)
    return struct_array(
        bag=matrix_to_list_array(bags.fingerprints().view(np.int64)),
        bands=matrix_to_list_array(bands),
    )


def _build_shingle_bags(config: SimilarityConfig, texts: TextBatch) -> pa.StructArray:
    bags = ShingleBags.of(texts, config.shingle_words)
    weighted_shingles = struct_array(
        shingle=bags.shingles.view(np.int64), weight=bags.weights
    )
    return struct_array(
        size=bags.sizes, parts=list_array(bags.bounds, weighted_shingles)
    )


def _compute_similarity(
    config: SimilarityConfig, texts: TextBatch, other_texts: TextBatch
) -> pa.Array:
    bags, other_bags = (
        ShingleBags.of(batch, config.shingle_words) for batch in (texts, other_texts)
    )
    return pa.array(bags.similarity(other_bags))
