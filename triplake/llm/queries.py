"""Predefined queries that run each operator on a directory of Parquet tables.

The tables are ``documents``, ``benchmark``, ``labels`` and ``pages``. Each query returns a result
for every row, with digests in place of texts, so that two runs over a corpus are cheap to compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm import personal_data, secret_scan
from triplake.llm.decontamination import find_contamination
from triplake.llm.documents import get_annotations_per_row
from triplake.llm.mixing import mix_sources
from triplake.llm.near_duplicates import cluster_near_duplicates
from triplake.llm.quality_classifier import classify_quality
from triplake.llm.quality_rules import evaluate_quality
from triplake.llm.repeated_passages import remove_repeated_passages
from triplake.llm.spans import Detector
from triplake.llm.suffix_tree import score_by_suffix_tree
from triplake.llm.url_filter import classify_urls, build_url_rules

URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a stream as long as the corpus, weighting sources by the square root of their size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the credential spans in each document."""
    docs = read_table(spark, data_dir, "documents")
    spans = secret_scan.find_secrets(docs)
    return _summarize_spans(
        docs, spans, secret_scan.GENERIC_RULES, secret_scan.FORMAT_RULES
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out a third of the labels."""
    held_out = _in_fold(1, of=3)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scores = classify_quality(read_table(spark, data_dir, "documents"), labels)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the personal data spans in each document."""
    docs = read_table(spark, data_dir, "documents")
    spans = personal_data.find_personal_data(docs)
    return _summarize_spans(
        docs, spans, personal_data.SEED_DETECTORS, [personal_data.CANDIDATE_DETECTOR]
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability, holding out a seventh of the documents."""
    held_out = _in_fold(2, of=7)
    result = score_by_suffix_tree(
        read_table(spark, data_dir, "documents"), train_on=~held_out
    )
    return result.scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
        "mean_depth",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-byte substrings that occur in earlier documents."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed, based on ``URL_RULES`` or its host's reputation."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), build_url_rules(spark, URL_RULES)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the length, repetition and boilerplate checks."""
    verdicts = evaluate_quality(read_table(spark, data_dir, "documents"))
    line_count = F.size("boilerplate_lines").cast("bigint")
    return verdicts.withColumn("n_boilerplate_lines", line_count).drop(
        "boilerplate_lines"
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by its minimum document id."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id")


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _summarize_spans(
    docs: DataFrame,
    spans: DataFrame,
    base_detectors: Sequence[Detector],
    extra_detectors: Sequence[Detector],
) -> DataFrame:
    """Return each document's span count per base detector, a digest of those spans, and all spans."""
    kinds = F.array(
        *(F.lit(detector.kind) for detector in [*base_detectors, *extra_detectors])
    )
    rank = F.array_position(kinds, F.col("kind")).alias("rank")
    entry = F.struct(
        "start", rank, F.concat_ws(":", "kind", "start", "end").alias("label")
    )

    def concat_sorted_labels(entries: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(entries))["label"], ",")

    counts = {
        f"n_{detector.kind}": F.count_if(F.col("kind") == detector.kind)
        for detector in base_detectors
    }
    summaries = spans.groupBy("doc").agg(
        *(count.alias(name) for name, count in counts.items()),
        concat_sorted_labels(F.when(rank <= len(base_detectors), entry)).alias("base"),
        concat_sorted_labels(entry).alias("spans"),
    )
    annotated = (
        get_annotations_per_row(docs, summaries)
        .fillna(0, list(counts))
        .fillna("", ["base", "spans"])
    )
    return annotated.select(
        "doc.doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans"
    )
