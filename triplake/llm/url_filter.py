"""Allow or block pages using URL rules, falling back to host reputation."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.files import temporary_tables
from triplake.llm.link_graph import (
    extract_host_links,
    extract_host,
    compute_host_reputation,
    extract_path,
)
from triplake.operators.joins import skew_safe_join
from triplake.session import materialize

# Hostname tokens that indicate advertising, adult, gambling and pharmacy spam.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def build_url_rules(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build a rules DataFrame from a mapping such as ``{"example.com/forum/": "block"}``."""
    if not set(verdicts.values()) <= {"allow", "block"}:
        raise ValueError("a rule's verdict is 'allow' or 'block'")
    hosts = [rule.partition("/")[0] for rule in verdicts]
    paths = [rule.removeprefix(host) for rule, host in zip(verdicts, hosts)]
    columns = (
        pa.array(values, pa.string())
        for values in (hosts, paths, list(verdicts.values()))
    )
    return spark.createDataFrame(pa.table(list(columns), ["host", "path", "verdict"]))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    seeds: DataFrame | None = None,
    min_distrust: float = 0.1,
    steps: int | None = None,
) -> DataFrame:
    """Assign each page (``page_id``, ``url``, ``html``) a ``verdict`` of "allow" or "block".

    A rule (``host``, ``path``, ``verdict``) matches URLs on its host or any subdomain by path
    prefix. The longest ``rule`` takes precedence, with ties resolved in favor of "block". If no rule
    matches, seed hosts use their seed label. Other hosts are blocked if their ``distrust`` is at
    least ``min_distrust`` and exceeds their ``trust``; see ``link_graph.compute_host_reputation``.

    By default, ``seeds`` (``host``, ``trusted``) are the hosts where the rules give most pages the
    same verdict, plus, as untrusted, those with a hostname token in ``SPAM_WORDS``. A URL that is
    null or lacks ``://`` has an empty host and path and is allowed. Null HTML yields no links.
    Duplicate rows are preserved.
    """
    url = pages["url"]
    parsed_urls = pages.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    with_rules = _with_matching_rule(parsed_urls, rules)
    with temporary_tables(pages.sparkSession) as checkpoint:
        seeds = (_derive_seed_hosts(with_rules) if seeds is None else seeds).filter(
            "trusted IS NOT NULL"
        )
        seeds = checkpoint(
            seeds.groupBy("host").agg(F.bool_and("trusted").alias("trusted"))
        )
        reputation = compute_host_reputation(
            checkpoint(extract_host_links(pages)), seeds, steps=steps
        )
        hosts = materialize(reputation.join(seeds, "host", "left"))
    scored = skew_safe_join(with_rules, hosts, ["host"], "left").fillna(
        0.0, ["trust", "distrust"]
    )
    is_distrusted = (F.col("distrust") >= min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    reputation_verdict = F.when(
        F.coalesce("trusted", ~is_distrusted), "allow"
    ).otherwise("block")
    verdict = F.coalesce("verdict", reputation_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )


def _with_matching_rule(parsed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching ``rule`` and its ``verdict``, looking up rules once per distinct host."""
    rule_name = F.concat("host", "path")
    rule_struct = F.struct(
        F.length(rule_name).alias("length"), "verdict", rule_name.alias("rule"), "path"
    )
    rules = rules.select(F.col("host").alias("domain"), rule_struct.alias("rule"))
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = (
        F.substring_index("host", ".", -depth) for depth in range(1, max_depth + 1)
    )
    hosts = parsed_urls.select("host").distinct()
    hosts = hosts.withColumn("domain", F.explode(F.array_distinct(F.array(*domains))))
    matches_by_host = skew_safe_join(hosts, rules, ["domain"]).groupBy("host")
    host_rules = materialize(matches_by_host.agg(F.collect_set("rule").alias("rules")))
    best_rule = F.array_max(
        F.filter("rules", lambda rule: F.startswith("path", rule["path"]))
    )
    joined = skew_safe_join(parsed_urls, host_rules, ["host"], "left").withColumn(
        "best", best_rule
    )
    return joined.select(*parsed_urls.columns, "best.rule", "best.verdict")


def _derive_seed_hosts(page_verdicts: DataFrame) -> DataFrame:
    def is_majority(verdict: str) -> Column:
        return 2 * F.count_if(F.col("verdict") == verdict) > F.count("*")

    has_spam_word = F.arrays_overlap(
        F.split("host", "[^a-z]"), F.array(*map(F.lit, SPAM_WORDS))
    )
    trusted = F.when(has_spam_word | is_majority("block"), False).when(
        is_majority("allow"), True
    )
    return page_verdicts.groupBy("host").agg(trusted.alias("trusted"))
