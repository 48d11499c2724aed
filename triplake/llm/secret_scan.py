"""Secret scanning with a trigram inverted index, using only built-in Spark functions.

Each rule's regex is converted to a Boolean trigram query. Intersecting the postings yields a small
set of candidate documents per rule, and the regex runs only on those. Rules with no required
trigram, such as the one for long hexadecimal numbers, fall back to a full scan.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.documents import doc_key_column, select_key_and_text, with_annotations
from triplake.llm.spans import Detector, detect_spans
from triplake.llm.trigram_queries import MATCH_ALL, TrigramQuery, build_trigram_query
from triplake.session import materialize

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def _has_long_value(assignment: Column) -> Column:
    return F.length(F.regexp_extract(assignment, _ASSIGNMENT_PATTERN, 2)) >= 12


# General-purpose secret patterns.
GENERIC_RULES = (
    Detector("assign", _ASSIGNMENT_PATTERN, _has_long_value),
    Detector("access", "AKIA[A-Z0-9]{14,}"),
    Detector("hex", "[0-9a-f]{16,}"),
)

# Published formats of common credential types.
FORMAT_RULES = (
    Detector(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    Detector("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Detector("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Detector("stripe", "[rs]k_live_[A-Za-z0-9]{16,}"),
    Detector("google", "AIza[A-Za-z0-9_-]{35}"),
    Detector("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]+"),
    Detector("url_login", r"://[^\s/:@]+:[^\s/:@]+@"),
)

RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Detector] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return the matching spans (``doc``, ``kind``, ``start``, ``end``). See ``spans.redact``.

    Spans of different kinds may overlap. Null or empty texts yield no spans, and spans from
    duplicate rows are deduplicated. ``postings`` may be a precomputed :func:`build_trigram_index`
    result for the same documents; otherwise only the trigrams that the rules need are indexed.
    """
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in rules}
    if not rules or len(queries) < len(rules):
        raise ValueError("need at least one rule, and a different kind for each")
    indexed_queries = {
        kind: query for kind, query in queries.items() if query != MATCH_ALL
    }
    span_dfs = []
    if indexed_queries:
        joined, annotation_col = with_annotations(
            docs, _find_candidate_docs(docs, indexed_queries, postings)
        )
        kinds = F.col(annotation_col)["kinds"].alias("kinds")
        candidates = select_key_and_text(joined, kinds).filter("kinds IS NOT NULL")
        indexed_rules = [rule for rule in rules if rule.kind in indexed_queries]
        span_dfs.append(
            detect_spans(
                candidates,
                indexed_rules,
                lambda rule: F.array_contains("kinds", rule.kind),
            )
        )
    if full_scan_rules := [rule for rule in rules if rule.kind not in indexed_queries]:
        span_dfs.append(detect_spans(select_key_and_text(docs), full_scan_rules))
    return (
        reduce(DataFrame.union, span_dfs)
        .select("doc", "kind", "start", "end")
        .distinct()
    )


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index of (``trigram``, ``doc``) rows, limited to ``trigrams`` if given."""
    lowercased = docs.select(
        doc_key_column(docs).alias("doc"), F.lower(docs["text"]).alias("text")
    )
    if trigrams is None:
        doc_trigrams = F.array_distinct(
            F.regexp_extract_all("text", F.lit(r"(?=(\p{ASCII}{3}))"))
        )
    else:
        query_trigrams = F.array(*map(F.lit, sorted(trigrams)))
        doc_trigrams = F.filter(
            query_trigrams, lambda trigram: F.contains("text", trigram)
        )
    return lowercased.select(F.explode(doc_trigrams).alias("trigram"), "doc")


def _find_candidate_docs(
    docs: DataFrame, queries: Mapping[str, TrigramQuery], postings: DataFrame | None
) -> DataFrame:
    """Return each ``doc`` that matches at least one query, with the ``kinds`` it matches."""
    query_trigrams = set().union(*(query.trigrams for query in queries.values()))
    if postings is None:
        postings = build_trigram_index(docs, query_trigrams)
    query_postings = postings.filter(F.col("trigram").isin(*query_trigrams))
    doc_trigrams = query_postings.groupBy("doc").agg(
        F.collect_set("trigram").alias("trigrams")
    )
    kinds = (
        F.when(_query_to_condition(query), kind) for kind, query in queries.items()
    )
    doc_kinds = doc_trigrams.select(
        "doc", F.array_compact(F.array(*kinds)).alias("kinds")
    )
    return materialize(doc_kinds.filter(F.size("kinds") > 0))


def _query_to_condition(query: str | TrigramQuery) -> Column:
    if isinstance(query, str):
        return F.array_contains("trigrams", query)
    return reduce(
        operator.or_ if query.any_part else operator.and_,
        map(_query_to_condition, query.parts),
    )
