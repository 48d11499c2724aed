"""Detect personal data by bootstrapping from well-formed seeds, using built-in Spark functions.

Addresses and numbers in a standard format are the seeds. Any other token with a digit or an at sign
is a candidate. The words around a mention form context patterns, such as "reach me _". Patterns and
instances form a bipartite graph, whose two sides are scored alternately:

- A pattern's confidence is the mean belief score of its distinct instances, smoothed towards zero.
- An instance matched by a high-confidence pattern gets that confidence times a decay factor.

Newly discovered instances raise the confidence of other patterns in the next iteration, until the
instances and their scores converge. Every mention of a discovered instance is flagged. Values and
contexts are only written to disk as hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.files import Materializer, temporary_tables
from triplake.llm.documents import select_key_and_text
from triplake.llm.spans import Detector, detect_spans, redact
from triplake.operators.joins import skew_safe_join
from triplake.session import materialize

# Belief scores feed back into their own patterns, so they only converge asymptotically.
_BELIEF_TOLERANCE = 1e-9


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(address: Column) -> Column:
    return F.forall(F.split(address, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + index_from_right % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)), luhn_term
    )
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.length(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching linear
# and avoid stack overflows on very long runs of letters or digits.
SEED_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Detector("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _has_valid_octets),
    Detector("card", r"[0-9](?:[\x20-]?[0-9]){13,}+", _is_card_number),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: F.length(_extract_digits(text)).between(10, 15),
    ),
)

CANDIDATE_DETECTOR = Detector(
    "identifier",
    r"(?<![A-Za-z0-9._@/+-])(?=[A-Za-z._/+-]*+[0-9@])[+@]?[A-Za-z0-9]++(?:[._@/+-][A-Za-z0-9]++)*+",
    lambda text: F.length(text) >= 6,
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Pattern scoring and iteration settings for bootstrapping.

    ``doubt`` is a smoothing pseudo-count of negative instances added to each pattern. A pattern is
    used if its confidence is at least ``min_confidence``. Belief scores are multiplied by ``decay``
    at each hop from the seeds. Iteration runs to convergence, or at most ``passes`` times if set.
    """

    passes: int | None = None
    min_confidence: float = 0.7
    doubt: float = 2.0
    decay: float = 0.95

    def __post_init__(self) -> None:
        if not (0 <= self.decay <= 1 and self.doubt >= 0):
            raise ValueError("need 0 <= decay <= 1 and doubt >= 0")


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return personal data spans (``doc``, ``kind``, ``start``, ``end``) with a ``belief`` score.

    Seed spans have kind ``email``, ``ip``, ``card`` or ``phone``, have belief 1 and may overlap
    each other. Spans discovered by patterns have kind ``identifier`` and never overlap a seed.
    Null or empty texts have no spans, and spans from duplicate rows are deduplicated. Duplicate
    texts do not increase a pattern's confidence.
    """
    with temporary_tables(docs.sparkSession) as materializer:
        mentions = materializer(_extract_mentions(docs))
        graph = mentions.select(
            "instance", "is_seed", F.explode("patterns").alias("pattern")
        )
        discovered = _bootstrap(materializer(graph.distinct()), config, materializer)
        scored_spans = skew_safe_join(
            mentions, discovered, ["instance"], "left"
        ).select("doc", "kind", "start", "end", _belief().alias("belief"))
        return materialize(scored_spans.filter("belief > 0"))


def redact_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each :func:`find_personal_data` span with its kind, keeping all rows and columns."""
    return redact(docs, find_personal_data(docs, config))


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return seeds and candidates that overlap no seed, with their instance and pattern hashes.

    Mentions from duplicate rows are deduplicated before partitioning by document.
    """
    texts = select_key_and_text(docs).filter(F.col("text").rlike("[0-9@]"))
    is_seed = F.col("kind") != CANDIDATE_DETECTOR.kind
    before, after = (
        F.regexp_extract_all(
            F.regexp_replace(F.lower(side), "[0-9]+", "0"), F.lit(r"\S+"), 0
        )
        for side in ("before", "after")
    )
    spans = detect_spans(texts, [*SEED_DETECTORS, CANDIDATE_DETECTOR]).withColumns(
        {"before": before, "after": after}
    )
    instance = F.xxhash64("value", is_seed).alias("instance")
    mentions = spans.select(
        "doc",
        "kind",
        "start",
        "end",
        is_seed.alias("is_seed"),
        instance,
        _hash_context_patterns(),
    ).distinct()

    doc_window = Window.partitionBy("doc")
    max_seed_end = F.max(F.when(is_seed, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps_seed = (max_seed_end > F.col("start")) | (next_seed_start < F.col("end"))
    flagged_mentions = mentions.withColumn("overlaps", overlaps_seed.eqNullSafe(True))
    return flagged_mentions.filter(is_seed | ~F.col("overlaps")).drop("overlaps")


def _hash_context_patterns() -> Column:
    """Hash a mention's contexts: one or two words before, one on each side, or two after."""

    def hash_pattern(*offsets: int) -> Column:
        words = [
            F.try_element_at("before" if offset < 0 else "after", F.lit(offset))
            for offset in offsets
        ]
        return F.when(
            F.concat(*words).isNotNull(), F.xxhash64(F.lit(str(offsets)), *words)
        )

    hashes = (
        hash_pattern(-1),
        hash_pattern(-2, -1),
        hash_pattern(-1, 1),
        hash_pattern(1, 2),
    )
    return F.array_compact(F.array(*hashes)).alias("patterns")


def _bootstrap(
    graph: DataFrame, config: BootstrapConfig, materializer: Materializer
) -> DataFrame:
    """Return the discovered instances, with their belief scores in the ``earned`` column.

    Scores are non-decreasing and bounded by 1, so they always converge.
    """
    candidate_edges = graph.filter("NOT is_seed")
    discovered = candidate_edges.select("instance", F.lit(0.0).alias("earned")).limit(0)
    confidence = (F.sum(_belief()) / (F.count("*") + config.doubt)).alias("confidence")
    belief = (F.max("confidence") * config.decay).alias("earned")
    for _ in islice(count(), config.passes):
        edges = skew_safe_join(graph, discovered, ["instance"], "left")
        pattern_scores = edges.groupBy("pattern").agg(confidence)
        accepted_patterns = materializer(
            pattern_scores.filter(F.col("confidence") >= config.min_confidence)
        )
        matches = skew_safe_join(candidate_edges, accepted_patterns, ["pattern"])
        previous = discovered
        discovered = materializer(matches.groupBy("instance").agg(belief))
        if _has_converged(previous, discovered):
            break
    return discovered


def _has_converged(previous: DataFrame, current: DataFrame) -> bool:
    """Return whether no score rose by more than the tolerance. New instances start from zero."""
    signed_scores = current.union(previous.select("instance", -F.col("earned")))
    deltas = signed_scores.groupBy("instance").agg(F.sum("earned").alias("growth"))
    return deltas.filter(F.col("growth") > _BELIEF_TOLERANCE).isEmpty()


def _belief() -> Column:
    return F.when(F.col("is_seed"), 1.0).otherwise(F.coalesce("earned", F.lit(0.0)))
