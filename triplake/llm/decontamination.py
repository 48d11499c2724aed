"""Benchmark contamination detection using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of word shingles. A passage that meets the containment
threshold must contain at least one of the window's rarest shingles (its prefix). The steps are:

1. Count the benchmark's shingles across the corpus to rank them by frequency.
2. Scan the documents again for prefix shingles, and join the matches to their windows.
3. Discard candidates whose window would extend past the start or end of the document.
4. Verify containment on the actual words, over a passage of the same length as the window.

Full texts are never shuffled. A fixed-size Bloom filter drops most of their shingles map-side; a
larger benchmark only increases the number of shingles that reach the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.files import temporary_tables
from triplake.llm.arrays import counts_to_offsets, concat_ranges, rolling_hashes
from triplake.llm.documents import KEY_TYPE, select_key_and_text, without
from triplake.llm.spans import merge_overlaps
from triplake.llm.texts import (
    LOWER_ALPHANUMERIC,
    ByteRanges,
    TextBatch,
    list_array,
    slice_batches,
    make_text_udf,
)
from triplake.operators.joins import skew_safe_join
from triplake.session import materialize

# The Bloom filter has 2 ** 20 64-bit words (8 MB). Each shingle sets three bits in one word.
_BLOOM_FILTER_BITS = 20
_BIT_SHIFTS = (0, 6, 12)

_PROBE_SCHEMA = (
    f"doc {KEY_TYPE}, n_words bigint, shingle bigint, position bigint, "
    "context_start bigint, context binary"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for contamination detection.

    A window is ``window_words`` consecutive words of a benchmark item, or the whole item if it is
    shorter. It matches a passage that has at least the fraction ``containment`` of its shingles at
    the same offsets; 1 requires an exact match. A document is contaminated if matches cover at
    least ``min_hit_percent`` percent of its words.
    """

    window_words: int = 13
    shingle_words: int = 4
    containment: float = 1.0
    min_hit_percent: int = 5

    def __post_init__(self) -> None:
        if not (
            0 < self.containment <= 1 and 0 < self.shingle_words <= self.window_words
        ):
            raise ValueError(
                "need 0 < containment <= 1 and 0 < shingle_words <= window_words"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Check every document for overlap with the benchmark items (``item_id``, ``text``).

    Returns one row per document with ``doc``, ``doc_id``, ``n_words``, ``hits`` (matched word
    spans), ``n_hit`` (their total length), ``item_ids`` (sorted ids of items with a matching
    window) and ``contaminated``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Null texts have
    no words, and texts and items without words never match. Duplicate item ids are listed once.
    An item with a null id produces hits but is not listed.
    """
    texts = select_key_and_text(docs)
    windows = _build_windows(benchmark, config)
    with temporary_tables(docs.sparkSession) as checkpoint:
        windows = checkpoint(windows)
        shingles = checkpoint(
            _build_shingles(windows.select("window").distinct(), config)
        )
        counts = texts.select("text").mapInArrow(
            partial(_count, _build_bloom_filter(shingles)),
            "shingle bigint, count bigint",
        )
        prefixes = checkpoint(
            _select_prefix_shingles(
                shingles, checkpoint(counts.groupBy("shingle").agg(F.sum("count")))
            )
        )
        probes = checkpoint(
            texts.mapInArrow(
                partial(_probe_bloom_filter, _build_bloom_filter(prefixes), config),
                _PROBE_SCHEMA,
            )
        )
        occurrences = checkpoint(
            _find_occurrences(probes.filter("shingle IS NOT NULL"), prefixes)
        )
        doc_lengths = probes.filter("shingle IS NULL").select("doc", "n_words")
        return materialize(
            _build_report(
                doc_lengths, checkpoint(_aggregate_hits(occurrences, windows)), config
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows flagged by :func:`find_contamination`, keeping all columns and clean duplicates."""
    return without(
        docs, find_contamination(docs, benchmark, config).filter("contaminated")
    )


def _tokenize(text: Column) -> Column:
    lowercased = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(f"{LOWER_ALPHANUMERIC}+"), 0)


def _build_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return one row per ``item_id`` and sliding window, with the words joined by spaces."""
    items = benchmark.select("item_id", _tokenize(benchmark["text"]).alias("words"))
    last_start = F.greatest(F.size("words") - config.window_words + 1, F.lit(1))
    exploded = items.filter("size(words) > 0").withColumn(
        "at", F.explode(F.sequence(F.lit(1), last_start))
    )
    window = F.array_join(F.slice("words", "at", config.window_words), " ")
    return exploded.select("item_id", window.alias("window"))


def _build_shingles(windows: DataFrame, config: OverlapConfig) -> DataFrame:
    """Explode windows into shingles, each with its ``offset`` and the window's mismatch limit."""
    hashes = make_text_udf(partial(_hash_shingles, config), "array<bigint>")("window")
    length = F.size(F.split("window", " "))
    width = F.least(length, F.lit(config.shingle_words))
    # The epsilon stops floating-point error from flooring a product such as 0.3 * 10 to 2.
    max_mismatches = F.floor((1 - config.containment) * (length - width + 1) + 1e-9)
    with_sizes = windows.withColumns(
        {"length": length, "width": width, "may_miss": max_mismatches}
    )
    with_hashes = with_sizes.withColumn("hashes", hashes)
    return with_hashes.select(
        *with_sizes.columns, F.posexplode("hashes").alias("offset", "shingle")
    )


def _select_prefix_shingles(shingles: DataFrame, counts: DataFrame) -> DataFrame:
    """Select each window's ``may_miss + 1`` rarest shingles, then drop those not in the corpus."""
    with_counts = skew_safe_join(
        shingles, counts.toDF("shingle", "count"), ["shingle"], "left"
    )
    rarest_first = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "shingle"
    )
    ranked = with_counts.withColumn("rank", F.row_number().over(rarest_first))
    return ranked.filter("rank <= may_miss + 1 AND count > 0").select(*shingles.columns)


def _find_occurrences(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    start = F.col("position") - F.col("offset")
    candidates = (
        skew_safe_join(probes, prefixes, ["shingle"])
        .withColumns({"start": start, "end": start + F.col("length")})
        .filter("start >= 0 AND end <= n_words")
    )
    context = _tokenize(F.col("context").cast("string"))
    passage = F.slice(
        context, (F.col("start") - F.col("context_start") + 1).cast("int"), "length"
    )
    word_mismatches = F.zip_with(
        passage, F.split("window", " "), lambda actual, expected: actual != expected
    )
    missing_shingles = F.filter(
        F.sequence(F.lit(1), F.size("differs") - F.col("width") + 1),
        lambda pos: F.array_contains(F.slice("differs", pos, "width"), True),
    )
    # Exploding a single-element array makes Spark compare the words once, not once per shingle.
    compared = candidates.withColumn("differs", F.explode(F.array(word_mismatches)))
    matches = compared.filter(F.size(missing_shingles) <= F.col("may_miss"))
    return matches.select("doc", "start", "end", "window")


def _aggregate_hits(occurrences: DataFrame, windows: DataFrame) -> DataFrame:
    """Aggregate hit spans and item ids per document, deduplicating before the shuffle."""
    hits = merge_overlaps(occurrences.drop("window").distinct()).groupBy("doc")
    hits = hits.agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("hits"),
    )
    items = skew_safe_join(
        occurrences.select("doc", "window"), windows, ["window"]
    ).groupBy("doc")
    items = items.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    return hits.join(items.hint("merge"), "doc")


def _build_report(
    doc_lengths: DataFrame, doc_hits: DataFrame, config: OverlapConfig
) -> DataFrame:
    n_hit = F.coalesce("n_hit", F.lit(0))
    is_contaminated = (n_hit > 0) & (
        100 * n_hit >= config.min_hit_percent * F.col("n_words")
    )
    return skew_safe_join(doc_lengths, doc_hits, ["doc"], "left").select(
        "doc",
        "doc.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("hits", F.array()).alias("hits"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        is_contaminated.alias("contaminated"),
    )


def _build_bloom_filter(shingles: DataFrame) -> Broadcast:
    """Build and broadcast the Bloom filter's bit array and the distinct shingle widths."""
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
    word_index = F.shiftrightunsigned("shingle", 64 - _BLOOM_FILTER_BITS).alias("word")
    agg_exprs = F.expr(f"bit_or({mask_sql}) AS bits"), F.collect_set("width").alias(
        "widths"
    )
    nonzero_words = shingles.groupBy(word_index).agg(*agg_exprs).toArrow()
    bit_array = np.zeros(1 << _BLOOM_FILTER_BITS, np.uint64)
    bit_array[nonzero_words["word"].to_numpy()] = (
        nonzero_words["bits"].to_numpy().view(np.uint64)
    )
    widths = nonzero_words["widths"].combine_chunks().flatten().unique().to_pylist()
    return shingles.sparkSession.sparkContext.broadcast((bit_array, widths))


def _tokenize_and_hash(texts: TextBatch) -> tuple[ByteRanges, np.ndarray]:
    lowercased = texts.lower()
    words = lowercased.words(LOWER_ALPHANUMERIC)
    return words, lowercased.hashes(words)


def _hash_shingles(config: OverlapConfig, windows: TextBatch) -> pa.ListArray:
    words, hashes = _tokenize_and_hash(windows)
    widths = np.minimum(words.counts, config.shingle_words)
    counts = words.counts - widths + 1
    starts = concat_ranges(words.bounds[:-1], counts)
    widths = np.repeat(widths, counts)
    shingles = np.empty(len(starts), np.uint64)
    for width in np.unique(widths):
        shingles[widths == width] = rolling_hashes(hashes, width)[
            starts[widths == width]
        ]
    return list_array(counts_to_offsets(counts), shingles.view(np.int64))


def _filter_candidate_shingles(
    bloom_filter: Broadcast, words: ByteRanges, hashes: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (width, shingles, start word indices, text indices) for Bloom filter matches."""
    bit_array, widths = bloom_filter.value
    for width in widths:
        shingles = rolling_hashes(hashes, width)
        filter_words = bit_array[(shingles >> (64 - _BLOOM_FILTER_BITS)).view(np.int64)]
        starts = np.flatnonzero(filter_words)
        for shift in _BIT_SHIFTS:
            starts = starts[
                filter_words[starts] >> (shingles[starts] >> shift & 63) & 1 == 1
            ]
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        in_bounds = starts + width <= words.bounds[text_indices + 1]
        yield width, shingles[starts[in_bounds]].view(np.int64), starts[
            in_bounds
        ], text_indices[in_bounds]


def _count(
    bloom_filter: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, texts in slice_batches(batches):
        for _, shingles, _, _ in _filter_candidate_shingles(
            bloom_filter, *_tokenize_and_hash(texts)
        ):
            unique_shingles, counts = np.unique(shingles, return_counts=True)
            yield pa.record_batch({"shingle": unique_shingles, "count": counts})


def _probe_bloom_filter(
    bloom_filter: Broadcast, config: OverlapConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one null-shingle row per document, plus one row per candidate with its context."""
    column_names = ["doc", "n_words", "shingle", "position", "context_start", "context"]
    for batch, texts in slice_batches(batches):
        words, hashes = _tokenize_and_hash(texts)
        null_columns = [
            pa.nulls(len(batch), dtype) for dtype in [pa.int64()] * 3 + [pa.binary()]
        ]
        yield pa.record_batch([batch["doc"], words.counts, *null_columns], column_names)
        for width, shingles, starts, text_indices in _filter_candidate_shingles(
            bloom_filter, words, hashes
        ):
            # A narrower shingle covers an entire short item, so it needs no surrounding context.
            context_radius = (
                config.window_words - width if width == config.shingle_words else 0
            )
            doc_offsets = words.bounds[text_indices]
            first_indices = np.maximum(starts - context_radius, doc_offsets)
            last_indices = (
                np.minimum(
                    starts + width + context_radius, words.bounds[text_indices + 1]
                )
                - 1
            )
            byte_ranges = zip(
                words.starts[first_indices].tolist(), words.ends[last_indices].tolist()
            )
            contexts = pa.array(
                [texts.content[start:end] for start, end in byte_ranges], pa.binary()
            )
            doc_columns = [batch["doc"].take(text_indices), words.counts[text_indices]]
            candidate_columns = [
                shingles,
                starts - doc_offsets,
                first_indices - doc_offsets,
                contexts,
            ]
            yield pa.record_batch(doc_columns + candidate_columns, column_names)
