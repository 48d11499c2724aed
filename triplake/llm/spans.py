"""Detect, merge and redact text spans using built-in Spark functions.

A span is a row with a document key ``doc``, a ``kind``, a ``start`` and an ``end``. Offsets are
zero-based and measured in code points, and ``end`` is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.llm.documents import with_annotations

_CONTEXT_CHARS = 64
_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Detector:
    """A rule that finds the leftmost non-overlapping matches of a Java regex ``pattern``.

    The optional ``accepts`` predicate filters matches by their text. Substrings of a rejected match
    are not retried. The pattern must not produce zero-length matches.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] | None = None


def detect_spans(
    texts: DataFrame,
    detectors: Sequence[Detector],
    should_apply: Callable[[Detector], Column] = lambda _: F.lit(True),
) -> DataFrame:
    """Run each detector on the (``doc``, ``text``) rows where ``should_apply`` is true.

    Each returned span includes its matched ``value`` and some context ``before`` and ``after`` it.
    """

    def find_matches(detector: Detector) -> Column:
        def with_gaps(values: Column) -> Column:
            gaps = F.split("text", detector.pattern).alias("gaps")
            match_struct = F.struct(
                F.lit(detector.kind).alias("kind"), values.alias("values"), gaps
            )
            return F.when(F.size(values) > 0, match_struct)

        values = F.regexp_extract_all("text", F.lit(detector.pattern), 0)
        return F.when(should_apply(detector), _let(values, with_gaps))

    matches = texts.select(
        "doc", F.inline(F.array_compact(F.array(*map(find_matches, detectors))))
    )
    spans = matches.select(
        "doc", "kind", F.inline(_locate_matches(F.col("values"), F.col("gaps")))
    )
    checks = (
        F.when(
            F.col("kind") == detector.kind,
            detector.accepts(F.col("value")).eqNullSafe(True),
        )
        for detector in detectors
        if detector.accepts
    )
    return spans.filter(F.coalesce(*checks, F.lit(True)))


def merge_overlaps(spans: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Merge overlapping or adjacent spans per document, computing ``agg_exprs`` for each group."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    grouped = flagged.withColumn("run", F.count_if("opens").over(doc_window)).groupBy(
        "doc", "run"
    )
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    return grouped.agg(*bounds, *agg_exprs).drop("run")


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each span in ``text`` with its kind in brackets, such as ``[EMAIL]``.

    Overlapping or adjacent spans are merged and take the first span's kind. All rows and columns
    are preserved. Texts without spans, including null texts, are unchanged.
    """
    merged = merge_overlaps(
        spans, F.min(F.struct("start", "kind"))["kind"].alias("kind")
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias(
        "runs"
    )
    joined, annotation_col = with_annotations(
        docs, merged.groupBy("doc").agg(sorted_spans)
    )
    doc_spans = F.col(annotation_col)["runs"]
    text = F.when(doc_spans.isNull(), joined["text"]).otherwise(
        _replace_spans(joined["text"], doc_spans)
    )
    return joined.withColumn("text", text).drop(annotation_col)


def _locate_matches(values: Column, gaps: Column) -> Column:
    """Build a span per match, deriving offsets from the cumulative lengths of matches and gaps."""

    def build_span(end: Column, i: Column) -> Column:
        return F.struct(
            (end - F.length(values[i])).alias("start"),
            end.alias("end"),
            values[i].alias("value"),
            F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
            F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
        )

    end_deltas = F.transform(
        values, lambda value, i: F.length(gaps[i]) + F.length(value)
    )
    return F.transform(_let(end_deltas, _prefix_sums), build_span)


def _prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array.

    Spark has no array scan function, so this uses chunks of size sqrt(n) to stay subquadratic.
    """
    chunk_size = F.ceil(F.sqrt(F.size(numbers))).cast("int")

    def sum_slice(start: Column, length: Column) -> Column:
        return F.aggregate(
            F.slice(numbers, start + 1, length), F.lit(0), lambda acc, x: acc + x
        )

    def scan_chunk(start: Column) -> Column:
        def accumulate_from(base: Column) -> Column:
            chunk = F.slice(numbers, start + 1, chunk_size)
            return F.transform(chunk, lambda _, i: base + sum_slice(start, i + 1))

        return _let(sum_slice(F.lit(0), start), accumulate_from)

    return F.flatten(
        F.transform(F.sequence(F.lit(0), F.size(numbers) - 1, chunk_size), scan_chunk)
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace sorted, non-overlapping ``spans`` in ``text`` with placeholders.

    UTF-32 is fixed-width and allows slicing by offset. In UTF-8, each slice would rescan the text.
    """

    def build_redacted_text(utf32_bytes: Column) -> Column:
        def extract_gap(prev_span_idx: Column, end: Column) -> Column:
            start = F.coalesce(F.get(spans, prev_span_idx)["end"], F.lit(0))
            gap_bytes = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(
                F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), gap_bytes), "UTF-32"
            )

        def concat_gap_and_placeholder(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.concat(extract_gap(i - 1, span["start"]), placeholder)

        tail = extract_gap(F.size(spans) - 1, F.length(text))
        return F.concat(
            F.array_join(F.transform(spans, concat_gap_and_placeholder), ""), tail
        )

    return _let(F.encode(text, "UTF-32"), build_redacted_text)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often the lambdas within ``body`` use it."""
    return F.transform(F.array(value), body)[0]
