"""Read paginated API listings from stored responses.

A pages DataFrame has one ``body`` per ``export_id`` (the listing) and ``page_no``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions.json_values import with_parsed_json
from triplake.operators.joins import skew_safe_join

PAGE_KEY = ["export_id", "page_no"]
RECORD_KEY = [*PAGE_KEY, "record_no"]


def is_empty_page(body: Column) -> Column:
    return body.rlike(r"^[ \t\r\n]*\[[ \t\r\n]*\][ \t\r\n]*\z")


def find_listing_ranges(pages: DataFrame) -> DataFrame:
    """Return each listing's ``start`` (always 1) and ``end`` (its first missing or empty page).

    Finds gaps and islands without iterating or sorting. Each non-empty page emits +1 at its own
    page number and -1 at the next. These cancel out except at the start of a run of consecutive
    pages and immediately after its end.
    """
    non_empty_pages = pages.filter(
        (F.col("page_no") >= 1) & ~is_empty_page(F.col("body"))
    )
    deltas_sql = "stack(2, bigint(page_no), 1, page_no + 1L, -1) AS (at, score)"
    net_deltas = (
        non_empty_pages.selectExpr("export_id", deltas_sql)
        .groupBy("export_id", "at")
        .agg(F.sum("score").alias("score"))
    )
    return (
        net_deltas.groupBy("export_id")
        .agg(
            F.expr("min(at) AS start"),
            F.expr("min(at) FILTER (WHERE score < 0) AS end"),
        )
        .filter("start = 1")
    )


def filter_pages_in_range(pages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Filter pages to their listing's range, using a skew-safe join to handle large listings."""
    joined_df = skew_safe_join(pages, ranges, ["export_id"])
    return joined_df.filter("page_no >= start AND page_no < end").select(*pages.columns)


def parse_page_records(pages: DataFrame, record_type: str) -> DataFrame:
    """Explode pages into one row per ``record``, parsed as ``record_type``.

    Records are numbered from 1 within each page. A body that is not a JSON array of objects yields
    no records.
    """
    valid_records = F.when(
        F.forall("records", lambda record: record.isNotNull()), F.col("records")
    )
    return (
        with_parsed_json(pages, "body", f"array<{record_type}>", "records")
        .select(*PAGE_KEY, F.posexplode(valid_records).alias("position", "record"))
        .select(*PAGE_KEY, (F.col("position") + 1).alias("record_no"), "record")
    )
