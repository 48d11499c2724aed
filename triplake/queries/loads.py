"""Queries that load data from Parquet, lookup files and paginated API listings."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.analytics import questions
from triplake.interval import Interval
from triplake.operators.schemas import union_by_name
from triplake.plans import corrections, layouts, lookup_loads, merge_loads, paged_loads
from triplake.queries.common import (
    FIRST_RUN_CUTOFF,
    create_temp_warehouse,
    get_raw_dataset,
)
from triplake.services import GREEN, METERED, YELLOW
from triplake.session import map_concurrently
from triplake.sources.dataset import Dataset, with_standard_names
from triplake.sources.lookup_files import write_lookup_csv

BACKFILL_CUTOFF = datetime(2021, 1, 1)
PROFILED_DAY = date(2025, 11, 15)
VENDOR_DAYS = (date(2024, 3, 1), date(2024, 3, 15))


def monthly_merge_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an insert-only backfill of all batches, stopping and resuming once, and return its log."""
    data = get_raw_dataset(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    for snapshot in (data.extracted_before(BACKFILL_CUTOFF), data):
        merge_loads.backfill(warehouse, snapshot.trips_by_service(METERED))
    return merge_loads.read_backfill_log(warehouse, METERED)


def trip_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yellow trips after two upserts, with the second's merge action as ``last_action``."""
    data = get_raw_dataset(spark, data_dir)
    table = corrections.corrected_trips_table(create_temp_warehouse(spark), YELLOW)
    corrections.upsert_trips(
        table, data.extracted_before(FIRST_RUN_CUTOFF).raw_trips(YELLOW)
    )
    merge_result = corrections.upsert_trips(
        table, data.extracted_since(FIRST_RUN_CUTOFF).raw_trips(YELLOW)
    )
    return merge_result.rows_with_action("last_action")


def trip_delete_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the green trips after applying a later batch as a delete+insert on the trip key."""
    data = get_raw_dataset(spark, data_dir)
    table = corrections.corrected_trips_table(
        create_temp_warehouse(spark), GREEN, keeps_repeats=True
    )
    table.replace(data.extracted_before(FIRST_RUN_CUTOFF).raw_trips(GREEN))
    corrections.replace_trips(
        table, data.extracted_since(FIRST_RUN_CUTOFF).raw_trips(GREEN)
    )
    return table.read()


def lookup_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three lookups as CSV, load and validate them, and return the zone dimension."""
    data = get_raw_dataset(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    lookup_dir = warehouse.path("lookup_files")
    map_concurrently(
        spark,
        lambda lookup: write_lookup_csv(
            data.table(lookup.name), lookup.csv_path(lookup_dir)
        ),
        lookup_loads.LOOKUPS,
    )
    lookup_loads.load_lookups(lookup_dir, warehouse)
    return warehouse.table(lookup_loads.ZONE_DIMENSION).read()


def partitioned_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the yellow trips to a partitioned table, and return totals by dropoff date and vendor."""
    return _by_dropoff_date(get_raw_dataset(spark, data_dir)).inventory()


def distinct_vendors_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct vendors over 15 days in both the unpartitioned and partitioned yellow trips."""
    data = get_raw_dataset(spark, data_dir)
    dropoff_in_range = Interval.of_days(*VENDOR_DAYS).holds("dropoff_datetime")
    trips_by_layout = {
        "plain": data.trips(YELLOW).filter(dropoff_in_range),
        "partitioned": _by_dropoff_date(data).read(*VENDOR_DAYS),
    }
    return union_by_name(
        questions.vendor_count(trips).select(F.lit(layout).alias("layout"), "*")
        for layout, trips in trips_by_layout.items()
    )


def yellow_rewrite_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the yellow trips as evenly sized files, and profile the copy."""
    data = get_raw_dataset(spark, data_dir)
    target_table = create_temp_warehouse(spark).table("yellow_copy")
    layouts.rewrite_evenly(data.raw_trips(YELLOW), target_table)
    return questions.trip_profile(
        with_standard_names(target_table.read()), data.zones, PROFILED_DAY
    )


def paged_api_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each paginated listing into a typed table, stopping at its first missing or empty page."""
    table = create_temp_warehouse(spark).table("listed_trips")
    paged_loads.load_listings(table, _read_api_pages(spark, data_dir))
    return table.read()


def paged_api_evolving_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the listings, inferring the schema from their first pages and evolving it with the rest."""
    table = create_temp_warehouse(spark).table("listed_records")
    pages = _read_api_pages(spark, data_dir)
    for fetched_pages in (pages.filter("page_no = 1"), pages):
        paged_loads.load_listings_inferred(table, fetched_pages)
    return table.read()


def paged_api_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range, credit card share and total tips of the trips in the API listings."""
    return questions.listing_summary(
        paged_loads.parse_listing_trips(_read_api_pages(spark, data_dir))
    )


def _by_dropoff_date(data: Dataset) -> layouts.TripsByDropoffDate:
    table = layouts.TripsByDropoffDate(create_temp_warehouse(data.spark), YELLOW)
    table.replace(data.raw_trips(YELLOW))
    return table


def _read_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_raw_dataset(spark, data_dir).table("trip_api_pages")
