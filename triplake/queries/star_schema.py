"""Star schema entry points: staging, full and incremental fact loads, the mart and data tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.analytics.key_audits import fact_drift
from triplake.analytics.stored_revenue import revenue_report
from triplake.interval import Interval
from triplake.operators.joins import join_lookup
from triplake.operators.schemas import union_by_name
from triplake.plans import star_schema
from triplake.plans.revenue_mart import (
    build_mart_from_raw,
    refresh_mart_from_raw,
    sync_mart_with_fact,
)
from triplake.plans.staging import publish_staging_view
from triplake.plans.star_schema import StarSchema
from triplake.plans.trip_fact import (
    FACT_COLUMNS,
    NO_LOOKBACK,
    merge_fact,
    build_trip_fact,
)
from triplake.queries.common import (
    FIRST_RUN_CUTOFF,
    create_temp_warehouse,
    get_raw_dataset,
)
from triplake.services import ALL_SERVICES, FHV, GREEN, METERED, YELLOW
from triplake.sources.dataset import Dataset

LOOKBACK = timedelta(days=30)
LATEST_DELIVERIES_FROM = datetime(2025, 12, 1)
FRESHNESS_CHECKED_AT = [datetime(2025, 12, day, 12) for day in (1, 2, 3)]

# (services, pickup interval, zone) for a full year, partial first and last months, and one zone.
REVENUE_REQUESTS = (
    ([YELLOW], Interval.of_year(2019), None),
    (METERED, Interval(datetime(2020, 12, 15), datetime(2021, 3, 10)), None),
    (
        [GREEN],
        Interval(datetime(2025, 10, 1), datetime(2025, 12, 1)),
        "Tallow Quay North",
    ),
)


def stage_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a staging view of yellow trips with a vendor, using standard names and exact types."""
    return publish_staging_view(
        spark, YELLOW, get_raw_dataset(spark, data_dir).path(YELLOW.table)
    )


def stage_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a staging view of green trips with a vendor, setting unparseable codes to null."""
    return publish_staging_view(
        spark, GREEN, get_raw_dataset(spark, data_dir).path(GREEN.table)
    )


def stage_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a staging view of for-hire trips with a dispatching base, using standard names."""
    return publish_staging_view(
        spark, FHV, get_raw_dataset(spark, data_dir).path(FHV.table)
    )


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the whole star schema, and return its monthly revenue mart."""
    star = StarSchema.open(create_temp_warehouse(spark))
    star_schema.build_star_schema(get_raw_dataset(spark, data_dir), star)
    return star.mart.read()


def star_schema_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and return the failure count for each data test."""
    star = StarSchema.open(create_temp_warehouse(spark))
    return star_schema.build_star_schema(get_raw_dataset(spark, data_dir), star).results


def stored_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the fact table and mart once, then run three revenue reports using only them."""
    star = StarSchema.open(create_temp_warehouse(spark))
    star_schema.build_fact(get_raw_dataset(spark, data_dir), star)
    sync_mart_with_fact(star.mart, star.fact)
    return union_by_name(
        revenue_report(star, *request).select(
            F.lit(request_no).alias("request_no"), "*"
        )
        for request_no, request in enumerate(REVENUE_REQUESTS, start=1)
    )


def dev_window_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the development star schema from one month of pickups and return its fact table."""
    dataset = get_raw_dataset(spark, data_dir)
    star = StarSchema.open(create_temp_warehouse(spark), target="dev")
    star_schema.build_fact(dataset, star)
    star_schema.build_from_fact(dataset, star)
    return star.fact.read()


def trip_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the fact table, materializing the union and deduplication steps."""
    star = StarSchema.open(create_temp_warehouse(spark))
    star_schema.build_fact(
        get_raw_dataset(spark, data_dir), star, full_refresh=True, keep_steps=True
    )
    return star.fact.read()


def vendor_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and validate the dimension table of vendors that have trips."""
    star = StarSchema.open(create_temp_warehouse(spark))
    star_schema.build_vendor_dimension(get_raw_dataset(spark, data_dir), star)
    return star.vendors.read()


def trip_fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after an initial load and an incremental load of only newer pickups."""
    return _build_fact_after_two_runs(get_raw_dataset(spark, data_dir))


def trip_fact_lookback_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after merging late trips and corrections with a 30-day lookback."""
    return _build_fact_after_two_runs(get_raw_dataset(spark, data_dir), LOOKBACK)


def trip_fact_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after a second run with an evolved schema.

    The new model adds ``pickup_service_zone`` and drops ``store_and_fwd_flag``.
    """
    dataset = get_raw_dataset(spark, data_dir)
    fact_table = _build_initial_star_schema(dataset).fact
    added_column = "pickup_service_zone"
    dropped_column = "store_and_fwd_flag"
    enriched_trips = join_lookup(
        _build_trip_fact(dataset),
        "pickup_location_id",
        dataset.zones,
        "locationid",
        {added_column: "service_zone"},
    )
    column_types = {
        name: data_type
        for name, data_type in FACT_COLUMNS.items()
        if name != dropped_column
    }
    merge_fact(
        fact_table,
        enriched_trips.drop(dropped_column),
        declared={**column_types, added_column: "string"},
    )
    return fact_table.read()


def incremental_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips missing or stale in the incremental fact table compared with a full rebuild."""
    dataset = get_raw_dataset(spark, data_dir)
    return fact_drift(
        stored=_build_fact_after_two_runs(dataset), current=_build_trip_fact(dataset)
    )


def monthly_revenue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the mart with the latest extracts and flag recomputed rows as ``refreshed``."""
    dataset = get_raw_dataset(spark, data_dir)
    mart = StarSchema.open(create_temp_warehouse(spark)).mart
    initial_trips = dataset.extracted_before(LATEST_DELIVERIES_FROM).trips_by_service(
        METERED
    )
    new_trips = dataset.extracted_since(LATEST_DELIVERIES_FROM).trips_by_service(
        METERED
    )
    mart.replace(build_mart_from_raw(initial_trips, dataset.zones))
    merge_result = refresh_mart_from_raw(
        mart, dataset.trips_by_service(METERED), new_trips, dataset.zones
    )
    return merge_result.rows_with_action("refreshed").withColumn(
        "refreshed", F.col("refreshed") != "kept"
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the freshness of each raw source at noon on three consecutive days."""
    trips = get_raw_dataset(spark, data_dir).trips_by_service(ALL_SERVICES)
    return star_schema.check_source_freshness(trips, FRESHNESS_CHECKED_AT)


def _build_trip_fact(data: Dataset) -> DataFrame:
    return build_trip_fact(
        data.trips_by_service(METERED), data.zones, data.payment_descriptions
    )


def _build_initial_star_schema(data: Dataset) -> StarSchema:
    star = StarSchema.open(create_temp_warehouse(data.spark))
    star_schema.build_fact(data.extracted_before(FIRST_RUN_CUTOFF), star)
    return star


def _build_fact_after_two_runs(
    data: Dataset, lookback: timedelta = NO_LOOKBACK
) -> DataFrame:
    star = _build_initial_star_schema(data)
    star_schema.build_fact(data, star, lookback=lookback)
    return star.fact.read()
