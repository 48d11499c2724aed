"""Data quality and deduplication key audits of the raw trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.analytics import delivery_audits, key_audits, raw_audits
from triplake.operators.schemas import union_by_name
from triplake.plans import quarantine
from triplake.queries.common import create_temp_warehouse, get_raw_dataset
from triplake.services import ALL_SERVICES, GREEN, METERED

AUDITED_LOOKBACKS = (0, 7, 30, 60, 90, 365)


def trip_quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all raw trips into valid and quarantined rows, and return the latter with reasons."""
    data = get_raw_dataset(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    quarantine.split_trips(warehouse, data.trips_by_service(ALL_SERVICES), data.zones)
    return quarantine.read_quarantined_trips(warehouse, ALL_SERVICES)


def raw_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run null, accepted-value, sign and time-order checks on each yellow and green monthly file."""
    return raw_audits.raw_value_checks(
        get_raw_dataset(spark, data_dir).stacked_trips(METERED)
    )


def orphan_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report location IDs and payment codes in raw trips that are missing from the lookup tables."""
    data = get_raw_dataset(spark, data_dir)
    trips = data.trips_by_service(ALL_SERVICES)
    return raw_audits.orphan_values(trips, data.zones, data.payment_names)


def safe_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the result of lenient integer parsing for each distinct raw code in green trips."""
    trips = get_raw_dataset(spark, data_dir).trips(GREEN)
    return raw_audits.loose_code_outcomes(
        trips, ["ratecodeid", "payment_type", "trip_type"]
    )


def duplicate_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate raw rows under each trip key used by the jobs."""
    return union_by_name(
        key_audits.trip_key_profile(trips).select(
            F.lit(service.name).alias("taxi_type"), "*"
        )
        for service, trips in get_raw_dataset(spark, data_dir)
        .trips_by_service(METERED)
        .items()
    )


def row_hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row hashes shared by distinct trips in the insert-only loads."""
    return key_audits.row_hash_collisions(
        get_raw_dataset(spark, data_dir).stacked_trips(METERED)
    )


def trip_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts across the raw, fact and staged trips."""
    return key_audits.trip_count_reconciliation(
        get_raw_dataset(spark, data_dir).stacked_trips(METERED)
    )


def lookback_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving trips missed by each lookback window (0-365 days) to tune the fact load."""
    trips = get_raw_dataset(spark, data_dir).stacked_trips(METERED)
    return delivery_audits.lookback_coverage(trips, AUDITED_LOOKBACKS)


def monthly_refund_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly refunds and the revenue that the marts still include for refunded trips."""
    return delivery_audits.monthly_refunds(
        get_raw_dataset(spark, data_dir).stacked_trips(METERED)
    )
