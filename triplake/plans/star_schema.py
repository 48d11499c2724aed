"""Build and test the star schema: trip fact table, dimensions and monthly revenue mart."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.interval import Interval
from triplake.operators import checks
from triplake.operators.checks import Check, CheckReport, run_checks
from triplake.operators.schemas import union_by_name
from triplake.plans.dimensions import build_dim_vendors, zone_dimension
from triplake.plans.revenue_mart import sync_mart_with_fact
from triplake.plans.staging import stage_trips
from triplake.plans.trip_fact import (
    NO_LOOKBACK,
    TRIP_DEDUP_KEY,
    deduplicate_trips,
    enrich_trips,
    build_keyed_trips,
    merge_fact,
    union_trips,
    with_trip_id,
)
from triplake.services import GREEN, METERED, Service
from triplake.session import run_concurrently
from triplake.sinks.check_results import evaluate_checks, publish_checks, record_checks
from triplake.sinks.merges import get_high_water_mark
from triplake.sinks.table import Snapshot, Table, Warehouse
from triplake.sources.dataset import Dataset

TARGETS = ("prod", "dev")
DEV_SAMPLE = Interval.of_month(date(2019, 1, 1))

WARN_AFTER = timedelta(hours=24)
ERROR_AFTER = timedelta(hours=48)


@dataclass(frozen=True)
class StarSchema:
    """The tables of one target, optionally limited to the pickup interval ``sample``."""

    united: Table
    trips: Table
    fact: Table
    zones: Table
    vendors: Table
    mart: Table
    test_results: Table
    sample: Interval | None

    @classmethod
    def open(
        cls,
        warehouse: Warehouse,
        target: str = "prod",
        dev_sample: Interval = DEV_SAMPLE,
    ) -> StarSchema:
        """Open a target: ``prod`` has all trips; ``dev`` stores only ``dev_sample``, separately."""
        if target not in TARGETS:
            raise ValueError(f"target must be one of {TARGETS}, not {target!r}")
        namespace = warehouse.section(target)
        return cls(
            united=namespace.table("united_trips"),
            trips=namespace.table("int_trips"),
            fact=namespace.table("fct_trips", by_time="pickup_datetime"),
            zones=namespace.table("zone_dimension"),
            vendors=namespace.table("vendor_dimension"),
            mart=namespace.table(
                "monthly_zone_revenue", by_time="revenue_month", grain="year"
            ),
            test_results=namespace.table("test_results"),
            sample=dev_sample if target == "dev" else None,
        )


def build_star_schema(
    dataset: Dataset,
    star: StarSchema,
    *,
    full_refresh: bool = False,
    lookback: timedelta = NO_LOOKBACK,
) -> CheckReport:
    """Build every table in dependency order, and run the data tests.

    Test failures are reported but drop no rows. Each table is updated atomically, so an interrupted
    build is safe to rerun. Tests that read only source data run concurrently with the build.
    """

    def build_and_test() -> Snapshot:
        build_fact(dataset, star, full_refresh=full_refresh, lookback=lookback)
        build_from_fact(dataset, star)
        return evaluate_checks(
            star.test_results, _run_stored_table_tests(dataset, star)
        )

    def test_sources() -> Snapshot:
        return evaluate_checks(star.test_results, _run_source_tests(dataset, star))

    check_results = run_concurrently(dataset.spark, build_and_test, test_sources)
    return publish_checks(star.test_results, *check_results)


def build_fact(
    dataset: Dataset,
    star: StarSchema,
    *,
    full_refresh: bool = False,
    lookback: timedelta = NO_LOOKBACK,
    keep_steps: bool = False,
) -> None:
    """Stage, union and deduplicate the raw trips, then write them with ``merge_fact``.

    ``keep_steps`` also materializes all trips before and after deduplication, which costs two extra
    copies of the data but shows which duplicates were dropped.
    """

    def materialize_if_enabled(table: Table, df: DataFrame) -> DataFrame:
        return table.replace(df).read() if keep_steps else df

    high_water_mark = None if full_refresh else get_high_water_mark(star.fact)
    raw_trips = _trips_within_lookback(
        dataset, None if keep_steps else high_water_mark, lookback
    )
    unioned_trips = materialize_if_enabled(
        star.united, union_trips(raw_trips, star.sample)
    )
    trips = materialize_if_enabled(
        star.trips,
        build_keyed_trips(
            unioned_trips, dataset.payment_descriptions, star.fact.period()
        ),
    )
    fact_df = enrich_trips(trips, dataset.zones)
    merge_fact(
        star.fact,
        fact_df,
        lookback=lookback,
        full_refresh=full_refresh,
        latest=high_water_mark,
        grouped=True,
    )


def build_from_fact(dataset: Dataset, star: StarSchema) -> None:
    """Refresh the mart and overwrite the vendor and zone dimensions."""
    fact_df = star.fact.read()
    run_concurrently(
        dataset.spark,
        lambda: sync_mart_with_fact(star.mart, star.fact),
        lambda: star.vendors.replace(build_dim_vendors(fact_df)),
        lambda: star.zones.replace(zone_dimension(dataset.zones)),
    )


def build_vendor_dimension(dataset: Dataset, star: StarSchema) -> CheckReport:
    """Overwrite only the vendor dimension and validate its primary key.

    Deduplication keeps at least one trip per vendor, so staging has the same vendors as the fact.
    """
    trips = union_trips(dataset.trips_by_service(METERED), star.sample)
    vendors = star.vendors.replace(build_dim_vendors(trips)).read()
    return CheckReport.of(
        run_checks("vendor_dimension", vendors, checks.primary_key("vendor_id"))
    )


def run_data_tests(dataset: Dataset, star: StarSchema) -> CheckReport:
    """Run each data test against its own model and store the results.

    ``int_trips`` covers all deduplicated raw trips; an incremental fact table may lack some of them.
    """
    return record_checks(
        star.test_results,
        _run_source_tests(dataset, star) + _run_stored_table_tests(dataset, star),
    )


def check_source_freshness(
    trips_by_service: Mapping[Service, DataFrame],
    as_of: Sequence[datetime],
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return the age and freshness status of each source's latest pickup at each ``as_of`` time."""
    return union_by_name(
        checks.check_freshness(
            trips, "pickup_datetime", as_of, warn_after, error_after
        ).select(F.lit(service.table).alias("source_name"), "*")
        for service, trips in trips_by_service.items()
    )


def _trips_within_lookback(
    dataset: Dataset, high_water_mark: datetime | None, lookback: timedelta
) -> Mapping[Service, DataFrame]:
    """Return metered trips since ``high_water_mark - lookback``, or all if the mark is None."""
    if high_water_mark is None:
        return dataset.trips_by_service(METERED)
    cutoff = high_water_mark - min(lookback, high_water_mark - datetime.min)
    pickup_filter = Interval.since(cutoff).holds("pickup_datetime")
    recent_trips = dataset.recent(cutoff).trips_by_service(METERED)
    return {
        service: trips.filter(pickup_filter) for service, trips in recent_trips.items()
    }


def _run_source_tests(dataset: Dataset, star: StarSchema) -> list[DataFrame]:
    unioned_trips = union_trips(dataset.trips_by_service(METERED), star.sample)
    trips = with_trip_id(
        deduplicate_trips(unioned_trips, [*TRIP_DEDUP_KEY, "total_amount"])
    )
    green_trips = stage_trips(dataset.trips(GREEN), GREEN, star.sample)
    not_null_checks = [checks.not_null("vendor_id"), checks.not_null("pickup_datetime")]
    payments = dataset.payment_descriptions
    return [
        run_checks("int_trips", trips, _trip_tests()),
        run_checks("stage_green_trips", green_trips, not_null_checks),
        run_checks("taxi_zones", dataset.zones, checks.primary_key("locationid")),
        run_checks(
            "payment_descriptions", payments, checks.primary_key("payment_type")
        ),
    ]


def _run_stored_table_tests(dataset: Dataset, star: StarSchema) -> list[DataFrame]:
    foreign_key_checks = [
        checks.relationships(f"{prefix}_location_id", dataset.zones, "locationid")
        for prefix in ("pickup", "dropoff")
    ]
    return [
        run_checks(
            "fct_trips", star.fact.read(), [*_trip_tests(), *foreign_key_checks]
        ),
        run_checks(
            "vendor_dimension", star.vendors.read(), checks.primary_key("vendor_id")
        ),
        run_checks("monthly_zone_revenue", star.mart.read(), _mart_tests()),
    ]


def _service_type_check() -> Check:
    return checks.accepted_values(
        "service_type", [service.label for service in METERED]
    )


def _trip_tests() -> list[Check]:
    required_columns = ("vendor_id", "service_type", "pickup_datetime", "total_amount")
    return [
        *checks.primary_key("trip_id"),
        *map(checks.not_null, required_columns),
        _service_type_check(),
    ]


def _mart_tests() -> list[Check]:
    return [
        *checks.primary_key("pickup_zone", "revenue_month", "service_type"),
        checks.not_null("revenue_monthly_total_amount"),
        checks.not_null("total_monthly_trips"),
        _service_type_check(),
    ]
