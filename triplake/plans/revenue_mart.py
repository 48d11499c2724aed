"""The monthly revenue mart by pickup zone and service."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions.times import truncate_to_month
from triplake.interval import Interval
from triplake.plans.trip_fact import deduplicate_trips, union_trips, with_zones
from triplake.services import Service
from triplake.sinks.merges import MergeResult, merge_by_key
from triplake.sinks.table import Snapshot, Table

# Maps each amount column in the fact table to the mart column for its sum.
_REVENUE_COLUMNS = {
    "fare_amount": "revenue_monthly_fare",
    "extra": "revenue_monthly_extra",
    "mta_tax": "revenue_monthly_mta_tax",
    "tip_amount": "revenue_monthly_tip_amount",
    "tolls_amount": "revenue_monthly_tolls_amount",
    "ehail_fee": "revenue_monthly_ehail_fee",
    "improvement_surcharge": "revenue_monthly_improvement_surcharge",
    "total_amount": "revenue_monthly_total_amount",
}
_AVERAGED_COLUMNS = ("passenger_count", "trip_distance")
ALL_MEASURES = (*_REVENUE_COLUMNS, *_AVERAGED_COLUMNS)


def monthly_zone_revenue(
    trips: DataFrame, measures: Sequence[str] = ALL_MEASURES
) -> DataFrame:
    """Aggregate fact rows into mart rows, summing or averaging the selected ``measures``.

    Null zone names are filled only after aggregation, so those trips stay separate from a zone
    actually named ``Unknown Zone``.
    """
    month = (
        truncate_to_month("pickup_datetime")
        .cast("timestamp_ntz")
        .alias("revenue_month")
    )
    sums = [
        F.sum(name).alias(alias)
        for name, alias in _REVENUE_COLUMNS.items()
        if name in measures
    ]
    averages = [
        F.try_divide(F.sum(name).cast("double"), F.count(name)).alias(
            f"avg_monthly_{name}"
        )
        for name in _AVERAGED_COLUMNS
        if name in measures
    ]
    return (
        trips.groupBy("pickup_zone", month, "service_type")
        .agg(*sums, F.count("*").alias("total_monthly_trips"), *averages)
        .fillna({"pickup_zone": "Unknown Zone"})
    )


def sync_mart_with_fact(mart: Table, fact: Table) -> None:
    """Incrementally refresh the mart from the fact table, recomputing only the changed months.

    The mart records which fact folders it was computed from, so it also picks up changes left
    unprocessed by an interrupted build.
    """
    fact_snapshot = fact.snapshot()
    mart_snapshot = mart.resumable("fact_folders")
    processed = replace(
        fact_snapshot, folders=tuple(mart_snapshot.progress.get("fact_folders", ()))
    )
    changed_months = _snapshot_months(
        replace(
            fact_snapshot,
            folders=tuple({*fact_snapshot.folders} ^ {*processed.folders}),
        )
    )
    affected = fact_snapshot.only(
        {
            label
            for label in fact_snapshot.partitions
            if _partition_month(label) in changed_months
        }
    )
    if not processed.folders or fact.partitioning.grain == "year":
        new_snapshot = mart.write(monthly_zone_revenue(fact_snapshot.read()))
    elif changed_months:
        affected_years = mart_snapshot.only(
            {month and f"{month[:-3]}-01-01" for month in changed_months}
        )
        month = F.coalesce(
            F.date_format(truncate_to_month("revenue_month"), "yyyy-MM"), F.lit("")
        )
        unchanged_rows = affected_years.read().filter(
            ~month.isin([m or "" for m in changed_months])
        )
        rows = monthly_zone_revenue(affected.read()).unionByName(unchanged_rows)
        new_snapshot = mart_snapshot.without(affected_years.partitions) + mart.write(
            rows
        )
    else:
        return
    mart.publish(new_snapshot.noting({"fact_folders": fact_snapshot.folders}))


def build_mart_from_raw(
    raw_trips: Mapping[Service, DataFrame],
    zones: DataFrame,
    measures: Sequence[str] = ALL_MEASURES,
    months: Interval | None = None,
) -> DataFrame:
    """Build mart rows directly from raw trips, optionally limited to a range of whole ``months``."""
    required_columns = [
        "pickup_datetime",
        "pickup_location_id",
        "service_type",
        *measures,
    ]
    trips = deduplicate_trips(union_trips(raw_trips, months), required_columns)
    return monthly_zone_revenue(with_zones(trips, zones, ["pickup"]), measures)


def refresh_mart_from_raw(
    mart: Table,
    raw_trips: Mapping[Service, DataFrame],
    new_trips: Mapping[Service, DataFrame],
    zones: DataFrame,
) -> MergeResult:
    """Recompute the months and services affected by ``new_trips``.

    They are recomputed from ``raw_trips``, which contains all rows including the new ones, because
    a redelivered trip must replace its earlier copy to avoid double counting. The mart may then be
    ahead of the fact table, so the next :func:`sync_mart_with_fact` does a full refresh.
    """
    if (snapshot := mart.snapshot()).progress.get("fact_folders"):
        mart.publish(snapshot.noting({"fact_folders": ()}))
    months = union_trips(new_trips).select(
        "service_type", truncate_to_month("pickup_datetime")
    )
    months_by_service = defaultdict(list)
    for label, month in months.distinct().collect():
        months_by_service[label].append(month)
    affected_trips = {
        service: trips.filter(_picked_up_in(months_by_service[service.label]))
        for service, trips in raw_trips.items()
    }
    return merge_by_key(
        mart,
        build_mart_from_raw(affected_trips, zones),
        ["revenue_month", "service_type"],
    )


def _snapshot_months(snapshot: Snapshot) -> set[str | None]:
    return set(map(_partition_month, snapshot.partitions))


def _partition_month(label: str | None) -> str | None:
    return label and label.rpartition("-")[0]


def _picked_up_in(months: Sequence[date | None]) -> Column:
    """Build a predicate for pickups in ``months``. The lower bound cheaply filters out most rows."""
    pickup = F.col("pickup_datetime")
    non_null_months = sorted(filter(None, months))
    condition = pickup.isNull() if None in months else F.lit(False)
    if non_null_months:
        lower_bound = F.lit(str(non_null_months[0])).cast("timestamp_ntz")
        in_months = truncate_to_month(pickup).isin(
            *(F.lit(str(month)).cast("date") for month in non_null_months)
        )
        condition |= (pickup >= lower_bound) & in_months
    return condition
