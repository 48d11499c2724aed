"""Tests for star schema views, incremental builds, schema enforcement and failure recovery."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.awkward import write_dataset
from tests.helpers import (
    ts,
    to_multiset,
    column,
    raw_trips,
    stopped_before_publishing,
    make_trip,
)
from triplake.interval import Interval
from triplake.operators.schemas import SchemaError
from triplake.plans import star_schema
from triplake.plans.revenue_mart import (
    build_mart_from_raw,
    monthly_zone_revenue,
    refresh_mart_from_raw,
    sync_mart_with_fact,
)
from triplake.plans.staging import publish_staging_view
from triplake.plans.star_schema import StarSchema
from triplake.plans.trip_fact import merge_fact, build_trip_fact
from triplake.services import GREEN, METERED, YELLOW
from triplake.sources.dataset import Dataset

LATER = ts("2021-04-01")


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> Dataset:
    """Create two trips, plus a later extract with a correction, a very late trip and a new trip."""
    rows_by_table = {
        YELLOW.table: [
            make_trip(YELLOW, "2021-02-10", total_amount=1.0),
            make_trip(YELLOW, "2021-02-10", total_amount=10.0, extracted_at=LATER),
            make_trip(YELLOW, "2019-01-05", total_amount=3.0, extracted_at=LATER),
        ],
        GREEN.table: [
            make_trip(GREEN, "2020-02-20", total_amount=2.0),
            make_trip(GREEN, "2021-03-20", total_amount=4.0, extracted_at=LATER),
        ],
        "taxi_zones": [(1, "Harbour", "Quay", "Core"), (2, "Hills", "Ridge", "Outer")],
    }
    return Dataset(spark, write_dataset(tmp_path_factory.mktemp("star"), rows_by_table))


@pytest.fixture
def star(warehouse) -> StarSchema:
    return StarSchema.open(warehouse)


def totals(star: StarSchema) -> list:
    return column(star.fact.read(), "total_amount")


def test_staging_view_includes_newly_appended_files(spark, tmp_path):
    batch_df = raw_trips(spark, YELLOW, [make_trip(YELLOW, "2021-01-01")])
    source_dir = str(tmp_path / "yellow")
    batch_df.write.parquet(source_dir)
    publish_staging_view(spark, YELLOW, source_dir)
    batch_df.write.mode("append").parquet(source_dir)
    assert spark.table("stage_yellow_trips").count() == 2


def test_late_changes_require_lookback_or_full_refresh(data, star):
    star_schema.build_fact(data.extracted_before(LATER), star)
    for _ in range(2):
        star_schema.build_fact(data, star)
        assert totals(star) == [1, 2, 4]
    star_schema.build_fact(data, star, lookback=timedelta(60))
    assert totals(star) == [2, 4, 10]
    with stopped_before_publishing("fct_trips"):
        star_schema.build_fact(data, star, full_refresh=True)
    assert totals(star) == [2, 4, 10]
    star_schema.build_fact(data, star, full_refresh=True, keep_steps=True)
    assert totals(star) == [2, 3, 4, 10]
    assert (star.united.read().count(), star.trips.read().count()) == (5, 4)


def test_merge_fact_rejects_schema_mismatch(data, star):
    fact_df = build_trip_fact(
        data.trips_by_service(METERED), data.zones, data.payment_descriptions
    )
    wrong_type_df = fact_df.withColumn("extra", F.col("extra").cast("double"))
    for invalid_df in (
        wrong_type_df,
        fact_df.drop("extra"),
        fact_df.withColumn("remark", F.lit("")),
    ):
        with pytest.raises(SchemaError):
            merge_fact(star.fact, invalid_df)
    assert not star.fact.exists()


def test_interrupted_dev_build_reruns_without_affecting_production(
    data, warehouse, star
):
    dev_star = StarSchema.open(warehouse, "dev", Interval.of_month(date(2021, 2, 1)))
    with stopped_before_publishing("monthly_zone_revenue"):
        star_schema.build_star_schema(data, dev_star)
    report = star_schema.build_star_schema(data, dev_star)
    assert report.passed and report.results.count() == 31
    assert column(dev_star.mart.read(), "revenue_monthly_total_amount") == [10]
    assert not star.fact.exists() and not star.mart.exists()


def test_mart_refresh_does_not_rewrite_unchanged_years(data, star):
    all_trips = data.trips_by_service(METERED)
    initial_trips = data.extracted_before(LATER).trips_by_service(METERED)
    star.mart.replace(build_mart_from_raw(initial_trips, data.zones))
    files_before = star.mart.read(Interval.of_year(2020)).inputFiles()
    refresh_mart_from_raw(
        star.mart,
        all_trips,
        data.extracted_since(LATER).trips_by_service(METERED),
        data.zones,
    )
    assert star.mart.read(Interval.of_year(2020)).inputFiles() == files_before
    assert to_multiset(star.mart.read()) == to_multiset(
        build_mart_from_raw(all_trips, data.zones)
    )


def test_mart_sync_recomputes_only_changed_months(data, star):
    star_schema.build_fact(data.extracted_before(LATER), star)
    sync_mart_with_fact(star.mart, star.fact)
    files_before = star.mart.read(Interval.of_year(2020)).inputFiles()
    star_schema.build_fact(data, star)
    sync_mart_with_fact(star.mart, star.fact)
    assert star.mart.read(Interval.of_year(2020)).inputFiles() == files_before
    assert column(star.mart.read(), "revenue_monthly_total_amount") == [1, 2, 4]
    star_schema.build_fact(data.extracted_since(LATER), star, full_refresh=True)
    sync_mart_with_fact(star.mart, star.fact)
    assert to_multiset(star.mart.read()) == to_multiset(
        monthly_zone_revenue(star.fact.read())
    )


def test_quality_checks_cover_trips_missed_by_incremental_fact(spark, medium_dir, star):
    dataset = Dataset(spark, medium_dir)
    star_schema.build_fact(dataset.extracted_before(ts("2021-03-15")), star)
    failed_checks = star_schema.build_star_schema(dataset, star).failed
    null_counts = {
        row.table_name: row.failures
        for row in failed_checks
        if row.column_name == "pickup_datetime"
    }
    assert (null_counts["int_trips"], null_counts["fct_trips"]) == (14, 10)
