"""Test queries with no SQL equivalent using brute force, round trips or holdout accuracy."""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections import defaultdict
from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests import brute_force
from tests.runs import Result, parametrize_datasets
from triplake.analytics import trip_models
from triplake.queries import loads, loads_sql, models, models_sql, rides, rides_sql
from triplake.services import YELLOW
from triplake.sources.dataset import Dataset

MODEL_DATASETS = ("medium_dir", "awkward_dir", "empty_dir")


def fetch_rows_by_key(
    result: Result, statement: str, num_key_cols: int
) -> dict[tuple, tuple]:
    return {
        row[:num_key_cols]: row[num_key_cols:]
        for row in result.sql(statement).fetchall()
    }


@parametrize_datasets(rides.ride_event_publish)
def test_published_messages_round_trip(result):
    for payload, *values in result.rows:
        message = {field.lower(): value for field, value in json.loads(payload).items()}
        assert message == dict(zip(result.schema.names[1:], values))
    decoded = replace(
        result, schema=result.schema[1:], rows=[row[1:] for row in result.rows]
    )
    decoded.assert_matches(rides_sql.PUBLISHED_VALUES)


@parametrize_datasets(rides.stream_live_zone_counts)
def test_live_counts_are_between_on_time_and_total_ride_counts(result):
    assert (
        result.columns
        == "window_start timestamp_ntz, pulocationid bigint, num_trips bigint"
    )
    counts = result.by_key(2)
    bounds = fetch_rows_by_key(result, rides_sql.ZONE_COUNT_BOUNDS, 2)
    assert counts.keys() <= bounds.keys()
    assert all(
        low <= counts.get(group, [0])[0] <= high
        for group, (low, high) in bounds.items()
    )


@parametrize_datasets(loads.paged_api_evolving_load)
def test_inferred_schema_load_preserves_all_api_record_values(result):
    records_sql = f"""SELECT export_id, page_no, record_no, body
        FROM ({loads_sql.LISTED_TRIPS}) JOIN trip_api_pages USING (export_id, page_no)"""
    converters = {"json": json.loads, "timestamp_ntz": str}
    bodies = fetch_rows_by_key(result, records_sql, 3)
    loaded = result.by_key(3)
    assert loaded.keys() == bodies.keys()
    for key, (body,) in bodies.items():
        record = json.loads(body)[key[-1] - 1]
        assert {
            field: value for field, value in record.items() if value is not None
        } == {
            column.metadata["field"]: converters.get(
                column.metadata["holds"], type(value)
            )(value)
            for column, value in zip(result.schema[3:], loaded[key])
            if value is not None
        }


@parametrize_datasets(models.approx_distinct_trips, datasets=MODEL_DATASETS)
def test_distinct_estimates_are_within_five_percent(result):
    estimated = result.by_key(2)
    exact = fetch_rows_by_key(result, models_sql.EXACT_DISTINCT_TRIPS, 2)
    assert estimated == {
        group: (row_count, pytest.approx(distinct_count, rel=0.05, abs=2))
        for group, (row_count, distinct_count) in exact.items()
    }


@parametrize_datasets(models.approx_trip_percentiles, datasets=MODEL_DATASETS)
def test_approx_percentiles_are_within_rank_tolerance(result):
    estimated = result.by_key(3)
    exact = fetch_rows_by_key(result, models_sql.SORTED_METRIC_VALUES, 3)
    assert estimated.keys() == exact.keys()
    for group, (values,) in exact.items():
        count, *percentiles = estimated[group]
        assert count == len(values) and set(percentiles) <= set(values)
        for quantile, percentile in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert bisect_left(values, percentile) <= (quantile + 0.002) * count + 1
            assert bisect_right(values, percentile) >= (quantile - 0.002) * count - 1


@parametrize_datasets(models.zone_flow_rank)
def test_flow_ranks_match_reference_pagerank(result):
    zones = [
        zone for (zone,) in result.sql("SELECT locationid FROM taxi_zones").fetchall()
    ]
    flows = result.sql(models_sql.ZONE_FLOWS).fetchall()
    assert result.by_key(1) == {
        (zone,): (
            sum(trip_count for source, _, trip_count in flows if source == zone),
            sum(trip_count for _, target, trip_count in flows if target == zone),
            pytest.approx(score, abs=1e-9),
        )
        for zone, score in brute_force.page_rank(zones, flows).items()
    }


@parametrize_datasets(models.zone_travel_times, datasets=MODEL_DATASETS)
def test_travel_times_match_dijkstra(result):
    edges = result.sql(models_sql.ZONE_LINKS).fetchall()
    direct_times = {edge[:2]: edge[2] for edge in edges}
    shortest_paths = brute_force.shortest_paths(edges)
    assert result.by_key(2) == {
        pair: (*path, direct_times.get(pair)) for pair, path in shortest_paths.items()
    }


@parametrize_datasets(models.fare_rate_regression)
def test_fare_rates_match_least_squares_solution(result):
    expected = {}
    for group, (observations,) in fetch_rows_by_key(
        result, models_sql.TARIFF_OBSERVATIONS, 2
    ).items():
        miles, minutes, fares = np.array(observations).T
        design_matrix = np.column_stack([np.ones(len(fares)), miles, minutes])
        coefficients = np.linalg.lstsq(design_matrix, fares)[0]
        rmse = np.sqrt(np.mean((design_matrix @ coefficients - fares) ** 2))
        expected[group] = pytest.approx((len(fares), *coefficients, rmse), rel=1e-8)
    assert result.by_key(2) == expected


@parametrize_datasets(models.zone_demand_clusters, datasets=MODEL_DATASETS)
def test_zones_are_assigned_to_nearest_centroid(result):
    zones = sorted(result.rows)
    pickup_hours = fetch_rows_by_key(result, models_sql.PICKUP_HOURS, 1)
    hourly_counts = [
        np.bincount(pickup_hours[key][0], minlength=24) for key in sorted(pickup_hours)
    ]
    assert [zone[:3] for zone in zones] == [
        (*key, counts.sum(), counts.argmax())
        for key, counts in zip(sorted(pickup_hours), hourly_counts)
    ]
    profiles = np.array([counts / counts.sum() for counts in hourly_counts])
    labels = np.array([zone[3] for zone in zones])
    cluster_ids = list(range(min(4, len(np.unique(profiles, axis=0)))))
    assert list(dict.fromkeys(labels)) == cluster_ids
    centroids = np.array(
        [profiles[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    for profile, label in zip(profiles, labels):
        distances = np.linalg.norm(centroids - profile, axis=1)
        assert distances[label] <= distances.min() + 1e-6


@parametrize_datasets(models.trip_duration_model, datasets=MODEL_DATASETS)
def test_duration_model_beats_median_baseline_on_holdout(result):
    examples = fetch_rows_by_key(result, models_sql.DURATION_EXAMPLES, 5)
    train_durations = [
        minutes for trip, (minutes,) in examples.items() if trip[0].day <= 24
    ]
    assert {trip: values[:1] for trip, values in result.by_key(5).items()} == {
        trip: pytest.approx(minutes)
        for trip, minutes in examples.items()
        if trip[0].day > 24
    }
    assert all(0 < row[-1] < float("inf") for row in result.rows)
    if len(train_durations) >= 1000:
        actual, predicted = np.array([row[-2:] for row in result.rows]).T
        baseline_mae = np.abs(np.median(train_durations) - actual).mean()
        assert np.abs(predicted - actual).mean() <= 0.6 * baseline_mae


@parametrize_datasets(models.card_tip_model, datasets=MODEL_DATASETS)
def test_tip_model_meets_auc_and_calibration_thresholds_on_holdout(result):
    examples = fetch_rows_by_key(result, models_sql.TIP_EXAMPLES, 4)
    holdout = {trip: tipped for trip, tipped in examples.items() if trip[0].day > 24}
    assert {trip: values[:1] for trip, values in result.by_key(4).items()} == holdout
    assert all(0 <= row[-1] <= 1 for row in result.rows)
    if len(examples) - len(holdout) >= 5000:
        scored_pdf = pd.DataFrame(result.rows, columns=result.schema.names)
        ranks = scored_pdf.tip_probability.rank()
        tipped = scored_pdf.tipped
        area_under_roc = (ranks[tipped].mean() - (tipped.sum() + 1) / 2) / (
            ~tipped
        ).sum()
        assert area_under_roc >= 0.65
        assert scored_pdf.tip_probability.mean() == pytest.approx(
            tipped.mean(), abs=0.04
        )


@pytest.mark.parametrize(
    ("outcome", "changed"),
    [("tip_amount", "0"), ("dropoff_datetime", "pickup_datetime + INTERVAL 1 HOUR")],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, small_dir, outcome, changed
):
    # A session cannot be serialised after observing metrics, so models must not reference it.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    dataset = Dataset(spark, small_dir)

    def get_predictions(trips_df) -> dict[tuple, float]:
        if outcome == "tip_amount":
            scored_df = trip_models.predict_tipping(trips_df, dataset.zones)
        else:
            scored_df = trip_models.predict_durations(trips_df).drop(outcome)
        return {row[:4]: row[-1] for row in scored_df.collect()}

    perturbed_outcome = F.expr(f"if(day(pickup_datetime) > 24, {changed}, {outcome})")
    before = get_predictions(dataset.trips(YELLOW))
    after = get_predictions(
        dataset.trips(YELLOW).withColumn(outcome, perturbed_outcome)
    )
    assert before and {trip: after[trip] for trip in before} == pytest.approx(before)


@parametrize_datasets(rides.stream_session_restart, datasets=["medium_dir"])
def test_sessions_contain_exactly_on_time_rides_after_restart(result):
    all_rides = result.sql(rides_sql.OUTAGE_RIDES).fetchall()
    expected = defaultdict(list)
    for scope, per_zone in (("global", False), ("zone", True)):
        runs = [[] for _ in range(3)]
        for run, time, zone, amount in all_rides:
            runs[run].append((time, zone if per_zone else None, zone, amount))
        on_time_rides = brute_force.drop_late_rides(runs, gap=300_000, delay=5_000)
        assert len(on_time_rides) < len(all_rides)
        for group_key in {ride[1] for ride in on_time_rides}:
            group_rides = [ride for ride in on_time_rides if ride[1] == group_key]
            sessions = brute_force.sessionize(
                (ride[0] for ride in group_rides), 300_000
            )
            window_by_time = {
                time: (session[0], session[-1] + 300_000)
                for session in sessions
                for time in session
            }
            for time, _, zone, amount in group_rides:
                bounds = (
                    datetime(1970, 1, 1) + timedelta(milliseconds=ms)
                    for ms in window_by_time[time]
                )
                expected[scope, *bounds, zone].append(amount)
    actual = result.by_key(4)
    assert actual.keys() == expected.keys()
    for key, amounts in expected.items():
        non_null_amounts = [amount for amount in amounts if amount is not None]
        assert actual[key] == (
            len(amounts),
            pytest.approx(sum(non_null_amounts)) if non_null_amounts else None,
        )
