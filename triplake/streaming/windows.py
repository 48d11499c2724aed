"""Streaming jobs that maintain windowed aggregate tables from the ride stream."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions.times import MAX_EPOCH_MILLIS
from triplake.operators.joins import join_lookup
from triplake.sinks.merges import merge_by_key
from triplake.sinks.table import Table, Warehouse
from triplake.streaming.event_time import (
    FIVE_MINUTES,
    ONE_HOUR,
    WATERMARK_DELAY,
    aggregate_by_window,
    trips_and_revenue,
)
from triplake.streaming.job import StreamJob, append_to, merge_into
from triplake.streaming.rides import decode_rides
from triplake.streaming.topics import parquet_stream

_CLOSED_COUNTS_TABLE = "closed_zone_counts"


def zone_revenue_job(
    messages: DataFrame,
    warehouse: Warehouse,
    delay: timedelta = WATERMARK_DELAY,
    grain: str = "day",
) -> StreamJob:
    """Aggregate trips and revenue per five-minute window and pickup zone, partitioned by ``grain``."""
    keys = ["pulocationid"]
    totals = aggregate_by_window(
        decode_rides(messages), FIVE_MINUTES, keys, trips_and_revenue(), delay
    )
    table = warehouse.table("zone_revenue_5min", "window_start", grain)
    return _upsert_windows(table, totals, keys)


def hourly_tips_job(
    messages: DataFrame, warehouse: Warehouse, delay: timedelta = WATERMARK_DELAY
) -> StreamJob:
    """Sum tips per hour."""
    measures = [F.sum("tip_amount").alias("total_tip_amount")]
    totals = aggregate_by_window(decode_rides(messages), ONE_HOUR, [], measures, delay)
    return _upsert_windows(
        warehouse.table("hourly_tips", "window_start", "month"), totals, []
    )


def borough_revenue_job(
    messages: DataFrame,
    warehouse: Warehouse,
    zones: DataFrame,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamJob:
    """Aggregate trips, revenue and cross-borough trips per hour and pickup borough."""
    rides = decode_rides(messages)
    rides = join_lookup(
        rides, "pulocationid", zones, "locationid", {"pickup_borough": "borough"}
    )
    rides = join_lookup(
        rides, "dolocationid", zones, "locationid", {"dropoff_borough": "borough"}
    )
    trips, revenue = trips_and_revenue()
    cross_borough_trips = F.count_if(
        F.col("pickup_borough") != F.col("dropoff_borough")
    )
    keys = ["pickup_borough"]
    measures = [trips, cross_borough_trips.alias("cross_borough_trips"), revenue]
    table = warehouse.table("borough_hourly_revenue", "window_start", "month")
    return _upsert_windows(
        table, aggregate_by_window(rides, ONE_HOUR, keys, measures, delay), keys
    )


def closed_zone_counts_job(
    messages: DataFrame, warehouse: Warehouse, delay: timedelta = WATERMARK_DELAY
) -> StreamJob:
    """Count rides per five-minute window and zone, writing each row once, when its window closes.

    The output is append-only, for consumers that cannot handle updates. The latest windows stay open
    until later rides advance the watermark, or until :func:`end_zone_counts_input` is called.
    """
    rides = decode_rides(messages).select("pickup_ms", "pulocationid")
    end_markers = parquet_stream(
        warehouse.spark, f"{_get_end_marker_path(warehouse)}/*", "pickup_ms bigint"
    )
    counts = aggregate_by_window(
        rides.unionByName(end_markers, allowMissingColumns=True),
        FIVE_MINUTES,
        ["pulocationid"],
        [F.count("*").alias("num_trips")],
        delay,
    )
    return append_to(warehouse.appended(_CLOSED_COUNTS_TABLE), counts)


def end_zone_counts_input(warehouse: Warehouse) -> None:
    """Write an end-of-input marker that closes all windows in :func:`closed_zone_counts_job`.

    The marker's timestamp is later than any valid pickup time, so it advances the watermark past all
    rides. The marker's own window never closes, so it never appears in the output.
    """
    end_marker = warehouse.spark.range(1, numPartitions=1).select(
        F.lit(2 * MAX_EPOCH_MILLIS).alias("pickup_ms")
    )
    end_marker.write.mode("append").parquet(f"{_get_end_marker_path(warehouse)}/mark")


def _get_end_marker_path(warehouse: Warehouse) -> str:
    return f"{warehouse.path(_CLOSED_COUNTS_TABLE)}/end_of_input"


def _upsert_windows(table: Table, totals: DataFrame, keys: Sequence[str]) -> StreamJob:
    """Upsert the windows updated by each batch, so that open windows show their running totals."""
    merge_keys = ["window_start", *keys]
    return merge_into(
        table,
        totals,
        "update",
        lambda updates: merge_by_key(table, updates, merge_keys),
    )
