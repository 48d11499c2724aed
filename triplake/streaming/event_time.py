"""Tumbling event-time windows on pickup time, finalized by a watermark."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions.times import MIN_EPOCH_MILLIS, from_epoch_millis

FIVE_MINUTES = timedelta(minutes=5)
ONE_HOUR = timedelta(hours=1)
WATERMARK_DELAY = timedelta(seconds=5)

# The initial watermark is the Unix epoch, so Spark would drop rides from a meter whose clock is
# set before 1970. Event time is therefore offset by a whole number of days to count from year 1.
# The watermarks in Spark's progress reports are ahead by the same offset.
EVENT_TIME_OFFSET_MS = -MIN_EPOCH_MILLIS


def to_millis(duration: timedelta) -> int:
    return duration // timedelta(milliseconds=1)


def aggregate_by_window(
    rides: DataFrame,
    window_duration: timedelta,
    keys: Sequence[str],
    aggregations: Sequence[Column],
    watermark_delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Aggregate a streaming or batch DataFrame of rides by ``window_start`` and ``keys``.

    On a stream, a window closes once a ride is picked up at least ``watermark_delay`` after its
    end. Its state is then evicted, and late rides for that window are dropped.
    """
    event_time = F.timestamp_millis(F.col("pickup_ms") + EVENT_TIME_OFFSET_MS)
    window_start = from_epoch_millis(
        F.unix_millis("window.start") - EVENT_TIME_OFFSET_MS
    )
    return (
        rides.withColumn("event_time", event_time)
        .withWatermark("event_time", f"{to_millis(watermark_delay)} milliseconds")
        .groupBy(
            F.window("event_time", f"{to_millis(window_duration)} milliseconds"), *keys
        )
        .agg(*aggregations)
        .select(window_start.alias("window_start"), "*")
        .drop("window")
    )


def trips_and_revenue() -> list[Column]:
    return [
        F.count("*").alias("num_trips"),
        F.sum("total_amount").alias("total_revenue"),
    ]
