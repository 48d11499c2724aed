"""Batch reports over the stored ride topic, for tuning and validating the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions.casts import AMOUNT_TOTAL_TYPE
from triplake.functions.columns import floor_to_multiple
from triplake.functions.times import from_epoch_millis
from triplake.operators.ranking import top_n
from triplake.operators.running import with_preceding_max
from triplake.operators.schemas import union_by_name
from triplake.session import materialize
from triplake.streaming.event_time import FIVE_MINUTES, ONE_HOUR, to_millis
from triplake.streaming.rides import decode_rides
from triplake.streaming.sessions import aggregate_ride_buckets, zone_sessions


def lateness_audit(messages: DataFrame, delays_in_seconds: Sequence[int]) -> DataFrame:
    """Count the rides that would be late or dropped under each watermark delay.

    A ride is dropped if its five-minute window has closed by the time it arrives. This assumes
    the watermark advances with every message, so it is an upper bound for a micro-batch job.
    """
    arrival_order = ["published_at", "message_id"]
    rides = with_preceding_max(
        messages, arrival_order, "pickup_ms", "latest_ms", prepare=decode_rides
    )
    window_end = floor_to_multiple("pickup_ms", to_millis(FIVE_MINUTES)) + to_millis(
        FIVE_MINUTES
    )

    def build_delay_metrics(delay: int) -> Column:
        watermark = F.col("latest_ms") - delay * 1000
        is_dropped = window_end <= watermark
        return F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.count("*").alias("ride_count"),
            F.count_if(F.col("pickup_ms") < watermark).alias("behind_count"),
            F.count_if(is_dropped).alias("lost_count"),
            F.zeroifnull(F.sum(F.when(is_dropped, F.col("total_amount")))).alias(
                "lost_revenue"
            ),
        )

    delay_metrics = F.array(*map(build_delay_metrics, delays_in_seconds)).alias(
        "outcomes"
    )
    return rides.agg(delay_metrics).select(F.inline_outer("outcomes"))


def peak_windows(messages: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top five-minute zone windows and zone sessions by trips, and top hours by tips.

    Messages are decoded once and pre-aggregated into five-minute buckets for all three rankings.
    """
    tip_sum = F.sum("tip_amount").alias("tip_amount")
    buckets = materialize(
        aggregate_ride_buckets(decode_rides(messages), extra=[tip_sum])
    )
    hour_start = from_epoch_millis(floor_to_multiple("first_ms", to_millis(ONE_HOUR)))
    hourly_tips = (
        buckets.groupBy(hour_start.alias("window_start"))
        .agg(tip_sum)
        .filter("tip_amount IS NOT NULL")
        .withColumn("pulocationid", F.lit(None).cast("bigint"))
    )

    def rank_windows(
        kind: str, windows: DataFrame, end: Column, metric_column: str
    ) -> DataFrame:
        metrics = windows.select(
            "window_start",
            end.alias("window_end"),
            "pulocationid",
            F.col(metric_column).cast(AMOUNT_TOTAL_TYPE).alias("peak_value"),
        )
        sort_keys = [
            F.desc("peak_value"),
            F.asc("window_start"),
            F.asc_nulls_last("pulocationid"),
        ]
        ranked = top_n(metrics, sort_keys, limit, "peak_rank")
        return ranked.select(F.lit(kind).alias("kind"), "peak_rank", *metrics.columns)

    start = F.col("window_start")
    return union_by_name(
        [
            rank_windows(
                "zone_window", buckets, start + F.lit(FIVE_MINUTES), "num_trips"
            ),
            rank_windows(
                "zone_session", zone_sessions(buckets), F.col("window_end"), "num_trips"
            ),
            rank_windows(
                "tip_hour", hourly_tips, start + F.lit(ONE_HOUR), "tip_amount"
            ),
        ]
    )
