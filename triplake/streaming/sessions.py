"""Streaming jobs that maintain session window tables from the ride stream.

The target table serves as the streaming state. Its watermark is the latest pickup time from previous
batches minus the delay, and sessions that end at or before it are permanently closed. A ride is
dropped as late if it would merge into a closed session, or form a new one that is already closed.
All other rides are included, regardless of age.

Each batch is pre-aggregated into time buckets (see ``operators.sessions``), so the work stays
distributed even when one session covers the whole city. Its sessions are then merged with the open
ones, which are replaced in an atomic commit that also records the batch ID. The cost of a batch is
therefore independent of session length, and replaying a batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake import files
from triplake.functions.columns import floor_to_multiple
from triplake.functions.times import (
    MIN_EPOCH_MILLIS,
    from_epoch_millis,
    to_epoch_millis,
)
from triplake.interval import Interval
from triplake.operators.joins import skew_safe_join
from triplake.operators.sessions import sessionize_globally, sessionize_per_key
from triplake.sinks.merges import replace_interval
from triplake.sinks.table import Table, Warehouse
from triplake.streaming.event_time import (
    FIVE_MINUTES,
    WATERMARK_DELAY,
    to_millis,
    trips_and_revenue,
)
from triplake.streaming.job import StreamJob, merge_into_with_batch_id
from triplake.streaming.rides import decode_rides

_ZONE_KEY = ["pulocationid"]
_SUM_COLUMNS = ["num_trips", "total_revenue"]


def aggregate_ride_buckets(
    rides: DataFrame, gap: timedelta = FIVE_MINUTES, extra: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate trips, revenue and first and last pickup per zone and tumbling window of ``gap``."""
    window_start = from_epoch_millis(
        floor_to_multiple("pickup_ms", to_millis(gap))
    ).alias("window_start")
    pickup_bounds = [
        F.min("pickup_ms").alias("first_ms"),
        F.max("pickup_ms").alias("last_ms"),
    ]
    return rides.groupBy(window_start, *_ZONE_KEY).agg(
        *pickup_bounds, *trips_and_revenue(), *extra
    )


def zone_sessions(buckets: DataFrame, gap: timedelta = FIVE_MINUTES) -> DataFrame:
    """Sessionize ride buckets per pickup zone."""
    return _to_session_windows(
        sessionize_per_key(buckets, _ZONE_KEY, _SUM_COLUMNS, to_millis(gap)), gap
    )


def citywide_sessions(buckets: DataFrame, gap: timedelta = FIVE_MINUTES) -> DataFrame:
    """Sessionize ride buckets across all zones, returning one row per session and active zone."""
    return _to_session_windows(
        sessionize_globally(buckets, _ZONE_KEY, _SUM_COLUMNS, to_millis(gap)), gap
    )


def zone_sessions_job(
    messages: DataFrame,
    warehouse: Warehouse,
    gap: timedelta = FIVE_MINUTES,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamJob:
    table = warehouse.table("zone_sessions", "window_end", "day")
    return _SessionTable(table, zone_sessions, _ZONE_KEY, gap, delay).fed_by(messages)


def citywide_sessions_job(
    messages: DataFrame,
    warehouse: Warehouse,
    gap: timedelta = FIVE_MINUTES,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamJob:
    table = warehouse.table("citywide_sessions", "window_end", "day")
    return _SessionTable(table, citywide_sessions, [], gap, delay).fed_by(messages)


@dataclass(frozen=True)
class _SessionTable:
    """An incrementally updated session table, with the ``scope`` columns as the session key."""

    table: Table
    sessionize: Callable[[DataFrame, timedelta], DataFrame]
    scope: Sequence[str]
    gap: timedelta
    delay: timedelta

    def fed_by(self, messages: DataFrame) -> StreamJob:
        rides = decode_rides(messages).select("pickup_ms", *_ZONE_KEY, "total_amount")
        self.table.create_if_absent(
            _to_session_windows(aggregate_ride_buckets(rides), self.gap).schema
        )
        return merge_into_with_batch_id(self.table, rides, "append", self._add)

    def _add(self, rides: DataFrame, batch_id: int) -> None:
        if batch_id <= self.table.snapshot().progress.get("batch", -1):
            return
        latest_ms = self._latest_pickup_ms()
        progress = {"batch": batch_id}
        with files.temporary_tables(rides.sparkSession) as materialize:
            if latest_ms is None:
                sessions = self.sessionize(
                    materialize(aggregate_ride_buckets(rides, self.gap)), self.gap
                )
                self.table.publish(self.table.write(sessions).noting(progress))
                return
            min_open_end_ms = max(
                latest_ms - to_millis(self.delay) + 1, MIN_EPOCH_MILLIS
            )
            open_interval = Interval.since(_epoch_ms_to_datetime(min_open_end_ms))
            open_sessions = self.table.read(open_interval)
            on_time_rides = self._timely(
                rides, open_sessions, open_interval, min_open_end_ms, materialize
            )
            new_sessions = self.sessionize(
                materialize(aggregate_ride_buckets(on_time_rides, self.gap)), self.gap
            )
            sessions = self._united(open_sessions.unionByName(new_sessions), latest_ms)
            replace_interval(self.table, sessions, open_interval, progress=progress)

    def _latest_pickup_ms(self) -> int | None:
        snapshot = self.table.snapshot()
        if not snapshot.folders:
            return None
        latest_partition = snapshot.only(
            {self.table.partitioning.latest(snapshot.partitions)}
        ).read()
        return latest_partition.agg(F.max(to_epoch_millis("window_end"))).first()[
            0
        ] - to_millis(self.gap)

    def _timely(
        self,
        rides: DataFrame,
        open_sessions: DataFrame,
        open_interval: Interval,
        min_open_end_ms: int,
        materialize: files.Materializer,
    ) -> DataFrame:
        """Drop late rides, keeping those past their key's closed sessions that join or start an open one."""
        # A closed session matters only if it ends within a gap before an open one or the watermark.
        snapshot = self.table.snapshot()
        partitioning = self.table.partitioning
        lookback = Interval.since(
            _epoch_ms_to_datetime(min_open_end_ms - to_millis(self.gap))
        )
        boundaries = F.array("window_start", F.col("window_start") - F.lit(self.gap))
        boundary_days = self.table.partitions_of(
            open_sessions.select(F.explode(boundaries).alias("window_end"))
        )
        candidates = snapshot.only(
            boundary_days | partitioning.touched(snapshot.partitions, lookback)
        ).read()

        is_open = F.expr(open_interval.holds("window_end"))
        min_open_start = F.min(F.when(is_open, to_epoch_millis("window_start")))
        max_closed_end = F.max(F.when(~is_open, to_epoch_millis("window_end")))
        lower_bound = F.least(min_open_start, F.lit(min_open_end_ms)) - to_millis(
            self.gap
        )
        cutoffs = candidates.groupBy(*self.scope).agg(
            F.greatest(max_closed_end + 1, lower_bound).alias("limit")
        )
        if not self.scope:
            return rides.filter(F.col("pickup_ms") >= cutoffs.first()["limit"])
        # Wrap the join key in a struct so that null zones match each other.
        join_key = F.struct(*self.scope).alias("scope")
        cutoffs = materialize(cutoffs.select(join_key, "limit"))
        rides_with_cutoff = skew_safe_join(
            rides.select(join_key, "*"), cutoffs, ["scope"], "left"
        )
        default_cutoff = F.lit(min_open_end_ms - to_millis(self.gap))
        return rides_with_cutoff.filter(
            F.col("pickup_ms") >= F.coalesce("limit", default_cutoff)
        )

    def _united(self, sessions: DataFrame, latest_ms: int) -> DataFrame:
        """Merge overlapping or adjacent sessions. Those starting after all stored ones end stay separate."""
        start = F.col("window_start")
        standalone_start = F.when(
            to_epoch_millis(start) > latest_ms + to_millis(self.gap), start
        )
        ordered_window = Window.partitionBy(*self.scope, "apart").orderBy(start)
        prev_max_end = F.max("window_end").over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        session_window = Window.partitionBy(*self.scope, "apart", "opening")
        return (
            sessions.withColumn("apart", standalone_start)
            .withColumn("opening", F.when(start <= prev_max_end, None).otherwise(start))
            .withColumn("opening", F.max("opening").over(ordered_window))
            .withColumn("window_end", F.max("window_end").over(session_window))
            .groupBy(F.col("opening").alias("window_start"), "window_end", *_ZONE_KEY)
            .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        )


def _epoch_ms_to_datetime(epoch_ms: int) -> datetime:
    """Convert epoch milliseconds to a naive datetime, clamped to ``datetime.min``."""
    return datetime.min + timedelta(milliseconds=max(epoch_ms - MIN_EPOCH_MILLIS, 0))


def _to_session_windows(sessions: DataFrame, gap: timedelta) -> DataFrame:
    return sessions.select(
        from_epoch_millis("first_ms").alias("window_start"),
        from_epoch_millis(F.col("last_ms") + to_millis(gap)).alias("window_end"),
        *_ZONE_KEY,
        *_SUM_COLUMNS,
    )
