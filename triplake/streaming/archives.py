"""Streaming jobs that accept arbitrarily late data: message archive, counters and latest trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions.times import to_epoch_millis
from triplake.plans.interval_staging import stage_latest_trips, get_latest_versions
from triplake.services import Service
from triplake.sinks.merges import insert_new, upsert_by_precedence
from triplake.sinks.partitioning import PeriodPartitioning
from triplake.sinks.table import Table, Warehouse
from triplake.sources.dataset import with_standard_names
from triplake.streaming.job import StreamJob, append_to, merge_into
from triplake.streaming.rides import decode_messages, decode_rides, with_utc_timestamps

LONG_RIDE_MILES = 5.0


def message_archive_job(messages: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Archive each message once: rides as typed columns, others separately as a raw ``payload``."""
    decoded_df = with_utc_timestamps(decode_messages(messages))
    archive_df = decoded_df.withColumn(
        "payload", F.when(~F.col("is_ride"), F.col("payload"))
    )
    return append_to(
        warehouse.appended("ride_archive"), archive_df, partition_by=["is_ride"]
    )


def distinct_rides_job(messages: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Store deduplicated rides, regardless of how often or how late duplicates arrive.

    Deduplicates against the target table, because streaming state would either grow unbounded or
    have to evict old rides. Each micro-batch reads only the partitions for its pickup dates. Files
    are sorted by ``pickup_ms``, so Parquet can also skip data outside the batch's time range.
    """
    rides = with_utc_timestamps(decode_rides(messages.select("payload")))
    rides = rides.withColumn("pickup_ms", to_epoch_millis("pickup_datetime"))
    partitioning = PeriodPartitioning("pickup_datetime", "day")
    table = Table(
        warehouse.spark, warehouse.path("distinct_rides"), partitioning, ["pickup_ms"]
    )
    return merge_into(
        table,
        rides,
        "append",
        lambda batch: insert_new(table, batch.distinct(), batch.columns),
    )


def ride_counter_job(
    messages: DataFrame, warehouse: Warehouse, long_ride_miles: float = LONG_RIDE_MILES
) -> StreamJob:
    """Maintain a single row with running counts of rides, long rides and rejected messages."""
    counters = decode_messages(messages).agg(
        F.count_if("is_ride").alias("ride_count"),
        F.count_if(F.col("trip_distance") > long_ride_miles).alias("long_ride_count"),
        F.count_if(~F.col("is_ride")).alias("rejected_count"),
    )
    table = warehouse.table("ride_counters")
    if not table.exists():
        initial_counts = (
            F.lit(0).cast("bigint").alias(name) for name in counters.columns
        )
        table.replace(warehouse.spark.range(1, numPartitions=1).select(*initial_counts))
    return merge_into(table, counters, "complete", table.replace)


def latest_trips_job(
    raw_trips: DataFrame,
    warehouse: Warehouse,
    service: Service,
    payment_names: DataFrame | None,
) -> StreamJob:
    """Upsert the latest version of each trip from a stream of a service's raw files.

    Incoming and existing versions are ranked by the same precedence, so the result is independent
    of arrival order, batching and replays. A new table is partitioned by day, so a correction
    rewrites only that day's partition. An existing table keeps its partitioning.
    """
    table = warehouse.table(f"latest_{service.name}_trips", "pickup_datetime", "day")
    if table.exists():
        table = Table.open(table.spark, table.path)
    trips = with_standard_names(raw_trips)
    table.create_if_absent(stage_latest_trips(trips, service, payment_names).schema)

    def upsert(batch: DataFrame) -> None:
        staged_df = stage_latest_trips(batch, service, payment_names)
        upsert_by_precedence(
            table,
            staged_df,
            ["trip_id"],
            lambda versions: get_latest_versions(versions, service),
        )

    return merge_into(table, trips, "append", upsert)
