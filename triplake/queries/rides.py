"""Entry points for the streaming jobs and batch reports over the stored ride topic."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake import files
from triplake.analytics import ride_reports
from triplake.functions.times import moment
from triplake.interval import Interval
from triplake.operators.schemas import union_by_name
from triplake.queries.common import create_temp_warehouse, get_raw_dataset
from triplake.services import GREEN
from triplake.session import map_concurrently
from triplake.streaming import archives, sessions, windows
from triplake.streaming.publish import publish_rides, replay_rides
from triplake.streaming.rides import MESSAGE_SCHEMA
from triplake.streaming.topics import (
    MessageReplayer,
    json_lines_stream,
    parquet_stream,
    read_raw_trip_stream,
    send_at_once,
    send_to_folder,
)

RESTART_AT = datetime(2025, 12, 16, 18, 2, 30)
OUTAGES_END_AT = (datetime(2025, 12, 10, 8, 30), datetime(2025, 12, 20, 18))
REPLAY_BATCH_COUNT = 3
AUDITED_DELAYS = (0, 5, 60, 600, 3600, 86400)

_TOPIC = "ride_messages"


def ride_event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the green trips as JSON messages, then read back and parse each payload."""
    warehouse = create_temp_warehouse(spark)
    topic_path = warehouse.path("topic")
    trips = get_raw_dataset(spark, data_dir).trips(GREEN)
    send = partial(send_to_folder, folder=topic_path)
    publish_rides(trips, send, set_aside=warehouse.table("unpublished_trips"))
    message = F.from_json("value", MESSAGE_SCHEMA).alias("message")
    published = spark.read.text(topic_path).select(
        F.col("value").alias("payload"), message
    )
    flattened = published.select("payload", "message.*")
    return flattened.toDF(*map(str.lower, flattened.columns))


def ride_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic from the beginning, decoding each message or flagging it as invalid."""
    job = archives.message_archive_job(
        _read_message_stream(spark, data_dir), create_temp_warehouse(spark)
    )
    return job.drain().drop("published_at", "payload")


def stream_zone_revenue_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count and revenue per five-minute window and pickup zone."""
    return windows.zone_revenue_job(
        _read_message_stream(spark, data_dir), create_temp_warehouse(spark)
    ).drain()


def stream_hourly_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum tips per hourly window."""
    return windows.hourly_tips_job(
        _read_message_stream(spark, data_dir), create_temp_warehouse(spark)
    ).drain()


def stream_borough_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly trip count, revenue and cross-borough rides per pickup borough."""
    messages = _read_message_stream(spark, data_dir)
    zones = get_raw_dataset(spark, data_dir).zones
    return windows.borough_revenue_job(
        messages, create_temp_warehouse(spark), zones
    ).drain()


def stream_global_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute global session windows with a five-minute gap, broken down by pickup zone."""
    return sessions.citywide_sessions_job(
        _read_message_stream(spark, data_dir), create_temp_warehouse(spark)
    ).drain()


def stream_zone_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session windows keyed by pickup zone with a five-minute gap."""
    return sessions.zone_sessions_job(
        _read_message_stream(spark, data_dir), create_temp_warehouse(spark)
    ).drain()


def stream_long_ride_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of all rides, rides over five miles and rejected messages."""
    return archives.ride_counter_job(
        _read_message_stream(spark, data_dir), create_temp_warehouse(spark)
    ).drain()


def stream_dedup_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ride stream, dropping redelivered rides."""
    job = archives.distinct_rides_job(
        _read_message_stream(spark, data_dir), create_temp_warehouse(spark)
    )
    return job.drain().drop("pickup_ms")


def stream_trip_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each green trip from a stream of raw files."""
    dataset = get_raw_dataset(spark, data_dir)
    trip_stream = read_raw_trip_stream(spark, dataset.path(GREEN.table), GREEN)
    job = archives.latest_trips_job(
        trip_stream, create_temp_warehouse(spark), GREEN, dataset.payment_names
    )
    return job.drain()


def stream_restart_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate five-minute revenue across a restart, dropping late rides for closed windows."""
    messages = get_raw_dataset(spark, data_dir).table(_TOPIC)
    warehouse = create_temp_warehouse(spark)
    topic_path = warehouse.path("topic")
    before_restart = F.col("published_at") < moment(RESTART_AT)
    for batch in (messages.filter(before_restart), messages.filter(~before_restart)):
        batch.write.mode("append").parquet(topic_path)
        revenue = windows.zone_revenue_job(
            parquet_stream(spark, topic_path), warehouse
        ).drain()
    return revenue


def stream_session_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute global and zone sessions across two restarts, with session merges and late rides."""
    messages = get_raw_dataset(spark, data_dir).table("outage_ride_messages")
    warehouse = create_temp_warehouse(spark)
    topic_path = warehouse.path("topic")
    job_factories = {
        "global": sessions.citywide_sessions_job,
        "zone": sessions.zone_sessions_job,
    }

    def run_session_job(scope: str) -> DataFrame:
        result = job_factories[scope](
            parquet_stream(spark, topic_path), warehouse
        ).drain()
        return result.select(F.lit(scope).alias("scope"), "*")

    for run_bounds in pairwise([datetime.min, *OUTAGES_END_AT, datetime.max]):
        messages.filter(Interval(*run_bounds).holds("published_at")).write.mode(
            "append"
        ).parquet(topic_path)
        results = map_concurrently(spark, run_session_job, job_factories)
    return union_by_name(results)


def trip_replay_live_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate five-minute revenue in a running job while green trips are replayed in order."""
    trips = get_raw_dataset(spark, data_dir).trips(GREEN)
    warehouse = create_temp_warehouse(spark)
    topic_path = warehouse.path("topic")
    files.make_directory(spark, topic_path)
    job = windows.zone_revenue_job(
        json_lines_stream(spark, topic_path), warehouse, grain="month"
    )
    query = job.start(every="0 seconds")

    def send_batch(batch: DataFrame) -> None:
        send_at_once(batch, topic_path)
        query.processAllAvailable()

    try:
        replay_rides(
            trips, send_batch, warehouse.table("unpublished_trips"), REPLAY_BATCH_COUNT
        )
    finally:
        query.stop()
    return job.result()


def stream_live_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in batches and write ride counts per window and zone as windows close."""
    messages = get_raw_dataset(spark, data_dir).table(_TOPIC)
    warehouse = create_temp_warehouse(spark)
    replayer = MessageReplayer(messages, warehouse.path("topic"), REPLAY_BATCH_COUNT)
    job = windows.closed_zone_counts_job(replayer.stream(), warehouse)
    query = job.start(every="0 seconds")
    try:
        for _ in replayer.instalments():
            query.processAllAvailable()
        windows.end_zone_counts_input(warehouse)
        query.processAllAvailable()
    finally:
        query.stop()
    return job.result()


def ride_lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rides and revenue that watermark delays from zero to one day would drop."""
    return ride_reports.lateness_audit(
        get_raw_dataset(spark, data_dir).table(_TOPIC), AUDITED_DELAYS
    )


def peak_ride_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten zone windows and zone sessions by trip count and top ten hours by tips."""
    return ride_reports.peak_windows(get_raw_dataset(spark, data_dir).table(_TOPIC))


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return parquet_stream(spark, get_raw_dataset(spark, data_dir).path(_TOPIC))
