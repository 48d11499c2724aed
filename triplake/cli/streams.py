"""Subcommands that produce to and consume from the ride topic."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from triplake.cli.command import DATA, DATA_OR_LOADED, WAREHOUSE, Call, Command, Option
from triplake.services import GREEN
from triplake.streaming import archives, publish, sessions, topics, windows
from triplake.streaming.job import TRIGGER_INTERVAL, StreamJob

_JOBS = {
    "zone-revenue": windows.zone_revenue_job,
    "hourly-tips": windows.hourly_tips_job,
    "borough-revenue": windows.borough_revenue_job,
    "closed-zone-counts": windows.closed_zone_counts_job,
    "citywide-sessions": sessions.citywide_sessions_job,
    "zone-sessions": sessions.zone_sessions_job,
    "archive": archives.message_archive_job,
    "distinct-rides": archives.distinct_rides_job,
    "counters": archives.ride_counter_job,
}


def publish_rides(ctx: Call) -> None:
    """Publish the raw green trips as JSON ride messages."""
    options = ctx.options
    trips = ctx.data.trips(GREEN)
    dead_letter_table = ctx.warehouse.table("unpublished_trips")
    if options.kafka:
        send_fn = partial(
            topics.send_to_kafka, servers=options.kafka, topic=options.topic
        )
    else:
        send_fn = partial(topics.send_at_once, folder=options.topic)
    if options.instalments:
        publish.replay_rides(trips, send_fn, dead_letter_table, options.instalments)
    else:
        publish.publish_rides(trips, send_fn, dead_letter_table)


def stream(ctx: Call) -> None:
    """Run a streaming job on the ride topic, resuming from its last checkpoint."""
    job_factory = _JOBS[ctx.options.job]
    lookups = (
        {"zones": ctx.data.zones} if job_factory is windows.borough_revenue_job else {}
    )
    _run_job(ctx, job_factory(_read_messages(ctx), ctx.warehouse, **lookups))


def stream_trips(ctx: Call) -> None:
    """Stream raw Parquet files and keep the latest version of each green trip."""
    dataset = ctx.data
    trip_stream = topics.read_raw_trip_stream(
        ctx.spark, dataset.path(GREEN.table), GREEN
    )
    _run_job(
        ctx,
        archives.latest_trips_job(
            trip_stream, ctx.warehouse, GREEN, dataset.payment_names
        ),
    )


def _run_job(ctx: Call, job: StreamJob) -> None:
    if ctx.options.drain:
        job.drain()
    else:
        job.start(ctx.options.every).awaitTermination()


def _read_messages(ctx: Call) -> DataFrame:
    options = ctx.options
    if options.kafka:
        return topics.read_kafka_stream(ctx.spark, options.kafka, options.topic)
    read_fn = topics.parquet_stream if options.parquet else topics.json_lines_stream
    return read_fn(ctx.spark, options.topic)


_TOPIC = (
    Option(
        "--topic", "folder of messages, or the name of a Kafka topic", required=True
    ),
    Option("--kafka", "Kafka bootstrap servers"),
)
_INSTALMENTS = Option(
    "--instalments", "replay in pickup order, in this many steps", type=int
)
_TRIGGER_OPTIONS = (
    Option("--every", "how often to save progress", default=TRIGGER_INTERVAL),
    Option("--drain", "stop once the waiting input is done", action="store_true"),
)

COMMANDS = (
    Command(publish_rides, *WAREHOUSE, DATA_OR_LOADED, *_TOPIC, _INSTALMENTS),
    Command(
        stream,
        Option("job", "the job to run", choices=list(_JOBS)),
        *WAREHOUSE,
        DATA_OR_LOADED,
        *_TOPIC,
        Option(
            "--parquet", "the folder holds Parquet, not JSON lines", action="store_true"
        ),
        *_TRIGGER_OPTIONS,
    ),
    Command(stream_trips, *WAREHOUSE, DATA, *_TRIGGER_OPTIONS),
)
