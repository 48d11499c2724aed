"""Publish stored trips as ride messages."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake import files
from triplake.functions.columns import all_not_null
from triplake.functions.times import to_epoch_millis
from triplake.session import run_concurrently
from triplake.sinks.table import Table
from triplake.streaming.rides import ride_payload

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    published: int
    set_aside: int


def publish_rides(
    trips: DataFrame, send: Callable[[DataFrame], None], set_aside: Table
) -> PublishResult:
    """Publish one message per trip in parallel across executors, with no ordering guarantee.

    Trips missing a timestamp or location cannot be windowed and are appended to the ``set_aside``
    quarantine table. ``send`` takes a DataFrame of payloads, like the ``streaming.topics`` senders.
    """
    return _publish(trips, lambda rides: send(rides.select(_payload())), set_aside)


def replay_rides(
    trips: DataFrame,
    send: Callable[[DataFrame], None],
    set_aside: Table,
    num_batches: int,
) -> PublishResult:
    """Publish like :func:`publish_rides`, but in batches ordered by pickup time.

    If ``send`` delivers each batch atomically, as ``topics.send_at_once`` does, no ride arrives
    behind the watermark. Fewer than ``num_batches`` batches are sent only if there are fewer
    distinct pickup times.
    """
    if num_batches < 1:
        raise ValueError("a replay needs at least one instalment")
    spark = trips.sparkSession
    pickup_ms = to_epoch_millis("pickup_datetime")
    probabilities = [i / num_batches for i in range(1, num_batches)]

    def send_in_order(rides: DataFrame) -> None:
        pickup_times = rides.select(pickup_ms.alias("pickup")).distinct()
        quantiles = pickup_times.approxQuantile(
            "pickup", probabilities, 0.1 / num_batches
        )
        bounds = F.lit(quantiles).cast("array<double>")
        batch_id = F.format_string(
            "%09d", F.size(F.filter(bounds, lambda bound: pickup_ms > bound))
        )
        with files.temporary_folder(spark) as staging_dir:
            batched_df = rides.select(_payload(), batch_id.alias("instalment"))
            batched_df.write.partitionBy("instalment").parquet(staging_dir)
            for name in files.list_names(spark, staging_dir):
                send(
                    spark.read.schema("payload string").parquet(f"{staging_dir}/{name}")
                )

    return _publish(trips, send_in_order, set_aside)


def _payload() -> Column:
    return ride_payload().alias("payload")


def _publish(
    trips: DataFrame, send: Callable[[DataFrame], None], set_aside: Table
) -> PublishResult:
    is_complete = all_not_null(
        "pickup_datetime", "dropoff_datetime", "pulocationid", "dolocationid"
    )
    _, _, counts = run_concurrently(
        trips.sparkSession,
        lambda: send(trips.filter(is_complete)),
        lambda: set_aside.append(trips.filter(~is_complete)),
        trips.agg(F.count_if(is_complete), F.count_if(~is_complete)).first,
    )
    result = PublishResult(*counts)
    log.info("published %d rides, set aside %d", result.published, result.set_aside)
    return result
