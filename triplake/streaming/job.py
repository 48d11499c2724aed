"""Configure and run Structured Streaming jobs."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from triplake.session import settings
from triplake.sinks.table import AppendOnlyTable, Table

TRIGGER_INTERVAL = "10 seconds"
SUPERSEDED_RETENTION = timedelta(hours=1)

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

# A query copies the session config on startup, so queries with overrides must start one at a time.
_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A stream with its output ``mode``, sink and checkpoint. ``result`` reads the job's output.

    The checkpoint is stored alongside the output, so a job recreated on the same warehouse resumes
    where the previous run stopped.
    """

    spark: SparkSession
    writer: DataStreamWriter
    mode: str
    result: Callable[[], DataFrame]

    def start(self, every: str = TRIGGER_INTERVAL) -> StreamingQuery:
        """Run until stopped, processing input and checkpointing at the given trigger interval."""
        return self._start(processingTime=every)

    def drain(self) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self._start(availableNow=True).awaitTermination()
        return self.result()

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        conf_overrides = {
            # With multiple stateful operators allowed, Spark would close windows one batch late.
            "spark.sql.streaming.statefulOperator.allowMultiple": "false",
            # Only append mode has output to emit when the watermark advances without new data.
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                self.mode == "append"
            ).lower(),
        }
        with _start_lock, settings(self.spark, conf_overrides):
            return self.writer.outputMode(self.mode).trigger(**trigger).start()


def merge_into(
    table: Table, stream: DataFrame, mode: str, merge: Callable[[DataFrame], object]
) -> StreamJob:
    """Pass each micro-batch to ``merge``, which must be idempotent as a restart may replay one."""
    return merge_into_with_batch_id(table, stream, mode, lambda batch, _: merge(batch))


def merge_into_with_batch_id(
    table: Table,
    stream: DataFrame,
    mode: str,
    merge: Callable[[DataFrame, int], object],
) -> StreamJob:
    """Pass each micro-batch to ``merge`` with its batch ID, which is stable across replays."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Spark disables AQE for stateful streams. The streaming query is already planned here,
        # so restore the setting: the merge needs AQE to colocate each partition's rows.
        with settings(
            batch.sparkSession,
            {_AQE_ENABLED_KEY: table.spark.conf.get(_AQE_ENABLED_KEY)},
        ):
            merge(batch, batch_id)
        tidy(table)

    table.create_if_absent(stream.schema)
    writer = stream.writeStream.option("checkpointLocation", f"{table.path}/checkpoint")
    return StreamJob(
        stream.sparkSession, writer.foreachBatch(process_batch), mode, table.read
    )


def tidy(table: Table) -> None:
    """Compact small files and vacuum superseded ones, which accumulate with frequent writes."""
    table.compact()
    table.discard_own_superseded(SUPERSEDED_RETENTION)


def append_to(
    table: AppendOnlyTable, stream: DataFrame, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Append each row exactly once using Spark's built-in file sink."""
    table.create_if_absent(stream.schema)
    writer = (
        stream.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .options(path=table.data, checkpointLocation=f"{table.path}/checkpoint")
    )
    return StreamJob(stream.sparkSession, writer, "append", table.read)
