"""Message sources and sinks: Parquet files, JSON Lines files and Kafka.

Every reader starts at the earliest message and processes the whole backlog as one micro-batch, so
none of it is treated as late data. Message streams have a ``payload`` column.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake import files
from triplake.functions.times import to_epoch_millis
from triplake.operators.schemas import to_ddl
from triplake.services import Service
from triplake.sources.raw_schemas import RAW_COLUMNS

TOPIC_SCHEMA = "message_id bigint, published_at timestamp_ntz, payload string"


def parquet_stream(
    spark: SparkSession, path: str, schema: str = TOPIC_SCHEMA
) -> DataFrame:
    """Stream Parquet data from a file, a directory receiving new files, or a glob pattern."""
    # The file source rejects a path to a single file, but accepts a glob that matches only that file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return spark.readStream.schema(schema).parquet(f"{parent}{separator}{{{name}}}")


def read_raw_trip_stream(spark: SparkSession, path: str, service: Service) -> DataFrame:
    """Stream a service's raw Parquet files as they arrive."""
    return parquet_stream(spark, path, to_ddl(RAW_COLUMNS[service]))


def json_lines_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream text files from a directory recursively, with one message per line."""
    return spark.readStream.text(folder, recursiveFileLookup=True).toDF("payload")


def read_kafka_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Stream a Kafka topic. Requires the ``spark-sql-kafka`` package."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, deriving the message ID from the partition and offset."""
    return records.selectExpr(
        "shiftleft(bigint(partition), 48) + offset AS message_id",
        "convert_timezone('UTC', CAST(timestamp AS timestamp_ntz)) AS published_at",
        "CAST(value AS string) AS payload",
    )


def send_to_folder(messages: DataFrame, folder: str) -> None:
    """Append the payloads to a directory that :func:`json_lines_stream` reads."""
    messages.select("payload").write.mode("append").text(folder)


def send_at_once(messages: DataFrame, folder: str) -> None:
    """Like :func:`send_to_folder`, but atomic: a running stream sees all of the payloads or none."""
    spark = messages.sparkSession
    staging_dir = files.UniqueDirectory(spark, f"{folder}/_drafts")
    send_to_folder(messages, staging_dir.path)
    files.move(spark, staging_dir.path, f"{folder}/{staging_dir.name}")


def send_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Send the payloads to a Kafka topic. Requires the ``spark-sql-kafka`` package."""
    options = {"kafka.bootstrap.servers": servers, "topic": topic}
    messages.select(F.col("payload").alias("value")).write.format("kafka").options(
        **options
    ).save()


class MessageReplayer:
    """Replays stored messages as a stream, in batches ordered by arrival time."""

    def __init__(self, messages: DataFrame, folder: str, instalments: int) -> None:
        self._spark = messages.sparkSession
        self._waiting = f"{folder}/waiting"
        self._arrived = f"{folder}/arrived"
        with_arrival = messages.withColumn("arrival", to_epoch_millis("published_at"))
        probabilities = [i / instalments for i in range(1, instalments)]
        boundaries = with_arrival.approxQuantile("arrival", probabilities, 0.01)
        batch_index = sum(
            ((F.col("arrival") > boundary).cast("int") for boundary in boundaries),
            F.lit(0),
        )
        batched = with_arrival.withColumn(
            "instalment", F.format_string("%06d", batch_index)
        ).drop("arrival")
        batched.write.partitionBy("instalment").parquet(self._waiting)

    def stream(self) -> DataFrame:
        return parquet_stream(self._spark, f"{self._arrived}/*")

    def instalments(self) -> Iterator[int]:
        """Atomically publish one batch of files per iteration and yield its index."""
        for batch_index, name in enumerate(
            files.list_names(self._spark, self._waiting)
        ):
            files.move(
                self._spark, f"{self._waiting}/{name}", f"{self._arrived}/{batch_index}"
            )
            yield batch_index
