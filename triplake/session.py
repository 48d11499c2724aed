"""Spark session setup, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Settings that only take effect when a session is started.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Settings that can be changed at runtime. They affect performance, never results.
_RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew is measured in compressed bytes, and duplicate rows compress far better than other rows.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # The JVM won't JIT-compile larger methods, making them slower than no whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # With isolation enabled, every stream recompiles its code under its own class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # By default, reading a table with daily partitions starts a task per day just to list files.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}

# Local datasets are too small for a hot key to reach the default skew thresholds.
_LOCAL_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
    "spark.sql.files.openCostInBytes": "1m",
}
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_MAX_CONCURRENT_JOBS = 8


def get_session(
    app_name: str = "triplake",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    startup_conf = {**_STARTUP_SETTINGS, **(conf or {})}
    builder = SparkSession.builder.appName(app_name).config(map=startup_conf)
    return apply_recommended_settings(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_recommended_settings(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings without overriding any already set on the session."""
    cores = spark.sparkContext.defaultParallelism
    if _is_local(spark):
        sizing_conf = {_SHUFFLE_PARTITIONS: str(cores), **_LOCAL_SETTINGS}
    else:
        sizing_conf = {_SHUFFLE_PARTITIONS: str(max(4 * cores, 200))}
    for key, value in (_RECOMMENDED_SETTINGS | sizing_conf).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    A local session without that setting gets a temporary folder. A cluster must have it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="triplake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so the result survives executor loss."""
    spark = rows.sparkSession
    folder = folder or new_scratch_path(spark, "rows")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job(item)`` for all items concurrently, so straggler tasks don't leave cores idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
