"""Data skew tests: a third of the corpus is one duplicated row and broadcast joins are disabled."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df
from triplake.llm import queries
from triplake.operators import joins, sizes
from triplake.session import materialize, settings

ROWS, COPIES = 30_000, 10_000

# The question, email address and token are synthetic test data.
QUESTION = "which river runs past the old mill"
DUPLICATE_TEXT = f"{QUESTION} nobody@example.org token = abcdefghijklmnop"

NO_AQE_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("crowded")
    spark.range(ROWS, numPartitions=3).selectExpr(
        f"if(id < {COPIES}, 0, id) AS doc_id",
        f"if(id < {COPIES}, '{DUPLICATE_TEXT}', concat('plain text number ', id)) AS text",
        "'web' AS source",
    ).write.parquet(f"{folder}/documents.parquet")
    benchmark_df = create_df(spark, "item_id bigint, text string", [(1, QUESTION)])
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@contextmanager
def event_log(spark: SparkSession, folder: Path) -> Iterator[Path]:
    """Capture the Spark event log for the duration of the ``with`` block and yield its path."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield folder / "events"
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()


def max_shuffle_records_per_task(log_path: Path) -> int:
    events = map(json.loads, log_path.read_text().splitlines())
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return max(
        metrics["Shuffle Read Metrics"]["Total Records Read"]
        for metrics in task_metrics
    )


@pytest.mark.parametrize(
    "query, marks_a_copy",
    [
        (queries.source_mixture, "doc_id = 0 AND epoch = 0 AND start = 0"),
        (queries.benchmark_contamination, "n_hit = 7"),
        (queries.secret_spans, "n_assign = 1"),
        (queries.personal_data_spans, "n_email = 1"),
    ],
)
def test_duplicates_do_not_skew_shuffle(
    spark, monkeypatch, tmp_path, crowded_dir, query, marks_a_copy
):
    monkeypatch.setattr(joins, "is_small", lambda df: False)
    monkeypatch.setattr(sizes, "_FEWEST_ROWS_PER_PIECE", 500)
    monkeypatch.setattr(sizes, "_SAMPLED_SHARE", 0.1)
    with settings(spark, NO_AQE_CONF), event_log(spark, tmp_path) as log_path:
        result_df = materialize(query(spark, crowded_dir))
    assert result_df.filter(marks_a_copy).count() == COPIES
    assert result_df.agg(F.count_distinct("doc_id")).first()[0] == ROWS - COPIES + 1
    assert 0 < max_shuffle_records_per_task(log_path) < 0.6 * COPIES
