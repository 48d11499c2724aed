"""Tests for joining annotations to a skewed corpus in which a third of the rows are identical."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import column
from tests.llm.corpus import CONFLICTING_COLUMNS
from triplake.llm.documents import select_key_and_text, only, with_annotations, without
from triplake.operators import joins
from triplake.session import settings

NO_AQE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.enabled": "false",
}


def found(docs, listed):
    joined_df, annotation_col = with_annotations(docs, listed)
    return joined_df.filter(F.col(annotation_col).isNotNull()).drop(annotation_col)


@pytest.mark.parametrize(
    "apply, count", [(only, 200_000), (found, 200_000), (without, 100_000)]
)
def test_skewed_key_is_distributed_across_partitions(spark, monkeypatch, apply, count):
    ids_df = spark.range(300_000, numPartitions=3).selectExpr(
        "if(id < 100000, NULL, id) AS doc_id"
    )
    docs = ids_df.withColumns(
        dict.fromkeys(["text", "row", *CONFLICTING_COLUMNS], F.lit("same"))
    )
    keys_df = (
        select_key_and_text(docs.filter("coalesce(doc_id, 0) % 2 = 0"))
        .select("doc")
        .distinct()
    )
    monkeypatch.setattr(joins, "is_small", lambda df: False)
    with settings(spark, NO_AQE_CONF):
        result_df = apply(docs, keys_df)
        partition_sizes = column(
            result_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert result_df.dtypes == docs.dtypes
    assert sum(partition_sizes) == count and max(partition_sizes) < 50_000
