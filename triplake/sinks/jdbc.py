"""Export a table to a relational database over JDBC, for tools that cannot read Parquet."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

INSERT_BATCH_SIZE = 10_000


def replace_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    max_connections: int = 8,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Drop and recreate ``table`` from ``df``, using at most ``max_connections`` connections.

    The JDBC driver jar must be on Spark's classpath. Pass credentials in ``properties``.
    Unlike a warehouse table write, this is not atomic: rerun it if it is interrupted.
    """
    options = {
        "batchsize": INSERT_BATCH_SIZE,
        "numPartitions": max_connections,
        **(properties or {}),
    }
    df.write.format("jdbc").options(url=url, dbtable=table, **options).mode(
        "overwrite"
    ).save()
