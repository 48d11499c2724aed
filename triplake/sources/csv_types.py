"""Infer CSV field types from a full scan of their values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions.text_values import matches_type_pattern, parse_typed_value


def infer_field_types(split_df: DataFrame) -> DataFrame:
    """Infer the narrowest common type for each ``file_name`` and ``position`` in ``fields``.

    The result also includes ``value_count`` and ``empty_count``. A field with only empty values
    is inferred as a string.
    """
    value_type = F.col("kind")
    value_count = F.count_if(F.col("kind") != "empty")
    value_type_sql = f"""CASE
        WHEN text = '' THEN 'empty'
        WHEN {parse_typed_value("text", "bigint")} IS NOT NULL THEN 'integer'
        WHEN {matches_type_pattern("text", "double")} THEN 'number'
        WHEN {parse_typed_value("text", "timestamp_ntz")} IS NOT NULL THEN 'time'
        ELSE 'text'
    END"""
    inferred_type = (
        F.when(value_count == 0, "string")
        .when(F.count_if(value_type == "integer") == value_count, "bigint")
        .when(F.count_if(value_type.isin("integer", "number")) == value_count, "double")
        .when(F.count_if(value_type == "time") == value_count, "timestamp_ntz")
        .otherwise("string")
    )
    return (
        split_df.select("file_name", F.posexplode("fields").alias("position", "text"))
        .withColumn("kind", F.expr(value_type_sql))
        .groupBy("file_name", "position")
        .agg(
            inferred_type.alias("inferred_type"),
            value_count.alias("value_count"),
            F.count_if(value_type == "empty").alias("empty_count"),
        )
    )
