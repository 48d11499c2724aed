"""Approximate aggregations over unioned raw trips. Each scans once and shuffles only sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.analytics.plausible import trip_seconds
from triplake.functions.columns import all_not_null
from triplake.functions.keys import fingerprint
from triplake.functions.times import truncate_to_month

# 2^14 HyperLogLog registers give a standard error of 0.8% and exact counts at low cardinality.
_REGISTER_BITS = 14

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_trips(trips: DataFrame) -> DataFrame:
    """Count rows and estimate distinct trips per service for each month, each year and ``all``."""
    key_columns = (
        "operator",
        "pickup_datetime",
        "dropoff_datetime",
        "pulocationid",
        "dolocationid",
    )
    trip_hash = fingerprint(*key_columns)
    monthly_sketches = (
        trips.filter(all_not_null("pickup_datetime"))
        .groupBy("taxi_type", truncate_to_month("pickup_datetime").alias("first_day"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(trip_hash, _REGISTER_BITS).alias("sketch"),
        )
    )
    month_start = F.col("first_day").cast("string")
    month, year = (
        F.left(month_start, F.length(month_start) - len(suffix))
        for suffix in ("-dd", "-MM-dd")
    )
    return (
        monthly_sketches.withColumn(
            "period", F.explode(F.array(month, year, F.lit("all")))
        )
        .groupBy("taxi_type", "period")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_trips"),
        )
    )


def approx_percentiles(trips: DataFrame) -> DataFrame:
    """Estimate p50/p90/p99 of positive fares, distances and durations per service and month."""
    metrics = {
        "fare_amount": F.col("fare_amount"),
        "trip_distance": F.col("trip_distance"),
        "duration_seconds": trip_seconds(),
    }

    def summarize_metric(metric: str) -> Column:
        value = F.when(F.col(metric) > 0, F.col(metric))
        estimates = F.percentile_approx(
            value, list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
        )
        return F.struct(
            F.lit(metric).alias("metric"),
            F.count(value).alias("value_count"),
            estimates.alias("estimates"),
        )

    group_keys = ("taxi_type", "pickup_month")
    estimates = (
        F.get("estimates", index).alias(name) for index, name in enumerate(_PERCENTILES)
    )
    return (
        trips.filter(all_not_null("pickup_datetime"))
        .withColumns({"pickup_month": truncate_to_month("pickup_datetime"), **metrics})
        .groupBy(*group_keys)
        .agg(F.array(*map(summarize_metric, metrics)).alias("summaries"))
        .select(*group_keys, F.inline_outer("summaries"))
        .filter("value_count > 0")
        .select(*group_keys, "metric", "value_count", *estimates)
    )
