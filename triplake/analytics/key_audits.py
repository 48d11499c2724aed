"""Audits of how each job's deduplication key affects the trip data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions.columns import all_not_null
from triplake.functions.keys import fingerprint
from triplake.functions.times import truncate_to_month
from triplake.plans.merge_loads import ROW_HASH_COLUMNS, row_hash

# Deduplication keys of the fact table and interval staging, as raw column names.
FACT_KEY = ("vendorid", "pickup_datetime", "pulocationid")
INTERVAL_KEY = (*FACT_KEY, "dropoff_datetime", "dolocationid")


def trip_key_profile(trips: DataFrame) -> DataFrame:
    """Count duplicates in a metered service's raw rows under each job's key."""
    data_columns = [
        column
        for column in trips.columns
        if column not in ("source_file", "extracted_at")
    ]
    keys = {
        "row": data_columns,
        "merge": ROW_HASH_COLUMNS,
        "interval": INTERVAL_KEY,
        "fact": FACT_KEY,
    }
    return nested_key_profile(trips, keys)


def nested_key_profile(df: DataFrame, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Compute exact duplicate counts for several keys, each a subset of the previous key.

    The input is scanned once. Each key re-aggregates the previous result, which has fewer rows and
    key columns at every step, and carries forward the metrics of earlier keys.
    """
    aggregated, metric_aggs = df.withColumn("_copies", F.lit(1)), {}
    for name, key_columns in keys.items():
        previous_metrics = [
            agg_fn(metric).alias(metric) for metric, agg_fn in metric_aggs.items()
        ]
        group_size = F.sum("_copies")
        aggregated = aggregated.groupBy(*key_columns).agg(
            *previous_metrics,
            group_size.alias("_copies"),
            F.lit(1).alias(f"_keys_{name}"),
            (group_size > 1).cast("int").alias(f"_repeated_{name}"),
            group_size.alias(f"_largest_{name}"),
        )
        metric_aggs |= {
            f"_keys_{name}": F.sum,
            f"_repeated_{name}": F.sum,
            f"_largest_{name}": F.max,
        }
    metric_aggs["_copies"] = F.sum
    totals = aggregated.agg(
        *(
            F.coalesce(agg_fn(metric), F.lit(0)).alias(metric)
            for metric, agg_fn in metric_aggs.items()
        )
    )
    profiles = (
        F.struct(
            F.lit(name).alias("key_name"),
            F.col("_copies").alias("row_count"),
            F.col(f"_keys_{name}").alias("distinct_keys"),
            (F.col("_copies") - F.col(f"_keys_{name}")).alias("surplus_rows"),
            F.col(f"_repeated_{name}").alias("repeated_keys"),
            F.col(f"_largest_{name}").alias("largest_group"),
        )
        for name in keys
    )
    return totals.select(F.inline(F.array(*profiles)))


def row_hash_collisions(trips: DataFrame) -> DataFrame:
    """Find row hashes shared by distinct trips, which could make an insert-only load drop one."""
    return (
        trips.groupBy("taxi_type", *ROW_HASH_COLUMNS)
        .count()
        .groupBy("taxi_type", row_hash())
        .agg(F.count("*").alias("variant_count"), F.sum("count").alias("row_count"))
        .filter("variant_count > 1")
    )


def trip_count_reconciliation(trips: DataFrame) -> DataFrame:
    """Reconcile unioned raw row counts with fact and staging trip counts per service and month."""
    is_staged = all_not_null(
        "vendorid", "pickup_datetime", "pulocationid", "dolocationid"
    )
    counts_by_fact_key = (
        trips.groupBy("taxi_type", *INTERVAL_KEY)
        .count()
        .groupBy("taxi_type", *FACT_KEY)
        .agg(F.sum("count").alias("rows"), F.count_if(is_staged).alias("staged"))
    )
    raw_rows = F.sum("rows")
    fact_trips = F.count("vendorid")
    interval_trips = F.sum("staged")
    no_vendor_rows = F.sum(
        F.when(F.col("vendorid").isNull(), F.col("rows")).otherwise(0)
    )
    return counts_by_fact_key.groupBy(
        "taxi_type", truncate_to_month("pickup_datetime").alias("pickup_month")
    ).agg(
        raw_rows.alias("raw_rows"),
        no_vendor_rows.alias("no_vendor_rows"),
        (raw_rows - no_vendor_rows - fact_trips).alias("duplicate_rows"),
        fact_trips.alias("fact_trips"),
        interval_trips.alias("interval_trips"),
        (interval_trips - fact_trips).alias("trip_difference"),
    )


def fact_drift(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Return trips from a full rebuild that are ``missing`` or ``stale`` in an incremental fact."""
    row_fingerprint = fingerprint(*stored.columns)
    stored_fingerprints = stored.select(
        "trip_id",
        row_fingerprint.alias("stored"),
        F.col("total_amount").alias("stored_total_amount"),
    )
    return (
        current.withColumn("current", row_fingerprint)
        .join(stored_fingerprints, "trip_id", "left")
        .filter("stored IS DISTINCT FROM current")
        .select(
            "trip_id",
            F.when(F.col("stored").isNull(), "missing")
            .otherwise("stale")
            .alias("status"),
            "service_type",
            "pickup_datetime",
            "stored_total_amount",
            F.col("total_amount").alias("current_total_amount"),
        )
    )
