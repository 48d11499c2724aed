"""Audits of late-arriving trip records and refunds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.analytics.key_audits import FACT_KEY, INTERVAL_KEY
from triplake.functions import casts
from triplake.functions.columns import all_not_null
from triplake.functions.times import truncate_to_month, seconds_between
from triplake.operators.joins import join_lookup, semi_join
from triplake.operators.ranking import deduplicate_by_key
from triplake.operators.running import with_preceding_max
from triplake.operators.schemas import union_by_name
from triplake.plans.trip_fact import dedup_order
from triplake.session import materialize


def lookback_coverage(trips: DataFrame, lookbacks_in_days: Sequence[int]) -> DataFrame:
    """For each lookback, count the trips missed by merging into the fact table after every batch.

    A trip is missed if, on first arrival, its pickup time trails the high-water mark of earlier
    batches by at least the lookback. Null pickup times fall outside any lookback and are excluded.
    """
    valid_trips = trips.filter(all_not_null("vendorid", "pickup_datetime"))
    batches = valid_trips.groupBy("extracted_at").agg(
        F.max("pickup_datetime").alias("latest")
    )
    high_water_marks = materialize(
        with_preceding_max(batches, ["extracted_at"], "latest", "mark")
    )
    first_seen = valid_trips.groupBy("taxi_type", *FACT_KEY).agg(
        F.min("extracted_at").alias("fetch")
    )
    with_high_water_mark = join_lookup(
        first_seen, "fetch", high_water_marks, "extracted_at", {"mark": "mark"}
    )

    def summarize_lookback(days: int) -> Column:
        is_missed = F.col("seconds_behind") >= timedelta(days).total_seconds()
        return F.struct(
            F.lit(days).alias("lookback_days"),
            F.count("*").alias("trip_count"),
            F.count_if(is_missed).alias("missed_trips"),
        )

    return (
        with_high_water_mark.withColumn(
            "seconds_behind", seconds_between("pickup_datetime", "mark")
        )
        .agg(F.array(*map(summarize_lookback, lookbacks_in_days)).alias("outcomes"))
        .select(F.inline_outer("outcomes"))
    )


def monthly_refunds(trips: DataFrame) -> DataFrame:
    """Count distinct refunds per service and month, and total those matching a fact table charge.

    A refund is a copy of a trip record with the total negated. When the fact table keeps the charge
    and drops the refund, the marts overstate revenue by ``refunded_amount``. Charges with a null
    vendor, or removed by deduplication, never reach the marts.
    """
    charge_key = ["taxi_type", *INTERVAL_KEY, "total_amount"]
    transactions = trips.withColumn(
        "total_amount", F.expr(casts.amount("total_amount"))
    ).select(*charge_key)
    fact_records = deduplicate_by_key(
        transactions.filter("vendorid IS NOT NULL"),
        [*FACT_KEY, "taxi_type"],
        dedup_order(),
    )
    refunds = transactions.filter("total_amount < 0").withColumn(
        "total_amount", -F.col("total_amount")
    )
    distinct_refunds = materialize(refunds.distinct())
    matched_charges = semi_join(fact_records, distinct_refunds, charge_key).withColumn(
        "is_shown", F.lit(True)
    )
    return (
        union_by_name([distinct_refunds, matched_charges])
        .groupBy(
            "taxi_type", truncate_to_month("pickup_datetime").alias("pickup_month")
        )
        .agg(
            F.count_if(F.col("is_shown").isNull()).alias("refund_count"),
            F.count("is_shown").alias("matched_refunds"),
            F.sum(F.when(F.col("is_shown"), F.col("total_amount"))).alias(
                "refunded_amount"
            ),
        )
    )
