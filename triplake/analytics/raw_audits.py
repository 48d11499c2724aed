"""Data quality audits for raw trips."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions import casts
from triplake.operators import checks
from triplake.operators.schemas import union_by_name
from triplake.services import YELLOW, Service


def raw_value_checks(trips: DataFrame) -> DataFrame:
    """Run eight checks per monthly source file in a single scan of the unioned metered trips."""
    value_checks = [
        checks.not_null("vendorid").named("vendor_not_null"),
        checks.accepted_values("store_and_fwd_flag", ["Y", "N"]).named("flag_accepted"),
        checks.positive("passenger_count").named("passengers_positive"),
        checks.positive("trip_distance").named("distance_positive"),
        checks.non_negative("fare_amount").named("fare_non_negative"),
        checks.non_negative("tip_amount").named("tip_non_negative"),
        checks.non_negative("total_amount").named("total_non_negative"),
        checks.not_before("dropoff_datetime", "pickup_datetime"),
    ]
    return checks.run_checks_per_group(
        trips, ["taxi_type", "source_file"], value_checks
    )


def orphan_values(
    trips: Mapping[Service, DataFrame], zones: DataFrame, payment_names: DataFrame
) -> DataFrame:
    """Find location IDs and yellow payment codes missing from their lookup tables.

    Includes the first and last extraction time of each value. Each table is scanned once and
    aggregated to its distinct values before the lookup join.
    """
    lookups = {
        "pulocationid": zones.select("locationid"),
        "dolocationid": zones.select("locationid"),
        "payment_type": payment_names.select("payment_type_id"),
    }
    lookup_keys = union_by_name(
        lookup.toDF("missing_value").withColumn("column_name", F.lit(column))
        for column, lookup in lookups.items()
    )

    def unpivot_foreign_keys(service: Service) -> DataFrame:
        columns = [
            column
            for column in lookups
            if column != "payment_type" or service == YELLOW
        ]
        unpivoted = trips[service].unpivot(
            "extracted_at", columns, "column_name", "missing_value"
        )
        return unpivoted.withColumn("table_name", F.lit(service.table))

    value_counts = (
        union_by_name(map(unpivot_foreign_keys, trips))
        .filter("missing_value IS NOT NULL")
        .groupBy("table_name", "column_name", "missing_value")
        .agg(
            F.count("*").alias("row_count"),
            F.min("extracted_at").alias("first_seen"),
            F.max("extracted_at").alias("last_seen"),
        )
    )
    joined = value_counts.join(
        lookup_keys.withColumn("known", F.lit(True)), lookup_keys.columns, "left"
    )
    return joined.filter("known IS NULL").select(*value_counts.columns)


def loose_code_outcomes(trips: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Classify each raw value's lenient integer cast as ``exact``, ``rounded`` or ``failed``."""
    outcome = (
        F.when(F.col("cast_value").isNull(), "failed")
        .when(
            F.col("cast_value") == F.expr(casts.try_parse_double("raw_value")), "exact"
        )
        .otherwise("rounded")
    )
    return (
        trips.unpivot([], list(columns), "column_name", "raw_value")
        .filter("raw_value IS NOT NULL")
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
        .withColumn("cast_value", F.expr(casts.try_parse_int("raw_value")))
        .select(
            "column_name",
            "raw_value",
            "cast_value",
            outcome.alias("outcome"),
            "row_count",
        )
    )
