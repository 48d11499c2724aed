"""The star schema's zone and vendor dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions.columns import map_code_to_label

# Known meter vendor names, by vendor ID.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown/Other",
}


def zone_dimension(zones_df: DataFrame) -> DataFrame:
    return zones_df.select(
        F.col("locationid").alias("location_id"), "borough", "zone", "service_zone"
    )


def build_dim_vendors(trips_df: DataFrame) -> DataFrame:
    """Return the distinct vendors in staged or fact trips. Unmapped vendor IDs get a null name."""
    vendors_df = trips_df.select("vendor_id").distinct()
    return vendors_df.withColumn(
        "vendor_name", map_code_to_label("vendor_id", VENDOR_NAMES)
    )
