"""Column profiling and schema drift detection for monthly CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.sources.csv_lines import HEADER_NAMES, split_lines
from triplake.sources.csv_types import infer_field_types
from triplake.sources.landing import CsvFiles


def column_profile(csv: CsvFiles) -> DataFrame:
    """Infer the narrowest type and count empty and non-empty values for each file and column.

    ``in_all_files`` indicates whether every file of the same service has a column of that name.
    """
    inferred_type = F.coalesce(
        F.replace("inferred_type", F.lit("_ntz")), F.lit("string")
    )
    return (
        _parse_header_columns(csv.headers)
        .join(
            infer_field_types(split_lines(csv.lines, csv.headers)),
            ["file_name", "position"],
            "left",
        )
        .select(
            "file_name",
            (F.col("position") + 1).alias("column_no"),
            "column_name",
            inferred_type.alias("inferred_type"),
            F.coalesce("value_count", F.lit(0)).alias("value_count"),
            F.coalesce("empty_count", F.lit(0)).alias("empty_count"),
            "in_all_files",
        )
    )


def file_sizes(csv: CsvFiles) -> DataFrame:
    """Return each file's line count (excluding the header) and uncompressed size.

    The size is in UTF-8 bytes and includes the header and one byte per line ending.
    """
    line_stats = csv.lines.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.sum(F.octet_length("line_text") + 1).alias("bytes"),
    )
    return csv.headers.join(line_stats, "file_name", "left").selectExpr(
        "file_name",
        "coalesce(lines, 0) AS line_count",
        "octet_length(header_line) + 1 + coalesce(bytes, 0) AS uncompressed_bytes",
    )


def _parse_header_columns(headers: DataFrame) -> DataFrame:
    files = headers.withColumn("service", F.substring_index("file_name", "_", 1))
    exploded_names = F.posexplode(F.expr(HEADER_NAMES)).alias("position", "column_name")
    columns = files.select("file_name", "service", exploded_names)
    files_per_column = columns.groupBy("service", "column_name").agg(
        F.count_distinct("file_name").alias("having")
    )
    return (
        columns.join(files_per_column, ["service", "column_name"])
        .join(files.groupBy("service").count(), "service")
        .withColumn("in_all_files", F.col("having") == F.col("count"))
    )
