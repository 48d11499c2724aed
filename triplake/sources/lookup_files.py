"""Read and write manually maintained lookup tables as CSV files with a header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from triplake.operators.schemas import ColumnTypes, to_ddl

# Embedded quotes are escaped by doubling, and leading and trailing whitespace is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_lookup_csv(
    spark: SparkSession,
    path: str,
    columns: ColumnTypes,
    null_values: Sequence[str] = (),
) -> DataFrame:
    """Read a lookup, failing on another header or on a value that does not fit its column.

    Only empty fields are null, so a zone may be called ``NA``. Texts that should also count as
    missing go in ``null_values``.
    """
    reader = spark.read.options(
        **_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(to_ddl(columns)).csv(path).replace(["", *null_values], None)


def write_lookup_csv(df: DataFrame, path: str) -> None:
    """Write a lookup table in the format that :func:`read_lookup_csv` expects."""
    df.write.options(**_DIALECT).csv(path)
