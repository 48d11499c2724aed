"""Hash-based surrogate keys for records that arrive without an identifier."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from triplake.functions.columns import ColumnOrName, as_column

# Casts use scientific notation outside 0.001 to 10,000,000. This slower format fits any double.
_FULL_PRECISION_FORMAT = "0." + "#" * 340


def surrogate_key(
    columns: Iterable[ColumnOrName], separator: str, null_value: str = ""
) -> Column:
    """Return the lowercase hex MD5 of the concatenated columns, using ``null_value`` for nulls."""
    strings = (
        F.coalesce(as_column(column).cast("string"), F.lit(null_value))
        for column in columns
    )
    return F.md5(F.concat_ws(separator, *strings))


def fingerprint(*columns: str) -> Column:
    """Return a 64-bit hash of the columns, for comparing rows without shuffling full rows."""
    # xxhash64 skips nulls, so without the null flags (7, null) and (null, 7) would collide.
    return F.xxhash64(*columns, *map(F.isnull, columns))


def format_plain_decimal(number: ColumnOrName) -> Column:
    """Format a double as its shortest decimal with no exponent: ``7``, ``0.5``, ``10000000``."""
    number = as_column(number)
    magnitude = F.abs(number)
    return (
        F.when(
            (magnitude < 1e15) & (F.rint(number) == number),
            number.cast("bigint").cast("string"),
        )
        .when(magnitude.between(1e-3, 1e7), number.cast("string"))
        .otherwise(
            F.call_function("format_number", number, F.lit(_FULL_PRECISION_FORMAT))
        )
    )
