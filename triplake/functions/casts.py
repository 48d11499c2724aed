"""Casts for raw values, returned as SQL strings for use in both ``selectExpr`` and views.

None of them depends on ``spark.sql.ansi.enabled``: a strict cast always fails on an invalid or
out-of-range value, and a lenient one never does.
"""

from __future__ import annotations

AMOUNT_TYPE = "decimal(18,3)"
AMOUNT_TOTAL_TYPE = "decimal(28,3)"


def strict_cast(column: str, data_type: str, expr: str | None = None) -> str:
    """Cast ``expr`` (by default the column itself) to ``data_type``, raising an error on failure."""
    cast_expr = f"try_cast({expr or column} AS {data_type})"
    error_expr = f"raise_error('{column} holds a value that does not fit {data_type}')"
    return f"if({column} IS NULL, NULL, coalesce({cast_expr}, {error_expr}))"


def rounded_int(column: str) -> str:
    """Cast a number to ``int``, rounding half to even. A plain cast would truncate."""
    return strict_cast(column, "int", f"rint({column})")


def amount(column: str) -> str:
    """Cast a number to a decimal with scale 3, rounding half away from zero.

    Spark casts a double to a decimal via a string. Casting via an interval in seconds is ten times
    cheaper and gives the same result unless the number is very large or close to a rounding tie.
    """
    use_fast_path = (
        f"abs({column}) < 1e9 AND abs({column} * 1e3 - rint({column} * 1e3)) < 4e-1"
    )
    interval_cast = f"CAST(INTERVAL '1' SECOND * {column} AS {AMOUNT_TYPE})"
    return f"if({use_fast_path}, {interval_cast}, {strict_cast(column, AMOUNT_TYPE)})"


def try_parse_double(column: str) -> str:
    """Parse ASCII digits with optional sign, decimal point and outer spaces as a double, else null.

    Only the first fractional digit and the next nonzero one are kept. Rounding to an integer needs
    nothing more, and this keeps 2.50000000000000001 distinct from 2.5.
    """
    text = f"CAST({column} AS string)"
    return (
        rf"if({text} RLIKE r'^ *[+-]?(\d++\.?\d*+|\.\d++) *\z', "
        rf"CAST(regexp_replace({text}, r'(\.\d)0*+([1-9])\d*', '$1$2') AS double), NULL)"
    )


def try_parse_int(column: str) -> str:
    """Parse a code like ``'1'``, ``'1.0'`` or ``' 1 '`` as ``int``; null if invalid or out of range.

    Nearly all codes are a single character, so that case skips the regex.
    """
    rounded = f"try_cast(rint({try_parse_double(column)}) AS int)"
    return f"if(length(CAST({column} AS string)) = 1, try_cast({column} AS int), {rounded})"


def null_if_negative(column: str) -> str:
    return f"if({column} >= 0, {column}, NULL)"
