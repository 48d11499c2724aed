"""SQL expressions for strict parsing of CSV lines and typed values.

Spark's CSV reader and casts accept padding, exponents, dates without a time and unclosed quotes.
Load jobs must be able to report malformed lines, so these expressions reject all of those.
"""

from __future__ import annotations

# Possessive quantifiers keep matching time linear and stack usage constant on very long lines.
_QUOTED_CONTENT = '(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = '[^,"]*+'
_FIELD = f'(?:"{_QUOTED_CONTENT}"|{_UNQUOTED_CONTENT})'
_WELL_FORMED_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_CONTENT_AND_COMMA = f'"?+((?<="){_QUOTED_CONTENT}|{_UNQUOTED_CONTENT})"?,'

# The required text format for each data type.
_TYPE_PATTERNS = {
    "bigint": r"^-?\d++\z",
    "double": r"^-?(?:\d++\.?\d*+|\.\d++)\z",
    "timestamp_ntz": r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z",
}


def split_fields(line: str) -> str:
    """Split a CSV line into untrimmed fields; null if its quoting is malformed.

    Enclosing quotes are removed. Escaped quotes stay doubled until :func:`unescape_field` is applied.
    """
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE r'{_WELL_FORMED_LINE}'
            THEN regexp_extract_all(concat({line}, ','), r'{_CONTENT_AND_COMMA}', 1)
    END"""


def unescape_field(field: str) -> str:
    """Unescape doubled quotes in a field from :func:`split_fields`; null if the field is empty."""
    return f"""if({field} != '', replace({field}, '""', '"'), NULL)"""


def matches_type_pattern(text: str, data_type: str) -> str:
    return f"{text} RLIKE r'{_TYPE_PATTERNS[data_type]}'"


def parse_typed_value(text: str, data_type: str) -> str:
    """Parse ``text`` as ``data_type``; null if it is empty or invalid for that type."""
    return f"if({matches_type_pattern(text, data_type)}, try_cast({text} AS {data_type}), NULL)"
