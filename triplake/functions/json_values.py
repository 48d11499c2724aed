"""Strict JSON parsing and SQL expressions for the parsed values."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions.columns import prevent_inlining
from triplake.functions.text_values import parse_typed_value

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unfit",
}


def with_parsed_json(
    df: DataFrame, json_col: str, data_type: str, output_col: str
) -> DataFrame:
    """Parse ``json_col`` into ``output_col``; null unless it is one JSON value of ``data_type``.

    On its own, ``from_json`` ignores trailing content and accepts an object as a one-element array.
    Wrapping the input in an envelope that must be fully parsed prevents both. The envelope ends
    with a checksum of the input, which the input cannot embed to close the envelope early.
    """
    checksum = F.xxhash64(json_col)
    envelope = F.concat(
        F.lit('{"values":['),
        json_col,
        F.lit('],"seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    schema = f"values array<{data_type}>, seal bigint, unfit string"
    parsed = prevent_inlining(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS))
    is_valid = F.expr("_parsed.unfit IS NULL AND size(_parsed.values) = 1")
    checksum_matches = F.col("_parsed.seal") == checksum
    document = F.explode_outer(
        F.when(is_valid & checksum_matches, F.col("_parsed.values"))
    )
    return df.select("*", parsed.alias("_parsed")).select(
        *df.columns, document.alias(output_col)
    )


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null, since JSON cannot represent them."""
    return F.when(F.abs(number) < float("inf"), number)


@dataclass(frozen=True)
class JsonValue:
    """SQL expressions for a JSON value's ``kind`` (its ``schema_of_variant`` type) and ``text``."""

    kind: str
    text: str

    @classmethod
    def of_variant(cls, variant: str) -> JsonValue:
        return cls(f"schema_of_variant({variant})", f"CAST({variant} AS string)")

    def narrowest_type(self) -> str:
        """Infer the value's type name: ``json`` for objects and arrays, and null for a null."""
        return f"""CASE
            WHEN {self.as_type("timestamp_ntz")} IS NOT NULL THEN 'timestamp_ntz'
            WHEN {self.kind} IN ('STRING', 'BIGINT', 'BOOLEAN') THEN lower({self.kind})
            WHEN {self.as_type("double")} IS NOT NULL THEN 'double'
            WHEN {self.kind} != 'VOID' THEN 'json'
        END"""

    def as_type(self, data_type: str) -> str:
        """Cast to ``data_type``; null on a JSON type mismatch, such as ``"12"`` for a number."""
        if data_type == "timestamp_ntz":
            return parse_typed_value(self.text, data_type)
        type_matches = f"{self.kind} = '{data_type.upper()}'"
        if data_type == "double":
            is_number = f"left({self.kind}, 7) IN ('BIGINT', 'DECIMAL', 'DOUBLE')"
            type_matches = f"{is_number} AND NOT endswith({self.text}, 'Infinity')"
        return f"if({type_matches}, try_cast({self.text} AS {data_type}), NULL)"
