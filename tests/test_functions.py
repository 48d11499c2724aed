"""Tests for scalar expressions: casts, timestamps, surrogate keys, and CSV and JSON parsing."""

from __future__ import annotations

import hashlib
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Column
from pyspark.sql import functions as F

from tests.helpers import ts, create_df
from triplake.functions import casts, times
from triplake.functions.json_values import JsonValue, with_parsed_json
from triplake.functions.keys import surrogate_key, format_plain_decimal
from triplake.functions.text_values import (
    unescape_field,
    split_fields,
    parse_typed_value,
)
from triplake.session import settings


def assert_maps(
    spark, data_type: str, expression: str | Column, expected: dict
) -> None:
    """Assert that an expression over column ``x`` maps each key of ``expected`` to its value."""
    result_col = F.expr(expression) if isinstance(expression, str) else expression
    input_df = create_df(spark, f"x {data_type}", [(key,) for key in expected])
    assert dict(input_df.select("x", result_col).collect()) == expected


def test_counts_round_half_to_even(spark):
    expected = {1.5: 2, 2.5: 2, 3.5: 4, -1.5: -2, 0.99: 1, None: None}
    assert_maps(spark, "double", casts.rounded_int("x"), expected)


def test_amounts_round_half_away_from_zero(spark):
    expected = {
        1.0625: Decimal("1.063"),
        -1.0625: Decimal("-1.063"),
        0.1 + 0.2: Decimal("0.3"),
    }
    assert_maps(spark, "double", casts.amount("x"), expected | {None: None})


def test_amounts_match_builtin_cast_across_magnitudes(spark):
    numbers_df = spark.range(200_000).selectExpr(
        "rint((rand(1) - 0.5) * pow(10, id % 15)) / pow(10, id % 11) AS x"
    )
    assert numbers_df.filter(
        f"NOT {casts.amount('x')} <=> CAST(x AS {casts.AMOUNT_TYPE})"
    ).isEmpty()


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("convert", [casts.amount, casts.rounded_int])
def test_strict_casts_raise_on_overflow_regardless_of_ansi_mode(spark, convert, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(PySparkException, match="x holds a value that does not fit"):
            create_df(spark, "x double", [(1e20,)]).selectExpr(convert("x")).collect()


def test_try_parse_int_parses_valid_input_and_returns_null_otherwise(spark):
    valid_cases = {
        "1": 1,
        "1.0": 1,
        " 1 ": 1,
        "2.5": 2,
        "2.5000000000000000001": 3,
        "-.5": 0,
        "+4": 4,
    }
    invalid_inputs = [
        "",
        " ",
        "N/A",
        "1,0",
        "1e0",
        "\t1",
        "9" * 20,
        "2147483648",
        "-",
        ".",
        None,
    ]
    assert_maps(
        spark,
        "string",
        casts.try_parse_int("x"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_negative_amounts_become_null(spark):
    assert_maps(
        spark, "double", casts.null_if_negative("x"), {-1: None, 0: 0, 1: 1, None: None}
    )


def test_duration_counts_minute_boundaries(spark):
    duration_expr = times.minute_boundaries_between(
        times.moment(ts("2021-01-01T00:00:59")), "x"
    )
    minutes_by_end_time = {
        "2021-01-01T00:01:01": 1,
        "2021-01-01T00:00:00": 0,
        "2020-12-31T23:59:59": -1,
    }
    expected = {
        ts(end_time): minutes for end_time, minutes in minutes_by_end_time.items()
    }
    assert_maps(spark, "timestamp_ntz", duration_expr, expected | {None: None})


def test_epoch_conversions_ignore_session_time_zone(spark):
    dst_gap_case = {1_615_689_000_000: ts("2021-03-14T02:30")}
    timestamp_by_millis = dst_gap_case | {-1: ts("1969-12-31T23:59:59.999")}
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_maps(spark, "bigint", times.from_epoch_millis("x"), timestamp_by_millis)
        millis_by_timestamp = {
            timestamp: millis for millis, timestamp in timestamp_by_millis.items()
        }
        assert_maps(
            spark, "timestamp_ntz", times.to_epoch_millis("x"), millis_by_timestamp
        )


def test_format_plain_decimal_omits_exponent_and_trailing_zeros(spark):
    expected = {
        7.0: "7",
        0.5: "0.5",
        -12.25: "-12.25",
        1e7: "10000000",
        0.00025: "0.00025",
    }
    assert_maps(
        spark,
        "double",
        format_plain_decimal("x"),
        expected | {12345678.9: "12345678.9"},
    )


def test_surrogate_key_uses_placeholder_for_nulls(spark):
    hash_inputs = {
        None: "a-?-é",
        ts("2021-01-01T10:00:00.50"): "a-2021-01-01 10:00:00.5-é",
    }
    expected = {
        timestamp: hashlib.md5(text.encode()).hexdigest()
        for timestamp, text in hash_inputs.items()
    }
    key_expr = surrogate_key([F.lit("a"), "x", F.lit("é")], "-", "?")
    assert_maps(spark, "timestamp_ntz", key_expr, expected)


def test_lines_split_into_untrimmed_fields(spark):
    # The malformed lines are synthetic test data.
    expected = {
        "a, b ,,": ["a", " b ", None, None],
        '"a,""b""","",c': ['a,"b"', None, "c"],
        '"' + 'x,""' * 50_000 + '"': ['x,"' * 50_000],
        "": [None],
        '"open,b': None,
        '"a"b,c': None,
    }
    fields_expr = f"transform({split_fields('x')}, field -> {unescape_field('field')})"
    assert_maps(spark, "string", fields_expr, expected)


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        ("bigint", {"-2": -2, "01": 1}, ["1.0", " 1", "+1", "9223372036854775808", ""]),
        ("double", {".5": 0.5, "7": 7, "-3.": -3}, ["1e3", "NaN", ".", "7 ", "1d"]),
        (
            "timestamp_ntz",
            {"2020-02-29 23:59:59": ts("2020-02-29T23:59:59")},
            [
                "2021-02-29 10:00:00",
                "2021-01-01",
                "2021-01-01 24:00:00",
                "2021-01-01 10:00:60",
            ],
        ),
    ],
)
def test_parse_typed_value_requires_strict_format(spark, data_type, good, bad):
    assert_maps(
        spark, "string", parse_typed_value("x", data_type), good | dict.fromkeys(bad)
    )


def test_json_parsing_requires_single_value_matching_schema(spark):
    # The invalid documents are synthetic test data.
    invalid_documents = [
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        '[{"a": 1}]',
        '{"a": 1}],"seal":0}',
        '{"a": "1"}',
    ]
    input_df = create_df(
        spark,
        "x string",
        [(text,) for text in [' {"a": 1} ', "", None, *invalid_documents]],
    )
    parsed_df = with_parsed_json(input_df, "x", "struct<a: bigint>", "document")
    assert parsed_df.count() == input_df.count()
    assert parsed_df.filter("document IS NOT NULL").collect() == [(' {"a": 1} ', (1,))]


def test_type_inference_and_casts_respect_json_types(spark):
    json_value = JsonValue.of_variant("parse_json(x)")
    expected_types = {
        "2": "bigint",
        "2.0": "double",
        "1e-7": "double",
        '"2"': "string",
        "true": "boolean",
    }
    expected_types |= {
        '"2019-06-01 10:00:00"': "timestamp_ntz",
        "[1]": "json",
        "{}": "json",
        "null": None,
    }
    assert_maps(spark, "string", json_value.narrowest_type(), expected_types)
    expected_doubles = {
        "2": 2,
        "0.10": 0.1,
        "1e-7": 1e-7,
        '"2"': None,
        "1e999": None,
        "[1]": None,
    }
    assert_maps(spark, "string", json_value.as_type("double"), expected_doubles)
