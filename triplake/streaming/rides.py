"""Serialize and deserialize ride messages, with one JSON object per trip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions.columns import prevent_inlining
from triplake.functions.json_values import finite_or_null, with_parsed_json
from triplake.functions.times import (
    MAX_EPOCH_MILLIS,
    MIN_EPOCH_MILLIS,
    from_epoch_millis,
    to_epoch_millis,
)

# Maps each JSON field name on the topic to its decoded column name and type.
_FIELDS = {
    "PULocationID": ("pulocationid", "bigint"),
    "DOLocationID": ("dolocationid", "bigint"),
    "lpep_pickup_datetime": ("pickup_ms", "bigint"),
    "lpep_dropoff_datetime": ("dropoff_ms", "bigint"),
    "trip_distance": ("trip_distance", "double"),
    "total_amount": ("total_amount", "double"),
    "passenger_count": ("passenger_count", "double"),
    "tip_amount": ("tip_amount", "double"),
}
MESSAGE_SCHEMA = (
    f"struct<{', '.join(f'{field}: {dtype}' for field, (_, dtype) in _FIELDS.items())}>"
)

_TIME_COLUMNS = {"pickup_ms": "pickup_datetime", "dropoff_ms": "dropoff_datetime"}


def ride_payload() -> Column:
    """Serialize a trip with standardized column names. An unknown passenger count defaults to 0."""

    def encode_field(column: str, dtype: str) -> Column:
        if column in _TIME_COLUMNS:
            return to_epoch_millis(_TIME_COLUMNS[column])
        value = F.col(column).cast(dtype)
        if column == "passenger_count":
            value = F.nanvl(F.coalesce(value, F.lit(0.0)), F.lit(0.0))
        return finite_or_null(value) if dtype == "double" else value

    message = F.struct(
        *(encode_field(*spec).alias(field) for field, spec in _FIELDS.items())
    )
    return F.to_json(message, {"ignoreNullFields": "false"})


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each ``payload``, adding ``is_ride`` and the ride columns (times in epoch millis).

    A valid ride is a single JSON object with a pickup time, in which every known field is missing,
    null or a valid number for that field. Unknown fields are ignored. For any other message, all
    ride columns are null.
    """
    ride_struct = F.struct(*(column for column, _ in _FIELDS.values()))
    return (
        _with_fields(messages)
        .select(
            *messages.columns,
            prevent_inlining(F.when(_is_ride(), ride_struct)).alias("ride"),
        )
        .select(*messages.columns, F.col("ride").isNotNull().alias("is_ride"), "ride.*")
    )


def decode_rides(messages: DataFrame) -> DataFrame:
    """Decode messages, keeping only valid rides and dropping the raw payload."""
    return _with_fields(messages).filter(_is_ride()).drop("payload")


def with_utc_timestamps(rides: DataFrame) -> DataFrame:
    """Convert the epoch millisecond columns to UTC ``pickup_datetime`` and ``dropoff_datetime``."""
    converted_df = rides.withColumns(
        {name: from_epoch_millis(name) for name in _TIME_COLUMNS}
    )
    return converted_df.withColumnsRenamed(_TIME_COLUMNS)


def _with_fields(messages: DataFrame) -> DataFrame:
    field_exprs = (
        f"message.{field} AS {column}" for field, (column, _) in _FIELDS.items()
    )
    parsed_df = with_parsed_json(messages, "payload", MESSAGE_SCHEMA, "message")
    return parsed_df.selectExpr(*messages.columns, *field_exprs)


def _is_ride() -> Column:
    """Check that pickup time is set, timestamps are in years 1 to 9999, and numbers are finite."""
    abs_values = (
        F.abs(column) for column, dtype in _FIELDS.values() if dtype == "double"
    )
    return (
        F.col("pickup_ms").isNotNull()
        & (F.least(*_TIME_COLUMNS) >= MIN_EPOCH_MILLIS)
        & (F.greatest(*_TIME_COLUMNS) <= MAX_EPOCH_MILLIS)
        & (F.greatest(F.lit(0.0), *abs_values) < float("inf"))
    )
