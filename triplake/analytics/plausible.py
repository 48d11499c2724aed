"""Outlier filters for trips used to estimate speeds, fares and travel times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from triplake.functions.times import seconds_between

MAX_MILES = 100
MIN_SECONDS = 60
MAX_SECONDS = 3 * 60 * 60


def trip_seconds() -> Column:
    return seconds_between("pickup_datetime", "dropoff_datetime")


def is_plausible_distance() -> Column:
    return (F.col("trip_distance") > 0) & (F.col("trip_distance") < MAX_MILES)


def is_plausible_duration() -> Column:
    return trip_seconds().between(MIN_SECONDS, MAX_SECONDS)
