"""Reports over the monthly revenue mart."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions.casts import AMOUNT_TOTAL_TYPE
from triplake.functions.columns import ratio_if_positive
from triplake.interval import Interval
from triplake.operators.ranking import with_row_number
from triplake.services import Service

_REVENUE_COLUMN = "revenue_monthly_total_amount"


def annual_revenue_by_zone(mart: DataFrame, service: Service, year: int) -> DataFrame:
    """Rank pickup zones by revenue for the given service and year."""
    total_column = "revenue_year_total_amount"
    revenue_by_zone = (
        _filter_service_months(mart, service, Interval.of_year(year))
        .groupBy("pickup_zone")
        .agg(F.sum(_REVENUE_COLUMN).cast(AMOUNT_TOTAL_TYPE).alias(total_column))
    )
    return with_row_number(
        revenue_by_zone,
        [F.desc_nulls_last(total_column), F.asc("pickup_zone")],
        "revenue_rank",
    )


def trips_in_month(mart: DataFrame, service: Service, month: date) -> DataFrame:
    return (
        _filter_service_months(mart, service, Interval.of_month(month))
        .groupBy("revenue_month")
        .agg(F.sum("total_monthly_trips").alias("total_trips"))
    )


def zone_revenue_growth(mart: DataFrame) -> DataFrame:
    """Return monthly revenue, MoM and YoY growth, and year-to-date revenue per zone and service.

    Windows use range frames over calendar months, so growth is null when the comparison month has
    no trips, rather than being measured against an earlier month.
    """
    partition_keys = ("pickup_zone", "service_type")
    monthly_window = Window.partitionBy(*partition_keys).orderBy("month_no")
    ytd_window = Window.partitionBy(*partition_keys, "year").orderBy("month_no")

    def compute_growth(months: int) -> Column:
        prior_revenue = F.max("revenue").over(
            monthly_window.rangeBetween(-months, -months)
        )
        return ratio_if_positive(F.col("revenue") - prior_revenue, prior_revenue)

    monthly_revenue = (
        mart.filter("revenue_month IS NOT NULL")
        .groupBy(*partition_keys, "revenue_month")
        .agg(
            F.coalesce(F.sum(_REVENUE_COLUMN), F.lit(0))
            .cast(AMOUNT_TOTAL_TYPE)
            .alias("revenue")
        )
    )
    year = F.year("revenue_month")
    calendar_columns = {"year": year, "month_no": year * 12 + F.month("revenue_month")}
    return monthly_revenue.withColumns(calendar_columns).select(
        *monthly_revenue.columns,
        compute_growth(1).alias("month_growth"),
        compute_growth(12).alias("year_growth"),
        F.sum("revenue").over(ytd_window).cast(AMOUNT_TOTAL_TYPE).alias("year_to_date"),
    )


def _filter_service_months(
    mart: DataFrame, service: Service, months: Interval
) -> DataFrame:
    return mart.filter(F.col("service_type") == service.label).filter(
        months.holds("revenue_month")
    )
