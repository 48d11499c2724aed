"""Revenue reports filtered by service, date and pickup zone, using only the stored star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions.casts import AMOUNT_TOTAL_TYPE
from triplake.interval import Interval
from triplake.operators.schemas import union_by_name
from triplake.plans.revenue_mart import monthly_zone_revenue
from triplake.plans.star_schema import StarSchema
from triplake.services import Service


def revenue_report(
    star: StarSchema,
    services: Sequence[Service],
    interval: Interval,
    zone: str | None = None,
) -> DataFrame:
    """Aggregate trips and revenue by ``zone`` and by ``month``, ranking each breakdown by revenue.

    Full months are read from the mart. Only partial months at either end use the fact table.
    """
    revenue = union_by_name(_get_monthly_revenue_dfs(star, interval))
    revenue = revenue.filter(
        F.col("service_type").isin([service.label for service in services])
    )
    if zone is not None:
        revenue = revenue.filter(F.col("pickup_zone") == zone)
    group_keys = ["pickup_zone", "revenue_month"]
    totals = revenue.groupingSets([[key] for key in group_keys], *group_keys).agg(
        F.when(F.grouping("pickup_zone") == 0, "zone")
        .otherwise("month")
        .alias("breakdown"),
        F.sum("total_monthly_trips").alias("total_trips"),
        F.sum("revenue_monthly_total_amount")
        .cast(AMOUNT_TOTAL_TYPE)
        .alias("total_revenue"),
    )
    rank_window = Window.partitionBy("breakdown").orderBy(
        F.desc_nulls_last("total_revenue"), *group_keys
    )
    rank = F.row_number().over(rank_window).alias("revenue_rank")
    return totals.select("breakdown", rank, *group_keys, "total_trips", "total_revenue")


def _get_monthly_revenue_dfs(star: StarSchema, interval: Interval) -> list[DataFrame]:
    months = map(Interval.of_month, interval.months())
    full_months = [
        month
        for month in months
        if interval.start <= month.start and month.end <= interval.end
    ]
    mart_dfs, fact_ranges = [], [(interval.start, interval.end)]
    if full_months:
        mart_dfs = [star.mart.read(Interval(full_months[0].start, full_months[-1].end))]
        fact_ranges = [
            (interval.start, full_months[0].start),
            (full_months[-1].end, interval.end),
        ]
    fact_dfs = (
        star.fact.read(Interval(start, end))
        for start, end in fact_ranges
        if start < end
    )
    return [*mart_dfs, *(monthly_zone_revenue(df, ["total_amount"]) for df in fact_dfs)]
