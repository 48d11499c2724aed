"""Physical plan checks that ensure jobs scale to large, skewed tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import ts, to_multiset, column, get_executed_plan, create_df
from triplake.functions.times import moment
from triplake.operators.joins import (
    broadcast_if_small,
    flag_matches,
    intersect_keys,
    skew_safe_join,
    anti_join,
)
from triplake.operators.ranking import first_rows_per_key, deduplicate_by_key
from triplake.operators.sizes import SkewedGroups, is_small, is_estimated_small
from triplake.plans.trip_fact import build_trip_fact
from triplake.queries import daily_report, loads, questions, reports, star_schema
from triplake.services import METERED
from triplake.session import materialize, settings
from triplake.sinks.merges import merge_by_key
from triplake.sinks.table import Table
from triplake.sources.dataset import Dataset

NO_AQE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


@pytest.fixture(params=["id % 3 = 0", "id < 800000"], ids=["scattered", "in_one_task"])
def crowded(spark, request):
    """Return a skewed DataFrame in which a third of the rows are duplicates with ``key`` 0."""
    return spark.range(2_400_000, numPartitions=3).selectExpr(
        f"if({request.param}, 0, id) AS key"
    )


def test_fact_is_filtered_and_deduplicated_before_single_shuffle(spark, small_dir):
    dataset = Dataset(spark, small_dir)
    fact_df = build_trip_fact(
        dataset.trips_by_service(METERED), dataset.zones, dataset.payment_descriptions
    )
    plan = get_executed_plan(
        fact_df.filter(F.col("pickup_datetime") > moment(ts("2021-03-01")))
    )
    assert (
        len(
            re.findall(
                r"PushedFilters: [^\n]*GreaterThan\([tl]pep_pickup_datetime", plan
            )
        )
        == 2
    )
    post_shuffle, pre_shuffle = plan.split("Exchange hashpartitioning")
    assert post_shuffle.count("BroadcastHashJoin") == 3
    assert "partial_max" in pre_shuffle


@pytest.mark.parametrize(
    "build",
    [
        star_schema.trip_fact_incremental,
        daily_report.interval_stage_yellow,
        loads.trip_corrections_upsert,
    ],
)
def test_table_build_shuffles_trips_once(spark, small_dir, monkeypatch, build):
    original_write = Table.write_grouped
    shuffle_counts = []

    def count_shuffles_and_write(table, df):
        exchange_keys = re.findall(
            r"Exchange \w+partitioning\((\w+)", get_executed_plan(df)
        )
        shuffle_counts.append(
            sum(not key.startswith("_other_") for key in exchange_keys)
        )
        return original_write(table, df)

    monkeypatch.setattr(Table, "write_grouped", count_shuffles_and_write)
    build(spark, small_dir)
    assert set(shuffle_counts) == {1}


def test_write_grouping_deduplicates_skewed_key_and_splits_large_group(spark, crowded):
    df = crowded.withColumn("version", F.monotonically_increasing_id() % 5)
    group_expr = F.expr("if(key % 2 = 0, 0, key % 101)")
    with settings(spark, NO_AQE_CONF):
        grouped_df = deduplicate_by_key(df, ["key"], ["version"], group_by=group_expr)
        plan = grouped_df._jdf.queryExecution().executedPlan().toString()
        partition_sizes = column(
            grouped_df.groupBy(F.spark_partition_id()).count(), "count"
        )
        checksums = [
            deduped_df.agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first()
            for deduped_df in (grouped_df, deduplicate_by_key(df, ["key"], ["version"]))
        ]
    assert "partial_max" in plan.partition("Exchange hashpartitioning(_group")[2]
    assert (
        max(partition_sizes) < sum(partition_sizes) / 6 and checksums[0] == checksums[1]
    )


def test_write_grouping_scales_task_count_with_input_size(spark):
    def get_rows_per_task(num_rows: int, num_columns: int) -> float:
        value_exprs = (f"id AS value_{i}" for i in range(num_columns))
        df = spark.range(num_rows).selectExpr("id AS key", *value_exprs)
        grouped_df = deduplicate_by_key(df, ["key"], group_by=F.expr("key % 5"))
        plan = grouped_df._jdf.queryExecution().executedPlan().toString()
        return num_rows / int(
            re.search(r"hashpartitioning\(_group\S+ _salt\S+ (\d+)\)", plan)[1]
        )

    baseline = get_rows_per_task(10_000_000, num_columns=20)
    assert baseline < 100_000
    assert get_rows_per_task(60_000_000, num_columns=20) == pytest.approx(
        baseline, rel=0.1
    )
    assert get_rows_per_task(10_000_000, num_columns=60) < baseline / 2


@pytest.mark.parametrize(
    "query",
    [
        star_schema.stored_revenue_report,
        star_schema.star_schema_data_tests,
    ],
)
def test_large_fact_write_has_bounded_task_size(spark, small_dir, monkeypatch, query):
    original_raw_trips = Dataset.raw_trips
    total_rows = 10_000_000
    plans = []
    num_copies = total_rows // Dataset(spark, small_dir).stacked_trips(METERED).count()

    def replicate_trips(dataset, service):
        pickup_col = service.raw_time("pickup")
        replicated_df = spark.range(num_copies).crossJoin(
            F.broadcast(original_raw_trips(dataset, service))
        )
        return replicated_df.withColumn(
            pickup_col, F.expr(f"{pickup_col} + id * INTERVAL 1 SECOND")
        ).drop("id")

    def capture_plan_and_abort(table, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        raise RuntimeError("stopped by the test")

    monkeypatch.setattr(Dataset, "raw_trips", replicate_trips)
    monkeypatch.setattr(Table, "write_grouped", capture_plan_and_abort)
    with pytest.raises(RuntimeError, match="stopped by the test"):
        query(spark, small_dir)
    [num_tasks] = re.findall(
        r"hashpartitioning\(_group\S+ _salt\S+ (\d+)\)", "".join(plans)
    )
    assert total_rows / int(num_tasks) < 100_000


@pytest.mark.parametrize(
    "further_keys", [0, 3_000_000], ids=["broadcast", "aggregated"]
)
def test_intersect_keys_is_null_safe_and_distinct(spark, further_keys):
    stored_df = create_df(spark, "id bigint", [(None,), (-1,), (-1,), (-2,), (-2,)])
    batch_df = create_df(spark, "id bigint", [(None,), (-1,), (-3,), (-3,)])
    assert column(
        intersect_keys(stored_df, batch_df.union(spark.range(further_keys))), "id"
    ) == [None, -1]


def test_large_merge_with_unique_keys_skips_skew_detection(
    spark, warehouse, monkeypatch
):
    def make_keys(start: int, end: int):
        return spark.range(start, end).selectExpr("xxhash64(id) AS key")

    table = warehouse.table("unique")
    table.replace(make_keys(0, 1_500_000))
    monkeypatch.delattr(SkewedGroups, "find_each")
    merged_df = merge_by_key(
        table, make_keys(100, 1_500_007), ["key"]
    ).rows_with_action("action")
    action_counts = dict(merged_df.groupBy("action").count().collect())
    assert action_counts == {"kept": 100, "updated": 1_499_900, "inserted": 7}


@pytest.mark.parametrize(
    "query",
    [
        questions.short_trip_count,
        questions.top_zone_by_distance_on_day,
        questions.top_tip_dropoff_zone,
        questions.annual_green_revenue_by_zone,
        questions.green_trips_in_month,
    ],
)
def test_date_filters_are_pushed_down(spark, medium_dir, query):
    plan = get_executed_plan(query(spark, medium_dir))
    assert re.search(
        r"PushedFilters: [^\n]*GreaterThanOrEqual\(lpep_pickup_datetime", plan
    )


def test_report_prunes_unused_columns(spark, small_dir):
    plan = get_executed_plan(reports.zone_revenue_growth(spark, small_dir))
    read_schemas = re.findall(r"ReadSchema: struct<(vendorid[^>]*)>", plan)
    assert [len(columns.split(",")) for columns in read_schemas] == [5, 5]


def test_flag_matches_distributes_skewed_key_and_flags_correctly(spark, crowded):
    even_keys_df = spark.range(0, 4_000_000, 2).selectExpr("int(id) AS key")
    with settings(spark, NO_AQE_CONF):
        flagged_df = flag_matches(crowded, even_keys_df, ["key"], "found")
        agg_exprs = ("count(*)", "count_if(found != (key % 2 = 0))")
        partition_stats = (
            flagged_df.groupBy(F.spark_partition_id())
            .agg(*map(F.expr, agg_exprs))
            .collect()
        )
    _, partition_sizes, error_counts = zip(*partition_stats)
    assert (sum(partition_sizes), sum(error_counts)) == (2_400_000, 0)
    assert max(partition_sizes) < sum(partition_sizes) / 6


def test_skew_safe_join_distributes_skewed_key_and_keeps_all_matches(spark, crowded):
    lookup_df = spark.range(-1, 2_400_000).selectExpr(
        "greatest(id, 0) AS key", "id AS value"
    )
    with settings(spark, NO_AQE_CONF):
        joined_df = skew_safe_join(crowded, lookup_df, ["key"])
        partition_sizes = column(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert (
        sum(partition_sizes) == 3_200_000
        and max(partition_sizes) < sum(partition_sizes) / 6
    )


def test_salt_is_independent_of_row_order(spark):
    df = spark.range(1000, numPartitions=1).selectExpr("0L AS key", "id % 7 AS value")
    skewed_groups = SkewedGroups(
        {4: [df.select(F.xxhash64("key")).first()[0]]}, tasks=4
    )
    reversed_df = create_df(
        spark, "key bigint, value bigint", df.collect()[::-1]
    ).coalesce(1)
    assert to_multiset(skewed_groups.salted(df, ["key"])) == to_multiset(
        skewed_groups.salted(reversed_df, ["key"])
    )


def test_highly_compressed_large_input_is_not_broadcast(spark):
    keys_df = materialize(spark.range(30_000_000).selectExpr("id DIV 1000000 AS id"))
    assert is_estimated_small(keys_df) and not is_small(keys_df)
    joined_df = spark.range(100_000_000).join(
        broadcast_if_small(keys_df), "id", "left_anti"
    )
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("input_tasks", [2, 9])
def test_first_rows_per_key_handles_skewed_key_across_partitions(spark, input_tasks):
    df = spark.range(900_000, numPartitions=input_tasks).selectExpr(
        "if(id % 3 = 0, -1, id % 600000) AS key", "id DIV 700000 AS delivery"
    )
    with settings(spark, NO_AQE_CONF):
        first_rows_df = first_rows_per_key(df, "key", ["delivery"])
        partition_sizes = column(
            first_rows_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert (
        sum(partition_sizes) == 700_000
        and max(partition_sizes) < sum(partition_sizes) / 6
    )


def test_anti_join_prefilters_large_table_with_broadcast_batch_keys(spark):
    batch_df = spark.range(-2, 3)
    stored_df = spark.range(2_000_000)
    unmatched_df = anti_join(batch_df, stored_df, ["id"])
    assert re.search(
        r"BroadcastHashJoin [^\n]*LeftSemi", get_executed_plan(unmatched_df)
    )
    assert column(unmatched_df, "id") == [-2, -1]


def test_skewed_duplicates_are_written_by_multiple_tasks(warehouse, crowded):
    dated_df = crowded.withColumn(
        "day", F.expr("date_add(DATE '2021-01-01', int(key % 21))")
    )
    table = warehouse.table("crowded", "day", grain="day", keeps_repeats=True).replace(
        dated_df
    )
    rows_per_file = column(table.read().groupBy("_metadata.file_path").count(), "count")
    assert (
        sum(rows_per_file) == 2_400_000 and max(rows_per_file) < sum(rows_per_file) / 6
    )
