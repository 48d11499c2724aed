"""Tests for the generic operators, using small inputs and brute-force reference implementations."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import ts, to_multiset, get_executed_plan, create_df
from triplake.functions.columns import floor_to_multiple
from triplake.operators import checks
from triplake.operators.checks import CheckReport, run_checks
from triplake.operators.graphs import page_rank, shortest_paths
from triplake.operators.joins import (
    broadcast_if_small,
    flag_matches,
    join_lookup,
    anti_join,
)
from triplake.operators.ranking import deduplicate_by_key
from triplake.operators.running import with_preceding_max
from triplake.operators.schemas import SchemaError, enforce_schema
from triplake.operators.sessions import (
    CELLS_PER_BLOCK,
    sessionize_globally,
    sessionize_per_key,
)
from triplake.session import settings

EDGE_SCHEMA = "source bigint, target bigint, weight bigint"
SESSION_GAP = 10


def test_deduplication_is_independent_of_input_order(spark):
    rows = [
        (1, None, 9, "z"),
        (1, 5, None, "z"),
        (1, 5, 2, "a"),
        (1, 5, 2, "b"),
        (1, 6, 9, "z"),
    ]
    rows += [(None, 1, 1, None), (None, 1, 1, "a")]
    for ordered_rows in (rows, rows[::-1]):
        df = create_df(spark, "key int, low int, high int, rest string", ordered_rows)
        deduplicated_df = deduplicate_by_key(
            df, ["key"], greatest=[-F.col("low"), "high"]
        )
        assert to_multiset(deduplicated_df) == to_multiset(
            [(1, 5, 2, "b"), (None, 1, 1, "a")]
        )


def test_deduplication_selects_same_row_with_column_subset(spark):
    df = create_df(spark, "key int, a int, b int, c int", [(1, 2, 1, 0), (1, 1, 9, 9)])
    assert deduplicate_by_key(df, ["key"], columns=["b"]).collect() == [(1,)]


def test_joins_are_null_safe_and_preserve_duplicates(spark):
    left_df = create_df(
        spark, "a int, b int", [(1, None), (1, None), (2, None), (2, None), (None, 1)]
    )
    right_df = create_df(spark, "a int, b int", [(1, None), (1, None)])
    assert to_multiset(anti_join(left_df, right_df, ["a", "b"])) == {
        (2, None): 2,
        (None, 1): 1,
    }
    flagged_df = flag_matches(left_df, right_df, ["a", "b"], "seen")
    assert to_multiset(flagged_df) == {
        (1, None, True): 2,
        (2, None, False): 2,
        (None, 1, False): 1,
    }


def test_lookup_join_returns_null_for_unmatched_rows(spark):
    df = create_df(spark, "code int", [(1,), (9,), (None,)])
    lookup_df = create_df(spark, "code int, label string", [(1, "card"), (2, "cash")])
    joined_df = join_lookup(df, "code", lookup_df, "code", {"name": "label"})
    assert to_multiset(joined_df) == to_multiset([(1, "card"), (9, None), (None, None)])


@pytest.mark.parametrize(("size", "broadcast"), [(100, True), (2_000_000, False)])
def test_broadcasts_only_small_dataframes(spark, size, broadcast):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.range(1000).join(broadcast_if_small(spark.range(size)), "id")
        assert ("Broadcast" in get_executed_plan(joined_df)) == broadcast


def test_preceding_max_propagates_across_range_partitions(spark):
    rng = random.Random(1)
    values = [
        rng.choice([None, row_id + rng.randint(-200, 200)]) for row_id in range(600)
    ]
    rows = [
        (max(row_id - 400, 0), row_id, value) for row_id, value in enumerate(values)
    ]
    unordered_df = create_df(
        spark, "time int, id int, value int", rng.sample(rows, len(rows))
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        result_df = with_preceding_max(
            unordered_df, ["time", "id"], "value", "peak"
        ).select("id", "peak")
        assert dict(result_df.collect()) == {
            row_id: max(
                (value for value in values[:row_id] if value is not None), default=None
            )
            for row_id in range(len(values))
        }


@pytest.fixture(scope="module")
def events() -> list[tuple[int | None, int]]:
    """Generate events for short sessions before and after time zero, then a multi-block session."""
    rng, time, rows = random.Random(2), -2 * SESSION_GAP * CELLS_PER_BLOCK, []
    for _ in range(1500):
        time += rng.choice(
            [0, 1, SESSION_GAP - 1, SESSION_GAP, SESSION_GAP, SESSION_GAP + 1]
        )
        rows.append((rng.choice([1, 1, 1, 2, None]), time))
    return rows + [
        (1, time + SESSION_GAP * step) for step in range(3 * CELLS_PER_BLOCK)
    ]


@pytest.fixture(scope="module")
def cells(spark, events):
    aggregations = map(
        F.expr, ("min(time) AS first_ms", "max(time) AS last_ms", "count(*) AS n")
    )
    grouped_by_cell = create_df(spark, "key int, time bigint", events).groupBy(
        "key", floor_to_multiple("time", SESSION_GAP)
    )
    return grouped_by_cell.agg(*aggregations)


def test_sessions_per_key_match_brute_force(events, cells):
    expected = [
        (key, session[0], session[-1], len(session))
        for key in (1, 2, None)
        for session in brute_force.sessionize(
            (time for event_key, time in events if event_key == key), SESSION_GAP
        )
    ]
    assert to_multiset(
        sessionize_per_key(cells, ["key"], ["n"], SESSION_GAP)
    ) == to_multiset(expected)


def test_global_sessions_match_brute_force(events, cells):
    sessions = brute_force.sessionize((time for _, time in events), SESSION_GAP)
    bounds = {
        time: (session[0], session[-1]) for session in sessions for time in session
    }
    counts = to_multiset([(key, *bounds[time]) for key, time in events])
    expected = [(*group, count) for group, count in counts.items()]
    assert to_multiset(
        sessionize_globally(cells, ["key"], ["n"], SESSION_GAP)
    ) == to_multiset(expected)


def test_page_rank_handles_dangling_nodes_self_loops_and_isolated_nodes(spark):
    nodes = [1, 2, 3, 4, 5]
    edges = [(1, 2, 3), (1, 3, 1), (2, 1, 1), (2, 2, 2), (4, 1, 7)]
    nodes_df = create_df(spark, "node bigint", [(node,) for node in nodes])
    scores = dict(page_rank(nodes_df, create_df(spark, EDGE_SCHEMA, edges)).collect())
    assert scores == pytest.approx(brute_force.page_rank(nodes, edges), abs=1e-9)


def test_shortest_paths_follow_long_chains_and_prefer_fewer_edges(spark):
    edges = [(node, node + 1, 1) for node in range(9)] + [
        (0, 2, 2),
        (0, 9, 50),
        (9, 0, 4),
    ]
    paths = shortest_paths(create_df(spark, EDGE_SCHEMA, edges)).collect()
    assert {path[:2]: path[2:] for path in paths} == brute_force.shortest_paths(edges)


def test_run_checks_counts_failures_per_check(spark):
    rows = [(1, 0), (1, 0), (1, -1), (2, 5), (None, None), (None, None)]
    expected_failures = {
        checks.not_null("id"): 2,
        checks.unique("id"): 1,
        checks.no_duplicates_or_nulls("id"): 4,
        checks.unique_combination("id", "size"): 2,
        checks.accepted_values("id", [1, 2]): 0,
        checks.non_negative("size"): 1,
        checks.positive("size"): 3,
        checks.not_before("size", "id"): 3,
        checks.relationships("id", create_df(spark, "key int", [(2,), (2,)]), "key"): 3,
        checks.custom_check("odd", "size", "size % 2 != 0"): 2,
    }
    df = create_df(spark, "id int, size int", rows)
    report = CheckReport.of(run_checks("sizes", df, list(expected_failures)))
    assert not report.passed
    assert {row.check_name: row.failures for row in report.failed} == {
        check.name: failures
        for check, failures in expected_failures.items()
        if failures
    }
    assert CheckReport.of(
        run_checks("sizes", df.limit(0), list(expected_failures))
    ).passed


def test_freshness_warns_after_a_day_and_fails_after_two(spark):
    last_loaded_at = ts("2025-12-01")
    expected = {-1: "pass", 24: "pass", 25: "warn", 48: "warn", 49: "error"}
    as_of = [last_loaded_at + timedelta(hours=hours) for hours in expected]
    df = create_df(spark, "loaded timestamp_ntz", [(last_loaded_at,), (None,)])
    freshness_df = checks.check_freshness(
        df, "loaded", as_of, timedelta(1), timedelta(2)
    )
    assert dict(freshness_df.select("age_hours", "status").collect()) == expected


@pytest.mark.parametrize("schema", ["a int", "a int, b int", "a int, b string, c int"])
def test_enforce_schema_raises_on_mismatch(spark, schema):
    with pytest.raises(SchemaError):
        enforce_schema(create_df(spark, schema, []), {"a": "int", "b": "string"})
