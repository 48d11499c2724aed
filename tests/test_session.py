"""Tests for Spark session settings and the shared scratch directory."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tests.helpers import make_trip, trips
from triplake import files
from triplake.plans.merge_loads import backfill
from triplake.services import GREEN
from triplake.session import (
    materialize,
    get_scratch_root,
    settings,
    apply_recommended_settings,
)

SKEW_JOIN_CONF_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"


def test_recommended_settings_apply_only_to_unset_keys(spark):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(SKEW_JOIN_CONF_KEY, "false")
    assert [
        apply_recommended_settings(session).conf.get(SKEW_JOIN_CONF_KEY)
        for session in (default_session, configured_session)
    ] == ["true", "false"]


def test_temporary_settings_are_restored_after_failure(spark):
    overrides = {SKEW_JOIN_CONF_KEY: "false", "spark.sql.ansi.enabled": "false"}
    original_conf = spark.conf.getAll
    with pytest.raises(RuntimeError), settings(spark, overrides):
        raise RuntimeError
    assert spark.conf.getAll == original_conf


def test_materialize_writes_to_checkpoint_dir(spark):
    paths = materialize(spark.range(3)).inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_temporary_folder_cleanup_preserves_other_data(spark):
    unrelated_df = materialize(spark.range(3))
    with files.temporary_folder(spark) as temp_dir:
        materialize(spark.range(1), temp_dir)
    assert not files.exists(spark, temp_dir) and unrelated_df.count() == 3


def test_backfill_cleans_up_scratch_files(spark, warehouse):
    entries_before = files.list_names(spark, get_scratch_root(spark))
    backfill(warehouse, {GREEN: trips(spark, GREEN, [make_trip(GREEN, "2021-01-01")])})
    assert files.list_names(spark, get_scratch_root(spark)) == entries_before


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
