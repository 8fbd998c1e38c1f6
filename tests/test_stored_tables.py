"""Tests that stored tables tolerate retried, out-of-order and interrupted writes."""

import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from aislecast.plans.upkeep import WorkingForecast
from aislecast.queries import upkeep_sql
from aislecast.sources.stored_table import KeyedTable, StoredTable
from aislecast.sources.tables import RetailTables
from tests.support import assert_same_rows, make_frame, run_sql

SCHEMA = "key int, amount long"


def _open_table(spark, path):
    return StoredTable(spark, str(path), SCHEMA, col("key") % 2)


def _sum_by_key(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = _open_table(spark, tmp_path)
    assert table.read().isEmpty()
    table.upsert(make_frame(spark, [(1, 10), (2, 20), (3, 30)], SCHEMA), ["key"])
    table.upsert(make_frame(spark, [(3, 31), (5, 50)], SCHEMA), ["key"])
    assert sorted(table.read().collect()) == [(1, 10), (2, 20), (3, 31), (5, 50)]
    assert table.superseded() == [f"{tmp_path}/version=0/part=1"]


def test_merge_is_idempotent_per_version(spark, tmp_path):
    for version in (0, 1, 1):
        _open_table(spark, tmp_path).merge(
            make_frame(spark, [(1, 10)], SCHEMA), _sum_by_key, version
        )
    assert _open_table(spark, tmp_path).read().collect() == [(1, 20)]


def test_uncommitted_write_is_ignored_and_overwritten(spark, tmp_path):
    _open_table(spark, tmp_path).replace(make_frame(spark, [(1, 10)], SCHEMA))
    make_frame(spark, [(1, 999)], SCHEMA).write.parquet(f"{tmp_path}/version=1/part=1")
    assert _open_table(spark, tmp_path).read().collect() == [(1, 10)]
    _open_table(spark, tmp_path).merge(make_frame(spark, [(1, 5)], SCHEMA), _sum_by_key)
    assert _open_table(spark, tmp_path).read().collect() == [(1, 15)]


def test_deltas_are_merged_on_read_and_periodically_compacted(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, col("key") % 2, ["key"], max_folders=2
    )
    table.put(make_frame(spark, [(1, 10), (2, 20), (3, 30)], SCHEMA))
    for version in (1, 2, 2, 3):
        table.absorb(make_frame(spark, [(1, 1), (1, 1)], SCHEMA), _sum_by_key, version)
    assert sorted(table.read().collect()) == [(1, 16), (2, 20), (3, 30)]
    assert [table.versions()[n] for n in (1, 2, 3)] == [["1-delta"], ["1"], ["1-delta"]]
    assert table.superseded() == [
        f"{tmp_path}/version={n}/part=1-delta" for n in (0, 1)
    ]
    keys_df = make_frame(spark, [(1, 0)], SCHEMA)
    assert table.read_matching(keys_df, ["key"], before=2).collect() == [(1, 12)]


def test_override_merge_is_idempotent(spark, awkward, tmp_path):
    forecasts_df = RetailTables(spark, awkward).forecasts
    for batch_df in (
        forecasts_df.filter("run_name = 'vendor'"),
        forecasts_df,
        forecasts_df,
    ):
        WorkingForecast(spark, str(tmp_path)).merge(batch_df)
    merged_df = WorkingForecast(spark, str(tmp_path)).read()
    assert_same_rows(merged_df, run_sql(upkeep_sql.WORKING_FORECAST, awkward))
