"""Tests that partition counts scale with row counts without changing results."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from aislecast.operators import skew
from aislecast.operators.forecasts import deduplicate_forecasts
from aislecast.operators.hierarchy import reconcile_bottom_up
from aislecast.schema import ALL_LEVELS
from tests.support import assert_same_rows, day, make_history, get_physical_plan

ROWS_PER_TASK = 50


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def n_tasks(spark) -> int:
    return 2 * skew.estimate_partition_count(spark.range(0))


@pytest.fixture
def forecasts(spark, n_tasks) -> DataFrame:
    constant_columns = ["run_name", "store_id", "state_id", "dept_id", "cat_id"]
    measure_columns = ["units", "forecast", "expected_revenue", "error_cost"]
    return spark.range(n_tasks * ROWS_PER_TASK).select(
        *[lit("one").alias(name) for name in constant_columns],
        *[col("id").cast("string").alias(name) for name in ("item_id", "item_store")],
        *[(col("id") % 7 / 4).alias(name) for name in measure_columns],
        lit(day(1)).alias("date"),
    )


def _max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_forecast_deduplication_bounds_partition_size(forecasts):
    deduplicated_df = deduplicate_forecasts(forecasts.union(forecasts))
    assert _max_partition_rows(deduplicated_df) <= ROWS_PER_TASK
    assert_same_rows(deduplicated_df, forecasts.select(deduplicated_df.columns))


def test_aggregating_large_levels_separately_preserves_totals(forecasts):
    totals_df = reconcile_bottom_up(forecasts, ALL_LEVELS, n_rows=forecasts.count())
    assert _max_partition_rows(totals_df) < 2 * ROWS_PER_TASK
    assert_same_rows(totals_df, reconcile_bottom_up(forecasts, ALL_LEVELS))


def test_running_totals_partition_count_scales_with_rows(forecasts, n_tasks):
    totals_df = skew.with_running_totals(
        forecasts, ["run_name"], ["item_store"], n=lit(1)
    )
    assert re.search(
        rf"hashpartitioning\(run_name#\d+, slice#\d+, {n_tasks}\)",
        get_physical_plan(totals_df),
    )
    sorted_rows = sorted(totals_df.collect(), key=lambda row: row.item_store)
    assert [row.n_before for row in sorted_rows] == list(range(n_tasks * ROWS_PER_TASK))


def test_history_partition_count_scales_with_daily_rows(spark, n_tasks):
    history = make_history(spark, {f"item{n}": [1] * 30 for n in range(5 * n_tasks)})
    assert history.by_series().series.rdd.getNumPartitions() == n_tasks
