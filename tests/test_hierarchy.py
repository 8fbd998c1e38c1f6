"""Tests for hierarchical aggregation, coherence checks and minimum-trace reconciliation."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from aislecast.operators import hierarchy
from aislecast.queries.hierarchy import reconcile_min_trace
from aislecast.schema import ALL_LEVELS
from tests.support import assert_same_rows, day, make_history, select, to_pandas


@pytest.fixture(scope="module")
def bottom(spark):
    panel_df = make_history(spark, {"A": [1, 2], "B": [10, 20]}).panel()
    return panel_df.withColumn("forecast", col("units") / 3)


@pytest.fixture(scope="module")
def sums(bottom):
    return hierarchy.reconcile_bottom_up(bottom, ALL_LEVELS)


def _collect_failed_checks(aggregates_df):
    failures_df = hierarchy.check_coherence(aggregates_df, ALL_LEVELS).where(
        "status != 'coherent'"
    )
    return failures_df.select(
        "level", "missing_dates", "bad_dates", F.round("max_gap", 9)
    ).collect()


def test_bottom_up_aggregates_are_coherent(sums):
    assert hierarchy.is_coherent(sums)


def test_detects_level_mismatch_on_single_date(sums):
    is_perturbed = (col("level") == "store_dept") & (col("date") == day(2))
    perturbed_df = sums.withColumn(
        "forecast", col("forecast") + is_perturbed.cast("int")
    )
    assert _collect_failed_checks(perturbed_df) == [("store_dept", 0, 1, 1.0)]
    assert not hierarchy.is_coherent(perturbed_df)


def test_detects_missing_date_and_missing_level(sums):
    level = col("level")
    is_dropped = (level == "cat_id") | ((level == "item_id") & (col("date") == day(1)))
    assert sorted(_collect_failed_checks(sums.where(~is_dropped))) == [
        ("cat_id", 2, 0, 0.0),
        ("item_id", 1, 0, 0.0),
    ]


def test_coherence_check_requires_total_level(sums):
    with pytest.raises(ValueError, match="total"):
        hierarchy.is_coherent(sums.where("level != 'total'"))


def test_rejects_unknown_level(bottom):
    with pytest.raises(ValueError, match="unknown level 'aisle'"):
        hierarchy.reconcile_bottom_up(bottom, ["total", "aisle"])


def test_aggregate_to_level_sums_given_column(bottom):
    rows = (
        hierarchy.aggregate_to_level(bottom, "state_cat", "units")
        .orderBy("date")
        .collect()
    )
    assert rows == [
        ("state_cat", "CA__C", day(1), 11, 2),
        ("state_cat", "CA__C", day(2), 22, 2),
    ]


def test_staged_rollup_matches_direct_aggregation(tables):
    series_df = tables.history.series.withColumn("sold", col("units")[399])
    staged_df = hierarchy.roll_up_series(series_df, ALL_LEVELS, [], sold=F.sum)
    direct_df = hierarchy.aggregate_levels(
        series_df, ALL_LEVELS, [], F.sum("sold").alias("sold")
    )
    assert_same_rows(staged_df, direct_df)


def test_min_trace_matches_weighted_least_squares_solution(spark, folder):
    result = to_pandas(
        reconcile_min_trace(spark, folder), ["plan_id", "date", "item_store"]
    )
    plans = select("FROM plans WHERE forecast IS NOT NULL", folder)
    series = select("SELECT *, 'all' AS total FROM series ORDER BY item_store", folder)
    expected = []
    for _, plan in plans.groupby(["plan_id", "date"]):
        leaves = series[series.item_store.isin(plan.member[plan.level == "item_store"])]
        summing_matrix = np.array(
            [leaves[row.level] == row.member for row in plan.itertuples()]
        )
        weights = 1 / np.sqrt(np.maximum(summing_matrix.sum(axis=1), 1))
        expected += np.linalg.lstsq(
            summing_matrix * weights[:, None], plan.forecast * weights
        )[0].tolist()
    np.testing.assert_allclose(result.forecast, expected, rtol=1e-10, atol=1e-10)
    assert not np.allclose(result.forecast, result.base_forecast)
