"""Tests for features: hand-computed values and checks for look-ahead or cross-series leakage."""

import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, transform, when

from aislecast.operators import encodings, features
from aislecast.operators.features import ENCODING_FEATURES, MODEL_FEATURES
from aislecast.operators.forecasts import with_actuals
from aislecast.operators.history import History
from tests.support import (
    assert_same_rows,
    day,
    make_calendar,
    make_frame,
    make_history,
    get_physical_plan,
    to_pandas,
)

KEY_COLUMNS = ["item_store", "date"]
NAN = np.nan


@pytest.fixture(scope="module")
def two_series(spark):
    return make_history(spark, {"A": [1, 3, 0, 4], "B": [10, 20, 30, 40]})


def test_lag_and_rolling_features_match_hand_computed_values(two_series):
    result = to_pandas(
        features.add_lag_features(two_series.panel(), lags=[2], windows=[3]),
        KEY_COLUMNS,
    )
    np.testing.assert_allclose(result.lag_2, [NAN, NAN, 1, 3, NAN, NAN, 10, 20])
    np.testing.assert_allclose(result.roll_mean_3, [NAN, 1, 2, 4 / 3, NAN, 10, 15, 20])
    np.testing.assert_allclose(
        result.roll_std_3**2, [NAN, NAN, 2, 7 / 3, NAN, NAN, 50, 100]
    )


def test_target_encodings_match_hand_computed_values(two_series):
    by_date = to_pandas(encodings.encode_by_date(two_series, ["store_id"]), KEY_COLUMNS)
    by_row = to_pandas(encodings.encode_by_row(two_series, ["store_id"]), KEY_COLUMNS)
    np.testing.assert_allclose(by_date.te_store_id, [NAN, 5.5, 8.5, 64 / 6] * 2)
    np.testing.assert_allclose(
        by_row.te_store_id, [NAN, 5.5, 8.5, 64 / 6, 1, 14 / 3, 6.8, 68 / 7]
    )


def test_target_encodings_match_with_and_without_broadcast(tables):
    shuffled_df = encodings.with_member_means(tables.history, max_broadcast_values=0)
    assert "Broadcast" not in get_physical_plan(shuffled_df)
    expected_df = encodings.with_member_means(tables.history)
    assert_same_rows(shuffled_df.select(*expected_df.columns), expected_df)


def test_prices_are_forward_filled_but_not_backfilled(spark):
    history = make_history(spark, {"A": [1] * 28})
    prices_df = make_frame(
        spark,
        [
            ("S", "A", 1, 2.0),
            ("S", "A", 1, 1.0),
            ("S", "A", 2, None),
            ("S", "A", 3, 4.0),
        ],
        "store_id string, item_id string, wm_yr_wk long, sell_price double",
    )
    result = to_pandas(
        features.add_price_features(history.panel(), prices_df), KEY_COLUMNS
    )
    np.testing.assert_allclose(result.sell_price, [NAN] * 7 + [2] * 14 + [4] * 7)
    np.testing.assert_allclose(result.price_ratio[[6, 7, 21]], [NAN, 1, 4 / (32 / 15)])


def test_calendar_without_events_sets_no_event_flags(spark, two_series):
    panel_df = features.add_calendar_features(
        two_series.panel(), make_calendar(spark, 4)
    )
    result = to_pandas(panel_df, KEY_COLUMNS)
    assert result.has_event.tolist() == [0] * 8
    assert result.dow.tolist() == [0, 1, 2, 3] * 2
    assert result.snap.tolist() == [0, 0, 1, 0] * 2


def _compute_features(tables, sales_df) -> pd.DataFrame:
    history = History.from_wide(sales_df, tables.calendar)
    features_df = features.build_features(history, tables.calendar, tables.prices)
    return to_pandas(
        features_df.select(*KEY_COLUMNS, "day", *MODEL_FEATURES), KEY_COLUMNS
    )


def test_features_have_no_look_ahead_leakage(tables):
    before = _compute_features(tables, tables.sales)
    after = _compute_features(
        tables, tables.sales.withColumn("d_200", col("d_200") + 50)
    )
    pd.testing.assert_frame_equal(before[before.day < 200], after[after.day < 200])
    assert (before.te_store_id != after.te_store_id)[before.day == 200].all()


def test_changing_one_series_affects_others_only_through_target_encodings(tables):
    changed_row = tables.sales.first()
    units = when(col("id") == changed_row.id, 999).otherwise(col("d_100"))
    before, after = (
        _compute_features(tables, sales_df).drop(columns=list(ENCODING_FEATURES))
        for sales_df in (tables.sales, tables.sales.withColumn("d_100", units))
    )
    is_other_series = (
        before.item_store != f"{changed_row.item_id}__{changed_row.store_id}"
    )
    pd.testing.assert_frame_equal(before[is_other_series], after[is_other_series])
    assert not before[~is_other_series].equals(after[~is_other_series])


def test_features_are_independent_of_input_order_and_partitioning(tables):
    reordered_df = tables.sales.repartition(5, "d_3").select(
        *reversed(tables.sales.columns)
    )
    expected = _compute_features(tables, tables.sales)
    pd.testing.assert_frame_equal(_compute_features(tables, reordered_df), expected)


def test_drop_warmup_removes_series_no_longer_than_warmup(spark):
    panel_df = features.add_lag_features(make_history(spark, {"A": [1] * 28}).panel())
    assert features.drop_warmup(panel_df).isEmpty()


def test_split_holds_out_last_days(two_series):
    split = features.split_by_time(two_series.panel(), horizon=3)
    assert split.cutoff == day(1)
    assert (split.train.count(), split.test.count()) == (2, 6)
    with pytest.raises(ValueError, match="horizon"):
        features.split_by_time(two_series.panel(), horizon=0)


def test_actuals_are_matched_by_date_when_history_has_gaps(spark, two_series):
    rows = [("B__S", day(day_number)) for day_number in range(6)]
    forecasts_df = make_frame(spark, rows, "item_store string, date date")
    matched_df = with_actuals(forecasts_df, two_series.at([0, 3])).orderBy("date")
    assert [row.units for row in matched_df.collect()] == [
        None,
        10,
        None,
        None,
        40,
        None,
    ]


def test_history_round_trips_through_long_format(tables):
    sparse_df = tables.history.panel().where(
        (col("units") > 0) | col("day").isin(0, 399)
    )
    rebuilt = History.from_long(sparse_df, tables.calendar)
    assert rebuilt.days == tables.history.days
    assert_same_rows(rebuilt.series, tables.history.series)


@pytest.mark.parametrize(("kind", "small"), [("long", 1), ("double", 0.1)])
def test_rolling_features_are_numerically_stable_for_large_and_constant_sales(
    spark, kind, small
):
    daily_units = [
        3,
        None,
        10**15,
        *[5] * 9,
        *[2**41] * 8,
        2**41 + 1,
        *[small] * 9,
        4,
        *[0] * 8,
    ]
    rows = [("tea", day(n), units) for n, units in enumerate(daily_units)]
    panel_df = make_frame(spark, rows, f"item_store string, date date, units {kind}")
    for n, row in to_pandas(features.add_lag_features(panel_df), ["date"]).iterrows():
        window = [
            units for units in daily_units[max(n - 7, 0) : n] if units is not None
        ]
        mean = statistics.fmean(window) if window else np.nan
        stddev = statistics.stdev(window) if len(window) > 1 else np.nan
        np.testing.assert_allclose(
            [row.roll_mean_7, row.roll_std_7], [mean, stddev], rtol=1e-4
        )


def test_feature_plan_has_no_window_operator(tables):
    assert "Window" not in get_physical_plan(tables.features)


@pytest.mark.parametrize("scale", [1, 0.1], ids=["whole", "fractional"])
@pytest.mark.parametrize("n_days", [5, 45])
def test_array_based_features_match_row_based_features(spark, scale, n_days):
    daily_units = np.random.default_rng(1).poisson(3, (3, n_days)).tolist()
    daily_units[1][2] = 2**41
    history = make_history(spark, {**dict(zip("ABC", daily_units)), "D": [7] * n_days})
    column_overrides = {
        "units": transform("units", lambda units: units * scale),
        "dept_id": when(col("item_id") != "C", col("dept_id")),
    }
    history = history.with_series(history.series.withColumns(column_overrides))
    history = history.at([*range(3, n_days), 2, 0, 1])
    calendar_df = make_calendar(spark, n_days)
    price_rows = [
        ("A", 1, 2.1),
        ("A", 1, 1.0),
        ("A", 2, None),
        ("A", 4, 4.3),
        ("B", 0, 0.0),
    ]
    prices_df = make_frame(
        spark,
        [("S", *row, 0.5) for row in price_rows],
        "store_id string, item_id string, wm_yr_wk long, sell_price double, price_cut double",
    )
    expected_df = (
        encodings.encode_by_date(history)
        .transform(features.add_price_features, prices_df)
        .transform(features.add_lag_features)
        .transform(features.add_calendar_features, calendar_df)
    )
    panel_df = features.build_feature_panel(history, calendar_df, prices_df)
    assert sorted(panel_df.columns) == sorted(expected_df.columns)
    assert_same_rows(panel_df.select(expected_df.columns), expected_df)


def test_array_based_sales_features_skip_nulls_like_row_based_features(spark):
    history = make_history(spark, {"A": [None, 3, None, 5, 1, *[None] * 9, 2, 8]})
    panel_df = features.with_sales_arrays(history).panel(*features.SALES_FEATURES)
    assert_same_rows(panel_df, features.add_lag_features(history.panel()))
