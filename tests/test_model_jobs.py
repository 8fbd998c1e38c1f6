"""Tests for model training jobs, validated against holdout data or dense NumPy references."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, exp, lit, sqrt

from aislecast.models import level_models
from aislecast.models.linear import LinearTweedie
from aislecast.models.settings import BoostingSettings
from aislecast.operators.features import MODEL_FEATURES, build_feature_panel
from aislecast.queries import features_sql, models
from aislecast.schema import SUMMARY_LEVELS
from aislecast.sources.tables import RetailTables
from tests.support import (
    day,
    predict_from_exported_model,
    make_calendar,
    make_frame,
    make_history,
    run_sql,
    select,
    started_jobs,
    to_pandas,
)

KEY_COLUMNS = ["item_store", "date"]
FAST_SETTINGS = BoostingSettings(
    n_rounds=8, learning_rate=0.25, max_leaves=4, min_rows_per_leaf=10
)
TRAINING_JOBS = (
    models.tweedie_forecast,
    models.resumable_training,
    models.reconcile_min_trace_learned,
    models.per_store_forecast,
    models.forest_forecast,
    models.linear_tweedie_forecast,
    models.quantile_forecast,
    models.feature_importance,
    models.recursive_forecast,
    models.model_tuning,
    models.model_rolling_backtest,
    models.forecast_explanations,
)


def _split(data_dir: str, days_back: int = 28) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split the feature matrix into training rows up to a cutoff and the next 28 test days."""
    matrix = (
        run_sql(features_sql.FEATURE_MATRIX, data_dir)
        .to_pandas()
        .sort_values(KEY_COLUMNS)
    )
    days_from_end = matrix.groupby("item_store").cumcount(ascending=False)
    test = matrix[days_from_end.between(days_back - 28, days_back - 1)]
    return matrix[days_from_end >= days_back], test.reset_index(drop=True)


@pytest.fixture(scope="module")
def result_of(spark, folder):
    """Yield a function that returns a job's sorted output. Tests share one training run per job."""
    with started_jobs(spark, TRAINING_JOBS, folder) as futures:

        def get_sorted_result(
            job, sort_columns: list[str] = KEY_COLUMNS
        ) -> pd.DataFrame:
            return (
                futures[job]
                .result()
                .to_pandas()
                .sort_values(sort_columns, ignore_index=True)
            )

        yield get_sorted_result


def _rmsse(train: pd.DataFrame, test: pd.DataFrame, forecast: pd.Series) -> pd.Series:
    scale = (
        (train.groupby("item_store").units.diff() ** 2).groupby(train.item_store).mean()
    )
    mse = ((test.units - forecast) ** 2).groupby(test.item_store).mean()
    return np.sqrt(mse / scale.replace(0, np.nan))


def _assert_levels_add_up(pdf: pd.DataFrame) -> None:
    level_totals = pdf.pivot_table("forecast", "date", "level", aggfunc="sum")
    assert level_totals.shape == (28, 6)
    np.testing.assert_allclose(
        level_totals.div(level_totals.total, axis=0), 1, rtol=1e-9
    )


@pytest.mark.parametrize(
    "job",
    [models.tweedie_forecast, models.per_store_forecast, models.forest_forecast],
    ids=lambda job: job.__name__,
)
def test_models_beat_seasonal_naive_baseline(result_of, folder, awkward, job):
    """The edge-case dataset requires no margin: one of its few series is exactly periodic."""
    max_error_ratio = 1 if folder == awkward else 0.85
    train, test = _split(folder)
    result = result_of(job)
    assert result[[*KEY_COLUMNS, "units"]].equals(test[[*KEY_COLUMNS, "units"]])
    assert np.isfinite(result.forecast).all() and result.forecast.min() >= 0
    naive_rmsse = _rmsse(train, test, test.lag_28).mean()
    assert _rmsse(train, test, result.forecast).mean() < max_error_ratio * naive_rmsse


def test_linear_model_matches_converged_tweedie_fit(result_of, folder):
    def build_design_matrix(pdf: pd.DataFrame) -> np.ndarray:
        log_sales = np.log1p(pdf.filter(regex="^(lag|roll_mean|te)_"))
        flags = [pdf.has_event, pdf.snap, *[pdf.dow == dow for dow in range(7)]]
        return np.column_stack(
            [log_sales, np.log(pdf.price_ratio).fillna(0), *flags]
        ).astype(float)

    train, test = _split(folder)
    design = build_design_matrix(train)
    units = train.units.to_numpy()
    weights = np.linalg.lstsq(design, np.log1p(units))[0]
    for _ in range(50):
        mean = np.exp(design @ weights)
        hessian = (design.T * (0.9 * mean**0.9 + 0.1 * units * mean**-0.1)) @ design
        weights -= np.linalg.solve(hessian, design.T @ (mean**0.9 - units * mean**-0.1))
    result = result_of(models.linear_tweedie_forecast)
    np.testing.assert_allclose(
        result.forecast, np.exp(build_design_matrix(test) @ weights), rtol=1e-7
    )


def test_linear_model_drops_constant_and_collinear_features(tables):
    df = tables.features.withColumns({"te_store_id": col("te_item_id"), "snap": lit(0)})
    coefficients = LinearTweedie().fit(df).coefficients
    assert len(coefficients) == 15 and not {"snap", "log1p_te_store_id"} & set(
        coefficients
    )
    zero_sales_model = LinearTweedie().fit(df.withColumn("units", lit(0)))
    assert zero_sales_model.transform(df).where("forecast != 0").isEmpty()


def test_linear_model_recovers_exact_coefficients_without_persisting_rows(
    spark, monkeypatch
):
    df = spark.range(700).withColumns(dict.fromkeys(MODEL_FEATURES, lit(1.0)))
    df = df.withColumns({"lag_7": col("id") % 50, "snap": col("id") % 3})
    df = df.withColumn("units", 2 * sqrt(col("lag_7") + 1) * exp(col("snap") / 4))
    monkeypatch.setattr(
        type(df), "persist", lambda _: pytest.fail("rows are unpacked each step")
    )
    model = LinearTweedie().fit(df)
    assert model.intercept == pytest.approx(np.log(2), rel=1e-9)
    assert model.coefficients == pytest.approx(
        {"log1p_lag_7": 0.5, "snap": 0.25}, rel=1e-9
    )


def test_quantile_forecast_is_calibrated_and_beats_baseline_loss(result_of, folder):
    _, test = _split(folder)
    result = result_of(models.quantile_forecast)

    def pinball_loss(forecast: pd.Series) -> pd.Series:
        return np.maximum(test.units - forecast, (forecast - test.units) / 4)

    np.testing.assert_allclose(result.loss, pinball_loss(result.forecast))
    assert result.loss.mean() < pinball_loss(test.roll_mean_28).mean()
    assert (result.units <= result.forecast + 0.5).mean() >= 0.75
    assert (result.units < result.forecast - 0.5).mean() <= 0.85


def test_sales_features_dominate_feature_importance(result_of, folder):
    ranking = result_of(models.feature_importance, ["position"])
    is_sales_feature = ranking.feature.str.match("lag_|roll_|te_")
    assert sorted(ranking.feature) == sorted(MODEL_FEATURES)
    assert ranking.importance.is_monotonic_decreasing
    assert is_sales_feature[0] and ranking.share[is_sales_feature].sum() > 0.5


def test_learning_curve_starts_at_mean_baseline_and_is_non_increasing(
    result_of, folder
):
    train, test = _split(folder)
    curve = result_of(models.resumable_training, ["n_rounds"])
    mean = train.units.mean()
    assert curve.n_rounds.tolist() == list(range(0, 501, 50))
    assert set(curve.n_train) == {len(train)}
    assert curve.train_deviance[0] == pytest.approx(
        (mean**0.9 - (train.units**0.9).mean()) / 0.045
    )
    assert curve.holdout_rmse[0] == pytest.approx(
        ((test.units - mean) ** 2).mean() ** 0.5
    )
    assert curve.train_deviance.is_monotonic_decreasing
    assert curve.holdout_rmse.iloc[-1] < ((test.units - test.lag_28) ** 2).mean() ** 0.5


def test_recursive_forecast_builds_features_from_prior_predictions(result_of, folder):
    _, recent = _split(folder)
    result = result_of(models.recursive_forecast)
    actual = recent.units.to_numpy().reshape(-1, 28)
    forecast = result.forecast.to_numpy().reshape(-1, 28)
    combined = np.hstack([actual, forecast])
    assert (
        (result.date - recent.date.max()).map(lambda delta: delta.days)
        == result.days_ahead
    ).all()
    np.testing.assert_array_equal(result.lag_28, actual.ravel())
    np.testing.assert_array_equal(result.lag_7, combined[:, 21:49].ravel())
    rolling_means = np.column_stack(
        [combined[:, i - 7 : i].mean(axis=1) for i in range(28, 56)]
    )
    np.testing.assert_allclose(result.roll_mean_7, rolling_means.ravel())
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.3)
    assert (
        pd.Series(forecast.sum(axis=1))
        .rank()
        .corr(pd.Series(actual.sum(axis=1)).rank())
        > 0.8
    )


def test_price_cut_increases_forecast_sales(spark, medium):
    prices = (
        run_sql(features_sql.PRICE_FEATURES, medium)
        .to_pandas()
        .sort_values(KEY_COLUMNS)
    )
    in_holdout = prices.groupby("item_store").cumcount(ascending=False) < 28
    discounted = prices.sell_price * np.where(in_holdout, 0.9, 1)
    ratio = discounted / discounted.groupby(prices.item_store).transform(
        lambda s: s.rolling(28, 1).mean()
    )
    result = to_pandas(models.price_scenario_forecast(spark, medium), KEY_COLUMNS)
    np.testing.assert_allclose(result.scenario_price, discounted[in_holdout])
    np.testing.assert_allclose(result.scenario_ratio, ratio[in_holdout])
    revenue = (result.scenario_forecast * result.scenario_price).fillna(0)
    np.testing.assert_allclose(result.scenario_revenue, revenue)
    assert (result.scenario_forecast == result.base_forecast)[
        result.scenario_price.isna()
    ].all()
    assert result.scenario_forecast.sum() > result.base_forecast.sum()


def test_tuning_selects_best_candidate_on_validation_window(result_of, folder):
    train, validation = _split(folder, days_back=56)
    result = result_of(models.model_tuning, ["mean_rmsse", "power", "max_leaves"])
    assert result.chosen.tolist() == [True] + [False] * 5
    assert set(result.n_train) == {len(train)}
    naive_rmsse = _rmsse(train, validation, validation.lag_28).mean()
    np.testing.assert_allclose(result.naive_rmsse, naive_rmsse)
    assert result.mean_rmsse[0] < 0.85 * result.naive_rmsse[0]


def test_rolling_backtest_beats_baseline_at_every_cutoff(result_of, folder):
    result = result_of(models.model_rolling_backtest, ["cutoff", "item_store"])
    for days_back, (cutoff, scores) in zip(
        (84, 56, 28), result.groupby("cutoff"), strict=True
    ):
        train, test = _split(folder, days_back)
        assert cutoff == train.date.max()
        np.testing.assert_array_equal(
            scores.actual_units, test.groupby("item_store").units.sum()
        )
        np.testing.assert_allclose(scores.naive_rmsse, _rmsse(train, test, test.lag_28))
        assert scores.rmsse.mean() < 0.9 * scores.naive_rmsse.mean()


def test_exported_trees_support_standalone_inference(spark, small):
    train, test = _split(small)
    trees = models.model_export(spark, small).collect()
    assert len(trees) == 500 and max(tree.depth for tree in trees) > 6
    assert trees[0].start_forecast == pytest.approx(train.units.mean())
    naive_rmsse = _rmsse(train, test, test.lag_28).mean()
    assert (
        _rmsse(train, test, predict_from_exported_model(trees, test)).mean()
        < 0.85 * naive_rmsse
    )


def test_launch_forecast_covers_first_28_days_of_each_new_series(spark, medium):
    launch_days_sql = """
        SELECT item_store, date, (date - launch + 1)::INT AS days_on_sale, units
        FROM (
            SELECT item_store, min(date) AS launch
            FROM winners SEMI JOIN sell_prices USING (item_id, store_id)
            ANTI JOIN series USING (item_store) GROUP BY ALL
        ) JOIN calendar ON date - launch BETWEEN 0 AND 27 LEFT JOIN winners USING (item_store, date)
    """
    expected = select(launch_days_sql, medium).sort_values(
        KEY_COLUMNS, ignore_index=True
    )
    result = to_pandas(models.launch_forecast(spark, medium), KEY_COLUMNS)
    pd.testing.assert_frame_equal(result.drop(columns="forecast"), expected)
    assert np.isfinite(result.forecast).all() and result.forecast.min() >= 0
    reported = result.dropna()
    assert 0.4 < reported.forecast.sum() / reported.units.sum() < 2


def test_explanation_factors_multiply_to_published_forecast(result_of, folder):
    result = result_of(models.forecast_explanations)
    published = result_of(models.tweedie_forecast)
    np.testing.assert_allclose(result.forecast, published.forecast)
    factors = result.filter(like="_factor")
    np.testing.assert_allclose(
        result.typical_forecast * factors.prod(axis=1), result.forecast
    )
    assert np.log(factors).std().idxmax() == "recent_sales_factor"


def test_prediction_intervals_are_coherent_and_cover_actuals(spark, medium):
    """The total level has only 28 days; a true 90% interval covers 22 or more in 98% of cases."""
    result = to_pandas(models.coherent_forecast_intervals(spark, medium))
    _assert_levels_add_up(result)
    assert (np.diff(result[["p05", "p25", "p50", "p75", "p95"]], prepend=0) >= 0).all()
    coverage = result.units.between(result.p05, result.p95).groupby(result.level).mean()
    assert (
        coverage.drop("total").between(0.84, 0.96).all()
        and 0.87 < coverage.item_store < 0.93
    )
    assert coverage.total >= 22 / 28
    widths = (result.p95 - result.p05).groupby(result.level).sum()
    assert widths.total < widths.state_id < widths.store_id < widths.item_store


def test_learned_reconciliation_is_coherent_and_accurate(result_of, folder):
    result = result_of(models.reconcile_min_trace_learned, ["level"])
    _assert_levels_add_up(result)
    squared_errors = (
        result[["base_forecast", "forecast"]].sub(result.units, axis=0) ** 2
    )
    mse_by_level = squared_errors.groupby(result.level).mean()
    assert result.forecast.min() >= 0
    assert (mse_by_level.forecast / mse_by_level.base_forecast).mean() < 1


def test_learned_reconciliation_matches_dense_formula(spark, awkward):
    tables = RetailTables(spark, awkward)
    panel = build_feature_panel(tables.history, tables.calendar, tables.prices)
    members_df = level_models.forecast_every_level(
        panel, tables.history.dates[-29], FAST_SETTINGS
    )
    nodes = to_pandas(members_df, ["level", "member"])
    nodes = nodes.assign(total="all", item_store=nodes.member)
    residuals = np.stack(nodes.errors)
    n_days = residuals.shape[1]
    off_diagonal = ~np.eye(len(residuals), dtype=bool)

    covariance = residuals @ residuals.T / n_days
    standardized = residuals / np.sqrt(np.diag(covariance))[:, None]
    products = standardized[:, None] * standardized[None]
    corr_variance = products.var(axis=2, ddof=1) / n_days
    shrinkage = (
        corr_variance[off_diagonal].sum()
        / (products.mean(axis=2) ** 2)[off_diagonal].sum()
    )
    variance_floor = level_models.VARIANCE_FLOOR * ~off_diagonal
    precision = np.linalg.inv(
        covariance * (1 - shrinkage * off_diagonal) + variance_floor
    )
    leaves = nodes[nodes.level == "item_store"]
    summing_matrix = np.array(
        [leaves[node.level] == node.member for node in nodes.itertuples()]
    )
    base_forecasts = np.array(
        [[entry["base_forecast"] for entry in days] for days in nodes.days]
    )
    weighted = summing_matrix.T @ precision
    expected = summing_matrix @ np.linalg.solve(
        weighted @ summing_matrix, weighted @ base_forecasts
    )

    assert level_models.estimate_shrinkage(members_df) == pytest.approx(shrinkage)
    result = level_models.reconcile_by_covariance(
        members_df, SUMMARY_LEVELS, non_negative=False
    )
    reconciled = to_pandas(result, ["level", "member", "date"]).forecast
    np.testing.assert_allclose(reconciled, expected.ravel(), atol=1e-7)


def test_residuals_are_retained_for_every_training_day(spark, tables):
    history = make_history(spark, {"tea": [n % 5 for n in range(500)]})
    panel = build_feature_panel(history, make_calendar(spark, 500), tables.prices)
    members_df = level_models.forecast_every_level(
        panel, day(472), FAST_SETTINGS, ["total"]
    )
    assert [len(row.errors) for row in members_df.collect()] == [444, 444]
    assert level_models.reconcile_by_covariance(members_df, ["total"]).count() == 2 * 28


def test_reconciliation_scales_to_thousands_of_stores(spark, monkeypatch):
    """With equal, uncorrelated errors, a store and its only series reconcile to their mean. The
    total's discrepancy is then shared with the stores, each with twice the total's precision.
    """
    monkeypatch.setattr(level_models, "estimate_shrinkage", lambda members: 1.0)
    stores = [f"S{n}" for n in range(6000)]
    base_rows = [
        ("total", "all", 24_000.0),
        *[("store_id", store, 4.0) for store in stores],
    ]
    base_rows += [("item_store", store, 2.0) for store in stores]
    members_df = make_frame(
        spark,
        [
            (level, name, name, [1.0, -1.0], [(day(1), 0, base)])
            for level, name, base in base_rows
        ],
        """level string, member string, store_id string, errors array<double>,
        days array<struct<date date, units long, base_forecast double>>""",
    ).withColumns(dict.fromkeys(["state_id", "cat_id", "dept_id"], lit("any")))
    result = to_pandas(
        level_models.reconcile_by_covariance(members_df, ["total", "store_id"])
    )
    np.testing.assert_allclose(
        result.forecast[result.level != "total"], 3 + 6000 / 6002
    )
