"""Accuracy metrics for forecast runs and classical baseline models over the same dates."""

from pyspark.sql import DataFrame, SparkSession

from aislecast.operators import accuracy, baselines
from aislecast.operators.history import History
from aislecast.operators.resampling import compare_runs
from aislecast.schema import CELL_IDS, RUN_KEY, SERIES_KEY
from aislecast.sources.reports import ReportFolder
from aislecast.sources.tables import RetailTables
from aislecast.storage import checkpoint, new_work_folder


def naive_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' RMSSE scale: the mean squared day-to-day change in training."""
    return accuracy.compute_history_scales(
        History.from_wide(RetailTables(spark, data_dir).sales)
    )


def accuracy_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every series of each run on the holdout, and write a CSV per run under ``output``."""
    tables = RetailTables(spark, data_dir)
    scores_df = checkpoint(accuracy.score_runs(tables.forecasts, tables.history))
    report_folder = ReportFolder(spark, output or new_work_folder(spark, "reports"))
    report_folder.write_accuracy(scores_df, tables.forecasts)
    return scores_df.select(RUN_KEY, SERIES_KEY, "n_days", "scale", "rmsse")


def rmsse_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's mean RMSSE, overall and by state, store, category and department."""
    tables = RetailTables(spark, data_dir)
    return accuracy.build_scorecard(
        accuracy.score_runs(tables.forecasts, tables.history, ids=CELL_IDS)
    )


def level_rmsse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSSE of each run's aggregated forecasts for every member of all nine levels."""
    tables = RetailTables(spark, data_dir)
    return accuracy.score_levels(tables.forecasts, tables.history)


def weighted_rmsse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's revenue-weighted RMSSE per level and the mean across levels."""
    tables = RetailTables(spark, data_dir)
    return accuracy.compute_weighted_scores(
        tables.forecasts, tables.history, tables.prices
    )


def error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error and bias by forecast horizon for each run and category."""
    tables = RetailTables(spark, data_dir)
    return accuracy.compute_errors_by_horizon(tables.forecasts, tables.history)


def best_run_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each series' most accurate run and compare it to a 28-day seasonal naive baseline."""
    tables = RetailTables(spark, data_dir)
    return accuracy.select_best_runs(tables.forecasts, tables.history)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate error quantiles per run and store, for sizing safety stock."""
    tables = RetailTables(spark, data_dir)
    return accuracy.compute_error_quantiles(tables.forecasts, tables.history)


def run_comparison_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise differences in mean RMSSE between runs, with 95% bootstrap intervals."""
    tables = RetailTables(spark, data_dir)
    return compare_runs(accuracy.score_runs(tables.forecasts, tables.history))


def baseline_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three baseline models per department, with a rolling origin every 28 days."""
    return baselines.backtest_baselines(RetailTables(spark, data_dir).history)


def smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit simple exponential smoothing with the best smoothing parameter for each series."""
    return baselines.fit_exponential_smoothing(
        History.from_wide(RetailTables(spark, data_dir).sales)
    )


def intermittent_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Croston's method (SBA) per series from its smoothed demand size and interval."""
    return baselines.fit_croston_sba(
        History.from_wide(RetailTables(spark, data_dir).sales)
    )
