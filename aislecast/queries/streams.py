"""Streaming jobs that replay the stored sales feed until all available reports are processed.

Each job stores its checkpoints and tables in ``folder``, so a later call resumes where it stopped.
If ``folder`` is omitted, the job starts from scratch in a new shared work directory.
"""

from pyspark.sql import DataFrame, SparkSession

from aislecast.models.boosting import BoostedModel, BoostedTrees
from aislecast.models.settings import BoostingSettings
from aislecast.operators.features import SALES_FEATURES, drop_warmup, build_sales_panel
from aislecast.sources.tables import RetailTables
from aislecast.storage import new_work_folder
from aislecast.streaming.base import ReportStream, replay_feed
from aislecast.streaming.daily import CurrentSales, ErrorCosts, LevelTotals
from aislecast.streaming.intake import ReportTimeliness, ReportValidation
from aislecast.streaming.series import BiasAlerts, NextDayFeatures, NextDayForecasts

SERVING_SETTINGS = BoostingSettings(n_rounds=50)


def stream_sales_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert sales reports and return the latest units for each reported series and date."""
    tables, folder = _resolve_tables_and_folder(spark, data_dir, folder)
    return _run_backfill(CurrentSales(spark, folder, tables.calendar), tables)


def stream_validation(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate sales reports and return the quarantined ones with their rejection reason."""
    tables, folder = _resolve_tables_and_folder(spark, data_dir, folder)
    return _run_backfill(ReportValidation(spark, folder, tables.calendar), tables)


def stream_level_totals(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Aggregate daily sales in total and by state, store, category and department."""
    tables, folder = _resolve_tables_and_folder(spark, data_dir, folder)
    return _run_backfill(LevelTotals(spark, folder, tables.calendar), tables)


def stream_error_cost(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute the forecast error cost per run, store and reported date."""
    tables, folder = _resolve_tables_and_folder(spark, data_dir, folder)
    job = ErrorCosts(spark, folder, tables.calendar, tables.forecasts, tables.prices)
    return _run_backfill(job, tables)


def stream_bias_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute the tracking signal and first alert date per run and series."""
    tables, folder = _resolve_tables_and_folder(spark, data_dir, folder)
    return _run_backfill(
        BiasAlerts(spark, folder, tables.calendar, tables.forecasts), tables
    )


def stream_series_features(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute next-day lag and rolling features for each reported series."""
    tables, folder = _resolve_tables_and_folder(spark, data_dir, folder)
    return _run_backfill(NextDayFeatures(spark, folder, tables.calendar), tables)


def stream_late_reports(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute report completeness and delay metrics per store and date."""
    tables, folder = _resolve_tables_and_folder(spark, data_dir, folder)
    return _run_backfill(ReportTimeliness(spark, folder, tables.calendar), tables)


def stream_scoring(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Forecast the next day for each series, training and saving the model if none is saved yet."""
    tables, folder = _resolve_tables_and_folder(spark, data_dir, folder)
    model_path = f"{folder}/model"
    if not BoostedModel.is_saved(spark, model_path):
        train_df = drop_warmup(build_sales_panel(tables.history))
        BoostedTrees(SERVING_SETTINGS, SALES_FEATURES).fit(train_df).save(
            spark, model_path
        )
    forecast_df = _run_backfill(
        NextDayForecasts(spark, folder, tables.calendar, model_path), tables
    )
    return forecast_df.select("item_store", "next_date", "roll_mean_28", "forecast")


def _resolve_tables_and_folder(
    spark: SparkSession, data_dir: str, folder: str | None
) -> tuple[RetailTables, str]:
    return RetailTables(spark, data_dir), folder or new_work_folder(spark, "stream")


def _run_backfill(job: ReportStream, tables: RetailTables) -> DataFrame:
    return job.catch_up(
        replay_feed(job.spark, tables.path("sales_feed"), f"{job.folder}/landing")
    )
