"""Incremental jobs that upsert sales reports and forecast runs into stored tables.

Each job stores its table in ``folder``, so a later call updates the same table. If ``folder`` is
omitted, the job creates a new table in a shared work directory.
"""

from pyspark.sql import DataFrame, SparkSession

from aislecast.operators.feed import batches_by_time, valid_reports
from aislecast.plans.upkeep import FeatureStore, SalesStore, WorkingForecast
from aislecast.sources.tables import RetailTables
from aislecast.storage import new_work_folder


def history_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None, n_batches: int = 2
) -> DataFrame:
    """Store the long-format sales history, upsert valid reports in batches, and return the table."""
    tables = RetailTables(spark, data_dir)
    store = SalesStore(spark, folder or new_work_folder(spark, "sales"))
    store.start(tables.history)
    for batch_df in batches_by_time(tables.feed, n_batches):
        store.merge(valid_reports(batch_df, tables.calendar))
    return store.read()


def feature_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store the history's lag and rolling features, then refresh them from the valid reports."""
    tables = RetailTables(spark, data_dir)
    store = FeatureStore(spark, folder or new_work_folder(spark, "features"))
    store.start(tables.history)
    store.merge(valid_reports(tables.feed, tables.calendar))
    return store.read()


def forecast_override_merge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge all forecast runs into one stored forecast, with planner overrides taking precedence."""
    store = WorkingForecast(spark, folder or new_work_folder(spark, "working-forecast"))
    store.merge(RetailTables(spark, data_dir).forecasts)
    return store.read()
