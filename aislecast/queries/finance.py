"""Revenue and error-cost metrics for forecasts and sales, and cost-based planning jobs."""

from pyspark.sql import DataFrame, SparkSession

from aislecast.operators import baselines, finance
from aislecast.schema import CELL_IDS, RUN_KEY, SERIES_KEY
from aislecast.sources.tables import RetailTables


def financial_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast row with its price, expected revenue and error cost."""
    tables = RetailTables(spark, data_dir)
    return finance.price_runs(tables.forecasts, tables.history, tables.prices).select(
        RUN_KEY,
        SERIES_KEY,
        "date",
        "forecast",
        "units",
        "sell_price",
        "expected_revenue",
        "error_cost",
    )


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's horizon, units, revenue, error cost and cost as a share of revenue."""
    return finance.executive_summary(financial_translation(spark, data_dir))


def cost_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, overstock and stockout costs by state, store, category and department."""
    return finance.cost_by_level(_load_priced_forecasts(spark, data_dir, *CELL_IDS))


def costliest_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items by error cost for each run and store, for planner review."""
    return finance.costliest_series(
        _load_priced_forecasts(spark, data_dir, "store_id", "item_id")
    )


def cost_optimal_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the forecast scaling factor that minimizes error cost for each department."""
    return finance.optimal_scaling(_load_priced_forecasts(spark, data_dir, "dept_id"))


def order_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost-optimal order quantities per series and weekday, evaluated on the holdout."""
    return baselines.compute_order_quantities(RetailTables(spark, data_dir).history)


def weekly_actuals_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate actual units and revenue per retail week at all nine hierarchy levels."""
    tables = RetailTables(spark, data_dir)
    return finance.weekly_actuals(tables.history, tables.prices)


def revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all series by revenue and assign ABC classes."""
    tables = RetailTables(spark, data_dir)
    return finance.revenue_classes(tables.history, tables.prices)


def _load_priced_forecasts(
    spark: SparkSession, data_dir: str, *id_columns: str
) -> DataFrame:
    tables = RetailTables(spark, data_dir)
    return finance.price_runs(
        tables.forecasts, tables.history, tables.prices, history_ids=id_columns
    )
