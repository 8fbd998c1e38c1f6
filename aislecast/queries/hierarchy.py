"""Hierarchical aggregation, coherence checks and reconciliation for forecasts and plans."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_and, col

from aislecast.operators import hierarchy, reconciliation
from aislecast.operators.forecasts import deduplicate_forecasts
from aislecast.operators.history import History
from aislecast.schema import ALL_LEVELS, HIERARCHY_IDS, RUN_KEY, SERIES_KEY
from aislecast.sources.tables import RetailTables


def reconcile_bottom_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each run's series forecasts by date to all nine hierarchy levels."""
    raw_df = RetailTables(spark, data_dir).forecasts
    forecasts_df = deduplicate_forecasts(raw_df, *HIERARCHY_IDS)
    return hierarchy.reconcile_bottom_up(
        forecasts_df, ALL_LEVELS, n_rows=raw_df.count()
    )


def daily_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's total forecast per date."""
    return hierarchy.compute_daily_totals(
        deduplicate_forecasts(RetailTables(spark, data_dir).forecasts)
    )


def coherence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each level present in a plan sums to the plan's total on every date."""
    plans_df = RetailTables(spark, data_dir).plans.distinct()
    report_df = hierarchy.check_coherence(plans_df, keys=["plan_id"]).filter(
        col("n_dates") > 0
    )
    all_coherent = bool_and(col("status") == "coherent").over(
        Window.partitionBy("plan_id")
    )
    return report_df.drop("n_dates").withColumn("plan_coherent", all_coherent)


def ranked_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states and categories by each run's total forecast over the full horizon."""
    forecasts_df = deduplicate_forecasts(
        RetailTables(spark, data_dir).forecasts, "state_id", "cat_id"
    )
    return hierarchy.rank_totals(hierarchy.compute_horizon_totals(forecasts_df))


def totals_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run's rounded state and category totals sum to its expected units."""
    forecasts_df = deduplicate_forecasts(
        RetailTables(spark, data_dir).forecasts, "state_id", "cat_id"
    )
    audit_df = hierarchy.audit_totals(forecasts_df)
    return audit_df.select(
        RUN_KEY, "level", "expected_units", "level_units", "gap", "status"
    )


def reconcile_top_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each plan's daily total to its series in proportion to historical sales."""
    tables = RetailTables(spark, data_dir)
    return reconciliation.top_down(tables.plans, History.from_wide(tables.sales))


def reconcile_middle_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each plan middle-out from its store-level forecasts."""
    tables = RetailTables(spark, data_dir)
    return reconciliation.middle_out(tables.plans, History.from_wide(tables.sales))


def reconcile_min_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coherent series forecasts closest to each plan's values at all levels (MinT)."""
    tables = RetailTables(spark, data_dir)
    return reconciliation.min_trace(tables.plans, History.from_wide(tables.sales))


def whole_unit_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round series forecasts to whole units, preserving each store's rounded daily total."""
    forecasts_df = deduplicate_forecasts(
        RetailTables(spark, data_dir).forecasts, "store_id"
    )
    rounded_df = reconciliation.round_to_whole_units(forecasts_df)
    return rounded_df.select(
        RUN_KEY, SERIES_KEY, "date", "store_id", "forecast", "planned_units"
    )
