"""Profiling jobs for the sales history: size, sparsity, calendar effects and price elasticity."""

from pyspark.sql import DataFrame, SparkSession

from aislecast.models.clustering import cluster_profiles, weekday_profiles
from aislecast.operators import profiles
from aislecast.operators.features import split_by_time
from aislecast.operators.history import History
from aislecast.sources.tables import RetailTables


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize series count, date range, units and zero-sales days at all nine hierarchy levels."""
    return profiles.profile_levels(RetailTables(spark, data_dir).history)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature in the training and holdout splits to detect drift and missing values."""
    tables = RetailTables(spark, data_dir)
    split = split_by_time(tables.features, last_date=tables.history.dates[-1])
    return profiles.profile_features(split.labelled, by="split")


def intermittency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each series by average demand interval and demand size variability."""
    return profiles.classify_intermittency(
        History.from_wide(RetailTables(spark, data_dir).sales)
    )


def calendar_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales lift from weekends, events and SNAP days per state and department."""
    tables = RetailTables(spark, data_dir)
    return profiles.compute_calendar_lift(tables.history, tables.calendar)


def zero_sales_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zero-sales streaks of at least a week and estimate the lost units."""
    return profiles.find_zero_sales_streaks(RetailTables(spark, data_dir).history)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's price elasticity: the % change in weekly sales per 1% change in price."""
    tables = RetailTables(spark, data_dir)
    return profiles.estimate_price_elasticity(tables.history, tables.prices)


def approx_selling_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of items and series with sales, per week and level."""
    return profiles.profile_assortment(RetailTables(spark, data_dir).history)


def series_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the series into four groups by day-of-week sales profile."""
    return cluster_profiles(weekday_profiles(RetailTables(spark, data_dir).history))
