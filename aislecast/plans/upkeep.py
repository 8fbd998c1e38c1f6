"""Incrementally maintained tables for sales, features and the working forecast.

Every merge resolves conflicts using ordering columns stored with each row. Merges are therefore
idempotent and order-independent, and can be safely retried after an interruption.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    explode,
    greatest,
    lit,
    month,
    sequence,
    struct,
    year,
)

from aislecast.operators.features import (
    SALES_FEATURES,
    add_lag_features,
    drop_warmup,
    series_window,
)
from aislecast.operators.feed import PRECEDENCE, PRECEDENCE_SCHEMA, winners, winning
from aislecast.operators.history import History
from aislecast.operators.skew import partition_by
from aislecast.schema import LOOKBACK_DAYS, RUN_KEY, SERIES_KEY
from aislecast.sources.stored_table import StoredTable
from aislecast.storage import checkpoint

# Runs that override all others, in the order they are applied.
OVERRIDE_RUNS = ("vendor", "planner")

_KEY_COLUMNS = (SERIES_KEY, "date")
_KEY_SCHEMA = f"{SERIES_KEY} string, date date"
_FIRST_VERSION = 0


def _month_partition() -> Column:
    return year("date") * 100 + month("date")


class SalesStore:
    """Long-format sales history. Merging store reports rewrites only the affected months."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"{_KEY_SCHEMA}, units bigint, previous_units bigint, {PRECEDENCE_SCHEMA}"
        )
        self.table = StoredTable(spark, path, schema, _month_partition())

    def start(self, history: History) -> None:
        """Initialize the table from the accepted history. No-op if already initialized."""
        sales_df = (
            history.by_series().panel().withColumn("previous_units", col("units"))
        )
        null_precedence = dict.fromkeys(PRECEDENCE, lit(None))
        self.table.replace(sales_df.withColumns(null_precedence), _FIRST_VERSION)

    def merge(self, reports: DataFrame) -> None:
        """Upsert units from valid ``reports``, keyed by series and date."""
        previous_units = F.max("previous_units").alias("previous_units")
        self.table.merge(
            reports.select(*_KEY_COLUMNS, "units", *PRECEDENCE),
            lambda df: df.groupBy(*_KEY_COLUMNS).agg(*winning("units"), previous_units),
        )

    def read(self) -> DataFrame:
        """Return current ``units``, original ``previous_units`` and the applied ``report_id``."""
        return self.table.read().drop("reported_at")


class FeatureStore:
    """Lag and rolling features per series and day, updated only for rows affected by reports."""

    def __init__(self, spark: SparkSession, path: str):
        feature_schema = ", ".join(f"{name} double" for name in SALES_FEATURES)
        schema = f"{_KEY_SCHEMA}, units bigint, {feature_schema}, {PRECEDENCE_SCHEMA}"
        self.table = StoredTable(spark, path, schema, _month_partition())

    def start(self, history: History) -> None:
        """Initialize features from the accepted history. No-op if already initialized."""
        df = add_lag_features(history.by_series().panel())
        self.table.replace(
            df.withColumns(dict.fromkeys(PRECEDENCE, lit(None))), _FIRST_VERSION
        )

    def merge(self, reports: DataFrame) -> None:
        """Upsert valid ``reports`` for existing series and extend all series to the latest date.

        New days without a report get 0 units. Months before the first change are not rewritten.
        """
        last_month_df = self.table.read([max(self.table.partitions(), default=None)])
        max_stored_date = last_month_df.agg(F.max("date")).first()[0]
        series_df = last_month_df.filter(col("date") == lit(max_stored_date)).select(
            SERIES_KEY
        )
        reports = reports.select(*_KEY_COLUMNS, "units", *PRECEDENCE)
        reports = partition_by(reports, reports.count(), SERIES_KEY)
        changes_df = checkpoint(
            winners(reports).join(series_df, SERIES_KEY, "left_semi")
        )
        min_date, max_date = changes_df.agg(F.min("date"), F.max("date")).first()
        if min_date is None:
            return

        next_day = max_stored_date + datetime.timedelta(days=1)
        if max_date >= next_day:
            new_dates = explode(sequence(lit(next_day), lit(max_date))).alias("date")
            zero_fill_df = series_df.select(
                SERIES_KEY, new_dates, lit(0).alias("units")
            )
            changes_df = changes_df.unionByName(zero_fill_df, allowMissingColumns=True)
        lookback_start = min(min_date, next_day) - datetime.timedelta(
            days=LOOKBACK_DAYS
        )
        lookback_df = self.table.read().filter(col("date") >= lookback_start)

        existing_df = lookback_df.select(
            *changes_df.columns, lit(False).alias("changed")
        )
        combined_df = existing_df.unionByName(
            changes_df.withColumn("changed", lit(True))
        )
        daily_df = (
            partition_by(combined_df, combined_df.count(), SERIES_KEY)
            .groupBy(*_KEY_COLUMNS)
            .agg(*winning("units"), bool_or("changed").alias("changed"))
        )
        is_affected = bool_or("changed").over(
            series_window().rowsBetween(-LOOKBACK_DAYS, 0)
        )
        updates_df = (
            add_lag_features(daily_df)
            .withColumn("reached", is_affected)
            .filter("reached")
        )
        self.table.upsert(updates_df, _KEY_COLUMNS)

    def read(self) -> DataFrame:
        """Return units and features per series and day, excluding the warm-up period."""
        return drop_warmup(self.table.read()).drop(*PRECEDENCE)


class WorkingForecast:
    """One forecast per series and day, merged from multiple runs, with source lineage."""

    def __init__(self, spark: SparkSession, path: str):
        source_type = f"struct<tier: int, {RUN_KEY}: string, forecast: double>"
        schema = f"{_KEY_SCHEMA}, first {source_type}, last {source_type}"
        self.table = StoredTable(spark, path, schema, _month_partition())

    def merge(self, forecasts: DataFrame) -> None:
        """Upsert regular runs in name order, then each override run. Null forecasts are ignored."""
        tier = array_position(lit(list(OVERRIDE_RUNS)), col(RUN_KEY)).cast("int")
        source = struct(tier.alias("tier"), RUN_KEY, "forecast")
        source_aggs = [F.min("first").alias("first"), F.max("last").alias("last")]
        non_null_df = forecasts.filter(col("forecast").isNotNull())
        run_filters = [
            ~col(RUN_KEY).isin(*OVERRIDE_RUNS),
            *[col(RUN_KEY) == run for run in OVERRIDE_RUNS],
        ]
        for run_filter in run_filters:
            self.table.merge(
                non_null_df.filter(run_filter).select(
                    *_KEY_COLUMNS, source.alias("first"), source.alias("last")
                ),
                lambda df: df.groupBy(*_KEY_COLUMNS).agg(*source_aggs),
            )

    def read(self) -> DataFrame:
        """Return the final ``forecast``, floored at 0, with its run and the pre-override value."""
        return self.table.read().select(
            *_KEY_COLUMNS,
            greatest("last.forecast", lit(0.0)).alias("forecast"),
            col("last")[RUN_KEY].alias(RUN_KEY),
            col("first.forecast").alias("first_forecast"),
        )
