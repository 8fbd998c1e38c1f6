"""Streaming jobs that produce results per sale date.

Each job stores the reports it may still need, partitioned by retail week. A batch writes only the
affected keys and their dependent results, from which superseded reports are fully retracted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from aislecast.functions.keys import level_keys
from aislecast.functions.measures import Penalties
from aislecast.operators.feed import PRECEDENCE_SCHEMA, winners, winning
from aislecast.operators.finance import with_costing_price
from aislecast.operators.forecasts import deduplicate_forecasts, get_forecast_bounds
from aislecast.operators.hierarchy import aggregate_levels
from aislecast.operators.prices import filter_prices_by_week_range
from aislecast.schema import RUN_KEY, SERIES_KEY, SUMMARY_LEVELS
from aislecast.storage import cached
from aislecast.streaming.base import ReportStream, compute_fingerprint

_REPORT_SCHEMA = f"{SERIES_KEY} string, date date, units bigint, {PRECEDENCE_SCHEMA}"
_SERIES_DAY_KEYS = (SERIES_KEY, "date")


class CurrentSales(ReportStream):
    """Tracks the highest-precedence units and the distinct report count per series and day."""

    def __init__(self, spark: SparkSession, folder: str, calendar: DataFrame):
        super().__init__(spark, folder, calendar)
        self.reports = self.weekly_table(
            "reports", f"{_REPORT_SCHEMA}, d string", ["report_id"]
        )
        self.sales = self.weekly_table(
            "sales",
            f"{SERIES_KEY} string, date date, d string, units long, report_id long, n_reports long",
            _SERIES_DAY_KEYS,
        )

    def prepare(self, reports: DataFrame) -> DataFrame:
        return super().prepare(reports).select(*self.reports.schema.names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.reports.put(batch.distinct(), batch_id)
        grouped = self.reports.read_matching(batch, _SERIES_DAY_KEYS).groupBy(
            *_SERIES_DAY_KEYS, "d", "wm_yr_wk"
        )
        self.sales.put(
            grouped.agg(*winning("units"), count("*").alias("n_reports")), batch_id
        )

    def result(self) -> DataFrame:
        columns = [
            SERIES_KEY,
            "date",
            "d",
            "wm_yr_wk",
            "units",
            "report_id",
            "n_reports",
        ]
        return self.sales.read().select(*columns)


class LevelTotals(ReportStream):
    """Aggregates daily sales per level and member, using each report's own hierarchy ids."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        calendar: DataFrame,
        levels: Sequence[str] = SUMMARY_LEVELS,
    ):
        super().__init__(spark, folder, calendar)
        self.levels = levels
        self._ids = sorted(
            {key for level in levels for key in level_keys(level)} - {SERIES_KEY}
        )
        columns_ddl = ", ".join(
            [_REPORT_SCHEMA, *[f"{name} string" for name in self._ids]]
        )
        self.winners = self.weekly_table("winners", columns_ddl, _SERIES_DAY_KEYS)
        self.totals = self.weekly_table(
            "totals",
            "level string, member string, date date, units bigint, n_series bigint",
            ["level", "member", "date"],
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the totals by retracting superseded reports and adding the current ones."""
        self.winners.absorb(
            batch, lambda df: winners(df, "wm_yr_wk", *self._ids), batch_id
        )
        previous = self.winners.read_matching(batch, _SERIES_DAY_KEYS, before=batch_id)
        current = self.winners.read_matching(batch, _SERIES_DAY_KEYS)
        deltas = current.withColumn("n_series", lit(1)).unionByName(
            previous.withColumns({"n_series": lit(-1), "units": -col("units")})
        )
        sums = [F.sum(name).alias(name) for name in ("units", "n_series")]
        with cached(
            aggregate_levels(deltas, self.levels, ["date", "wm_yr_wk"], *sums)
        ) as level_deltas:
            keys = ["wm_yr_wk", *self.totals.keys]
            self.totals.absorb(
                level_deltas, lambda df: df.groupBy(*keys).agg(*sums), batch_id
            )

    def result(self) -> DataFrame:
        return self.totals.read().filter(col("n_series") > 0).drop("wm_yr_wk")


class ErrorCosts(ReportStream):
    """Tracks forecast error cost per run, store and day for the sales reported so far.

    The highest-precedence report for every series and day is retained. If the job is initialized
    with different forecasts, prices or penalties, the costs for all reported days are recomputed
    into a new set of tables, identified by a fingerprint of the inputs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        calendar: DataFrame,
        forecasts: DataFrame,
        prices: DataFrame,
        penalties: Penalties = Penalties(),
    ):
        super().__init__(spark, folder, calendar)
        self.penalties = penalties
        fingerprint_folder = (
            f"edition-{compute_fingerprint(penalties, forecasts, prices, calendar)}"
        )
        columns_ddl = f"{_REPORT_SCHEMA}, store_id string"
        self.winners = self.weekly_table("winners", columns_ddl, _SERIES_DAY_KEYS)
        self.forecasts = self.weekly_table(
            f"{fingerprint_folder}/forecasts",
            f"{RUN_KEY} string, {SERIES_KEY} string, date date, forecast double, sell_price double",
            [RUN_KEY, *_SERIES_DAY_KEYS],
        )
        self.costs = self.weekly_table(
            f"{fingerprint_folder}/costs",
            f"""{RUN_KEY} string, store_id string, date date, n_series bigint, actual_units bigint,
            forecast_units double, error_cost double""",
            [RUN_KEY, "store_id", "date"],
        )
        self._span = get_forecast_bounds(forecasts)
        prices_in_range = filter_prices_by_week_range(prices, self._span.weeks)
        priced_forecasts = with_costing_price(
            deduplicate_forecasts(forecasts, "wm_yr_wk"), prices_in_range
        )
        week_lookup = broadcast(calendar.select("date", "wm_yr_wk"))
        non_null_forecasts = priced_forecasts.filter(col("forecast").isNotNull()).drop(
            "wm_yr_wk"
        )
        self.forecasts.put(non_null_forecasts.join(week_lookup, "date"), version=0)
        if self.costs.last_version < self.winners.last_version:
            costs = self._costs(self.winners.read(), self.forecasts.read())
            self.costs.put(costs, self.winners.last_version)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.winners.absorb(
            batch, lambda df: winners(df, "wm_yr_wk", "store_id"), batch_id
        )
        reports_in_range = batch.filter(self._span.covers(col("date")))
        with cached(
            self.winners.read_matching(reports_in_range, ["store_id", "date"])
        ) as actuals:
            forecasts = self.forecasts.read_matching(actuals, _SERIES_DAY_KEYS)
            self.costs.put(self._costs(actuals, forecasts), batch_id)

    def result(self) -> DataFrame:
        return self.costs.read().drop("wm_yr_wk")

    def _costs(self, actuals: DataFrame, forecasts: DataFrame) -> DataFrame:
        cost = col("sell_price") * self.penalties.loss(col("forecast"), col("units"))
        return (
            actuals.join(forecasts, [*_SERIES_DAY_KEYS, "wm_yr_wk"])
            .groupBy(RUN_KEY, "store_id", "date", "wm_yr_wk")
            .agg(
                count("*").alias("n_series"),
                F.sum("units").alias("actual_units"),
                F.sum("forecast").alias("forecast_units"),
                F.sum(cost).alias("error_cost"),
            )
        )
