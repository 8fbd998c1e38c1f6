"""Series-level forecast runs that were handed in, matched with what really sold."""

import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, get, lit, size, sort_array, struct

from aislecast.operators.history import History
from aislecast.operators.skew import partition_by
from aislecast.schema import RUN_KEY, SERIES_KEY


class ForecastBounds(NamedTuple):
    """The outermost dates and retail weeks of forecasts. Without any row there are none."""

    first: datetime.date | None
    last: datetime.date | None
    weeks: tuple[int, ...]

    def covers(self, date: Column) -> Column:
        """Whether a date lies within the span."""
        return date.between(lit(self.first), lit(self.last))

    def narrow(self, history: History) -> History:
        """The days of ``history`` within the span."""
        return history.between(self.first, self.last) if self.first else history.at([])


def get_forecast_bounds(forecasts: DataFrame) -> ForecastBounds:
    """The span of ``forecasts``, by which sales and price scans can be narrowed."""
    bounds = [pick(name) for name in ("date", "wm_yr_wk") for pick in (F.min, F.max)]
    first, last, *weeks = forecasts.agg(*bounds).first()
    return ForecastBounds(
        first, last, tuple(week for week in weeks if week is not None)
    )


def deduplicate_forecasts(forecasts: DataFrame, *columns: str) -> DataFrame:
    """Run, series, date, forecast and ``columns``, with copies of a row counted once.

    The rows are left partitioned by series, as the joins and windows that follow need them.
    """
    rows = forecasts.select(RUN_KEY, SERIES_KEY, "date", "forecast", *columns)
    return partition_by(rows, forecasts.count(), SERIES_KEY).distinct()


def within(forecasts: DataFrame, history: History) -> DataFrame:
    """The rows dated from the first through the last day of ``history``."""
    return forecasts.filter(col("date").between(history.dates[0], history.dates[-1]))


def with_actuals(forecasts: DataFrame, history: History, *ids: str) -> DataFrame:
    """Add the ``units`` sold on a row's date and the series' ``ids``; null if there are none.

    Size estimates count an array as a single value, so the join is kept from being a broadcast.
    """
    series = history.series.select(SERIES_KEY, *ids, "units").hint("merge")
    actual = get("units", history.position_of(col("date")))
    return forecasts.join(series, SERIES_KEY, "left").withColumn("units", actual)


def filter_comparable_rows(rows: DataFrame) -> DataFrame:
    """The rows that have both a forecast and an actual."""
    return rows.filter(col("forecast").isNotNull() & col("units").isNotNull())


def match_forecasts_to_actuals(
    forecasts: DataFrame, history: History, *ids: str
) -> DataFrame:
    """The distinct rows with a forecast and an actual, and the history's ``ids`` for them."""
    rows = deduplicate_forecasts(within(forecasts, history))
    return filter_comparable_rows(
        with_actuals(rows, get_forecast_bounds(forecasts).narrow(history), *ids)
    )


def get_complete_forecasts(forecasts: DataFrame, holdout: History) -> DataFrame:
    """One row per run and series that forecasts every holdout day, with ``forecast`` by day."""
    days = sort_array(collect_set(struct("date", "forecast")))
    return (
        within(forecasts, holdout)
        .filter(col("forecast").isNotNull())
        .groupBy(RUN_KEY, SERIES_KEY)
        .agg(days["forecast"].alias("forecast"))
        .filter(size("forecast") == len(holdout.days))
    )
