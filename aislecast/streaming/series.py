"""Streaming jobs with per-series results. Each micro-batch recomputes only the affected series."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    element_at,
    flatten,
    get,
    greatest,
    inline,
    lit,
    map_from_arrays,
    max_by,
    pmod,
    reverse,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from aislecast.functions.arrays import bind_once, array_mean, array_stddev, squared
from aislecast.models.boosting import BoostedModel
from aislecast.operators.features import SALES_FEATURES
from aislecast.operators.feed import PRECEDENCE, PRECEDENCE_SCHEMA, winners
from aislecast.schema import (
    LAG_DAYS,
    LOOKBACK_DAYS,
    ROLLING_DAYS,
    RUN_KEY,
    SERIES_KEY,
    WARMUP_DAYS,
)
from aislecast.sources.stored_table import KeyedTable
from aislecast.storage import cached, list_names
from aislecast.streaming.base import ReportStream, compute_fingerprint

DEFAULT_BUCKETS = 8
_BUCKETS_PREFIX = "buckets-"

_FEATURES_SCHEMA = ", ".join(
    ["next_date date", *[f"{name} double" for name in SALES_FEATURES]]
)


class _SeriesStream(ReportStream):
    """Base class that stores the latest report per series and date, plus per-series summaries.

    Series are hash-partitioned into ``n_buckets`` buckets, the unit of scanning and compaction.
    The bucket count is persisted with the tables, and a resumed job uses the persisted value.
    """

    summary_schema: str

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        calendar: DataFrame,
        n_buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(spark, folder, calendar)
        bucket_dirs = [
            name
            for name in list_names(spark, folder)
            if name.startswith(_BUCKETS_PREFIX)
        ]
        self.n_buckets = (
            int(bucket_dirs[0].removeprefix(_BUCKETS_PREFIX))
            if bucket_dirs
            else n_buckets
        )
        days_type = f"array<struct<date date, {PRECEDENCE_SCHEMA}, units bigint>>"
        self.reported = self.series_table("reported", f"days {days_type}")
        self.summaries = self.series_table("summaries", self.summary_schema)

    @abstractmethod
    def summarise(self, series_df: DataFrame) -> DataFrame:
        """Compute summary rows from each series' ``days``, its deduplicated reports in date order."""

    def still_needed(self, days: Column) -> Column:
        """Return the reports to retain in state because future summaries may depend on them."""
        return days

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_reports(series_df: DataFrame) -> DataFrame:
            sorted_reports = sort_array(flatten(collect_list("days")))
            days = bind_once(
                bind_once(sorted_reports, _latest_report_per_date), self.still_needed
            ).alias("days")
            return series_df.groupBy(SERIES_KEY).agg(days)

        new_days = array(struct("date", *PRECEDENCE, "units")).alias("days")
        with cached(winners(batch_df).select(SERIES_KEY, new_days)) as updates_df:
            self.reported.absorb(updates_df, merge_reports, batch_id)
        self.summaries.put(
            self.summarise(self.reported.read_matching(batch_df, [SERIES_KEY])),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.summaries.read()

    def series_table(
        self, name: str, value_schema: str, *extra_keys: str
    ) -> KeyedTable:
        """Return a state table keyed by series and ``extra_keys``, and bucketed by series."""
        path = f"{self.folder}/{_BUCKETS_PREFIX}{self.n_buckets}/{name}"
        bucket = pmod(xxhash64(SERIES_KEY), lit(self.n_buckets))
        return KeyedTable(
            self.spark,
            path,
            f"{SERIES_KEY} string, {value_schema}",
            bucket,
            [SERIES_KEY, *extra_keys],
        )


class NextDayFeatures(_SeriesStream):
    """Computes each series' lag and rolling features for the day after its last reported date."""

    summary_schema = _FEATURES_SCHEMA

    def still_needed(self, days: Column) -> Column:
        """Retain the lookback window, plus the first day, which determines the series' age."""
        cutoff_date = element_at(days, -1)["date"] - LOOKBACK_DAYS
        return F.filter(days, lambda day, i: (i == 0) | (day["date"] > cutoff_date))

    def summarise(self, series_df: DataFrame) -> DataFrame:
        first_date = col("days")[0]["date"]
        last_date = element_at("days", -1)["date"]
        window_dates = sequence(
            greatest(first_date, last_date - (LOOKBACK_DAYS - 1)), last_date
        )

        def densify_latest_first(units_by_date: Column) -> Column:
            return transform(
                reverse(window_dates),
                lambda date: coalesce(units_by_date[date], lit(0.0)),
            )

        recent_units = col("recent")
        features = {f"lag_{days}": get(recent_units, days - 1) for days in LAG_DAYS}
        for days in ROLLING_DAYS:
            features[f"roll_mean_{days}"] = array_mean(F.slice(recent_units, 1, days))
            features[f"roll_std_{days}"] = array_stddev(F.slice(recent_units, 1, days))
        dense_units = bind_once(
            map_from_arrays("days.date", "days.units"), densify_latest_first
        )
        recent_df = series_df.select(
            SERIES_KEY, (last_date + 1).alias("next_date"), dense_units.alias("recent")
        )
        return recent_df.withColumns(features).drop("recent")


class NextDayForecasts(NextDayFeatures):
    """Applies a saved model to each series that has enough history for every lag feature."""

    summary_schema = f"{_FEATURES_SCHEMA}, forecast double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        calendar: DataFrame,
        model_path: str,
        n_buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(spark, folder, calendar, n_buckets)
        self.model = BoostedModel.load(spark, model_path)

    def summarise(self, series_df: DataFrame) -> DataFrame:
        history_days = datediff(array_max("days.date"), array_min("days.date")) + 1
        return self.model.transform(
            super().summarise(series_df.filter(history_days >= WARMUP_DAYS))
        )


class BiasAlerts(_SeriesStream):
    """Flags series that a run consistently over- or under-forecasts. Corrections can clear an alert.

    The tracking signal is the cumulative error divided by the square root of the cumulative squared
    error. If the job is restarted with different forecasts, all signals are recomputed into a new
    version of its tables.
    """

    summary_schema = (
        f"{RUN_KEY} string, n_days int, signal double, first_alert_date date"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        calendar: DataFrame,
        forecasts: DataFrame,
        threshold: float = 3.0,
        n_buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(spark, folder, calendar, n_buckets)
        self.threshold = threshold
        version_dir = f"edition-{compute_fingerprint(threshold, forecasts, calendar)}"
        forecast_schema = (
            f"{RUN_KEY} string, expected array<struct<date date, forecast double>>"
        )
        self.forecasts = self.series_table(
            f"{version_dir}/forecasts", forecast_schema, RUN_KEY
        )
        self.summaries = self.series_table(
            f"{version_dir}/summaries", self.summary_schema, RUN_KEY
        )
        non_null_df = forecasts.filter(col("forecast").isNotNull())
        in_calendar_df = non_null_df.join(
            broadcast(calendar.select("date")), "date", "left_semi"
        )
        expected = collect_set(struct("date", "forecast")).alias("expected")
        self.forecasts.put(
            in_calendar_df.groupBy(SERIES_KEY, RUN_KEY).agg(expected), version=0
        )
        if self.summaries.last_version < self.reported.last_version:
            self.summaries.put(
                self.summarise(self.reported.read()), self.reported.last_version
            )

    def summarise(self, series_df: DataFrame) -> DataFrame:
        error = col("units") - col("forecast")
        date_window = Window.partitionBy(SERIES_KEY, RUN_KEY).orderBy("date")
        running_window = date_window.rowsBetween(Window.unboundedPreceding, 0)
        signal = try_divide(
            F.sum(error).over(running_window),
            sqrt(F.sum(squared(error)).over(running_window)),
        )
        alert_date = when(F.abs("signal") > self.threshold, col("date"))
        return (
            series_df.select(
                SERIES_KEY, map_from_arrays("days.date", "days.units").alias("sold")
            )
            .join(
                self.forecasts.read_matching(series_df, [SERIES_KEY]).hint("merge"),
                SERIES_KEY,
            )
            .select(SERIES_KEY, RUN_KEY, "sold", inline("expected"))
            .withColumn("units", col("sold")[col("date")])
            .filter(col("units").isNotNull())
            .withColumn("signal", coalesce(signal, lit(0.0)))
            .groupBy(SERIES_KEY, RUN_KEY)
            .agg(
                count("*").cast("int").alias("n_days"),
                max_by("signal", "date").alias("signal"),
                F.min(alert_date).alias("first_alert_date"),
            )
        )

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .select(RUN_KEY, SERIES_KEY, "n_days", "signal", "first_alert_date")
        )


def _latest_report_per_date(reports: Column) -> Column:
    """Keep the last report for each date. ``reports`` must be sorted by date and precedence."""
    return F.filter(
        reports,
        lambda report, i: ~report["date"].eqNullSafe(get(reports, i + 1)["date"]),
    )
