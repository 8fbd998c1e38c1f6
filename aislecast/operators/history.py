"""Sales history stored as one row per series, with daily units in an array column.

The number of series can grow, but the array length is bounded by the calendar. Joins and shuffles
therefore run on these compact rows, which are exploded to one row per series and day last.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_repeat,
    arrow_udf,
    coalesce,
    collect_list,
    concat,
    count,
    datediff,
    expr,
    get,
    inline,
    lit,
    map_from_entries,
    max_by,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from aislecast.functions.arrays import (
    array_literal,
    elementwise_units,
    bind_once,
    array_integer_sum,
)
from aislecast.functions.keys import series_key
from aislecast.functions.matrices import to_lists, to_matrix
from aislecast.functions.text import quoted_name
from aislecast.operators.skew import estimate_partition_count
from aislecast.schema import HIERARCHY_IDS, HORIZON_DAYS, SERIES_KEY, WARMUP_DAYS
from aislecast.storage import checkpoint, ship_package

DAY_PREFIX = "d_"

# Daily rows are only sorted, so this many use as much memory as one row that is also hashed.
_DAYS_PER_ROW = 3

# Number of daily values per matrix, chosen so that a matrix fits in the CPU cache.
_VALUES_PER_MATRIX = 1 << 14


class Day(NamedTuple):
    """A day column label with its calendar date and retail week."""

    d: str
    date: datetime.date | None = None
    wm_yr_wk: int | None = None


def get_day_columns(columns: Iterable[str]) -> list[str]:
    """Return the day columns in ``columns``, sorted by day number."""
    day_columns = [name for name in columns if name.startswith(DAY_PREFIX)]
    return sorted(day_columns, key=lambda name: (len(name), name))


def pack_days(sales: DataFrame) -> DataFrame:
    """Convert wide sales to rows of series key, hierarchy IDs and a ``units`` array."""
    columns_sql = ", ".join(map(quoted_name, get_day_columns(sales.columns)))
    return sales.select(
        series_key(), *HIERARCHY_IDS, expr(f"array({columns_sql})").alias("units")
    )


def look_up_days(labels: Sequence[str], calendar: DataFrame) -> tuple[Day, ...]:
    """Return the calendar entry for each label. Unmatched labels have no date or week."""
    matched_df = calendar.filter(
        array_contains(array_literal(labels, "string"), F.col("d"))
    )
    days_by_label = {
        row.d: Day(*row) for row in matched_df.select(*Day._fields).collect()
    }
    return tuple(days_by_label.get(label, Day(label)) for label in labels)


def get_days_between(
    calendar: DataFrame,
    start_date: datetime.date | None,
    end_date: datetime.date | None,
) -> tuple[Day, ...]:
    """Return the sorted calendar days in the inclusive range; empty if either bound is None."""
    in_range_df = calendar.filter(F.col("date").between(lit(start_date), lit(end_date)))
    days = [Day(*row) for row in in_range_df.select(*Day._fields).collect()]
    return tuple(sorted(days, key=lambda day: day.date))


@dataclass(frozen=True)
class History:
    """A DataFrame with one row per series, plus the day for each index of its ``units`` array."""

    series: DataFrame
    days: tuple[Day, ...]

    @classmethod
    def from_wide(cls, sales: DataFrame, calendar: DataFrame | None = None) -> History:
        """Build a history from one ``d_N`` column per day. Days are undated without a calendar."""
        labels = get_day_columns(sales.columns)
        days = (
            tuple(map(Day, labels))
            if calendar is None
            else look_up_days(labels, calendar)
        )
        return cls(pack_days(sales), days)

    @classmethod
    def from_long(cls, sales: DataFrame, calendar: DataFrame) -> History:
        """Build a history from at most one row per item, store and calendar date.

        Missing days are filled with 0. Each parent ID is the latest non-null value for the series.
        """
        days = get_days_between(
            calendar, *sales.agg(F.min("date"), F.max("date")).first()
        )
        parent_ids = [
            max_by(name, when(F.col(name).isNotNull(), F.col("date"))).alias(name)
            for name in ("dept_id", "cat_id", "state_id")
        ]
        units_by_date = map_from_entries(collect_list(struct("date", "units")))
        grouped_df = sales.groupBy("item_id", "store_id").agg(
            *parent_ids, units_by_date.alias("sold")
        )
        dates = array_literal([day.date for day in days], "date")
        dense_units = bind_once(
            F.col("sold"),
            lambda sold: transform(dates, lambda d: coalesce(sold[d], lit(0))),
        )
        return cls(
            grouped_df.select(series_key(), *HIERARCHY_IDS, dense_units.alias("units")),
            days,
        )

    @property
    def dates(self) -> list[datetime.date]:
        """The date for each index of ``units``."""
        return [day.date for day in self.days]

    @property
    def weeks(self) -> list[int]:
        """The distinct retail weeks in the history, sorted."""
        return sorted({day.wm_yr_wk for day in self.days} - {None})

    def with_series(self, series: DataFrame) -> History:
        """Return a copy with the series DataFrame replaced and the same days."""
        return replace(self, series=series)

    def by_series(self) -> History:
        """Repartition by series key so that later per-series joins and windows avoid a shuffle.

        The partition count is based on the number of daily rows after exploding.
        """
        n_rows = self.series.count() * len(self.days)
        n_partitions = estimate_partition_count(self.series, n_rows // _DAYS_PER_ROW)
        return self.with_series(self.series.repartition(n_partitions, SERIES_KEY))

    def summed_by(self, *keys: str) -> History:
        """Aggregate to one series per combination of ``keys``, with daily sums as doubles."""
        daily_sums = elementwise_units(F.col("units")).alias("units")
        aggregated_df = self.series.groupBy(*keys).agg(
            daily_sums, count("*").alias("n_series")
        )
        return self.with_series(aggregated_df)

    def at(self, positions: Sequence[int]) -> History:
        """Select the days at ``positions``, letting a columnar scan prune the other day columns."""
        if list(positions) == list(range(len(self.days))):
            return self
        elements_sql = ", ".join(f"units[{position}]" for position in positions)
        units = expr(f"array({elements_sql})") if positions else F.slice("units", 1, 0)
        days = tuple(self.days[position] for position in positions)
        return History(self.series.withColumn("units", units), days)

    def dated(self) -> History:
        """Select the days that have a calendar date, sorted by date."""
        dated_positions = [
            position for position, day in enumerate(self.days) if day.date
        ]
        return self.at(
            sorted(dated_positions, key=lambda position: self.days[position].date)
        )

    def between(self, start_date: datetime.date, end_date: datetime.date) -> History:
        """Select the days from ``start_date`` to ``end_date``, inclusive."""
        return self.at(
            [
                i
                for i, date in enumerate(self.dates)
                if date and start_date <= date <= end_date
            ]
        )

    def extended_to(self, end_date: datetime.date, calendar: DataFrame) -> History:
        """Append the calendar days up to and including ``end_date``, with zero sales."""
        new_days = get_days_between(
            calendar, self.dates[-1] + datetime.timedelta(days=1), end_date
        )
        units = concat("units", array_repeat(lit(0), len(new_days)))
        return History(self.series.withColumn("units", units), self.days + new_days)

    def merged_with(self, updates: DataFrame, calendar: DataFrame) -> History:
        """Upsert daily units from ``updates``, extending the history to their latest date.

        ``updates`` has one row per series and date. Unknown series and dates before the start of
        the history are ignored. New days without a row are filled with 0.
        """
        matched_df = updates.join(
            self.series.select(SERIES_KEY), SERIES_KEY, "left_semi"
        )
        units_by_date = map_from_entries(collect_list(struct("date", "units"))).alias(
            "sold"
        )
        grouped_df = checkpoint(
            matched_df.groupBy(SERIES_KEY).agg(
                units_by_date, F.max("date").alias("last")
            )
        )
        extended = self.extended_to(grouped_df.agg(F.max("last")).first()[0], calendar)
        dates = array_literal(extended.dates, "date")
        units = zip_with(
            dates, "units", lambda date, old: coalesce(F.col("sold")[date], old)
        )
        merged_df = extended.series.join(grouped_df.hint("merge"), SERIES_KEY, "left")
        merged_df = merged_df.withColumn("units", units).select(*self.series.columns)
        return extended.with_series(checkpoint(merged_df))

    def holdout(self, horizon: int = HORIZON_DAYS) -> History:
        """Select the last ``horizon`` days."""
        return self.at(range(self.holdout_start(horizon), len(self.days)))

    def holdout_start(self, horizon: int = HORIZON_DAYS) -> int:
        """Return the index of the first holdout day, which equals the number of days before it."""
        if horizon < 1:
            raise ValueError("the horizon must be at least one day")
        return max(len(self.days) - horizon, 0)

    def units_before_holdout(
        self, horizon: int = HORIZON_DAYS, skip: int = 0
    ) -> Column:
        """Return the slice of ``units`` before the holdout, excluding the first ``skip`` days."""
        return F.slice("units", skip + 1, max(self.holdout_start(horizon) - skip, 0))

    def training_units(self, horizon: int = HORIZON_DAYS) -> Column:
        """Return the slice of ``units`` between the warm-up period and the holdout."""
        return self.units_before_holdout(horizon, skip=WARMUP_DAYS)

    def holdout_units(self, horizon: int = HORIZON_DAYS) -> Column:
        """Return the slice of ``units`` in the holdout."""
        return F.slice("units", self.holdout_start(horizon) + 1, horizon)

    def position_of(self, date: Column) -> Column:
        """Return the index of ``date`` in ``units``; out of bounds if it is not in the history."""
        dates = self.dates
        one_day = datetime.timedelta(days=1)
        if (
            dates
            and all(dates)
            and all(b - a == one_day for a, b in zip(dates, dates[1:]))
        ):
            return datediff(date, lit(dates[0]))
        return (array_position(array_literal(dates, "date"), date) - 1).cast("int")

    def date_at(self, position: Column) -> Column:
        """Return the date for an index of ``units``."""
        return get(array_literal(self.dates, "date"), position)

    def weekday_positions(self) -> Column:
        """Return seven arrays of ``units`` indices, one per weekday, starting with Monday."""
        weekdays = [date.weekday() for date in self.dates]
        positions = [
            [i for i, day in enumerate(weekdays) if day == dow] for dow in range(7)
        ]
        return array_literal(positions, "array<int>")

    def with_daily(
        self,
        output_names: Sequence[str],
        compute: Callable[..., Iterable[np.ndarray]],
        *input_cols: Column,
        positions: Sequence[int] = (),
    ) -> History:
        """Add the daily array columns ``output_names``, computed from the arrays ``input_cols``.

        ``compute`` takes and returns one matrix per array, with a row per day in date order and a
        column per series; NaN represents null. If several days share an input element,
        ``positions`` maps each day to its index. Partitioning and row order are preserved.
        """
        if not output_names:
            return self
        ship_package(self.series.sparkSession)
        date_order = np.argsort(
            [date or datetime.date.min for date in self.dates], kind="stable"
        )
        inverse_order = np.argsort(date_order)
        input_indices = np.take(positions, date_order) if positions else date_order
        chunk_size = _VALUES_PER_MATRIX // max(len(self.days), 1) + 1

        @arrow_udf(
            ", ".join(f"{quoted_name(name)} array<double>" for name in output_names)
        )
        def compute_daily_udf(*arrays: pa.Array) -> pa.Array:
            chunks = []
            for start in range(0, len(arrays[0]), chunk_size):
                inputs = [
                    to_matrix(array.slice(start, chunk_size)).T[input_indices]
                    for array in arrays
                ]
                outputs = [
                    to_lists(m[inverse_order].T, nan_as_null=True)
                    for m in compute(*inputs)
                ]
                chunks.append(pa.StructArray.from_arrays(outputs, list(output_names)))
            return pa.concat_arrays(chunks)

        null_array = array_literal([None] * len(set(input_indices)), "double")
        daily_struct = compute_daily_udf(
            *[coalesce(col.cast("array<double>"), null_array) for col in input_cols]
        )
        series = self.series.withColumn("_daily", daily_struct)
        return self.with_series(series.select("*", "_daily.*").drop("_daily"))

    def panel(self, *daily_cols: str) -> DataFrame:
        """Explode to one row per series and day, with index ``day``, label, date, week and units.

        ``daily_cols`` names additional daily array columns to explode. Requires no shuffle.
        """
        day = F.col("day")
        exploded_df = self.series.select(
            "*", posexplode_outer("units").alias("day", "_units")
        )
        return exploded_df.filter(day.isNotNull()).select(
            *[
                name
                for name in self.series.columns
                if name not in ("units", *daily_cols)
            ],
            day,
            array_literal([d.d for d in self.days], "string")[day].alias("d"),
            F.col("_units").alias("units"),
            self.date_at(day).alias("date"),
            array_literal([d.wm_yr_wk for d in self.days], "bigint")[day].alias(
                "wm_yr_wk"
            ),
            *[F.col(name)[day].alias(name) for name in daily_cols],
        )

    def week_totals(self) -> Column:
        """Return an array of retail weeks, each with its start date, day count and integer units."""
        weeks: dict[int | None, dict] = {}
        for position, day in enumerate(self.days):
            new_week = {
                "wm_yr_wk": day.wm_yr_wk,
                "week_start": day.date,
                "positions": [],
            }
            weeks.setdefault(day.wm_yr_wk, new_week)["positions"].append(position)
        week_structs = array_literal(
            list(weeks.values()),
            "struct<wm_yr_wk: long, week_start: date, positions: array<int>>",
        )

        def aggregate_week(units: Column, week: Column) -> Column:
            return struct(
                week["wm_yr_wk"].alias("wm_yr_wk"),
                week["week_start"].alias("week_start"),
                size(week["positions"]).alias("n_days"),
                array_integer_sum(
                    week["positions"], lambda day: units[day].cast("long")
                ).alias("units"),
            )

        return bind_once(
            F.col("units"),
            lambda units: transform(week_structs, partial(aggregate_week, units)),
        )

    def weekly(self) -> DataFrame:
        """Explode :meth:`week_totals` to one row per series and week. Requires no shuffle."""
        other_cols = [name for name in self.series.columns if name != "units"]
        return self.series.select(*other_cols, inline(self.week_totals()))
