"""Feature engineering. To prevent target leakage, no feature uses same-day or future sales.

The ``add_`` functions take a dense panel with one row per series and day. All their windows are
partitioned by series and ordered by date, so they share one shuffle and one sort. A history already
stores one row per series, so the same features are computed on it as arrays, before it is exploded
into daily rows.
"""

import datetime
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lag,
    lit,
    month,
    try_divide,
    weekday,
    when,
)

from aislecast.functions.trailing import forward_fill, lagged, rolling_std, rolling_mean
from aislecast.operators.encodings import (
    ENCODED_IDS,
    encode_long,
    with_encoding_arrays,
    with_mean_arrays,
)
from aislecast.operators.history import History
from aislecast.operators.prices import (
    forward_fill_price,
    get_extra_price_features,
    build_price_maps,
    filter_prices_by_week_range,
    with_extra_price_columns,
    with_listed_price,
)
from aislecast.operators.rolling import add_rolling_moments
from aislecast.schema import (
    HORIZON_DAYS,
    LAG_DAYS,
    ROLLING_DAYS,
    SERIES_KEY,
    SNAP_COLUMNS,
)
from aislecast.storage import checkpoint

PRICE_WINDOW_DAYS = 28

PRICE_FEATURES = ("price_ratio",)
LAG_FEATURES = tuple(f"lag_{days}" for days in LAG_DAYS)
ROLLING_FEATURES = tuple(
    f"roll_{stat}_{days}" for days in ROLLING_DAYS for stat in ("mean", "std")
)
SALES_FEATURES = LAG_FEATURES + ROLLING_FEATURES
ENCODING_FEATURES = tuple(f"te_{id_col}" for id_col in ENCODED_IDS)
CALENDAR_FEATURES = ("dow", "month", "is_weekend", "has_event", "snap")
MODEL_FEATURES = PRICE_FEATURES + SALES_FEATURES + ENCODING_FEATURES + CALENDAR_FEATURES

_PRICE_ARRAY_COLUMNS = ("sell_price", "_mean_price")


@dataclass(frozen=True)
class TrainTestSplit:
    """A time-based train/test split with a single cutoff date for all series."""

    rows: DataFrame
    cutoff: datetime.date | None

    @property
    def train(self) -> DataFrame:
        """The rows on or before the cutoff."""
        return self.rows.filter(col("date") <= lit(self.cutoff))

    @property
    def test(self) -> DataFrame:
        """The rows after the cutoff."""
        return self.rows.filter(col("date") > lit(self.cutoff))

    @property
    def labelled(self) -> DataFrame:
        """All rows in one pass, with ``cutoff`` and ``split`` (``train`` or ``test``) columns."""
        cutoff = lit(self.cutoff).cast("date")
        date = col("date")
        split_label = when(date <= cutoff, "train").when(date > cutoff, "test")
        return self.rows.withColumns({"cutoff": cutoff, "split": split_label})


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by date."""
    return Window.partitionBy(SERIES_KEY).orderBy("date")


def add_calendar_features(
    panel: DataFrame,
    calendar: DataFrame,
    snap_columns: Mapping[str, str] = SNAP_COLUMNS,
) -> DataFrame:
    """Add weekday (Monday is 0), month, weekend and event flags, and the row's state SNAP flag.

    The calendar has one row per date, so it is small enough to broadcast.
    """
    snap_cols_by_state = {
        state: name for state, name in snap_columns.items() if name in calendar.columns
    }
    event = col("event_name_1") if "event_name_1" in calendar.columns else lit(None)
    date_features_df = calendar.select(
        "date",
        weekday("date").alias("dow"),
        month("date").alias("month"),
        (weekday("date") >= 5).cast("int").alias("is_weekend"),
        event.isNotNull().cast("int").alias("has_event"),
        *snap_cols_by_state.values(),
    )
    snap_flags = [
        when(col("state_id") == state, col(name).cast("int"))
        for state, name in snap_cols_by_state.items()
    ]
    return (
        panel.join(broadcast(date_features_df), "date", "left")
        .withColumn("snap", coalesce(*snap_flags, lit(0)))
        .drop(*snap_cols_by_state.values())
    )


def price_ratio(price_col: str) -> Column:
    """Return the price divided by its 28-day rolling mean, which includes the current day."""
    rolling_window = series_window().rowsBetween(1 - PRICE_WINDOW_DAYS, 0)
    return try_divide(col(price_col), avg(price_col).over(rolling_window))


def add_price_features(panel: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the weekly ``listed_price``, the forward-filled ``sell_price`` and ``price_ratio``.

    Any extra columns in ``prices`` are joined by week, without forward filling.
    """
    return (
        with_listed_price(panel, prices)
        .transform(with_extra_price_columns, prices)
        .withColumn("sell_price", forward_fill_price("listed_price"))
        .withColumn("price_ratio", price_ratio("sell_price"))
    )


def add_lag_features(
    panel: DataFrame,
    lags: Sequence[int] = LAG_DAYS,
    windows: Sequence[int] = ROLLING_DAYS,
) -> DataFrame:
    """Add ``lag_N``, and ``roll_mean_N`` and ``roll_std_N`` over the N days before each row."""
    lag_exprs = {days: lag("units", days).over(series_window()) for days in lags}
    lagged_df = panel.withColumns(
        {f"lag_{days}": lag_exprs[days].cast("double") for days in lags}
    )
    return add_rolling_moments(lagged_df, "units", series_window(), windows)


def with_price_arrays(history: History, prices: DataFrame) -> History:
    """Add the price arrays for :func:`build_price_panel`, sorting each partition by series."""

    def compute_price_arrays(listed_price: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        filled_price = forward_fill(listed_price)
        return filled_price, rolling_mean(filled_price, PRICE_WINDOW_DAYS)

    weeks = list(dict.fromkeys(day.wm_yr_wk for day in history.days))
    week_indices = [weeks.index(day.wm_yr_wk) for day in history.days]
    lookups_sql = ", ".join(
        "null" if week is None else f"price_list[{week}]" for week in weeks
    )
    series_df = history.series.join(
        build_price_maps(prices).hint("shuffle_hash"), SERIES_KEY, "left"
    )
    return history.with_series(series_df.sortWithinPartitions(SERIES_KEY)).with_daily(
        _PRICE_ARRAY_COLUMNS,
        compute_price_arrays,
        expr(f"array({lookups_sql})"),
        positions=week_indices,
    )


def build_price_panel(history: History, *array_cols: str) -> DataFrame:
    """Explode :func:`with_price_arrays` output into a daily panel.

    The price columns match those of :func:`add_price_features`.
    """
    price_type = history.series.schema["price_list"].dataType.valueType
    price_exprs = {
        "listed_price": col("price_list")[col("wm_yr_wk")],
        "sell_price": col("sell_price").cast(price_type),
        "price_ratio": try_divide("sell_price", "_mean_price"),
    }
    panel = history.panel(*_PRICE_ARRAY_COLUMNS, *array_cols)
    return panel.withColumns(price_exprs).drop("price_list", "_mean_price")


def with_sales_arrays(history: History) -> History:
    """Add the default features of :func:`add_lag_features` to the history as array columns."""

    def compute_sales_features(units: np.ndarray) -> Iterator[np.ndarray]:
        yield from (lagged(units, days) for days in LAG_DAYS)
        for days in ROLLING_DAYS:
            yield lagged(rolling_mean(units, days), 1)
            yield lagged(rolling_std(units, days), 1)

    return history.with_daily(SALES_FEATURES, compute_sales_features, col("units"))


def build_sales_panel(history: History) -> DataFrame:
    """Build the daily panel with the features from :func:`with_sales_arrays`."""
    sorted_history = history.with_series(
        history.by_series().series.sortWithinPartitions(SERIES_KEY)
    )
    return with_sales_arrays(sorted_history).panel(*SALES_FEATURES)


def is_warmup(lags: Sequence[int] = LAG_DAYS) -> Column:
    """Return whether a row is in its series' warm-up period, where at least one lag is null."""
    return greatest(lit(False), *[col(f"lag_{days}").isNull() for days in lags])


def drop_warmup(panel: DataFrame, lags: Sequence[int] = LAG_DAYS) -> DataFrame:
    """Drop rows with a null lag. Nulls in other features are allowed."""
    return panel.filter(~is_warmup(lags))


def build_feature_panel(
    history: History,
    calendar: DataFrame,
    prices: DataFrame,
    encoded_ids: Sequence[str] = ENCODED_IDS,
) -> DataFrame:
    """Build the daily panel with prices and all model features, including warm-up days.

    ``encoded_ids`` lists the id columns to target-encode, which requires a pass over the history.
    """
    prices = filter_prices_by_week_range(prices, history.weeks)
    price_history = with_price_arrays(with_mean_arrays(history, encoded_ids), prices)
    feature_history = with_encoding_arrays(
        with_sales_arrays(price_history), encoded_ids
    )
    return (
        build_price_panel(
            feature_history,
            *SALES_FEATURES,
            *[f"te_{id_col}" for id_col in encoded_ids],
        )
        .transform(with_extra_price_columns, prices)
        .transform(add_calendar_features, calendar)
    )


def build_features(
    history: History,
    calendar: DataFrame,
    prices: DataFrame,
    encoded_ids: Sequence[str] = ENCODED_IDS,
) -> DataFrame:
    """Compute model-ready features with :func:`build_feature_panel`, then drop warm-up days."""
    return drop_warmup(build_feature_panel(history, calendar, prices, encoded_ids))


def build_revenue_features(
    sales: DataFrame, prices: DataFrame, encoded_ids: Sequence[str] = ENCODED_IDS
) -> tuple[DataFrame, list[str]]:
    """Return a training table with target ``revenue``, and its feature names, from sparse sales.

    ``sales`` has one row per series and reported date, with its ids, retail week and ``units``.
    """
    priced_df = add_price_features(sales, prices).drop("listed_price", "price_ratio")
    revenue_df = checkpoint(
        priced_df.withColumn("revenue", col("units") * col("sell_price"))
    )
    feature_cols = [
        *get_extra_price_features(prices),
        *[f"te_{id_col}" for id_col in encoded_ids],
    ]
    return encode_long(revenue_df, encoded_ids, "revenue"), feature_cols


def split_by_time(
    df: DataFrame, horizon: int = HORIZON_DAYS, last_date: datetime.date | None = None
) -> TrainTestSplit:
    """Hold out the last ``horizon`` days of all series. Passing ``last_date`` avoids a scan."""
    if horizon < 1:
        raise ValueError("the horizon must be at least one day")
    last_date = last_date or df.agg(F.max("date")).first()[0]
    return TrainTestSplit(
        df, last_date and last_date - datetime.timedelta(days=horizon)
    )
