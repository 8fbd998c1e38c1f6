"""Validation rules that sales, calendar and price files must pass before forecasting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    isnan,
    lit,
    when,
)

from aislecast.errors import DataValidationError
from aislecast.functions.text import parse_iso_date
from aislecast.operators.history import Day, get_day_columns
from aislecast.schema import HIERARCHY_IDS, SNAP_COLUMNS

# The three files of a dataset, in validation order, and their required columns.
SALES_FILE = "sales_train_validation.csv"
CALENDAR_FILE = "calendar.csv"
PRICES_FILE = "sell_prices.csv"
REQUIRED_COLUMNS = {
    SALES_FILE: ("id", *HIERARCHY_IDS),
    CALENDAR_FILE: ("date", "d", "wm_yr_wk", *SNAP_COLUMNS.values()),
    PRICES_FILE: ("store_id", "item_id", "wm_yr_wk", "sell_price"),
}

# Violations that would drop a day from a run or misalign its lags, in validation order.
TIMELINE_RULES = ("unreadable_dates", "undated_days", "repeated_dates", "missing_dates")


def is_invalid_date(text: Column) -> Column:
    """Return whether a calendar date is non-empty but not a valid ``yyyy-MM-dd`` date."""
    return (text != "") & parse_iso_date(text).isNull()


def count_invalid_cells(units: Column) -> list[Column]:
    """Return aggregates that count null/NaN and negative sales cells, aliased by rule name."""
    return [
        count_if(units.isNull() | isnan(units)).alias("null_cells"),
        count_if(units < 0).alias("negative_cells"),
    ]


def count_duplicate_day_labels(label: Column, row_filter: Column) -> list[Column]:
    """Return an aggregate that counts duplicate calendar labels, treating nulls as equal."""
    distinct_labels = count_distinct(when(row_filter, coalesce(label, lit(""))))
    return [(count_if(row_filter) - distinct_labels).alias("repeated_days")]


def count_invalid_prices(price: Column) -> list[Column]:
    """Return an aggregate that counts non-positive prices. Null prices are allowed."""
    return [count_if(price <= 0).alias("nonpositive_prices")]


def check_columns(file_name: str, columns: Sequence[str]) -> None:
    """Raise if a required column is missing, or if the sales file has no day columns."""
    missing = [name for name in REQUIRED_COLUMNS[file_name] if name not in columns]
    if missing:
        raise DataValidationError(file_name, "missing_columns", ", ".join(missing))
    if file_name == SALES_FILE and not get_day_columns(columns):
        raise DataValidationError(
            file_name, "no_day_columns", "no column name starts with d_"
        )


def check_cells(cells: DataFrame) -> None:
    """Raise if any long-format sales row has null, NaN or negative ``units``."""
    _raise_on_violations(SALES_FILE, cells, count_invalid_cells(col("units")))


def check_calendar(calendar: DataFrame) -> None:
    """Raise if the calendar is missing a required column or has duplicate day labels."""
    check_columns(CALENDAR_FILE, calendar.columns)
    _raise_on_violations(
        CALENDAR_FILE, calendar, count_duplicate_day_labels(col("d"), lit(True))
    )


def check_prices(prices: DataFrame) -> None:
    """Raise if ``prices`` is missing a required column or contains a non-positive price."""
    check_columns(PRICES_FILE, prices.columns)
    _raise_on_violations(PRICES_FILE, prices, count_invalid_prices(col("sell_price")))


def check_timeline(days: Sequence[Day], n_invalid_dates: int = 0) -> None:
    """Raise unless calendar dates are valid and sales days map to unique, consecutive dates."""
    dates = [day.date for day in days if day.date]
    span_days = (max(dates) - min(dates)).days + 1 if dates else 0
    n_distinct = len(set(dates))
    counts = (
        n_invalid_dates,
        len(days) - len(dates),
        len(dates) - n_distinct,
        span_days - n_distinct,
    )
    for rule, count in zip(TIMELINE_RULES, counts):
        if count:
            raise DataValidationError(CALENDAR_FILE, rule, f"found {count}")


def _raise_on_violations(
    file_name: str, df: DataFrame, violation_counts: Sequence[Column]
) -> None:
    for rule, count in df.agg(*violation_counts).first().asDict().items():
        if count:
            raise DataValidationError(file_name, rule, f"found {count}")
