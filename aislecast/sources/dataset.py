"""Read and write a dataset: wide-format sales, calendar and price CSV files in one directory."""

import datetime
import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    min_by,
    nullif,
    rint,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType, StringType

from aislecast.errors import DataValidationError
from aislecast.functions.text import (
    parse_iso_date,
    plain_number,
    format_plain_decimal,
    quoted_name,
)
from aislecast.operators.history import (
    DAY_PREFIX,
    History,
    get_day_columns,
    look_up_days,
    pack_days,
)
from aislecast.operators.prices import get_extra_price_features
from aislecast.operators.sampling import check_fraction, sample_series
from aislecast.schema import HIERARCHY_IDS, SERIES_KEY, SNAP_COLUMNS
from aislecast.session import run_concurrently
from aislecast.sources import validation
from aislecast.sources.csv_files import read_csv, write_csv
from aislecast.sources.validation import CALENDAR_FILE, PRICES_FILE, SALES_FILE
from aislecast.storage import checkpoint, exists

logger = logging.getLogger(__name__)

# Calendar files often use uppercase state codes in SNAP column names, e.g. snap_CA.
_SNAP_COLUMN_ALIASES = {f"snap_{state}": name for state, name in SNAP_COLUMNS.items()}

_COLUMN_TYPES = {
    SALES_FILE: dict.fromkeys(validation.REQUIRED_COLUMNS[SALES_FILE], StringType()),
    CALENDAR_FILE: {
        "date": StringType(),
        "d": StringType(),
        "wm_yr_wk": LongType(),
        "event_name_1": StringType(),
        **dict.fromkeys([*SNAP_COLUMNS.values(), *_SNAP_COLUMN_ALIASES], IntegerType()),
    },
    PRICES_FILE: {
        "store_id": StringType(),
        "item_id": StringType(),
        "wm_yr_wk": LongType(),
        "sell_price": StringType(),
    },
}


@dataclass(frozen=True)
class Dataset:
    """A validated sales history with its calendar and prices."""

    history: History
    calendar: DataFrame
    prices: DataFrame
    unreadable_dates: int = 0

    def timeline(self) -> History:
        """Return the history in date order. Raise on unparseable, undated, duplicate or missing days."""
        validation.check_timeline(self.history.days, self.unreadable_dates)
        return self.history.dated()

    @property
    def n_series(self) -> int:
        """The number of distinct series."""
        return self.history.series.agg(count_distinct(SERIES_KEY)).first()[0]

    @property
    def date_range(self) -> tuple[datetime.date, datetime.date]:
        """The first and last dates covered by the day columns."""
        dates = self.history.dated().dates
        return dates[0], dates[-1]

    @property
    def sales(self) -> DataFrame:
        """The long-format sales table: one row per series and day column, including zero sales."""
        return self.history.panel().select(
            SERIES_KEY, *HIERARCHY_IDS, "d", "units", "date", "wm_yr_wk"
        )


def read_dataset(
    spark: SparkSession,
    folder: str,
    sample_fraction: float | None = None,
    multi_line: bool = False,
    whole_units: bool = True,
) -> Dataset:
    """Read and validate sales, calendar, then prices, failing fast on invalid data or a missing file.

    Each input may be a single file or a directory of part files. ``sample_fraction`` samples entire
    series after all input has been validated. ``multi_line`` allows line breaks in quoted fields.
    With ``whole_units``, units are bigint and fractional values raise; otherwise they are doubles.
    """
    if sample_fraction is not None:
        check_fraction(sample_fraction)

    sales = read_file(spark, folder, SALES_FILE, multi_line)
    series_df = parse_and_validate_sales(sales, whole_units)
    calendar = read_file(spark, folder, CALENDAR_FILE, multi_line)
    validation.check_calendar(calendar)
    invalid_date_count = calendar.filter(
        validation.is_invalid_date(col("date"))
    ).count()
    calendar = calendar.withColumn("date", parse_iso_date(col("date")))
    prices = read_prices(spark, folder, multi_line)

    history = History(series_df, look_up_days(get_day_columns(sales.columns), calendar))
    logger.info("%s passed validation with %d day columns", folder, len(history.days))
    if sample_fraction is not None:
        history = sample_series(history, sample_fraction)
    return Dataset(history, _deduplicate_dates(calendar), prices, invalid_date_count)


def read_prices(
    spark: SparkSession, folder: str, multi_line: bool = False
) -> DataFrame:
    """Read and validate the price file. Prices that are not plain decimals (e.g. ``Inf``) become null.

    Extra columns are preserved: model features are cast to double and the rest remain strings.
    """
    prices = read_file(spark, folder, PRICES_FILE, multi_line)
    validation.check_columns(PRICES_FILE, prices.columns)
    numeric_cols = {"sell_price": plain_number(col("sell_price"))}
    for name in get_extra_price_features(prices):
        value = col(quoted_name(name)).try_cast(DoubleType())
        numeric_cols[name] = when(F.abs(value) < float("inf"), value)
    prices = prices.withColumns(numeric_cols)
    validation.check_prices(prices)
    return prices


def read_file(
    spark: SparkSession, folder: str, file_name: str, multi_line: bool = False
) -> DataFrame:
    """Read the relevant columns of one dataset file, leaving units, dates and prices as strings."""
    path = f"{folder}/{file_name}"
    if not exists(spark, path):
        raise DataValidationError(file_name, "missing_file", f"there is no {path}")

    def get_column_type(name: str) -> DataType | None:
        is_day_column = file_name == SALES_FILE and name.startswith(DAY_PREFIX)
        return StringType() if is_day_column else _COLUMN_TYPES[file_name].get(name)

    df = read_csv(
        spark, path, get_column_type, multi_line, keep_others=file_name == PRICES_FILE
    )
    return (
        df.withColumnsRenamed(_SNAP_COLUMN_ALIASES)
        if file_name == CALENDAR_FILE
        else df
    )


def parse_and_validate_sales(sales: DataFrame, whole_units: bool = True) -> DataFrame:
    """Parse wide-format sales once into validated series rows with bigint or double unit arrays."""
    validation.check_columns(SALES_FILE, sales.columns)
    series_df = checkpoint(
        pack_days(sales).withColumn("units", transform("units", plain_number))
    )
    units, observation = col("units"), Observation()
    exploded_df = series_df.select(explode(units).alias("units"))
    fractional_count_col = count_if(units != rint(units)).alias("fractions")
    validation.check_cells(exploded_df.observe(observation, fractional_count_col))
    if not whole_units:
        return series_df
    if count := observation.get["fractions"]:
        raise DataValidationError(
            SALES_FILE, "fractional_cells", f"found {count} in whole units"
        )
    return series_df.withColumn("units", col("units").cast("array<bigint>"))


def write_dataset(
    sales: DataFrame, calendar: DataFrame, prices: DataFrame, folder: str
) -> None:
    """Write wide-format sales, calendar and prices in the layout :func:`read_dataset` expects."""
    dfs_by_file = {SALES_FILE: sales, CALENDAR_FILE: calendar}
    write_actions = [
        partial(write_csv, df, f"{folder}/{name}") for name, df in dfs_by_file.items()
    ]
    run_concurrently(
        sales.sparkSession, *write_actions, partial(write_prices, prices, folder)
    )


def write_prices(prices: DataFrame, folder: str) -> None:
    """Write the price file to ``folder``, formatting prices as plain decimals."""
    formatted_df = prices.withColumn(
        "sell_price", format_plain_decimal(col("sell_price").cast("double"))
    )
    write_csv(formatted_df, f"{folder}/{PRICES_FILE}")


def write_sales(history: History, folder: str) -> None:
    """Write ``history`` to ``folder`` as a wide-format sales file, with the series key as ``id``."""
    day_exprs = [
        f"units[{i}] AS {quoted_name(day.d)}" for i, day in enumerate(history.days)
    ]
    wide_df = history.series.selectExpr(
        f"{SERIES_KEY} AS id", *HIERARCHY_IDS, *day_exprs
    )
    write_csv(wide_df, f"{folder}/{SALES_FILE}")


def _deduplicate_dates(calendar: DataFrame) -> DataFrame:
    """Keep the row with the smallest ``d`` label per date, so that joins on date do not fan out."""
    if "event_name_1" in calendar.columns:
        calendar = calendar.withColumn("event_name_1", nullif("event_name_1", lit("")))
    non_key_cols = [name for name in calendar.columns if name != "date"]
    first_row = min_by(struct(*non_key_cols), "d").alias("day")
    return calendar.groupBy("date").agg(first_row).select("date", "day.*")
