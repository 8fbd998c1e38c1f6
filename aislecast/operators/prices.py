"""Weekly shelf price lookups for daily or weekly rows."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnan,
    last,
    lit,
    map_from_entries,
    struct,
)

from aislecast.functions.keys import series_key
from aislecast.functions.text import quoted_name
from aislecast.schema import SERIES_KEY

PRICE_COLUMNS = ("store_id", "item_id", "wm_yr_wk", "sell_price")

# Extra price table columns with this prefix are used as model features.
FEATURE_PREFIX = "price_"

# Names reserved for columns derived by the library; they never count as extra columns.
_DERIVED_COLUMNS = ("listed_price", "price_list", "price_ratio")


def get_extra_price_columns(prices: DataFrame) -> list[str]:
    """Return the price table columns other than its keys, ``sell_price`` and reserved names."""
    return [
        n
        for n in prices.columns
        if n.lower() not in (*PRICE_COLUMNS, *_DERIVED_COLUMNS)
    ]


def get_extra_price_features(prices: DataFrame) -> list[str]:
    """Return the extra price columns that are model features."""
    return [
        name
        for name in get_extra_price_columns(prices)
        if name.startswith(FEATURE_PREFIX)
    ]


def filter_prices_by_week_range(prices: DataFrame, weeks: Collection[int]) -> DataFrame:
    """Filter prices to the min-max range of ``weeks``; the predicate is pushed down to the scan."""
    if not weeks:
        return prices.filter(lit(False))
    return prices.filter(col("wm_yr_wk").between(min(weeks), max(weeks)))


def build_price_maps(prices: DataFrame) -> DataFrame:
    """Return one row per series with ``price_list``, a map from week to highest price.

    Keys are deduplicated before the maps are built, so each map has at most one entry per week.
    """
    price = col("sell_price")
    weekly_df = (
        prices.filter(price.isNotNull() & ~isnan(price) & col("wm_yr_wk").isNotNull())
        .groupBy(series_key(), "wm_yr_wk")
        .agg(F.max(price).alias("sell_price"))
    )
    entries = collect_list(struct("wm_yr_wk", "sell_price"))
    return weekly_df.groupBy(SERIES_KEY).agg(
        map_from_entries(entries).alias("price_list")
    )


def with_listed_price(rows: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``listed_price``, the highest price for each row's series and week, or null if missing.

    The series is the only join key, so rows already partitioned by series are not reshuffled.
    Each task hashes only the price maps for its own series; the maps are never broadcast.
    """
    return (
        rows.join(build_price_maps(prices).hint("shuffle_hash"), SERIES_KEY, "left")
        .withColumn("listed_price", col("price_list")[col("wm_yr_wk")])
        .drop("price_list")
    )


def with_extra_price_columns(rows: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the extra columns from the week's highest-priced row, or nulls if there is no match.

    Columns that already exist in ``rows`` are not overwritten.
    """
    existing_cols = {name.lower() for name in rows.columns}
    extra_cols = [
        quoted_name(n)
        for n in get_extra_price_columns(prices)
        if n.lower() not in existing_cols
    ]
    if not extra_cols:
        return rows
    max_price_extras = F.max(struct("sell_price", struct(*extra_cols).alias("extras")))[
        "extras"
    ]
    weekly_groups = prices.dropna(subset="wm_yr_wk").groupBy(series_key(), "wm_yr_wk")
    extras_by_week = map_from_entries(
        collect_list(struct("wm_yr_wk", "_extras"))
    ).alias("_extras")
    lookup_df = (
        weekly_groups.agg(max_price_extras.alias("_extras"))
        .groupBy(SERIES_KEY)
        .agg(extras_by_week)
    )
    joined_df = rows.join(lookup_df.hint("shuffle_hash"), SERIES_KEY, "left")
    enriched_df = joined_df.withColumn("_extras", col("_extras")[col("wm_yr_wk")])
    return enriched_df.select("*", "_extras.*").drop("_extras")


def forward_fill_price(
    price_col: str, keys: Sequence[str] = (SERIES_KEY,), order_by: str = "date"
) -> Column:
    """Forward-fill null prices within each series. Rows before the first price stay null."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return last(price_col, ignorenulls=True).over(window)
