"""Roll-ups over the product and location hierarchy, and coherence checks between levels."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    greatest,
    isnan,
    lit,
    row_number,
    stack,
    when,
)

from aislecast.functions.keys import level_keys, member_key, run_keys
from aislecast.functions.measures import total, round_to_units
from aislecast.operators.skew import fits_one_task, partition_by
from aislecast.schema import CELL_IDS, PLAN_LEVELS

# Allowed difference from the grand total. The relative term covers floating-point summation order.
ABSOLUTE_TOLERANCE = 1e-6
RELATIVE_TOLERANCE = 1e-12

# Levels whose rounded totals are published, and their relative tolerance against the grand total.
HEADLINE_LEVELS = ("state_id", "cat_id")
ROUNDING_TOLERANCE = 0.001

# Levels whose cardinality can approach the number of series.
_HIGH_CARDINALITY_LEVELS = ("store_dept", "item_id", "item_store")


def expand_levels(df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Expand each row into one row per ``level`` with its ``member``, skipping null members."""
    unique_levels = dict.fromkeys(levels)
    if not unique_levels:
        raise ValueError("name at least one level")
    stack_args = [
        expr for level in unique_levels for expr in (lit(level), member_key(level))
    ]
    members = stack(lit(len(unique_levels)), *stack_args).alias("level", "member")
    return df.select("*", members).filter(col("member").isNotNull())


def aggregate_levels(
    df: DataFrame, levels: Sequence[str], keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate by ``keys``, level and member in one scan and one pre-aggregated shuffle."""
    return expand_levels(df, levels).groupBy(*keys, "level", "member").agg(*agg_exprs)


def roll_up_series(
    series: DataFrame,
    levels: Sequence[str],
    keys: Sequence[str],
    **agg_fns: Callable[[Column], Column],
) -> DataFrame:
    """Roll up rows that are unique per ``keys`` and series, and too large to replicate per level.

    ``agg_fns`` maps each column to the aggregate function that sums it. Coarse levels are computed
    from a pre-aggregation by ``CELL_IDS``, and the series level is passed through unchanged.
    """
    agg_exprs = [agg_fn(col(name)).alias(name) for name, agg_fn in agg_fns.items()]
    coarse_levels = [
        level for level in levels if set(level_keys(level)) <= set(CELL_IDS)
    ]
    fine_levels = [
        level for level in levels if level not in (*coarse_levels, "item_store")
    ]
    level_dfs = []
    if coarse_levels:
        cells_df = series.groupBy(*keys, *CELL_IDS).agg(*agg_exprs)
        level_dfs.append(aggregate_levels(cells_df, coarse_levels, keys, *agg_exprs))
    if fine_levels:
        level_dfs.append(aggregate_levels(series, fine_levels, keys, *agg_exprs))
    if "item_store" in levels:
        bottom_df = expand_levels(series, ["item_store"])
        level_dfs.append(bottom_df.select(*keys, "level", "member", *agg_fns))
    return reduce(DataFrame.unionByName, level_dfs)


def reconcile_bottom_up(
    bottom_df: DataFrame,
    levels: Sequence[str] = PLAN_LEVELS,
    value_cols: Sequence[str] = ("forecast",),
    keys: Sequence[str] | None = None,
    n_rows: int = 0,
) -> DataFrame:
    """Sum series-level ``value_cols`` per date to every level, with the row count as ``n_series``.

    ``keys`` identify independent forecasts and default to ``run_name``, if present. ``n_rows``, the
    approximate row count of ``bottom_df``, sizes the partitions for high-cardinality levels.
    """
    keys = run_keys(bottom_df) if keys is None else keys
    agg_exprs = [total(name).alias(name) for name in value_cols]
    agg_exprs.append(count("*").alias("n_series"))
    large_levels = (
        []
        if fits_one_task(n_rows)
        else [level for level in levels if level in _HIGH_CARDINALITY_LEVELS]
    )
    small_levels = [level for level in levels if level not in large_levels]
    level_dfs = []
    if small_levels or not large_levels:
        level_dfs.append(
            aggregate_levels(bottom_df, small_levels, [*keys, "date"], *agg_exprs)
        )
    if large_levels:
        members_df = partition_by(
            expand_levels(bottom_df, large_levels), n_rows * len(large_levels), "member"
        )
        level_dfs.append(
            members_df.groupBy(*keys, "date", "level", "member").agg(*agg_exprs)
        )
    reconciled_df = reduce(DataFrame.unionByName, level_dfs)
    return reconciled_df.select(
        *keys, "level", "member", "date", *value_cols, "n_series"
    )


def aggregate_to_level(
    bottom_df: DataFrame, level: str, value: str = "forecast"
) -> DataFrame:
    """Sum a series-level value per date to a single level."""
    return reconcile_bottom_up(bottom_df, [level], [value])


def check_coherence(
    rollup_df: DataFrame,
    levels: Sequence[str] = PLAN_LEVELS,
    keys: Sequence[str] | None = None,
    value: str = "forecast",
    tolerance: float = ABSOLUTE_TOLERANCE,
) -> DataFrame:
    """Compare each level's daily sum with the grand total.

    Returns one row per ``keys`` and non-total level, including levels without rows, with
    ``n_dates``, ``missing_dates``, ``bad_dates``, ``max_gap`` and a ``status`` of ``coherent``,
    ``incoherent`` or ``no_total``.
    """
    if "total" not in levels:
        raise ValueError(
            "levels are compared with the level 'total', which is not among them"
        )
    keys = run_keys(rollup_df) if keys is None else keys
    non_total_levels = [level for level in dict.fromkeys(levels) if level_keys(level)]

    def sum_level(level: str) -> Column:
        return F.sum(when(col("level") == level, coalesce(value, lit(0.0))))

    sums_by_level = create_map(
        *[expr for name in non_total_levels for expr in (lit(name), sum_level(name))]
    )
    daily_df = (
        rollup_df.groupBy(*keys, "date")
        .agg(
            sum_level("total").alias("total"),
            sums_by_level.cast("map<string, double>").alias("sums"),
        )
        .select(*keys, "total", explode("sums").alias("level", "amount"))
    )
    grand_total = col("total")
    level_total = col("amount")
    abs_diff = F.abs(level_total - grand_total)
    is_mismatch = isnan(abs_diff) | (
        abs_diff > tolerance + RELATIVE_TOLERANCE * F.abs(grand_total)
    )
    has_total = count(grand_total) > 0
    n_missing = count_if(level_total.isNull() != grand_total.isNull())
    n_mismatched = count_if(is_mismatch)
    return daily_df.groupBy(*keys, "level").agg(
        count(level_total).alias("n_dates"),
        when(has_total, n_missing).alias("missing_dates"),
        when(has_total, n_mismatched).alias("bad_dates"),
        when(has_total, F.max(when(is_mismatch, abs_diff).otherwise(0.0))).alias(
            "max_gap"
        ),
        when(~has_total, "no_total")
        .when(n_missing + n_mismatched == 0, "coherent")
        .otherwise("incoherent")
        .alias("status"),
    )


def is_coherent(rollup_df: DataFrame, value: str = "forecast") -> bool:
    """Return whether each level in ``rollup_df`` sums to the grand total, which must be present."""
    levels = [row.level for row in rollup_df.select("level").distinct().collect()]
    return (
        check_coherence(rollup_df, levels, value=value)
        .filter("status != 'coherent'")
        .isEmpty()
    )


def compute_horizon_totals(
    forecasts: DataFrame, levels: Sequence[str] = HEADLINE_LEVELS
) -> DataFrame:
    """Sum each member's forecast over all dates as ``total_units``, rounded to whole units."""
    total_units = round_to_units(total("forecast")).alias("total_units")
    return aggregate_levels(forecasts, levels, run_keys(forecasts), total_units)


def compute_daily_totals(forecasts: DataFrame) -> DataFrame:
    """Compute the grand total forecast for each date."""
    return forecasts.groupBy(*run_keys(forecasts), "date").agg(
        total("forecast").alias("forecast")
    )


def rank_totals(totals: DataFrame) -> DataFrame:
    """Rank :func:`compute_horizon_totals` rows per level and add their percent of the largest."""
    level_window = Window.partitionBy(*run_keys(totals), "level")
    max_units = greatest(F.max("total_units").over(level_window), lit(1))
    return totals.withColumns(
        {
            "position": row_number().over(
                level_window.orderBy(desc("total_units"), "member")
            ),
            "pct_of_largest": 100.0 * col("total_units") / max_units,
        }
    )


def audit_totals(
    forecasts: DataFrame, levels: Sequence[str] = HEADLINE_LEVELS
) -> DataFrame:
    """Check that each level's rounded totals sum to the rounded grand total, within tolerance."""
    keys = run_keys(forecasts)
    agg_exprs = [
        total(when(col("level") == level, col("total_units"))).alias(level)
        for level in ("total", *levels)
    ]
    abs_diff = F.abs(col("level_units") - col("expected_units"))
    tolerance = greatest(
        lit(ABSOLUTE_TOLERANCE), ROUNDING_TOLERANCE * col("expected_units")
    )
    return (
        compute_horizon_totals(forecasts, ["total", *levels])
        .groupBy(*keys)
        .agg(*agg_exprs)
        .withColumnRenamed("total", "expected_units")
        .unpivot([*keys, "expected_units"], list(levels), "level", "level_units")
        .withColumns(
            {
                "gap": abs_diff,
                "status": when(abs_diff <= tolerance, "Pass").otherwise("Check"),
            }
        )
    )
