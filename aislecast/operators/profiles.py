"""Data profiling for the sales history and its features, to review before relying on a model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    array_remove,
    avg,
    bool_or,
    bround,
    coalesce,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    log,
    percentile_approx,
    regr_sxx,
    regr_sxy,
    size,
    stddev_samp,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from aislecast.functions.arrays import (
    elementwise_units,
    bind_once,
    array_mean,
    sale_day_indices,
    squared,
    array_sum,
    array_integer_sum,
)
from aislecast.functions.measures import total
from aislecast.operators.accuracy import SKETCH_ACCURACY
from aislecast.operators.features import MODEL_FEATURES, add_calendar_features
from aislecast.operators.hierarchy import aggregate_levels, roll_up_series
from aislecast.operators.history import History
from aislecast.operators.prices import filter_prices_by_week_range, with_listed_price
from aislecast.schema import ALL_LEVELS, CELL_IDS, SERIES_KEY, SUMMARY_LEVELS

# Cut-offs from Syntetos, Boylan and Croston (2005) for average demand interval (ADI) and the
# squared coefficient of variation (CV2) of demand size.
ADI_THRESHOLD = 1.32
CV2_THRESHOLD = 0.49

FEATURE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# A HyperLogLog sketch with 2^14 buckets has a standard error of 0.8%.
ITEM_SKETCH_BITS = 14

# Maps each day type whose lift is measured to the calendar feature that flags it.
DAY_TYPE_FLAGS = {"weekend": "is_weekend", "event": "has_event", "snap": "snap"}


def profile_levels(history: History, levels: Sequence[str] = ALL_LEVELS) -> DataFrame:
    """Return the member count, date range, total units and zero-sales member-days per level."""
    dates = [date for date in history.dates if date]
    units = col("units")
    return (
        roll_up_series(history.series, levels, [], units=elementwise_units)
        .groupBy("level")
        .agg(
            count("*").alias("n_series"),
            lit(min(dates, default=None)).cast("date").alias("first_date"),
            lit(max(dates, default=None)).cast("date").alias("last_date"),
            F.sum(array_integer_sum(units, lambda x: x.cast("long"))).alias("units"),
            F.sum(size(units) - size(array_remove(units, 0))).alias("zero_days"),
        )
    )


def profile_features(
    df: DataFrame, by: str, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Compute exact counts and moments and approximate quantiles per feature, grouped by ``by``."""
    features_df = df.select(by, *[col(name).cast("double") for name in features])
    quantiles = percentile_approx(
        "value", list(FEATURE_QUANTILES.values()), SKETCH_ACCURACY
    )
    return (
        features_df.unpivot(by, list(features), "feature", "value")
        .groupBy(by, "feature")
        .agg(
            count("value").alias("n_values"),
            (count("*") - count("value")).alias("n_nulls"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("stddev"),
            *[quantiles[i].alias(name) for i, name in enumerate(FEATURE_QUANTILES)],
        )
    )


def classify_intermittency(history: History) -> DataFrame:
    """Classify each series as smooth, intermittent, erratic or lumpy, or ``none`` if it never sold."""
    first_sale = array_position(transform("units", lambda units: units > 0), True)
    demand_df = history.series.select(
        SERIES_KEY,
        F.filter("units", lambda units: units > 0).alias("sizes"),
        first_sale.alias("first_sale"),
    )
    sizes = col("sizes")
    selling_days = size("sizes")
    active_days = when(
        selling_days > 0, len(history.days) - col("first_sale") + 1
    ).otherwise(0)
    cv2 = bind_once(
        squared(array_sum(sizes)),
        lambda squared_sum: try_divide(
            selling_days * array_sum(sizes, squared) - squared_sum, squared_sum
        ),
    )
    is_high_adi = col("mean_interval") >= ADI_THRESHOLD
    is_high_cv2 = col("size_cv2") >= CV2_THRESHOLD
    return demand_df.select(
        SERIES_KEY,
        selling_days.alias("selling_days"),
        active_days.cast("int").alias("active_days"),
        try_divide(active_days, selling_days).alias("mean_interval"),
        when(array_min(sizes) == array_max(sizes), 0.0)
        .otherwise(cv2)
        .alias("size_cv2"),
    ).withColumn(
        "pattern",
        when(col("selling_days") == 0, "none")
        .when(is_high_adi & is_high_cv2, "lumpy")
        .when(is_high_adi, "intermittent")
        .when(is_high_cv2, "erratic")
        .otherwise("smooth"),
    )


def compute_calendar_lift(
    history: History, calendar: DataFrame, by: Sequence[str] = ("dept_id",)
) -> DataFrame:
    """Compare mean units per series-day on flagged and other days, per day type, state and ``by``."""
    keys = ["state_id", *by]
    daily_df = add_calendar_features(history.summed_by(*keys).panel(), calendar)
    flags = [
        col(feature).alias(day_type) for day_type, feature in DAY_TYPE_FLAGS.items()
    ]

    def count_series_days(flag: int) -> Column:
        return total(when(col("flag") == flag, col("n_series")))

    def mean_units(flag: int) -> Column:
        return try_divide(
            F.sum(when(col("flag") == flag, col("units"))), count_series_days(flag)
        )

    return (
        daily_df.unpivot([*keys, "units", "n_series"], flags, "driver", "flag")
        .groupBy("driver", *keys)
        .agg(
            count_series_days(1).alias("flagged_cells"),
            mean_units(1).alias("flagged_mean"),
            mean_units(0).alias("other_mean"),
            try_divide(mean_units(1), mean_units(0)).alias("lift"),
        )
    )


def find_zero_sales_streaks(
    history: History, min_days: int = 7, prior_days: int = 28
) -> DataFrame:
    """Find likely stock-outs: streaks of at least ``min_days`` zero-sales days following a sale.

    Lost units are estimated from the mean of the preceding ``prior_days``. Requires no shuffle.
    """
    n_history_days = len(history.days)

    def find_gaps(sale_indices: Column) -> Column:
        return transform(
            sale_indices,
            lambda day, i: struct(
                (day + 1).alias("start"),
                coalesce(get(sale_indices, i + 1), lit(n_history_days)).alias("stop"),
            ),
        )

    gaps = bind_once(sale_day_indices(col("units")), find_gaps)
    streaks = F.filter(gaps, lambda gap: gap["stop"] - gap["start"] >= min_days)
    start, stop = col("start"), col("stop")
    n_prior = least(start, lit(prior_days))
    return (
        history.series.select(SERIES_KEY, "units", inline(streaks))
        .select(
            SERIES_KEY,
            history.date_at(start).alias("start_date"),
            history.date_at(stop - 1).alias("end_date"),
            (stop - start).alias("n_days"),
            (stop == n_history_days).alias("ongoing"),
            array_mean(F.slice("units", start - n_prior + 1, n_prior)).alias(
                "prior_mean"
            ),
        )
        .withColumn("lost_units", col("prior_mean") * col("n_days"))
    )


def estimate_price_elasticity(history: History, prices: DataFrame) -> DataFrame:
    """Estimate each item's slope of log weekly sales on log price, with store fixed effects."""
    weekly_df = with_listed_price(
        history.by_series().weekly(), filter_prices_by_week_range(prices, history.weeks)
    )
    log_price = log("listed_price")
    log_sales = log(col("units") / col("n_days"))
    slope = try_divide(F.sum("co_movement"), F.sum("price_movement"))
    return (
        weekly_df.filter((col("units") > 0) & col("listed_price").isNotNull())
        .groupBy(SERIES_KEY, "item_id")
        .agg(
            count("*").alias("n_weeks"),
            regr_sxy(log_sales, log_price).alias("co_movement"),
            regr_sxx(log_sales, log_price).alias("price_movement"),
            (F.min("listed_price") < F.max("listed_price")).alias("price_changed"),
        )
        .groupBy("item_id")
        .agg(
            count("*").alias("n_series"),
            F.sum("n_weeks").alias("n_weeks"),
            when(bool_or("price_changed"), bround(slope, 6)).alias("elasticity"),
        )
    )


def profile_assortment(
    history: History, levels: Sequence[str] = SUMMARY_LEVELS
) -> DataFrame:
    """Return units, selling series and approximate distinct items sold per level, member and week.

    Items are counted with one HyperLogLog sketch per cell and week; coarser levels merge them.
    """
    cells_df = (
        history.by_series()
        .weekly()
        .filter(col("units") > 0)
        .groupBy(*CELL_IDS, "wm_yr_wk")
        .agg(
            F.sum("units").alias("units"),
            hll_sketch_agg(xxhash64("item_id"), ITEM_SKETCH_BITS).alias("items"),
            count("*").alias("n_series"),
        )
    )
    approx_item_count = hll_sketch_estimate(hll_union_agg("items"))
    return aggregate_levels(
        cells_df,
        levels,
        ["wm_yr_wk"],
        F.sum("units").alias("units"),
        least(approx_item_count, F.sum("n_series")).alias("selling_items"),
        F.sum("n_series").alias("selling_series"),
    ).select("level", "member", "wm_yr_wk", "units", "selling_items", "selling_series")
