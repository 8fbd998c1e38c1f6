"""Classical baseline forecasters and inventory policies, computed on one row per series."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    map_from_arrays,
    nullif,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from aislecast.functions.arrays import (
    array_literal,
    bind_once,
    array_mean,
    mean_squared_change,
    sale_day_indices,
    squared,
    array_integer_sum,
)
from aislecast.functions.matrices import to_matrix
from aislecast.functions.measures import Penalties, excess, rmsse
from aislecast.operators.history import History
from aislecast.schema import HORIZON_DAYS, SERIES_KEY, WARMUP_DAYS
from aislecast.storage import ship_package

SMOOTHING_ALPHAS = tuple(step / 20 for step in range(1, 20))

# Relative tolerance for ties with the minimum error, and the threshold below which results are 0.
_EPSILON = 1e-9


def fit_exponential_smoothing(
    history: History,
    horizon: int = HORIZON_DAYS,
    alphas: Sequence[float] = SMOOTHING_ALPHAS,
) -> DataFrame:
    """Fit each series' alpha on the training period and evaluate its final level on the holdout.

    The recurrence loops over days but is vectorized across all series in a batch and ``alphas``.
    """
    ship_package(history.series.sparkSession)
    alpha_grid = np.array(sorted(alphas))

    @arrow_udf("alpha double, sse double, forecast double")
    def fit(units: pa.Array) -> pa.Array:
        daily_units = to_matrix(units).T[:, :, None]
        level = np.repeat(daily_units[0], len(alpha_grid), axis=1)
        sse = np.zeros_like(level)
        for actual in daily_units[1:]:
            error = actual - level
            sse += error * error
            level += alpha_grid * error
        best_idx = np.argmax(
            sse <= sse.min(axis=1, keepdims=True) * (1 + _EPSILON), axis=1
        )
        best_coords = np.arange(len(best_idx)), best_idx
        return pa.StructArray.from_arrays(
            [alpha_grid[best_idx], sse[best_coords], level[best_coords]],
            ["alpha", "sse", "forecast"],
        )

    def snap_to_zero(value: Column) -> Column:
        return when(value < _EPSILON, 0.0).otherwise(value)

    fitted_df = history.series.select(
        SERIES_KEY, "units", fit(history.units_before_holdout(horizon)).alias("fit")
    )
    return fitted_df.select(
        SERIES_KEY,
        "fit.alpha",
        snap_to_zero(col("fit.sse")).alias("sse"),
        snap_to_zero(col("fit.forecast")).alias("forecast"),
        snap_to_zero(_holdout_mse(history, horizon, col("fit.forecast"))).alias(
            "holdout_mse"
        ),
    )


def fit_croston_sba(
    history: History, horizon: int = HORIZON_DAYS, alpha: float = 0.1
) -> DataFrame:
    """Fit Croston's method with the Syntetos-Boylan correction.

    Demand sizes and inter-demand intervals are smoothed separately.
    """

    def make_state(size: Column, interval: Column, day: Column) -> Column:
        return struct(
            size.cast("double").alias("size"),
            interval.cast("double").alias("gap"),
            day.cast("int").alias("day"),
        )

    def smooth(units: Column) -> Column:
        def update_state(state: Column, day: Column) -> Column:
            size = state["size"] + alpha * (units[day] - state["size"])
            interval = state["gap"] + alpha * (day - state["day"] - state["gap"])
            return make_state(
                coalesce(size, units[day]), coalesce(interval, lit(1.0)), day
            )

        return aggregate(
            sale_day_indices(units), make_state(*[lit(None)] * 3), update_state
        )

    fitted_df = history.series.select(
        SERIES_KEY,
        "units",
        bind_once(history.units_before_holdout(horizon), smooth).alias("fit"),
    )
    forecast = coalesce((1 - alpha / 2) * col("fit.size") / col("fit.gap"), lit(0.0))
    return fitted_df.select(
        SERIES_KEY,
        "fit.size",
        "fit.gap",
        forecast.alias("forecast"),
        _holdout_mse(history, horizon, forecast).alias("holdout_mse"),
    )


def backtest_baselines(
    history: History, horizon: int = HORIZON_DAYS, by: str = "dept_id"
) -> DataFrame:
    """Run a rolling-origin backtest of three baselines, with a cutoff every ``horizon`` days.

    Returns accuracy metrics grouped by cutoff, method and ``by``.
    """
    train_ends = range(
        history.holdout_start(horizon), WARMUP_DAYS + horizon - 1, -horizon
    )
    train_end = col("known")
    train_units = F.slice("units", WARMUP_DAYS + 1, train_end - WARMUP_DAYS)
    origins_df = (
        history.by_series()
        .series.select(
            by, "units", explode(array_literal(train_ends, "int")).alias("known")
        )
        .select(
            by,
            history.date_at(train_end - 1).alias("cutoff"),
            F.slice("units", train_end + 1, horizon).alias("actual"),
            F.slice("units", train_end - 6, 7).cast("array<double>").alias("week"),
            array_mean(F.slice("units", train_end - 27, 28)).alias("mean"),
            mean_squared_change(train_units).alias("scale"),
        )
    )
    cycles = {
        "last_value": F.slice("week", 7, 1),
        "last_week": col("week"),
        "mean_28": array("mean"),
    }
    methods = map_from_arrays(lit(list(cycles)), array(*cycles.values()))
    cycle = col("cycle")
    errors = transform(
        "actual", lambda actual, step: actual - cycle[step % F.size(cycle)]
    )
    return (
        origins_df.select("*", explode(methods).alias("method", "cycle"))
        .withColumn("errors", errors)
        .withColumn("rmsse", rmsse(array_mean(col("errors"), squared), col("scale")))
        .groupBy("cutoff", "method", by)
        .agg(
            count("rmsse").alias("n_scored"),
            avg("rmsse").alias("mean_rmsse"),
            avg(array_mean(col("errors"), F.abs)).alias("mae"),
        )
    )


def compute_order_quantities(
    history: History, horizon: int = HORIZON_DAYS, penalties: Penalties = Penalties()
) -> DataFrame:
    """Compute the newsvendor order quantity per series and weekday, and evaluate it on the holdout.

    The quantity is the cost-minimizing quantile of that weekday's units since the first sale.
    """
    holdout_start = history.holdout_start(horizon)
    first_sale = array_position(transform("units", lambda units: units > 0), True)
    weekdays_df = history.series.withColumn(
        "first_sale", nullif(first_sale, lit(0)) - 1
    ).select("*", posexplode(history.weekday_positions()).alias("dow", "positions"))

    def get_weekday_units(start: Column | int, stop: int) -> Column:
        days = F.filter("positions", lambda day: (day >= start) & (day < stop))
        return transform(days, lambda day: col("units")[day])

    service_level = penalties.service_level
    rank = ceil(
        F.size("past") * service_level.numerator / service_level.denominator
    ).cast("int")
    quantity = col("quantity")
    holdout = col("holdout")
    return (
        weekdays_df.select(
            SERIES_KEY,
            "dow",
            sort_array(get_weekday_units(col("first_sale"), holdout_start)).alias(
                "past"
            ),
            get_weekday_units(holdout_start, len(history.days)).alias("holdout"),
        )
        .withColumn("quantity", coalesce(get("past", rank - 1), lit(0)))
        .select(
            SERIES_KEY,
            "dow",
            F.size("past").alias("n_days"),
            quantity,
            array_integer_sum(
                holdout, lambda demand: ceil(excess(demand, quantity))
            ).alias("units_short"),
            array_integer_sum(
                holdout, lambda demand: ceil(excess(quantity, demand))
            ).alias("units_over"),
        )
    )


def _holdout_mse(history: History, horizon: int, forecast: Column) -> Column:
    """Return the mean squared error of a constant forecast over the holdout period."""
    return array_mean(
        history.holdout_units(horizon), lambda actual: squared(actual - forecast)
    )
