"""Forecast accuracy metrics. RMSSE scales errors by the in-sample one-day naive forecast error."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lag,
    lit,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
    zip_with,
)

from aislecast.functions.arrays import (
    array_literal,
    array_subtract,
    elementwise_sum,
    elementwise_units,
    array_mean,
    mean_squared_change,
    squared,
    array_sum,
)
from aislecast.functions.keys import run_keys
from aislecast.functions.measures import rmsse
from aislecast.operators.features import series_window
from aislecast.operators.forecasts import (
    get_complete_forecasts,
    deduplicate_forecasts,
    match_forecasts_to_actuals,
    with_actuals,
    within,
)
from aislecast.operators.hierarchy import aggregate_levels, roll_up_series
from aislecast.operators.history import History
from aislecast.operators.prices import build_price_maps, filter_prices_by_week_range
from aislecast.schema import (
    ALL_LEVELS,
    HORIZON_DAYS,
    RUN_KEY,
    SERIES_KEY,
    SUMMARY_LEVELS,
    WARMUP_DAYS,
)
from aislecast.storage import checkpoint

# Accuracy for percentile_approx: the relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000
ERROR_QUANTILES = {"p05": 0.05, "p50": 0.5, "p80": 0.8, "p95": 0.95}


def compute_history_scales(
    history: History, horizon: int = HORIZON_DAYS, *ids: str
) -> DataFrame:
    """Compute the RMSSE ``scale`` per series. Returns no rows with fewer than two training days."""
    scale = mean_squared_change(history.training_units(horizon)).alias("scale")
    has_enough_days = history.holdout_start(horizon) - WARMUP_DAYS >= 2
    return history.series.filter(lit(has_enough_days)).select(SERIES_KEY, *ids, scale)


def compute_panel_scales(train_df: DataFrame, actual_col: str = "units") -> DataFrame:
    """Compute the RMSSE ``scale`` per series from long-format data, dropping single-row series."""
    change = col(actual_col) - lag(actual_col).over(series_window())
    return (
        train_df.select(SERIES_KEY, change.alias("change"))
        .groupBy(SERIES_KEY)
        .agg(avg(squared(col("change"))).alias("scale"))
        .filter(col("scale").isNotNull())
    )


def score_series(
    test_df: DataFrame,
    scales: DataFrame,
    actual_col: str = "units",
    forecast_col: str = "forecast",
) -> DataFrame:
    """Return ``n_days``, ``scale`` and ``rmsse`` per run for each series in ``scales``.

    The score is null if any forecast or actual is null, so missing values cannot improve it.
    """
    squared_error = squared(col(actual_col) - col(forecast_col))
    return (
        test_df.groupBy(*run_keys(test_df), SERIES_KEY)
        .agg(
            count("*").alias("n_days"),
            when(count(squared_error) == count("*"), avg(squared_error)).alias("mse"),
        )
        .join(scales.hint("merge"), SERIES_KEY)
        .withColumn("rmsse", rmsse(col("mse"), col("scale")))
        .drop("mse")
    )


def score_runs(
    forecasts: DataFrame,
    history: History,
    horizon: int = HORIZON_DAYS,
    ids: Sequence[str] = (),
) -> DataFrame:
    """Apply :func:`score_series` to each run's holdout rows, adding the history's ``ids`` columns."""
    holdout = history.holdout(horizon)
    test_df = with_actuals(deduplicate_forecasts(within(forecasts, holdout)), holdout)
    return score_series(test_df, compute_history_scales(history, horizon, *ids))


def rounded_mean_score() -> Column:
    """Return an aggregate for the unweighted mean of non-null scores, rounded to three decimals."""
    return bround(avg("rmsse"), 3).alias("mean_rmsse")


def build_scorecard(
    scores: DataFrame, levels: Sequence[str] = SUMMARY_LEVELS
) -> DataFrame:
    """Summarize scores per level and member: series counts, number beating naive, and mean RMSSE."""
    return aggregate_levels(
        scores,
        levels,
        run_keys(scores),
        count("*").alias("n_series"),
        count("rmsse").alias("n_scored"),
        count_if(col("rmsse") < 1).alias("n_below_one"),
        rounded_mean_score(),
    )


def score_levels(
    forecasts: DataFrame,
    history: History,
    levels: Sequence[str] = ALL_LEVELS,
    horizon: int = HORIZON_DAYS,
    sum_columns: Sequence[str] = (),
) -> DataFrame:
    """Score each hierarchy member's aggregated forecast against its aggregated sales.

    Both aggregates include only the series that a run forecasts on every holdout day.
    ``sum_columns`` lists additional series columns to sum.
    """
    complete_forecasts = get_complete_forecasts(forecasts, history.holdout(horizon))
    series = checkpoint(
        complete_forecasts.join(history.series.hint("merge"), SERIES_KEY)
    )
    member_totals = roll_up_series(
        series.withColumn("n_series", lit(1).cast("long")),
        levels,
        [RUN_KEY],
        units=elementwise_units,
        forecast=elementwise_sum,
        **dict.fromkeys(("n_series", *sum_columns), F.sum),
    )
    errors = array_subtract(history.holdout_units(horizon), col("forecast"))
    return member_totals.select(
        RUN_KEY,
        "level",
        "member",
        "n_series",
        *sum_columns,
        array_mean(errors, squared).alias("mse"),
        mean_squared_change(history.training_units(horizon)).alias("scale"),
    ).withColumn("rmsse", rmsse(col("mse"), col("scale")))


def compute_weighted_scores(
    forecasts: DataFrame,
    history: History,
    prices: DataFrame,
    levels: Sequence[str] = ALL_LEVELS,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Compute the revenue-weighted RMSSE (``wrmsse``) per run and level.

    Members are weighted by their revenue in the ``horizon`` days before the holdout. The
    ``overall`` level is the mean across levels.
    """
    stop = history.holdout_start(horizon)
    start = max(stop - horizon, 0)
    weeks = [day.wm_yr_wk for day in history.days[start:stop]]
    daily_revenue = zip_with(
        F.slice("units", start + 1, stop - start),
        array_literal(weeks, "bigint"),
        lambda units, week: units * coalesce(col("price_list")[week], lit(0.0)),
    )
    price_maps = build_price_maps(filter_prices_by_week_range(prices, weeks)).hint(
        "merge"
    )
    series = history.series.join(price_maps, SERIES_KEY, "left").withColumn(
        "revenue", array_sum(daily_revenue)
    )
    member_scores = score_levels(
        forecasts,
        history.with_series(series.drop("price_list")),
        levels,
        horizon,
        ["revenue"],
    )
    weight = when(col("rmsse").isNotNull(), col("revenue"))
    level_scores = member_scores.groupBy(RUN_KEY, "level").agg(
        try_divide(F.sum(weight * col("rmsse")), F.sum(weight)).alias("wrmsse")
    )
    return (
        level_scores.withColumn("level", explode(array("level", lit("overall"))))
        .groupBy(RUN_KEY, "level")
        .agg(avg("wrmsse").alias("wrmsse"))
    )


def compute_errors_by_horizon(
    forecasts: DataFrame, history: History, by: str = "cat_id"
) -> DataFrame:
    """Compute error and bias per run, ``by`` and ``days_ahead`` (1 on the run's first date)."""
    error = col("forecast") - col("units")
    daily_metrics = (
        match_forecasts_to_actuals(forecasts, history, by)
        .groupBy(RUN_KEY, by, "date")
        .agg(
            count("*").alias("n_series"),
            F.sum("units").alias("actual_units"),
            F.sum("forecast").alias("forecast_units"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(squared(error))).alias("rmse"),
            try_divide(F.sum(F.abs(error)), F.sum("units")).alias("wape"),
            try_divide(F.sum("forecast"), F.sum("units")).alias("bias_ratio"),
        )
    )
    run_start_dates = forecasts.groupBy(RUN_KEY).agg(F.min("date").alias("start"))
    return (
        daily_metrics.join(run_start_dates, RUN_KEY)
        .withColumn("date", datediff("date", "start") + 1)
        .withColumnRenamed("date", "days_ahead")
        .drop("start")
    )


def select_best_runs(
    forecasts: DataFrame, history: History, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Select the complete run with the lowest MSE per series and compare it to a naive baseline.

    The baseline repeats the period immediately before the holdout.
    """
    holdout_start = history.holdout_start(horizon)
    recent_history = history.at(
        range(max(holdout_start - horizon, 0), len(history.days))
    )
    actual = recent_history.holdout_units(horizon)
    naive_mse = array_mean(
        array_subtract(actual, recent_history.units_before_holdout(horizon)), squared
    )
    series = recent_history.series.select(
        SERIES_KEY, actual.alias("actual"), naive_mse.alias("naive_mse")
    )
    complete_forecasts = get_complete_forecasts(forecasts, history.holdout(horizon))
    mse = array_mean(array_subtract(col("actual"), col("forecast")), squared)
    run_score = when(col(RUN_KEY).isNotNull(), struct(mse.alias("mse"), RUN_KEY))
    return (
        series.join(complete_forecasts.hint("merge"), SERIES_KEY, "left")
        .groupBy(SERIES_KEY, "naive_mse")
        .agg(count(RUN_KEY).cast("int").alias("n_runs"), F.min(run_score).alias("best"))
        .select(
            SERIES_KEY,
            "n_runs",
            col("best")[RUN_KEY].alias("best_run"),
            col("best.mse").alias("best_mse"),
            "naive_mse",
            (col("best.mse") < col("naive_mse")).alias("beats_naive"),
        )
    )


def compute_error_quantiles(
    forecasts: DataFrame, history: History, by: str = "store_id"
) -> DataFrame:
    """Compute approximate quantiles of actual minus forecast per run, overall and per ``by`` group."""
    error = col("units") - col("forecast")
    quantiles = percentile_approx(
        error, list(ERROR_QUANTILES.values()), SKETCH_ACCURACY
    )
    return aggregate_levels(
        match_forecasts_to_actuals(forecasts, history, by),
        ["total", by],
        [RUN_KEY],
        count("*").alias("n_errors"),
        *[quantiles[i].alias(name) for i, name in enumerate(ERROR_QUANTILES)],
    )
