"""One model per hierarchy level, with minimum trace (MinT) reconciliation.

The weights are the shrinkage estimate of the error covariance (Schäfer and Strimmer 2005), as in
Wickramasuriya, Athanasopoulos and Hyndman (2019). That matrix is a diagonal plus a low-rank product
of the daily errors, so it is never materialized: series contribute only through sums per cell and
per pair of days. The level with the most members, in practice the stores, is also solved on the
executors.
"""

import datetime
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    arrow_udf,
    avg,
    col,
    collect_list,
    concat_ws,
    desc,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from aislecast.functions.arrays import (
    array_subtract,
    elementwise_sum,
    array_mean,
    squared,
)
from aislecast.functions.matrices import list_parent_indices, to_lists, to_matrix
from aislecast.models.boosting import fit_models_jointly, score_with_models
from aislecast.models.settings import BoostingSettings
from aislecast.operators.features import (
    CALENDAR_FEATURES,
    MODEL_FEATURES,
    SALES_FEATURES,
    add_lag_features,
    drop_warmup,
)
from aislecast.operators.hierarchy import (
    aggregate_levels,
    expand_levels,
    reconcile_bottom_up,
)
from aislecast.operators.skew import hash_salt, salted_join
from aislecast.schema import CELL_IDS, SERIES_KEY, SUMMARY_LEVELS
from aislecast.storage import checkpoint, configured, ship_package

# Lower bound on the error variance. A member with no sales has near-zero error, so even a tiny
# incoherence in its forecast would otherwise be amplified and spread across all other members.
VARIANCE_FLOOR = 0.1

# Upper levels have few training rows, so they use small trees and a low learning rate. Overfitting
# would understate their in-sample errors and give them too much weight in reconciliation.
_UPPER_LEVEL_TREE_PARAMS = {
    "max_leaves": 8,
    "max_depth": 3,
    "min_rows_per_leaf": 10,
    "learning_rate": 0.01,
}

_MEMBER_KEYS = ("level", "member")

# All training rows are scored too, so use large batches to amortize each tree's per-batch overhead.
_LARGE_ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch", str(1 << 16)


class _ReconciliationAdjustments(NamedTuple):
    """Coefficients of the reconciliation adjustment to a series' forecast on each holdout day.

    ``per_variance`` has the Lagrange multipliers (``pull``) of each upper-level member, and
    ``per_error`` has one row per training day.
    """

    per_variance: DataFrame
    per_error: np.ndarray


def forecast_every_level(
    panel: DataFrame,
    cutoff: datetime.date,
    settings: BoostingSettings,
    upper_levels: Sequence[str] = SUMMARY_LEVELS,
) -> DataFrame:
    """Forecast the series level and each upper level with a separate model.

    ``panel`` is the feature panel including warm-up days. The result has one row per level and
    member, with the daily training ``errors`` and the forecast ``days`` after ``cutoff``.
    """
    levels = ["item_store", *upper_levels]
    model_index = (array_position(lit(levels), col("level")) - 1).cast("int")
    is_training = col("date") <= cutoff
    series_df = panel.select(SERIES_KEY, *CELL_IDS, "date", "units", *MODEL_FEATURES)
    bottom_level_cols = {
        "level": lit("item_store"),
        "member": col(SERIES_KEY),
        "size": lit(1.0),
    }
    upper_df = checkpoint(_build_upper_panel(series_df, upper_levels))
    all_levels_df = drop_warmup(
        series_df.withColumns(bottom_level_cols).unionByName(
            upper_df, allowMissingColumns=True
        )
    ).withColumn("relative", col("units") / col("size"))
    all_settings = [
        settings,
        *[replace(settings, **_UPPER_LEVEL_TREE_PARAMS)] * len(upper_levels),
    ]
    models = fit_models_jointly(
        all_levels_df.filter(is_training), model_index, all_settings, target="relative"
    )

    forecast = col("forecast") * col("size")
    error = struct("date", (col("units") - forecast).alias("error"))
    holdout_day = struct("date", "units", forecast.alias("base_forecast"))
    with configured(panel.sparkSession, *_LARGE_ARROW_BATCH_CONF):
        return checkpoint(
            score_with_models(all_levels_df, model_index, models)
            .groupBy("level", "member", *CELL_IDS)
            .agg(
                sort_array(collect_list(when(is_training, error)))["error"].alias(
                    "errors"
                ),
                sort_array(collect_list(when(~is_training, holdout_day))).alias("days"),
            )
        )


def reconcile_by_covariance(
    members: DataFrame,
    upper_levels: Sequence[str] = SUMMARY_LEVELS,
    non_negative: bool = True,
) -> DataFrame:
    """Reconcile the output of :func:`forecast_every_level` into a coherent ``forecast``.

    The result has one row per level, member and date. With ``non_negative``, series forecasts are
    clipped at 0 before bottom-up aggregation.
    """
    ship_package(members.sparkSession)
    shrinkage = estimate_shrinkage(members)
    diagonal_variance = shrinkage * array_mean(col("errors"), squared) + VARIANCE_FLOOR
    members = members.withColumn("variance", diagonal_variance)
    series = members.filter(col("level") == "item_store").withColumn(
        "cell", struct(*CELL_IDS)
    )
    cells_df = series.groupBy("cell", *CELL_IDS).agg(
        F.sum("variance").alias("variance")
    )
    member_cells = checkpoint(expand_levels(cells_df, upper_levels).drop(*CELL_IDS))
    gaps = checkpoint(_gaps(members, series, upper_levels))
    per_variance, per_error = _solve_upper_members(gaps, member_cells, shrinkage)
    multiplier_sum = elementwise_sum(col("pull")).alias("pull")
    cell_multipliers_df = (
        member_cells.join(per_variance, list(_MEMBER_KEYS))
        .groupBy("cell")
        .agg(multiplier_sum)
    )

    @arrow_udf("array<double>")
    def compute_adjustments(
        multipliers: pa.Array, variance: pa.Array, errors: pa.Array
    ) -> pa.Array:
        diagonal_term = variance.to_numpy()[:, None] * to_matrix(multipliers)
        return to_lists(diagonal_term - to_matrix(errors) @ per_error)

    adjusted = col("days.base_forecast") + col("adjustment")
    bottom_df = (
        salted_join(series, cell_multipliers_df, ["cell"], hash_salt(series, "member"))
        .withColumn("adjustment", compute_adjustments("pull", "variance", "errors"))
        .select("member", *CELL_IDS, inline(arrays_zip("days", "adjustment")))
        .select(
            col("member").alias(SERIES_KEY),
            *CELL_IDS,
            "days.date",
            (greatest(adjusted, lit(0.0)) if non_negative else adjusted).alias(
                "forecast"
            ),
        )
    )
    reconciled_df = reconcile_bottom_up(bottom_df, [*upper_levels, "item_store"]).drop(
        "n_series"
    )
    base_df = members.select("level", "member", inline("days"))
    return base_df.join(reconciled_df, ["level", "member", "date"])


def estimate_shrinkage(members: DataFrame) -> float:
    """Estimate the intensity with which to shrink the correlations of ``errors`` towards 0.

    This is their total sampling variance divided by their sum of squares. Sums over member pairs
    are computed as equivalent sums over day pairs, whose count is independent of the member count.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors = to_matrix(batch["errors"])
            rmse = np.sqrt(np.mean(errors**2, axis=1))
            scaled = errors[rmse > 0] / rmse[rmse > 0, None]
            sums = np.append(scaled.T @ scaled, [len(scaled), np.sum(scaled**4)])
            yield pa.record_batch({"sums": to_lists(sums[None])})

    ship_package(members.sparkSession)
    partials_df = members.select("errors").mapInArrow(
        compute_partial_sums, "sums array<double>"
    )
    *products, n_members, fourth_powers = partials_df.agg(
        elementwise_sum(col("sums"))
    ).first()[0]
    n_days = round(len(products) ** 0.5)
    gram = np.reshape(products, (n_days, n_days))
    corr_sum_sq = np.sum(gram**2) / n_days**2 - n_members
    if corr_sum_sq <= 0 or n_days < 2:
        return 1.0
    corr_variance = (
        np.sum(np.diag(gram) ** 2) - fourth_powers - n_days * corr_sum_sq
    ) / (n_days * (n_days - 1))
    return float(np.clip(corr_variance / corr_sum_sq, 0, 1))


def _gaps(members: DataFrame, series: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Return each upper-level member's errors and forecasts minus the sums over its series."""
    value_cols = {"error": col("errors"), "forecast": col("days.base_forecast")}
    sum_cols = [
        elementwise_sum(values).alias(f"summed_{name}")
        for name, values in value_cols.items()
    ]
    gap_cols = [
        array_subtract(values, col(f"summed_{name}")).alias(f"{name}_gaps")
        for name, values in value_cols.items()
    ]
    sums_df = aggregate_levels(series.drop(*_MEMBER_KEYS), levels, [], *sum_cols)
    return members.join(sums_df, list(_MEMBER_KEYS)).select(
        *_MEMBER_KEYS, "variance", *gap_cols
    )


def _solve_upper_members(
    gaps: DataFrame, member_cells: DataFrame, shrinkage: float
) -> _ReconciliationAdjustments:
    """Solve the coherence constraints: each upper-level forecast must equal the sum of its series.

    Two members are coupled through the variance of their shared cells and through their errors.
    Adding one auxiliary unknown per training day for the errors decouples members of the same
    level. Members of the widest level (the one with the most members) are therefore eliminated on
    the executors, and only the Schur complement, over the remaining ("narrow") members and the
    days, is solved as a dense system on the driver.
    """
    widest_level = (
        gaps.groupBy("level").count().orderBy(desc("count"), "level").first().level
    )
    is_wide = col("level") == widest_level
    narrow_cells_df = member_cells.filter(~is_wide).select(
        "cell", concat_ws("/", *_MEMBER_KEYS).alias("other")
    )
    overlap_df = (
        member_cells.join(narrow_cells_df, "cell")
        .groupBy(*_MEMBER_KEYS, "other")
        .sum("variance")
    )
    couplings = overlap_df.toDF(*_MEMBER_KEYS, "other", "variance").groupBy(
        *_MEMBER_KEYS
    )
    couplings = couplings.agg(collect_list(struct("other", "variance")).alias("ties"))
    cell_variance_df = member_cells.groupBy(*_MEMBER_KEYS).agg(
        F.sum("variance").alias("covered")
    )
    constraints_df = checkpoint(
        gaps.join(cell_variance_df, list(_MEMBER_KEYS)).join(
            couplings, list(_MEMBER_KEYS), "left"
        )
    )

    narrow = (
        constraints_df.filter(~is_wide)
        .withColumn("name", concat_ws("/", *_MEMBER_KEYS))
        .toArrow()
    )
    narrow = {name: narrow[name].combine_chunks() for name in narrow.column_names}
    names = narrow["name"]
    n_days, horizon = gaps.select(size("error_gaps"), size("forecast_gaps")).first()
    n_unknowns = len(names) + n_days
    error_scale = np.sqrt((1 - shrinkage) / n_days)

    def build_equations(columns: Mapping[str, pa.Array]) -> np.ndarray:
        """Build one row per member: narrow-member and day coefficients, then right-hand sides."""
        matrix = np.zeros((len(columns["ties"]), n_unknowns + horizon))
        entries = columns["ties"].flatten()
        indices = list_parent_indices(columns["ties"]), pc.index_in(
            entries.field("other"), names
        )
        matrix[indices] = entries.field("variance")
        matrix[:, len(names) : n_unknowns] = error_scale * to_matrix(
            columns["error_gaps"]
        ).reshape(-1, n_days)
        matrix[:, n_unknowns:] = to_matrix(columns["forecast_gaps"]).reshape(
            -1, horizon
        )
        return matrix

    def eliminate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = build_equations(batch)
            sums = (matrix[:, :n_unknowns].T / batch["pivot"].to_numpy()) @ matrix
            yield pa.record_batch({"sums": to_lists(sums.reshape(1, -1))})

    wide_df = constraints_df.filter(is_wide).withColumn(
        "pivot", col("variance") + col("covered")
    )
    sums_df = wide_df.mapInArrow(eliminate, "sums array<double>").agg(
        elementwise_sum(col("sums"))
    )
    system = np.zeros((n_unknowns, n_unknowns + horizon))
    system[: len(names)] = build_equations(narrow)
    system[len(names) :, : len(names)] = system[: len(names), len(names) : n_unknowns].T
    system[np.diag_indices(n_unknowns)] += np.append(
        narrow["variance"], np.full(n_days, -1)
    )
    system -= np.reshape(sums_df.first()[0], system.shape)
    solution = _solve_scaled(system[:, :n_unknowns], system[:, n_unknowns:])

    def back_substitute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = build_equations(batch) / batch["pivot"].to_numpy()[:, None]
            multipliers = matrix[:, n_unknowns:] - matrix[:, :n_unknowns] @ solution
            yield batch.select(_MEMBER_KEYS).append_column(
                "pull", to_lists(multipliers)
            )

    narrow_multipliers = pa.table(
        {key: narrow[key] for key in _MEMBER_KEYS}
        | {"pull": to_lists(solution[:-n_days])}
    )
    multipliers_df = wide_df.mapInArrow(
        back_substitute, "level string, member string, pull array<double>"
    )
    multipliers_df = multipliers_df.union(
        gaps.sparkSession.createDataFrame(narrow_multipliers)
    )
    return _ReconciliationAdjustments(multipliers_df, error_scale * solution[-n_days:])


def _solve_scaled(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a linear system with diagonal scaling, for rows of widely varying magnitude.

    Uses least squares because OpenBLAS's threaded LU can hang in a process that has forked.
    """
    scale = np.abs(np.diag(matrix))[:, None] ** -0.5
    return scale * np.linalg.lstsq(scale * matrix * scale.T, scale * rhs)[0]


def _build_upper_panel(df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Build the upper-level feature panel, with sales features scaled by recent sales (``size``).

    Scaling lets members of any volume share a model and lets trees extrapolate to unseen trends.
    """
    group_cols = ["date", *[name for name in CALENDAR_FEATURES if name != "snap"]]
    mean_cols = [avg(name).alias(name) for name in ("price_ratio", "snap")]
    daily_df = aggregate_levels(
        df, levels, group_cols, F.sum("units").alias("units"), *mean_cols
    )
    return (
        add_lag_features(daily_df.withColumn(SERIES_KEY, concat_ws("/", *_MEMBER_KEYS)))
        .withColumn("size", greatest("roll_mean_28", lit(1.0)))
        .withColumns({name: col(name) / col("size") for name in SALES_FEATURES})
    )
