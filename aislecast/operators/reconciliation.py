"""Hierarchical reconciliation of plans whose levels were forecast independently.

``plans`` has one forecast per ``plan_id``, ``level``, ``member`` and ``date``, and may contain
duplicate rows. Its leaves are the series-level forecasts for series present in the history.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    floor,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    try_divide,
)

from aislecast.functions.arrays import array_sum
from aislecast.functions.keys import member_key, run_keys
from aislecast.functions.matrices import list_parent_indices
from aislecast.functions.measures import round_to_units
from aislecast.operators.hierarchy import aggregate_levels, reconcile_bottom_up
from aislecast.operators.history import History
from aislecast.operators.skew import hash_salt, salted_join, with_running_totals
from aislecast.schema import CELL_IDS, PLAN_LEVELS, SERIES_KEY, SUMMARY_LEVELS
from aislecast.storage import checkpoint, ship_package

PLAN_DAY_KEYS = ("plan_id", "date")

# With five levels each iteration leaves at most 5/7 of the error, so this reaches double precision.
_SOLVER_ITERATIONS = 120


def top_down(plans: DataFrame, history: History) -> DataFrame:
    """Allocate each day's grand total to the plan's leaves by their share of historical sales."""
    weights_df = history.series.select(
        SERIES_KEY, array_sum(col("units")).alias("weight")
    )
    leaves_df = _with_allocation_shares(
        _get_leaf_forecasts(plans, weights_df),
        "weight",
        _get_level_forecasts(plans, "total"),
        PLAN_DAY_KEYS,
    )
    forecast = col("share") * col("figure")
    return leaves_df.filter(col("figure").isNotNull()).select(
        "plan_id", SERIES_KEY, "date", "share", forecast.alias("forecast")
    )


def middle_out(
    plans: DataFrame, history: History, level: str = "store_id"
) -> DataFrame:
    """Scale the leaves to their parent's forecast at ``level``, then roll up to all plan levels.

    Leaves without a parent forecast are not scaled. Null or negative leaf forecasts count as 0.
    """
    clipped_forecast = greatest("forecast", lit(0.0))
    leaves_df = _get_leaf_forecasts(
        plans, history.series.select(SERIES_KEY, *CELL_IDS)
    ).withColumn("forecast", clipped_forecast)
    parents_df = _get_level_forecasts(plans, level).withColumnRenamed("member", level)
    scaled_df = _with_allocation_shares(
        leaves_df, "forecast", parents_df, [*PLAN_DAY_KEYS, level]
    ).withColumn("forecast", coalesce(col("share") * col("figure"), "forecast"))
    return reconcile_bottom_up(scaled_df, PLAN_LEVELS, keys=["plan_id"]).drop(
        "n_series"
    )


def min_trace(plans: DataFrame, history: History) -> DataFrame:
    """Reconcile leaf forecasts with MinT, weighting each base forecast by 1 / its leaf count.

    At the optimum, all leaves in a cell get the same adjustment. The problem is therefore solved
    on cells, of which there are at most stores times departments per plan and day, and the
    adjustments are joined back to the leaves.
    """
    ship_package(plans.sparkSession)
    non_null_df = plans.filter(col("forecast").isNotNull())
    leaves_df = _get_leaf_forecasts(
        non_null_df, history.series.select(SERIES_KEY, *CELL_IDS)
    )
    sum_exprs = [
        F.sum("n_leaves").alias("n_leaves"),
        F.sum("forecast").alias("forecast"),
    ]
    cells_df = (
        leaves_df.withColumn("n_leaves", lit(1))
        .groupBy(*PLAN_DAY_KEYS, *CELL_IDS)
        .agg(*sum_exprs)
    )
    aggregates_df = aggregate_levels(
        cells_df, SUMMARY_LEVELS, PLAN_DAY_KEYS, *sum_exprs
    ).join(
        _get_level_forecasts(non_null_df, *SUMMARY_LEVELS),
        [*PLAN_DAY_KEYS, "level", "member"],
    )

    def collect_by_plan_day(
        df: DataFrame, output_col: str, *fields: Column | str
    ) -> DataFrame:
        sorted_structs = sort_array(collect_list(struct(*fields)))
        return (
            df.groupBy(*PLAN_DAY_KEYS)
            .agg(sorted_structs.alias(output_col))
            .hint("merge")
        )

    nodes = array(
        *[_node_key(lit(level), member_key(level)) for level in SUMMARY_LEVELS]
    )
    node = _node_key(col("level"), col("member")).alias("node")
    residual = (col("figure") - col("forecast")).alias("lacking")
    adjustments_df = (
        collect_by_plan_day(
            cells_df, "cells", *CELL_IDS, "n_leaves", nodes.alias("nodes")
        )
        .join(
            collect_by_plan_day(aggregates_df, "figures", node, "n_leaves", residual),
            list(PLAN_DAY_KEYS),
        )
        .withColumn(
            "shift",
            arrow_udf(_solve_cell_adjustments, "array<double>")("cells", "figures"),
        )
        .select(*PLAN_DAY_KEYS, inline(arrays_zip("cells", "shift")))
        .select(*PLAN_DAY_KEYS, *[f"cells.{name}" for name in CELL_IDS], "shift")
    )
    joined_df = salted_join(
        leaves_df,
        adjustments_df,
        [*PLAN_DAY_KEYS, *CELL_IDS],
        hash_salt(leaves_df, SERIES_KEY),
        "left",
    )
    return joined_df.select(
        "plan_id",
        SERIES_KEY,
        "date",
        col("forecast").alias("base_forecast"),
        (col("forecast") + coalesce("shift", lit(0.0))).alias("forecast"),
    )


def round_to_whole_units(forecasts: DataFrame, level: str = "store_id") -> DataFrame:
    """Add integer ``planned_units`` that preserve each member's rounded daily total.

    Uses the largest remainder method: every forecast is rounded down, and the shortfall goes to
    the series with the largest remainders. Null or negative forecasts count as 0.
    """
    clipped_df = forecasts.withColumn("forecast", greatest("forecast", lit(0.0)))
    rounded_down = floor("forecast")
    ranked_df = with_running_totals(
        clipped_df,
        [*run_keys(clipped_df), level, "date"],
        [(col("forecast") - rounded_down).desc(), SERIES_KEY],
        series=lit(1),
        exact=col("forecast"),
        given=rounded_down,
    )
    shortfall = round_to_units(col("exact_total")) - col("given_total")
    planned_units = rounded_down + (col("series_before") < shortfall).cast("long")
    return ranked_df.select(*clipped_df.columns, planned_units.alias("planned_units"))


def _get_leaf_forecasts(plans: DataFrame, series: DataFrame) -> DataFrame:
    """Return deduplicated leaf forecasts joined to ``series``, checkpointed for reuse."""
    leaves_df = plans.filter(col("level") == "item_store")
    deduplicated_df = leaves_df.select(
        *PLAN_DAY_KEYS, col("member").alias(SERIES_KEY), "forecast"
    ).distinct()
    return checkpoint(deduplicated_df.join(series.hint("merge"), SERIES_KEY))


def _get_level_forecasts(plans: DataFrame, *levels: str) -> DataFrame:
    """Return the deduplicated, non-null forecasts at ``levels``, in column ``figure``."""
    filtered_df = plans.filter(col("level").isin(*levels) & col("forecast").isNotNull())
    return filtered_df.select(
        *PLAN_DAY_KEYS, "level", "member", col("forecast").alias("figure")
    ).distinct()


def _with_allocation_shares(
    leaves: DataFrame, weight_col: str, figures: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each leaf's group forecast ``figure`` and ``share``; equal shares if weights sum to 0."""
    groups_df = (
        leaves.groupBy(*keys)
        .agg(F.sum(weight_col).alias("group_weight"), count("*").alias("n_leaves"))
        .join(figures.select(*keys, "figure"), list(keys), "left")
    )
    share = coalesce(try_divide(weight_col, "group_weight"), 1 / col("n_leaves"))
    return salted_join(
        leaves, groups_df, keys, hash_salt(leaves, SERIES_KEY)
    ).withColumn("share", share)


def _node_key(level: Column, member: Column) -> Column:
    return concat_ws("/", level, member)


def _solve_cell_adjustments(cells: pa.Array, figures: pa.Array) -> pa.Array:
    """Solve for the per-leaf adjustment of each cell in a batch of plan days.

    At the optimum, a cell's adjustment is the sum of the remaining per-leaf residuals of its
    ancestors' forecasts. A damped fixed-point iteration solves all plan days at once.
    """
    flat_cells = cells.flatten()
    flat_forecasts = figures.flatten()
    n_levels = len(SUMMARY_LEVELS)
    node_names = pa.concat_arrays(
        [flat_cells.field("nodes").flatten(), flat_forecasts.field("node")]
    )
    plan_days = np.concatenate(
        [np.repeat(list_parent_indices(cells), n_levels), list_parent_indices(figures)]
    )
    keys = (
        plan_days * len(node_names) + node_names.dictionary_encode().indices.to_numpy()
    )
    nodes, node_indices = np.unique(keys, return_inverse=True)
    ancestor_indices, forecast_indices = np.split(
        node_indices, [len(flat_cells) * n_levels]
    )

    residuals, weights = np.zeros((2, len(nodes)))
    residuals[forecast_indices] = flat_forecasts.field("lacking")
    weights[forecast_indices] = 1 / flat_forecasts.field("n_leaves").to_numpy()
    n_leaves = flat_cells.field("n_leaves").to_numpy()
    adjustments = np.zeros(len(flat_cells))
    for _ in range(_SOLVER_ITERATIONS):
        node_adjustments = np.bincount(
            ancestor_indices, np.repeat(n_leaves * adjustments, n_levels), len(nodes)
        )
        targets = (
            ((residuals - node_adjustments) * weights)[ancestor_indices]
            .reshape(-1, n_levels)
            .sum(axis=1)
        )
        adjustments += 2 / (n_levels + 2) * (targets - adjustments)
    offsets = np.concatenate([[0], np.cumsum(cells.value_lengths())])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), adjustments)
