"""Target encoding: represent each hierarchy id by the mean of its prior sales.

A window partitioned by store or department would send all of that member's rows to one task. To
avoid this skew, each member is aggregated to one array of daily values, and the expanding means
are computed per series.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
)

from aislecast.functions.trailing import lagged, expanding_mean
from aislecast.operators.history import History
from aislecast.operators.skew import (
    SLICE_COLUMN,
    hash_salt,
    range_partition,
    salted_join,
    sum_before,
    estimate_partition_count,
)
from aislecast.schema import SERIES_KEY
from aislecast.storage import checkpoint

ENCODED_IDS = ("item_id", "store_id", "dept_id")

# Broadcast threshold for a lookup table, in daily values (members x days): 64 MB of doubles.
MAX_BROADCAST_VALUES = 8_000_000


def with_member_means(
    history: History,
    id_cols: Sequence[str] = ENCODED_IDS,
    max_broadcast_values: int = MAX_BROADCAST_VALUES,
) -> DataFrame:
    """Return the daily panel, partitioned by series, with each member's daily ``mean_<id>``."""
    history_with_means = with_mean_arrays(history, id_cols, max_broadcast_values)
    return history_with_means.panel(*[f"mean_{id_col}" for id_col in id_cols])


def with_mean_arrays(
    history: History,
    id_cols: Sequence[str] = ENCODED_IDS,
    max_broadcast_values: int = MAX_BROADCAST_VALUES,
) -> History:
    """Return the history, partitioned by series, with a ``mean_<id>`` array of daily means.

    Low-cardinality ids use a broadcast join; high-cardinality ids use a salted join.
    """
    if not id_cols:
        return history.by_series()
    members = history.with_series(
        history.series.unpivot("units", list(id_cols), "id", "member")
    )
    means = transform("units", lambda units: units / col("n_series")).alias("means")
    daily_means_df = checkpoint(
        members.summed_by("id", "member").series.select("id", "member", means)
    )
    n_members = dict(daily_means_df.groupBy("id").count().collect())

    def build_lookup(id_col: str) -> DataFrame:
        id_means_df = daily_means_df.filter(col("id") == id_col)
        return id_means_df.select(
            col("member").alias(id_col), col("means").alias(f"mean_{id_col}")
        )

    broadcast_cols = [
        c
        for c in id_cols
        if n_members.get(c, 0) * len(history.days) <= max_broadcast_values
    ]
    series_df = history.series
    for id_col in id_cols:
        if id_col not in broadcast_cols:
            series_df = salted_join(
                series_df,
                build_lookup(id_col),
                [id_col],
                hash_salt(series_df, SERIES_KEY),
                "left",
            )
    series_df = history.with_series(series_df).by_series().series
    for id_col in broadcast_cols:
        series_df = series_df.join(broadcast(build_lookup(id_col)), id_col, "left")
    return history.with_series(series_df)


def add_target_encodings(
    panel: DataFrame, id_cols: Sequence[str] = ENCODED_IDS
) -> DataFrame:
    """Replace the means from :func:`with_member_means` with ``te_<id>``, their prior-date average.

    Every day has the same series, so the mean of daily means weights all observations equally.
    """
    prior_window = (
        Window.partitionBy(SERIES_KEY)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    encodings = {
        f"te_{id_col}": avg(f"mean_{id_col}").over(prior_window) for id_col in id_cols
    }
    return panel.withColumns(encodings).drop(*[f"mean_{id_col}" for id_col in id_cols])


def with_encoding_arrays(
    history: History, id_cols: Sequence[str] = ENCODED_IDS
) -> History:
    """Compute the encodings of :func:`add_target_encodings` on :func:`with_mean_arrays` output."""

    def encode(*mean_arrays: np.ndarray) -> list[np.ndarray]:
        return [lagged(expanding_mean(daily_means), 1) for daily_means in mean_arrays]

    mean_cols = [f"mean_{id_col}" for id_col in id_cols]
    encoded = history.with_daily(
        [f"te_{id_col}" for id_col in id_cols], encode, *map(col, mean_cols)
    )
    return encoded.with_series(encoded.series.drop(*mean_cols))


def encode_by_date(history: History, id_cols: Sequence[str] = ENCODED_IDS) -> DataFrame:
    """Return the daily panel with ``te_<id>``: each member's mean units on strictly prior dates."""
    return add_target_encodings(with_member_means(history, id_cols), id_cols)


def encode_long(
    df: DataFrame, id_cols: Sequence[str], target: str = "units"
) -> DataFrame:
    """Add ``te_<id>`` to any table with a ``date``: the mean ``target`` on strictly earlier dates.

    Null targets are ignored, and rows with a null id or date get a null encoding. Rows are
    pre-aggregated by member and date, so a window holds one row per date regardless of member size.
    """
    encoded_df = df
    for id_col in id_cols:
        daily = df.dropna(subset=[id_col, "date"]).groupBy(id_col, "date")
        daily = daily.agg(F.sum(col(target).cast("double")), count(target))
        prior_sum, prior_count = (
            sum_before(c, [id_col], ["date"]) for c in ("_sum", "_count")
        )
        mean = try_divide(prior_sum, prior_count).alias(f"te_{id_col}")
        means_df = daily.toDF(id_col, "date", "_sum", "_count").select(
            id_col, "date", mean
        )
        encoded_df = encoded_df.join(means_df, [id_col, "date"], "left")
    return encoded_df


def encode_by_row(history: History, id_cols: Sequence[str] = ENCODED_IDS) -> DataFrame:
    """Return the daily panel with ``te_<id>``: the mean of preceding rows in (date, series) order.

    This leaks same-day sales from other series of the same member, so use it for analysis, not
    forecasting. Series are range-partitioned into slices; each row adds the running sum within its
    slice to an offset that covers all preceding days and slices.
    """
    partitioned = history.with_series(range_partition(history.series, [SERIES_KEY]))
    series_df = partitioned.series
    for id_col in id_cols:
        series_df = series_df.join(
            _compute_slice_offsets(partitioned, id_col).hint("merge"),
            [id_col, SLICE_COLUMN],
            "left",
        )
    offset_cols = [
        f"{measure}_{id_col}" for id_col in id_cols for measure in ("units", "rows")
    ]
    repartitioned_df = series_df.repartitionById(
        estimate_partition_count(series_df), SLICE_COLUMN
    )
    panel = partitioned.with_series(repartitioned_df).panel(*offset_cols)

    def build_encoding(id_col: str):
        partition_cols = [SLICE_COLUMN, "day", id_col]
        prior_sum = col(f"units_{id_col}") + sum_before(
            "units", partition_cols, [SERIES_KEY]
        )
        prior_count = col(f"rows_{id_col}") + sum_before(
            lit(1), partition_cols, [SERIES_KEY]
        )
        return try_divide(prior_sum, prior_count)

    return panel.withColumns(
        {f"te_{id_col}": build_encoding(id_col) for id_col in id_cols}
    ).drop(SLICE_COLUMN, *offset_cols)


def _compute_slice_offsets(partitioned: History, id_col: str) -> DataFrame:
    """Compute, per member and slice, the cumulative units and row count before it on each day."""
    order_cols = ["day", SLICE_COLUMN]
    offset = struct(
        "day",
        sum_before("units", [id_col], order_cols).alias("units"),
        sum_before("n_series", [id_col], order_cols).alias("rows"),
    )
    return (
        partitioned.summed_by(id_col, SLICE_COLUMN)
        .panel()
        .select(id_col, SLICE_COLUMN, offset.alias("opening"))
        .groupBy(id_col, SLICE_COLUMN)
        .agg(sort_array(collect_list("opening")).alias("openings"))
        .select(
            id_col,
            SLICE_COLUMN,
            col("openings.units").alias(f"units_{id_col}"),
            col("openings.rows").alias(f"rows_{id_col}"),
        )
    )
