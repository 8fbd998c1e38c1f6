"""Bootstrap confidence intervals for the difference in accuracy between forecast runs."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    get,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    xxhash64,
    zip_with,
)

from aislecast.functions.arrays import elementwise_sum, elementwise_units
from aislecast.functions.hashing import GOLDEN_GAMMA, mix64
from aislecast.functions.matrices import list_parent_indices, to_lists
from aislecast.schema import RUN_KEY, SERIES_KEY
from aislecast.storage import ship_package

# CDF of the Poisson(1) distribution at 0, 1, 2, ...
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(18)])

_SERIES_PER_BLOCK = 512
_SUMS_SCHEMA = (
    "run_a string, run_b string, weights array<double>, differences array<double>"
)


def compare_runs(
    scores: DataFrame, n_resamples: int = 2000, confidence: float = 0.95, seed: int = 42
) -> DataFrame:
    """Compute the mean ``rmsse`` difference and its confidence interval for each pair of runs.

    Runs are compared on their shared series using the Poisson bootstrap: in each resample, a series
    gets a Poisson(1) weight determined by its key and the seed. Tasks can therefore resample their
    own series and shuffle only one weighted sum per resample. Resample 0 gives every series a
    weight of 1, which yields the exact mean.
    """
    ship_package(scores.sparkSession)

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _SERIES_PER_BLOCK):
                yield from _compute_bootstrap_sums(
                    batch.slice(start, _SERIES_PER_BLOCK), n_resamples
                )

    sums_df = (
        scores.filter(col("rmsse").isNotNull())
        .groupBy(SERIES_KEY)
        .agg(collect_list(struct(RUN_KEY, "rmsse")).alias("scores"))
        .select(xxhash64(lit(seed), SERIES_KEY).alias("draw"), "scores")
        .mapInArrow(resample, _SUMS_SCHEMA)
        .groupBy("run_a", "run_b")
        .agg(
            elementwise_units(col("weights")).alias("weights"),
            elementwise_sum(col("differences")).alias("differences"),
        )
    )
    means = zip_with("differences", "weights", try_divide)
    observed_mean = col("mean_difference")
    sorted_means = col("ordered")

    def quantile(probability: float) -> Column:
        return get(
            sorted_means, F.round(probability * (size(sorted_means) - 1)).cast("int")
        )

    tail = (1 - confidence) / 2
    return (
        sums_df.select(
            "run_a",
            "run_b",
            col("weights")[0].cast("long").alias("n_series"),
            means[0].alias("mean_difference"),
            sort_array(array_compact(F.slice(means, 2, n_resamples))).alias("ordered"),
        )
        .filter(col("n_series") >= 2)
        .withColumns(
            {
                "lower": least(quantile(tail), observed_mean),
                "upper": greatest(quantile(1 - tail), observed_mean),
            }
        )
        .drop("ordered")
    )


def _compute_bootstrap_sums(
    block: pa.RecordBatch, n_resamples: int
) -> Iterator[pa.RecordBatch]:
    """Yield sums of weights and weighted differences per run pair and resample for one block."""
    entries = block["scores"].flatten()
    runs, run_indices = np.unique(
        entries.field(RUN_KEY).to_numpy(zero_copy_only=False), return_inverse=True
    )
    scores = np.full((len(runs), len(block)), np.nan)
    scores[run_indices, list_parent_indices(block["scores"])] = entries.field("rmsse")

    series_seeds = block["draw"].to_numpy().view(np.uint64)[:, None]
    uniform = (
        mix64(series_seeds + np.arange(n_resamples + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        / 2.0**64
    )
    weights = np.searchsorted(_POISSON_CDF, uniform).astype(float)
    weights[:, 0] = 1

    for i, run in enumerate(runs[:-1]):
        differences = scores[i] - scores[i + 1 :]
        columns = {
            "run_a": [run] * len(differences),
            "run_b": runs[i + 1 :],
            "weights": to_lists(~np.isnan(differences) @ weights),
            "differences": to_lists(np.nan_to_num(differences) @ weights),
        }
        yield pa.record_batch(columns)
