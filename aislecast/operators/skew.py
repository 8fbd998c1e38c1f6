"""Joins and running totals that stay parallel under data skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, spark_partition_id, xxhash64

from aislecast.storage import checkpoint, materialize

SLICE_COLUMN = "slice"
_SALT_COLUMN = "_salt"

# Target number of rows for a single task to sort or hash.
ROWS_PER_TASK = 300_000


def estimate_partition_count(df: DataFrame, n_rows: int = 0) -> int:
    """Return a partition count for a shuffle that must not be coalesced, as its rows fan out later.

    The count is large enough to process ``n_rows`` rows with bounded memory per task.
    """
    spark = df.sparkSession
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    required_partitions = math.ceil(n_rows / ROWS_PER_TASK)
    return max(
        spark.sparkContext.defaultParallelism,
        int(shuffle_partitions),
        required_partitions,
    )


def fits_one_task(n_rows: int) -> bool:
    """Return whether ``n_rows`` rows fit in one task, so any partition coalescing is safe."""
    return n_rows <= ROWS_PER_TASK


def partition_by(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the approximate ``n_rows``.

    Spark sizes tasks by compressed bytes, which is a poor proxy for memory use on repetitive rows.
    """
    if fits_one_task(n_rows):
        return df.repartition(*keys)
    return df.repartition(estimate_partition_count(df, n_rows), *keys)


def hash_salt(df: DataFrame, column: str) -> Column:
    """Return a deterministic salt that distributes the values of ``column`` across all tasks."""
    return pmod(xxhash64(column), lit(estimate_partition_count(df)))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, splitting each key by ``salt``.

    A lookup row is replicated only for the salt values that occur with its key, so small keys add
    no overhead. ``how`` is ``"inner"`` or ``"left"``.
    """
    salted_df = df.withColumn(_SALT_COLUMN, salt)
    replicated_df = (
        salted_df.select(*keys, _SALT_COLUMN)
        .distinct()
        .join(lookup_df.hint("merge"), list(keys))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def range_partition(
    df: DataFrame, order_by: Sequence[Column | str], n_rows: int = 0
) -> DataFrame:
    """Range-partition evenly on ``order_by`` and add the partition ID as column ``slice``.

    Range bounds are sampled, so the result is checkpointed to give all readers the same partitions.
    """
    partitioned_df = df.repartitionByRange(
        estimate_partition_count(df, n_rows), *order_by
    )
    return checkpoint(partitioned_df.withColumn(SLICE_COLUMN, spark_partition_id()))


def sum_before(
    value: Column | str, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Return the sum over preceding rows in a group of bounded size; 0 for its first row."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_total``, the sums over a group's preceding and all rows.

    Groups may be any size: each range partition is summed independently, then offset by the totals
    of the preceding ones. ``keys`` must be non-null, and ``order_by`` must be unique within a group.
    """
    df = materialize(df, "unordered")
    n_rows = df.count()
    partitioned_df = range_partition(df, [*keys, *order_by], n_rows)
    subtotals_df = partitioned_df.groupBy(*keys, SLICE_COLUMN).agg(
        *[F.sum(value).alias(name) for name, value in values.items()]
    )
    offsets_df = subtotals_df.select(
        *keys,
        SLICE_COLUMN,
        *[
            sum_before(name, keys, [SLICE_COLUMN]).alias(f"{name}_before")
            for name in values
        ],
        *[
            F.sum(name).over(Window.partitionBy(*keys)).alias(f"{name}_total")
            for name in values
        ],
    )
    running_totals = {
        f"{name}_before": col(f"{name}_before")
        + sum_before(value, [*keys, SLICE_COLUMN], order_by)
        for name, value in values.items()
    }
    partitioned_df = partition_by(partitioned_df, n_rows, *keys, SLICE_COLUMN)
    return (
        partitioned_df.join(offsets_df, [*keys, SLICE_COLUMN])
        .withColumns(running_totals)
        .drop(SLICE_COLUMN)
    )
