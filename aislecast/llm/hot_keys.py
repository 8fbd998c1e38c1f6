"""A salted lookup join for skewed join keys, such as a heavily duplicated text.

Keys are hashed into a bounded number of buckets, and the rows per bucket are counted. Rows in a hot
bucket are spread over a proportional number of salts, and only its lookup rows are replicated.
Spark's built-in skew handling is not enough: it skips joins whose other side is an aggregate on the
same key, and it detects skew from bytes read, not from the width of the output rows.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from aislecast.functions.arrays import array_literal
from aislecast.operators.skew import estimate_partition_count

# Rows are divided into equal splits. Hash buckets (cells) far outnumber splits, so few are hot.
_SPLITS_PER_TASK = 4
_MAX_SPLITS = 4096
_CELLS_PER_SPLIT = 16
_MIN_ROWS_PER_SPLIT = 64
_SALT_COLUMN = "_salt"


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
    uses: DataFrame | None = None,
) -> DataFrame:
    """Compute ``df.join(lookup, on, how)``, salting hot keys with a hash of ``salt_by``.

    ``how`` must be ``"inner"`` or ``"left"``. The join keys are read twice, so ``df`` should be
    materialized. Otherwise, pass ``uses``, a DataFrame of some ``on`` columns with the same skew.
    """
    uses = df.select(*on) if uses is None else uses
    n_salts = _salt_count(uses)
    if n_salts is None:
        return df.join(lookup, list(on), how)
    salted = df.withColumn(_SALT_COLUMN, pmod(xxhash64(salt_by), n_salts).cast("int"))
    replicated = lookup.withColumn(_SALT_COLUMN, explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [*on, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def _salt_count(uses: DataFrame) -> Column | None:
    """Return the salt count for each row's hash bucket, or ``None`` if no key needs salting."""
    n_splits = min(_SPLITS_PER_TASK * estimate_partition_count(uses), _MAX_SPLITS)
    bucket_sizes = np.zeros(_CELLS_PER_SPLIT * n_splits, np.int64)
    join_keys = [col(field.name).cast(field.dataType) for field in uses.schema]
    bucket = pmod(xxhash64(*join_keys), lit(len(bucket_sizes))).cast("int")
    bucket_ids, counts = uses.groupBy(bucket).count().toArrow().columns
    bucket_sizes[bucket_ids.to_numpy()] = counts.to_numpy()
    rows_per_split = max(bucket_sizes.sum() // n_splits, _MIN_ROWS_PER_SPLIT)
    if bucket_sizes.max() <= rows_per_split:
        return None
    return array_literal(
        np.maximum(-(-bucket_sizes // rows_per_split), 1).tolist(), "int"
    )[bucket]
