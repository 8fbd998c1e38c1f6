"""Tests for joins and running totals on skewed data."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from aislecast.operators.skew import (
    hash_salt,
    range_partition,
    salted_join,
    with_running_totals,
)
from tests.support import assert_same_rows, to_pandas


@pytest.fixture(scope="module")
def lopsided(spark):
    skewed_key = when(col("id") % 4 > 0, 0).otherwise(col("id") % 50)
    return spark.range(4000).withColumns(
        {"group": skewed_key, "value": F.hash("id") % 5}
    )


def test_running_totals_match_pandas_cumsum(lopsided):
    totals_df = with_running_totals(
        lopsided, ["group"], [desc("value"), "id"], sum=col("value")
    )
    result = to_pandas(totals_df).sort_values(
        ["group", "value", "id"], ascending=[True, False, True]
    )
    grouped_values = result.groupby("group").value
    np.testing.assert_array_equal(
        result.sum_before, grouped_values.cumsum() - result.value
    )
    np.testing.assert_array_equal(result.sum_total, grouped_values.transform("sum"))


def test_range_partition_splits_hot_key_across_partitions(lopsided):
    partition_sizes = (
        to_pandas(range_partition(lopsided, ["group", "id"])).groupby("slice").size()
    )
    assert partition_sizes.max() < partition_sizes.sum() / 4


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, lopsided, how):
    lookup_df = spark.range(30).select(
        col("id").alias("group"), (col("id") * 2).alias("twice")
    )
    salted_df = salted_join(
        lopsided, lookup_df, ["group"], hash_salt(lopsided, "id"), how
    )
    assert_same_rows(salted_df, lopsided.join(lookup_df, "group", how))
