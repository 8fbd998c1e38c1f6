"""Test that the salted join matches a plain join and that hot keys do not skew partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from aislecast.llm import components
from aislecast.llm.frames import map_batches
from aislecast.llm.hot_keys import salted_join

N_ROWS, N_TASKS = 30_000, 16


@pytest.fixture(scope="module")
def shuffling(spark):
    """A session that forces shuffle joins with a fixed partition count, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(N_TASKS))
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_hot_and_null_keys_across_partitions(shuffling, how):
    skewed_key = expr("CASE id % 3 WHEN 0 THEN 8 WHEN 1 THEN id END")
    skewed_df = shuffling.range(N_ROWS).withColumn("key", skewed_key)
    lookup_df = shuffling.range(0, N_ROWS, 2).selectExpr(
        "int(id) AS key", "-id AS value"
    )
    salted_df = salted_join(skewed_df, lookup_df, ["key"], "id", how)
    plain_df = skewed_df.join(lookup_df, "key", how)
    assert salted_df.toArrow().sort_by("id") == plain_df.toArrow().sort_by("id")

    def max_partition_size(df) -> int:
        return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]

    assert (
        max_partition_size(salted_df)
        < N_ROWS / 6
        < N_ROWS / 3
        <= max_partition_size(plain_df)
    )


def test_salting_is_skipped_for_uniform_keys_and_empty_input(shuffling):
    lookup_df = shuffling.range(N_ROWS)
    for df in (shuffling.range(N_ROWS), shuffling.range(0)):
        assert salted_join(df, lookup_df, ["id"], "id").sameSemantics(
            df.join(lookup_df, "id")
        )


def test_hub_node_with_max_id_shuffles_one_edge_per_partition(spark, monkeypatch):
    hub_id, hub_edge_counts = 5000, []

    def spy_map_batches(edges, *args):
        hub_edge_counts.append(edges.filter(col("node") == hub_id).count())
        return map_batches(edges, *args)

    monkeypatch.setattr(components, "map_batches", spy_map_batches)
    edges_df = spark.range(hub_id, numPartitions=4).withColumn("hub", lit(hub_id))
    roots_df = components.connected_components(edges_df)
    assert sorted(roots_df.collect()) == [(node, 0) for node in range(1, hub_id + 1)]
    assert max(hub_edge_counts[1:]) == 4
