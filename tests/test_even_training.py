"""Tests for load balancing across the tasks of a training pass."""

import numpy as np

from aislecast.models import training
from aislecast.models.blocks import Block
from aislecast.models.ensemble import Ensemble
from aislecast.models.settings import BoostingSettings
from aislecast.storage import ship_package


def test_partitions_are_balanced_by_row_and_model_count(spark):
    def make_block(segment: int, n_rows: int) -> Block:
        return Block(
            segment,
            np.zeros((1, n_rows), np.float32),
            np.ones(n_rows),
            np.zeros(n_rows),
        )

    ship_package(spark)
    n_cores = spark.sparkContext.defaultParallelism
    blocks_rdd = spark.sparkContext.parallelize(
        [make_block(0, 10), make_block(1, 2)] * 4 * n_cores, 3
    )
    n_rows = n_cores * training.EVEN_ROWS_PER_TASK
    ensemble = Ensemble(
        BoostingSettings(), ("x",), (np.zeros(0, np.float32),), n_rows, 1.0
    )
    partitions = (
        training._bin_blocks(blocks_rdd, [ensemble] * 3, [[0, 1, 2], [2]])
        .glom()
        .collect()
    )
    workloads = [
        sum(len(block.target) * len(block.scores) for block in partition)
        for partition in partitions
    ]
    assert workloads == [4 * (10 * 3 + 2)] * n_cores


def test_large_input_is_range_partitioned_into_blocks_by_random_draw(
    spark, monkeypatch
):
    def make_block(index: int) -> Block:
        target = np.arange(index * n_rows, (index + 1) * n_rows, dtype=np.float32)
        return Block(
            0, (target % 2)[None], target, np.float32(np.arange(n_rows) / n_rows)
        )

    ship_package(spark)
    monkeypatch.setattr(training, "EVEN_ROWS_PER_TASK", 50)
    monkeypatch.setattr(training, "WIDE_ROWS", 50)
    n_cores = spark.sparkContext.defaultParallelism
    n_rows = 20 * n_cores
    blocks_rdd = spark.sparkContext.parallelize([make_block(n) for n in range(5)], 3)
    ensemble = Ensemble(
        BoostingSettings(), ("x",), (np.zeros(1, np.float32),), 5 * n_rows, 1.0
    )
    monkeypatch.setattr(training, "_MIN_ROWS_PER_TASK", 1)
    partitions = training._bin_blocks(blocks_rdd, [ensemble], [[0]]).glom().collect()
    assert [[len(block.target) for block in partition] for partition in partitions] == [
        [50, 50]
    ] * n_cores
    merged_blocks = [block for partition in partitions for block in partition]
    assert (np.diff(np.concatenate([block.draw for block in merged_blocks])) >= 0).all()
    assert sorted(np.concatenate([block.target for block in merged_blocks])) == list(
        range(5 * n_rows)
    )
    assert all(
        (block.columns[0] == 1 + block.target % 2).all() for block in merged_blocks
    )
