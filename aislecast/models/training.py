"""Distributed histogram-based gradient boosting for one or more models.

Rows are binned once and cached on the executors. In each pass, tasks sum gradients per leaf and
bin, Spark merges these histograms, and every pending tree grows by one level.

One pass per level per tree would require thousands of jobs, so training is pipelined: several
trees start in each pass, and each is fitted to the residuals of all preceding trees, including
unfinished ones. A tree's final pass refits its leaves. Training 500 trees of depth six therefore
takes at most 56 passes.

Blocks are stored in an RDD because each pass runs imperative code on the same cached NumPy arrays.
They are checkpointed to the shared folder, and sampling is hash-based, so recomputing lost
partitions is deterministic.
"""

import itertools
import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, xxhash64

from aislecast.functions.matrices import to_matrix
from aislecast.functions.text import quoted_name
from aislecast.models.binning import (
    ValueHistogram,
    bin_edges,
    quantize,
    merge_tallies,
    build_value_histogram,
    to_bins,
)
from aislecast.models.blocks import (
    BLOCK_ROWS,
    WIDE_ROWS,
    Block,
    Step,
    partition_statistics,
    regroup,
    merge_blocks,
)
from aislecast.models.ensemble import Ensemble
from aislecast.models.losses import Tweedie
from aislecast.models.trees import PendingTree, Tree
from aislecast.schema import SERIES_KEY
from aislecast.storage import configured, get_shared_folder, ship_package

# Maximum number of partial results merged per key at each node of the tree reduction.
FAN_IN = 32

# Cap the rows per task so that row counts remain exact in float32.
MAX_ROWS_PER_TASK = 1 << 23

# Below this many rows, a separate task is not worth the overhead.
_MIN_ROWS_PER_TASK = 1 << 15

# At or above this many rows per task, removing skew from every pass justifies one extra shuffle.
EVEN_ROWS_PER_TASK = 4 * BLOCK_ROWS

# Maximum sample-key buckets per block. Bucketing only applies if few segments share a wide block.
_MAX_SAMPLE_BUCKETS = 128
_MAX_BUCKETED_SEGMENTS = 3

# Finished trees are re-evaluated each pass until this many accumulate and cached scores are updated.
_TREES_PER_REFRESH = 40
_REFRESHES_PER_CHECKPOINT = 10

# Feature rows are fixed-width, so the row limit bounds batch size and Spark can skip per-row sizing.
_UNLIMITED_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", str(
    2**31 - 1
)

_INVALID_TARGET_MESSAGE = "the target must be a number of at least 0"


class _TrainingStats(NamedTuple):
    """Summary statistics of a model's training rows, computed in the first pass."""

    n_rows: int
    target_sum: float
    least_target: float
    tallies: list[ValueHistogram]


def build_feature_array(features: Sequence[str]) -> Column:
    """Return the feature columns as an array of doubles, in the given order."""
    return array(*[col(quoted_name(name)).cast("double") for name in features])


def row_sample_key(*key_columns: str) -> Column:
    """Hash a row's key columns to a deterministic pseudo-random number in [0, 1]."""
    return (xxhash64(*key_columns) / 2.0**64 + 0.5).cast("float")


def boost(
    df: DataFrame,
    target: str,
    segment: Column,
    ensembles: Sequence[Ensemble],
    learners: Sequence[Sequence[int]] | None = None,
) -> Iterator[list[Ensemble]]:
    """Train ``ensembles`` to completion, yielding them after initialization and after each pass.

    ``segment`` is each row's zero-based segment ID. ``learners`` maps each segment to the indices
    of the ensembles trained on it; by default, segment ``i`` trains ensemble ``i``. Each row is
    stored once, regardless of how many ensembles use it. All ensembles must have the same features
    and ``significant_bits``. A previously trained ensemble resumes from its last tree.
    """
    get_shared_folder(df.sparkSession)
    ship_package(df.sparkSession)
    if (
        len({(model.features, model.settings.significant_bits) for model in ensembles})
        > 1
    ):
        raise ValueError(
            "models that train together need the same features and significant_bits"
        )
    learners = learners or [[model_id] for model_id in range(len(ensembles))]
    blocks = _build_raw_blocks(df, ensembles[0], target, segment)
    try:
        ensembles = _initialize_ensembles(blocks, ensembles, learners)
        ensembles = [ensemble.harvested(ensemble.saplings) for ensemble in ensembles]
        yield ensembles
        blocks = _replace_cached(
            blocks, _bin_blocks(blocks, ensembles, learners), cut_lineage=True
        )
        n_applied = [len(ensemble.trees) for ensemble in ensembles]
        refresh_counter = itertools.count(1)
        while not all(ensemble.is_complete for ensemble in ensembles):
            unapplied_trees = [
                ensemble.trees[n:] for ensemble, n in zip(ensembles, n_applied)
            ]
            if max(map(len, unapplied_trees)) >= _TREES_PER_REFRESH:
                cut_lineage = next(refresh_counter) % _REFRESHES_PER_CHECKPOINT == 0
                blocks = _replace_cached(
                    blocks, _update_scores(blocks, unapplied_trees), cut_lineage
                )
                n_applied = [len(ensemble.trees) for ensemble in ensembles]
            else:
                ensembles = _run_pass(blocks, ensembles, unapplied_trees)
                yield ensembles
    finally:
        blocks.unpersist()


def boost_locally(
    columns: np.ndarray, target: np.ndarray, draw: np.ndarray, ensemble: Ensemble
) -> Ensemble:
    """Run the :func:`boost` algorithm in-process for a new model whose data fits in one task."""
    if not len(target):
        return ensemble
    values = quantize(columns, ensemble.settings.significant_bits)
    raw_block = Block(0, values, target.astype(np.float32), draw)
    if not (
        ensemble := _initialize_from_stats(ensemble, _compute_block_stats(raw_block))
    ):
        raise ValueError(_INVALID_TARGET_MESSAGE)
    binned = regroup([raw_block._replace(columns=to_bins(values, ensemble.edges))])
    blocks = [block._replace(scores={0: ensemble.base_score}) for block in binned]
    while not ensemble.is_complete:
        step, n_applied = _build_next_step(ensemble, ()), len(ensemble.trees)
        pending_trees = list(step.saplings)
        for (_, tree_index), sums in partition_statistics({0: step}, blocks):
            pending_trees[tree_index] = step.grow(tree_index, sums)
        ensemble = ensemble.harvested(pending_trees)
        blocks = [block.after([ensemble.trees[n_applied:]]) for block in blocks]
    return ensemble


def _build_raw_blocks(
    df: DataFrame, like: Ensemble, target: str, segment: Column
) -> RDD:
    """Pack rows with a non-null target into unbinned feature blocks, persisted to disk."""
    features = like.features
    bits = like.settings.significant_bits

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in regroup(
            block
            for batch in batches
            for block in _split_batch_into_blocks(batch, bits)
        ):
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    key_columns = (
        [SERIES_KEY, "date"]
        if {SERIES_KEY, "date"} <= set(df.columns)
        else [*features, target]
    )
    training_df = df.filter(col(target).isNotNull()).select(
        segment.cast("int").alias("segment"),
        build_feature_array(features).alias("features"),
        col(target).cast("float").alias("target"),
        row_sample_key(*key_columns).alias("draw"),
    )
    with configured(df.sparkSession, *_UNLIMITED_ARROW_BATCH_BYTES_CONF):
        pickled_rdd = training_df.mapInArrow(serialize_blocks, "block binary").rdd
    return pickled_rdd.map(lambda row: pickle.loads(row.block)).persist(
        StorageLevel.DISK_ONLY
    )


def _split_batch_into_blocks(
    batch: pa.RecordBatch, significant_bits: int
) -> Iterator[Block]:
    columns = quantize(to_matrix(batch["features"]).T, significant_bits)
    segments, target, sample_keys = (
        batch[name].to_numpy() for name in ("segment", "target", "draw")
    )
    for segment in np.unique(segments).tolist():
        indices = np.flatnonzero(segments == segment)
        yield Block(
            segment,
            columns.take(indices, axis=1),
            target[indices],
            sample_keys[indices],
        )


def _initialize_ensembles(
    blocks: RDD, ensembles: Sequence[Ensemble], learners: Sequence[Sequence[int]]
) -> list[Ensemble]:
    """Initialize each untrained ensemble's bin edges and mean target from its training rows."""

    def compute_partition_stats(
        partition: Iterable[Block],
    ) -> Iterable[tuple[int, _TrainingStats]]:
        acc = {}
        for block in partition:
            stats = _compute_block_stats(block)
            for model_id in learners[block.segment]:
                acc[model_id] = (
                    _merge_training_stats(acc[model_id], stats)
                    if model_id in acc
                    else stats
                )
        return acc.items()

    def initialize(model_id: int, stats: _TrainingStats) -> Ensemble | None:
        return _initialize_from_stats(ensembles[model_id], stats)

    initialized = _reduce_partials(
        blocks.mapPartitions(compute_partition_stats), _merge_training_stats, initialize
    )
    if None in initialized.values():
        raise ValueError(_INVALID_TARGET_MESSAGE)
    return [
        initialized.get(model_id, ensemble)
        for model_id, ensemble in enumerate(ensembles)
    ]


def _compute_block_stats(block: Block) -> _TrainingStats:
    target = block.target
    histograms = [build_value_histogram(values, target) for values in block.columns]
    return _TrainingStats(
        len(target), target.sum(dtype=float), target.min(), histograms
    )


def _initialize_from_stats(
    ensemble: Ensemble, stats: _TrainingStats
) -> Ensemble | None:
    if not stats.least_target >= 0:
        return None
    if ensemble.trees:
        return ensemble
    edges = tuple(
        bin_edges(histogram, ensemble.settings.max_bins) for histogram in stats.tallies
    )
    mean_target = float(stats.target_sum / stats.n_rows)
    return replace(ensemble, edges=edges, n_rows=stats.n_rows, mean_target=mean_target)


def _merge_training_stats(
    first: _TrainingStats, second: _TrainingStats
) -> _TrainingStats:
    return _TrainingStats(
        first.n_rows + second.n_rows,
        first.target_sum + second.target_sum,
        np.minimum(first.least_target, second.least_target),
        list(map(merge_tallies, first.tallies, second.tallies)),
    )


def _bin_blocks(
    blocks: RDD, ensembles: Sequence[Ensemble], learners: Sequence[Sequence[int]]
) -> RDD:
    """Bin and score the blocks, using no more partitions than needed to keep the cores busy.

    Each pass waits for its slowest task, so large inputs are rebalanced into evenly sized
    partitions that run in full task waves.
    """

    def bin_block(block: Block) -> Iterator[Block]:
        models_by_edges = defaultdict(list)
        for model_id in learners[block.segment]:
            models_by_edges[
                tuple(edges.tobytes() for edges in ensembles[model_id].edges)
            ].append(model_id)
        for model_ids in models_by_edges.values():
            bins = to_bins(block.columns, ensembles[model_ids[0]].edges)
            scores = {
                model_id: ensembles[model_id].base_score for model_id in model_ids
            }
            yield block._replace(columns=bins, scores=scores).after(trees)

    trees = [ensemble.trees for ensemble in ensembles]
    n_rows = sum(ensemble.n_rows for ensemble in ensembles)
    parallelism = min(
        blocks.context.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK + 1
    )
    n_tasks = parallelism * (n_rows // (parallelism * MAX_ROWS_PER_TASK) + 1)
    has_oversized_partitions = n_rows > blocks.getNumPartitions() * MAX_ROWS_PER_TASK
    if has_oversized_partitions or n_rows >= n_tasks * EVEN_ROWS_PER_TASK:
        all_tweedie = all(
            isinstance(model.settings.loss, Tweedie) for model in ensembles
        )
        allow_wide_blocks = all_tweedie and len(learners) <= _MAX_BUCKETED_SEGMENTS
        return _rebalance_blocks(
            blocks, bin_block, learners, n_tasks, allow_wide_blocks
        )
    return blocks.coalesce(n_tasks).mapPartitions(regroup).flatMap(bin_block)


def _rebalance_blocks(
    blocks: RDD,
    bin_block: Callable,
    learners: Sequence[Sequence[int]],
    n_tasks: int,
    allow_wide_blocks: bool,
) -> RDD:
    """Bin the blocks and repartition them evenly by workload (rows times models trained on them).

    Given enough rows, blocks are split into buckets by sample key and each bucket is merged into
    wide blocks. Nearly every bagging sample then includes either all of a block or none of it,
    which minimizes patching.
    """

    def measure_partition(partition: Iterable[Block]) -> list[tuple[int, int]]:
        sizes = [
            (len(block.target), len(learners[block.segment])) for block in partition
        ]
        return [(sum(n for n, _ in sizes), sum(n * n_models for n, n_models in sizes))]

    def key_by_work_offset(
        partition_id: int, partition: Iterable[Block]
    ) -> Iterator[tuple[int, Block]]:
        offset = partition_offsets[partition_id]
        for block in itertools.chain.from_iterable(map(bin_block, partition)):
            work = len(block.target) * len(block.scores)
            yield offset + work // 2, block
            offset += work

    def split_into_buckets(
        pair: tuple[int, Block],
    ) -> Iterator[tuple[tuple[int, int], Block]]:
        offset, block = pair
        for bucket, indices in enumerate(
            np.array_split(np.arange(len(block.target)), n_buckets)
        ):
            if len(indices):
                sort_key = bucket * total_work + offset
                yield (
                    sort_key * n_wide_blocks // (n_buckets * total_work),
                    sort_key,
                ), block.at(indices)

    def merge_into_wide_blocks(
        pairs: Iterable[tuple[tuple[int, int], Block]],
    ) -> Iterator[Block]:
        for _, group in itertools.groupby(pairs, lambda pair: pair[0][0]):
            yield from merge_blocks(block for _, block in group)

    row_counts, workloads = zip(*blocks.mapPartitions(measure_partition).collect())
    *partition_offsets, total_work = 0, *itertools.accumulate(workloads)
    keyed_blocks = blocks.mapPartitionsWithIndex(key_by_work_offset)
    if not allow_wide_blocks or sum(row_counts) < n_tasks * EVEN_ROWS_PER_TASK:
        return keyed_blocks.partitionBy(
            n_tasks, lambda offset: offset * n_tasks // total_work
        ).values()
    blocks_per_task = max(round(sum(row_counts) / (n_tasks * WIDE_ROWS)), 1)
    n_wide_blocks = n_tasks * blocks_per_task
    n_buckets = min(n_wide_blocks, _MAX_SAMPLE_BUCKETS)
    bucketed = keyed_blocks.flatMap(split_into_buckets)
    repartitioned = bucketed.repartitionAndSortWithinPartitions(
        n_tasks, lambda key: key[0] // blocks_per_task
    )
    return repartitioned.mapPartitions(merge_into_wide_blocks)


def _update_scores(blocks: RDD, trees: Sequence[Sequence[Tree]]) -> RDD:
    broadcast_trees = blocks.context.broadcast(trees)
    return blocks.map(lambda block: block.after(broadcast_trees.value))


def _replace_cached(old_rdd: RDD, new_rdd: RDD, cut_lineage: bool) -> RDD:
    """Persist and materialize ``new_rdd`` before unpersisting ``old_rdd``, which it depends on."""
    new_rdd.persist(StorageLevel.MEMORY_AND_DISK)
    if cut_lineage:
        new_rdd.checkpoint()
    new_rdd.count()
    old_rdd.unpersist()
    return new_rdd


def _build_next_step(ensemble: Ensemble, unapplied_trees: Sequence[Tree]) -> Step:
    bin_counts = np.array([len(edges) + 2 for edges in ensemble.edges])
    return Step(
        ensemble.settings, bin_counts, unapplied_trees, ensemble.planted().saplings
    )


def _run_pass(
    blocks: RDD,
    ensembles: Sequence[Ensemble],
    unapplied_trees: Sequence[Sequence[Tree]],
) -> list[Ensemble]:
    """Run one Spark job in which each incomplete ensemble starts new trees and grows pending ones."""
    steps = {
        model_id: _build_next_step(ensemble, unapplied_trees[model_id])
        for model_id, ensemble in enumerate(ensembles)
        if not ensemble.is_complete
    }

    def grow_tree(key: tuple[int, int], sums: np.ndarray) -> PendingTree:
        model_id, tree_index = key
        return steps[model_id].grow(tree_index, sums)

    partials = blocks.mapPartitions(partial(partition_statistics, steps))
    updated_trees = _reduce_partials(
        partials, partial(np.add, dtype=np.float64), grow_tree
    )
    updated_ensembles = list(ensembles)
    for model_id, step in steps.items():
        pending_trees = [
            updated_trees.get((model_id, i), tree)
            for i, tree in enumerate(step.saplings)
        ]
        updated_ensembles[model_id] = ensembles[model_id].harvested(pending_trees)
    return updated_ensembles


def _reduce_partials(partials: RDD, combine: Callable, finalize: Callable) -> dict:
    """Tree-reduce ``(key, value)`` partials by key and return ``{key: finalize(key, value)}``.

    Each partition must emit a key at most once. Values are combined, at most ``FAN_IN`` at a time,
    and finalized on the executors, so only the small results are collected to the driver.
    """

    def key_by_partition(partition_id: int, pairs: Iterable[tuple]) -> Iterator[tuple]:
        return (((key, partition_id), value) for key, value in pairs)

    def key_by_parent(pair: tuple) -> tuple:
        (key, branch), value = pair
        return (key, branch // FAN_IN), value

    def finalize_pair(pair: tuple) -> tuple:
        (key, _), value = pair
        return key, finalize(key, value)

    branches = partials.mapPartitionsWithIndex(key_by_partition)
    n_branches = partials.getNumPartitions()
    n_tasks = min(n_branches, partials.context.defaultParallelism)
    while n_branches > 1:
        n_branches = math.ceil(n_branches / FAN_IN)
        branches = branches.map(key_by_parent).reduceByKey(combine, n_tasks)
    return dict(branches.map(finalize_pair).collect())
