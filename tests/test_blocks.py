"""Tests for per-task histogram aggregation over blocks and the work it requires."""

import numpy as np
import pytest

from aislecast.models import blocks
from aislecast.models.losses import Tweedie
from aislecast.models.settings import BoostingSettings
from aislecast.models.trees import PendingTree, SplitMaskCache, TreeStage, Tree

STUMP = Tree.from_lists(
    [(0, 3, 1, 0.0, 0.0), (0, 0, 0, -0.1, 0.0), (0, 0, 0, 0.1, 0.0)]
)
STEP = blocks.Step(
    BoostingSettings(),
    np.array([8, 8]),
    [],
    [PendingTree(np.arange(2), 0.5, TreeStage.SPLITTING, STUMP)],
)


@pytest.fixture
def block() -> blocks.Block:
    rng = np.random.default_rng(0)
    n_rows = blocks.BLOCK_ROWS
    bins = rng.integers(0, 8, (2, n_rows), dtype=np.uint8)
    target, draw = np.float32([rng.poisson(2, n_rows), np.sort(rng.random(n_rows))])
    return blocks.Block(0, bins, target, draw, {0: 0.0})


def test_full_block_is_aggregated_in_small_chunks(block, monkeypatch):
    chunk_sizes = []
    original_derivatives = Tweedie.derivatives

    def spy_derivatives(loss, target, score):
        chunk_sizes.append(len(target))
        return original_derivatives(loss, target, score)

    monkeypatch.setattr(Tweedie, "derivatives", spy_derivatives)
    ((_, stats),) = blocks.partition_statistics({0: STEP}, [block])
    in_bag = (block.draw <= 0.3) | (block.draw > 0.5)
    assert (
        sum(chunk_sizes) == in_bag.sum() and max(chunk_sizes) <= blocks.BLOCK_ROWS // 4
    )
    bins = block.columns[:, in_bag]
    target = block.target[in_bag]
    for actual, weights in zip(stats, (1 - target, 0.9 + 0.1 * target, None)):
        histograms = [
            np.bincount(8 * (bins[0] > 3) + column, weights).reshape(2, 8)
            for column in bins
        ]
        np.testing.assert_allclose(actual, np.hstack(histograms), rtol=1e-6)


def test_out_of_bag_block_yields_zero_statistics(block):
    out_of_bag_block = block._replace(draw=np.full_like(block.draw, 0.4))
    ((_, stats),) = blocks.partition_statistics({0: STEP}, [out_of_bag_block])
    assert stats.shape == (3, 2, 16) and not stats.any()


def test_split_mask_is_computed_once_for_models_sharing_a_block(block, monkeypatch):
    ((_, single_model_stats),) = blocks.partition_statistics({0: STEP}, [block])
    cache_misses = []
    original_missing = SplitMaskCache.__missing__

    def spy_missing(cache, split):
        cache_misses.append(split)
        return original_missing(cache, split)

    monkeypatch.setattr(SplitMaskCache, "__missing__", spy_missing)
    shared_block = block._replace(scores=dict.fromkeys(range(6), 0.0))
    stats = dict(
        blocks.partition_statistics(dict.fromkeys(range(6), STEP), [shared_block])
    )
    assert cache_misses == [(0, 3, False)]
    np.testing.assert_array_equal(list(stats.values()), [single_model_stats] * 6)


def _run_training_passes(
    block: blocks.Block, settings: BoostingSettings, n_passes: int
) -> blocks.Step:
    """Return the step after training on every 64th row, starting three new trees per pass."""
    step = STEP._replace(settings=settings, saplings=[])
    sample_indices = np.arange(0, len(block.draw), 64)
    for n in range(n_passes + 1):
        pending_trees = list(step.saplings)
        for (_, position), stats in blocks.partition_statistics(
            {0: step}, [block.at(sample_indices)]
        ):
            pending_trees[position] = step.grow(position, stats)
        for k, features in enumerate([[0, 1], [1], [0]]):
            bag_start = (0.37 * (3 * n + k)) % 1
            pending_trees.append(
                PendingTree(
                    np.array(features), bag_start, TreeStage.SPLITTING, Tree.seedling()
                )
            )
        step = step._replace(saplings=pending_trees)
    return step


@pytest.fixture
def wide() -> blocks.Block:
    rng = np.random.default_rng(0)
    n_rows = 2 * blocks.BLOCK_ROWS
    bins = rng.integers(0, 8, (2, n_rows), dtype=np.uint8)
    target = rng.poisson(0.2 + 0.1 * bins[0] * bins[1])
    draw = 0.3 + 0.1 * np.sort(rng.random(n_rows))
    score = rng.normal(0, 0.3, n_rows)
    return blocks.Block(
        0, bins, np.float32(target), np.float32(draw), {0: np.float32(score)}
    )


def _compute_sums_and_count_scans(step, block, monkeypatch) -> tuple[dict, int]:
    scans, original_histogram = [], blocks._histogram
    with monkeypatch.context() as patch:
        patch.setattr(
            blocks,
            "_histogram",
            lambda *args: scans.append(1) or original_histogram(*args),
        )
        stats = dict(blocks.partition_statistics({0: step}, [block]))
    return {
        key: tree_stats for key, tree_stats in stats.items() if tree_stats[2].any()
    }, len(scans)


@pytest.mark.parametrize(("power", "max_depth"), [(1.0, 2), (1.1, 3), (1.5, None)])
def test_trees_share_histogram_scans_on_large_block(
    wide, monkeypatch, power, max_depth
):
    settings = BoostingSettings(
        Tweedie(power), max_depth=max_depth, min_rows_per_leaf=5
    )
    step = _run_training_passes(wide, settings, 8)
    shared_stats, n_shared_scans = _compute_sums_and_count_scans(
        step, wide, monkeypatch
    )
    monkeypatch.setattr(blocks, "_MIN_OVERLAY_ROWS", len(wide.draw) + 1)
    per_tree_stats, n_per_tree_scans = _compute_sums_and_count_scans(
        step, wide, monkeypatch
    )
    assert (
        3 * n_shared_scans <= n_per_tree_scans
        and shared_stats.keys() == per_tree_stats.keys()
    )
    for key, expected in per_tree_stats.items():
        np.testing.assert_array_equal(shared_stats[key][2], expected[2])
        assert (np.abs(shared_stats[key] - expected) <= 1e-5 * expected[2]).all()


def test_very_low_scores_fall_back_to_per_tree_scans(wide, monkeypatch):
    step = _run_training_passes(wide, BoostingSettings(), 1)
    wide.scores[0][0] = -50
    assert _compute_sums_and_count_scans(step, wide, monkeypatch)[1] == sum(
        pending_tree.stage == TreeStage.SPLITTING for pending_tree in step.saplings
    )
