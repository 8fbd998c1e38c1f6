"""Tests for leaf assignment in trees of unbounded depth."""

import tracemalloc

import numpy as np

from aislecast.models.trees import SplitMaskCache, Tree


def test_deep_tree_leaf_assignment_uses_bounded_memory():
    nodes = [(0, 0, 1, 0.0, 0.0)]
    for level in range(1, 63):
        nodes += [
            (0, 0, 0, level - 1, 0.0),
            (0, level, (2 * level + 1) * (level < 62), level, 0.0),
        ]
    tree = Tree.from_lists(nodes)
    mask_cache = SplitMaskCache(
        np.random.default_rng(0).integers(0, 63, (1, 1 << 18), dtype=np.uint8)
    )
    np.testing.assert_array_equal(tree.predict(mask_cache), mask_cache.bins[0])
    tracemalloc.start()
    try:
        tree.leaf_of(mask_cache)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert tree.depth == 62 and peak_bytes < 5 * mask_cache.bins.size
