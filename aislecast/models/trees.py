"""Regression trees over binned features, grown level by level from aggregated statistics.

Statistics are arrays whose first axis holds the gradient sum, Hessian sum and row count.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import cached_property
from typing import NamedTuple

import numpy as np

from aislecast.models.settings import BoostingSettings

# Bins 1 through ``threshold`` go to node ``left``, and higher bins to ``left + 1``. Bin 0 holds
# missing values and goes left unless ``null_right`` is set. Leaves have ``left == 0``.
NODE_DTYPE = np.dtype(
    [
        ("feature", "i2"),
        ("threshold", "u1"),
        ("left", "i4"),
        ("value", "f8"),
        ("gain", "f8"),
        ("null_right", "?"),
    ]
)

_MIN_HESSIAN = 1e-3

# Relative gains this small are indistinguishable from float32 rounding error.
_GAIN_TOLERANCE = 1e-6

# (feature, threshold, null_right)
SplitCondition = tuple[int, int, bool]


class SplitMaskCache(dict[SplitCondition, np.ndarray]):
    """Cache of packed bitmasks of the rows each split condition sends right, shared across trees."""

    def __init__(self, bins: np.ndarray):
        super().__init__()
        self.bins = bins

    def __missing__(self, condition: SplitCondition) -> np.ndarray:
        feature, threshold, null_right = condition
        column = self.bins[feature]
        is_right = (
            column - np.uint8(1) >= threshold if null_right else column > threshold
        )
        return self.setdefault(condition, np.packbits(is_right))


@dataclass(frozen=True, eq=False)
class Tree:
    """A regression tree stored as an array of nodes in creation order, starting with the root."""

    nodes: np.ndarray

    @classmethod
    def seedling(cls) -> Tree:
        """Create a single-leaf tree that predicts zero."""
        return cls(np.zeros(1, dtype=NODE_DTYPE))

    @classmethod
    def from_lists(cls, nodes: Sequence[Sequence]) -> Tree:
        """Build a tree from ``nodes.tolist()`` output. ``null_right`` defaults to False if absent."""
        return cls(
            np.array(
                [(*node, False)[: len(NODE_DTYPE)] for node in nodes], dtype=NODE_DTYPE
            )
        )

    @property
    def leaves(self) -> np.ndarray:
        """Node indices of the leaves. A leaf's ID is its position in this array."""
        return np.flatnonzero(self.nodes["left"] == 0)

    @property
    def leaf_values(self) -> np.ndarray:
        """Each leaf's contribution to the score."""
        return self.nodes["value"][self.leaves]

    @property
    def paths(self) -> list[str]:
        """The path from the root to each node, as a string of "L" and "R" steps."""
        paths = [""] * len(self.nodes)
        for node, left in enumerate(self.nodes["left"].tolist()):
            if left:
                paths[left : left + 2] = paths[node] + "L", paths[node] + "R"
        return paths

    @property
    def depth(self) -> int:
        """The number of splits on the longest path."""
        return max(map(len, self.paths))

    @cached_property
    def _splits(self) -> frozenset[int]:
        """Indices of the internal nodes, the only nodes that need a row mask during traversal."""
        return frozenset(np.flatnonzero(self.nodes["left"]).tolist())

    @cached_property
    def _route(self) -> tuple[int, list[tuple[int, int, SplitCondition, list[int]]]]:
        """The leftmost leaf ID, and ``(node, left child, condition, flipped bits)`` for each split.

        Each row tracks the ID of the leftmost leaf under its current node, so the ID only changes
        when the row goes right.
        """
        leftmost = dict(zip(self.leaves.tolist(), itertools.count()))
        splits = []
        bottom_up_nodes = reversed(list(enumerate(self.nodes.tolist())))
        for node, (feature, threshold, left, _, _, null_right) in bottom_up_nodes:
            if left:
                leftmost[node] = leftmost[left]
                xor_mask = leftmost[left] ^ leftmost[left + 1]
                flipped_bits = [
                    bit for bit in range(xor_mask.bit_length()) if xor_mask >> bit & 1
                ]
                splits.append(
                    (node, left, (feature, threshold, null_right), flipped_bits)
                )
        return leftmost[0], splits[::-1]

    def leaf_of(self, bins: np.ndarray | SplitMaskCache) -> np.ndarray:
        """Return each row's leaf ID, using bitmask operations instead of per-row traversal."""
        split_masks = bins if isinstance(bins, SplitMaskCache) else SplitMaskCache(bins)
        leftmost, splits = self._route
        node_masks, bit_planes = {}, {}
        for node, left, condition, flipped_bits in splits:
            node_mask = node_masks.pop(node, np.uint8(255))
            right_mask = node_mask & split_masks[condition]
            if left in self._splits:
                node_masks[left] = node_mask ^ right_mask
            if left + 1 in self._splits:
                node_masks[left + 1] = right_mask
            for bit in flipped_bits:
                bit_planes[bit] = (
                    bit_planes[bit] ^ right_mask if bit in bit_planes else right_mask
                )
        leaf_ids = np.zeros(
            split_masks.bins.shape[1], dtype=np.min_scalar_type(len(splits))
        )
        for bit in reversed(range(len(bit_planes))):
            leaf_ids += leaf_ids
            leaf_ids += np.unpackbits(bit_planes[bit], count=len(leaf_ids))
        return leaf_ids ^ leftmost

    def predict(self, bins: np.ndarray | SplitMaskCache) -> np.ndarray:
        """Return the tree's contribution to each row's score."""
        return self.leaf_values.take(self.leaf_of(bins), mode="clip")

    def path_effects(self, n_features: int) -> np.ndarray:
        """Return each feature's contribution to each leaf value, relative to the root value."""
        values = self.nodes["value"]
        contributions = np.zeros((len(self.nodes), n_features))
        for node, (feature, _, left, value, *_) in enumerate(self.nodes.tolist()):
            if left:
                contributions[left : left + 2] = contributions[node]
                contributions[left : left + 2, feature] += (
                    values[left : left + 2] - value
                )
        return contributions[self.leaves]

    def split(
        self,
        histogram: np.ndarray,
        features: np.ndarray,
        bin_counts: np.ndarray,
        settings: BoostingSettings,
    ) -> Tree:
        """Apply each leaf's best split, in descending order of gain, up to ``max_leaves``.

        ``histogram`` holds statistics per leaf and bin, with the bins of ``features`` concatenated.
        For features with missing values, each threshold is evaluated with nulls on either side.
        Leaf values are provisional and move only halfway to their Newton step: concurrently grown
        trees all see the same residual, so full steps would overshoot.
        """
        stops = np.cumsum(bin_counts)
        starts = stops - bin_counts
        cumulative = np.cumsum(histogram, axis=2, dtype=np.float64)
        leaf_sums = cumulative[:, :, stops[:1] - 1]
        left_sums = cumulative - np.repeat(
            (cumulative - histogram)[:, :, starts], bin_counts, axis=2
        )
        right_sums = (
            np.repeat(cumulative[:, :, stops - 1], bin_counts, axis=2) - cumulative
        )
        bin_to_feature = np.repeat(np.arange(len(features)), bin_counts)
        nullable_bins = np.flatnonzero(
            histogram[2][:, starts].any(axis=0)[bin_to_feature]
        )
        null_sums = histogram[:, :, starts[bin_to_feature[nullable_bins]]]
        left_sums = np.concatenate(
            [left_sums, left_sums[:, :, nullable_bins] - null_sums], axis=2
        )
        right_sums = np.concatenate(
            [right_sums, right_sums[:, :, nullable_bins] + null_sums], axis=2
        )
        parent_scores = _structure_score(leaf_sums, settings)
        gains = (
            _structure_score(left_sums, settings)
            + _structure_score(right_sums, settings)
            - parent_scores
        )
        gains[np.minimum(left_sums[2], right_sums[2]) < settings.min_rows_per_leaf] = 0
        gains[np.minimum(left_sums[1], right_sums[1]) < _MIN_HESSIAN] = 0

        best_gains = gains.max(axis=1)
        leaf_ids = np.argsort(-best_gains, kind="stable")[
            : settings.max_leaves - len(best_gains)
        ]
        leaf_ids = leaf_ids[
            best_gains[leaf_ids] > _GAIN_TOLERANCE * (1 + parent_scores[leaf_ids, 0])
        ]
        best_splits = gains[leaf_ids].argmax(axis=1)
        threshold_bins = np.append(np.arange(stops[-1]), nullable_bins)[best_splits]
        feature_indices = bin_to_feature[threshold_bins]

        nodes = np.concatenate(
            [self.nodes, np.zeros(2 * len(leaf_ids), dtype=NODE_DTYPE)]
        )
        parents = self.leaves[leaf_ids]
        nodes["feature"][parents] = features[feature_indices]
        nodes["threshold"][parents] = threshold_bins - starts[feature_indices]
        nodes["null_right"][parents] = best_splits >= stops[-1]
        nodes["left"][parents] = len(self.nodes) + 2 * np.arange(len(leaf_ids))
        child_sums = np.stack(
            [left_sums[:, leaf_ids, best_splits], right_sums[:, leaf_ids, best_splits]],
            axis=2,
        )
        values = nodes["value"]
        values[len(self.nodes) :] = (
            np.ravel(values[parents, None] + _newton_step(child_sums, settings)) / 2
        )
        values[self.leaves] = (
            self.leaf_values + _newton_step(leaf_sums[:, :, 0], settings)
        ) / 2
        return Tree(nodes)

    def refit(self, leaf_sums: np.ndarray, settings: BoostingSettings) -> Tree:
        """Refit leaf values to their Newton step, scaled by the learning rate.

        Each internal node gets its split gain and the row-weighted mean of its leaf values.
        """
        nodes = self.nodes.copy()
        values = _newton_step(leaf_sums, settings)
        sums = np.zeros((4, len(nodes)))
        sums[:, self.leaves] = [*leaf_sums, values * leaf_sums[2]]
        parents = np.flatnonzero(nodes["left"])
        left_children = nodes["left"][parents]
        for parent, left in zip(parents[::-1].tolist(), left_children[::-1].tolist()):
            sums[:, parent] = sums[:, left] + sums[:, left + 1]
        scores = _structure_score(sums, settings)
        nodes["value"] = sums[3] / np.maximum(sums[2], 1)
        gains = scores[left_children] + scores[left_children + 1] - scores[parents]
        nodes["gain"][parents] = np.maximum(gains, 0)
        return Tree(nodes)


class TreeStage(IntEnum):
    """A tree's training stage: finding splits, fitting final leaf values, or complete."""

    SPLITTING = 0
    CLOSING = 1
    GROWN = 2


class PendingTree(NamedTuple):
    """A tree not yet added to its ensemble, with its sampled features and bagging offset."""

    features: np.ndarray
    bag_start: float
    stage: TreeStage
    tree: Tree


def sample_features_and_bag(
    tree_index: int, n_features: int, settings: BoostingSettings
) -> tuple[np.ndarray, float]:
    """Sample a tree's features and bagging offset deterministically from the seed and tree index."""
    rng = np.random.default_rng([settings.seed, tree_index])
    n_sampled = max(round(settings.feature_fraction * n_features), 1)
    return np.sort(rng.choice(n_features, n_sampled, replace=False)), rng.random()


def _newton_step(sums: np.ndarray, settings: BoostingSettings) -> np.ndarray:
    """Return the clipped Newton step for a group of rows, scaled by the learning rate."""
    max_step = settings.loss.max_step
    step = -sums[0] / np.maximum(sums[1] + settings.leaf_penalty, _MIN_HESSIAN)
    return settings.learning_rate * np.clip(step, -max_step, max_step)


def _structure_score(sums: np.ndarray, settings: BoostingSettings) -> np.ndarray:
    """Return twice the second-order loss reduction from a Newton step on a group of rows."""
    return sums[0] ** 2 / np.maximum(sums[1] + settings.leaf_penalty, _MIN_HESSIAN)
