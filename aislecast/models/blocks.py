"""Executor-side training: store rows as columnar blocks and aggregate gradient statistics."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Generator, Iterable, Iterator, Mapping, Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np

from aislecast.models.losses import Derivatives, Tweedie
from aislecast.models.settings import BoostingSettings
from aislecast.models.trees import PendingTree, SplitMaskCache, TreeStage, Tree

# Blocks are large enough for features to share joint histograms; each task buffers a few blocks.
BLOCK_ROWS = 1 << 17
_BUFFER_ROWS = 8 * BLOCK_ROWS

# Large tables use larger blocks, each covering a narrow range of ``draw`` values. At a quarter of
# this size or more, a block has enough rows per overlay region for trees to share histograms.
WIDE_ROWS = 8 * BLOCK_ROWS
_MIN_OVERLAY_ROWS = WIDE_ROWS // 4
_ROWS_PER_SPLIT_REGION = 2048
_ROWS_PER_FINAL_REGION = 128

# Each tree processes a block in chunks that fit in the CPU cache.
_CHUNK_ROWS = 1 << 15

# Features share a joint histogram as long as it has at least this many rows per cell and fits in cache.
_ROWS_PER_JOINT_CELL = 6
_MAX_JOINT_CELLS = (1 << 16) - 1


class Block(NamedTuple):
    """Rows of one segment, sorted by ``draw``, a fixed per-row random number in [0, 1].

    ``columns`` has one row per feature, holding raw values before binning and bin indices after.
    Models that bin a segment identically share its blocks; only ``scores`` is stored per model.
    """

    segment: int
    columns: np.ndarray
    target: np.ndarray
    draw: np.ndarray
    scores: Mapping[int, np.ndarray | float] = {}

    def score_after(
        self, model: int, trees: Iterable[Tree], masks: SplitMaskCache
    ) -> np.ndarray:
        """Return a model's scores after applying ``trees``. ``masks`` must be for this block."""
        score = np.full(len(self.target), self.scores[model], dtype=np.float32)
        for tree in trees:
            score += tree.predict(masks)
        return score

    def after(self, trees: Sequence[Iterable[Tree]]) -> Block:
        """Return a copy of the block with each model's ``trees`` applied to its scores."""
        masks = SplitMaskCache(self.columns)
        return self._replace(
            scores={i: self.score_after(i, trees[i], masks) for i in self.scores}
        )

    def at(self, indices: np.ndarray) -> Block:
        """Select the rows at ``indices`` from a binned block."""
        scores = {model: score[indices] for model, score in self.scores.items()}
        columns = self.columns.take(indices, axis=1)
        return Block(
            self.segment, columns, self.target[indices], self.draw[indices], scores
        )

    def bag(self, start: float, fraction: float) -> Bag:
        """Sample the rows whose ``draw`` is within ``fraction`` after ``start``, wrapping at 1."""
        limits = np.float32([start + (fraction - 1), start, start + fraction])
        return Bag(*np.searchsorted(self.draw, limits, side="right").tolist())


class Bag(NamedTuple):
    """A bagging sample of a block: the row ranges ``[0, wrapped)`` and ``[first, last)``."""

    wrapped: int
    first: int
    last: int

    @property
    def is_empty(self) -> bool:
        """Whether the bag contains no rows."""
        return not self.wrapped and self.first == self.last

    def of(self, values: np.ndarray) -> np.ndarray:
        """Select the values of the in-bag rows."""
        return np.concatenate([values[: self.wrapped], values[self.first : self.last]])

    def pieces(self) -> list[slice]:
        """Split the in-bag rows into one or more cache-sized slices."""
        return [
            *_chunk_slices(0, self.wrapped),
            *_chunk_slices(self.first, self.last),
        ] or [slice(0)]


class TreeOverlay(NamedTuple):
    """The intersection of the leaf assignments of consecutive trees.

    A region is a set of rows with the same leaf and bag membership in every tree. ``patch_of_row``
    maps each row to its region. ``leaves`` holds the leaf index per tree and region, offset by the
    tree's leaf count for out-of-bag regions.
    """

    patch_of_row: np.ndarray
    leaves: np.ndarray

    @classmethod
    def of(cls, leaf_ids: np.ndarray, n_leaves: int, bag: Bag) -> TreeOverlay:
        """Build the overlay for a single tree."""
        region_ids = leaf_ids.astype(np.min_scalar_type(2 * n_leaves))
        region_ids[bag.wrapped : bag.first] += n_leaves
        region_ids[bag.last :] += n_leaves
        return cls(region_ids, np.arange(2 * n_leaves)[None])

    def joined(self, other: TreeOverlay, max_regions: int) -> TreeOverlay | None:
        """Combine two overlays, or return None if the result would exceed ``max_regions``."""
        width = other.leaves.shape[1]
        is_used = np.zeros(self.leaves.shape[1] * width, bool)
        pairs = self.patch_of_row.astype(np.min_scalar_type(len(is_used)))
        pairs *= width
        pairs += other.patch_of_row
        for chunk in _chunk_slices(0, len(pairs)):
            is_used[pairs[chunk].astype(np.intp)] = True
        used = np.flatnonzero(is_used)
        if len(used) > max_regions:
            return None
        new_ids = np.zeros(len(is_used), np.min_scalar_type(len(used)))
        new_ids[used] = np.arange(len(used))
        regions = [
            new_ids.take(pairs[chunk], mode="clip")
            for chunk in _chunk_slices(0, len(pairs))
        ]
        leaves = self.leaves[:, used // width], other.leaves[:, used % width]
        return TreeOverlay(np.concatenate(regions), np.vstack(leaves))


class Step(NamedTuple):
    """One model's work in a pass: finished trees not yet in the scores, then pending trees."""

    settings: BoostingSettings
    bin_counts: np.ndarray
    unapplied: Sequence[Tree]
    saplings: Sequence[PendingTree]

    def statistics(
        self, block: Block, model: int, masks: SplitMaskCache, bins: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each unfinished tree's in-bag statistics, using the scores of all earlier trees.

        ``masks`` and the uint16 ``bins`` are computed per block and shared by all its models.
        """
        score = block.score_after(model, self.unapplied, masks)
        for positions, region_ids, leaves in self._overlays(block, masks, score):
            if len(positions) > 1:
                overlay = TreeOverlay(region_ids, leaves)
                deltas = yield from self._sums_together(
                    positions, overlay, block, bins, score
                )
            else:
                deltas = yield from self._sums_alone(
                    *positions, region_ids, block, bins, score
                )
            if (deltas := deltas.astype(np.float32)).any():
                for chunk in _chunk_slices(0, len(score)):
                    score[chunk] += deltas.take(region_ids[chunk], mode="clip")

    def grow(self, position: int, sums: np.ndarray) -> PendingTree:
        """Grow a pending tree by one level, or finalize its leaf values once splitting is done."""
        pending = self.saplings[position]
        settings = self.settings
        if pending.stage == TreeStage.CLOSING:
            return pending._replace(
                stage=TreeStage.GROWN, tree=pending.tree.refit(sums, settings)
            )
        bin_counts = self.bin_counts[pending.features]
        tree = pending.tree.split(sums, pending.features, bin_counts, settings)
        has_stopped = len(tree.leaves) in (
            len(pending.tree.leaves),
            settings.max_leaves,
        )
        is_done = has_stopped or tree.depth == settings.max_depth
        return pending._replace(
            stage=TreeStage.CLOSING if is_done else TreeStage.SPLITTING, tree=tree
        )

    def _overlays(
        self, block: Block, masks: SplitMaskCache, score: np.ndarray
    ) -> Iterator[tuple[list[int], np.ndarray, np.ndarray | None]]:
        """Yield groups of consecutive tree positions with their overlay (leaf ids for one tree)."""
        loss, n_rows = self.settings.loss, len(score)
        trees = [pending.tree for pending in self.saplings]
        min_deltas = (tree.leaf_values.min(initial=0) for tree in trees)
        use_overlays = n_rows >= _MIN_OVERLAY_ROWS and isinstance(loss, Tweedie)
        if not (
            trees and use_overlays and loss.has_terms_at(score.min() + sum(min_deltas))
        ):
            yield from (
                ([i], tree.leaf_of(masks), None) for i, tree in enumerate(trees)
            )
            return
        group = None
        overlay = None
        group_is_splitting = False
        for position, pending in enumerate(self.saplings):
            leaf_ids = pending.tree.leaf_of(masks)
            bag = block.bag(pending.bag_start, self.settings.row_fraction)
            tree_overlay = TreeOverlay.of(leaf_ids, len(pending.tree.leaves), bag)
            is_splitting = pending.stage == TreeStage.SPLITTING and not bag.is_empty
            group_is_splitting |= is_splitting
            min_rows = (
                _ROWS_PER_SPLIT_REGION if group_is_splitting else _ROWS_PER_FINAL_REGION
            )
            if overlay := overlay and overlay.joined(tree_overlay, n_rows // min_rows):
                group = [*group[0], position], *overlay
                continue
            if group:
                yield group
            group = ([position], leaf_ids, None)
            overlay = tree_overlay
            group_is_splitting = is_splitting
        yield group

    def _sums_alone(
        self,
        position: int,
        leaf_ids: np.ndarray,
        block: Block,
        bins: np.ndarray,
        score: np.ndarray,
    ) -> Generator[tuple[int, np.ndarray], None, np.ndarray]:
        """Yield the statistics of one pending tree and return the score delta for each leaf."""
        pending = self.saplings[position]
        values = pending.tree.leaf_values
        if pending.stage != TreeStage.GROWN:
            bag = block.bag(pending.bag_start, self.settings.row_fraction)
            features = pending.features if pending.stage == TreeStage.SPLITTING else ()
            yield position, self._sums(
                leaf_ids, len(values), features, bag, block, bins, score
            )
        return values

    def _sums_together(
        self,
        positions: Sequence[int],
        overlay: TreeOverlay,
        block: Block,
        bins: np.ndarray,
        score: np.ndarray,
    ) -> Generator[tuple[int, np.ndarray], None, np.ndarray]:
        """Yield the statistics of consecutive pending trees and return each region's score delta.

        A tree shifts all scores in a region equally, which only rescales the region's summed loss
        terms. The rows are therefore aggregated once, and each tree's statistics at its own scores
        are derived from those sums.
        """
        loss = self.settings.loss
        n_regions = overlay.leaves.shape[1]
        group = [self.saplings[position] for position in positions]
        active_mask = [
            pending.stage != TreeStage.GROWN and leaves.min() < len(pending.tree.leaves)
            for pending, leaves in zip(group, overlay.leaves)
        ]
        splitting = [
            p for p in compress(group, active_mask) if p.stage == TreeStage.SPLITTING
        ]
        features = sorted(
            {feature for pending in splitting for feature in pending.features}
        )
        bin_to_feature = np.repeat(features, self.bin_counts[features])
        bag = Bag(0, 0, len(score) if any(active_mask) else 0)
        sums = self._sums(
            overlay.patch_of_row, n_regions, features, bag, block, bins, score
        )
        terms = loss.to_terms(sums)
        totals = (
            terms[:, :, : self.bin_counts[features[0]]].sum(axis=2)
            if features
            else terms
        )

        deltas = np.zeros(n_regions)
        for position, pending, leaves, active in zip(
            positions, group, overlay.leaves, active_mask
        ):
            values, factors = pending.tree.leaf_values, loss.term_factors(deltas)
            if active and pending.stage == TreeStage.SPLITTING:
                leaf_terms = (
                    factors[:, None] * (leaves == np.arange(len(values))[:, None])
                ) @ terms
                yield position, loss.from_terms(
                    leaf_terms[..., np.isin(bin_to_feature, pending.features)]
                )
            elif active:
                leaf_terms = np.stack(
                    [np.bincount(leaves, w, len(values)) for w in factors * totals]
                )
                yield position, loss.from_terms(leaf_terms[:, : len(values)])
            deltas += values[leaves % len(values)]
        return deltas

    def _sums(
        self,
        leaf_ids: np.ndarray,
        n_leaves: int,
        features: Sequence[int],
        bag: Bag,
        block: Block,
        bins: np.ndarray,
        score: np.ndarray,
    ) -> np.ndarray:
        """Sum in-bag gradients, Hessians and row counts per leaf, and per bin of any features."""
        chunks, loss = bag.pieces(), self.settings.loss
        derivatives = [
            loss.derivatives(block.target[chunk], score[chunk]) for chunk in chunks
        ]
        if sizes := {feature: int(self.bin_counts[feature]) for feature in features}:
            return _histogram(leaf_ids, n_leaves, bins, sizes, chunks, derivatives)
        bag_leaf_ids = bag.of(leaf_ids).astype(np.intp)
        weights = *map(np.concatenate, zip(*derivatives)), None
        return np.stack(
            [np.bincount(bag_leaf_ids, w, n_leaves) for w in weights], dtype=np.float64
        )


def partition_statistics(
    steps: Mapping[int, Step], blocks: Iterable[Block]
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Aggregate a partition's statistics by model and tree. Histograms are sent as float32."""
    totals = defaultdict(float)
    for block in blocks:
        masks = SplitMaskCache(block.columns)
        bins = block.columns.astype(np.uint16)
        for model in block.scores.keys() & steps.keys():
            for position, sums in steps[model].statistics(block, model, masks, bins):
                totals[model, position] += sums
    for key, sums in totals.items():
        yield key, sums.astype(np.float32) if sums.ndim == 3 else sums


def regroup(blocks: Iterable[Block]) -> Iterator[Block]:
    """Rebatch each segment's blocks to about ``BLOCK_ROWS`` rows, using a bounded buffer."""
    buffered, n_buffered = defaultdict(list), 0
    for block in blocks:
        buffered[block.segment].append(block)
        n_buffered += len(block.target)
        if n_buffered >= _BUFFER_ROWS:
            yield from _rebatch_blocks(buffered)
            buffered, n_buffered = defaultdict(list), 0
    yield from _rebatch_blocks(buffered)


def merge_blocks(blocks: Iterable[Block]) -> Iterator[Block]:
    """Concatenate binned blocks that have the same segment and models."""
    groups = defaultdict(list)
    for block in blocks:
        groups[block.segment, *block.scores].append(
            [*block[1:4], *block.scores.values()]
        )
    for (segment, *models), arrays in groups.items():
        columns, target, draw, *scores = (
            np.concatenate(parts, axis=-1) for parts in zip(*arrays)
        )
        merged = Block(segment, columns, target, draw, dict(zip(models, scores)))
        yield merged.at(np.argsort(draw, kind="stable"))


def _rebatch_blocks(
    blocks_by_segment: Mapping[int, Sequence[Block]],
) -> Iterator[Block]:
    for segment, blocks in blocks_by_segment.items():
        arrays = zip(*[(block.columns, block.target, block.draw) for block in blocks])
        merged = [np.concatenate(parts, axis=-1) for parts in arrays]
        n_blocks = max(round(merged[0].shape[-1] / BLOCK_ROWS), 1)
        for parts in zip(
            *[np.array_split(array, n_blocks, axis=-1) for array in merged]
        ):
            sort_order = np.argsort(parts[-1])
            yield Block(segment, *[part.take(sort_order, axis=-1) for part in parts])


def _chunk_slices(start: int, stop: int) -> Iterator[slice]:
    return (
        slice(i, min(i + _CHUNK_ROWS, stop)) for i in range(start, stop, _CHUNK_ROWS)
    )


def _histogram(
    leaf_ids: np.ndarray,
    n_leaves: int,
    bins: np.ndarray,
    sizes: Mapping[int, int],
    pieces: Sequence[slice],
    derivatives: Sequence[Derivatives],
) -> np.ndarray:
    """Sum gradients, Hessians and row counts per leaf and bin, given each feature's bin count.

    The scatter-add dominates training time, so all three sums are packed into one complex value.
    The Hessian is the imaginary part. The real part is the gradient plus a ``count_unit`` larger
    than any gradient sum, so the number of whole units in a cell is its row count. Only the rows in
    ``pieces`` are included, and ``derivatives`` has one entry per slice.
    """
    abs_gradients = np.concatenate([np.abs(gradient) for gradient, _ in derivatives])
    count_unit = 4 * float(abs_gradients.sum()) or 1.0
    max_cells = min(len(abs_gradients) // _ROWS_PER_JOINT_CELL, _MAX_JOINT_CELLS)
    bundles = _bundle_features(sizes, max_cells // n_leaves)
    joint_hists = [
        np.zeros([n_leaves, *bundle.values()], dtype=np.complex128)
        for bundle in bundles
    ]
    index_dtypes = [
        np.result_type(bins, np.min_scalar_type(hist.size)) for hist in joint_hists
    ]

    for chunk, (gradient, hessian) in zip(pieces, derivatives):
        packed = np.empty(len(gradient), dtype=np.complex128)
        np.add(gradient, count_unit, out=packed.real, dtype=np.float64)
        packed.imag = hessian
        for bundle, hist, index_dtype in zip(bundles, joint_hists, index_dtypes):
            cell_index = leaf_ids[chunk].astype(index_dtype)
            for feature, size in bundle.items():
                cell_index *= size
                cell_index += bins[feature, chunk]
            np.add.at(hist.reshape(-1), cell_index.astype(np.intp), packed)

    marginals = {}
    for bundle, hist in zip(bundles, joint_hists):
        *outer, innermost = bundle
        for feature in outer:
            hist = hist.reshape(n_leaves, bundle[feature], -1)
            marginals[feature], hist = hist.sum(axis=2), hist.sum(axis=1)
        marginals[innermost] = hist
    packed_sums = np.hstack([marginals[feature] for feature in sizes])
    row_counts = np.rint(packed_sums.real / count_unit)
    return np.stack(
        [packed_sums.real - row_counts * count_unit, packed_sums.imag, row_counts]
    )


def _bundle_features(sizes: Mapping[int, int], max_cells: int) -> list[dict[int, int]]:
    """Group features so that the product of each group's bin counts is within ``max_cells``."""
    bundles = []
    for feature, size in sorted(sizes.items(), key=lambda item: -item[1]):
        candidates = (
            bundle
            for bundle in bundles
            if math.prod(bundle.values()) * size <= max_cells
        )
        if first_fit := next(candidates, None):
            first_fit[feature] = size
        else:
            bundles.append({feature: size})
    return [dict(reversed(bundle.items())) for bundle in bundles]
