"""An additive tree ensemble. Its size is bounded by the settings, so it is safe to broadcast."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from itertools import takewhile

import numpy as np

from aislecast.models.binning import quantize, to_bins
from aislecast.models.losses import LOSSES
from aislecast.models.settings import BoostingSettings
from aislecast.models.trees import (
    PendingTree,
    SplitMaskCache,
    TreeStage,
    Tree,
    sample_features_and_bag,
)


@dataclass(frozen=True, eq=False)
class Ensemble:
    """Trees and the state needed to score with them. Input matrices have one column per feature.

    ``saplings`` holds the pending trees that are still being trained. They are not used for
    scoring, but let an interrupted run resume with exactly the same result.
    """

    settings: BoostingSettings
    features: tuple[str, ...]
    edges: tuple[np.ndarray, ...] = ()
    n_rows: int = 0
    mean_target: float = 0.0
    trees: tuple[Tree, ...] = ()
    saplings: tuple[PendingTree, ...] = ()

    @property
    def base_score(self) -> float:
        """The initial raw score, which predicts the mean training target."""
        return self.settings.loss.link(self.mean_target)

    @property
    def is_complete(self) -> bool:
        """Whether training is finished. An all-zero target needs no trees."""
        return len(self.trees) >= self.settings.n_rounds or self.mean_target == 0

    def first(self, n_trees: int) -> Ensemble:
        """Return a copy with the first ``n_trees`` trees; the rest become grown pending trees."""
        deferred = [(TreeStage.GROWN, tree) for tree in self.trees[n_trees:]]
        in_progress = [(pending.stage, pending.tree) for pending in self.saplings]
        return replace(self, trees=self.trees[:n_trees], saplings=())._with_more(
            deferred + in_progress
        )

    def planted(self) -> Ensemble:
        """Return a copy with the pending trees that start in the next pass added."""
        n_remaining = self.settings.n_rounds - len(self.trees) - len(self.saplings)
        initial_state = TreeStage.SPLITTING, Tree.seedling()
        return self._with_more(
            [initial_state] * min(n_remaining, self.settings.starts_per_pass)
        )

    def harvested(self, pending_trees: Sequence[PendingTree]) -> Ensemble:
        """Return a copy with the pending trees replaced and the leading grown ones finalized."""
        grown = [
            pending.tree
            for pending in takewhile(
                lambda p: p.stage == TreeStage.GROWN, pending_trees
            )
        ]
        return replace(
            self,
            trees=(*self.trees, *grown),
            saplings=tuple(pending_trees[len(grown) :]),
        )

    def forecast(self, matrix: np.ndarray) -> np.ndarray:
        """Return the forecast for each row."""
        return self.staged_forecasts(matrix, [len(self.trees)])[:, 0]

    def staged_forecasts(self, matrix: np.ndarray, stages: Sequence[int]) -> np.ndarray:
        """Return each row's forecast at each tree count in ``stages``, which must be ascending."""
        split_masks = self._sides(matrix)
        score = np.full(len(matrix), self.base_score)
        forecasts = []
        for start, stop in zip([0, *stages], stages):
            for tree in self.trees[start:stop]:
                score += tree.predict(split_masks)
            forecasts.append(self.settings.loss.forecast(score))
        return np.column_stack(forecasts)

    def leaf_effects(self, membership: np.ndarray) -> list[np.ndarray]:
        """Return, per tree, each feature group's contribution along the path to each leaf.
        ``membership`` has one row per feature and one column per group."""
        return [
            tree.path_effects(len(self.features)) @ membership for tree in self.trees
        ]

    def effects(
        self, matrix: np.ndarray, leaf_effects: Sequence[np.ndarray], n_groups: int
    ) -> tuple[float, np.ndarray]:
        """Return the baseline score and each row's :meth:`leaf_effects` summed over all trees."""
        split_masks = self._sides(matrix)
        effects = np.zeros((len(matrix), n_groups))
        for tree, tree_effects in zip(self.trees, leaf_effects):
            effects += tree_effects.take(tree.leaf_of(split_masks), axis=0, mode="clip")
        return (
            self.base_score + sum(tree.nodes["value"][0] for tree in self.trees),
            effects,
        )

    def gains(self) -> np.ndarray:
        """Return the total split gain per feature."""
        nodes = np.concatenate([tree.nodes for tree in (Tree.seedling(), *self.trees)])
        return np.bincount(nodes["feature"], nodes["gain"], len(self.features))

    def to_json(self) -> str:
        """Serialize to single-line JSON that :meth:`from_json` restores losslessly."""
        return json.dumps(
            {
                "loss": type(self.settings.loss).__name__,
                "settings": asdict(self.settings),
                "features": self.features,
                "edges": [bin_edges.tolist() for bin_edges in self.edges],
                "n_rows": self.n_rows,
                "mean_target": self.mean_target,
                "trees": [tree.nodes.tolist() for tree in self.trees],
                "saplings": [(p.stage, p.tree.nodes.tolist()) for p in self.saplings],
            }
        )

    @classmethod
    def from_json(cls, text: str) -> Ensemble:
        """Deserialize an ensemble written by :meth:`to_json`."""
        payload = json.loads(text)
        loss = LOSSES[payload["loss"]](**payload["settings"].pop("loss"))
        ensemble = cls(
            BoostingSettings(loss, **payload["settings"]),
            tuple(payload["features"]),
            tuple(
                np.array(bin_edges, dtype=np.float32) for bin_edges in payload["edges"]
            ),
            payload["n_rows"],
            payload["mean_target"],
            tuple(map(Tree.from_lists, payload["trees"])),
        )
        return ensemble._with_more(
            [(TreeStage(s), Tree.from_lists(n)) for s, n in payload["saplings"]]
        )

    def _with_more(self, tree_states: Sequence[tuple[TreeStage, Tree]]) -> Ensemble:
        """Return a copy with one pending tree appended per ``(stage, tree)`` pair."""
        indexed_states = enumerate(
            tree_states, start=len(self.trees) + len(self.saplings)
        )
        new_trees = [
            PendingTree(
                *sample_features_and_bag(tree_index, len(self.features), self.settings),
                stage,
                tree,
            )
            for tree_index, (stage, tree) in indexed_states
        ]
        return replace(self, saplings=(*self.saplings, *new_trees))

    def _sides(self, matrix: np.ndarray) -> SplitMaskCache:
        return SplitMaskCache(
            to_bins(quantize(matrix.T, self.settings.significant_bits), self.edges)
        )
