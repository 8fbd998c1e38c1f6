"""Hyperparameters for gradient-boosted tree models."""

from dataclasses import dataclass

from aislecast.models.losses import Loss, Tweedie

# Maximum combined step of the trees started in one pass, as a fraction of a full Newton step.
# Above this, they choose largely redundant splits and fit worse than sequentially trained trees.
_MAX_JOINT_STEP = 0.5
_MAX_TREES_PER_PASS = 20


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters. Defaults match the global demand model.

    ``trees_per_pass`` is the number of trees started in each pass over the data; by default it is
    derived from the learning rate. With 1, a tree's leaves are fitted after all earlier trees are
    final.

    Each tree level requires one pass, so reduce ``max_depth`` first to speed up training; with
    ``None``, only ``max_leaves`` limits tree size. ``leaf_penalty`` is the L2 regularization on
    leaf values. Feature values are quantized to ``significant_bits`` bits when choosing bin edges.
    """

    loss: Loss = Tweedie()
    n_rounds: int = 500
    learning_rate: float = 0.05
    max_leaves: int = 63
    min_rows_per_leaf: int = 100
    row_fraction: float = 0.8
    feature_fraction: float = 0.8
    max_bins: int = 64
    trees_per_pass: int | None = None
    seed: int = 42
    max_depth: int | None = 6
    leaf_penalty: float = 0.0
    significant_bits: int = 12

    def __post_init__(self):
        for name in ("learning_rate", "row_fraction", "feature_fraction"):
            if not 0 < getattr(self, name) <= 1:
                raise ValueError(f"{name} must lie in (0, 1]")
        if self.n_rounds < 0 or self.max_leaves < 2 or self.min_rows_per_leaf < 1:
            raise ValueError(
                "need n_rounds >= 0, max_leaves >= 2 and min_rows_per_leaf >= 1"
            )
        if not 3 <= self.max_bins <= 256:
            raise ValueError("max_bins must lie in [3, 256]")
        if self.trees_per_pass is not None and self.trees_per_pass < 1:
            raise ValueError("trees_per_pass must be at least 1")
        if self.max_depth is not None and self.max_depth < 1:
            raise ValueError("max_depth must be at least 1")
        if not self.leaf_penalty >= 0:
            raise ValueError("leaf_penalty must be at least 0")
        if not 1 <= self.significant_bits <= 23:
            raise ValueError("significant_bits must lie in [1, 23]")

    @property
    def starts_per_pass(self) -> int:
        """Return ``trees_per_pass`` if set, otherwise a default derived from the learning rate."""
        rate_based_limit = max(int(_MAX_JOINT_STEP / self.learning_rate), 1)
        return self.trees_per_pass or min(rate_based_limit, _MAX_TREES_PER_PASS)
