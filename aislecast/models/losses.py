"""Boosting losses. Tree outputs sum to a raw score, which each loss maps to a forecast."""

import math
from dataclasses import dataclass
from typing import ClassVar

import numpy as np

Derivatives = tuple[np.ndarray, np.ndarray]

# Scores of rows with no sales decrease without bound; clip them to avoid overflow in exp().
_MIN_SCORE = -40.0


@dataclass(frozen=True)
class Tweedie:
    """Tweedie deviance with a log link, for demand with many zeros. Power 1 is Poisson."""

    power: float = 1.1

    # With a power near 1, the Hessian is tiny far below the target, so an uncapped step overshoots.
    max_step: ClassVar[float] = 10.0

    def __post_init__(self):
        if not 1 <= self.power < 2:
            raise ValueError("the Tweedie power must lie in [1, 2)")

    def link(self, forecast: float) -> float:
        """Convert a forecast to a raw score."""
        return math.log(forecast) if forecast > 0 else -math.inf

    def forecast(self, score: np.ndarray) -> np.ndarray:
        """Convert raw scores to non-negative forecasts."""
        return np.exp(score)

    def derivatives(self, target: np.ndarray, score: np.ndarray) -> Derivatives:
        """Return the gradient and Hessian of the loss with respect to the score."""
        needs_clipping = score.min(initial=0) < _MIN_SCORE
        clipped_score = np.maximum(score, _MIN_SCORE) if needs_clipping else score
        observed = target * np.exp((1 - self.power) * clipped_score)
        expected = np.exp((2 - self.power) * score)
        gradient = expected - observed
        observed *= self.power - 1
        expected *= 2 - self.power
        return gradient, np.add(observed, expected, out=expected)

    def has_terms_at(self, min_score: float) -> bool:
        """Return whether :meth:`term_factors` is valid for all scores of at least ``min_score``."""
        return min_score >= _MIN_SCORE

    def to_terms(self, sums: np.ndarray) -> np.ndarray:
        """Convert (gradient, Hessian, count) sums to (expected term, observed term, count) sums."""
        gradient, hessian, counts = sums
        expected = hessian + (self.power - 1) * gradient
        return np.stack([expected, expected - gradient, counts])

    def from_terms(self, terms: np.ndarray) -> np.ndarray:
        """Invert :meth:`to_terms`."""
        expected, observed, counts = terms
        hessian = (2 - self.power) * expected + (self.power - 1) * observed
        return np.stack([expected - observed, hessian, counts])

    def term_factors(self, shifts: np.ndarray) -> np.ndarray:
        """Return each term's multiplier for each constant score shift in ``shifts``."""
        return np.exp(np.outer([2 - self.power, 1 - self.power, 0], shifts))


@dataclass(frozen=True)
class Squared:
    """Squared error, for demand that is far from zero."""

    max_step: ClassVar[float] = math.inf

    def link(self, forecast: float) -> float:
        """Convert a forecast to a raw score."""
        return forecast

    def forecast(self, score: np.ndarray) -> np.ndarray:
        """Convert raw scores to non-negative forecasts."""
        return np.maximum(score, 0)

    def derivatives(self, target: np.ndarray, score: np.ndarray) -> Derivatives:
        """Return the gradient and Hessian of the loss with respect to the score."""
        return score - target, np.ones_like(score)


@dataclass(frozen=True)
class Pinball:
    """Pinball loss, for forecasting a quantile of demand.

    Its second derivative is zero. The square root link stabilizes the variance of counts across
    sales levels, so a single constant ``density`` can serve as a surrogate Hessian.
    """

    quantile: float = 0.8
    density: float = 0.5

    max_step: ClassVar[float] = math.inf

    def __post_init__(self):
        if not 0 < self.quantile < 1:
            raise ValueError("the quantile must lie in (0, 1)")

    def link(self, forecast: float) -> float:
        """Convert a forecast to a raw score."""
        return math.sqrt(forecast)

    def forecast(self, score: np.ndarray) -> np.ndarray:
        """Convert raw scores to non-negative forecasts."""
        return np.maximum(score, 0) ** 2

    def derivatives(self, target: np.ndarray, score: np.ndarray) -> Derivatives:
        """Return the gradient and surrogate Hessian of the loss with respect to the score."""
        return (np.sqrt(target) <= score) - self.quantile, np.full_like(
            score, self.density
        )


Loss = Tweedie | Squared | Pinball
LOSSES = {loss.__name__: loss for loss in (Tweedie, Squared, Pinball)}
