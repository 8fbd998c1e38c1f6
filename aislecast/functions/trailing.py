"""Lag and trailing-window functions for matrices with one row per day and one column per series.

Rows are in ascending date order. NaN marks a missing value in both inputs and outputs.
"""

import numpy as np


def lagged(values: np.ndarray, lag: int) -> np.ndarray:
    """Return the value from ``lag`` days earlier for each day."""
    shifted = np.full_like(values, np.nan)
    shifted[lag:] = values[: max(len(values) - lag, 0)]
    return shifted


def forward_fill(values: np.ndarray) -> np.ndarray:
    """Fill each missing value with the most recent non-missing value."""
    valid_indices = np.where(np.isnan(values), 0, np.arange(len(values))[:, None])
    return np.take_along_axis(values, np.maximum.accumulate(valid_indices), axis=0)


def expanding_mean(values: np.ndarray) -> np.ndarray:
    """Return the cumulative mean up to and including each day."""
    return _safe_divide(
        np.nancumsum(values, axis=0), np.cumsum(~np.isnan(values), axis=0)
    )


def rolling_mean(values: np.ndarray, window: int) -> np.ndarray:
    """Return the mean over the trailing ``window`` days, including the current day."""
    filled = np.where(np.isnan(values), 0, values)
    sums = np.zeros_like(values)
    for lag in reversed(range(min(window, len(values)))):
        sums[lag:] += filled[: len(values) - lag]
    return _safe_divide(sums, _rolling_count(values, window))


def rolling_std(values: np.ndarray, window: int) -> np.ndarray:
    """Return the sample standard deviation over the ``window`` days ending on each day.

    Values are centered on the window's latest value to avoid losing precision on large or
    constant series.
    """
    is_missing = np.isnan(values)
    latest = forward_fill(values)
    sums = np.zeros_like(values)
    sum_squares = np.zeros_like(values)
    for lag in range(min(window, len(values))):
        lagged_rows = slice(len(values) - lag)
        deltas = values[lagged_rows] - latest[lag:]
        deltas[is_missing[lagged_rows]] = 0
        sums[lag:] += deltas
        sum_squares[lag:] += np.square(deltas, out=deltas)
    n = _rolling_count(values, window)
    return np.sqrt(_safe_divide(n * sum_squares - sums * sums, n * (n - 1)))


def _rolling_count(values: np.ndarray, window: int) -> np.ndarray:
    counts = np.cumsum(~np.isnan(values), axis=0)
    counts[window:] -= counts[:-window].copy()
    return counts


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator > 0, denominator, np.nan)
