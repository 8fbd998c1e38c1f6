"""Feature binning into uint8 indices. Bin 0 holds missing values; the rest ascend by value."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

_FLOAT_FRACTION_BITS = 23


class ValueHistogram(NamedTuple):
    """The distinct values of one feature, with the row count and target sum for each."""

    values: np.ndarray
    rows: np.ndarray
    target: np.ndarray


def quantize(values: np.ndarray, significant_bits: int) -> np.ndarray:
    """Truncate values to the precision used for binning, which bounds the histogram size."""
    bits = np.ascontiguousarray(values, dtype=np.float32).view(np.uint32)
    return (bits & ~_dropped_bits_mask(significant_bits)).view(np.float32)


def quantized_upper_bound(edge: np.float32, significant_bits: int) -> float:
    """Return the largest double whose quantized value is at most ``edge``."""
    upper = edge
    if edge >= 0:
        upper = (
            np.abs(edge).view(np.uint32) | _dropped_bits_mask(significant_bits)
        ).view(np.float32)
    midpoint = (float(upper) + float(np.nextafter(upper, np.float32(np.inf)))) / 2
    return (
        midpoint
        if np.float32(midpoint) == upper
        else math.nextafter(midpoint, -math.inf)
    )


def build_value_histogram(values: np.ndarray, target: np.ndarray) -> ValueHistogram:
    """Build a histogram from raw rows. Hash aggregation means only distinct values are sorted."""
    codes, distinct = pd.factorize(values.view(np.uint32))
    histogram = ValueHistogram(
        distinct.view(np.float32), np.bincount(codes), np.bincount(codes, target)
    )
    return merge_tallies(histogram)


def merge_tallies(*histograms: ValueHistogram) -> ValueHistogram:
    """Merge histograms by value, dropping NaNs. Unlike a sketch, this is order-independent."""
    values, rows, target = map(np.concatenate, zip(*histograms))
    valid = ~np.isnan(values)
    distinct, codes = np.unique(values[valid], return_inverse=True)
    return ValueHistogram(
        distinct, np.bincount(codes, rows[valid]), np.bincount(codes, target[valid])
    )


def bin_edges(histogram: ValueHistogram, max_bins: int) -> np.ndarray:
    """Return the inclusive upper edge of every bin except the last.

    Edges are quantiles weighted by both row count and sales. Weighting by row count alone would put
    the few best sellers, which account for much of the volume, into a single bin.
    """
    n_bins = max_bins - 1
    if len(histogram.values) <= n_bins:
        return histogram.values[:-1]
    weight = histogram.rows / histogram.rows.sum() + histogram.target / (
        histogram.target.sum() or 1
    )
    cumulative = np.cumsum(np.minimum(weight, weight.sum() / n_bins))
    edge_indices = np.searchsorted(
        cumulative, cumulative[-1] * np.arange(1, n_bins) / n_bins
    )
    return histogram.values[np.unique(edge_indices)]


def to_bins(columns: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Map quantized values to bin indices. Both input and output have one row per feature."""
    bins = np.zeros(columns.shape, dtype=np.uint8)
    for feature, (values, feature_edges) in enumerate(zip(columns, edges)):
        bins[feature] = np.where(
            np.isnan(values), 0, np.searchsorted(feature_edges, values) + 1
        )
    return bins


def _dropped_bits_mask(significant_bits: int) -> np.uint32:
    return np.uint32((1 << (_FLOAT_FRACTION_BITS - significant_bits)) - 1)
