"""Tests for the feature value histogram used to choose bin boundaries."""

import numpy as np

from aislecast.models.binning import quantize, build_value_histogram


def test_builds_value_histogram_without_sorting_rows(monkeypatch):
    input_lengths, original_unique = [], np.unique

    def spy_unique(values, **kwargs):
        input_lengths.append(len(values))
        return original_unique(values, **kwargs)

    monkeypatch.setattr(np, "unique", spy_unique)
    values = quantize(np.tile([2.5, np.nan, 0.0, -1.0, -0.0], 1000), 12)
    histogram = build_value_histogram(
        values, np.tile(np.float32([1, 2, 3, 4, 5]), 1000)
    )
    assert histogram.values.tolist() == [-1, 0, 2.5]
    assert histogram.rows.tolist() == [1000, 2000, 1000]
    assert histogram.target.tolist() == [4000, 8000, 1000]
    assert max(input_lengths) <= 5
