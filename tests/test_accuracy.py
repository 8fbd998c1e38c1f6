"""Tests for scaled errors and the approximate accuracy jobs against reference calculations."""

import numpy as np
import pytest

from aislecast.operators.accuracy import (
    compute_history_scales,
    compute_panel_scales,
    score_series,
)
from aislecast.operators.features import split_by_time
from aislecast.operators.resampling import compare_runs
from aislecast.queries import accuracy
from tests.support import (
    assert_near_quantile,
    assert_same_rows,
    day,
    make_frame,
    select,
    to_pandas,
)

SCHEMA = "item_store string, date date, units long, forecast double"


def _compute_rmsse_scores(spark, train, actual, forecast):
    train_rows = [("A", day(n + 1), units, None) for n, units in enumerate(train)]
    test_rows = [
        ("A", day(n + 50), *pair) for n, pair in enumerate(zip(actual, forecast))
    ]
    scales = compute_panel_scales(make_frame(spark, train_rows, SCHEMA))
    return [
        row.rmsse
        for row in score_series(make_frame(spark, test_rows, SCHEMA), scales).collect()
    ]


@pytest.mark.parametrize(
    ("train", "forecast", "expected"),
    [
        ([0, 2, 1, 3], [6.0, 2.0], [0.0]),
        ([0, 2, 1, 3], [3.0, 5.0], [pytest.approx(3**0.5)]),
        ([0, 2, 1, 3], [6.0, None], [None]),
        ([2, 2, 2], [1.0, 1.0], [None]),
        ([2], [1.0, 1.0], []),
    ],
    ids=[
        "perfect",
        "three off",
        "missing forecast",
        "flat history",
        "single day of history",
    ],
)
def test_rmsse_matches_hand_computed_values(spark, train, forecast, expected):
    assert _compute_rmsse_scores(spark, train, [6, 2], forecast) == expected


def test_panel_scales_match_history_scales(tables):
    train = split_by_time(tables.history.panel().where("day >= 28")).train
    assert_same_rows(
        compute_panel_scales(train), compute_history_scales(tables.history)
    )


def test_approx_error_quantiles_are_close_to_exact_quantiles(spark, folder):
    errors = select(
        "SELECT run_name, store_id, units - forecast AS error FROM matched", folder
    )
    groups = dict(list(errors.groupby(["run_name", "store_id"]).error))
    groups |= {(run, "all"): values for run, values in errors.groupby("run_name").error}
    rows = accuracy.approx_error_quantiles(spark, folder).collect()
    assert sorted((row.run_name, row.member) for row in rows) == sorted(groups)
    for row in rows:
        assert row.n_errors == len(groups[row.run_name, row.member])
        for name in ("p05", "p50", "p80", "p95"):
            assert_near_quantile(
                row[name], groups[row.run_name, row.member], int(name[1:]) / 100
            )


def test_bootstrap_intervals_match_numpy_resampling(spark, medium):
    scores = (
        select("FROM scores", medium)
        .pivot(index="item_store", columns="run_name")
        .rmsse
    )
    rows = accuracy.run_comparison_bootstrap(spark, medium).collect()
    assert len(rows) == 3
    for row in rows:
        diffs = (scores[row.run_a] - scores[row.run_b]).dropna()
        means = (
            np.random.default_rng(1).choice(diffs, (20_000, len(diffs))).mean(axis=1)
        )
        assert row.run_a < row.run_b
        assert (row.n_series, row.mean_difference) == (
            len(diffs),
            pytest.approx(diffs.mean()),
        )
        assert 0.01 < np.mean(means < row.lower) < 0.045
        assert 0.01 < np.mean(means > row.upper) < 0.045


def test_bootstrap_is_deterministic_and_requires_two_shared_series(spark):
    rows = [
        ("a", "x", 1.0),
        ("a", "y", 2.0),
        ("b", "x", 0.5),
        ("b", "y", 0.5),
        ("c", "x", 1.0),
    ]
    scores = make_frame(
        spark,
        [*rows, ("c", "y", None)],
        "run_name string, item_store string, rmsse double",
    )
    assert_same_rows(compare_runs(scores), compare_runs(scores.repartition(3)))
    (comparison,) = compare_runs(scores).collect()
    assert comparison == ("a", "b", 2, 1.0, pytest.approx(0.5), pytest.approx(1.5))


def test_exponential_smoothing_matches_reference_loop(spark, folder):
    series = select(
        "SELECT item_store, list(units ORDER BY day) AS units FROM cells GROUP BY 1 ORDER BY 1",
        folder,
    )
    expected = []
    for units in series.units:
        fits = []
        for alpha in np.arange(1, 20) / 20:
            level, sse = float(units[0]), 0.0
            for actual in units[1:-28].tolist():
                sse = sse + (actual - level) ** 2
                level = level + alpha * (actual - level)
            fits.append((alpha, sse, level, np.mean((units[-28:] - level) ** 2)))
        min_sse = min(fit[1] for fit in fits)
        expected.append(next(fit for fit in fits if fit[1] <= min_sse * (1 + 1e-9)))
    result = to_pandas(accuracy.smoothing_forecast(spark, folder), ["item_store"])
    np.testing.assert_allclose(
        result.drop(columns="item_store"), expected, rtol=1e-9, atol=1e-9
    )
