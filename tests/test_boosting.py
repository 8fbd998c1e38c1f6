"""Tests for boosted trees: brute-force parity, partition invariance, checkpointing and reloading."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from aislecast.errors import NotTrainedError
from aislecast.models import training
from aislecast.models.binning import quantize, to_bins, quantized_upper_bound
from aislecast.models.blocks import Block
from aislecast.models.boosting import (
    BoostedModel,
    BoostedTrees,
    fit_models_jointly,
    load_latest_stage,
)
from aislecast.models.losses import Pinball, Squared, Tweedie
from aislecast.models.settings import BoostingSettings
from aislecast.models.trees import SplitMaskCache, Tree, sample_features_and_bag
from tests.support import assert_same_rows, to_pandas

FEATURES = ["level", "weekday", "discount", "noise"]
FAST_SETTINGS = BoostingSettings(
    n_rounds=20, learning_rate=0.2, max_leaves=7, max_depth=3, min_rows_per_leaf=40
)


@pytest.fixture(scope="module")
def demand() -> pd.DataFrame:
    rng = np.random.default_rng(3)
    values = rng.integers(0, [20, 7, 3, 30], (6000, 4))
    pdf = pd.DataFrame(values, columns=FEATURES, dtype=float)
    pdf.loc[rng.random(len(pdf)) < 0.1, "discount"] = np.nan
    lift = np.where(pdf.weekday >= 5, 1.6, 1) * (1 + 0.2 * pdf.discount).fillna(0.3)
    pdf["rate"] = 0.1 * np.exp(pdf.level / 4) * lift
    return pdf.assign(units=rng.poisson(pdf.rate), row=np.arange(len(pdf)))


@pytest.fixture(scope="module")
def rows(spark, demand):
    return spark.createDataFrame(pa.Table.from_pandas(demand))


@pytest.fixture(scope="module")
def model(rows) -> BoostedModel:
    return BoostedTrees(FAST_SETTINGS, FEATURES).fit(rows)


def _predict(model, demand) -> np.ndarray:
    return model.ensemble.forecast(demand[FEATURES].to_numpy())


def _tweedie_deviance(units, forecast) -> float:
    return np.mean(
        2 * (units * forecast**-0.1 / 0.1 + forecast**0.9 / 0.9 - units**0.9 / 0.09)
    )


def _greedy_tree_newton_steps(matrix, gradient, hessian, depth) -> np.ndarray:
    """Return each row's Newton step from a greedy tree built by exhaustive split search."""
    masks = [column <= value for column in matrix.T for value in np.unique(column)]
    masks = [
        mask
        for mask in masks
        if min(mask.sum(), (~mask).sum()) >= FAST_SETTINGS.min_rows_per_leaf
    ]
    steps = np.full(len(matrix), -gradient.sum() / hessian.sum())
    if depth and masks:
        gains = [
            sum(gradient[child].sum() ** 2 / hessian[child].sum() for child in (m, ~m))
            for m in masks
        ]
        best_mask = masks[np.argmax(gains)]
        for child in (best_mask, ~best_mask):
            steps[child] = _greedy_tree_newton_steps(
                matrix[child], gradient[child], hessian[child], depth - 1
            )
    return steps


def _boost_by_brute_force(demand, n_trees: int, learning_rate: float) -> np.ndarray:
    matrix = demand[FEATURES].fillna(-1).to_numpy()
    units = demand.units.to_numpy()
    forecast = np.full(len(units), units.mean())
    for _ in range(n_trees):
        gradient = forecast**0.9 - units * forecast**-0.1
        hessian = 0.9 * forecast**0.9 + 0.1 * units * forecast**-0.1
        forecast = forecast * np.exp(
            learning_rate * _greedy_tree_newton_steps(matrix, gradient, hessian, 3)
        )
    return forecast


def test_single_tree_matches_exact_greedy_newton_tree(rows, demand):
    settings = replace(
        FAST_SETTINGS, n_rounds=1, max_leaves=8, row_fraction=1, feature_fraction=1
    )
    forecasts = _predict(BoostedTrees(settings, FEATURES).fit(rows), demand)
    np.testing.assert_allclose(
        forecasts, _boost_by_brute_force(demand, 1, 0.2), rtol=1e-5
    )


def test_pipelined_training_matches_sequential_deviance(rows, demand):
    settings = replace(
        FAST_SETTINGS,
        n_rounds=100,
        learning_rate=0.05,
        max_leaves=8,
        row_fraction=1,
        feature_fraction=1,
    )
    forecasts = _predict(BoostedTrees(settings, FEATURES).fit(rows), demand)
    expected = _tweedie_deviance(demand.units, _boost_by_brute_force(demand, 100, 0.05))
    assert _tweedie_deviance(demand.units, forecasts) == pytest.approx(
        expected, rel=0.02
    )


def test_pipelined_training_matches_sequential_deviance_with_default_settings(
    rows, demand
):
    defaults = BoostingSettings(n_rounds=60)
    pipelined_deviance, sequential_deviance = (
        _tweedie_deviance(
            demand.units, _predict(BoostedTrees(settings, FEATURES).fit(rows), demand)
        )
        for settings in (defaults, replace(defaults, trees_per_pass=1))
    )
    assert pipelined_deviance == pytest.approx(sequential_deviance, rel=0.02)


def test_missing_values_are_routed_to_child_with_similar_targets(spark):
    data = [(value, 1 if value == 0 else 5) for value in [0.0, 1.0, None] * 50]
    stump_settings = BoostingSettings(Squared(), 1, 1.0, 2, 10, row_fraction=1)
    model = BoostedTrees(stump_settings, ["x"]).fit(
        spark.createDataFrame(data, "x double, units int")
    )
    forecasts = model.ensemble.forecast(np.array([[0], [1], [np.nan]]))
    np.testing.assert_allclose(forecasts, [1, 5, 5], rtol=1e-5)


def test_leaf_penalty_shrinks_leaf_values(spark):
    df = spark.createDataFrame([(0.0, 2), (1.0, 6)] * 50, "x double, units int")
    stump_settings = BoostingSettings(
        Squared(), 1, 1.0, 2, 10, row_fraction=1, leaf_penalty=50
    )
    model = BoostedTrees(stump_settings, ["x"]).fit(df)
    np.testing.assert_allclose(model.ensemble.forecast(np.array([[0], [1]])), [3, 5])


@pytest.mark.parametrize("value", [0.0, 0.3, 1.0, 1234.5, -0.3, -8.0])
def test_exported_threshold_is_largest_double_in_bin(value):
    (edge,) = quantize([value], 12)
    upper_bound = quantized_upper_bound(edge, 12)
    assert (
        quantize([upper_bound, np.nextafter(upper_bound, np.inf)], 12) <= edge
    ).tolist() == [True, False]


def test_joint_training_on_shared_rows_matches_separate_training(model, rows, demand):
    subset_model = BoostedTrees(FAST_SETTINGS, FEATURES).fit(rows.where("level < 12"))
    segment = (col("level") >= 12).cast("int")
    joint_models = fit_models_jointly(
        rows, segment, [FAST_SETTINGS] * 3, FEATURES, learners=[[0, 1, 2], [1, 2]]
    )
    for joint_model, separate_model in zip(joint_models, [subset_model, model, model]):
        np.testing.assert_allclose(
            _predict(joint_model, demand), _predict(separate_model, demand), 1e-4
        )


def test_forecast_starts_at_mean_and_loss_decreases_with_each_tree(model, demand):
    staged = model.ensemble.staged_forecasts(demand[FEATURES].to_numpy(), range(21))
    np.testing.assert_allclose(staged[:, 0], demand.units.mean())
    assert (
        np.diff([_tweedie_deviance(demand.units, forecast) for forecast in staged.T])
        < 0
    ).all()


def test_trees_respect_size_limits(model, demand):
    bins = to_bins(quantize(demand[FEATURES].to_numpy().T, 12), model.ensemble.edges)
    leaf_sizes = [np.bincount(tree.leaf_of(bins)) for tree in model.ensemble.trees]
    assert len(leaf_sizes) == FAST_SETTINGS.n_rounds
    assert max(map(len, leaf_sizes)) == FAST_SETTINGS.max_leaves
    assert min(map(min, leaf_sizes)) >= FAST_SETTINGS.min_rows_per_leaf


@pytest.mark.parametrize("n_leaves", [1, 2, 63, 256, 257])
def test_leaf_lookup_with_shared_mask_cache_matches_tree_traversal(n_leaves):
    rng = np.random.default_rng(n_leaves)
    mask_cache = SplitMaskCache(rng.integers(0, 6, (9, 203), dtype=np.uint8))
    for _ in range(2):
        nodes = [(0, 0, 0, 0.0, 0.0, False)]
        while len(nodes) < 2 * n_leaves - 1:
            parent = rng.choice([n for n, node in enumerate(nodes) if not node[2]])
            feature, threshold, null_right = rng.integers([9, 5, 2]).tolist()
            nodes += [nodes[parent]] * 2
            nodes[parent] = (
                feature,
                threshold,
                len(nodes) - 2,
                0.0,
                0.0,
                bool(null_right),
            )
        expected_leaves = []
        for row in mask_cache.bins.T.tolist():
            node = 0
            while nodes[node][2]:
                feature, threshold, left, *_, null_right = nodes[node]
                node = left + (row[feature] > threshold if row[feature] else null_right)
            expected_leaves.append(node)
        tree = Tree.from_lists(nodes)
        assert tree.leaves[tree.leaf_of(mask_cache)].tolist() == expected_leaves


def test_blocks_are_repartitioned_evenly_to_multiple_of_core_count(spark, model):
    n_cores = spark.sparkContext.defaultParallelism
    block = Block(0, np.zeros((len(FEATURES), 1), np.float32), np.ones(1), np.zeros(1))
    blocks_rdd = spark.sparkContext.parallelize([block] * 6 * n_cores, 3 * n_cores)
    large_ensemble = replace(
        model.ensemble, n_rows=n_cores * training.MAX_ROWS_PER_TASK + 1
    )
    rebalanced_rdd = training._bin_blocks(blocks_rdd, [large_ensemble], [[0]])
    assert rebalanced_rdd.glom().map(len).collect() == [3] * 2 * n_cores


def test_rebalancing_blocks_does_not_change_model(model, rows, demand, monkeypatch):
    monkeypatch.setattr(training, "MAX_ROWS_PER_TASK", 2500)
    monkeypatch.setattr(training, "EVEN_ROWS_PER_TASK", 1000)
    rebalanced_model = BoostedTrees(FAST_SETTINGS, FEATURES).fit(
        rows.repartition(4, "noise")
    )
    assert rebalanced_model.ensemble.n_rows == len(demand)
    np.testing.assert_allclose(
        _predict(rebalanced_model, demand), _predict(model, demand), rtol=1e-4
    )


def test_each_tree_samples_configured_fraction_of_rows_and_features():
    draws = np.linspace(0, 1, 1000, dtype=np.float32)
    block = Block(0, np.zeros((1, 1000)), draws, draws)
    samples = [
        sample_features_and_bag(tree_index, 16, BoostingSettings())
        for tree_index in range(30)
    ]
    for features, bag_start in samples:
        assert len(set(features)) == 13
        assert len(set(block.bag(bag_start, 0.8).of(draws))) == pytest.approx(
            800, abs=2
        )
        assert block.bag(bag_start, 1).of(draws).tolist() == draws.tolist()
    assert len({(bag_start, *features) for features, bag_start in samples}) == 30


def test_feature_importance_ranks_strongest_signal_first_and_noise_last(spark, model):
    ranking = to_pandas(model.feature_importance(spark), ["position"])
    assert ranking.feature.tolist()[::3] == ["level", "noise"]
    assert ranking.share.sum() == pytest.approx(1)


def test_feature_contributions_sum_to_log_forecast(model, rows):
    groups = {"size": ["level"], "rest": FEATURES[1:]}
    result = to_pandas(model.explain(model.transform(rows), groups))
    np.testing.assert_allclose(
        np.exp(result[["base_score", *groups]].sum(axis=1)), result.forecast
    )
    assert result["size"].corr(result.level) > 0.95


def test_explain_computes_path_effects_once_per_tree_and_sums_by_group(
    model, rows, monkeypatch
):
    visited_trees = []
    original_path_effects = Tree.path_effects

    def spy_path_effects(tree, n_features):
        visited_trees.append(tree)
        return original_path_effects(tree, n_features)

    monkeypatch.setattr(Tree, "path_effects", spy_path_effects)
    result = to_pandas(model.explain(rows, {"size": ["level"], "rest": FEATURES[1:]}))
    assert visited_trees == list(model.ensemble.trees)
    bins = to_bins(quantize(result[FEATURES].to_numpy().T, 12), model.ensemble.edges)
    contributions = sum(
        original_path_effects(tree, len(FEATURES))[tree.leaf_of(bins)]
        for tree in visited_trees
    )
    np.testing.assert_allclose(result["size"], contributions[:, 0], atol=1e-12)
    np.testing.assert_allclose(
        result.rest, contributions[:, 1:].sum(axis=1), atol=1e-12
    )


def test_partitioning_and_tree_reduce_fan_in_do_not_change_model(
    model, rows, demand, monkeypatch
):
    monkeypatch.setattr(training, "FAN_IN", 3)
    monkeypatch.setattr(training, "MAX_ROWS_PER_TASK", 1000)
    repartitioned_model = BoostedTrees(FAST_SETTINGS, FEATURES).fit(
        rows.repartition(7, "noise")
    )
    np.testing.assert_allclose(
        _predict(repartitioned_model, demand), _predict(model, demand), rtol=1e-4
    )


def test_cache_eviction_during_training_does_not_change_model(
    spark, model, rows, demand
):
    untrained = replace(model.ensemble, trees=())
    for (ensemble,) in training.boost(rows, "units", lit(0), [untrained]):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
    recomputed_model = BoostedModel(ensemble)
    np.testing.assert_array_equal(
        _predict(recomputed_model, demand), _predict(model, demand)
    )


def test_joint_training_on_disjoint_segments_matches_separate_training(
    model, rows, demand
):
    zero_sales_df = rows.withColumns({"units": lit(0), "owner": lit(1)})
    combined_df = rows.withColumn("owner", lit(0)).unionByName(zero_sales_df)
    first_model, zero_sales_model, empty_model = fit_models_jointly(
        combined_df, col("owner"), [FAST_SETTINGS] * 3, FEATURES
    )
    np.testing.assert_allclose(
        _predict(first_model, demand), _predict(model, demand), rtol=1e-4
    )
    assert not _predict(zero_sales_model, demand).any()
    assert not _predict(empty_model, demand).any()


def test_resuming_from_checkpoint_produces_same_model(
    spark, model, rows, demand, tmp_path
):
    estimator = BoostedTrees(FAST_SETTINGS, FEATURES)
    estimator.fit_in_stages(rows, str(tmp_path), every=4, stop_after=8)
    assert len(load_latest_stage(spark, str(tmp_path)).ensemble.trees) == 8
    resumed_model = estimator.fit_in_stages(rows, str(tmp_path), every=4)
    assert len(list(tmp_path.iterdir())) == 5
    np.testing.assert_array_equal(
        _predict(resumed_model, demand), _predict(model, demand)
    )
    with pytest.raises(ValueError, match="other settings"):
        BoostedTrees(replace(FAST_SETTINGS, seed=1), FEATURES).fit_in_stages(
            rows, str(tmp_path)
        )


def test_reloaded_model_resolves_features_by_name(spark, model, rows, tmp_path):
    model.save(spark, str(tmp_path))
    reloaded_model = BoostedModel.load(spark, str(tmp_path))
    assert (reloaded_model.ensemble.settings, reloaded_model.features) == (
        FAST_SETTINGS,
        tuple(FEATURES),
    )
    reordered_df = reloaded_model.transform(rows.select(*reversed(rows.columns)))
    assert_same_rows(
        reordered_df["row", "forecast"], model.transform(rows)["row", "forecast"]
    )


@pytest.mark.parametrize("loss", [Tweedie(1.0), Tweedie(1.7), Squared()], ids=str)
def test_other_losses_recover_true_rate(rows, demand, loss):
    forecasts = _predict(
        BoostedTrees(replace(FAST_SETTINGS, loss=loss), FEATURES).fit(rows), demand
    )
    assert forecasts.min() >= 0
    assert np.mean((forecasts - demand.rate) ** 2) < 0.05 * demand.rate.var()


def test_pinball_loss_estimates_target_quantile(rows, demand):
    settings = replace(FAST_SETTINGS, loss=Pinball(0.9), n_rounds=40)
    forecasts = _predict(BoostedTrees(settings, FEATURES).fit(rows), demand)
    assert (
        np.mean(demand.units < forecasts - 0.5)
        < 0.9
        < np.mean(demand.units <= forecasts + 0.5)
    )


def test_transform_before_fit_raises(rows):
    with pytest.raises(NotTrainedError):
        BoostedTrees().transform(rows)


def test_rejects_negative_target(rows):
    with pytest.raises(ValueError, match="at least 0"):
        BoostedTrees(FAST_SETTINGS, FEATURES).fit(
            rows.withColumn("units", col("units") - 1)
        )


@pytest.mark.parametrize(
    "change", [{"learning_rate": 0}, {"max_leaves": 1}, {"max_bins": 300}]
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError, match=next(iter(change))):
        BoostingSettings(**change)
