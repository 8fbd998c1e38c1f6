"""Tests for the quality classifier: log-count ratios, convergence and held-out accuracy."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from aislecast.llm.quality import QualityModel, QualitySettings, fit_hinge, indicators
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs,
    generate_text,
    make_dirty_docs,
    add_conflicting_columns,
)
from tests.support import make_frame, to_pandas

LABEL_SCHEMA = "doc_id long, quality int"
SETTINGS = QualitySettings(hash_bits=16)


def _make_text(n: int) -> str:
    """Return prose for even ``n`` and synthetic low-quality text for odd ``n``."""
    words = generate_text(n, 20 + n % 60).split()
    low_quality = [
        " | ".join(words),
        "### ".join(words),
        " ".join(w for w in words[:5] for _ in range(9)),
    ]
    return low_quality[n % 3] if n % 2 else " ".join(words)


def _features(texts: list[str]) -> list[np.ndarray]:
    features, offsets = indicators(SETTINGS, pa.array(texts))
    return np.split(features.to_numpy(), offsets[1:-1])


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    docs = add_conflicting_columns(make_docs(spark, list(map(_make_text, range(200)))))
    labels = [(n, 1 - n % 2) for n in [*range(100), 0, 1]] + [
        (100, None),
        (None, 1),
        (999, 0),
    ]
    return QualityModel.fit(
        docs,
        make_frame(spark, labels, LABEL_SCHEMA),
        settings=replace(SETTINGS, sample_rows=60),
    )


def test_features_are_distinct_and_independent_of_batching():
    texts = ["a b a b", "", "B 12, c."]
    batched = _features(texts)
    assert [list(row) for row in batched] == [
        list(_features([text])[0]) for text in texts
    ]
    assert len(batched[0]) == len(set(batched[0])) == (2 + 3) + (1 + 2 + 3)


def test_log_count_ratios_use_all_labelled_rows_not_just_the_sample(model):
    features = _features(list(map(_make_text, range(100))))
    positive, negative = (
        1 + np.bincount(np.concatenate(features[n::2]), minlength=1 << 16)
        for n in (0, 1)
    )
    np.testing.assert_allclose(
        model.ratios,
        np.log(positive / positive.sum() / negative * negative.sum()),
        1e-5,
    )


def test_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(1)
    feature_mask = rng.random((40, 6)) < 0.5
    ratios = rng.normal(size=6)
    signs = np.where(feature_mask[:, 0] ^ (rng.random(40) < 0.2), 1.0, -1.0)
    settings = replace(SETTINGS, cost=1.0, max_epochs=3000, tolerance=1e-9)
    weights, bias = fit_hinge(
        [np.flatnonzero(row) for row in feature_mask], signs, ratios, settings
    )
    scaled = feature_mask * ratios
    scaled /= np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-12)

    def objective(params: np.ndarray) -> float:
        margins = signs * (scaled @ params[:-1] + params[-1])
        return params @ params / 2 + np.maximum(1 - margins, 0).sum()

    fitted_params = np.append(weights, bias)
    perturbed_params = fitted_params + rng.normal(scale=0.01, size=(2000, 7))
    assert objective(fitted_params) <= min(map(objective, perturbed_params))


def test_classifies_held_out_texts_correctly(spark, model):
    scores = to_pandas(
        model.score(make_docs(spark, {n: _make_text(n) for n in range(100, 200)}))
    )
    assert ((scores.score >= 0.5) == (scores.doc_id % 2 == 0)).all()


def test_scores_every_edge_case_row_without_truncation(spark, model):
    long_text = generate_text(0, 400_000, 20)
    docs = make_dirty_docs(
        make_docs(spark, [*EDGE_CASE_TEXTS, long_text, f"{long_text} {_make_text(1)}"])
    )
    scores = to_pandas(model.score(docs))
    assert len(scores) == docs.count() and scores.score.between(0, 1).all()
    by_id = scores.groupby("doc_id").score.first()
    assert by_id[0] == by_id[1] == by_id[2] and by_id[8] < by_id[7]


def test_score_defaults_to_one_half_without_labels(spark):
    model = QualityModel.fit(
        make_docs(spark, []), make_frame(spark, [], LABEL_SCHEMA), settings=SETTINGS
    )
    assert model.score(make_docs(spark, ["text"])).first().score == 0.5
    assert model.score(make_docs(spark, [])).isEmpty()
