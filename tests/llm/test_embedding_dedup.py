"""Test embedding near-duplicate detection against brute-force pairwise cosine similarity."""

from types import SimpleNamespace

import numpy as np
import pytest

from aislecast.llm.embedding_dedup import (
    GraphSettings,
    _find_similar_pairs,
    find_near_duplicates,
)
from aislecast.llm.small_world import SmallWorld
from tests.llm.corpus import find_connected_components, add_conflicting_columns
from tests.support import make_frame, to_pandas

SCHEMA = "vec_id long, embedding array<double>"


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Unrelated vectors, pairs on both sides of the threshold, a dense cluster and exact duplicates."""
    rng = np.random.default_rng(0)
    unrelated = rng.normal(size=(2000, 48))
    perturbed = unrelated[:400] + rng.normal(scale=0.32, size=(400, 48))
    cluster = unrelated[-1] + rng.normal(scale=0.1, size=(600, 48))
    return rng.permutation(
        np.vstack([unrelated, 3 * perturbed, cluster, np.repeat(perturbed[:5], 20, 0)])
    )


def test_finds_near_duplicates_with_high_recall_and_no_false_positives(spark, vectors):
    adjacency = (_l2_normalize(vectors) @ _l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = np.array(
        list(
            find_connected_components(
                range(len(vectors)), np.argwhere(adjacency).tolist()
            ).values()
        )
    )
    embeddings_df = make_frame(spark, list(enumerate(vectors.tolist())), SCHEMA)
    result = find_near_duplicates(embeddings_df, 0.95, GraphSettings(first_beam=1))
    groups = to_pandas(result.groups, ["vec_id"])
    audits = to_pandas(result.audits)

    true_degrees = adjacency.sum(axis=1)
    assert (groups.n_links <= true_degrees).all() and groups.n_links.sum() % 2 == 0
    assert groups.n_links.sum() >= 0.98 * true_degrees.sum()
    assert groups.n_links[true_degrees == 1].mean() >= 0.98
    assert (roots[groups.component_id] == roots).all()
    assert (groups.component_id == roots).mean() > 0.99
    assert (groups.kept == (groups.vec_id == groups.component_id)).all()
    assert audits.n_vectors.sum() == len(np.unique(vectors, axis=0))
    assert (audits.beam > 1).all() and (audits.recall >= 0.97).all()


def test_similar_pairs_are_deduplicated_across_search_directions():
    def make_stub_shard(*hits: tuple[int, int]) -> SimpleNamespace:
        return SimpleNamespace(
            ids=range(10), exact=None, matches=lambda *_: [np.array(hits).T]
        )

    def collect_pairs(
        left: SimpleNamespace, right: SimpleNamespace
    ) -> list[tuple[int, int]]:
        return sorted(
            pair
            for batch in _find_similar_pairs(left, right, 0.95)
            for pair in zip(*batch)
        )

    left = make_stub_shard((1, 0), (7, 0), (2, 0), (9, 0))
    right = make_stub_shard((0, 1), (0, 7))
    assert collect_pairs(left, right) == [(0, 1), (0, 2), (0, 7), (0, 9)]
    single_shard = make_stub_shard((0, 0), (0, 1), (1, 0), (9, 0))
    assert collect_pairs(single_shard, single_shard) == [(0, 1), (0, 9)]


def test_graph_layers_shrink_and_have_bounded_degree(vectors):
    graph = SmallWorld.build(
        _l2_normalize(vectors).astype(np.float32), degree=8, beam=24
    )
    assert [neighbors.shape for neighbors in graph.layers] == [
        (3100, 16),
        (387, 16),
        (48, 16),
        (6, 16),
    ]
    for neighbors in graph.layers:
        assert neighbors.max() < len(neighbors) and (neighbors.max(axis=1) >= 0).all()
        assert (neighbors != np.arange(len(neighbors))[:, None]).all()


def test_invalid_vectors_match_nothing_and_duplicate_ids_count_once(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    valid_vectors = [[1.0, 0.0], [1e300, 1e298], [1e-310, 0.0], [1.0, 0.0]]
    valid_vectors += [[0.0, 1.0], [1.0, 0.0, 0.0], [2.0]]
    rows = [
        *enumerate(invalid_vectors + valid_vectors),
        (12, [1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    groups = find_near_duplicates(
        add_conflicting_columns(make_frame(spark, rows, SCHEMA))
    ).groups
    expected_duplicates = {n: (n, 3, 12, n == 12) for n in range(12, 16)}
    assert sorted(groups.collect()) == [
        expected_duplicates.get(n, (n, 0, n, True)) for n in range(19)
    ]


def test_threshold_is_applied_in_double_precision(spark):
    angles = [0, np.arccos(0.95 + 1e-12), -np.arccos(0.95 - 1e-12)]
    rows = [(n, [np.cos(angle), np.sin(angle)]) for n, angle in enumerate(angles)]
    groups = find_near_duplicates(make_frame(spark, rows, SCHEMA)).groups
    assert [row.n_links for row in sorted(groups.collect())] == [1, 1, 0]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(make_frame(spark, [], SCHEMA)).groups.isEmpty()
