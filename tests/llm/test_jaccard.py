"""Test the Jaccard join and connected components against brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from aislecast.llm import jaccard
from aislecast.llm.components import connected_components
from aislecast.llm.jaccard import JaccardJoin, drop_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    apply_random_edits,
    make_docs,
    generate_text,
    make_dirty_docs,
    words_of,
)
from tests.support import make_frame


def _generate_texts() -> list[str | None]:
    edit_chain = [generate_text(0, 200)]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 2))
    near_duplicates = [
        apply_random_edits(generate_text(n % 5 + 1, 40 * (n % 5 + 1)), n, n % 7)
        for n in range(90)
    ]
    small_vocab = [generate_text(n, 3 + n % 25, 2) for n in range(150)]
    shared_footer = [
        f"{generate_text(n + 500, n)} {generate_text(7, 60)}" for n in range(25)
    ]
    at_threshold = [
        " ".join(f"t{n}" for n in range(length)) for length in (8, 9, 11, 12)
    ]
    long_texts = [
        generate_text(8, 60_000),
        apply_random_edits(generate_text(8, 60_000), 1, 100),
        generate_text(8, 30_000),
    ]
    texts = [*EDGE_CASE_TEXTS * 2, "ONE", "one two"]
    texts += [
        *edit_chain,
        *near_duplicates,
        *small_vocab,
        *shared_footer,
        *at_threshold,
        *long_texts,
    ]
    return random.Random(1).sample(texts, len(texts))


def _shingles(text: str | None, width: int) -> frozenset:
    words = words_of(text)
    ngrams = [
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    ]
    return frozenset(ngrams if words else [])


@pytest.mark.parametrize(
    ("width", "threshold", "fragment_starts"),
    [(3, "0.9", jaccard.FRAGMENT_STARTS), (5, "0.8", (5,)), (5, "0.5", ())],
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, width, threshold, fragment_starts
):
    monkeypatch.setattr(jaccard, "_POSTINGS_PER_TILE", 8)
    texts = _generate_texts()
    shingle_sets = [_shingles(text, width) for text in texts]
    links = {
        (a, b): overlap
        for a, b in combinations(range(len(shingle_sets)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and overlap
        >= Fraction(threshold) * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    }
    roots = find_connected_components(range(len(shingle_sets)), links)
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else i
        for i, shingles in enumerate(shingle_sets)
    ]

    join = JaccardJoin.of(
        make_dirty_docs(make_docs(spark, texts)),
        width,
        float(threshold),
        fragment_starts,
    )
    expected = [
        (i, len(shingles), roots[i], canonical_ids[i])
        for i, shingles in enumerate(shingle_sets)
    ]
    assert sorted(join.components().collect()) == expected
    expected_links = [
        (*pair, overlap)
        for pair, overlap in links.items()
        if set(pair) <= set(canonical_ids)
    ]
    assert sorted(join.links().select("a", "b", "overlap").collect()) == expected_links


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_similar = JaccardJoin._similar

    def spy_similar(join, pairs):
        pair_counts.append(pairs.count())
        return original_similar(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_similar", spy_similar)
    texts = [
        None,
        "",
        *[apply_random_edits(generate_text(0, 200), n, 1) for n in range(1000)],
        generate_text(1, 200),
    ]
    docs = make_dirty_docs(make_docs(spark, texts))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 1, 2, 1002]
    assert sum(pair_counts) < 10 * len(texts)


def test_link_counts_include_exact_duplicates_on_both_sides(spark):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[generate_text(0, 200)] * 150,
        generate_text(1, 200),
    ]
    texts += [
        apply_random_edits(generate_text(0, 200), n % 6, n % 6) for n in range(15)
    ]
    shingle_sets = [_shingles(text, 5) for text in texts]
    expected_counts = Counter()
    for a, b in combinations(range(len(shingle_sets)), 2):
        if shingle_sets[a] and 5 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            expected_counts.update([a, b])
    counts_df = JaccardJoin.of(make_dirty_docs(make_docs(spark, texts))).link_counts()
    assert sorted(counts_df.collect()) == [
        (i, expected_counts[i]) for i in range(len(texts))
    ]


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin.of(make_docs(spark, [])).components().isEmpty()


def test_finds_chain_and_star_components_across_partitions(spark):
    chain_nodes = random.Random(2).sample(range(-50, 50), 100)
    edges = [*zip(chain_nodes, chain_nodes[1:]), *[(n, n + 1) for n in range(100, 200)]]
    edges += [(999, n) for n in range(300, 400)] + [(500, 500), (600, 601), (601, 600)]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    try:
        result_df = connected_components(
            make_frame(spark, [*edges, (None, 1)], "a long, b long")
        )
    finally:
        spark.conf.unset(conf_key)
    assert sorted(result_df.collect()) == sorted(
        item for item in roots.items() if item[0] != item[1]
    )
