"""Tests for passage deduplication: injected duplicates, brute-force window checks and chaining."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from aislecast.llm import arrays, seeds
from aislecast.llm import passages as search
from aislecast.llm.chaining import Match, edit_distance, score_chains
from aislecast.llm.passages import find_passages, remove_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_docs,
    generate_text,
    make_dirty_docs,
    words_of,
)

SHARED = generate_text(1, 120)
SHORT = generate_text(2, 49)
SPLIT = generate_text(3, 50).split()
TEXTS = {
    **dict(enumerate(EDGE_CASE_TEXTS)),
    10: f"{generate_text(10, 30)} {SHARED} {generate_text(11, 30)}",
    11: f"Before  it.\n{SHARED.upper()}\nAfter\tit.",
    12: f"{generate_text(12, 100)} {apply_random_edits(SHARED, 4, 7)} {generate_text(13, 100)}",
    13: f"{generate_text(14, 60_000)} {SHARED}",
    14: f"{SHARED} {generate_text(15, 40)} {SHARED}",
    20: f"{generate_text(20, 80)} {SHORT} {generate_text(21, 80)}",
    21: f"{generate_text(22, 80)} {SHORT} {generate_text(23, 80)}",
    22: f"{generate_text(24, 90)} {generate_text(24, 90)}",
    30: " ".join(SPLIT[:49]),
    31: " ".join(SPLIT[1:]),
    32: " ".join([generate_text(30, 20), *SPLIT, generate_text(31, 20)]),
    33: " ".join([generate_text(32, 20), *SPLIT, generate_text(33, 20)]),
    40: EDGE_CASE_TEXTS[-1],
}


def _levenshtein(first: list, second: list) -> int:
    row = list(range(len(second) + 1))
    for i, left in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(second):
            row.append(
                min(prev_row[j] + (left != right), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def _replace_words(text: str, positions) -> str:
    """Return ``text`` with a synthetic substitution at each of the given word positions."""
    return " ".join(
        f"{word}x" if n in positions else word for n, word in enumerate(text.split())
    )


@pytest.fixture(scope="module")
def docs(spark):
    return make_dirty_docs(make_docs(spark, TEXTS))


@pytest.fixture(scope="module")
def passages(docs):
    return find_passages(docs)


def test_finds_injected_passages_with_offsets_and_sources(passages):
    found = sorted(row for row in passages.collect() if row.doc_id != 40)
    assert [row[:6] for row in found if not row.edits] == [
        (11, 2, 122, 10, 30, 150),
        (13, 60_000, 60_120, 10, 30, 150),
        (14, 0, 120, 10, 30, 150),
        (14, 160, 280, 10, 30, 150),
        (33, 20, 70, 32, 20, 70),
    ]
    (fuzzy,) = [row for row in found if row.edits]
    assert fuzzy.doc_id == 12 and fuzzy.end - fuzzy.start > 110 and fuzzy.identity > 0.9
    duplicate = words_of(TEXTS[12])[fuzzy.start : fuzzy.end]
    source = words_of(TEXTS[10])[fuzzy.source_start : fuzzy.source_end]
    assert _levenshtein(duplicate, source) <= fuzzy.edits <= 10


def test_removes_only_later_duplicates_and_preserves_other_text(docs, passages):
    cleaned = {row.doc_id: row for row in remove_passages(docs, passages).collect()}
    assert cleaned.keys() == TEXTS.keys()
    assert [n for n in TEXTS if cleaned[n].text != (TEXTS[n] or "")] == [
        11,
        12,
        13,
        14,
        33,
        40,
    ]
    assert cleaned[11][2:] == (124, 1, 120, "Before  it.\nAfter\tit.")
    assert cleaned[14][2:] == (280, 2, 240, f"{generate_text(15, 40)} ")
    assert cleaned[40].text == ""
    assert [
        n for n in TEXTS if cleaned[n].has_repeats and not cleaned[n].n_passages
    ] == [6, 10, 32]


def test_no_fifty_word_window_remains_in_two_documents(spark):
    rng = random.Random(0)
    pool = generate_text(0, 1500).split()

    def sample_excerpt() -> str:
        start = rng.randrange(len(pool))
        return " ".join(pool[start : start + rng.randrange(20, 70)])

    texts = [
        f"{sample_excerpt()} {generate_text(n + 1, 15)} {sample_excerpt()}"
        for n in range(200)
    ]
    remaining_words = [words_of(text) for text in texts]
    for row in find_passages(make_docs(spark, texts)).collect():
        duplicate = words_of(texts[row.doc_id])[row.start : row.end]
        source = words_of(texts[row.source_id])[row.source_start : row.source_end]
        assert row.source_id < row.doc_id and len(duplicate) >= 50
        assert edit_distance(duplicate, source) <= row.edits and row.identity >= 0.8
        remaining_words[row.doc_id][row.start : row.end] = [None] * len(duplicate)
    doc_id_by_window = {}
    for doc_id, words in enumerate(remaining_words):
        for window in (tuple(words[n : n + 50]) for n in range(len(words) - 49)):
            assert (
                None in window or doc_id_by_window.setdefault(window, doc_id) == doc_id
            )


def test_finds_passages_with_evenly_spaced_edits(spark):
    steps, texts = (5, 6, 8, 10), []
    for step in steps:
        text = generate_text(100 + step, 13 * step - 1)
        texts += [text, _replace_words(text, range(step - 1, 13 * step, step))]
    found = sorted(row[:7] for row in find_passages(make_docs(spark, texts)).collect())
    ends = [13 * step - 1 for step in steps]
    assert found == [
        (2 * n + 1, 0, end, 2 * n, 0, end, 12) for n, end in enumerate(ends)
    ]


def test_finds_duplicates_despite_earlier_partial_matches(spark):
    fuzzy = generate_text(200, 60).split()
    verbatim = generate_text(201, 110).split()
    texts = [
        fuzzy[:49],
        fuzzy[11:],
        fuzzy,
        _replace_words(" ".join(fuzzy), [30]).split(),
    ]
    # The last text has only one source, where part of that passage is itself removed as a duplicate.
    texts += [verbatim[:60], verbatim[61:], verbatim, verbatim[40:100]]
    found = find_passages(
        make_docs(spark, [" ".join(words) for words in texts])
    ).collect()
    assert sorted(row[:7] for row in found) == [
        (3, 0, 60, 2, 0, 60, 1),
        (6, 0, 60, 4, 0, 60, 0),
        (7, 0, 60, 6, 40, 100, 0),
    ]


def test_tries_candidate_sources_until_one_matches(spark):
    words = generate_text(202, 60).split()
    original = " ".join(words)
    swapped = " ".join(words[25:] + words[:35])
    texts = [swapped] * 200 + [original, _replace_words(original, [10])]
    found = find_passages(make_docs(spark, texts)).filter("doc_id >= 200").collect()
    assert [row[:7] for row in found] == [(201, 0, 60, 200, 0, 60, 1)]


def test_covers_repetitive_text_without_trying_every_offset(spark):
    # Synthetic runs of a single word. The first candidate source is too short to contain a passage.
    texts = [" ".join(["la"] * n) for n in (45, 60, 300)]
    found = find_passages(make_docs(spark, texts)).collect()
    assert {(row.doc_id, row.source_id, row.edits) for row in found} == {(2, 1, 0)}
    assert {position for row in found for position in range(row.start, row.end)} == set(
        range(300)
    )
    assert len(found) <= 12


def test_segment_without_candidate_sources_skips_block_search(spark, monkeypatch):
    words = generate_text(203, 90).split()
    texts = [" ".join(part) for part in (words[:45], words[45:], words)]
    monkeypatch.setattr(
        search, "_next_passages", lambda *_: pytest.fail("there is no source")
    )
    assert find_passages(make_docs(spark, texts)).isEmpty()


def test_candidate_source_pruning_preserves_results(spark, monkeypatch):
    # Synthetic edited excerpts of one text. The popular text has too many candidate sources to list.
    rng = random.Random(2)
    pool = generate_text(204, 900).split()
    popular = generate_text(205, 60).split()

    def sample_excerpt() -> str:
        start = rng.randrange(len(pool) - 40)
        length = rng.randrange(40, 90)
        edit_positions = rng.sample(range(length), rng.randrange(8))
        return _replace_words(" ".join(pool[start : start + length]), edit_positions)

    def with_unrestricted_sources(segments, *_):
        return segments.drop("levels").withColumn(
            "sources", lit(None).cast("array<long>")
        )

    n_copies = 40 * spark.sparkContext.defaultParallelism
    copies = [popular[:49], popular[11:], *[popular] * n_copies]
    docs = make_docs(
        spark, [sample_excerpt() for _ in range(150)] + list(map(" ".join, copies))
    )
    found = sorted(find_passages(docs).collect())
    assert len({row.doc_id for row in found if row.doc_id >= 150}) == n_copies - 1
    monkeypatch.setattr(search, "with_sources", with_unrestricted_sources)
    assert found == sorted(find_passages(docs).collect())


def _find_passages(source: list[int], text: list[int]) -> list[tuple]:
    """Return the passages of ``text`` that match an earlier ``source``. Both are word hashes."""

    def make_table(doc_id: int, words: list[int]) -> pa.Table:
        flags = (np.arange(len(words)) < len(words) - 2).tobytes()
        row = {"doc_id": doc_id, "start": 0, "words": np.uint32(words).tobytes()}
        return pa.Table.from_pylist([row | {"useful": flags, "open": flags}])

    index = seeds.InvertedIndex(make_table(0, source), seeds.PassageSettings())
    return list(index.passages(make_table(1, text).to_batches()))


def test_skips_alignment_for_short_runs_that_cannot_be_extended(monkeypatch):
    # Synthetic single-word runs that appear in the opposite order in the source.
    monkeypatch.setattr(
        seeds, "aligned", lambda *_: pytest.fail("no passage is possible")
    )
    assert not _find_passages([2] * 90 + [3] * 20 + [1] * 90, [1] * 28 + [2] * 28)


def test_chain_pruning_preserves_results(monkeypatch):
    # Synthetic runs of words drawn from a small vocabulary.
    rng = random.Random(1)
    lengths = (1, 1, 2, 4, 15, 28, 45)
    texts = [
        [word for _ in range(9) for word in [rng.randrange(5)] * rng.choice(lengths)]
        for _ in range(120)
    ]
    found = list(map(_find_passages, texts[::2], texts[1::2]))
    monkeypatch.setattr(seeds.Segment, "can_repeat", lambda *_: True)
    monkeypatch.setattr(seeds.Segment, "can_grow", lambda _, source, runs: runs[2] > 0)
    assert any(found) and found == list(map(_find_passages, texts[::2], texts[1::2]))


def test_edit_count_pruning_preserves_results(monkeypatch):
    # Synthetic near-duplicates with edit counts close to the maximum allowed in a passage.
    rng, sources, texts = random.Random(3), [], []
    for vocab_size in (6, 1000) * 150:
        sources.append(
            [rng.randrange(vocab_size) for _ in range(rng.randrange(50, 75))]
        )
        texts.append(list(sources[-1]))
        for position in reversed(range(4, len(texts[-1]) - 3, rng.choice((4, 5, 6)))):
            n_deleted, n_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
            texts[-1][position : position + n_deleted] = [
                rng.randrange(vocab_size)
            ] * n_inserted
    found = list(map(_find_passages, sources, texts))
    original_fn = seeds.possible_passages
    monkeypatch.setattr(
        seeds, "possible_passages", lambda *args, **_: original_fn(*args)
    )
    monkeypatch.setattr(seeds.InvertedIndex, "_lie_together", lambda *_: True)
    assert (
        any(found)
        and not all(found)
        and found == list(map(_find_passages, sources, texts))
    )


@pytest.mark.parametrize("dtype", [np.uint32, np.uint64])
def test_stable_argsort_orders_hashes_differing_only_in_low_bits(dtype):
    rng = np.random.default_rng(0)
    hashes = rng.choice(rng.integers(0, np.iinfo(dtype).max, 50, dtype), 1000)
    hashes ^= rng.integers(0, 4, 1000, dtype)
    np.testing.assert_array_equal(
        arrays.stable_argsort(hashes), np.argsort(hashes, kind="stable")
    )


def test_empty_input_has_no_passages(spark):
    empty_df = make_docs(spark, [])
    assert remove_passages(empty_df, find_passages(empty_df)).isEmpty()


POSITION_STRATEGY = st.integers(0, 60)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.builds(Match, POSITION_STRATEGY, POSITION_STRATEGY, st.integers(3, 9)),
        max_size=25,
    )
)
def test_fenwick_tree_chain_scores_match_brute_force(matches):
    matches, expected = sorted(matches), []
    for start, source_start, length in matches:
        gains = [
            score
            - 0.25
            * (start + source_start - prev_start - prev_source_start - 2 * prev_length)
            for (prev_start, prev_source_start, prev_length), score in zip(
                matches, expected
            )
            if prev_start + prev_length - 3 < start
            and prev_source_start + prev_length - 3 < source_start
        ]
        expected.append(length + max([0, *gains]))
    assert score_chains(matches, 3, 0.25)[0] == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3)), st.lists(st.integers(0, 3)))
def test_bit_parallel_edit_distance_matches_levenshtein(first, second):
    assert edit_distance(first, second) == _levenshtein(first, second)
