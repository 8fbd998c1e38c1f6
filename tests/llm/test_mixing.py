"""Tests that source mixing meets its targets and that block contents match the reported usage."""

from collections import Counter

import numpy as np
import pytest

from aislecast.llm.mixing import (
    MixSettings,
    compute_capped_targets,
    assign_cyclic_weights,
    mix_sources,
    permute,
)
from tests.llm.corpus import make_dirty_docs
from tests.support import assert_same_rows, make_frame, to_pandas

SCHEMA = "doc_id long, text string, source string"
SETTINGS = MixSettings(block_words=16, shard_blocks=4)
WEIGHTS = {"hot": 1, "mid": 2, "tiny": 3, None: 1, "blank": 2}


def _make_text(doc_id: int, n_words: int) -> str:
    return "  ".join(f"{doc_id}:{n}" for n in range(n_words))


DOC_SIZES = [
    ("hot", 3000),
    *[("hot", n) for n in range(60)],
    *[("mid", 50)] * 40,
    ("tiny", 7),
]
DOC_SIZES += [(None, 900), ("unlisted", 30)]
ROWS = [(n, _make_text(n, size), source) for n, (source, size) in enumerate(DOC_SIZES)]
ROWS += [(500, None, "blank"), (501, " ", "blank")]


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        make_dirty_docs(make_frame(spark, ROWS, SCHEMA)), WEIGHTS, SETTINGS
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    assert compute_capped_targets([880, 100, 20, 0], [1, 2, 3, 1], MixSettings()) == [
        640,
        300,
        60,
        0,
    ]
    assert compute_capped_targets([10, 90], [1, 0], MixSettings()) == [30, 0]


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = make_frame(
        spark, [(1, "", name) for name in (None, "é", "b", "Z", "b")], SCHEMA
    )
    assert assign_cyclic_weights(docs, (1, 2, 3)) == {"Z": 1, "b": 2, "é": 3, None: 1}


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_permute_returns_key_dependent_permutation(size):
    permutations = [
        permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 2)
    ]
    assert sorted(permutations[0]) == sorted(permutations[1]) == list(range(size))
    assert size < 64 or permutations[0] != permutations[1] != sorted(permutations[1])


def test_each_source_meets_its_target_and_repeats_documents_evenly(mix):
    usage = to_pandas(mix.usage(), ["doc_id"])
    assert usage["size"].tolist() == [len((text or "").split()) for _, text, _ in ROWS]
    by_source = (
        usage.fillna("null").groupby("source").agg({"taken": "sum", "target": "first"})
    )
    assert (by_source.taken == by_source.target.round()).all()
    assert by_source.target.sum() == pytest.approx(usage["size"].sum())
    assert by_source.taken[["tiny", "blank", "unlisted"]].tolist() == [21, 0, 0]
    epochs = (usage.target / usage.source_size).fillna(0)
    min_words = np.floor(epochs) * usage["size"]
    max_words = np.ceil(epochs) * usage["size"]
    assert usage.taken.between(min_words, max_words).all()


def test_blocks_and_documents_contain_the_sampled_words(mix):
    expected_counts = +Counter(
        {str(row.doc_id): row.taken for row in mix.usage().collect()}
    )
    blocks = to_pandas(mix.blocks())
    documents = mix.documents().collect()
    word_counts = Counter(" ".join(blocks.text).split())
    assert (
        Counter(word.split(":")[0] for word in word_counts.elements())
        == expected_counts
    )
    assert (
        Counter(word for row in documents for word in row.text.split()) == word_counts
    )
    assert [row.text for row in documents if row.source == "tiny"] == [
        _make_text(101, 7)
    ] * 3
    assert mix.documents().columns == mix.docs.columns

    assert (blocks.n_words == blocks.text.str.split().str.len()).all()
    assert blocks.n_words.max() == 16 and (blocks.n_words < 16).sum() <= 3 * len(
        WEIGHTS
    )
    slots_by_shard = blocks.groupby("shard").slot.agg(sorted)
    assert all(
        slots == list(range(len(slots))) and len(slots) <= 4 for slots in slots_by_shard
    )


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix):
    rerun = mix_sources(
        make_frame(spark, ROWS[::-1], SCHEMA).repartition(5), WEIGHTS, SETTINGS
    )
    assert_same_rows(rerun.pieces, mix.pieces)


def test_empty_input_returns_empty_mix(spark):
    empty_mix = mix_sources(make_frame(spark, [], SCHEMA), {})
    assert (
        empty_mix.usage().isEmpty()
        and empty_mix.blocks().isEmpty()
        and empty_mix.documents().isEmpty()
    )
