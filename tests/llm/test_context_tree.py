"""Test context-tree weighting and the unigram baseline against reference implementations."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from aislecast.llm.context_tree import ContextTreeModel
from aislecast.llm.unigram import UnigramModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs,
    generate_text,
    make_dirty_docs,
    words_of,
)
from tests.support import make_frame, to_pandas

TRAINING_TEXTS = [
    "The cat sat on the mat",
    "the  cat\tate",
    "the cat ate",
    None,
    "Ça va? ça VA",
]
SCORING_TEXTS = ["the cat sat", "a dog", "ÇA", *EDGE_CASE_TEXTS[:5]]


def _iter_bit_contexts(text: str | None, depth: int):
    """Yield (earlier bits of the byte, preceding bytes in reverse order, bit) for each bit of a text."""
    padded = b"\n" * depth + " ".join(words_of(text)).encode() + b"\n"
    for position in range(depth, len(padded)):
        bits = f"{padded[position]:08b}"
        for i in range(8):
            yield bits[:i], padded[position - depth : position][::-1], int(bits[i])


def _weighted_probability(seen: list[tuple[bytes, int]]) -> float:
    """Recursively compute the CTW probability of the (remaining context, bit) pairs in ``seen``."""
    kt_estimate = 1.0
    counts = [0, 0]
    children = defaultdict(list)
    for context, bit in seen:
        kt_estimate *= (counts[bit] + 0.5) / (sum(counts) + 1)
        counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (kt_estimate + math.prod(map(_weighted_probability, children.values()))) / 2
        if children
        else kt_estimate
    )


def _reference_code_length(text: str | None, depth: int) -> float:
    trees = defaultdict(list)
    for training_text in TRAINING_TEXTS:
        for prefix, context, bit in _iter_bit_contexts(training_text, depth):
            trees[prefix].append((context, bit))
    return -sum(
        math.log2(
            _weighted_probability([*trees[prefix], (context, bit)])
            / _weighted_probability(trees[prefix])
        )
        for prefix, context, bit in _iter_bit_contexts(text, depth)
    )


@pytest.mark.parametrize(("depth", "head_grams"), [(2, 0), (4, 10), (6, 1000)])
def test_code_lengths_match_recursive_definition(spark, depth, head_grams):
    model = ContextTreeModel.fit(make_docs(spark, TRAINING_TEXTS), depth)
    scores = to_pandas(
        model.score(make_dirty_docs(make_docs(spark, SCORING_TEXTS)), head_grams),
        ["doc_id"],
    )
    expected = np.array([_reference_code_length(text, depth) for text in SCORING_TEXTS])
    np.testing.assert_allclose(scores.bits, expected)
    np.testing.assert_allclose(scores.log10_probability, -expected * math.log10(2))
    assert scores.n_bytes.tolist() == [
        len(" ".join(words_of(t)).encode()) + 1 for t in SCORING_TEXTS
    ]


def test_next_byte_probabilities_sum_to_one(spark):
    model = ContextTreeModel.fit(make_docs(spark, TRAINING_TEXTS))
    contexts = [int.from_bytes(context, "little") for context in (b"e ca", b"zzzz")]
    ngrams = [(byte << 32 | context,) for context in contexts for byte in range(256)]
    lengths = to_pandas(model.code_lengths(make_frame(spark, ngrams, "item long")))
    np.testing.assert_allclose(
        (2.0**-lengths.bits).groupby(lengths["item"] % 2**32).sum(), [1, 1]
    )


def test_long_unseen_text_has_fewer_bits_per_byte_than_its_reverse(spark):
    model = ContextTreeModel.fit(
        make_docs(spark, [generate_text(seed, 500) for seed in range(20)])
    )
    text = generate_text(99, 400_000)
    scores = to_pandas(model.score(make_docs(spark, [text, text[::-1]])), ["doc_id"])
    assert scores.n_bytes.tolist() == [len(text) + 1] * 2
    assert scores.bits_per_byte[0] < 2.5 < 5 < scores.bits_per_byte[1]


def test_models_handle_empty_training_and_scoring_input(spark):
    empty_df = make_docs(spark, [])
    ctw_model = ContextTreeModel.fit(empty_df)
    unigram_model = UnigramModel.fit(empty_df)
    assert ctw_model.score(make_docs(spark, ["ab"])).first().bits == 24
    assert unigram_model.score(make_docs(spark, ["ab"])).first() == (0, 2, 0, 0.0)
    assert (
        ctw_model.score(empty_df).isEmpty() and unigram_model.score(empty_df).isEmpty()
    )


@pytest.mark.parametrize("head_words", [2, 1000])
def test_unigram_model_uses_add_one_smoothing(spark, head_words):
    training_texts = TRAINING_TEXTS + EDGE_CASE_TEXTS[-2:]
    scoring_texts = SCORING_TEXTS + EDGE_CASE_TEXTS[-2:]
    counts = Counter(
        token for text in training_texts for token in [*words_of(text), ""]
    )
    model = UnigramModel.fit(make_docs(spark, training_texts))
    rows = sorted(
        model.score(
            make_dirty_docs(make_docs(spark, scoring_texts)), head_words
        ).collect()
    )
    for text, row in zip(scoring_texts, rows, strict=True):
        token_counts = np.array([counts[token] for token in [*words_of(text), ""]])
        expected = np.log10(
            (token_counts + 1) / (counts.total() + len(counts) + 1)
        ).sum()
        assert row[1:] == (
            len(token_counts),
            np.count_nonzero(token_counts),
            pytest.approx(expected),
        )
