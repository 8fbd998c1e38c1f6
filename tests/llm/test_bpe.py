"""Test the BPE codec against the tokenizers library, and the lexicon against a plain dict."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aislecast.llm.bpe import BpeCodec
from aislecast.llm.lexicon import Lexicon
from aislecast.llm.tables import tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs, generate_text, make_dirty_docs
from tests.support import make_frame

# Synthetic text fragments that cover tokenizer edge cases.
TEXT_FRAGMENTS = [
    *"the The cat's I'LL don't 1234 ... -- é ΟΔΟΣ İ ß 漢字 かな 😀 ' < |> </w>".split(),
    *[" ", " ", " ", "  ", "\n", "\r\n\t", "\xa0", "\x85", " ", "\u3000"],
    *["\x00", "\x1f", "\u200d", "e\u0301", "\u0301"],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
]


def _generate_texts() -> list[str | None]:
    rng = random.Random(0)
    fragment_texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=40)) for _ in range(300)]
    unicode_texts = [
        "".join(chr(rng.randrange(0xD7FF)) for _ in range(60)) for _ in range(50)
    ]
    long_word = "".join(rng.choices("theranio", k=30_000))
    return [
        *EDGE_CASE_TEXTS,
        *fragment_texts,
        *unicode_texts,
        long_word,
        generate_text(1, 50_000),
    ]


@pytest.mark.parametrize(
    ("name", "lexicon_words"),
    [("word_bpe_49k.json", 0), ("word_bpe_49k.json", 5000), ("byte_bpe_50k.json", 500)],
)
def test_encode_and_decode_match_tokenizers_library(spark, name, lexicon_words):
    texts = _generate_texts()
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    docs = make_dirty_docs(make_docs(spark, texts))
    codec = BpeCodec.compile(docs, tokenizer_path(name), lexicon_words)
    rows = codec.decode(codec.encode(docs)).collect()
    assert len(rows) == docs.count()
    for row in (row for row in rows if row.doc_id is not None):
        expected_ids = tokenizer.encode(
            texts[row.doc_id] or "", add_special_tokens=False
        ).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == expected_ids
        assert row.text == tokenizer.decode(expected_ids, skip_special_tokens=False)


def test_decode_handles_empty_input_and_null_or_unknown_token_ids(spark):
    codec = BpeCodec.compile(make_docs(spark, []), tokenizer_path())
    assert codec.decode(codec.encode(make_docs(spark, []))).isEmpty()
    encoded_df = make_frame(
        spark, [(1, None), (2, b"\xff" * 4)], "doc_id long, token_ids binary"
    )
    assert [row.text for row in codec.decode(encoded_df).collect()] == ["", ""]


WORD_STRATEGY = st.text("ab\xe9", max_size=5).map(str.encode)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(WORD_STRATEGY, st.lists(st.integers(0, 3), max_size=4)),
    st.lists(WORD_STRATEGY),
)
def test_lexicon_lookup_matches_source_dict(entries, extra_words):
    queries = [*entries, *extra_words]
    is_known, word_indices, token_ids = Lexicon.compile(entries).look_up(
        pa.array(queries, pa.binary())
    )
    actual = [
        token_ids[word_indices == i].tolist() if is_known[i] else None
        for i in range(len(queries))
    ]
    assert actual == [entries.get(word) for word in queries]


def test_memory_mapped_lexicon_shares_suffix_states(tmp_path):
    prefixes = {b"w": 1, b"t": 2, b"b": 3}
    suffixes = {b"alked": 8, b"alking": 9}
    entries = {a + b: [prefixes[a], suffixes[b]] for a in prefixes for b in suffixes}
    (tmp_path / "lexicon").write_bytes(Lexicon.compile(entries).to_bytes())
    lexicon = Lexicon.open(str(tmp_path / "lexicon"))
    assert (
        lexicon.n_states
        == Lexicon.compile({b"walked": [], b"walking": []}).n_states
        == 10
    )
    assert lexicon.look_up(pa.array([b"talking", b"talk"]))[2].tolist() == [2, 9]
