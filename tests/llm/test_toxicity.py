"""Tests for the clause grammar and the learned insult lexicon. All abusive text is synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from aislecast.llm.clause_grammar import CASCADE, GRAMMAR, Role
from aislecast.llm.toxicity import ToxicityModel, ToxicitySettings, drop_toxic
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs,
    generate_text,
    make_dirty_docs,
    add_conflicting_columns,
)
from tests.support import make_frame, to_pandas

LABEL_SCHEMA = "doc_id long, toxic int"

EVIDENCE_BY_TEXT = {
    "You are an idiot.": 3,
    "Idiot, you!": 3,
    "What a stupid mistake.": 1,
    "You came. What a stupid mistake.": 1,
    "You are not an idiot.": 0.3,
    "Maybe not, you moron": 3,
    "I will kill you.": 3,
    "I’ll HURT you": 3,
    "I will never hurt you.": 0.3,
    "Kill the process before you leave.": 0,
    "The witness said you are an idiot.": 0.6,
    "“You idiot. You moron.” That is how the letter began.": 1.2,
    'An open " quote ends with its line\nyou idiot': 3,
    "you": 0,
    "moron": 1,
}


def test_clauses_are_weighted_by_target_negation_and_reported_speech():
    _, n_clauses, evidence = ToxicityModel().match(pa.array(list(EVIDENCE_BY_TEXT)))
    assert dict(zip(EVIDENCE_BY_TEXT, evidence)) == pytest.approx(EVIDENCE_BY_TEXT)
    assert n_clauses.tolist() == [1] * 9 + [0, 1, 2, 1, 0, 1]


def test_composed_grammar_matches_sequential_transducers():
    roles = np.random.default_rng(0).integers(Role.LINE_END + 1, size=20_000)
    outputs, weights = roles, 1
    for transducer in CASCADE:
        outputs, factors = transducer.run(outputs)
        weights = weights * factors
    np.testing.assert_allclose(GRAMMAR.run(roles), (outputs, weights))


def test_learns_insults_and_stems_but_ignores_words_from_duplicated_text(spark):
    def make_text(n: int) -> str:
        abuse = (
            f"Grumbl{n % 40}x {generate_text(-n, 5, 300)} snarf" if n % 5 == 0 else ""
        )
        return f"{generate_text(n, 30, 300)} {abuse}. {generate_text(n + 1000, n % 50, 300)}"

    duplicated_text = f"{make_text(0)} lighthouse keeper"
    texts = {n: make_text(n) for n in range(300)} | dict.fromkeys(
        range(1000, 2000, 5), duplicated_text
    )
    labels = [(n, int(n % 5 == 0)) for n in texts] + [(1, None), (None, 1), (0, 1)]
    train_df = add_conflicting_columns(make_docs(spark, texts))
    model = ToxicityModel.fit(train_df, make_frame(spark, labels, LABEL_SCHEMA))
    assert "grumbl*" in model.insults and not any(
        term[0] in "lk" for term in model.insults
    )

    held_out = {n: make_text(n) for n in range(300, 400)} | {
        400: "grumblest grumblers",
        401: None,
    }
    docs = make_dirty_docs(make_docs(spark, held_out))
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in held_out if n % 5
    ]


def test_fit_keeps_all_predictive_terms_or_raises_above_max_insults(spark):
    texts = [
        f"w{n} {'snarf' if n % 5 == 0 else 'fine'} {generate_text(n, 20, 50)}"
        for n in range(100)
    ]
    docs = make_docs(spark, texts)
    labels = make_frame(spark, [(n, int(n % 5 == 0)) for n in range(100)], LABEL_SCHEMA)
    model = ToxicityModel.fit(docs, labels, settings=ToxicitySettings(max_insults=3))
    assert set(model.insults) == {"snarf", "snar*", "snarf*"}
    with pytest.raises(ValueError, match="3 insults, but max_insults is 2"):
        ToxicityModel.fit(docs, labels, settings=ToxicitySettings(max_insults=2))


def test_grammar_scores_full_text_of_every_row_without_labels(spark):
    model = ToxicityModel.fit(make_docs(spark, []), make_frame(spark, [], LABEL_SCHEMA))
    docs = make_dirty_docs(
        make_docs(
            spark,
            [*EDGE_CASE_TEXTS, f"{generate_text(0, 400_000)}. You idiot", "stupid"],
        )
    )
    scores = to_pandas(model.score(docs))
    assert len(scores) == docs.count() and scores.score.between(0, 1).all()
    assert scores.doc_id[scores.score >= 0.5].tolist() == [7]
    assert model.score(make_docs(spark, [])).isEmpty()


def test_scores_text_with_invalid_utf8(spark):
    """Score a synthetic text that starts with invalid UTF-8 bytes."""
    docs = spark.sql(
        "SELECT 1 AS doc_id, CAST(X'FFC3' AS STRING) || ' you idiot' AS text"
    )
    assert ToxicityModel().score(docs).first().evidence == 3
