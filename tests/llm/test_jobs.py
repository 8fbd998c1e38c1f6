"""Tests for the corpus jobs and the pipeline on the shared tables and on edge-case inputs."""

import hashlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, when
from tokenizers import Tokenizer

import corpus_pipeline
from aislecast.llm import queries, queries_sql
from aislecast.llm.tables import tokenizer_path
from aislecast.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_docs,
    generate_text,
    make_dirty_docs,
)
from tests.support import assert_same_rows, make_frame, run_sql, to_pandas

SQL_BY_JOB = {
    queries.context_tree_scores: queries_sql.WORD_BASELINE_SCORES,
    queries.jaccard_components: queries_sql.SHINGLE_COMPONENTS,
    queries.exact_duplicates: queries_sql.WHITE_SPACE_DUPLICATES,
}


def _write_tables(spark, docs, folder) -> str:
    source_col = when(col("doc_id") % 2 == 0, "even")
    docs = docs.withColumns(
        {"source": source_col, "n_chars": length("text").cast("long")}
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    make_frame(spark, [], "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, medium, job):
    expected = run_sql(SQL_BY_JOB[job], medium, ["documents"])
    assert_same_rows(job(spark, medium).select(*expected.column_names), expected)


@pytest.mark.parametrize(
    ("job", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifiers_predict_held_out_labels_without_leakage(
    spark, medium, tmp_path, job, label
):
    scores = job(spark, medium)
    labels = pq.read_table(f"{medium}/labels.parquet").to_pandas()
    holdout = to_pandas(scores).merge(labels).query("held_out")
    assert (holdout.predicted == holdout[label]).groupby(
        holdout[label]
    ).mean().min() > 0.8

    labels[label] ^= labels.doc_id.isin(holdout.doc_id)
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium}/documents.parquet")
    assert_same_rows(job(spark, str(tmp_path)), scores)


def test_bpe_round_trip_digests_match_tokenizers_library(spark, small):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = []
    for doc in pq.read_table(f"{small}/documents.parquet").to_pylist():
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        payloads = np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, False).encode()
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *[hashlib.sha256(p).hexdigest() for p in payloads],
            )
        )
    assert sorted(queries.bpe_round_trip(spark, small).collect()) == sorted(expected)


def test_each_pipeline_stage_takes_effect_on_edge_case_documents(spark, tmp_path):
    injected_texts = {
        10: generate_text(1, 300),
        11: f"{generate_text(2, 100)}. You are an idiot.",
        12: generate_text(3, 30_000),
        13: generate_text(1, 300).replace(" ", "  "),
        14: apply_random_edits(generate_text(3, 30_000), 0, 50),
    }
    docs = make_dirty_docs(
        make_docs(spark, dict(enumerate(EDGE_CASE_TEXTS)) | injected_texts)
    )
    folder = _write_tables(spark, docs, tmp_path)
    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder), name))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])

    ids = [
        {row.doc_id for row in result.select("doc_id").collect()} for result in results
    ]
    dropped_ids = [before - after for before, after in zip(ids, ids[1:4])]
    assert dropped_ids == [{11, None}, {0, 1, 10}, {14}]
    mixed_rows = results[-2].collect()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    assert [row.text for row in mixed_rows if row.doc_id == 13] == [
        injected_texts[13]
    ] * 3
    assert all(row.n_chars == len(row.text) for row in mixed_rows)
    expected = [(row.doc_id, len(tokenizer.encode(row.text).ids)) for row in mixed_rows]
    assert sorted(results[-1].select("doc_id", "n_tokens").collect()) == sorted(
        expected
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    folder = _write_tables(spark, make_docs(spark, []), tmp_path)
    assert corpus_pipeline.run(spark, folder).isEmpty()
