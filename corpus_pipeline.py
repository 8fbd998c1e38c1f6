"""Corpus preprocessing pipeline: toxicity filtering, deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
Its output is materialized as Parquet and read back as the next stage's ``docs``, so losing an
executor only requires recomputing the current stage. All stages but the last preserve their input
columns.

Every stage accepts empty tables, null or empty texts and extra columns. Rows with a null ``doc_id``
are dropped, and for a duplicate ``doc_id`` the row with the lexicographically greatest text is
kept. Source mixing may then repeat a document, and each repetition is encoded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from aislecast.llm.bpe import BpeCodec
from aislecast.llm.exact_dedup import drop_exact_duplicates
from aislecast.llm.jaccard import drop_near_duplicates
from aislecast.llm.mixing import assign_cyclic_weights, mix_sources
from aislecast.llm.tables import CorpusTables, in_fold, tokenizer_path
from aislecast.llm.toxicity import ToxicityModel, drop_toxic
from aislecast.storage import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the clause grammar flags as toxic. One of five label folds is held out."""
    train_labels = CorpusTables(spark, sf_dir).labels.filter(~in_fold(0, 5))
    return drop_toxic(docs, ToxicityModel.fit(docs, train_labels))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts, ignoring whitespace. All blank texts count as duplicates of each other."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster linked by Jaccard similarity >= 0.8 on 5-word shingles."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources with weights 1, 2, 3, 1, ... in name order, returning a row per document and epoch.

    Texts without words are never sampled. ``n_chars`` is recomputed because a text may be truncated
    at a block boundary.
    """
    mixed_df = mix_sources(docs, assign_cyclic_weights(docs, (1, 2, 3))).documents()
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, returning ``doc_id``, ``n_tokens`` and the packed ``token_ids``."""
    return BpeCodec.compile(docs, tokenizer_path()).encode(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("jaccard_near_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = CorpusTables(spark, sf_dir).documents
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
