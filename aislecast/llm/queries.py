"""Predefined jobs that run the corpus operators on the Parquet tables in a data directory.

``documents`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id``, ``quality`` and
``toxic``; ``embeddings`` has ``vec_id`` and ``embedding``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, lit, sha2

from aislecast.llm.bpe import BpeCodec
from aislecast.llm.context_tree import ContextTreeModel
from aislecast.llm.embedding_dedup import find_near_duplicates
from aislecast.llm.exact_dedup import find_exact_duplicates
from aislecast.llm.jaccard import JaccardJoin
from aislecast.llm.mixing import assign_cyclic_weights, mix_sources
from aislecast.llm.passages import find_passages, remove_passages
from aislecast.llm.quality import QualityModel
from aislecast.llm.sharding import assign_shards, text_group_key, text_size
from aislecast.llm.tables import CorpusTables, in_fold, tokenizer_path
from aislecast.llm.toxicity import ToxicityModel
from aislecast.llm.unigram import UnigramModel


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under context-tree weighting and a unigram baseline.

    Both models are trained on six of seven folds; the remaining fold is flagged ``held_out``.
    """
    docs = CorpusTables(spark, data_dir).documents
    held_out = in_fold(2, 7)
    train_df = docs.filter(~held_out)
    unigram_model = UnigramModel.fit(train_df)
    baseline_df = unigram_model.score(docs).withColumnRenamed(
        "log10_probability", "base_score"
    )
    return baseline_df.join(
        ContextTreeModel.fit(train_df).score(docs), "doc_id"
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(unigram_model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word usage in a mix with sources weighted 1, 2, 3, 1, ... in name order."""
    docs = CorpusTables(spark, data_dir).documents
    usage_df = mix_sources(docs, assign_cyclic_weights(docs, (1, 2, 3))).usage()
    return usage_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's quality with a model trained on the labels of two of three folds."""
    tables = CorpusTables(spark, data_dir)
    held_out = in_fold(1, 3)
    model = QualityModel.fit(tables.documents, tables.labels.filter(~held_out))
    return _select_predictions(model.score(tables.documents), held_out)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    sized_df = CorpusTables(spark, data_dir).documents.select(
        "doc_id",
        text_size().alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        text_group_key().alias("group"),
    )
    sharded_df = assign_shards(sized_df, 16, col("group"), col("size")).drop("group")
    return sharded_df.withColumn("grown_shard", lit(None).cast("int"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, returning the token count and SHA-256 digests of both results."""
    docs = CorpusTables(spark, data_dir).documents
    codec = BpeCodec.compile(docs, tokenizer_path())
    return codec.round_trip(docs).select(
        "doc_id",
        expr("length(token_ids) div 4").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with 3-word shingle Jaccard similarity >= 0.9."""
    return JaccardJoin.of(CorpusTables(spark, data_dir).documents, 3, 0.9).components()


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings linked by cosine similarity >= 0.95 and pick one to keep per group."""
    return find_near_duplicates(CorpusTables(spark, data_dir).embeddings, 0.95).groups


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's toxicity, learning insult terms from the labels of four of five folds."""
    tables = CorpusTables(spark, data_dir)
    held_out = in_fold(0, 5)
    model = ToxicityModel.fit(tables.documents, tables.labels.filter(~held_out))
    return _select_predictions(model.score(tables.documents), held_out)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group texts that are identical ignoring whitespace and pick one document to keep per group."""
    return find_exact_duplicates(CorpusTables(spark, data_dir).documents)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    docs = CorpusTables(spark, data_dir).documents
    return remove_passages(docs, find_passages(docs))


def _select_predictions(scores_df: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    extra_cols = [name for name in scores_df.columns if name not in ("doc_id", "score")]
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_cols
    )
