"""Input tables, holdout splits and tokenizer paths for the built-in corpus jobs."""

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


@dataclass(frozen=True)
class CorpusTables:
    """Lazily reads each table from ``<folder>/<table>.parquet``, a file or a directory."""

    spark: SparkSession
    folder: str

    @cached_property
    def documents(self) -> DataFrame:
        """One row per document: its id, text and source."""
        return self.spark.read.parquet(f"{self.folder}/documents.parquet")

    @cached_property
    def labels(self) -> DataFrame:
        """Quality and toxicity labels for a subset of the documents."""
        return self.spark.read.parquet(f"{self.folder}/labels.parquet")

    @cached_property
    def embeddings(self) -> DataFrame:
        """One row per embedding vector."""
        return self.spark.read.parquet(f"{self.folder}/embeddings.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for rows in ``fold``: CRC-32 of the ``doc_id`` string mod ``n_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def tokenizer_path(
    name: str = "word_bpe_49k.json", directory: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``directory``, by default ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)
