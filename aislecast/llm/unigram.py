"""Unigram language model with add-one smoothing, used as a baseline for stronger models."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, log10

from aislecast.llm.counting import Itemizer, count_items, most_frequent, sum_item_values
from aislecast.llm.frames import deduplicate_by_id, select_texts
from aislecast.llm.words import Words
from aislecast.storage import materialize

_MAX_HEAD_WORD_BYTES = 64


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = Words.of(texts)
    return words.strings(), words.bounds


_WORD_ITEMIZER = Itemizer(_split_words, "binary")


@dataclass(frozen=True)
class UnigramModel:
    """Token counts. Each text is tokenized into ASCII-lowercased words plus one end token."""

    counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(cls, docs: DataFrame) -> "UnigramModel":
        """Count the tokens of all rows, including duplicate rows."""
        counts = materialize(
            count_items(select_texts(docs), _WORD_ITEMIZER), "word-counts"
        )
        n_words, n_distinct = counts.agg(F.sum("count"), count("*")).first()
        n_texts = docs.count()
        return cls(
            counts, n_texts, (n_words or 0) + n_texts, n_distinct + (n_texts > 0)
        )

    def score(self, docs: DataFrame, max_broadcast_words: int = 1 << 18) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (in vocabulary) and ``log10_probability``.

        An empty or null text consists of only the end token. Null and duplicate ids are handled as
        in ``deduplicate_by_id``. Up to ``max_broadcast_words`` words are broadcast and the rest are
        joined; the limit does not affect the result.
        """
        cols = [
            "item",
            log10(col("count") + 1).alias("log_count"),
            lit(1.0).alias("known"),
        ]
        short_words_df = self.counts.filter(length("item") <= _MAX_HEAD_WORD_BYTES)
        head = (
            most_frequent(short_words_df, max_broadcast_words).select(*cols).toArrow()
        )
        texts = deduplicate_by_id(select_texts(docs))
        sums_df = sum_item_values(
            texts, _WORD_ITEMIZER, head, lambda _: self.counts.select(*cols)
        )
        n_tokens = col("n_items") + 1
        log_counts = col("log_count") + math.log10(self.n_texts + 1)
        log_total = math.log10(self.n_tokens + self.n_distinct + 1)
        return sums_df.select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (col("known").cast("long") + int(self.n_texts > 0)).alias("n_known"),
            (log_counts - n_tokens * log_total).alias("log10_probability"),
        )
