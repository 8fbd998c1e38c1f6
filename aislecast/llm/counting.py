"""Frequency counts and value lookups for corpus items such as words or byte n-grams.

Vocabularies grow with the corpus and item frequencies are highly skewed. Counts are therefore
pre-aggregated within each task before the shuffle, and lookups are split in two: a bounded head of
frequent items is broadcast, and only the long tail of rare items is joined.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, floor, log2

from aislecast.llm import arrays
from aislecast.llm.frames import Columns, map_batches, map_texts, slice_batches
from aislecast.storage import materialize

_MAX_PENDING_ITEMS = 1 << 20
_BANDS_PER_DOUBLING = 8


@dataclass(frozen=True)
class Itemizer:
    """A tokenizer whose ``split`` returns a flat array of items and each text's offsets into it."""

    split: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
    item_type: str


def count_items(texts: DataFrame, itemizer: Itemizer) -> DataFrame:
    """Count occurrences of each item in the ``text`` column, returning ``item`` and ``count``."""

    def merge_counts(parts: list[Columns]) -> Columns:
        encoded = pa.concat_arrays([items for items, _ in parts]).dictionary_encode()
        totals = np.bincount(
            encoded.indices, np.concatenate([counts for _, counts in parts])
        )
        return encoded.dictionary, totals.astype(np.int64)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for batch in slice_batches(batches):
            pending.append(itemizer.split(batch["text"])[0].value_counts().flatten())
            if sum(len(items) for items, _ in pending) > _MAX_PENDING_ITEMS:
                pending = [merge_counts(pending)]
                if len(pending[0][0]) > _MAX_PENDING_ITEMS // 2:
                    yield pending.pop()
        if pending:
            yield merge_counts(pending)

    partial_counts = map_batches(
        texts.select("text"), count_partition, f"item {itemizer.item_type}, count long"
    )
    return partial_counts.groupBy("item").agg(F.sum("count").alias("count"))


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the highest ``count``, using a histogram to avoid a sort."""
    band = floor(log2("count") * _BANDS_PER_DOUBLING)
    histogram = counts.groupBy(band.alias("band")).count().collect()
    for cutoff_band, n_rows in sorted(histogram, reverse=True):
        limit -= n_rows
        if limit < 0:
            return counts.filter(band > cutoff_band)
    return counts


def sum_item_values(
    texts: DataFrame,
    itemizer: Itemizer,
    head: pa.Table,
    lookup_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``n_items`` and the sum of each value column over the items of each ``doc_id``.

    ``head`` is a bounded table of ``item`` and its value columns. ``lookup_fn`` receives the
    remaining distinct items and returns the same columns; any item it omits contributes 0.
    """
    value_cols = [name for name in head.column_names if name != "item"]
    head_bc = texts.sparkSession.sparkContext.broadcast(head.combine_chunks())

    def sum_head_values(batch: pa.RecordBatch) -> Columns:
        items, offsets = itemizer.split(batch["text"])
        head_idx = pc.index_in(items, head_bc.value["item"]).fill_null(-1).to_numpy()
        sums = [
            arrays.list_sums(np.append(head_bc.value[name], 0.0)[head_idx], offsets)
            for name in value_cols
        ]
        tail_idx = np.flatnonzero(head_idx < 0)
        tail_items = arrays.to_lists(
            items.take(tail_idx), np.searchsorted(tail_idx, offsets)
        )
        return batch["doc_id"], np.diff(offsets), tail_items, *sums

    schema = f"doc_id long, n_items long, tail array<{itemizer.item_type}>"
    schema += "".join(f", {name} double" for name in value_cols)
    head_sums = materialize(map_texts(texts, sum_head_values, schema), "head-sums")
    tail = head_sums.select("doc_id", explode("tail").alias("item"))
    tail_values = tail.join(lookup_fn(tail.select("item").distinct()), "item").drop(
        "item"
    )
    combined = head_sums.drop("tail").unionByName(tail_values, allowMissingColumns=True)
    return combined.groupBy("doc_id").agg(
        *[F.sum(name).alias(name) for name in ["n_items", *value_cols]]
    )
