"""Shared DataFrame helpers for corpus operators: text selection, Arrow mapping and joins by id."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, max_by, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislecast.llm import arrays
from aislecast.storage import materialize, ship_package

MAX_BROADCAST_ROWS = 1_000_000
SLICE_BYTES = 2 << 20
_ROWS_PER_BATCH = 256

Columns = Sequence[np.ndarray | pa.Array | list]


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls as empty strings, and ``extra_cols``."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_cols
    )


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per id, dropping rows with a null id.

    Among rows that share an id, the one with the greatest ``content_col`` value is kept. Ids are
    checked first so that content is shuffled only if there are duplicates.
    """
    valid_df = df.where(col(id_col).isNotNull())
    if valid_df.groupBy(id_col).count().where("count > 1").isEmpty():
        return valid_df
    packed = valid_df.select(id_col, content_col, struct("*").alias("row"))
    sort_key = struct(content_col, to_json("row"))
    return (
        packed.groupBy(id_col).agg(max_by("row", sort_key).alias("row")).select("row.*")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small. Assumes a few fixed-width columns."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def exclude_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_df`` on ``doc_id``, preserving all columns."""
    ids = broadcast_if_small(materialize(excluded_df.select("doc_id"), "unwanted"))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def join_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id``, ``text`` and a boolean ``label`` for labeled documents.

    Null labels are ignored. A document with multiple labels is positive if any of them is.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("boolean").alias("label")
    ).dropna()
    doc_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")), "labels"
    )
    return select_texts(docs).join(broadcast_if_small(doc_labels), "doc_id")


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``size`` bytes in ``column``."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            arrays.run_start_mask(np.cumsum(lengths) // size)
        ).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of ``batches`` as tuples of Python values."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            chunk = batch.slice(start, _ROWS_PER_BATCH)
            yield from zip(*[column.to_pylist() for column in chunk.columns])


def batch_rows(rows: Iterable[tuple]) -> Iterator[Columns]:
    """Group rows into columnar batches of up to ``_ROWS_PER_BATCH`` rows."""
    rows = iter(rows)
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield [list(column) for column in zip(*batch)]


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns in ``schema`` order.

    Python workers are reused across tasks, so unused allocator memory is released afterwards.
    """
    ship_package(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=output_schema)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of whole rows containing about ``size`` bytes of ``text``."""
    return map_batches(
        df, lambda batches: map(func, slice_batches(batches, size=size)), schema
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must choose keys that bound the group size."""
    ship_package(df.sparkSession)
    output_schema = arrow_schema(schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(list(func(group)), schema=output_schema), schema
    )
