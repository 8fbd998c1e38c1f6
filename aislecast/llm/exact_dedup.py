"""Exact deduplication using an extendible hash index (Fagin et al., 1979) on shared storage.

Texts are duplicates if they are identical after removing all whitespace. The index has one entry
per distinct normalized text. A bucket stores the entries that share a key prefix as Parquet files.
An overflowing bucket splits on its next bit, and the directory doubles if the global depth grows.

Each task processes a range of buckets in key order. Entries with the same key form a collision
chain and are merged only if their bytes are equal. Duplicates are combined before the shuffle, so
a task receives a very common text once per input batch, and holds one chain in memory at a time.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, shiftright

from aislecast.llm import arrays
from aislecast.llm.frames import (
    Columns,
    arrow_schema,
    batch_rows,
    map_batches,
    map_texts,
    deduplicate_by_id,
    iter_rows,
    slice_batches,
    select_texts,
    exclude_ids,
)
from aislecast.llm.hot_keys import salted_join
from aislecast.llm.words import WHITE_SPACE
from aislecast.operators.skew import estimate_partition_count
from aislecast.storage import exists, materialize, shuffle_cleanup, new_work_folder

KEY_BITS = 62
# Limits the size of the broadcast directory. Buckets at this depth grow instead of splitting.
MAX_DEPTH = 22
_LOOKAHEAD_BITS = 6
_BYTES_PER_ENTRY = 64
_COMBINE_BATCH_BYTES = 16 << 20
_ENTRIES_SCHEMA = (
    "key long, content binary, digest binary, length long, keep_id long, size long"
)
_DIRECTORY_SCHEMA = "start long, depth int, load long, path string"


class _Entry(NamedTuple):
    """A normalized text, the retained document's ``length`` and id, and the group's ``size``."""

    key: int
    content: bytes
    digest: bytes
    length: int
    keep_id: int
    size: int

    def merge(self, other: "_Entry") -> "_Entry":
        best = min(self, other, key=lambda entry: (-entry.length, entry.keep_id))
        return best._replace(size=self.size + other.size)


class Bucket(NamedTuple):
    """The keys sharing a ``depth``-bit prefix with ``start``. ``load`` is their size in bytes."""

    start: int
    depth: int
    load: int
    path: str | None


@dataclass(frozen=True)
class DedupIndex:
    """A versioned deduplication index in ``folder``, which must be accessible to all executors.

    Each ``add`` writes the affected buckets to new files and then commits a new directory, so an
    interrupted ``add`` leaves the index unchanged. ``hash_bits`` is the number of leading SHA-256
    bits used as the key, and must not change for a given folder.
    """

    spark: SparkSession
    folder: str
    bucket_bytes: int = 16 << 20
    hash_bits: int = KEY_BITS

    def add(self, docs: DataFrame) -> DataFrame:
        """Index new documents and return their duplicate status among all documents added so far.

        Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Each group
        keeps the text with the most code points, breaking ties by lowest id. Null, empty and blank
        texts are treated as equal. Null and duplicate ids are handled by ``deduplicate_by_id``.
        """
        texts = deduplicate_by_id(select_texts(docs)).withColumn(
            "length", F.length("text").cast("long")
        )
        schema = "doc_id long, key long, digest binary, load long"
        keys = materialize(
            map_texts(texts, partial(_keys, self.hash_bits), schema), "content-keys"
        )
        version = self._n_versions()
        old_buckets = self.buckets()
        global_depth = max(bucket.depth for bucket in old_buckets)
        prefixes = (
            keys.select(shiftright("key", KEY_BITS - global_depth))
            .distinct()
            .toArrow()[0]
        )
        affected = {
            old_buckets[i]
            for i in np.unique(build_directory(old_buckets)[prefixes.to_numpy()])
        }
        existing = self._read([bucket.path for bucket in affected if bucket.path])
        loads = (
            keys.drop("doc_id")
            .unionByName(existing.select("key", "digest", "load"))
            .distinct()
        )
        unchanged = [bucket for bucket in old_buckets if bucket not in affected]

        output_path = f"{self.folder}/buckets-{uuid.uuid4().hex}"
        rewritten = [
            bucket._replace(
                path=f"{output_path}/bucket={bucket.start}" if bucket.load else None
            )
            for bucket in self._split(affected, loads)
        ]
        new_buckets = sorted(unchanged + rewritten)
        self._write_buckets(texts, existing.drop("load"), new_buckets, output_path)
        manifest = pa.table(
            list(map(list, zip(*new_buckets))), schema=arrow_schema(_DIRECTORY_SCHEMA)
        )
        manifest = self.spark.createDataFrame(manifest).coalesce(1)
        manifest.write.mode("overwrite").parquet(self._directory_path(version))

        entries = self._read([output_path]).select("key", "digest", "keep_id", "size")
        return salted_join(keys, entries, ["key", "digest"], "doc_id").select(
            "doc_id",
            "keep_id",
            col("size").alias("group_size"),
            (col("doc_id") == col("keep_id")).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )

    def buckets(self) -> list[Bucket]:
        """Return the buckets of the latest version, in key order."""
        if not (n_versions := self._n_versions()):
            return [Bucket(0, 0, 0, None)]
        manifest = self.spark.read.schema(_DIRECTORY_SCHEMA).parquet(
            self._directory_path(n_versions - 1)
        )
        return sorted(Bucket(*row) for row in manifest.collect())

    def _directory_path(self, version: int) -> str:
        return f"{self.folder}/directory-{version}"

    def _n_versions(self) -> int:
        n_versions = 0
        while exists(self.spark, f"{self._directory_path(n_versions)}/_SUCCESS"):
            n_versions += 1
        return n_versions

    def _read(self, paths: list[str]) -> DataFrame:
        entries = self.spark.read.schema(_ENTRIES_SCHEMA).parquet(*paths)
        return entries.withColumn(
            "load", F.length("content").cast("long") + _BYTES_PER_ENTRY
        )

    def _split(self, buckets: Iterable[Bucket], loads: DataFrame) -> Iterator[Bucket]:
        """Split buckets until they fit or reach the depth limit, several bits per histogram."""
        pending = [(bucket.start, bucket.depth) for bucket in buckets]
        while pending:
            histogram_depth = min(
                max(depth for _, depth in pending) + _LOOKAHEAD_BITS, MAX_DEPTH
            )
            shift = KEY_BITS - histogram_depth
            bins = loads.groupBy(shiftright("key", shift).alias("cell")).sum("load")
            bins, bin_loads = (
                column.to_numpy() for column in bins.toArrow().sort_by("cell").columns
            )
            starts = bins << shift
            cumulative_load = arrays.offsets_from_lengths(bin_loads)
            stack, pending = pending, []
            while stack:
                start, depth = stack.pop()
                span = 1 << (KEY_BITS - depth)
                low, high = cumulative_load[
                    np.searchsorted(starts, [start, start + span])
                ]
                if high - low <= self.bucket_bytes or depth >= min(
                    MAX_DEPTH, self.hash_bits
                ):
                    yield Bucket(start, depth, int(high - low), None)
                elif depth == histogram_depth:
                    pending.append((start, depth))
                else:
                    stack += [(start, depth + 1), (start + span // 2, depth + 1)]

    def _write_buckets(
        self,
        texts: DataFrame,
        existing: DataFrame,
        buckets: list[Bucket],
        output_path: str,
    ) -> None:
        """Partition new and existing entries by key range, merge duplicates and write buckets."""
        starts = np.array([bucket.start for bucket in buckets])
        directory_bc = self.spark.sparkContext.broadcast(
            (build_directory(buckets), starts)
        )
        shift = KEY_BITS - max(bucket.depth for bucket in buckets)
        n_partitions = min(len(buckets), estimate_partition_count(texts))
        hash_bits = self.hash_bits

        def route(entries: Iterable[tuple]) -> Iterator[Columns]:
            directory, starts = directory_bc.value
            for keys, *other_cols in batch_rows(entries):
                bucket_idx = directory[np.array(keys) >> shift]
                yield bucket_idx * n_partitions // len(starts), starts[
                    bucket_idx
                ], keys, *other_cols

        def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return route(_merge_equal_entries(map(_Entry._make, iter_rows(batches))))

        schema = f"owner int, bucket long, {_ENTRIES_SCHEMA}"
        incoming = map_batches(
            texts, lambda batches: route(_combine_entries(hash_bits, batches)), schema
        )
        routed = incoming.union(
            map_batches(existing, lambda batches: route(iter_rows(batches)), schema)
        )
        partitioned = routed.repartitionById(n_partitions, "owner").drop(
            "owner", "bucket"
        )
        merged = map_batches(
            partitioned.sortWithinPartitions("key"), merge_partition, schema
        ).drop("owner")
        with shuffle_cleanup(self.spark):
            merged.write.partitionBy("bucket").parquet(output_path, compression="zstd")


def build_directory(buckets: list[Bucket]) -> np.ndarray:
    """Map each key prefix to the index of its bucket in the sorted ``buckets``.

    The prefix length is the maximum bucket depth. Each additional bit duplicates every pointer.
    """
    depths = np.array([bucket.depth for bucket in buckets])
    return np.repeat(np.arange(len(buckets)), 1 << (depths.max() - depths))


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the result of ``DedupIndex.add`` on a new index in the shared work folder."""
    spark = docs.sparkSession
    return DedupIndex(spark, new_work_folder(spark, "dedup-index")).add(docs)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents kept by ``find_exact_duplicates``, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(docs, find_exact_duplicates(docs).filter("NOT kept"))


def _hash_contents(
    hash_bits: int, batch: pa.RecordBatch
) -> Iterator[tuple[int, bytes, bytes]]:
    for text in batch["text"].cast(pa.large_binary()).to_pylist():
        content = text.translate(None, WHITE_SPACE)
        digest = hashlib.sha256(content).digest()
        key = int.from_bytes(digest[:8]) >> (64 - hash_bits) << (KEY_BITS - hash_bits)
        yield key, content, digest


def _keys(hash_bits: int, batch: pa.RecordBatch) -> Columns:
    keys, contents, digests = map(list, zip(*_hash_contents(hash_bits, batch)))
    return (
        batch["doc_id"],
        keys,
        digests,
        [len(text) + _BYTES_PER_ENTRY for text in contents],
    )


def _combine_entries(
    hash_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[_Entry]:
    for batch in slice_batches(batches, size=_COMBINE_BATCH_BYTES):
        hashed = _hash_contents(hash_bits, batch)
        rows = zip(hashed, batch["length"].to_pylist(), batch["doc_id"].to_pylist())
        entries = [
            _Entry(*fields, length, doc_id, 1) for fields, length, doc_id in rows
        ]
        yield from _merge_equal_entries(sorted(entries, key=lambda entry: entry.key))


def _merge_equal_entries(entries: Iterable[_Entry]) -> Iterator[_Entry]:
    """Merge entries with byte-identical content. The input must be sorted by key."""
    for _, key_group in groupby(entries, lambda entry: entry.key):
        chain: list[_Entry] = []
        for entry in key_group:
            for i, existing in enumerate(chain):
                if existing.content == entry.content:
                    chain[i] = existing.merge(entry)
                    break
            else:
                chain.append(entry)
        yield from chain
