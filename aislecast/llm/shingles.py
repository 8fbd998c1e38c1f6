"""Build per-document shingle sets, globally ordered rarest first and split into fragments.

The ordering needs each shingle's document frequency. One row per shingle would be far larger than
the corpus, so documents are hash-partitioned into blocks, and each block sends one packed,
pre-aggregated request to each range of the hash space. The range's owner sums the counts and
responds with one byte per shingle. Even a very common shingle reaches its owner only once per
block, which avoids skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from aislecast.functions.hashing import mix64
from aislecast.llm import arrays
from aislecast.llm.frames import Columns, arrow_schema, map_groups
from aislecast.llm.words import PhraseHasher, Words
from aislecast.operators.skew import estimate_partition_count

_BLOCK_BYTES = 4 << 20
_BYTES_PER_ROW = 32
_RARITY_STEPS_PER_DOUBLING = 2
_HASH_BITS = 56
_REQUEST_SCHEMA = "block long, owner long, keys binary, n binary"
_RESPONSE_SCHEMA = "block long, owner long, rarities binary"
_SETS_SCHEMA = (
    "doc_id long, size long, signature binary, n_private long, "
    "prefix array<long>, segments array<array<long>>"
)


def build_ordered_sets(
    texts_df: DataFrame, width: int, threshold: Fraction, fragment_starts: Sequence[int]
) -> DataFrame:
    """Return one row per document, with its set's ``size`` and a ``signature`` equal sets share.

    ``n_private`` counts the shingles unique to the document, which sort first. ``segments`` holds
    the rest, one array per fragment, and ``prefix`` the leading ones for prefix filtering: two sets
    that reach ``threshold`` share a prefix shingle. A set with too many unique shingles to reach
    it has empty arrays. Fragments begin at the document frequencies in ``fragment_starts``.
    """
    n_bytes = texts_df.agg(F.sum(octet_length("text") + _BYTES_PER_ROW)).first()[0] or 0
    n_blocks = max(estimate_partition_count(texts_df), n_bytes // _BLOCK_BYTES)
    order = _ShingleOrder(
        width, threshold, tuple(fragment_starts), n_blocks.bit_length()
    )
    blocks_df = texts_df.withColumn("block", pmod(xxhash64("doc_id"), lit(n_blocks)))
    requests_df = map_groups(blocks_df, ["block"], order.ask, _REQUEST_SCHEMA)
    responses_df = map_groups(
        requests_df, ["owner"], _lookup_frequency_buckets, _RESPONSE_SCHEMA
    )
    schema = arrow_schema(_SETS_SCHEMA)
    cogrouped = blocks_df.groupBy("block").cogroup(responses_df.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda docs, responses: pa.table(
            list(order.arrange(docs, responses)), schema=schema
        ),
        _SETS_SCHEMA,
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's distinct shingles of ``width`` words; a shorter text is one shingle."""
    words = Words.of(texts)
    widths = np.minimum(words.counts, width)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = arrays.concat_ranges(words.bounds[:-1], counts)
    hashes = PhraseHasher(words.hashes())(starts, starts + np.repeat(widths, counts))
    return arrays.sort_unique_per_list(hashes, arrays.offsets_from_lengths(counts))


@dataclass(frozen=True)
class _ShingleOrder:
    """Orders shingles by document frequency, keyed on the top ``owner_bits`` + 32 bits of the hash.
    Key collisions inflate a frequency equally in all documents, so no similar pair is missed.
    """

    width: int
    threshold: Fraction
    fragment_starts: tuple[int, ...]
    owner_bits: int

    def ask(self, docs: pa.Table) -> Columns:
        hashes, _ = shingle_sets(docs["text"], self.width)
        keys, counts = np.unique(self._keys(hashes), return_counts=True)
        owners = (keys >> np.uint64(32)).astype(np.int64)
        owner_starts = np.flatnonzero(arrays.run_start_mask(owners))
        offsets = np.append(owner_starts, len(keys))
        return (
            np.full(len(owner_starts), docs["block"][0].as_py()),
            owners[owner_starts],
            arrays.to_binary(keys.astype(np.uint32), offsets),
            arrays.to_binary(counts.astype(np.uint32), offsets),
        )

    def arrange(self, docs: pa.Table, responses: pa.Table) -> Columns:
        hashes, offsets = shingle_sets(docs["text"], self.width)
        sizes = np.diff(offsets)
        sums = [arrays.list_sums(values, offsets) for values in (hashes, mix64(hashes))]
        signatures = arrays.to_binary(
            np.stack(sums, 1).ravel(), 2 * np.arange(len(offsets))
        )

        buckets = arrays.from_binary(responses.sort_by("owner")["rarities"])[0]
        buckets = buckets[np.unique(self._keys(hashes), return_inverse=True)[1]].astype(
            np.int64
        )
        n_private = arrays.list_sums((buckets == 0).astype(np.int64), offsets)
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        n_prefix = np.maximum(sizes - min_overlap + 1 - n_private, 0)

        ranks = buckets << _HASH_BITS | (
            hashes.view(np.int64) & ((1 << _HASH_BITS) - 1)
        )
        keep = (buckets > 0) & np.repeat(n_prefix > 0, sizes)
        ranks, offsets = arrays.sort_unique_per_list(
            *arrays.filter_lists(ranks, offsets, keep)
        )
        n_prefix = np.minimum(n_prefix, np.diff(offsets))
        prefixes = ranks[arrays.concat_ranges(offsets[:-1], n_prefix)]
        prefixes = arrays.to_lists(prefixes, arrays.offsets_from_lengths(n_prefix))
        return (
            docs["doc_id"],
            sizes,
            signatures,
            n_private,
            prefixes,
            self._cut(ranks, offsets),
        )

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(32 - self.owner_bits)

    def _cut(self, ranks: np.ndarray, offsets: np.ndarray) -> pa.Array:
        pivots = (
            np.sort(_frequency_bucket(np.array(self.fragment_starts))).astype(np.int64)
            << _HASH_BITS
        )
        n_fragments = len(pivots) + 1
        n_sets = len(offsets) - 1
        segment_ids = arrays.parent_indices(offsets) * n_fragments + np.searchsorted(
            pivots, ranks, "right"
        )
        lengths = np.bincount(segment_ids, minlength=n_sets * n_fragments)
        segments = arrays.to_lists(ranks, arrays.offsets_from_lengths(lengths))
        return arrays.to_lists(segments, n_fragments * np.arange(n_sets + 1))


def _frequency_bucket(counts: np.ndarray) -> np.ndarray:
    """Map counts to log-scale buckets. Only a count of 1 maps to bucket 0."""
    return (_RARITY_STEPS_PER_DOUBLING * np.log2(counts)).astype(np.uint8)


def _lookup_frequency_buckets(requests: pa.Table) -> Columns:
    keys, offsets = arrays.from_binary(requests["keys"], np.uint32)
    inverse = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(inverse, arrays.from_binary(requests["n"], np.uint32)[0])
    return (
        requests["block"],
        requests["owner"],
        arrays.to_binary(_frequency_bucket(totals)[inverse], offsets),
    )
