"""Find candidate source documents for unresolved segments, to shuffle each only to their blocks.

This is prefix filtering: without its rarest seeds, a segment has too many edits to match a passage,
so every source contains at least one of these prefix seeds (``_TELLING``). Their postings are
looked up in an inverted index, along with those of slightly more frequent seeds (``_LOOKED_UP``),
which prune most candidates. Seeds that are not looked up are assumed to match (``_ASSUMED``), and
key collisions only add postings, so there are no false negatives.

A segment whose seeds have too many postings gets no candidate list and is compared to every block.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from aislecast.llm import arrays
from aislecast.llm.frames import (
    Columns,
    arrow_schema,
    map_batches,
    map_groups,
    slice_batches,
)
from aislecast.llm.seeds import (
    InvertedIndex,
    PassageSettings,
    Seeds,
    find_unresolved_spans,
    filter_hits_by_span,
)
from aislecast.storage import materialize

# Seeds with more postings than this in a block are excluded from the index to avoid hot keys.
MAX_POSTINGS_PER_BLOCK = 32
_UNINDEXED_LEVEL = 63

# Cap the postings a segment looks up per word, so candidate lists grow linearly with the text.
_POSTINGS_PER_WORD = 128
_POSTINGS_PER_GROUP = 1 << 23
_WORDS_PER_GROUP = 3 << 20
_EXTRA_PROBE_LEVELS = 3
_CELLS_PER_COMPARISON = 1 << 18

_ASSUMED, _LOOKED_UP, _TELLING = range(3)

_REQUEST_SCHEMA = "sender int, owner int, keys binary, ids binary"
_RESPONSE_SCHEMA = "sender int, owner int, n_holders binary, ids binary"
_SEGMENT_SCHEMA = "doc_id long, start int, words binary, useful binary, open binary"
_PROBED_SCHEMA = f"{_SEGMENT_SCHEMA}, roles binary, n_holders long"
_ROUTED_SCHEMA = f"{_SEGMENT_SCHEMA}, sources array<long>"


def frequency_levels(seed_ids: np.ndarray, posting_counts: np.ndarray) -> np.ndarray:
    """Return a level per seed: it has at most ``2 ** level`` postings, or is marked as unindexed.

    The inputs have one entry per seed and block: the seed's id and its posting count in that block.
    """
    levels = np.frexp(np.bincount(seed_ids, posting_counts) - 1)[1].astype(np.uint8)
    levels[seed_ids[posting_counts > MAX_POSTINGS_PER_BLOCK]] = _UNINDEXED_LEVEL
    return levels


def with_sources(
    segments: DataFrame, blocks: DataFrame, n_blocks: int, settings: PassageSettings
) -> DataFrame:
    """Return the segments that may have a source, with candidate ids in ``sources`` (null if too many).

    ``segments`` must include the frequency ``levels`` of their useful seeds. Each block and each
    group of segments sends one packed message to each partition (``owner``) whose key range it uses.
    """
    key_shift = np.uint64(32 - n_blocks.bit_length())
    n_owners = 1 << n_blocks.bit_length()
    routed_schema = arrow_schema(_ROUTED_SCHEMA)
    response_schema = arrow_schema(_RESPONSE_SCHEMA)
    segment_cols = routed_schema.names[:-1]

    def add_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "words"):
            eligible_rows, *probe_columns = _select_probes(batch, settings)
            yield [
                column.take(eligible_rows)
                for column in (*batch.select(segment_cols).columns, *probe_columns)
            ]

    def build_postings(block: pa.Table) -> Columns:
        hashes, doc_ids = InvertedIndex(block, settings).holdings(
            MAX_POSTINGS_PER_BLOCK
        )
        return _pack_requests(block["block"][0].as_py(), hashes >> key_shift, doc_ids)

    def build_requests(group: pa.Table) -> Columns:
        seeds = Seeds(group, settings.seed_words)
        is_probed = arrays.from_binary(group["roles"])[0] != _ASSUMED
        keys, key_indices = np.unique(
            seeds.hashes[is_probed] >> key_shift, return_inverse=True
        )
        max_doc_ids = np.full(len(keys), seeds.ids.min())
        np.maximum.at(max_doc_ids, key_indices, seeds.ids[seeds.rows[is_probed]])
        return _pack_requests(group["sender"][0].as_py(), keys, max_doc_ids)

    def build_responses(postings: pa.Table, requests: pa.Table) -> pa.Table:
        if not requests.num_rows:
            return response_schema.empty_table()
        return pa.table(
            list(_lookup_earlier_postings(postings, requests)), schema=response_schema
        )

    def attach_sources(group: pa.Table, responses: pa.Table) -> pa.Table:
        candidates = list(
            _sources(group, responses.sort_by("owner"), key_shift, settings)
        )
        counts = np.array([len(doc_ids) for doc_ids in candidates])
        sources = arrays.to_lists(
            np.concatenate(candidates), arrays.offsets_from_lengths(counts)
        )
        return pa.table(
            [*group.select(segment_cols).columns, sources], schema=routed_schema
        ).filter(counts > 0)

    probed_df = materialize(map_batches(segments, add_probes, _PROBED_SCHEMA), "probes")
    routable_df = probed_df.filter("n_holders IS NOT NULL")
    n_postings, n_words = routable_df.agg(
        F.sum("n_holders"), F.sum(octet_length("open"))
    ).first()
    full_scan_df = probed_df.filter("n_holders IS NULL")
    full_scan_df = full_scan_df.select(
        *segment_cols, lit(None).cast("array<long>").alias("sources")
    )
    if not n_words:
        return full_scan_df
    n_cores = segments.sparkSession.sparkContext.defaultParallelism
    n_groups = max(
        n_cores, n_postings // _POSTINGS_PER_GROUP, n_words // _WORDS_PER_GROUP
    )
    sender = pmod(xxhash64("doc_id", "start"), lit(n_groups)).cast("int")
    partitioned_df = routable_df.withColumn("sender", sender).repartitionById(
        n_groups, "sender"
    )
    postings_by_owner, requests_by_owner = (
        map_groups(df, [key], func, _REQUEST_SCHEMA)
        .repartitionById(n_owners, "owner")
        .groupBy("owner")
        for df, key, func in (
            (blocks, "block", build_postings),
            (partitioned_df, "sender", build_requests),
        )
    )
    responses_df = (
        postings_by_owner.cogroup(requests_by_owner)
        .applyInArrow(build_responses, _RESPONSE_SCHEMA)
        .repartitionById(n_groups, "sender")
    )
    cogrouped = partitioned_df.groupBy("sender").cogroup(responses_df.groupBy("sender"))
    return cogrouped.applyInArrow(attach_sources, _ROUTED_SCHEMA).union(full_scan_df)


def _select_probes(segments: pa.RecordBatch, settings: PassageSettings) -> Columns:
    """Return the indices of rows that could match a passage and, for every row, the role of each
    seed and an upper bound on the postings to look up (null if it exceeds the limit).
    """
    seeds = Seeds(segments, settings.seed_words)
    n_rows = segments.num_rows
    levels, offsets = arrays.from_binary(segments["levels"])
    is_unresolved = seeds.flags_in(segments["open"])

    def filter_to_spans(indices: np.ndarray) -> np.ndarray:
        starts, ends = find_unresolved_spans(
            seeds.rows[indices], seeds.places[indices], is_unresolved[indices], settings
        ).T
        return indices[arrays.concat_ranges(starts, ends - starts)]

    roles = np.zeros(len(levels), np.uint8)
    max_prefix_levels = np.zeros(n_rows, np.uint8)
    eligible = remaining = filter_to_spans(np.arange(len(levels)))
    while len(remaining):
        is_rarest = levels[remaining] == (level := levels[remaining].min())
        (
            roles[remaining[is_rarest]],
            max_prefix_levels[seeds.rows[remaining[is_rarest]]],
        ) = (_TELLING, level)
        remaining = filter_to_spans(remaining[~is_rarest])
    max_probe_levels = np.minimum(
        max_prefix_levels + _EXTRA_PROBE_LEVELS, _UNINDEXED_LEVEL - 1
    )
    probe_indices = eligible[levels[eligible] <= max_probe_levels[seeds.rows[eligible]]]
    roles[probe_indices] = np.maximum(roles[probe_indices], _LOOKED_UP)
    n_postings = np.bincount(
        seeds.rows, np.where(roles == _ASSUMED, 0, 2.0**levels), n_rows
    )
    max_postings = np.minimum(
        _POSTINGS_PER_WORD * np.diff(seeds.bounds), _POSTINGS_PER_GROUP
    )
    n_postings = pa.array(
        np.minimum(n_postings, max_postings).astype(np.int64),
        mask=n_postings > max_postings,
    )
    return np.unique(seeds.rows[eligible]), arrays.to_binary(roles, offsets), n_postings


def _pack_requests(sender: int, keys: np.ndarray, doc_ids: np.ndarray) -> Columns:
    """Pack sorted keys and their document ids into one row per owner partition (``key >> 32``)."""
    owners = (keys >> np.uint64(32)).astype(np.int32)
    run_starts = np.flatnonzero(arrays.run_start_mask(owners))
    offsets = np.append(run_starts, len(keys))
    packed = [
        arrays.to_byte_planes(values, offsets)
        for values in (keys.astype(np.uint32), doc_ids)
    ]
    return [sender] * len(run_starts), owners[run_starts], *packed


def _lookup_earlier_postings(postings: pa.Table, requests: pa.Table) -> Columns:
    """For each requested key, return the postings with a lower document id than the one sent with it."""
    keys = arrays.from_byte_planes(postings["keys"], np.uint32)[0]
    order = arrays.stable_argsort(keys)
    keys = keys[order]
    doc_ids = arrays.from_byte_planes(postings["ids"], np.int64)[0][order]
    requested_keys, offsets = arrays.from_byte_planes(requests["keys"], np.uint32)
    starts = np.searchsorted(keys, requested_keys)
    counts = np.searchsorted(keys, requested_keys, side="right") - starts
    doc_ids = doc_ids[arrays.concat_ranges(starts, counts)]
    is_earlier = doc_ids < np.repeat(
        arrays.from_byte_planes(requests["ids"], np.int64)[0], counts
    )
    doc_ids, id_offsets = arrays.filter_lists(
        doc_ids, arrays.offsets_from_lengths(counts), is_earlier
    )
    posting_counts = arrays.to_byte_planes(
        np.diff(id_offsets).astype(np.int32), offsets
    )
    return (
        requests["sender"],
        requests["owner"],
        posting_counts,
        arrays.to_byte_planes(doc_ids, id_offsets[offsets]),
    )


def _sources(
    group: pa.Table,
    responses: pa.Table,
    key_shift: np.uint64,
    settings: PassageSettings,
) -> Iterator[np.ndarray]:
    """For each segment, yield the earlier documents that could match a passage over an unresolved seed."""
    seeds = Seeds(group, settings.seed_words)
    roles, offsets = arrays.from_binary(group["roles"])
    is_unresolved = seeds.flags_in(group["open"])
    postings = arrays.from_byte_planes(responses["ids"], np.int64)[0]
    posting_counts = arrays.from_byte_planes(responses["n_holders"], np.int32)[0]
    is_probed = roles != _ASSUMED
    key_indices = np.unique(seeds.hashes[is_probed] >> key_shift, return_inverse=True)[
        1
    ]
    starts, counts = np.zeros((2, len(roles)), np.int64)
    starts[is_probed], counts[is_probed] = (
        arrays.offsets_from_lengths(posting_counts)[key_indices],
        posting_counts[key_indices],
    )
    for doc_id, (start, end) in zip(seeds.ids, pairwise(offsets.tolist())):
        seed_slice = slice(start, end)
        doc_ids = postings[arrays.concat_ranges(starts[seed_slice], counts[seed_slice])]
        seed_indices = np.repeat(np.arange(end - start), counts[seed_slice])[
            doc_ids < doc_id
        ]
        segment = seeds.places[seed_slice], is_unresolved[seed_slice], roles[seed_slice]
        yield _filter_candidate_sources(
            *segment, doc_ids[doc_ids < doc_id], seed_indices, settings
        )


def _filter_candidate_sources(
    positions: np.ndarray,
    is_unresolved: np.ndarray,
    roles: np.ndarray,
    doc_ids: np.ndarray,
    seed_indices: np.ndarray,
    settings: PassageSettings,
) -> np.ndarray:
    """Return a segment's possible sources, given that ``doc_ids[i]`` contains seed ``seed_indices[i]``."""
    candidates = np.unique(doc_ids[roles[seed_indices] == _TELLING])
    if not len(candidates):
        return candidates
    candidate_indices = np.searchsorted(candidates, doc_ids)
    flat_indices = np.sort(
        (candidate_indices * len(positions) + seed_indices)[
            candidates.take(candidate_indices, mode="clip") == doc_ids
        ]
    )
    is_possible_source = np.zeros(len(candidates), bool)
    chunk_size = max(_CELLS_PER_COMPARISON // len(positions), 1)
    for chunk_start in range(0, len(candidates), chunk_size):
        hit_matrix = np.tile(
            roles == _ASSUMED, (min(chunk_size, len(candidates) - chunk_start), 1)
        )
        offset = chunk_start * len(positions)
        hit_matrix.put(
            flat_indices[
                slice(
                    *np.searchsorted(flat_indices, [offset, offset + hit_matrix.size])
                )
            ]
            - offset,
            True,
        )
        rows, cols = filter_hits_by_span(hit_matrix, positions, settings)
        span_starts = find_unresolved_spans(
            rows, positions[cols], is_unresolved[cols], settings
        )[:, 0]
        is_possible_source[chunk_start + rows[span_starts]] = True
    return candidates[is_possible_source]
