"""Per-task logic of the passage search: index, chain and align the seeds of a block of documents.

A document is encoded as ``words``, a 32-bit hash per word, and ``useful``, a mask of the words that
start a candidate seed. A segment is a slice of a document beginning at ``start``, with an ``open``
mask of the seeds not yet covered by a passage. ``places`` are word positions.
"""

import heapq
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from aislecast.functions.hashing import mix64
from aislecast.llm import arrays
from aislecast.llm.chaining import RESYNC_WORDS, Aligner, Match, build_chains

_ROUNDING_TOLERANCE = 0.01
_CELLS_PER_COMPARISON = 1 << 14
_SMALL_MATCH_COUNT = 16
_FILTER_BITS = 22


@dataclass(frozen=True)
class PassageSettings:
    """A passage has at least ``min_words`` words, and an identity with its source (one minus the
    edits per word) of at least ``min_identity``. It begins and ends with ``seed_words`` matching
    words, and has at most ``max_gap_edits`` edits between two such runs."""

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 3
    gap_cost: float = 0.1
    max_gap_edits: int = 12

    def __post_init__(self):
        if not 1 <= self.seed_words <= self.min_words:
            raise ValueError("a seed must fit into min_words")

    @cached_property
    def of_source(self) -> "PassageSettings":
        """Settings for the source span, which may be shorter than the passage."""
        min_source_words = max(int(self.min_words * self.min_identity), self.seed_words)
        return replace(self, min_words=min_source_words)

    @property
    def edits_per_seed(self) -> float:
        """Lower bound on the edits per missing seed.

        An edit breaks at most ``seed_words`` seeds. A deletion breaks one fewer and only counts as
        ``min_identity``, because it makes the source the longer span.
        """
        return min(1 / self.seed_words, self.min_identity / max(self.seed_words - 1, 1))

    @cached_property
    def edits_per_gap(self) -> np.ndarray:
        """Lower bound on the edits for each count of consecutive missing seeds, given whole edits.

        An edit that overlaps two gaps also breaks a seed between them, so a gap's cost is capped
        at that of its own seeds plus half a seed.
        """
        width, min_edits = self.seed_words, [0.0]
        for missing in range(1, width * self.max_gap_edits + 1):
            replaced, deleted = (
                min_edits[max(missing - n, 0)] for n in (width, max(width - 1, 1))
            )
            min_edits.append(min(replaced + 1, deleted + self.min_identity))
        return np.minimum(
            min_edits, (np.arange(len(min_edits)) + 0.5) * self.edits_per_seed
        )

    @property
    def min_seeds(self) -> float:
        """Lower bound on the number of seeds a passage shares with its source."""
        edits = (1 - self.min_identity) * self.min_words + _ROUNDING_TOLERANCE
        return max(
            self.min_words - self.seed_words + 1 - edits / self.edits_per_seed, 1
        )


class Chain(NamedTuple):
    """Colinear matches between two documents, and the word spans to align them in."""

    doc_id: int
    start: int
    end: int
    source_id: int
    source_start: int
    source_end: int
    matches: Sequence[Match]

    @classmethod
    def around(
        cls,
        doc_id: int,
        source_id: int,
        matches: Sequence[Match],
        settings: PassageSettings,
    ) -> "Chain":
        """Build a chain from matches, padding both ends so that the alignment can be extended."""
        first, last = matches[0], matches[-1]
        span = pad_span(first.start, last.start + last.length, settings)
        source_span = pad_span(
            first.source_start, last.source_start + last.length, settings
        )
        return cls(doc_id, *span, source_id, *source_span, matches)


class Segment(NamedTuple):
    """A slice of a document, with a mask of its open (not yet covered) seeds."""

    doc_id: int
    start: int
    words: np.ndarray
    open: np.ndarray

    def close(self, start: int, end: int, seed_words: int) -> None:
        """Mark the seeds contained in a span of the document as covered."""
        self.open[
            max(start - self.start, 0) : max(end - seed_words + 1 - self.start, 0)
        ] = False

    def open_counter(self, seed_words: int) -> Callable[[Sequence[Match]], int]:
        """Return a function that counts the open seeds in matches, using a snapshot of the mask."""
        prefix_sums = arrays.offsets_from_lengths(self.open).data
        start = self.start
        end = self.start + seed_words
        return lambda matches: sum(
            [
                prefix_sums[a + n - end + 1] - prefix_sums[a - start]
                for a, _, n in matches
            ]
        )

    def can_repeat(self, source: np.ndarray, settings: PassageSettings) -> bool:
        """Check whether a passage is possible, counting words absent from ``source`` as edits."""
        vocab = np.sort(source[arrays.run_start_mask(source)])
        in_source = (
            vocab.take(vocab.searchsorted(self.words), mode="clip") == self.words
        )
        slack = np.zeros(len(in_source) + 1)
        (in_source - settings.min_identity).cumsum(out=slack[1:])
        prefix_min = np.minimum.accumulate(slack)[: -settings.min_words]
        return bool(
            (slack[settings.min_words :] >= prefix_min - _ROUNDING_TOLERANCE).any()
        )

    def can_grow(self, source: np.ndarray, runs: np.ndarray) -> np.ndarray:
        """Return a mask of the runs that an alignment can start to extend at either end."""
        steps = np.arange(2 * RESYNC_WORDS)[:, None]
        offsets = np.stack(np.broadcast_arrays(-1 - steps, runs[2] + steps), axis=1)

        def get_flanks(
            words: np.ndarray, starts: np.ndarray, sentinel: int
        ) -> np.ndarray:
            """Return the words flanking each run. Negative indices wrap around to the padding."""
            return np.append(words, np.full(len(steps), sentinel))[starts + offsets]

        equal = get_flanks(self.words, runs[0] - self.start, -1)[:, None] == get_flanks(
            source, runs[1], -2
        )
        skips = [slice(i, i + RESYNC_WORDS + 1) for i in range(RESYNC_WORDS)]
        can_resync = np.all([equal[skip, skip] for skip in skips], axis=0).any(
            axis=(0, 1)
        )
        return (equal[0, 0] | can_resync).any(axis=0)


class Seeds:
    """The ``useful`` seeds of documents or segments, ordered by row and word position."""

    def __init__(self, texts: pa.Table | pa.RecordBatch, seed_words: int):
        self.ids = texts["doc_id"].to_numpy()
        self._words, self.bounds = arrays.from_binary(texts["words"], np.uint32)
        starts = np.flatnonzero(arrays.from_binary(texts["useful"], bool)[0])
        counts = np.diff(np.searchsorted(starts, self.bounds))
        self.rows = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        self.places = (starts - self.bounds[self.rows]).astype(np.int32)
        self.hashes = np.zeros(len(starts), np.uint64)
        for offset in range(seed_words):
            self.hashes = mix64(self.hashes + self._words[offset:][starts])

    def keep_like(self, others: Iterable["Seeds"]) -> None:
        """Drop seeds absent from ``others`` by hash prefix, allowing a few false positives."""
        bitmap = np.zeros(1 << _FILTER_BITS, bool)
        shift = np.uint64(64 - _FILTER_BITS)
        for other in others:
            bitmap[other.hashes >> shift] = True
        keep = np.flatnonzero(bitmap[self.hashes >> shift])
        self.rows, self.places, self.hashes = (
            self.rows[keep],
            self.places[keep],
            self.hashes[keep],
        )

    def flags_in(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Look up each seed's flag in a column of per-word flags."""
        return arrays.from_binary(column, bool)[0][self.bounds[self.rows] + self.places]

    def words_of(self, row: int) -> np.ndarray:
        """Return the word hashes of one row."""
        return self._words[self.bounds[row] : self.bounds[row + 1]]


class InvertedIndex:
    """An inverted index from seeds to the documents of a block.

    A posting (``_holdings``) groups the occurrences (``_uses``) of one seed in one document
    (``_holders``). ``hashes`` holds the distinct seeds in ascending order, and a seed's id is its
    index there. If ``queries`` is given, seeds absent from those segments may be omitted.
    """

    def __init__(
        self,
        block: pa.Table,
        settings: PassageSettings,
        queries: Sequence[pa.RecordBatch] = (),
    ):
        self.seeds = Seeds(block.sort_by("doc_id"), settings.seed_words)
        if queries:
            self.seeds.keep_like(Seeds(batch, settings.seed_words) for batch in queries)
        self._order = arrays.stable_argsort(self.seeds.hashes)
        hashes = self.seeds.hashes[self._order]
        rows = self.seeds.rows[self._order]
        is_new_seed = arrays.run_start_mask(hashes)
        posting_starts = np.flatnonzero(is_new_seed | arrays.run_start_mask(rows))
        self.hashes = hashes[is_new_seed]
        self._holders = rows[posting_starts]
        self._holdings = np.append(
            np.flatnonzero(is_new_seed[posting_starts]), len(posting_starts)
        )
        self._uses = posting_starts
        self._n_uses = np.diff(posting_starts, append=len(hashes))
        self._settings = settings

    def first_uses(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, document id and position of each occurrence in a seed's first posting,
        and the seed's document frequency within the block, capped at 255."""
        first_postings = self._holdings[:-1]
        seeds = self.seeds
        indices = self._uses_of(first_postings)
        doc_freqs = np.minimum(np.diff(self._holdings), 255).astype(np.uint8)
        doc_freqs = np.repeat(doc_freqs, self._n_uses[first_postings])
        return (
            seeds.hashes[indices],
            seeds.ids[seeds.rows[indices]],
            seeds.places[indices],
            doc_freqs,
        )

    def holdings(self, max_doc_freq: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each posting's hash and document id, for seeds within ``max_doc_freq``."""
        doc_freqs = np.diff(self._holdings)
        mask = np.repeat(doc_freqs <= max_doc_freq, doc_freqs)
        return (
            np.repeat(self.hashes, doc_freqs)[mask],
            self.seeds.ids[self._holders[mask]],
        )

    def numbered_uses(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the seed id and per-document occurrence index of each entry in ``seeds``."""
        seed_ids, ordinals = np.empty((2, len(self._order)), np.int32)
        seed_ids[self._order] = np.repeat(
            arrays.parent_indices(self._holdings), self._n_uses
        )
        ordinals[self._order] = arrays.concat_ranges(0, self._n_uses)
        return seed_ids, ordinals

    def passages(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield the passages with a source in this block that cover open seeds of the segments."""
        index = pd.Index(self.hashes)
        for batch in batches:
            query = Seeds(batch, self._settings.seed_words)
            starts = batch["start"].to_pylist()
            open_mask = arrays.from_binary(batch["open"], bool)[0].copy()
            seed_ids = index.get_indexer(query.hashes)
            hits = np.flatnonzero(seed_ids >= 0)
            rows = query.rows[hits]
            places = query.places[hits]
            seed_ids = seed_ids[hits]
            is_open = open_mask[query.bounds[rows] + places]
            for low, high in find_unresolved_spans(
                rows, places, is_open, self._settings
            ).tolist():
                row = rows[low]
                row_mask = open_mask[query.bounds[row] : query.bounds[row + 1]]
                segment = Segment(
                    query.ids[row], starts[row], query.words_of(row), row_mask
                )
                for shared, postings in self._sources(
                    segment, places[low:high], seed_ids[low:high]
                ):
                    yield from self._cover(segment, shared, postings)

    def _uses_of(self, postings: np.ndarray) -> np.ndarray:
        return self._order[
            arrays.concat_ranges(self._uses[postings], self._n_uses[postings])
        ]

    def _sources(
        self, segment: Segment, places: np.ndarray, seed_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield positions and postings per source for each candidate span with an open seed."""
        unique_ids, inverse = np.unique(seed_ids, return_inverse=True)
        seeds, postings = self._candidates(
            segment.doc_id, unique_ids, inverse, segment.open[places]
        )
        if not len(seeds):
            return
        ranks = np.cumsum(arrays.run_start_mask(self._holders[postings])) - 1
        chunk_size = min(max(_CELLS_PER_COMPARISON // len(places), 1), ranks[-1] + 1)
        for first_rank in range(0, ranks[-1] + 1, chunk_size):
            if not segment.open[places].any():
                return
            chunk = slice(
                *np.searchsorted(ranks, [first_rank, first_rank + chunk_size])
            )
            table = np.full((chunk_size, len(unique_ids)), -1)
            table[ranks[chunk] - first_rank, seeds[chunk]] = postings[chunk]
            rows, cols = filter_hits_by_span(
                (table >= 0)[:, inverse], places, self._settings
            )
            shared = places[cols]
            for low, high in find_unresolved_spans(
                rows, shared, segment.open[shared], self._settings
            ):
                if segment.open[shared[low:high]].any():
                    yield shared[low:high], table[rows[low], inverse[cols[low:high]]]

    def _candidates(
        self,
        doc_id: int,
        unique_ids: np.ndarray,
        inverse: np.ndarray,
        is_open: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices into ``unique_ids`` and their postings, sorted by document, for earlier
        documents that contain an open seed and share enough seeds for a passage on both sides.
        """
        starts = self._holdings[unique_ids]
        counts = self._holdings[unique_ids + 1] - starts
        postings = arrays.concat_ranges(starts, counts)
        doc_rows = self._holders[postings]
        is_candidate = np.zeros(len(self.seeds.ids), bool)
        is_candidate[doc_rows[np.repeat(np.bincount(inverse, is_open) > 0, counts)]] = (
            True
        )
        is_candidate[np.searchsorted(self.seeds.ids, doc_id) :] = False
        keep = np.flatnonzero(is_candidate[doc_rows])
        seeds = np.repeat(np.arange(len(unique_ids)), counts)[keep]
        doc_rows = doc_rows[keep]
        postings = postings[keep]
        n_query = np.bincount(doc_rows, np.bincount(inverse)[seeds])
        n_source = np.bincount(doc_rows, self._n_uses[postings])
        keep = np.flatnonzero(
            np.minimum(n_query, n_source)[doc_rows] >= self._settings.min_seeds
        )
        keep = keep[np.argsort(doc_rows[keep], kind="stable")]
        return seeds[keep], postings[keep]

    def _lie_together(self, places: np.ndarray, postings: np.ndarray) -> bool:
        """Check whether a single region of the source has enough shared seeds for a passage."""
        settings = self._settings
        unique_postings = np.unique(postings)
        source_places = self.seeds.places[self._uses_of(unique_postings)]
        order = source_places.argsort()
        source_places = source_places[order]
        posting_idx = np.arange(len(unique_postings)).repeat(
            self._n_uses[unique_postings]
        )[order]
        inverse = unique_postings.searchsorted(postings)
        regions = possible_passages(
            source_places == source_places[0],
            source_places,
            settings.of_source,
            whole_edits=True,
        )
        for low, high in zip(*regions):
            shared = places[
                np.bincount(posting_idx[low:high], minlength=len(unique_postings))[
                    inverse
                ]
                > 0
            ]
            if shared[-1] + settings.seed_words - shared[0] < settings.min_words:
                continue
            if len(
                possible_passages(
                    shared == shared[0], shared, settings, whole_edits=True
                )[0]
            ):
                return True
        return False

    def _cover(
        self, segment: Segment, places: np.ndarray, postings: np.ndarray
    ) -> Iterator[tuple]:
        """Greedily align the chains with one source, most open seeds first, until none has any."""
        settings = self._settings
        width = self._settings.seed_words
        source_row = self._holders[postings[0]]
        source_words = self.seeds.words_of(source_row)
        if not (
            segment.can_repeat(source_words, settings)
            and self._lie_together(places, postings)
        ):
            return
        query_places = np.repeat(places + segment.start, self._n_uses[postings])
        anchors = query_places, self.seeds.places[self._uses_of(postings)]
        candidates = list(
            _chain_anchors(*anchors, settings, partial(segment.can_grow, source_words))
        )
        count_open = segment.open_counter(width)
        heap = sorted((-count_open(matches), i) for i, matches in enumerate(candidates))
        while heap:
            priority, i = heapq.heappop(heap)
            n_open = count_open(candidates[i])
            if 0 < 2 * n_open < -priority:
                heapq.heappush(heap, (-n_open, i))
            elif n_open:
                chain = Chain.around(
                    segment.doc_id, self.seeds.ids[source_row], candidates[i], settings
                )
                words = segment.words[
                    chain.start - segment.start : chain.end - segment.start
                ]
                source = source_words[chain.source_start : chain.source_end]
                for passage in aligned(chain, words, source, settings):
                    segment.close(*passage[1:3], width)
                    count_open = segment.open_counter(width)
                    yield passage
                if not segment.open[places].any():
                    return


def possible_passages(
    is_group_start: np.ndarray,
    places: np.ndarray,
    settings: PassageSettings,
    whole_edits: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of the ranges of shared seeds that could contain a passage.

    ``places`` must ascend within each group marked by ``is_group_start``. Missing seeds give a
    lower bound on the number of edits, which ``whole_edits`` tightens to produce narrower ranges.
    """
    width = settings.seed_words
    max_edit_rate = 1 - settings.min_identity
    steps = places.astype(np.int64)
    steps[1:] -= places[:-1]
    if whole_edits:
        gains = max_edit_rate * steps - settings.edits_per_gap.take(
            steps - 1, mode="clip"
        )
    else:
        gains = max_edit_rate * steps - settings.edits_per_seed * (steps - 1)
    breaks = is_group_start | (steps - 1 > width * settings.max_gap_edits)
    gains[breaks] = -(places.max(initial=0) + width + 1)
    slack = gains.cumsum()
    suffix_max = np.maximum.accumulate(slack[::-1])[::-1]
    ends = np.searchsorted(
        -suffix_max, max_edit_rate * width + _ROUNDING_TOLERANCE - slack
    )
    starts = np.flatnonzero(places[ends - 1] + width - places >= settings.min_words)
    ends = np.maximum.accumulate(ends[starts])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def pad_span(start: int, end: int, settings: PassageSettings) -> tuple[int, int]:
    """Pad a span by ``min_words`` on each side and round it outward, so that the many chains
    into a frequently matched source request the same few spans."""
    margin = settings.min_words
    return max(start // margin - 1, 0) * margin, (end // margin + 2) * margin


def chains(
    doc_id: int,
    source_id: int,
    places: np.ndarray,
    source_places: np.ndarray,
    settings: PassageSettings,
) -> Iterator[Chain]:
    """Yield the chains built from the anchors between two documents, best first."""
    for matches in _chain_anchors(places, source_places, settings):
        yield Chain.around(doc_id, source_id, matches, settings)


def aligned(
    row: Chain, words: np.ndarray, source_words: np.ndarray, settings: PassageSettings
) -> Iterator[tuple]:
    """Align a chain, given the words of its two spans, and yield the resulting passages."""
    doc_id, start, _, source_id, source_start, _, matches = row
    aligner = Aligner(
        words, source_words, settings.min_identity, settings.max_gap_edits
    )
    for alignment in aligner.align(
        [Match(a - start, b - source_start, n) for a, b, n in matches]
    ):
        if alignment.end - alignment.start >= settings.min_words:
            span = start + alignment.start, start + alignment.end
            source_span = (
                source_start + alignment.source_start,
                source_start + alignment.source_end,
            )
            yield doc_id, *span, source_id, *source_span, alignment.edits, alignment.identity


def find_unresolved_spans(
    rows: np.ndarray, places: np.ndarray, is_open: np.ndarray, settings: PassageSettings
) -> np.ndarray:
    """Return the (start, end) indices of each row's candidate passages that have an open seed."""
    if not is_open.any():
        return np.zeros((0, 2), np.int64)
    is_row_start = arrays.run_start_mask(rows)
    starts = possible_passages(is_row_start, places, settings, whole_edits=True)[0]
    if not len(starts):
        return np.zeros((0, 2), np.int64)
    bounds = np.column_stack(possible_passages(is_row_start, places, settings))
    n_open = arrays.offsets_from_lengths(is_open)[bounds.T]
    n_starts = np.searchsorted(starts, bounds.T)
    return bounds[(n_open[0] < n_open[1]) & (n_starts[0] < n_starts[1])]


def filter_hits_by_span(
    hits: np.ndarray, places: np.ndarray, settings: PassageSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hit indices of a document-by-position mask, for rows that span ``min_words``."""
    spans = places[::-1][hits[:, ::-1].argmax(1)] - places[hits.argmax(1)]
    valid_rows = np.flatnonzero(spans >= settings.min_words - settings.seed_words)
    rows, cols = np.nonzero(hits[valid_rows])
    return valid_rows[rows], cols


def _chain_anchors(
    places: np.ndarray,
    source_places: np.ndarray,
    settings: PassageSettings,
    can_grow: Callable[[np.ndarray], np.ndarray] | None = None,
) -> Iterator[list[Match]]:
    """Chain the anchors and yield the matches of each chain, best first.

    Repetitive texts match on every diagonal. When there are many runs, chains that no alignment
    could extend to the minimum passage length are pruned. A caller that has the words of both
    documents can pass ``can_grow`` to report which runs can be extended at all.
    """
    runs = _diagonal_runs(places, source_places, settings.seed_words)
    limits, is_blocked, linkable = [], [], None
    if runs.shape[1] > _SMALL_MATCH_COUNT and settings.seed_words <= RESYNC_WORDS:
        limits = _extension_limits(runs, settings.seed_words)
        is_blocked = ~can_grow(runs) if can_grow else np.zeros(runs.shape[1], bool)
        max_lengths = np.where(is_blocked, runs[2], limits[1] - limits[0])
        can_link = _can_link(runs, settings.seed_words)
        keep = (max_lengths >= settings.min_words) | can_link.any(axis=0)
        runs = runs[:, keep]
        limits = limits[:, keep].T.tolist()
        is_blocked = is_blocked[keep]
        is_blocked &= runs[2] < settings.min_words
        linkable = [np.flatnonzero(side[keep]).tolist() for side in can_link]
    matches = list(map(Match._make, runs.T.tolist()))
    limits = dict(zip(matches, limits))
    blocked = set(compress(matches, is_blocked))
    for chain in build_chains(
        matches, settings.seed_words, settings.gap_cost, linkable
    ):
        if limits and limits[chain[-1]][1] - limits[chain[0]][0] < settings.min_words:
            continue
        if (
            blocked.issuperset(chain)
            and _max_bridged_length(chain, settings) < settings.min_words
        ):
            continue
        yield chain


def _diagonal_runs(
    places: np.ndarray, source_places: np.ndarray, seed_words: int
) -> np.ndarray:
    """Merge consecutive anchors on a diagonal into runs of (start, source start, length)."""
    anchors = np.sort((source_places - places).astype(np.int64) << 32 | places)
    places = anchors & 0xFFFFFFFF
    diagonals = anchors >> 32
    is_run_start = arrays.run_start_mask(diagonals)
    is_run_start[1:] |= np.diff(places) > 1
    starts = places[is_run_start]
    ends = places[np.append(is_run_start[1:], True)] + seed_words
    return np.stack([starts, starts + diagonals[is_run_start], ends - starts])


def _extension_limits(runs: np.ndarray, seed_words: int) -> np.ndarray:
    """Return the minimum start and maximum end to which an alignment can extend each run.

    An extension skips no more words than the matching words that follow, which form a seed. It
    therefore stays within a cluster of nearby seeds, and gains at most two words per source word.
    """

    def get_margins(starts: np.ndarray) -> np.ndarray:
        order = np.argsort(starts)
        lows = starts[order]
        highs = np.maximum.accumulate((starts + runs[2])[order])
        is_cluster_start = np.append(True, lows[1:] - highs[:-1] > RESYNC_WORDS)
        lows = lows[is_cluster_start]
        highs = highs[np.append(is_cluster_start[1:], True)]
        cluster = np.searchsorted(lows, starts, side="right") - 1
        return np.stack([starts - lows[cluster], highs[cluster] - starts - runs[2]])

    before, after = np.minimum(get_margins(runs[0]), 2 * get_margins(runs[1]))
    return np.stack([runs[0] - before, runs[0] + runs[2] + after])


def _max_bridged_length(matches: Sequence[Match], settings: PassageSettings) -> int:
    """Return the most words that joined matches can span. Shifting n diagonals costs n edits."""
    start = matches[0].start
    max_length = matches[0].length
    for prev, curr in pairwise(matches):
        shift = (curr.start - prev.start) - (curr.source_start - prev.source_start)
        if abs(shift) > settings.max_gap_edits:
            start = curr.start
        max_length = max(max_length, curr.start + curr.length - start)
    return max_length


def _can_link(runs: np.ndarray, seed_words: int) -> np.ndarray:
    """Return masks of the runs that have a successor, and a predecessor, in both texts."""

    def is_dominated(points: np.ndarray, others: np.ndarray) -> np.ndarray:
        xs, ys = others[:, np.argsort(others[0])]
        suffix_max = np.append(np.maximum.accumulate(ys[::-1])[::-1], -np.inf)
        return suffix_max[np.searchsorted(xs, points[0], side="right")] > points[1]

    first_seeds = runs[:2]
    last_seeds = runs[:2] + runs[2] - seed_words
    return np.stack(
        [is_dominated(last_seeds, first_seeds), is_dominated(-first_seeds, -last_seeds)]
    )
