"""Seed chaining between two texts, and word-level alignment along a chain.

Chaining follows Abouelhoda and Ohlebusch (2005): when the gap cost is linear in the number of
words skipped in both texts, finding the best predecessor of a match is a prefix-maximum query,
which a Fenwick tree answers in logarithmic time.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# An alignment extends past an edit of up to this many words if this many equal words follow it.
RESYNC_WORDS = 3
_WORDS_PER_COMPARISON = 256
_SKIPS = sorted(
    np.ndindex(RESYNC_WORDS + 1, RESYNC_WORDS + 1), key=lambda s: (max(s), -min(s))
)

# Indices of the matches that can be predecessors, and of those that can be successors.
Linkable = Sequence[Sequence[int]]


class Match(NamedTuple):
    """Shared seeds on one diagonal, at ``start`` in the text and ``source_start`` in the source."""

    start: int
    source_start: int
    length: int


class Alignment(NamedTuple):
    """A text span, the source span it aligns to, and the number of word edits between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        """Sequence identity: one minus the edit count divided by the length of the longer span."""
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start, 1
        )

    def grown_to(self, end: int, source_end: int, extra_edits: int) -> "Alignment":
        """Return a copy extended to the given end positions, with ``extra_edits`` added."""
        return Alignment(
            self.start, end, self.source_start, source_end, self.edits + extra_edits
        )


class _PrefixMaxTree:
    """A Fenwick tree for querying the maximum (score, match index) stored before a given index."""

    def __init__(self, size: int):
        self._tree = [(-np.inf, -1)] * (size + 1)

    def put(self, index: int, value: tuple[float, int]) -> None:
        """Insert a value. Ancestors cover a node's range, so the update stops at a larger value."""
        tree, index = self._tree, index + 1
        while index < len(tree) and tree[index] < value:
            tree[index] = value
            index += index & -index

    def before(self, index: int) -> tuple[float, int]:
        tree, best = self._tree, self._tree[index]
        while index := index & (index - 1):
            if tree[index] > best:
                best = tree[index]
        return best


def score_chains(
    matches: Sequence[Match],
    seed_words: int,
    gap_cost: float,
    linkable: Linkable | None = None,
) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each match, and its predecessor (-1 if none).

    A chain's score is the total length of its matches minus ``gap_cost`` per word between them, in
    either text. A match may follow another if it starts after the start of that match's last seed
    in both texts. ``linkable`` skips work for matches with no possible successor or predecessor.
    """
    predecessor_indices, successor_indices = linkable or [range(len(matches))] * 2
    end_events = [
        (matches[i].start + matches[i].length - seed_words, True, i)
        for i in predecessor_indices
    ]
    start_events = [(matches[i].start, False, i) for i in successor_indices]
    last_seed_starts = {
        i: matches[i].source_start + matches[i].length - seed_words
        for i in predecessor_indices
    }
    source_positions = sorted(set(last_seed_starts.values()))
    scores = [float(match.length) for match in matches]
    predecessors = [-1] * len(matches)
    tree = _PrefixMaxTree(len(source_positions))
    for _, is_end, i in sorted(start_events + end_events):
        start, source_start, length = matches[i]
        if is_end:
            gap_offset = gap_cost * (start + source_start + 2 * length)
            tree.put(
                bisect_left(source_positions, last_seed_starts[i]),
                (scores[i] + gap_offset, i),
            )
        else:
            best_score, best_index = tree.before(
                bisect_left(source_positions, source_start)
            )
            if (gain := best_score - gap_cost * (start + source_start)) > 0:
                scores[i], predecessors[i] = scores[i] + gain, best_index
    return scores, predecessors


def build_chains(
    matches: Sequence[Match],
    seed_words: int,
    gap_cost: float,
    linkable: Linkable | None = None,
) -> Iterator[list[Match]]:
    """Yield all matches as chains, best first. Backtracking stops at a match already in a chain."""
    scores, predecessors = score_chains(matches, seed_words, gap_cost, linkable)
    visited = {-1}
    for i in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while i not in visited:
            visited.add(i)
            chain.append(matches[i])
            i = predecessors[i]
        if chain:
            yield chain[::-1]


@dataclass(frozen=True)
class Aligner:
    """Aligns two arrays of word hashes along a chain.

    An alignment extends across a gap or an edit only if its identity stays at least
    ``min_identity``. A gap needing more than ``max_gap_edits`` edits is treated as unrelated text
    and is never bridged.
    """

    text: np.ndarray
    source: np.ndarray
    min_identity: float
    max_gap_edits: int

    def align(self, matches: Sequence[Match]) -> list[Alignment]:
        """Merge the chain's runs of equal words into alignments and extend each at both ends."""
        alignments: list[Alignment] = []
        for run in (run for match in matches for run in self._equal_runs(match)):
            if alignments and (bridged := self._bridge(alignments[-1], run)):
                alignments[-1] = bridged
            else:
                alignments.append(run)
        reverse_aligner = Aligner(
            self.text[::-1], self.source[::-1], self.min_identity, self.max_gap_edits
        )
        return [
            self._turn(reverse_aligner._extend(self._turn(self._extend(alignment))))
            for alignment in alignments
        ]

    def _equal_runs(self, match: Match) -> Iterator[Alignment]:
        start, source_start, length = match
        is_mismatch = (
            self.text[start : start + length]
            != self.source[source_start : source_start + length]
        )
        mismatches = np.flatnonzero(is_mismatch).tolist()
        for low, high in zip(
            [0, *(pos + 1 for pos in mismatches)], [*mismatches, length]
        ):
            if low < high:
                yield Alignment(
                    start + low,
                    start + high,
                    source_start + low,
                    source_start + high,
                    0,
                )

    def _bridge(self, left: Alignment, run: Alignment) -> Alignment | None:
        overlap = max(left.end - run.start, left.source_end - run.source_start, 0)
        if overlap >= run.end - run.start:
            return left
        edits = edit_distance(
            self.text[left.end : run.start + overlap].tolist(),
            self.source[left.source_end : run.source_start + overlap].tolist(),
        )
        merged = left.grown_to(run.end, run.source_end, edits)
        can_merge = edits <= self.max_gap_edits and merged.identity >= self.min_identity
        return merged if can_merge else None

    def _extend(self, alignment: Alignment) -> Alignment:
        """Extend to the right across equal words, and across small edits followed by equal words."""
        while skips := self._resynchronize(alignment.end, alignment.source_end):
            pos = alignment.end + skips[0]
            source_pos = alignment.source_end + skips[1]
            window = min(
                len(self.text) - pos,
                len(self.source) - source_pos,
                _WORDS_PER_COMPARISON,
            )
            run_length = (
                int(
                    (
                        self.text[pos:][:window] == self.source[source_pos:][:window]
                    ).argmin()
                )
                or window
            )
            extended = alignment.grown_to(
                pos + run_length, source_pos + run_length, max(skips)
            )
            if extended.identity < self.min_identity:
                break
            alignment = extended
        return alignment

    def _resynchronize(self, pos: int, source_pos: int) -> tuple[int, int] | None:
        """Return the fewest words to skip in the text and source for them to match again, if any."""
        lookahead = self.text[pos : pos + 2 * RESYNC_WORDS].tolist()
        source_lookahead = self.source[
            source_pos : source_pos + 2 * RESYNC_WORDS
        ].tolist()
        for skip, source_skip in _SKIPS:
            n_required = RESYNC_WORDS if skip or source_skip else 1
            words = lookahead[skip : skip + n_required]
            if (
                len(words) == n_required
                and words == source_lookahead[source_skip : source_skip + n_required]
            ):
                return skip, source_skip
        return None

    def _turn(self, alignment: Alignment) -> Alignment:
        """Convert an alignment to the coordinates of the reversed text and source."""
        n, m = len(self.text), len(self.source)
        start, end, source_start, source_end, edits = alignment
        return Alignment(n - end, n - start, m - source_end, m - source_start, edits)


def edit_distance(first: Sequence[int], second: Sequence[int]) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999)."""
    position_masks: dict[int, int] = {}
    for pos, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << pos
    column_mask = (1 << len(first)) - 1
    vert_pos, vert_neg = column_mask, 0
    for word in second:
        match_mask = position_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (diag_zero & vert_pos) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & column_mask
        vert_neg = diag_zero & horiz_pos & column_mask
    return len(second) + vert_pos.bit_count() - vert_neg.bit_count()
