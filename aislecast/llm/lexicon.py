"""A minimal acyclic finite-state transducer from words to token ids (Mihov and Maurel, 2001).

Each id is emitted on the earliest arc that determines it. States with identical arcs are then
merged, so words share suffixes as well as prefixes. Arcs are stored in flat arrays, so the workers
on a machine can memory-map one file and lookups are vectorized over thousands of words.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from aislecast.llm import arrays

_END_OF_WORD = 256
_N_LABELS = 257


@dataclass(frozen=True)
class Lexicon:
    """Arc ``i`` has its source state and label encoded in ``keys[i]``, leads to ``targets[i]`` and
    emits ``ids[bounds[i]:bounds[i + 1]]``. State 0 is final, and the highest state is the start.
    """

    keys: np.ndarray
    targets: np.ndarray
    bounds: np.ndarray
    ids: np.ndarray

    @classmethod
    def compile(cls, ids_by_word: Mapping[bytes, Sequence[int]]) -> "Lexicon":
        """Build the transducer bottom-up from the word endings, merging equivalent states."""
        states: dict[tuple, int] = {(): 0}

        def build_state(
            entries: list[tuple[tuple, tuple]], depth: int, n_emitted: int
        ) -> int:
            arcs = []
            for label, group in groupby(entries, lambda entry: entry[0][depth]):
                group = list(group)
                common_ids = (
                    commonprefix([ids for _, ids in group])
                    if group[1:]
                    else group[0][1]
                )
                target = (
                    0
                    if label == _END_OF_WORD
                    else build_state(group, depth + 1, len(common_ids))
                )
                arcs.append((label, target, common_ids[n_emitted:]))
            return states.setdefault(tuple(arcs), len(states))

        entries = [
            ((*word, _END_OF_WORD), tuple(ids)) for word, ids in ids_by_word.items()
        ]
        build_state(sorted(entries), 0, 0)
        arcs = [(state, *arc) for outgoing, state in states.items() for arc in outgoing]
        return cls(
            np.array(
                [state * _N_LABELS + label for state, label, _, _ in arcs], np.int64
            ),
            np.array([target for _, _, target, _ in arcs], np.int64),
            arrays.offsets_from_lengths(
                np.array([len(ids) for *_, ids in arcs], np.int64)
            ),
            np.array([token for *_, ids in arcs for token in ids], np.int64),
        )

    def to_bytes(self) -> bytes:
        """Serialize to the file format that ``open`` memory-maps."""
        parts = [[len(self.keys)], self.keys, self.targets, self.bounds, self.ids]
        return np.concatenate(parts).astype("<i8").tobytes()

    @classmethod
    def open(cls, path: str) -> "Lexicon":
        """Memory-map a local file without loading its contents."""
        content = np.memmap(path, "<i8", "r").view(np.ndarray)
        n_arcs = content[0]
        return cls(*np.split(content[1:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1]))

    @property
    def n_states(self) -> int:
        """The number of states, including the final state."""
        return int(self.keys[-1]) // _N_LABELS + 1 if len(self.keys) else 1

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of known words, and parallel arrays of their word indices and token ids."""
        data, offsets = arrays.from_binary(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], _END_OF_WORD)
        active = np.arange(len(words) if len(self.keys) else 0)
        positions = offsets[active] + active
        states = np.full(len(active), self.n_states - 1)
        is_known = np.zeros(len(words), bool)
        transitions = [np.zeros((2, 0), np.int64)]
        while len(active):
            lookup_keys = states * _N_LABELS + labels[positions]
            arcs = np.minimum(
                np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
            )
            found = self.keys[arcs] == lookup_keys
            transitions.append(np.stack([active[found], arcs[found]]))
            states = self.targets[arcs]
            is_known[active[found & (states == 0)]] = True
            has_next = found & (states > 0)
            active = active[has_next]
            positions = positions[has_next] + 1
            states = states[has_next]
        transitions = np.hstack(transitions)
        word_indices, arcs = transitions[:, is_known[transitions[0]]]
        counts = self.bounds[arcs + 1] - self.bounds[arcs]
        return (
            is_known,
            np.repeat(word_indices, counts),
            self.ids[arrays.concat_ranges(self.bounds[arcs], counts)],
        )
