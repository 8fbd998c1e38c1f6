"""Word tokenization, as Spark expressions and as byte ranges over a batch within a task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all

from aislecast.functions.hashing import GOLDEN_GAMMA, mix64
from aislecast.llm import arrays

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))


def word_array(text: Column) -> Column:
    """Split a text column into an ordered array of words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes, which delimit words."""
    return (data == 32) | (data - np.uint8(9) < 5)


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has words ``bounds[t]:bounds[t+1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = True) -> "Words":
        """Split texts on whitespace. ``lower`` lowercases ASCII letters only."""
        data, text_offsets = arrays.from_binary(texts)
        if lower:
            data = data + (data - np.uint8(65) < 26) * np.uint8(32)
        return cls.of_runs(data, text_offsets, ~is_white_space(data))

    @classmethod
    def of_runs(
        cls,
        data: np.ndarray,
        text_offsets: np.ndarray,
        run_mask: np.ndarray,
        standalone_mask: np.ndarray | bool = False,
    ) -> "Words":
        """Treat each run of ``run_mask`` bytes, and each ``standalone_mask`` byte, as a word."""
        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(run_mask[:-1], run_mask[1:], out=continues_word[1:-1])
        continues_word[text_offsets] = False
        in_word = run_mask | standalone_mask
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.BinaryArray:
        """Return all words as a single Arrow array."""
        offsets = np.zeros(2 * len(self.starts) + 1, np.int64)
        offsets[1::2], offsets[2::2] = self.starts, self.ends
        return arrays.to_binary(self.data, offsets).take(
            np.arange(1, len(offsets) - 1, 2)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte chunks."""
        windows = arrays.eight_byte_windows(self.data)
        lengths = self.ends - self.starts
        sums = mix64(windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra)
        offsets = 8 * arrays.concat_ranges(1, n_extra)
        chunks = windows[self.starts[word_indices] + offsets]
        chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        chunks += offsets.view(np.uint64) * GOLDEN_GAMMA
        sums[long_words] += arrays.list_sums(
            mix64(chunks), arrays.offsets_from_lengths(n_extra)
        )
        return mix64(sums + lengths.view(np.uint64))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``width``-word n-gram in a text, and per-text offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return arrays.concat_ranges(
            self.bounds[:-1], counts
        ), arrays.offsets_from_lengths(counts)


class PhraseHasher:
    """Hashes any span of consecutive words in constant time using polynomial prefix sums."""

    def __init__(self, word_hashes: np.ndarray):
        n = len(word_hashes)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(
            word_hashes * np.cumprod(np.full(n, GOLDEN_GAMMA)), out=self._sums[1:]
        )
        self._shifts = np.cumprod(np.full(n + 1, _GOLDEN_GAMMA_INVERSE))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])
