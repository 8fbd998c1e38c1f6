"""Vocabulary and merge rules of a byte-level BPE tokenizer, loaded from its JSON file."""

import heapq
import json
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from aislecast.llm import arrays

# Bytes that map to their own code point in a byte-level vocabulary. The remaining bytes map to
# consecutive code points starting at 256.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_SYMBOL_TO_BYTE = {byte: byte for byte in _VISIBLE_BYTES} | dict(
    enumerate((byte for byte in range(256) if byte not in _VISIBLE_BYTES), 256)
)
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
_MAX_VECTORIZED_MERGE_LENGTH = 64


class Vocabulary:
    """Encodes words to token ids using the exact BPE merge rules, and decodes ids back to text.

    Normalisation and pre-tokenization are delegated to the ``tokenizers`` package, because both
    depend on the version of its Unicode tables.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        _check_supported(spec)
        model = spec["model"]
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        minimal_spec = spec | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(minimal_spec))
        self._normalize = (
            tokenizer.normalizer.normalize_str if spec["normalizer"] else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

        vocab = model["vocab"] | self._added
        self._inner_ids, self._last_ids = (
            np.array(
                [
                    vocab.get(chr(i) + suffix, -1)
                    for i in range(max(_SYMBOL_TO_BYTE) + 1)
                ]
            )
            for suffix in ("", model["end_of_word_suffix"] or "")
        )
        self._size = max(vocab.values()) + 1
        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        pairs = [vocab[left] * self._size + vocab[right] for left, right in merges]
        self._pairs = pd.Index(pairs)
        self._ranks = dict(zip(pairs, range(len(pairs))))
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )

        self._spells_bytes = spec["decoder"] is not None
        token_bytes = [b""] * self._size
        for token, token_id in vocab.items():
            is_byte_level = self._spells_bytes and token not in self._added
            decoded = token.translate(_SYMBOL_TO_BYTE) if is_byte_level else token
            token_bytes[token_id] = decoded.encode(
                "latin-1" if is_byte_level else "utf-8"
            )
        self._spellings = pa.array(token_bytes)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words into two parallel arrays: each token's word index and its token id."""
        pieces, counts = [], []
        for word in words.to_pylist():
            start = len(pieces)
            for i, part in enumerate(
                self._added_pattern.split(word.decode(errors="replace"))
            ):
                if i % 2:
                    pieces.append(self._added[part])
                else:
                    pieces += [piece for piece, _ in self._split(self._normalize(part))]
            counts.append(len(pieces) - start)
        codes, distinct = pd.factorize(np.array(pieces, object))
        ids, offsets = gather_token_ids(
            *self._encode_pieces(distinct), len(distinct), codes
        )
        return (
            np.repeat(np.repeat(np.arange(len(words)), counts), np.diff(offsets)),
            ids,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each list of token ids to text, skipping out-of-vocabulary ids."""
        ids, offsets = arrays.filter_lists(ids, offsets, ids < self._size)
        tokens = arrays.to_lists(self._spellings.take(ids), offsets)
        if not self._spells_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        texts = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_pieces(self, pieces: np.ndarray) -> np.ndarray:
        """Encode pieces (symbol strings or added-token ids) as rows of piece indices and ids."""
        short_indices, parts = [], []
        for i, piece in enumerate(pieces):
            if isinstance(piece, str) and len(piece) <= _MAX_VECTORIZED_MERGE_LENGTH:
                short_indices.append(i)
            else:
                ids = [piece] if isinstance(piece, int) else self._merge_by_heap(piece)
                parts.append([[i] * len(ids), ids])
        piece_indices = np.repeat(
            np.array(short_indices, np.int64),
            [len(piece) for piece in pieces[short_indices]],
        )
        return np.hstack(
            [
                *self._merge_in_step(
                    piece_indices, self._symbol_ids(pieces[short_indices])
                ),
                *parts,
            ]
        )

    def _symbol_ids(self, pieces) -> np.ndarray:
        symbols = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
        ids = self._inner_ids[symbols]
        last_indices = np.cumsum([len(piece) for piece in pieces], dtype=np.int64) - 1
        ids[last_indices] = self._last_ids[symbols[last_indices]]
        return ids

    def _merge_in_step(
        self, piece_indices: np.ndarray, ids: np.ndarray
    ) -> list[np.ndarray]:
        """Apply vectorized BPE: merge each piece's leftmost lowest-rank pair until none remain."""
        finished = [np.zeros((2, 0), np.int64)]
        while n := len(ids):
            starts = np.flatnonzero(arrays.run_start_mask(piece_indices))
            ranks = self._pairs.get_indexer(ids * self._size + np.roll(ids, -1))
            ranks[ranks < 0] = ranks[starts - 1] = len(self._merged)
            ranks, positions = np.divmod(
                np.minimum.reduceat(ranks * n + np.arange(n), starts), n
            )
            can_merge = ranks < len(self._merged)
            is_active = np.repeat(can_merge, np.diff(starts, append=n))
            finished.append(np.stack([piece_indices[~is_active], ids[~is_active]]))
            ids[positions[can_merge]] = self._merged[ranks[can_merge]]
            is_active[positions[can_merge] + 1] = False
            piece_indices = piece_indices[is_active]
            ids = ids[is_active]
        return finished

    def _merge_by_heap(self, piece: str) -> list[int]:
        """Apply the same BPE merges to a single long piece in O(n log n) time using a heap."""
        ids = self._symbol_ids([piece]).tolist()
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))

        def get_rank(pos: int) -> int | None:
            if pos < 0 or ids[pos] is None or next_pos[pos] == len(ids):
                return None
            return self._ranks.get(ids[pos] * self._size + ids[next_pos[pos]])

        heap = sorted(
            (rank, i) for i in range(len(ids)) if (rank := get_rank(i)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank == get_rank(pos):
                ids[pos], ids[next_pos[pos]] = int(self._merged[rank]), None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for left in (prev_pos[pos], pos):
                    if (rank := get_rank(left)) is not None:
                        heapq.heappush(heap, (rank, left))
        return [token for token in ids if token is not None]


def gather_token_ids(
    word_indices: np.ndarray, ids: np.ndarray, n_distinct: int, occurrences: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the token ids of distinct words into token ids and offsets for ``occurrences``."""
    counts = np.bincount(word_indices, minlength=n_distinct)
    grouped_ids = ids[np.argsort(word_indices, kind="stable")].astype("<u4")
    indices = arrays.concat_ranges(
        arrays.offsets_from_lengths(counts)[occurrences], counts[occurrences]
    )
    return grouped_ids[indices], arrays.offsets_from_lengths(counts[occurrences])


def _check_supported(spec: dict) -> None:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if (
        spec["model"].get("type") != "BPE"
        or last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
        or (spec["decoder"] or last_step)["type"] != "ByteLevel"
        or any(spec["model"].get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
        or any(
            t[option]
            for t in spec["added_tokens"]
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
