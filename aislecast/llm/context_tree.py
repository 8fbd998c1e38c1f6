"""Language-model scoring with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is encoded as eight binary decisions. Each decision, identified by its bit prefix, has a
tree whose nodes at depth ``d`` represent the ``d`` preceding bytes. A node averages its
Krichevsky-Trofimov (KT) estimate with the product of its children, which mixes all depths at once.

These probabilities depend only on counts, not on text order, so training is a single n-gram count.
An n-gram is a byte and its context, packed into an integer with the predicted byte highest and the
oldest byte lowest. Nodes use the same encoding, with the decision in place of the predicted byte,
so a node's parent is ``node >> 8``. N-grams that share their last two context bytes form a branch,
which one task processes independently. Only the trunk, the at most 257 * 255 nodes above the
branches, is collected to the driver.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from aislecast.llm import arrays
from aislecast.llm.counting import Itemizer, count_items, most_frequent, sum_item_values
from aislecast.llm.frames import Columns, map_groups, deduplicate_by_id, select_texts
from aislecast.llm.words import Words
from aislecast.operators.skew import estimate_partition_count
from aislecast.storage import materialize

END_OF_TEXT = b"\n"
_TRUNK_DEPTHS = 2
_NGRAMS_PER_GROUP = 200_000


@dataclass(frozen=True)
class _Level:
    """Sorted nodes at one tree depth. ``trust`` is the posterior weight of a node's KT estimate."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    trust: np.ndarray

    @classmethod
    def of(cls, nodes, zeros, ones, log_children=None) -> "_Level":
        """Aggregate counts by node and compute its weights. Omit ``log_children`` for leaves."""
        nodes, inverse = np.unique(nodes, return_inverse=True)
        zeros = np.bincount(inverse, zeros)
        ones = np.bincount(inverse, ones)
        log_kt = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
        log_kt -= _log_gamma(zeros + ones + 1) + math.log(math.pi)
        if log_children is None:
            return cls(nodes, zeros, ones, log_kt, np.ones(len(nodes)))
        log_sum = np.logaddexp(log_kt, np.bincount(inverse, log_children))
        return cls(nodes, zeros, ones, log_sum - math.log(2), np.exp(log_kt - log_sum))

    def rows_for_parents(self) -> Columns:
        return self.nodes >> 8, self.zeros, self.ones, self.log_weighted

    def predict(
        self, nodes: np.ndarray, bits: np.ndarray, child_probs: np.ndarray
    ) -> np.ndarray:
        """Return the probabilities of ``bits``, mixing node KT estimates with ``child_probs``."""
        if not len(self.nodes):
            return child_probs
        idx = np.minimum(np.searchsorted(self.nodes, nodes), len(self.nodes) - 1)
        zeros, ones = self.zeros[idx], self.ones[idx]
        kt_probs = (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
        weight = self.trust[idx] * (self.nodes[idx] == nodes)
        return weight * kt_probs + (1 - weight) * child_probs


@dataclass(frozen=True)
class ContextTreeModel:
    """Byte-level model of ASCII-lowercased, space-joined words terminated by ``END_OF_TEXT``."""

    counts: DataFrame
    depth: int
    n_groups: int
    trunk: tuple[_Level, _Level]

    @classmethod
    def fit(cls, docs: DataFrame, depth: int = 4) -> "ContextTreeModel":
        """Train on all rows, using up to ``depth`` bytes of context.

        Duplicate rows are counted every time. With empty input, every byte costs eight bits.
        """
        if not _TRUNK_DEPTHS <= depth <= 6:
            raise ValueError("depth must be between 2 and 6 bytes")
        counts = materialize(
            count_items(select_texts(docs), _ngram_itemizer(depth)), "gram-counts"
        )
        n_groups = max(
            estimate_partition_count(counts), counts.count() // _NGRAMS_PER_GROUP
        )
        branch_roots = map_groups(
            counts.withColumn("group", _branch_group(depth, n_groups)),
            ["group"],
            partial(_compute_branch_roots, depth),
            "node long, zeros double, ones double, log_children double",
        )
        sums = (
            branch_roots.groupBy("node").sum("zeros", "ones", "log_children").toArrow()
        )
        lower = _Level.of(*[column.to_numpy() for column in sums.columns])
        return cls(
            counts, depth, n_groups, (lower, _Level.of(*lower.rows_for_parents()))
        )

    def score(self, docs: DataFrame, max_broadcast_ngrams: int = 1 << 18) -> DataFrame:
        """Return ``doc_id``, ``n_bytes``, ``bits``, ``bits_per_byte`` and ``log10_probability``.

        Scoring does not update the model, so documents are scored independently. Empty or null
        text is scored as ``END_OF_TEXT`` alone. Null and duplicate ids are handled by
        ``deduplicate_by_id``. Up to ``max_broadcast_ngrams`` code lengths are broadcast and the
        rest are joined; this limit does not affect the result.
        """
        head = self.code_lengths(
            most_frequent(self.counts, max_broadcast_ngrams)
        ).toArrow()
        texts = deduplicate_by_id(select_texts(docs))
        return sum_item_values(
            texts, _ngram_itemizer(self.depth), head, self.code_lengths
        ).select(
            "doc_id",
            col("n_items").alias("n_bytes"),
            "bits",
            (col("bits") / col("n_items")).alias("bits_per_byte"),
            (col("bits") * -math.log10(2)).alias("log10_probability"),
        )

    def code_lengths(self, ngrams: DataFrame) -> DataFrame:
        """Return ``item`` and ``bits``, the code length of each n-gram's byte, even if unseen."""
        queries = ngrams.select("item", lit(0).cast("long").alias("count"))
        combined = self.counts.unionByName(queries)
        return map_groups(
            combined.withColumn("group", _branch_group(self.depth, self.n_groups)),
            ["group"],
            partial(_held_out_code_lengths, self.depth, self.trunk),
            "item long, bits double",
        )


def _ngram_itemizer(depth: int) -> Itemizer:
    def extract_ngrams(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        words = Words.of(texts)
        joined = pc.binary_join(arrays.to_lists(words.strings(), words.bounds), b" ")
        padded = pc.binary_join_element_wise(
            END_OF_TEXT * depth, joined, END_OF_TEXT, b""
        )
        data, offsets = arrays.from_binary(padded)
        valid = np.ones(len(data), bool)
        valid[offsets[1:, None] - np.arange(1, depth + 1)] = False
        ngrams = arrays.eight_byte_windows(data) & np.uint64((1 << 8 * (depth + 1)) - 1)
        return pa.array(ngrams[valid].view(np.int64)), offsets - depth * np.arange(
            len(offsets)
        )

    return Itemizer(extract_ngrams, "long")


def _branch_group(depth: int, n_groups: int) -> Column:
    branch_key = shiftright("item", 8 * (depth - _TRUNK_DEPTHS)) % (
        1 << 8 * _TRUNK_DEPTHS
    )
    return pmod(xxhash64(branch_key), lit(n_groups))


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct = np.unique(values)
    return np.array([math.lgamma(value) for value in distinct])[
        np.searchsorted(distinct, values)
    ]


def _weigh_branches(
    group: pa.Table, depth: int, bit_index: int
) -> tuple[np.ndarray, np.ndarray, list[_Level]]:
    """Return each n-gram's leaf and bit value at ``bit_index``, and the tree levels bottom-up."""
    ngrams = group["item"].to_numpy()
    counts = group["count"].to_numpy()
    byte, context = np.divmod(ngrams, 1 << 8 * depth)
    leaves = ((256 | byte) >> (8 - bit_index) << 8 * depth) | context
    bits = (byte >> (7 - bit_index)) & 1
    levels = [_Level.of(leaves, counts * (1 - bits), counts * bits)]
    for _ in range(depth - _TRUNK_DEPTHS):
        levels.append(_Level.of(*levels[-1].rows_for_parents()))
    return leaves, bits, levels


def _compute_branch_roots(depth: int, group: pa.Table) -> Columns:
    roots = [
        _weigh_branches(group, depth, i)[2][-1].rows_for_parents() for i in range(8)
    ]
    return [np.concatenate(parts) for parts in zip(*roots)]


def _held_out_code_lengths(
    depth: int, trunk: tuple[_Level, ...], group: pa.Table
) -> Columns:
    """Compute code lengths for query rows (count 0) using trees built from the other rows."""
    query_idx = np.flatnonzero(group["count"].to_numpy() == 0)
    lengths = np.zeros(len(query_idx))
    for bit_index in range(8):
        leaves, bits, levels = _weigh_branches(group, depth, bit_index)
        probs = np.full(len(query_idx), 0.5)
        for height, level in enumerate([*levels, *trunk]):
            probs = level.predict(
                leaves[query_idx] >> 8 * height, bits[query_idx], probs
            )
        lengths -= np.log2(probs)
    return group["item"].to_numpy()[query_idx], lengths
