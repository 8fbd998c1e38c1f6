"""Mix sources to target weights by sampling fixed-length blocks of words.

Each source's documents are concatenated in a seeded order and split into blocks. Every output
shard samples its number of slots per source from a multinomial distribution. A source's slots are
numbered across the shards, a pseudorandom permutation maps each number to a block index, and a
join on that index fetches the block. No block repeats until its whole source has been used.

Only one summary row per source is collected to the driver; documents, blocks and slots stay
distributed.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    asc_nulls_last,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from aislecast.functions.hashing import GOLDEN_GAMMA, mix64
from aislecast.llm import arrays
from aislecast.llm.frames import (
    Columns,
    arrow_schema,
    broadcast_if_small,
    map_batches,
    map_texts,
    deduplicate_by_id,
    select_texts,
)
from aislecast.llm.words import Words, word_array
from aislecast.operators.skew import estimate_partition_count, with_running_totals
from aislecast.storage import materialize

_SHARDS_PER_CYCLE = 64
_FEISTEL_ROUNDS = 4


@dataclass(frozen=True)
class MixSettings:
    """``share`` is the ratio of output size to input size; no source exceeds ``max_epochs``."""

    share: float = 1.0
    max_epochs: float = 3.0
    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self):
        if min(self.block_words, self.shard_blocks) < 1:
            raise ValueError("blocks and shards must not be empty")
        if min(self.share, self.max_epochs, self.seed) < 0:
            raise ValueError("share, max_epochs and seed must not be negative")


@dataclass(frozen=True)
class Mix:
    """A sampled mix of sources.

    ``sizes`` has each document's ``size`` and its source's ``source_size`` and ``target``.
    ``pieces`` describes the contents of each ``shard`` and ``slot``: ``n_words`` words of
    ``doc_id``, starting at ``first_word`` and placed at ``offset``, in the source's ``epoch``.
    """

    docs: DataFrame
    sizes: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``sizes`` with ``taken``: the words sampled per document, including repeats."""
        sampled_words = self.pieces.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken")
        )
        return self.sizes.join(sampled_words, "doc_id", "left").fillna({"taken": 0})

    def blocks(self) -> DataFrame:
        """Return ``shard``, ``slot``, ``n_words`` and ``text``, with one text line per document."""
        piece = struct("shard", "slot", "offset", "first_word", "n_words")
        pieces_by_doc = self.pieces.groupBy("doc_id").agg(
            collect_list(piece).alias("pieces")
        )
        piece_texts = select_texts(self.docs).join(pieces_by_doc, "doc_id")
        piece_texts = piece_texts.select(
            inline(_with_piece_text(col("text"), col("pieces")))
        )
        lines = array_sort(collect_list(struct("offset", "text")))
        return piece_texts.groupBy("shard", "slot").agg(
            F.sum("n_words").alias("n_words"),
            array_join(lines["text"], "\n").alias("text"),
        )

    def documents(self) -> DataFrame:
        """Return each input row once for every epoch that samples words from it.

        A fully sampled text is unchanged. Otherwise only its sampled pieces remain, one per line.
        """
        doc_epochs = self.pieces.groupBy("doc_id", "epoch").agg(
            array_sort(collect_list(struct("first_word", "n_words"))).alias("pieces"),
            (F.sum("n_words") == F.max("size")).alias("whole"),
        )
        rows = self.docs.select("doc_id", struct("*").alias("row")).join(
            doc_epochs, "doc_id"
        )
        partial_text = array_join(
            _with_piece_text(col("row.text"), col("pieces"))["text"], "\n"
        )
        text = when(col("whole"), col("row.text")).otherwise(partial_text)
        return rows.select(col("row").withField("text", text).alias("row")).select(
            "row.*"
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    settings: MixSettings = MixSettings(),
) -> Mix:
    """Sample documents so that each ``source`` contributes its target, rounded to whole words.

    A null source has the key ``None``; sources missing from ``weights`` contribute nothing. Empty
    and null texts have size 0 and are never sampled, and a long text spans several blocks. Null
    and duplicate ids are handled by ``deduplicate_by_id``. All blocks are full except the last in
    each epoch of a source. The result depends on the rows and the settings, not on the order or
    partitioning of the input.
    """
    docs = deduplicate_by_id(docs)
    doc_sizes = map_texts(
        select_texts(docs, "source").withColumn("source", col("source").cast("string")),
        lambda batch: (
            batch["doc_id"],
            batch["source"],
            Words.of(batch["text"], False).counts,
        ),
        "doc_id long, source string, size long",
    )
    doc_sizes = materialize(doc_sizes, "document-sizes")
    totals = doc_sizes.groupBy("source").agg(F.sum("size")).orderBy("source").collect()
    names = [name for name, _ in totals]
    source_sizes = [size for _, size in totals]
    targets = compute_capped_targets(
        source_sizes, [weights.get(name, 0) for name in names], settings
    )
    schema = "name string, stream long, source_size long, target double"
    columns = [names, list(range(len(names))), source_sizes, targets]
    sources = docs.sparkSession.createDataFrame(
        pa.table(columns, schema=arrow_schema(schema))
    )
    sizes = doc_sizes.join(
        broadcast_if_small(sources), col("source").eqNullSafe(col("name"))
    )
    slots = _Schedule.of(source_sizes, targets, settings).slots(doc_sizes)
    assigned = (
        _pack_documents(sizes, settings)
        .join(slots, ["stream", "block"])
        .filter("offset < room")
    )
    pieces = assigned.withColumn(
        "n_words", least("n_words", col("room") - col("offset"))
    )
    return Mix(
        docs,
        sizes.select("doc_id", "source", "size", "source_size", "target"),
        pieces.drop("stream", "block", "room"),
    )


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float]
) -> dict[str | None, float]:
    """Assign ``weights`` round-robin to the sources, sorted by code point with null last."""
    sources = docs.select(col("source").cast("string")).distinct()
    names = [name for (name,) in sources.orderBy(asc_nulls_last("source")).collect()]
    return dict(zip(names, cycle(weights)))


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], settings: MixSettings
) -> list[float]:
    """Allocate words by weight, redistributing any excess over a source's epoch cap by weight."""
    if not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("weights must be finite and not negative")
    targets = [0.0] * len(sizes)
    remaining_words = settings.share * sum(sizes)
    remaining_weight = sum(weights)
    weighted_sources = [source for source, weight in enumerate(weights) if weight > 0]
    for source in sorted(
        weighted_sources, key=lambda source: sizes[source] / weights[source]
    ):
        fair_share = (
            remaining_words * weights[source] / max(remaining_weight, weights[source])
        )
        targets[source] = float(min(fair_share, settings.max_epochs * sizes[source]))
        remaining_words -= targets[source]
        remaining_weight -= weights[source]
    return targets


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` given by its key.

    Uses a Feistel network over the next power of four, cycle-walking until the value is in range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        shift = half_bits[pending]
        mask = (np.uint64(1) << shift) - np.uint64(1)
        left = values[pending] >> shift
        right = values[pending] & mask
        key = keys[pending]
        for _ in range(_FEISTEL_ROUNDS):
            key = key + GOLDEN_GAMMA
            left, right = right, left ^ (mix64(right ^ key) & mask)
        values[pending] = (left << shift) | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _pack_documents(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Pack each source's documents into blocks, returning one row per document and block."""
    non_empty = sizes.filter("size > 0").select("stream", "doc_id", "size")
    order = [xxhash64("doc_id", lit(settings.seed)), "doc_id"]
    with_offsets = with_running_totals(non_empty, ["stream"], order, words=col("size"))
    length = settings.block_words
    blocks = expr(
        f"sequence(words_before div {length}, (words_before + size - 1) div {length})"
    )
    start = col("words_before") - col("block") * length
    offset = greatest(start, lit(0))
    return with_offsets.withColumn("block", explode(blocks)).select(
        "stream",
        "block",
        "doc_id",
        "size",
        offset.alias("offset"),
        (offset - start).alias("first_word"),
        (least(start + col("size"), lit(length)) - offset).alias("n_words"),
    )


@dataclass(frozen=True)
class _Schedule:
    """The sampling schedule: each source's word count, word quota and number of slots.

    Shards are grouped into cycles that each hold an equal share of every source's slots. Cycles
    are independent, so they are sampled in parallel.
    """

    sizes: np.ndarray
    quotas: np.ndarray
    n_slots: np.ndarray
    n_cycles: int
    settings: MixSettings

    @classmethod
    def of(cls, sizes: Sequence[int], targets: Sequence[float], settings: MixSettings):
        sizes = np.array(sizes, np.int64)
        quotas = np.minimum(np.rint(targets), settings.max_epochs * sizes).astype(
            np.int64
        )
        epochs, remainder = np.divmod(quotas, np.maximum(sizes, 1))
        n_slots = epochs * -(-sizes // settings.block_words) - (
            -remainder // settings.block_words
        )
        n_cycles = -(-int(n_slots.sum()) // (settings.shard_blocks * _SHARDS_PER_CYCLE))
        return cls(sizes, quotas, n_slots, n_cycles, settings)

    def slots(self, reference_df: DataFrame) -> DataFrame:
        """Return the source, epoch, block and word capacity assigned to each shard and slot."""

        def sample_cycles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for cycle_id in batch["id"].to_pylist():
                    yield from self._draw_cycle(cycle_id)

        n_tasks = max(1, min(self.n_cycles, estimate_partition_count(reference_df)))
        cycles = reference_df.sparkSession.range(self.n_cycles, numPartitions=n_tasks)
        schema = "shard long, slot long, stream long, epoch long, block long, room long"
        return map_batches(cycles, sample_cycles, schema)

    def _draw_cycle(self, cycle_id: int) -> Iterator[Columns]:
        rng = np.random.default_rng([self.settings.seed, cycle_id])
        used, end = (
            self.n_slots * n // self.n_cycles for n in (cycle_id, cycle_id + 1)
        )
        max_cycle_slots = (-(-self.n_slots // self.n_cycles)).sum()
        n_shards = -(-max_cycle_slots // self.settings.shard_blocks)
        for shard in range(n_shards):
            counts = _sample_slot_counts(
                rng, (end - used).sum() // (n_shards - shard), end - used
            )
            streams = np.repeat(np.arange(len(counts)), counts)
            blocks = self._blocks(streams, arrays.concat_ranges(used, counts))
            shards = np.full(len(streams), cycle_id * n_shards + shard)
            yield shards, rng.permutation(len(streams)), streams, *blocks
            used = used + counts

    def _blocks(self, streams: np.ndarray, slot_indices: np.ndarray) -> Columns:
        """Map per-source slot indices to epoch, block and capacity. A partial block comes last."""
        length = self.settings.block_words
        sizes = self.sizes[streams]
        epochs, blocks = np.divmod(slot_indices, -(-sizes // length))
        capacity = np.minimum(
            self.quotas[streams] - epochs * sizes - blocks * length, length
        )
        keys = mix64((streams << 32 | epochs).astype(np.uint64))
        keys = mix64(keys + np.uint64(self.settings.seed))
        is_full = blocks < sizes // length
        blocks[is_full] = permute(
            blocks[is_full], sizes[is_full] // length, keys[is_full]
        )
        return epochs, blocks, capacity


def _sample_slot_counts(
    rng: np.random.Generator, n_slots: int, remaining: np.ndarray
) -> np.ndarray:
    """Draw multinomial counts weighted by each source's remaining slots, resampling any excess."""
    counts = np.zeros_like(remaining)
    while n_unassigned := n_slots - counts.sum():
        capacity = remaining - counts
        counts += np.minimum(
            rng.multinomial(n_unassigned, capacity / capacity.sum()), capacity
        )
    return counts


def _with_piece_text(text: Column, pieces: Column) -> Column:
    """Add a ``text`` field to each piece, splitting the document into words only once."""

    def slice_pieces(words: Column) -> Column:
        def add_text(piece: Column) -> Column:
            piece_words = F.slice(words, piece["first_word"] + 1, piece["n_words"])
            return piece.withField("text", array_join(piece_words, " "))

        return transform(pieces, add_text)

    return transform(array(word_array(text)), slice_pieces)[0]
