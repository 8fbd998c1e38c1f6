"""Substring deduplication: find passages that repeat across documents, exactly or with edits.

1. Every short word n-gram is a seed, so a passage with edits still has matching seeds.
2. Each occurrence of a seed is joined to one occurrence in the first document that contains it. A
   passage shared by a million documents thus produces a million matches rather than all pairs.
3. The matches of each document and source are chained in order, with gap penalties.
4. Only the words around a chain are fetched, then aligned to find the passage's bounds and edits.

The first document with a seed may lack the rest of the passage. A seed therefore stays unresolved
while no passage covers it, and the segment of text around it is chained against the next documents
that contain it, whether or not it is covered there, until it is covered or no documents remain. A
document is pruned only if its missing seeds imply too many edits. A seed index routes each segment
only to the blocks of documents that contain a candidate source. Segments that consist solely of
frequent seeds still search every block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from aislecast.llm import arrays
from aislecast.llm.frames import (
    MAX_BROADCAST_ROWS,
    Columns,
    arrow_schema,
    broadcast_if_small,
    batch_rows,
    map_batches,
    map_groups,
    map_texts,
    deduplicate_by_id,
    iter_rows,
    slice_batches,
    select_texts,
)
from aislecast.llm.hot_keys import salted_join
from aislecast.llm.routing import frequency_levels, with_sources
from aislecast.llm.seeds import (
    Chain,
    InvertedIndex,
    PassageSettings,
    Segment,
    aligned,
    chains,
    possible_passages,
    pad_span,
)
from aislecast.llm.words import PhraseHasher, Words
from aislecast.storage import materialize

_BYTES_PER_BLOCK = 4 << 20
_BYTES_PER_ROW = 32
_BYTES_PER_WORD = 4
_WORDS_PER_BLOCK = 3 << 20
_ROUND_GROWTH_FACTOR = 8

# Limits the words in one round's replicated segments to this multiple of the documents' words.
_ROUND_LOAD_FACTOR = 2

_DOCUMENTS_SCHEMA = "doc_id long, words binary, useful binary"
_SEGMENTS_SCHEMA = "doc_id long, start int, words binary, useful binary, open binary"
_CHAINS_AND_SEGMENTS_SCHEMA = (
    "doc_id long, start int, end int, source_id long, source_start int, source_end int, "
    "matches array<array<int>>, words binary, useful binary, levels binary"
)
_PASSAGES_SCHEMA = (
    "doc_id long, start int, end int, source_id long, source_start int, source_end int, "
    "edits int, identity double"
)
_CLEANED_SCHEMA = (
    "doc_id long, has_repeats boolean, n_words long, n_passages long, removed_words long, "
    "text string"
)


def find_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return one row per repeated passage and source (a document with a smaller id that has it).

    ``start``, ``end``, ``source_start`` and ``source_end`` are zero-based word offsets with
    exclusive ends. Words are compared with ASCII letters lowercased. Repeats within one document
    are ignored, and null, empty and short texts have no passages. Null and duplicate ids are
    handled by ``deduplicate_by_id``.
    """
    texts = deduplicate_by_id(select_texts(docs))
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_bytes = texts.agg(F.sum(octet_length("text") + _BYTES_PER_ROW)).first()[0] or 0
    candidates = _find_candidate_seeds(
        texts, max(n_cores, n_bytes // _BYTES_PER_BLOCK), settings
    )
    candidates = materialize(candidates, "useful-seeds")
    n_words = _count_words(candidates)
    n_blocks = max(n_cores, n_words // _WORDS_PER_BLOCK)
    blocks = _with_block_id(candidates, n_blocks).repartitionById(n_blocks, "block")
    # Once the blocks are persisted, Spark knows their partitioning and never shuffles them again.
    blocks.persist(StorageLevel.DISK_ONLY)
    try:
        blocks.count()
        initial = materialize(
            _find_initial_chains(blocks, n_blocks, settings), "chains"
        )
        passages = _align_chains(
            candidates, initial.filter("matches IS NOT NULL"), settings
        )
        segments = initial.filter("matches IS NULL").withColumn("open", col("useful"))
        segments = _filter_unresolved_segments(
            segments, passages, settings.seed_words, "levels binary"
        )
        for new_passages in _search_blocks_in_rounds(
            segments, blocks, n_blocks, n_words, settings
        ):
            passages = passages.union(new_passages)
    finally:
        blocks.unpersist()
    return passages.distinct()


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return each document's cleaned ``text``, ``n_words``, ``n_passages`` and ``removed_words``.

    Overlapping or adjacent passages count as one. A passage is removed with its trailing
    whitespace; the rest of the text is unchanged, and a null text becomes an empty string.
    ``has_repeats`` flags documents that have a passage removed or are the source of one.
    """
    repeats = passages.select("doc_id", array("start", "end").alias("span"))
    with_sources = repeats.union(passages.select("source_id", lit(None)).distinct())
    spans = with_sources.groupBy("doc_id").agg(_sorted_set(col("span")).alias("spans"))
    joined = deduplicate_by_id(select_texts(docs)).join(
        _broadcast_spans_if_small(spans, passages), "doc_id", "left"
    )
    return map_texts(joined, _remove_spans, _CLEANED_SCHEMA)


def _find_candidate_seeds(
    texts: DataFrame, n_blocks: int, settings: PassageSettings
) -> DataFrame:
    """Return documents that share enough seeds to hold a passage or its source, with a seed mask.

    One row per seed would be far larger than the corpus, so each block of texts sends one packed
    request per hash partition (``owner``) to look up which seeds are shared. Key collisions only
    cause extra seeds to be kept.
    """
    shift = np.uint64(32 - n_blocks.bit_length())
    schema = arrow_schema(_DOCUMENTS_SCHEMA)

    def build_requests(docs: pa.Table) -> Columns:
        words = Words.of(docs["text"])
        seeds, offsets = _hash_seeds(words, words.hashes(), settings.seed_words)
        keys, counts = np.unique(
            arrays.sort_unique_per_list(seeds >> shift, offsets)[0], return_counts=True
        )
        owners = (keys >> np.uint64(32)).astype(np.int64)
        run_starts = np.flatnonzero(arrays.run_start_mask(owners))
        offsets = np.append(run_starts, len(keys))
        packed = [
            arrays.to_binary(part, offsets)
            for part in (keys.astype(np.uint32), counts > 1)
        ]
        return [docs["block"][0].as_py()] * len(run_starts), owners[run_starts], *packed

    def filter_docs(docs: pa.Table, responses: pa.Table) -> pa.Table:
        words = Words.of(docs["text"])
        hashes = words.hashes()
        seeds, offsets = _hash_seeds(words, hashes, settings.seed_words)
        shared = arrays.from_binary(responses.sort_by("owner")["shared"], bool)[0]
        shared = np.flatnonzero(
            shared[np.unique(seeds >> shift, return_inverse=True)[1]]
        )
        rows = arrays.parent_indices(offsets)[shared]
        positions = (shared - offsets[rows]).astype(np.int32)
        lows, highs = possible_passages(
            arrays.run_start_mask(rows), positions, settings.of_source
        )
        selected = arrays.concat_ranges(lows, highs - lows)
        seed_mask = np.zeros(len(hashes), bool)
        seed_mask[words.bounds[rows[selected]] + positions[selected]] = True
        packed = [
            arrays.to_binary(v, words.bounds)
            for v in (hashes.astype(np.uint32), seed_mask)
        ]
        return pa.table([docs["doc_id"], *packed], schema=schema).take(
            np.unique(rows[lows])
        )

    blocks = _with_block_id(texts, n_blocks)
    requests = map_groups(
        blocks,
        ["block"],
        build_requests,
        "block int, owner long, keys binary, shared binary",
    )
    responses = map_groups(
        requests,
        ["owner"],
        _lookup_shared_seeds,
        "block int, owner long, shared binary",
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(filter_docs, _DOCUMENTS_SCHEMA)
    )


def _hash_seeds(
    words: Words, hashes: np.ndarray, seed_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every n-gram of ``seed_words`` words, and each text's offsets."""
    starts, offsets = words.windows(seed_words)
    return PhraseHasher(hashes)(starts, starts + seed_words), offsets


def _lookup_shared_seeds(requests: pa.Table) -> Columns:
    keys, offsets = arrays.from_binary(requests["keys"], np.uint32)
    _, inverse, n_blocks = np.unique(keys, return_inverse=True, return_counts=True)
    is_shared = (n_blocks > 1)[inverse] | arrays.from_binary(requests["shared"], bool)[
        0
    ]
    return requests["block"], requests["owner"], arrays.to_binary(is_shared, offsets)


def _with_block_id(df: DataFrame, n_blocks: int) -> DataFrame:
    return df.withColumn("block", _block_id(col("doc_id"), n_blocks))


def _block_id(doc_id: Column, n_blocks: int) -> Column:
    return pmod(xxhash64(doc_id), lit(n_blocks)).cast("int")


def _count_words(df: DataFrame, multiplier: Column | int = 1) -> int:
    n_bytes = F.sum(octet_length("words").cast("long") * multiplier)
    return (df.agg(n_bytes).first()[0] or 0) // _BYTES_PER_WORD


def _to_arrow_table(rows: Iterator[tuple], schema: pa.Schema) -> pa.Table:
    batches = [pa.record_batch(columns, schema=schema) for columns in batch_rows(rows)]
    return pa.Table.from_batches(batches, schema)


def _find_initial_chains(
    blocks: DataFrame, n_blocks: int, settings: PassageSettings
) -> DataFrame:
    """Chain seeds against the first documents that contain them. Also return, with null
    ``matches``, the segments for which earlier documents together hold enough seeds for a passage.

    Each block sends its local first postings to each hash partition (``owner``) in one packed
    request, and receives the global first postings and each seed's frequency level.
    """
    schema = arrow_schema(_CHAINS_AND_SEGMENTS_SCHEMA)

    def build_requests(block: pa.Table) -> Columns:
        postings = InvertedIndex(block, settings).first_uses()
        owners = (
            (postings[0] >> np.uint64(32)).astype(np.int64) * n_blocks >> 32
        ).astype(np.int32)
        run_starts = np.flatnonzero(arrays.run_start_mask(owners))
        packed = [
            arrays.to_byte_planes(part, np.append(run_starts, len(owners)))
            for part in postings
        ]
        return (
            [block["block"][0].as_py()] * len(run_starts),
            owners[run_starts],
            *packed,
        )

    def match_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _to_arrow_table(
            _match_first_postings(block, responses.sort_by("owner"), settings), schema
        )

    schema_template = (
        "block int, owner int, {} binary, ids binary, places binary, {} binary"
    )
    requests = map_groups(
        blocks, ["block"], build_requests, schema_template.format("seeds", "n_holders")
    )
    requests = requests.repartitionById(n_blocks, "owner")
    responses = map_groups(
        requests,
        ["owner"],
        _lookup_first_postings,
        schema_template.format("n_uses", "levels"),
    )
    responses = responses.repartitionById(n_blocks, "block").groupBy("block")
    return (
        blocks.groupBy("block")
        .cogroup(responses)
        .applyInArrow(match_block, _CHAINS_AND_SEGMENTS_SCHEMA)
    )


def _lookup_first_postings(requests: pa.Table) -> Columns:
    """Return each requested seed's first document, its positions there and its frequency level."""
    seeds, offsets = arrays.from_byte_planes(requests["seeds"], np.uint64)
    ids = arrays.from_byte_planes(requests["ids"], np.int64)[0]
    order = arrays.stable_argsort(seeds)
    is_run_start = arrays.run_start_mask(seeds[order])
    seed_ids = np.empty(len(seeds), np.int64)
    seed_ids[order] = np.cumsum(is_run_start) - 1
    first_ids = np.minimum.reduceat(ids[order], np.flatnonzero(is_run_start))
    postings = order[(ids == first_ids[seed_ids])[order]]
    n_postings = np.bincount(seed_ids[postings]).astype(np.int32)
    is_lookup_key = arrays.run_start_mask(seeds) | arrays.run_start_mask(ids)
    requested, offsets = arrays.filter_lists(seed_ids, offsets, is_lookup_key)
    postings = postings[
        arrays.concat_ranges(
            arrays.offsets_from_lengths(n_postings)[requested], n_postings[requested]
        )
    ]
    positions = arrays.from_byte_planes(requests["places"], np.int32)[0][postings]
    packed = [
        arrays.to_byte_planes(part[requested], offsets)
        for part in (n_postings, first_ids)
    ]
    positions = arrays.to_byte_planes(
        positions, arrays.offsets_from_lengths(n_postings[requested])[offsets]
    )
    levels = frequency_levels(
        requested, arrays.from_binary(requests["n_holders"])[0][is_lookup_key]
    )
    return (
        requests["block"],
        requests["owner"],
        *packed,
        positions,
        arrays.to_binary(levels[requested], offsets),
    )


def _match_first_postings(
    block: pa.Table, responses: pa.Table, settings: PassageSettings
) -> Iterator[tuple]:
    """Match a seed's nth occurrence to its nth in the source, keeping repetitive text collinear."""
    index = InvertedIndex(block, settings)
    seeds, (seed_ids, ordinals) = index.seeds, index.numbered_uses()
    del index
    source_ids = arrays.from_byte_planes(responses["ids"], np.int64)[0][seed_ids]
    repeats = np.flatnonzero(source_ids != seeds.ids[seeds.rows])
    columns = seeds.rows, seeds.places, source_ids, seed_ids, ordinals
    rows, positions, source_ids, seed_ids, ordinals = (
        column[repeats] for column in columns
    )
    levels = arrays.from_binary(responses["levels"])[0][seed_ids]
    for low, high in zip(
        *possible_passages(arrays.run_start_mask(rows), positions, settings)
    ):
        start, end = pad_span(
            positions[low], positions[high - 1] + settings.seed_words, settings
        )
        words = seeds.words_of(rows[low])[start:end]
        seed_mask = np.zeros(len(words), bool)
        seed_mask[positions[low:high] - start] = True
        packed = [part.tobytes() for part in (words, seed_mask, levels[low:high])]
        yield seeds.ids[rows[low]], start, end, *[None] * 4, *packed

    n_postings = arrays.from_byte_planes(responses["n_uses"], np.int32)[0]
    postings = (
        arrays.offsets_from_lengths(n_postings)[seed_ids]
        + ordinals % n_postings[seed_ids]
    )
    order = np.lexsort((source_ids, rows))
    source_positions = arrays.from_byte_planes(responses["places"], np.int32)[0][
        postings[order]
    ]
    positions = positions[order]
    source_ids = source_ids[order]
    is_pair_start = arrays.run_start_mask(rows) | arrays.run_start_mask(source_ids)
    for low, high in zip(*possible_passages(is_pair_start, positions, settings)):
        anchors = positions[low:high], source_positions[low:high]
        for chain in chains(seeds.ids[rows[low]], source_ids[low], *anchors, settings):
            yield *chain, seeds.words_of(rows[low])[
                chain.start : chain.end
            ].tobytes(), None, None


def _filter_unresolved_segments(
    segments: DataFrame, passages: DataFrame, seed_words: int, extra_column_ddl: str
) -> DataFrame:
    """Mark seeds covered by a passage as resolved, and drop fully resolved segments.

    ``extra_column_ddl`` gives the name and type of one additional column to pass through.
    """

    def iter_unresolved(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for doc_id, start, words, seed_mask, open_mask, extra, spans in iter_rows(
            batches
        ):
            segment = Segment(
                doc_id, start, words, np.frombuffer(open_mask, bool).copy()
            )
            for span in spans or ():
                segment.close(*span, seed_words)
            if segment.open.any():
                yield doc_id, start, words, seed_mask, segment.open.tobytes(), extra

    schema = f"{_SEGMENTS_SCHEMA}, {extra_column_ddl}"
    spans = passages.groupBy("doc_id").agg(
        collect_set(array("start", "end")).alias("spans")
    )
    joined = segments.select(arrow_schema(schema).names)
    joined = joined.join(_broadcast_spans_if_small(spans, passages), "doc_id", "left")
    return map_batches(
        joined, lambda batches: batch_rows(iter_unresolved(batches)), schema
    )


def _search_blocks_in_rounds(
    segments: DataFrame,
    blocks: DataFrame,
    n_blocks: int,
    n_words: int,
    settings: PassageSettings,
) -> Iterator[DataFrame]:
    """Search the blocks for sources of the unresolved segments, yielding each round's passages.

    Each segment starts at a block chosen by its hash, and most segments with a source finish
    early. ``stops`` lists the steps (offsets from that block) that lead to a candidate source;
    null means that every block is searched.
    """
    start_hash = F.hash("doc_id", "start").cast("long")

    def step_for_source(source_id: Column) -> Column:
        return pmod(_block_id(source_id, n_blocks) - start_hash, lit(n_blocks)).cast(
            "int"
        )

    def filter_steps(steps: range) -> Column:
        return F.filter("stops", lambda step: step.between(steps.start, steps.stop - 1))

    candidate_steps = array_distinct(transform("sources", step_for_source))
    routed = with_sources(segments, blocks, n_blocks, settings).withColumn(
        "stops", candidate_steps
    )
    segments = routed.drop("sources")
    round_steps = range(0)
    while remaining := range(round_steps.stop, n_blocks):
        n_probes = coalesce(array_size(filter_steps(remaining)), lit(len(remaining)))
        segments = materialize(segments.filter(n_probes > 0), "open-stretches")
        if not (n_pending_words := _count_words(segments, n_probes)):
            return
        n_steps = min(
            len(round_steps) * _ROUND_GROWTH_FACTOR,
            _ROUND_LOAD_FACTOR * n_words * len(remaining) // n_pending_words,
        )
        round_steps = remaining[: max(n_steps, 1)]
        steps = coalesce(
            filter_steps(round_steps),
            sequence(lit(round_steps.start), lit(round_steps.stop - 1)),
        )
        block = pmod(start_hash + col("block"), lit(n_blocks)).cast("int")
        probes = segments.withColumn("block", explode(steps)).withColumn("block", block)
        yield (
            passages := _next_passages(probes.drop("stops"), blocks, n_blocks, settings)
        )
        segments = _filter_unresolved_segments(
            segments, passages, settings.seed_words, "stops array<int>"
        )


def _next_passages(
    probes: DataFrame, blocks: DataFrame, n_blocks: int, settings: PassageSettings
) -> DataFrame:
    """Return the passages that each segment in ``probes`` matches in its assigned ``block``.

    Segments are shuffled to the blocks and aligned there, so no pairs or chains are shuffled.
    """
    schema = arrow_schema(_PASSAGES_SCHEMA)

    def search_block(docs: pa.Table, segments: pa.Table) -> pa.Table:
        if not (docs.num_rows and segments.num_rows):
            return schema.empty_table()
        batches = list(slice_batches(segments.to_batches(), "words"))
        return _to_arrow_table(
            InvertedIndex(docs, settings, batches).passages(batches), schema
        )

    cogrouped = blocks.groupBy("block").cogroup(
        probes.repartitionById(n_blocks, "block").groupBy("block")
    )
    return materialize(
        cogrouped.applyInArrow(search_block, _PASSAGES_SCHEMA), "passages"
    )


def _align_chains(
    useful: DataFrame, chains_df: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Fetch the source words of every chain in one pass over the documents, and align them."""

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for *chain_fields, words, source_words in iter_rows(batches):
            sequences = [
                np.frombuffer(buffer, np.uint32) for buffer in (words, source_words)
            ]
            yield from aligned(Chain(*chain_fields), *sequences, settings)

    def add_span_words(span: Column) -> Column:
        start, end = (span[name] * _BYTES_PER_WORD for name in ("start", "end"))
        return span.withField("words", substring("words", start + 1, end - start))

    join_keys = ["source_id", "source_start", "source_end"]
    source_docs = _join_requested_rows(
        useful, chains_df.select(join_keys).toDF("doc_id", "start", "end")
    )
    excerpts = source_docs.select("doc_id", inline(transform("wanted", add_span_words)))
    excerpts = materialize(excerpts.toDF(*join_keys, "source_words"), "excerpts")
    joined = salted_join(chains_df, excerpts, join_keys, "doc_id")
    joined = joined.select(*Chain._fields, "words", "source_words")
    passages = map_batches(
        joined, lambda batches: batch_rows(align_batches(batches)), _PASSAGES_SCHEMA
    )
    return materialize(passages.distinct(), "passages")


def _join_requested_rows(texts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the texts referenced by ``requests``, each with an array of its distinct requests."""
    requests_by_doc = requests.groupBy("doc_id").agg(
        _sorted_set(struct(*requests.columns[1:])).alias("wanted")
    )
    matched = texts.join(
        broadcast_if_small(requests_by_doc.select("doc_id")), "doc_id", "left_semi"
    )
    return matched.join(requests_by_doc, "doc_id")


def _broadcast_spans_if_small(spans: DataFrame, passages: DataFrame) -> DataFrame:
    """Broadcast the spans when there are few passages, to avoid shuffling the texts."""
    return broadcast(spans) if passages.count() <= MAX_BROADCAST_ROWS // 2 else spans


def _sorted_set(value: Column) -> Column:
    return sort_array(collect_set(value))


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"], lower=False)
    _, text_offsets = arrays.from_binary(batch["text"])
    keep_mask = np.ones(len(words.data), bool)
    n_passages, n_removed, n_bytes = np.zeros((3, batch.num_rows), np.int64)
    for row, spans in enumerate(batch["spans"].to_pylist()):
        if spans is None:
            continue
        byte_offsets = np.append(
            words.starts[slice(*words.bounds[row : row + 2])], text_offsets[row + 1]
        )
        max_end = -1
        for start, end in spans:
            n_passages[row] += start > max_end
            start = max(start, max_end)
            max_end = max(end, max_end)
            n_removed[row] += max_end - start
            n_bytes[row] += byte_offsets[max_end] - byte_offsets[start]
            keep_mask[byte_offsets[start] : byte_offsets[max_end]] = False
    texts = arrays.to_binary(
        words.data[keep_mask], text_offsets - arrays.offsets_from_lengths(n_bytes)
    )
    counts = words.counts, n_passages, n_removed
    return batch["doc_id"], batch["spans"].is_valid(), *counts, texts.view(pa.string())
