"""Near-duplicate detection for embeddings, using a small-world graph index per shard.

Identical vectors are indexed once. Distinct vectors are hash-partitioned into shards of bounded
size, so dense clusters do not cause skew. Each shard builds its graph and increases its beam width
until it passes a recall audit against brute-force search. Every shard is then queried with the
vectors of every shard. Each task verifies its candidate pairs in double precision and returns only
link counts and a spanning forest, so the pairs of a large cluster are never materialized.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    unhex,
    when,
    xxhash64,
)

from aislecast.llm.components import connected_components, spanning_stars
from aislecast.llm.frames import Columns, map_groups, deduplicate_by_id
from aislecast.llm.hot_keys import salted_join
from aislecast.llm.small_world import SmallWorld, paired_dot_products
from aislecast.storage import materialize

_QUERIES_PER_SEARCH = 512
# Graph search runs in single precision, so lower the threshold slightly to allow for rounding.
_SEARCH_TOLERANCE = 1e-4


@dataclass(frozen=True)
class GraphSettings:
    """Sharding, graph and audit settings. Each shard must reach ``min_recall`` on two query sets:
    ``audit_rows`` input vectors, and as many probes just within the threshold of its own nodes.
    """

    shard_rows: int = 50_000
    min_shards: int = 4
    degree: int = 16
    build_beam: int = 48
    first_beam: int = 8
    min_recall: float = 0.97
    audit_rows: int = 512


@dataclass(frozen=True)
class NearDuplicates:
    """``groups`` has ``vec_id``, ``n_links``, ``component_id`` (the connected component's lowest
    id) and ``kept``. ``audits`` has each shard's ``n_vectors``, final ``beam`` and ``recall``.
    """

    groups: DataFrame
    audits: DataFrame


@dataclass(frozen=True)
class _Shard:
    """An index of double-precision unit vectors, each with its lowest id and occurrence count."""

    ids: np.ndarray
    copies: np.ndarray
    exact: np.ndarray
    graph: SmallWorld
    beam: int

    def matches(
        self, queries: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of query and node indices whose exact similarity meets ``threshold``."""
        for start in range(0, len(queries), _QUERIES_PER_SEARCH):
            batch = queries[start : start + _QUERIES_PER_SEARCH]
            pairs = self.graph.within(
                batch.astype(np.float32), threshold - _SEARCH_TOLERANCE, self.beam
            )
            verified = paired_dot_products(batch, self.exact, *pairs) >= threshold
            yield start + pairs[0][verified], pairs[1][verified]


def find_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    settings: GraphSettings = GraphSettings(),
) -> NearDuplicates:
    """Link ``vec_id`` rows whose ``embedding`` cosine similarity is at least ``threshold``.

    The search is approximate: it has no false positives but may miss pairs. Vectors that are null,
    empty or zero, or have a null or non-finite component, are never linked, nor are vectors of
    different dimensions. Null and duplicate ids are handled by ``deduplicate_by_id``. Other
    columns are ignored.
    """
    if not 0 < threshold < 1:
        raise ValueError("cosine must lie between 0 and 1")
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    df = deduplicate_by_id(df, "vec_id", "embedding")
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    digest = unhex(sha2(col("embedding").cast("string"), 256))
    df = materialize(df.withColumn("digest", when(is_valid, digest)), "vectors")
    nodes = df.dropna(subset="digest").groupBy("digest")
    nodes = nodes.agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    nodes = materialize(nodes, "equal-vectors")

    n_shards = max(settings.min_shards, -(-nodes.count() // settings.shard_rows))
    distinct_df = df.select(col("vec_id").alias("node"), "embedding").join(
        nodes, "node"
    )
    shards = materialize(
        _build_shards(distinct_df, n_shards, threshold, settings), "graphs"
    )
    links = materialize(
        _search_all_shard_pairs(shards, n_shards, threshold), "vector-links"
    )
    roots = connected_components(links.select("node", "root"))
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = nodes.join(link_counts, "node", "left").join(roots, "node", "left")
    n_links = coalesce("n_links", lit(0)) + coalesce(col("copies") - 1, lit(0))
    component_id = coalesce("root", "node", "vec_id")
    groups = salted_join(df, nodes, ["digest"], "vec_id", "left").select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )
    return NearDuplicates(groups, shards.drop("index"))


def _build_shards(
    distinct_df: DataFrame, n_shards: int, threshold: float, settings: GraphSettings
) -> DataFrame:
    sample = distinct_df.orderBy("digest").select("embedding").take(settings.audit_rows)
    audit_vectors = [np.array(row.embedding) for row in sample]

    def build_shard(group: pa.Table) -> Columns:
        group = group.sort_by("digest")
        dim = group["width"][0].as_py()
        shard_id = group["shard"][0].as_py()
        vectors = _l2_normalize(
            group["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
        )
        graph = SmallWorld.build(
            vectors.astype(np.float32), settings.degree, settings.build_beam
        )
        queries = _l2_normalize(
            np.reshape([row for row in audit_vectors if len(row) == dim], (-1, dim))
        )
        probes = _generate_probes(vectors, threshold, settings.audit_rows)
        beam, recall = _tune_beam_width(graph, [queries, probes], threshold, settings)
        shard = _Shard(
            group["node"].to_numpy(), group["copies"].to_numpy(), vectors, graph, beam
        )
        return (
            [dim],
            [shard_id],
            [len(vectors)],
            [beam],
            [recall],
            [pickle.dumps(shard)],
        )

    shard_id = pmod(xxhash64("digest"), lit(n_shards)).cast("int")
    sharded = distinct_df.withColumns({"width": size("embedding"), "shard": shard_id})
    schema = (
        "width int, shard int, n_vectors long, beam int, recall double, index binary"
    )
    return map_groups(
        sharded.repartitionById(n_shards, "shard"),
        ["shard", "width"],
        build_shard,
        schema,
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length, rescaling first to avoid overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _generate_probes(
    vectors: np.ndarray, threshold: float, n_probes: int
) -> np.ndarray:
    """Sample rows and rotate each in a random direction by just under the threshold angle."""
    rng = np.random.default_rng(0)
    origins = vectors[rng.integers(len(vectors), size=n_probes)]
    directions = rng.standard_normal(origins.shape)
    directions -= origins * np.sum(directions * origins, axis=1, keepdims=True)
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-9)
    return _l2_normalize(origins + np.tan(0.99 * np.arccos(threshold)) * directions)


def _tune_beam_width(
    graph: SmallWorld,
    query_sets: list[np.ndarray],
    threshold: float,
    settings: GraphSettings,
) -> tuple[int, float]:
    """Double the beam until each query set reaches ``min_recall`` or the beam covers the graph."""

    def mean_recall(queries: np.ndarray, beam: int) -> float:
        chunks = np.array_split(queries.astype(np.float32), 8)
        ground_truth = np.vstack(
            [chunk @ graph.vectors.T >= threshold for chunk in chunks]
        )
        has_match = ground_truth.any(axis=1)
        queries = queries[has_match].astype(np.float32)
        ground_truth = ground_truth[has_match]
        query_idx, node_idx = graph.within(queries, threshold - _SEARCH_TOLERANCE, beam)
        n_found = np.bincount(
            query_idx, ground_truth[query_idx, node_idx], len(queries)
        )
        return (
            float(np.mean(n_found / ground_truth.sum(axis=1))) if len(queries) else 1.0
        )

    beam = settings.first_beam
    while True:
        worst_recall = min(mean_recall(queries, beam) for queries in query_sets)
        if worst_recall >= settings.min_recall or beam >= len(graph.vectors):
            return beam, worst_recall
        beam *= 2


def _search_all_shard_pairs(
    shards: DataFrame, n_shards: int, threshold: float
) -> DataFrame:
    """Search each unordered pair of shards, including self-pairs, in a separate task."""
    partner_id = explode(sequence(lit(0), lit(n_shards - 1)))
    low = least("shard", "partner")
    high = greatest("shard", "partner")
    replicated = shards.select("width", "shard", "index", partner_id.alias("partner"))
    replicated = replicated.withColumn(
        "meeting", (high / 2 * (high + 1) + low).cast("int")
    )
    return map_groups(
        replicated.repartitionById(n_shards * (n_shards + 1) // 2, "meeting"),
        ["meeting", "width"],
        partial(_search_shard_pair, threshold),
        "node long, root long, n_links long",
    )


def _search_shard_pair(threshold: float, meeting: pa.Table) -> Columns:
    """Return the id, local component root and link count of each linked vector in a shard pair."""
    shards = [
        pickle.loads(index) for index in meeting.sort_by("shard")["index"].to_pylist()
    ]
    ids = np.concatenate([shard.ids for shard in shards])
    copies = np.concatenate([shard.copies for shard in shards])
    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for left, right in _find_similar_pairs(shards[0], shards[-1], threshold):
        right = right + len(ids) - len(shards[-1].ids)
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        disjoint = roots[left] != roots[right]
        merged, merged_roots = spanning_stars(
            roots[left[disjoint]], roots[right[disjoint]]
        )
        roots[merged] = merged_roots
        roots = roots[roots]
    linked = np.flatnonzero(n_links)
    return ids[linked], ids[roots[linked]], n_links[linked]


def _find_similar_pairs(
    first: _Shard, second: _Shard, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search in both directions and yield each matching pair once.

    A bitmap records the pairs from the first search, so dense clusters need no extra memory.
    """
    seen = np.zeros((len(first.ids), -(-len(second.ids) // 8)), np.uint8)
    for left, right in second.matches(first.exact, threshold):
        is_new = (left < right) | (first is not second)
        left, right = left[is_new], right[is_new]
        np.bitwise_or.at(seen, (left, right >> 3), (1 << (right & 7)).astype(np.uint8))
        yield left, right
    for right, left in first.matches(second.exact, threshold):
        unseen = (seen[left, right >> 3] >> (right & 7)) & 1 == 0
        is_new = ((left < right) | (first is not second)) & unseen
        yield left[is_new], right[is_new]
