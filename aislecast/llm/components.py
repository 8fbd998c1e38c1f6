"""Distributed connected components, computed without collecting edges to the driver."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least, lit, stack

from aislecast.llm.frames import Columns, map_batches
from aislecast.llm.hot_keys import salted_join
from aislecast.storage import materialize

_EDGES_PER_UNION = 1 << 20
_STARS_SCHEMA = "node long, root long"


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest id in its component.

    ``pairs_df`` is an edge list with two id columns. Each iteration runs union-find within each
    partition to form star graphs, then points every node at its grandparent. Edges are partitioned
    by their larger endpoint, so the root of a huge component is not a hot key in the union step.
    Neither is a high-degree node with a large id: a map-side union before the first shuffle leaves
    each node with one edge per partition.
    """
    endpoints_df = pairs_df.toDF("a", "b").dropna()
    edges_df = endpoints_df.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges_df = map_batches(edges_df, _union_edges, _STARS_SCHEMA)
    while True:
        stars_df = materialize(
            map_batches(edges_df.repartition("node"), _union_edges, _STARS_SCHEMA),
            "components",
        )
        if _has_converged(stars_df):
            return stars_df
        parents_df = stars_df.groupBy("node").agg(F.min("root")).toDF("root", "above")
        edges_df = salted_join(stars_df, parents_df, ["root"], "node", "left")
        edges_df = edges_df.select("node", coalesce("above", "root").alias("root"))


def spanning_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one edge from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints[: len(left)], endpoints[len(left) :]
    parents = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        unmerged = parents[left] != parents[right]
        left = parents[left[unmerged]]
        right = parents[right[unmerged]]
    non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
    return nodes[non_roots], nodes[parents[non_roots]]


def _union_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    buffer = []
    for batch in batches:
        buffer.append(np.stack([batch["node"], batch["root"]]))
        if sum(chunk.shape[1] for chunk in buffer) >= _EDGES_PER_UNION:
            yield spanning_stars(*np.hstack(buffer))
            buffer = []
    if buffer:
        yield spanning_stars(*np.hstack(buffer))


def _has_converged(stars_df: DataFrame) -> bool:
    """Check that every non-root node has exactly one outgoing edge and no root has any."""
    endpoints_df = stars_df.select(stack(lit(2), "node", lit(True), "root", lit(False)))
    degrees = endpoints_df.toDF("id", "linked").groupBy("id")
    degrees = degrees.agg(F.max("linked").alias("linked"), count("*").alias("n"))
    return degrees.filter("linked AND n > 1").isEmpty()
