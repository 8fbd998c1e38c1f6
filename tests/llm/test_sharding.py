"""Tests for sharding against the optimal contiguous partition found by dynamic programming."""

import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from aislecast.llm import queries, sharding
from aislecast.llm.sharding import (
    assign_shards,
    text_group_key,
    text_size,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs, generate_text, make_dirty_docs
from tests.support import make_frame, get_physical_plan, to_pandas

RNG = np.random.default_rng(5)
CASES = {
    "uneven": (RNG.integers(0, 600, 1500), RNG.pareto(1.5, 1500) * 100 + 1, 7),
    "hot group": (
        np.maximum(RNG.integers(0, 300, 600), 100) * 7 % 300,
        np.full(600, 10),
        8,
    ),
    "ties": (np.arange(96), np.ones(96), 16),
    "fewer groups than shards": ([3, 1, 3], [5, 1, 2], 5),
    "one shard": (np.arange(10), np.arange(1, 11), 1),
}


def _min_shard_capacity(sizes: np.ndarray, n_shards: int) -> int:
    prefix_sums = np.append(0, np.cumsum(sizes))
    last_shard_size = prefix_sums[:, None] - prefix_sums
    best = prefix_sums
    for _ in range(n_shards - 1):
        best = np.where(
            last_shard_size >= 0, np.maximum(best, last_shard_size), prefix_sums[-1]
        ).min(axis=1)
    return best[-1]


@pytest.mark.parametrize("case", CASES)
def test_minimizes_largest_shard_size(spark, monkeypatch, case):
    monkeypatch.setattr(sharding, "_GROUPS_AROUND_A_CUT", 3)
    groups, sizes, n_shards = CASES[case]
    rows = [
        (n, int(group), int(size)) for n, (group, size) in enumerate(zip(groups, sizes))
    ]
    rows = make_frame(spark, rows, "doc_id long, g long, bytes long")
    sharded = to_pandas(
        assign_shards(rows, n_shards, col("g"), col("bytes")), ["g", "doc_id"]
    )
    min_capacity = _min_shard_capacity(
        sharded.groupby("g").bytes.sum().to_numpy(), n_shards
    )
    assert (
        len(sharded) == len(groups)
        and sharded.groupby("shard").bytes.sum().max() == min_capacity
    )
    assert (
        sharded.shard.is_monotonic_increasing
        and sharded.shard.between(0, n_shards - 1).all()
    )
    assert (sharded.groupby("g").shard.nunique() == 1).all()
    assert sharded.shard.nunique() == min(n_shards, sharded.g.nunique())
    assert (sharded.slot == sharded.groupby("shard").cumcount()).all()


def test_writes_all_edge_case_rows_in_slot_order(spark, tmp_path):
    docs = make_dirty_docs(
        make_docs(
            spark, EDGE_CASE_TEXTS + [generate_text(n % 30, 50) for n in range(40)]
        )
    )
    write_shards(docs, f"{tmp_path}/out", 4)
    written = pq.read_table(tmp_path / "out").to_pandas()
    assert len(written) == docs.count() and set(written["size"]) == {"extra"}
    assert (written.slot == written.groupby("shard", observed=True).cumcount()).all()
    assert (written.groupby("text").shard.nunique() == 1).all()


def test_empty_input_has_no_shards(spark):
    assert assign_shards(
        make_docs(spark, []), 3, text_group_key(), text_size()
    ).isEmpty()


def test_job_balances_shards_without_python_udfs(spark, medium):
    result = queries.balanced_shards(spark, medium)
    assert not re.findall(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_physical_plan(result)
    )
    sharded = to_pandas(result).merge(
        pq.read_table(f"{medium}/documents.parquet").to_pandas()
    )
    encoded = sharded.text.str.encode("utf-8")
    assert (sharded["size"] == encoded.map(len) + 1).all()
    assert (sharded.text_crc32 == encoded.map(zlib.crc32)).all()
    shards = sharded.groupby("shard")
    max_group_size = sharded.groupby("text")["size"].sum().max()
    assert np.ptp(shards["size"].sum()) < max_group_size
    assert all(slots == list(range(len(slots))) for slots in shards.slot.agg(sorted))
