"""Partition ordered rows into shards, minimizing the size of the largest shard.

Rows are sorted by group and assigned cumulative byte offsets, and shard boundaries may only fall
between groups. Binary search finds the minimum capacity at which greedy packing fits all rows.

All row-level work uses DataFrame operations. The search only needs the groups near its boundaries:
it assumes that any offset not yet fetched is a valid boundary, collects the groups there, and
repeats until it depends on no unfetched offset. The assumption can only underestimate the required
capacity, so the result is exact.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    from_json,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
)

from aislecast.operators.skew import estimate_partition_count, with_running_totals
from aislecast.storage import materialize

_GROUPS_AROUND_A_CUT = 32


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 for null), plus one for the separator."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def text_group_key() -> Column:
    """Return a hash key that groups identical texts and orders distinct texts pseudorandomly."""
    return xxhash64(coalesce("text", lit("")))


def assign_shards(
    df: DataFrame, n_shards: int, group: Column, size: Column
) -> DataFrame:
    """Add or replace the ``shard`` (0-based) and ``slot`` (0-based row number per shard) columns.

    Shards are contiguous ranges of ``group``, nulls first, and no group is split. A null ``size``,
    or one below 1, counts as 1. Every row gets a slot, including duplicates and null ids; within a
    group, slots are ordered by ``doc_id``. Too few or too large groups leave shards empty.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    sized_df = df.select(
        struct("*").alias("row"),
        group.alias("group"),
        col("doc_id"),
        monotonically_increasing_id().alias("arrival"),
        greatest(size.cast("long"), lit(1)).alias("size"),
    )
    offsets_df = with_running_totals(
        materialize(sized_df, "sized-rows"),
        [],
        ["group", "doc_id", "arrival"],
        bytes=col("size"),
        slots=lit(1),
    )
    offsets_df = materialize(
        offsets_df.select("row", "group", "size", "bytes_before", "slots_before"),
        "laid",
    )
    groups_df = offsets_df.groupBy("group").agg(
        F.min("bytes_before").alias("start"),
        F.sum("size").alias("size"),
        F.min("slots_before").alias("first_row"),
    )
    capacity, shards = _plan_shards(
        materialize(groups_df.drop("group"), "groups"), n_shards
    )
    spans_df = _explode_spans_to_bins(
        df.sparkSession, shards, ["shard", "first_row"], capacity
    )
    binned_df = offsets_df.withColumn("stretch", expr(f"bytes_before div {capacity}"))
    binned_df = binned_df.join(spans_df, "stretch").filter(
        "low <= bytes_before AND bytes_before < high"
    )
    slot = col("slots_before") - col("first_row")
    row = (
        col("row").withField("shard", col("shard").cast("int")).withField("slot", slot)
    )
    return binned_df.select(row.alias("row")).select("row.*")


def write_shards(docs_df: DataFrame, output_dir: str, n_shards: int) -> None:
    """Write the documents as Parquet to a new ``output_dir``, partitioned by ``shard``.

    Identical texts share a shard. Reading a shard's files in name order gives ``slot`` order.
    """
    sharded_df = assign_shards(docs_df, n_shards, text_group_key(), text_size())
    partitioned_df = sharded_df.repartitionByRange(
        max(n_shards, estimate_partition_count(docs_df)), "shard", "slot"
    )
    partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)


class _GroupOffsetIndex:
    """Byte ranges of the groups fetched so far. Lookup misses are recorded in ``unseen``."""

    def __init__(self, total: int, ends_by_start: dict[int, int]):
        self.total = total
        self.unseen: set[int] = set()
        self._ends = ends_by_start
        self._starts = sorted(ends_by_start)

    def cuts_around(self, offset: int) -> tuple[int, int]:
        """Return the nearest possible boundaries at or before, and at or after, ``offset``."""
        offset = min(max(offset, 0), self.total)
        index = bisect_right(self._starts, offset) - 1
        if index >= 0 and offset < self._ends[start := self._starts[index]]:
            return start, offset if offset == start else self._ends[start]
        if offset < self.total:
            self.unseen.add(offset)
        return offset, offset

    def fits(self, capacity: int, n_shards: int) -> bool:
        """Check whether greedy packing fits all groups into ``n_shards`` at this capacity."""
        offset = 0
        for _ in range(n_shards):
            offset = self.cuts_around(offset + capacity)[0]
        return offset == self.total

    def cuts(self, capacity: int, n_shards: int) -> list[int]:
        """Return the shard boundaries for a feasible capacity, spreading slack across shards."""
        earliest = [self.total]
        for _ in range(n_shards - 1):
            earliest.append(self.cuts_around(earliest[-1] - capacity)[1])
        cuts = [self.cuts_around(0)[0]]
        for remaining in range(n_shards, 0, -1):
            target = cuts[-1] + -((cuts[-1] - self.total) // remaining)
            before, after = self.cuts_around(target)
            nearest = (
                before
                if cuts[-1] < before and target - before <= after - target
                else after
            )
            latest = self.cuts_around(cuts[-1] + capacity)[0]
            cuts.append(min(max(nearest, earliest[remaining - 1]), latest))
        return cuts


def _plan_shards(
    groups_df: DataFrame, n_shards: int
) -> tuple[int, list[tuple[int, ...]]]:
    """Return the minimum capacity and each non-empty shard's (start, end, shard, first row)."""
    total, max_size, n_groups = groups_df.agg(
        F.sum("size"), F.max("size"), count("*")
    ).first()
    if not n_groups:
        return 1, []
    lower_bound = max(max_size, -(-total // n_shards))
    capacities = range(lower_bound, lower_bound + max_size + 1)
    margin = min(lower_bound, _GROUPS_AROUND_A_CUT * total // n_groups)
    ends, first_rows = {}, {}
    while True:
        index = _GroupOffsetIndex(total, ends)
        capacity = capacities[
            bisect_left(capacities, True, key=lambda c: index.fits(c, n_shards))
        ]
        index.unseen.clear()
        cuts = index.cuts(capacity, n_shards)
        if not index.unseen:
            spans = enumerate(zip(cuts, cuts[1:]))
            return capacity, [
                (a, b, shard, first_rows[a]) for shard, (a, b) in spans if a < b
            ]
        for start, size, first_row in _find_groups_near(
            groups_df, index.unseen, margin, lower_bound
        ).collect():
            ends[start], first_rows[start] = start + size, first_row


def _find_groups_near(
    groups_df: DataFrame, offsets: Iterable[int], margin: int, bin_size: int
) -> DataFrame:
    """Return the groups within ``margin`` bytes of an offset. No group may exceed ``bin_size``."""
    spans = [
        (max(offset - margin - bin_size, 0), offset + margin, offset - margin)
        for offset in offsets
    ]
    windows_df = _explode_spans_to_bins(
        groups_df.sparkSession, spans, ["reach"], bin_size
    )
    joined_df = groups_df.withColumn("stretch", expr(f"start div {bin_size}")).join(
        windows_df, "stretch"
    )
    return joined_df.filter("start <= high AND start + size > reach").select(
        *groups_df.columns
    )


def _explode_spans_to_bins(
    spark: SparkSession,
    spans: Sequence[Sequence[int]],
    extra_cols: Sequence[str],
    bin_size: int,
) -> DataFrame:
    """Return one ``low, high, *extra_cols`` row per bin that a span overlaps, for an equi-join.

    The join key is ``stretch``, the bin number. The result is broadcast because there are only a
    few spans per shard.
    """
    span_col = explode(from_json(lit(json.dumps(spans)), "array<array<long>>"))
    columns = [
        col("span")[i].alias(name)
        for i, name in enumerate(["low", "high", *extra_cols])
    ]
    bin_col = explode(expr(f"sequence(low div {bin_size}, high div {bin_size})"))
    spans_df = (
        spark.range(1, numPartitions=1).select(span_col.alias("span")).select(*columns)
    )
    return broadcast(spans_df.withColumn("stretch", bin_col))
