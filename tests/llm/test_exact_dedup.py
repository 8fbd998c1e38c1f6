"""Test the extendible-hash deduplication index against an in-memory reference implementation."""

import hashlib
import re
from collections import defaultdict

import pyarrow.parquet as pq

from aislecast.llm.exact_dedup import (
    KEY_BITS,
    DedupIndex,
    build_directory,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    make_docs,
    generate_text,
    make_dirty_docs,
)
from tests.support import make_frame

VARIANTS = [
    "a b",
    "ab",
    "a\tb",
    "a  b",
    "A b",
    "a\xa0b",
    "😀 x",
    "😀x  ",
    generate_text(0, 100_000),
]
DUPLICATE_TEXTS = [generate_text(n % 70, 20) + " " * (n % 3) for n in range(200)]
TEXTS = dict(enumerate([*EDGE_CASE_TEXTS, *VARIANTS, *DUPLICATE_TEXTS]))


def _expected_dedup_rows(texts: dict[int, str | None]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id)
        )
    return sorted(
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            hashlib.sha256(key.encode()).hexdigest(),
        )
        for key, group in groups.items()
        for _, doc_id in group
    )


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, tmp_path):
    index = DedupIndex(spark, str(tmp_path), bucket_bytes=100, hash_bits=2)
    assert sorted(
        index.add(make_dirty_docs(make_docs(spark, TEXTS))).collect()
    ) == _expected_dedup_rows(TEXTS)
    assert len(index.buckets()) == 4


def test_index_splits_full_buckets_and_rewrites_only_affected_ones(spark, tmp_path):
    index = DedupIndex(spark, str(tmp_path), bucket_bytes=2000)
    first_batch = {doc_id: text for doc_id, text in TEXTS.items() if 20 <= doc_id < 40}
    index.add(make_docs(spark, first_batch))
    initial_directory = build_directory(index.buckets())
    second_batch = {
        doc_id: text for doc_id, text in TEXTS.items() if doc_id not in first_batch
    }
    expected = [row for row in _expected_dedup_rows(TEXTS) if row[0] in second_batch]
    assert sorted(index.add(make_docs(spark, second_batch)).collect()) == expected

    buckets_before = index.buckets()
    assert len(build_directory(buckets_before)) > len(initial_directory) > 1
    assert sum(2.0**-bucket.depth for bucket in buckets_before) == 1
    for bucket in (bucket for bucket in buckets_before if bucket.path):
        keys = pq.read_table(bucket.path)["key"].to_numpy()
        assert ((keys ^ bucket.start) >> (KEY_BITS - bucket.depth) == 0).all()
        assert bucket.load <= 2000 or len(keys) == 1

    (tmp_path / "directory-2").mkdir()
    assert index.add(make_docs(spark, {999: "o n e"})).first()[:4] == (
        999,
        999,
        2,
        True,
    )
    assert len(set(index.buckets()) - set(buckets_before)) == 1


def test_drop_exact_duplicates_preserves_columns_and_keeps_max_text_per_id(spark):
    rows = [(1, "a b"), (2, "ab"), (3, "ab"), (3, "z"), (4, None), (5, "")]
    docs = make_dirty_docs(make_frame(spark, rows, SCHEMA))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row[:2] for row in deduped_df.collect()) == [
        (1, "a b"),
        (3, "z"),
        (4, None),
    ]


def test_empty_input_returns_no_duplicates(spark):
    assert find_exact_duplicates(make_docs(spark, [])).isEmpty()
