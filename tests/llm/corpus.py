"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_frame

SCHEMA = "doc_id long, text string"

# Extra column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "score size shard slot group row key count item block start end words kept label id a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "One\xa0TWO Élan  İΣ 😀",
    "x" * 5000,
    "a a " * 300,
]


def words_of(text: str | None) -> list[str]:
    """Split a text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to a text."""
    rng, words = random.Random(seed), text.split()
    for edit_idx in range(n_edits):
        position = rng.randrange(len(words))
        n_deleted, n_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[position : position + n_deleted] = [f"edit{seed}x{edit_idx}"] * n_inserted
    return " ".join(words)


def make_docs(spark: SparkSession, texts: Mapping[int, str | None] | list) -> DataFrame:
    """Create a documents DataFrame from an ID-to-text mapping, or from a list with IDs from 0."""
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return make_frame(spark, list(rows), SCHEMA)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns whose names collide with those the operators use."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def make_dirty_docs(docs: DataFrame) -> DataFrame:
    """Add conflicting columns, duplicate rows and rows with a null ``doc_id`` to the documents."""
    duplicates_df = docs.filter("doc_id % 3 = 0")
    null_id_df = duplicates_df.withColumn("doc_id", lit(None).cast("long"))
    return add_conflicting_columns(
        docs.union(duplicates_df).union(null_id_df)
    ).coalesce(3)


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
