"""Keys that identify a series, a member of a hierarchy level and a forecast run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from aislecast.schema import ID_SEPARATOR, LEVEL_KEYS, RUN_KEY, SERIES_KEY, TOTAL_MEMBER


def series_key() -> Column:
    """Build the ``item_store`` key, which is null if the item or store id is null."""
    return _concat_key_parts("item_id", "store_id").alias(SERIES_KEY)


def level_keys(level: str) -> tuple[str, ...]:
    """Return the id columns of a hierarchy level. Raise ``ValueError`` for an unknown level."""
    if level not in LEVEL_KEYS:
        raise ValueError(
            f"unknown level {level!r}; choose from {', '.join(LEVEL_KEYS)}"
        )
    return LEVEL_KEYS[level]


def member_key(level: str) -> Column:
    """Build a row's member key at ``level``, which is null if any of the level's ids is null."""
    keys = level_keys(level)
    return _concat_key_parts(*keys) if keys else lit(TOTAL_MEMBER)


def run_keys(df: DataFrame) -> list[str]:
    """Return the run grouping keys: ``run_name`` if present, or none for a single unnamed run."""
    return [RUN_KEY] if RUN_KEY in df.columns else []


def _concat_key_parts(first_col: str, *other_cols: str) -> Column:
    key = col(first_col).cast("string")
    for col_name in other_cols:
        key = concat(key, lit(ID_SEPARATOR), col(col_name).cast("string"))
    return key
