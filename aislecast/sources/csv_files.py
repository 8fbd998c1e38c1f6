"""Read and write CSV files with headers, resolving columns by name and preserving strings exactly."""

import csv
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws
from pyspark.sql.types import DataType, StringType, StructField, StructType

from aislecast.functions.text import quoted_name

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Keep part files small enough for one task, since multi-line CSV files are not splittable.
_FIELDS_PER_FILE = 20_000_000

# Use a sentinel that never occurs in the data, so an empty field is null but "" is an empty string.
_NULL_MARKER = "\x00"


def write_csv(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as CSV part files with headers, preserving row order and overwriting ``path``."""
    writer = rows.write.options(
        **CSV_OPTIONS, maxRecordsPerFile=_FIELDS_PER_FILE // len(rows.columns)
    )
    writer.csv(path, mode="overwrite")


def has_line_breaks(*dfs: DataFrame) -> bool:
    """Return whether any string column contains a line break, which makes the CSV unsplittable."""

    def concat_string_columns(df: DataFrame) -> DataFrame:
        string_cols = [
            quoted_name(name) for name, dtype in df.dtypes if dtype == "string"
        ]
        return df.select(concat_ws("", *string_cols).alias("text"))

    text_df = reduce(DataFrame.union, map(concat_string_columns, dfs))
    return not text_df.filter(col("text").rlike(r"[\r\n]")).isEmpty()


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of a CSV file or a directory of part files."""
    first_line = spark.read.text(path).first()
    return next(csv.reader([first_line.value]), []) if first_line else []


def read_csv(
    spark: SparkSession,
    path: str,
    get_column_type: Callable[[str], DataType | None],
    multi_line: bool = False,
    keep_others: bool = False,
) -> DataFrame:
    """Read the columns for which ``get_column_type`` returns a type. Malformed values become null.

    Spark applies a schema by position, so the schema is built in header order and part files with
    a different header are rejected. For duplicate column names, the first occurrence is used.
    ``multi_line`` allows line breaks in quoted fields but makes files unsplittable. ``keep_others``
    also keeps the remaining columns, as strings.
    """
    header = read_header(spark, path)
    fields, seen_names = {}, set()
    for position, name in sorted(
        enumerate(header), key=lambda column: get_column_type(column[1]) is None
    ):
        unique_name = (
            name if name and name.lower() not in seen_names else f"_repeated_{position}"
        )
        fields[position] = StructField(
            unique_name, get_column_type(unique_name) or StringType()
        )
        seen_names.add(name.lower())
    schema = StructType([fields[position] for position in sorted(fields)])
    reader = spark.read.options(
        **CSV_OPTIONS, nullValue=_NULL_MARKER, multiLine=multi_line
    )
    rows = reader.csv(path, schema=schema, enforceSchema=schema.names != header)
    extra_cols = [name for name in schema.names if get_column_type(name) is None]
    return rows.drop(
        *[name for name in extra_cols if not (keep_others and name in header)]
    )
