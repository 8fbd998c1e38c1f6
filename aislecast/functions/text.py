"""Column expressions for parsing fields, numbers and dates from CSV text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_AND_COMMA = rf"({_QUOTED}|[^,]*+),"
_PLAIN_DECIMAL = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
_INTEGER_DECIMAL = r"\A(-?[0-9]+)(?:\.0+)?\z"
_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def quoted_name(name: str) -> str:
    """Quote and escape a column name so that any CSV header is safe to use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Lines without quotes take a fast path."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA), 1)
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def field_at(fields: Column, position: Column) -> Column:
    """Return the field at a one-based position, or null if empty, missing or at position 0."""
    field = get(fields, (position - 1).cast("int"))
    return when(field != "", field)


def plain_number(text: Column) -> Column:
    """Parse a plain decimal as a double. Exponents, whitespace and non-numeric text yield null."""
    return when(text.rlike(_PLAIN_DECIMAL), text.cast("double"))


def format_plain_decimal(number: Column) -> Column:
    """Format a double without scientific notation so that :func:`plain_number` can parse it."""
    text = number.cast("string")
    return when(text.contains("E"), format_string("%.30f", number)).otherwise(text)


def parse_integer(text: Column) -> Column:
    """Parse an integer-valued plain decimal as a long, returning null for anything else."""
    return regexp_extract(text, _INTEGER_DECIMAL, 1).try_cast("long")


def parse_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date, returning null for anything else."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        field.startswith('"') & field.rlike(rf"\A{_QUOTED}\z"), unquoted
    ).otherwise(field)
