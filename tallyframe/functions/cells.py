"""Strict parsing of string columns. Values are not trimmed, and malformed values become null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for unsigned integers and decimals, anchored to match the entire value.
INTEGER_PATTERN = r"\A[0-9]{1,9}\z"
DECIMAL_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"


def named(column: str) -> Column:
    """Reference a column by its literal name. CSV headers may contain dots, which ``F.col`` treats as nested fields."""
    return F.col(quoted(column))


def filled(column: str) -> Column:
    """Return the column with empty strings replaced by null."""
    return F.when(named(column) != "", named(column))


def parse_int(column: str) -> Column:
    """Parse strings of one to nine digits as ints; anything else becomes null."""
    return F.when(named(column).rlike(INTEGER_PATTERN), named(column).try_cast("int"))


def parse_double(column: str) -> Column:
    """Parse digits with an optional fractional part as a double; anything else becomes null."""
    return F.expr(parse_double_sql(column))


def parse_double_sql(column: str) -> str:
    """Return the SQL expression for ``parse_double``, for pipeline stages that are saved with a model."""
    identifier = quoted(column)
    return f"CASE WHEN {identifier} RLIKE r'{DECIMAL_PATTERN}' THEN try_cast({identifier} AS DOUBLE) END"


def quoted(column: str) -> str:
    """Quote a column name for use as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"
