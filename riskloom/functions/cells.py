"""Lenient parsers for raw string columns: unparseable values become null.

Spark's casts accept formats that are invalid in an export (``18f``, ``inf``, a date without a time, a timestamp with a
time zone), so each parser validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.sql_text import quoted

# Strings that represent a missing value in exports.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

INTEGER_PATTERN = "[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
TIME_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
)


def full_match_sql(column: str, pattern: str) -> str:
    """Build a SQL predicate that matches the entire value against ``pattern``, ignoring surrounding spaces."""
    return rf"{quoted(column)} RLIKE r'\A *+{pattern} *+\z'"


def text(column: str) -> Column:
    """Return the untrimmed string, or null if it is one of ``NULL_TOKENS``."""
    null_tokens_sql = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    return F.expr(
        f"IF({quoted(column)} IN ({null_tokens_sql}), NULL, {quoted(column)})"
    )


def number(column: str) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent."""
    # Modulo infinity preserves finite values and turns an overflow such as 1e999 into NaN, without parsing twice.
    finite_sql = f"nanvl(try_cast({quoted(column)} AS DOUBLE) % DOUBLE('inf'), NULL)"
    return F.expr(f"IF({full_match_sql(column, DECIMAL_PATTERN)}, {finite_sql}, NULL)")


def integer(column: str) -> Column:
    """Parse a 64-bit integer with an optional sign."""
    return F.expr(
        f"IF({full_match_sql(column, INTEGER_PATTERN)}, try_cast({quoted(column)} AS BIGINT), NULL)"
    )


def timestamp(column: str) -> Column:
    """Parse a valid date and time as ``timestamp_ntz``, with up to microsecond precision."""
    return F.expr(
        f"IF({full_match_sql(column, TIME_PATTERN)}, try_cast({quoted(column)} AS TIMESTAMP_NTZ), NULL)"
    )


def to_binary_label(value: Column) -> Column:
    """Convert a numeric 0 or 1 to an integer label, and any other value to null."""
    return F.when(value == 0, 0).when(value == 1, 1)


def nan_to_null(column: str) -> Column:
    """Replace NaN with null in a floating-point column."""
    return F.expr(f"nanvl({quoted(column)}, NULL)")
