"""Formatting of identifiers and literals for SQL expressions.

Large expressions are built as SQL strings, which take one JVM call instead of several per operator.
"""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float | None) -> str:
    """Format a nullable double as a SQL literal with full precision."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def array_literal(values: Iterable[float], element_type: str) -> str:
    """Format numbers as a SQL array. Splitting one string keeps the expression tree small for thousands of values."""
    values_csv = ",".join(map(repr, values))
    array_sql = f"split('{values_csv}', ',')" if values_csv else "array()"
    return f"CAST({array_sql} AS ARRAY<{element_type}>)"


def text_literal(value: str | None) -> str:
    """Format a nullable string as a SQL literal, hex-encoded so quotes, backslashes and ``${...}`` need no escaping."""
    return (
        "CAST(NULL AS STRING)"
        if value is None
        else f"CAST(X'{value.encode().hex()}' AS STRING)"
    )
