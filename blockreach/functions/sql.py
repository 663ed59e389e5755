"""Helpers for building expressions as Spark SQL strings.

A SQL string reaches the JVM in one Py4J call, whereas each Column method takes about a dozen.
For this library's wide, deeply nested plans, that saves seconds of startup time per query.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal(value: str | int) -> str:
    """Format a Python string or number as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(value)


def sql_literals(values: Iterable[str | int]) -> str:
    """Format values as comma-separated SQL literals."""
    return ", ".join(map(literal, values))


def quote_identifier(name: str) -> str:
    """Quote a column or field name with backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_in(expression: str, values: Iterable[str | int]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``values`` is empty."""
    literals = sql_literals(values)
    return f"({expression} IN ({literals}))" if literals else "false"


def lookup(key: str, mapping: Mapping) -> str:
    """Look up a key expression in a small map literal; null if the key is missing."""
    if not mapping:
        return "CAST(NULL AS string)"
    return f"try_element_at(map({sql_literals(item for pair in mapping.items() for item in pair)}), {key})"


def named_struct(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def named(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased Columns for ``select``, ``groupBy`` and ``agg``."""
    return [
        F.expr(f"{expression} AS {quote_identifier(name)}")
        for name, expression in expressions.items()
    ]


def exprs_to_columns(**expressions: str) -> dict[str, Column]:
    """Convert SQL expressions to a dict of Columns for ``withColumns``."""
    return {name: F.expr(expression) for name, expression in expressions.items()}


def apply_lambda(lambda_expr: str, value: Column | str) -> Column:
    """Apply a SQL lambda such as ``x -> x + 1`` to a column, evaluating the column only once."""
    return F.get(F.call_function("transform", F.array(value), F.expr(lambda_expr)), 0)
