"""Helpers for quoting SQL identifiers and escaping literals that contain special characters."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
Constant = str | int | float | bool


def quoted(name: str) -> str:
    """``name`` as one SQL identifier, so that ``size.class`` is not read as a struct field."""
    return "`" + name.replace("`", "``") + "`"


def quoted_list(names: Iterable[str]) -> str:
    return ", ".join(map(quoted, names))


def as_column(value: ColumnOrName) -> Column:
    """Convert an exact column name to a Column, or return an existing Column unchanged."""
    return F.expr(quoted(value)) if isinstance(value, str) else value


def literal(value: Constant) -> str:
    """Format ``value`` as a SQL literal. Braces are escaped because Spark expands ``${...}`` in SQL text."""
    if isinstance(value, str):
        return "'" + re.sub(r"([\\'{])", r"\\\1", value) + "'"
    return f"double('{value}')" if isinstance(value, float) else str(value)


def literals(values: Iterable[Constant]) -> str:
    """Format values as comma-separated SQL literals. Parsing once is much faster than one JVM call per value."""
    return ", ".join(map(literal, values))
