"""Strict column selection and renaming that treats names literally and fails on missing columns.

Spark parses a dot as struct access, and silently ignores dropping or renaming an unknown column.
In both cases a changed export header would produce incorrect output instead of an error.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from seamline.errors import SchemaError
from seamline.functions.names import quoted


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``SchemaError`` if any of the given columns is missing. Matching is case-sensitive."""
    columns = df.columns
    if missing := [name for name in names if name not in columns]:
        raise SchemaError(f"no such columns: {missing}; the table has {columns}")


def require_plain_names(*names: str) -> None:
    """Raise ``SchemaError`` for names that SQL would read as something else, such as ``2005`` or ``size.class``."""
    if invalid_names := [
        name for name in names if not (name.isascii() and name.isidentifier())
    ]:
        raise SchemaError(
            f"this operator needs plain identifiers; rename {invalid_names} first"
        )


def find_schema_mismatches(actual: StructType, expected: StructType) -> list[str]:
    """Return a message for each expected column that is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual}
    mismatches = []
    for field in expected:
        if field.name not in actual_types:
            mismatches.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            mismatches.append(
                f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    return mismatches


def select_columns(
    df: DataFrame, names: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Select the given columns in order, renaming them if ``names`` is a mapping."""
    require_columns(df, names)
    selected = df.selectExpr(*map(quoted, names))
    return rename_columns(selected, names) if isinstance(names, Mapping) else selected


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    require_columns(df, names)
    return select_columns(df, [name for name in df.columns if name not in names])


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so that two columns can swap names."""
    require_columns(df, new_names)
    return _rename_columns_checked(
        df, [new_names.get(name, name) for name in df.columns]
    )


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase all column names, raising ``SchemaError`` if this creates duplicates."""
    return _rename_columns_checked(df, [name.lower() for name in df.columns])


def _rename_columns_checked(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename columns by position, rejecting duplicates. The check is case-insensitive, like Spark's name resolution."""
    counts = Counter(name.lower() for name in names)
    if duplicates := sorted(name for name, count in counts.items() if count > 1):
        raise SchemaError(f"more than one column would be named {duplicates}")
    return df.toDF(*names)
