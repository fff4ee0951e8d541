"""Compare tables as multisets of rows, treating null, NaN and the infinities as distinct values."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run a DuckDB query against the input tables in ``folder``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared to nine significant digits."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_cols.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, _ in sort_keys:
        actual_col = actual[name]
        expected_col = expected[name]
        matches = pc.equal(actual_col.is_null(), expected_col.is_null()).to_numpy()
        if name in float_cols:
            matches = matches & np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                equal_nan=True,
            )
        else:
            matches = (
                matches & pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
            )
        mismatch_indices = np.flatnonzero(~matches)
        assert not mismatch_indices.size, (
            f"{mismatch_indices.size} rows differ in {name}, first\n"
            f"  actual   {actual.take(mismatch_indices[:1]).to_pylist()}\n"
            f"  expected {expected.take(mismatch_indices[:1]).to_pylist()}"
        )


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def capture_write_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Return a list that records the physical plan of each DataFrame staged or written while the patch is active."""
    plans = []
    get_writer = ClassicDataFrame.write.fget
    monkeypatch.setattr(
        ClassicDataFrame,
        "write",
        property(lambda df: plans.append(get_physical_plan(df)) or get_writer(df)),
    )
    return plans
