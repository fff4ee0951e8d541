"""Lookup joins that expect exactly one complete match for every row."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.functions.names import quoted
from seamline.operators.columns import select_columns
from seamline.operators.integrity import require_no_violations
from seamline.operators.joins import JoinKeys, join_on, join_skewed, normalize_join_keys


def lookup(
    df: DataFrame,
    mapping: DataFrame,
    on: JoinKeys,
    values: Sequence[str],
    join: Callable = join_skewed,
) -> DataFrame:
    """Add the ``values`` columns from ``mapping`` and a ``status``, without dropping or duplicating rows.

    The status is ``unmatched``, ``ambiguous`` (multiple matches, even identical ones), ``incomplete``
    (the match has a null value) or ``ok``. Only ``ok`` rows get values. The mapping is aggregated to
    one row per key first, so duplicate join keys cannot cause fan-out. An aggregated ``df`` has
    no hot keys, so pass ``join=join_on`` to skip skew detection.
    If a ``status`` column already exists, the new column is named ``lookup_status``.
    """
    status_col = _status_column_name(df, values)
    resolved_mapping = answers(
        mapping, list(normalize_join_keys(on).values()), values, status_col
    )
    return join(df, resolved_mapping, on, "left").withColumn(
        status_col, F.expr(f"nvl({status_col}, 'unmatched')")
    )


def answers(
    mapping: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    status_col: str = "status",
) -> DataFrame:
    """Aggregate ``mapping`` to one row per key with a match status. Values are null unless the status is ``ok``."""
    keys, values = list(map(quoted, keys)), list(map(quoted, values))
    matches = mapping.groupBy(*keys).agg(
        F.expr("count(*) AS _matches"),
        *(F.expr(f"max({name}) AS {name}") for name in values),
    )
    any_missing = " OR ".join(f"{name} IS NULL" for name in values)
    status_sql = f"CASE WHEN _matches > 1 THEN 'ambiguous' WHEN {any_missing} THEN 'incomplete' ELSE 'ok' END"
    return matches.selectExpr(
        *keys,
        f"{status_sql} AS {status_col}",
        *(f"if({status_sql} = 'ok', {name}, NULL) AS {name}" for name in values),
    )


def strict_lookup(
    df: DataFrame, mapping: DataFrame, on: JoinKeys, values: Sequence[str]
) -> DataFrame:
    """Run ``lookup``, raising eagerly unless every row is ``ok``. Unreferenced mapping rows are not validated."""
    used_keys = select_columns(df, list(normalize_join_keys(on))).distinct()
    key_statuses = lookup(used_keys, mapping, on, values, join=join_on)
    violations = key_statuses.where(
        f"{_status_column_name(used_keys, values)} != 'ok'"
    ).drop(*values)
    require_no_violations(violations, "some keys lack exactly one complete match")
    return lookup(df, mapping, on, values)


def _status_column_name(df: DataFrame, values: Sequence[str]) -> str:
    return (
        "lookup_status"
        if "status" in map(str.lower, [*df.columns, *values])
        else "status"
    )
