"""Null-safe equi-joins and helpers for handling skewed join keys.

A null size class is a valid category in this project. Without null-safe equality, an upsert would
keep its old row alongside the new one.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline.functions.labels import recode
from seamline.functions.names import as_column, quoted
from seamline.operators.columns import rename_columns, require_columns, select_columns

# Column names shared by both sides, or left names mapped to right names.
JoinKeys = Sequence[str] | Mapping[str, str]

SUFFIXES = ("_left", "_right")

MAX_BROADCAST_ROWS = 50_000
MAX_BROADCAST_BYTES = 8 << 20

# Hot keys are detected by hash bucket, so the driver collects at most this many counts regardless of key cardinality.
N_BUCKETS = 16_384


def normalize_join_keys(on: JoinKeys) -> dict[str, str]:
    return dict(on) if isinstance(on, Mapping) else {key: key for key in on}


def join_on(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    suffixes: tuple[str, str] = SUFFIXES,
) -> DataFrame:
    """Perform a null-safe ``inner``, ``left``, ``semi`` or ``anti`` join, keeping the left side's key columns.

    Other columns present on both sides are disambiguated with ``suffixes``.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"unsupported join type {how!r}")
    key_map = normalize_join_keys(on)
    require_columns(left, key_map)
    key_aliases = {name: f"_key{i}" for i, name in enumerate(key_map.values())}
    condition = F.expr(
        " AND ".join(
            f"{quoted(left_key)} <=> {key_aliases[right_key]}"
            for left_key, right_key in key_map.items()
        )
    )
    if how in ("semi", "anti"):
        return left.join(select_columns(right, key_aliases), condition, how)
    value_columns = [name for name in right.columns if name not in key_aliases]
    overlap = set(map(str.lower, value_columns)) & set(map(str.lower, left.columns))
    if left_conflicts := [
        name for name in left.columns if name.lower() in overlap and name not in key_map
    ]:
        left = rename_columns(
            left, {name: name + suffixes[0] for name in left_conflicts}
        )
    right = rename_columns(
        right,
        key_aliases
        | {
            name: name + suffixes[1]
            for name in value_columns
            if name.lower() in overlap
        },
    )
    return left.join(right, condition, how).drop(*key_aliases.values())


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    suffixes: tuple[str, str] = SUFFIXES,
) -> DataFrame:
    """Join like ``join_on``, handling key skew in ``left``. Assumes ``right`` has few rows per key.

    No salting is needed if Spark will broadcast ``right``. Otherwise one scan of the key columns counts
    the left rows per hash bucket. A bucket larger than the average shuffle partition is salted in
    proportion to its size, and its right rows are replicated for each salt value. The salt is derived
    from a row's integer columns and its input partition ID, so it is deterministic across task retries
    and spreads even exact duplicates.
    """
    return (join_on if will_be_broadcast(right) else _join_salted)(
        left, right, on, how, suffixes
    )


def join_size_aware(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    max_bytes: int | None = None,
) -> DataFrame:
    """Join like ``join_skewed`` when ``right`` has a flat schema and may use a generator such as ``explode``.

    The planner's size estimate ignores generated rows, so it could broadcast a table far above the threshold.
    Such a table is measured, unless the caller provides ``max_bytes``, and a broadcast or sort-merge join is forced.
    """
    if "Generate " not in right._jdf.queryExecution().analyzed().treeString():
        return join_skewed(left, right, on, how)
    if max_bytes is None:
        varlen_columns = [
            name for name, dtype in right.dtypes if dtype in ("string", "binary")
        ]
        max_bytes = (
            right.selectExpr(
                f"sum({max_row_bytes_sql(len(right.columns), varlen_columns)})"
            ).first()[0]
            or 0
        )
    if max_bytes <= _get_broadcast_threshold(right):
        return join_on(left, F.broadcast(right), on, how)
    return _join_salted(left, right.hint("merge"), on, how, SUFFIXES)


def max_row_bytes_sql(n_columns: int, varlen_columns: Iterable[str]) -> str:
    """Build SQL for an upper bound on a flat row's size, given its column count and its variable-length columns."""
    return " + ".join(
        [
            f"{16 * n_columns}L",
            *(f"nvl(octet_length({quoted(name)}), 0)" for name in varlen_columns),
        ]
    )


def _join_salted(
    left: DataFrame, right: DataFrame, on: JoinKeys, how: str, suffixes: tuple[str, str]
) -> DataFrame:
    key_map = normalize_join_keys(on)
    salt_counts = _compute_salt_counts(left, map(quoted, key_map))
    if not salt_counts:
        return join_on(left, right, on, how, suffixes)

    def get_salt_count(keys: Iterable[str]) -> Column:
        return F.nvl(recode(_hash_bucket(keys), salt_counts), F.lit(1))

    left_types = dict(left.dtypes)
    integer_columns = [
        as_column(name)
        for name, dtype in left_types.items()
        if dtype in ("int", "bigint")
    ]
    salted = left.withColumn(
        "_salt",
        F.pmod(
            F.hash(F.spark_partition_id(), *integer_columns),
            get_salt_count(map(quoted, key_map)),
        ),
    )
    cast_right_keys = [
        f"try_cast({quoted(right_key)} AS {left_types[left_key]})"
        for left_key, right_key in key_map.items()
    ]
    replicated = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), get_salt_count(cast_right_keys) - 1))
    )
    return join_on(
        salted, replicated, key_map | {"_salt": "_salt"}, how, suffixes
    ).drop("_salt")


def _hash_bucket(keys: Iterable[str]) -> Column:
    return F.expr(f"int(pmod(xxhash64({', '.join(keys)}), {N_BUCKETS}))")


def _compute_salt_counts(df: DataFrame, keys: Iterable[str]) -> dict[int, int]:
    bucket_sizes = dict(df.groupBy(_hash_bucket(keys)).count().collect())
    # The target size spans at least several average buckets, so uniformly filled buckets are never flagged as hot.
    target_size = sum(bucket_sizes.values()) / min(
        get_shuffle_partitions(df), N_BUCKETS // 4
    )
    return {
        bucket: math.ceil(size / target_size)
        for bucket, size in bucket_sizes.items()
        if size > target_size
    }


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def will_be_broadcast(df: DataFrame) -> bool:
    """Whether the planner's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    ) <= _get_broadcast_threshold(df)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Measure a derived mapping table and add a broadcast hint if it is within the row and byte limits.

    Spark greatly overestimates the size of a joined table, which would shuffle the fact table on a
    few hot keys. A mapping that exceeds the limits is returned unchanged for a shuffle join, where
    adaptive query execution handles the skew.
    """
    sample = df.limit(max_rows + 1).toArrow()
    if sample.num_rows > max_rows or sample.nbytes > MAX_BROADCAST_BYTES:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(sample, df.schema))


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
