"""Global sorting and row numbering without moving a whole table or a hot key into a single task."""

import itertools
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.folders import partition_number
from seamline.functions.names import quoted, quoted_list
from seamline.operators.joins import join_on, get_shuffle_partitions
from seamline.scratch import stage

# Keys with at most this many rows are not worth splitting, regardless of their share of the table.
MIN_HOT_KEY_ROWS = 10_000

# Spark pads part file numbers to five digits, so more files than this would not sort by name.
MAX_SORTED_FILES = 100_000


def write_sorted(df: DataFrame, order_by: Sequence[str], location: str) -> DataFrame:
    """Write the rows in stable ascending order, nulls last, and return them with a ``row_no`` column.

    Reading the files in name order yields the sorted rows. Ties are broken by input order, which also lets
    the range partitioner split a run of equal keys. Row numbers come from the row's index in its file plus
    the row counts of the preceding files, so only one count per shuffle partition is collected and broadcast.
    """
    indexed = df.withColumn("_arrival", F.monotonically_increasing_id())
    sort_cols = [
        *(F.asc_nulls_last(quoted(name)) for name in order_by),
        F.asc("_arrival"),
    ]
    if get_shuffle_partitions(df) > MAX_SORTED_FILES:
        ordered = indexed.repartitionByRange(
            MAX_SORTED_FILES, *sort_cols
        ).sortWithinPartitions(*sort_cols)
    else:
        ordered = indexed.orderBy(*sort_cols)
    ordered.drop("_arrival").write.option("maxRecordsPerFile", 0).parquet(location)

    stored = df.sparkSession.read.schema(df.schema).parquet(location)
    stored = stored.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _place"
    )
    row_counts = dict(stored.groupBy("_file").count().collect())
    files = sorted(row_counts, key=partition_number)
    first_rows = list(
        itertools.accumulate((row_counts[name] for name in files), initial=1)
    )[:-1]
    offsets = pa.table(
        {
            "_file": pa.array(files, pa.string()),
            "_start": pa.array(first_rows, pa.int64()),
        }
    )
    with_offsets = stored.join(
        F.broadcast(df.sparkSession.createDataFrame(offsets)), "_file"
    )
    return with_offsets.selectExpr(
        "_start + _place AS row_no", *map(quoted, df.columns)
    )


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    previous: str,
    following: str,
    min_hot_rows: int = MIN_HOT_KEY_ROWS,
) -> DataFrame:
    """Add the row number within each key as ``position``, plus a lag and a lead column.

    ``order_by`` must be unique within a key. The lag of the column named by ``previous`` is added as
    ``previous``, and the lead of the column named by ``following`` as ``following``.

    If any key exceeds a shuffle partition's share of the rows, the table is range-partitioned first.
    """
    previous = quoted(previous)
    following = quoted(following)
    max_key_rows, total_rows = (
        df.groupBy(*map(quoted, keys))
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    if total_rows and max_key_rows > max(
        min_hot_rows, total_rows / get_shuffle_partitions(df)
    ):
        return _with_neighbours_by_range(df, keys, order_by, previous, following)
    window = f"OVER (PARTITION BY {quoted_list(keys)} ORDER BY {quoted_list(order_by)})"
    return df.selectExpr(
        "*",
        f"bigint(row_number() {window}) AS position",
        f"lag({previous}) {window} AS previous",
        f"lead({following}) {window} AS following",
    )


def _with_neighbours_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    previous: str,
    following: str,
) -> DataFrame:
    """Evaluate the windows per range partition, taking boundary values from one summary row per key and range."""
    keys_sql = quoted_list(keys)
    order_sql = quoted_list(order_by)
    partitioned = stage(
        df.repartitionByRange(*map(quoted, [*keys, *order_by])).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    boundary_window = f"OVER (PARTITION BY {keys_sql} ORDER BY _range)"
    boundaries = (
        partitioned.groupBy(*map(quoted, keys), "_range")
        .agg(
            F.expr("count(*) AS _rows"),
            F.expr(f"max_by({previous}, struct({order_sql})) AS _last"),
            F.expr(f"min_by({following}, struct({order_sql})) AS _first"),
        )
        .selectExpr(
            *map(quoted, keys),
            "_range",
            "_rows",
            f"sum(_rows) {boundary_window} - _rows AS _offset",
            f"lag(_last) {boundary_window} AS _before",
            f"lead(_first) {boundary_window} AS _after",
        )
    )
    local_window = f"OVER (PARTITION BY {keys_sql}, _range ORDER BY {order_sql})"
    return join_on(partitioned, boundaries, [*keys, "_range"]).selectExpr(
        *map(quoted, df.columns),
        f"_offset + row_number() {local_window} AS position",
        f"if(row_number() {local_window} = 1, _before, lag({previous}) {local_window}) AS previous",
        f"if(row_number() {local_window} = _rows, _after, lead({following}) {local_window}) AS following",
    )
