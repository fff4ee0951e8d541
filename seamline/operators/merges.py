"""Upserts and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.functions.names import quoted, quoted_list
from seamline.operators.joins import join_size_aware, join_on, union_by_name


def upsert(
    base: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    max_key_bytes: int | None = None,
) -> DataFrame:
    """Replace whole rows that share a key with an update, and insert the updates for new keys.

    Pass ``max_key_bytes``, an upper bound on the total size of the update keys, to skip the job that measures them.
    """
    return union_by_name(
        join_size_aware(
            base, updates.select(*map(quoted, keys)), keys, "anti", max_key_bytes
        ),
        updates,
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, using map-side aggregation."""
    non_key_cols = [name for name in df.columns if name not in keys]
    latest_row = F.expr(
        f"max_by(struct({quoted_list(non_key_cols)}), struct({quoted_list(order_by)})) AS _row"
    )
    columns = (
        quoted(name) if name in keys else f"_row.{quoted(name)}" for name in df.columns
    )
    return df.groupBy(*map(quoted, keys)).agg(latest_row).selectExpr(*columns)


def filter_newer_records(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the latest incoming row per key if the key is new or the row is newer than the existing one.

    ``existing`` must have at most one row per key.
    """
    version = f"struct({quoted_list(order_by)})"
    existing_versions = existing.selectExpr(*map(quoted, keys), f"{version} AS _held")
    joined = join_on(
        get_latest_per_key(incoming, keys, order_by), existing_versions, keys, "left"
    )
    return joined.where(f"_held IS NULL OR {version} > _held").drop("_held")
