"""Per-key running totals (prefix sums) that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seamline.operators.joins import join_on
from seamline.scratch import stage


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add the ``running_total`` of ``value_col`` per key. Range partitioning lets one key span multiple tasks."""
    partitioned_df = stage(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "range", F.spark_partition_id()
        )
    )
    totals = partitioned_df.groupBy(*keys, "range").agg(F.sum(value_col).alias("total"))
    total_type = totals.schema["total"].dataType
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        *keys,
        "range",
        F.nvl(F.sum("total").over(offset_window), F.lit(0))
        .cast(total_type)
        .alias("start")
    )
    running_window = (
        Window.partitionBy(*keys, "range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = (F.col("start") + F.sum(value_col).over(running_window)).alias(
        "running_total"
    )
    return join_on(partitioned_df, offsets, [*keys, "range"]).select(
        *df.columns, running_total
    )
