"""Exact medians of groups that are too large for one task.

Spark's ``median`` collects all of a group's distinct values in one task. This module instead uses
a histogram to locate the bucket containing each middle rank, refines that bucket until it is small
enough, and sorts only the values in the final bucket. Each pass is a scan with map-side aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.operators.columns import require_plain_names
from seamline.operators.joins import join_skewed
from seamline.scratch import stage_with_metrics

MAX_ROWS_PER_BUCKET = 100_000

# Both expressions preserve value order. Log bucketing needs no bounds; linear bucketing subdivides a known range.
_LOG_BUCKET = "signum(_value) * floor(log1p(abs(_value)) * 64)"
_LINEAR_BUCKET = "floor(try_divide(_value - _low, _high - _low) * 4096)"


def compute_exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str = "1",
    max_rows_per_bucket: int = MAX_ROWS_PER_BUCKET,
) -> DataFrame:
    """Compute ``n_values`` and ``median`` per group, averaging the two middle values for an even count.

    Values must be finite. ``weight`` is the frequency weight of each row. ``df`` is scanned once per
    pass, usually twice in total, so stage it if it is expensive to recompute.
    """
    require_plain_names(*keys, value)
    values = df.selectExpr(*keys, f"{value} AS _value", f"{weight} AS _weight")
    coarse_histogram = (
        _build_cumulative_histogram(values, keys, _LOG_BUCKET)
        .selectExpr("*", "explode(array(1, 2)) AS _middle")
        .selectExpr("*", "_total AS n_values", "(_total + _middle) DIV 2 AS _rank")
    )
    buckets = _find_median_buckets(coarse_histogram, keys)
    while True:
        buckets, metrics = stage_with_metrics(
            buckets, largest="max(if(_low < _high, _rows, 0))"
        )
        if (metrics["largest"] or 0) <= max_rows_per_bucket:
            break
        buckets = _refine_median_buckets(values, buckets, keys, _LINEAR_BUCKET)
    middle_values = _refine_median_buckets(values, buckets, keys, "_value")
    return middle_values.groupBy(*keys, "n_values").agg(F.avg("_low").alias("median"))


def _build_cumulative_histogram(
    values: DataFrame, keys: Sequence[str], bucket_sql: str
) -> DataFrame:
    window = f"PARTITION BY {', '.join(keys)} ORDER BY _bucket"
    agg_exprs = [
        "count(*) AS _rows",
        "sum(_weight) AS _count",
        "min(_value) AS _low",
        "max(_value) AS _high",
    ]
    return (
        values.groupBy(*keys, F.expr(f"{bucket_sql} AS _bucket"))
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            "*",
            f"sum(_count) OVER ({window} ROWS UNBOUNDED PRECEDING) - _count AS _before",
            f"sum(_count) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS _total",
        )
    )


def _find_median_buckets(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the bucket bounds and the rank within that bucket for each group's middle values."""
    return histogram.where("_rank > _before AND _rank <= _before + _count").selectExpr(
        *keys,
        "n_values",
        "_middle",
        "_rank - _before AS _rank",
        "_low",
        "_high",
        "_rows",
    )


def _refine_median_buckets(
    values: DataFrame, buckets: DataFrame, keys: Sequence[str], bucket_sql: str
) -> DataFrame:
    candidates = join_skewed(values, buckets, keys).where(
        "_value BETWEEN _low AND _high"
    )
    return _find_median_buckets(
        _build_cumulative_histogram(
            candidates, [*keys, "n_values", "_middle", "_rank"], bucket_sql
        ),
        keys,
    )
