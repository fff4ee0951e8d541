"""Compute outlier-robust means by iterative sigma clipping.

A group's retained values always form an interval, so its state fits in one row. Each pass over the
data summarizes that interval in a fine-grained histogram with exact moments per bucket. Clipping
iterations then run exactly on the histogram alone until a bound would split a bucket. Only groups
that have not converged need another pass. Histogram size depends on the spread of the values,
not on the row count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.operators.columns import require_plain_names
from seamline.operators.joins import join_skewed, union_by_name
from seamline.scratch import stage_with_metrics

ITERATIONS_PER_PASS = 50


def compute_sigma_clipped_means(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    n_sigma: float = 3.0,
    resolution: float = 1024.0,
) -> DataFrame:
    """Iteratively remove values more than ``n_sigma`` sample standard deviations from the mean until convergence.

    Returns, per group, the initial ``n_values`` and ``raw_mean``, the final ``n_kept`` and ``clipped_mean``,
    and ``n_cuts``, the number of iterations that removed values. Values must be finite.
    ``resolution``, in buckets per factor of e, affects the number of passes but not the result.
    ``df`` is scanned once per pass, so stage it if it is expensive to compute.
    """
    require_plain_names(*keys, value_column)
    values = df.selectExpr(*keys, f"{value_column} AS _value")
    inliers = values.selectExpr(
        "*", "double('-inf') AS low", "double('inf') AS high", "0 AS n_cuts"
    )
    pass_states = []
    while True:
        state, metrics = stage_with_metrics(
            _run_clipping_pass(inliers, keys, n_sigma, resolution),
            unsettled="count_if(NOT settled)",
        )
        pass_states.append(state)
        if not metrics["unsettled"]:
            break
        unconverged = state.where("NOT settled").select(*keys, "low", "high", "n_cuts")
        inliers = join_skewed(values, unconverged, keys).where(
            "_value BETWEEN low AND high"
        )

    agg_exprs = [
        "max(n_before) AS n_values",
        "max(n_kept) FILTER (WHERE settled) AS n_kept",
        "max(n_cuts) AS n_cuts",
        "max_by(mean_before, n_before) AS raw_mean",
        "max(mean) FILTER (WHERE settled) AS clipped_mean",
    ]
    return union_by_name(*pass_states).groupBy(*keys).agg(*map(F.expr, agg_exprs))


def _run_clipping_pass(
    inliers: DataFrame, keys: Sequence[str], n_sigma: float, resolution: float
) -> DataFrame:
    """Build each group's histogram and return its state after the iterations that can be computed exactly from it."""
    group_columns = [*keys, "low", "high", "n_cuts"]
    bucket_stats = """struct(
        min(_value) AS least, max(_value) AS most, count(*) AS n, sum(_value) AS total,
        var_pop(_value) * count(*) AS squares) AS bucket"""
    log_bucket = f"signum(_value) * floor(log1p(abs(_value)) * {resolution}D)"
    # Once an interval is known, later bounds fall near its edges, so use finer buckets there.
    relative_offset = "nanvl(try_divide(2 * _value - low - high, high - low), 0)"
    edge_bucket = f"if(abs({relative_offset}) > 0.75, floor({relative_offset} * {resolution * 16}D), 0)"
    histograms = (
        inliers.groupBy(*group_columns, F.expr(log_bucket), F.expr(edge_bucket))
        .agg(F.expr(bucket_stats))
        .groupBy(*group_columns)
        .agg(
            F.expr("collect_list(bucket) AS buckets"),
            F.expr("sum(bucket.n) AS n_before"),
            F.expr("sum(bucket.total) / sum(bucket.n) AS mean_before"),
        )
    )
    initial_state = (
        "struct(low, high, n_cuts, false AS settled, 0L AS n_kept, 0D AS mean)"
    )
    splits_bucket = """exists(buckets, b ->
        (b.least < state.low AND b.most >= state.low) OR (b.least <= state.high AND b.most > state.high))"""
    step_sql = f"(state, cut_no) -> if(state.settled OR {splits_bucket}, state, {_clip_iteration_sql(n_sigma)})"
    return histograms.selectExpr(
        *keys,
        "n_before",
        "mean_before",
        f"inline(array(aggregate(sequence(1, {ITERATIONS_PER_PASS}), {initial_state}, {step_sql})))",
    )


def _clip_iteration_sql(n_sigma: float) -> str:
    """Build SQL for the state after one clipping iteration over the buckets within ``state``'s bounds.

    The outer ``aggregate`` computes their count, sum and range; the inner one sums their squared deviations.
    """
    inlier_buckets = (
        "filter(buckets, b -> b.least >= state.low AND b.most <= state.high)"
    )
    mean = "kept.total / kept.n"
    margin = f"{n_sigma}D * sqrt(squares / greatest(kept.n - 1, 1))"
    converged = f"(kept.least >= kept.most OR (kept.least >= {mean} - {margin} AND kept.most <= {mean} + {margin}))"
    return f"""aggregate(
        {inlier_buckets},
        struct(0L AS n, 0D AS total, double('inf') AS least, double('-inf') AS most),
        (kept, b) -> struct(
            kept.n + b.n, kept.total + b.total, least(kept.least, b.least), greatest(kept.most, b.most)),
        kept -> aggregate(
            {inlier_buckets},
            0D,
            (squares, b) -> squares + b.squares + b.n * pow(b.total / b.n - {mean}, 2),
            squares -> struct(
                greatest(state.low, {mean} - {margin}) AS low,
                least(state.high, {mean} + {margin}) AS high,
                state.n_cuts + if({converged}, 0, 1) AS n_cuts,
                {converged} AS settled,
                kept.n AS n_kept,
                {mean} AS mean)))"""
