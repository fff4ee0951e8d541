"""Summary statistics for simulation runs across all regions, where a single group can hold billions of rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline import vocabulary as V
from seamline.functions.numeric import is_positive_finite
from seamline.operators.clipping import compute_sigma_clipped_means
from seamline.plans.simulation import PERFORMANCE, stage_peer_prices

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def estimate_price_quantiles(runs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate price quantiles per peer group, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = F.percentile_approx("msrp", list(QUANTILES.values()), accuracy)
    estimates = [quantiles[i].alias(name) for i, name in enumerate(QUANTILES)]
    return (
        runs.where(is_positive_finite("msrp"))
        .groupBy(*V.PEER_KEYS)
        .agg(F.expr("count(*) AS n_rows"), *estimates)
    )


def estimate_distinct_counts(runs: DataFrame, log_sketch_size: int = 14) -> DataFrame:
    """Estimate distinct region and run counts per powertrain and year, per powertrain, and overall.

    Sketches are built once and merged for the rollup. Theta sketches are exact up to their nominal
    size and have about 1% error beyond it. Unlike ``hll_sketch_agg``, their estimates do not depend on
    row order, partitioning or duplicates. Regions are hashed because sketches ignore empty strings.
    """
    sketches = runs.groupBy("powertrain", "year").agg(
        F.expr("count(*) AS n_rows"),
        F.theta_sketch_agg(F.xxhash64("region"), log_sketch_size).alias("regions"),
        F.theta_sketch_agg("run_id", log_sketch_size).alias("runs"),
    )
    totals = sketches.rollup("powertrain", "year").agg(
        F.expr(
            "CASE grouping_id() WHEN 0 THEN 'powertrain_year' WHEN 1 THEN 'powertrain' ELSE 'all' END AS grain"
        ),
        F.expr("sum(n_rows) AS n_rows"),
        F.theta_sketch_estimate(F.theta_union_agg("regions", log_sketch_size)).alias(
            "approx_regions"
        ),
        F.theta_sketch_estimate(F.theta_union_agg("runs", log_sketch_size)).alias(
            "approx_runs"
        ),
    )
    return totals.select(
        "grain", "powertrain", "year", "n_rows", "approx_regions", "approx_runs"
    )


def find_frequent_regions(runs: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Return the regions that account for at least ``1 / inverse_support`` of all rows.

    Map-side aggregation makes exact counts no more expensive than a sketch.
    """
    region_counts = runs.groupBy("region").agg(F.expr("count(*) AS approx_rows"))
    total_rows = runs.agg(F.count("*")).scalar()
    return region_counts.withColumn("total_rows", total_rows).where(
        f"approx_rows * {inverse_support} >= total_rows"
    )


def clipped_price_means(runs: DataFrame) -> DataFrame:
    """Return the mean base price per peer group, before and after iterative three-sigma clipping."""
    prices = stage_peer_prices(
        runs.where((F.col("performance") == PERFORMANCE) & is_positive_finite("msrp"))
    )
    return compute_sigma_clipped_means(prices, V.PEER_KEYS, "msrp").withColumnsRenamed(
        {"n_values": "n_runs", "n_cuts": "n_rounds"}
    )
