"""Review tables for a harmonization: source comparisons and splice diagnostics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline import vocabulary as V
from seamline.functions.numeric import is_finite, is_positive_finite
from seamline.operators.joins import join_on
from seamline.operators.medians import compute_exact_medians
from seamline.operators.splice import compare_sources
from seamline.plans.baseline import build_spliced_series
from seamline.plans.basis import STANDARD, Basis
from seamline.plans.factors import to_published_factors
from seamline.plans.labels import fuel, with_model_labels
from seamline.scratch import stage


def source_comparison(aligned: DataFrame) -> DataFrame:
    """Return both sources' unscaled values wherever the outlook has a value for a simulated series."""
    compared = compare_sources(
        aligned.withColumn("fuel", fuel()), "simulation", "outlook"
    )
    return compared.select(
        *V.VEHICLE_KEYS, "fuel", "variable", "year", "source", "value"
    )


def baseline_trend(aligned: DataFrame, basis: Basis = STANDARD) -> DataFrame:
    """Return the spliced series for the size classes present in the sources."""
    classified = build_spliced_series(aligned, basis).where("size_class IS NOT NULL")
    return with_model_labels(classified, basis).select(
        *V.SERIES_KEYS, "unit", "year", "value"
    )


def source_coverage(aligned: DataFrame) -> DataFrame:
    """Report which sources cover each series and whether the series is included in the baseline."""
    agg_exprs = [
        "count(secondary) > 0 AS in_simulation",
        "count(trusted) > 0 AS in_outlook",
        "max(if(trusted IS NULL, NULL, year)) AS last_outlook_year",
        "count(ratio) > 0 AS has_ratio",
    ]
    status = """CASE
        WHEN has_ratio THEN 'spliced'
        WHEN in_simulation AND in_outlook THEN 'no_anchor'
        WHEN in_simulation THEN 'simulation_only'
        WHEN in_outlook THEN 'outlook_only'
        ELSE 'empty'
    END AS status"""
    return (
        aligned.groupBy(*V.SERIES_KEYS)
        .agg(*map(F.expr, agg_exprs))
        .selectExpr("*", status)
        .drop("has_ratio")
    )


def _with_point_ratio(aligned: DataFrame) -> DataFrame:
    """Add ``point_ratio``, the outlook-to-simulation ratio, where both values are finite and positive."""
    is_comparable = is_positive_finite("secondary") & is_positive_finite("trusted")
    return aligned.withColumn(
        "point_ratio", F.when(is_comparable, F.try_divide("trusted", "secondary"))
    )


def measure_source_disagreement(aligned: DataFrame) -> DataFrame:
    """Summarize the deviation between the sources per technology, variable and year, across all regions."""
    points = _with_point_ratio(aligned).where("point_ratio IS NOT NULL")
    points = points.withColumn("deviation", F.expr("abs(point_ratio - 1)"))
    agg_exprs = [
        "count(*) AS n_points",
        "exp(avg(ln(point_ratio))) AS mean_ratio",
        "avg(deviation) AS mean_deviation",
        "max(deviation) AS max_deviation",
        "min(struct(-deviation, region)).region AS worst_region",
    ]
    return points.groupBy("technology", "variable", "year").agg(*map(F.expr, agg_exprs))


def anchor_sensitivity(aligned: DataFrame, basis: Basis = STANDARD) -> DataFrame:
    """Return the range of ratios, and the resulting first-year values, across candidate anchor years."""
    first_year = V.GRID.first
    first_value = f"max(if(year = {first_year}, secondary, NULL))"
    agg_exprs = [
        "int(count(point_ratio)) AS n_anchors",
        "min(point_ratio) AS min_ratio",
        "max(point_ratio) AS max_ratio",
        f"max(if(year = {basis.anchor}, point_ratio, NULL)) AS ratio_{basis.anchor}",
        f"{first_value} * min(point_ratio) AS low_{first_year}",
        f"{first_value} * max(point_ratio) AS high_{first_year}",
    ]
    return (
        _with_point_ratio(aligned)
        .groupBy(*V.SERIES_KEYS)
        .agg(*map(F.expr, agg_exprs))
        .where("n_anchors > 0")
    )


def splice_breaks(aligned: DataFrame, basis: Basis = STANDARD) -> DataFrame:
    """Compare each series' annual growth before and after the anchor year; a ``kink`` of 1 means no trend break."""
    year_before = max(
        (year for year in V.GRID.points if year < basis.anchor),
        default=basis.anchor - 1,
    )
    year_after = min(
        (year for year in V.GRID.points if year > basis.anchor),
        default=basis.anchor + 1,
    )
    values_around_anchor = (
        aligned.where(f"year IN ({year_before}, {basis.anchor}, {year_after})")
        .groupBy(*V.SERIES_KEYS)
        .agg(
            F.expr(
                f"max(if(year = {year_before}, secondary * ratio, NULL)) AS earlier"
            ),
            F.expr(f"max(if(year = {basis.anchor}, trusted, NULL)) AS at_anchor"),
            F.expr(f"max(if(year = {year_after}, trusted, NULL)) AS later"),
        )
    )
    return (
        values_around_anchor.where(
            is_positive_finite("earlier")
            & is_positive_finite("at_anchor")
            & is_positive_finite("later")
        )
        .selectExpr(
            *V.SERIES_KEYS,
            f"pow(at_anchor / earlier, 1D / {basis.anchor - year_before}) AS rate_before",
            f"pow(later / at_anchor, 1D / {year_after - basis.anchor}) AS rate_after",
        )
        .withColumn("kink", F.try_divide("rate_after", "rate_before"))
    )


def find_price_parity_years(outlook_means: DataFrame) -> DataFrame:
    """Find when each technology first, and then permanently, reaches purchase price parity with conventional cars."""
    market_keys = ["region", "scenario", "size_class"]
    partition_clause = f"PARTITION BY {', '.join(market_keys)}"
    is_conventional = f"technology = '{V.CONVENTIONAL_TECHNOLOGY}'"
    conventional_cost = f"max(if({is_conventional}, purchase_cost, NULL)) OVER ({partition_clause}, year)"
    # The tolerance keeps equal prices at parity despite floating-point error in their means.
    is_above_parity = "ratio > 1.000000001D"
    agg_exprs = [
        "int(count(*)) AS n_years",
        f"min(if({is_above_parity}, NULL, year)) AS first_parity_year",
        "min(if(year <= last_dearer_year, NULL, year)) AS lasting_parity_year",
        "max_by(ratio, year) AS last_ratio",
    ]
    return (
        outlook_means.where(is_positive_finite("purchase_cost"))
        .repartition(*market_keys)
        .selectExpr("*", f"purchase_cost / {conventional_cost} AS ratio")
        .where(f"ratio IS NOT NULL AND NOT {is_conventional}")
        .selectExpr(
            "*",
            f"max(if({is_above_parity}, year, NULL)) OVER ({partition_clause}, technology) AS last_dearer_year",
        )
        .groupBy(*market_keys, "technology")
        .agg(*map(F.expr, agg_exprs))
    )


def summarize_factor_spread(factors: DataFrame, basis: Basis = STANDARD) -> DataFrame:
    """Compute exact statistics for the published factors, rolled up over years and then technologies.

    Factors have three decimal places, so pre-aggregating by value reduces all regions to a small frequency table.
    """
    keys = ["scenario", "variable", "technology", "year"]
    counts = (
        to_published_factors(factors, basis)
        .where(is_finite("adj_factor"))
        .groupBy(*keys, "adj_factor")
        .count()
    )
    rollup_rows = stage(counts).selectExpr(
        "scenario",
        "variable",
        "adj_factor",
        "count",
        "stack(3, technology, year, technology, NULL, NULL, NULL) AS (technology, year)",
    )
    agg_exprs = [
        "sum(if(adj_factor > 1, count, 0)) AS n_above_one",
        "min(adj_factor) AS min_factor",
        "sum(adj_factor * count) / sum(count) AS mean_factor",
        "max(adj_factor) AS max_factor",
    ]
    medians = compute_exact_medians(rollup_rows, keys, "adj_factor", weight="count")
    return join_on(
        rollup_rows.groupBy(*keys).agg(*map(F.expr, agg_exprs)), medians, keys
    ).selectExpr(
        *keys,
        "n_values AS n_factors",
        "n_above_one",
        "min_factor",
        "mean_factor",
        "median AS median_factor",
        "max_factor",
    )
