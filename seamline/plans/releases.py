"""Consistency checks between a release's two tables, and diffs against an earlier release."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline import vocabulary as V
from seamline.functions.labels import recode
from seamline.functions.numeric import is_finite, is_positive_finite
from seamline.operators.joins import join_on, union_by_name
from seamline.plans.assumptions import VALUE_COLUMNS, unpivot_years
from seamline.plans.labels import with_subsector

MULTIPLIER_KEYS = ["region", "scenario", "subsector", "technology", "variable", "year"]
FIGURE_KEYS = [
    "output_name",
    "region",
    "scenario",
    "size_class",
    "subsector",
    "technology",
    "variable",
    "year",
]

# Relative tolerance, well above the floating-point error caused by a different summation order.
TOLERANCE = 1e-9

_TARGET_KEYS = ["region", "subsector", "technology", "variable"]


def check_consistency(
    assumptions: DataFrame, controls: DataFrame, size_class_map: DataFrame
) -> DataFrame:
    """Check that each multiplier is unique, is valid, and matches one value per size class in its subsector."""
    multipliers = (
        controls.where(
            (F.col("supplysector") == V.SUPPLY_SECTOR)
            & F.col("value").rlike(r"\A[0-9]{4}\z")
        )
        .where(F.col("variable").isin(*V.CONTROL_VARIABLES.values()))
        .withColumn("year", F.col("value").try_cast("int"))
        .groupBy(*MULTIPLIER_KEYS)
        .agg(
            F.count("*").alias("n_factors"),
            F.count_if(is_positive_finite("adj_factor")).alias("n_usable"),
        )
    )
    n_values = f"if({V.GRID.holds('year')}, get(n_finite, {V.GRID.count_before('year')}), NULL)"
    status = """CASE
        WHEN n_factors > 1 THEN 'doubled_factor'
        WHEN n_usable = 0 THEN 'bad_factor'
        WHEN n_targets = 0 THEN 'no_target'
        WHEN doubled THEN 'doubled_target'
        WHEN n_values < n_targets THEN 'missing_value'
        ELSE 'ok'
    END AS status"""
    return (
        join_on(
            multipliers,
            _summarize_multiplier_targets(assumptions, size_class_map).hint("merge"),
            _TARGET_KEYS,
            "left",
        )
        .withColumns(
            {
                "n_targets": F.expr("nvl(n_targets, 0)"),
                "n_values": F.expr(f"nvl({n_values}, 0)"),
            }
        )
        .selectExpr(*MULTIPLIER_KEYS, "n_factors", "n_targets", "n_values", status)
    )


def _summarize_multiplier_targets(
    assumptions: DataFrame, size_class_map: DataFrame
) -> DataFrame:
    """Summarize targets per subsector for all scenarios and years. Aggregating before the join avoids key skew."""
    class_counts = (
        assumptions.where(
            (F.col("mode") == V.MODE) & F.col("variable").isin(*V.CONTROL_VARIABLES)
        )
        .withColumn("variable", recode("variable", V.CONTROL_VARIABLES))
        .groupBy(*V.SERIES_KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            *(F.count_if(is_finite(name)).alias(name) for name in VALUE_COLUMNS),
        )
    )
    n_finite = (
        f"array({', '.join(f'sum({name})' for name in VALUE_COLUMNS)}) AS n_finite"
    )
    grouped = (
        with_subsector(class_counts, size_class_map)
        .where("status = 'ok'")
        .groupBy(*_TARGET_KEYS)
    )
    return grouped.agg(
        *map(
            F.expr, ["sum(n_rows) AS n_targets", "max(n_rows) > 1 AS doubled", n_finite]
        )
    )


def extract_release_figures(
    new_assumptions: DataFrame, published_factors: DataFrame
) -> DataFrame:
    """Return all computed figures in a release as ``FIGURE_KEYS`` and a non-null ``value``."""
    assumption_values = unpivot_years(new_assumptions).withColumn(
        "output_name", F.lit("assumptions_update")
    )
    factor_values = published_factors.selectExpr(
        "*", "adj_factor AS value", "'scenario_table_update' AS output_name"
    )
    return (
        union_by_name(assumption_values, factor_values)
        .select(*FIGURE_KEYS, "value")
        .where("value IS NOT NULL")
    )


def diff_figures(old_figures: DataFrame, new_figures: DataFrame) -> DataFrame:
    """Return the figures added, removed or changed between two ``extract_release_figures`` results.

    A union followed by an aggregation needs only one shuffle and no sort.
    """
    combined = union_by_name(
        old_figures.withColumnRenamed("value", "old_value"),
        new_figures.withColumnRenamed("value", "new_value"),
    )
    max_abs_value = "greatest(abs(old_value), abs(new_value))"
    change_type = f"""CASE
        WHEN old_value IS NULL THEN 'added'
        WHEN new_value IS NULL THEN 'lost'
        WHEN old_value = new_value THEN NULL
        WHEN {max_abs_value} = double('inf') OR abs(new_value - old_value) > {TOLERANCE} * {max_abs_value} THEN 'changed'
    END AS change_type"""
    paired = combined.groupBy(*FIGURE_KEYS).agg(
        *(F.max(name).alias(name) for name in ("old_value", "new_value"))
    )
    return paired.selectExpr("*", change_type).where("change_type IS NOT NULL")
