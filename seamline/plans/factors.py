"""Compute scenario multipliers per subsector from either source.

Means are unweighted at both levels, first over vehicles and then over size classes, and a factor
is a ratio of those means. The two aggregations cannot be combined without changing the weights.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline import vocabulary as V
from seamline.functions.labels import recode
from seamline.functions.numeric import complete_mean, divide
from seamline.operators.joins import broadcast_if_small, join_on
from seamline.operators.reshape import pivot_longer
from seamline.operators.scenarios import with_rounded_ratios, pivot_scenario_means
from seamline.operators.series import WHOLE_SERIES, fill_series, series_window_sql
from seamline.plans.basis import STANDARD, Basis
from seamline.plans.labels import (
    SUBSECTOR_COLUMNS,
    unpivot_variables,
    with_both_subsectors,
    with_classified_light_trucks,
    with_subsector,
)
from seamline.plans.simulation import CASES

FACTOR_KEYS = ["region", "subsector", "technology", "variable", "year"]
OUTLOOK_RATIOS = {"advanced_factor": "advanced", "conservative_factor": "conservative"}

_SUBSECTOR_YEAR_KEYS = ["region", "subsector", "technology", "year"]


def _prefixed_measure_columns(prefix: str) -> list[str]:
    return [f"{prefix}_{name}" for name in V.MEASURES.values()]


def _unpivot_control_variables(df: DataFrame, *prefixes: str) -> DataFrame:
    """Unpivot the measure columns to one row per control variable, with one column per prefix."""
    names = [V.CONTROL_VARIABLES[variable] for variable in V.MEASURES]
    unpivoted = pivot_longer(
        df,
        "variable",
        names,
        **{prefix: _prefixed_measure_columns(prefix) for prefix in prefixes},
    )
    return unpivoted.withColumn("supplysector", F.lit(V.SUPPLY_SECTOR))


def outlook_factors(classified: DataFrame) -> DataFrame:
    """Compute the advanced/mid and conservative/mid ratios from outlook means classified by ``with_subsector``."""
    measures = list(V.MEASURES.values())
    means = pivot_scenario_means(
        classified.where("status = 'ok'"),
        _SUBSECTOR_YEAR_KEYS,
        measures,
        V.SCENARIO_COLUMNS,
    )
    factors = with_rounded_ratios(
        _unpivot_control_variables(means, *V.SCENARIO_COLUMNS.values()),
        "mid",
        OUTLOOK_RATIOS,
    )
    return factors.select("region", "supplysector", *FACTOR_KEYS[1:], *OUTLOOK_RATIOS)


def find_unclassified_outlook_rows(classified: DataFrame) -> DataFrame:
    """Return the outlook series rows excluded from the factors, with the lookup status as ``reason``."""
    return unpivot_variables(classified.where("status != 'ok'")).selectExpr(
        "region",
        "scenario",
        "size_class",
        "technology",
        "variable",
        "year",
        "value",
        "status AS reason",
    )


def pair_cases(simulation_means: DataFrame, size_class_map: DataFrame) -> DataFrame:
    """Pair each year of each gap-filled High series with the matching Low values and the subsector.

    The subsector lookup and the case pivot run before the grid is filled, so the generated rows
    are never shuffled. An off-grid year applies only to the cases that have data for it.
    """
    keys = [*V.VEHICLE_KEYS, *SUBSECTOR_COLUMNS]
    pivot_exprs = [
        F.expr(f"max(if(progress = '{case}', {name}, NULL)) AS {case.lower()}_{name}")
        for case in CASES
        for name in ("n_rows", *V.MEASURES.values())
    ]
    points = (
        with_both_subsectors(simulation_means, size_class_map)
        .repartition(*V.VEHICLE_KEYS)
        .groupBy(*keys, "year")
        .agg(*pivot_exprs)
        .selectExpr(
            "*",
            f"count(high_n_rows) {series_window_sql(keys, 'year', WHOLE_SERIES)} AS n_high_years",
        )
        .where("n_high_years > 0")
    )
    measures = _prefixed_measure_columns("low") + _prefixed_measure_columns("high")
    filled = fill_series(points, keys, "year", measures, V.GRID, hold_ends=True)
    on_grid = V.GRID.holds("year")
    paired = filled.where(f"{on_grid} OR high_n_rows > 0").selectExpr(
        *keys,
        "year",
        *_prefixed_measure_columns("high"),
        *(
            f"if({on_grid} OR low_n_rows > 0, {name}, NULL) AS {name}"
            for name in _prefixed_measure_columns("low")
        ),
    )
    return with_classified_light_trucks(paired)


def simulation_factors(paired: DataFrame) -> DataFrame:
    """Compute the High/Low ratio from the ``pair_cases`` rows that have a Low value."""
    aggregates = []
    for name in V.MEASURES.values():
        has_low = F.isnotnull(f"low_{name}")
        aggregates += [
            F.count(f"low_{name}").alias(f"n_pairs_{name}"),
            F.avg(f"low_{name}").alias(f"low_{name}"),
            complete_mean(f"high_{name}", where=has_low).alias(f"high_{name}"),
        ]
    means = (
        paired.where("status = 'ok'").groupBy(*_SUBSECTOR_YEAR_KEYS).agg(*aggregates)
    )
    means = _unpivot_control_variables(means, "n_pairs", "low", "high").where(
        "n_pairs > 0"
    )
    return with_rounded_ratios(means, "low", {"adj_factor": "high"}).select(
        "region",
        F.lit(V.HIGH_SCENARIO).alias("scenario"),
        "supplysector",
        *FACTOR_KEYS[1:],
        "adj_factor",
    )


def find_unusable_high_rows(paired: DataFrame) -> DataFrame:
    """Return the High rows excluded from the factors: ``lacks_low_value``, or a ``subsector_status`` other than ok."""
    rows = pivot_longer(
        paired,
        "variable",
        list(V.MEASURES),
        low=_prefixed_measure_columns("low"),
        value=_prefixed_measure_columns("high"),
    )
    return rows.where("low IS NULL OR status != 'ok'").selectExpr(
        *V.SERIES_KEYS,
        "year",
        "value",
        "low IS NULL AS lacks_low_value",
        "status AS subsector_status",
    )


def compare_factors(simulation_df: DataFrame, outlook_df: DataFrame) -> DataFrame:
    """Return the high-technology factors for keys present in both sources, one row per ``source``."""
    # Force a sort-merge join: both sides grow with the number of regions, and the planner's size estimate
    # ignores generated rows, so it would broadcast millions of them.
    advanced = outlook_df.select(*FACTOR_KEYS, "advanced_factor").hint("merge")
    joined = simulation_df.select(*FACTOR_KEYS, "adj_factor").join(
        advanced, FACTOR_KEYS
    )
    return pivot_longer(
        joined,
        "source",
        ["simulation", "outlook"],
        value=["adj_factor", "advanced_factor"],
    )


def compute_freight_factors(
    outlook: DataFrame, freight_crosswalk: DataFrame
) -> DataFrame:
    """Compute outlook factors for heavy vehicles, counting each vehicle once per technology it maps to."""
    mapped = freight_crosswalk.where("technology IS NOT NULL").selectExpr(
        "display_name AS vehicle_detail", "technology"
    )
    technologies = broadcast_if_small(mapped.distinct())
    variables = {
        metric: V.CONTROL_VARIABLES[variable]
        for metric, variable in V.OUTLOOK_VARIABLES.items()
    }
    heavy_haul = outlook.where(
        "vehicle_weight_category = 'Heavy Haul' AND year IS NOT NULL"
    )
    heavy_haul = heavy_haul.where(F.col("metric").isin(*variables))
    joined = join_on(heavy_haul, technologies, ["vehicle_detail"]).withColumn(
        "variable", recode("metric", variables)
    )
    keys = ["region", "vehicle_class", "technology", "variable", "year"]
    is_fuel_economy = F.col("variable") == V.CONTROL_VARIABLES[V.INTENSITY]
    means = pivot_scenario_means(
        joined, keys, ["value"], V.SCENARIO_COLUMNS
    ).withColumns(
        {
            name: F.when(
                is_fuel_economy, divide(F.lit(1.0), f"{name}_value")
            ).otherwise(F.col(f"{name}_value"))
            for name in V.SCENARIO_COLUMNS.values()
        }
    )
    return with_rounded_ratios(means, "mid", OUTLOOK_RATIOS).select(
        *keys, *OUTLOOK_RATIOS
    )


def to_published_factors(factors: DataFrame, basis: Basis = STANDARD) -> DataFrame:
    """Unpivot outlook factors to ``scenario`` and ``adj_factor`` rows, excluding anchor years off the model's grid."""
    filtered = factors.where(
        ~F.col("year").isin(*{V.ANCHOR_YEAR, basis.anchor}.difference(V.GRID.points))
    )
    return pivot_longer(
        filtered,
        "scenario",
        list(V.SCENARIO_FACTORS),
        adj_factor=list(V.SCENARIO_FACTORS.values()),
    )


def project_scenarios(
    baseline: DataFrame,
    factors: DataFrame,
    size_class_map: DataFrame,
    basis: Basis = STANDARD,
) -> DataFrame:
    """Compute the model's values for all three scenarios: each baseline value times its subsector's factor."""
    classified = with_subsector(baseline, size_class_map).where("status = 'ok'")
    keyed = classified.withColumn(
        "control_variable", recode("variable", V.CONTROL_VARIABLES)
    )
    join_keys = [*_SUBSECTOR_YEAR_KEYS, "control_variable"]
    factor_exprs = {
        name: F.expr(f"if(year < {basis.anchor}, 1D, {name})")
        for name in V.SCENARIO_FACTORS.values()
    }
    # Force a sort-merge join: as in compare_factors, the planner would badly underestimate the factor row count.
    hinted_factors = factors.withColumnRenamed("variable", "control_variable").hint(
        "merge"
    )
    wide = keyed.join(hinted_factors, join_keys, "left").withColumns(
        {"base_factor": F.lit(1.0), **factor_exprs}
    )
    scenarios = {V.BASE_SCENARIO: "base_factor", **V.SCENARIO_FACTORS}
    return pivot_longer(
        wide, "scenario", list(scenarios), factor=list(scenarios.values())
    ).selectExpr(
        "region",
        "scenario",
        "size_class",
        "subsector",
        "technology",
        "variable",
        "unit",
        "year",
        "factor",
        "nanvl(value * factor, NULL) AS value",
    )
