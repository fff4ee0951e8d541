"""Estimate missing anchor ratios from region and technology effects.

The model is ln(ratio) = a[region] + b[technology], fitted by ridge regression with a penalty of 1.
Given b, each region's effect has a closed form. Substituting it leaves one linear equation per
technology, whose coefficients are sums over regions. Spark therefore aggregates any number of
regions into a 5x5 linear system, which is solved exactly without iteration.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline import vocabulary as V
from seamline.functions.labels import case_when, recode
from seamline.functions.numeric import is_positive_finite
from seamline.scratch import stage

# A ratio requires an outlook value, so only outlook technologies can have one.
TECHNOLOGIES = sorted(set(V.OUTLOOK_TECHNOLOGIES.values()))


def estimate_anchor_ratios(aligned: DataFrame) -> DataFrame:
    """Return each simulated series' ``estimated_ratio`` and whether its actual ratio was ``observed``."""
    # Every simulated series includes the grid's first year, and the ratio is constant within a series.
    first_year_rows = aligned.where(f"in_secondary AND year = {V.GRID.first}")
    log_ratio = F.when(is_positive_finite("ratio"), F.ln("ratio"))
    series = stage(first_year_rows.select(*V.SERIES_KEYS, log_ratio.alias("log_ratio")))

    effects = _solve_technology_effects(series)
    effect_cases = (
        (F.col("variable") == variable, recode("technology", effects[variable]))
        for variable in V.MEASURES
    )
    window = "OVER (PARTITION BY region, variable)"
    region_effect = f"coalesce(sum(log_ratio - technology_effect) {window}, 0) / (count(log_ratio) {window} + 1)"
    return series.withColumn(
        "technology_effect", F.nvl(case_when(effect_cases), F.lit(0.0))
    ).selectExpr(
        *V.SERIES_KEYS,
        "log_ratio IS NOT NULL AS observed",
        f"exp({region_effect} + technology_effect) AS estimated_ratio",
    )


def _solve_technology_effects(series: DataFrame) -> dict[str, dict[str, float]]:
    """Solve the normal equations for b, per variable, after eliminating the region effects."""
    indices = range(len(TECHNOLOGIES))

    def array_sql(exprs) -> str:
        return f"array({', '.join(exprs)})"

    region_stats = (
        series.where("log_ratio IS NOT NULL")
        .groupBy("variable", "region")
        .agg(
            F.expr(
                array_sql(f"count_if(technology = '{name}')" for name in TECHNOLOGIES)
            ).alias("counts"),
            F.expr(
                array_sql(
                    f"sum(if(technology = '{name}', log_ratio, 0))"
                    for name in TECHNOLOGIES
                )
            ).alias("sums"),
            F.expr("sum(log_ratio) AS total"),
            F.expr("count(*) + 1D AS weight"),
        )
    )
    systems = region_stats.groupBy("variable").agg(
        F.expr(array_sql(f"sum(counts[{i}])" for i in indices)).alias("counts"),
        F.expr(
            array_sql(
                array_sql(f"sum(counts[{i}] * counts[{j}] / weight)" for j in indices)
                for i in indices
            )
        ).alias("shared"),
        F.expr(
            array_sql(f"sum(sums[{i}] - counts[{i}] * total / weight)" for i in indices)
        ).alias("targets"),
    )
    effects = {variable: dict.fromkeys(TECHNOLOGIES, 0.0) for variable in V.MEASURES}
    for system in systems.collect():
        matrix = np.diag(np.array(system.counts) + 1.0) - np.array(system.shared)
        effects[system.variable] = dict(
            zip(TECHNOLOGIES, np.linalg.solve(matrix, system.targets).tolist())
        )
    return effects
