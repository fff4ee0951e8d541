"""Expressing scenarios as ratios to a baseline scenario."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from seamline.functions.names import as_column, quoted
from seamline.functions.numeric import complete_mean, divide, round_half_even


def pivot_scenario_means(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    prefixes: Mapping[str, str],
) -> DataFrame:
    """Pivot to one row per key, with each measure's mean per listed ``scenario`` in ``<prefix>_<measure>``.

    A mean is null if the scenario has no rows for the key or any of its values is missing.
    """
    scenario = as_column("scenario")
    means = [
        complete_mean(name, where=scenario == label).alias(f"{prefix}_{name}")
        for label, prefix in prefixes.items()
        for name in measures
    ]
    return (
        df.where(scenario.isin(list(prefixes))).groupBy(*map(quoted, keys)).agg(*means)
    )


def with_rounded_ratios(
    df: DataFrame, baseline: str, ratios: Mapping[str, str], digits: int = 3
) -> DataFrame:
    """Add ratios to ``baseline``, rounded half to even. ``ratios`` maps each output column to its numerator column."""
    unrounded = df.withColumns(
        {name: divide(numerator, baseline) for name, numerator in ratios.items()}
    )
    return unrounded.withColumns(
        {name: round_half_even(name, digits) for name in ratios}
    )
