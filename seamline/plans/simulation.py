"""Transformations for the simulation source, which has many runs per vehicle and year and starts before the outlook."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline import vocabulary as V
from seamline.functions.labels import if_else, recode
from seamline.functions.numeric import nan_to_null
from seamline.functions.units import (
    electric_use_to_intensity,
    fuel_economy_to_intensity,
)
from seamline.operators.joins import join_on
from seamline.operators.reshape import compute_group_means
from seamline.operators.series import fill_series
from seamline.operators.sieves import deduplicate_with_counts
from seamline.plans.basis import STANDARD, Basis
from seamline.plans.labels import (
    unpivot_variables,
    fuel,
    with_light_trucks,
    with_other_costs,
)
from seamline.scratch import stage_and_clean_up

# The technology-progress cases and the performance category that the model uses.
CASES = ["Low", "High"]
PERFORMANCE = "Base"

CASE_KEYS = ["region", "progress", "size_class", "technology"]


def purchase_cost(basis: Basis = STANDARD) -> Column:
    """Convert the run's ``msrp`` to the model's dollar year."""
    return nan_to_null(F.col("msrp") * basis.factor(basis.simulation_dollar_year))


def other_cost() -> Column:
    return F.col("purchase_cost") * V.OTHER_COST_SHARE


def energy_intensity() -> Column:
    """Compute MJ per vehicle-km from ``wh_per_mile`` if ``fuel`` is electricity, otherwise from ``mpgge``."""
    is_electric = F.col("fuel") == V.ELECTRICITY
    return if_else(
        is_electric,
        electric_use_to_intensity("wh_per_mile"),
        fuel_economy_to_intensity("mpgge"),
    )


def translate_runs(
    runs: DataFrame, crosswalk: DataFrame, basis: Basis = STANDARD
) -> DataFrame:
    """Filter to the runs the model uses, and add model labels, costs and energy intensity in model units.

    The join yields one row per run and matching powertrain row in the crosswalk. Runs with an unknown
    vehicle class are kept with a null size class so that downstream checks can report them.
    """
    filtered_runs = runs.where(F.col("progress").isin(CASES)).where(
        f"performance = '{PERFORMANCE}' AND year IS NOT NULL"
    )
    return (
        join_on(
            filtered_runs,
            crosswalk.select("powertrain", "technology", fuel().alias("fuel")),
            ["powertrain"],
        )
        .withColumns(
            {
                "size_class": recode("vehicle_class", V.SIZE_CLASSES),
                "purchase_cost": purchase_cost(basis),
            }
        )
        .withColumns({"other_cost": other_cost(), "intensity": energy_intensity()})
    )


def yearly_means(translated_runs: DataFrame) -> DataFrame:
    """Return ``n_rows`` and mean ``purchase_cost`` and ``intensity`` per case and year, after unit conversion."""
    return compute_group_means(
        translated_runs, [*CASE_KEYS, "year"], list(V.MEASURES.values())
    )


def interpolate_case_series(means: DataFrame) -> DataFrame:
    """Interpolate each case's three variables over all grid years and simulated years."""
    filled = fill_series(
        means.drop("n_rows"),
        CASE_KEYS,
        "year",
        list(V.MEASURES.values()),
        V.GRID,
        hold_ends=True,
    )
    series = with_other_costs(
        unpivot_variables(with_light_trucks(filled.withColumn("fuel", fuel()))),
        ["value"],
    )
    return series.select(*CASE_KEYS, "fuel", "variable", "year", "value")


def stage_peer_prices(runs: DataFrame) -> DataFrame:
    """Stage one ``msrp`` per distinct run, with its peer group keys, for reuse by multi-pass statistics."""
    prices = runs.select("run_id", *V.PEER_KEYS, "msrp")
    return stage_and_clean_up(
        lambda: deduplicate_with_counts(prices, F.col("run_id")).drop(
            "run_id", "n_rows"
        )
    )
