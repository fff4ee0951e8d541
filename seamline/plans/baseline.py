"""Splice the simulation to the outlook and derive the baseline outputs from the spliced series.

All plans here start from the output of ``align``, in which the simulation is the ``secondary``
source and the outlook is the ``trusted`` one. They preserve its partitioning by vehicle, so none
of them needs another shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline import vocabulary as V
from seamline.operators.series import fill_series
from seamline.operators.splice import align_sources, filter_overlapping_points, splice
from seamline.plans.basis import STANDARD, Basis
from seamline.plans.labels import with_light_trucks, with_model_labels


@dataclass(frozen=True)
class ScenarioPair:
    """A simulation case and its corresponding outlook scenario."""

    progress: str
    scenario: str


BASE = ScenarioPair("Low", "Mid")
ADVANCED = ScenarioPair("High", "Advanced")


def align(
    simulation_means: DataFrame,
    outlook_means: DataFrame,
    scenario_pair: ScenarioPair = BASE,
    basis: Basis = STANDARD,
) -> DataFrame:
    """Align both sources by vehicle, variable and year; see ``align_sources`` for the output columns."""
    return align_sources(
        secondary=simulation_means.where(
            F.col("progress") == scenario_pair.progress
        ).drop("progress"),
        trusted=outlook_means.where(F.col("scenario") == scenario_pair.scenario).drop(
            "scenario"
        ),
        keys=V.VEHICLE_KEYS,
        time="year",
        measures=V.MEASURES,
        grid=V.GRID,
        anchor=basis.anchor,
    )


def splice_with_anchor_status(aligned: DataFrame, basis: Basis = STANDARD) -> DataFrame:
    """Splice each simulated series to the outlook; ``anchored`` is false where that is not possible."""
    return splice(aligned, "year", V.GRID, basis.anchor)


def build_spliced_series(aligned: DataFrame, basis: Basis = STANDARD) -> DataFrame:
    """Return the anchored rows with their spliced ``value``, before light truck rows are added."""
    return splice_with_anchor_status(aligned, basis).where("anchored")


def harmonized_baseline(aligned: DataFrame, basis: Basis = STANDARD) -> DataFrame:
    """Return the spliced series with the model's eight label columns, one row per grid year."""
    return finalize_baseline(build_spliced_series(aligned, basis), basis)


def finalize_baseline(spliced: DataFrame, basis: Basis = STANDARD) -> DataFrame:
    """The last step of ``harmonized_baseline``, for a job that has stored the spliced rows first."""
    return with_light_trucks(with_model_labels(spliced, basis)).select(
        *V.ASSUMPTION_LABELS, "year", "value"
    )


def anchor_ratios(aligned: DataFrame, basis: Basis = STANDARD) -> DataFrame:
    """Return both sources' values in the anchor year and the ratio used to scale the simulation."""
    anchor_rows = filter_overlapping_points(aligned).where(f"year = {basis.anchor}")
    return with_light_trucks(anchor_rows).selectExpr(
        *V.SERIES_KEYS,
        "secondary AS simulation_value",
        "trusted AS outlook_value",
        "ratio",
    )


def find_unanchored_rows(aligned: DataFrame, basis: Basis = STANDARD) -> DataFrame:
    """Find simulated years up to the anchor that cannot be scaled because the ratio is null."""
    unanchored = aligned.where(
        f"in_secondary AND ratio IS NULL AND year <= {basis.anchor}"
    )
    return with_light_trucks(unanchored).select(*V.SERIES_KEYS, "year")


def find_unanchored_series(series: DataFrame) -> DataFrame:
    """Return the keys of the unanchored series excluded from the baseline. Expects one row per series."""
    return with_light_trucks(series.where("NOT anchored").select(*V.SERIES_KEYS))


def extended_baseline(aligned: DataFrame, basis: Basis = STANDARD) -> DataFrame:
    """Extend the baseline to every grid year by interpolation and forward fill; ``filled`` flags imputed values."""
    points = build_spliced_series(aligned, basis).selectExpr(
        *V.SERIES_KEYS, "year", "value", "value AS given"
    )
    extended = fill_series(
        points, V.SERIES_KEYS, "year", ["value"], V.GRID, hold_ends=True
    )
    labelled = with_light_trucks(with_model_labels(extended, basis))
    return labelled.selectExpr(
        *V.ASSUMPTION_LABELS, "year", "value", "given IS NULL AS filled"
    )


def provenance(aligned: DataFrame, basis: Basis = STANDARD) -> DataFrame:
    """Return each baseline value's ``origin`` and the number of source rows that contributed to it."""
    series_window = f"OVER (PARTITION BY {', '.join(V.SERIES_KEYS)})"
    observed_year = "if(observed IS NULL, NULL, year)"
    origin = f"""CASE
        WHEN year > {basis.anchor} THEN 'outlook'
        WHEN observed IS NOT NULL THEN 'observed'
        WHEN year > min({observed_year}) {series_window} AND year < max({observed_year}) {series_window} THEN 'interpolated'
        ELSE 'held'
    END AS origin"""
    n_source_rows = f"""CASE
        WHEN year <= {basis.anchor} THEN coalesce(n_rows, 0)
        WHEN variable = '{V.INTENSITY}' THEN n_economies
        ELSE n_prices
    END AS n_source_rows"""
    with_provenance = build_spliced_series(
        aligned.selectExpr("*", origin, n_source_rows), basis
    )
    return with_light_trucks(with_provenance).select(
        *V.SERIES_KEYS, "year", "value", "origin", "n_source_rows"
    )
