"""Core harmonization queries, from crosswalks through to the published tables."""

from pyspark.sql import DataFrame, SparkSession

from seamline.jobs import assumptions as assumption_jobs
from seamline.jobs import baseline as baseline_jobs
from seamline.jobs import controls as control_jobs
from seamline.jobs import factors as factor_jobs
from seamline.jobs.cleaning import clean_sources
from seamline.jobs.release import publish_release
from seamline.plans import baseline, crosswalks, factors, outlook, simulation
from seamline.plans.basis import ROLLOVER, STANDARD, Basis
from seamline.plans.labels import unpivot_variables
from seamline.plans.study import Study
from seamline.queries.trial import run_batch_job
from seamline.sources.tables import Tables


def compose_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Map each simulated passenger powertrain to its model technology."""
    tables = Tables(spark, folder)
    return crosswalks.build_passenger_crosswalk(
        tables["powertrain_map"], tables["passenger_map"]
    ).drop("display_name")


def compose_crosswalk_freight(spark: SparkSession, folder: str) -> DataFrame:
    """Union the passenger crosswalk with the medium- and heavy-duty crosswalk."""
    tables = Tables(spark, folder)
    freight_crosswalk = crosswalks.build_freight_crosswalk(
        tables["powertrain_map"], tables["freight_map"]
    )
    return compose_crosswalk(spark, folder).unionByName(
        freight_crosswalk.drop("display_name")
    )


def simulation_translate(
    spark: SparkSession, folder: str, basis: Basis = STANDARD
) -> DataFrame:
    """Convert the in-scope simulation runs to the model's labels, dollar year and energy unit."""
    label_columns = [
        "run_id",
        "region",
        "progress",
        "year",
        "size_class",
        "technology",
        "fuel",
    ]
    return Study.of(spark, folder, basis).runs.select(
        *label_columns, "purchase_cost", "other_cost", "intensity"
    )


def simulation_series(
    spark: SparkSession, folder: str, basis: Basis = STANDARD
) -> DataFrame:
    """Return gap-filled cost and intensity series for the simulation's Low and High cases."""
    return simulation.interpolate_case_series(
        Study.of(spark, folder, basis).simulation_means
    )


def outlook_translate(
    spark: SparkSession, folder: str, basis: Basis = STANDARD
) -> DataFrame:
    """Map the outlook's light-duty price and fuel economy records to the model's labels."""
    outlook_df = Study.of(spark, folder, basis).figures
    return outlook_df.select(
        "region",
        "scenario",
        "year",
        "size_class",
        "technology",
        "variable",
        "raw_value",
    )


def outlook_series(
    spark: SparkSession, folder: str, basis: Basis = STANDARD
) -> DataFrame:
    """Return yearly outlook means per scenario, in the model's dollar year and energy unit."""
    yearly_means = Study.of(spark, folder, basis).outlook_means
    return unpivot_variables(yearly_means).select(
        *outlook.SCENARIO_KEYS, "variable", "year", "value"
    )


def anchor_ratio(
    spark: SparkSession, folder: str, basis: Basis = STANDARD
) -> DataFrame:
    """Compute the outlook-to-simulation ratio for each series in the anchor year."""
    return baseline.anchor_ratios(Study.of(spark, folder, basis).aligned, basis)


def harmonized_baseline(
    spark: SparkSession, folder: str, basis: Basis = STANDARD
) -> DataFrame:
    """Scale the simulation history to match the outlook and splice the two on the model's year grid."""
    return run_batch_job(baseline_jobs.splice_sources, spark, folder, basis=basis)


def advanced_case_splice(
    spark: SparkSession, folder: str, basis: Basis = STANDARD
) -> DataFrame:
    """Splice the High case to the Advanced scenario to build the baseline's high-technology variant."""
    return run_batch_job(baseline_jobs.splice_advanced_case, spark, folder, basis=basis)


def baseline_to_2100(
    spark: SparkSession, folder: str, basis: Basis = STANDARD
) -> DataFrame:
    """Extend the baseline to all model years, interpolating gaps and forward-filling the last value."""
    return baseline.extended_baseline(Study.of(spark, folder, basis).aligned, basis)


def outlook_factors(
    spark: SparkSession, folder: str, basis: Basis = STANDARD
) -> DataFrame:
    """Compute the outlook's Advanced and Conservative multipliers relative to Mid, per subsector."""
    return run_batch_job(factor_jobs.derive_outlook_factors, spark, folder, basis=basis)


def simulation_factors(
    spark: SparkSession, folder: str, basis: Basis = STANDARD
) -> DataFrame:
    """Compute the ratio of the simulation's High case to its Low case, per subsector."""
    return run_batch_job(
        factor_jobs.derive_simulation_factors, spark, folder, basis=basis
    )


def freight_scenario_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute scenario multipliers for the outlook's heavy-duty vehicles."""
    tables = Tables(spark, folder)
    crosswalk = crosswalks.build_freight_crosswalk(
        tables["powertrain_map"], tables["freight_map"]
    )
    return factors.compute_freight_factors(tables["outlook"], crosswalk)


def scenario_projections(
    spark: SparkSession, folder: str, basis: Basis = STANDARD
) -> DataFrame:
    """Project absolute cost and intensity per scenario by applying the published multipliers to the baseline."""
    study = Study.of(spark, folder, basis)
    baseline_df = baseline.harmonized_baseline(study.aligned, basis)
    return factors.project_scenarios(
        baseline_df, study.outlook_factors, study.tables["size_class_map"], basis
    )


def assumptions_update(
    spark: SparkSession, folder: str, basis: Basis = STANDARD
) -> DataFrame:
    """Upsert the baseline into the assumptions table and return the published result."""
    return run_batch_job(assumption_jobs.update_assumptions, spark, folder, basis=basis)


def scenario_table_update(
    spark: SparkSession, folder: str, basis: Basis = STANDARD
) -> DataFrame:
    """Append the outlook multipliers to the control table and return the published result."""
    return run_batch_job(control_jobs.update_controls, spark, folder, basis=basis)


def scenario_table_upsert(
    spark: SparkSession, folder: str, basis: Basis = STANDARD
) -> DataFrame:
    """Upsert the outlook multipliers into the control table."""
    return run_batch_job(control_jobs.refresh_controls, spark, folder, basis=basis)


def source_comparison_report(
    spark: SparkSession, folder: str, basis: Basis = STANDARD
) -> DataFrame:
    """Compare both sources, with standardized labels and units, wherever the outlook has a value."""
    return run_batch_job(
        baseline_jobs.report_source_comparison, spark, folder, basis=basis
    )


def baseline_trend_report(
    spark: SparkSession, folder: str, basis: Basis = STANDARD
) -> DataFrame:
    """Report the baseline time series, excluding the copied light-truck size class."""
    return run_batch_job(
        baseline_jobs.report_baseline_trend, spark, folder, basis=basis
    )


def factor_comparison_report(
    spark: SparkSession, folder: str, basis: Basis = STANDARD
) -> DataFrame:
    """Compare both sources' high-technology multipliers in overlapping years."""
    return run_batch_job(
        factor_jobs.report_factor_comparison, spark, folder, basis=basis
    )


def harmonize_release(
    spark: SparkSession, folder: str, basis: Basis = STANDARD
) -> DataFrame:
    """Run a full release and return its manifest of row counts and checksums per output and region."""
    return run_batch_job(publish_release, spark, folder, basis=basis)


def assumptions_rollover(
    spark: SparkSession, folder: str, basis: Basis = ROLLOVER
) -> DataFrame:
    """Update the assumptions table on a new basis, by default 2020 dollars and a 2025 anchor year."""
    return run_batch_job(assumption_jobs.update_assumptions, spark, folder, basis=basis)


def source_cleanup(
    spark: SparkSession, folder: str, basis: Basis = STANDARD
) -> DataFrame:
    """Compare the baselines built from the raw and cleaned sources."""
    return run_batch_job(clean_sources, spark, folder, basis=basis)
