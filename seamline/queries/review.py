"""Data quality reports for reviewing sources and outputs before publishing."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from seamline.jobs.release_checks import check_release, compare_releases
from seamline.jobs.run import CUT_OFF
from seamline.plans import assumptions, baseline, controls, crosswalks, quality, review
from seamline.plans.basis import STANDARD, Basis
from seamline.plans.labels import with_light_trucks
from seamline.plans.study import Study
from seamline.queries.trial import run_batch_job
from seamline.sources.tables import Tables


def integrity_violations(
    spark: SparkSession, folder: str, basis: Basis = STANDARD
) -> DataFrame:
    """Return the series that fail any of a release's four strict lookups."""
    study = Study.of(spark, folder, basis)
    study.stage("simulation_means", "outlook_means")
    return study.violations


def audit_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """List each mapping's label pairs with the number of targets per source label."""
    tables = Tables(spark, folder)
    return crosswalks.audit_mappings(tables["passenger_map"], tables["size_class_map"])


def simulation_row_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Count the runs dropped by each filter and the runs retained, per region."""
    study = Study.of(spark, folder)
    return quality.count_rows_by_outcome(study.tables["sim_runs"], study.crosswalk)


def unmapped_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Find source labels missing from the mappings and suggest the closest match."""
    tables = Tables(spark, folder)
    return quality.unmapped_labels(
        tables["sim_runs"], tables["outlook"], tables["powertrain_map"]
    )


def missing_value_impact(
    spark: SparkSession, folder: str, basis: Basis = STANDARD
) -> DataFrame:
    """Report yearly means that are null due to a missing measure, along with their imputed values."""
    return quality.measure_missing_value_impact(Study.of(spark, folder, basis).runs)


def run_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs whose price is an outlier relative to the median for comparable vehicles."""
    return quality.find_run_outliers(Tables(spark, folder)["sim_runs"])


def series_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the year range, largest gap and conflicting years for each raw outlook series."""
    return quality.series_gaps(Tables(spark, folder)["outlook"])


def interpolation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the leave-one-out linear interpolation error on interior outlook points."""
    return quality.interpolation_errors(Tables(spark, folder)["outlook"])


def averaging_order_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the downward bias in outlook intensity from averaging fuel economy before converting it."""
    return quality.measure_averaging_order_gap(Study.of(spark, folder).figures)


def duplicate_assumption_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in the assumptions table, distinguishing exact duplicates from conflicts."""
    return assumptions.find_duplicate_keys(Tables(spark, folder)["assumptions"])


def control_rule_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the control table's rules, flagging any that are conflicting, incomplete or reversed."""
    return controls.assemble_rules(Tables(spark, folder)["scenario_controls"])


def control_rule_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the years in which multiple rules apply to the same technology and scenario."""
    return controls.overlapping_spans(control_rule_check(spark, folder))


def outlook_reissues(spark: SparkSession, folder: str) -> DataFrame:
    """Find outlook records reissued with a different value, comparing the mean in use with the latest value."""
    return quality.find_reissued_figures(Tables(spark, folder)["outlook"])


def subsector_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a mapping row for each failed subsector lookup, to insert or to replace the key's existing rows."""
    study = Study.of(spark, folder)
    key_columns = ["region", "size_class"]
    lookup_keys_df = (
        with_light_trucks(study.runs)
        .select(*key_columns)
        .union(study.figures.select(*key_columns))
    )
    return crosswalks.suggest_subsectors(lookup_keys_df, study.tables["size_class_map"])


def source_coverage(
    spark: SparkSession, folder: str, basis: Basis = STANDARD
) -> DataFrame:
    """Report which series are present in each source and which are included in the baseline."""
    return review.source_coverage(Study.of(spark, folder, basis).aligned)


def source_disagreement(
    spark: SparkSession, folder: str, basis: Basis = STANDARD
) -> DataFrame:
    """Measure the difference between the two sources across all regions."""
    return review.measure_source_disagreement(Study.of(spark, folder, basis).aligned)


def splice_break_report(
    spark: SparkSession, folder: str, basis: Basis = STANDARD
) -> DataFrame:
    """Compare each series' rate of change immediately before and after the anchor year."""
    return review.splice_breaks(Study.of(spark, folder, basis).aligned, basis)


def anchor_sensitivity(
    spark: SparkSession, folder: str, basis: Basis = STANDARD
) -> DataFrame:
    """Measure the sensitivity of the backcast history to the choice of anchor year."""
    return review.anchor_sensitivity(Study.of(spark, folder, basis).aligned, basis)


def baseline_provenance(
    spark: SparkSession, folder: str, basis: Basis = STANDARD
) -> DataFrame:
    """Label each baseline value as observed, interpolated, held constant or sourced from the outlook."""
    return baseline.provenance(Study.of(spark, folder, basis).aligned, basis)


def assumptions_change_report(
    spark: SparkSession, folder: str, basis: Basis = STANDARD
) -> DataFrame:
    """Report every cell that an assumptions update would add, overwrite or remove."""
    study = Study.of(spark, folder, basis)
    existing_df = study.tables["assumptions"]
    if basis.indexed:
        existing_df, _ = assumptions.convert_to_basis_dollars(existing_df, study.basis)
    return assumptions.build_change_report(existing_df, study.new_assumptions)


def price_parity_year(
    spark: SparkSession, folder: str, basis: Basis = STANDARD
) -> DataFrame:
    """Find the year each alternative technology reaches purchase price parity with the conventional car."""
    return review.find_price_parity_years(Study.of(spark, folder, basis).outlook_means)


def factor_spread_summary(
    spark: SparkSession, folder: str, basis: Basis = STANDARD
) -> DataFrame:
    """Summarize the spread of the published multipliers across regions, with subtotals."""
    return review.summarize_factor_spread(
        Study.of(spark, folder, basis).outlook_factors, basis
    )


def release_consistency_check(
    spark: SparkSession, folder: str, basis: Basis = STANDARD
) -> DataFrame:
    """Check that each published multiplier appears once and matches exactly one base value per size class."""
    return run_batch_job(check_release, spark, folder, basis=basis)


def release_diff(
    spark: SparkSession,
    folder: str,
    cut_off: datetime = CUT_OFF,
    basis: Basis = STANDARD,
) -> DataFrame:
    """Report computed assumptions and multipliers added, changed or removed by data received since the cutoff."""
    return run_batch_job(compare_releases, spark, folder, cut_off=cut_off, basis=basis)
