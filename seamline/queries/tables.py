"""Queries that apply the series and table operators to the raw outlook and the model tables."""

from pyspark.sql import DataFrame, SparkSession

from seamline import vocabulary as V
from seamline.jobs import assumptions as assumption_jobs
from seamline.jobs.factors import spread_scenarios
from seamline.jobs.runs import sort_runs
from seamline.operators import series
from seamline.operators.chains import resolve_chains
from seamline.plans import assumptions
from seamline.queries.trial import run_batch_job
from seamline.sources.tables import Tables


def complete_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Add a row for each grid year missing from a raw outlook series."""
    outlook_df = (
        Tables(spark, folder)["outlook"]
        .where("year IS NOT NULL")
        .select(*V.RAW_OUTLOOK_KEYS, "year", "value")
    )
    return series.complete_grid(outlook_df, V.RAW_OUTLOOK_KEYS, "year", V.GRID)


def interpolate_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Linearly interpolate interior gaps in each raw outlook series, leaving leading and trailing gaps null."""
    return series.interpolate(
        Tables(spark, folder)["outlook"], V.RAW_OUTLOOK_KEYS, "year", "value", V.GRID
    )


def interpolate_clamped(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate each assumptions row, filling leading and trailing gaps with the nearest known value."""
    return series.fill_wide_series(
        Tables(spark, folder)["assumptions"], V.YEAR_COLUMNS, hold_ends=True
    )


def pivot_wider(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the raw outlook's three scenarios into columns, excluding keys with multiple rows for a scenario."""
    return run_batch_job(spread_scenarios, spark, folder)


def pivot_longer(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the assumptions table's year columns into rows."""
    return assumptions.unpivot_years(Tables(spark, folder)["assumptions"])


def rebase_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the assumptions table's monetary rows, converted to the model's dollar year."""
    tables = Tables(spark, folder)
    return assumptions.convert_to_model_dollars(
        tables["assumptions"], tables["price_index"]
    )


def strict_technology_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the energy model's names for each assumptions row, reporting the reason for any failed lookup."""
    tables = Tables(spark, folder)
    return assumptions.with_model_names(tables["assumptions"], tables["technology_map"])


def rollup_by_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the assumptions to each region's coarser size classes by averaging."""
    return run_batch_job(assumption_jobs.roll_up_classes, spark, folder)


def upsert_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the assumptions table after upserting the latest revision for each key."""
    return run_batch_job(assumption_jobs.merge_revisions, spark, folder)


def splice_series(spark: SparkSession, folder: str) -> DataFrame:
    """Splice each revised assumption's historical values to its latest revision."""
    return run_batch_job(assumption_jobs.splice_revisions, spark, folder)


def assumption_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each revised assumption with its validity period."""
    return run_batch_job(assumption_jobs.record_revision_history, spark, folder).drop(
        *assumptions.REVISED_VALUE_COLUMNS
    )


def sort_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Assign row numbers to all runs, ordered by vehicle class with nulls last."""
    return run_batch_job(sort_runs, spark, folder)


def resolve_class_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each size class's revision chain to its final class, or report why it cannot be resolved."""
    revisions = Tables(spark, folder)["size_class_map"].withColumnsRenamed(
        {"rev_mode": "final_mode", "rev_size_class": "final_class"}
    )
    return resolve_chains(
        revisions, ["region"], ["mode", "size_class"], ["final_mode", "final_class"]
    )
