"""Run the streaming and incremental jobs over all available input and return their output tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from seamline.jobs.refresh import refresh_baseline
from seamline.jobs.run import CUT_OFF
from seamline.plans.assumptions import REVISED_TABLE_COLUMNS
from seamline.plans.basis import ROLLOVER, Basis
from seamline.queries.trial import run_streaming_job
from seamline.scratch import new_scratch_path
from seamline.sources.tables import Tables
from seamline.streaming import outlook, release, revisions, runs


def stream_run_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct run and whether it was stored or quarantined."""
    ingested_runs = run_streaming_job(runs.ingest_runs, spark, folder)
    return ingested_runs.select(
        "run_id", "region", "year", "msrp", "destination", "missing_field"
    )


def stream_simulation_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return the simulation's current yearly means."""
    return run_streaming_job(runs.track_simulation_means, spark, folder)


def stream_delivery_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return the simulation feed's volume, late-arrival and missing-price metrics per region and day."""
    return run_streaming_job(runs.monitor_deliveries, spark, folder)


def stream_outlook_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outlook's current scenario multipliers."""
    return run_streaming_job(outlook.track_outlook_factors, spark, folder)


def stream_anchor_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time at which each series first had the anchor-year values required for splicing."""
    return run_streaming_job(outlook.track_anchor_readiness, spark, folder)


def stream_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records from each region's latest outlook file."""
    return run_streaming_job(outlook.ingest_outlook_files, spark, folder)


def stream_assumption_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the assumptions table after upserting the latest revision for each key."""
    return run_streaming_job(revisions.apply_revisions, spark, folder).select(
        *REVISED_TABLE_COLUMNS
    )


def stream_release(
    spark: SparkSession, folder: str, basis: Basis = ROLLOVER
) -> DataFrame:
    """Return all figures from the new assumptions and the three review tables.

    The default basis uses 2020 dollars and a 2025 anchor year.
    """
    return run_streaming_job(release.track_release, spark, folder, basis=basis)


def incremental_baseline_refresh(
    spark: SparkSession, folder: str, cut_off: datetime = CUT_OFF
) -> DataFrame:
    """Build the baseline as of ``cut_off``, refresh it incrementally, and return it with recomputed regions flagged."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark)
    refresh_baseline(tables, output_path, until=cut_off)
    return refresh_baseline(tables, output_path)
