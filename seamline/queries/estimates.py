"""Sketches, robust statistics and fitted models."""

from pyspark.sql import DataFrame, SparkSession

from seamline.jobs import models as model_jobs
from seamline.models import anchor_effects, summaries, trends
from seamline.plans.basis import STANDARD, Basis
from seamline.plans.study import Study
from seamline.queries.trial import run_batch_job
from seamline.sources.tables import Tables


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quantiles of simulated prices per vehicle peer group."""
    return summaries.estimate_price_quantiles(Tables(spark, folder)["sim_runs"])


def approx_distinct_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct region and run counts per powertrain and year, with totals."""
    return summaries.estimate_distinct_counts(Tables(spark, folder)["sim_runs"])


def approx_heavy_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter regions, which have enough runs to dominate cross-region means."""
    return summaries.find_frequent_regions(Tables(spark, folder)["sim_runs"])


def clipped_price_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return means of clipped prices, which are robust to unit errors."""
    return summaries.clipped_price_means(Tables(spark, folder)["sim_runs"])


def anchor_ratio_estimates(
    spark: SparkSession, folder: str, basis: Basis = STANDARD
) -> DataFrame:
    """Estimate an anchor ratio for every simulated series, including unanchored ones."""
    return anchor_effects.estimate_anchor_ratios(Study.of(spark, folder, basis).aligned)


def baseline_trend_extrapolation(
    spark: SparkSession, folder: str, basis: Basis = STANDARD
) -> DataFrame:
    """Extrapolate each baseline series' trend to the model years beyond the outlook."""
    return trends.extrapolate_trends(Study.of(spark, folder, basis).aligned, basis)


def price_imputation_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a price for every run."""
    return run_batch_job(model_jobs.impute_prices, spark, folder)


def technology_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each run's technology using only its physical features."""
    return run_batch_job(model_jobs.classify_technologies, spark, folder)


def price_path_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vehicle's price trajectory, assigned to one of four clusters by shape."""
    return run_batch_job(model_jobs.cluster_price_paths, spark, folder)
