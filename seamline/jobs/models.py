"""Jobs that fit a model and write evaluation metrics alongside its predictions."""

import logging

from pyspark.sql import DataFrame

from seamline.jobs.run import Run
from seamline.models import price_paths, prices, technologies
from seamline.plans.study import Study

log = logging.getLogger(__name__)


def impute_prices(run: Run) -> DataFrame:
    """Predict the price of each simulation run, and write the test set error."""
    run.tables.check("sim_runs")
    predictions, errors = prices.impute_prices(run.tables["sim_runs"])
    log.info("price model: %s", run.write("test_error", errors).first())
    return predictions


def classify_technologies(run: Run) -> DataFrame:
    """Predict the technology of each simulation run, and write the test set accuracy."""
    run.tables.check("sim_runs", "powertrain_map", "passenger_map")
    predictions, accuracy = technologies.classify_technologies(
        run.tables["sim_runs"], Study(run.tables).crosswalk
    )
    log.info(
        "technology classifier: %s",
        run.write("test_accuracy", accuracy).where("technology IS NULL").first(),
    )
    return predictions


def cluster_price_paths(run: Run) -> DataFrame:
    """Group price paths into four clusters by shape, and write each cluster's mean path and size."""
    run.tables.check("outlook")
    clustered = price_paths.cluster_paths(
        price_paths.price_paths(Study(run.tables).outlook_means)
    )
    run.write("clusters", price_paths.summarize_clusters(clustered))
    return clustered
