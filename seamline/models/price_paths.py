"""Cluster the outlook's price paths with k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline import vocabulary as V
from seamline.functions.numeric import is_positive_finite
from seamline.operators.reshape import pivot_wider
from seamline.parallel import run_concurrently
from seamline.plans.baseline import BASE
from seamline.scratch import stage_with_metrics

PATH_YEARS = [2030, 2040, 2050]
INDEX_COLUMNS = [f"index_{year}" for year in PATH_YEARS]
N_STARTS = 3


def price_paths(outlook_means: DataFrame) -> DataFrame:
    """Index each vehicle's middle-scenario prices to its anchor-year price, dropping incomplete paths."""
    prices = outlook_means.where(
        (F.col("scenario") == BASE.scenario) & is_positive_finite("purchase_cost")
    )
    price_columns = {year: f"price_{year}" for year in (V.ANCHOR_YEAR, *PATH_YEARS)}
    index_exprs = [
        f"price_{year} / price_{V.ANCHOR_YEAR} AS {name}"
        for year, name in zip(PATH_YEARS, INDEX_COLUMNS)
    ]
    pivoted = pivot_wider(
        prices, V.VEHICLE_KEYS, "year", "purchase_cost", price_columns
    )
    return pivoted.selectExpr(*V.VEHICLE_KEYS, *index_exprs).dropna(
        subset=INDEX_COLUMNS
    )


def cluster_paths(paths: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Add ``cluster_no`` using k-means. No cluster is empty unless there are too few distinct paths."""
    # The sketch is exact at low cardinality, which is the only case that matters here.
    n_distinct_sql = (
        f"theta_sketch_estimate(theta_sketch_agg(xxhash64({', '.join(INDEX_COLUMNS)})))"
    )
    paths, metrics = stage_with_metrics(paths, n_distinct=n_distinct_sql)
    n_clusters = min(n_clusters, metrics["n_distinct"])
    if n_clusters < 2:
        return paths.withColumn("cluster_no", F.lit(0))
    points = paths.withColumn("features", array_to_vector(F.array(*INDEX_COLUMNS)))
    model = _fit_best_kmeans(points, n_clusters)
    if not all(model.summary.clusterSizes):
        # Duplicates can leave the default initialization with too few centroids. Sampling distinct paths avoids this.
        model = _fit_best_kmeans(
            points.groupBy("features").count(),
            n_clusters,
            initMode="random",
            weightCol="count",
        )
    return model.transform(points).drop("features")


def _fit_best_kmeans(points: DataFrame, n_clusters: int, **options) -> KMeansModel:
    """Fit with several seeds to avoid poor local optima, and select by fewest empty clusters, then lowest cost."""
    estimators = [
        KMeans(
            k=n_clusters, maxIter=100, predictionCol="cluster_no", seed=seed, **options
        )
        for seed in range(N_STARTS)
    ]
    models = run_concurrently(
        points.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators),
    )
    return min(
        models,
        key=lambda model: (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
        ),
    )


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and mean path."""
    mean_exprs = [F.avg(name).alias(name) for name in INDEX_COLUMNS]
    return clustered.groupBy("cluster_no").agg(
        F.expr("count(*) AS n_paths"), *mean_exprs
    )
