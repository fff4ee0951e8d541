"""Classify a run's technology from its physical attributes when the powertrain name does not identify it.

Numeric features are discretized into narrow bins, and the tree is fitted to the distinct bin
combinations, weighted by run count. Every training run contributes, but the size of the training
set stays bounded as the data grows.
"""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.functions.names import literals
from seamline.models.holdout import split
from seamline.operators.joins import broadcast_if_small, join_on
from seamline.plans.simulation import CASES
from seamline.scratch import stage, stage_with_metrics

# Relative (log-scale) bin width for each numeric feature.
BIN_WIDTHS = {"mpgge": 0.03, "curb_weight_kg": 0.04, "wh_per_mile": 0.5, "msrp": 0.2}
# Categories are ordered so that threshold splits are meaningful, e.g. vehicle classes from light to heavy.
CATEGORIES = {
    "vehicle_class": ["Compact", "Midsize", "Small SUV", "Midsize SUV", "Pickup"],
    "progress": CASES,
    "performance": ["Base", "Premium"],
}
FEATURES = ["year", *BIN_WIDTHS, *CATEGORIES]


def classify_technologies(
    runs: DataFrame, crosswalk: DataFrame, max_depth: int = 12
) -> tuple[DataFrame, DataFrame]:
    """Return ``split``, actual and predicted technology and ``confidence`` per distinct run, and the test accuracy.

    A run is labelled if the crosswalk maps its powertrain to exactly one technology. A decision tree is
    fitted to the training runs; ``confidence`` is the predicted class's probability at the run's leaf.
    """
    unique_technology = F.expr(
        "if(min(technology) = max(technology), min(technology), NULL) AS technology"
    )
    labels = broadcast_if_small(crosswalk.groupBy("powertrain").agg(unique_technology))
    distinct_runs = (
        join_on(runs, labels, ["powertrain"], "left")
        .selectExpr("run_id", "technology", *_feature_exprs())
        .distinct()
    )
    examples, metrics = stage_with_metrics(
        distinct_runs.withColumn(
            "split", split(F.isnotnull("technology"), "unlabelled")
        ),
        technologies="sort_array(collect_set(if(split = 'train', technology, NULL)))",
    )
    predictions = _fit_predict(examples, list(metrics["technologies"]), max_depth)
    predictions = predictions.select(
        "run_id", "split", "technology", "predicted_technology", "confidence"
    )
    return predictions, _compute_accuracy(predictions.where("split = 'test'"))


def _feature_exprs() -> list[str]:
    """Build SQL to encode each feature as an integer. Missing and out-of-range values get -1, below all valid ones."""
    bin_exprs = [
        f"if({name} >= 0 AND {name} < double('inf'), int(log1p({name}) / {width}D), -1) AS {name}"
        for name, width in BIN_WIDTHS.items()
    ]
    ordinal_exprs = [
        f"int(coalesce(array_position(array({literals(categories)}), {name}), -1)) AS {name}"
        for name, categories in CATEGORIES.items()
    ]
    return ["coalesce(year, -1) AS year", *bin_exprs, *ordinal_exprs]


def _fit_predict(examples: DataFrame, known: list[str], max_depth: int) -> DataFrame:
    """Fit a tree to the training split and score all examples. Predictions are null if there is no training data."""
    if not known:
        return examples.selectExpr(
            "*", "string(NULL) AS predicted_technology", "0D AS confidence"
        )
    technologies = F.lit(known)
    features = array_to_vector(F.array(*FEATURES))
    label = F.array_position(technologies, F.col("technology")) - 1
    train_df = stage(
        examples.where("split = 'train'")
        .groupBy(*FEATURES, label.alias("label"))
        .count()
    )
    tree = DecisionTreeClassifier(
        maxDepth=max_depth,
        maxBins=128,
        minInstancesPerNode=3,
        weightCol="count",
        seed=0,
    )
    model = tree.fit(train_df.withColumn("features", features))
    return model.transform(examples.withColumn("features", features)).withColumns(
        {
            "predicted_technology": F.get(
                technologies, F.col("prediction").cast("int")
            ),
            "confidence": F.array_max(vector_to_array("probability")),
        }
    )


def _compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute accuracy per actual technology, plus an overall row in which ``technology`` is null."""
    scored = predictions.selectExpr(
        "technology", "int(technology = predicted_technology) AS is_right"
    )
    return scored.rollup("technology").agg(
        F.expr("count(*) AS n_test_runs"), F.expr("avg(is_right) AS accuracy")
    )
