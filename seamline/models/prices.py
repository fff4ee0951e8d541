"""Predict a run's price from its configuration.

A price is modelled as the median price times one factor for each key group in ``EFFECT_KEYS``.
Each log factor is the regularized mean of the log residuals left by the previous factors. The model
is a set of lookup tables, fitted by aggregation and applied by join. It needs no label indexing, so
it supports any number of regions, and an unseen label gets a factor of 1.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.functions.numeric import is_positive_finite
from seamline.models.holdout import split
from seamline.operators.joins import join_skewed
from seamline.scratch import stage, stage_with_metrics

EFFECT_KEYS = {
    "powertrain_effect": ["powertrain", "year", "progress"],
    "class_effect": ["vehicle_class", "performance"],
    "region_effect": ["region"],
}

# Training prices beyond this factor above or below the median are excluded as unit errors (cents or thousands).
UNIT_ERROR_FACTOR = 10
# Pseudo-count of zero-effect runs added to each group, which shrinks the effects of sparse groups.
PRIOR_RUNS = 1


@dataclass(frozen=True)
class PriceModel:
    """Multiplicative model holding the median training price and a table of log factors per ``EFFECT_KEYS`` entry."""

    median_price: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, train_df: DataFrame, median_price: float) -> PriceModel:
        min_price = median_price / UNIT_ERROR_FACTOR
        max_price = median_price * UNIT_ERROR_FACTOR
        valid_runs = train_df.where(F.col("msrp").between(min_price, max_price))
        model = cls(median_price, {})
        for name, keys in EFFECT_KEYS.items():
            effect = F.expr(
                f"sum(ln(msrp / predicted_msrp)) / (count(*) + {PRIOR_RUNS}) AS {name}"
            )
            model.effects[name] = stage(
                model.predict(valid_runs).groupBy(*keys).agg(effect)
            )
        return model

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add ``predicted_msrp``, which is finite and positive for any combination of labels."""
        for name, effect_table in self.effects.items():
            runs = join_skewed(runs, effect_table, EFFECT_KEYS[name], "left")
        log_terms = [
            f"{math.log(self.median_price)}D",
            *(f"coalesce({name}, 0)" for name in self.effects),
        ]
        return runs.withColumn(
            "predicted_msrp", F.expr(f"exp({' + '.join(log_terms)})")
        ).drop(*self.effects)


def impute_prices(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``split``, ``msrp`` and ``predicted_msrp`` per distinct run, and a single row of test error metrics.

    ``predicted_msrp`` is null if there are no training runs.
    """
    feature_columns = [key for keys in EFFECT_KEYS.values() for key in keys]
    distinct_runs = runs.select("run_id", *feature_columns, "msrp").distinct()
    examples, metrics = stage_with_metrics(
        distinct_runs.withColumn("split", split(is_positive_finite("msrp"), "missing")),
        median_price="approx_percentile(if(split = 'train', msrp, NULL), 0.5, 1000)",
    )
    model = PriceModel.fit(
        examples.where("split = 'train'"), metrics["median_price"] or 1.0
    )
    predictions = model.predict(examples).select(
        "run_id", "split", "msrp", "predicted_msrp"
    )
    if metrics["median_price"] is None:
        predictions = predictions.withColumn(
            "predicted_msrp", F.lit(None).cast("double")
        )
    test_errors = predictions.where("split = 'test'").selectExpr(
        "count(*) AS n_test_runs",
        "approx_percentile(abs(predicted_msrp - msrp) / msrp, 0.5) AS median_relative_error",
        f"approx_percentile(abs({model.median_price}D - msrp) / msrp, 0.5) AS median_relative_error_without_model",
    )
    return predictions, test_errors
