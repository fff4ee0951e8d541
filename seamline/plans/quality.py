"""Data quality checks on the inputs, and the impact of input issues on the harmonization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline import vocabulary as V
from seamline.functions.labels import case_when, is_one_of
from seamline.functions.numeric import (
    complete_mean,
    is_finite,
    is_positive_finite,
    nan_to_null,
)
from seamline.functions.units import fuel_economy_to_intensity
from seamline.operators.crosswalk import suggest_labels
from seamline.operators.joins import (
    broadcast_if_small,
    join_on,
    join_skewed,
    union_by_name,
)
from seamline.operators.medians import compute_exact_medians
from seamline.operators.reshape import pivot_longer
from seamline.operators.series import (
    fill_series,
    linear_interpolation_sql,
    average_to_points,
    series_window_sql,
    aggregate_to_points,
)
from seamline.plans.outlook import SCENARIO_KEYS
from seamline.plans.simulation import CASE_KEYS, CASES, PERFORMANCE, stage_peer_prices
from seamline.scratch import stage

MAX_TYPO_DISTANCE = 2
OUTLIER_FACTOR = 3


def integrity_violations(
    unanchored: DataFrame, unusable_high: DataFrame, unclassified: DataFrame
) -> DataFrame:
    """Summarize rows rejected by the baseline and both factor plans, with one row per violated rule and series."""
    high_rules = "if(lacks_low_value, 'no_low_value', NULL), if(subsector_status = 'ok', NULL, 'simulation_class')"
    failing_rows = union_by_name(
        unanchored.selectExpr("'no_anchor' AS rule_name", *V.SERIES_KEYS, "year"),
        unusable_high.selectExpr(
            f"explode(array_compact(array({high_rules}))) AS rule_name",
            *V.SERIES_KEYS,
            "year",
        ),
        unclassified.selectExpr("'outlook_class' AS rule_name", *V.SERIES_KEYS, "year"),
    )
    grouped = failing_rows.groupBy("rule_name", *V.SERIES_KEYS)
    return grouped.agg(F.expr("count(*) AS n_rows"), F.expr("min(year) AS first_year"))


def count_rows_by_outcome(runs: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Count, per region, the simulation rows rejected by each filter and those that pass all filters."""
    known_powertrains = broadcast_if_small(
        crosswalk.selectExpr("powertrain", "true AS listed").distinct()
    )
    outcome = case_when(
        [
            (~is_one_of("progress", CASES), "other_progress"),
            (~is_one_of("performance", [PERFORMANCE]), "other_performance"),
            (F.isnull("listed"), "unlisted_powertrain"),
            (F.isnull("year"), "no_year"),
            (~is_one_of("vehicle_class", V.SIZE_CLASSES), "unmapped_class"),
        ]
    ).otherwise("mapped")
    return (
        join_on(runs, known_powertrains, ["powertrain"], "left")
        .groupBy("region", outcome.alias("outcome"))
        .agg(F.expr("count(*) AS n_rows"), F.expr("count(DISTINCT run_id) AS n_runs"))
        .selectExpr("*", "n_rows / sum(n_rows) OVER (PARTITION BY region) AS share")
    )


def unmapped_labels(
    runs: DataFrame, outlook: DataFrame, powertrain_map: DataFrame
) -> DataFrame:
    """Return unmapped labels with their row and region counts, and suggested corrections for likely typos."""

    def unpivot_labels(
        df: DataFrame, columns_by_field: dict[str, str], *extra_columns: str
    ) -> DataFrame:
        unpivoted = pivot_longer(
            df,
            "field_name",
            list(columns_by_field),
            label=list(columns_by_field.values()),
        )
        return unpivoted.where("label IS NOT NULL").select(
            "field_name", "label", *extra_columns
        )

    class_labels = runs.sparkSession.range(1, numPartitions=1).select(
        F.lit("vehicle_class").alias("field_name"),
        F.explode(F.lit(list(V.SIZE_CLASSES))).alias("label"),
    )
    mapped_labels = unpivot_labels(
        powertrain_map,
        {"powertrain": "vehicle_detail", "vehicle_detail": "vehicle_detail_display"},
    )
    known_labels = broadcast_if_small(mapped_labels.unionByName(class_labels))
    observed_labels = union_by_name(
        unpivot_labels(
            runs,
            {"powertrain": "powertrain", "vehicle_class": "vehicle_class"},
            "region",
        ),
        unpivot_labels(outlook, {"vehicle_detail": "vehicle_detail"}, "region"),
    )
    unknown_labels = (
        join_on(observed_labels, known_labels, ["field_name", "label"], "anti")
        .groupBy("field_name", "label")
        .agg(
            F.expr("count(*) AS n_rows"), F.expr("count(DISTINCT region) AS n_regions")
        )
    )
    return suggest_labels(
        unknown_labels, known_labels, ["field_name"], MAX_TYPO_DISTANCE
    )


def measure_missing_value_impact(translated_runs: DataFrame) -> DataFrame:
    """Report yearly means nulled by missing values, with the mean of the non-null values and the imputed value."""
    measures = list(V.MEASURES.values())
    agg_exprs = [F.expr("count(*) AS n_rows")]
    for name in measures:
        agg_exprs += [
            F.expr(f"count_if({name} IS NULL) AS n_missing_{name}"),
            nan_to_null(F.avg(name)).alias(f"mean_present_{name}"),
            complete_mean(name).alias(f"filled_value_{name}"),
        ]
    output_columns = {
        prefix: [f"{prefix}_{name}" for name in measures]
        for prefix in ("n_missing", "mean_present", "filled_value")
    }
    means = translated_runs.groupBy(*CASE_KEYS, "year").agg(*agg_exprs)
    filled = fill_series(
        means, CASE_KEYS, "year", output_columns["filled_value"], hold_ends=True
    )
    impacts = pivot_longer(
        filled, "variable", list(V.MEASURES), **output_columns
    ).where("n_missing > 0")
    return impacts.select(*CASE_KEYS, "variable", "year", "n_rows", *output_columns)


def find_run_outliers(runs: DataFrame) -> DataFrame:
    """Find runs priced above three times, or below a third of, their peer group's median across all regions."""
    priced_runs = runs.where(is_finite("msrp"))
    medians = stage(
        compute_exact_medians(
            stage_peer_prices(priced_runs), V.PEER_KEYS, "msrp"
        ).where("median > 0")
    )
    direction = f"""CASE
        WHEN msrp > {OUTLIER_FACTOR} * median THEN 'high'
        WHEN {OUTLIER_FACTOR} * msrp < median THEN 'low'
    END AS direction"""
    return (
        join_skewed(priced_runs, medians, V.PEER_KEYS)
        .selectExpr(
            "run_id",
            "region",
            "msrp",
            "median AS peer_median",
            "n_values AS n_peers",
            direction,
        )
        .where("direction IS NOT NULL")
        .distinct()
    )


def series_gaps(outlook: DataFrame) -> DataFrame:
    """Return the year range, largest gap and number of conflicting years for each raw outlook series."""
    keys = V.RAW_OUTLOOK_KEYS
    value = nan_to_null("value")
    points = aggregate_to_points(
        outlook,
        keys,
        "year",
        n_rows=(F.sum, F.lit(1)),
        low=(F.min, value),
        high=(F.max, value),
    )
    flagged_points = points.selectExpr(
        "*",
        "if(low IS NULL, NULL, year) AS known_year",
        "year IS NOT NULL AND low != high AS conflicting",
    )
    gap = f"known_year - lag(known_year) {series_window_sql(keys, 'known_year')} AS gap"
    agg_exprs = [
        "sum(n_rows) AS n_rows",
        "int(count(known_year)) AS n_known_years",
        "min(known_year) AS first_year",
        "max(known_year) AS last_year",
        "max(gap) AS widest_gap",
        "int(count_if(conflicting)) AS n_conflict_years",
        "count(known_year) < 2 AS too_short",
    ]
    return (
        flagged_points.selectExpr("*", gap).groupBy(*keys).agg(*map(F.expr, agg_exprs))
    )


def find_reissued_figures(outlook: DataFrame) -> DataFrame:
    """Find outlook figures reissued with conflicting values, which the harmonization averages.

    ``used_value`` is that mean. ``latest_value`` is the most recently received value, with timestamp
    ties broken by the highest value. A missing value is treated as different from any number.
    """
    value_or_nan = "nvl(value, double('nan'))"
    agg_exprs = [
        "count(*) AS n_issues",
        "min(received_at) AS first_received_at",
        "max(received_at) AS last_received_at",
        "max(struct(received_at, value)).value AS latest_value",
        f"min({value_or_nan}) != max({value_or_nan}) AS changed",
    ]
    figures = outlook.where("year IS NOT NULL").withColumn(
        "value", nan_to_null("value")
    )
    grouped = figures.groupBy(*V.RAW_OUTLOOK_KEYS, "year")
    aggregated = grouped.agg(
        *map(F.expr, agg_exprs), complete_mean("value").alias("used_value")
    )
    return aggregated.where("changed").drop("changed")


def interpolation_errors(outlook: DataFrame) -> DataFrame:
    """Summarize the relative error of linearly interpolating each interior outlook point from its two neighbours."""
    keys = V.RAW_OUTLOOK_KEYS
    points = average_to_points(
        outlook.where(is_positive_finite("value")), keys, "year", "value"
    )
    window_sql = series_window_sql(keys, "year")
    neighbour_exprs = [
        f"{window_fn}({name}) {window_sql}"
        for window_fn in ("lag", "lead")
        for name in ("year", "value")
    ]
    return (
        points.selectExpr(
            "*",
            f"abs({linear_interpolation_sql('year', *neighbour_exprs)} - value) / value AS error",
        )
        .where("error IS NOT NULL")
        .groupBy("metric", "scenario", "year")
        .agg(
            F.expr("count(*) AS n_points"),
            F.expr("avg(error) AS mean_error"),
            F.expr("max(error) AS max_error"),
        )
    )


def measure_averaging_order_gap(translated_figures: DataFrame) -> DataFrame:
    """Measure how much higher outlook intensities would be if units were converted before averaging."""
    fuel_economies = translated_figures.where(F.col("variable") == V.INTENSITY)
    aggregated = fuel_economies.groupBy(*SCENARIO_KEYS, "year").agg(
        F.expr("count(*) AS n_rows"),
        F.count_if(is_positive_finite("raw_value")).alias("n_usable"),
        fuel_economy_to_intensity(F.avg("raw_value")).alias("average_first"),
        F.avg(fuel_economy_to_intensity("raw_value")).alias("convert_first"),
    )
    comparable = aggregated.where("n_rows > 1 AND n_usable = n_rows").drop("n_usable")
    return comparable.withColumn(
        "gap", F.expr("greatest(try_divide(convert_first, average_first), 1D)")
    )
