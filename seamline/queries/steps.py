"""Queries that each apply a single harmonization step to the input tables.

Use them to see what a single rule does to the data, or as worked examples of the operators.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline import vocabulary as V
from seamline.functions import labels, numeric, units
from seamline.jobs.deliveries import load_all
from seamline.operators import columns, joins, lookups, reshape, scenarios, series
from seamline.plans import (
    assumptions,
    baseline,
    controls,
    crosswalks,
    factors,
    outlook,
    review,
    simulation,
)
from seamline.plans.labels import unpivot_variables, with_light_trucks, with_other_costs
from seamline.plans.study import Study
from seamline.queries.trial import run_batch_job
from seamline.sources import layouts
from seamline.sources.tables import Tables

RUN_LABELS = ["run_id", "region", "year", "vehicle_class", "powertrain"]

# Maps regex patterns in outlook vehicle names to technologies; the first match takes precedence.
TECHNOLOGY_PATTERNS = {
    "Battery": "BEV",
    "Hydrogen": "FCEV",
    "Hybrid": "Hybrid Liquids",
    "Gasoline|Petrol": "Liquids",
    "Natural Gas": "NG",
}


def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Select the ID, model year, powertrain and price of each run."""
    aliases = {
        "run_id": "run_id",
        "year": "model_year",
        "powertrain": "powertrain",
        "msrp": "price",
    }
    return columns.select_columns(Tables(spark, folder)["sim_runs"], aliases)


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the assumptions table's year columns that revisions do not cover."""
    unrevised_columns = [
        name
        for name in assumptions.VALUE_COLUMNS
        if name not in assumptions.REVISED_VALUE_COLUMNS
    ]
    return columns.drop_columns(Tables(spark, folder)["assumptions"], unrevised_columns)


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Rename the size-class mapping's columns to follow the control table's naming."""
    renames = {"rev_mode": "model_mode", "rev_size_class": "subsector"}
    return columns.rename_columns(Tables(spark, folder)["size_class_map"], renames)


def lowercase_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Load vehicles and prices from the simulation exports, using the lowercased source headers as column names."""
    fields = [field._replace(name=field.header) for field in layouts.SIMULATION.fields]
    exports = run_batch_job(
        partial(load_all, layout=replace(layouts.SIMULATION, fields=fields)),
        spark,
        folder,
    )
    energy_columns = [
        field.header
        for field in layouts.SIMULATION.fields
        if field.name in ("mpgge", "wh_per_mile")
    ]
    return columns.lowercase_columns(columns.drop_columns(exports, energy_columns))


def derive_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's purchase cost in the model's dollar year and derive ``other_cost`` from it."""
    costs = Tables(spark, folder)["sim_runs"].select(
        "run_id", simulation.purchase_cost().alias("purchase_cost")
    )
    return costs.withColumn("other_cost", simulation.other_cost())


def constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Add the constant control-row columns to each region's distinct car subsectors."""
    cars = Tables(spark, folder)["size_class_map"].where(
        f"mode = '{V.MODE}' AND rev_size_class IS NOT NULL"
    )
    subsectors = cars.selectExpr("region", "rev_size_class AS subsector").distinct()
    return subsectors.withColumns(
        {"supplysector": F.lit(V.SUPPLY_SECTOR), "rule_number": F.lit(None).cast("int")}
    )


def filter_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Filter to baseline-case runs up to and including the anchor year."""
    case_filter = f"progress = '{baseline.BASE.progress}' AND performance = '{simulation.PERFORMANCE}'"
    return (
        Tables(spark, folder)["sim_runs"]
        .where(f"{case_filter} AND year <= {V.ANCHOR_YEAR}")
        .select(*RUN_LABELS)
    )


def filter_in_list(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the outlook to the model's vehicles and grid years."""
    outlook_df = Tables(spark, folder)["outlook"].drop("received_at")
    return outlook_df.where(
        F.col("vehicle_detail").isin(*V.OUTLOOK_TECHNOLOGIES)
    ).where(V.GRID.holds("year"))


def filter_not_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Filter out plug-in hybrid runs, keeping runs with a null powertrain."""
    runs = Tables(spark, folder)["sim_runs"].select(*RUN_LABELS)
    return runs.where(~labels.matches("powertrain", crosswalks.EXCLUDED_POWERTRAINS))


def filter_not_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Filter out outlook rows whose value is null or NaN."""
    return (
        Tables(spark, folder)["outlook"]
        .drop("received_at")
        .where(numeric.is_present("value"))
    )


def left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each run to every bridge technology mapped to its powertrain."""
    tables = Tables(spark, folder)
    bridge_map = tables["powertrain_map"].select("vehicle_detail", "bridge_tech")
    return joins.join_skewed(
        tables["sim_runs"].select(*RUN_LABELS),
        bridge_map,
        {"powertrain": "vehicle_detail"},
        "left",
    )


def left_join_suffixed(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each assumptions row to its latest revision, returning the old and new 2050 values."""
    tables = Tables(spark, folder)
    old_df = tables["assumptions"].select("row_id", *V.ASSUMPTION_LABELS, "y2050")
    new_df = assumptions.get_latest_revisions(tables["assumption_revisions"]).select(
        *V.ASSUMPTION_LABELS, "y2050"
    )
    return joins.join_skewed(
        old_df, new_df, V.ASSUMPTION_LABELS, "left", suffixes=("_old", "_new")
    )


def strict_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the deflator for each run up to the anchor year; fail if its year is missing or duplicated in the index."""
    tables = Tables(spark, folder)
    historical_runs = (
        tables["sim_runs"]
        .where(f"year <= {V.ANCHOR_YEAR}")
        .select("run_id", "region", "year", "msrp")
    )
    return lookups.strict_lookup(
        historical_runs, tables["price_index"], ["year"], ["deflator"]
    ).drop("status")


def inner_join(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join assumptions to the technology mapping, returning every matching energy carrier."""
    tables = Tables(spark, folder)
    matched = joins.join_skewed(
        tables["assumptions"], tables["technology_map"], assumptions.TECHNOLOGY_KEYS
    )
    return matched.select("row_id", "region", "category", "carrier")


def semi_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return the runs whose powertrain appears in the crosswalk."""
    study = Study.of(spark, folder)
    return joins.join_on(
        study.tables["sim_runs"].select(*RUN_LABELS),
        study.crosswalk,
        ["powertrain"],
        "semi",
    )


def anti_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return the assumptions rows with no matching revision."""
    tables = Tables(spark, folder)
    revised_keys = (
        tables["assumption_revisions"].select(*V.ASSUMPTION_LABELS).distinct()
    )
    return joins.join_skewed(
        tables["assumptions"], revised_keys, V.ASSUMPTION_LABELS, "anti"
    )


def group_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Average price and weight by region and peer group; a mean is null if any of its inputs is missing."""
    return reshape.compute_group_means(
        Tables(spark, folder)["sim_runs"],
        ["region", *V.PEER_KEYS],
        ["msrp", "curb_weight_kg"],
    )


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct vehicle class and powertrain pairs simulated in each region."""
    return (
        Tables(spark, folder)["sim_runs"]
        .select("region", "vehicle_class", "powertrain")
        .distinct()
    )


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Union the assumptions and their revisions by column name."""
    tables = Tables(spark, folder)
    return joins.union_by_name(
        tables["assumptions"], tables["assumption_revisions"].drop("issued_at")
    )


def if_else(spark: SparkSession, folder: str) -> DataFrame:
    """Label each assumptions row ``charged`` or ``tanked`` by fuel; a null fuel gives a null label."""
    refuelling = labels.if_else(F.col("fuel") == V.ELECTRICITY, "charged", "tanked")
    return Tables(spark, folder)["assumptions"].select(
        "row_id", "fuel", refuelling.alias("refuelling")
    )


def recode_values(spark: SparkSession, folder: str) -> DataFrame:
    """Map each run's vehicle class to the model's size class."""
    size_class = labels.recode("vehicle_class", V.SIZE_CLASSES)
    return Tables(spark, folder)["sim_runs"].select(
        "run_id", "vehicle_class", size_class.alias("size_class")
    )


def classify_by_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the technology of each region's outlook vehicles by pattern matching on their names."""
    vehicles = (
        Tables(spark, folder)["outlook"].select("region", "vehicle_detail").distinct()
    )
    return vehicles.withColumn(
        "technology", labels.classify("vehicle_detail", TECHNOLOGY_PATTERNS)
    )


def fuel_economy_to_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each run's fuel economy to MJ per vehicle-km."""
    intensity = units.fuel_economy_to_intensity("mpgge")
    return Tables(spark, folder)["sim_runs"].select(
        "run_id", "mpgge", intensity.alias("intensity")
    )


def electric_use_to_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each run's electricity use to MJ per vehicle-km."""
    intensity = units.electric_use_to_intensity("wh_per_mile")
    return Tables(spark, folder)["sim_runs"].select(
        "run_id", "wh_per_mile", intensity.alias("intensity")
    )


def energy_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each study run's fuel, both energy measures, and the intensity derived from the measure for that fuel."""
    return Study.of(spark, folder).runs.select(
        "run_id", "technology", "fuel", "mpgge", "wh_per_mile", "intensity"
    )


def rounded_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ratio of each assumption's 2050 value to its 2025 value, rounded to three decimals."""
    assumptions_df = Tables(spark, folder)["assumptions"].select(
        "row_id", "y2025", "y2050"
    )
    return scenarios.with_rounded_ratios(assumptions_df, "y2025", {"growth": "y2050"})


def cast_year(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each control value as a year (null if invalid) and cast it back to a string."""
    values = Tables(spark, folder)["scenario_controls"].select("row_id", "value")
    return values.withColumn("year", units.text_to_year("value")).withColumn(
        "year_text", units.year_to_text("year")
    )


def interpolate_short_series(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate each simulated configuration's prices onto the grid; all null if fewer than two years have a price."""
    keys = ["region", "vehicle_class", "powertrain", "progress", "performance"]
    return series.interpolate(
        Tables(spark, folder)["sim_runs"], keys, "year", "msrp", V.GRID, hold_ends=True
    )


def clone_category(spark: SparkSession, folder: str) -> DataFrame:
    """Map runs to size classes and duplicate the large-car rows as light trucks."""
    return with_light_trucks(recode_values(spark, folder))


def derive_share_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Add other-cost rows to the outlook series, computed as a share of the purchase cost."""
    series_df = with_other_costs(
        unpivot_variables(Study.of(spark, folder).outlook_means), ["value"]
    )
    return series_df.select(*outlook.SCENARIO_KEYS, "variable", "year", "value")


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the simulation's High case with the outlook's Advanced scenario wherever the outlook has a value."""
    return review.source_comparison(
        Study(Tables(spark, folder), baseline.ADVANCED).aligned
    )


def scenario_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the outlook's scenario factors per size class, before the roll-up to subsectors."""
    keys = [*V.SERIES_KEYS, "year"]
    means = unpivot_variables(Study.of(spark, folder).outlook_means)
    pivoted = scenarios.pivot_scenario_means(means, keys, ["value"], V.SCENARIO_COLUMNS)
    ratio_columns = {
        name: f"{scenario}_value" for name, scenario in factors.OUTLOOK_RATIOS.items()
    }
    return scenarios.with_rounded_ratios(pivoted, "mid_value", ratio_columns).select(
        *keys, *ratio_columns
    )


def append_control_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the control table with the scenario factors appended; nothing is written."""
    study = Study.of(spark, folder)
    return controls.append_factors(
        study.tables["scenario_controls"], study.outlook_factors
    )
