"""Streaming jobs for the simulation feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.functions.labels import case_when
from seamline.plans import simulation
from seamline.plans.labels import with_light_trucks
from seamline.streaming.feed import Feed

REQUIRED_LABELS = ["year", "vehicle_class", "powertrain", "progress", "performance"]
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def ingest_runs(feed: Feed) -> DataFrame:
    """Deduplicate runs and append them to ``destination=stored``, or ``destination=quarantined`` if a label is null.

    Previously seen run IDs are kept in streaming state, so deduplication costs one lookup per row however
    late a duplicate arrives, and no batch reads the output table.
    """
    missing_field = case_when((F.isnull(name), name) for name in REQUIRED_LABELS)
    validated_df = (
        feed.stream("sim_runs")
        .dropDuplicates(["run_id"])
        .withColumn("missing_field", missing_field)
    )
    routed_df = validated_df.selectExpr(
        "*", "if(missing_field IS NULL, 'stored', 'quarantined') AS destination"
    )
    return feed.append("runs", routed_df, folder_by="destination")


def track_simulation_means(feed: Feed) -> DataFrame:
    """Incrementally update the simulation's yearly mean cost and intensity."""
    keys = [*simulation.CASE_KEYS, "year"]
    means_df = with_light_trucks(feed.study("sim_runs").simulation_means)
    means_df = means_df.select(
        *keys,
        "n_rows",
        "purchase_cost",
        simulation.other_cost().alias("other_cost"),
        "intensity",
    )
    return feed.maintain("simulation_means", means_df, keys)


def monitor_deliveries(feed: Feed) -> DataFrame:
    """Maintain total, late and unpriced row counts per region and UTC run date."""
    # Use integer epoch microseconds so the date is independent of the session time zone.
    run_day = f"date_from_unix_date(int({_floor_divide('unix_micros(run_at)', MICROS_PER_DAY)})) AS run_day"
    delay = "unix_micros(received_at) - unix_micros(run_at) AS delay"
    agg_exprs = [
        "count(*) AS n_rows",
        f"count_if(delay > {MICROS_PER_DAY}) AS n_late",
        "count_if(msrp IS NULL OR isnan(msrp)) AS n_unpriced",
        f"max({_floor_divide('delay', MICROS_PER_SECOND)}) AS max_delay_seconds",
    ]
    keys = ["region", "run_day"]
    daily_groups = (
        feed.stream("sim_runs")
        .selectExpr("region", "msrp", run_day, delay)
        .groupBy(*keys)
    )
    return feed.maintain(
        "daily_deliveries", daily_groups.agg(*map(F.expr, agg_exprs)), keys
    )


def _floor_divide(dividend: str, divisor: int) -> str:
    return f"({dividend} - pmod({dividend}, {divisor})) DIV {divisor}"
