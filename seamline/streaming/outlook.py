"""Streaming jobs for the outlook feed."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline import vocabulary as V
from seamline.operators.joins import join_skewed, union_by_name
from seamline.operators.merges import filter_newer_records
from seamline.parallel import run_concurrently
from seamline.plans import factors
from seamline.plans.baseline import BASE
from seamline.plans.labels import unpivot_variables, with_subsector
from seamline.plans.outlook import yearly_mean_exprs
from seamline.scratch import staged_for_block
from seamline.sources.deliveries import CsvFileSet
from seamline.sources.layouts import OUTLOOK
from seamline.sources.records import (
    parse_files,
    build_record_schema,
    select_valid_records,
    build_reject_schema,
    select_rejected_records,
)
from seamline.streaming.feed import Feed


def track_outlook_factors(feed: Feed) -> DataFrame:
    """Incrementally update the scenario factors as outlook data arrives.

    A factor is a mean of means, and only the first aggregation can be updated incrementally. The state
    therefore has one row per region, technology and year, holding the means for every scenario and size
    class. Each updated row is enough to recompute its factors, so no batch reads the output table.
    """
    feed.tables.check("size_class_map")
    study = feed.study("outlook")
    size_classes = [*dict.fromkeys(V.SIZE_CLASSES.values()), None]
    mean_structs = []
    for scenario, size_class in product(V.SCENARIO_COLUMNS, size_classes):
        label_cols = F.lit(scenario).alias("scenario"), F.lit(size_class).cast(
            "string"
        ).alias("size_class")
        in_group = (F.col("scenario") == scenario) & F.col("size_class").eqNullSafe(
            size_class
        )
        mean_structs.append(
            F.struct(*label_cols, *yearly_mean_exprs(in_group, study.basis))
        )
    outlook_df = study.figures.where(F.col("scenario").isin(*V.SCENARIO_COLUMNS))
    nested_means_df = outlook_df.groupBy("region", "technology", "year").agg(
        F.array(*mean_structs).alias("cells")
    )

    def compute_factors(updates_df: DataFrame) -> DataFrame:
        means_df = (
            updates_df.selectExpr("*", "inline(cells)")
            .drop("cells")
            .where("n_prices + n_economies > 0")
        )
        return factors.outlook_factors(
            with_subsector(means_df, feed.tables["size_class_map"])
        )

    factors_table = feed.table(
        "outlook_factors", compute_factors(nested_means_df).schema, factors.FACTOR_KEYS
    )
    feed.consume(
        nested_means_df,
        lambda updates_df: factors_table.replace(compute_factors(updates_df)),
    )
    return factors_table.read()


def track_anchor_readiness(feed: Feed) -> DataFrame:
    """Record when each series first has an anchor-year value from each source, and from both.

    The two streams are unioned and aggregated together. A stream-stream join would have to keep
    every row in state and could not report series present in only one source.
    """
    study = feed.study("sim_runs", "outlook")
    is_anchor_year = f"year = {study.basis.anchor}"
    simulation_df = unpivot_variables(
        study.runs.where(f"progress = '{BASE.progress}' AND {is_anchor_year}")
    )
    outlook_df = study.figures.where(
        f"scenario = '{BASE.scenario}' AND {is_anchor_year}"
    )
    arrivals_df = union_by_name(
        simulation_df.where("value IS NOT NULL").selectExpr(
            *V.SERIES_KEYS, "received_at AS simulation_at"
        ),
        outlook_df.where("raw_value IS NOT NULL").selectExpr(
            *V.SERIES_KEYS, "received_at AS outlook_at"
        ),
    )
    ready_at = "if(simulation_at IS NULL OR outlook_at IS NULL, NULL, greatest(simulation_at, outlook_at)) AS ready_at"
    first_arrival_exprs = [
        F.min(name).alias(name) for name in ("simulation_at", "outlook_at")
    ]
    readiness_df = (
        arrivals_df.groupBy(*V.SERIES_KEYS)
        .agg(*first_arrival_exprs)
        .selectExpr("*", ready_at)
    )
    return feed.maintain("anchor_readiness", readiness_df, V.SERIES_KEYS)


def ingest_outlook_files(feed: Feed) -> DataFrame:
    """Store the valid records from each region's latest outlook file and quarantine rejects from all files.

    The ``current_files`` table is written last. If a batch fails before that write, its files still
    count as new on replay and the same records are written again.
    """
    files_df = feed.stream("csv_files").where(F.col("kind") == OUTLOOK.kind)
    order_cols = ["received_at", "file_id"]
    current_files_table = feed.table(
        "current_files", files_df.select("region", *order_cols).schema, ["region"]
    )
    outlook_table = feed.table("outlook", build_record_schema(OUTLOOK), ["region"])
    quarantine_table = feed.table("quarantine", build_reject_schema(), ["file_id"])

    def process_batch(batch_df: DataFrame) -> None:
        deliveries = CsvFileSet.from_table(batch_df)
        newer_df = filter_newer_records(
            deliveries.files, current_files_table.read(), ["region"], order_cols
        )
        with staged_for_block(parse_files(deliveries, [OUTLOOK])) as parsed_df:
            valid_df = join_skewed(
                select_valid_records(parsed_df, OUTLOOK), newer_df, ["file_id"], "semi"
            )
            run_concurrently(
                feed.spark,
                lambda: quarantine_table.replace(select_rejected_records(parsed_df)),
                lambda: outlook_table.replace(valid_df, keys=newer_df),
            )
        current_files_table.replace(newer_df)

    feed.consume(files_df, process_batch)
    return outlook_table.read()
