"""Incrementally maintain a full release from the simulation and outlook streams.

Only the sources' yearly means can be updated incrementally, so they form the streaming state. Each batch upserts
the changed means and recomputes every output for the affected regions and technologies, because one late null can
invalidate an anchor and its entire series. Finally, it commits a *release* that contains the full assumptions table
and pins the matching version of each review table, so readers never see tables from different batches.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline import vocabulary as V
from seamline.functions.numeric import complete_mean
from seamline.jobs.formats import ASSUMPTIONS_CSV
from seamline.operators.joins import join_skewed, union_by_name
from seamline.operators.merges import upsert
from seamline.parallel import background, run_concurrently
from seamline.plans import assumptions, review
from seamline.plans.outlook import SCENARIO_KEYS, yearly_mean_exprs
from seamline.plans.simulation import CASE_KEYS
from seamline.plans.study import Study
from seamline.scratch import stage, temporary_tables
from seamline.sinks.csv import write_csv
from seamline.sinks.editions import (
    current_edition,
    new_edition,
    iter_committed_versions,
)
from seamline.sinks.keyed_table import KeyedTable
from seamline.streaming.feed import Feed

REPORTS = (
    "source_comparison_report",
    "baseline_trend_report",
    "factor_comparison_report",
)

# Recomputation keys: an output value depends only on rows with the same values in these columns.
_SCOPE = ["region", "technology"]
_MEAN_KEYS = [*dict.fromkeys([*CASE_KEYS, *SCENARIO_KEYS]), "year"]


def track_release(feed: Feed) -> DataFrame:
    """Keep the published assumptions and the three review tables up to date and mutually consistent.

    Returns one row per stored value. Use ``read_release`` to read the individual tables.
    """
    feed.tables.check(
        "powertrain_map", "passenger_map", "size_class_map", "assumptions"
    )
    means_df = _aggregate_source_means(feed.study("sim_runs", "outlook"))
    stored_means = feed.table("yearly_means", means_df.schema, _MEAN_KEYS)
    feed.consume(means_df, partial(_upsert_batch, feed, stored_means))
    if not any(iter_committed_versions(feed.spark, f"{feed.location}/release")):
        _upsert_batch(feed, stored_means, stored_means.read())
    return _stack_release_outputs(read_release(feed.spark, feed.location))


def read_release(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """Read the latest committed release: ``assumptions``, ``new_assumptions``, ``REPORTS`` and ``integrity_violations``.

    The CSV export is in the ``assumptions`` folder of the current edition of ``<location>/release``.
    """
    edition = current_edition(spark, f"{location}/release")
    versions = edition.note["versions"]
    tables = {
        name: KeyedTable.open(spark, f"{location}/{name}").read(version)
        for name, version in versions.items()
    }
    return {"assumptions": edition.read("assumptions.parquet"), **tables}


def _aggregate_source_means(study: Study) -> DataFrame:
    """Union both streams and compute yearly means in one aggregation. Simulation rows have a non-null ``progress``."""
    measures = list(V.MEASURES.values())
    unioned_df = union_by_name(
        study.runs.select(*CASE_KEYS, "year", *measures),
        study.figures.select(*SCENARIO_KEYS, "year", "metric", "variable", "raw_value"),
    )
    simulation_aggs = F.struct(
        F.count("*").alias("n_rows"),
        *(complete_mean(name).alias(name) for name in measures),
    )
    outlook_aggs = F.struct(*yearly_mean_exprs(F.lit(True), study.basis))
    return unioned_df.groupBy(*_MEAN_KEYS).agg(
        simulation_aggs.alias("simulated"), outlook_aggs.alias("projected")
    )


def _upsert_batch(feed: Feed, stored_means: KeyedTable, changed: DataFrame) -> None:
    """Apply one micro-batch and commit a release. Each write replaces all rows for a key, so replays are idempotent."""
    with temporary_tables():
        affected_keys_df = stage(
            stored_means.replace(changed).select(*_SCOPE).distinct()
        )
        means_df = stage(
            join_skewed(stored_means.read(), affected_keys_df, _SCOPE, "semi")
        )
        study = feed.study()
        study.simulation_means = means_df.where("progress IS NOT NULL").select(
            *CASE_KEYS, "year", "simulated.*"
        )
        study.outlook_means = means_df.where("progress IS NULL").select(
            *SCENARIO_KEYS, "year", "projected.*"
        )
        study.stage("aligned", "paired_cases", "classified_outlook")
        outputs = {
            "new_assumptions": study.new_assumptions,
            "source_comparison_report": review.source_comparison(study.aligned),
            "baseline_trend_report": review.baseline_trend(study.aligned, study.basis),
            "factor_comparison_report": study.factor_comparison,
            "integrity_violations": study.violations,
        }
        tables = {
            name: feed.table(name, df.schema, _SCOPE) for name, df in outputs.items()
        }
        run_concurrently(
            feed.spark,
            *(
                partial(tables[name].replace, df, keys=affected_keys_df)
                for name, df in outputs.items()
            ),
        )
        _commit_release(feed, study, tables)


def _commit_release(feed: Feed, study: Study, tables: dict[str, KeyedTable]) -> None:
    versions = {name: table.version() for name, table in tables.items()}
    release = new_edition(feed.spark, f"{feed.location}/release", versions=versions)
    with release as edition, background(feed.spark) as submit:
        existing_df = feed.tables["assumptions"]
        if study.basis.indexed:
            existing_df, missing_factor_df = assumptions.convert_to_basis_dollars(
                existing_df, study.basis
            )
            submit(
                partial(edition.write, "money_rows_without_factor", missing_factor_df)
            )
        merged_df = upsert(
            existing_df, tables["new_assumptions"].read(), V.ASSUMPTION_LABELS
        )
        assumptions_df = edition.write("assumptions.parquet", merged_df)
        order_cols = [F.asc_nulls_last(name) for name in ("row_id", *V.SERIES_KEYS)]
        write_csv(
            assumptions_df, edition.path("assumptions"), ASSUMPTIONS_CSV, order_cols
        )


def _stack_release_outputs(release: dict[str, DataFrame]) -> DataFrame:
    unpivoted_df = assumptions.unpivot_years(release["new_assumptions"]).where(
        "value IS NOT NULL"
    )
    outputs = {"assumptions_rollover": unpivoted_df} | {
        name: release[name] for name in REPORTS
    }
    unioned_df = union_by_name(
        *(df.withColumn("output_name", F.lit(name)) for name, df in outputs.items())
    )
    label_cols = ["region", "size_class", "subsector", "technology", "variable", "unit"]
    return unioned_df.select("output_name", *label_cols, "year", "source", "value")
