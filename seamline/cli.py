"""Harmonize vehicle cost and energy projections into an energy model's input tables."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone
from functools import wraps

from pyspark.sql import SparkSession

from seamline.errors import IntegrityError, SchemaError
from seamline.folders import Folder
from seamline.jobs import (
    assumptions,
    baseline,
    controls,
    deliveries,
    factors,
    models,
    release,
    release_checks,
    runs,
)
from seamline.jobs.cleaning import clean_sources
from seamline.jobs.refresh import refresh_baseline
from seamline.jobs.run import CUT_OFF, Job, execute
from seamline.plans.arrivals import SOURCES
from seamline.plans.basis import STANDARD, Basis
from seamline.queries import estimates, files, harmonization, review, steps, tables
from seamline.session import create_session
from seamline.sinks.editions import current_edition, new_edition
from seamline.sources.csv import read_mappings
from seamline.sources.tables import Tables
from seamline.streaming import outlook as outlook_streams
from seamline.streaming import revisions as revision_streams
from seamline.streaming import runs as run_streams
from seamline.streaming.feed import Feed
from seamline.streaming.release import track_release

GLOB_CHARACTERS = "*?[]{}"


def _with_output_write(name: str, job: Job) -> Job:
    """Wrap a job so that the DataFrame it returns is also written as ``name``."""
    return wraps(job)(lambda run: run.write(name, job(run)))


JOBS = {
    "release": release.publish_release,
    "update-assumptions": assumptions.update_assumptions,
    "update-assumptions-from-files": assumptions.update_assumptions_from_files,
    "update-controls": controls.update_controls,
    "update-controls-from-files": controls.update_controls_from_files,
    "region-control-files": controls.publish_region_controls,
    "model-series": assumptions.derive_model_series,
    "check-release": release_checks.check_release,
    "compare-releases": release_checks.compare_releases,
    "refresh-controls": controls.refresh_controls,
    "splice": _with_output_write("harmonized_baseline", baseline.splice_sources),
    "splice-advanced-case": _with_output_write(
        "advanced_case", baseline.splice_advanced_case
    ),
    "outlook-factors": _with_output_write(
        "outlook_factors", factors.derive_outlook_factors
    ),
    "simulation-factors": _with_output_write(
        "simulation_factors", factors.derive_simulation_factors
    ),
    "compare-sources": baseline.report_source_comparison,
    "compare-factors": factors.report_factor_comparison,
    "baseline-trend": baseline.report_baseline_trend,
    "clean-sources": clean_sources,
    "validate-deliveries": deliveries.validate_deliveries,
    "load-deliveries": deliveries.load_deliveries,
    "take-in-deliveries": deliveries.take_in_deliveries,
    "export-assumptions": assumptions.export_assumptions,
    "export-controls": controls.export_controls,
    "merge-revisions": assumptions.merge_revisions,
    "revision-history": assumptions.record_revision_history,
    "splice-revisions": _with_output_write(
        "spliced_assumptions", assumptions.splice_revisions
    ),
    "roll-up-classes": _with_output_write(
        "coarse_assumptions", assumptions.roll_up_classes
    ),
    "name-technologies": _with_output_write(
        "model_names", assumptions.name_technologies
    ),
    "spread-scenarios": _with_output_write("scenarios", factors.spread_scenarios),
    "sort-runs": runs.sort_runs,
    "impute-prices": _with_output_write("predicted_prices", models.impute_prices),
    "classify-technologies": _with_output_write(
        "predicted_technologies", models.classify_technologies
    ),
    "cluster-price-paths": _with_output_write(
        "price_paths", models.cluster_price_paths
    ),
}

STREAMS = {
    "release": track_release,
    "ingest-runs": run_streams.ingest_runs,
    "simulation-means": run_streams.track_simulation_means,
    "monitor-deliveries": run_streams.monitor_deliveries,
    "outlook-factors": outlook_streams.track_outlook_factors,
    "anchor-readiness": outlook_streams.track_anchor_readiness,
    "ingest-outlook-files": outlook_streams.ingest_outlook_files,
    "apply-revisions": revision_streams.apply_revisions,
}

QUERIES = {
    name: query
    for module in (harmonization, review, tables, files, estimates, steps)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its output path. Return exit code 1 if the input is missing or invalid."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("seamline").setLevel(logging.INFO)
    spark = create_session(SparkSession.builder.appName("seamline"))
    try:
        print(options.command(spark, options))
    except (FileNotFoundError, IntegrityError, SchemaError) as error:
        print(f"seamline: {error}", file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> str:
    settings = {
        "strict": options.strict,
        "deliveries_folder": options.deliveries,
        "csv_parts": options.csv_parts,
    }
    settings |= {
        "basis": _build_basis(options),
        "cut_off": options.cut_off,
        "quoted_line_breaks": options.multiline,
    }
    execute(
        JOBS[options.name],
        _build_input_tables(spark, options),
        options.output,
        **settings,
    )
    return _current(spark, options)


def _current(spark: SparkSession, options: argparse.Namespace) -> str:
    return str(current_edition(spark, options.output).folder)


def _query(spark: SparkSession, options: argparse.Namespace) -> str:
    query = QUERIES[options.name]
    kwargs = (
        {} if _build_basis(options) == STANDARD else {"basis": _build_basis(options)}
    )
    if kwargs and "basis" not in inspect.signature(query).parameters:
        raise SystemExit(f"seamline: {options.name} takes no anchor or dollar year")
    inputs = Tables(spark, Folder(spark, options.input).require())
    inputs.check(*inputs.stored())
    with new_edition(spark, options.output) as version:
        version.write(options.name, query(spark, options.input, **kwargs))
    return version.path(options.name)


def _stream(spark: SparkSession, options: argparse.Namespace) -> str:
    settings = {
        name: getattr(options, name)
        for name in ("files_per_batch", "interval", "state_partitions")
    }
    STREAMS[options.name](
        Feed(
            _build_input_tables(spark, options),
            options.output,
            basis=_build_basis(options),
            **settings,
        )
    )
    return options.output


def _refresh(spark: SparkSession, options: argparse.Namespace) -> str:
    refresh_baseline(
        _build_input_tables(spark, options),
        options.output,
        options.until,
        _build_basis(options),
    )
    return options.output


def _build_input_tables(spark: SparkSession, options: argparse.Namespace) -> Tables:
    mappings = read_mappings(spark, options.mappings) if options.mappings else {}
    return Tables(
        spark,
        options.input,
        mappings,
        dict.fromkeys(SOURCES, options.sources) if options.sources else {},
    )


def _build_basis(options: argparse.Namespace) -> Basis:
    years = {
        name: year
        for name in ("dollar_year", "simulation_dollar_year")
        if (year := getattr(options, name))
    }
    return Basis(options.anchor, indexed=bool(years), **years)


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("must be a positive whole number")
    return int(text)


def _plain_path(text: str) -> str:
    if set(text) & set(GLOB_CHARACTERS):
        raise argparse.ArgumentTypeError(
            f"must hold none of {GLOB_CHARACTERS}, which Spark reads as a pattern"
        )
    return text


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="seamline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, title="commands")

    def add_command(
        name: str, handler: Callable, summary: str, choices: Mapping[str, Callable]
    ) -> argparse.ArgumentParser:
        choices_help = "".join(
            f"\n  {key}\n      {choice.__doc__.splitlines()[0]}"
            for key, choice in choices.items()
        )
        sub = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        if choices:
            sub.add_argument(
                "name", choices=choices, metavar="NAME", help="one of the names below"
            )
            sub.epilog = f"names:{choices_help}"
        sub.add_argument(
            "--input", required=True, help="the folder that holds <table>.parquet"
        )
        sub.add_argument(
            "--output", required=True, type=_plain_path, help="the folder to publish in"
        )
        sub.set_defaults(command=handler)
        return sub

    run = add_command("run", _run, "run a batch job", JOBS)
    run.add_argument(
        "--strict", action="store_true", help="publish nothing if any row is rejected"
    )
    run.add_argument(
        "--deliveries",
        help="read CSV files from <folder>/<kind>/<region>/ and not from csv_files",
    )
    run.add_argument(
        "--multiline",
        action="store_true",
        help="let quoted fields of the deliveries hold line breaks",
    )
    run.add_argument(
        "--csv-parts",
        type=_positive,
        help="files per published CSV table, each written by one task",
    )
    run.add_argument(
        "--cut-off",
        type=_instant,
        default=CUT_OFF,
        help="the earlier release's time (%(default)s)",
    )
    query = add_command("query", _query, "write one query's result as Parquet", QUERIES)
    stream = add_command(
        "stream", _stream, "bring a streaming job's tables up to date", STREAMS
    )
    stream.add_argument(
        "--files-per-batch",
        type=_positive,
        default=Feed.files_per_batch,
        help="(default: %(default)s)",
    )
    stream.add_argument(
        "--interval",
        help="keep running and look for new files this often, such as '5 minutes'",
    )
    stream.add_argument(
        "--state-partitions",
        type=_positive,
        help="fixed for good when the stream first starts",
    )
    refresh = add_command("refresh", _refresh, "bring a stored baseline up to date", {})
    refresh.add_argument(
        "--until",
        type=_instant,
        help="take in only rows received before this time (default zone: UTC)",
    )
    for sub in (run, query, stream, refresh):
        sub.add_argument(
            "--anchor",
            type=_positive,
            default=STANDARD.anchor,
            help="the splice's year (%(default)s)",
        )
        sub.add_argument(
            "--dollar-year",
            type=_positive,
            help="restate all money, old rows too, by price_index",
        )
        sub.add_argument(
            "--simulation-dollar-year",
            type=_positive,
            help="the dollars of sim_runs; uses price_index",
        )
    for sub in (run, stream, refresh):
        sub.add_argument(
            "--mappings",
            help="a folder of <table>.csv files that replace the input's mapping tables",
        )
        sub.add_argument(
            "--sources",
            help="a folder whose sim_runs and outlook replace the input's, as after cleaning",
        )
    current = subparsers.add_parser(
        "current", help="print the folder of the last published edition"
    )
    current.add_argument(
        "--output",
        required=True,
        type=_plain_path,
        help="the folder that a job publishes in",
    )
    current.set_defaults(command=_current)
    return parser
