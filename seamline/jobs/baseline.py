"""Jobs that build and report on the spliced baseline."""

from pyspark.sql import DataFrame

from seamline import vocabulary as V
from seamline.jobs.run import Run
from seamline.plans import baseline, review
from seamline.scratch import stage

BASELINE_INPUTS = ("sim_runs", "outlook", "powertrain_map", "passenger_map")


def splice_sources(
    run: Run, pairing: baseline.ScenarioPair = baseline.BASE
) -> DataFrame:
    """Splice the simulation to the outlook, rejecting series with no anchor ratio."""
    run.tables.check(*BASELINE_INPUTS)
    spliced_df = baseline.splice_with_anchor_status(
        run.study(pairing).aligned, run.basis
    )
    spliced_df = stage(spliced_df.select(*V.SERIES_KEYS, "anchored", "year", "value"))
    run.reject(
        unanchored_series=baseline.find_unanchored_series(
            spliced_df.where(f"year = {V.GRID.first}")
        )
    )
    return baseline.finalize_baseline(spliced_df.where("anchored"), run.basis)


def splice_advanced_case(run: Run) -> DataFrame:
    """Splice the simulation's High case to the outlook's Advanced scenario."""
    return splice_sources(run, baseline.ADVANCED)


def report_source_comparison(run: Run) -> DataFrame:
    """Write a report comparing both sources wherever the outlook has a value."""
    run.tables.check(*BASELINE_INPUTS)
    return run.write(
        "source_comparison_report", review.source_comparison(run.study().aligned)
    )


def report_baseline_trend(run: Run) -> DataFrame:
    """Write a trend report for the spliced series, excluding the copied size class."""
    run.tables.check(*BASELINE_INPUTS)
    return run.write(
        "baseline_trend_report", review.baseline_trend(run.study().aligned, run.basis)
    )
