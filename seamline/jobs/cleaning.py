"""Job that cleans up the data quality issues found by the source audits."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from seamline.jobs.baseline import BASELINE_INPUTS
from seamline.jobs.run import Run
from seamline.parallel import run_concurrently
from seamline.plans import cleaning
from seamline.plans.baseline import harmonized_baseline


def clean_sources(run: Run) -> DataFrame:
    """Clean both sources and write the cleaned tables, quarantined rows, repair logs and baseline changes.

    The cleaned tables use the input table names, so downstream jobs can use this output version as their sources.
    """
    tables = run.tables
    tables.check(*BASELINE_INPUTS)
    corrections_df = cleaning.suggest_label_corrections(
        tables["sim_runs"], tables["outlook"], tables["powertrain_map"]
    )

    def clean_and_write(
        name: str, clean_fn: Callable[[DataFrame, DataFrame], cleaning.CleaningResult]
    ) -> DataFrame:
        result = clean_fn(tables[name], corrections_df)
        run.reject(**{f"{name}_quarantine": result.dropped})
        run.start(partial(run.write, f"{name}_repairs", result.repairs))
        return run.write(f"{name}.parquet", result.rows)

    runs_df, outlook_df = run_concurrently(
        run.spark,
        partial(clean_and_write, "sim_runs", cleaning.clean_runs),
        partial(clean_and_write, "outlook", cleaning.clean_outlook),
    )
    studies = run.study(), run.study(sim_runs=runs_df, outlook=outlook_df)
    baselines = (harmonized_baseline(study.aligned, study.basis) for study in studies)
    return run.write("baseline_changes", cleaning.baseline_changes(*baselines))
