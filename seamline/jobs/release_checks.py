"""Jobs that validate or compare releases without publishing or modifying them."""

from functools import partial

from pyspark.sql import DataFrame

from seamline import vocabulary as V
from seamline.jobs.baseline import BASELINE_INPUTS
from seamline.jobs.run import Run
from seamline.operators.integrity import require_no_violations
from seamline.operators.merges import upsert
from seamline.parallel import run_concurrently
from seamline.plans import releases
from seamline.plans.arrivals import (
    filter_by_regions,
    watermarks_at,
    filter_by_received_time,
    find_affected_regions,
)
from seamline.plans.assumptions import convert_to_basis_dollars
from seamline.plans.controls import append_factors
from seamline.plans.factors import to_published_factors
from seamline.plans.study import Study
from seamline.scratch import stage
from seamline.sources.tables import Tables


def check_release(run: Run) -> DataFrame:
    """Report whether each multiplier in the updated control table is consistent with the updated assumptions."""
    tables = run.tables
    tables.check(*BASELINE_INPUTS, "size_class_map", "assumptions", "scenario_controls")
    study = run.study()
    study.stage("outlook_means")
    study.stage("new_assumptions")
    existing_assumptions = (
        convert_to_basis_dollars(tables["assumptions"], study.basis)[0]
        if study.basis.indexed
        else tables["assumptions"]
    )
    assumptions = upsert(
        existing_assumptions, study.new_assumptions, V.ASSUMPTION_LABELS
    )
    controls = append_factors(
        tables["scenario_controls"], study.outlook_factors, study.basis
    )
    check_results = releases.check_consistency(
        assumptions, controls, tables["size_class_map"]
    )
    check_results = run.write("release_consistency_check", check_results)
    if run.strict:
        require_no_violations(
            check_results.where("status != 'ok'"),
            "some multipliers do not fit the assumptions",
        )
    return check_results


def compare_releases(run: Run) -> DataFrame:
    """Write a diff of the computed values added, changed or removed by deliveries since the cut-off.

    Both releases are computed only for the regions affected by those deliveries.
    """
    run.tables.check(*BASELINE_INPUTS, "size_class_map")
    cut_off = watermarks_at(run.cut_off)
    current_inputs = filter_by_regions(
        run.tables,
        stage(
            find_affected_regions(filter_by_received_time(run.tables, since=cut_off))
        ),
    )

    def compute_figures(tables: Tables) -> DataFrame:
        study = Study(tables, basis=run.basis)
        study.stage("outlook_means")
        return releases.extract_release_figures(
            study.new_assumptions,
            to_published_factors(study.outlook_factors, study.basis),
        )

    release_figures = run_concurrently(
        run.spark,
        partial(
            compute_figures, filter_by_received_time(current_inputs, before=cut_off)
        ),
        partial(compute_figures, current_inputs),
    )
    return run.write("release_diff", releases.diff_figures(*release_figures))
