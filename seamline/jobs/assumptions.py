"""Jobs that read or rewrite the assumptions table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline import vocabulary as V
from seamline.jobs.baseline import BASELINE_INPUTS
from seamline.jobs.deliveries import load_latest_records
from seamline.jobs.formats import ASSUMPTIONS_CSV
from seamline.jobs.run import Run
from seamline.operators.merges import upsert
from seamline.operators.reshape import require_unique_cells
from seamline.plans import assumptions, baseline
from seamline.plans.study import Study
from seamline.scratch import stage, stage_with_metrics
from seamline.sinks.csv import read_written_lines
from seamline.sources import layouts


def update_assumptions(run: Run) -> DataFrame:
    """Harmonize both sources, upsert the result into the assumptions table and publish it as CSV."""
    run.tables.check("assumptions", *BASELINE_INPUTS)
    return publish_assumptions(run, run.study(), run.tables["assumptions"], ["row_id"])


def update_assumptions_from_files(run: Run) -> DataFrame:
    """Update the assumptions from each region's latest simulation, outlook and assumptions files."""
    run.tables.check("powertrain_map", "passenger_map")
    runs_df, outlook_df, existing_df = load_latest_records(
        run, layouts.SIMULATION, layouts.OUTLOOK, layouts.ASSUMPTIONS
    )
    return publish_assumptions(
        run,
        run.study(sim_runs=runs_df, outlook=outlook_df),
        existing_df,
        ["file_id", "line_no"],
    )


def publish_assumptions(
    run: Run,
    study: Study,
    existing_df: DataFrame,
    sort_cols: list[str],
    read_again: bool = False,
) -> DataFrame:
    """Upsert and write the assumptions. Each file lists retained rows ordered by ``sort_cols``, then new rows.

    If the basis is price-indexed, existing monetary rows are first converted to its dollar year so that
    the new rows can replace them. Set ``read_again`` to materialize the result, so that downstream reads
    see exactly the rows that were published.
    """
    spliced_df = assumptions.spliced_by_year(study.aligned, study.basis)
    by_year_df, metrics = stage_with_metrics(
        spliced_df,
        doubled="count_if(doubled)",
        key_bytes=assumptions.new_key_bytes_sql(),
    )
    if metrics["doubled"]:
        require_unique_cells(by_year_df, V.SERIES_KEYS)
    run.reject(unanchored_series=baseline.find_unanchored_series(by_year_df))
    if study.basis.indexed:
        existing_df, missing_factor_df = assumptions.convert_to_basis_dollars(
            existing_df, study.basis
        )
        run.start(partial(run.write, "money_rows_without_factor", missing_factor_df))
    updated_df = upsert(
        existing_df,
        assumptions.new_rows(by_year_df, study.basis),
        V.ASSUMPTION_LABELS,
        metrics["key_bytes"],
    )
    updated_df = stage(updated_df) if read_again else updated_df
    sort_order = [F.asc_nulls_last(name) for name in (*sort_cols, *V.SERIES_KEYS)]
    run.start(
        partial(run.write_csv, "assumptions", updated_df, ASSUMPTIONS_CSV, sort_order)
    )
    return updated_df


def derive_model_series(run: Run) -> DataFrame:
    """Revise and interpolate each region's latest assumptions file, then average by model technology."""
    run.tables.check("assumption_revisions", "technology_map")
    [latest_df] = load_latest_records(run, layouts.ASSUMPTIONS)
    interpolated_df = stage(
        assumptions.revise_and_interpolate(
            latest_df, run.tables["assumption_revisions"]
        )
    )
    rollup_result = assumptions.rollup_by_model_technology(
        interpolated_df, run.tables["technology_map"]
    )
    run.reject(unusable_assumptions=rollup_result.rejected)
    sort_order = [
        F.asc_nulls_last(name) for name in ("file_id", "line_no", "revision_id")
    ]
    run.start(
        partial(
            run.write_csv, "assumptions", interpolated_df, ASSUMPTIONS_CSV, sort_order
        )
    )
    return run.write("model_technology_series", rollup_result.accepted)


def export_assumptions(run: Run) -> DataFrame:
    """Export the assumptions table unchanged as self-describing CSV and return the lines read back from it."""
    run.tables.check("assumptions")
    run.write_csv(
        "assumptions", run.tables["assumptions"], ASSUMPTIONS_CSV, [F.asc("row_id")]
    )
    return read_written_lines(
        run.spark, run.edition.path("assumptions"), ASSUMPTIONS_CSV
    )


def merge_revisions(run: Run) -> DataFrame:
    """Write the assumptions table with each revised key's rows replaced by its latest revision."""
    run.tables.check("assumptions", "assumption_revisions")
    return run.write(
        "assumptions",
        assumptions.apply_revisions(
            run.tables["assumptions"], run.tables["assumption_revisions"]
        ),
    )


def record_revision_history(run: Run) -> DataFrame:
    """Write every version of each revised assumption with its validity interval."""
    run.tables.check("assumption_revisions")
    return run.write(
        "assumption_history",
        assumptions.revision_history(run.tables["assumption_revisions"]),
    )


def splice_revisions(run: Run) -> DataFrame:
    """Splice each existing row's history to its latest revision, rejecting pairs with no anchor ratio."""
    run.tables.check("assumptions", "assumption_revisions")
    splice_result = assumptions.splice_to_revisions(
        run.tables["assumptions"], run.tables["assumption_revisions"]
    )
    run.reject(unanchored_pairs=splice_result.rejected)
    return splice_result.accepted


def roll_up_classes(run: Run) -> DataFrame:
    """Average the assumptions by each region's coarse size classes, rejecting unmapped rows."""
    run.tables.check("assumptions", "size_class_map")
    rollup_result = assumptions.rollup_by_coarse_class(
        run.tables["assumptions"], run.tables["size_class_map"]
    )
    run.reject(unclassified_assumptions=rollup_result.rejected)
    return rollup_result.accepted


def name_technologies(run: Run) -> DataFrame:
    """Add the energy model's technology names to every assumptions row."""
    run.tables.check("assumptions", "technology_map")
    return assumptions.with_model_names(
        run.tables["assumptions"], run.tables["technology_map"], run.strict
    )
