"""The end-to-end harmonization job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline import vocabulary as V
from seamline.jobs.assumptions import publish_assumptions
from seamline.jobs.baseline import BASELINE_INPUTS
from seamline.jobs.controls import publish_controls
from seamline.jobs.run import Run, execute
from seamline.operators.joins import union_by_name
from seamline.parallel import run_concurrently
from seamline.plans import review
from seamline.sources.tables import Tables


def harmonize(
    spark: SparkSession, input_folder: str, output_folder: str, strict: bool = False
) -> DataFrame:
    """Publish a release from the tables in ``input_folder``, and return its manifest."""
    return execute(
        publish_release, Tables(spark, input_folder), output_folder, strict=strict
    )


def publish_release(run: Run) -> DataFrame:
    """Publish both model inputs, the three review tables, the integrity violations and a manifest.

    Each source is scanned once; downstream steps read the staged yearly means.
    """
    tables = run.tables
    tables.check(*BASELINE_INPUTS, "size_class_map", "assumptions", "scenario_controls")
    study = run.study()
    study.stage("simulation_means", "classified_outlook")
    study.outlook_means = study.classified_outlook.drop("status", "subsector")
    study.stage("aligned", "paired_cases", "outlook_factors")
    run.reject(integrity_violations=study.violations)

    assumptions, controls, source_comparison, baseline_trend, factor_comparison = (
        run_concurrently(
            run.spark,
            lambda: publish_assumptions(
                run, study, tables["assumptions"], ["row_id"], read_again=True
            ),
            lambda: publish_controls(
                run, study.outlook_factors, tables["scenario_controls"], "row_id"
            ),
            lambda: run.write(
                "source_comparison_report", review.source_comparison(study.aligned)
            ),
            lambda: run.write(
                "baseline_trend_report", review.baseline_trend(study.aligned, run.basis)
            ),
            lambda: run.write("factor_comparison_report", study.factor_comparison),
        )
    )
    checksums = union_by_name(
        _compute_row_checksums(
            "assumptions_update", assumptions, list(V.YEAR_COLUMNS.values())
        ),
        _compute_row_checksums("scenario_table_update", controls, ["adj_factor"]),
        _compute_row_checksums(
            "source_comparison_report", source_comparison, ["value"]
        ),
        _compute_row_checksums("baseline_trend_report", baseline_trend, ["value"]),
        _compute_row_checksums(
            "factor_comparison_report", factor_comparison, ["value"]
        ),
    )
    agg_exprs = [
        "count(*) AS row_count",
        "sum(finite_cells) AS finite_cells",
        "sum(finite_sum) AS finite_sum",
    ]
    return run.write(
        "manifest",
        checksums.groupBy("output_name", "region").agg(*map(F.expr, agg_exprs)),
    )


def _compute_row_checksums(
    output_name: str, df: DataFrame, measures: list[str]
) -> DataFrame:
    """Compute the count and sum of each row's finite measures, as a checksum for comparing releases."""
    finite_conditions = {name: f"abs({name}) < double('inf')" for name in measures}
    return df.selectExpr(
        f"'{output_name}' AS output_name",
        "region",
        " + ".join(f"if({is_finite}, 1, 0)" for is_finite in finite_conditions.values())
        + " AS finite_cells",
        " + ".join(
            f"if({is_finite}, {name}, 0)"
            for name, is_finite in finite_conditions.items()
        )
        + " AS finite_sum",
    )
