"""Tests for the core physical plans: scans, shuffle counts and join strategies."""

import re

import pytest

from seamline import Study, Tables
from seamline import vocabulary as V
from seamline.operators import series
from seamline.operators.merges import upsert
from seamline.plans import assumptions, baseline, quality, review, simulation
from seamline.queries import estimates, harmonization, tables
from tests.comparison import assert_same_table, get_physical_plan
from tests.inputs import run, write_tables


@pytest.fixture
def study(spark, configure, sample_folder) -> Study:
    """Return a Study with auto-broadcast disabled, to simulate tables that are too large to broadcast."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 2000)
    return Study.of(spark, sample_folder)


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def test_baseline_scans_each_source_once_with_predicate_pushdown_and_column_pruning(
    study,
):
    plan = get_physical_plan(baseline.harmonized_baseline(study.aligned))
    runs_scan, outlook_scan = re.findall(
        r"PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>", plan
    )
    assert (
        "EqualTo(progress,Low)" in runs_scan[0]
        and "EqualTo(performance,Base)" in runs_scan[0]
    )
    assert (
        "EqualTo(scenario,Mid)" in outlook_scan[0]
        and "In(vehicle_detail" in outlook_scan[0]
    )
    assert not re.search(
        "notes|run_id|curb_weight_kg|received_at", runs_scan[1] + outlook_scan[1]
    )


@pytest.mark.parametrize(
    "plan",
    [
        baseline.harmonized_baseline,
        baseline.anchor_ratios,
        baseline.extended_baseline,
        baseline.provenance,
        assumptions.spliced_by_year,
        review.source_comparison,
        review.source_coverage,
        review.splice_breaks,
        review.anchor_sensitivity,
    ],
)
def test_shuffles_once_per_source_aggregation_and_once_downstream(study, plan):
    assert count_shuffles(plan(study.aligned)) == 3
    assert "SortMergeJoin" not in get_physical_plan(plan(study.aligned))


def test_raw_runs_are_partially_aggregated_before_shuffle(study):
    plan = get_physical_plan(simulation.interpolate_case_series(study.simulation_means))
    assert "partial_avg" in plan.split("Exchange hashpartitioning")[-1].splitlines()[1]


@pytest.mark.parametrize(
    "plan",
    [
        lambda outlook_df: series.interpolate(
            outlook_df, V.RAW_OUTLOOK_KEYS, "year", "value", V.GRID
        ),
        quality.interpolation_errors,
        quality.series_gaps,
    ],
)
def test_raw_series_partition_count_scales_with_row_count(study, monkeypatch, plan):
    outlook_df = study.tables["outlook"].where(
        "year IS NOT NULL AND value BETWEEN 1 AND 1e9"
    )
    expected = plan(outlook_df).toArrow()
    monkeypatch.setattr(
        series, "ROWS_PER_TASK", outlook_df.count() // 20, raising=False
    )
    repartitioned_df = plan(outlook_df)
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(region.*, (\d+)\)",
        get_physical_plan(repartitioned_df),
    )
    assert len(partition_counts) == 2 and min(map(int, partition_counts)) >= 20
    assert (
        "Aggregate" not in get_physical_plan(repartitioned_df).rpartition("Exchange")[2]
    )
    assert_same_table(repartitioned_df, expected)


@pytest.mark.parametrize(
    "query",
    [
        harmonization.simulation_translate,
        harmonization.outlook_translate,
        tables.pivot_longer,
        tables.interpolate_clamped,
    ],
)
def test_row_wise_queries_do_not_shuffle(spark, study, query):
    assert count_shuffles(query(spark, study.tables.folder)) == 0


def test_subsector_lookup_precedes_interpolation(study):
    downstream_plan = get_physical_plan(study.paired_cases).split("Window", 1)[0]
    assert "Generate" in downstream_plan and not re.search(
        "Join|Exchange", downstream_plan
    )


def test_skewed_peer_group_is_salted_when_medians_cannot_be_broadcast(
    spark, study, tmp_path
):
    input_dir = write_tables(
        tmp_path, {"sim_runs": [run(i, msrp=10.0 if i else 31.0) for i in range(50)]}
    )
    outliers_df = quality.find_run_outliers(Tables(spark, input_dir)["sim_runs"])
    assert "_salt" in get_physical_plan(outliers_df)
    assert [row.run_id for row in outliers_df.collect()] == [0]


@pytest.mark.parametrize(
    ("n_keys", "join"), [(10, "BroadcastHashJoin"), (10_000, "SortMergeJoin")]
)
def test_upsert_join_strategy_uses_measured_key_size_not_estimate(
    spark, configure, n_keys, join
):
    configure("spark.sql.autoBroadcastJoinThreshold", "10k")
    updates_df = spark.range(1).selectExpr(
        f"explode(sequence(id, id + {n_keys})) AS id"
    )
    assert join in get_physical_plan(upsert(spark.range(100_000), updates_df, ["id"]))


def test_generated_factors_are_never_broadcast(spark, sample_folder):
    plan = get_physical_plan(harmonization.scenario_projections(spark, sample_folder))
    assert re.search("SortMergeJoin.*control_variable", plan)


def test_results_do_not_depend_on_partitioning_or_join_strategy(
    spark, configure, awkward_folder
):
    inputs = Tables(spark, awkward_folder)
    expected = Study(inputs).violations.toArrow()
    for key, value in {
        "autoBroadcastJoinThreshold": -1,
        "adaptive.enabled": False,
        "shuffle.partitions": 5,
    }.items():
        configure(f"spark.sql.{key}", value)
    repartitioned = inputs.replacing(
        sim_runs=inputs["sim_runs"].repartition(7),
        outlook=inputs["outlook"].repartition(3),
    )
    assert_same_table(Study(repartitioned).violations, expected)


@pytest.mark.parametrize(
    "query",
    [
        harmonization.harmonized_baseline,
        tables.resolve_class_revisions,
        tables.sort_rows,
        estimates.clipped_price_means,
    ],
)
def test_results_are_recoverable_after_executor_loss(spark, sample_folder, query):
    result_df = query(spark, sample_folder)
    expected = result_df.toArrow()

    jsc = spark.sparkContext._jsc
    for cached_rdd in jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    jsc.env().mapOutputTracker().removeOutputsOnExecutor(jsc.env().executorId())

    assert_same_table(result_df, expected)
