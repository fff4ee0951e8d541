"""Tests for batch job outputs and validation failures."""

import csv
import itertools
import re
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from seamline import (
    IntegrityError,
    SchemaError,
    Study,
    Tables,
    current_edition,
    execute,
    harmonize,
)
from seamline import vocabulary as V
from seamline.jobs import assumptions, release, release_checks
from seamline.jobs.refresh import refresh_baseline
from seamline.plans.baseline import harmonized_baseline
from seamline.plans.basis import Basis
from seamline.sinks.editions import OutputVersion
from seamline.sources import layouts
from tests.comparison import assert_same_table, capture_write_plans, rows
from tests.inputs import (
    JANUARY,
    as_csv,
    assumption,
    make_class_revision_row,
    make_valid_tables,
    make_control_row,
    make_csv_file_row,
    make_outlook_row,
    run,
    write_tables,
)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def tables_with(spark, tmp_path):
    """Write valid input tables and return a factory that appends extra rows to them."""
    write_tables(tmp_path / "input", make_valid_tables())
    return lambda **extra_rows: Tables(
        spark, write_tables(tmp_path / "input", extra_rows)
    )


def read_published_files(spark, output: str, name: str) -> list[list[str]]:
    paths = sorted(Path(current_edition(spark, output).path(name)).glob("*.csv"))
    return [path.read_text().splitlines() for path in paths]


def test_strict_release_of_valid_tables_writes_expected_output(
    spark, tables_with, output
):
    manifest_df = execute(
        release.publish_release, tables_with(), output, strict=True, csv_parts=1
    )

    [control_lines] = read_published_files(spark, output, "scenario_controls")
    assert control_lines[5:] == [
        "# Column types: cccccccni",
        "# ----------",
        "region,scenario,supplysector,subsector,technology,variable,value,adj_factor,rule_number",
        "North,Steady,trn_pass_road_LDV_4W,Cars,Liquids,weight,0.50,NA,NA",
        'North,Steady,trn_pass_road_LDV_4W,Cars,Liquids,curve,"slow, then fast",NA,1',
        "North,HiTech,trn_pass_road_LDV_4W,Cars,Liquids,input.cost,2025,0.8,NA",
        "North,HiTech,trn_pass_road_LDV_4W,Cars,Liquids,coefficient,2025,1.25,NA",
        "North,IRA,trn_pass_road_LDV_4W,Cars,Liquids,input.cost,2025,1,NA",
        "North,IRA,trn_pass_road_LDV_4W,Cars,Liquids,coefficient,2025,1,NA",
    ]

    [assumption_lines] = read_published_files(spark, output, "assumptions")
    unchanged, other_cost, purchase_cost, intensity = csv.DictReader(
        assumption_lines[7:]
    )
    assert (unchanged["mode"], unchanged["2100"], intensity["unit"]) == (
        "Coach",
        "1",
        "MJ/vkm",
    )
    assert [
        float(purchase_cost[str(year)]) for year in range(2005, 2026, 5)
    ] == pytest.approx([96, 96, 96, 108, 118])
    assert float(other_cost["2025"]) == pytest.approx(118 * 0.09)
    assert {purchase_cost[str(year)] for year in range(2030, 2101, 5)} == {"NA"}

    assert dict(rows(manifest_df.select("output_name", "row_count"))) == {
        "assumptions_update": 4,
        "scenario_table_update": 6,
        "source_comparison_report": 8,
        "baseline_trend_report": 10,
        "factor_comparison_report": 8,
    }
    assert current_edition(spark, output).read("integrity_violations").isEmpty()


def test_complete_region_produces_all_expected_rows(spark, tmp_path, output):
    technologies = sorted(set(V.OUTLOOK_TECHNOLOGIES.values()))
    subsectors = {
        "Compact Car": "Small",
        "Midsize Car": "Small",
        V.LARGE_CAR: "Large",
        V.LIGHT_TRUCK: "Large",
    }

    def cartesian_product(**dimensions) -> list[dict]:
        return [
            dict(zip(dimensions, combination))
            for combination in itertools.product(*dimensions.values())
        ]

    run_keys = cartesian_product(
        vehicle_class=V.SIZE_CLASSES,
        powertrain=technologies,
        progress=["Low", "High"],
        year=[2015, 2023],
    )
    outlook_keys = cartesian_product(
        vehicle_class=V.SIZE_CLASSES,
        vehicle_detail=V.OUTLOOK_TECHNOLOGIES,
        scenario=V.SCENARIO_COLUMNS,
        metric=V.OUTLOOK_VARIABLES,
        year=[2023, *range(2025, 2051, 5)],
    )
    tables = {
        "sim_runs": [
            run(run_id, **labels, wh_per_mile=300.0)
            for run_id, labels in enumerate(run_keys)
        ],
        "outlook": [make_outlook_row(**labels) for labels in outlook_keys],
        "powertrain_map": [
            dict(vehicle_class="LDV", vehicle_detail=name, bridge_tech=name)
            for name in technologies
        ],
        "passenger_map": [
            dict(bridge_tech=name, bridge_class="SUV", technology=name)
            for name in technologies
        ],
        "size_class_map": [
            make_class_revision_row(*pair) for pair in subsectors.items()
        ],
        "assumptions": [],
        "scenario_controls": [],
    }
    manifest_df = harmonize(
        spark, write_tables(tmp_path / "complete", tables), output, strict=True
    )
    assert dict(rows(manifest_df.select("output_name", "finite_cells"))) == {
        "assumptions_update": 4
        * 5
        * 3
        * 10,  # classes, technologies, variables, years to 2050
        "scenario_table_update": 2
        * 6
        * 2
        * 5
        * 2,  # scenarios, years, subsectors, technologies, variables
        "source_comparison_report": 420,
        "baseline_trend_report": 300,
        "factor_comparison_report": 280,
    }


def test_release_is_atomic_and_rerun_is_deterministic(
    spark, tables_with, output, monkeypatch
):
    input_dir = tables_with().folder
    first_manifest_df = harmonize(spark, input_dir, output)
    version = current_edition(spark, output)
    control_files = read_published_files(spark, output, "scenario_controls")
    original_write = OutputVersion.write

    def fail_on_manifest_write(self, name, df):
        if name == "manifest":
            raise InterruptedError
        return original_write(self, name, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(OutputVersion, "write", fail_on_manifest_write)
        harmonize(spark, input_dir, output)
    assert current_edition(spark, output) == version

    assert_same_table(harmonize(spark, input_dir, output), first_manifest_df)
    assert current_edition(spark, output) != version
    assert read_published_files(spark, output, "scenario_controls") == control_files


def test_reports_all_schema_errors_before_writing(spark, tables_with, tmp_path, output):
    tables = tables_with()
    tables["outlook"].drop("metric").write.parquet(
        str(tmp_path / "wrong" / "outlook.parquet")
    )
    overrides = {
        name: tables[name] for name in make_valid_tables() if name != "outlook"
    }
    overrides["sim_runs"] = overrides["sim_runs"].withColumn(
        "year", F.col("year").cast("string")
    )
    with pytest.raises(
        SchemaError, match="sim_runs.year is string, not int; outlook.metric is missing"
    ):
        execute(
            release.publish_release,
            Tables(spark, str(tmp_path / "wrong"), overrides),
            output,
        )
    assert not Path(output).exists()


UNANCHORED = {
    "sim_runs": [
        run(100, region="Faulty", year=2020),
        run(101, region="Faulty", year=2030),
    ]
}
UNPAIRED = {"sim_runs": [run(100, region="Faulty", progress="High")]}
UNCLASSIFIED = {"outlook": [make_outlook_row(region="Faulty")]}
UNREADABLE = {
    "csv_files": [
        make_csv_file_row(
            1, "outlook", as_csv(layouts.OUTLOOK, [make_outlook_row(year="Faulty")])
        )
    ]
}
UNSPLICEABLE = {
    "assumptions": [assumption(row_id=9, region="Faulty")],
    "assumption_revisions": [
        assumption(revision_id=1, issued_at=JANUARY, region="Faulty", y2025=None)
    ],
}
UNTRANSLATABLE = UNSPLICEABLE | {"csv_files": [], "technology_map": []}


def test_strict_technology_lookup_raises_even_if_result_is_unused(tables_with, output):
    with pytest.raises(IntegrityError, match="Coach.*unmatched"):
        execute(
            assumptions.name_technologies,
            tables_with(technology_map=[]),
            output,
            strict=True,
        )


def test_factors_are_independent_of_dollar_year(spark, sample_folder):
    tables = Tables(spark, sample_folder)
    inflated_df = tables["outlook"].withColumn(
        "value", F.expr("if(metric LIKE '%Price%', value * 1.7, value)")
    )
    assert_same_table(
        Study(tables.replacing(outlook=inflated_df)).outlook_factors,
        Study(tables).outlook_factors,
    )


def test_revision_history_includes_year_columns(spark, sample_folder, output):
    execute(assumptions.record_revision_history, Tables(spark, sample_folder), output)
    assert {"valid_to", "y2005", "y2050"} <= set(
        current_edition(spark, output).read("assumption_history").columns
    )


def test_empty_initial_load_records_watermark(tables_with, output):
    assert refresh_baseline(tables_with(), output, until=JANUARY).isEmpty()
    assert rows(
        refresh_baseline(tables_with(), output).groupBy("refreshed").count()
    ) == [(True, 10)]


def test_incremental_refresh_recomputes_only_changed_regions(
    spark, tables_with, output
):
    valid_tables = make_valid_tables()
    tables = tables_with(
        sim_runs=[
            row | {"region": region}
            for row in valid_tables["sim_runs"]
            for region in ("Wiped", "Nudged")
        ],
        outlook=[
            row | {"region": region}
            for row in valid_tables["outlook"]
            for region in ("Wiped", "Nudged")
        ],
    )
    assert rows(refresh_baseline(tables, output).groupBy("refreshed").count()) == [
        (False, 30)
    ]

    later_arrival = {"received_at": JANUARY + timedelta(microseconds=1)}
    tables_with(
        sim_runs=[run(100, region="Nudged", performance="Premium", **later_arrival)],
        outlook=[
            row | {"region": "Wiped", "value": None} | later_arrival
            for row in valid_tables["outlook"]
        ],
    )
    refreshed_df = refresh_baseline(tables, output)
    version = current_edition(spark, output)
    assert rows(refreshed_df.select("region", "refreshed").distinct()) == [
        ("North", False),
        ("Nudged", True),
    ]
    assert rows(version.read("rows").select("region").distinct()) == [("Nudged",)]
    assert_same_table(
        refreshed_df.drop("refreshed"), harmonized_baseline(Study(tables).aligned)
    )

    assert_same_table(refresh_baseline(tables, output), refreshed_df)
    assert current_edition(spark, output) == version


def test_basis_change_triggers_full_refresh(spark, tables_with, output):
    def get_south_costs(df):
        condition = (F.col("variable") == V.PURCHASE_COST) & F.col("year").isin(
            2020, 2030
        )
        return rows(
            df.where(condition)
            .where("region = 'South'")
            .select("unit", "year", "value")
        )

    tables = tables_with(
        sim_runs=[
            run(20, region="South", year=2020, msrp=400.0),
            run(21, region="South", year=2040, msrp=800.0),
        ],
        outlook=[
            make_outlook_row(
                region="South",
                year=2030,
                metric="Modeled Vehicle Price (2024$)",
                value=1200.0,
            )
        ],
    )
    default_basis_rows = rows(refresh_baseline(tables, output).drop("refreshed"))

    # In 2030 the simulation is 600 and the outlook is 1200, so the 2020 value scales from 400 to 800 (2024 dollars).
    basis = Basis(
        anchor=2030, dollar_year=2010, simulation_dollar_year=2024, indexed=True
    )
    for deflator, (cost_2020, cost_2030) in {
        50.0: (200, 300),
        100.0: (400, 600),
    }.items():
        price_index_df = spark.createDataFrame(
            [(2010, deflator), (2024, 200.0)], "year long, deflator double"
        )
        indexed_tables = tables.replacing(price_index=price_index_df)
        baseline_df = refresh_baseline(indexed_tables, output, basis=basis)
        assert get_south_costs(baseline_df) == [
            ("2010$/veh", 2020, cost_2020),
            ("2010$/veh", 2030, cost_2030),
        ]
        assert baseline_df.where("unit LIKE '2005%'").isEmpty()

    version = current_edition(spark, output)
    refresh_baseline(indexed_tables, output, basis=basis)
    assert current_edition(spark, output) == version
    assert (
        rows(refresh_baseline(tables, output).drop("refreshed")) == default_basis_rows
    )


def test_refresh_includes_late_arriving_outlook_rows(spark, sample_folder, output):
    tables = Tables(spark, sample_folder)
    median_micros = (
        tables["outlook"].selectExpr("median(unix_micros(received_at))").first()[0]
    )
    lagging_tables = tables.replacing(
        outlook=tables["outlook"].where(F.unix_micros("received_at") < median_micros)
    )
    expected_df = harmonized_baseline(Study(tables).aligned)
    assert refresh_baseline(lagging_tables, output).count() < expected_df.count()
    assert_same_table(refresh_baseline(tables, output).drop("refreshed"), expected_df)


@pytest.mark.parametrize("threshold", [-1, "10m"])
def test_refresh_filters_both_sources_before_aggregating(
    tables_with, configure, output, monkeypatch, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    refresh_baseline(tables_with(), output, until=JANUARY)
    plans = capture_write_plans(monkeypatch)
    refresh_baseline(tables_with(), output)
    [plan] = [plan for plan in plans if "partial_avg" in plan]
    operators = [
        matches[0]
        for line in plan.splitlines()
        if (matches := re.findall("partial_avg|LeftSemi", line))
    ]
    assert operators == ["partial_avg", "LeftSemi"] * 2


def test_update_assumptions_with_custom_anchor_and_dollar_years(
    spark, tables_with, output
):
    deflators = {1990: 25.0, 2010: 50.0, 2021: 100.0, 2024: 200.0}
    prices = [
        (2030, 2021, 400.0),
        (2030, 2024, 1600.0),
        (2035, 2021, 700.0),
        (2040, 1800, 1.0),
    ]
    tables = tables_with(
        price_index=[
            {"year": year, "deflator": deflator} for year, deflator in deflators.items()
        ],
        sim_runs=[
            run(20, region="South", year=2020, msrp=400.0),
            run(21, region="South", year=2040, msrp=800.0),
        ],
        outlook=[
            make_outlook_row(
                region="South",
                year=year,
                metric=f"Modeled Vehicle Price ({dollar_year}$)",
                value=value,
            )
            for year, dollar_year, value in prices
        ],
        assumptions=[
            assumption(row_id=3, region="South", unit="1990$/veh"),
            assumption(row_id=4, region="South", unit="1990$/vkm"),
            assumption(row_id=5, region="South", unit="1800$/veh"),
        ],
    )
    basis = Basis(
        anchor=2030, dollar_year=2010, simulation_dollar_year=2024, indexed=True
    )
    updated_df = execute(assumptions.update_assumptions, tables, output, basis=basis)

    # The rebased simulation is 100 in 2020 and 150 in 2030. Anchoring to the outlook (mean of 200 and 400) doubles it.
    purchase_costs_df = updated_df.where(
        (F.col("region") == "South") & (F.col("variable") == V.PURCHASE_COST)
    )
    assert rows(
        purchase_costs_df.select(
            "row_id", "unit", "y2005", "y2025", "y2030", "y2035", "y2040"
        )
    ) == [
        (None, "2010$/veh", 200, 250, 300, 350, None),
        (4, "2010$/vkm", 2, 2, 2, 2, 2),
        (5, "1800$/veh", 1, 1, 1, 1, 1),
    ]
    assert rows(
        current_edition(spark, output)
        .read("money_rows_without_factor")
        .select("row_id")
    ) == [(1,), (2,), (5,)]


def test_check_release_reports_each_multiplier_failure_status(tables_with, output):
    assert (
        execute(
            release_checks.check_release, tables_with(), output, strict=True
        ).count()
        == 4
    )

    def make_multiplier_row(row_id: int, scenario: str, **overrides) -> dict:
        return (
            make_control_row(
                row_id,
                scenario=scenario,
                variable="input.cost",
                value="2025",
                adj_factor=1.1,
            )
            | overrides
        )

    tables = tables_with(
        scenario_controls=[
            *(make_multiplier_row(row_id, "doubled_factor") for row_id in (3, 4)),
            make_multiplier_row(5, "bad_factor", adj_factor=0.0),
            make_multiplier_row(6, "no_target", technology="NG"),
            make_multiplier_row(7, "doubled_target", technology="BEV"),
            make_multiplier_row(8, "missing_value", value="2055"),
            make_multiplier_row(9, "missing_value", value="2024"),
        ],
        assumptions=[
            assumption(row_id=3, technology="BEV"),
            assumption(row_id=4, technology="BEV", unit="1990$/veh"),
        ],
    )
    failures = (
        execute(release_checks.check_release, tables, output)
        .where("status != 'ok'")
        .collect()
    )
    assert len(failures) == 6 and all(row.status == row.scenario for row in failures)
    with pytest.raises(IntegrityError, match="North"):
        execute(release_checks.check_release, tables, output, strict=True)


def test_compare_releases_reports_added_changed_and_lost_values(tables_with, output):
    cutoff = JANUARY + timedelta(days=1)
    tables = tables_with(
        outlook=[
            make_outlook_row(year=2030, value=133.636, received_at=cutoff),
            make_outlook_row(
                year=2025, scenario="Advanced", value=0.0, received_at=cutoff
            ),
            make_outlook_row(
                year=2025, scenario="Conservative", value=None, received_at=cutoff
            ),
        ]
    )
    changes_df = execute(
        release_checks.compare_releases, tables, output, cut_off=cutoff
    )
    assert rows(
        changes_df.selectExpr(
            "scenario", "year", "old_value", "round(new_value, 3)", "change_type"
        )
    ) == [
        (None, 2030, None, 8.279, "added"),
        (None, 2030, None, 91.988, "added"),
        ("HiTech", 2025, 0.8, 0.4, "changed"),
        ("IRA", 2025, 1.0, None, "lost"),
    ]
    assert execute(release_checks.compare_releases, tables, output).isEmpty()
