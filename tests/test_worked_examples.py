"""Test queries against hand-calculated results to catch bugs shared by a query and its reference SQL.

In the valid input tables the simulated Low price is 80, 90, 100, 105 and 110 in 2015, 2020, 2023, 2025 and
2030, and the outlook's Mid price is 120 in 2023 and 118 in 2025. All fuel economies are 30.
"""

from datetime import timedelta

import pytest

from seamline import IntegrityError, Study, Tables
from seamline import vocabulary as V
from seamline.plans.crosswalks import apply_suggestions
from seamline.queries import estimates, harmonization, review, steps
from seamline.sources import layouts
from tests.comparison import rows
from tests.inputs import (
    BATTERY_CAR,
    ECONOMY,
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

PRICE_FILTER = f"variable = '{V.PURCHASE_COST}'"


@pytest.fixture
def answer(spark, tmp_path):
    """Return a helper that queries the valid tables, with overrides, and collects columns rounded to four decimals."""

    def run_query(query, columns: str, where: str = "true", **overrides) -> list[tuple]:
        df = (
            query(spark, write_tables(tmp_path, make_valid_tables() | overrides))
            .where(where)
            .select(*columns.split())
        )
        return [
            tuple(
                round(value, 4) if isinstance(value, float) else value for value in row
            )
            for row in rows(df)
        ]

    return run_query


def make_price_row(year: int, model_dollars: float, **overrides) -> dict:
    return make_outlook_row(
        year=year, value=model_dollars * 133.636 / 91.988, **overrides
    )


def make_rule_rows(
    rule_number: int, start_year: str, end_year: str, *extra_attributes: tuple[str, str]
) -> list[dict]:
    attributes = [
        ("start_year", start_year),
        ("end_year", end_year),
        ("end_weight", "0.5"),
        ("curve", "linear"),
        *extra_attributes,
    ]
    return [
        make_control_row(0, rule_number=rule_number, variable=name, value=value)
        for name, value in attributes
    ]


def test_control_rule_check(answer):
    rules = (
        make_rule_rows(1, "2020", "2030")
        + make_rule_rows(2, "2040", "2030")
        + make_rule_rows(3, "2020", "open")
    )
    rules += make_rule_rows(4, "2020", "2030", ("curve", "s")) + make_rule_rows(
        5, "2020", "2030", ("curve", "linear")
    )
    actual = answer(
        review.control_rule_check, "rule_number status", scenario_controls=rules
    )
    assert actual == [
        (1, "ok"),
        (2, "reversed"),
        (3, "incomplete"),
        (4, "conflict"),
        (5, "ok"),
    ]


def test_control_rule_overlaps(answer):
    rules = (
        make_rule_rows(1, "2020", "2040")
        + make_rule_rows(2, "2030", "2050")
        + make_rule_rows(3, "2035", "2040")
        + make_rule_rows(4, "2050", "2060")
    )
    actual = answer(
        review.control_rule_overlaps,
        "from_year to_year n_rules",
        scenario_controls=rules,
    )
    assert actual == [(2030, 2035, 2), (2035, 2040, 3)]


def test_outlook_reissues(answer):
    outlook = [
        make_outlook_row(value=10.0),
        make_outlook_row(value=10.0),
        make_outlook_row(value=4.0, received_at=JANUARY + timedelta(1)),
    ]
    outlook += [make_outlook_row(year=2025)] * 2
    actual = answer(
        review.outlook_reissues,
        "year n_issues used_value latest_value",
        outlook=outlook,
    )
    assert actual == [(2023, 3, 8, 4)]


def test_subsector_suggestions_resolve_violations(spark, answer, tmp_path):
    targets = {
        "A": ["Cars"],
        "B": ["Cars"],
        "C": ["Minis"],
        "Lacks": [],
        "Blank": [None],
        "Twice": ["Minis"] * 2,
    }
    targets["Torn"] = ["Minis", "Vans"]
    actual = answer(
        review.subsector_suggestions,
        "region mode rev_mode rev_size_class action share",
        sim_runs=[],
        outlook=[
            *(make_outlook_row(region=region) for region in targets),
            make_outlook_row(region="A", vehicle_class="Minivan"),
        ],
        size_class_map=[
            make_class_revision_row("Compact Car", target, region=name)
            for name in targets
            for target in targets[name]
        ],
    )
    assert actual == [
        ("A", "LDV_4W", None, None, "none", None),
        ("Blank", "LDV_4W", "LDV_4W", "Cars", "replace", 0.6667),
        ("Lacks", "LDV_4W", "LDV_4W", "Cars", "add", 0.6667),
        ("Torn", "LDV_4W", "LDV_4W", "Cars", "replace", 0.6667),
        ("Twice", "LDV_4W", "LDV_4W", "Minis", "replace", None),
    ]
    tables = Tables(spark, str(tmp_path))
    corrected_map_df = apply_suggestions(
        tables["size_class_map"], review.subsector_suggestions(spark, str(tmp_path))
    )
    remaining_violations_df = Study(
        tables.replacing(size_class_map=corrected_map_df)
    ).violations
    assert rows(remaining_violations_df.select("region", "size_class").distinct()) == [
        ("A", None)
    ]


def test_constant_columns(answer):
    mapping = [
        make_class_revision_row("Compact", "Cars"),
        make_class_revision_row("Midsize", "Cars"),
        make_class_revision_row("Large", None),
    ]
    mapping.append(make_class_revision_row("Bus", "Buses", mode="Coach"))
    actual = answer(steps.constant_columns, "*", size_class_map=mapping)
    assert actual == [("North", "Cars", "trn_pass_road_LDV_4W", None)]


def test_strict_left_join(spark, answer, tmp_path):
    price_index = [{"year": 2023, "deflator": 120.0}]
    assert answer(
        steps.strict_left_join,
        "run_id deflator",
        sim_runs=[run(1)],
        price_index=price_index,
    ) == [(1, 120)]
    with pytest.raises(IntegrityError, match="2015.*unmatched"):
        steps.strict_left_join(
            spark, write_tables(tmp_path, {"sim_runs": [run(2, year=2015)]})
        )


def test_lowercase_columns(spark, tmp_path):
    export = make_csv_file_row(1, "simulation", as_csv(layouts.SIMULATION, [run(1)]))
    actual = steps.lowercase_columns(
        spark, write_tables(tmp_path, {"csv_files": [export]})
    ).first()
    assert (actual["vehicle class: {string}"], actual["vehicle msrp {2023$}"]) == (
        "Compact",
        30000,
    )


def test_assumptions_change_report(answer):
    old_rows = [assumption(row_id=1), assumption(row_id=2, y2020=None, y2025=7.0)]
    where = f"{PRICE_FILTER} AND year BETWEEN 2020 AND 2030"
    actual = answer(
        review.assumptions_change_report,
        "year old_value new_value change_type",
        where,
        assumptions=old_rows,
    )
    assert actual == [
        (2020, None, 108, "added"),
        (2025, 7, 118, "replaced"),
        (2030, 1, None, "lost"),
    ]


def test_price_parity_year(answer):
    bev_prices = {2025: 150, 2030: 100, 2035: 110, 2040: 90, 2045: 80}
    outlook = [make_price_row(year, 100) for year in bev_prices]
    outlook += [
        make_price_row(year, price, vehicle_detail=BATTERY_CAR)
        for year, price in bev_prices.items()
    ]
    columns = "technology first_parity_year lasting_parity_year last_ratio"
    assert answer(review.price_parity_year, columns, outlook=outlook) == [
        ("BEV", 2030, 2040, 0.8)
    ]


def test_factor_spread_summary(answer):
    advanced_prices = {"A": 50, "B": 60, "C": 80, "D": 150}
    outlook = [make_price_row(2025, 100, region=region) for region in advanced_prices]
    outlook += [
        make_price_row(2025, price, region=region, scenario="Advanced")
        for region, price in advanced_prices.items()
    ]
    mapping = [
        make_class_revision_row("Compact Car", "Cars", region=region)
        for region in advanced_prices
    ]
    columns = "technology year n_factors n_above_one min_factor mean_factor median_factor max_factor"
    actual = answer(
        review.factor_spread_summary, columns, outlook=outlook, size_class_map=mapping
    )
    rollup_levels = [(None, None), ("Liquids", None), ("Liquids", 2025)]
    assert actual == [(*level, 4, 1, 0.5, 0.85, 0.7, 1.5) for level in rollup_levels]


def test_source_coverage(answer):
    valid_tables = make_valid_tables()
    runs = valid_tables["sim_runs"] + [
        run(0, region=name, year=year)
        for name in ("Apart", "Own")
        for year in (2020, 2030)
    ]
    outlook = valid_tables["outlook"] + [
        make_outlook_row(region="Apart"),
        make_outlook_row(region="Theirs"),
        make_outlook_row(region="Void", value=None),
    ]
    actual = answer(
        review.source_coverage,
        "region status last_outlook_year",
        PRICE_FILTER,
        sim_runs=runs,
        outlook=outlook,
    )
    assert actual == [
        ("Apart", "no_anchor", 2023),
        ("North", "spliced", 2025),
        ("Own", "simulation_only", None),
        ("Theirs", "outlook_only", 2023),
        ("Void", "empty", None),
    ]


def test_source_disagreement(answer):
    runs = [
        row | {"region": region}
        for row in make_valid_tables()["sim_runs"]
        for region in ("Dear", "Cheap")
    ]
    outlook = [
        make_price_row(2023, 200, region="Dear"),
        make_price_row(2023, 50, region="Cheap"),
    ]
    columns = "n_points mean_ratio mean_deviation max_deviation worst_region"
    assert answer(
        review.source_disagreement, columns, sim_runs=runs, outlook=outlook
    ) == [(2, 1, 0.75, 1, "Dear")]


def test_baseline_provenance(answer):
    runs = [row for row in make_valid_tables()["sim_runs"] if row["year"] != 2020] * 2
    assert answer(
        review.baseline_provenance,
        "year value origin n_source_rows",
        PRICE_FILTER,
        sim_runs=runs,
    ) == [
        (2005, 96, "held", 0),
        (2010, 96, "held", 0),
        (2015, 96, "observed", 2),
        (2020, 111, "interpolated", 0),
        (2025, 118, "outlook", 1),
    ]


def test_anchor_sensitivity(answer):
    columns = "n_anchors min_ratio max_ratio ratio_2023 low_2005 high_2005"
    outlook = [
        make_price_row(2023, 120),
        make_price_row(2025, 210),
        make_price_row(2030, 55),
    ]
    assert answer(review.anchor_sensitivity, columns, outlook=outlook) == [
        (3, 0.5, 2, 1.2, 40, 160)
    ]


@pytest.mark.parametrize(
    ("in_2025", "rate_after", "kink"), [(12.1, 1.1, 1), (48.4, 2.2, 2)]
)
def test_splice_break_report(answer, in_2025, rate_after, kink):
    runs = [run(1, year=2020, msrp=1000.0), run(2, year=2023, msrp=1331.0)]
    outlook = [make_price_row(2023, 10), make_price_row(2025, in_2025)]
    actual = answer(
        review.splice_break_report,
        "rate_before rate_after kink",
        sim_runs=runs,
        outlook=outlook,
    )
    assert actual == [(1.1, rate_after, kink)]


def test_simulation_row_accounting(answer):
    runs = [
        run(1),
        run(1),
        run(2),
        run(3, progress=None, year=None),
        run(4, performance="Premium"),
    ]
    runs += [
        run(5, powertrain="Steam"),
        run(6, year=None),
        run(7, vehicle_class="Minivan"),
    ]
    drop_reasons = [
        "no_year",
        "other_performance",
        "other_progress",
        "unlisted_powertrain",
        "unmapped_class",
    ]
    actual = answer(
        review.simulation_row_accounting, "outcome n_rows n_runs share", sim_runs=runs
    )
    assert actual == [
        ("mapped", 3, 2, 0.375),
        *((reason, 1, 1, 0.125) for reason in drop_reasons),
    ]


def test_missing_value_impact(answer):
    prices = [(2020, 138.444), (2025, 138.444), (2025, None), (2030, 3 * 138.444)]
    runs = [
        run(run_id, year=year, msrp=price)
        for run_id, (year, price) in enumerate(prices)
    ]
    actual = answer(
        review.missing_value_impact,
        "year n_rows n_missing mean_present filled_value",
        sim_runs=runs,
    )
    assert actual == [(2025, 2, 1, 91.988, 183.976)]


def test_run_outliers(answer):
    runs = [
        run(run_id, msrp=price)
        for run_id, price in enumerate([9.0, 10.0, 29.0, 31.0, 90.0, 91.0, None])
    ]
    actual = answer(
        review.run_outliers,
        "run_id peer_median n_peers direction",
        sim_runs=runs + [runs[5]] * 4,
    )
    assert actual == [(0, 30, 6, "low"), (5, 30, 6, "high")]


def test_series_gap_report(answer):
    outlook = [make_outlook_row(year=year) for year in (2023, 2025, 2040)]
    outlook += [
        make_outlook_row(year=2025, value=1.0),
        make_outlook_row(year=2030, value=None),
    ]
    columns = "n_rows n_known_years first_year last_year widest_gap n_conflict_years too_short"
    assert answer(review.series_gap_report, columns, outlook=outlook) == [
        (5, 3, 2023, 2040, 15, 1, False)
    ]


def test_interpolation_backtest(answer):
    outlook = [
        make_outlook_row(year=year, value=value)
        for year, value in {2020: 10.0, 2025: 25.0, 2035: 40.0}.items()
    ]
    assert answer(
        review.interpolation_backtest, "year n_points mean_error", outlook=outlook
    ) == [(2025, 1, 0.2)]


def test_averaging_order_gap(answer):
    outlook = [
        make_outlook_row(metric=ECONOMY, value=20.0),
        make_outlook_row(metric=ECONOMY, value=40.0),
    ]
    actual = answer(
        review.averaging_order_gap, "average_first convert_first gap", outlook=outlook
    )
    assert actual == [(2.5124, 2.8265, 1.125)]


def test_duplicate_assumption_keys(answer):
    table = [
        assumption(row_id=1),
        assumption(row_id=2),
        assumption(row_id=7, y2005=None, y2010=2.0),
    ]
    table += [
        assumption(row_id=3, unit=None),
        assumption(row_id=4, unit=None),
        assumption(row_id=5, unit="alone"),
    ]
    columns = "unit n_rows n_versions n_conflict_years first_row_id last_row_id"
    actual = answer(review.duplicate_assumption_keys, columns, assumptions=table)
    assert actual == [(None, 2, 1, 0, 3, 4), ("2005$/veh", 3, 2, 2, 1, 7)]


def test_audit_crosswalk(answer):
    mapping = [
        make_class_revision_row("Big", "Vans"),
        *(
            make_class_revision_row("Small", target)
            for target in ("Cars", "Cars", "Minis")
        ),
    ]
    columns = "source_label target_label n_rows n_targets"
    actual = answer(
        review.audit_crosswalk,
        columns,
        "mapping = 'size_class'",
        size_class_map=mapping,
    )
    assert actual == [
        ("Big", "Vans", 1, 1),
        ("Small", "Cars", 2, 2),
        ("Small", "Minis", 1, 2),
    ]


FREIGHT = {
    "powertrain_map": [
        {"vehicle_class": "MHDV", "vehicle_detail": "Conv CI", "bridge_tech": "diesel"},
        {
            "vehicle_class": "MHDV",
            "vehicle_detail": "Cells",
            "vehicle_detail_display": "Lorry",
            "bridge_tech": "BEV",
        },
        {
            "vehicle_class": "MHDV",
            "vehicle_detail": "Steam",
            "bridge_tech": "not_selected",
        },
    ],
    "freight_map": [
        {"bridge_tech": name, "technology": "BEV"} for name in ("BEV_150", "BEV_300")
    ],
}


def test_compose_crosswalk_freight(answer):
    actual = answer(
        harmonization.compose_crosswalk_freight,
        "powertrain technology sector",
        **FREIGHT,
    )
    assert actual == [("Cells", "BEV", "Freight"), ("Conventional CI", None, "Freight")]


def test_freight_scenario_factors(answer):
    truck_overrides = {
        "vehicle_weight_category": "Heavy Haul",
        "vehicle_detail": "Lorry",
    }
    truck_rows = [row | truck_overrides for row in make_valid_tables()["outlook"]]
    columns = "variable advanced_factor conservative_factor"
    actual = answer(
        harmonization.freight_scenario_factors,
        columns,
        "year = 2025",
        outlook=truck_rows,
        **FREIGHT,
    )
    assert actual == [("coefficient", 1.25, 1), ("input.cost", 0.8, 1)]


def test_scenario_projections(answer):
    assert answer(
        harmonization.scenario_projections,
        "year scenario value",
        f"{PRICE_FILTER} AND year >= 2020",
    ) == [
        *((2020, scenario, 108) for scenario in ("HiTech", "IRA", "MidTech")),
        (2025, "HiTech", 94.4),
        (2025, "IRA", 118),
        (2025, "MidTech", 118),
    ]


def test_baseline_to_2100(answer):
    outlook = [make_price_row(2023, 120), make_price_row(2030, 128)]
    where = "year IN (2020, 2025, 2030, 2100)"
    actual = answer(
        harmonization.baseline_to_2100, "year value filled", where, outlook=outlook
    )
    assert actual == [
        (2020, 108, False),
        (2025, 118, True),
        (2030, 128, False),
        (2100, 128, True),
    ]


def test_baseline_trend_extrapolation(answer):
    outlook = [
        make_price_row(2023, 77),
        make_price_row(2025, 1),
        make_price_row(2030, 2),
        make_price_row(2035, 4),
    ]
    actual = answer(
        estimates.baseline_trend_extrapolation, "year value n_points", outlook=outlook
    )
    assert actual == [(2035 + 5 * step, 4 * 2**step, 3) for step in range(1, 14)]


def test_approx_heavy_regions(answer):
    runs = [
        run(0, region=region)
        for region in ["Most"] * 397 + ["Just enough"] * 2 + ["Too few"]
    ]
    assert answer(estimates.approx_heavy_regions, "*", sim_runs=runs) == [
        ("Just enough", 2, 400),
        ("Most", 397, 400),
    ]
