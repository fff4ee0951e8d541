"""Test reports and streams against hand-computed values, using a 2025 anchor year and 2020 dollars.

In 2020 dollars, the simulated price is 80 in 2020, 96 in 2023 and 100 in 2025. The outlook price is 144 in 2023 and
120 in 2025, then falls by 10% every five years. The anchor ratio is therefore 1.2 in 2025, versus 1.5 in 2023.
"""

from datetime import timedelta

import pytest

from seamline import Feed, IntegrityError, Tables
from seamline import vocabulary as V
from seamline.plans.basis import ROLLOVER
from seamline.queries import estimates, harmonization, review
from seamline.streaming import outlook, runs
from tests.comparison import rows
from tests.inputs import (
    JANUARY,
    assumption,
    make_valid_tables,
    make_outlook_row,
    run,
    write_tables,
)

LEVELS = {2005: 50.0, 2020: 100.0, 2022: 110.0, 2023: 125.0}
IN_2020_DOLLARS = "Modeled Vehicle Price (2020$)"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    def get_received_at(year: int):
        return JANUARY + timedelta(seconds=year)

    outlook_prices = {2025: 120.0, 2030: 108.0, 2035: 97.2, 2040: 87.48}
    tables = {
        "price_index": [
            {"year": year, "deflator": deflator} for year, deflator in LEVELS.items()
        ],
        "sim_runs": [
            run(year, year=year, msrp=price * 1.25, received_at=get_received_at(year))
            for year, price in {2020: 80, 2023: 96, 2025: 100}.items()
        ],
        "outlook": [
            make_outlook_row(year=2023, value=144 * 1.1),
            *(
                make_outlook_row(year=year, value=price, metric=IN_2020_DOLLARS)
                for year, price in outlook_prices.items()
            ),
            make_outlook_row(year=2030, value=54 * 1.1, scenario="Advanced"),
        ],
        "assumptions": [assumption(row_id=1)],
    }
    return write_tables(tmp_path_factory.mktemp("basis"), make_valid_tables() | tables)


@pytest.mark.parametrize(
    ("query", "condition", "expected"),
    [
        (
            harmonization.anchor_ratio,
            "true",
            {"simulation_value": 100, "outlook_value": 120, "ratio": 1.2},
        ),
        (
            harmonization.baseline_to_2100,
            "year = 2010",
            {"unit": "2020$/veh", "value": 96},
        ),
        (
            harmonization.scenario_projections,
            "year = 2020 AND scenario = 'HiTech'",
            {"factor": 1, "value": 96},
        ),
        (
            harmonization.scenario_projections,
            "year = 2030 AND scenario = 'HiTech'",
            {"unit": "2020$/veh", "value": 54},
        ),
        (
            review.baseline_provenance,
            "year = 2025",
            {"origin": "observed", "value": 120},
        ),
        (
            review.splice_break_report,
            "true",
            {"rate_before": 1.25**0.2, "rate_after": 0.9**0.2},
        ),
        (
            review.anchor_sensitivity,
            "true",
            {"ratio_2025": 1.2, "max_ratio": 1.5, "high_2005": 120},
        ),
        (
            review.assumptions_change_report,
            "year = 2020",
            {"old_value": 2, "new_value": 96, "change_type": "replaced"},
        ),
        (
            estimates.baseline_trend_extrapolation,
            "year = 2045",
            {"n_points": 3, "value": 87.48 * 0.9},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_reports_use_configured_basis(spark, folder, query, condition, expected):
    [row] = (
        query(spark, folder, basis=ROLLOVER)
        .where(f"variable = '{V.PURCHASE_COST}' AND {condition}")
        .collect()
    )
    assert {name: row[name] for name in expected} == pytest.approx(expected)


@pytest.mark.parametrize(
    ("job", "condition", "figure_sql", "expected"),
    [
        (runs.track_simulation_means, "year = 2023", "purchase_cost", 96),
        (
            outlook.track_outlook_factors,
            "advanced_factor IS NOT NULL",
            "advanced_factor",
            0.5,
        ),
        (
            outlook.track_anchor_readiness,
            "ready_at IS NOT NULL",
            "unix_seconds(ready_at) % 86400",
            2025,
        ),
    ],
    ids=["means", "factors", "readiness"],
)
def test_streams_use_configured_basis_and_reject_change_on_restart(
    spark, folder, tmp_path, job, condition, figure_sql, expected
):
    result_df = job(
        Feed(Tables(spark, folder), str(tmp_path), state_partitions=1, basis=ROLLOVER)
    )
    assert rows(result_df.where(condition).selectExpr(figure_sql)) == [
        (pytest.approx(expected),)
    ]
    with pytest.raises(IntegrityError, match="another anchor"):
        job(Feed(Tables(spark, folder), str(tmp_path)))
