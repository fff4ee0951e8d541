"""Test source cleaning against hand-calculated results, using synthetic data quality issues."""

import math
from datetime import timedelta

import pytest

from seamline import Tables, current_edition, execute, scratch
from seamline.jobs.cleaning import clean_sources
from seamline.plans.cleaning import clean_outlook, clean_runs
from tests.comparison import get_physical_plan, rows
from tests.inputs import (
    JANUARY,
    PETROL_CAR,
    make_valid_tables,
    make_outlook_row,
    make_df,
    run,
    write_tables,
)

LATER = JANUARY + timedelta(days=9)
MISSPELT_CAR = PETROL_CAR.lower() + " "

RUNS = [
    *[run(1, msrp=100.0)] * 3,
    run(2, msrp=120.0, powertrain="petrl", vehicle_class="Compact\N{NO-BREAK SPACE}"),
    *[run(3, msrp=11_000.0, mpgge=0.0, wh_per_mile=0.0)] * 2,
    run(4, msrp=math.nan, mpgge=60.0),
    run(5, msrp=55.0, year=2020),
    run(6, msrp=-1.0, powertrain="Steam"),
]
FIGURES = [
    make_outlook_row(value=100.0),
    make_outlook_row(value=150.0, received_at=LATER),
    *[make_outlook_row(value=200.0, received_at=LATER, vehicle_detail=MISSPELT_CAR)]
    * 2,
    make_outlook_row(value=200.0, received_at=LATER),
    make_outlook_row(value=None, received_at=LATER + timedelta(days=1)),
]


@pytest.fixture(scope="module")
def edition(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("cleaning")
    tables = make_valid_tables() | {"sim_runs": RUNS, "outlook": FIGURES}
    tables["powertrain_map"][0]["vehicle_detail_display"] = PETROL_CAR
    input_dir = write_tables(base_dir / "input", tables)
    execute(clean_sources, Tables(spark, input_dir), str(base_dir / "output"))
    return current_edition(spark, str(base_dir / "output"))


def test_cleaned_tables_pass_source_validation(spark, edition):
    cleaned = Tables(spark, str(edition.folder))
    cleaned.check("sim_runs", "outlook")
    runs_df = cleaned["sim_runs"].select(
        "run_id", "powertrain", "vehicle_class", "msrp", "mpgge", "wh_per_mile"
    )
    assert rows(runs_df) == [
        (1, "Petrol", "Compact", 100, 30, None),
        (2, "Petrol", "Compact", 120, 30, None),
        (3, "Petrol", "Compact", 110, 40, None),
        (4, "Petrol", "Compact", 110, 60, None),
        (5, "Petrol", "Compact", 55, 30, None),
        (6, "Steam", "Compact", None, 30, None),
    ]
    assert rows(cleaned["outlook"].select("vehicle_detail", "value")) == [
        (PETROL_CAR, 200)
    ]


def test_every_repair_is_logged(edition):
    assert rows(edition.read("sim_runs_repairs")) == [
        (2, "replaced_label", "powertrain", "petrl", "Petrol"),
        (2, "replaced_label", "vehicle_class", "Compact\N{NO-BREAK SPACE}", "Compact"),
        (3, "filled_measure", "mpgge", "0.0", "40.0"),
        (3, "filled_measure", "msrp", None, "110.0"),
        (3, "removed_measure", "wh_per_mile", "0.0", None),
        (3, "removed_price", "msrp", "11000.0", None),
        (4, "filled_measure", "msrp", "NaN", "110.0"),
        (6, "removed_measure", "msrp", "-1.0", None),
    ]
    label_repairs_df = edition.read("outlook_repairs").select(
        "value", "n_rows", "old_value", "new_value"
    )
    assert rows(label_repairs_df) == [(200, 2, MISSPELT_CAR, PETROL_CAR)]


def test_dropped_rows_are_quarantined_with_original_values(edition):
    duplicates_df = edition.read("sim_runs_quarantine").select(
        "run_id", "msrp", "reason", "n_rows"
    )
    assert rows(duplicates_df) == [(1, 100, "copy", 2), (3, 11_000, "copy", 1)]
    assert rows(
        edition.read("outlook_quarantine").groupBy("value", "reason").sum("n_rows")
    ) == [
        (None, "bad_value", 1),
        (100, "superseded", 1),
        (150, "superseded", 1),
        (200, "copy", 2),
    ]


def test_cleaning_recovers_series_missing_from_raw_baseline(edition):
    anchor_value = 200 * 91.988 / 133.636
    changes_df = edition.read("baseline_changes").select(
        "year", "raw_value", "clean_value"
    )
    assert rows(changes_df) == [
        (year, None, pytest.approx(anchor_value * 55 / 110))
        for year in (2005, 2010, 2015, 2020)
    ]


@pytest.mark.parametrize(
    ("name", "clean"), [("sim_runs", clean_runs), ("outlook", clean_outlook)]
)
def test_independent_rows_are_not_shuffled_or_staged(
    spark, tmp_path, monkeypatch, name, clean
):
    runs = [
        run(n, region=f"R{n // 2}", mpgge=30.0 if n else None, wh_per_mile=0.0)
        for n in [1, *range(1000)]
    ]
    outlook_rows = [make_outlook_row(region=f"R{n}") for n in [1, *range(1000)]]
    source_df = Tables(
        spark, write_tables(tmp_path, {"sim_runs": runs, "outlook": outlook_rows})
    )[name]
    corrections_df = scratch.stage(
        make_df(spark, "field_name string, label string, suggestion string", [])
    )
    staged_dfs = []
    original_write = scratch.write_table
    monkeypatch.setattr(
        scratch,
        "write_table",
        lambda *args: staged_dfs.append(original_write(*args)) or staged_dfs[-1],
    )
    monkeypatch.setattr(scratch.Folder, "remove", lambda folder: None)

    cleaned = clean(source_df, corrections_df)
    assert (cleaned.rows.count(), cleaned.dropped.count()) == (1000, 1)
    assert sum(df.count() for df in staged_dfs if "region" in df.columns) < 100
    assert "SortMergeJoin" not in get_physical_plan(cleaned.rows)
