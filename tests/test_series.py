import math
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from seamline import Grid
from seamline.operators.series import complete_grid, fill_wide_series, interpolate
from seamline.operators.splice import align_sources, compare_sources, splice
from seamline.vocabulary import GRID
from tests.comparison import rows
from tests.inputs import make_df

POINTS_SCHEMA = "key int, year int, value double"

values = st.one_of(
    st.floats(-1e6, 1e6), st.floats(1, 2), st.sampled_from([None, math.nan])
)
keys = st.one_of(st.none(), st.integers(0, 12))
grids = st.builds(Grid, st.integers(-30, 5), st.integers(-10, 80), st.integers(1, 7))


def expected_series(
    points: list[tuple], times: set[int], hold_ends: bool
) -> dict[int, float | None]:
    values_by_time = defaultdict(list)
    for time, value in points:
        if value is not None and not math.isnan(value):
            values_by_time[time].append(value)
    if len(values_by_time) < 2:
        return dict.fromkeys(times)
    known_times = sorted(values_by_time)
    means = [np.mean(values_by_time[time]) for time in known_times]
    return {
        time: (
            pytest.approx(np.interp(time, known_times, means), abs=1e-6)
            if hold_ends or known_times[0] <= time <= known_times[-1]
            else None
        )
        for time in times
    }


def test_complete_grid_adds_missing_years_and_keeps_off_grid_years(spark):
    df = make_df(
        spark,
        POINTS_SCHEMA,
        [(1, 2015, 10.0), (1, 2015, 10.0), (1, 2023, 26.0), (1, 2030, 12.0)],
    )
    result_df = complete_grid(df, ["key"], "year", GRID)
    assert rows(result_df.where("NOT added").drop("added")) == rows(df)
    assert rows(result_df.where("added")) == [
        (1, year, None, True) for year in GRID.points if year not in (2015, 2030)
    ]


def test_complete_grid_spanning_multiple_bitmasks(spark):
    result_df = complete_grid(
        make_df(spark, POINTS_SCHEMA, [(1, 63, 1.0), (1, 64, 1.0), (1, 130, 1.0)]),
        ["key"],
        "year",
        Grid(0, 140),
    )
    assert [year for _, year, _, _ in rows(result_df)] == list(range(141))


@pytest.mark.parametrize(
    ("hold_ends", "before", "after"), [(True, 10.0, 12.0), (False, None, None)]
)
def test_interpolation_with_and_without_constant_extrapolation(
    spark, hold_ends, before, after
):
    df = make_df(
        spark, POINTS_SCHEMA, [(1, 2015, 10.0), (1, 2023, 26.0), (1, 2030, 12.0)]
    )
    actual = dict(
        rows(
            interpolate(df, ["key"], "year", "value", GRID, hold_ends).select(
                "year", "value"
            )
        )
    )
    interior = {2015: 10.0, 2020: 20.0, 2023: 26.0, 2025: 22.0, 2030: 12.0}
    assert actual == {
        2005: before,
        2010: before,
        **interior,
        **dict.fromkeys(range(2035, 2101, 5), after),
    }


def test_duplicate_times_are_averaged_into_one_observation(spark):
    data = [
        (1, 2010, 10.0),
        (1, 2010, 20.0),
        (1, 2015, None),
        (1, 2020, 25.0),
        (2, 2010, 1.0),
        (2, 2010, 2.0),
    ]
    result_df = interpolate(
        make_df(spark, POINTS_SCHEMA, data), ["key"], "year", "value", hold_ends=True
    )
    assert rows(result_df) == [
        (1, 2010, 15.0, 2),
        (1, 2015, 20.0, 0),
        (1, 2020, 25.0, 1),
        (2, 2010, None, 2),
    ]


def test_gap_after_infinity_is_null_not_forward_filled(spark):
    df = make_df(spark, POINTS_SCHEMA, [(1, 0, 1.0), (1, 2, math.inf), (1, 4, 1.0)])
    result_df = interpolate(df, ["key"], "year", "value", Grid(0, 5), hold_ends=True)
    assert [row[2] for row in rows(result_df)] == [
        1.0,
        math.inf,
        math.inf,
        None,
        1.0,
        1.0,
    ]


@given(
    st.lists(st.tuples(keys, st.integers(-40, 40), values), min_size=40, max_size=120),
    grids,
    st.booleans(),
)
def test_interpolation_matches_numpy(spark, points, grid, hold_ends):
    actual = rows(
        interpolate(
            make_df(spark, POINTS_SCHEMA, points).repartition(3),
            ["key"],
            "year",
            "value",
            grid,
            hold_ends,
        )
    )
    for key in {key for key, _, _ in points}:
        key_points = [
            (time, value) for row_key, time, value in points if row_key == key
        ]
        expected = expected_series(
            key_points, {time for time, _ in key_points} | set(grid.points), hold_ends
        )
        assert [
            (time, value) for row_key, time, value, _ in actual if row_key == key
        ] == sorted(expected.items())


@given(
    st.lists(st.tuples(*[st.one_of(st.none(), values)] * 6), min_size=30, max_size=60),
    st.booleans(),
)
def test_wide_interpolation_matches_numpy(spark, wide_rows, hold_ends):
    times = [1990, 2005, 2010, 2023, 2025, 2100]
    year_schema = ", ".join(f"y{time} double" for time in times)
    df = make_df(
        spark,
        f"id int, {year_schema}",
        [(row_id, *row) for row_id, row in enumerate(wide_rows)],
    )
    actual = rows(fill_wide_series(df, {time: f"y{time}" for time in times}, hold_ends))
    for row, (_, n_known, *result) in zip(wide_rows, actual, strict=True):
        assert n_known == sum(
            value is not None and not math.isnan(value) for value in row
        )
        assert dict(zip(times, result)) == expected_series(
            list(zip(times, row)), set(times), hold_ends
        )


class TestSplice:
    secondary = {2015: 80.0, 2020: 90.0, 2023: 100.0, 2025: 105.0, 2030: 110.0}

    @staticmethod
    def align(spark, secondary: dict, trusted: dict, anchor: int = 2023):
        source_dfs = [
            make_df(
                spark,
                "key int, year int, x double",
                [(None, *point) for point in source.items()],
            )
            for source in (secondary, trusted)
        ]
        return align_sources(*source_dfs, ["key"], "year", {"cost": "x"}, GRID, anchor)

    def spliced(
        self, spark, secondary: dict, trusted: dict, anchor: int = 2023
    ) -> dict:
        spliced_df = splice(
            self.align(spark, secondary, trusted, anchor), "year", GRID, anchor
        )
        return dict(rows(spliced_df.where("anchored").select("year", "value")))

    @pytest.mark.parametrize("scale", [1, 1000])
    def test_rescales_history_and_uses_trusted_source_after_anchor(self, spark, scale):
        secondary = {year: value * scale for year, value in self.secondary.items()}
        spliced = self.spliced(
            spark,
            secondary,
            {2020: 1.0, 2023: 120.0, 2025: 118.0, 2027: 5.0, 2030: None},
        )
        assert spliced == pytest.approx(
            {2005: 96, 2010: 96, 2015: 96, 2020: 108, 2025: 118}
        )

    def test_off_grid_anchor_must_exist_in_secondary_source(self, spark):
        trusted = {2023: 120.0, 2025: 118.0}
        assert self.spliced(spark, {2020: 90.0, 2026: 110.0}, trusted) == {}
        assert self.spliced(spark, {2020: 90.0, 2023: None, 2026: 110.0}, trusted)[
            2020
        ] == pytest.approx(108)

    def test_matches_trusted_value_at_on_grid_anchor(self, spark):
        assert self.spliced(
            spark, {2020: 90.0, 2030: 110.0}, {2025: 50.0}, anchor=2025
        )[2025] == pytest.approx(50)

    def test_excludes_series_missing_from_secondary_source(self, spark):
        aligned = self.align(spark, {}, {2023: 120.0, 2025: 118.0})
        assert splice(aligned, "year", GRID, 2023).isEmpty()
        assert compare_sources(aligned, "ours", "theirs").isEmpty()
