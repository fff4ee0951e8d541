"""Test multi-pass operators against brute force, with thresholds lowered so small inputs cover every code path."""

import random
import statistics
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from seamline.operators.chains import resolve_chains
from seamline.operators.clipping import compute_sigma_clipped_means
from seamline.operators.medians import compute_exact_medians
from seamline.operators.ordering import with_neighbours, write_sorted
from tests.brute_force import compute_clipping_stats
from tests.comparison import rows
from tests.inputs import make_df


def as_rows(groups: dict) -> list[tuple]:
    return [(key, float(value)) for key, values in groups.items() for value in values]


@pytest.mark.parametrize("max_rows_per_bucket", [3, 100_000])
def test_exact_medians(spark, max_rows_per_bucket):
    rng = np.random.default_rng(1)
    groups = {
        "even": rng.normal(30000, 50, 2000),
        "odd, both signs": rng.normal(0, 1e5, 501),
        "nearly equal": np.append(1 + rng.integers(0, 500, 400) * 1e-15, 1.001),
        "two clumps": [1.0] * 50 + [1e12] * 50,
        "all equal": [0.0, -0.0] * 20,
        None: [-7.0],
    }
    medians_df = compute_exact_medians(
        make_df(spark, "key string, x double", as_rows(groups)),
        ["key"],
        "x",
        "1",
        max_rows_per_bucket,
    )
    assert {key: (n, median) for key, n, median in rows(medians_df)} == {
        key: (len(values), statistics.median(values)) for key, values in groups.items()
    }


def test_weighted_medians(spark):
    counts_df = make_df(
        spark,
        "key int, x double, n bigint",
        [(1, 1.0, 3), (1, 2.0, 1), (1, 9.0, 4), (2, 1.0, 1), (2, 5.0, 2)],
    )
    assert rows(compute_exact_medians(counts_df, ["key"], "x", weight="n")) == [
        (1, 8, 5.5),
        (2, 3, 5.0),
    ]


@pytest.mark.parametrize("resolution", [0.5, 1024])
def test_sigma_clipped_means_are_independent_of_resolution(spark, resolution):
    rng = np.random.default_rng(2)
    groups = {
        "heavy tails": 30000 + 2000 * rng.standard_t(3, 3000),
        "unit errors": np.append(rng.normal(30000, 2000, 300), [30, 3e6, 3.1e6]),
        "exactly three deviations": [100] * 17 + [97, 103],
        "all equal": [0.1] * 30,
        "equal but one": [0.1] * 30 + [5],
        None: [5],
    }
    clipped_df = compute_sigma_clipped_means(
        make_df(spark, "key string, x double", as_rows(groups)),
        ["key"],
        "x",
        resolution=resolution,
    )
    assert {key: stats for key, *stats in rows(clipped_df)} == {
        key: pytest.approx(compute_clipping_stats(values))
        for key, values in groups.items()
    }


def follow_links(links: dict, name: str | None) -> tuple:
    visited = [name]
    while True:
        targets = links.get(visited[-1], {visited[-1]})
        target = next(iter(targets))
        if len(targets) > 1 or target is None:
            return "ambiguous" if len(targets) > 1 else "incomplete", None, None
        if target == visited[-1]:
            return "resolved", target, len(visited) - 1
        if target in visited:
            return "cycle", None, None
        visited.append(target)


@pytest.mark.parametrize("broadcast_threshold", ["10m", -1])
def test_resolves_chains_of_any_length(spark, configure, broadcast_threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    rng = random.Random(3)
    names = [None, *map(str, range(40))]
    edges = [
        (scope, name, rng.choice(names))
        for scope in range(6)
        for name in rng.sample(names, 38) + rng.sample(names, 1)
    ]
    edges += [(None, str(step), str(step + 1)) for step in range(300)] * 2
    edges += [
        (7, str(step), str(step + 1 if step < 150 else 70)) for step in range(151)
    ]
    links = defaultdict(lambda: defaultdict(set))
    for scope, name, target in edges:
        links[scope][name].add(target)

    resolved_df = resolve_chains(
        make_df(spark, "scope int, name string, target string", edges),
        ["scope"],
        ["name"],
        ["target"],
    )
    expected = {
        (scope, name, *follow_links(graph, name))
        for scope, graph in links.items()
        for name in graph
    }
    assert {row[2] for row in expected} == {
        "resolved",
        "ambiguous",
        "incomplete",
        "cycle",
    }
    assert sorted(rows(resolved_df), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("min_hot_rows", [10, 100_000])
def test_lag_and_lead_across_range_partitions_of_hot_key(
    spark, configure, min_hot_rows
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(4)
    events = [
        (rng.choice([None, None, None, "a", "z"]), ts, rng.choice([None, ts]))
        for ts in range(200)
    ]
    df = make_df(spark, "key string, at int, x int", rng.sample(events, len(events)))
    result = rows(with_neighbours(df, ["key"], ["at"], "x", "at", min_hot_rows))
    for key in (None, "a", "z"):
        key_events = [event for event in events if event[0] == key]
        lag_values, lead_values = [None] + [x for _, _, x in key_events], [
            ts for _, ts, _ in key_events[1:]
        ] + [None]
        expected = [
            (*event, i + 1, lag_values[i], lead_values[i])
            for i, event in enumerate(key_events)
        ]
        assert [row for row in result if row[0] == key] == expected


def test_write_sorted_splits_hot_key_and_preserves_input_order_for_ties(
    spark, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(5)
    input_rows = [
        (rng.choice(["hot"] * 12 + ["", "Z", "a", "é", "𝒳", "ｚ", None]), i)
        for i in range(800)
    ]
    expected = sorted(input_rows, key=lambda row: (row[0] is None, row[0] or ""))

    numbered_df = write_sorted(
        make_df(spark, "label string, place int", input_rows),
        ["label"],
        str(tmp_path / "sorted"),
    )

    files = [
        pq.read_table(path).to_pylist()
        for path in sorted((tmp_path / "sorted").glob("part-*"))
    ]
    assert [tuple(row.values()) for file in files for row in file] == expected
    assert max(map(len, files)) < len(input_rows) / 4
    assert rows(numbered_df) == [
        (row_no, *row) for row_no, row in enumerate(expected, start=1)
    ]
