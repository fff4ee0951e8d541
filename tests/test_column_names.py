"""The operators on columns as the published files name them, such as ``size.class`` and ``2005``."""

import pytest

from seamline import Grid, SchemaError, Tables, current_edition, execute
from seamline.jobs.assumptions import export_assumptions
from seamline.operators.columns import select_columns
from seamline.operators.crosswalk import audit_crosswalk
from seamline.operators.currency import rebase_currency
from seamline.operators.joins import join_on, join_skewed
from seamline.operators.lookups import lookup, strict_lookup
from seamline.operators.medians import compute_exact_medians
from seamline.operators.merges import get_latest_per_key, upsert
from seamline.operators.ordering import with_neighbours, write_sorted
from seamline.operators.reshape import (
    clone_category,
    derive_share_rows,
    compute_group_means,
    pivot_longer,
    pivot_wider,
)
from seamline.operators.series import complete_grid, fill_wide_series, interpolate
from seamline.operators.splice import align_sources, splice
from seamline.sources.csv import read_csv
from tests.comparison import rows
from tests.inputs import assumption, make_df, write_tables

KEY = ["size.class"]
YEARS = {2005: "2005", 2010: "2010", 2015: "2015"}
GRID = Grid(2005, 2015, 5)


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("published")
    records = [
        assumption(row_id=1, size_class="Large", y2005=1.5, y2010=None, y2015=2.5),
        assumption(row_id=2, size_class="Small", y2005=4.5, y2010=5.5, y2015=6.5),
    ]
    execute(
        export_assumptions,
        Tables(spark, write_tables(base_dir, {"assumptions": records})),
        str(base_dir / "output"),
    )
    df = read_csv(
        spark, current_edition(spark, str(base_dir / "output")).path("assumptions")
    )
    return select_columns(df, [*KEY, *YEARS.values()])


@pytest.fixture(scope="module")
def long(published):
    return pivot_longer(
        published, "model year", list(YEARS), **{"$/veh.": list(YEARS.values())}
    )


def test_reshaping(published, long):
    assert rows(long)[:3] == [
        ("Large", 2005, 1.5),
        ("Large", 2010, None),
        ("Large", 2015, 2.5),
    ]
    assert rows(
        pivot_wider(long, KEY, "model year", "$/veh.", YEARS).drop("doubled")
    ) == rows(published)
    assert rows(compute_group_means(published.union(published), KEY, ["2005"])) == [
        ("Large", 2, 1.5),
        ("Small", 2, 4.5),
    ]
    assert rows(clone_category(published, *KEY, "Small", "Tiny"))[-1] == (
        "Tiny",
        4.5,
        5.5,
        6.5,
    )
    assert rows(derive_share_rows(published, *KEY, "Small", "Twice", 2.0, ["2005"]))[
        -1
    ] == ("Twice", 9, 5.5, 6.5)


def test_series(published, long):
    assert rows(fill_wide_series(published, YEARS))[0] == ("Large", 2, 1.5, 2, 2.5)
    non_null_df = long.where("`$/veh.` IS NOT NULL")
    assert rows(complete_grid(non_null_df, KEY, "model year", GRID))[1] == (
        "Large",
        2010,
        None,
        True,
    )
    assert rows(interpolate(non_null_df, KEY, "model year", "$/veh.", GRID))[1] == (
        "Large",
        2010,
        2,
        0,
    )
    doubled_df = non_null_df.selectExpr(
        "`size.class`", "`model year`", "2 * `$/veh.` AS `$/veh.`"
    )
    aligned_df = align_sources(
        non_null_df, doubled_df, KEY, "model year", {"cost": "$/veh."}, GRID, 2015
    )
    spliced_df = splice(aligned_df, "model year", GRID, 2015)
    assert rows(select_columns(spliced_df, [*KEY, "value"]))[:3] == [
        ("Large", 3),
        ("Large", 4),
        ("Large", 5),
    ]


def test_joins_and_merges(spark, configure, published, long):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    updates_df = make_df(spark, "`size.class` string, `2005` double", [("Small", 9.0)])
    for join in (join_on, join_skewed):
        assert rows(
            select_columns(
                join(published, updates_df, KEY), ["2005_left", "2005_right"]
            )
        ) == [(4.5, 9)]
    assert rows(upsert(published, updates_df, KEY)) == [
        ("Large", 1.5, None, 2.5),
        ("Small", 9, None, None),
    ]
    assert rows(get_latest_per_key(long, KEY, ["model year"])) == [
        ("Large", 2015, 2.5),
        ("Small", 2015, 6.5),
    ]
    assert rows(audit_crosswalk(published, KEY, "2005")) == [
        ("Large", 1.5, 1, 1),
        ("Small", 4.5, 1, 1),
    ]
    price_index_df = make_df(
        spark, "year int, deflator double", [(2005, 1.0), (2015, 2.0)]
    )
    assert rows(rebase_currency(long, price_index_df, "model year", 2015, ["$/veh."]))[
        0
    ] == ("Large", 2005, 3, 2)


def test_ordering(long, tmp_path):
    assert rows(write_sorted(long, ["$/veh."], str(tmp_path / "sorted")))[1] == (
        2,
        "Large",
        2015,
        2.5,
    )
    for min_hot_rows in (0, 100):
        neighbours_df = with_neighbours(
            long, KEY, ["model year"], "$/veh.", "model year", min_hot_rows
        )
        assert rows(neighbours_df)[1] == ("Large", 2010, None, 2, 1.5, 2015)


def test_lookup_preserves_existing_status_column(spark, published):
    drafts_df = published.selectExpr(
        "`size.class`", "if(`2005` > 2, 'draft', NULL) AS status"
    )
    mapping_df = make_df(
        spark, "`size.class` string, `sub.sector` string", [("Small", "Cars")]
    )
    result_df = lookup(drafts_df, mapping_df, KEY, ["sub.sector"])
    assert result_df.columns == [*KEY, "status", "lookup_status", "sub.sector"]
    assert rows(result_df) == [
        ("Large", None, "unmatched", None),
        ("Small", "draft", "ok", "Cars"),
    ]
    assert (
        rows(
            strict_lookup(
                drafts_df.where("status = 'draft'"), mapping_df, KEY, ["sub.sector"]
            )
        )
        == rows(result_df)[1:]
    )


def test_operators_requiring_plain_identifiers_reject_special_names(published):
    with pytest.raises(SchemaError, match="2005"):
        compute_exact_medians(published, KEY, "2005")
