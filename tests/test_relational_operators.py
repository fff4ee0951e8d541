import math

import pytest
from pyspark.sql import functions as F

from seamline import IntegrityError, SchemaError
from seamline.operators import columns, joins, lookups, merges, reshape
from seamline.operators.crosswalk import compose_crosswalk, rollup_by_mapping
from seamline.operators.currency import rebase_currency
from seamline.operators.scenarios import with_rounded_ratios, pivot_scenario_means
from tests.comparison import get_physical_plan, rows
from tests.inputs import make_df


class TestColumns:
    @pytest.fixture
    def export(self, spark):
        return make_df(
            spark, "`size.class` int, `Price, {2023$}` int, `Odd``One` int", [(1, 2, 3)]
        )

    def test_handles_special_characters_in_column_names(self, export):
        selected_df = columns.select_columns(
            export, {"Odd`One": "odd", "size.class": "size_class"}
        )
        assert selected_df.first().asDict() == {"odd": 3, "size_class": 1}
        assert columns.drop_columns(export, ["size.class"]).columns == [
            "Price, {2023$}",
            "Odd`One",
        ]
        assert columns.lowercase_columns(export).columns == [
            "size.class",
            "price, {2023$}",
            "odd`one",
        ]

    def test_rename_can_swap_column_names(self, spark):
        swapped_df = columns.rename_columns(
            make_df(spark, "a int, b int", [(1, 2)]), {"a": "b", "b": "a"}
        )
        assert swapped_df.first().asDict() == {"b": 1, "a": 2}

    @pytest.mark.parametrize(
        "operator",
        [columns.select_columns, columns.drop_columns, columns.rename_columns],
    )
    def test_missing_column_raises_schema_error(self, export, operator):
        with pytest.raises(SchemaError, match="Size.Class"):
            operator(export, {"Size.Class": "other"})

    def test_lowercase_raises_on_name_collision(self, spark):
        with pytest.raises(SchemaError, match="notes"):
            columns.lowercase_columns(
                spark.range(1).selectExpr("id AS Notes", "id AS notes")
            )


class TestJoins:
    @pytest.mark.parametrize(
        ("how", "expected"),
        [
            ("inner", [(None, "b", "x"), (None, "b", "y")]),
            ("left", [(None, "b", "x"), (None, "b", "y"), (1, "a", None)]),
            ("semi", [(None, "b")]),
            ("anti", [(1, "a")]),
        ],
    )
    def test_join_is_null_safe(self, spark, how, expected):
        left_df = make_df(spark, "key int, value string", [(1, "a"), (None, "b")])
        right_df = make_df(
            spark, "id int, value string", [(None, "x"), (None, "y"), (0, "z")]
        )
        joined_df = joins.join_on(left_df, right_df, {"key": "id"}, how)
        assert rows(joined_df) == expected
        assert joined_df.columns == (
            ["key", "value"]
            if how in ("semi", "anti")
            else ["key", "value_left", "value_right"]
        )

    @pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
    def test_salting_splits_hot_keys_without_changing_results(
        self, spark, configure, how
    ):
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
        configure("spark.sql.adaptive.enabled", False)
        key_expr = "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN -1 WHEN 2 THEN 2 ELSE id END AS key"
        left_df = spark.range(6000, numPartitions=12).selectExpr("id", key_expr)
        right_df = spark.range(3000).selectExpr(
            "int(nullif(id DIV 2 * 2, 0)) AS code", "id AS x"
        )

        joined_df = joins.join_skewed(left_df, right_df, {"key": "code"}, how)
        assert rows(joined_df) == rows(
            joins.join_on(left_df, right_df, {"key": "code"}, how)
        )
        hot_keys_df = joined_df.selectExpr("key", "spark_partition_id() AS task").where(
            "key IS NULL OR key = -1"
        )
        assert (
            min(
                n
                for _, n in rows(
                    hot_keys_df.groupBy("key").agg(F.count_distinct("task"))
                )
            )
            > 1
        )

    @pytest.fixture
    def mapping(self, spark):
        return make_df(
            spark,
            "key string, name string",
            [
                ("one", "a"),
                ("twice", "b"),
                ("twice", "b"),
                ("blank", None),
                (None, "c"),
            ],
        )

    def test_lookup_reports_status_and_preserves_row_count(self, spark, mapping):
        keys_df = make_df(
            spark,
            "key string",
            [("one",), ("twice",), ("blank",), ("absent",), (None,)],
        )
        assert rows(lookups.lookup(keys_df, mapping, ["key"], ["name"])) == [
            (None, "ok", "c"),
            ("absent", "unmatched", None),
            ("blank", "incomplete", None),
            ("one", "ok", "a"),
            ("twice", "ambiguous", None),
        ]

    @pytest.mark.parametrize("key", ["absent", "blank", "twice"])
    def test_strict_lookup_raises_eagerly_and_reports_key(self, spark, mapping, key):
        with pytest.raises(IntegrityError, match=key):
            lookups.strict_lookup(
                make_df(spark, "key string", [("one",), (key,)]),
                mapping,
                ["key"],
                ["name"],
            )

    def test_strict_lookup_ignores_unused_invalid_mapping_rows(self, spark, mapping):
        assert rows(
            lookups.strict_lookup(
                make_df(spark, "key string", [("one",)]), mapping, ["key"], ["name"]
            )
        ) == [("one", "ok", "a")]

    def test_upsert_replaces_whole_rows_and_is_idempotent(self, spark):
        target_df = make_df(
            spark,
            "key string, early int, late int",
            [("a", 1, 1), (None, 2, 2), (None, 3, 3)],
        )
        updates_df = make_df(spark, "key string, early int", [(None, 8), ("c", 9)])
        merged_df = merges.upsert(target_df, updates_df, ["key"])
        assert (
            rows(merged_df)
            == rows(merges.upsert(merged_df, updates_df, ["key"]))
            == [(None, 8, None), ("a", 1, 1), ("c", 9, None)]
        )

    def test_filter_newer_records_drops_stale_rows(self, spark):
        incoming_df = make_df(
            spark,
            "key string, at int",
            [("old", 1), ("same", 2), ("new", 3), ("new", 4), (None, 1)],
        )
        existing_df = make_df(
            spark, "key string, at int", [("old", 2), ("same", 2), ("new", 2)]
        )
        assert rows(
            merges.filter_newer_records(incoming_df, existing_df, ["key"], ["at"])
        ) == [(None, 1), ("new", 4)]

    @pytest.mark.parametrize(("max_rows", "is_broadcast"), [(100, True), (99, False)])
    def test_broadcast_if_small_respects_row_limit(
        self, spark, configure, max_rows, is_broadcast
    ):
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
        joined_df = joins.join_on(
            spark.range(1000),
            joins.broadcast_if_small(spark.range(100), max_rows),
            ["id"],
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
        assert joined_df.count() == 100


class TestReshaping:
    def test_pivot_round_trip_spanning_multiple_bitmasks(self, spark):
        year_cols = {year: f"y{year}" for year in range(2000, 2070)}
        wide_df = make_df(
            spark,
            "id int, " + ", ".join(f"{c} int" for c in year_cols.values()),
            [(1, None, *range(69))],
        )
        long_df = reshape.pivot_longer(
            wide_df, "year", list(year_cols), value=list(year_cols.values())
        )
        assert long_df.count() == 70
        round_trip_df = reshape.pivot_wider(long_df, ["id"], "year", "value", year_cols)
        assert rows(reshape.require_unique_cells(round_trip_df, ["id"])) == rows(
            wide_df
        )

    def test_duplicate_pivot_cells_raise_even_if_null(self, spark):
        long_df = make_df(
            spark,
            "id string, label string, x int",
            [("fine", "a", 1), ("bad", "a", None), ("bad", "a", None)],
        )
        pivoted_df = reshape.pivot_wider(
            long_df, ["id"], "label", "x", {"a": "a", "b": "b"}
        )
        with pytest.raises(IntegrityError, match="bad"):
            reshape.require_unique_cells(pivoted_df, ["id"])

    def test_deriving_rows_preserves_original_rows(self, spark):
        df = make_df(
            spark,
            "label string, x double",
            [("big", 100.0), ("small", 1.0), (None, 2.0)],
        )
        assert rows(reshape.clone_category(df, "label", "big", "truck")) == rows(df) + [
            ("truck", 100.0)
        ]
        assert rows(
            reshape.derive_share_rows(df, "label", "big", "tax", 0.09, ["x"])
        ) == rows(df) + [("tax", 9.0)]


def test_crosswalk_handles_one_to_many_mappings_exclusions_and_overrides(spark):
    first_df = make_df(
        spark,
        "source string, bridge string",
        [("two", "b"), ("none", "z"), ("PHEV", "b"), ("HEV", "a"), (None, "a")],
    )
    second_df = make_df(
        spark,
        "bridge string, target string",
        [("a", "A"), ("a", "A"), ("b", "B"), ("b", None)],
    )
    result_df = compose_crosswalk(
        first_df,
        second_df,
        "source",
        "bridge",
        "target",
        exclude="PH",
        overrides={"HEV": "Hybrid"},
    )
    assert rows(result_df.drop("bridge")) == [
        (None, "A"),
        ("HEV", "Hybrid"),
        ("none", None),
        ("two", None),
        ("two", "B"),
    ]


def test_factor_is_ratio_of_means_not_mean_of_ratios(spark):
    data = [
        ("a", "Mid", 100.0),
        ("b", "Mid", 300.0),
        ("a", "Advanced", 50.0),
        ("b", "Advanced", 300.0),
        ("c", "Mid", 1.0),
    ]
    mapping_df = make_df(
        spark, "fine string, coarse string", [("a", "cars"), ("b", "cars")]
    )
    df = make_df(spark, "fine string, scenario string, x double", data)
    rollup = rollup_by_mapping(
        df, mapping_df, ["fine"], ["coarse"], ["coarse", "scenario"], ["x"]
    )
    means_df = pivot_scenario_means(
        rollup.accepted,
        ["coarse"],
        ["x"],
        {"Mid": "mid", "Advanced": "high", "Absent": "low"},
    )
    factors_df = with_rounded_ratios(
        means_df, "mid_x", {"high": "high_x", "low": "low_x"}
    )
    assert rows(factors_df.select("high", "low")) == [(0.875, None)]
    assert rows(rollup.rejected) == [("c", "Mid", 1.0, "unmatched")]


def test_rebase_currency_requires_both_years_in_price_index(spark):
    index_df = make_df(
        spark,
        "year bigint, deflator double",
        [(2005, 91.988), (2022, 133.636), (2023, 138.444), (1900, 0.0)],
    )
    prices_df = make_df(
        spark, "dollar_year int", [(1900,), (2022,), (2023,), (2024,)]
    ).withColumn("price", F.lit(30000.0))
    rebased = [
        price
        for _, price, _ in rows(
            rebase_currency(prices_df, index_df, "dollar_year", 2005, ["price"])
        )
    ]
    assert rebased == [
        None,
        pytest.approx(20650.423539),
        pytest.approx(19933.258213),
        None,
    ]
    assert (
        rebase_currency(prices_df, index_df, "dollar_year", 1999, ["price"])
        .where(F.col("price") < math.inf)
        .isEmpty()
    )
