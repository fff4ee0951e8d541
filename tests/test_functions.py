import math

import pytest
from pyspark.sql import functions as F

from seamline.functions import labels, numeric, units
from seamline.functions.names import literal
from seamline.plans.labels import fuel
from tests.comparison import rows
from tests.inputs import make_df

NAN, INF = math.nan, math.inf


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column expression on each input row."""

    def evaluate(expression, schema: str, *cases):
        df = make_df(
            spark,
            schema,
            [case if isinstance(case, tuple) else (case,) for case in cases],
        )
        return [row[0] for row in df.select(expression).collect()]

    return evaluate


@pytest.mark.parametrize("ansi", [True, False])
def test_divide_by_zero_returns_infinity_regardless_of_ansi_mode(
    apply, configure, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    cases = [
        (6.0, 3.0),
        (1.0, 0.0),
        (-1.0, 0.0),
        (0.0, 0.0),
        (INF, INF),
        (None, 0.0),
        (1.0, None),
        (NAN, 1.0),
    ]
    assert apply(numeric.divide("a", "b"), "a double, b double", *cases) == [
        2,
        INF,
        -INF,
        None,
        None,
        None,
        None,
        None,
    ]


def test_round_half_even_handles_ties_and_near_ties(apply):
    expected = {
        1 / 16: 0.062,
        3 / 16: 0.188,
        -1 / 16: -0.062,
        1.0005 + 5e-10: 1.0,
        1.0005 + 5e-9: 1.001,
        INF: INF,
        None: None,
    }
    assert apply(numeric.round_half_even("x", 3), "x double", *expected) == list(
        expected.values()
    )


def test_nan_is_neither_present_nor_finite(apply):
    cases = [1.0, 0.0, -INF, NAN]
    assert apply(numeric.is_present("x"), "x double", *cases, None) == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert apply(numeric.is_finite("x"), "x double", *cases) == [
        True,
        True,
        False,
        False,
    ]
    assert apply(numeric.is_positive_finite("x"), "x double", *cases, INF) == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_complete_mean_is_null_if_any_value_is_missing(spark):
    data = [
        (1, 1.0),
        (1, 3.0),
        (2, 1.0),
        (2, None),
        (3, 1.0),
        (3, NAN),
        (4, 1.0),
        (4, INF),
        (5, INF),
        (5, -INF),
    ]
    means_df = (
        make_df(spark, "key int, x double", data)
        .groupBy("key")
        .agg(numeric.complete_mean("x"))
    )
    assert rows(means_df) == [(1, 2.0), (2, None), (3, None), (4, INF), (5, None)]


def test_if_else_returns_null_for_null_condition(apply):
    assert apply(
        labels.if_else(F.col("x"), "yes", "no"), "x boolean", True, False, None
    ) == ["yes", "no", None]


def test_fuel_defaults_to_natural_gas_and_propagates_null(apply):
    assert apply(fuel(), "technology string", "BEV", "Other", None) == [
        "Electricity",
        "Natural Gas",
        None,
    ]


def test_recode_requires_exact_match(apply):
    recoded = labels.recode("x", {"Compact": "Compact Car"})
    assert apply(recoded, "x string", "Compact", "compact", "Compact ", None) == [
        "Compact Car",
        None,
        None,
        None,
    ]


def test_classify_uses_first_matching_pattern(apply):
    classified = labels.classify("x", {"Hybrid": "mixed", "Gas": "burning"})
    assert apply(classified, "x string", "Gas Hybrid", "Gas", "Steam", None) == [
        "mixed",
        "burning",
        None,
        None,
    ]


def test_negated_predicates_are_true_for_null_labels(apply):
    assert apply(
        ~labels.matches("x", "PHEV"), "x string", "EREVPHEV 35", "FCEV", None
    ) == [False, True, True]
    assert apply(~labels.is_one_of("x", ["Low"]), "x string", "Low", "low", None) == [
        False,
        True,
        True,
    ]


def test_energy_conversions(apply):
    from_fuel = apply(units.fuel_economy_to_intensity("x"), "x double", 30.0, 0.0, NAN)
    assert from_fuel == [pytest.approx(2.512417), INF, None]
    assert apply(units.electric_use_to_intensity("x"), "x double", 300.0, NAN) == [
        pytest.approx(0.6710826),
        None,
    ]


def test_year_string_conversions(apply):
    assert apply(units.year_to_text("x"), "x double", 2025.0, None) == ["2025", None]
    assert (
        apply(
            units.text_to_year("x"),
            "x string",
            "2025",
            "2025\n",
            " 2025",
            "2025.0",
            "open",
        )
        == [2025] + [None] * 4
    )


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "back\\slash\\n",
        "${spark.app.name}",
        'two\n"lines"',
        "50\\%",
        7,
        1e-7,
        -INF,
    ],
)
def test_sql_literal_round_trip(spark, value):
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value
