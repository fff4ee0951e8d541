"""Pieces that the ``*_sql`` modules share.

The SQL takes the plainest route to each result and imports none of the library's constants, so
that it is a second opinion and not a copy.
"""

from collections.abc import Iterable

YEARS = range(2005, 2101, 5)
REVISED_YEARS = range(2005, 2051, 5)
YEAR_GRID = "(SELECT unnest(range(2005, 2101, 5))::INT AS year)"

LABEL_COLUMNS = "region, sector, mode, size_class, technology, fuel, variable, unit"
SERIES_KEYS = "region, size_class, technology, variable"
RAW_SERIES_KEYS = (
    "region, vehicle_weight_category, scenario, vehicle_class, vehicle_detail, metric"
)
PEER_KEYS = "vehicle_class, powertrain, year"

PURCHASE_COST = "'Capital costs (purchase)'"
OTHER_COST = "'Capital costs (other)'"
LIGHT_TRUCK = "'Light Truck and SUV'"
CONTROL_VARIABLE = (
    "CASE WHEN variable = 'intensity' THEN 'coefficient' ELSE 'input.cost' END"
)
SIZE_CLASS = """CASE WHEN vehicle_class = 'Compact' THEN 'Compact Car' WHEN vehicle_class = 'Midsize' THEN 'Midsize Car'
    WHEN vehicle_class IN ('Midsize SUV', 'Pickup', 'Small SUV') THEN 'Large Car' END"""


def repeat_per_year(
    template: str, years: Iterable[int] = YEARS, separator: str = ", "
) -> str:
    """``template`` once per year, with the year in place of ``@``."""
    return separator.join(template.replace("@", str(year)) for year in years)


def same(left: str, right: str, keys: str) -> str:
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}" for key in keys.split(", ")
    )


def of(table: str, keys: str) -> str:
    return ", ".join(f"{table}.{key}" for key in keys.split(", "))


def nan_to_null(value: str) -> str:
    return f"if(isnan({value}), NULL, {value})"


def is_finite_positive(value: str) -> str:
    return f"(isfinite({value}) AND {value} > 0)"


def null_propagating_mean(value: str) -> str:
    return nan_to_null(f"CASE WHEN count({value}) = count(*) THEN avg({value}) END")


def round_to_three_decimals(quotient: str) -> str:
    scaled = f"(({quotient}) * 1000)"
    return f"""CASE WHEN isnan({quotient}) THEN NULL WHEN isinf({quotient}) THEN {quotient}
        WHEN abs({scaled} - floor({scaled}) - 0.5) <= 1e-6 THEN (floor({scaled}) + abs(floor({scaled}) % 2)) / 1000
        ELSE round({scaled}) / 1000 END"""


def with_light_trucks(table: str) -> str:
    return f"""(SELECT * FROM {table} UNION ALL
        SELECT * REPLACE ({LIGHT_TRUCK} AS size_class) FROM {table} WHERE size_class = 'Large Car')"""


def fill_gaps(points: str, keys: str, hold_ends: bool) -> str:
    """The ``keys``, ``year`` and filled ``value`` of a table of points, on their years and the grid."""
    line = "v0 + (v1 - v0) * ((year - t0) / (t1 - t0))"
    beyond_ends = "coalesce(v0, v1)" if hold_ends else "NULL"
    value = f"CASE WHEN n_known < 2 THEN NULL WHEN t0 = year THEN v0 WHEN t0 < t1 THEN {line} ELSE {beyond_ends} END"
    return f"""(
        SELECT {keys}, year, {nan_to_null(value)} AS value
        FROM (
            SELECT {of("w", keys)}, w.year, count(k.year) AS n_known,
                max(k.year) FILTER (k.year <= w.year) AS t0, arg_max(k.value, k.year) FILTER (k.year <= w.year) AS v0,
                min(k.year) FILTER (k.year > w.year) AS t1, arg_min(k.value, k.year) FILTER (k.year > w.year) AS v1
            FROM (SELECT {keys}, year FROM {points} UNION SELECT {keys}, g.year FROM {points}, {YEAR_GRID} g) w
            LEFT JOIN (SELECT * FROM {points} WHERE value IS NOT NULL) k ON {same("w", "k", keys)}
            GROUP BY ALL))"""
