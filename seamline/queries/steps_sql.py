"""DuckDB SQL reference implementations of the ``steps`` queries."""

from seamline.queries.files_sql import CSV_SCAN_COLUMNS
from seamline.queries.harmonization_sql import (
    COMPOSE_CROSSWALK,
    FACTORS_FROM_LEVELS,
    OUTLOOK_SERIES,
    SCENARIO_TABLE_UPDATE,
    TRANSLATED_RUNS,
    source_comparison,
)
from seamline.queries.sql_fragments import (
    YEAR_GRID,
    LABEL_COLUMNS,
    OTHER_COST,
    PEER_KEYS,
    PURCHASE_COST,
    REVISED_YEARS,
    SERIES_KEYS,
    SIZE_CLASS,
    null_propagating_mean,
    nan_to_null,
    of,
    repeat_per_year,
    same,
    round_to_three_decimals,
    with_light_trucks,
)
from seamline.queries.tables_sql import WINNING_REVISIONS, interpolated

_RUN_LABELS = "run_id, region, year, vehicle_class, powertrain"

SELECT_COLUMNS = (
    "SELECT run_id, year AS model_year, powertrain, msrp AS price FROM sim_runs"
)

DROP_COLUMNS = f"SELECT row_id, {LABEL_COLUMNS}, {repeat_per_year('y@', REVISED_YEARS)} FROM assumptions"

RENAME_COLUMNS = """
SELECT region, mode, size_class, rev_mode AS model_mode, rev_size_class AS subsector FROM size_class_map"""

LOWERCASE_COLUMNS = f"""
SELECT file_id, line_no, region, year AS "model years: {{years}}", vehicle_class AS "vehicle class: {{string}}",
    powertrain AS "vehicle powertrain: {{string}}", progress AS "technology progress: {{string}}",
    performance AS "vehicle performance category: {{string}}", curb_weight_kg AS "vehicle curb weight: {{kg}}",
    msrp AS "vehicle msrp {{2023$}}"
FROM ({CSV_SCAN_COLUMNS})"""

DERIVE_COLUMNS = f"""
SELECT run_id, {nan_to_null("msrp")} * 91.988::DOUBLE / 138.444::DOUBLE AS purchase_cost,
    purchase_cost * 0.09::DOUBLE AS other_cost
FROM sim_runs"""

CONSTANT_COLUMNS = """
SELECT DISTINCT region, rev_size_class AS subsector, 'trn_pass_road_LDV_4W' AS supplysector, NULL::INT AS rule_number
FROM size_class_map WHERE mode = 'LDV_4W' AND rev_size_class IS NOT NULL"""

FILTER_COMPARE = f"SELECT {_RUN_LABELS} FROM sim_runs WHERE progress = 'Low' AND performance = 'Base' AND year <= 2023"

FILTER_IN_LIST = f"""
SELECT * EXCLUDE (received_at) FROM outlook
WHERE year IN {YEAR_GRID} AND vehicle_detail IN (
    'Battery Electric Vehicle (200-mile range)', 'Battery Electric Vehicle (300-mile range)',
    'Battery Electric Vehicle (400-mile range)', 'Hydrogen Fuel Cell Electric Vehicle',
    'Gasoline Power Split Hybrid Electric Vehicle', 'Gasoline ICE Vehicle (spark ignition with turbo)',
    'Compressed Natural Gas Conventional Vehicle')"""

FILTER_NOT_PATTERN = f"SELECT {_RUN_LABELS} FROM sim_runs WHERE powertrain IS NULL OR powertrain NOT LIKE '%EREVPHEV%'"

FILTER_NOT_MISSING = (
    "SELECT * EXCLUDE (received_at) FROM outlook WHERE NOT isnan(value)"
)

LEFT_JOIN = f"""
SELECT {of("r", _RUN_LABELS)}, bridge_tech
FROM sim_runs r LEFT JOIN powertrain_map p ON r.powertrain IS NOT DISTINCT FROM p.vehicle_detail"""

LEFT_JOIN_SUFFIXED = f"""
SELECT row_id, {of("a", LABEL_COLUMNS)}, a.y2050 AS y2050_old, r.y2050 AS y2050_new
FROM assumptions a LEFT JOIN ({WINNING_REVISIONS}) r ON {same("a", "r", LABEL_COLUMNS)}"""

STRICT_LEFT_JOIN = """
SELECT run_id, region, r.year, msrp, deflator FROM sim_runs r LEFT JOIN price_index p ON r.year = p.year
WHERE r.year <= 2023"""

INNER_JOIN = f"""
SELECT row_id, region, category, carrier
FROM assumptions a JOIN technology_map t ON {same("a", "t", "sector, mode, size_class, technology, fuel")}"""

SEMI_JOIN = f"""
SELECT {_RUN_LABELS} FROM sim_runs r SEMI JOIN ({COMPOSE_CROSSWALK}) c ON {same("r", "c", "powertrain")}"""

ANTI_JOIN = f"SELECT a.* FROM assumptions a ANTI JOIN assumption_revisions r ON {same('a', 'r', LABEL_COLUMNS)}"

GROUP_MEAN = f"""
SELECT region, {PEER_KEYS}, count(*) AS n_rows, {null_propagating_mean("msrp")} AS msrp,
    {null_propagating_mean("curb_weight_kg")} AS curb_weight_kg
FROM sim_runs GROUP BY ALL"""

DISTINCT_ROWS = "SELECT DISTINCT region, vehicle_class, powertrain FROM sim_runs"

UNION_BY_NAME = "SELECT * FROM assumptions UNION ALL BY NAME SELECT * EXCLUDE (issued_at) FROM assumption_revisions"

IF_ELSE = """
SELECT row_id, fuel, CASE WHEN fuel = 'Electricity' THEN 'charged' WHEN fuel IS NOT NULL THEN 'tanked' END AS refuelling
FROM assumptions"""

RECODE_VALUES = (
    f"SELECT run_id, vehicle_class, {SIZE_CLASS} AS size_class FROM sim_runs"
)

CLASSIFY_BY_PATTERN = """
SELECT DISTINCT region, vehicle_detail, CASE WHEN vehicle_detail LIKE '%Battery%' THEN 'BEV'
    WHEN vehicle_detail LIKE '%Hydrogen%' THEN 'FCEV' WHEN vehicle_detail LIKE '%Hybrid%' THEN 'Hybrid Liquids'
    WHEN vehicle_detail LIKE '%Gasoline%' OR vehicle_detail LIKE '%Petrol%' THEN 'Liquids'
    WHEN vehicle_detail LIKE '%Natural Gas%' THEN 'NG' END AS technology
FROM outlook"""

FUEL_ECONOMY_TO_INTENSITY = f"""
SELECT run_id, mpgge, {nan_to_null("121.3::DOUBLE / mpgge / 1.60934::DOUBLE")} AS intensity FROM sim_runs"""

ELECTRIC_USE_TO_INTENSITY = f"""
SELECT run_id, wh_per_mile, {nan_to_null("wh_per_mile * 0.0036::DOUBLE / 1.60934::DOUBLE")} AS intensity FROM sim_runs"""

ENERGY_INTENSITY = f"SELECT run_id, technology, fuel, mpgge, wh_per_mile, intensity FROM ({TRANSLATED_RUNS})"

ROUNDED_RATIO = f"SELECT row_id, y2025, y2050, {round_to_three_decimals('y2050 / y2025')} AS growth FROM assumptions"

CAST_YEAR = """
SELECT row_id, value, try_cast(if(regexp_full_match(value, '[0-9]{4}'), value, NULL) AS INT) AS year,
    year::VARCHAR AS year_text
FROM scenario_controls"""

INTERPOLATE_SHORT_SERIES = interpolated(
    "sim_runs",
    "region, vehicle_class, powertrain, progress, performance",
    "msrp",
    hold_ends=True,
)

CLONE_CATEGORY = f"WITH classified AS ({RECODE_VALUES}) SELECT * FROM {with_light_trucks('classified')}"

DERIVE_SHARE_ROWS = f"""
WITH projected AS ({OUTLOOK_SERIES})
SELECT * FROM projected UNION ALL
SELECT * REPLACE ({OTHER_COST} AS variable, value * 0.09::DOUBLE AS value) FROM projected WHERE variable = {PURCHASE_COST}"""

COMPARE_SOURCES = source_comparison("High", "Advanced")

SCENARIO_FACTORS = f"""
SELECT {SERIES_KEYS}, year, {FACTORS_FROM_LEVELS}
FROM (
    SELECT {SERIES_KEYS}, year, scenario, {null_propagating_mean("value")} AS level FROM ({OUTLOOK_SERIES})
    WHERE scenario IN ('Mid', 'Advanced', 'Conservative') GROUP BY ALL)
GROUP BY {SERIES_KEYS}, year"""

APPEND_CONTROL_ROWS = SCENARIO_TABLE_UPDATE
