"""DuckDB SQL equivalents of the queries in ``harmonization``."""

from seamline.queries.sql_fragments import (
    CONTROL_VARIABLE,
    YEAR_GRID,
    LABEL_COLUMNS,
    LIGHT_TRUCK,
    OTHER_COST,
    PURCHASE_COST,
    SERIES_KEYS,
    SIZE_CLASS,
    fill_gaps,
    null_propagating_mean,
    nan_to_null,
    of,
    repeat_per_year,
    same,
    round_to_three_decimals,
    with_light_trucks,
)

VEHICLE_CLASSES = ["Compact", "Midsize", "Midsize SUV", "Pickup", "Small SUV"]


def _crosswalk(vehicle_class: str, technologies_sql: str, sector: str) -> str:
    return f"""
SELECT CASE WHEN p.vehicle_detail = 'Conv CI' THEN 'Conventional CI' ELSE p.vehicle_detail END AS powertrain,
    p.bridge_tech, CASE WHEN p.vehicle_detail = 'SplitHEV' THEN 'Hybrid Liquids' ELSE t.technology END AS technology,
    '{sector}' AS sector, p.vehicle_detail_display
FROM powertrain_map p LEFT JOIN ({technologies_sql}) t ON p.bridge_tech = t.bridge_tech
WHERE p.vehicle_class = '{vehicle_class}' AND p.bridge_tech <> 'not_selected'
    AND coalesce(p.vehicle_detail, '') NOT LIKE '%EREVPHEV%'"""


_CAR_CROSSWALK = _crosswalk(
    "LDV",
    """SELECT DISTINCT bridge_tech, technology FROM passenger_map
    WHERE bridge_class IN ('Compact', 'Midsize', 'Pickup', 'SUV')""",
    "Passenger",
)

_FREIGHT_CROSSWALK = _crosswalk(
    "MHDV",
    """SELECT DISTINCT CASE WHEN bridge_tech LIKE '%BEV%' THEN 'BEV' ELSE bridge_tech END AS bridge_tech, technology
    FROM freight_map""",
    "Freight",
)

COMPOSE_CROSSWALK = f"SELECT * EXCLUDE (vehicle_detail_display) FROM ({_CAR_CROSSWALK})"

COMPOSE_CROSSWALK_FREIGHT = f"""
SELECT * EXCLUDE (vehicle_detail_display) FROM ({_CAR_CROSSWALK} UNION ALL {_FREIGHT_CROSSWALK})"""

_INTENSITY = """CASE WHEN technology = 'BEV' THEN wh_per_mile * 0.0036::DOUBLE / 1.60934::DOUBLE
    WHEN technology <> 'BEV' THEN 121.3::DOUBLE / mpgge / 1.60934::DOUBLE END"""

TRANSLATED_RUNS = f"""
SELECT r.*, {SIZE_CLASS} AS size_class, technology,
    CASE WHEN technology = 'BEV' THEN 'Electricity' WHEN technology = 'FCEV' THEN 'Hydrogen'
        WHEN technology IN ('Liquids', 'Hybrid Liquids') THEN 'Liquids'
        WHEN technology IS NOT NULL THEN 'Natural Gas' END AS fuel,
    {nan_to_null("msrp")} * 91.988::DOUBLE / 138.444::DOUBLE AS purchase_cost,
    purchase_cost * 0.09::DOUBLE AS other_cost,
    {nan_to_null(_INTENSITY)} AS intensity
FROM sim_runs r JOIN ({COMPOSE_CROSSWALK}) c ON {same("r", "c", "powertrain")}
WHERE progress IN ('Low', 'High') AND performance = 'Base' AND year IS NOT NULL"""

SIMULATION_TRANSLATE = f"""
SELECT run_id, region, progress, year, size_class, technology, fuel, purchase_cost, other_cost, intensity
FROM ({TRANSLATED_RUNS})"""

_CASE_SERIES = "region, progress, size_class, technology, fuel, variable"

SIMULATION_SERIES = f"""
WITH used_runs AS ({SIMULATION_TRANSLATE}),
run_values AS (
    SELECT *, unnest([{PURCHASE_COST}, {OTHER_COST}, 'intensity']) AS variable,
        unnest([purchase_cost, other_cost, intensity]) AS value
    FROM {with_light_trucks("used_runs")}),
run_means AS (SELECT {_CASE_SERIES}, year, {null_propagating_mean("value")} AS value FROM run_values GROUP BY ALL)
SELECT * FROM {fill_gaps("run_means", _CASE_SERIES, hold_ends=True)}"""

TRANSLATED_FIGURES = f"""
SELECT * FROM (
    SELECT region, scenario, year, {SIZE_CLASS} AS size_class,
        CASE WHEN regexp_full_match(vehicle_detail, 'Battery Electric Vehicle [(][234]00-mile range[)]') THEN 'BEV'
            WHEN vehicle_detail = 'Hydrogen Fuel Cell Electric Vehicle' THEN 'FCEV'
            WHEN vehicle_detail = 'Gasoline Power Split Hybrid Electric Vehicle' THEN 'Hybrid Liquids'
            WHEN vehicle_detail = 'Gasoline ICE Vehicle (spark ignition with turbo)' THEN 'Liquids'
            WHEN vehicle_detail = 'Compressed Natural Gas Conventional Vehicle' THEN 'NG' END AS technology,
        CASE metric WHEN 'Modeled Vehicle Price (2022$)' THEN {PURCHASE_COST}
            WHEN 'Fuel Economy (mi/gge)' THEN 'intensity' END AS variable,
        {nan_to_null("value")} AS raw_value, received_at
    FROM outlook WHERE vehicle_weight_category = 'Light Duty' AND year IS NOT NULL)
WHERE technology IS NOT NULL AND variable IS NOT NULL"""

OUTLOOK_TRANSLATE = f"SELECT * EXCLUDE (received_at) FROM ({TRANSLATED_FIGURES})"

_CONVERTED_MEAN = """CASE WHEN w.variable = 'intensity' THEN 121.3::DOUBLE / m / 1.60934::DOUBLE
    ELSE m * 91.988::DOUBLE / 133.636::DOUBLE END"""

OUTLOOK_SERIES = f"""
WITH figure_means AS (
    SELECT scenario, {SERIES_KEYS}, year, {null_propagating_mean("raw_value")} AS m FROM ({OUTLOOK_TRANSLATE}) GROUP BY ALL),
wanted AS (
    SELECT DISTINCT region, scenario, size_class, technology, unnest([{PURCHASE_COST}, 'intensity']) AS variable, year
    FROM figure_means)
SELECT w.*, {nan_to_null(_CONVERTED_MEAN)} AS value
FROM wanted w LEFT JOIN figure_means f ON {same("w", "f", f"scenario, {SERIES_KEYS}, year")}"""


def overlapping_points(progress: str, scenario: str) -> str:
    return f"""
SELECT {of("s", SERIES_KEYS)}, s.fuel, s.year, s.value AS simulation_value, o.value AS outlook_value
FROM ({SIMULATION_SERIES}) s JOIN ({OUTLOOK_SERIES}) o ON {same("s", "o", f"{SERIES_KEYS}, year")}
WHERE s.progress = '{progress}' AND o.scenario = '{scenario}' AND o.value IS NOT NULL"""


def source_comparison(progress: str, scenario: str) -> str:
    return f"""
SELECT region, size_class, technology, fuel, variable, year, unnest(['simulation', 'outlook']) AS source,
    unnest([simulation_value, outlook_value]) AS value
FROM ({overlapping_points(progress, scenario)})"""


def _anchor_ratio(progress: str, scenario: str, anchor: int = 2023) -> str:
    return f"""
WITH anchors AS (
    SELECT {SERIES_KEYS}, simulation_value, outlook_value, {nan_to_null("outlook_value / simulation_value")} AS ratio
    FROM ({overlapping_points(progress, scenario)}) WHERE year = {anchor})
SELECT * FROM {with_light_trucks("anchors")}"""


def _splice(
    progress: str, scenario: str, anchor: int = 2023, dollar_year: int = 2005
) -> str:
    return f"""
WITH projected AS (SELECT * FROM ({OUTLOOK_SERIES}) WHERE scenario = '{scenario}')
SELECT s.region, 'Passenger' AS sector, 'LDV_4W' AS mode, s.size_class, s.technology, s.fuel, s.variable,
    CASE WHEN s.variable = 'intensity' THEN 'MJ/vkm' ELSE '{dollar_year}$/veh' END AS unit, s.year,
    CASE WHEN s.year <= {anchor} THEN {nan_to_null("s.value * r.ratio")} ELSE o.value END AS value
FROM ({SIMULATION_SERIES}) s
JOIN ({_anchor_ratio(progress, scenario, anchor)}) r ON {same("s", "r", SERIES_KEYS)}
LEFT JOIN {with_light_trucks("projected")} o ON {same("s", "o", f"{SERIES_KEYS}, year")}
WHERE s.progress = '{progress}' AND r.ratio IS NOT NULL AND s.year IN {YEAR_GRID}
    AND (s.year <= {anchor} OR o.value IS NOT NULL)"""


ANCHOR_RATIO = _anchor_ratio("Low", "Mid")

HARMONIZED_BASELINE = _splice("Low", "Mid")

ADVANCED_CASE_SPLICE = _splice("High", "Advanced")

SOURCE_COMPARISON_REPORT = source_comparison("Low", "Mid")

BASELINE_TREND_REPORT = f"""
SELECT {SERIES_KEYS}, unit, year, value FROM ({HARMONIZED_BASELINE}) WHERE size_class <> {LIGHT_TRUCK}"""

BASELINE_TO_2100 = f"""
WITH baseline AS ({HARMONIZED_BASELINE})
SELECT f.*, b.value IS NULL AS filled
FROM {fill_gaps("baseline", LABEL_COLUMNS, hold_ends=True)} f LEFT JOIN baseline b ON {same("f", "b", f"{LABEL_COLUMNS}, year")}"""

USABLE_SUBSECTORS = """
SELECT region, size_class, min(rev_size_class) AS subsector FROM size_class_map WHERE mode = 'LDV_4W'
GROUP BY ALL HAVING count(*) = 1 AND count(rev_size_class) = 1"""


def _ratio_to_mid(scenario: str) -> str:
    return round_to_three_decimals(
        f"max(level) FILTER (scenario = '{scenario}') / max(level) FILTER (scenario = 'Mid')"
    )


FACTORS_FROM_LEVELS = f"{_ratio_to_mid('Advanced')} AS advanced_factor, {_ratio_to_mid('Conservative')} AS conservative_factor"

OUTLOOK_FACTORS = f"""
SELECT region, 'trn_pass_road_LDV_4W' AS supplysector, subsector, technology, variable, year, {FACTORS_FROM_LEVELS}
FROM (
    SELECT o.region, subsector, technology, {CONTROL_VARIABLE} AS variable, year, scenario,
        {null_propagating_mean("value")} AS level
    FROM ({OUTLOOK_SERIES}) o JOIN ({USABLE_SUBSECTORS}) u ON {same("o", "u", "region, size_class")}
    WHERE scenario IN ('Mid', 'Advanced', 'Conservative') GROUP BY ALL)
GROUP BY region, subsector, technology, variable, year"""

SIMULATION_FACTORS = f"""
WITH simulated AS ({SIMULATION_SERIES}),
pairs AS (
    SELECT h.region, subsector, h.technology, h.variable, h.year, h.value AS high, l.value AS low
    FROM simulated h JOIN simulated l ON {same("h", "l", f"{SERIES_KEYS}, year")}
    JOIN ({USABLE_SUBSECTORS}) u ON {same("h", "u", "region, size_class")}
    WHERE h.progress = 'High' AND l.progress = 'Low' AND l.value IS NOT NULL AND h.variable <> {OTHER_COST})
SELECT region, 'HiTech' AS scenario, 'trn_pass_road_LDV_4W' AS supplysector, subsector, technology,
    {CONTROL_VARIABLE} AS variable, year, {round_to_three_decimals("quotient")} AS adj_factor
FROM (
    SELECT region, subsector, technology, variable, year, {null_propagating_mean("high")} / avg(low) AS quotient
    FROM pairs GROUP BY ALL)"""

FACTOR_COMPARISON_REPORT = f"""
SELECT region, subsector, technology, variable, year, unnest(['simulation', 'outlook']) AS source,
    unnest([adj_factor, advanced_factor]) AS value
FROM ({SIMULATION_FACTORS}) s JOIN ({OUTLOOK_FACTORS}) o USING (region, subsector, technology, variable, year)"""

FREIGHT_SCENARIO_FACTORS = f"""
WITH heavy_means AS (
    SELECT region, vehicle_class, technology, year, scenario, {null_propagating_mean("value")} AS m,
        CASE WHEN metric = 'Fuel Economy (mi/gge)' THEN 'coefficient' ELSE 'input.cost' END AS variable
    FROM outlook o JOIN (SELECT DISTINCT vehicle_detail_display, technology FROM ({_FREIGHT_CROSSWALK})) c
        ON o.vehicle_detail IS NOT DISTINCT FROM c.vehicle_detail_display
    WHERE vehicle_weight_category = 'Heavy Haul' AND year IS NOT NULL AND technology IS NOT NULL
        AND scenario IN ('Mid', 'Advanced', 'Conservative')
        AND metric IN ('Modeled Vehicle Price (2022$)', 'Fuel Economy (mi/gge)')
    GROUP BY ALL)
SELECT region, vehicle_class, technology, variable, year, {FACTORS_FROM_LEVELS}
FROM (SELECT *, CASE WHEN variable = 'coefficient' THEN 1 / m ELSE m END AS level FROM heavy_means)
GROUP BY region, vehicle_class, technology, variable, year"""

SCENARIO_PROJECTIONS = f"""
SELECT * EXCLUDE (base_value), {nan_to_null("base_value * factor")} AS value
FROM (
    SELECT b.region, s.scenario, b.size_class, u.subsector, b.technology, b.variable, b.unit, b.year,
        CASE WHEN s.scenario = 'MidTech' OR b.year < 2023 THEN 1 WHEN s.scenario = 'HiTech' THEN advanced_factor
            ELSE conservative_factor END AS factor,
        b.value AS base_value
    FROM (SELECT *, {CONTROL_VARIABLE} AS control_variable FROM ({HARMONIZED_BASELINE})) b
    JOIN ({USABLE_SUBSECTORS}) u ON {same("b", "u", "region, size_class")}
    LEFT JOIN ({OUTLOOK_FACTORS}) f ON {same("b", "f", "region, technology, year")}
        AND f.subsector = u.subsector AND f.variable = b.control_variable,
    (SELECT unnest(['MidTech', 'HiTech', 'IRA']) AS scenario) s)"""


def _new_assumptions(baseline_sql: str) -> str:
    return f"""
WITH baseline AS ({baseline_sql})
SELECT {LABEL_COLUMNS}, {repeat_per_year("max(value) FILTER (year = @) AS y@")}
FROM (
    SELECT * FROM baseline UNION ALL
    SELECT * REPLACE ({OTHER_COST} AS variable, value * 0.09::DOUBLE AS value) FROM baseline WHERE variable = {PURCHASE_COST})
GROUP BY ALL"""


def _upserted(target_table: str, updates_sql: str) -> str:
    return f"""
WITH new_rows AS ({updates_sql})
SELECT a.* FROM {target_table} a ANTI JOIN new_rows n ON {same("a", "n", LABEL_COLUMNS)}
UNION ALL BY NAME SELECT * FROM new_rows"""


NEW_ASSUMPTIONS = _new_assumptions(HARMONIZED_BASELINE)

ASSUMPTIONS_UPDATE = _upserted("assumptions", NEW_ASSUMPTIONS)

# Pre-scale the sources to cancel out the hard-coded deflators in the queries above.
ROLLOVER_INPUTS = f"""
WITH factors AS (
    SELECT printf('%04d', year) AS digits,
        (SELECT deflator FROM price_index WHERE year = 2020) / nullif(deflator, 0) AS factor
    FROM price_index),
sim_runs AS (
    SELECT * REPLACE (msrp * (SELECT factor FROM factors WHERE digits = '2023') * 138.444::DOUBLE / 91.988 AS msrp)
    FROM sim_runs),
dated AS (
    SELECT *, regexp_extract(coalesce(metric, ''), '^Modeled Vehicle Price [(]([0-9]{{4}})[$][)]$', 1) AS digits
    FROM outlook),
outlook AS (
    SELECT * REPLACE (
        if(digits = '', metric, 'Modeled Vehicle Price (2022$)') AS metric,
        if(digits = '', value, value * factor * 133.636::DOUBLE / 91.988) AS value)
    FROM dated LEFT JOIN factors USING (digits)),
restated AS (
    SELECT a.* REPLACE (
        if(factor IS NULL, unit, '2020' || unit[5:]) AS unit,
        {repeat_per_year(f"if(factor IS NULL, y@, {nan_to_null('y@ * factor')}) AS y@")})
    FROM assumptions a LEFT JOIN factors ON unit[1:5] = digits || '$')"""

ROLLOVER_BASELINE = _splice("Low", "Mid", anchor=2025, dollar_year=2020)

ROLLOVER_ROWS = _new_assumptions(ROLLOVER_BASELINE)

ASSUMPTIONS_ROLLOVER = (
    f"{ROLLOVER_INPUTS} SELECT * FROM ({_upserted('restated', ROLLOVER_ROWS)})"
)


def _with_corrected_label(table: str, column: str, known: str) -> str:
    """Build SQL that fuzzy-matches a column to the ``known`` labels.

    DuckDB's Levenshtein distance counts bytes, so each non-ASCII character is first replaced with a single byte.
    """
    normalized_label, normalized_known = (
        rf"lower(regexp_replace({expr}, '[^\x00-\x7F]', chr(1), 'g'))"
        for expr in (column, "known")
    )
    return f"""
SELECT t.* REPLACE (coalesce(known, t.{column}) AS {column}) FROM {table} t LEFT JOIN (
    SELECT {column}, first(known ORDER BY known <> {column}, levenshtein({normalized_label}, {normalized_known}), known) AS known
    FROM (SELECT DISTINCT {column} FROM {table}), ({known}) k(known) WHERE levenshtein({normalized_label}, {normalized_known}) <= 2
    GROUP BY ALL) USING ({column})"""


def _imputed_measure(measure: str) -> str:
    valid_value = f"if(isfinite({measure}) AND {measure} > 0, {measure}, NULL)"
    return f"coalesce({valid_value}, avg({valid_value}) OVER alike) AS {measure}"


SOURCE_CLEANUP = f"""
WITH single_runs AS (SELECT DISTINCT ON (run_id) * FROM sim_runs),
powered AS ({_with_corrected_label("single_runs", "powertrain", "SELECT vehicle_detail FROM powertrain_map")}),
classed AS ({_with_corrected_label("powered", "vehicle_class", f"SELECT unnest({VEHICLE_CLASSES})")}),
priced AS (
    SELECT * REPLACE (if(middle > 0 AND (msrp > 3 * middle OR 3 * msrp < middle), NULL, msrp) AS msrp) FROM (
        SELECT *, median(if(isfinite(msrp), msrp, NULL)) OVER (PARTITION BY vehicle_class, powertrain, year) AS middle
        FROM classed)),
clean_runs AS (
    SELECT * REPLACE ({_imputed_measure("msrp")}, {_imputed_measure("mpgge")}, {_imputed_measure("wh_per_mile")}) FROM priced
    WINDOW alike AS (PARTITION BY region, year, vehicle_class, powertrain, progress, performance)),
clean_outlook AS (
    SELECT * FROM ({_with_corrected_label("outlook", "vehicle_detail", "SELECT vehicle_detail_display FROM powertrain_map")})
    WHERE isfinite(value) AND value > 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY region, vehicle_weight_category, scenario, year, vehicle_class, vehicle_detail, metric
        ORDER BY received_at DESC, value DESC)),
clean AS (WITH sim_runs AS (FROM clean_runs), outlook AS (FROM clean_outlook) FROM ({HARMONIZED_BASELINE}))
SELECT {SERIES_KEYS}, year, max(raw_value) AS raw_value, max(clean_value) AS clean_value
FROM (
    SELECT {SERIES_KEYS}, year, value AS raw_value FROM ({HARMONIZED_BASELINE})
    UNION ALL BY NAME SELECT {SERIES_KEYS}, year, value AS clean_value FROM clean)
GROUP BY ALL"""

NEW_CONTROLS = f"""
SELECT region, unnest(['HiTech', 'IRA']) AS scenario, supplysector, subsector, technology, variable,
    year::VARCHAR AS value, unnest([advanced_factor, conservative_factor]) AS adj_factor
FROM ({OUTLOOK_FACTORS}) WHERE year <> 2023"""

SCENARIO_TABLE_UPDATE = (
    f"SELECT * FROM scenario_controls UNION ALL BY NAME {NEW_CONTROLS}"
)

SCENARIO_TABLE_UPSERT = f"""
WITH new_rows AS ({NEW_CONTROLS})
SELECT c.* FROM scenario_controls c
ANTI JOIN new_rows n ON {same("c", "n", "region, scenario, supplysector, subsector, technology, variable, value")}
UNION ALL BY NAME SELECT * FROM new_rows"""

HARMONIZE_RELEASE = f"""
SELECT output_name, region, count(*) AS row_count, sum(len(finite))::BIGINT AS finite_cells,
    coalesce(sum(list_sum(finite)), 0) AS finite_sum
FROM (
    SELECT output_name, region, list_filter(cells, lambda cell: isfinite(cell)) AS finite
    FROM (
        SELECT 'assumptions_update' AS output_name, region, [{repeat_per_year("y@")}] AS cells FROM ({ASSUMPTIONS_UPDATE})
        UNION ALL SELECT 'scenario_table_update', region, [adj_factor] FROM ({SCENARIO_TABLE_UPDATE})
        UNION ALL SELECT 'source_comparison_report', region, [value] FROM ({SOURCE_COMPARISON_REPORT})
        UNION ALL SELECT 'baseline_trend_report', region, [value] FROM ({BASELINE_TREND_REPORT})
        UNION ALL SELECT 'factor_comparison_report', region, [value] FROM ({FACTOR_COMPARISON_REPORT})))
GROUP BY ALL"""
