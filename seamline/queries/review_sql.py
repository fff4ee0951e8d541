"""DuckDB SQL reference implementations of the ``review`` queries.

``unmapped_labels`` has no SQL equivalent: DuckDB measures edit distance in bytes, not in characters.
"""

from seamline.queries.harmonization_sql import (
    ANCHOR_RATIO,
    ASSUMPTIONS_UPDATE,
    COMPOSE_CROSSWALK,
    HARMONIZED_BASELINE,
    NEW_ASSUMPTIONS,
    NEW_CONTROLS,
    OUTLOOK_SERIES,
    OUTLOOK_TRANSLATE,
    SCENARIO_TABLE_UPDATE,
    SIMULATION_SERIES,
    SIMULATION_TRANSLATE,
    USABLE_SUBSECTORS,
    overlapping_points,
)
from seamline.queries.sql_fragments import (
    CONTROL_VARIABLE,
    LABEL_COLUMNS,
    LIGHT_TRUCK,
    OTHER_COST,
    PEER_KEYS,
    PURCHASE_COST,
    RAW_SERIES_KEYS,
    SERIES_KEYS,
    SIZE_CLASS,
    null_propagating_mean,
    nan_to_null,
    of,
    repeat_per_year,
    is_finite_positive,
    same,
    with_light_trucks,
)

INTEGRITY_VIOLATIONS = f"""
WITH simulated AS (SELECT * FROM ({SIMULATION_SERIES}) WHERE variable <> {OTHER_COST}),
usable AS ({USABLE_SUBSECTORS})
SELECT rule_name, {SERIES_KEYS}, count(*) AS n_rows, min(year) AS first_year
FROM (
    SELECT 'no_anchor' AS rule_name, {SERIES_KEYS}, year FROM simulated s
    ANTI JOIN (SELECT * FROM ({ANCHOR_RATIO}) WHERE ratio IS NOT NULL) r ON {same("s", "r", SERIES_KEYS)}
    WHERE progress = 'Low' AND year <= 2023
    UNION ALL
    SELECT 'no_low_value', {SERIES_KEYS}, year FROM simulated s
    ANTI JOIN (SELECT * FROM simulated WHERE progress = 'Low' AND value IS NOT NULL) l
        ON {same("s", "l", f"{SERIES_KEYS}, year")}
    WHERE progress = 'High'
    UNION ALL
    SELECT 'simulation_class', {SERIES_KEYS}, year FROM simulated s
    ANTI JOIN usable u ON {same("s", "u", "region, size_class")} WHERE progress = 'High'
    UNION ALL
    SELECT 'outlook_class', {SERIES_KEYS}, year FROM ({OUTLOOK_SERIES}) o
    ANTI JOIN usable u ON {same("o", "u", "region, size_class")})
GROUP BY ALL"""

AUDIT_CROSSWALK = """
WITH cars AS (
    SELECT * FROM passenger_map WHERE sector = 'Passenger' AND bridge_class IN ('Compact', 'Midsize', 'Pickup', 'SUV'))
SELECT mapping, source_label, target_label, count(*) AS n_rows,
    count(*) OVER (PARTITION BY mapping, source_label) AS n_targets
FROM (
    SELECT 'passenger_class' AS mapping, bridge_class AS source_label, size_class AS target_label FROM cars
    UNION ALL SELECT 'passenger_tech', bridge_tech, technology FROM cars
    UNION ALL SELECT 'size_class', size_class, rev_size_class FROM size_class_map)
GROUP BY mapping, source_label, target_label"""

SIMULATION_ROW_ACCOUNTING = f"""
SELECT region, outcome, count(*) AS n_rows, count(DISTINCT run_id) AS n_runs,
    count(*) / sum(count(*)) OVER (PARTITION BY region) AS share
FROM (
    SELECT region, run_id, CASE
        WHEN progress IS NULL OR progress NOT IN ('Low', 'High') THEN 'other_progress'
        WHEN performance IS DISTINCT FROM 'Base' THEN 'other_performance'
        WHEN NOT EXISTS (FROM ({COMPOSE_CROSSWALK}) c WHERE {same("r", "c", "powertrain")}) THEN 'unlisted_powertrain'
        WHEN year IS NULL THEN 'no_year'
        WHEN {SIZE_CLASS} IS NULL THEN 'unmapped_class'
        ELSE 'mapped' END AS outcome
    FROM sim_runs r)
GROUP BY region, outcome"""

_RUN_VALUES = f"""
SELECT *, unnest([{PURCHASE_COST}, 'intensity']) AS variable, unnest([purchase_cost, intensity]) AS value
FROM ({SIMULATION_TRANSLATE})"""

MISSING_VALUE_IMPACT = f"""
SELECT g.*, s.value AS filled_value
FROM (
    SELECT region, progress, size_class, technology, variable, year, count(*) AS n_rows,
        count(*) - count(value) AS n_missing, {nan_to_null("avg(value)")} AS mean_present
    FROM ({_RUN_VALUES}) GROUP BY ALL) g
JOIN ({SIMULATION_SERIES}) s ON {same("g", "s", f"progress, {SERIES_KEYS}, year")}
WHERE n_missing > 0"""

RUN_OUTLIERS = f"""
SELECT *, CASE WHEN msrp > 3 * peer_median THEN 'high' ELSE 'low' END AS direction
FROM (
    SELECT run_id, region, msrp, median(msrp) OVER peers AS peer_median, count(*) OVER peers AS n_peers
    FROM (SELECT DISTINCT run_id, region, {PEER_KEYS}, msrp FROM sim_runs WHERE isfinite(msrp))
    WINDOW peers AS (PARTITION BY {PEER_KEYS}))
WHERE peer_median > 0 AND (msrp > 3 * peer_median OR 3 * msrp < peer_median)"""

SERIES_GAP_REPORT = f"""
WITH known AS (
    SELECT {RAW_SERIES_KEYS}, year, count(DISTINCT value) AS n_values,
        year - lag(year) OVER (PARTITION BY {RAW_SERIES_KEYS} ORDER BY year) AS gap
    FROM outlook WHERE year IS NOT NULL AND NOT isnan(value) GROUP BY {RAW_SERIES_KEYS}, year)
SELECT {of("s", RAW_SERIES_KEYS)}, n_rows, count(year)::INT AS n_known_years, min(year) AS first_year,
    max(year) AS last_year, max(gap) AS widest_gap, (count(*) FILTER (n_values > 1))::INT AS n_conflict_years,
    count(year) < 2 AS too_short
FROM (SELECT {RAW_SERIES_KEYS}, count(*) AS n_rows FROM outlook GROUP BY ALL) s
LEFT JOIN known k ON {same("s", "k", RAW_SERIES_KEYS)}
GROUP BY ALL"""

INTERPOLATION_BACKTEST = f"""
WITH neighbours AS (
    SELECT *, lag(year) OVER s AS t0, lag(y) OVER s AS y0, lead(year) OVER s AS t1, lead(y) OVER s AS y1
    FROM (
        SELECT {RAW_SERIES_KEYS}, year, avg(value) AS y FROM outlook
        WHERE year IS NOT NULL AND {is_finite_positive("value")} GROUP BY ALL)
    WINDOW s AS (PARTITION BY {RAW_SERIES_KEYS} ORDER BY year))
SELECT metric, scenario, year, count(*) AS n_points, avg(miss) AS mean_error, max(miss) AS max_error
FROM (SELECT *, abs(y0 + (y1 - y0) * ((year - t0) / (t1 - t0)) - y) / y AS miss FROM neighbours WHERE t0 < t1)
GROUP BY ALL"""

AVERAGING_ORDER_GAP = f"""
SELECT *, convert_first / average_first AS gap
FROM (
    SELECT region, scenario, size_class, technology, year, count(*) AS n_rows,
        121.3::DOUBLE / avg(raw_value) / 1.60934::DOUBLE AS average_first,
        avg(121.3::DOUBLE / raw_value / 1.60934::DOUBLE) AS convert_first
    FROM ({OUTLOOK_TRANSLATE}) WHERE variable = 'intensity'
    GROUP BY ALL HAVING count(*) > 1 AND bool_and(coalesce({is_finite_positive("raw_value")}, false)))"""

DUPLICATE_ASSUMPTION_KEYS = f"""
SELECT {LABEL_COLUMNS}, count(*) AS n_rows, count(DISTINCT [{repeat_per_year("y@")}]) AS n_versions,
    {repeat_per_year("(count(DISTINCT [y@]) > 1)::INT", separator=" + ")} AS n_conflict_years,
    min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM (SELECT row_id, {LABEL_COLUMNS}, {repeat_per_year(nan_to_null("y@") + " AS y@")} FROM assumptions)
GROUP BY {LABEL_COLUMNS} HAVING count(*) > 1"""


def _single_matching_value(column: str, pattern: str) -> str:
    return f"CASE WHEN len({column}) = 1 AND regexp_full_match({column}[1], '{pattern}') THEN {column}[1] END"


CONTROL_RULE_CHECK = f"""
WITH texts AS (
    SELECT region, scenario, supplysector, subsector, technology, rule_number,
        list_distinct(list(value) FILTER (variable = 'start_year')) AS starts,
        list_distinct(list(value) FILTER (variable = 'end_year')) AS ends,
        list_distinct(list(value) FILTER (variable = 'end_weight')) AS weights,
        list_distinct(list(value) FILTER (variable = 'curve')) AS curves
    FROM scenario_controls WHERE rule_number IS NOT NULL GROUP BY ALL)
SELECT * EXCLUDE (starts, ends, weights, curves),
    ({_single_matching_value("starts", "[0-9]{4}")})::INT AS start_year,
    ({_single_matching_value("ends", "[0-9]{4}")})::INT AS end_year,
    ({_single_matching_value("weights", "[0-9]+([.][0-9]+)?")})::DOUBLE AS end_weight,
    {_single_matching_value("curves", "(?s).*")} AS curve,
    CASE WHEN greatest(len(starts), len(ends), len(weights), len(curves)) > 1 THEN 'conflict'
        WHEN start_year IS NULL OR end_year IS NULL OR end_weight IS NULL OR curve IS NULL THEN 'incomplete'
        WHEN end_year < start_year THEN 'reversed' ELSE 'ok' END AS status
FROM texts"""

_RULE_KEYS = "region, scenario, supplysector, subsector, technology"

CONTROL_RULE_OVERLAPS = f"""
WITH in_force AS (
    SELECT {_RULE_KEYS}, year, count(*) AS n_rules
    FROM (SELECT *, unnest(range(start_year, end_year))::INT AS year FROM ({CONTROL_RULE_CHECK}) WHERE status = 'ok')
    GROUP BY ALL HAVING count(*) > 1)
SELECT {_RULE_KEYS}, min(year) AS from_year, max(year) + 1 AS to_year, n_rules
FROM (SELECT *, year - row_number() OVER (PARTITION BY {_RULE_KEYS}, n_rules ORDER BY year) AS span FROM in_force)
GROUP BY {_RULE_KEYS}, n_rules, span"""

OUTLOOK_REISSUES = f"""
SELECT {RAW_SERIES_KEYS}, year, count(*) AS n_issues, min(received_at) AS first_received_at,
    max(received_at) AS last_received_at, first(v ORDER BY received_at DESC, v DESC NULLS LAST) AS latest_value,
    {null_propagating_mean("v")} AS used_value
FROM (SELECT *, {nan_to_null("value")} AS v FROM outlook WHERE year IS NOT NULL)
GROUP BY ALL HAVING count(DISTINCT [v]) > 1"""

SUBSECTOR_SUGGESTIONS = f"""
WITH used_runs AS ({SIMULATION_TRANSLATE}),
used AS (
    SELECT region, size_class FROM {with_light_trucks("used_runs")}
    UNION SELECT region, size_class FROM ({OUTLOOK_TRANSLATE})),
verdicts AS (
    SELECT u.region, u.size_class, CASE WHEN count(mode) = 0 THEN 'unmatched' WHEN count(mode) > 1 THEN 'ambiguous'
        WHEN count(rev_size_class) = 0 THEN 'incomplete' END AS status
    FROM used u LEFT JOIN size_class_map m ON mode = 'LDV_4W' AND {same("u", "m", "region, size_class")} GROUP BY ALL),
targets AS (SELECT * FROM size_class_map WHERE mode = 'LDV_4W' AND rev_size_class IS NOT NULL),
own AS (
    SELECT region, size_class, first(rev_mode ORDER BY rev_mode NULLS FIRST) AS rev_mode, min(rev_size_class) AS target
    FROM targets GROUP BY ALL HAVING count(DISTINCT rev_size_class) = 1),
favourites AS (
    SELECT *, n / sum(n) OVER (PARTITION BY size_class) AS share
    FROM (
        SELECT t.size_class, rev_mode, rev_size_class AS target, count(*) AS n
        FROM targets t JOIN ({USABLE_SUBSECTORS}) u ON {same("t", "u", "region, size_class")} GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY size_class ORDER BY n DESC, target, rev_mode NULLS FIRST) = 1)
SELECT v.region, 'LDV_4W' AS mode, v.size_class, if(o.target IS NULL, f.rev_mode, o.rev_mode) AS rev_mode,
    coalesce(o.target, f.target) AS rev_size_class,
    CASE WHEN rev_size_class IS NULL THEN 'none' WHEN status = 'unmatched' THEN 'add' ELSE 'replace' END AS action,
    status, if(o.target IS NULL, share, NULL) AS share
FROM verdicts v LEFT JOIN own o ON {same("v", "o", "region, size_class")}
LEFT JOIN favourites f ON {same("v", "f", "size_class")}
WHERE status IS NOT NULL"""

SOURCE_COVERAGE = f"""
WITH seen AS (
    SELECT {SERIES_KEYS}, bool_or(simulated AND value IS NOT NULL) AS in_simulation,
        bool_or(NOT simulated AND value IS NOT NULL) AS in_outlook,
        max(year) FILTER (NOT simulated AND value IS NOT NULL) AS last_outlook_year
    FROM (
        SELECT {SERIES_KEYS}, year, value, true AS simulated FROM ({SIMULATION_SERIES}) WHERE progress = 'Low'
        UNION ALL SELECT {SERIES_KEYS}, year, value, false FROM ({OUTLOOK_SERIES}) WHERE scenario = 'Mid')
    WHERE variable <> {OTHER_COST} AND size_class IS DISTINCT FROM {LIGHT_TRUCK} GROUP BY ALL)
SELECT s.*, CASE WHEN ratio IS NOT NULL THEN 'spliced' WHEN in_simulation AND in_outlook THEN 'no_anchor'
    WHEN in_simulation THEN 'simulation_only' WHEN in_outlook THEN 'outlook_only' ELSE 'empty' END AS status
FROM seen s LEFT JOIN ({ANCHOR_RATIO}) r ON {same("s", "r", SERIES_KEYS)}"""

_POINT_RATIOS = f"""
SELECT *, outlook_value / simulation_value AS ratio FROM ({overlapping_points("Low", "Mid")})
WHERE {is_finite_positive("simulation_value")} AND {is_finite_positive("outlook_value")}"""

SOURCE_DISAGREEMENT = f"""
SELECT technology, variable, year, count(*) AS n_points, exp(avg(ln(ratio))) AS mean_ratio,
    avg(abs(ratio - 1)) AS mean_deviation, max(abs(ratio - 1)) AS max_deviation,
    first(region ORDER BY abs(ratio - 1) DESC, region) AS worst_region
FROM ({_POINT_RATIOS}) GROUP BY ALL"""

ANCHOR_SENSITIVITY = f"""
SELECT a.*, s.value * min_ratio AS low_2005, s.value * max_ratio AS high_2005
FROM (
    SELECT {SERIES_KEYS}, count(*)::INT AS n_anchors, min(ratio) AS min_ratio, max(ratio) AS max_ratio,
        max(ratio) FILTER (year = 2023) AS ratio_2023
    FROM ({_POINT_RATIOS}) GROUP BY ALL) a
JOIN ({SIMULATION_SERIES}) s ON {same("a", "s", SERIES_KEYS)} WHERE s.progress = 'Low' AND s.year = 2005"""

SPLICE_BREAK_REPORT = f"""
WITH levels AS MATERIALIZED (
    SELECT h.*, r.outlook_value AS b
    FROM (
        SELECT {SERIES_KEYS}, max(value) FILTER (year = 2020) AS a, max(value) FILTER (year = 2025) AS c
        FROM ({HARMONIZED_BASELINE}) WHERE size_class IS DISTINCT FROM {LIGHT_TRUCK} GROUP BY ALL) h
    JOIN ({ANCHOR_RATIO}) r ON {same("h", "r", SERIES_KEYS)}
    WHERE {is_finite_positive("a")} AND {is_finite_positive("r.outlook_value")} AND {is_finite_positive("c")})
SELECT {SERIES_KEYS}, cbrt(b / a) AS rate_before, sqrt(c / b) AS rate_after, rate_after / rate_before AS kink FROM levels"""

BASELINE_PROVENANCE = f"""
WITH simulated_years AS (
    SELECT {SERIES_KEYS}, year, count(*) AS n, {null_propagating_mean("value")} AS m
    FROM ({_RUN_VALUES}) WHERE progress = 'Low' GROUP BY ALL),
spans AS (SELECT {SERIES_KEYS}, min(year) AS t0, max(year) AS t1 FROM simulated_years WHERE m IS NOT NULL GROUP BY ALL),
projected_years AS (SELECT {SERIES_KEYS}, year, count(*) AS n FROM ({OUTLOOK_TRANSLATE}) WHERE scenario = 'Mid' GROUP BY ALL)
SELECT {of("b", SERIES_KEYS)}, b.year, b.value,
    CASE WHEN b.year > 2023 THEN 'outlook' WHEN s.m IS NOT NULL THEN 'observed'
        WHEN b.year BETWEEN t0 AND t1 THEN 'interpolated' ELSE 'held' END AS origin,
    CASE WHEN b.year > 2023 THEN o.n ELSE coalesce(s.n, 0) END AS n_source_rows
FROM ({HARMONIZED_BASELINE}) b
LEFT JOIN {with_light_trucks("simulated_years")} s ON {same("b", "s", f"{SERIES_KEYS}, year")}
LEFT JOIN {with_light_trucks("projected_years")} o ON {same("b", "o", f"{SERIES_KEYS}, year")}
LEFT JOIN {with_light_trucks("spans")} k ON {same("b", "k", SERIES_KEYS)}"""

ASSUMPTIONS_CHANGE_REPORT = f"""
WITH last_old AS (
    SELECT *, count(*) OVER (PARTITION BY {LABEL_COLUMNS}) AS n FROM assumptions
    QUALIFY row_id = max(row_id) OVER (PARTITION BY {LABEL_COLUMNS})),
cells AS (
    SELECT {of("u", LABEL_COLUMNS)}, unnest([{repeat_per_year("@")}]) AS year, unnest([{repeat_per_year(nan_to_null("o.y@"))}]) AS old_value,
        unnest([{repeat_per_year("u.y@")}]) AS new_value, coalesce(n, 0) AS n_old_rows
    FROM ({NEW_ASSUMPTIONS}) u LEFT JOIN last_old o ON {same("u", "o", LABEL_COLUMNS)})
SELECT * EXCLUDE (n_old_rows),
    CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'lost' ELSE 'replaced' END AS change_type,
    n_old_rows
FROM cells WHERE old_value IS NOT NULL OR new_value IS NOT NULL"""

PRICE_PARITY_YEAR = f"""
WITH prices AS (SELECT * FROM ({OUTLOOK_SERIES}) WHERE variable = {PURCHASE_COST} AND {is_finite_positive("value")}),
shared AS (
    SELECT p.region, p.scenario, p.size_class, p.technology, p.year, p.value / c.value AS ratio
    FROM prices p JOIN prices c ON {same("p", "c", "region, scenario, size_class, year")}
    WHERE c.technology = 'Liquids' AND p.technology <> 'Liquids')
SELECT region, scenario, size_class, technology, count(*)::INT AS n_years,
    min(year) FILTER (ratio <= 1.000000001) AS first_parity_year,
    min(year) FILTER (highest_from_here <= 1.000000001) AS lasting_parity_year, arg_max(ratio, year) AS last_ratio
FROM (
    SELECT *, max(ratio) OVER (PARTITION BY region, scenario, size_class, technology ORDER BY year DESC)
        AS highest_from_here
    FROM shared)
GROUP BY ALL"""

FACTOR_SPREAD_SUMMARY = f"""
SELECT scenario, variable, technology, year, count(*) AS n_factors, count(*) FILTER (adj_factor > 1) AS n_above_one,
    min(adj_factor) AS min_factor, avg(adj_factor) AS mean_factor, median(adj_factor) AS median_factor,
    max(adj_factor) AS max_factor
FROM (SELECT *, value::INT AS year FROM ({NEW_CONTROLS}) WHERE isfinite(adj_factor))
GROUP BY scenario, variable, ROLLUP (technology, year)"""

RELEASE_CONSISTENCY_CHECK = f"""
WITH multipliers AS (
    SELECT region, scenario, subsector, technology, variable, try_cast(value AS INT) AS year, count(*) AS n_factors,
        coalesce(bool_and({is_finite_positive("adj_factor")}), false) AS usable
    FROM ({SCENARIO_TABLE_UPDATE})
    WHERE supplysector = 'trn_pass_road_LDV_4W' AND variable IN ('input.cost', 'coefficient')
        AND regexp_full_match(value, '[0-9]{{4}}')
    GROUP BY ALL),
targets AS (
    SELECT a.region, subsector, technology, {CONTROL_VARIABLE} AS variable, [a.size_class] AS size_class,
        map([{repeat_per_year("@")}], [{repeat_per_year("y@")}]) AS cells
    FROM ({ASSUMPTIONS_UPDATE}) a JOIN ({USABLE_SUBSECTORS}) u ON {same("a", "u", "region, size_class")}
    WHERE mode = 'LDV_4W' AND a.variable IN ({PURCHASE_COST}, 'intensity')),
counted AS (
    SELECT m.*, count(size_class) AS n_targets, count(DISTINCT size_class) AS n_classes,
        count(*) FILTER (isfinite(cells[year])) AS n_values
    FROM multipliers m LEFT JOIN targets t ON {same("m", "t", "region, subsector, technology, variable")} GROUP BY ALL)
SELECT * EXCLUDE (usable, n_classes),
    CASE WHEN n_factors > 1 THEN 'doubled_factor' WHEN NOT usable THEN 'bad_factor' WHEN n_targets = 0 THEN 'no_target'
        WHEN n_classes < n_targets THEN 'doubled_target' WHEN n_values < n_targets THEN 'missing_value'
        ELSE 'ok' END AS status
FROM counted"""

_FIGURES = f"""
SELECT 'assumptions_update' AS output_name, {SERIES_KEYS}, unnest([{repeat_per_year("@")}]) AS year,
    unnest([{repeat_per_year("y@")}]) AS figure
FROM ({NEW_ASSUMPTIONS})
UNION ALL BY NAME
SELECT 'scenario_table_update' AS output_name, region, scenario, subsector, technology, variable, value::INT AS year,
    adj_factor AS figure
FROM ({NEW_CONTROLS})"""

_FIGURE_KEYS = (
    "output_name, region, scenario, size_class, subsector, technology, variable, year"
)
_BEFORE_CUTOFF = "epoch_us(received_at) < epoch_us(TIMESTAMP '2025-06-01')"

RELEASE_DIFF = f"""
WITH later AS ({_FIGURES}),
earlier AS (WITH sim_runs AS (FROM sim_runs WHERE {_BEFORE_CUTOFF}), outlook AS (FROM outlook WHERE {_BEFORE_CUTOFF}) {_FIGURES})
SELECT {", ".join(f"coalesce(e.{key}, l.{key}) AS {key}" for key in _FIGURE_KEYS.split(", "))},
    e.figure AS old_value, l.figure AS new_value,
    CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'lost' ELSE 'changed' END AS change_type
FROM earlier e FULL JOIN later l ON {same("e", "l", _FIGURE_KEYS)}
WHERE old_value IS DISTINCT FROM new_value AND NOT coalesce(
    isfinite(old_value) AND isfinite(new_value)
    AND abs(old_value - new_value) <= 1e-9 * greatest(abs(old_value), abs(new_value)), false)"""
