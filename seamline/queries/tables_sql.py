"""DuckDB SQL equivalents of the queries in ``tables``."""

from seamline.queries.sql_fragments import (
    YEAR_GRID,
    LABEL_COLUMNS,
    RAW_SERIES_KEYS,
    REVISED_YEARS,
    fill_gaps,
    null_propagating_mean,
    nan_to_null,
    of,
    repeat_per_year,
    same,
)

COMPLETE_GRID = f"""
WITH dated AS (SELECT * FROM outlook WHERE year IS NOT NULL)
SELECT {RAW_SERIES_KEYS}, year, value, false AS added FROM dated
UNION ALL
SELECT *, NULL, true
FROM (SELECT {RAW_SERIES_KEYS}, g.year FROM dated, {YEAR_GRID} g EXCEPT SELECT {RAW_SERIES_KEYS}, year FROM dated)"""


def interpolated(table: str, keys: str, value_col: str, hold_ends: bool) -> str:
    return f"""
WITH points AS (
    SELECT {keys}, year, avg({nan_to_null(value_col)}) AS value, count({nan_to_null(value_col)}) AS n
    FROM {table} WHERE year IS NOT NULL GROUP BY ALL)
SELECT {of("f", keys)}, f.year, f.value AS {value_col}, coalesce(n, 0) AS n_values
FROM {fill_gaps("points", keys, hold_ends)} f LEFT JOIN points p ON {same("f", "p", f"{keys}, year")}"""


INTERPOLATE_LINEAR = interpolated("outlook", RAW_SERIES_KEYS, "value", hold_ends=False)

PIVOT_LONGER = f"""
SELECT row_id, {LABEL_COLUMNS}, unnest([{repeat_per_year("@")}]) AS year, unnest([{repeat_per_year("y@")}]) AS value FROM assumptions"""

INTERPOLATE_CLAMPED = f"""
WITH cells AS (SELECT row_id, year, {nan_to_null("value")} AS value FROM ({PIVOT_LONGER}))
SELECT row_id, {LABEL_COLUMNS}, n_known, {repeat_per_year("f.y@")}
FROM assumptions
JOIN (SELECT row_id, count(value)::INT AS n_known FROM cells GROUP BY ALL) k USING (row_id)
JOIN (
    SELECT row_id, {repeat_per_year("max(value) FILTER (year = @) AS y@")}
    FROM {fill_gaps("cells", "row_id", hold_ends=True)} GROUP BY ALL) f USING (row_id)"""

PIVOT_WIDER = """
SELECT region, vehicle_weight_category, vehicle_class, vehicle_detail, metric, year,
    first(value) FILTER (scenario = 'Mid') AS mid, first(value) FILTER (scenario = 'Advanced') AS advanced,
    first(value) FILTER (scenario = 'Conservative') AS conservative
FROM outlook WHERE scenario IN ('Mid', 'Advanced', 'Conservative')
GROUP BY ALL HAVING count(*) = count(DISTINCT scenario)"""

REBASE_CURRENCY = f"""
WITH money AS (
    SELECT *, try_cast(unit[1:4] AS INT) AS dollar_year FROM assumptions WHERE regexp_matches(unit, '^[0-9]{{4}}[$]')),
priced AS (
    SELECT m.*, (SELECT deflator FROM price_index WHERE year = 2005) / nullif(deflator, 0) AS factor
    FROM money m LEFT JOIN price_index ON year = dollar_year)
SELECT row_id, region, sector, mode, size_class, technology, fuel, variable, '2005' || unit[5:] AS unit,
    dollar_year, factor, {repeat_per_year(nan_to_null("y@ * factor") + " AS y@")}
FROM priced"""

STRICT_TECHNOLOGY_LOOKUP = f"""
WITH matches AS (
    SELECT row_id, region, count(names) AS n, first(names) AS names
    FROM assumptions a
    LEFT JOIN (SELECT *, [supplysector, model_subsector, model_technology, energy_input] AS names FROM technology_map) t
        ON {same("a", "t", "sector, mode, size_class, technology, fuel")}
    GROUP BY ALL)
SELECT row_id, region,
    CASE WHEN n = 0 THEN 'unmatched' WHEN n > 1 THEN 'ambiguous' WHEN list_count(names) < 4 THEN 'incomplete'
        ELSE 'ok' END AS status,
    if(status = 'ok', names[1], NULL) AS supplysector, if(status = 'ok', names[2], NULL) AS model_subsector,
    if(status = 'ok', names[3], NULL) AS model_technology, if(status = 'ok', names[4], NULL) AS energy_input
FROM matches"""

ROLLUP_BY_MAPPING = f"""
SELECT a.region, sector, rev_mode, rev_size_class, technology, fuel, variable, unit, count(*) AS n_rows,
    {repeat_per_year(null_propagating_mean("y@") + " AS y@")}
FROM assumptions a
JOIN (SELECT * FROM size_class_map QUALIFY count(*) OVER (PARTITION BY region, mode, size_class) = 1) m
    ON {same("a", "m", "region, mode, size_class")}
WHERE rev_mode IS NOT NULL AND rev_size_class IS NOT NULL GROUP BY ALL"""

WINNING_REVISIONS = f"""
SELECT * EXCLUDE (issued_at) FROM assumption_revisions
QUALIFY row_number() OVER (PARTITION BY {LABEL_COLUMNS} ORDER BY issued_at DESC, revision_id DESC) = 1"""

UPSERT_BY_KEY = f"""
SELECT row_id, revision_id, {LABEL_COLUMNS}, {repeat_per_year("y@")}
FROM (
    SELECT a.* FROM assumptions a ANTI JOIN assumption_revisions r ON {same("a", "r", LABEL_COLUMNS)}
    UNION ALL BY NAME ({WINNING_REVISIONS}))"""

SPLICE_SERIES = f"""
WITH cells AS (
    SELECT row_id, {of("a", LABEL_COLUMNS)}, unnest([{repeat_per_year("@", REVISED_YEARS)}]) AS year,
        {nan_to_null("r.y2025 / a.y2025")} AS ratio, unnest([{repeat_per_year("a.y@", REVISED_YEARS)}]) AS old_value,
        unnest([{repeat_per_year("r.y@", REVISED_YEARS)}]) AS new_value
    FROM assumptions a JOIN ({WINNING_REVISIONS}) r ON {same("a", "r", LABEL_COLUMNS)})
SELECT * EXCLUDE (old_value, new_value), {nan_to_null("if(year <= 2025, old_value * ratio, new_value)")} AS value
FROM cells WHERE ratio IS NOT NULL AND (year <= 2025 OR NOT isnan(new_value))"""

ASSUMPTION_HISTORY = f"""
SELECT revision_id, {LABEL_COLUMNS}, (row_number() OVER k)::INT AS version_no, issued_at AS valid_from,
    lead(issued_at) OVER k AS valid_to,
    CASE WHEN row_number() OVER k > 1
        THEN {repeat_per_year("(y@ IS DISTINCT FROM lag(y@) OVER k)::INT", REVISED_YEARS, " + ")} END AS n_changed
FROM (
    SELECT DISTINCT revision_id, issued_at, {LABEL_COLUMNS}, {repeat_per_year(nan_to_null("y@") + " AS y@", REVISED_YEARS)}
    FROM assumption_revisions)
WINDOW k AS (PARTITION BY {LABEL_COLUMNS} ORDER BY issued_at, revision_id)"""

SORT_ROWS = """
SELECT row_number() OVER (ORDER BY vehicle_class NULLS LAST, run_id) AS row_no, run_id, vehicle_class, region,
    powertrain, year
FROM sim_runs"""

RESOLVE_CLASS_REVISIONS = """
WITH RECURSIVE links AS (
    SELECT region, [mode, size_class] AS source, count(DISTINCT [rev_mode, rev_size_class]) AS n_targets,
        first([rev_mode, rev_size_class]) AS target
    FROM size_class_map GROUP BY ALL),
walks AS (
    SELECT region, [source] AS visited, NULL::VARCHAR AS status FROM links
    UNION ALL
    SELECT region, if(verdict IS NULL, list_append(visited, target), visited), verdict
    FROM (
        SELECT w.region, visited, target, CASE WHEN n_targets > 1 THEN 'ambiguous'
            WHEN list_count(target) < 2 THEN 'incomplete'
            WHEN n_targets IS NULL OR target IS NOT DISTINCT FROM source THEN 'resolved'
            WHEN list_contains(visited, target) THEN 'cycle' END AS verdict
        FROM walks w LEFT JOIN links l ON w.region = l.region AND visited[-1] IS NOT DISTINCT FROM l.source
        WHERE status IS NULL))
SELECT region, visited[1][1] AS mode, visited[1][2] AS size_class, status,
    if(status = 'resolved', visited[-1][1], NULL) AS final_mode,
    if(status = 'resolved', visited[-1][2], NULL) AS final_class,
    if(status = 'resolved', len(visited) - 1, NULL)::INT AS n_steps
FROM walks WHERE status IS NOT NULL"""
