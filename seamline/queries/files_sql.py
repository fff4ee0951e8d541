"""DuckDB SQL equivalents of the queries in ``files``."""

from seamline.queries.harmonization_sql import ASSUMPTIONS_UPDATE, SCENARIO_TABLE_UPDATE
from seamline.queries.sql_fragments import (
    LABEL_COLUMNS,
    YEARS,
    null_propagating_mean,
    repeat_per_year,
)
from seamline.queries.tables_sql import (
    INTERPOLATE_CLAMPED,
    STRICT_TECHNOLOGY_LOOKUP,
    UPSERT_BY_KEY,
)

_FIELD_PATTERN = """("([^"]|"")*"|[^",]*)"""
_TYPE_PATTERNS = {
    "INT": "-?[0-9]{1,9}",
    "DOUBLE": "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|-?Inf",
}

_PARSED_LINES = f"""
SELECT *, regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') AS sound,
    list_transform(
        regexp_extract_all(',' || line, ',(("[^"]*"?|[^",])*)', 1),
        lambda f: if(regexp_full_match(f, '(?s)".*"'), replace(f[2:-2], '""', '"'), f)) AS fields,
    min(line_no) FILTER (line NOT LIKE '#%') OVER (PARTITION BY file_id) AS header_no
FROM (
    SELECT file_id, unnest(texts) AS line, generate_subscripts(texts, 1)::INT AS line_no
    FROM (
        SELECT file_id, regexp_split_to_array(regexp_replace(content, '^' || chr(65279), ''), '\\r?\\n') AS texts
        FROM csv_files))
WHERE line <> ''"""


def _preamble_value(key: str) -> str:
    return f"""arg_min(trim(line[strpos(line, ':') + 1:], ' '), line_no)
        FILTER (in_preamble AND contains(line, ':') AND trim(line[2:strpos(line, ':') - 1], ' ') = '{key}')"""


_FILE_METADATA = f"""
SELECT file_id, region, kind, {_preamble_value("Title")} AS title, {_preamble_value("Units")} AS units, {_preamble_value("Source")} AS source,
    {_preamble_value("Column types")} AS column_types, (count(line) FILTER (in_preamble))::INT AS n_preamble,
    coalesce(max(len(fields)) FILTER (line_no = header_no), 0)::INT AS n_columns,
    (count(*) FILTER (line_no > header_no))::INT AS n_records,
    first(fields) FILTER (line_no = header_no) AS names, bool_and(sound) FILTER (line_no = header_no) AS sound_header
FROM csv_files
LEFT JOIN (SELECT *, header_no IS NULL OR line_no < header_no AS in_preamble FROM ({_PARSED_LINES})) USING (file_id)
GROUP BY file_id, region, kind"""

CSV_FILE_CATALOG = f"SELECT * EXCLUDE (names, sound_header) FROM ({_FILE_METADATA})"

CSV_COLUMN_PROFILE = f"""
WITH headers AS (
    SELECT file_id, n_columns, column_types, generate_subscripts(names, 1)::INT AS column_no,
        unnest(names) AS column_name
    FROM ({_FILE_METADATA})),
named AS (
    SELECT *, translate(column_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lower_name
    FROM headers),
cells AS (
    SELECT h.*, line_no, nullif(nullif(fields[column_no], ''), 'NA') AS cell
    FROM (SELECT *, count(*) OVER (PARTITION BY file_id, lower_name) > 1 AS clashes FROM named) h
    LEFT JOIN (SELECT * FROM ({_PARSED_LINES}) WHERE sound AND line_no > header_no) l
        ON h.file_id = l.file_id AND len(fields) = n_columns)
SELECT file_id, column_no, column_name, lower_name, clashes, nullif(column_types[column_no], '') AS declared_type,
    CASE WHEN count(cell) = 0 THEN NULL WHEN bool_and(regexp_full_match(cell, '{_TYPE_PATTERNS["INT"]}')) THEN 'i'
        WHEN bool_and(regexp_full_match(cell, '{_TYPE_PATTERNS["DOUBLE"]}')) THEN 'n' ELSE 'c' END AS inferred_type,
    count(cell) AS n_present, count(line_no) - count(cell) AS n_missing
FROM cells GROUP BY ALL"""

# Schema per file kind: required headers mapped to column name and type, then the allowed "Column types" value.
_EXPECTED_COLUMNS = {
    "outlook": {
        "vehicle_weight_category": "vehicle_weight_category VARCHAR",
        "scenario": "scenario VARCHAR",
        "year": "year INT",
        "vehicle_class": "vehicle_class VARCHAR",
        "vehicle_detail": "vehicle_detail VARCHAR",
        "metric": "metric VARCHAR",
        "value": "value DOUBLE",
    },
    "simulation": {
        "Model Years: {years}": "year INT",
        "Vehicle Class: {string}": "vehicle_class VARCHAR",
        "Vehicle Powertrain: {string}": "powertrain VARCHAR",
        "Technology Progress: {string}": "progress VARCHAR",
        "Vehicle Performance Category: {string}": "performance VARCHAR",
        "Vehicle Curb Weight: {Kg}": "curb_weight_kg DOUBLE",
        "Vehicle MSRP {2023$}": "msrp DOUBLE",
        "Adjusted Fuel Economy, Combined 43/57 - real world, CS, Fuel (Gas.Equivalent): {mile/gallon}": "mpgge DOUBLE",
        "Adjusted Electricity Consumption, Combined 43/57 - real world, CD (Wh/mi)": "wh_per_mile DOUBLE",
    },
    "assumptions": {
        **{
            name.replace("_", "."): f"{name} VARCHAR"
            for name in LABEL_COLUMNS.split(", ")
        },
        **{str(year): f"y{year} DOUBLE" for year in YEARS},
    },
    "controls": {
        **{
            name: f"{name} VARCHAR"
            for name in (
                "scenario",
                "supplysector",
                "subsector",
                "technology",
                "variable",
            )
        },
        "value": "value VARCHAR",
        "adj_factor": "adj_factor DOUBLE",
        "rule_number": "rule_number INT",
    },
}
_DECLARED_TYPES = {"assumptions": f"'{'c' * 8}{'n' * 20}'", "controls": "'ccccccni'"}


def _field_by_header(header: str) -> str:
    return f"nullif(nullif(fields[list_position(names, '{header}')], ''), 'NA')"


def _validated_records(kind: str) -> str:
    """Build SQL that tags each record with its rejection ``reason``, if any. File-level rejections use line 0."""
    headers_appear_once = " AND ".join(
        f"len(list_filter(names, lambda n: n = '{header}')) = 1"
        for header in _EXPECTED_COLUMNS[kind]
    )
    types_by_header = {
        header: column_def.split()[1]
        for header, column_def in _EXPECTED_COLUMNS[kind].items()
    }
    has_invalid_number = " OR ".join(
        f"NOT regexp_full_match({_field_by_header(header)}, '{_TYPE_PATTERNS[sql_type]}')"
        for header, sql_type in types_by_header.items()
        if sql_type in _TYPE_PATTERNS
    )
    return f"""
WITH checked AS (
    SELECT file_id, region AS sender, kind, names, CASE WHEN names IS NULL THEN 'no_header'
        WHEN NOT (sound_header AND {headers_appear_once}) THEN 'bad_header'
        WHEN column_types <> {_DECLARED_TYPES.get(kind, "NULL")} THEN 'bad_types' END AS reason
    FROM ({_FILE_METADATA}) WHERE kind = '{kind}')
SELECT *, 0 AS line_no FROM checked WHERE reason IS NOT NULL
UNION ALL BY NAME
SELECT file_id, sender, kind, names, line_no, line, fields, CASE WHEN NOT sound THEN 'bad_quoting'
    WHEN len(fields) <> len(names) THEN 'field_count' WHEN {has_invalid_number} THEN 'bad_number' END AS reason
FROM checked c JOIN ({_PARSED_LINES}) USING (file_id) WHERE c.reason IS NULL AND line_no > header_no"""


def _scan(kind: str) -> str:
    column_exprs = [
        f"try_cast({_field_by_header(header)} AS {column_def.split()[1]}) AS {column_def.split()[0]}"
        for header, column_def in _EXPECTED_COLUMNS[kind].items()
    ]
    region_exprs = [] if "region" in _EXPECTED_COLUMNS[kind] else ["sender AS region"]
    return f"SELECT file_id, line_no, {', '.join(region_exprs + column_exprs)} FROM ({_validated_records(kind)}) WHERE reason IS NULL"


def latest_file_records(kind: str) -> str:
    return f"""
SELECT * FROM ({_scan(kind)}) WHERE file_id IN (
    SELECT file_id FROM csv_files
    QUALIFY row_number() OVER (PARTITION BY region, kind ORDER BY received_at DESC, file_id DESC) = 1)"""


CSV_SCAN = _scan("outlook")

CSV_SCAN_COLUMNS = _scan("simulation")

CSV_SCAN_PREAMBLE = _scan("assumptions")

CSV_SCAN_CONTROLS = _scan("controls")

CSV_REJECTS = " UNION ALL ".join(
    f"SELECT file_id, line_no, kind, reason, line AS line_text FROM ({_validated_records(kind)}) WHERE reason IS NOT NULL"
    for kind in _EXPECTED_COLUMNS
)

ASSUMPTIONS_UPDATE_FROM_FILES = f"""
WITH sim_runs AS MATERIALIZED (SELECT 0 AS run_id, * FROM ({latest_file_records("simulation")})),
outlook AS MATERIALIZED (SELECT *, NULL AS received_at FROM ({latest_file_records("outlook")})),
assumptions AS ({latest_file_records("assumptions")})
SELECT * FROM ({ASSUMPTIONS_UPDATE})"""

SCENARIO_TABLE_UPDATE_FROM_FILES = f"""
WITH outlook AS MATERIALIZED (SELECT *, NULL AS received_at FROM ({latest_file_records("outlook")})),
scenario_controls AS ({latest_file_records("controls")})
SELECT * FROM ({SCENARIO_TABLE_UPDATE})"""


def _format_text_fields(columns: str) -> str:
    return ", ".join(
        f"""CASE WHEN {column} IS NULL THEN 'NA'
            WHEN regexp_matches({column}, '[,"\\r\\n]') THEN '"' || replace({column}, '"', '""') || '"' ELSE {column} END"""
        for column in columns.split(", ")
    )


def _format_number_field(column: str) -> str:
    abs_text = f"abs({column})::VARCHAR"
    digits = f"replace(split_part({abs_text}, 'e', 1), '.', '')"
    exponent = f"try_cast(split_part({abs_text}, 'e', 2) AS INT)"
    return f"""CASE WHEN {column} IS NULL OR isnan({column}) THEN 'NA' ELSE if({column} < 0, '-', '') || CASE
        WHEN isinf({column}) THEN 'Inf'
        WHEN {exponent} < 0 THEN '0.' || repeat('0', -{exponent} - 1) || {digits}
        WHEN {exponent} > 0 THEN rpad({digits}, {exponent} + 1, '0')
        ELSE regexp_replace({abs_text}, '[.]0$', '') END END"""


CSV_SINK = f"""
SELECT concat_ws(
    ',', {_format_text_fields("region, scenario, supplysector, subsector, technology, variable, value")}, {_format_number_field("adj_factor")},
    coalesce(rule_number::VARCHAR, 'NA')) AS line_text
FROM scenario_controls"""

CSV_SINK_PREAMBLE = f"""
SELECT unnest(range(1, 9))::INT AS head_no, unnest([
    '# File: assumptions.csv', '# Title: Vehicle assumptions', '# Units: Various',
    '# Comments: Intensity and capital costs', '# Source: Simulation and outlook',
    '# Column types: ccccccccnnnnnnnnnnnnnnnnnnnn', '# ----------',
    'region,sector,mode,size.class,technology,fuel,variable,unit,{repeat_per_year("@", separator=",")}']) AS line_text
UNION ALL
SELECT NULL, concat_ws(',', {_format_text_fields(LABEL_COLUMNS)}, {repeat_per_year(_format_number_field("y@"))}) FROM assumptions"""

REGION_CONTROL_FILES = f"""
WITH updated AS ({SCENARIO_TABLE_UPDATE})
SELECT region, unnest(range(1, 9))::INT AS line_no, unnest([
    '# File: scenario_controls.csv', '# Title: Parameter adjustments to define the transportation scenarios',
    '# Units: Various', '# Comments: This is intended as a single control table for scenario differentiation',
    '# Source: Outlook', '# Column types: ccccccni', '# ----------',
    'scenario,supplysector,subsector,technology,variable,value,adj_factor,rule_number']) AS line_text
FROM (SELECT DISTINCT region FROM updated)
UNION ALL
SELECT region, (8 + row_number() OVER (
        PARTITION BY region
        ORDER BY row_id, scenario, try_cast(value AS INT), subsector, technology, variable = 'coefficient'))::INT,
    concat_ws(
        ',', {_format_text_fields("scenario, supplysector, subsector, technology, variable, value")}, {_format_number_field("adj_factor")},
        coalesce(rule_number::VARCHAR, 'NA'))
FROM updated"""

MODEL_TECHNOLOGY_SERIES = f"""
WITH revised AS (
    WITH assumptions AS (SELECT NULL::BIGINT AS row_id, * FROM ({latest_file_records("assumptions")})) {UPSERT_BY_KEY}),
assumptions AS MATERIALIZED (SELECT * REPLACE (row_number() OVER () AS row_id) FROM revised)
SELECT region, supplysector, model_subsector, model_technology, energy_input, variable, unit, year, count(*) AS n_rows,
    {null_propagating_mean("cell")} AS value
FROM (
    SELECT *, unnest([{repeat_per_year("@")}]) AS year, unnest([{repeat_per_year("y@")}]) AS cell
    FROM ({INTERPOLATE_CLAMPED}) JOIN (SELECT * EXCLUDE (region) FROM ({STRICT_TECHNOLOGY_LOOKUP})) USING (row_id)
    WHERE n_known >= 2 AND status = 'ok')
GROUP BY ALL"""
