"""DuckDB reference queries for ``feeds``."""

from seamline.queries.files_sql import latest_file_records
from seamline.queries.harmonization_sql import (
    FACTOR_COMPARISON_REPORT,
    HARMONIZED_BASELINE,
    OUTLOOK_FACTORS,
    ROLLOVER_BASELINE,
    ROLLOVER_INPUTS,
    ROLLOVER_ROWS,
    SIMULATION_TRANSLATE,
    SOURCE_COMPARISON_REPORT,
    TRANSLATED_FIGURES,
    TRANSLATED_RUNS,
)
from seamline.queries.sql_fragments import (
    LIGHT_TRUCK,
    PURCHASE_COST,
    SERIES_KEYS,
    null_propagating_mean,
    repeat_per_year,
    with_light_trucks,
)
from seamline.queries.tables_sql import UPSERT_BY_KEY

STREAM_RUN_INGEST = """
SELECT DISTINCT run_id, region, year, msrp, if(missing_field IS NULL, 'stored', 'quarantined') AS destination,
    missing_field
FROM (
    SELECT *, CASE WHEN year IS NULL THEN 'year' WHEN vehicle_class IS NULL THEN 'vehicle_class'
        WHEN powertrain IS NULL THEN 'powertrain' WHEN progress IS NULL THEN 'progress'
        WHEN performance IS NULL THEN 'performance' END AS missing_field
    FROM sim_runs)"""

STREAM_SIMULATION_MEANS = f"""
WITH used_runs AS ({SIMULATION_TRANSLATE})
SELECT region, progress, size_class, technology, year, count(*) AS n_rows,
    {null_propagating_mean("purchase_cost")} AS purchase_cost, {null_propagating_mean("other_cost")} AS other_cost,
    {null_propagating_mean("intensity")} AS intensity
FROM {with_light_trucks("used_runs")} GROUP BY ALL"""

STREAM_DELIVERY_MONITOR = """
SELECT region, make_timestamp(epoch_us(run_at))::DATE AS run_day, count(*) AS n_rows,
    count(*) FILTER (epoch_us(received_at) - epoch_us(run_at) > 86400000000) AS n_late,
    count(*) FILTER (msrp IS NULL OR isnan(msrp)) AS n_unpriced,
    floor(max(epoch_us(received_at) - epoch_us(run_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM sim_runs GROUP BY ALL"""

STREAM_OUTLOOK_FACTORS = OUTLOOK_FACTORS

STREAM_ANCHOR_READINESS = f"""
WITH sightings AS (
    SELECT {SERIES_KEYS}, received_at AS simulation_at
    FROM (
        SELECT *, unnest([{PURCHASE_COST}, 'intensity']) AS variable, unnest([purchase_cost, intensity]) AS value
        FROM ({TRANSLATED_RUNS}) WHERE progress = 'Low' AND year = 2023)
    WHERE value IS NOT NULL
    UNION ALL BY NAME
    SELECT {SERIES_KEYS}, received_at AS outlook_at FROM ({TRANSLATED_FIGURES})
    WHERE scenario = 'Mid' AND year = 2023 AND raw_value IS NOT NULL)
SELECT *, CASE WHEN simulation_at > outlook_at THEN simulation_at WHEN simulation_at <= outlook_at THEN outlook_at END
    AS ready_at
FROM (
    SELECT {SERIES_KEYS}, min(simulation_at) AS simulation_at, min(outlook_at) AS outlook_at FROM sightings GROUP BY ALL)"""

STREAM_CSV_INGEST = latest_file_records("outlook")

STREAM_ASSUMPTION_UPSERTS = UPSERT_BY_KEY

INCREMENTAL_BASELINE_REFRESH = f"""
SELECT *, region IN (
    SELECT region FROM (SELECT region, received_at FROM sim_runs UNION ALL SELECT region, received_at FROM outlook)
    WHERE epoch_us(received_at) >= epoch_us(TIMESTAMP '2025-06-01')) AS refreshed
FROM ({HARMONIZED_BASELINE})"""

STREAM_RELEASE = f"""{ROLLOVER_INPUTS}
SELECT output_name, region, size_class, subsector, technology, variable, unit, year, source, value
FROM (
    SELECT 'assumptions_rollover' AS output_name, * FROM (
        SELECT {SERIES_KEYS}, unit, unnest([{repeat_per_year("@")}]) AS year, unnest([{repeat_per_year("y@")}]) AS value
        FROM ({ROLLOVER_ROWS}))
    WHERE value IS NOT NULL
    UNION ALL BY NAME SELECT 'source_comparison_report' AS output_name, * FROM ({SOURCE_COMPARISON_REPORT})
    UNION ALL BY NAME SELECT 'baseline_trend_report' AS output_name, * FROM ({ROLLOVER_BASELINE})
        WHERE size_class <> {LIGHT_TRUCK}
    UNION ALL BY NAME SELECT 'factor_comparison_report' AS output_name, * FROM ({FACTOR_COMPARISON_REPORT}))"""
