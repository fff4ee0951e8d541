"""DuckDB reference queries for the ``estimates`` results that can be expressed in SQL.

The remaining results are tested with brute-force or accuracy checks.
"""

from seamline.queries.harmonization_sql import HARMONIZED_BASELINE
from seamline.queries.sql_fragments import YEAR_GRID, SERIES_KEYS, is_finite_positive

APPROX_HEAVY_REGIONS = """
SELECT region, count(*) AS approx_rows, (SELECT count(*) FROM sim_runs) AS total_rows
FROM sim_runs GROUP BY region HAVING count(*) * 200 >= (SELECT count(*) FROM sim_runs)"""

BASELINE_TREND_EXTRAPOLATION = f"""
WITH training AS MATERIALIZED (SELECT * FROM ({HARMONIZED_BASELINE}) WHERE year > 2023 AND {is_finite_positive("value")}),
fits AS (
    SELECT {SERIES_KEYS}, regr_intercept(ln(value), year) AS a, regr_slope(ln(value), year) AS b, max(year) AS last_year,
        count(*)::INT AS n_points
    FROM training GROUP BY ALL)
SELECT {SERIES_KEYS}, year, exp(a + b * year) AS value, exp(b) AS yearly_factor, n_points
FROM fits, {YEAR_GRID} WHERE n_points >= 3 AND year > last_year"""
