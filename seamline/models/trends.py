"""Extrapolate each baseline series beyond the outlook's last year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline import vocabulary as V
from seamline.functions.numeric import is_positive_finite
from seamline.plans.baseline import build_spliced_series
from seamline.plans.basis import STANDARD, Basis
from seamline.plans.labels import with_light_trucks

MIN_POINTS = 3


def extrapolate_trends(aligned: DataFrame, basis: Basis = STANDARD) -> DataFrame:
    """Fit a constant annual growth rate to each series' outlook years and extrapolate to the end of the grid.

    Log-linear least squares has a closed form in five sums, so a single aggregation fits all
    series.
    """
    points = build_spliced_series(aligned, basis).where(
        (F.col("year") > basis.anchor) & is_positive_finite("value")
    )
    agg_exprs = [
        "int(count(*)) AS n_points",
        "max(year) AS last_year",
        "avg(year) AS centre_year",
        "avg(ln(value)) AS centre_level",
        "regr_slope(ln(value), year) AS slope",
    ]
    fits = (
        points.groupBy(*V.SERIES_KEYS)
        .agg(*map(F.expr, agg_exprs))
        .where(f"n_points >= {MIN_POINTS}")
    )
    future = (
        with_light_trucks(fits)
        .selectExpr("*", f"explode({V.GRID.as_array()}) AS year")
        .where("year > last_year")
    )
    return future.selectExpr(
        *V.SERIES_KEYS,
        "year",
        "exp(centre_level + slope * (year - centre_year)) AS value",
        "exp(slope) AS yearly_factor",
        "n_points",
    )
