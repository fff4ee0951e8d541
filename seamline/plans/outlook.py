"""Transform the outlook source: projected values per scenario, from the anchor year onward."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline import vocabulary as V
from seamline.functions.labels import recode
from seamline.functions.numeric import complete_mean, nan_to_null
from seamline.functions.units import fuel_economy_to_intensity
from seamline.plans.basis import STANDARD, Basis

SCENARIO_KEYS = ["region", "scenario", "size_class", "technology"]


def translate_figures(outlook: DataFrame, basis: Basis = STANDARD) -> DataFrame:
    """Filter to light-duty prices and fuel economies, adding the model's labels and an unconverted ``raw_value``."""
    is_supported = F.col("metric").isin(*V.OUTLOOK_VARIABLES)
    variable = recode("metric", V.OUTLOOK_VARIABLES)
    if basis.indexed:
        is_supported = is_supported | F.col("metric").rlike(V.PRICE_METRIC)
        variable = F.nvl(variable, F.lit(V.PURCHASE_COST))
    filtered = (
        outlook.where("vehicle_weight_category = 'Light Duty' AND year IS NOT NULL")
        .where(F.col("vehicle_detail").isin(*V.OUTLOOK_TECHNOLOGIES))
        .where(is_supported)
    )
    return filtered.withColumns(
        {
            "size_class": recode("vehicle_class", V.SIZE_CLASSES),
            "technology": recode("vehicle_detail", V.OUTLOOK_TECHNOLOGIES),
            "variable": variable,
            "raw_value": nan_to_null("value"),
        }
    )


def yearly_means(translated: DataFrame, basis: Basis = STANDARD) -> DataFrame:
    """Aggregate ``purchase_cost`` and ``intensity`` per scenario and year, with the source row count for each."""
    return translated.groupBy(*SCENARIO_KEYS, "year").agg(
        *yearly_mean_exprs(F.lit(True), basis)
    )


def yearly_mean_exprs(condition: Column, basis: Basis = STANDARD) -> list[Column]:
    """Return the aggregate expressions for ``yearly_means``, restricted to rows matching ``condition``.

    Unlike the simulation, the outlook is averaged before conversion. The order affects the result for fuel
    economy, which is inverted. Only prices in mixed dollar years are converted before averaging.
    """
    is_price, is_fuel_economy = (
        condition & (F.col("variable") == name)
        for name in (V.PURCHASE_COST, V.INTENSITY)
    )
    if basis.indexed:
        factors = {
            f"{year:04}": basis.factor(year)
            for year in [basis.dollar_year, *basis.price_levels]
        }
        converted = F.col("raw_value") * recode(
            F.regexp_extract("metric", V.PRICE_METRIC, 1), factors
        )
        purchase_cost = complete_mean(converted, where=is_price)
    else:
        purchase_cost = complete_mean("raw_value", where=is_price) * basis.factor(
            V.OUTLOOK_DOLLAR_YEAR
        )
    return [
        purchase_cost.alias("purchase_cost"),
        fuel_economy_to_intensity(
            complete_mean("raw_value", where=is_fuel_economy)
        ).alias("intensity"),
        F.count_if(is_price).alias("n_prices"),
        F.count_if(is_fuel_economy).alias("n_economies"),
    ]
