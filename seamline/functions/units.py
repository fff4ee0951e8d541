"""Conversions of energy use to megajoules per vehicle-kilometre, and of years to and from strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from seamline.functions.names import ColumnOrName, as_column
from seamline.functions.numeric import divide, nan_to_null

# Physical constants; a gallon-equivalent is the energy in one US gallon of petrol.
KM_PER_MILE = 1.60934
MJ_PER_WH = 0.0036
MJ_PER_GALLON_EQUIVALENT = 121.3


def fuel_economy_to_intensity(miles_per_gallon: ColumnOrName) -> Column:
    """Convert miles per gallon-equivalent to MJ per vehicle-km. Zero fuel economy yields infinity."""
    return divide(F.lit(MJ_PER_GALLON_EQUIVALENT), miles_per_gallon) / KM_PER_MILE


def electric_use_to_intensity(wh_per_mile: ColumnOrName) -> Column:
    """Convert watt-hours per mile to MJ per vehicle-km."""
    return nan_to_null(wh_per_mile) * MJ_PER_WH / KM_PER_MILE


def year_to_text(year: ColumnOrName) -> Column:
    """Format a year of any numeric type as an integer string (``2025``, not ``2025.0``)."""
    return as_column(year).cast("int").cast("string")


def text_to_year(text: ColumnOrName) -> Column:
    """Parse a string of exactly four digits as a year, returning null for any other input."""
    text = as_column(text)
    return F.when(text.rlike(r"\A[0-9]{4}\z"), text.try_cast("int"))
