"""Adjust monetary amounts for inflation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.functions.names import as_column, quoted
from seamline.functions.numeric import nan_to_null
from seamline.operators.joins import join_skewed


def rebase_currency(
    df: DataFrame,
    price_index: DataFrame,
    from_year_column: str,
    to_year: int,
    amount_columns: Sequence[str],
) -> DataFrame:
    """Convert ``amount_columns`` from the price year in ``from_year_column`` to ``to_year`` prices.

    ``price_index`` holds one ``deflator`` per ``year``. The multiplier is added as ``factor``. The factor
    and the amounts are null if either year is missing from the index or the source deflator is zero.
    """
    target_deflator = (
        price_index.where(f"year = {to_year}").agg(F.max("deflator")).scalar()
    )
    factors = price_index.select(
        "year",
        nan_to_null(F.try_divide(target_deflator, as_column("deflator"))).alias(
            "factor"
        ),
    )
    rebased_amounts = {
        name: F.expr(f"nanvl({quoted(name)} * factor, NULL)") for name in amount_columns
    }
    return join_skewed(df, factors, {from_year_column: "year"}, "left").withColumns(
        rebased_amounts
    )
