"""Derive the model's labels from a vehicle's technology, size class or variable."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline import vocabulary as V
from seamline.functions.labels import recode
from seamline.operators.joins import join_on
from seamline.operators.lookups import answers, lookup
from seamline.operators.reshape import clone_category, derive_share_rows, pivot_longer
from seamline.plans.basis import STANDARD, Basis

# Columns added by ``with_both_subsectors``.
SUBSECTOR_COLUMNS = ["status", "subsector", "truck_status", "truck_subsector"]


def fuel() -> Column:
    """Return the fuel for the row's ``technology``, or null if the technology is null."""
    return F.when(
        F.isnotnull("technology"),
        F.nvl(recode("technology", V.FUELS), F.lit(V.DEFAULT_FUEL)),
    )


def with_model_labels(series: DataFrame, basis: Basis = STANDARD) -> DataFrame:
    """Add ``sector``, ``mode``, ``fuel`` and ``unit`` to complete the assumptions table's eight label columns."""
    return series.withColumns(
        {
            "sector": F.lit(V.SECTOR),
            "mode": F.lit(V.MODE),
            "fuel": fuel(),
            "unit": recode("variable", basis.units),
        }
    )


def with_light_trucks(df: DataFrame) -> DataFrame:
    """Duplicate large car rows as light trucks. Plans do this last to avoid shuffling the same data twice."""
    return clone_category(df, "size_class", V.LARGE_CAR, V.LIGHT_TRUCK)


def with_other_costs(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add an other-costs row for every purchase-cost row."""
    return derive_share_rows(
        df, "variable", V.PURCHASE_COST, V.OTHER_COST, V.OTHER_COST_SHARE, measures
    )


def unpivot_variables(df: DataFrame) -> DataFrame:
    """Unpivot the ``purchase_cost`` and ``intensity`` columns into ``variable`` and ``value`` rows."""
    return pivot_longer(
        df, "variable", list(V.MEASURES), value=list(V.MEASURES.values())
    )


def with_subsector(df: DataFrame, size_class_map: DataFrame) -> DataFrame:
    """Look up each row's ``subsector`` by region and size class, and add the lookup ``status``."""
    return lookup(
        df,
        _car_subsector_lookup(size_class_map),
        ["region", "size_class"],
        ["subsector"],
        join=join_on,
    )


def with_both_subsectors(df: DataFrame, size_class_map: DataFrame) -> DataFrame:
    """Like ``with_subsector``, but large cars also get the light truck lookup result, so their copies need no join."""
    resolved = answers(
        _car_subsector_lookup(size_class_map), ["region", "size_class"], ["subsector"]
    )
    is_truck = f"size_class <=> '{V.LIGHT_TRUCK}'"
    subsectors = resolved.groupBy(
        "region", F.expr(f"if({is_truck}, '{V.LARGE_CAR}', size_class) AS source_class")
    ).agg(
        *(
            F.expr(f"max(if({is_truck}, NULL, {name})) AS {name}")
            for name in ("status", "subsector")
        ),
        *(
            F.expr(f"max(if({is_truck}, {name}, NULL)) AS truck_{name}")
            for name in ("status", "subsector")
        ),
    )
    return join_on(
        df, subsectors, {"region": "region", "size_class": "source_class"}, "left"
    )


def with_classified_light_trucks(df: DataFrame) -> DataFrame:
    """Add light trucks to the output of ``with_both_subsectors``, resolving each row's ``status`` and ``subsector``."""
    is_truck = f"size_class <=> '{V.LIGHT_TRUCK}'"
    return with_light_trucks(df).selectExpr(
        f"* EXCEPT ({', '.join(SUBSECTOR_COLUMNS)})",
        f"nvl(if({is_truck}, truck_status, status), 'unmatched') AS status",
        f"if({is_truck}, truck_subsector, subsector) AS subsector",
    )


def _car_subsector_lookup(size_class_map: DataFrame) -> DataFrame:
    return size_class_map.where(F.col("mode") == V.MODE).withColumnRenamed(
        "rev_size_class", "subsector"
    )
