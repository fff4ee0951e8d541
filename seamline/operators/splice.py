"""Ratio splicing of two sources of the same time series at an anchor time.

The *trusted* source is used unchanged after the anchor. The *secondary* source has a longer
history, and is rescaled to match the trusted source at the anchor.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seamline.functions.names import quoted
from seamline.functions.numeric import divide
from seamline.grid import Grid
from seamline.operators.columns import rename_columns
from seamline.operators.joins import union_by_name
from seamline.operators.reshape import pivot_longer
from seamline.operators.series import fill_series


def align_sources(
    secondary: DataFrame,
    trusted: DataFrame,
    keys: Sequence[str],
    time: str,
    measures: Mapping[str, str],
    grid: Grid,
    anchor: int,
) -> DataFrame:
    """Align two sources on every time present in either, plus the grid times up to the anchor.

    Both inputs must have one row per series and time; ``measures`` maps each variable's label to
    its column name in both. The result has one row per series, ``variable`` and time:

    - ``in_secondary``: whether this time is in the secondary series after grid completion
    - ``observed``: the secondary source's original value
    - ``secondary``: that value with gaps interpolated and end values extended, null unless ``in_secondary``
    - ``trusted``: the trusted source's original value
    - ``ratio``: trusted divided by secondary at the anchor, constant within the series

    Other columns must have distinct names and are passed through at their original times. The sources
    are unioned rather than joined, so the alignment, gap filling and ratio share a single shuffle.
    """
    slots = range(len(measures))
    key_cols = list(map(quoted, keys))
    time_col = quoted(time)

    def get_columns(role: str) -> list[str]:
        return [f"_{role}_{slot}" for slot in slots]

    def rename_measures(source: DataFrame, role: str) -> DataFrame:
        return rename_columns(source, dict(zip(measures.values(), get_columns(role))))

    unioned = union_by_name(
        rename_measures(secondary, "observed").withColumn("_own", F.lit(True)),
        rename_measures(trusted, "trusted"),
    )
    value_cols = [quoted(name) for name in unioned.columns if name not in (*keys, time)]
    value_aggs = [F.expr(f"max({name}) AS {name}") for name in value_cols]
    secondary_aggs = [
        F.expr(f"max(_observed_{slot}) AS _secondary_{slot}") for slot in slots
    ]
    points = (
        unioned.repartition(*key_cols)
        .groupBy(*key_cols, time_col)
        .agg(*value_aggs, *secondary_aggs)
    )
    filled = fill_series(
        points, keys, time, get_columns("secondary"), grid.until(anchor), hold_ends=True
    )

    observed_or_on_grid = f"(_own IS NOT NULL OR {grid.holds(time_col)})"
    series_window = Window.partitionBy(*key_cols)
    at_anchor = F.expr(f"{time_col} = {anchor} AND {observed_or_on_grid}")
    derived_cols = {
        "in_secondary": F.expr(observed_or_on_grid)
        & F.isnotnull(F.max("_own").over(series_window))
    }
    for secondary_col, trusted_col, ratio_col in zip(
        get_columns("secondary"), get_columns("trusted"), get_columns("ratio")
    ):
        derived_cols[secondary_col] = F.expr(
            f"if({observed_or_on_grid}, {secondary_col}, NULL)"
        )
        derived_cols[ratio_col] = F.max(
            F.when(at_anchor, divide(trusted_col, secondary_col))
        ).over(series_window)
    wide = filled.withColumns(derived_cols).drop("_own")
    columns_by_role = {
        role: get_columns(role)
        for role in ("observed", "secondary", "trusted", "ratio")
    }
    return pivot_longer(wide, "variable", list(measures), **columns_by_role)


def filter_overlapping_points(aligned: DataFrame) -> DataFrame:
    """Return the points of the secondary series that also have a trusted value."""
    return aligned.where("in_secondary AND trusted IS NOT NULL")


def compare_sources(
    aligned: DataFrame, secondary_name: str, trusted_name: str
) -> DataFrame:
    """Unpivot each overlapping point into two rows, one per ``source``, with that source's ``value``."""
    source_names = [secondary_name, trusted_name]
    return pivot_longer(
        filter_overlapping_points(aligned),
        "source",
        source_names,
        value=["secondary", "trusted"],
    )


def splice(aligned: DataFrame, time: str, grid: Grid, anchor: int) -> DataFrame:
    """Return every secondary series on the grid, with the spliced ``value`` and an ``anchored`` flag.

    Up to and including the anchor, the value is ``secondary * ratio``. After it, the trusted value is
    used, and times without one are dropped. A series without a ratio is not anchored: its rows are
    kept so that the caller can report it, and must not otherwise be used.
    """
    time = quoted(time)
    filtered = aligned.where(
        f"in_secondary AND {grid.holds(time)} AND ({time} <= {anchor} OR trusted IS NOT NULL)"
    )
    value_sql = (
        f"if({time} <= {anchor}, nanvl(secondary * ratio, NULL), trusted) AS value"
    )
    return filtered.selectExpr("*", value_sql, "ratio IS NOT NULL AS anchored")
