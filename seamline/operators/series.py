"""Gap filling and interpolation for millions of time series in parallel.

Raw rows are always aggregated to one point per series and time before any window function runs.
Even a skewed series with a third of all rows therefore enters its window as a few dozen points.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline.functions.names import literals, quoted, quoted_list
from seamline.functions.numeric import nan_to_null
from seamline.grid import Grid
from seamline.operators.reshape import SLOTS_PER_MASK, slot_bitmask_exprs

WHOLE_SERIES = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# Target rows per task, since aggregation state is held in memory. Tasks that also sort get half as many.
ROWS_PER_TASK = 1_000_000


def series_window_sql(keys: Sequence[str], time: str, frame: str = "") -> str:
    """Build SQL for a per-series window ordered by time. Windows that differ only in frame share one sort."""
    return f"OVER (PARTITION BY {quoted_list(keys)} ORDER BY {quoted(time)} {frame})"


def linear_interpolation_sql(
    time: str, time0: str, value0: str, time1: str, value1: str
) -> str:
    """Build SQL that linearly interpolates the value at ``time`` from two points with distinct times."""
    return f"{value0} + ({value1} - {value0}) * ((double({time}) - {time0}) / (double({time1}) - {time0}))"


def complete_grid(
    df: DataFrame, keys: Sequence[str], time: str, grid: Grid
) -> DataFrame:
    """Keep every row, and add a null-valued row for each grid time missing from an existing series.

    ``added`` flags the new rows. Off-grid times are preserved. The input rows are never shuffled;
    only one bitmask per series is, recording which grid times are present.
    """
    keys, time = list(map(quoted, keys)), quoted(time)
    grid_slots = df.selectExpr(
        *keys, f"if({grid.holds(time)}, {grid.count_before(time)}, NULL) AS _slot"
    )
    missing_rows = (
        grid_slots.groupBy(*keys)
        .agg(
            F.expr(
                f"array({', '.join(slot_bitmask_exprs('_slot', len(grid.points)))}) AS _present"
            )
        )
        .selectExpr("*", f"posexplode({grid.as_array()}) AS (_slot, {time})")
        .where(
            f"bit_get(_present[_slot DIV {SLOTS_PER_MASK}], _slot % {SLOTS_PER_MASK}) = 0"
        )
        .selectExpr(*keys, time, "true AS added")
    )
    return df.withColumn("added", F.lit(False)).unionByName(
        missing_rows, allowMissingColumns=True
    )


def aggregate_to_points(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    /,
    **aggregations: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Aggregate to one row per series and time, partitioned so that per-series windows need no shuffle.

    Each aggregation pairs a function that can merge its own partial results (``F.sum``, ``F.max``) with its input.

    Most points have a single row, so a plain ``groupBy`` would hold a whole input split in memory, uncompressed.
    Instead, ``df`` is counted eagerly and repartitioned according to its row count. Each series is partially
    aggregated per input split before the final aggregation, so no task gets all rows of a large series either.
    """
    n_rows = df.count()
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    keys, time = list(map(quoted, keys)), quoted(time)
    aggs = [
        agg_func(F.col(quoted(name))).alias(name)
        for name, (agg_func, _) in aggregations.items()
    ]

    def aggregate(rows: DataFrame, by: Sequence[str], rows_per_task: int) -> DataFrame:
        return (
            rows.repartition(max(math.ceil(n_rows / rows_per_task), n_cores), *by)
            .groupBy(*by, time)
            .agg(*aggs)
        )

    values = [value.alias(name) for name, (_, value) in aggregations.items()]
    rows = df.select(*keys, time, *values, F.spark_partition_id().alias("_split"))
    return aggregate(
        aggregate(rows, [*keys, "_split"], ROWS_PER_TASK), keys, ROWS_PER_TASK // 2
    )


def average_to_points(
    df: DataFrame, keys: Sequence[str], time: str, value: str
) -> DataFrame:
    """Average non-missing values per series and time, counting them in ``n_values``. Drop rows with a null time."""
    clean_value = nan_to_null(value)
    valid_df = df.where(f"{quoted(time)} IS NOT NULL")
    points = aggregate_to_points(
        valid_df,
        keys,
        time,
        _sum=(F.sum, clean_value),
        _n=(F.sum, clean_value.isNotNull().cast("long")),
    )
    return points.selectExpr(
        *map(quoted, [*keys, time]),
        f"try_divide(_sum, _n) AS {quoted(value)}",
        "_n AS n_values",
    )


def interpolate(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    grid: Grid | None = None,
    hold_ends: bool = False,
) -> DataFrame:
    """Average raw rows per series and time, ignoring missing values, then apply ``fill_series``.

    ``n_values`` is the number of values averaged into each point. Rows with a null time are dropped.
    """
    points = average_to_points(df, keys, time, value)
    return fill_series(points, keys, time, [value], grid, hold_ends).fillna(
        {"n_values": 0}
    )


def fill_series(
    points: DataFrame,
    keys: Sequence[str],
    time: str,
    measures: Sequence[str],
    grid: Grid | None = None,
    hold_ends: bool = False,
) -> DataFrame:
    """Linearly interpolate each measure's nulls over time, adding rows for missing grid times.

    ``points`` must have one row per series and non-null time. Outside the range of known times, the
    measure takes the nearest known value if ``hold_ends`` is set, and is null otherwise. With
    fewer than two known times it is null throughout, including at the known time. Added rows are
    null in all other columns.

    A single sort finds every point's non-null neighbours. Each point is then exploded into the grid
    times up to the next point, so the added rows bypass both the shuffle and the window.
    """
    rows = _with_known_neighbours(points, keys, time, measures)
    time_col = quoted(time)
    rows = rows.selectExpr(
        "*",
        (
            f"explode({_output_times_sql(time_col, grid)}) AS _time"
            if grid
            else f"{time_col} AS _time"
        ),
    )

    def build_column_sql(name: str) -> str:
        if name == time:
            return "_time"
        if name in measures:
            return _interpolated_value_sql(measures.index(name), hold_ends)
        return (
            quoted(name)
            if name in keys
            else f"if(_time = {time_col}, {quoted(name)}, NULL)"
        )

    return rows.selectExpr(
        *(f"{build_column_sql(name)} AS {quoted(name)}" for name in points.columns)
    )


def _with_known_neighbours(
    points: DataFrame, keys: Sequence[str], time: str, measures: Sequence[str]
) -> DataFrame:
    """Add each measure's last non-null point at or before this row, its next one, and the series' non-null count.

    ``lead ... IGNORE NULLS`` is linear in the series' length, whereas a frame extending to the end
    of the partition would be recomputed for every row.
    """
    ordered_window = series_window_sql(keys, time)
    running_window = series_window_sql(keys, time, "ROWS UNBOUNDED PRECEDING")
    full_window = series_window_sql(keys, time, WHOLE_SERIES)
    time = quoted(time)
    window_exprs = [
        f"lag({time}) {ordered_window} AS _previous",
        f"lead({time}) {ordered_window} AS _next",
    ]
    for slot, name in enumerate(map(quoted, measures)):
        known_time = f"if({name} IS NULL, NULL, {time})"
        window_exprs += [
            f"max({known_time}) {running_window} AS _time0_{slot}",
            f"last({name}) IGNORE NULLS {running_window} AS _value0_{slot}",
            f"lead({known_time}) IGNORE NULLS {ordered_window} AS _time1_{slot}",
            f"lead({name}) IGNORE NULLS {ordered_window} AS _value1_{slot}",
            f"count({name}) {full_window} AS _known_{slot}",
        ]
    return points.selectExpr("*", *window_exprs)


def _output_times_sql(time: str, grid: Grid) -> str:
    """Build SQL for an array of a point's time and the grid times between it and the next point.

    The first point of a series also includes all earlier grid times.
    """
    start = f"if(_previous IS NULL, 0, {grid.count_before(time)})"
    grid_times = (
        f"slice({grid.as_array()}, {start} + 1, {grid.count_before('_next')} - {start})"
    )
    return f"concat({grid_times}, if({grid.holds(time)}, array(), array({time})))"


def _interpolated_value_sql(slot: int, hold_ends: bool) -> str:
    time0, value0, time1, value1 = (
        f"_{part}_{slot}" for part in ("time0", "value0", "time1", "value1")
    )
    extrapolated = f"coalesce({value0}, {value1})" if hold_ends else "NULL"
    return f"""nanvl(CASE
        WHEN _known_{slot} < 2 THEN NULL
        WHEN _time = {time0} THEN {value0}
        WHEN _time > {time0} AND _time < {time1} THEN {linear_interpolation_sql("_time", time0, value0, time1, value1)}
        ELSE {extrapolated}
    END, NULL)"""


def fill_wide_series(
    df: DataFrame, columns_by_time: Mapping[int, str], hold_ends: bool = False
) -> DataFrame:
    """Interpolate a wide table (one series per row) like ``fill_series`` and add ``n_known``, without a shuffle."""
    times, value_cols = zip(*sorted(columns_by_time.items()))
    id_cols = [quoted(name) for name in df.columns if name not in value_cols]
    value_cols = list(map(quoted, value_cols))
    all_times = f"array({literals(times)})"
    # For each gap, count the known points before it. This is also the index of the next known point.
    next_indices = f"zip_with({all_times}, _cells, (t, cell) -> if(cell IS NULL, size(filter(_times, t0 -> t0 < t)), NULL))"
    interpolated = linear_interpolation_sql(
        f"{all_times}[slot]",
        "_times[next - 1]",
        "_values[next - 1]",
        "_times[next]",
        "_values[next]",
    )
    filled = f"""transform({next_indices}, (next, slot) -> CASE
        WHEN next IS NULL THEN _cells[slot]
        WHEN next > 0 AND next < size(_times) THEN nanvl({interpolated}, NULL)
        WHEN {hold_ends} THEN _values[greatest(next - 1, 0)]
    END)"""
    return (
        df.selectExpr(
            *id_cols,
            f"array({', '.join(f'nanvl({name}, NULL)' for name in value_cols)}) AS _cells",
        )
        .selectExpr(
            "*",
            f"filter({all_times}, (t, slot) -> _cells[slot] IS NOT NULL) AS _times",
            "array_compact(_cells) AS _values",
        )
        .selectExpr(
            *id_cols,
            "size(_times) AS n_known",
            f"CASE WHEN size(_times) >= 2 THEN if(size(_times) = {len(times)}, _cells, {filled}) END AS _filled",
        )
        .selectExpr(
            *id_cols,
            "n_known",
            *(f"_filled[{slot}] AS {name}" for slot, name in enumerate(value_cols)),
        )
    )
