"""Moving between long and wide tables, and adding rows that derive from other rows.

Everything that adds rows is one generator over one scan: no shuffle and no self-union, and the
input's partitioning stays usable by the next step.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.functions.names import Constant, literal, literals, quoted
from seamline.functions.numeric import complete_mean
from seamline.operators.columns import require_columns
from seamline.operators.integrity import require_no_violations

SLOTS_PER_MASK = 64


def compute_group_means(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """``n_rows`` and each measure's unweighted mean per group; one missing value nulls the mean."""
    means = [complete_mean(name).alias(name) for name in measures]
    return df.groupBy(*map(quoted, keys)).agg(F.expr("count(*) AS n_rows"), *means)


def pivot_longer(
    df: DataFrame, label: str, labels: Sequence[Constant], /, **sources: Sequence[str]
) -> DataFrame:
    """One row per input row and label, empty cells included.

    Each keyword names an output column and lists the input columns it is taken from, in the order
    of ``labels``: ``pivot_longer(df, "year", [2005, 2010], value=["y2005", "y2010"])``.
    """
    if any(len(names) != len(labels) for names in sources.values()):
        raise ValueError("each output needs exactly one input column per label")
    stacked = {name for names in sources.values() for name in names}
    require_columns(df, stacked)
    cells = []
    for output, names in sources.items():
        cases = " ".join(
            f"WHEN {slot} THEN {quoted(name)}" for slot, name in enumerate(names)
        )
        cells.append(f"CASE _slot {cases} END AS {quoted(output)}")
    kept = [quoted(name) for name in df.columns if name not in stacked]
    slots = df.selectExpr(
        "*", f"posexplode(array({literals(labels)})) AS (_slot, _label)"
    )
    return slots.selectExpr(*kept, f"_label AS {quoted(label)}", *cells)


def pivot_wider(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    value: str,
    columns: Mapping[Constant, str],
) -> DataFrame:
    """One row per key and one column per listed label; rows with other labels are left out.

    ``doubled`` marks keys for which two rows claim one cell. Their cells mean nothing, so callers
    either set those keys aside or pass the result to ``require_single_cells``. The labels are
    declared, which saves the scan that would discover them.
    """
    keys, names, label, value = (
        map(quoted, keys),
        map(quoted, columns.values()),
        quoted(label),
        quoted(value),
    )
    listed = df.where(f"{label} IN ({literals(columns)})")
    slots = listed.selectExpr(
        "*", f"int(array_position(array({literals(columns)}), {label})) - 1 AS _slot"
    )
    cells = [
        f"max(if(_slot = {slot}, {value}, NULL)) AS {name}"
        for slot, name in enumerate(names)
    ]
    n_claimed = " + ".join(
        f"bit_count({mask})" for mask in slot_bitmask_exprs("_slot", len(columns))
    )
    return slots.groupBy(*keys).agg(
        *map(F.expr, cells), F.expr(f"count(*) > {n_claimed} AS doubled")
    )


def slot_bitmask_exprs(slot: str, n_slots: int) -> list[str]:
    """SQL aggregates for the set of slot numbers in a group, as bit masks of ``SLOTS_PER_MASK`` each.

    Unlike ``collect_set`` they have a fixed size, so the aggregate stays a compiled hash aggregate.
    """
    return [
        f"bit_or(if({slot} DIV {SLOTS_PER_MASK} = {mask}, shiftleft(1L, {slot} % {SLOTS_PER_MASK}), 0L))"
        for mask in range(n_slots // SLOTS_PER_MASK + 1)
    ]


def require_unique_cells(pivoted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The result of ``pivot_wider`` without its flag; raises at once if any cell is doubled."""
    require_no_violations(
        pivoted.where("doubled").select(*map(quoted, keys)), "two rows claim one cell"
    )
    return pivoted.drop("doubled")


def clone_category(df: DataFrame, column: str, source: str, copy: str) -> DataFrame:
    """Keep every row, and repeat those labelled ``source`` under the label ``copy``."""
    labels = f"if({quoted(column)} = {literal(source)}, array({literals([source, copy])}), array({quoted(column)}))"
    return df.withColumn(column, F.expr(f"explode({labels})"))


def derive_share_rows(
    df: DataFrame,
    column: str,
    source: str,
    derived: str,
    share: float,
    measures: Sequence[str],
) -> DataFrame:
    """Keep every row, and add for each ``source`` row a ``derived`` row worth ``share`` of it."""
    column = quoted(column)
    changed = {
        name: f"{name} * if(_derived, {literal(share)}, 1) AS {name}"
        for name in map(quoted, measures)
    }
    changed[column] = f"if(_derived, {literal(derived)}, {column}) AS {column}"
    copies = f"explode(if({column} = {literal(source)}, array(false, true), array(false))) AS _derived"
    return df.selectExpr("*", copies).selectExpr(
        *(changed.get(name, name) for name in map(quoted, df.columns))
    )
