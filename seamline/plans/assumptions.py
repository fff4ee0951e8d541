"""Update, revise, currency-convert and aggregate the model's wide assumptions table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline import vocabulary as V
from seamline.functions.labels import recode
from seamline.functions.numeric import divide, nan_to_null
from seamline.operators.crosswalk import rollup_by_mapping
from seamline.operators.currency import rebase_currency
from seamline.operators.integrity import ValidationResult
from seamline.operators.joins import join_on, join_skewed, max_row_bytes_sql
from seamline.operators.lookups import lookup, strict_lookup
from seamline.operators.merges import get_latest_per_key, upsert
from seamline.operators.ordering import with_neighbours
from seamline.operators.reshape import compute_group_means, pivot_longer, pivot_wider
from seamline.operators.series import fill_wide_series
from seamline.operators.splice import splice
from seamline.plans.baseline import splice_with_anchor_status
from seamline.plans.basis import STANDARD, Basis
from seamline.plans.labels import with_light_trucks, with_model_labels, with_other_costs

VALUE_COLUMNS = list(V.YEAR_COLUMNS.values())
REVISED_VALUE_COLUMNS = list(V.REVISED_YEAR_COLUMNS.values())
REVISION_ORDER = ["issued_at", "revision_id"]
REVISED_TABLE_COLUMNS = ["row_id", "revision_id", *V.ASSUMPTION_LABELS, *VALUE_COLUMNS]

# Upper bound on the combined size of a new row's six fixed labels. Region and technology come from the data.
_FIXED_LABEL_BYTES = 96

TECHNOLOGY_KEYS = ["sector", "mode", "size_class", "technology", "fuel"]
MODEL_NAME_COLUMNS = [
    "supplysector",
    "model_subsector",
    "model_technology",
    "energy_input",
]


def unpivot_years(assumptions: DataFrame) -> DataFrame:
    """Unpivot to the long format the series operators expect: one row per ``year``, including missing values."""
    return pivot_longer(assumptions, "year", list(V.YEAR_COLUMNS), value=VALUE_COLUMNS)


def spliced_by_year(aligned: DataFrame, basis: Basis = STANDARD) -> DataFrame:
    """Return one row per attempted splice, with a column per grid year and the pivot's ``doubled`` flag."""
    spliced = splice_with_anchor_status(aligned, basis)
    return pivot_wider(
        spliced, [*V.SERIES_KEYS, "anchored"], "year", "value", V.YEAR_COLUMNS
    )


def new_rows(by_year: DataFrame, basis: Basis = STANDARD) -> DataFrame:
    """Build assumptions rows from the anchored series, including light trucks and other costs."""
    rows = with_other_costs(with_light_trucks(by_year.where("anchored")), VALUE_COLUMNS)
    return with_model_labels(rows, basis).selectExpr(
        *V.ASSUMPTION_LABELS, *VALUE_COLUMNS
    )


def new_key_bytes_sql() -> str:
    """Return a SQL aggregate over ``spliced_by_year`` that bounds the total label size of its ``new_rows``."""
    row_count = f"if(size_class <=> '{V.LARGE_CAR}', 2, 1) * if(variable <=> '{V.PURCHASE_COST}', 2, 1)"
    bytes_per_row = f"{max_row_bytes_sql(len(V.ASSUMPTION_LABELS), ['region', 'technology'])} + {_FIXED_LABEL_BYTES}"
    return f"nvl(sum(if(anchored, {row_count} * ({bytes_per_row}), 0)), 0)"


def build_change_report(assumptions: DataFrame, updates: DataFrame) -> DataFrame:
    """Report every value that upserting ``updates`` would add, replace or remove.

    If the existing table has duplicate keys, the last row for each key is used for the comparison.
    """
    values_sql = f"array({', '.join(VALUE_COLUMNS)})"
    old = assumptions.groupBy(*V.ASSUMPTION_LABELS).agg(
        F.expr(f"max_by({values_sql}, row_id) AS old_cells"),
        F.expr("count(*) AS n_old_rows"),
    )
    new = updates.selectExpr(*V.ASSUMPTION_LABELS, f"{values_sql} AS new_cells")
    change_type = "CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'lost' ELSE 'replaced' END"
    return (
        join_on(new, old, V.ASSUMPTION_LABELS, "left")
        .selectExpr("*", f"posexplode({V.GRID.as_array()}) AS (slot, year)")
        .selectExpr(
            "*",
            "nanvl(old_cells[slot], NULL) AS old_value",
            "new_cells[slot] AS new_value",
        )
        .where("old_value IS NOT NULL OR new_value IS NOT NULL")
        .selectExpr(
            *V.ASSUMPTION_LABELS,
            "year",
            "old_value",
            "new_value",
            f"{change_type} AS change_type",
            "coalesce(n_old_rows, 0) AS n_old_rows",
        )
    )


def _extract_dollar_year() -> Column:
    """Extract the year from a monetary unit such as ``1990$/veh``; null for other units."""
    return F.when(
        F.col("unit").rlike(r"\A[0-9]{4}\$"), F.expr("try_cast(left(unit, 4) AS INT)")
    )


def convert_to_model_dollars(
    assumptions: DataFrame, price_index: DataFrame
) -> DataFrame:
    """Return the monetary rows (units like ``1990$/veh``) converted to the model's dollar year."""
    monetary = assumptions.withColumn("dollar_year", _extract_dollar_year()).where(
        "dollar_year IS NOT NULL"
    )
    monetary = monetary.withColumn(
        "unit", F.expr(f"'{V.MODEL_DOLLAR_YEAR}' || substring(unit, 5)")
    )
    converted = rebase_currency(
        monetary, price_index, "dollar_year", V.MODEL_DOLLAR_YEAR, VALUE_COLUMNS
    )
    return converted.select(
        "row_id", *V.ASSUMPTION_LABELS, "dollar_year", "factor", *VALUE_COLUMNS
    )


def convert_to_basis_dollars(
    assumptions: DataFrame, basis: Basis
) -> tuple[DataFrame, DataFrame]:
    """Return the table in the basis's dollar year, and the monetary rows left unconverted due to a missing factor."""
    factors = {
        year: basis.factor(year) for year in [basis.dollar_year, *basis.price_levels]
    }
    with_factors = assumptions.withColumn(
        "factor", nan_to_null(recode(_extract_dollar_year(), factors))
    )
    conversions = {name: f"nanvl({name} * factor, NULL)" for name in VALUE_COLUMNS}
    conversions["unit"] = f"'{basis.dollar_year}' || substring(unit, 5)"
    updated_columns = {
        name: F.expr(f"if(factor IS NULL, {name}, {expr})")
        for name, expr in conversions.items()
    }
    unconverted = with_factors.where(
        _extract_dollar_year().isNotNull() & F.col("factor").isNull()
    )
    return with_factors.withColumns(updated_columns).drop("factor"), unconverted.drop(
        "factor"
    )


def revise_and_interpolate(assumptions: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert the latest revisions, interpolate missing years and extend each row's first and last known values.

    ``n_known`` is the number of years that had a value before filling.
    """
    merged = upsert(
        assumptions,
        get_latest_revisions(revisions).drop("issued_at"),
        V.ASSUMPTION_LABELS,
    )
    return fill_wide_series(merged, V.YEAR_COLUMNS, hold_ends=True)


def rollup_by_model_technology(
    filled: DataFrame, technology_map: DataFrame
) -> ValidationResult:
    """Average the rows mapped to each model technology and return the series in long format.

    A rejected row's ``reason`` is ``too_short`` or the lookup status.
    """
    mapped = lookup(filled, technology_map, TECHNOLOGY_KEYS, MODEL_NAME_COLUMNS)
    validated = mapped.withColumn(
        "reason", F.expr("if(n_known < 2, 'too_short', nullif(status, 'ok'))")
    )
    keys = ["region", *MODEL_NAME_COLUMNS, "variable", "unit"]
    means = compute_group_means(validated.where("reason IS NULL"), keys, VALUE_COLUMNS)
    return ValidationResult(
        accepted=unpivot_years(means).select(*keys, "year", "n_rows", "value"),
        rejected=validated.where("reason IS NOT NULL").drop(
            "status", *MODEL_NAME_COLUMNS
        ),
    )


def with_model_names(
    assumptions: DataFrame, technology_map: DataFrame, strict: bool = False
) -> DataFrame:
    """Look up each row's energy model names and lookup ``status``; ``strict`` requires every status to be ok."""
    mapped = (strict_lookup if strict else lookup)(
        assumptions, technology_map, TECHNOLOGY_KEYS, MODEL_NAME_COLUMNS
    )
    return mapped.select("row_id", "region", "status", *MODEL_NAME_COLUMNS)


def rollup_by_coarse_class(
    assumptions: DataFrame, size_class_map: DataFrame
) -> ValidationResult:
    """Roll size classes up to each region's coarser classes using unweighted means."""
    targets = ["rev_mode", "rev_size_class"]
    keys = ["region", "sector", *targets, "technology", "fuel", "variable", "unit"]
    return rollup_by_mapping(
        assumptions,
        size_class_map,
        ["region", "mode", "size_class"],
        targets,
        keys,
        VALUE_COLUMNS,
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each key, breaking ties by the highest ``revision_id``."""
    return get_latest_per_key(revisions, V.ASSUMPTION_LABELS, REVISION_ORDER)


def apply_revisions(assumptions: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert the latest revision for each key, fully replacing that key's existing rows."""
    return upsert(
        assumptions, get_latest_revisions(revisions), V.ASSUMPTION_LABELS
    ).select(*REVISED_TABLE_COLUMNS)


def splice_to_revisions(
    assumptions: DataFrame, revisions: DataFrame, anchor: int = 2025
) -> ValidationResult:
    """Scale each revised row's history to match its latest revision at the anchor year, then append the revision."""
    old = assumptions.select("row_id", *V.ASSUMPTION_LABELS, *REVISED_VALUE_COLUMNS)
    anchor_column = V.REVISED_YEAR_COLUMNS[anchor]
    joined = join_skewed(
        old,
        get_latest_revisions(revisions),
        V.ASSUMPTION_LABELS,
        suffixes=("_old", "_new"),
    )
    joined = joined.withColumn(
        "ratio", divide(f"{anchor_column}_new", f"{anchor_column}_old")
    )
    aligned = pivot_longer(
        joined,
        "year",
        list(V.REVISED_YEAR_COLUMNS),
        secondary=[f"{name}_old" for name in REVISED_VALUE_COLUMNS],
        trusted=[f"{name}_new" for name in REVISED_VALUE_COLUMNS],
    ).withColumns({"trusted": nan_to_null("trusted"), "in_secondary": F.lit(True)})
    spliced = splice(aligned, "year", V.REVISED_GRID, anchor).where("anchored")
    return ValidationResult(
        accepted=spliced.select(
            "row_id", *V.ASSUMPTION_LABELS, "year", "ratio", "value"
        ),
        rejected=joined.where("ratio IS NULL").selectExpr(
            "row_id",
            "revision_id",
            *V.ASSUMPTION_LABELS,
            f"{anchor_column}_old AS old_value",
            f"{anchor_column}_new AS revised_value",
        ),
    )


def _null_to_nan_sql(cell: str) -> str:
    """Return SQL that replaces null with NaN, which in Spark equals itself and differs from every number."""
    return f"nvl({cell}, double('nan'))"


def revision_history(revisions: DataFrame) -> DataFrame:
    """Return each distinct revision with its values, version number, validity period and changed-value count."""
    values = F.expr(f"array({', '.join(map(_null_to_nan_sql, REVISED_VALUE_COLUMNS))})")
    deduped = revisions.distinct().withColumn("cells", values)
    versions = with_neighbours(
        deduped,
        V.ASSUMPTION_LABELS,
        REVISION_ORDER,
        previous="cells",
        following="issued_at",
    )
    n_changed_sql = " + ".join(
        f"int(cells[{i}] != previous[{i}])" for i in range(len(REVISED_VALUE_COLUMNS))
    )
    return versions.selectExpr(
        "revision_id",
        *V.ASSUMPTION_LABELS,
        "int(position) AS version_no",
        "issued_at AS valid_from",
        "following AS valid_to",
        f"{n_changed_sql} AS n_changed",
        *REVISED_VALUE_COLUMNS,
    )


def find_duplicate_keys(assumptions: DataFrame) -> DataFrame:
    """Find keys shared by multiple rows; ``n_versions`` is 1 if those rows have identical values."""
    normalized = assumptions.withColumns(
        {name: F.expr(_null_to_nan_sql(name)) for name in VALUE_COLUMNS}
    )
    versions = normalized.groupBy(*V.ASSUMPTION_LABELS, *VALUE_COLUMNS).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("min(row_id) AS first_row_id"),
        F.expr("max(row_id) AS last_row_id"),
    )
    n_conflicts_sql = " + ".join(
        f"int(min({name}) != max({name}))" for name in VALUE_COLUMNS
    )
    aggregates = [
        "sum(n_rows) AS n_rows",
        "count(*) AS n_versions",
        f"{n_conflicts_sql} AS n_conflict_years",
        "min(first_row_id) AS first_row_id",
        "max(last_row_id) AS last_row_id",
    ]
    return (
        versions.groupBy(*V.ASSUMPTION_LABELS)
        .agg(*map(F.expr, aggregates))
        .where("n_rows > 1")
    )
