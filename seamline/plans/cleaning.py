"""Fix the issues that the ``quality`` audits detect in both sources, and log every change.

Most rows can be cleaned independently. Rows that may depend on others are identified by shuffling only the keys,
and only those rows are shuffled in full. The rest pass from source to output without a shuffle.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline import vocabulary as V
from seamline.functions.numeric import is_positive_finite
from seamline.operators.joins import join_skewed, union_by_name
from seamline.operators.sieves import (
    deduplicate_with_counts,
    join_sparse,
    split_by_membership,
    split_duplicate_candidates,
)
from seamline.plans.quality import find_run_outliers, unmapped_labels
from seamline.scratch import stage, stage_and_clean_up

FILLED_MEASURES = ["msrp", "mpgge", "wh_per_mile"]
CONFIGURATION_KEYS = [
    "region",
    "year",
    "vehicle_class",
    "powertrain",
    "progress",
    "performance",
]

_RAW_FIGURE_KEYS = [*V.RAW_OUTLOOK_KEYS, "year"]
_RUN_LABELS = ["powertrain", "vehicle_class"]


class CleaningResult(NamedTuple):
    """The cleaned ``rows``, with the source table's columns, and an audit trail of the changes.

    ``dropped`` holds each distinct dropped row as received, with a ``reason`` and the dropped count in ``n_rows``.
    ``repairs`` holds the ``repair`` type, the ``field_name``, and the ``old_value`` and ``new_value`` as strings.
    """

    rows: DataFrame
    dropped: DataFrame
    repairs: DataFrame


def suggest_label_corrections(
    runs: DataFrame, outlook: DataFrame, powertrain_map: DataFrame
) -> DataFrame:
    """Stage and return each ``field_name`` and unmapped ``label`` that has a ``suggestion``."""
    unmapped = unmapped_labels(runs, outlook, powertrain_map)
    return stage(
        unmapped.where("suggestion IS NOT NULL").select(
            "field_name", "label", "suggestion"
        )
    )


def clean_runs(runs: DataFrame, corrections: DataFrame) -> CleaningResult:
    """Deduplicate runs, correct labels, null out price outliers and impute measures, in that order.

    A measure that is not positive and finite is replaced by the mean of the valid values among runs with the same
    ``CONFIGURATION_KEYS``, or null if there are none. Repairs are logged by ``run_id``.
    """
    deduped = deduplicate_with_counts(runs, F.col("run_id"))
    with_originals = deduped.withColumn(
        "given", F.struct(*_RUN_LABELS, *FILLED_MEASURES)
    )
    corrected = _with_labels_corrected(with_originals, corrections, _RUN_LABELS)
    outliers = stage_and_clean_up(
        lambda: find_run_outliers(corrected)
        .selectExpr("run_id", "true AS is_outlier")
        .dropna()
    )
    outliers_nulled = join_sparse(corrected, outliers, ["run_id"]).withColumn(
        "msrp", F.expr("if(is_outlier, NULL, msrp)")
    )
    imputed = _impute_measures(
        outliers_nulled.withColumn("plausible_msrp", F.col("msrp"))
    )

    pre_imputation_columns = {name: f"given.{name}" for name in FILLED_MEASURES} | {
        "msrp": "plausible_msrp"
    }
    changes = [
        *(
            _change_log_entry("'replaced_label'", name, f"given.{name}", name)
            for name in _RUN_LABELS
        ),
        _change_log_entry("'removed_price'", "msrp", "given.msrp", "plausible_msrp"),
        *(
            _change_log_entry(
                f"if({name} IS NULL, 'removed_measure', 'filled_measure')",
                name,
                old,
                name,
            )
            for name, old in pre_imputation_columns.items()
        ),
    ]
    return CleaningResult(
        rows=imputed.select(*runs.columns),
        dropped=deduped.where("n_rows > 1").selectExpr(
            *runs.columns, "'copy' AS reason", "n_rows - 1 AS n_rows"
        ),
        repairs=imputed.select("run_id", F.inline(F.array_compact(F.array(*changes)))),
    )


def clean_outlook(outlook: DataFrame, corrections: DataFrame) -> CleaningResult:
    """Correct labels, drop rows without a positive finite value, and keep the latest record per key.

    Ties on ``received_at`` are broken by the highest value. The drop reasons are ``bad_value``, ``superseded``
    and ``copy``. The outlook has no row IDs, so repairs are logged with the full row.
    """
    with_originals = outlook.selectExpr("*", "vehicle_detail AS given")
    corrected = _with_labels_corrected(with_originals, corrections, ["vehicle_detail"])
    candidates, unique = split_duplicate_candidates(
        corrected, F.xxhash64(*_RAW_FIGURE_KEYS)
    )
    # The original label breaks ties between rows that only became identical after label correction.
    version = F.when(
        is_positive_finite("value"), F.struct("received_at", "value", "given")
    )
    unique = unique.selectExpr("*", "1L AS n_rows").withColumn("issue", version)
    candidates = stage(
        candidates.groupBy(*corrected.columns)
        .agg(F.count("*").alias("n_rows"))
        .withColumn("issue", version)
    )
    latest = stage(
        candidates.where("issue IS NOT NULL")
        .groupBy(*_RAW_FIGURE_KEYS)
        .agg(F.max("issue").alias("latest"))
    )
    cleaned = union_by_name(
        unique.where("issue IS NOT NULL"), latest.select(*_RAW_FIGURE_KEYS, "latest.*")
    )

    is_latest = "received_at = latest.received_at AND value = latest.value"
    reason = f"CASE WHEN issue IS NULL THEN 'bad_value' WHEN {is_latest} THEN 'copy' ELSE 'superseded' END AS reason"
    raw_columns = [
        "given AS vehicle_detail" if name == "vehicle_detail" else name
        for name in outlook.columns
    ]
    with_latest = union_by_name(
        unique.selectExpr("*", "issue AS latest"),
        join_skewed(candidates, latest, _RAW_FIGURE_KEYS, "left"),
    )
    with_counts = union_by_name(unique, candidates)
    change = _change_log_entry(
        "'replaced_label'", "vehicle_detail", "given", "vehicle_detail"
    )
    return CleaningResult(
        rows=cleaned.select(*outlook.columns),
        dropped=with_latest.selectExpr(
            *raw_columns, reason, "n_rows - if(issue = latest, 1, 0) AS n_rows"
        ).where("n_rows > 0"),
        repairs=with_counts.select(
            *map(F.expr, raw_columns),
            "n_rows",
            F.inline(F.array_compact(F.array(change))),
        ),
    )


def baseline_changes(raw_baseline: DataFrame, clean_baseline: DataFrame) -> DataFrame:
    """Return the ``raw_value`` and ``clean_value`` of every point in either baseline, null where missing."""
    keys = [*V.SERIES_KEYS, "year"]
    combined = union_by_name(
        raw_baseline.selectExpr(*keys, "value AS raw_value"),
        clean_baseline.selectExpr(*keys, "value AS clean_value"),
    )
    return combined.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in ("raw_value", "clean_value"))
    )


def _with_labels_corrected(
    df: DataFrame, corrections: DataFrame, fields: list[str]
) -> DataFrame:
    for name in fields:
        field_corrections = corrections.where(F.col("field_name") == name).drop(
            "field_name"
        )
        df = join_sparse(df, field_corrections, {name: "label"}).withColumn(
            name, F.nvl("suggestion", name)
        )
        df = df.drop("suggestion")
    return df


def _impute_measures(runs: DataFrame) -> DataFrame:
    valid_values = {
        name: F.when(is_positive_finite(name), F.col(name)) for name in FILLED_MEASURES
    }
    config_hash = F.xxhash64(*CONFIGURATION_KEYS)
    imputable, passthrough = split_by_membership(
        runs, config_hash, _find_imputable_keys(runs, config_hash)
    )

    def impute_group_means() -> DataFrame:
        staged = stage(imputable)
        means = staged.groupBy(*CONFIGURATION_KEYS).agg(
            *(
                F.avg(value).alias(f"mean_{name}")
                for name, value in valid_values.items()
            )
        )
        imputed_values = {
            name: F.nvl(value, F.col(f"mean_{name}"))
            for name, value in valid_values.items()
        }
        return (
            join_skewed(staged, means, CONFIGURATION_KEYS)
            .withColumns(imputed_values)
            .select(*runs.columns)
        )

    return passthrough.withColumns(valid_values).unionByName(
        stage_and_clean_up(impute_group_means)
    )


def _find_imputable_keys(runs: DataFrame, key: Column) -> DataFrame:
    """Find each ``key`` with both valid and invalid values for a measure. Only these have values to impute.

    Each run sets one of two bits per measure in a bitmask, which keeps the shuffled rows small.
    """
    validity_bits = [
        F.when(is_positive_finite(name), 1).otherwise(2) * 4**i
        for i, name in enumerate(FILLED_MEASURES)
    ]
    bitmasks = runs.groupBy(key).agg(F.bit_or(sum(validity_bits)).alias("marks"))
    return bitmasks.where(F.bit_count("marks") > len(FILLED_MEASURES)).drop("marks")


def _change_log_entry(repair: str, field_name: str, old: str, new: str) -> Column:
    """Build a change log struct from SQL expressions; null if the value is unchanged."""
    entry = f"{repair} AS repair, '{field_name}' AS field_name, string({old}) AS old_value, string({new}) AS new_value"
    return F.expr(f"if({old} <=> {new}, NULL, struct({entry}))")
