"""Compose, audit and apply crosswalks, the tables that map one vocabulary to another."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.functions.labels import ascii_lower, matches, recode
from seamline.functions.names import as_column, quoted
from seamline.operators.integrity import ValidationResult
from seamline.operators.joins import JoinKeys, join_on, join_skewed
from seamline.operators.lookups import lookup
from seamline.operators.reshape import compute_group_means


def compose_crosswalk(
    left: DataFrame,
    right: DataFrame,
    source: str,
    bridge: str,
    target: str,
    exclude: str | None = None,
    overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compose ``left`` (source to bridge) with ``right`` (bridge to target).

    Each row of ``left`` is joined to every distinct target of its bridge key, or gets a null target if unmatched.
    Sources containing a match for the ``exclude`` pattern are dropped, and ``overrides`` replaces the
    target for the sources it lists.
    """
    if exclude:
        left = left.where(~matches(source, exclude))
    composed = join_on(
        left, right.select(quoted(bridge), quoted(target)).distinct(), [bridge], "left"
    )
    if overrides:
        composed = composed.withColumn(
            target, F.nvl(recode(source, overrides), as_column(target))
        )
    return composed


def audit_crosswalk(
    mapping: DataFrame, source: Sequence[str], target: str
) -> DataFrame:
    """Return each distinct source-target pair with its ``n_rows`` and its source's ``n_targets``."""
    pair_counts = mapping.groupBy(*map(quoted, [*source, target])).agg(
        F.expr("count(*) AS n_rows")
    )
    target_counts = pair_counts.groupBy(*map(quoted, source)).agg(
        F.expr("count(*) AS n_targets")
    )
    return join_skewed(pair_counts, target_counts, source)


def rollup_by_mapping(
    df: DataFrame,
    mapping: DataFrame,
    on: JoinKeys,
    rollup_columns: Sequence[str],
    keys: Sequence[str],
    measures: Sequence[str],
) -> ValidationResult:
    """Look up each row's ``rollup_columns`` in ``mapping``, then compute unweighted means grouped by ``keys``.

    Rows without exactly one complete match are rejected, with the lookup's ``status``.
    """
    mapped = lookup(df, mapping, on, rollup_columns)
    return ValidationResult(
        accepted=compute_group_means(mapped.where("status = 'ok'"), keys, measures),
        rejected=mapped.where("status != 'ok'").drop(*rollup_columns),
    )


def suggest_labels(
    unmatched: DataFrame, known: DataFrame, keys: Sequence[str], max_distance: int
) -> DataFrame:
    """Fuzzy-match each distinct row to the nearest known ``label`` with the same keys.

    Adds ``suggestion`` and ``distance``, the Levenshtein distance after ASCII lowercasing. Ties go to
    the first label in code-point order, and both columns are null beyond ``max_distance``.

    To avoid pairwise comparison, each known label is split into ``max_distance + 1`` segments. Up to
    ``max_distance`` edits leave at least one segment intact and shift it by at most ``max_distance``.
    Joining on segments therefore finds every close match, and only those candidates are scored.
    """
    explode_segments = f"explode(sequence(0, {max_distance})) AS _piece_no"
    segment_start = f"_piece_no * _length DIV {max_distance + 1}"
    segment_length = (
        f"(_piece_no + 1) * _length DIV {max_distance + 1} - {segment_start}"
    )
    offsets = f"sequence({-max_distance}, {max_distance})"

    known_segments = (
        known.select(
            *map(quoted, keys),
            as_column("label").alias("suggestion"),
            ascii_lower("label").alias("_known"),
        )
        .distinct()
        .selectExpr("*", "length(_known) AS _length", explode_segments)
        .selectExpr(
            "*", f"substring(_known, {segment_start} + 1, {segment_length}) AS _piece"
        )
    )
    shifted_segment = f"shift -> substring(_text, greatest({segment_start} + shift, 0) + 1, {segment_length})"
    query_segments = (
        unmatched.withColumn("_text", ascii_lower("label"))
        .selectExpr(
            "*",
            f"explode(transform({offsets}, change -> length(_text) + change)) AS _length",
        )
        .selectExpr("*", explode_segments)
        .selectExpr(
            "*",
            f"explode(array_distinct(transform({offsets}, {shifted_segment}))) AS _piece",
        )
    )
    best_match = F.expr(
        f"min(if(distance <= {max_distance}, struct(distance, suggestion), NULL)) AS _nearest"
    )
    return (
        join_on(
            query_segments,
            known_segments,
            [*keys, "_length", "_piece_no", "_piece"],
            "left",
        )
        .withColumn("distance", F.levenshtein("_text", "_known"))
        .groupBy(*map(quoted, unmatched.columns))
        .agg(best_match)
        .select(
            *map(quoted, unmatched.columns), "_nearest.suggestion", "_nearest.distance"
        )
    )
