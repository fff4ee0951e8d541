"""Profile delivered CSV files without a predefined layout."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.functions.csv_text import (
    are_numbers,
    field_text,
    has_valid_quoting,
    split_fields,
)
from seamline.functions.labels import ascii_lower
from seamline.sources.deliveries import PREAMBLE_KEYS, CsvFileSet
from seamline.sources.records import HEADER_NAMES


def file_catalog(deliveries: CsvFileSet) -> DataFrame:
    """Return one row per file with its preamble metadata and its line and column counts."""
    chunk_stats_df = deliveries.pieces.selectExpr(
        "file_id",
        "region",
        "kind",
        *PREAMBLE_KEYS,
        "n_preamble",
        f"if(header IS NULL, 0, size({split_fields('header')})) AS n_columns",
        "size(array_remove(lines, '')) AS n_records",
    )
    return chunk_stats_df.groupBy(*chunk_stats_df.columns[:-1]).agg(
        F.expr("int(sum(n_records)) AS n_records")
    )


def profile_columns(deliveries: CsvFileSet) -> DataFrame:
    """Return one row per file and column with its declared type, inferred type and duplicate-name flag.

    The inferred type is the narrowest of int, double and text that fits all non-null values in the
    well-formed records.
    """
    declared_df = _parse_declared_columns(deliveries.pieces.where("header IS NOT NULL"))
    inferred_df = _infer_column_types(
        deliveries.spread_pieces().where("header IS NOT NULL")
    )
    columns_df = declared_df.join(inferred_df, ["file_id", "column_no"], "left")
    return columns_df.selectExpr(
        "file_id",
        "column_no",
        "column_name",
        "lower_name",
        "clashes",
        "declared_type",
        "elt(widest, 'i', 'n', 'c') AS inferred_type",
        "coalesce(n_present, 0) AS n_present",
        "coalesce(n_missing, 0) AS n_missing",
    )


def _parse_declared_columns(chunks_df: DataFrame) -> DataFrame:
    return (
        chunks_df.where("is_first")
        .selectExpr("file_id", f"{HEADER_NAMES} AS names", "column_types AS letters")
        .withColumn("lower_names", F.transform("names", lambda name: ascii_lower(name)))
        .selectExpr("*", "posexplode_outer(names) AS (place, column_name)")
        .selectExpr(
            "file_id",
            "place + 1 AS column_no",
            "column_name",
            "lower_names[place] AS lower_name",
            "size(lower_names) - size(array_remove(lower_names, lower_names[place])) > 1 AS clashes",
            "nullif(substring(letters, place + 1, 1), '') AS declared_type",
        )
    )


def _infer_column_types(chunks_df: DataFrame) -> DataFrame:
    type_rank = f"""CASE
        WHEN text IS NULL THEN NULL
        WHEN {are_numbers("i", "text")} THEN 1
        WHEN {are_numbers("n", "text")} THEN 2
        ELSE 3
    END"""
    return (
        chunks_df.selectExpr(
            "file_id", f"size({split_fields('header')}) AS n_columns", "lines"
        )
        .selectExpr("file_id", "n_columns", "explode(lines) AS line")
        .where(f"line != '' AND {has_valid_quoting('line')}")
        .selectExpr("file_id", "n_columns", f"{split_fields('line')} AS fields")
        .selectExpr(
            "file_id",
            "posexplode(if(size(fields) = n_columns, fields, NULL)) AS (place, raw)",
        )
        .selectExpr("file_id", "place + 1 AS column_no", f"{field_text('raw')} AS text")
        .groupBy("file_id", "column_no")
        .agg(
            F.expr(f"max({type_rank}) AS widest"),
            F.expr("count(text) AS n_present"),
            F.expr("count_if(text IS NULL) AS n_missing"),
        )
    )
