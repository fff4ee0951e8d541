"""Strict reader for manually maintained CSV tables, such as mappings. Any malformed line raises an error."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.folders import Folder
from seamline.functions.csv_text import format_type_codes
from seamline.operators.integrity import require_no_violations
from seamline.parallel import run_concurrently
from seamline.scratch import stage
from seamline.sources.deliveries import CsvFileSet
from seamline.sources.layouts import Field, Layout
from seamline.sources.profiles import profile_columns
from seamline.sources.records import parse_files, quarantine
from seamline.sources.tables import SCHEMAS

MAPPING_TABLES = (
    "powertrain_map",
    "passenger_map",
    "freight_map",
    "technology_map",
    "size_class_map",
    "price_index",
)


def read_csv(
    spark: SparkSession,
    path: str,
    fields: Sequence[Field] | None = None,
    any_case: bool = False,
) -> DataFrame:
    """Read ``fields`` from a CSV file or folder of files, plain or compressed, skipping any preamble.

    If ``fields`` is omitted, all columns are read, named by their headers, with the narrowest type inferred.
    With ``any_case``, header matching is case-insensitive; the headers in ``fields`` must be lowercase.
    Quoted fields may contain line breaks, which are normalized to line feeds.
    """
    file_set = CsvFileSet.from_path(spark, path, kind="table").with_quoted_line_breaks()
    parsed_df = stage(
        parse_files(
            file_set,
            [Layout("table", fields or _infer_fields(file_set), any_case=any_case)],
        )
    )
    require_no_violations(
        quarantine(parsed_df, file_set).select("line_no", "reason", "line_text"),
        f"{path} cannot be read in full",
    )
    return parsed_df.select("table_record.*")


def read_mappings(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the mapping tables in ``folder``, preferring ``<table>.csv`` to ``.csv.gz`` and ignoring header case."""
    candidates = [
        (name, Folder(spark, folder) / f"{name}.{suffix}")
        for name in MAPPING_TABLES
        for suffix in ("csv.gz", "csv")
    ]
    paths = {name: path for name, path in candidates if path.exists()}
    if not paths:
        raise FileNotFoundError(
            f"{folder} holds none of {', '.join(f'{name}.csv' for name in MAPPING_TABLES)}"
        )

    def read_mapping(name: str) -> DataFrame:
        schema = SCHEMAS[name]
        fields = [
            Field(column, type_code, column)
            for column, type_code in zip(schema.names, format_type_codes(schema))
        ]
        return read_csv(spark, str(paths[name]), fields, any_case=True).to(schema)

    return dict(
        zip(
            paths,
            run_concurrently(spark, *(partial(read_mapping, name) for name in paths)),
        )
    )


def _infer_fields(file_set: CsvFileSet) -> list[Field]:
    widest_type = (
        "coalesce(max_by(inferred_type, instr('inc', inferred_type)), 'c') AS letter"
    )
    columns_df = (
        profile_columns(file_set)
        .groupBy("column_name")
        .agg(F.expr(widest_type), F.min("column_no").alias("place"))
    )
    return [
        Field(name, type_code, name)
        for name, type_code, _ in columns_df.sort("place", "column_name").collect()
    ]
