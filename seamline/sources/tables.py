"""Declared schemas and batch and streaming readers for the input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from seamline.errors import SchemaError
from seamline.folders import Folder
from seamline.operators.columns import find_schema_mismatches
from seamline.parallel import run_concurrently
from seamline.vocabulary import (
    ASSUMPTION_LABELS,
    CONTROL_LABELS,
    REVISED_YEAR_COLUMNS,
    YEAR_COLUMNS,
)


def _make_fields(kind: DataType, *names: str) -> list[StructField]:
    return [StructField(name, kind) for name in names]


_text = partial(_make_fields, StringType())
_ints = partial(_make_fields, IntegerType())
_longs = partial(_make_fields, LongType())
_doubles = partial(_make_fields, DoubleType())
_timestamps = partial(_make_fields, TimestampType())
_TARGET_FIELDS = _text("sector", "mode", "size_class", "technology", "fuel")

SCHEMAS = {
    "sim_runs": StructType(
        _longs("run_id")
        + _text("region")
        + _ints("year")
        + _text("vehicle_class", "powertrain", "progress", "performance")
        + _doubles("curb_weight_kg", "msrp", "cost_per_mile", "mpgge", "wh_per_mile")
        + _timestamps("run_at", "received_at")
        + _text("notes")
    ),
    "outlook": StructType(
        _text("region", "vehicle_weight_category", "scenario")
        + _ints("year")
        + _text("vehicle_class", "vehicle_detail", "metric")
        + _doubles("value")
        + _timestamps("received_at")
    ),
    "assumptions": StructType(
        _longs("row_id") + _text(*ASSUMPTION_LABELS) + _doubles(*YEAR_COLUMNS.values())
    ),
    "assumption_revisions": StructType(
        _longs("revision_id")
        + _timestamps("issued_at")
        + _text(*ASSUMPTION_LABELS)
        + _doubles(*REVISED_YEAR_COLUMNS.values())
    ),
    "scenario_controls": StructType(
        _longs("row_id")
        + _text(*CONTROL_LABELS)
        + _doubles("adj_factor")
        + _ints("rule_number")
    ),
    "size_class_map": StructType(
        _text("region", "mode", "size_class", "rev_mode", "rev_size_class")
    ),
    "csv_files": StructType(
        _longs("file_id")
        + _text("region", "kind", "file_name")
        + _timestamps("received_at")
        + _text("content")
    ),
    "powertrain_map": StructType(
        _text(
            "vehicle_class", "vehicle_detail", "vehicle_detail_display", "bridge_tech"
        )
    ),
    "passenger_map": StructType(
        _text("bridge_mode", "bridge_tech", "bridge_class", "bridge_fuel")
        + _TARGET_FIELDS
    ),
    "freight_map": StructType(
        _text("bridge_mode", "bridge_tech", "bridge_fuel") + _TARGET_FIELDS
    ),
    "technology_map": StructType(
        _TARGET_FIELDS
        + _text(
            "category",
            "carrier",
            "supplysector",
            "model_subsector",
            "model_technology",
            "energy_input",
        )
    ),
    "price_index": StructType(_longs("year") + _doubles("deflator")),
}

# Optional metadata for the files in a delivery folder. ``name`` is the file path relative to that folder.
FILE_METADATA_SCHEMA = StructType(
    _text("name")
    + _longs("file_id")
    + _text("region", "kind")
    + _timestamps("received_at")
)

# One sentinel per type, chosen never to occur in real data. Streaming reads return it when a file lacks a column.
_MISSING_COLUMN_SENTINELS = {
    StringType(): "'<no such column in this file>'",
    IntegerType(): "-2147480017",
    LongType(): "-9223372036854770017L",
    DoubleType(): "-1.7976931348620017E308D",
    TimestampType(): "TIMESTAMP '1600-02-29 01:02:03.040017Z'",
}


@dataclass(frozen=True)
class Tables:
    """The input tables under ``folder``, each a Parquet file or directory named ``<table>.parquet``.

    ``other_folders`` overrides the folder for individual tables.
    """

    spark: SparkSession
    folder: str
    substitutes: Mapping[str, DataFrame] = field(default_factory=dict)
    other_folders: Mapping[str, str] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.substitutes:
            return self.substitutes[name]
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def replacing(self, **tables: DataFrame) -> Tables:
        """Return a copy with the given tables overridden, e.g. by catalog tables, parsed files or filtered data."""
        return replace(self, substitutes={**self.substitutes, **tables})

    def stored(self) -> list[str]:
        """Return the names of the tables that exist in storage."""
        return [
            name for name in SCHEMAS if Folder(self.spark, self._path(name)).exists()
        ]

    def check(self, *names: str) -> None:
        """Validate the tables' schemas and raise a single ``SchemaError`` listing all column and type mismatches.

        Reading with a declared schema fills missing columns with nulls, so jobs call this before
        they write anything.
        """
        schemas = run_concurrently(
            self.spark, *(partial(self._stored_schema, name) for name in names)
        )
        mismatches = [
            f"{name}.{mismatch}"
            for name, schema in zip(names, schemas)
            for mismatch in find_schema_mismatches(schema, SCHEMAS[name])
        ]
        if mismatches:
            raise SchemaError("; ".join(mismatches))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream. The brace glob allows the path to be a single file or a directory.

        The schema is validated up front unless the table has no files yet. If a later file lacks a column the
        job reads, its micro-batch fails with an error naming the file. Replace that file and restart the job.
        """
        try:
            self.check(name)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        reader = self.spark.readStream.schema(
            StructType([_with_sentinel_default(column) for column in SCHEMAS[name]])
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        stream_df = reader.option("maxFileAge", "36500d").parquet(
            f"{self._folder_of(name)}/{{{name}}}.parquet"
        )
        return stream_df.select(
            *(_raise_if_column_missing(name, column) for column in SCHEMAS[name])
        )

    def _folder_of(self, name: str) -> str:
        return self.other_folders.get(name, self.folder)

    def _path(self, name: str) -> str:
        return f"{self._folder_of(name)}/{name}.parquet"

    def _stored_schema(self, name: str) -> StructType:
        if name in self.substitutes:
            return self.substitutes[name].schema
        return self.spark.read.parquet(
            Folder(self.spark, self._path(name)).require()
        ).schema


def _with_sentinel_default(column: StructField) -> StructField:
    """Add a sentinel default, which the Parquet reader uses if a file lacks the column. Stored nulls are unaffected."""
    return StructField(
        column.name,
        column.dataType,
        metadata={"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[column.dataType]},
    )


def _raise_if_column_missing(table_name: str, column: StructField) -> Column:
    value = F.col(column.name)
    error = F.raise_error(
        F.concat(
            F.lit(f"{table_name}.{column.name} is missing in "), "_metadata.file_path"
        )
    )
    return (
        F.when(value == F.expr(_MISSING_COLUMN_SENTINELS[column.dataType]), error)
        .otherwise(value)
        .alias(column.name)
    )
