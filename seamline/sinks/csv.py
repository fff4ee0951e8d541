"""Parallel writer for CSV files with a metadata preamble.

Spark's CSV writer cannot write above the header, trims whitespace, and prints ``1.0`` and ``1.0E7``
where the energy model expects ``1`` and ``10000000``. Records are therefore formatted with column
expressions and written as text, and each task starts its own file with the preamble and header.
"""

import csv
import io
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seamline.folders import Folder
from seamline.functions.csv_text import format_record, quote_parity, format_type_codes
from seamline.scratch import stage

# Object stores implement rename as a server-side copy, so run many renames concurrently.
PARALLEL_RENAMES = 64

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_FIRST_IN_PARTITION = f"monotonically_increasing_id() % {1 << 33} = 0"
_QUOTE_PARITY = quote_parity("line_text")


@dataclass(frozen=True)
class CsvFormat:
    """The schema, header name overrides and metadata of an output CSV file."""

    schema: StructType
    headers: Mapping[str, str] = field(default_factory=dict)
    metadata: Mapping[str, str] | None = None

    @property
    def head(self) -> list[str]:
        """The lines that start every file: the preamble, if there is metadata, and the header."""
        header = io.StringIO()
        csv.writer(header, lineterminator="").writerow(
            self.headers.get(name, name) for name in self.schema.names
        )
        if self.metadata is None:
            return [header.getvalue()]
        entries = {**self.metadata, "Column types": format_type_codes(self.schema)}
        return [
            *(f"# {key}: {value}" for key, value in entries.items()),
            "# ----------",
            header.getvalue(),
        ]


def write_csv(
    df: DataFrame,
    location: str,
    csv_format: CsvFormat,
    order_by: Sequence[Column | str] = (),
) -> None:
    """Write one self-contained CSV file per partition of ``df``, each sorted by ``order_by``, to a new folder.

    The files are named after the folder, and numbered in partition order if there are several.
    """
    header_text = "".join(f"{line}\n" for line in csv_format.head)
    sorted_df = df.sortWithinPartitions(*order_by) if order_by else df
    prefix = F.when(F.expr(_FIRST_IN_PARTITION), header_text).otherwise("")
    sorted_df.select(F.concat(prefix, format_record(csv_format.schema))).write.option(
        "maxRecordsPerFile", 0
    ).text(location)
    _rename_parts_to_csv(Folder(df.sparkSession, location), header_text)


def _rename_parts_to_csv(folder: Folder, header_text: str) -> None:
    """Rename part files to ``.csv`` and delete empty ones. Spark writes the first part even if it has no rows."""
    stem = PurePosixPath(str(folder)).name
    sizes = folder.part_sizes()
    non_empty_parts = [part for part, size in sizes.items() if size]
    for part in sizes.keys() - non_empty_parts:
        (folder / part).remove()
    if not non_empty_parts:
        folder.write_note(f"{stem}.csv", header_text)
    names = (
        [f"{stem}.csv"]
        if len(non_empty_parts) == 1
        else [f"{stem}-{i:06d}.csv" for i in range(len(non_empty_parts))]
    )
    with ThreadPoolExecutor(PARALLEL_RENAMES) as pool:
        list(pool.map(folder.rename, non_empty_parts, names))


def read_written_lines(
    spark: SparkSession, location: str, csv_format: CsvFormat
) -> DataFrame:
    """Read the output of ``write_csv`` as ``head_no`` and ``line_text`` columns.

    Preamble and header lines are deduplicated across files and numbered from 1; records have a null ``head_no``.
    A record may be identical to the header, so only one matching line per file counts as the header.
    """
    lines_df = _read_logical_lines(spark, location)
    numbered_df = lines_df.withColumn(
        "head_no",
        F.array_position(F.lit(csv_format.head), F.col("line_text")).cast("int"),
    )
    header_groups = numbered_df.where("head_no > 0").groupBy("head_no", "line_text")
    header_df = header_groups.agg(
        F.expr("count(*) - count(DISTINCT file) AS surplus")
    ).selectExpr(
        "explode(array(head_no) || array_repeat(int(NULL), int(surplus))) AS head_no",
        "line_text",
    )
    return header_df.unionByName(
        numbered_df.where("head_no = 0").selectExpr("int(NULL) AS head_no", "line_text")
    )


def _read_logical_lines(spark: SparkSession, location: str) -> DataFrame:
    """Return the ``file`` and ``line_text`` of each logical line, keeping multiline records intact.

    Quoted line breaks are rare, so the shuffle that reassembles records is skipped when a scan finds none.
    """
    lines_df = spark.read.text(location, lineSep="\n").selectExpr(
        "_metadata.file_name AS file",
        "_metadata.file_block_start AS block",
        "value AS line_text",
    )
    if lines_df.where(f"{_QUOTE_PARITY} = 1").count() == 0:
        return lines_df.drop("block")
    indexed_df = stage(lines_df.withColumn("place", F.monotonically_increasing_id()))
    return assemble_numbered_records(indexed_df).select("file", "line_text")


def assemble_numbered_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble multiline records and assign each record a ``line_no`` within its ``file``.

    Lines are ordered by ``block``, then ``place``. A block may start inside or outside a quoted field, so its
    records are counted for both cases. The per-file window then processes only one row per block.
    """
    block_window = (
        "OVER (PARTITION BY file, block ORDER BY place ROWS UNBOUNDED PRECEDING)"
    )
    file_window = "OVER (PARTITION BY file ORDER BY block ROWS UNBOUNDED PRECEDING)"
    records_started = "if(quoted, n_lines - n_even, n_even)"
    running_counts_df = (
        lines_df.selectExpr("*", f"{_QUOTE_PARITY} AS odd")
        .selectExpr("*", f"(sum(odd) {block_window} - odd) % 2 = 0 AS even")
        .selectExpr(
            "*",
            f"count(*) {block_window} AS n_lines",
            f"count_if(even) {block_window} AS n_even",
        )
    )
    block_offsets_df = (
        running_counts_df.groupBy("file", "block")
        .agg(
            *map(
                F.expr,
                [
                    "sum(odd) AS n_odd",
                    "count(*) AS n_lines",
                    "count_if(even) AS n_even",
                ],
            )
        )
        .selectExpr("*", f"(sum(n_odd) {file_window} - n_odd) % 2 = 1 AS quoted")
        .selectExpr(
            "file",
            "block",
            "quoted",
            f"sum({records_started}) {file_window} - {records_started} AS n_before",
        )
    )
    sorted_lines = "array_sort(collect_list(struct(block, place, line_text))).line_text"
    return (
        running_counts_df.join(block_offsets_df, ["file", "block"])
        .groupBy("file", F.expr(f"int(n_before + {records_started}) AS line_no"))
        .agg(F.expr(rf"array_join({sorted_lines}, '\n') AS line_text"))
    )
