"""Load delivered CSV files from a table or folder and split them into independently parsable chunks.

Spark's CSV reader assumes one column order for all files, drops records that start with ``#`` along
with the preamble, and does not report source line numbers. This module avoids all three limitations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.operators.merges import get_latest_per_key
from seamline.scratch import stage
from seamline.sources.line_breaks import MAX_RECORD_LINES, merge_multiline_records
from seamline.sources.listing import inventory, inventory_of_one_kind
from seamline.sources.text_files import path_key, read_runs

LINES_PER_CHUNK = 2000

# Maps each output column name to the preamble key it is extracted from.
PREAMBLE_KEYS = {
    "title": "Title",
    "units": "Units",
    "source": "Source",
    "column_types": "Column types",
}

_FILE_COLUMNS = ["file_id", "region", "kind"]
_HEADER_METADATA_COLUMNS = [*PREAMBLE_KEYS, "n_preamble", "header"]
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_PREAMBLE_AND_HEADER = r"\A((?:#[^\n]*+|\n)*+)([^\n]*+)"

# Extract the first ``# key: text`` value for each key from the ``preamble`` column, and count its ``#`` lines.
_PREAMBLE_EXPRS = [
    *(
        rf"trim(get(regexp_extract_all(preamble, r'(?:\A|\n)# *+\Q{key}\E *+:([^\n]*+)'), 0)) AS {name}"
        for name, key in PREAMBLE_KEYS.items()
    ),
    r"regexp_count(preamble, r'#[^\n]*+') AS n_preamble",
]


@dataclass(frozen=True)
class CsvFileSet:
    """A set of delivered CSV files, split into chunks.

    ``files`` has one row per file: ``file_id``, ``region``, ``kind`` and ``received_at``.

    ``pieces`` has one row per chunk, and at least one per file. Each row holds the file's ``file_id``,
    ``region`` and ``kind``, the ``PREAMBLE_KEYS`` values from its ``n_preamble`` preamble lines, its ``header``
    (null if missing), and consecutive data ``lines`` starting at ``first_line_no``. ``is_first`` marks the
    first chunk of each file.

    ``unread`` has the ``file_id``, ``kind``, ``name`` and ``status`` of any unusable files in the source folder.
    ``is_spread`` indicates that the chunks of large files are already distributed across partitions.
    """

    files: DataFrame
    pieces: DataFrame
    unread: DataFrame | None = None
    is_spread: bool = False

    @classmethod
    def from_table(
        cls, df: DataFrame, lines_per_piece: int = LINES_PER_CHUNK
    ) -> CsvFileSet:
        """Load files from a table with one row per file and the file text in ``content``."""
        content_without_bom = f"if(startswith(content, '{_BYTE_ORDER_MARK}'), substring(content, 2), content)"
        chunk_starts = f"sequence(body_start, greatest(size(lines), body_start), {lines_per_piece})"
        chunk = (
            f"struct(start, start = body_start, slice(lines, start, {lines_per_piece}))"
        )
        chunks_df = (
            df.selectExpr(
                *_FILE_COLUMNS, rf"replace({content_without_bom}, '\r\n', '\n') AS text"
            )
            .selectExpr(
                *_FILE_COLUMNS,
                f"regexp_extract(text, r'{_PREAMBLE_AND_HEADER}', 1) AS preamble",
                f"nullif(regexp_extract(text, r'{_PREAMBLE_AND_HEADER}', 2), '') AS header",
                "split(text, chr(10)) AS lines",
            )
            .selectExpr(
                "*",
                *_PREAMBLE_EXPRS,
                "regexp_count(preamble, chr(10)) + 2 AS body_start",
            )
            .selectExpr(
                *_FILE_COLUMNS,
                *_HEADER_METADATA_COLUMNS,
                f"inline(transform({chunk_starts}, start -> {chunk})) AS (first_line_no, is_first, lines)",
            )
        )
        return cls(df.select(*_FILE_COLUMNS, "received_at"), chunks_df)

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        location: str,
        kinds: Sequence[str] | None = None,
        only_latest: bool = False,
        lines_per_piece: int = LINES_PER_CHUNK,
    ) -> CsvFileSet:
        """Load the plain and compressed files that ``inventory`` lists under ``<location>/<kind>/<region>/``.

        Only the requested ``kinds`` are listed. With ``only_latest``, superseded files are never opened.
        """
        return cls.from_inventory(
            inventory(spark, location, kinds, only_latest), lines_per_piece
        )

    @classmethod
    def from_path(cls, spark: SparkSession, location: str, kind: str) -> CsvFileSet:
        """Load one file, or all files under a folder, with the given ``kind`` and no region."""
        return cls.from_inventory(inventory_of_one_kind(spark, location, kind))

    @classmethod
    def from_inventory(
        cls, inventory_df: DataFrame, lines_per_piece: int = LINES_PER_CHUNK
    ) -> CsvFileSet:
        """Load the files in an ``inventory`` listing whose ``status`` is null."""
        files_df = inventory_df.where("status IS NULL")
        unread_df = inventory_df.where("status != 'superseded'").select(
            "file_id", "kind", "name", "status"
        )
        return cls(
            files_df.select(*_FILE_COLUMNS, "received_at"),
            _read_chunks(files_df, lines_per_piece),
            unread_df,
            is_spread=True,
        )

    def latest(self) -> CsvFileSet:
        """Keep the latest file per region and kind, regardless of content, breaking ties by highest ``file_id``."""
        latest_df = get_latest_per_key(
            self.files, ["region", "kind"], ["received_at", "file_id"]
        )
        return replace(
            self,
            files=latest_df,
            pieces=self.pieces.join(latest_df.select("file_id"), "file_id", "semi"),
        )

    def with_quoted_line_breaks(self, max_lines: int = MAX_RECORD_LINES) -> CsvFileSet:
        """Allow multiline quoted fields, up to ``max_lines`` lines per record. Headers must be a single line."""
        return replace(self, pieces=merge_multiline_records(self.pieces, max_lines))

    def spread_pieces(self) -> DataFrame:
        """Return the chunks, repartitioned across tasks if needed. Parsing costs far more than the shuffle."""
        return (
            self.pieces
            if self.is_spread
            else self.pieces.repartition("file_id", "first_line_no")
        )


def _read_chunks(files_df: DataFrame, lines_per_piece: int) -> DataFrame:
    """Read files in chunks, attach the file's header metadata to each, and drop the preamble and header lines."""
    chunks_df = stage(_with_candidate_headers(read_runs(files_df, lines_per_piece)))
    keyed_files_df = files_df.select(
        *_FILE_COLUMNS, path_key(F.col("path")).alias("path_key")
    )
    headers_df = stage(
        _resolve_headers(
            keyed_files_df.join(chunks_df.drop("lines"), "path_key", "left")
        )
    )
    data_lines = "slice(lines, first_line_no - run_start + 1, if(header IS NULL, 0, size(lines))) AS lines"
    columns = (
        *_FILE_COLUMNS,
        *_HEADER_METADATA_COLUMNS,
        "first_line_no",
        "run_start = 1 AS is_first",
    )
    data_df = (
        chunks_df.select("path_key", "run", "lines")
        .join(headers_df, ["path_key", "run"])
        .selectExpr(*columns, data_lines)
    )
    return data_df.union(
        headers_df.where("run IS NULL").selectExpr(*columns, "array()")
    )


def _with_candidate_headers(chunks_df: DataFrame) -> DataFrame:
    """Add header metadata to each chunk as if it started its file. ``place`` is the header's 1-based position."""
    header_position = "int(array_position(transform(lines, line -> line != '' AND NOT startswith(line, '#')), true)) AS place"
    preamble = "array_join(slice(lines, 1, if(place = 0, size(lines), place - 1)), chr(10)) AS preamble"
    return (
        chunks_df.selectExpr("*", header_position)
        .selectExpr("*", preamble, "get(lines, place - 1) AS header")
        .selectExpr(
            *chunks_df.columns,
            *_PREAMBLE_EXPRS,
            "place",
            "header",
            "size(lines) AS n_lines",
        )
    )


def _resolve_headers(candidates_df: DataFrame) -> DataFrame:
    """Compute each chunk's starting line number and merge the candidate metadata up to the file's first header.

    The window processes only chunk metadata, not the lines themselves.
    """
    window_prefix = (
        "PARTITION BY path_key ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING"
    )
    preceding_window = f"OVER ({window_prefix} AND 1 PRECEDING)"
    file_window = f"OVER ({window_prefix} AND UNBOUNDED FOLLOWING)"
    numbered_df = candidates_df.selectExpr(
        "*",
        f"int(nvl(sum(n_lines) {preceding_window}, 0) + 1) AS run_start",
        f"count(header) {preceding_window} = 0 AS is_opening",
    )
    return numbered_df.selectExpr(
        *_FILE_COLUMNS,
        "path_key",
        "run",
        "run_start",
        *(
            f"first(if(is_opening, {name}, NULL), true) {file_window} AS {name}"
            for name in [*PREAMBLE_KEYS, "header"]
        ),
        f"int(nvl(sum(if(is_opening, n_preamble, 0)) {file_window}, 0)) AS n_preamble",
        f"greatest(run_start, min(if(place > 0, run_start + place, NULL)) {file_window}) AS first_line_no",
    )
