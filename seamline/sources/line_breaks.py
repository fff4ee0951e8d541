"""Parallel reassembly of multiline CSV records, whose quoted fields contain line breaks.

Spark's ``multiLine`` option reads each file in a single task, because an input split may start inside a quoted
field. Here a line with an odd number of quotes is a *quote toggle* (stored in ``turns``): a file's toggles
alternately open and close a multiline record. Each chunk's toggle count and first and last toggle are enough to
determine the quote state at every chunk boundary, so only the lines of multiline records are regrouped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.functions.csv_text import quote_parity
from seamline.scratch import release, stage, stage_with_metrics

# A quote left open for more lines than this is treated as unmatched, so it cannot consume the rest of the file.
MAX_RECORD_LINES = 10_000

_CHUNK_KEYS = ["file_id", "first_line_no"]
_QUOTE_TOGGLE_LINES = f"array_compact(transform(lines, (line, at) -> if({quote_parity('line')} = 1, first_line_no + at, NULL)))"


def merge_multiline_records(
    chunks_df: DataFrame, max_lines: int = MAX_RECORD_LINES
) -> DataFrame:
    """Rebuild the chunks of a ``CsvFileSet`` so that each record is a single element of ``lines``.

    A record keeps its first line number, and embedded line breaks become line feeds. If a quote is not closed
    within ``max_lines``, the following lines are left unmerged so that the parser rejects the line containing it.
    """
    toggles_df = chunks_df.selectExpr("*", f"{_QUOTE_TOGGLE_LINES} AS turns")
    stats_exprs = (
        "size(turns) AS n_turns",
        "array_min(turns) AS first_turn",
        "array_max(turns) AS last_turn",
    )
    chunk_stats_df = toggles_df.where("size(lines) > 0").selectExpr(
        *_CHUNK_KEYS, *stats_exprs
    )
    chunk_stats_df, metrics = stage_with_metrics(chunk_stats_df, n_turns="sum(n_turns)")
    boundary_quotes_df = (
        stage(_find_cross_chunk_quotes(chunk_stats_df)) if metrics["n_turns"] else None
    )
    release(chunk_stats_df)
    if boundary_quotes_df is None:
        return chunks_df

    metadata_cols = [
        name
        for name in chunks_df.columns
        if name not in ("first_line_no", "is_first", "lines")
    ]
    spans_df = _with_multiline_spans(
        toggles_df.join(boundary_quotes_df, _CHUNK_KEYS, "left"), max_lines
    )
    return _extract_single_line_records(spans_df, metadata_cols).unionByName(
        _assemble_multiline_records(spans_df, metadata_cols)
    )


def _find_cross_chunk_quotes(chunk_stats_df: DataFrame) -> DataFrame:
    """For chunks that start or end inside quotes, find the ``opened`` and ``closed`` line numbers in other chunks."""
    window_spec = "PARTITION BY file_id ORDER BY first_line_no"
    cumulative_toggles = f"sum(n_turns) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    return chunk_stats_df.selectExpr(
        *_CHUNK_KEYS,
        f"if(({cumulative_toggles} - n_turns) % 2 = 1, lag(last_turn) IGNORE NULLS OVER ({window_spec}), NULL) AS opened",
        f"if({cumulative_toggles} % 2 = 1, lead(first_turn) IGNORE NULLS OVER ({window_spec}), NULL) AS closed",
    ).where("opened IS NOT NULL OR closed IS NOT NULL")


def _with_multiline_spans(chunks_df: DataFrame, max_lines: int) -> DataFrame:
    """Add ``spans``: the inclusive ``start`` and ``stop`` lines of each multiline record overlapping the chunk."""
    stop = "get(bounds, at + 1)"
    span = f"if(at % 2 = 0 AND {stop} - bound < {max_lines}, named_struct('start', bound, 'stop', {stop}), NULL)"
    bounds_df = chunks_df.selectExpr(
        "*", "array_compact(array(opened) || turns || array(closed)) AS bounds"
    )
    return bounds_df.selectExpr(
        "*", f"array_compact(transform(bounds, (bound, at) -> {span})) AS spans"
    )


def _extract_single_line_records(
    spans_df: DataFrame, metadata_cols: list[str]
) -> DataFrame:
    starts = "array(first_line_no) || transform(spans, span -> span.stop + 1)"
    ends = "spans.start || array(first_line_no + size(lines))"
    segment_lines = (
        "slice(lines, start - first_line_no + 1, greatest(beyond - start, 0))"
    )
    segments = f"zip_with({starts}, {ends}, (start, beyond) -> named_struct('start', start, 'lines', {segment_lines}))"
    return (
        spans_df.selectExpr(
            *metadata_cols, "is_first", f"posexplode({segments}) AS (at, stretch)"
        )
        .selectExpr(
            *metadata_cols,
            "stretch.start AS first_line_no",
            "is_first AND at = 0 AS is_first",
            "stretch.lines",
        )
        .where("is_first OR size(lines) > 0")
    )


def _assemble_multiline_records(
    spans_df: DataFrame, metadata_cols: list[str]
) -> DataFrame:
    fragment_start = "greatest(span.start, first_line_no)"
    fragment = f"struct(span.start, {fragment_start}, slice(lines, {fragment_start} - first_line_no + 1, span.stop - {fragment_start} + 1))"
    record_text = "array_join(flatten(sort_array(collect_list(struct(begins, part))).part), chr(10))"
    return (
        spans_df.selectExpr(
            *metadata_cols,
            f"inline(transform(spans, span -> {fragment})) AS (first_line_no, begins, part)",
        )
        .groupBy(*metadata_cols, "first_line_no")
        .agg(F.lit(False).alias("is_first"), F.expr(f"array({record_text}) AS lines"))
    )
