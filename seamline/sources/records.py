"""Parse and validate delivered CSV files. Each line becomes either a typed record or a rejected record."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seamline.functions.csv_text import (
    NUMBER_PATTERNS,
    SQL_TYPES,
    are_numbers,
    field_text,
    has_valid_quoting,
    split_fields,
    unquote,
)
from seamline.functions.labels import case_when
from seamline.functions.names import quoted
from seamline.sources.deliveries import CsvFileSet
from seamline.sources.layouts import Layout

HEADER_NAMES = f"transform({split_fields('header')}, name -> {unquote('name')})"
_LOWER_CASE_NAMES = f"transform({HEADER_NAMES}, name -> lower(name))"


def parse_files(deliveries: CsvFileSet, layouts: Sequence[Layout]) -> DataFrame:
    """Parse all files whose kind matches one of ``layouts`` in a single pass.

    The result has one row per record and one per rejected file. Split it with ``select_valid_records``
    and ``select_rejected_records``. The rejection reason is the first failed check: ``no_header``,
    ``bad_header`` or ``bad_types`` for a file; ``bad_quoting``, ``field_count`` or ``bad_number`` for a record.
    """
    chunks_df = deliveries.spread_pieces().where(
        F.col("kind").isin([layout.kind for layout in layouts])
    )
    lines_df = _split_lines(_validate_headers(chunks_df, layouts))
    reason = case_when(
        [
            (F.expr("line IS NULL"), F.col("file_reason")),
            (F.expr(f"NOT {has_valid_quoting('line')}"), "bad_quoting"),
            (F.expr("n_fields != n_columns"), "field_count"),
            (_dispatch_by_kind(layouts, _has_invalid_number), "bad_number"),
        ]
    )
    # Emit the reason from a generator to block predicate pushdown. Otherwise, each downstream
    # filter would split the line again for every field.
    validated_df = lines_df.withColumn("reason", F.explode(F.array(reason)))
    return validated_df.select(
        "file_id",
        "region",
        "kind",
        "reason",
        F.expr("if(line IS NULL, 0, first_line_no + offset) AS line_no"),
        F.expr("if(reason IS NULL, NULL, line) AS line_text"),
        *(
            _build_typed_record(layout).alias(f"{layout.kind}_record")
            for layout in layouts
        ),
    )


def select_valid_records(parsed_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the valid records for ``layout``, with the columns defined by ``build_record_schema``."""
    valid_df = parsed_df.where(
        F.col("reason").isNull() & (F.col("kind") == layout.kind)
    )
    return valid_df.select(
        *_get_lineage_columns(layout), quoted(f"{layout.kind}_record") + ".*"
    )


def build_record_schema(layout: Layout) -> StructType:
    types = _get_lineage_columns(layout) | {
        field.name: SQL_TYPES[field.letter] for field in layout.fields
    }
    return StructType.fromDDL(
        ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in types.items())
    )


def select_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return rejected records with their raw text. Rejected files are reported as line 0."""
    return parsed_df.where("reason IS NOT NULL").select(*build_reject_schema().names)


def quarantine(parsed_df: DataFrame, deliveries: CsvFileSet) -> DataFrame:
    """Return the rejected records plus one row per unusable file in the folder, with its name as ``line_text``."""
    if deliveries.unread is None:
        return select_rejected_records(parsed_df)
    return select_rejected_records(parsed_df).union(
        deliveries.unread.selectExpr("file_id", "0", "kind", "status", "name")
    )


def file_outcomes(parsed_df: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Summarize each file in ``parsed_df``: its ``file_reason`` if the file was rejected, otherwise its record counts.

    ``abs_sum`` is a control total the sender can verify: the sum of the absolute values of all accepted finite doubles.
    """

    def build_abs_sum_expr(layout: Layout) -> Column:
        record = quoted(f"{layout.kind}_record")
        doubles = [
            f"{record}.{quoted(name)}"
            for name, type_code, _ in layout.fields
            if type_code == "n"
        ]
        return F.expr(
            " + ".join(
                [
                    "0D",
                    *(
                        f"if(abs({value}) < double('inf'), abs({value}), 0)"
                        for value in doubles
                    ),
                ]
            )
        )

    return (
        parsed_df.withColumn(
            "magnitude", _dispatch_by_kind(layouts, build_abs_sum_expr)
        )
        .groupBy("file_id")
        .agg(
            F.expr("max(reason) FILTER (WHERE line_no = 0) AS file_reason"),
            F.expr("count_if(reason IS NULL) AS n_accepted"),
            F.expr("count_if(reason IS NOT NULL AND line_no > 0) AS n_rejected"),
            F.expr("sum(if(reason IS NULL, magnitude, 0)) AS abs_sum"),
        )
    )


def build_reject_schema() -> StructType:
    return StructType.fromDDL(
        "file_id bigint, line_no int, kind string, reason string, line_text string"
    )


def _get_lineage_columns(layout: Layout) -> dict[str, str]:
    """Return the lineage column names and types. A ``region`` column in the file overrides the sender's region."""
    lineage = {"file_id": "bigint", "line_no": "int"}
    return (
        lineage
        if any(field.name == "region" for field in layout.fields)
        else lineage | {"region": "string"}
    )


def _dispatch_by_kind(
    layouts: Sequence[Layout], build_expr: Callable[[Layout], Column]
) -> Column:
    kind = F.col("kind")
    return case_when((kind == layout.kind, build_expr(layout)) for layout in layouts)


def _validate_headers(chunks_df: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Add the required column positions (``places``) and ``file_reason``, once per chunk rather than per line."""
    header_cols = {
        "names": _dispatch_by_kind(
            layouts,
            lambda layout: F.expr(
                _LOWER_CASE_NAMES if layout.any_case else HEADER_NAMES
            ),
        ),
        "wanted": _dispatch_by_kind(
            layouts, lambda layout: F.lit([field.header for field in layout.fields])
        ),
        "letters": _dispatch_by_kind(
            layouts,
            lambda layout: F.lit(layout.letters if layout.checks_types else None),
        ),
    }
    has_required_cols_once = "sort_array(filter(names, name -> array_contains(wanted, name))) = sort_array(wanted)"
    return chunks_df.withColumns(header_cols).selectExpr(
        "*",
        "size(names) AS n_columns",
        "transform(wanted, name -> int(array_position(names, name)) - 1) AS places",
        f"""CASE
            WHEN header IS NULL THEN 'no_header'
            WHEN NOT ({has_valid_quoting("header")} AND {has_required_cols_once}) THEN 'bad_header'
            WHEN column_types != letters THEN 'bad_types'
        END AS file_reason""",
    )


def _split_lines(chunks_df: DataFrame) -> DataFrame:
    """Explode to one row per non-empty ``line``, with required fields in ``texts``. A rejected file gets one null line."""
    explode_lines = "posexplode(CASE WHEN file_reason IS NULL THEN lines WHEN is_first THEN array(NULL) END) AS (offset, line)"
    required_fields = "transform(places, place -> get(fields, place))"
    return (
        chunks_df.selectExpr("*", explode_lines)
        .where("line IS DISTINCT FROM ''")
        .selectExpr("*", f"{split_fields('line')} AS fields")
        .selectExpr(
            "*",
            "size(fields) AS n_fields",
            f"transform({required_fields}, raw -> {field_text('raw')}) AS texts",
        )
    )


def _has_invalid_number(layout: Layout) -> Column:
    conditions = []
    for type_code in NUMBER_PATTERNS:
        if field_exprs := [
            f"texts[{index}]"
            for index, field in enumerate(layout.fields)
            if field.letter == type_code
        ]:
            conditions.append(f"NOT {are_numbers(type_code, *field_exprs)}")
    return F.expr(" OR ".join(conditions) or "false")


def _build_typed_record(layout: Layout) -> Column:
    cast_exprs = [
        f"try_cast(get(texts, {index}) AS {SQL_TYPES[field.letter]}) AS {quoted(field.name)}"
        for index, field in enumerate(layout.fields)
    ]
    return F.when(
        F.col("kind") == layout.kind, F.expr(f"struct({', '.join(cast_exprs)})")
    )
