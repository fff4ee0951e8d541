"""Test CSV parsing. The malformed CSV content below is synthetic."""

import math
import random

import pytest

from seamline import IntegrityError
from seamline.sources.csv import read_csv, read_mappings
from seamline.sources.deliveries import CsvFileSet
from seamline.sources.layouts import Field, Layout, fields_from_headers
from seamline.sources.profiles import profile_columns, file_catalog
from seamline.sources.records import (
    parse_files,
    select_valid_records,
    select_rejected_records,
)
from tests.brute_force import split_line
from tests.comparison import get_physical_plan, rows
from tests.inputs import make_df

SAMPLE_LAYOUT = Layout(
    "sample",
    [Field("name", "c", "A, b: {x}"), Field("year", "i", "c.d"), Field("x", "n", "e")],
    checks_types=True,
)
HEADER = '"A, b: {x}",c.d,e'


def make_file_set(spark, *contents: str, lines_per_piece: int = 3) -> CsvFileSet:
    contents_df = make_df(
        spark, "file_id bigint, content string", list(enumerate(contents))
    )
    files_df = contents_df.selectExpr(
        "*",
        "'North' AS region",
        "'sample' AS kind",
        "timestamp_seconds(0) AS received_at",
    )
    return CsvFileSet.from_table(files_df, lines_per_piece)


def read(spark, content: str, layout: Layout = SAMPLE_LAYOUT) -> tuple[list, list]:
    """Parse CSV content and return the valid records and rejection reasons, both ordered by line number."""
    parsed_df = parse_files(make_file_set(spark, content), [layout])
    return rows(
        select_valid_records(parsed_df, layout).drop("file_id", "region")
    ), rows(select_rejected_records(parsed_df).select("line_no", "reason"))


def test_parsing_ignores_bom_preamble_blank_lines_and_column_order(spark):
    lines = [
        "\N{ZERO WIDTH NO-BREAK SPACE}# Title: t",
        "",
        "#",
        'e,spare,c.d,"A, b: {x}"',
        "",
        '1.5,?,2025,"say ""hi"", ok"',
    ]
    accepted, rejected = read(
        spark, "\r\n".join([*lines, '"NA",,"", None ', "-Inf,,-7,#3"])
    )
    assert accepted == [
        (6, 'say "hi", ok', 2025, 1.5),
        (7, " None ", None, None),
        (8, "#3", -7, -math.inf),
    ]
    assert rejected == []


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        ("", "no_header"),
        ("# only\n\n# comments", "no_header"),
        ("c.d,e\n1,2\n3,4\n5,6\n7,8\n", "bad_header"),
        (HEADER.upper(), "bad_header"),
        (f"{HEADER},e", "bad_header"),
        (f'# Column types: ccc\n{HEADER},"open', "bad_header"),
        (f"# Column types: ccc\n# Column types: cin\n{HEADER}\na,1,1", "bad_types"),
    ],
)
def test_file_level_error_produces_single_rejection(spark, content, reason):
    assert read(spark, content) == ([], [(0, reason)])


def test_numbers_must_be_well_formed(spark):
    valid_lines = ["a,999999999,+1.", "a,-0,.5", "a,007,1E-3", 'a,"1","Inf"']
    invalid_lines = [
        "a,1234567890,1",
        "a,+1,1",
        "a,1.0,1",
        "a, 1,1",
        "a,٣,1",
        "a,1,NaN",
        "a,1,+Inf",
        "a,1,1d",
        "a,1,.",
        "a,1,1e",
        "a,1,1\r\r",
    ]
    accepted, rejected = read(
        spark, "\n".join([HEADER, *valid_lines, *invalid_lines, ""])
    )
    assert [row[2:] for row in accepted] == [
        (999999999, 1.0),
        (0, 0.5),
        (7, 0.001),
        (1, math.inf),
    ]
    assert [reason for _, reason in rejected] == ["bad_number"] * len(invalid_lines)


def test_field_splitting_matches_reference_parser_on_random_lines(spark):
    rng = random.Random(6)
    lines = [
        "".join(
            rng.choices(
                ['"', '""', ",", ",", "a", "é", "#", " ", "NA"], k=rng.randint(1, 8)
            )
        )
        for _ in range(4000)
    ]
    expected_records, expected_rejects = [], []
    for line_no, fields in enumerate(map(split_line, lines), start=2):
        if fields is None or len(fields) != 2:
            expected_rejects.append(
                (line_no, "bad_quoting" if fields is None else "field_count")
            )
        else:
            expected_records.append(
                (line_no, *(None if field in ("", "NA") else field for field in fields))
            )
    layout = Layout("sample", fields_from_headers("c", "a", "b"))
    assert read(spark, "\n".join(["a,b", *lines]), layout) == (
        expected_records,
        expected_rejects,
    )


def test_very_long_preambles_and_fields(spark):
    accepted, _ = read(
        spark, "#\n" * 50_000 + HEADER + '\n"' + 'x"",' * 100_000 + '",1,2'
    )
    assert accepted == [(50_002, 'x",' * 100_000, 1, 2.0)]


def test_selecting_valid_records_splits_lines_only_once(spark, configure):
    configure("spark.sql.debug.maxToStringFields", 1000)
    assert (
        get_physical_plan(
            select_valid_records(
                parse_files(make_file_set(spark, HEADER), [SAMPLE_LAYOUT]),
                SAMPLE_LAYOUT,
            )
        ).count("split(line")
        == 1
    )


def test_catalog_and_profile(spark):
    file_set = make_file_set(
        spark,
        "#Title :  a: b \n\n# title: no\n#Column types: in\nx,X,É,é\n1,1,1,\n\n2,2.5,b,NA\nshort\n",
        "",
    )
    assert rows(file_catalog(file_set).drop("region", "kind")) == [
        (0, "a: b", None, None, "in", 3, 4, 3),
        (1, None, None, None, None, 0, 0, 0),
    ]
    assert rows(profile_columns(file_set).drop("file_id")) == [
        (1, "x", "x", True, "i", "i", 2, 0),
        (2, "X", "x", True, "n", "n", 2, 0),
        (3, "É", "É", False, None, "c", 2, 0),
        (4, "é", "é", False, None, None, 0, 2),
    ]


def test_mapping_headers_are_case_insensitive(spark, tmp_path):
    header = "Vehicle_Class,VEHICLE_DETAIL,vehicle_detail_display,Bridge_Tech"
    (tmp_path / "powertrain_map.csv").write_text(f"{header}\nA,B,C,D")
    assert rows(read_mappings(spark, str(tmp_path))["powertrain_map"]) == [
        ("A", "B", "C", "D")
    ]


def test_read_csv_infers_types_and_preserves_column_names(spark, tmp_path):
    (tmp_path / "table.csv").write_text(
        f"# Title: t\n{HEADER},blank\n#1,2,3,\n\nNone,NA,3.5,\n"
    )
    df = read_csv(spark, str(tmp_path / "table.csv"))
    assert df.dtypes == [
        ("A, b: {x}", "string"),
        ("c.d", "int"),
        ("e", "double"),
        ("blank", "string"),
    ]
    assert rows(df) == [("#1", 2, 3.0, None), ("None", None, 3.5, None)]


def test_malformed_mapping_line_raises_integrity_error(spark, tmp_path):
    (tmp_path / "price_index.csv").write_text("deflator,year\n91.988,2005\nn/a,2006\n")
    with pytest.raises(IntegrityError, match="n/a,2006"):
        read_mappings(spark, str(tmp_path))
