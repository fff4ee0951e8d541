import csv
import math
from decimal import Decimal

import numpy as np
import pytest

from seamline import SchemaError
from seamline.functions.csv_text import format_record
from seamline.sinks.csv import CsvFormat, read_written_lines, write_csv
from tests.comparison import rows
from tests.inputs import make_df


def format_csv_rows(df) -> list[str]:
    return [row[0] for row in df.select(format_record(df.schema)).collect()]


def test_formats_records_as_csv(spark):
    expected = {
        ("linear", 1.0, 2025): "linear,1,2025",
        (None, None, None): "NA,NA,NA",
        ("", math.nan, -1): ",NA,-1",
        (" #kept ", 1e7, 0): " #kept ,10000000,0",
        ('a, "b"', -math.inf, 0): '"a, ""b""",-Inf,0',
        ("a\rb", 0.95, 0): '"a\rb",0.95,0',
    }
    assert format_csv_rows(
        make_df(spark, "`size.class` string, x double, n int", list(expected))
    ) == list(expected.values())


def test_formats_doubles_as_shortest_round_trip_decimals(spark):
    rng = np.random.default_rng(8)
    numbers = np.concatenate(
        [
            10 ** rng.uniform(-8, 25, 5000) * rng.choice([-1, 1], 5000),
            10 ** rng.uniform(-300, 300, 500),
            2.0 ** np.arange(-1000, 1000),
            [
                2e23,
                1e23,
                1e15,
                1e-3,
                9.99e-4,
                5e-324,
                1.7976931348623157e308,
                12345678.9,
                0.1 + 0.2,
            ],
        ]
    ).tolist()
    expected = [format(Decimal(repr(number)).normalize(), "f") for number in numbers]
    assert (
        format_csv_rows(make_df(spark, "x double", [(number,) for number in numbers]))
        == expected
    )


def test_rejects_unsupported_types(spark):
    with pytest.raises(SchemaError, match="day"):
        format_record(make_df(spark, "day date", []).schema)


def test_every_part_file_has_preamble_header_and_sorted_rows(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxRecordsPerFile", 7)
    df = spark.range(100).repartition(4)
    write_csv(
        df,
        str(tmp_path / "out"),
        CsvFormat(df.schema, {"id": "row, no"}, {"Title": "Numbers"}),
        ["id"],
    )

    files = [path.read_text().splitlines() for path in (tmp_path / "out").glob("*.csv")]
    assert len(files) == 4
    assert all(
        lines[:4]
        == ["# Title: Numbers", "# Column types: i", "# ----------", '"row, no"']
        for lines in files
    )
    assert all(lines[4:] == sorted(lines[4:], key=int) for lines in files)
    assert sorted(int(line) for lines in files for line in lines[4:]) == list(
        range(100)
    )


def test_writes_header_for_empty_dataframe(spark, tmp_path):
    df = make_df(spark, "a string, b double", [])
    write_csv(df, str(tmp_path / "out"), CsvFormat(df.schema))
    assert rows(
        read_written_lines(spark, str(tmp_path / "out"), CsvFormat(df.schema))
    ) == [(1, "a,b")]


def test_empty_partitions_do_not_produce_headerless_files(spark, tmp_path):
    df = spark.range(4, numPartitions=4).where("id = 3")
    write_csv(df, str(tmp_path / "out"), CsvFormat(df.schema))
    assert [path.read_text() for path in (tmp_path / "out").glob("*.csv")] == [
        "id\n3\n"
    ]


def test_round_trip_preserves_line_breaks_and_rows_matching_header(
    spark, configure, tmp_path
):
    records = [
        ("a", "b"),
        ("x\n\na,b\ny", '"\n"'),
        ("crlf\r\n", "\r"),
        ("#", "é"),
        ("a", "b"),
    ] * 20
    df = make_df(spark, "a string, b string", records).repartition(2)
    output_dir = tmp_path / "out"
    write_csv(df, str(output_dir), CsvFormat(df.schema))

    parsed = []
    for path in output_dir.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            parsed += [(record["a"], record["b"]) for record in csv.DictReader(file)]
    assert sorted(parsed) == sorted(records)

    configure("spark.sql.files.maxPartitionBytes", 100)
    expected = [(None, line) for line in sorted(format_csv_rows(df))] + [(1, "a,b")]
    assert (
        rows(read_written_lines(spark, str(output_dir), CsvFormat(df.schema)))
        == expected
    )
