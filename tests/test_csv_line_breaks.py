"""Test multiline CSV records. All files, including those with unbalanced quotes, are synthetic."""

import csv
import io
import random
from functools import partial

import pytest

from seamline import IntegrityError, Tables, execute
from seamline.jobs.deliveries import load_all, take_in_deliveries
from seamline.sinks.csv import CsvFormat, write_csv
from seamline.sources.csv import read_csv
from seamline.sources.deliveries import CsvFileSet
from seamline.sources.layouts import CONTROLS
from seamline.sources.profiles import file_catalog
from seamline.sources.records import (
    parse_files,
    select_valid_records,
    select_rejected_records,
)
from tests.comparison import get_physical_plan, capture_write_plans, rows
from tests.inputs import as_csv, make_control_row, make_df
from tests.test_csv_folders import PYTHON_IN_PLAN, write_input_files
from tests.test_csv_reading import HEADER, SAMPLE_LAYOUT

PREAMBLE = '# Title: 17" wheels\n\n'


def generate_multiline_csv(seed: int) -> str:
    rng, buffer = random.Random(seed), io.StringIO()
    tokens = ["a", "é", ",", '"', "#", "\n", "\n", "\n\n\n\n\n\n\n"]
    names = (
        "x" + "".join(rng.choices(tokens, k=rng.choice([0, 0, 1, 3, 9])))
        for _ in range(120)
    )
    csv.writer(buffer, lineterminator="\n").writerows(
        (name, year, 1) for year, name in enumerate(names)
    )
    return f"{PREAMBLE}{HEADER}\n{buffer.getvalue()}"


def parse_with_python_csv(content: str):
    """Yield the starting line number and name field of each record."""
    reader = csv.reader(io.StringIO(content.removeprefix(PREAMBLE)))
    n_skipped = PREAMBLE.count("\n")
    next(reader)
    n_read = reader.line_num
    for name, *_ in reader:
        yield n_skipped + n_read + 1, name
        n_read = reader.line_num


def make_file_set(spark, *contents: str, lines_per_piece: int) -> CsvFileSet:
    contents_df = make_df(
        spark, "file_id long, content string", list(enumerate(contents))
    )
    files_df = contents_df.selectExpr(
        "*", "string(file_id) AS region", "'sample' AS kind", "now() AS received_at"
    )
    return CsvFileSet.from_table(files_df, lines_per_piece)


@pytest.mark.parametrize(
    ("route", "lines_per_piece"), [("table", 1), ("table", 2000), ("folder", 5)]
)
def test_records_match_python_csv_reader_regardless_of_split_boundaries(
    spark, configure, tmp_path, monkeypatch, route, lines_per_piece
):
    plans = capture_write_plans(monkeypatch)
    contents = [generate_multiline_csv(0), generate_multiline_csv(1)]
    if route == "table":
        file_set = make_file_set(spark, *contents, lines_per_piece=lines_per_piece)
    else:
        write_input_files(
            tmp_path,
            {
                "sample/0/f.csv": contents[0],
                "sample/1/f.csv.gz": contents[1].replace("\n", "\r\n"),
            },
        )
        configure("spark.sql.files.maxPartitionBytes", 300)
        file_set = CsvFileSet.from_folder(
            spark, str(tmp_path), lines_per_piece=lines_per_piece
        )
        configure("spark.sql.files.maxPartitionBytes", "128m")
    multiline_file_set = file_set.with_quoted_line_breaks()
    valid_df = select_valid_records(
        parse_files(multiline_file_set, [SAMPLE_LAYOUT]), SAMPLE_LAYOUT
    ).select("region", "line_no", "name")

    assert rows(valid_df) == [
        (str(n), *record)
        for n, text in enumerate(contents)
        for record in parse_with_python_csv(text)
    ]
    assert (
        rows(file_catalog(multiline_file_set).select("title", "n_records"))
        == [('17" wheels', 120)] * 2
    )
    assert not any(
        PYTHON_IN_PLAN.search(plan) or "SinglePartition" in plan
        for plan in [*plans, get_physical_plan(valid_df)]
    )


def test_quote_not_closed_within_max_lines_rejects_only_its_own_line(spark):
    at_limit = f'{HEADER}\n"a\nb\nc",1,1\n'
    over_limit = f'{HEADER}\n"a,1,1\nb,1,1\nc,1,1\nd",1,1\n"e\nf",1,1'
    file_set = make_file_set(
        spark,
        at_limit,
        over_limit,
        f'{HEADER}\n"a,1,1\nb,1,1',
        "",
        HEADER,
        lines_per_piece=2,
    )
    parsed_df = parse_files(
        file_set.with_quoted_line_breaks(max_lines=3), [SAMPLE_LAYOUT]
    )
    accepted = [
        (0, 2, "a\nb\nc"),
        (1, 3, "b"),
        (1, 4, "c"),
        (1, 6, "e\nf"),
        (2, 3, "b"),
    ]
    assert (
        rows(
            select_valid_records(parsed_df, SAMPLE_LAYOUT).select(
                "file_id", "line_no", "name"
            )
        )
        == accepted
    )
    rejected = [
        (1, 2, "bad_quoting"),
        (1, 5, "bad_quoting"),
        (2, 2, "bad_quoting"),
        (3, 0, "no_header"),
    ]
    assert (
        rows(select_rejected_records(parsed_df).select("file_id", "line_no", "reason"))
        == rejected
    )


def test_multiline_csv_round_trip_preserves_values_and_types(spark, tmp_path):
    notes = [
        "plain",
        'two\n"lines"',
        "\n",
        "ends so\n",
        "a\n\n# Title: no preamble\nn,note,share",
        None,
    ]
    df = make_df(
        spark,
        "n int, note string, share double",
        [(n, note, n / 4) for n, note in enumerate(notes * 3)],
    )
    write_csv(
        df.repartition(3),
        str(tmp_path / "notes"),
        CsvFormat(df.schema, metadata={"Title": "Notes"}),
    )
    result_df = read_csv(spark, str(tmp_path / "notes"))
    assert result_df.dtypes == df.dtypes and rows(result_df) == rows(df)


def test_read_csv_rejects_quote_in_unquoted_field(spark, tmp_path):
    write_input_files(tmp_path, {"f.csv": f'{HEADER}\n17" wheel,1,1\n19" wheel,2,2\n'})
    with pytest.raises(IntegrityError, match="bad_quoting"):
        read_csv(spark, str(tmp_path / "f.csv"), SAMPLE_LAYOUT.fields)


def test_jobs_parse_multiline_records_only_when_enabled(spark, tmp_path):
    input_dir = write_input_files(
        tmp_path / "in",
        {
            "controls/A/f.csv": as_csv(
                CONTROLS, [make_control_row(1, scenario="Slow\nstart")]
            )
        },
    )
    run_job = partial(
        execute,
        tables=Tables(spark, input_dir),
        output=str(tmp_path / "out"),
        deliveries_folder=input_dir,
    )
    load = partial(load_all, layout=CONTROLS)
    assert rows(run_job(load)) == []
    assert rows(run_job(load, quoted_line_breaks=True).select("scenario")) == [
        ("Slow\nstart",)
    ]
    assert rows(
        run_job(take_in_deliveries, quoted_line_breaks=True).select(
            "n_accepted", "n_rejected"
        )
    ) == [(1, 0)]
