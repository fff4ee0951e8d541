"""Test CSV ingestion from directories. All files, including the corrupt ones, are synthetic."""

import bz2
import gzip
import os
import random
import re
import zlib
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest

from seamline import IntegrityError, Tables, current_edition, execute
from seamline.folders import Folder
from seamline.jobs import deliveries as delivery_jobs
from seamline.jobs.deliveries import load_all, take_in_deliveries
from seamline.sources.csv import read_csv, read_mappings
from seamline.sources.deliveries import CsvFileSet
from seamline.sources.layouts import (
    CONTROLS,
    LAYOUTS,
    OUTLOOK,
    SIMULATION,
    Field,
    Layout,
)
from seamline.sources.profiles import file_catalog
from seamline.sources.records import parse_files, select_valid_records
from seamline.sources.tables import FILE_METADATA_SCHEMA
from tests.comparison import (
    assert_same_table,
    get_physical_plan,
    capture_write_plans,
    rows,
)
from tests.inputs import JANUARY, as_csv, make_control_row, make_outlook_row, run
from tests.test_csv_reading import HEADER, SAMPLE_LAYOUT

PYTHON_IN_PLAN = re.compile("Python|Arrow|Pandas")


def write_input_files(base_dir: Path, files: dict[str, str | bytes]) -> str:
    """Write files with increasing modification times, compressing text content based on the file extension."""
    for mtime, (name, content) in enumerate(files.items(), start=1):
        if isinstance(content, str):
            content = {".gz": gzip.compress, ".bz2": bz2.compress}.get(
                Path(name).suffix, bytes
            )(content.encode())
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(content)
        os.utime(base_dir / name, (mtime, mtime))
    return str(base_dir)


def zstd_compress(content: bytes) -> bytes:
    return pa.compress(content, "zstd", asbytes=True)


def make_self_labelled_files(*names: str) -> dict[str, str]:
    return {name: f'{HEADER}\n"{name}",1,1\n' for name in names}


@pytest.mark.parametrize(
    ("suffixes", "through_mount"),
    [([".csv"], False), ([".csv.gz", ".csv.gz", ".csv"], True)],
)
def test_directory_source_with_small_splits_matches_table_source(
    spark, configure, awkward_folder, tmp_path, mounted, suffixes, through_mount
):
    files_df = Tables(spark, awkward_folder)["csv_files"].where("region != ''")
    received_at_expr = (
        "timestamp_seconds(row_number() OVER (ORDER BY file_id)) AS received_at"
    )
    files_df = files_df.selectExpr(
        "file_id", "region", "kind", "content", received_at_expr
    )
    files = {
        f"{kind}/{region}/100% a+b {file_id}{suffixes[file_id % len(suffixes)]}": content
        for file_id, region, kind, content, _ in files_df.sort("file_id").collect()
    }
    write_input_files(tmp_path, files)
    configure("spark.sql.files.maxPartitionBytes", 20_000)
    dir_source = CsvFileSet.from_folder(
        spark, mounted if through_mount else str(tmp_path), lines_per_piece=4
    )
    configure("spark.sql.files.maxPartitionBytes", "128m")

    for transform in (
        lambda file_set: parse_files(file_set, list(LAYOUTS.values())),
        file_catalog,
    ):
        sources = dir_source, CsvFileSet.from_table(files_df)
        results = [
            transform(source).join(
                source.files.select("file_id", "received_at"), "file_id"
            )
            for source in sources
        ]
        assert_same_table(
            *(
                result.drop("file_id").selectExpr("to_json(struct(*)) AS row")
                for result in results
            )
        )


def test_preamble_spanning_splits_preserves_line_numbers(spark, configure, tmp_path):
    preamble = [f"# remark {n}" if n % 7 else "" for n in range(500)]
    preamble[300], preamble[400] = "# Title: the first", "# Title: the second"
    lines = [
        *preamble,
        HEADER,
        "# Units: a record,1,1",
        *(f"line {n},{n},1" for n in range(503, 900)),
    ]
    write_input_files(
        tmp_path,
        {"sample/A/f.csv": "\r\n".join(lines), "sample/B/f.csv.bz2": "\n".join(lines)},
    )
    configure("spark.sql.files.maxPartitionBytes", 700)
    file_set = CsvFileSet.from_folder(spark, str(tmp_path), lines_per_piece=16)
    configure("spark.sql.files.maxPartitionBytes", "128m")

    valid_df = select_valid_records(
        parse_files(file_set, [SAMPLE_LAYOUT]), SAMPLE_LAYOUT
    ).select("region", "line_no", "year")
    assert rows(valid_df) == [
        (region, n, 1 if n == 502 else n) for region in "AB" for n in range(502, 900)
    ]
    catalog_df = file_catalog(file_set).select(
        "title", "units", "n_preamble", "n_records"
    )
    assert rows(catalog_df) == [("the first", None, 428, 398)] * 2


def test_reads_wide_gzipped_csv_without_python_udfs(spark, tmp_path, monkeypatch):
    plans = capture_write_plans(monkeypatch)
    fields = [
        *SIMULATION.fields,
        *(Field("region", "c", f"Spare, no. {n}: {{unit}}") for n in range(300)),
    ]
    wide_layout = Layout("simulation", random.Random(0).sample(fields, len(fields)))
    runs = [run(n, year=2000 + n, msrp=n / 4) for n in range(500)]
    input_dir = write_input_files(
        tmp_path, {"simulation/North/export.csv.gz": as_csv(wide_layout, runs)}
    )
    valid_df = select_valid_records(
        parse_files(CsvFileSet.from_folder(spark, input_dir), [SIMULATION]), SIMULATION
    )
    assert rows(valid_df.select("line_no", "year", "msrp")) == [
        (n + 2, 2000 + n, n / 4) for n in range(500)
    ]
    assert any("FileScan text" in plan for plan in plans)
    assert not any(map(PYTHON_IN_PLAN.search, [*plans, get_physical_plan(valid_df)]))


def test_empty_file_supersedes_earlier_file(spark, tmp_path):
    write_input_files(
        tmp_path / "sample" / "Øst, Upper",
        {"first.csv": f"{HEADER}\na,1,1\n", "second try.csv": ""},
    )
    parsed_df = parse_files(
        CsvFileSet.from_folder(spark, str(tmp_path)).latest(), [SAMPLE_LAYOUT]
    )
    assert rows(parsed_df.select("region", "reason")) == [("Øst, Upper", "no_header")]


def test_every_file_is_read_or_quarantined(spark, tmp_path):
    region_paths = {
        "A": "A/f.csv",
        "B": "B/2025/f.csv",
        "C:": "C:/[f]{*,?}\\.gz",
        "E/+": "region=E%2F+/f",
        "_C": "_C/f.csv",
    }
    invalid_files = {"f.csv": "misplaced", "sample/f.csv": "misplaced"}
    invalid_files |= {
        f"sample/D/{name}": "unusable_name"
        for name in (".f", "_f.csv", "f.csv._COPYING_", "12:00.csv")
    }
    markers = ["_SUCCESS", "sample/A/_SUCCESS", "sample/A/.f.csv.crc"]
    files = make_self_labelled_files(
        *(f"sample/{name}" for name in region_paths.values()), *invalid_files, *markers
    )
    input_dir = write_input_files(tmp_path / "in", files)
    output_dir = str(tmp_path / "output")
    load = partial(
        execute,
        partial(load_all, layout=SAMPLE_LAYOUT),
        Tables(spark, input_dir),
        output_dir,
        deliveries_folder=input_dir,
    )

    with pytest.raises(IntegrityError, match="misplaced.*f.csv"):
        load(strict=True)
    assert rows(load().select("region", "name")) == [
        (region, f"sample/{name}") for region, name in region_paths.items()
    ]
    quarantine_df = current_edition(spark, output_dir).read("quarantine")
    assert rows(quarantine_df.select("line_text", "reason")) == sorted(
        invalid_files.items()
    )


@pytest.mark.parametrize(
    ("suffix", "compress"),
    [
        ("bz2", bz2.compress),
        ("deflate", zlib.compress),
        ("gzip", gzip.compress),
        ("zst", zstd_compress),
    ],
)
def test_reads_other_codecs_and_detects_truncation(spark, tmp_path, suffix, compress):
    compressed = compress(
        "\n".join(
            [HEADER, *(f"a,{n},{random.Random(n).random()}" for n in range(3000))]
        ).encode()
    )
    write_input_files(
        tmp_path,
        {
            f"sample/A/f.csv.{suffix}": compressed,
            f"sample/B/f.csv.{suffix}": compressed[: len(compressed) // 2],
        },
    )
    file_set = CsvFileSet.from_folder(spark, str(tmp_path))
    assert rows(file_catalog(file_set).select("region", "n_records")) == [("A", 3000)]
    assert rows(file_set.unread.select("name", "status")) == [
        (f"sample/B/f.csv.{suffix}", "unreadable")
    ]


def test_ingestion_audits_every_file_and_retry_replaces_failed_run(
    spark, tmp_path, mounted, monkeypatch
):
    outlook_csv = as_csv(
        OUTLOOK,
        [
            make_outlook_row(value=-2.5),
            make_outlook_row(value="Inf"),
            make_outlook_row(value=4),
            make_outlook_row(year="soon"),
        ],
    )
    large_gzip = gzip.compress(
        as_csv(OUTLOOK, [make_outlook_row(value=n) for n in range(20_000)]).encode()
    )
    files = {
        "outlook/A/1.csv.gz": b"superseded, so never found to be damaged",
        "outlook/A/2.csv.gz": outlook_csv,
        "outlook/B/1.csv": outlook_csv,
        "outlook/B/2.csv.gz": large_gzip[: len(large_gzip) // 2],
        "controls/A/1.csv": as_csv(CONTROLS, []),
        "controls/B/1.csv.gz": "",
        "minutes/A/1.csv": outlook_csv,
        "stray.csv": outlook_csv,
        "uploads/7.csv": as_csv(
            CONTROLS, [make_control_row(1, adj_factor=0.5)]
        ).encode()
        + b"caf\xe9,,,,,,,\n",
    }
    write_input_files(tmp_path / "in", files)
    file_metadata = [
        ("uploads/7.csv", 7, "", "controls", JANUARY),
        ("uploads/8.csv", 8, "", "controls", JANUARY),
    ]
    spark.createDataFrame(file_metadata, FILE_METADATA_SCHEMA).write.parquet(
        f"{mounted}/in/receipts.parquet"
    )
    landing_dir = f"{mounted}/in"
    ingest = partial(
        execute,
        take_in_deliveries,
        Tables(spark, ""),
        f"{mounted}/out",
        deliveries_folder=landing_dir,
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(delivery_jobs, "file_outcomes", lambda *_: 1 / 0)
        ingest()
    assert ingest().count() == len(files) + 1
    edition = current_edition(spark, f"{mounted}/out")
    audit_df = edition.read("intake")
    assert rows(
        audit_df.select(
            "name", "compressed", "status", "n_accepted", "n_rejected", "abs_sum"
        )
    ) == [
        ("controls/A/1.csv", False, "loaded", 0, 0, 0),
        ("controls/B/1.csv.gz", True, "no_header", 0, 0, 0),
        ("minutes/A/1.csv", False, "unknown_kind", 0, 0, 0),
        ("outlook/A/1.csv.gz", True, "superseded", 0, 0, 0),
        ("outlook/A/2.csv.gz", True, "loaded", 3, 1, 6.5),
        ("outlook/B/1.csv", False, "superseded", 0, 0, 0),
        ("outlook/B/2.csv.gz", True, "unreadable", 0, 0, 0),
        ("stray.csv", False, "misplaced", 0, 0, 0),
        ("uploads/7.csv", False, "loaded", 2, 0, 0.5),
        ("uploads/8.csv", False, "missing", 0, 0, 0),
    ]
    assert rows(edition.read("outlook").select("region", "line_no")) == [
        ("A", 2),
        ("A", 3),
        ("A", 4),
    ]
    controls_df = edition.read("controls").select("file_id", "region", "scenario")
    assert rows(controls_df) == [(7, "", "Steady"), (7, "", "caf�")]
    reasons = "bad_number misplaced missing no_header unknown_kind unreadable".split()
    assert sorted(row.reason for row in edition.read("quarantine").collect()) == reasons


def test_reads_gzipped_mapping_and_rejects_truncated_file(spark, tmp_path, mounted):
    content = "year,deflator\n2005,91.988\n"
    write_input_files(
        tmp_path,
        {
            "price_index.csv.gz": content,
            "cut.csv.gz": gzip.compress(content.encode())[:-9],
        },
    )
    assert rows(read_mappings(spark, mounted)["price_index"]) == [(2005, 91.988)]
    with pytest.raises(IntegrityError, match="unreadable"):
        read_csv(spark, f"{mounted}/cut.csv.gz", SAMPLE_LAYOUT.fields)
