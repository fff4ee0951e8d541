from pathlib import Path

import pytest

from seamline import cli
from seamline.session import DEFAULTS
from seamline.sources import layouts
from seamline.sources.tables import SCHEMAS
from tests.inputs import as_csv, make_valid_tables, write_tables


@pytest.fixture
def command(spark, configure, capsys, tmp_path):
    """Provide a function that runs the CLI in the test Spark session and returns its exit code and output."""
    for key, value in DEFAULTS.items():
        configure(key, value)

    def run_cli(*args: str) -> tuple[int, str]:
        exit_code = cli.main([*args, "--output", str(tmp_path / "output")])
        captured = capsys.readouterr()
        return exit_code, (captured.out + captured.err).strip()

    return run_cli


@pytest.mark.parametrize("name", ["run", "query", "stream", "refresh"])
def test_every_command_has_help(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert "--input" in capsys.readouterr().out


def test_builds_controls_and_assumptions_from_csv_inputs_only(command, tmp_path):
    tables = make_valid_tables()
    sources = {
        "simulation": "sim_runs",
        "outlook": "outlook",
        "assumptions": "assumptions",
        "controls": "scenario_controls",
    }
    files = {
        f"deliveries/{kind}/North/{kind}.csv": as_csv(
            layouts.LAYOUTS[kind], tables[name]
        )
        for kind, name in sources.items()
    }
    for name in ("powertrain_map", "passenger_map", "size_class_map"):
        layout = layouts.Layout(
            name, layouts.fields_from_headers("c", *SCHEMAS[name].names)
        )
        files[f"mappings/{name}.csv"] = f"# Title: {name}\n" + as_csv(
            layout, tables[name]
        )
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    options = [
        "--input",
        str(tmp_path),
        "--deliveries",
        str(tmp_path / "deliveries"),
        "--mappings",
        str(tmp_path / "mappings"),
    ]

    exit_code, edition_path = command(
        "run", "update-controls-from-files", *options, "--strict", "--csv-parts", "1"
    )
    assert exit_code == 0
    assert (
        Path(edition_path, "scenario_controls", "scenario_controls.csv")
        .read_text()
        .endswith(",coefficient,2025,1,NA\n")
    )

    exit_code, edition_path = command(
        "run", "update-assumptions-from-files", *options, "--strict", "--csv-parts", "1"
    )
    assert exit_code == 0
    assert (
        len(
            Path(edition_path, "assumptions", "assumptions.csv")
            .read_text()
            .splitlines()
        )
        == 8 + 4
    )


def test_validation_failure_reports_error_and_exit_code(command, sample_folder):
    exit_code, message = command(
        "run", "outlook-factors", "--input", sample_folder, "--strict"
    )
    assert exit_code == 1 and "nothing was published" in message


@pytest.mark.parametrize(
    "arguments",
    [
        ["run", "splice", "--input"],
        ["run", "validate-deliveries", "--deliveries"],
        ["run", "name-technologies", "--mappings"],
        ["stream", "monitor-deliveries", "--input"],
        ["query", "pivot_longer", "--input"],
    ],
)
def test_rejects_nonexistent_directory(command, sample_folder, tmp_path, arguments):
    *job_args, option = arguments
    exit_code, message = command(
        *job_args, "--input", sample_folder, option, str(tmp_path / "mistyped")
    )
    assert exit_code == 1 and str(tmp_path / "mistyped") in message


@pytest.mark.parametrize("names", [[], ["outlook.csv"]])
def test_invalid_landing_directory_layout_publishes_nothing(
    command, sample_folder, tmp_path, names
):
    (tmp_path / "flat").mkdir()
    for name in names:
        (tmp_path / "flat" / name).write_text(
            as_csv(layouts.OUTLOOK, make_valid_tables()["outlook"])
        )
    exit_code, message = command(
        "run",
        "load-deliveries",
        "--input",
        sample_folder,
        "--deliveries",
        str(tmp_path / "flat"),
    )
    assert exit_code == 1 and "<region>" in message
    assert not (tmp_path / "output").exists()


def test_results_are_written_to_printed_path(spark, command, sample_folder):
    _, output_path = command("query", "pivot_longer", "--input", sample_folder)
    assert "year" in spark.read.parquet(output_path).columns
    _, edition_path = command("run", "roll-up-classes", "--input", sample_folder)
    assert "n_rows" in spark.read.parquet(f"{edition_path}/coarse_assumptions").columns
    _, edition_path = command("run", "load-deliveries", "--input", sample_folder)
    assert {path.name for path in Path(edition_path).glob("[!._]*")} == {
        *layouts.LAYOUTS,
        "quarantine",
        "catalog",
    }


def test_stream_and_refresh_commands_succeed(command, tmp_path):
    input_dir = write_tables(tmp_path / "input", make_valid_tables())
    assert command("stream", "monitor-deliveries", "--input", input_dir)[0] == 0
    assert command("refresh", "--input", input_dir, "--until", "2025-02-01")[0] == 0
    assert len(list((tmp_path / "output").rglob("_SEALED"))) == 2


def test_run_accepts_year_options_and_current_prints_latest_edition(
    command, sample_folder
):
    assert command("current")[0] == 1
    year_options = ["--anchor", "2030", "--dollar-year", "2015"]
    _, edition_path = command(
        "run", "update-assumptions", "--input", sample_folder, *year_options
    )
    assert command("current") == (0, edition_path)
    published_csv = "".join(
        path.read_text() for path in Path(edition_path, "assumptions").glob("*.csv")
    )
    assert "2015$/veh" in published_csv and "2005$/veh" not in published_csv


def test_query_applies_anchor_option_or_rejects_it_if_unsupported(
    spark, command, tmp_path
):
    options = [
        "--input",
        write_tables(tmp_path / "input", make_valid_tables()),
        "--anchor",
        "2025",
    ]
    assert (
        "ratio_2025"
        in spark.read.parquet(
            command("query", "anchor_sensitivity", *options)[1]
        ).columns
    )
    with pytest.raises(SystemExit, match="takes no anchor"):
        command("query", "pivot_longer", *options)


def test_reads_sources_from_separate_directory(spark, command, tmp_path):
    tables = make_valid_tables()
    sources_dir = write_tables(
        tmp_path / "cleaned",
        {name: tables.pop(name) for name in ("sim_runs", "outlook")},
    )
    _, edition_path = command(
        "run",
        "splice",
        "--input",
        write_tables(tmp_path / "input", tables),
        "--sources",
        sources_dir,
    )
    assert spark.read.parquet(f"{edition_path}/harmonized_baseline").count() == 10
