"""Streaming jobs give the batch result whatever the order of arrival, the batches and the restarts."""

import random
import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from seamline import (
    Feed,
    IntegrityError,
    KeyedTable,
    SchemaError,
    Tables,
    current_edition,
    read_release,
)
from seamline.folders import Folder
from seamline.plans.basis import ROLLOVER, STANDARD
from seamline.queries import feeds_sql, files_sql, harmonization_sql
from seamline.scratch import get_scratch_folder
from seamline.session import DEFAULTS
from seamline.streaming import outlook, release, revisions, runs
from tests.comparison import assert_same_table, capture_write_plans, rows, run_sql
from tests.inputs import (
    awkward_tables,
    make_valid_tables,
    make_outlook_row,
    run,
    write_tables,
)

JOBS = [
    (runs.ingest_runs, ["sim_runs"], feeds_sql.STREAM_RUN_INGEST),
    (runs.track_simulation_means, ["sim_runs"], feeds_sql.STREAM_SIMULATION_MEANS),
    (runs.monitor_deliveries, ["sim_runs"], feeds_sql.STREAM_DELIVERY_MONITOR),
    (outlook.track_outlook_factors, ["outlook"], feeds_sql.STREAM_OUTLOOK_FACTORS),
    (
        outlook.track_anchor_readiness,
        ["sim_runs", "outlook"],
        feeds_sql.STREAM_ANCHOR_READINESS,
    ),
    (outlook.ingest_outlook_files, ["csv_files"], feeds_sql.STREAM_CSV_INGEST),
    (
        revisions.apply_revisions,
        ["assumption_revisions"],
        feeds_sql.STREAM_ASSUMPTION_UPSERTS,
    ),
    (release.track_release, ["sim_runs", "outlook"], feeds_sql.STREAM_RELEASE),
]


@pytest.mark.parametrize(
    ("job", "streamed", "sql"), JOBS, ids=[job.__name__ for job, _, _ in JOBS]
)
def test_shuffled_batches_with_a_restart_and_a_replay(
    spark, configure, tmp_path, monkeypatch, job, streamed, sql
):
    for key, value in {**DEFAULTS, "spark.sql.shuffle.partitions": 2}.items():
        configure(key, value)
    tables = awkward_tables()
    folder = write_tables(
        tmp_path / "input",
        {name: rows for name, rows in tables.items() if name not in streamed},
    )
    shuffled = {
        name: random.Random(9).sample(tables[name], len(tables[name]))
        for name in streamed
    }
    basis = ROLLOVER if job is release.track_release else STANDARD
    feed = Feed(
        Tables(spark, folder),
        str(tmp_path / "output"),
        files_per_batch=1,
        max_updates=1,
        basis=basis,
    )

    def deliver(part: int) -> None:
        write_tables(
            tmp_path / "input", {name: rows[part::3] for name, rows in shuffled.items()}
        )

    def assert_up_to_date() -> None:
        expected = run_sql(sql, folder)
        assert_same_table(job(feed).select(*expected.column_names), expected)

    deliver(0)
    assert_up_to_date()

    # Stop just after a table has been published and before the checkpoint knows of it.
    write_note = Folder.write_note

    def seal_and_stop(*arguments):
        write_note(*arguments)
        raise InterruptedError

    deliver(1)
    deliver(2)
    if job is runs.ingest_runs:
        # Spark's own sink publishes here, so the same stop is a checkpoint that lacks its last commit.
        job(feed)
        for name in ("2", ".2.crc"):
            (tmp_path / "output" / "checkpoint" / "commits" / name).unlink()
    else:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(Folder, "write_note", seal_and_stop)
            job(feed)
    assert_up_to_date()


@pytest.mark.parametrize(
    ("job", "streamed"),
    [
        (outlook.track_outlook_factors, "outlook"),
        (revisions.apply_revisions, "assumption_revisions"),
    ],
)
def test_no_batch_reads_what_earlier_ones_stored(
    spark, configure, tmp_path, monkeypatch, job, streamed
):
    configure("spark.sql.maxMetadataStringLength", 2000)
    tables = awkward_tables()
    folder = write_tables(
        tmp_path / "input", tables | {streamed: tables[streamed][::3]}
    )
    for part in (1, 2):
        write_tables(tmp_path / "input", {streamed: tables[streamed][part::3]})
    plans = capture_write_plans(monkeypatch)
    job(
        Feed(
            Tables(spark, folder),
            str(tmp_path / "output"),
            files_per_batch=1,
            state_partitions=3,
        )
    )

    assert len(plans) >= 3
    assert all(
        folder in scan for plan in plans for scan in re.findall("FileScan.*", plan)
    )
    assert {
        path.name for path in (tmp_path / "output/checkpoint/state/0").glob("[0-9]*")
    } == {"0", "1", "2"}
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_a_feed_that_lacks_a_column_is_refused(spark, sample_folder, tmp_path):
    Tables(spark, sample_folder)["sim_runs"].drop("msrp").write.parquet(
        str(tmp_path / "sim_runs.parquet")
    )
    with pytest.raises(SchemaError, match="sim_runs.msrp is missing"):
        runs.ingest_runs(Feed(Tables(spark, str(tmp_path)), str(tmp_path / "output")))
    assert not (tmp_path / "output").exists()


def test_a_later_file_that_lacks_a_column_stops_the_feed_until_it_is_replaced(
    spark, tmp_path
):
    folder = write_tables(tmp_path / "input", {"sim_runs": [run(1, msrp=None)]})
    feed = Feed(Tables(spark, folder), str(tmp_path / "output"), state_partitions=1)
    runs.ingest_runs(feed)

    sound = pq.read_table(
        f"{write_tables(tmp_path / 'sound', {'sim_runs': [run(2, msrp=5.0)]})}/sim_runs.parquet"
    )
    late = f"{folder}/sim_runs.parquet/update.parquet"
    for lacking in ("msrp", "year", "run_id", "powertrain", "run_at"):
        pq.write_table(sound.drop_columns(lacking), late)
        with pytest.raises(
            StreamingQueryException,
            match=f"sim_runs.{lacking} is missing in .*update.parquet",
        ):
            runs.ingest_runs(feed)
    pq.write_table(sound, late)
    assert sorted(runs.ingest_runs(feed).select("run_id", "msrp").collect()) == [
        (1, None),
        (2, 5.0),
    ]


@pytest.mark.parametrize("job", [runs.ingest_runs, runs.monitor_deliveries])
def test_a_feed_that_has_no_file_yet(spark, tmp_path, job):
    (tmp_path / "sim_runs.parquet").mkdir()
    assert job(Feed(Tables(spark, str(tmp_path)), str(tmp_path / "output"))).isEmpty()


def test_whole_runs_go_to_two_separate_places(spark, tmp_path):
    folder = write_tables(
        tmp_path / "input",
        {
            "sim_runs": [
                run(1, notes="kept"),
                run(1, notes="kept"),
                run(2, progress=None),
            ]
        },
    )
    runs.ingest_runs(Feed(Tables(spark, folder), str(tmp_path / "output")))
    for destination, expected in {
        "stored": [(1, "kept")],
        "quarantined": [(2, None)],
    }.items():
        [place] = (tmp_path / "output").glob(f"runs/destination={destination}")
        assert (
            spark.read.parquet(str(place)).select("run_id", "notes").collect()
            == expected
        )


def test_superseded_files_are_quarantined_too(spark, awkward_folder, tmp_path):
    outlook.ingest_outlook_files(Feed(Tables(spark, awkward_folder), str(tmp_path)))
    expected = run_sql(
        f"FROM ({files_sql.CSV_REJECTS}) WHERE kind = 'outlook'", awkward_folder
    )
    assert_same_table(
        KeyedTable.open(spark, str(tmp_path / "quarantine")).read(), expected
    )


def test_a_late_null_takes_a_series_out_of_every_table_of_a_release_at_once(
    spark, tmp_path, monkeypatch
):
    index = [
        {"year": year, "deflator": level}
        for year, level in {2020: 100.0, 2022: 110.0, 2023: 125.0}.items()
    ]
    folder = write_tables(
        tmp_path / "input", make_valid_tables() | {"price_index": index}
    )
    output = str(tmp_path / "output")
    feed = Feed(Tables(spark, folder), output, state_partitions=1, basis=ROLLOVER)

    def priced() -> dict[str, bool]:
        is_price = "variable = 'Capital costs (purchase)'"
        tables = {
            name: table.where(is_price)
            for name, table in read_release(spark, output).items()
        }
        files = Path(
            current_edition(spark, f"{output}/release").path("assumptions")
        ).glob("*.csv")
        return {
            "files": any("2020$/veh" in path.read_text() for path in files),
            "assumptions": not tables["assumptions"].where("row_id IS NULL").isEmpty(),
            "trend": not tables["baseline_trend_report"].isEmpty(),
            "comparison": not tables["source_comparison_report"]
            .where("year = 2025")
            .isEmpty(),
            "accepted": rows(tables["integrity_violations"].select("rule_name"))
            != [("no_anchor",)],
        }

    staged = get_scratch_folder(spark).names()
    release.track_release(feed)
    write_tables(
        tmp_path / "input", {"outlook": [make_outlook_row(year=2025, value=None)]}
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(release, "write_csv", lambda *_: 1 / 0)
        release.track_release(feed)
    assert all(priced().values())

    with pytest.raises(IntegrityError, match="another anchor"):
        release.track_release(replace(feed, basis=replace(ROLLOVER, anchor=2023)))
    release.track_release(feed)
    assert not any(priced().values())
    expected = run_sql(harmonization_sql.ASSUMPTIONS_ROLLOVER, folder)
    assert_same_table(read_release(spark, output)["assumptions"], expected)
    assert get_scratch_folder(spark).names() == staged


def test_before_any_source_row_a_release_has_the_old_assumptions(spark, tmp_path):
    static = {
        name: table
        for name, table in make_valid_tables().items()
        if name not in ("sim_runs", "outlook")
    }
    folder = write_tables(tmp_path, static)
    output = str(tmp_path / "output")
    for name in ("sim_runs", "outlook"):
        (tmp_path / f"{name}.parquet").mkdir()
    assert release.track_release(Feed(Tables(spark, folder), output)).isEmpty()
    assert rows(read_release(spark, output)["assumptions"].select("row_id")) == [
        (1,),
        (2,),
    ]
