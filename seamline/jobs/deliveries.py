"""Jobs that ingest the CSV files delivered by each region."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from seamline.jobs.run import Run
from seamline.scratch import stage
from seamline.sources.deliveries import CsvFileSet
from seamline.sources.layouts import LAYOUTS, Layout
from seamline.sources.listing import inventory
from seamline.sources.profiles import file_catalog
from seamline.sources.records import (
    file_outcomes,
    parse_files,
    quarantine,
    select_valid_records,
)

ALL_LAYOUTS = list(LAYOUTS.values())


def load_all(run: Run, layout: Layout) -> DataFrame:
    """Parse every file of one kind into typed rows, and quarantine invalid files and records."""
    return _load_records(run, _discover_deliveries(run, [layout]), [layout])[0]


def load_latest_records(run: Run, *layouts: Layout) -> list[DataFrame]:
    """Load each region's latest file into one typed DataFrame per layout, and quarantine invalid files and records."""
    return _load_records(
        run, _discover_deliveries(run, layouts, only_latest=True), layouts
    )


def load_deliveries(run: Run) -> DataFrame:
    """Write the records of all files as one table per kind, along with the quarantine table and a file catalog."""
    deliveries = _discover_deliveries(run, ALL_LAYOUTS)
    for kind, valid_records in zip(
        LAYOUTS, _load_records(run, deliveries, ALL_LAYOUTS)
    ):
        run.write(kind, valid_records)
    return run.write("catalog", file_catalog(deliveries))


def take_in_deliveries(run: Run) -> DataFrame:
    """Ingest each region's latest files from a landing folder into one table per kind, and report every file's status.

    A file's ``status`` is the one assigned by ``inventory``, a file-level rejection reason, or ``loaded``. An
    unreadable file loads no records, and there is no fallback to an earlier file. Anything that is neither loaded
    nor superseded is quarantined.
    """
    if not run.deliveries_folder:
        raise FileNotFoundError("the intake needs a folder of deliveries")
    file_inventory = inventory(
        run.spark,
        run.deliveries_folder,
        list(LAYOUTS),
        only_latest=True,
        with_other_kinds=True,
    )
    parsed = _parse_deliveries(
        run,
        _apply_multiline_option(run, CsvFileSet.from_inventory(file_inventory)),
        ALL_LAYOUTS,
    )
    for layout in ALL_LAYOUTS:
        run.start(partial(run.write, layout.kind, select_valid_records(parsed, layout)))
    ingestion_report = file_inventory.join(
        file_outcomes(parsed, ALL_LAYOUTS), "file_id", "left"
    ).selectExpr(
        "file_id",
        "region",
        "kind",
        "compressed",
        "coalesce(status, file_reason, 'loaded') AS status",
        *(
            f"nvl({metric}, 0) AS {metric}"
            for metric in ("n_accepted", "n_rejected", "abs_sum")
        ),
        "name",
    )
    return run.write("intake", ingestion_report).drop("name")


def validate_deliveries(run: Run) -> DataFrame:
    """Validate files of all kinds, and quarantine each invalid file and record with its rejection reason."""
    deliveries = _discover_deliveries(run, ALL_LAYOUTS)
    return run.write(
        "quarantine", quarantine(parse_files(deliveries, ALL_LAYOUTS), deliveries)
    )


def _discover_deliveries(
    run: Run, layouts: Sequence[Layout], only_latest: bool = False
) -> CsvFileSet:
    """Find the input files. Raise if the folder has none in the expected layout, to avoid publishing empty tables."""
    if not run.deliveries_folder:
        run.tables.check("csv_files")
        deliveries = CsvFileSet.from_table(run.tables["csv_files"])
        return _apply_multiline_option(
            run, deliveries.latest() if only_latest else deliveries
        )
    kinds = [layout.kind for layout in layouts]
    deliveries = CsvFileSet.from_folder(
        run.spark, run.deliveries_folder, kinds, only_latest
    )
    if deliveries.files.isEmpty():
        raise FileNotFoundError(
            f"{run.deliveries_folder} holds no readable <{'|'.join(kinds)}>/<region>/<file>"
        )
    return _apply_multiline_option(run, deliveries)


def _apply_multiline_option(run: Run, deliveries: CsvFileSet) -> CsvFileSet:
    return (
        deliveries.with_quoted_line_breaks() if run.quoted_line_breaks else deliveries
    )


def _load_records(
    run: Run, deliveries: CsvFileSet, layouts: Sequence[Layout]
) -> list[DataFrame]:
    parsed = _parse_deliveries(run, deliveries, layouts)
    return [select_valid_records(parsed, layout) for layout in layouts]


def _parse_deliveries(
    run: Run, deliveries: CsvFileSet, layouts: Sequence[Layout]
) -> DataFrame:
    parsed = stage(parse_files(deliveries, layouts))
    run.reject(quarantine=quarantine(parsed, deliveries))
    return parsed
