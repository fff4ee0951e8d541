"""Execution context shared by all batch jobs: inputs, outputs and validation settings."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from seamline.operators.integrity import require_no_violations
from seamline.parallel import ActionSubmitter, background
from seamline.plans.baseline import BASE, ScenarioPair
from seamline.plans.basis import STANDARD, Basis
from seamline.plans.study import Study
from seamline.sinks.csv import CsvFormat, write_csv
from seamline.sinks.editions import OutputVersion, new_edition
from seamline.sources.tables import Tables

# Default timestamp of the earlier of two loads or releases.
CUT_OFF = datetime(2025, 6, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Run:
    """Context for one execution of a job.

    ``strict`` fails the run on any rejected row. ``deliveries_folder`` is read instead of the
    ``csv_files`` table. ``csv_parts`` requests that many files per published CSV table, instead
    of one per task. ``start`` runs an action in the background; the run waits for it before committing.
    ``basis`` holds the anchor and the dollar years, and ``cut_off`` is the timestamp of an earlier release.
    ``quoted_line_breaks`` enables multiline CSV records. Without it, an unmatched quote
    affects only its own line.
    """

    tables: Tables
    edition: OutputVersion
    start: ActionSubmitter
    strict: bool = False
    deliveries_folder: str | None = None
    csv_parts: int | None = None
    basis: Basis = STANDARD
    cut_off: datetime = CUT_OFF
    quoted_line_breaks: bool = False

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    def study(
        self, scenario_pair: ScenarioPair = BASE, **overrides: DataFrame
    ) -> Study:
        """Create a ``Study`` that harmonizes the inputs on this run's basis, with optional table overrides."""
        return Study(self.tables.replacing(**overrides), scenario_pair, self.basis)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return it as stored."""
        return self.edition.write(name, df)

    def write_csv(
        self,
        name: str,
        df: DataFrame,
        csv_format: CsvFormat,
        sort_columns: Sequence[Column],
        global_sort: bool = False,
    ) -> None:
        """Write CSV sorted by ``sort_columns`` within each file, and also across files if ``global_sort`` is set."""
        if self.csv_parts:
            df = df.repartitionByRange(self.csv_parts, *sort_columns)
        elif global_sort:
            df = df.repartitionByRange(*sort_columns)
        write_csv(df, self.edition.path(name), csv_format, sort_columns)

    def reject(self, **rejected: DataFrame) -> None:
        """Write rejected rows in the background, one table per name.

        In strict mode, wait for the writes and fail if any rows were rejected.
        """
        futures = {
            name: self.start(partial(self.write, name, df))
            for name, df in rejected.items()
        }
        if self.strict:
            for name, future in futures.items():
                require_no_violations(
                    future.result(),
                    f"nothing was published, because of the rows in {self.edition.path(name)}",
                )


Job = Callable[[Run], DataFrame]


def execute(job: Job, tables: Tables, output: str, **options) -> DataFrame:
    """Run a job, passing ``options`` to ``Run``, and publish its tables as the next version of ``output``."""
    with new_edition(tables.spark, output) as version, background(
        tables.spark
    ) as submit:
        return job(Run(tables, version, submit, **options))
