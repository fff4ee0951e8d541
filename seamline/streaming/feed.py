"""Shared configuration and query execution for streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from seamline.errors import IntegrityError
from seamline.folders import Folder
from seamline.plans.basis import STANDARD, Basis
from seamline.plans.study import Study
from seamline.session import ROCKSDB_STATE_SETTINGS, configured
from seamline.sinks.keyed_table import KeyedTable
from seamline.sources.tables import Tables

# With dynamic allocation, a cluster may have very few cores when a stream first starts.
MIN_CLUSTER_PARTITIONS = 200

_BASIS_METADATA_FILE = "_BASIS"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class Feed:
    """A streaming job's inputs and the shared storage location for its output tables and checkpoint.

    A job restarted with the same ``location`` resumes from its checkpoint. It processes all available
    data and returns, unless ``interval`` (such as ``"5 minutes"``) sets a processing-time trigger.

    ``state_partitions`` is fixed when the stream first starts. It defaults to the session's shuffle
    partitions if explicitly set, and otherwise to one per core, with a minimum on clusters. The
    ``basis`` is also fixed at first start for streams whose results depend on it.
    """

    tables: Tables
    location: str
    files_per_batch: int | None = 1000
    interval: str | None = None
    max_updates: int = KeyedTable.max_updates
    state_partitions: int | None = None
    basis: Basis = STANDARD

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    def stream(self, name: str) -> DataFrame:
        return self.tables.stream(name, self.files_per_batch)

    def study(self, *streaming_tables: str) -> Study:
        """Build a ``Study`` on this feed's basis, reading the given tables as streams to reuse the batch plans.

        Raises ``IntegrityError`` if the location was initialized with different years or price levels,
        to avoid mixing incompatible results.
        """
        study = Study(
            self.tables.replacing(
                **{name: self.stream(name) for name in streaming_tables}
            ),
            basis=self.basis,
        )
        folder = Folder(self.spark, self.location)
        if (stored_fingerprint := folder.read_note(_BASIS_METADATA_FILE)) is None:
            stored_fingerprint = (
                STANDARD if (folder / "checkpoint").exists() else study.basis
            ).fingerprint
            folder.write_note(_BASIS_METADATA_FILE, stored_fingerprint)
        if stored_fingerprint != study.basis.fingerprint:
            raise IntegrityError(
                f"{folder} holds figures of another anchor, dollar year or price index; use a new one"
            )
        return study

    def table(self, name: str, schema: StructType, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.location}/{name}", schema, keys, self.max_updates
        )

    def consume(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame], object]
    ) -> None:
        """Call ``process_batch`` with each micro-batch's new or updated rows. A batch may be replayed after a restart."""
        self._run(
            stream_df.writeStream.outputMode("update").foreachBatch(
                lambda batch_df, _: process_batch(batch_df)
            )
        )

    def append(self, name: str, stream_df: DataFrame, folder_by: str) -> DataFrame:
        """Append the stream to a Parquet table and return the table. The file sink's log ensures exactly-once writes."""
        location = f"{self.location}/{name}"
        self._run(
            stream_df.writeStream.format("parquet")
            .option("path", location)
            .partitionBy(folder_by)
        )
        return self.spark.read.schema(stream_df.schema).parquet(location)

    def maintain(
        self, name: str, aggregate_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert a streaming aggregate into a keyed table and return the table."""
        table = self.table(name, aggregate_df.schema, keys)
        self.consume(aggregate_df, table.replace)
        return table.read()

    def _run(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # A query copies the session config when it starts, so the overrides are only needed during start().
        with _QUERY_START_LOCK, configured(self.spark, self._settings()):
            query = (
                writer.option("checkpointLocation", f"{self.location}/checkpoint")
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _settings(self) -> dict[str, object]:
        context = self.spark.sparkContext
        min_partitions = (
            1 if context.master.split("[")[0] == "local" else MIN_CLUSTER_PARTITIONS
        )
        defaults = ROCKSDB_STATE_SETTINGS | {
            _SHUFFLE_PARTITIONS_KEY: max(context.defaultParallelism, min_partitions)
        }
        unset_defaults = {
            key: value
            for key, value in defaults.items()
            if self.spark.conf.get(key, None) is None
        }
        return unset_defaults | (
            {_SHUFFLE_PARTITIONS_KEY: self.state_partitions}
            if self.state_partitions
            else {}
        )
