"""A merge-on-read table that supports upserts by key without a full rewrite for every batch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seamline.operators.joins import join_skewed, union_by_name
from seamline.sinks.editions import (
    OutputVersion,
    current_edition,
    new_edition,
    iter_committed_versions,
)


@dataclass(frozen=True)
class KeyedTable:
    """A full snapshot followed by delta versions, each holding only the rows for the keys it replaces.

    Updates are atomic and idempotent, and their cost is proportional to the rows changed. Once there
    are more than ``max_updates`` deltas, they are compacted into a new snapshot, which bounds the
    read cost. Concurrent writers are not supported.
    """

    spark: SparkSession
    location: str
    schema: StructType
    keys: Sequence[str]
    max_updates: int = 16
    _own_editions: list[OutputVersion] = field(
        default_factory=list, init=False, repr=False
    )

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> KeyedTable:
        """Open an existing table using its stored schema and key columns."""
        version = current_edition(spark, location)
        return cls(spark, location, version.read("rows").schema, version.note["keys"])

    def note(self) -> dict | None:
        """Return the latest commit metadata, or ``None`` if the table has never been written."""
        return next(
            (
                version.note
                for version in iter_committed_versions(self.spark, self.location)
            ),
            None,
        )

    def version(self) -> str:
        """Return the name of the current version, which stays readable for at least ``max_updates`` more updates."""
        return current_edition(self.spark, self.location).name

    def read(self, as_of_version: str | None = None) -> DataFrame:
        return self._merge(self._live_editions(as_of_version))

    def replace(
        self, rows: DataFrame, keys: DataFrame | None = None, **metadata
    ) -> DataFrame:
        """Upsert ``rows``, replacing all existing rows for their keys, and read them back. They are computed once.

        If given, ``keys`` lists every key to replace; those with no match in ``rows`` are deleted.
        """
        active_versions = self._live_editions()
        version, written_df = self._publish(
            rows,
            keys if active_versions else None,
            metadata,
            full_copy=not active_versions,
        )
        if len(active_versions) > self.max_updates:
            superseded = [*active_versions, version]
            snapshot, _ = self._publish(
                self._merge(superseded), None, metadata, full_copy=True
            )
            self._remove_own_editions(keep=[*superseded, snapshot])
        return written_df

    def replace_all(self, rows: DataFrame, **metadata) -> None:
        """Overwrite the table with ``rows``."""
        self._publish(rows, None, metadata, full_copy=True)

    def _publish(
        self, rows: DataFrame, keys: DataFrame | None, metadata: dict, full_copy: bool
    ) -> tuple[OutputVersion, DataFrame]:
        metadata = metadata | {
            "keys": list(self.keys),
            "full_copy": full_copy,
            "lists_keys": keys is not None,
        }
        with new_edition(self.spark, self.location, **metadata) as version:
            written_df = version.write("rows", rows.select(*self.schema.names))
            if keys is not None:
                version.write("keys", keys.select(*self.keys))
        self._own_editions.append(version)
        return version, written_df

    def _remove_own_editions(self, keep: list[OutputVersion]) -> None:
        """Delete the versions written by this instance, except those in ``keep``.

        This bounds disk usage in long-running jobs. Recently superseded versions may still have active readers.
        """
        for version in [
            version for version in self._own_editions if version not in keep
        ]:
            version.folder.remove()
            self._own_editions.remove(version)

    def _live_editions(self, as_of_version: str | None = None) -> list[OutputVersion]:
        """Return the latest snapshot and its subsequent deltas, oldest first, up to ``as_of_version`` if given."""
        active_versions = []
        for version in iter_committed_versions(self.spark, self.location):
            if as_of_version and version.name > as_of_version:
                continue
            active_versions.insert(0, version)
            if version.note["full_copy"]:
                break
        return active_versions

    def _merge(self, versions: list[OutputVersion]) -> DataFrame:
        """Merge ``versions``, taking each key's rows from the latest version that wrote or deleted it."""
        if not versions:
            null_columns = [
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in self.schema
            ]
            return self.spark.range(1).select(*null_columns).where("false")
        reader = self.spark.read.schema(self.schema)
        if len(versions) == 1:
            return reader.parquet(versions[0].path("rows"))
        row_dfs, key_dfs = [], []
        for index, version in enumerate(versions):
            keys_table = "keys" if version.note["lists_keys"] else "rows"
            row_dfs.append(
                reader.parquet(version.path("rows")).selectExpr(
                    "*", f"{index} AS _edition"
                )
            )
            key_dfs.append(
                reader.parquet(version.path(keys_table)).selectExpr(
                    *self.keys, f"{index} AS _edition"
                )
            )
        latest_versions_df = (
            union_by_name(*key_dfs[1:])
            .groupBy(*self.keys)
            .agg(F.max("_edition").alias("_last"))
        )
        merged_df = join_skewed(
            union_by_name(*row_dfs), latest_versions_df, self.keys, "left"
        )
        return merged_df.where("_edition = coalesce(_last, 0)").select(
            *self.schema.names
        )
