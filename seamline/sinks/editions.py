"""Atomic, versioned publishing of job outputs.

Each run writes to a new numbered folder under its output location and commits it with a marker
file once all writes finish. The latest committed version is the current output. A rerun therefore
replaces the previous result atomically, a failed run replaces nothing, and no job ever deletes
anything from a location it was given. Superseded versions are left to the storage retention policy.
"""

import json
import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from seamline.folders import Folder
from seamline.scratch import write_table

log = logging.getLogger(__name__)

COMMIT_MARKER = "_SEALED"
VERSION_NAME_PATTERN = re.compile(r"edition-(\d{8})-[0-9a-f]{8}")


@dataclass
class OutputVersion:
    """The outputs of one run, each in a subfolder. ``note`` is the metadata stored in the commit marker."""

    folder: Folder
    note: dict = field(default_factory=dict)

    @property
    def name(self) -> str:
        return str(self.folder).rpartition("/")[2]

    def path(self, name: str) -> str:
        return str(self.folder / name)

    def read(self, name: str) -> DataFrame:
        return self.folder.spark.read.parquet(self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a Parquet table and read it back."""
        return write_table(df, self.folder / name)


def _list_version_names(root: Folder) -> list[str]:
    return [name for name in root.names() if VERSION_NAME_PATTERN.fullmatch(name)]


@contextmanager
def new_edition(spark: SparkSession, location: str, **note) -> Iterator[OutputVersion]:
    """Yield an empty output version and commit it if the context exits without error."""
    root = Folder(spark, location)
    existing_names = _list_version_names(root)
    version_number = (
        int(VERSION_NAME_PATTERN.fullmatch(existing_names[-1])[1]) + 1
        if existing_names
        else 1
    )
    version = OutputVersion(
        root / f"edition-{version_number:08d}-{uuid.uuid4().hex[:8]}", note
    )
    yield version
    version.folder.write_note(COMMIT_MARKER, json.dumps(version.note))
    log.info("published %s", version.folder)


def iter_committed_versions(
    spark: SparkSession, location: str
) -> Iterator[OutputVersion]:
    """Yield the committed versions, newest first."""
    root = Folder(spark, location)
    for name in reversed(_list_version_names(root)):
        if (metadata_json := (root / name).read_note(COMMIT_MARKER)) is not None:
            yield OutputVersion(root / name, json.loads(metadata_json))


def current_edition(spark: SparkSession, location: str) -> OutputVersion:
    """Return the latest committed version."""
    version = next(iter_committed_versions(spark, location), None)
    if version is None:
        raise FileNotFoundError(f"nothing has been published in {location}")
    return version
