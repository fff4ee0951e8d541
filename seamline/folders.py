"""Filesystem utilities for any storage backend that Spark supports."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import SparkSession

# Listing is I/O-bound, so batches of directories are listed concurrently.
PARALLEL_LISTINGS = 16
FOLDERS_PER_LISTING = 256


class StoredFile(NamedTuple):
    """File metadata. ``name`` is ``path`` relative to the listed directory."""

    path: str
    name: str
    n_bytes: int
    modified_ms: int


def partition_number(part_file: str) -> int:
    """Parse the partition number from a name like ``part-00012-...``. Sorting by name breaks beyond five digits."""
    return int(part_file.split("-")[1])


@dataclass(frozen=True)
class Folder:
    """A path or URI resolved with Spark's Hadoop configuration. ``str()`` returns the original location."""

    spark: SparkSession = field(repr=False, compare=False)
    location: str

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.location.rstrip('/')}/{name}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def require(self) -> str:
        """Return the location, raising ``FileNotFoundError`` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"{self} does not exist")
        return self.location

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves identically in every process."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def names(self) -> list[str]:
        """Return the sorted names of immediate children, or an empty list if the directory does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def files(self, subfolders: Sequence[str] | None = None) -> list[StoredFile]:
        """List files recursively, or just this path if it is a file.

        If given, ``subfolders`` restricts which top-level subdirectories are traversed.
        """
        (fs, path), root = self._resolve(), self.qualified()
        if (root_status := fs.getFileStatus(path)).isFile():
            return [
                StoredFile(
                    root,
                    path.getName(),
                    root_status.getLen(),
                    root_status.getModificationTime(),
                )
            ]
        files, pending_dirs, depth = [], [root], 0
        with ThreadPoolExecutor(PARALLEL_LISTINGS) as pool:
            while pending_dirs:
                listings = pool.map(
                    partial(_list_entries, self.spark, fs),
                    batched(pending_dirs, FOLDERS_PER_LISTING),
                )
                pending_dirs, depth = [], depth + 1
                for location, is_dir, n_bytes, modified_ms in (
                    entry for listing in listings for entry in listing
                ):
                    relative_path = "/".join(location.split("/")[-depth:])
                    if is_dir == "false":
                        files.append(
                            StoredFile(
                                location, relative_path, int(n_bytes), int(modified_ms)
                            )
                        )
                    elif (
                        subfolders is None
                        or relative_path.partition("/")[0] in subfolders
                    ):
                        pending_dirs.append(location)
        return sorted(files)

    def part_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each top-level part file, in partition order."""
        fs, pattern = (self / "part-*")._resolve()
        sizes = {
            status.getPath().getName(): status.getLen()
            for status in fs.globStatus(pattern)
        }
        return {name: sizes[name] for name in sorted(sizes, key=partition_number)}

    def read_note(self, name: str) -> str | None:
        """Read a small text file in this directory, or return ``None`` if it does not exist."""
        fs, path = (self / name)._resolve()
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, content: str | bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"_{name}.draft"
        fs, path = (self / temp_name)._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in this directory."""
        fs, path = (self / name)._resolve()
        if not fs.rename(path, (self / new_name)._resolve()[1]):
            raise OSError(f"could not rename {self / name} to {new_name}")

    def remove(self) -> None:
        """Delete the directory or file immediately. Use only on paths created by this run."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        """Delete the directory on application exit. Use only on directories created by this run."""
        fs, path = self._resolve()
        fs.deleteOnExit(path)


def _list_entries(
    spark: SparkSession, system, folders: Sequence[str]
) -> list[tuple[str, ...]]:
    """Return the path, directory flag, size and modification time of each immediate child of ``folders``, as strings.

    Per-entry JVM calls would take far longer than the listing, so each getter is applied to the whole list in the JVM.
    """
    java = partial(getattr, spark._jvm)
    string_utils = java("org.apache.commons.lang3.StringUtils")
    iter_utils = java("org.apache.commons.collections4.IteratorUtils")
    paths = java("org.apache.hadoop.util.StringUtils").stringToPath(
        string_utils.split("\0".join(folders), "\0")
    )
    if not (
        statuses := iter_utils.toList(iter_utils.getIterator(system.listStatus(paths)))
    ):
        return []

    def get_field_values(getter: str) -> list[str]:
        method = java("org.apache.hadoop.fs.FileStatus")._java_lang_class.getMethod(
            getter, None
        )
        handle = java("java.lang.invoke.MethodHandles").publicLookup().unreflect(method)
        operator = java("java.util.function.UnaryOperator")._java_lang_class
        values = java("java.util.ArrayList")(statuses)
        values.replaceAll(
            java("java.lang.invoke.MethodHandleProxies").asInterfaceInstance(
                operator, handle
            )
        )
        return string_utils.join(values, "\0").split("\0")

    return list(
        zip(
            *map(
                get_field_values,
                ["getPath", "isDirectory", "getLen", "getModificationTime"],
            ),
            strict=True,
        )
    )
