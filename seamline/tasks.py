"""Helpers for running library code and accessing file systems on executors."""

import io
import zipfile
from collections.abc import Callable, Iterable
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seamline.folders import Folder
from seamline.scratch import new_scratch_path

Batches = Iterable[pa.RecordBatch]

_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()
_SHIP_LOCK = Lock()


def map_partitions(
    df: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this library to the executors, then apply ``function`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(lambda batches: function(batches), schema)


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors, unless it was already submitted as an archive with ``--py-files``."""
    package_dir = Path(__file__).resolve().parent
    with _SHIP_LOCK:
        if spark.sparkContext in _SHIPPED_CONTEXTS or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        folder = Folder(spark, new_scratch_path(spark))
        folder.write_note("seamline-tasks.zip", zip_buffer.getvalue())
        folder.remove_at_exit()
        spark.sparkContext.addPyFile((folder / "seamline-tasks.zip").qualified())
        _SHIPPED_CONTEXTS.add(spark.sparkContext)


def file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path for a shared mount, HDFS or any object store supported by ``pyarrow.fs``."""
    if location.startswith("file:") or ":/" not in location:
        return fs.LocalFileSystem(), str(
            Path(location.removeprefix("file:").removeprefix("//")).absolute()
        )
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
