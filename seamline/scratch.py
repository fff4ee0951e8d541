"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from seamline.folders import Folder

_STAGED: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()
_TEMPORARY: ContextVar[list[Folder]] = ContextVar("temporary tables")


def get_scratch_folder(spark: SparkSession) -> Folder:
    """Return the scratch folder shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    location = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not location:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_folder = Folder(spark, tempfile.mkdtemp(prefix="seamline-"))
        temp_folder.remove_at_exit()
        sc.setCheckpointDir(str(temp_folder))
        location = sc.getCheckpointDir()
    return Folder(spark, location)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path in the scratch folder."""
    return str(get_scratch_folder(spark) / f"seamline-{uuid.uuid4().hex}")


def write_table(
    df: DataFrame, folder: Folder, partition_by: Sequence[str] | None = None
) -> DataFrame:
    """Write ``df`` as Parquet and read it back. ``folder`` must not already exist."""
    df.write.parquet(str(folder), partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(str(folder))


def stage(df: DataFrame, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet, to reuse it or to truncate lineage in a loop.

    Unlike a cache, the staged table survives executor loss. Unlike a checkpoint, it is compressed,
    supports column pruning and predicate pushdown, and gives the planner accurate size statistics.
    It is deleted by ``release``, or otherwise when the application exits.
    """
    folder = Folder(df.sparkSession, new_scratch_path(df.sparkSession))
    staged_df = write_table(df, folder, partition_by)
    folder.remove_at_exit()
    _STAGED[staged_df] = folder
    _TEMPORARY.get([]).append(folder)
    return staged_df


@contextmanager
def temporary_tables() -> Iterator[list[Folder]]:
    """Delete the tables staged in this context on exit, except any removed from the yielded list."""
    staged_folders: list[Folder] = []
    token = _TEMPORARY.set(staged_folders)
    try:
        yield staged_folders
    finally:
        _TEMPORARY.reset(token)
        for folder in staged_folders:
            folder.remove()


def stage_and_clean_up(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``build_df``, then delete the intermediate tables it staged."""
    with temporary_tables() as staged_folders:
        result_df = stage(build_df())
        staged_folders.remove(_STAGED[result_df])
    _TEMPORARY.get([]).append(_STAGED[result_df])
    return result_df


def release(*staged_dfs: DataFrame) -> None:
    """Delete tables returned by ``stage``. They must not be read afterwards."""
    for df in staged_dfs:
        _STAGED.pop(df).remove()


def stage_with_metrics(df: DataFrame, **aggregates: str) -> tuple[DataFrame, dict]:
    """Stage ``df`` and return it with the SQL aggregate metrics observed during the write."""
    observation = Observation()
    staged_df = stage(
        df.observe(
            observation,
            *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()),
        )
    )
    return staged_df, observation.get


@contextmanager
def staged_for_block(df: DataFrame) -> Iterator[DataFrame]:
    """Stage ``df`` and delete it on context exit, so streaming queries do not leak a table per micro-batch."""
    folder = Folder(df.sparkSession, new_scratch_path(df.sparkSession))
    try:
        yield write_table(df, folder)
    finally:
        folder.remove()
