"""Helpers for processing text in Python workers in size-bounded batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from seamline.tasks import Batches, map_partitions

BATCH_BYTES = 2 << 20

# Operators that stage or collect every step's result can delete shuffle files without waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def map_slices(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    column: str = "text",
) -> DataFrame:
    """Split every partition with ``iter_slices`` and apply ``function`` to each slice."""
    return map_partitions(
        df, lambda batches: map(function, iter_slices(batches, column)), schema
    )


def iter_slices(
    batches: Batches, column: str = "text", size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices that hold at most ``size`` bytes or list elements of ``column``, plus one whole value."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        end_offsets = np.cumsum(
            length_fn(values).fill_null(0).to_numpy(), dtype=np.int64
        )
        slice_starts = np.flatnonzero(np.diff(end_offsets // size, prepend=-1))
        for start, stop in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, stop - start)
