"""A Python data source that provides the ``warc`` format for ``spark.read`` and ``df.write``.

    read_warc(spark, "s3://crawl/2025", where="record_type = 'response' AND content_length < 1000000")

Files are split and packed into partitions of about ``partitionBytes`` using only their listed sizes; each
task aligns its own splits to record boundaries. Predicates on header columns are pushed down and evaluated before a
record's content block is read. Spark does not prune columns for Python data sources, so pass a schema with only the
columns you need: payloads are not decoded unless it includes ``payload``. Any additional string column in the
schema is read from the header of the same name, such as ``WARC-IP-Address``.

Writes are atomic: readers never see files from an uncommitted job.

A corrupt file fails the read. With ``onError=skip``, the records before the corruption are kept.
Paths are opened with ``pyarrow.fs``, which supports shared mounts, HDFS and the common object stores.
"""

import io
import operator
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seamline.folders import Folder
from seamline.llm.tasks import BATCH_BYTES, iter_slices
from seamline.llm.warc_records import Record, WarcError, read_records, serialize_record
from seamline.tasks import Batches, file_system, ship_library

# Standard WARC headers, keyed by the column that exposes them.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
OTHER_COLUMNS = {
    "content_length": "long",
    "headers": "map<string, string>",
    "http_headers": "string",
    "payload": "binary",
    "file": "string",
    "offset": "long",
}

PARTITION_BYTES = 32 << 20

# Files can only be split at record boundaries. The writer saves one such offset to a sidecar file at about this interval.
SPLIT_BYTES = 4 << 20
SPLITS_SUFFIX = ".splits"

# Per-job staging directory. While it exists, files already moved out of it are treated as uncommitted.
DRAFTS = "_drafts-{job}"
PARALLEL_MOVES = 32
_JOB_OF_FILE = re.compile(r"(.*)/part-\d+-(\w+)\.warc(?:\.gz)?")

_TESTS: dict[type, Callable] = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
}


def read_warc(
    spark: SparkSession,
    location: str,
    where: Column | str = "true",
    schema: str | None = None,
    **options,
) -> DataFrame:
    """Read the records matching ``where`` from a file or directory, pushing down predicates on headers.

    Spark 4.1 caches the last predicates pushed to a loaded Python data source and applies them to every
    later use of it. This function therefore reloads the source and uses a generator expression to block pushdown
    of later filters. For the same reason, ``spark.read.format("warc")`` only pushes down with ``pushdown=true``.
    """
    register(spark)
    records = spark.read.load(
        Folder(spark, location).qualified(), "warc", schema, pushdown=True, **options
    )
    return records.where(where).select(F.inline(F.array(F.struct("*"))))


def register(spark: SparkSession) -> None:
    """Register the ``warc`` format with the session and enable filter pushdown for Python data sources."""
    ship_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


class WarcSource(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            f"{name} {dtype}"
            for name, dtype in (
                dict.fromkeys(HEADERS, "string") | OTHER_COLUMNS
            ).items()
        )

    def reader(self, schema: StructType) -> datasource.DataSourceReader:
        return WarcReader(self.options, schema)

    def writer(
        self, schema: StructType, overwrite: bool
    ) -> datasource.DataSourceWriter:
        if overwrite:
            raise ValueError("archives are never overwritten; use mode('append')")
        if missing_columns := {"record_type", "record_id", "date", "payload"} - set(
            schema.names
        ):
            raise ValueError(f"a record needs the columns {sorted(missing_columns)}")
        return WarcWriter(self.options)


@dataclass
class ByteRangePartition(datasource.InputPartition):
    """An input partition of file byte ranges, each given as ``(path, file size, start, stop)``."""

    ranges: list[tuple[str, int, int, int]]


@dataclass
class WarcCommitMessage(datasource.WriterCommitMessage):
    """Maps the staging path of each file written by a task to its final path."""

    moves: dict[str, str]


class WarcReader(datasource.DataSourceReader):
    def __init__(self, options: dict, schema: StructType) -> None:
        self.location = options["path"]
        self.partition_bytes = int(options.get("partitionBytes", PARTITION_BYTES))
        self.skip_damage = options.get("onError", "fail") == "skip"
        self.pushdown = options.get("pushdown", "false") == "true"
        self.schema = to_arrow_schema(schema)
        self.filters: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        self.filters = [
            predicate
            for predicate in filters
            if self.pushdown and _is_header_filter(predicate)
        ]
        return [predicate for predicate in filters if predicate not in self.filters]

    def partitions(self) -> list[ByteRangePartition]:
        partitions = [ByteRangePartition([])]
        remaining_bytes = self.partition_bytes
        for path, size, start, stop in self._pieces():
            if stop - start > remaining_bytes and partitions[-1].ranges:
                partitions.append(ByteRangePartition([]))
                remaining_bytes = self.partition_bytes
            remaining_bytes -= stop - start
            partitions[-1].ranges.append((path, size, start, stop))
        return partitions

    def read(self, partition: ByteRangePartition) -> Batches:
        rows, n_bytes = [], 0
        for row in self._rows(partition):
            rows.append(row)
            n_bytes += (
                256
                + sum(map(len, row["headers"].values()))
                + len(row.get("payload", b""))
            )
            if n_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _pieces(self) -> Iterator[tuple[str, int, int, int]]:
        filesystem, root = file_system(self.location)
        root_info = filesystem.get_file_info(root)
        if root_info.is_file:
            entries = [root_info, filesystem.get_file_info(root + SPLITS_SUFFIX)]
        else:
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        paths = {entry.path for entry in entries if entry.type != fs.FileType.NotFound}
        archives = [
            file
            for file in entries
            if file.is_file and _is_committed_archive(file.path, paths)
        ]
        for file in (
            [root_info]
            if root_info.is_file
            else sorted(archives, key=lambda file: file.path)
        ):
            split_offsets = (
                range(0, file.size, self.partition_bytes)
                if file.path + SPLITS_SUFFIX in paths
                else [0]
            )
            yield from (
                (file.path, file.size, start, stop)
                for start, stop in pairwise([*split_offsets, file.size])
            )

    def _rows(self, partition: ByteRangePartition) -> Iterator[dict]:
        filesystem, _ = file_system(self.location)
        names = self.schema.names
        for path, size, start, stop in partition.ranges:
            try:
                with io.BufferedReader(
                    filesystem.open_input_file(path), 1 << 20
                ) as file:
                    for record in read_records(
                        file,
                        *_align_to_record_offsets(filesystem, path, size, start, stop),
                    ):
                        if all(
                            _evaluate_filter(predicate, record)
                            for predicate in self.filters
                        ):
                            yield _row(record, path, names)
            except WarcError as error:
                if not self.skip_damage:
                    raise WarcError(f"{path}: {error}") from error


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes one archive per task. Each attempt writes a staging file, and commit publishes those Spark accepted."""

    def __init__(self, options: dict) -> None:
        self.location = options["path"]
        self.compress = {"gzip": True, "none": False}[
            options.get("compression", "gzip")
        ]
        self.split_bytes = int(options.get("splitBytes", SPLIT_BYTES))
        self.job = uuid.uuid4().hex[:12]

    def write(self, iterator: Batches) -> datasource.WriterCommitMessage:
        filesystem, root, staging_dir = self._folders()
        task = TaskContext.get()
        path = f"{root}/part-{task.partitionId():07}-{self.job}.warc{'.gz' if self.compress else ''}"
        staging_path = f"{staging_dir}/{task.taskAttemptId()}.open"
        split_offsets = [0]
        size = 0
        with filesystem.open_output_stream(
            staging_path, compression=None, buffer_size=1 << 20
        ) as file:
            for batch in iter_slices(iterator, "payload"):
                for row in batch.to_pylist():
                    if size - split_offsets[-1] >= self.split_bytes:
                        split_offsets.append(size)
                    size += file.write(_serialise_record(row, self.compress))
        if not split_offsets[1:]:
            return WarcCommitMessage({staging_path: path} if size else {})
        with filesystem.open_output_stream(staging_path + SPLITS_SUFFIX) as splits_file:
            splits_file.write(
                "".join(f"{offset}\n" for offset in split_offsets[1:]).encode()
            )
        return WarcCommitMessage(
            {staging_path: path, staging_path + SPLITS_SUFFIX: path + SPLITS_SUFFIX}
        )

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, root, staging_dir = self._folders()
        moves = {
            staging_path: path
            for message in messages
            for staging_path, path in message.moves.items()
        }
        with ThreadPoolExecutor(PARALLEL_MOVES) as pool:
            list(pool.map(filesystem.move, moves, moves.values()))
        filesystem.delete_dir(staging_dir)
        filesystem.open_output_stream(f"{root}/_SUCCESS").close()

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        """Delete everything this job wrote, including files already moved by a partially failed commit."""
        filesystem, _, staging_dir = self._folders()
        target_paths = [
            path
            for message in filter(None, messages)
            for path in message.moves.values()
        ]
        for file_info in filesystem.get_file_info(target_paths):
            if file_info.is_file:
                filesystem.delete_file(file_info.path)
        filesystem.delete_dir(staging_dir)

    def _folders(self) -> tuple[fs.FileSystem, str, str]:
        filesystem, root = file_system(self.location)
        staging_dir = f"{root}/{DRAFTS.format(job=self.job)}"
        filesystem.create_dir(staging_dir)
        return filesystem, root, staging_dir


def _is_committed_archive(path: str, existing_paths: set[str]) -> bool:
    match = _JOB_OF_FILE.fullmatch(path)
    return path.endswith((".warc", ".warc.gz")) and not (
        match and f"{match[1]}/{DRAFTS.format(job=match[2])}" in existing_paths
    )


def _align_to_record_offsets(
    filesystem: fs.FileSystem, path: str, size: int, start: int, stop: int
) -> tuple[int, int]:
    """Round both ends of a byte range up to the next record offset in the archive's sidecar file."""
    if (start, stop) == (0, size):
        return start, stop
    with filesystem.open_input_stream(path + SPLITS_SUFFIX) as splits_file:
        split_offsets = [
            0,
            *(
                offset
                for offset in map(int, splits_file.read().split())
                if offset < size
            ),
            size,
        ]
    return (
        split_offsets[bisect_left(split_offsets, start)],
        split_offsets[bisect_left(split_offsets, stop)],
    )


def _serialise_record(row: dict, compress: bool) -> bytes:
    """Serialize a row as a WARC record. A column overrides the ``headers`` entry of the same name."""
    fields = {name.lower(): (name, value) for name, value in row.get("headers") or ()}
    for column, value in row.items():
        if column not in OTHER_COLUMNS:
            fields[HEADERS.get(column, column).lower()] = (
                HEADERS.get(column, column),
                value,
            )
    fields.pop("content-length", None)
    return serialize_record(
        fields.values(),
        (row.get("http_headers") or "").encode() + (row["payload"] or b""),
        compress,
    )


def _row(record: Record, path: str, names: list[str]) -> dict:
    row = {name: _get_header_value(record, name) for name in names}
    row |= {"headers": record.headers, "file": path, "offset": record.offset}
    if "http_headers" in names or "payload" in names:
        row["http_headers"] = record.read_http_headers()
    if "payload" in names:
        row["payload"] = record.read_payload()
    return row


def _get_header_value(record: Record, column: str) -> str | int | None:
    if column == "content_length":
        return int(record.headers["content-length"])
    return record.headers.get(HEADERS.get(column, column).lower())


def _is_header_filter(predicate: datasource.Filter) -> bool:
    if isinstance(predicate, datasource.Not):
        return _is_header_filter(predicate.child)
    is_supported = type(predicate) in (
        *_TESTS,
        datasource.IsNull,
        datasource.IsNotNull,
        datasource.EqualNullSafe,
    )
    return (
        is_supported
        and len(predicate.attribute) == 1
        and predicate.attribute[0] not in OTHER_COLUMNS.keys() - {"content_length"}
    )


def _evaluate_filter(predicate: datasource.Filter, record: Record) -> bool | None:
    """Evaluate the predicate with SQL null semantics: a comparison with a missing header returns ``None``."""
    if isinstance(predicate, datasource.Not):
        return (
            None
            if (child_result := _evaluate_filter(predicate.child, record)) is None
            else not child_result
        )
    value = _get_header_value(record, predicate.attribute[0])
    if isinstance(predicate, (datasource.IsNull, datasource.IsNotNull)):
        return (value is None) == isinstance(predicate, datasource.IsNull)
    if isinstance(predicate, datasource.EqualNullSafe):
        return value == predicate.value
    return (
        None
        if value is None or predicate.value is None
        else _TESTS[type(predicate)](value, predicate.value)
    )
