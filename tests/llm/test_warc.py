import gzip
import hashlib
import io
import random
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.errors import PythonException
from pyspark.sql.datasource import EqualTo, IsNotNull
from pyspark.sql.types import StructType

from seamline.llm import warc_source
from seamline.llm.warc_archive import archive_pages, list_pages, restore_pages
from seamline.llm.warc_records import WarcError, read_records, serialize_record
from seamline.llm.warc_source import WarcReader, WarcWriter, read_warc, register
from tests.comparison import get_physical_plan, rows
from tests.llm.corpora import with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"

# Records as another tool might write them: mixed header casing, a folded header, a payload that looks like a record.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: one\r\n two\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a.example/\r\nWARC-IP-Address: 192.0.2.1\r\n"
    b"Content-Type: application/http\r\nContent-Length: 33\r\n\r\nHTTP/1.1 200 OK\r\n\r\n\r\nWARC/1.0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: http://b.example/\r\n"
    b"Content-Length: 2\r\n\r\n\xff\x00\r\n\r\n",
]


def read_locally(location, schema, filters=(), **options):
    reader = WarcReader(
        {"path": str(location), "pushdown": "true", **options},
        StructType.fromDDL(schema),
    )
    assert not reader.pushFilters(list(filters))
    partitions = reader.partitions()
    return [
        row
        for partition in partitions
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ], partitions


def test_edge_case_pages_round_trip(spark, tmp_path):
    large_html, small_html = "é" * 50, "x" * 99
    data = [
        *[
            (7, "http://a/", large_html),
            (3, "http://b/", large_html),
            (None, None, large_html),
            (7, "http://a/", large_html),
        ],
        *[
            (1, "http://c/", small_html),
            (2, "http://d/", small_html),
            (4, None, None),
            (5, "http://é/", ""),
        ],
        (8, "http://f/" + "long" * (1 << 19), small_html),
        *[(6, "http://e/", "\r\n\r\nWARC/1.1\r\n\0" * 300_000)] * 2,
    ]
    archive_pages(
        with_conflicting_columns(spark.createDataFrame(data, PAGES_SCHEMA)),
        str(tmp_path),
    )
    assert Counter(rows(restore_pages(spark, str(tmp_path)))) == Counter(
        (n, url, html or "") for n, url, html in data
    )

    listing_df = list_pages(spark, str(tmp_path)).select(
        "page_id", "payload_bytes", "payload_digest", "refers_to"
    )
    payloads = [(n, (html or "").encode()) for n, _, html in data]
    expected = [
        (n, len(p), hashlib.sha256(p).hexdigest(), 3 if n in (7, None) else None)
        for n, p in payloads
    ]
    assert Counter(rows(listing_df)) == Counter(expected)
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert (
        archive_bytes.count(large_html.encode()),
        archive_bytes.count(b"WARC-Type: revisit"),
    ) == (1, 3)
    assert not list(tmp_path.glob("*.open"))


def test_failed_write_commits_nothing_and_retry_writes_exactly_once(spark, tmp_path):
    def make_pages(url_sql):
        return spark.range(0, 800, 1, 16).selectExpr(
            "id AS page_id", f"{url_sql} AS url", "string(id) AS html"
        )

    with pytest.raises(Exception, match="no address"):
        archive_pages(
            make_pages("if(id = 799, raise_error('no address'), 'http://a/')"),
            str(tmp_path),
        )
    assert list_pages(spark, str(tmp_path)).count() == 0
    archive_pages(make_pages("'http://a/'"), str(tmp_path))
    assert rows(list_pages(spark, str(tmp_path)).select("page_id")) == [
        (n,) for n in range(800)
    ]


def test_reads_only_committed_task_attempts(spark, tmp_path, monkeypatch):
    def run_attempt(writer, partition_id, attempt_id):
        task_context = SimpleNamespace(
            partitionId=lambda: partition_id, taskAttemptId=lambda: attempt_id
        )
        monkeypatch.setattr(warc_source.TaskContext, "get", lambda: task_context)
        record = {
            "record_type": ["resource"],
            "record_id": [str(attempt_id)],
            "date": ["2025"],
            "payload": [b""],
        }
        return writer.write([pa.record_batch(record)])

    def read_record_ids():
        return [
            row["record_id"] for row in read_locally(tmp_path, "record_id string")[0]
        ]

    first_writer, second_writer = (
        WarcWriter({"path": str(tmp_path)}) for _ in range(2)
    )
    attempts = [
        run_attempt(first_writer, partition_id, attempt_id)
        for attempt_id, partition_id in enumerate([0, 0, 1])
    ]
    assert read_record_ids() == []
    first_writer.commit(attempts[1:])
    assert read_record_ids() == ["1", "2"]
    committed_files = set(tmp_path.iterdir())

    commit_messages = [
        run_attempt(second_writer, 0, 3),
        warc_source.WarcCommitMessage({f"{tmp_path}/lost": f"{tmp_path}/never"}),
    ]
    with pytest.raises(OSError):
        second_writer.commit(commit_messages)
    assert (
        read_record_ids() == ["1", "2"] and len(list(tmp_path.glob("*.warc.gz"))) == 3
    )
    second_writer.abort([*commit_messages, None])
    assert set(tmp_path.iterdir()) == committed_files


def test_partition_planning_does_not_open_files(spark, tmp_path, monkeypatch):
    (tmp_path / "one.warc").write_bytes(bytes(1000))
    (tmp_path / "one.warc.splits").touch()
    list_only_fs = SimpleNamespace(get_file_info=fs.LocalFileSystem().get_file_info)
    monkeypatch.setattr(
        warc_source, "file_system", lambda location: (list_only_fs, location)
    )
    reader = WarcReader(
        {"path": str(tmp_path), "partitionBytes": 100},
        StructType.fromDDL("record_id string"),
    )
    assert len(reader.partitions()) == 10


def test_empty_table(spark, tmp_path):
    archive_pages(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "new"))
    assert list_pages(spark, str(tmp_path / "new")).count() == 0


@pytest.mark.parametrize(
    "content",
    [
        b"".join(THIRD_PARTY_RECORDS),
        gzip.compress(b"".join(THIRD_PARTY_RECORDS)),
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS)),
    ],
    ids=len,
)
def test_reads_third_party_files(spark, tmp_path, content):
    (tmp_path / "one.warc").write_bytes(content)
    actual, _ = read_locally(
        tmp_path, "record_type string, `X-Note` string, payload binary"
    )
    assert [tuple(row.values()) for row in actual] == [
        ("warcinfo", "one two", b""),
        ("response", None, b"\r\nWARC/1.0\r\n\r\n"),
        ("resource", None, b"\xff\0"),
    ]
    actual, _ = read_locally(
        tmp_path,
        "record_type string, payload binary",
        [EqualTo(("record_type",), "resource")],
    )
    assert [row["payload"] for row in actual] == [b"\xff\0"]


@pytest.mark.parametrize(
    "condition",
    [
        "record_type IN ('response', 'warcinfo') AND content_length > 0",
        "NOT startswith(target_uri, 'http://b')",
        "`WARC-IP-Address` <=> '192.0.2.1'",
    ],
)
def test_header_predicates_are_pushed_down(spark, tmp_path, condition):
    (tmp_path / "one.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    schema = "record_type string, target_uri string, content_length long, `WARC-IP-Address` string"
    filtered_df = read_warc(spark, str(tmp_path), condition, schema)
    assert [row.record_type for row in filtered_df.collect()] == ["response"]
    assert "Filter " not in get_physical_plan(filtered_df)


@pytest.mark.parametrize("pushing", [True, False])
def test_dataframe_is_reusable_with_different_predicates(spark, tmp_path, pushing):
    (tmp_path / "one.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    register(spark)
    location = str(tmp_path)
    records_df = (
        read_warc(spark, location, "content_length < 99")
        if pushing
        else spark.read.load(location, "warc")
    )
    responses_df, resources_df = (
        records_df.where(f"record_type = '{record_type}'")
        for record_type in ("response", "resource")
    )
    assert rows(responses_df.union(resources_df).select("record_type")) == [
        ("resource",),
        ("response",),
    ]
    assert records_df.count() == 3
    assert records_df.where("length(payload) = 2").count() == 1


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    member = bytearray(
        serialize_record(
            [("WARC-Type", "resource")],
            random.Random(1).randbytes(9000).hex().encode(),
            True,
        )
    )
    # Corrupt the gzip member well past the record headers.
    member[5000:-8] = b"\xff" * len(member[5000:-8])
    (tmp_path / "one.warc.gz").write_bytes(
        member + serialize_record([("WARC-Type", "response")], b"whole", True)
    )
    schema = "record_type string, payload binary"
    assert (
        read_locally(tmp_path, schema, [EqualTo(("record_type",), "response")])[0][0][
            "payload"
        ]
        == b"whole"
    )
    assert (
        len(
            read_locally(tmp_path, "record_type string", [IsNotNull(("record_type",))])[
                0
            ]
        )
        == 2
    )
    with pytest.raises(WarcError, match="one.warc.gz"):
        read_locally(tmp_path, schema)


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_splits_large_files_and_coalesces_small_files(spark, tmp_path, compression):
    register(spark)
    columns = ["'resource' AS record_type", "string(id) AS record_id", "'2025' AS date"]
    records_df = spark.range(0, 300, 1, 3).selectExpr(
        *columns, "unhex(md5(string(id))) AS payload"
    )
    records_df.write.format("warc").options(
        compression=compression, splitBytes=1000
    ).mode("append").save(str(tmp_path))
    for partition_bytes, allowed_partition_counts in (
        (3000, range(12, 40)),
        (1 << 20, [1]),
    ):
        actual, partitions = read_locally(
            tmp_path, "record_id string", partitionBytes=partition_bytes
        )
        assert len(partitions) in allowed_partition_counts
        assert [int(row["record_id"]) for row in actual] == list(range(300))


@pytest.mark.parametrize("compress", [True, False])
def test_truncated_file_fails_unless_errors_are_skipped(spark, tmp_path, compress):
    record = serialize_record([("WARC-Type", "resource")], bytes(range(200)), compress)
    (tmp_path / "one.warc").write_bytes(record + record[:-30])
    assert len(read_locally(tmp_path, "payload binary", onError="skip")[0]) == 1
    register(spark)
    with pytest.raises(PythonException, match="ends inside"):
        spark.read.format("warc").load(str(tmp_path)).collect()


def test_prevents_header_injection():
    record = serialize_record(
        [("WARC-Target-URI", "http://a/\r\nWARC-Type: forged")], b"", False
    )
    (parsed,) = read_records(io.BytesIO(record), 0, len(record))
    assert parsed.headers == {
        "warc-target-uri": "http://a/%0D%0AWARC-Type: forged",
        "content-length": "0",
    }
