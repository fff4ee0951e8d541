"""Archive web pages as WARC files with deduplicated payloads, and restore them."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.folders import Folder
from seamline.llm.documents import whole_text
from seamline.llm.warc_source import read_warc, register
from seamline.operators.joins import join_skewed
from seamline.scratch import release, stage

# Below this payload size, a revisit record's headers take more space than deduplication saves.
MIN_REVISIT_BYTES = 100

PAGE_ID_HEADER = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_pages(
    pages: DataFrame,
    location: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one WARC record per row to the directory ``location``, with the UTF-8 encoded ``html`` as its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id (nulls
    last) becomes a response record and the others become revisit records. Null html is written as an empty
    payload, and the header for a null id or URL is omitted. Duplicate rows produce identical records. Payloads
    and URLs are never truncated. Other columns are ignored, and an empty DataFrame produces a directory with
    no archives. A failed write adds no records.
    """
    register(pages.sparkSession)
    payload = whole_text("html").cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    record_hash = F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    hashed_pages = hashed_pages.withColumn(
        "record_id",
        F.regexp_replace(
            record_hash,
            "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
            "<urn:uuid:$1-$2-3$3-8$4-$5>",
        ),
    )
    sort_key = F.struct(F.col("page_id").isNull(), "page_id", "record_id")
    originals = stage(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(sort_key).record_id.alias("original"), F.count("*").alias("n_pages"))
        .where("n_pages > 1")
    )
    is_revisit = F.col("original") != F.col("record_id")
    records = join_skewed(hashed_pages, originals, ["digest"], "left").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        F.lit(
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ).alias("date"),
        F.col("url").cast("string").alias("target_uri"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(is_revisit, REVISIT_PROFILE).alias("profile"),
        F.when(is_revisit, F.col("original")).alias("refers_to"),
        F.col("page_id").cast("string").alias(PAGE_ID_HEADER),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.format_string(HTTP_HEADER_TEMPLATE, F.length("payload")).alias(
            "http_headers"
        ),
        F.when(is_revisit, None).otherwise(F.col("payload")).alias("payload"),
    )
    records.write.format("warc").mode("append").save(
        Folder(pages.sparkSession, location).qualified()
    )
    release(originals)


def list_pages(spark: SparkSession, location: str) -> DataFrame:
    """List each record's ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest``.

    For a revisit, ``refers_to`` is the page id of the original response, whose size and SHA-256 digest it inherits.
    Sizes and digests are computed from the stored payloads, not read from headers. The resolved values are null
    if the response is missing.
    """
    payload_exprs = [
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    ]
    responses = (
        _read_archive_records(spark, location, "response", "payload binary")
        .selectExpr("*", *payload_exprs)
        .drop("payload")
    )
    return _with_revisits(
        stage(responses), location, ["payload_bytes", "payload_digest"]
    )


def restore_pages(spark: SparkSession, location: str) -> DataFrame:
    """Return the ``page_id``, ``url`` and ``html`` of every archived page, including revisits."""
    responses = _read_archive_records(spark, location, "response", "payload binary")
    pages = _with_revisits(responses, location, ["payload"])
    return pages.select("page_id", "url", F.col("payload").cast("string").alias("html"))


def _read_archive_records(
    spark: SparkSession, location: str, record_type: str, extra_schema: str
) -> DataFrame:
    schema = f"record_type string, record_id string, target_uri string, `{PAGE_ID_HEADER}` string, {extra_schema}"
    records = read_warc(spark, location, F.col("record_type") == record_type, schema)
    records = records.withColumnsRenamed(
        {PAGE_ID_HEADER: "page_id", "target_uri": "url"}
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def _with_revisits(
    responses: DataFrame, location: str, inherited_columns: list[str]
) -> DataFrame:
    revisits = stage(
        _read_archive_records(
            responses.sparkSession, location, "revisit", "refers_to string"
        ).drop("record_id")
    )
    referenced_ids = revisits.select(F.col("refers_to").alias("record_id")).distinct()
    originals = responses.join(referenced_ids, "record_id", "semi").dropDuplicates(
        ["record_id"]
    )
    originals = originals.select(
        "record_id", F.col("page_id").alias("original"), *inherited_columns
    )
    resolved = join_skewed(revisits, originals, {"refers_to": "record_id"}, "left")
    resolved = resolved.withColumn("refers_to", F.col("original")).drop("original")
    return resolved.unionByName(responses.drop("record_id"), allowMissingColumns=True)
