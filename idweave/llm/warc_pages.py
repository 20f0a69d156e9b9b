"""Write web pages to WARC files with payload deduplication, and convert the records back to pages."""

from __future__ import annotations

import gzip
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.kernels.arrays import Batches
from idweave.llm.batches import text_slices
from idweave.llm.frames import deduplicate_by_id, sanitize_utf8
from idweave.llm.warc_files import create_file
from idweave.llm.warc_records import encode_record
from idweave.skew.joins import lookup
from idweave.sources.folders import hadoop_path, list_names
from idweave.sources.scratch import materialize

_RECORD_ID_TEMPLATE = "<urn:idweave:page:{}>"
_PLACEHOLDER_URL = "about:invalid"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PRINTABLE_ASCII = bytes(range(0x21, 0x7F))
# The base32 alphabets of Spark and RFC 4648, respectively.
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 3,
    max_file_bytes: int = 1 << 30,
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page (page_id, url, html) to a new or empty folder, and return (name, records) per file.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the lowest id becomes the response
    record and the rest become revisits of it. A null ``html`` becomes an empty payload and a null ``url`` becomes
    ``about:invalid``. Whitespace, control and non-ASCII characters in URLs are percent-encoded. Pages with a
    null id are dropped, and duplicate ids keep the maximum ``html``. Other columns are ignored.

    Files are uncompressed if ``gzip_level`` is ``None``. Task retries are idempotent: they rewrite the same files.
    """
    spark = pages.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    fs, output_path = hadoop_path(spark, folder)
    fs.mkdirs(output_path)

    url = sanitize_utf8(pages["url"]).alias("url")
    payload = F.coalesce(pages["html"], F.lit("")).cast("binary")
    pages = pages.select(pages["page_id"].cast("long"), url, payload.alias("payload"))
    pages = deduplicate_by_id(pages, "page_id", "payload")
    records = lookup(pages, _find_revisits(pages, min_revisit_bytes), "page_id").select(
        "page_id",
        "url",
        "refers_to",
        F.length("payload").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("digest"),
        F.when(F.isnull("refers_to"), F.col("payload")).otherwise(b"").alias("payload"),
    )
    date = (
        (fetched_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    kernel = partial(
        _write_partition,
        fs.makeQualified(output_path).toUri().toASCIIString(),
        date,
        gzip_level,
        max_file_bytes,
    )
    manifest = records.sortWithinPartitions("page_id").mapInArrow(
        kernel, "name string, records long"
    )
    return materialize(manifest, "manifest")


def records_to_pages(records: DataFrame) -> DataFrame:
    """Convert records written by :func:`write_pages` back to pages.

    Returns (page_id, url, record_type, refers_to, payload, payload_bytes, payload_digest). Size and digest are
    computed from the payload that was read. Revisit records have no payload, so their header values are used.
    """
    headers = F.col("headers")
    payload = F.col("payload")
    is_response = F.col("record_type") == "response"

    def extract_page_id(field: str) -> Column:
        return F.regexp_extract(
            headers[field], _RECORD_ID_TEMPLATE.format(r"(-?\d+)"), 1
        ).try_cast("long")

    declared_bytes = F.col("http_headers")["content-length"].try_cast("long")
    declared_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return records.select(
        extract_page_id("warc-record-id").alias("page_id"),
        F.nullif(headers["warc-target-uri"], F.lit(_PLACEHOLDER_URL)).alias("url"),
        "record_type",
        extract_page_id("warc-refers-to").alias("refers_to"),
        F.when(is_response, payload).alias("payload"),
        F.when(is_response, F.length(payload))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        F.when(is_response, sha1_base32(payload))
        .otherwise(declared_digest)
        .alias("payload_digest"),
    )


def sha1_base32(data: Column) -> Column:
    """Return the base32-encoded SHA-1 digest used by WARC. Every ten hex digits map to eight base32 digits."""
    hex_groups = F.regexp_extract_all(F.sha1(data), F.lit(".{10}"), 0)
    base32_groups = F.transform(
        hex_groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0")
    )
    return F.translate(F.array_join(base32_groups, ""), *_BASE32_DIGITS)


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return (page_id, refers_to) for duplicate payloads. Uses SHA-256, since SHA-1 collisions can be crafted."""
    eligible_pages = pages.filter(F.length("payload") >= min_bytes)
    digests = materialize(
        eligible_pages.select(
            "page_id", F.unhex(F.sha2("payload", 256)).alias("digest")
        ),
        "digests",
    )
    duplicate_digests = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("pages")
    )
    duplicate_digests = materialize(
        duplicate_digests.filter("pages > 1").drop("pages"), "shared-payloads"
    )
    revisits = lookup(digests, duplicate_digests, "digest", "inner").filter(
        "page_id != refers_to"
    )
    return materialize(revisits.drop("digest"), "revisits")


def _write_partition(
    folder: str,
    date: str,
    gzip_level: int | None,
    max_file_bytes: int,
    batches: Batches,
) -> Batches:
    pages = (
        page
        for batch in batches
        for rows in text_slices(batch["payload"])
        for page in batch[rows].to_pylist()
    )
    records = (_encode_page(date, **page) for page in pages)
    suffix = "warc"
    if gzip_level is not None:
        records, suffix = (
            gzip.compress(record, gzip_level, mtime=0) for record in records
        ), "warc.gz"
    for file_index, first_record in enumerate(records):
        name = f"part-{TaskContext.get().partitionId():06d}-{file_index:03d}.{suffix}"
        count = 0
        size = 0
        with create_file(folder, name) as stream:
            for record in chain([first_record], records):
                count, size = count + 1, size + stream.write(record)
                if size >= max_file_bytes:
                    break
        yield pa.record_batch({"name": [name], "records": [count]})


def _encode_page(
    date: str,
    page_id: int,
    url: str | None,
    refers_to: int | None,
    payload_bytes: int,
    digest: str,
    payload: bytes,
) -> bytes:
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _RECORD_ID_TEMPLATE.format(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _PRINTABLE_ASCII) if url else _PLACEHOLDER_URL,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _RECORD_ID_TEMPLATE.format(refers_to),
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n"
    return encode_record(fields, http_header.encode() + payload)
