import gzip
from base64 import b32encode
from hashlib import sha1
from itertools import accumulate

import pyarrow as pa
import pytest

from idweave.llm.jobs import archive_pages
from idweave.llm.warc_pages import records_to_pages, write_pages
from idweave.llm.warc_reader import CorruptArchiveError, read_warc
from idweave.llm.warc_records import (
    make_bytes_reader,
    encode_record,
    parse_uncompressed_record,
)
from tests.support import rows, read_table_rows
from tests.test_recovery import inject_task_failure


def digest(payload):
    return b32encode(sha1(payload).digest()).decode()


def make_resource_record(payload):
    return encode_record({"WARC-Type": "resource"}, payload)


def make_pages_df(spark, page_rows):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in page_rows], schema
    )
    return (
        spark.createDataFrame(table)
        .coalesce(2)
        .selectExpr("*", "1 AS payload", "2 AS refers_to", "3 AS digest")
    )


def test_archive_pages_returns_every_page(spark, small_corpus):
    payloads = {
        row["page_id"]: (row["html"] or "").encode()
        for row in read_table_rows(small_corpus, "pages")
    }
    first_ids = {
        payload: page_id for page_id, payload in sorted(payloads.items(), reverse=True)
    }
    assert rows(archive_pages(spark, small_corpus)) == {
        (
            page_id,
            len(payload),
            digest(payload),
            *(("response", None) if first_id == page_id else ("revisit", first_id)),
        )
        for (page_id, payload), first_id in zip(
            payloads.items(), map(first_ids.get, payloads.values())
        )
    }


@pytest.mark.parametrize("gzip_level, min_bytes", [(None, 0), (3, 3)])
def test_round_trip_with_revisits_and_edge_case_pages(
    small_tasks, tmp_path, gzip_level, min_bytes
):
    html_with_record = "before\r\n\r\n" + make_resource_record(b"inner").decode()
    long_html = "ü😀" * 40_000
    page_rows = [
        (3, "http://a.test/", html_with_record),
        (1, "http://b.test/ü x\r\nWARC-Type: x", html_with_record),
        (-2, None, long_html),
    ]
    page_rows += [
        (4, "http://c.test/", None),
        (5, "", ""),
        (5, "", ""),
        (None, "http://d.test/", "no id"),
    ]
    archive_dir = str(tmp_path / "web archive")
    manifest = write_pages(
        make_pages_df(small_tasks, page_rows),
        archive_dir,
        min_bytes,
        gzip_level,
        max_file_bytes=500,
    )
    assert sum(row.records for row in manifest.collect()) == 5

    def make_expected_row(page_id, url, html, refers_to=None):
        payload = html.encode()
        record_type, stored_payload = (
            ("response", payload) if refers_to is None else ("revisit", None)
        )
        return (
            page_id,
            url,
            record_type,
            refers_to,
            stored_payload,
            len(payload),
            digest(payload),
        )

    assert rows(records_to_pages(read_warc(small_tasks, archive_dir))) == {
        make_expected_row(
            1, "http://b.test/%C3%BC%20x%0D%0AWARC-Type:%20x", html_with_record
        ),
        make_expected_row(3, "http://a.test/", html_with_record, 1),
        make_expected_row(-2, None, long_html),
        make_expected_row(4, "http://c.test/", ""),
        make_expected_row(5, None, "", None if min_bytes else 4),
    }
    with pytest.raises(FileExistsError):
        write_pages(make_pages_df(small_tasks, page_rows), archive_dir)


def test_task_retry_writes_each_page_exactly_once(spark, tmp_path):
    page_rows = [(page_id, None, f"page {page_id}") for page_id in range(20)]
    write_pages(
        inject_task_failure(make_pages_df(spark, page_rows)),
        str(tmp_path),
        max_file_bytes=1000,
    )
    assert rows(
        records_to_pages(read_warc(spark, str(tmp_path))).select("page_id")
    ) == {row[:1] for row in page_rows}


@pytest.mark.parametrize("split_bytes", [97, 1 << 20])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, split_bytes):
    expected = set()
    # Level 0 disables compression, so an embedded gzip member stays intact within the outer one.
    for name, encode in {
        "a.warc": bytes,
        "b.warc.gz": lambda record: gzip.compress(record, 0),
    }.items():
        embedded = encode(make_resource_record(b"quoted")) * 6
        unterminated_record = make_resource_record(
            b"rejoins the true chain"
        ).removesuffix(b"\r\n\r\n")
        payloads = [
            b"first",
            embedded,
            b"",
            unterminated_record,
            b"WARC/1.1\r\n" * 9,
            b"x" * 300 + embedded,
            b"last",
        ]
        records = [encode(make_resource_record(payload)) for payload in payloads]
        (tmp_path / name).write_bytes(b"".join(records))
        expected |= {
            (name, *pair)
            for pair in zip(accumulate(map(len, records), initial=0), payloads)
        }
    (tmp_path / "empty.warc").touch()
    records_df = read_warc(spark, str(tmp_path), split_bytes)
    assert (
        rows(
            records_df.selectExpr("substring_index(path, '/', -1)", "offset", "payload")
        )
        == expected
    )


def test_corrupt_archive_raises_unless_salvage_is_enabled(spark, tmp_path):
    # Both files are intentionally corrupt.
    (tmp_path / "cut.warc").write_bytes(
        (make_resource_record(b"whole") + make_resource_record(b"cut off"))[:-6]
    )
    (tmp_path / "shifted.warc").write_bytes(
        b"junk" + make_resource_record(b"unreachable")
    )
    with pytest.raises(
        CorruptArchiveError,
        match=f"byte {len(make_resource_record(b'whole'))} of .*cut.warc",
    ):
        read_warc(spark, str(tmp_path))
    assert rows(read_warc(spark, str(tmp_path), salvage=True).select("payload")) == {
        (b"whole",)
    }


def test_long_and_folded_headers_are_parsed():
    record = (
        b"WARC/1.0\r\nNote: "
        + b"n" * 9000
        + b"\r\n\tgoes on\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    )
    fields, block_start, end = parse_uncompressed_record(make_bytes_reader(record), 0)
    assert (fields["note"][-9:], record[block_start:end]) == (
        "n goes on",
        b"hi\r\n\r\n",
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert not rows(write_pages(make_pages_df(spark, []), str(tmp_path / "none")))
    assert not rows(read_warc(spark, str(tmp_path / "none")))
