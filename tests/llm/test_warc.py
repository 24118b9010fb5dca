"""Tests that pages round-trip through WARC files regardless of split size."""

import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from milepost.llm.warc import read_warc, resolve_revisits, write_warc
from milepost.llm.warc_format import records_in_range
from tests.llm.texts import make_edge_case_rows, generate_prose, table, normalise_rows

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def base32_sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_member(record_id, payload, level=6):
    """Build a gzipped WARC record as a third-party writer might format it."""
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:{record_id}>\r\n"
        f"WARC-Date:\r\n 2020-01-01T00:00:00Z\r\nContent-Length: {len(payload)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + payload + b"\r\n\r\n", level)


def read_payloads_by_range(archive, split_bytes):
    source = pa.BufferReader(archive)
    ranges = (
        records_in_range(source, start, start + split_bytes)
        for start in range(0, len(archive), split_bytes)
    )
    return [record["payload"] for records in ranges for record in records]


@pytest.mark.parametrize("split_bytes", [300, 2**20])
def test_round_trip(spark, tmp_path, split_bytes):
    rows = [
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in make_edge_case_rows()
    ]
    rows += [
        (1, None, "\r\n\r\nWARC/1.1\r\n"),
        (2, "https://example.org/é", generate_prose(2, 50, "ru")),
    ]
    path = f"{tmp_path}/new archives"
    write_warc(table(spark, rows, PAGE_SCHEMA), path)
    records = resolve_revisits(read_warc(spark, path, split_bytes)).collect()
    actual = [
        (r.page_id, r.url, r.payload, r.payload_bytes, r.payload_digest)
        for r in records
    ]
    encoded_rows = [
        (page_id, url, (html or "").encode()) for page_id, url, html in rows
    ]
    assert normalise_rows(actual) == normalise_rows(
        (*row, len(row[2]), base32_sha1(row[2])) for row in encoded_rows
    )
    assert len({record.record_id for record in records}) == len(rows)

    files = list(tmp_path.glob("*/[!._]*"))
    assert all(file.name.endswith(".warc.gz") for file in files)
    content = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert content.count(b"WARC-Record-ID") == len(rows)
    with pytest.raises(FileExistsError):
        write_warc(table(spark, rows, PAGE_SCHEMA), path)


def test_duplicate_payloads_become_revisits_of_lowest_id_unless_below_min_size(
    spark, tmp_path
):
    html_rows = [(5, "large"), (3, "large"), (3, "large"), (None, "large")] + [
        (7, "s"),
        (8, "s"),
    ] * 2
    pages_df = table(
        spark, [(page_id, "a b\r\nc", html) for page_id, html in html_rows], PAGE_SCHEMA
    )
    write_warc(pages_df, f"{tmp_path}/out", min_revisit_bytes=5)
    records = resolve_revisits(
        read_warc(spark, f"{tmp_path}/out", payloads=False)
    ).collect()
    responses = [(page_id, "response", None) for page_id in (3, 7, 7, 8, 8)]
    revisits = [(page_id, "revisit", 3) for page_id in (3, 5, None)]
    actual = [(r.page_id, r.record_type, r.original_page_id) for r in records]
    assert normalise_rows(actual) == normalise_rows(responses + revisits)
    assert {record.url for record in records} == {"a%20b%0D%0Ac"}


def test_handles_record_over_16_mib_and_empty_input(spark, tmp_path):
    for name, rows in {
        "large": [(1, "u", "ab" * 9_000_000), (2, "u", "c")],
        "none": [],
    }.items():
        write_warc(table(spark, rows, PAGE_SCHEMA), f"{tmp_path}/{name}")
        records_df = read_warc(spark, f"{tmp_path}/{name}", 20_000, payloads=False)
        sizes = records_df.select("page_id", "payload_bytes").collect()
        assert normalise_rows(sizes) == [
            (page_id, len(html)) for page_id, _, html in rows
        ]


@pytest.mark.parametrize("split", [1, 2, 97, 10_000])
def test_reads_each_record_once_despite_gzip_magic_in_payloads(split):
    nested = make_warc_member(8, b"inner") + make_warc_member(9, b"records")
    payloads = [
        b"",
        b"\x1f\x8b\x08 is the magic",
        gzip.compress(b"not a record"),
        nested,
        b"last",
    ]
    archive = b"".join(
        make_warc_member(n, payload, level=0) for n, payload in enumerate(payloads)
    )
    assert nested in archive
    assert read_payloads_by_range(archive, split) == payloads


def test_large_nested_archive_is_read_as_payload():
    nested = b"".join(
        make_warc_member(n, random.Random(n).randbytes(3000)) for n in range(70)
    )
    assert read_payloads_by_range(
        make_warc_member(0, nested, 0) + make_warc_member(1, b"x"), 30_000
    ) == [nested, b"x"]


@pytest.mark.parametrize("split", [50, 400, 10_000])
def test_corrupt_or_truncated_archive_raises(split):
    # Synthetic records, deliberately corrupted for this test.
    members = [make_warc_member(n, b"payload") for n in range(6)]
    corrupted = members[4][:40] + b"\xff" + members[4][41:]
    for archive in (
        b"".join([*members[:4], corrupted, members[5]]),
        b"".join(members)[:-3],
    ):
        with pytest.raises(ValueError, match="no valid WARC record"):
            read_payloads_by_range(archive, split)
