from __future__ import annotations

import gzip
import random

import pytest
from pyspark.sql import functions as F

from tablearn.llm.jobs import restored_revisits
from tablearn.llm.revisits import resolve_revisits
from tablearn.llm.urls import canonicalize_url
from tablearn.llm.warc import read_warc
from tablearn.plans import joins
from tablearn.plans.bounded import local_table
from tests.support import assert_rows

PROFILE = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified\r\n"
)


def record(
    warc_type: str, record_id: str, page: str, minute: int, block: bytes, more: str = ""
) -> bytes:
    """Build a synthetic WARC record, with any extra WARC headers given in ``more``."""
    date = f"2024-03-01T{minute // 60:02d}:{minute % 60:02d}:00Z"
    return (
        f"WARC/1.1\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: {record_id}\r\nwarc-date: {date}\r\n"
        f"WARC-Target-URI: http://example.com/{page}\r\n{more}Content-Length: {len(block)}\r\n\r\n"
    ).encode() + block


def response(
    record_id, page, minute, headers='ETag: "1"\r\n', status=200, more="", body=None
) -> bytes:
    block = f"HTTP/1.1 {status} X\r\n{headers}\r\n".encode() + (
        body or record_id.encode()
    )
    return record("response", record_id, page, minute, block, more)


def revisit(record_id, page, minute, headers='ETag: "1"\r\n', more="") -> bytes:
    block = (
        b""
        if headers is None
        else f"HTTP/1.1 304 Not Modified\r\n{headers}\r\n".encode()
    )
    return record("revisit", record_id, page, minute, block, PROFILE + more)


def resolve(spark, records):
    df = local_table(spark, zip(records), "record binary").repartition(3)
    return resolve_revisits(df.selectExpr("*", "1 AS key", "2 AS col", "3 AS url"))


def test_urls_are_canonicalized(spark):
    cases = {
        "HTTP://Example.COM:80": "http://example.com/",
        # Dummy credentials for testing only.
        "<https://user:secret@example.com.:443/A#top>": "https://example.com/A",
        "https://example.com:80/a/./b/../c/": "https://example.com:80/a/c/",
        "http://example.com/../a/b/..": "http://example.com/a/",
        "http://example.com/%7ea%2fb%c3%a9%": "http://example.com/~a%2Fb%C3%A9%",
        "http://example.com?b=2&utm_source=x&&a=1&gclid=3": "http://example.com/?a=1&b=2",
        "http://example.com/a?UTM_medium=mail": "http://example.com/a",
        "/relative": None,
        "": None,
        None: None,
    }
    urls = local_table(spark, zip(cases), "url string")
    assert_rows(urls.select("url", canonicalize_url(F.col("url"))), cases.items())


def test_revisit_resolution_outcomes(spark):
    modified = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT\r\n"
    records = [
        response("old", "a", 1),
        response("new", "a?utm_source=x", 10, f'etag: "2"\r\n{modified}'),
        response("error", "a", 11, status=500),
        response("truncated", "a", 12, more="WARC-Truncated: length\r\n"),
        response("cut short", "a", 13)[:-1],
        response("undated", "a", 9999),
        response("bare 1", "b", 1, ""),
        *[response("bare 2", "b", 1, "", more="WARC-Payload-Digest: sha1:A\r\n")] * 2,
        record("revisit", "other profile", "a", 20, b"", "WARC-Profile: identical\r\n"),
        record("request", "request", "a", 20, b"GET / HTTP/1.1\r\n\r\n"),
        None,
        b"",
        b"\xff\xfe\r\n\r\nContent-Length: -5",
    ]
    cases = [
        (("too early", "a", 0), None, "no_response"),
        (("unknown", "c", 20), None, "no_response"),
        (("no date", "a", 9999), None, "no_response"),
        (("same instant", "a#top", 10), "old", "resolved"),
        (("same instant", "a#top", 10), "old", "resolved"),
        (("stale", "a", 20), "new", "etag_differs"),
        (("weak", "a", 20, 'ETag: W/"2"\r\n'), "new", "resolved"),
        (("by date", "a", 20, modified), "new", "resolved"),
        (
            ("other date", "a", 20, modified.replace("01", "02")),
            "new",
            "last_modified_differs",
        ),
        (("silent", "a", 20, ""), "new", "unverified"),
        (("no block", "a", 20, None, 'WARC-Etag: "2"\r\n'), "new", "resolved"),
        (("by id", "a", 20, None, "WARC-Refers-To: new\r\n"), "new", "resolved"),
        (
            ("other id", "a", 20, None, "WARC-Refers-To: old\r\n"),
            "new",
            "refers_to_differs",
        ),
        (("no validators", "b", 20, ""), "bare 2", "resolved"),
        (
            ("digest", "b", 20, "", "WARC-Payload-Digest: sha1:B\r\n"),
            "bare 2",
            "digest_differs",
        ),
    ]
    result = resolve(spark, records + [revisit(*case) for case, _, _ in cases])
    expected = [
        (
            case[0],
            response_id,
            outcome,
            response_id.encode() if outcome == "resolved" else None,
        )
        for case, response_id, outcome in cases
    ]
    assert_rows(
        result.select("record_id", "response_id", "outcome", "payload"), expected
    )


def test_digests_and_dates_are_normalized_before_comparison(spark):
    digest = "WARC-Payload-Digest: "
    date = "WARC-Refers-To-Date: "
    cases = [
        ("", f"{digest}SHA-1:abcd=", "resolved"),
        ("", f"{digest}sha1:ABCE", "digest_differs"),
        ("", f"{digest}sha256:ABCD", "unverified"),
        ('ETag: "1"\r\n', f"{digest}sha256:WXYZ", "resolved"),
        ('ETag: "1"\r\n', f"{digest}sha1:00443", "resolved"),
        ("", f"{date}2024-03-01T00:01:00.250Z", "resolved"),
        ('ETag: "1"\r\n', f"{date}2024-02-01T00:01:00Z", "refers_to_date_differs"),
        ("", f"{date}yesterday", "unverified"),
    ]
    records = [
        revisit(field, "a", 2, headers, f"{field}\r\n") for headers, field, _ in cases
    ]
    result = resolve(
        spark, [*records, response("r", "a", 1, more=f"{digest}sha1:ABCD\r\n")]
    )
    assert_rows(result.select("record_id", "outcome"), [case[1:] for case in cases])


def test_only_permitted_headers_are_refreshed(spark):
    stored = 'Content-Length: 1\r\nETag: "1"\r\nVary: a\r\nVary: b\r\nServer: kept\r\n as is\r\n'
    updates = 'ETag: "1"\r\ncontent-length: 0\r\nvary: c\r\nConnection: Hop\r\nHop: 1\r\nAge:5\r\n'
    [row] = resolve(
        spark, [response("r", "a", 1, stored), revisit("v", "a", 2, updates)]
    ).collect()
    assert [": ".join(field) for field in row.headers] == [
        "Content-Length: 1",
        "Server: kept as is",
        'ETag: "1"',
        "vary: c",
        "Age: 5",
    ]


def test_revisits_of_skewed_url_resolve_across_partitions(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    rng = random.Random(0)
    visits = [
        (f"{minute:04d}", rng.choice("hhhhhhhabz"), minute) for minute in range(900)
    ]
    fetches = visits[5::170]
    expected = [
        (
            record_id,
            max(
                (f[0].encode() for f in fetches if f[1] == page and f[2] < minute),
                default=None,
            ),
        )
        for record_id, page, minute in visits
    ]
    records = [response(*fetch) for fetch in fetches] + [
        revisit(*visit) for visit in visits
    ]
    assert_rows(resolve(spark, records).select("record_id", "payload"), expected)


def test_empty_input_returns_no_rows(spark):
    assert resolve(spark, []).count() == 0


def test_large_binary_payload_is_restored_across_plain_and_gzipped_archives(
    spark, tmp_path
):
    body = (bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n") * 20_000
    records = [response("r", "a", 1, body=body), record("warcinfo", "i", "", 0, b"")]
    folder = tmp_path / "archives"
    folder.mkdir()
    (folder / "1.warc.gz").write_bytes(
        b"".join(gzip.compress(r + b"\r\n\r\n") for r in records)
    )
    (folder / "2.warc").write_bytes(revisit("v", "a", 2) + b"\r\n\r\n")
    assert_rows(
        read_warc(spark, str(folder)).select("record"),
        zip([*records, revisit("v", "a", 2)]),
    )
    assert [row.payload for row in restored_revisits(spark, tmp_path).collect()] == [
        body
    ]

    (folder / "3.warc").write_bytes(response("r", "a", 1)[:-1])
    with pytest.raises(Exception, match="3.warc is damaged"):
        read_warc(spark, str(folder)).collect()


def test_gzipped_archives_are_streamed(spark, tmp_path, configure):
    rng = random.Random(0)
    parts = [
        b"\n",
        b"\nWA",
        b"\nWARC/",
        b"\nWARC/1.1\r\n",
        b"\r\n\r\n",
        b"\xff",
        b"\x00",
    ]
    blocks = [b"".join(rng.choices(parts, k=rng.randrange(3000))) for _ in range(150)]
    records = [
        record("resource", str(n), "a", 0, block) for n, block in enumerate(blocks)
    ]
    for n in range(3):
        members = b"".join(gzip.compress(r + b"\r\n\r\n") for r in records[n::3])
        (tmp_path / f"{n}.warc.gz").write_bytes(members)
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))
    (tmp_path / "empty.warc").write_bytes(b"")
    configure({"spark.sql.sources.binaryFile.maxLength": "1000"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "997"})
    assert_rows(read_warc(spark, str(tmp_path)).select("record"), zip(records))

    # This archive is intentionally truncated.
    (tmp_path / "short.warc.gz").write_bytes(members[:-20])
    with pytest.raises(Exception, match="short.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()
