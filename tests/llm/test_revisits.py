"""Tests for WARC parsing and revisit resolution, using synthetic records."""

import gzip
import random
from datetime import datetime, timedelta

import pytest

from loadstone.llm.revisits import resolve_revisits
from loadstone.llm.warc import parse_records, read_gzipped_warc, read_warc
from loadstone.operators.skew import MIN_SPLIT_ROWS_SETTING
from loadstone.session import session_settings
from tests.llm.samples import with_conflicting_columns
from tests.support import sort_rows, collect_sorted

PROFILE_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/server-not-modified"
)


def record(warc_type, record_id, url, offset_seconds, block, *fields):
    timestamp = (datetime(2024, 1, 1) + timedelta(seconds=offset_seconds)).isoformat()
    headers = [
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {timestamp}Z",
        f"warc-target-uri: {url}",
    ]
    lines = ["WARC/1.0", *headers, *fields, f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def make_response(
    record_id, url, offset_seconds, *headers, status=200, body=b"page", fields=()
):
    block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + body
    return record("response", record_id, url, offset_seconds, block, *fields)


def make_revisit(record_id, url, offset_seconds, *headers, fields=()):
    block = (
        "\r\n".join(["HTTP/1.1 304 Not Modified", *headers, "", ""]).encode()
        if headers
        else b""
    )
    return record(
        "revisit", record_id, url, offset_seconds, block, PROFILE_HEADER, *fields
    )


def parse_and_resolve(spark, records):
    raw_df = with_conflicting_columns(
        spark.createDataFrame(
            [(raw_record,) for raw_record in records], "record binary"
        )
    )
    return resolve_revisits(with_conflicting_columns(parse_records(raw_df)))


def test_warc_files_round_trip_arbitrary_payloads(spark, tmp_path):
    bodies = [
        b"",
        bytes(range(256)) * 4000,
        b"\r\n\r\n" + make_response("inner", "http://a/", 0),
    ]
    records = [
        make_response(f"r{n}", "http://é/", n, "A: é", " folded", body=body)
        for n, body in enumerate(bodies)
    ]
    (tmp_path / "a.warc").write_bytes(b"noise\n" + b"".join(records) + records[1][:500])
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records)) + gzip.compress(records[1])[:90]
    )
    rows = parse_records(read_warc(spark, str(tmp_path))).collect()
    assert (
        sorted(row.payload for row in rows if not row.is_truncated)
        == sorted(bodies * 2)
        and len(rows) == 7
    )
    metadata = {(row.target_uri, row.http_status, *row.http_headers) for row in rows}
    assert metadata == {("http://é/", 200, ("A", "é folded"))}


def test_gzipped_files_are_streamed_across_batches(spark, tmp_path):
    bodies = [
        b"",
        random.Random(0).randbytes(300_000),
        b"WARC/1." * 9 + b"WARC",
        make_response("inner", "http://a/", 0) * 3,
    ]
    records = [
        make_response(f"r{n}", "http://a/", n, body=body)
        for n, body in enumerate(bodies)
    ]
    (tmp_path / "by_record.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "at_once.warc.gz").write_bytes(
        gzip.compress(b"noise\n" + b"".join(records) + records[1][:500])
    )
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))
    single_task_settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
        "spark.sql.files.minPartitionNum": 1,
    }
    with session_settings(spark, single_task_settings):
        actual = [
            bytes(row.record)
            for row in read_gzipped_warc(spark, str(tmp_path)).collect()
        ]
    assert sorted(actual) == sorted(
        [raw_record.removesuffix(b"\r\n\r\n") for raw_record in records] * 2
        + [records[1][:500]]
    )


def test_streaming_truncated_gzip_file_raises(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(make_response("r", "http://a/", 0))[:60]
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_gzipped_warc(spark, str(tmp_path)).collect()


def test_validators_determine_revisit_outcome(spark):
    cases = {
        "strong": (['ETag: "1"'], ['etag: "1"'], [], "resolved"),
        "weak": (['ETag: "1"'], ['ETag: W/"1"'], [], "resolved"),
        "only-weak-stored": (['ETag: W/"1"'], ['ETag: "1"'], [], "mismatch"),
        "etag-outranks-time": (
            ['ETag: "1"', "Last-Modified: x"],
            ['ETag: "2"', "Last-Modified: x"],
            [],
            "mismatch",
        ),
        "none-stored": ([], ['ETag: "1"'], [], "mismatch"),
        "time": (["Last-Modified: x"], ["Last-Modified: x"], [], "resolved"),
        "other-time": (["Last-Modified: x"], ["Last-Modified: y"], [], "mismatch"),
        "nothing": (['ETag: "1"'], [], [], "unverified"),
        "digest": ([], [], ["WARC-Payload-Digest: sha1:A"], "resolved"),
        "other-record": (
            ['ETag: "1"'],
            ['ETag: "1"'],
            ["WARC-Refers-To: <lost>"],
            "mismatch",
        ),
    }
    records = []
    for name, (response_headers, revisit_headers, fields, _) in cases.items():
        records.append(
            make_response(
                "first",
                f"http://{name}/",
                0,
                *response_headers,
                fields=["WARC-Payload-Digest: sha1:A"],
            )
        )
        records.append(
            make_revisit(name, f"http://{name}/", 1, *revisit_headers, fields=fields)
        )
    expected = [
        (name, case[-1], b"page" if case[-1] == "resolved" else None)
        for name, case in cases.items()
    ]
    assert collect_sorted(
        parse_and_resolve(spark, records).select("record_id", "outcome", "payload")
    ) == sort_rows(expected)


def test_only_permitted_headers_are_merged(spark):
    response_headers = [
        "Content-Length: 4",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "Server: old",
        "ETag: 1",
    ]
    revisit_headers = [
        "content-length: 0",
        "set-cookie: c",
        "Connection: close, X-Hop",
        "X-Hop: 1",
        "ETag: 1",
        "Date: 12:00",
    ]
    row = parse_and_resolve(
        spark,
        [
            make_response("r", "HTTP://A:80#x", 0, *response_headers),
            make_revisit("v", "http://a/", 1, *revisit_headers),
        ],
    ).first()
    assert row.http_status == 200
    merged_headers = list(map(": ".join, row.http_headers))
    assert merged_headers == [
        response_headers[0],
        "Server: old",
        "set-cookie: c",
        "ETag: 1",
        "Date: 12:00",
    ]


def test_resolves_to_latest_prior_complete_response_with_skewed_urls(spark):
    rng = random.Random(0)
    records = []
    complete_responses = []
    revisits = []
    for n in range(900):
        record_id, url, offset_seconds = (
            f"{n:03}",
            f"http://{rng.choice('aaaabc')}/",
            rng.randrange(150),
        )
        if n % 15:
            revisits.append((record_id, url, offset_seconds))
            records.append(make_revisit(record_id, url, offset_seconds, "ETag: 1"))
        elif n % 2:
            complete_responses.append((url, offset_seconds, record_id))
            records.append(make_response(record_id, url, offset_seconds, "ETag: 1"))
        else:
            records.append(make_response(record_id, url, offset_seconds, status=206))
            records.append(
                make_response(
                    record_id, url, offset_seconds, fields=["WARC-Truncated: length"]
                )
            )
    expected = [
        (
            record_id,
            max(
                (
                    response
                    for response in complete_responses
                    if response[0] == url and response[1] < offset_seconds
                ),
                default=[None],
            )[-1],
        )
        for record_id, url, offset_seconds in revisits
    ]
    with session_settings(spark, {MIN_SPLIT_ROWS_SETTING: 10}):
        assert collect_sorted(
            parse_and_resolve(spark, records).select("record_id", "response_id")
        ) == sort_rows(expected)


def test_handles_duplicate_malformed_and_unsupported_records(spark):
    valid_records = [
        make_response("r", "http://a/", 0, "ETag: 1"),
        make_revisit("twice", "http://a/", 1, "ETag: 1"),
    ]
    undated = make_revisit("undated", "http://a/", 1, "ETag: 1").replace(
        b"2024-01", b"never"
    )
    other_profile = record(
        "revisit",
        "digest",
        "http://a/",
        2,
        b"",
        "WARC-Profile: x/revisit/identical-payload-digest",
    )
    records = [
        *valid_records,
        *valid_records,
        undated,
        other_profile,
        make_revisit("nowhere", "", 1),
        None,
        b"",
        b"\xff\r\n\r\n\xfe",
    ]
    expected = [
        ("nowhere", "no_response"),
        ("twice", "resolved"),
        ("twice", "resolved"),
        ("undated", "no_response"),
    ]
    assert (
        collect_sorted(parse_and_resolve(spark, records).select("record_id", "outcome"))
        == expected
    )


def test_handles_empty_input(spark):
    assert parse_and_resolve(spark, []).collect() == []
