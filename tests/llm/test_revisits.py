import gzip
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from weathermart.llm import skew
from weathermart.llm.revisits import resolve_revisits
from weathermart.llm.warc import parse_records, read_warc

# All records are synthetic, including the corrupt ones.
START = datetime(2024, 3, 9)


def record(name, url, hours, record_type, block, *fields):
    header_lines = [
        "WARC/1.1",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {name}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {'never' if hours is None else (START + timedelta(hours=hours)).isoformat()}Z",
        *fields,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*header_lines, "", ""]).encode() + block + b"\r\n\r\n"


def make_http_response(status, headers, payload=b""):
    return (
        "\r\n".join([f"HTTP/1.1 {status} Reason", *headers, "", ""]).encode() + payload
    )


def make_response_record(
    name, url, hours, headers=('ETag: "v"',), payload=b"body", status=200, fields=()
):
    return record(
        name,
        url,
        hours,
        "response",
        make_http_response(status, headers, payload),
        *fields,
    )


def make_revisit_record(
    name, url, hours, headers=('ETag: "v"',), profile="server-not-modified", fields=()
):
    return record(
        name,
        url,
        hours,
        "revisit",
        make_http_response(304, headers),
        f"WARC-Profile: revisit/{profile}",
        *fields,
    )


def resolve(spark, records):
    parsed_df = parse_records(
        spark.createDataFrame([(raw,) for raw in records], "record binary")
    )
    return resolve_revisits(
        parsed_df.withColumns({"url": F.lit(1), "content": F.lit(2)})
    ).collect()


@pytest.mark.parametrize(
    ("step_hours", "rows_per_salt"), [(1, skew.ROWS_PER_SALT), (1 / 1024, 1)]
)
def test_as_of_join_matches_brute_force(spark, monkeypatch, step_hours, rows_per_salt):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", rows_per_salt)
    rng = random.Random(0)
    pages = [rng.choice([0, rng.randrange(30)]) for _ in range(900)]
    captures = [
        (f"{i:04d}", page, rng.randrange(200) * step_hours, rng.random() < 0.2)
        for i, page in enumerate(pages)
    ]
    responses = [
        (page, hours, record_id.encode())
        for record_id, page, hours, is_response in captures
        if is_response
    ]
    records, expected = [], {}
    for record_id, page, hours, is_response in captures:
        url = (
            rng.choice(
                [
                    "http://site.test/%d",
                    "HTTPS://www.Site.test:443/%d#top",
                    "<http://site.test/%d>",
                ]
            )
            % page
        )
        records.append(
            make_response_record(record_id, url, hours, payload=record_id.encode())
            if is_response
            else make_revisit_record(record_id, url, hours)
        )
        if not is_response:
            prior_responses = [
                (other_hours, payload)
                for other_page, other_hours, payload in responses
                if other_page == page and other_hours < hours
            ]
            expected[record_id] = max(prior_responses, default=(0, None))[1]
    assert {row.record_id: row.payload for row in resolve(spark, records)} == expected


def test_resolution_status_for_validators_and_edge_case_records(spark):
    etag = 'ETag: "v"'
    weak_etag = 'etag: W/"v"'
    last_modified = "Last-Modified: Monday"
    cases = [
        ({"headers": [etag]}, {"headers": [weak_etag]}, "resolved"),
        ({"headers": [weak_etag]}, {"headers": [etag]}, "validator_mismatch"),
        (
            {"headers": [etag, last_modified]},
            {"headers": ['ETag: "w"', last_modified]},
            "validator_mismatch",
        ),
        ({"headers": [etag, last_modified]}, {"headers": [last_modified]}, "resolved"),
        (
            {"headers": [last_modified]},
            {"headers": ["Last-Modified: Friday"]},
            "validator_mismatch",
        ),
        ({"headers": []}, {}, "validator_mismatch"),
        ({}, {"headers": []}, "unverified"),
        (
            *({"fields": [f"WARC-Payload-Digest: sha1:{digest}"]} for digest in "AB"),
            "validator_mismatch",
        ),
        ({"status": 206}, {}, "no_earlier_response"),
        ({"fields": ["WARC-Truncated: length"]}, {}, "no_earlier_response"),
    ]
    records = [
        None,
        b"",
        b"\xff junk",
        make_revisit_record("x", "no url", 1),
        make_revisit_record("y", "http://site.test/0", None),
    ]
    records.append(
        make_revisit_record(
            "other kind", "http://site.test/0", 1, profile="identical-payload-digest"
        )
    )
    for i, (response_kwargs, revisit_kwargs, _) in enumerate(cases):
        url = f"http://site.test/{i}"
        records += [
            make_response_record("r", url, 0, **response_kwargs),
            make_revisit_record(str(i), url, 1, **revisit_kwargs),
        ]
    expected = [
        *((str(i), case[2]) for i, case in enumerate(cases)),
        ("x", "malformed"),
        ("y", "malformed"),
    ]
    rows = resolve(spark, records * 2)
    assert sorted((row.record_id, row.resolution) for row in rows) == sorted(
        expected * 2
    )
    assert all(
        (row.payload == b"body") == (row.resolution in ("resolved", "unverified"))
        for row in rows
    )


def test_only_permitted_headers_are_merged(spark):
    response_headers = [
        'ETag: "v"',
        "Content-Length: 4",
        "Vary: a",
        "Vary: b",
        "X-Hop: old",
        "Server: one\r\n  two",
    ]
    revisit_headers = [
        'ETag: "v"',
        "content-length: 0",
        "vary: c",
        "Connection: close, X-Hop",
        "X-Hop: new",
        "Age: 1",
    ]
    payload = bytes(range(256)) * 20_000
    url = "http://site.test/"
    (row,) = resolve(
        spark,
        [
            make_response_record("r", url, 0, response_headers, payload),
            make_revisit_record("v", url, 1, revisit_headers),
        ],
    )
    expected_headers = [
        "Content-Length: 4",
        "X-Hop: old",
        "Server: one two",
        'ETag: "v"',
        "vary: c",
        "Age: 1",
    ]
    assert ([f"{name}: {value}" for name, value in row.headers], row.payload) == (
        expected_headers,
        payload,
    )


def test_empty_input_returns_no_rows(spark):
    assert resolve(spark, []) == []


def test_reads_plain_gzipped_and_truncated_files(spark, tmp_path):
    nested_record = make_response_record("inner", "http://site.test/", 0)
    a, b, c, d = (
        make_response_record(
            record_id, "http://site.test/", 26.5, payload=nested_record
        )
        for record_id in "abcd"
    )
    (tmp_path / "plain.warc").write_bytes(a + b"stray line\r\n" + b + c[:-30])
    (tmp_path / "members.warc.gz").write_bytes(
        gzip.compress(c) + gzip.compress(d) + gzip.compress(a)[:40]
    )
    rows = read_warc(spark, str(tmp_path)).orderBy("record_id").collect()
    assert [row.record_id for row in rows] == [None, None, "a", "b", "c", "d"]
    assert {(row.payload, row.captured_at) for row in rows[2:]} == {
        (nested_record, datetime(2024, 3, 10, 2, 30))
    }
