"""Tests for WARC revisit resolution. All archive records are synthetic."""

import random
from collections import Counter
from datetime import timedelta
from itertools import product

from pyspark.sql.functions import col, spark_partition_id

from grantloom.llm import warc_revisits
from grantloom.llm.warc_revisits import canonical_url, resolve_revisits
from tests.llm.support import with_clashing_columns
from tests.support import START, make_df, rows

PROFILES = "http://netpreserve.org/warc/1.1/revisit"


def record(
    record_id,
    url,
    minute,
    status,
    headers=(),
    payload=b"",
    fields=None,
    line_end="\r\n",
):
    block = (
        "".join(
            line + line_end for line in (f"HTTP/1.1 {status}", *headers, "")
        ).encode("latin-1")
        + payload
    )
    warc_fields = {
        "WARC-Type": "revisit" if status == 304 else "response",
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": url,
        "WARC-Date": f"{(START + timedelta(minutes=minute)).isoformat()}Z",
        "WARC-Profile": f"{PROFILES}/server-not-modified" if status == 304 else None,
        "Content-Length": len(block),
    } | (fields or {})
    warc_header = "".join(
        f"{field}: {value}\r\n"
        for field, value in warc_fields.items()
        if value is not None
    )
    return f"WARC/1.1\r\n{warc_header}\r\n".encode() + block + b"\r\n\r\n"


def resolved(spark, records):
    records_df = make_df(spark, "record binary", zip(records))
    return resolve_revisits(
        with_clashing_columns(records_df, "payload", "date", "headers")
    )


def test_revisit_inherits_payload_and_updates_only_allowed_headers(spark):
    payload = b"\xff\x00\r\n\r\n\xe9" * 100_000
    stored_headers = [
        "Content-Type: a/b",
        "Vary: A",
        "vary: B",
        'ETag: "1"',
        "Link: one,\r\n two",
        "Title: caf\xe9",
    ]
    revisit_headers = [
        "VARY: C",
        'etag: W/"1"',
        "Content-Type: c/d",
        "Content-Length: 0",
        "Connection: close",
        "Age:  7 ",
    ]
    response = record("full", "https://WWW.a.test/x/", 0, 200, stored_headers, payload)
    (actual,) = resolved(
        spark,
        [response, record("again", "<http://a.test:80/x#top>", 5, 304, revisit_headers)]
        * 2,
    ).collect()
    assert actual[:6] == (
        "again",
        "a.test/x",
        START + timedelta(minutes=5),
        "resolved",
        "full",
        START,
    )
    assert actual.payload == payload
    retained_headers = ["Content-Type: a/b", "Link: one, two", "Title: caf�"]
    assert [f"{name}: {value}" for name, value in actual.headers] == [
        *retained_headers,
        "VARY: C",
        'etag: W/"1"',
        "Age: 7",
    ]


def test_payload_is_preserved_with_crlf_and_lf_line_endings(spark):
    cases = list(
        product(["\r\n", "\n"], [b"", b"page", b"\npage\n\n", b"\r\npage\r\n\r\nmore"])
    )
    records = [
        record(
            f"{n}-{status}",
            str(n),
            status,
            status,
            ['ETag: "1"'],
            payload * (status == 200),
            line_end=line_end,
        )
        for n, (line_end, payload) in enumerate(cases)
        for status in (200, 304)
    ]
    expected = [(str(n), "resolved", payload) for n, (_, payload) in enumerate(cases)]
    assert (
        rows(resolved(spark, records), "canonical_url", "outcome", "payload")
        == expected
    )


def test_classifies_revisit_outcomes(spark):
    etag = 'ETag: "1"'
    last_modified = "Last-Modified: Monday"
    digest_field = "WARC-Payload-Digest"
    responses = [
        record("old", "u", 1, 200, ['ETag: "0"']),
        record(
            "full",
            "u",
            2,
            200,
            [etag, last_modified],
            b"page",
            {digest_field: "sha1:AA"},
        ),
        record("cut", "u", 3, 200, [etag], fields={"WARC-Truncated": "length"}),
        record("partial", "u", 4, 206, [etag]),
        record("nowhere", None, 0, 200, [etag]),
        record("undated", "u", 0, 200, [etag], fields={"WARC-Date": "soon"}),
    ]
    expected = {
        record("by tag", "u", 9, 304, [etag, "Last-Modified: Friday"]): (
            "resolved",
            "full",
        ),
        record("by date", "u", 9, 304, [last_modified]): ("resolved", "full"),
        record("by digest", "u", 9, 304, fields={digest_field: "SHA1:aa"}): (
            "resolved",
            "full",
        ),
        record("bare", "u", 9, 304, fields={digest_field: "md5:BB"}): (
            "unvalidated",
            "full",
        ),
        record("stale tag", "u", 9, 304, ['ETag: "0"', last_modified]): (
            "validator_mismatch",
            "full",
        ),
        record("other digest", "u", 9, 304, [etag], fields={digest_field: "sha1:BB"}): (
            "validator_mismatch",
            "full",
        ),
        record("other record", "u", 9, 304, [etag], fields={"WARC-Refers-To": "old"}): (
            "validator_mismatch",
            "full",
        ),
        record("same moment", "u", 2, 304, [last_modified]): (
            "validator_mismatch",
            "old",
        ),
        record("too early", "u", 1, 304, [etag]): ("no_earlier_response", None),
        record("no address", None, 9, 304, [etag]): ("no_earlier_response", None),
        record("no date", "u", 9, 304, [etag], fields={"WARC-Date": None}): (
            "no_earlier_response",
            None,
        ),
    }
    other_profile = record(
        "same digest",
        "u",
        9,
        304,
        fields={"WARC-Profile": f"{PROFILES}/identical-payload-digest"},
    )
    actual = resolved(
        spark, [*responses, *expected, other_profile, None, b"", b"\xff no record"]
    ).collect()
    assert len(actual) == len(expected)
    for row in actual:
        (expected_result,) = (
            result
            for raw, result in expected.items()
            if f"ID: {row.record_id}\r".encode() in raw
        )
        assert (row.outcome, row.response_id) == expected_result, row.record_id
        has_content = row.outcome in ("resolved", "unvalidated")
        assert (row.payload, row.headers is not None) == (
            b"page" if has_content else None,
            has_content,
        )


def test_latest_prior_response_matches_brute_force_with_skewed_urls(
    spark, like_a_cluster
):
    rng = random.Random(8)
    urls = [f"http://a.test/{max(0, n)}" for n in range(-30, 30)]
    events = [
        (rng.randrange(200), f"r{n:03d}", rng.choice(urls), rng.random() < 0.1)
        for n in range(900)
    ]
    records = [
        record(
            record_id, url, minute, 200 if is_response else 304, (), record_id.encode()
        )
        for minute, record_id, url, is_response in events
    ]
    expected = []
    for minute, record_id, url, is_response in events:
        prior_responses = [
            event
            for event in events
            if event[3] and event[2] == url and event[0] < minute
        ]
        if not is_response:
            expected.append(
                (
                    record_id,
                    max(prior_responses)[1].encode() if prior_responses else None,
                )
            )
    assert rows(resolved(spark, records), "record_id", "payload") == expected


def test_partitions_scale_with_archive_size_and_spread_hot_key(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(warc_revisits, "TASK_BYTES", 10_000)
    responses = [
        record(f"full{n}", str(n), 0, 200, (), b"page %d" % n) for n in range(300)
    ]
    revisits = [record(str(n), str(max(0, n)), 1, 304) for n in range(-300, 300)]
    actual = rows(
        resolved(spark, responses + revisits),
        spark_partition_id(),
        "record_id",
        "payload",
    )
    assert sorted(row[1:] for row in actual) == sorted(
        (str(n), b"page %d" % max(0, n)) for n in range(-300, 300)
    )
    partition_sizes = Counter(partition_id for partition_id, *_ in actual)
    assert (
        len(partition_sizes) == sum(map(len, responses + revisits)) // 10_000 + 1
        and max(partition_sizes.values()) < 150
    )


def test_canonicalizes_urls(spark):
    expected = {
        "HTTPS://user@WWW.A.test:443/Path/?z=1&utm_source=x&&a=2#f": "a.test/Path?a=2&z=1",
        "http://a.test.": "a.test",
        "http://a.test:443/?gclid=1": "a.test:443",
        "http://[::1]:80/www.x": "[::1]/www.x",
        "http://a.test/%7eann/%41%2f%c3%a9%zz%?q=%31%26": "a.test/~ann/A%2F%C3%A9%zz%?q=1%26",
        "http://a.test/../a/./b/%2E%2E/.c?d=/../": "a.test/a/.c?d=/../",
        "dns:a.test": "dns:a.test",
        "file:/%7e/../a": "file:/%7e/../a",
        " ": None,
        None: None,
    }
    actual_df = make_df(spark, "url string", zip(expected)).select(
        "url", canonical_url(col("url"))
    )
    assert dict(actual_df.collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert resolved(spark, []).isEmpty()
