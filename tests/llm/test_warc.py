"""Tests for WARC I/O, URLs and revisits. All records are synthetic, some deliberately corrupt."""

import gzip
import random
import re
from datetime import datetime, timedelta

from pyspark.sql.functions import col

from staycast.llm.revisits import NOT_MODIFIED_PROFILE, resolve_revisits
from staycast.llm.urls import canonical_url
from staycast.llm.warc import WARC_RECORD_SCHEMA, read_warc, write_warc
from tests.llm.corpus import sorted_tuples, executed_plan, with_clashing_columns

URL = "http://example.com/"


def on(day):
    return None if day is None else datetime(2024, 1, 1) + timedelta(days=day)


def response(
    name, day, headers=(), url=URL, status=200, truncated=None, payload=b"page"
):
    return (
        name,
        "response",
        url,
        on(day),
        None,
        None,
        truncated,
        status,
        headers,
        payload,
    )


def revisit(name, day, headers=(), url=URL, profile=NOT_MODIFIED_PROFILE):
    return name, "revisit", url, on(day), profile, None, None, 304, headers, b""


def resolved(spark, records):
    df = with_clashing_columns(
        spark.createDataFrame(records, WARC_RECORD_SCHEMA), "original", "stored"
    )
    return resolve_revisits(df).collect()


def test_canonical_urls(spark):
    cases = {
        "HTTP://Example.COM": URL,
        " <http://example.com:80/#top> ": URL,
        "https://Me@example.com:443/A": "https://Me@example.com/A",
        "https://example.com:80/a//b/": "https://example.com:80/a//b/",
        "http://example.com/a/./b/../../../c/d/..": f"{URL}c/",
        "http://example.com/%7euser%2f%c3%a9%zz%": f"{URL}~user%2F%C3%A9%zz%",
        "http://example.com?b=2&utm_source=x&a=9&a=1&&gclid=1": f"{URL}?a=9&a=1&b=2",
        "http://example.com/?utm_medium=feed": URL,
        "example.com/a": None,
        "": None,
        None: None,
    }
    urls = spark.createDataFrame([(url,) for url in cases], "url string")
    assert dict(urls.select("url", canonical_url(col("url"))).collect()) == cases


def test_revisit_join_matches_brute_force_with_skewed_url_across_blocks(spark):
    session = spark.newSession()
    rng = random.Random(1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    pages = [0] * 20 + list(range(20))
    events = [
        (f"{n:04}", rng.choice(pages), rng.randrange(60), n % 3 == 0)
        for n in range(600)
    ]
    records = [
        (response if is_response else revisit)(
            record_id, day, url=f"{URL}{page}{rng.choice(['', '#x', '?'])}"
        )
        for record_id, page, day, is_response in events
    ]
    expected = []
    for record_id, page, day, _ in (event for event in events if not event[3]):
        prior_responses = [
            (d, n)
            for n, p, d, is_response in events
            if is_response and p == page and d < day
        ]
        expected.append(
            (record_id, max(prior_responses)[1] if prior_responses else None)
        )
    actual = resolved(session, records)
    assert sorted((row.record_id, row.refers_to) for row in actual) == expected


def test_cache_validators_determine_resolution(spark):
    date = ("Last-Modified", "Monday")
    later_date = ("last-modified", "Tuesday")
    strong_etag = ("ETag", '"1"')
    weak_etag = ("etag", 'W/"1"')
    other_etag = ("ETag", '"2"')
    cases = [
        ([strong_etag], [strong_etag], "resolved"),
        ([strong_etag], [weak_etag], "resolved"),
        ([weak_etag], [weak_etag], "resolved"),
        ([weak_etag], [strong_etag], "validator_mismatch"),
        ([strong_etag, date], [other_etag, date], "validator_mismatch"),
        ([strong_etag, date], [strong_etag, later_date], "resolved"),
        ([strong_etag, date], [date], "resolved"),
        ([date], [later_date], "validator_mismatch"),
        ([strong_etag], [], "no_validator"),
        ([date], [strong_etag], "no_validator"),
        (None, None, "resolved"),
    ]
    records = []
    for n, (stored_headers, revisit_headers, _) in enumerate(cases):
        records += [
            response("r", 1, stored_headers, f"{URL}{n}"),
            revisit(str(n), 2, revisit_headers, f"{URL}{n}"),
        ]
    actual = sorted(resolved(spark, records), key=lambda row: int(row.record_id))
    assert [row.resolution for row in actual] == [case[2] for case in cases]
    assert all(
        (row.payload == b"page") == (row.resolution == "resolved") for row in actual
    )


def test_header_merging_and_edge_case_records(spark):
    stored_headers = [
        ("Content-Length", "9"),
        ("Link", "a"),
        ("Link", "b"),
        ("X-Hop", "old"),
        (None, "?"),
    ]
    revisit_headers = [
        ("content-length", "0"),
        ("link", "c"),
        ("Age", "1"),
        ("X-Hop", "new"),
        None,
    ]
    revisit_headers.append(("Connection", "close, x-hop"))
    original = response("full", 1, stored_headers, payload=b"\x00\xff" * 1_000_000)
    records = [
        original,
        original,
        response("cut", 2, truncated="length"),
        response("gone", 3, status=404),
    ]
    records += [
        response("undated", None),
        response(None, 9, payload=None),
        (None,) * 10,
    ]
    records += [revisit("a", 4, revisit_headers)] * 2 + [
        revisit("b", 1),
        revisit("c", None),
    ]
    records += [
        revisit("d", 4, url=None),
        revisit(None, 10),
        revisit("e", 4, profile="digest"),
    ]

    actual = resolved(spark, records)
    assert sorted_tuples(
        (row.record_id, row.refers_to, row.payload) for row in actual
    ) == sorted_tuples(
        [
            *[("a", "full", original[-1])] * 2,
            *[(x, None, None) for x in "bcd"],
            (None, None, b""),
        ]
    )
    merged_headers = next(row.http_headers for row in actual if row.record_id == "a")
    assert merged_headers == [
        ("Content-Length", "9"),
        ("X-Hop", "old"),
        ("link", "c"),
        ("Age", "1"),
    ]


def test_records_round_trip_through_warc_files(spark, tmp_path):
    embedded_record = b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\xff"
    records = [
        response(f"<urn:{n}>", n / 7, [("A", "é: 1"), ("A", "")]) for n in range(300)
    ]
    records += [
        response("big", 1, [], payload=embedded_record * 200_000),
        revisit("<urn:r>", None, []),
    ]
    records.append((None, "warcinfo", *[None] * 7, b"HTTP/1.1 200 is only text here"))
    expected = spark.createDataFrame(records, WARC_RECORD_SCHEMA)
    output_dir = write_warc(with_clashing_columns(expected), str(tmp_path / "my crawl"))
    result = read_warc(spark, output_dir)
    assert sorted_tuples(result.drop("error").collect()) == sorted_tuples(
        expected.collect()
    )


def test_reader_reports_corrupt_records_and_continues(spark, tmp_path):
    block = b"HTTP/1.0 200 OK\nServer: one\n two\n\nbody"
    header = b"WARC/1.0\r\ncontent-type: application/http\r\nWARC-Date: soon\r\nContent-Length: %d"
    record = header % len(block) + b"\r\n\r\n" + block + b"\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(
        record + b"junk\nmore\n" + record + record[:-9]
    )
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(record) + gzip.compress(record)[:20]
    )
    rows = read_warc(spark, str(tmp_path)).collect()
    valid_rows = [(x.warc_date, x.http_headers, x.payload) for x in rows if not x.error]
    assert valid_rows == [(None, [("Server", "one two")], b"body")] * 3
    assert len(rows) == 6


def test_resolves_empty_archive_without_broadcasting_payloads(spark):
    archive = write_warc(spark.createDataFrame([], WARC_RECORD_SCHEMA))
    revisits = resolve_revisits(read_warc(spark, archive))
    assert revisits.count() == 0
    assert re.search(r"\w+Join", executed_plan(revisits))[0] == "SortMergeJoin"
