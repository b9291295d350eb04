"""Tests for WARC parsing and revisit resolution. All sites, records and corrupt files are synthetic."""

import gzip
import random

from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.llm.made_up import with_conflicting_columns
from tests.made_up import create_df
from tillfold.llm.revisits import _prefilter_responses, canonical_url, resolve_revisits
from tillfold.llm.warc import parse_warc, read_warc

NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/server-not-modified"
)
MONDAY, FRIDAY = (
    f"Last-Modified: {day} Jan 2025 00:00:00 GMT" for day in ("Mon, 06", "Fri, 10")
)


def make_warc_record(record_type, name, url, second, block, *fields):
    date = (
        f"2025-02-01T00:{second // 60:02}:{second % 60:02}Z"
        if second is not None
        else "soon"
    )
    header_lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: <{name}>",
        f"WARC-Date: {date}",
        *fields,
    ]
    header_lines += [f"WARC-Target-URI: {url}"] * bool(url) + [
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(header_lines).encode() + block + b"\r\n\r\n"


def response(name, url, second, *headers, status=200, body=None, fields=()):
    header_bytes = "\r\n".join(
        [f"HTTP/1.1 {status} Whatever", *headers, "", ""]
    ).encode()
    return make_warc_record(
        "response",
        name,
        url,
        second,
        header_bytes + (name.encode() if body is None else body),
        *fields,
    )


def revisit(name, url, second, *headers):
    header_bytes = "\r\n".join(["HTTP/1.1 304 Not Modified", *headers, "", ""]).encode()
    return make_warc_record(
        "revisit", name, url, second, header_bytes * bool(headers), NOT_MODIFIED
    )


def parse_warc_contents(spark, *contents):
    return parse_warc(
        create_df(spark, [(content,) for content in contents], "content binary")
    )


def test_reads_files_up_to_first_corrupt_record(spark, tmp_path):
    warc_like_payload = b"\xff\r\n\r\nWARC/1.0\r\n" * 100_000
    first_record = response(
        "a", "http://a.example/", 1, "Long: one", "\ttwo", body=warc_like_payload
    )
    (tmp_path / "plain.warc").write_bytes(
        first_record
        + make_warc_record("warcinfo", "b", None, 2, b"x: y")
        + first_record[:-50]
    )
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(gzip.compress(response(n, "u", 3)) for n in "cd")
    )
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(first_record)[:40])
    (tmp_path / "other.txt").write_bytes(b"not an archive")
    records = read_warc(spark, str(tmp_path))
    assert collect_sorted_rows(
        records.filter("problem IS NULL"), "record_id", "status", "headers", "payload"
    ) == [
        ("a", 200, [("Long", "one two")], warc_like_payload),
        ("b", None, [], b"x: y"),
        ("c", 200, [], b"c"),
        ("d", 200, [], b"d"),
    ]
    assert records.filter("problem IS NOT NULL").count() == 3


def test_canonicalizes_urls(spark):
    cases = {
        "HTTP://user@WWW.Site.Example:80#top": "site.example/",
        " https://site.example.:443/A/?b=2&utm_source=x&a=1&&gclid ": "site.example/A/?a=1&b=2",
        "http://site.example:443/?": "site.example:443/",
        "http://m.site.example?utm=1": "m.site.example/?utm=1",
        "http://site.example/%7eme/%41%2fb%c3%a9/5%/%zz?b=%2d&%61=%26": (
            "site.example/~me/A%2Fb%C3%A9/5%/%zz?a=%26&b=-"
        ),
        "http://site.example/a/./b/../../../c//d.../%2E%2e/e/..?up=../": "site.example/c//?up=../",
        "dns:Site.example": "dns:Site.example",
        " ": None,
        None: None,
    }
    urls = create_df(spark, [(url,) for url in cases], "url string")
    assert (
        dict(
            collect_sorted_rows(
                urls.withColumn("canonical", canonical_url(F.col("url")))
            )
        )
        == cases
    )


def test_checks_etag_and_last_modified_validators(spark):
    cases = [
        (['ETag: "1"'], ['etag: "1"'], "resolved"),
        (['ETag: "1"'], ['ETag: W/"1"'], "resolved"),
        (['ETag: W/"1"'], ['ETag: W/"1"'], "resolved"),
        (['ETag: W/"1"'], ['ETag: "1"'], "validator_mismatch"),
        (['ETag: "1"', MONDAY], ['ETag: "2"', MONDAY], "validator_mismatch"),
        (['ETag: "1"', MONDAY], [MONDAY], "resolved"),
        ([MONDAY], [FRIDAY], "validator_mismatch"),
        ([MONDAY], ["Last-Modified: Monday, 06-Jan-25 00:00:00 GMT"], "resolved"),
        ([MONDAY], ["Last-Modified: Mon Jan  6 00:00:00 2025"], "resolved"),
        ([MONDAY], ["Last-Modified: Mon Jan  6 00:00:01 2025"], "validator_mismatch"),
        ([MONDAY], ['ETag: "1"'], "unverified"),
        ([MONDAY], [], "unverified"),
        ([], [], "resolved"),
    ]
    archives = [
        response("page", f"http://{n}.example", 1, *original_headers)
        + revisit(n, f"https://{n}.example/", 2, *revisit_headers)
        for n, (original_headers, revisit_headers, _) in enumerate(cases)
    ]
    resolved_df = resolve_revisits(parse_warc_contents(spark, *archives))
    assert collect_sorted_rows(
        resolved_df, "record_id", "outcome", "payload"
    ) == sorted(
        (str(n), outcome, b"page" if outcome == "resolved" else None)
        for n, (*_, outcome) in enumerate(cases)
    )


def test_only_permitted_headers_are_merged(spark):
    original_headers = [
        "Content-Length: 4",
        "Content-Encoding: br",
        "Set-Cookie: a",
        "set-cookie: b",
        "Hop: old",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "Content-Encoding: gzip",
        "SET-COOKIE: c",
        "Connection: x, Hop",
        "Hop: new",
    ]
    records = parse_warc_contents(
        spark,
        response("page", "u", 1, *original_headers),
        revisit("304", "u", 2, *revisit_headers, "Vary: *"),
    )
    assert [
        ": ".join(header) for header in resolve_revisits(records).first().headers
    ] == [
        "Content-Length: 4",
        "Content-Encoding: br",
        "Hop: old",
        "SET-COOKIE: c",
        "Vary: *",
    ]


def test_skewed_urls_match_brute_force_lookup(cramped):
    rng = random.Random(0)
    fetches = [
        (
            f"{n:03}",
            rng.choice(["hot", "hot", "warm", f"cold{n % 9}"]),
            rng.randrange(40),
            n % 7 == 0,
        )
        for n in range(200)
    ]
    archives = [
        (response if is_response else revisit)(name, url, second)
        for name, url, second, is_response in fetches
    ]

    def find_original_payload(url, second):
        captures = [
            (fetched_at, name.encode())
            for name, fetch_url, fetched_at, is_response in fetches
            if is_response and fetch_url == url
        ]
        return max(
            (capture for capture in captures if capture[0] < second), default=(0, None)
        )[1]

    expected = [
        (name, find_original_payload(url, second))
        for name, url, second, is_response in fetches
        if not is_response
    ]
    assert (
        collect_sorted_rows(
            resolve_revisits(parse_warc_contents(cramped, *archives)),
            "record_id",
            "payload",
        )
        == expected
    )


def test_prefilter_keeps_all_revisited_responses_with_few_false_positives(spark):
    responses = spark.range(100_000).withColumn("capture", F.xxhash64("id"))
    candidates_df = _prefilter_responses(
        responses, responses.filter("id < 5000"), wanted=5000
    )
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id < 5000)", "count_if(id >= 5000)"
    ).first()
    assert true_positives == 5000 and false_positives < 0.07 * 95_000


def test_handles_edge_case_records(spark):
    records = parse_warc_contents(
        spark,
        None,
        b"",
        b"damaged",
        *[response("whole", "u", 1, body=b"")] * 2,
        response("partial", "u", 2, status=206),
        response("cut", "u", 3, fields=["WARC-Truncated: length"]),
        response("undated", "u", None),
        response("nowhere", None, 1),
        *[revisit("twice", "u", 9)] * 2,
        response("bare", "u", 9, status=304),
        revisit("no url", None, 9),
        revisit("no time", "u", None),
        make_warc_record(
            "revisit",
            "same digest",
            "u",
            9,
            b"",
            "WARC-Profile: x/identical-payload-digest",
        ),
    )
    resolved_df = resolve_revisits(
        with_conflicting_columns(records, "capture", "outcome", "canonical_url", "salt")
    )
    assert collect_sorted_rows(
        resolved_df, "record_id", "original_id", "outcome", "payload"
    ) == [
        ("bare", "whole", "resolved", b""),
        ("no time", None, "no_original", None),
        ("no url", None, "no_original", None),
        *[("twice", "whole", "resolved", b"")] * 2,
    ]


def test_handles_empty_input(spark):
    assert resolve_revisits(parse_warc_contents(spark)).collect() == []
