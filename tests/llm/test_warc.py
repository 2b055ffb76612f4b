"""Tests for records derived from WARC responses and for archive file round trips.

All records are synthetic, and some are deliberately malformed.
"""

import base64
import gzip
import hashlib
import json
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, raise_error

from visitloom.llm.warc import payloads
from visitloom.llm.warc.archives import (
    find_archives,
    read_archives,
    write_archives,
    list_written_archives,
)
from visitloom.llm.warc.derivatives import derive_records
from visitloom.llm.warc.payloads import decode_text, parse_html
from visitloom.llm.warc.records import Record
from visitloom.runtime import create_local_dataframe

PAGE = """<!DOCTYPE html><title>Caf&eacute;</title><meta name=robots content='none'>
<style>p{}</style><script>var a = "</p>";</script><!-- <p>no</p> -->
<P>One <b>bo</b>ld
 word<br>1 < 2 &amp; <a title="a>b" HREF="/x?a=1&amp;b=2">ü</a>"""
EXPECTED_TEXT = "Café\nOne bold word\n1 < 2 & ü"


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_response_record(
    record_id, body, *http_headers, kind="response", payload=None
):
    warc_headers = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", "2020-02-02T00:00:00Z"),
        ("WARC-Target-URI", f"http://example.org/{record_id}"),
        ("WARC-Payload-Digest", sha1(body if payload is None else payload)),
        ("X-Crawler", "made up"),
    ]
    http_head = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""])
    return Record(warc_headers, http_head.encode() + body).to_bytes()


def test_parse_html_extracts_visible_text_and_links():
    page = parse_html(PAGE)
    assert (page.text, page.title) == (EXPECTED_TEXT, "Café")
    assert page.metas == [{"name": "robots", "content": "none"}]
    assert page.links == [{"path": "A@/href", "url": "/x?a=1&b=2"}]


@pytest.mark.parametrize(
    "opening", ["<", "<a ", '<a x="', "<!--", "<script>", "<script ", "&"]
)
def test_parse_html_handles_repeated_unclosed_markup_in_one_pass(opening):
    assert parse_html("start " + opening * 100_000).text.startswith("start")


def test_derived_records_are_linked_and_preserve_headers_and_digests(spark):
    html_header = "Content-Type: text/html"
    gzipped = gzip.compress(PAGE.encode("latin-1"))
    chunked = b"5\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    encoding_headers = (
        f"{html_header};\r\n charset=latin-1",
        "Content-Encoding: gzip",
        "Transfer-Encoding: chunked",
    )
    sources = {
        "plain": build_response_record(
            "plain", PAGE.encode(), html_header, "Set-Cookie: a", "Set-Cookie: b"
        ),
        "coded": build_response_record(
            "coded", chunked, *encoding_headers, payload=gzipped
        ),
        "long": build_response_record(
            "long", b"x" * 5_000_000, "Content-Type: text/plain; charset=unheard-of"
        ),
        "empty": build_response_record("empty", b"", html_header),
        "altered": build_response_record(
            "altered", b"<p>new", html_header, payload=b"<p>old"
        ),
        "garbled": build_response_record(
            "garbled", b"\xff\xff", html_header, "Content-Encoding: gzip"
        ),
        "image": build_response_record("image", b"\x89PNG", "Content-Type: image/png"),
    }
    edge_cases = [
        sources["empty"],
        build_response_record("r", b"", kind="request"),
        None,
        sources["plain"][:-20],
    ]
    rows = [(raw, "mine") for raw in [*sources.values(), *edge_cases]]
    derived = derive_records(
        create_local_dataframe(spark, rows, "record binary, problem string")
    ).collect()
    assert Counter((row.refers_to, row.problem) for row in derived) == {
        **{(name, None): 2 for name in ("plain", "coded", "long")},
        ("empty", None): 4,
        ("altered", "digest mismatch"): 2,
        ("garbled", "undecodable payload"): 1,
        ("image", None): 1,
        (None, "malformed record"): 2,
    }

    records = {
        (name, kind): Record.parse(bytes(raw)) for kind, name, _, raw in derived if raw
    }
    texts = {
        name: r.block.decode()
        for (name, kind), r in records.items()
        if kind == "conversion"
    }
    assert texts.pop("long") == "x" * 5_000_000
    assert texts == {
        "plain": EXPECTED_TEXT,
        "coded": EXPECTED_TEXT,
        "empty": "",
        "altered": "new",
    }
    for (name, kind), record in records.items():
        headers, source_headers = dict(record.headers), dict(
            Record.parse(sources[name]).headers
        )
        assert headers["WARC-Refers-To"] == name
        assert headers["WARC-Block-Digest"] == sha1(record.block)
        assert (
            headers["WARC-Source-Payload-Digest"]
            == source_headers["WARC-Payload-Digest"]
        )
        assert all(
            headers[key] == source_headers[key]
            for key in ("WARC-Date", "WARC-Target-URI")
        )
        if kind == "conversion":
            metadata_headers = dict(records[name, "metadata"].headers)
            assert headers["WARC-Concurrent-To"] == metadata_headers["WARC-Record-ID"]

    envelope = json.loads(records["plain", "metadata"].block)["Envelope"]
    assert (
        list(map(tuple, envelope["WARC-Headers"]))
        == Record.parse(sources["plain"]).headers
    )
    assert envelope["HTTP-Headers"][1:] == [["Set-Cookie", "a"], ["Set-Cookie", "b"]]


def test_archive_round_trip_preserves_record_bytes(spark, tmp_path):
    raw_records = [
        build_response_record(str(n), b"\r\n\r\nWARC/1.1\r\n" * n) for n in range(40)
    ]
    rows = [*(("response", raw) for raw in raw_records), (None, None)]
    records_df = create_local_dataframe(
        spark, rows, "warc_type string, record binary"
    ).repartition(2)
    manifest = write_archives(
        records_df, str(tmp_path / "a b"), file_bytes=3000
    ).collect()
    assert len(manifest) > 2
    assert sum(file.n_records for file in manifest) == 40
    stored = read_archives(
        list_written_archives(spark, str(tmp_path / "a b"))
    ).collect()
    assert sorted(bytes(row.record) for row in stored) == sorted(raw_records)
    assert all(row.digest_matches for row in stored)


def test_truncated_archive_yields_valid_records_and_null_marker(spark, tmp_path):
    first = build_response_record("1", b"first")
    second = build_response_record("2", b"second")
    (tmp_path / "a b.warc").write_bytes(first + second[:-9])
    (tmp_path / "c.warc.gz").write_bytes(
        gzip.compress(first) + gzip.compress(second)[:-30]
    )
    rows = read_archives(find_archives(spark, f"{tmp_path}/*.warc*")).collect()
    assert Counter(row.record and bytes(row.record) for row in rows) == {
        first: 2,
        None: 2,
    }


def test_failed_write_can_be_retried_in_same_directory(spark, tmp_path):
    raw_records = [build_response_record(str(n), b"body") for n in range(6)]
    output_dir = str(tmp_path / "archives")
    records_df = create_local_dataframe(
        spark, zip(raw_records), "record binary"
    ).withColumn("warc_type", lit("response"))
    failing_df = spark.range(1).select(
        raise_error(col("id")).cast("binary"), lit("response")
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        write_archives(records_df.union(failing_df), output_dir)
    write_archives(records_df, output_dir)
    stored = read_archives(list_written_archives(spark, output_dir)).collect()
    assert sorted(bytes(row.record) for row in stored) == sorted(raw_records)


@pytest.mark.parametrize(
    ("coding", "payload", "text"),
    [
        ("gzip", gzip.compress(b"one ") + gzip.compress(b"two"), "one two"),
        ("gzip", gzip.compress(b"padded") + b"\r\n", "padded"),
        ("gzip", gzip.compress(PAGE.encode())[:-20], None),
        ("gzip", gzip.compress(b"one") + gzip.compress(b"two")[:-3], None),
        ("gzip", gzip.compress(b"x" * 600) * 2, None),
        ("gzip", b"", ""),
        ("deflate", zlib.compress(b"wrapped"), "wrapped"),
        ("deflate", zlib.compress(b"bare", wbits=-15), "bare"),
        ("unheard-of", b"text", None),
    ],
    ids=range(9),
)
def test_compressed_payload_decodes_fully_or_returns_none(
    monkeypatch, coding, payload, text
):
    monkeypatch.setattr(payloads, "MAX_INFLATED_BYTES", 1000)
    assert decode_text(payload, {"content-encoding": coding}) == text


def test_derived_records_inherit_warc_truncated_header(spark):
    headers = [("WARC-Type", "response"), ("WARC-Truncated", "length")]
    raw = Record(headers, b"HTTP/1.1 200 OK\r\n\r\n<p>The start of").to_bytes()
    derived = derive_records(
        create_local_dataframe(spark, [(raw,)], "record binary")
    ).collect()
    truncation_reasons = [
        dict(Record.parse(bytes(row.record)).headers).get("WARC-Truncated")
        for row in derived
    ]
    assert truncation_reasons == ["length", "length"]
