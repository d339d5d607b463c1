"""WARC processing tests using synthetic records, some of which are deliberately corrupted."""

import base64
import gzip
import hashlib
import io
import json
import random
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quotacast.llm.archives import split_records
from quotacast.llm.responses import MAX_DECOMPRESSED_BYTES, decode_response, parse_html
from quotacast.llm.warc import build_derivatives, read_records, write_derivatives

PAGE_HTML = """<!DOCTYPE html><html><head><title>A &amp; B</title><script>var end = "</p>";</script></head>
<body><!-- <p>hidden</p> --><p>Caf&eacute; <b>op</b>en,
1 < 2<br>today</p><a title="x>y" HREF='/next?a=1&amp;b=2'>next</a></body></html>"""
EXPECTED_TEXT = "Café open, 1 < 2\ntoday\nnext"


def sha1(content):
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def make_warc_record(
    name, payload, http_headers="Content-Type: text/html", status=200, kind="response"
):
    block = f"HTTP/1.1 {status} Reason\r\n{http_headers}\r\n\r\n".encode() + payload
    warc_headers = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{name}>\r\nWARC-Date: 2020-02-02T00:00:00Z\r\n"
        f"WARC-Target-URI: http://example.org/{name}\r\nWARC-Block-Digest: {sha1(block)}\r\n"
        f"WARC-Payload-Digest: {sha1(payload)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_headers.encode() + block + b"\r\n\r\n"


def parse_warc_record(record):
    raw_headers, _, body = record.partition(b"\r\n\r\n")
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    block = body[: int(headers["Content-Length"])]
    assert body == block + b"\r\n\r\n" and headers["WARC-Block-Digest"] == sha1(block)
    return headers, block.decode()


def derive_from_records(spark, records):
    return build_derivatives(
        spark.createDataFrame(
            [(record, "extra") for record in records], "record binary, text string"
        )
    )


def test_derivatives_reference_source_and_preserve_headers_and_digests(spark):
    source = make_warc_record(
        "a",
        PAGE_HTML.encode(),
        "Content-Type: text/html\r\nVary: one\r\nVary: two,\r\n three",
    )
    (wat_headers, envelope), (wet_headers, text) = (
        parse_warc_record(row.record)
        for row in derive_from_records(spark, [source]).collect()
    )
    for headers, warc_type in ((wat_headers, "metadata"), (wet_headers, "conversion")):
        assert (headers["WARC-Type"], headers["WARC-Refers-To"]) == (
            warc_type,
            "<urn:a>",
        )
        assert (headers["WARC-Target-URI"], headers["WARC-Date"]) == (
            "http://example.org/a",
            "2020-02-02T00:00:00Z",
        )
        assert headers["WARC-Source-Payload-Digest"] == sha1(PAGE_HTML.encode())
    assert (
        text == EXPECTED_TEXT
        and wat_headers["WARC-Record-ID"] != wet_headers["WARC-Record-ID"]
    )
    envelope = json.loads(envelope)["Envelope"]
    assert envelope["WARC-Header-Metadata"] == parse_warc_record(source)[0]
    assert envelope["Payload-Metadata"]["HTTP-Response-Metadata"] == {
        "Status": 200,
        "Headers": {"Content-Type": "text/html", "Vary": "one, two, three"},
        "Entity-Length": len(PAGE_HTML),
        "Entity-Digest": sha1(PAGE_HTML.encode()),
        "HTML-Metadata": {"Title": "A & B", "Links": ["/next?a=1&b=2"]},
    }


def test_build_derivatives_handles_edge_case_records(spark):
    gzipped = gzip.compress(PAGE_HTML.encode())
    chunked = b"5\r\n%s\r\n%x;note\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    cases = {
        "packed": (
            make_warc_record(
                "packed",
                chunked,
                "Transfer-Encoding: chunked\r\nContent-Encoding: gzip",
            ),
            EXPECTED_TEXT,
            True,
        ),
        "latin": (
            make_warc_record(
                "latin", b"<caf\xe9>", "content-type: text/plain; charset=ISO-8859-1"
            ),
            "<café>",
            True,
        ),
        "meta": (make_warc_record("meta", b"<meta charset=cp1252>\x80"), "€", True),
        "unknown": (
            make_warc_record("unknown", b"<meta charset=nonesuch>\xff"),
            "\N{REPLACEMENT CHARACTER}",
            True,
        ),
        "empty": (make_warc_record("empty", b""), "", True),
        "long": (
            make_warc_record("long", b"<p>line</p>" * 200_000),
            "\n".join(["line"] * 200_000),
            True,
        ),
        "image": (
            make_warc_record("image", b"\x89PNG", "Content-Type: image/png"),
            None,
            True,
        ),
        "gone": (make_warc_record("gone", b"gone", status=404), None, True),
        "unpackable": (
            make_warc_record("unpackable", b"\xff\xff", "Content-Encoding: br"),
            None,
            True,
        ),
        "altered": (
            make_warc_record("altered", b"before").replace(b"before", b"after!"),
            "after!",
            False,
        ),
        "cut": (make_warc_record("cut", b"whole text")[:-9], "whole", False),
    }
    skipped_records = [
        None,
        b"",
        b"not a record",
        make_warc_record("request", b"", kind="request"),
    ]
    rows = derive_from_records(
        spark, [*skipped_records, *(record for record, _, _ in cases.values())]
    ).collect()
    texts = {
        row.refers_to: parse_warc_record(row.record)[1]
        for row in rows
        if row.warc_type == "conversion"
    }
    metadata_rows = [row for row in rows if row.warc_type == "metadata"]
    actual = [
        (row.refers_to, texts.get(row.refers_to), row.source_intact)
        for row in metadata_rows
    ]
    assert actual == [
        (f"<urn:{name}>", text, intact) for name, (_, text, intact) in cases.items()
    ]
    assert derive_from_records(spark, []).collect() == []


def test_metadata_reports_reason_for_omitted_conversion(spark):
    gzip_bomb = make_warc_record(
        "bomb",
        gzip.compress(bytes(MAX_DECOMPRESSED_BYTES + 1), 1),
        "Content-Encoding: gzip",
    )
    rows = derive_from_records(
        spark,
        [
            gzip_bomb,
            make_warc_record("unpackable", b"\xff\xff", "Content-Encoding: br"),
        ],
    ).collect()
    assert [row.warc_type for row in rows] == ["metadata"] * 2
    payloads = [
        json.loads(parse_warc_record(row.record)[1])["Envelope"]["Payload-Metadata"]
        for row in rows
    ]
    assert [
        payload["HTTP-Response-Metadata"].get("Conversion-Omitted")
        for payload in payloads
    ] == [
        "payload inflates beyond 268435456 bytes",
        "content encoding is unsupported or damaged",
    ]


def test_read_derive_write_round_trip_is_lossless(spark, tmp_path):
    inner = make_warc_record("inner", b"x")
    records = [
        make_warc_record("a", PAGE_HTML.encode()),
        make_warc_record("nested", inner, "Content-Type: text/plain"),
        make_warc_record("b", b"b"),
    ]
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl/plain.warc").write_bytes(b"stray line\n".join(records))
    (tmp_path / "crawl/cut.warc.gz").write_bytes(
        b"".join(map(gzip.compress, [*records, inner]))[:-150]
    )
    records_df = read_records(spark, str(tmp_path / "crawl"))
    assert sorted(row.record for row in records_df.collect()) == sorted(records * 2)
    expected = sorted(row.record for row in build_derivatives(records_df).collect())
    write_derivatives(build_derivatives(records_df), str(tmp_path / "derived"))
    assert (
        sorted(
            row.record
            for row in read_records(spark, str(tmp_path / "derived")).collect()
        )
        == expected
    )
    assert (len(expected), len(set(expected))) == (12, 6)


@given(st.integers(0, 600), st.binary(max_size=20), st.integers(0, 20))
def test_decode_response_does_not_raise_on_corrupt_input(offset, noise, num_deleted):
    record = make_warc_record("a", PAGE_HTML.encode())
    response = decode_response(record[:offset] + noise + record[offset + num_deleted :])
    assert response is None or isinstance(response["source_intact"], bool)


@pytest.mark.parametrize(
    "bit",
    ["<", "<a ", '<a b="', "<!--", "<script", "<script></script ", "=", " href", "9"],
)
def test_unclosed_markup_is_parsed_in_linear_time(bit):
    start_time = time.process_time()
    parse_html(f"&#{bit * 50_000}<a {bit * 50_000}>")
    assert time.process_time() - start_time < 2


def test_large_archives_are_streamed_instead_of_loaded_into_memory(
    spark, tmp_path, settings
):
    # The records are synthetic, and the gzip archive is deliberately truncated.
    records = [
        b"WARC/1.1\r\nContent-Length: 4\r\n\r\n%04d\r\n\r\n" % i for i in range(601)
    ]
    (tmp_path / "plain 100%.warc").write_bytes(b"".join(records[:300]))
    (tmp_path / "cut.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[300:]))[:-40]
    )
    (tmp_path / "small.warc").write_bytes(records[600])
    settings({"spark.sql.sources.binaryFile.maxLength": "100"})
    assert (
        sorted(
            row.record
            for row in read_records(spark, str(tmp_path), whole_bytes=100).collect()
        )
        == records
    )


@pytest.mark.parametrize("members", ["none", "one", "per record"])
def test_records_of_any_size_are_split_exactly(members):
    rng = random.Random(0)
    records = [
        make_warc_record(size, rng.randbytes(size))
        for size in [0, 1, 300_000, *range(65_100, 65_300), 2]
    ]
    records.append(make_warc_record("zeros", bytes(1_000_000)))
    parts = [b"junk" * 50_000 + b"\n", *records]
    raw = b"".join(parts)
    archive = {
        "none": raw,
        "one": gzip.compress(raw, 1),
        "per record": b"".join(map(gzip.compress, parts)),
    }[members]
    assert list(split_records(io.BytesIO(archive + bytes(7)))) == records


@given(st.integers(0, 400), st.binary(max_size=20), st.integers(0, 400))
def test_corrupt_gzip_member_does_not_affect_other_records(offset, noise, num_deleted):
    records = [make_warc_record(i, PAGE_HTML.encode()) for i in range(6)]
    members = [gzip.compress(record) for record in records]
    members[2] = members[2][:offset] + noise + members[2][offset + num_deleted :]
    actual = list(split_records(io.BytesIO(b"".join(members))))
    assert (actual[:2], actual[-3:]) == (records[:2], records[3:]) and len(actual) <= 6


@pytest.mark.parametrize("whole_bytes", [0, 1 << 20])
@pytest.mark.parametrize("declared", [b"100", b"900000", b"999999999999"])
def test_wrong_content_length_is_flagged_without_losing_other_records(
    spark, tmp_path, declared, whole_bytes
):
    first, corrupt, last = (make_warc_record(name, b"text") for name in "abc")
    corrupt = corrupt.replace(
        b"Length: " + parse_warc_record(corrupt)[0]["Content-Length"].encode(),
        b"Length: " + declared,
    )
    (tmp_path / "plain.warc").write_bytes(first + corrupt + last)
    (tmp_path / "packed.warc.gz").write_bytes(
        gzip.compress(first) + b"noise" + gzip.compress(corrupt + last)
    )
    rows = (
        build_derivatives(read_records(spark, str(tmp_path), whole_bytes))
        .filter("warc_type = 'metadata'")
        .collect()
    )
    expected = [("<urn:a>", True), ("<urn:b>", False), ("<urn:c>", True)]
    assert sorted((row.refers_to, row.source_intact) for row in rows) == sorted(
        expected * 2
    )
