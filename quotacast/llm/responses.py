"""Decode a captured HTTP response into its headers, payload, page text and links.

Captures come from the open web, so malformed input never raises and every regex runs in linear time.
"""

from __future__ import annotations

import base64
import contextlib
import hashlib
import html
import re
import zlib

import pyarrow as pa

_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
RESPONSE_SCHEMA = pa.schema(
    {
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "warc_date": pa.string(),
        "source_payload_digest": pa.string(),
        "source_intact": pa.bool_(),
        "warc_headers": _HEADERS_TYPE,
        "status": pa.int32(),
        "http_headers": _HEADERS_TYPE,
        "payload_length": pa.int64(),
        "title": pa.string(),
        "links": pa.list_(pa.string()),
        "text": pa.string(),
        "text_omitted": pa.string(),
    }
)

# Guard against decompression bombs: larger payloads get a `text_omitted` reason instead of text.
MAX_DECOMPRESSED_BYTES = 256 << 20

_BLANK_LINE_RE = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE_RE = re.compile(rb"\s*+([0-9a-fA-F]{1,12})[^\n]*+\n")
_STATUS_RE = re.compile(r"HTTP/\S+ ([0-9]{3})")
_CHARSET_RE = re.compile(rb"(?i)charset\s*+=\s*+[\"']?([\w.:-]+)")
_HIDDEN_CONTENT_RE = re.compile(
    r"(?is)<(?:!--.*?(?:-->|\Z)|(script|style|template|title)\b[^>]*+>?(.*?)(?:</\1\s*>|\Z))"
)
_TAG_RE = re.compile(
    r"""<([/!?]?[a-zA-Z][a-zA-Z0-9]*+)((?:[^<>=]++|=\s*+"[^"<]*+"|=\s*+'[^'<]*+'|=)*+)>"""
)
_HREF_RE = re.compile(r"""(?i)\shref\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"']++))""")
# HTML elements that begin a new line of text.
_BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote br dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol option p pre section table td th tr ul".split()
)


def decode_response(record: bytes) -> dict | None:
    """Decode a record into the fields of `RESPONSE_SCHEMA`, or return None if it is not a WARC response."""
    version, warc_headers, body = _split_message(record)
    normalized_headers = {name.lower(): value for name, value in warc_headers.items()}
    if (
        not version.startswith("WARC/")
        or normalized_headers.get("warc-type") != "response"
    ):
        return None
    length_header = normalized_headers.get("content-length", "")
    content_length = (
        int(length_header) if re.fullmatch("[0-9]{1,12}", length_header) else None
    )
    block = (
        body.removesuffix(b"\r\n\r\n")
        if content_length is None
        else body[:content_length]
    )
    status_line, http_headers, payload = (
        _split_message(block) if block.startswith(b"HTTP/") else ("", {}, block)
    )
    status = (
        int(status_match[1])
        if (status_match := _STATUS_RE.match(status_line))
        else None
    )
    payload_digest = normalized_headers.get("warc-payload-digest")
    digests_match = _matches(
        normalized_headers.get("warc-block-digest"), block
    ) and _matches(payload_digest, payload)
    return {
        "refers_to": normalized_headers.get("warc-record-id"),
        "target_uri": normalized_headers.get("warc-target-uri"),
        "warc_date": normalized_headers.get("warc-date"),
        "source_payload_digest": payload_digest
        or f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "source_intact": len(block) == content_length and digests_match,
        "warc_headers": warc_headers,
        "status": status,
        "http_headers": http_headers,
        "payload_length": len(payload),
        **(
            _extract_content(http_headers, payload)
            if status and status // 100 == 2
            else {}
        ),
    }


def parse_html(markup: str) -> dict:
    """Extract the ``title``, ``links`` and visible ``text`` from HTML, with one line per block of text."""
    parts = _HIDDEN_CONTENT_RE.split(markup.replace("\0", ""))
    titles = [
        content
        for tag, content in zip(parts[1::3], parts[2::3])
        if tag and tag.lower() == "title"
    ]
    parts = _TAG_RE.split("".join(parts[::3]))
    fragments, links = [parts[0]], []
    for tag, attributes, trailing_text in zip(
        map(str.lower, parts[1::3]), parts[2::3], parts[3::3]
    ):
        if tag.lstrip("/") in _BLOCK_ELEMENTS:
            fragments.append("\0")
        elif tag == "a" and (href_match := _HREF_RE.search(attributes)):
            links.append(href_match[href_match.lastindex].replace("&amp;", "&"))
        fragments.append(trailing_text)
    lines = filter(None, map(_collapse_whitespace, "".join(fragments).split("\0")))
    return {
        "title": _collapse_whitespace(titles[0]) if titles else None,
        "links": links,
        "text": "\n".join(lines),
    }


def _collapse_whitespace(markup: str) -> str:
    # A character reference with thousands of digits exceeds Python's int parsing limit; skip unescaping that line.
    with contextlib.suppress(ValueError):
        markup = html.unescape(markup)
    return " ".join(markup.split())


def _split_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Return the start line, headers and body. Folded lines are unfolded and repeated headers are comma-joined."""
    head, *body = _BLANK_LINE_RE.split(message, 1)
    start_line, *header_lines = re.sub(
        r"\r?\n[ \t]+", " ", head.decode(errors="replace")
    ).split("\n")
    headers = {}
    for name, colon, value in (line.partition(":") for line in header_lines):
        if colon:
            headers.setdefault(name.strip(), []).append(value.strip())
    return (
        start_line,
        {name: ", ".join(values) for name, values in headers.items()},
        b"".join(body),
    )


def _matches(digest: str | None, content: bytes) -> bool:
    """Verify an ``algorithm:value`` digest in Base32 or hex. Missing digests and unknown algorithms pass."""
    algorithm, _, expected = (digest or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    actual = hashlib.new(algorithm, content).digest()
    return expected == actual.hex() or expected.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def _extract_content(headers: dict[str, str], payload: bytes) -> dict:
    normalized_headers = {
        name.lower(): value.lower() for name, value in headers.items()
    }
    content_type = normalized_headers.get("content-type", "text/html")
    if "html" not in content_type and not content_type.startswith("text/"):
        return {}
    body = (
        _decode_chunked(payload)
        if "chunked" in normalized_headers.get("transfer-encoding", "")
        else payload
    )
    if normalized_headers.get("content-encoding", "") not in ("", "identity"):
        if (body := _decompress_body(body)) is None:
            return {"text_omitted": "content encoding is unsupported or damaged"}
        if len(body) > MAX_DECOMPRESSED_BYTES:
            return {
                "text_omitted": f"payload inflates beyond {MAX_DECOMPRESSED_BYTES} bytes"
            }
    charset_match = _CHARSET_RE.search(content_type.encode()) or _CHARSET_RE.search(
        body, 0, 1024
    )
    text = _decode_text(
        body, charset_match[1].decode() if charset_match else "utf-8"
    ).removeprefix("\N{BYTE ORDER MARK}")
    return parse_html(text) if "html" in content_type else {"text": text}


def _decode_chunked(payload: bytes) -> bytes:
    chunks, offset = [], 0
    while (size_match := _CHUNK_SIZE_RE.match(payload, offset)) and (
        chunk_size := int(size_match[1], 16)
    ):
        offset = size_match.end() + chunk_size
        chunks.append(payload[size_match.end() : offset])
    return b"".join(chunks) if chunks or size_match else payload


def _decompress_body(body: bytes) -> bytes | None:
    # Try a gzip or zlib header first, then fall back to raw deflate.
    for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        with contextlib.suppress(zlib.error):
            return zlib.decompressobj(window_bits).decompress(
                body, MAX_DECOMPRESSED_BYTES + 1
            )
    return None


def _decode_text(body: bytes, charset: str) -> str:
    if charset != "utf-8":
        with contextlib.suppress(LookupError, ValueError):
            body = body.decode(charset, "replace").encode(errors="replace")
    return body.decode(errors="replace")
