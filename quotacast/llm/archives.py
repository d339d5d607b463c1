"""Split a plain or gzipped WARC file into records, so that corruption only affects the corrupt records."""

from __future__ import annotations

import contextlib
import io
import re
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

# Spark cannot store a value of twice this size. A larger Content-Length is treated as invalid.
MAX_RECORD_BYTES = 1 << 30

_BLOCK_BYTES = 64 << 10
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_RECORD_START = b"WARC/"
_RECORD_END = b"\r\n\r\n"
_RECORD_BOUNDARY = _RECORD_END + _RECORD_START
_BLOCK_END_RE = re.compile(rb"\r?\n\r?\n|[\r\n]{0,4}(?:WARC/|\Z)")
_HEADER_END_RE = re.compile(rb"\n\r?\n|\Z")
_CONTENT_LENGTH_RE = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,30})\s")


def split_records(file: BinaryIO) -> Iterator[bytes]:
    """The records of a seekable file, each delimited by its ``Content-Length``.

    Whatever lies between records is skipped. A record whose length runs into the next one ends where
    that begins. A gzip member that is damaged or breaks off is left out from there on, and reading
    resumes at the next member; crawlers write one per record. A plain record that breaks off is given as it is.
    """
    if _peek(file, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
        while _peek(file, 1):
            yield from _iter_records(_decompress_until_corrupt(file), keep_cut=False)
    else:
        yield from _iter_records(
            iter(partial(file.read, _BLOCK_BYTES), b""), keep_cut=True
        )


def _iter_records(blocks: Iterator[bytes], keep_cut: bool) -> Iterator[bytes]:
    buffer = bytearray()

    def fill_buffer(size: int) -> int:
        while len(buffer) < size and (block := next(blocks, None)) is not None:
            buffer.extend(block)
        return len(buffer)

    while fill_buffer(_BLOCK_BYTES):
        if not buffer.startswith(_RECORD_START):
            del buffer[
                : buffer.find(b"\n" + _RECORD_START) + 1
                or max(len(buffer) - len(_RECORD_START), 1)
            ]
            continue
        end = header_end = _HEADER_END_RE.search(buffer).end()
        if length_match := _CONTENT_LENGTH_RE.search(buffer, 0, header_end):
            end += (
                int(length_match[1]) if int(length_match[1]) <= MAX_RECORD_BYTES else 0
            )
            has_valid_end = fill_buffer(
                end + len(_RECORD_BOUNDARY)
            ) >= end and _BLOCK_END_RE.match(buffer, end)
            if (
                not has_valid_end
                and (
                    boundary := buffer.find(
                        _RECORD_BOUNDARY, header_end, end + len(_RECORD_BOUNDARY)
                    )
                )
                >= 0
            ):
                end = boundary
            if keep_cut or end <= len(buffer):
                yield bytes(buffer[:end]) + _RECORD_END
        del buffer[:end]


def _decompress_until_corrupt(file: BinaryIO) -> Iterator[bytes]:
    """Decompress gzip members from the current position. On a corrupt member, seek to the next one and stop."""
    member_start = file.tell()
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    compressed = b""
    with contextlib.suppress(zlib.error):
        while compressed := compressed or file.read(_BLOCK_BYTES):
            yield decompressor.decompress(compressed, _BLOCK_BYTES)
            compressed = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            if decompressor.eof:
                member_start, decompressor = file.tell() - len(
                    compressed
                ), zlib.decompressobj(_GZIP_WBITS)
    file.seek(min(member_start + 1, file.tell()))
    while (block := _peek(file, _BLOCK_BYTES)) and not block.startswith(_GZIP_MAGIC):
        file.read(
            block.index(_GZIP_MAGIC)
            if _GZIP_MAGIC in block
            else max(len(block) - len(_GZIP_MAGIC), 1)
        )


def _peek(file: BinaryIO, size: int) -> bytes:
    data = file.read(size)
    file.seek(-len(data), io.SEEK_CUR)
    return data
