"""Web archive derivatives: a metadata record and a plain-text record for each captured response.

Records follow ISO 28500 (WARC 1.1). The metadata record holds a WAT-style JSON envelope, and the
conversion record holds the extracted text, as in WET files. Both reference the response in
``WARC-Refers-To``. Python only decodes responses; Spark builds the envelopes, digests and records.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotacast.llm.archives import split_records
from quotacast.llm.responses import RESPONSE_SCHEMA, decode_response
from quotacast.llm.spans import let

_CRLF = "\r\n"
_RECORD_END = 2 * _CRLF
# A batch of records or responses is flushed to Spark once it reaches either limit.
_BATCH_ROWS = 256
_BATCH_BYTES = 8 << 20


def read_records(
    spark: SparkSession, path: str, whole_bytes: int = 32 << 20
) -> DataFrame:
    """Read the plain or gzipped WARC files under ``path`` into a binary ``record`` column, one row per record.

    Spark loads files of up to ``whole_bytes`` fully into memory. Larger files are streamed by their task,
    so they have no size limit, but must be on a file system that ``pyarrow.fs`` can open. Corrupt records
    do not affect the rest of a file; see `split_records` for how they are handled.
    """

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri, content in (
            file for batch in batches for file in zip(batch["uri"], batch["content"])
        ):
            with (
                io.BytesIO(content.as_py())
                if content.is_valid
                else _open_uri(uri.as_py())
            ) as stream:
                for records in _iter_batches(split_records(stream), len):
                    yield pa.record_batch([pa.array(records, pa.binary())], ["record"])

    files = (
        spark.read.format("binaryFile")
        .load(path)
        .withColumn("uri", F.col("_metadata.file_path"))
    )
    is_small = F.col("length") <= whole_bytes
    small_files = files.where(is_small).select("uri", "content")
    large_files = files.where(~is_small).select("uri")
    return small_files.unionByName(large_files, allowMissingColumns=True).mapInArrow(
        split_files, "record binary"
    )


def build_derivatives(records: DataFrame) -> DataFrame:
    """Return one row per derivative of the WARC records in the binary column ``record``.

    Every response produces a ``metadata`` record. It also produces a ``conversion`` record if its status
    is 2xx and its payload is HTML or other text, even if empty. Null, unparseable and non-response
    records are skipped, and other columns are ignored. Record ids are derived deterministically from the
    source and the content, so reruns and duplicate rows produce identical records.

    Compressed text that fails to decompress, or exceeds 256 MB (a suspected decompression bomb), produces
    no ``conversion`` record. Its ``metadata`` record gives the reason under ``Conversion-Omitted``.

    The output columns are ``warc_type, record_id, refers_to, target_uri, warc_date, block_digest,
    content_length``, the serialized ``record``, and the response's ``source_payload_digest`` and
    ``source_intact`` (whether its length and digests match its bytes). Responses that fail this
    integrity check are still processed.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoded = (
            decode_response(record.as_py() or b"")
            for batch in batches
            for record in batch["record"]
        )
        for responses in _iter_batches(
            filter(None, decoded), lambda response: len(response.get("text", ""))
        ):
            yield pa.RecordBatch.from_pylist(responses, RESPONSE_SCHEMA)

    responses = records.select(F.col("record").cast("binary")).mapInArrow(
        decode_batches, from_arrow_schema(RESPONSE_SCHEMA)
    )
    blocks = F.array(
        _build_block_struct(
            "metadata", "application/json", F.to_json(_build_envelope())
        ),
        _build_block_struct("conversion", "text/plain; charset=utf-8", F.col("text")),
    )
    source_cols = [
        "refers_to",
        "target_uri",
        "warc_date",
        "source_payload_digest",
        "source_intact",
    ]
    derivatives = responses.select(*source_cols, F.inline(blocks)).where(
        "block IS NOT NULL"
    )
    derivatives = derivatives.withColumn("block_digest", digest(F.col("block")))
    derivatives = derivatives.withColumn(
        "record_id",
        record_id(F.concat_ws(" ", "refers_to", "warc_type", "block_digest")),
    )
    headers = {
        "WARC-Type": F.col("warc_type"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Refers-To": F.col("refers_to"),
        "WARC-Target-URI": F.col("target_uri"),
        "WARC-Date": F.col("warc_date"),
        "WARC-Block-Digest": F.col("block_digest"),
        "WARC-Source-Payload-Digest": F.col("source_payload_digest"),
        "Content-Type": F.col("content_type"),
    }
    content_length = F.octet_length("block").cast("long").alias("content_length")
    serialized_record = format_record(headers, F.col("block")).alias("record")
    return derivatives.select(
        "warc_type",
        "record_id",
        *source_cols,
        "block_digest",
        content_length,
        serialized_record,
    )


def write_derivatives(derivatives: DataFrame, output_dir: str) -> None:
    """Write gzipped WARC files to a new directory, partitioned by ``warc_type`` (``metadata`` or ``conversion``)."""
    content = F.substring("record", 1, F.length("record") - len(_RECORD_END)).cast(
        "string"
    )
    writer = derivatives.select("warc_type", content).write.partitionBy("warc_type")
    writer.text(output_dir, compression="gzip", lineSep=_RECORD_END)


def format_record(headers: Mapping[str, Column], block: Column) -> Column:
    """Serialize a WARC record to bytes. Null headers are omitted, and line breaks in header values become spaces."""
    fields = {**headers, "Content-Length": F.octet_length(block).cast("string")}
    lines = (
        F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]", " "))
        for name, value in fields.items()
    )
    header_text = F.concat_ws(_CRLF, F.lit("WARC/1.1"), *lines, F.lit(_CRLF))
    return F.concat(
        header_text.cast("binary"), block.cast("binary"), F.lit(_RECORD_END.encode())
    )


def digest(content: Column) -> Column:
    """Compute a WARC-style digest: ``sha1:`` followed by the Base32-encoded SHA-1."""

    def hex_to_base32(sha1: Column) -> Column:
        # Ten hex digits map to eight base-32 digits.
        return F.concat(
            *(
                F.lpad(F.conv(F.substring(sha1, pos, 10), 16, 32), 8, "0")
                for pos in range(1, 41, 10)
            )
        )

    digits = let(F.sha1(content), hex_to_base32)
    encoded = F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )
    return F.concat(F.lit("sha1:"), encoded)


def record_id(name: Column) -> Column:
    """Derive a deterministic version 8 UUID from ``name``, formatted as a WARC record id."""
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(
        F.sha2(name, 256), uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _iter_batches(rows: Iterable, size_fn: Callable) -> Iterator[list]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += size_fn(row)
        if len(batch) == _BATCH_ROWS or size >= _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _open_uri(uri: str) -> io.BufferedReader:
    """Open a file without decompressing it, mapping Hadoop's ``s3a`` scheme to Arrow's ``s3``."""
    filesystem, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return io.BufferedReader(filesystem.open_input_file(path), _BATCH_BYTES)


def _build_block_struct(warc_type: str, content_type: str, block: Column) -> Column:
    type_cols = F.lit(warc_type).alias("warc_type"), F.lit(content_type).alias(
        "content_type"
    )
    return F.struct(*type_cols, block.alias("block"))


def _build_envelope() -> Column:
    html_metadata = {"Title": "title", "Links": "links"}
    response_metadata = {
        "Status": "status",
        "Headers": "http_headers",
        "Entity-Length": "payload_length",
        "Entity-Digest": "source_payload_digest",
        "HTML-Metadata": html_metadata,
        "Conversion-Omitted": "text_omitted",
    }
    envelope = {
        "WARC-Header-Metadata": "warc_headers",
        "Payload-Metadata": {"HTTP-Response-Metadata": response_metadata},
    }
    return _build_nested_struct({"Envelope": envelope})


def _build_nested_struct(spec: Mapping | str) -> Column:
    if isinstance(spec, str):
        return F.col(spec)
    return F.struct(
        *(
            _build_nested_struct(field_spec).alias(name)
            for name, field_spec in spec.items()
        )
    )
