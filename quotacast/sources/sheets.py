"""Parse and validate uploaded sheets stored as ``sheet_id, file_name, uploaded_at, csv_text``.

Every non-empty line after a valid header produces one row with its ``line_no`` (1-based, including
empty lines). ``reason`` is null for a valid line and otherwise holds its first validation error. A sheet
with an invalid header produces a single ``bad_header`` row, and an empty sheet produces no rows.

A large sheet may be split into parts, one row each. ``lines_before`` is then the part's line offset
within the sheet, and ``repeats_header`` indicates that a copy of the header was prepended to the part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotacast.functions.csv_fields import DECIMAL_PATTERN, split_fields, split_lines
from quotacast.functions.frames import aggregate, with_column_computed_once
from quotacast.functions.months import parse_month_label
from quotacast.keys import HEADERS
from quotacast.operators.joins import broadcast_if_small
from quotacast.session import materialize

LINEAGE_COLUMNS = ("sheet_id", "file_name", "uploaded_at", "line_no", "line")
REJECT_COLUMNS = ("sheet_id", "file_name", "line_no", "line", "reason")

# Sheets are repartitioned in blocks of lines so that a large sheet is parsed in parallel.
_BLOCK_LINES = 256
_DESCRIPTOR_COUNT = len(HEADERS)
_ACCOUNT_ID_PATTERN = r"\A[0-9]{1,18}\z"
_AMOUNT_LINES_PATTERN = rf"\A(?:{DECIMAL_PATTERN})?+(?:\n(?:{DECIMAL_PATTERN})?+)*+\z"


def read_sheet_files(
    spark: SparkSession, path: str, whole_bytes: int = 4 << 20, part_lines: int = 8192
) -> DataFrame:
    """Read the CSV files under a path as uploads. ``sheet_id`` is a hash of the file path and modification time.

    Files larger than ``whole_bytes`` are read in parallel and split into parts of ``part_lines`` lines,
    so there is no limit on file size.
    """
    files = spark.read.format("binaryFile").load(path)
    metadata_exprs = (
        "shiftrightunsigned(xxhash64(path, modificationTime), 1) AS sheet_id",
        "path AS file_name",
        "CAST(modificationTime AS timestamp_ntz) AS uploaded_at",
    )
    small_files = files.filter(F.col("length") <= whole_bytes).selectExpr(
        *metadata_exprs, "CAST(content AS string) AS csv_text"
    )
    large_files = files.filter(F.col("length") > whole_bytes).selectExpr(
        "_metadata.file_path AS file", *metadata_exprs
    )
    if large_files.isEmpty():
        return small_files
    raw_lines = spark.read.text(path, lineSep="\n").filter(
        F.col("_metadata.file_size") > whole_bytes
    )
    parts = (
        _split_into_parts(_number_lines(raw_lines), part_lines)
        .join(broadcast_if_small(large_files), "file")
        .drop("file")
    )
    return _ensure_part_columns(small_files).unionByName(parts)


def compute_sheet_digests(sheets: DataFrame) -> DataFrame:
    """``sheet_id, digest, header_ok`` of each revenue sheet. That of several parts is the digest of their digests."""
    part_digests = with_revenue_header(sheets).withColumn(
        "digest", F.sha2("csv_text", 256)
    )
    if "lines_before" not in sheets.columns:
        return part_digests.select("sheet_id", "digest", "header_ok")
    concat_expr = (
        "array_join(sort_array(collect_list(struct(lines_before, digest))).digest, '')"
    )
    digest_expr = f"if(count(*) = 1, min(digest), sha2({concat_expr}, 256)) AS digest"
    return aggregate(
        part_digests, ["sheet_id"], digest_expr, "any(header_ok) AS header_ok"
    )


def with_revenue_header(sheets: DataFrame) -> DataFrame:
    """Parse and validate the header, adding ``descriptors`` (in header order), ``months`` and ``header_ok``."""
    month_labels = F.slice("header", _DESCRIPTOR_COUNT + 1, F.size("header"))
    parsed = _with_header(sheets).withColumns(
        {
            "descriptors": F.slice("header", 1, _DESCRIPTOR_COUNT),
            "months": F.transform(month_labels, parse_month_label),
        }
    )
    descriptors_ok = F.sort_array("descriptors") == F.lit(sorted(HEADERS.values()))
    return parsed.withColumn(
        "header_ok",
        F.coalesce(descriptors_ok & F.forall("months", F.isnotnull), F.lit(False)),
    )


def parse_revenue_lines(sheets: DataFrame) -> DataFrame:
    """Parse revenue sheets into lines with their descriptors and, for valid lines, ``months`` and ``amounts``.

    Rejection reasons are ``bad_header``, ``bad_fields`` (invalid quoting or field count), ``bad_account``
    and ``bad_amount``. An empty amount is valid and is treated as null.
    """
    lines = _parse_lines(
        with_revenue_header(sheets), "descriptors", "months"
    ).selectExpr(
        *LINEAGE_COLUMNS,
        "header_ok",
        "months",
        f"size(fields) <=> size(months) + {_DESCRIPTOR_COUNT} AS fields_ok",
        *(
            f"get(fields, int(array_position(descriptors, '{header}')) - 1) AS {name}"
            for name, header in HEADERS.items()
        ),
        f"slice(fields, {_DESCRIPTOR_COUNT + 1}, size(fields)) AS amounts",
    )
    reason = (
        F.when(~F.col("header_ok"), "bad_header")
        .when(~F.col("fields_ok"), "bad_fields")
        .when(~F.col("master_account_id").rlike(_ACCOUNT_ID_PATTERN), "bad_account")
        .when(~F.array_join("amounts", "\n").rlike(_AMOUNT_LINES_PATTERN), "bad_amount")
    )
    return with_column_computed_once(lines, "reason", reason).withColumns(
        {
            "master_account_id": F.expr(
                "if(reason IS NULL, try_cast(master_account_id AS bigint), NULL)"
            ),
            "amounts": F.expr("if(reason IS NULL, amounts, NULL)"),
        }
    )


def explode_monthly_amounts(lines: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode valid revenue lines into one row per month with ``keep_columns``, ``revenue`` and ``revenue_date``."""
    exploded = lines.filter("reason IS NULL").selectExpr(
        *keep_columns, "inline(arrays_zip(amounts, months))"
    )
    return exploded.selectExpr(
        *keep_columns,
        "double(nullif(amounts, '')) AS revenue",
        "months AS revenue_date",
    )


def parse_goal_lines(sheets: DataFrame, plan_year: int) -> DataFrame:
    """Parse goal sheets into lines with ``region``, ``bu`` and, for valid lines, ``goal``.

    Rejection reasons are ``bad_header``, ``bad_fields``, ``bad_name`` (empty region or BU) and ``bad_amount``.
    """
    expected_header = F.lit(
        [HEADERS["region"], HEADERS["bu"], f"Rev_{plan_year}_To_Be_Allocated"]
    )
    lines = _parse_lines(
        _with_header(sheets).withColumn(
            "header_ok", F.col("header").eqNullSafe(expected_header)
        )
    )
    region, bu, amount = (F.get("fields", position) for position in range(3))
    reason = (
        F.when(~F.col("header_ok"), "bad_header")
        .when(~F.size("fields").eqNullSafe(3), "bad_fields")
        .when((region == "") | (bu == ""), "bad_name")
        .when(~amount.rlike(rf"\A{DECIMAL_PATTERN}\z"), "bad_amount")
    )
    goal = F.when(reason.isNull(), amount.try_cast("double"))
    return lines.select(
        *LINEAGE_COLUMNS,
        region.alias("region"),
        bu.alias("bu"),
        goal.alias("goal"),
        reason.alias("reason"),
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with the columns needed to report them to the uploader."""
    return lines.filter("reason IS NOT NULL").select(*REJECT_COLUMNS)


def _number_lines(raw_lines: DataFrame) -> DataFrame:
    """Return ``file, line_no, line`` from a text file scan. Lines are counted locally within each input split."""
    source_exprs = "_metadata.file_path AS file", "_metadata.file_block_start AS split"
    lines = materialize(
        raw_lines.selectExpr(
            *source_exprs, "monotonically_increasing_id() AS row_no", "value AS line"
        )
    )
    splits = aggregate(
        lines, ["file", "split"], "max(row_no) AS last_row_no", "count(*) AS lines"
    )
    splits = splits.withColumn(
        "last_line_no", F.sum("lines").over(Window.partitionBy("file").orderBy("split"))
    )
    lines_with_offsets = lines.join(broadcast_if_small(splits), ["file", "split"])
    return lines_with_offsets.selectExpr(
        "file", "int(last_line_no - last_row_no + row_no) AS line_no", "line"
    )


def _split_into_parts(lines: DataFrame, part_lines: int) -> DataFrame:
    """Return one ``file, lines_before, repeats_header, csv_text`` row per ``part_lines`` lines of each file."""
    non_empty_lines = lines.filter(~F.col("line").isin("", "\r"))
    headers = aggregate(
        non_empty_lines,
        ["file"],
        "min(line_no) AS header_no",
        "min_by(line, line_no) AS header",
    )
    chunked = lines.withColumn(
        "lines_before", F.expr(f"line_no - 1 - (line_no - 1) % {part_lines}")
    )
    parts = aggregate(
        chunked,
        ["file", "lines_before"],
        "sort_array(collect_list(struct(line_no, line))).line AS lines",
    )
    parts = parts.join(broadcast_if_small(headers), "file", "left")
    parts = parts.withColumn(
        "repeats_header", F.expr("(lines_before >= header_no) IS TRUE")
    )
    lines_with_header = F.expr(
        "if(repeats_header, array_prepend(lines, header), lines)"
    )
    csv_text = F.concat(F.array_join(lines_with_header, "\n"), F.lit("\n")).alias(
        "csv_text"
    )
    return parts.select("file", "lines_before", "repeats_header", csv_text)


def _ensure_part_columns(sheets: DataFrame) -> DataFrame:
    """Add default part columns if they are missing, treating each sheet as a single part."""
    if "lines_before" in sheets.columns:
        return sheets
    return sheets.withColumns(
        {"lines_before": F.lit(0), "repeats_header": F.lit(False)}
    )


def _with_header(sheets: DataFrame) -> DataFrame:
    """Add ``lines``, plus the line number (``header_no``) and fields (``header``) of the first non-empty line."""
    with_lines = with_column_computed_once(
        sheets, "lines", split_lines(F.col("csv_text"))
    )
    first_line = F.get(F.array_remove("lines", ""), 0)
    with_header_no = with_lines.withColumn(
        "header_no", F.array_position("lines", first_line).cast("int")
    )
    return with_column_computed_once(with_header_no, "header", split_fields(first_line))


def _parse_lines(sheets: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode sheets into non-empty data lines split into ``fields``. An invalid header yields only the header line."""
    parts = _ensure_part_columns(sheets).filter("header_ok OR NOT repeats_header")
    blocks = parts.selectExpr(
        "sheet_id",
        "file_name",
        "uploaded_at",
        "lines_before - int(repeats_header) AS line_shift",
        "header_no",
        "header_ok",
        *keep_columns,
        f"""posexplode(transform(
                sequence(1, if(header_ok, size(lines), coalesce(header_no, 1)), {_BLOCK_LINES}),
                first -> slice(lines, first, {_BLOCK_LINES}))) AS (block_no, block)""",
    )
    lines = (
        blocks.repartition("sheet_id", "block_no")
        .selectExpr("* EXCEPT (block)", "posexplode(block) AS (offset, line)")
        .selectExpr(
            "* EXCEPT (block_no, offset)",
            f"block_no * {_BLOCK_LINES} + offset + 1 AS line_no",
        )
        .filter(
            "if(header_ok, line_no > header_no AND line != '', line_no = header_no)"
        )
        .selectExpr("* EXCEPT (line_no, line_shift)", "line_no + line_shift AS line_no")
    )
    return with_column_computed_once(lines, "fields", split_fields(F.col("line")))
