"""Strict parsing of CSV text into lines and fields.

Spark's CSV reader needs one schema for all files and silently repairs malformed quoting. Each
upload has its own header and parse errors must be reported, so these expressions are used instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An RFC 4180 field. Possessive quantifiers prevent backtracking, keeping matching linear in line length.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"

DECIMAL_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?+"


def split_lines(text: Column) -> Column:
    """Strip the byte order mark and split text on LF or CRLF, preserving empty lines."""
    without_bom = F.when(
        text.startswith("\N{BYTE ORDER MARK}"), F.substr(text, F.lit(2))
    ).otherwise(text)
    return F.split(F.replace(without_bom, F.lit("\r\n"), F.lit("\n")), "\n")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Return null if its quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE_PATTERN), F.transform(quoted_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    content = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)
