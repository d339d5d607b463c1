"""Tests for reading large uploads in chunks. All sheets, including malformed lines, are synthetic."""

import pytest
from quotacast.sources.sheets import read_sheet_files, parse_revenue_lines

HEADER = (
    "Region,Master_Account_Id,Account_Name,Industry,Account_Size,Product,BU,Rev_2018_01"
)
LINES = [
    f"North,{account_id},Müller,Retail,Small,Widget,Tools,{account_id}.5"
    for account_id in range(40)
]
SHEETS = {
    "plain sheet.csv": "\n".join([HEADER, *LINES]),
    "copy.csv": "\n".join([HEADER, *LINES]),
    "reordered.csv": "\n".join([HEADER, *reversed(LINES)]),
    "late_header.csv": "\N{BYTE ORDER MARK}"
    + "\r\n".join([*[""] * 9, HEADER, *LINES[:20], "", "short,line", ""]),
    "bad_header.csv": "\n".join(["Region,BU", *LINES]),
    "blank.csv": "\n" * 300,
    "short.csv": f"{HEADER}\n{LINES[1]}\n",
}


@pytest.fixture
def uploads(tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    for name, text in SHEETS.items():
        (upload_dir / name).write_bytes(text.encode())
    return str(upload_dir)


def test_chunked_read_preserves_lines_and_line_numbers(spark, uploads):
    chunks_df = read_sheet_files(spark, uploads, whole_bytes=200, part_lines=7)
    assert max(chunk.csv_text.count("\n") for chunk in chunks_df.collect()) == 8

    def collect_lines(sheets_df):
        return parse_revenue_lines(sheets_df).orderBy("file_name", "line_no").collect()

    expected = collect_lines(read_sheet_files(spark, uploads))
    assert len(expected) == 143 and collect_lines(chunks_df) == expected
