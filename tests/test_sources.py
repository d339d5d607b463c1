"""Tests for readers and writers. All files, including malformed ones, are synthetic."""

import csv
import io
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import NumberFormatException
from pyspark.sql import functions as F

from quotacast.functions.csv_fields import split_fields
from quotacast.sources.database import Database, embedded_database
from quotacast.sources.sheets import read_sheet_files, parse_revenue_lines
from quotacast.sources.tables import Inputs, conform_to_schema
from tests.awkward_tables import BOM, HEADER
from tests.helpers import assert_same_rows


def write_temp_file(tmp_path, text):
    path = tmp_path / "sheet.csv"
    path.write_bytes(text.encode())
    return str(path)


def test_split_fields_parses_python_csv_writer_output(spark):
    rng, lines = random.Random(1), []
    rows = [
        [
            "".join(rng.choices('a ,"\\é\t', k=rng.randrange(5)))
            for _ in range(rng.randrange(2, 6))
        ]
        for _ in range(300)
    ]
    for row in rows:
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        ).writerow(row)
        lines.append((buffer.getvalue(),))
    fields_df = spark.createDataFrame(lines, "line string").select(
        split_fields(F.col("line"))
    )
    assert [row[0] for row in fields_df.collect()] == rows


def test_invalid_lines_report_first_validation_error(spark, awkward_dir):
    lines = parse_revenue_lines(
        Inputs(spark, awkward_dir)
        .table("revenue_sheets")
        .filter("sheet_id IN (2, 4, 5, 7)")
    )
    errors = {
        (row.sheet_id, row.line_no): row.reason
        for row in lines.filter("reason IS NOT NULL").collect()
    }
    assert errors == {
        **{(2, line_no): "bad_fields" for line_no in (6, 7, 8, 9, 10, 19)},
        **{(2, line_no): "bad_account" for line_no in (11, 12)},
        **{(2, line_no): "bad_amount" for line_no in (13, 14, 15, 16)},
        (7, 2): "bad_header",
    }


def test_reads_uploads_from_directory(spark, tmp_path):
    write_temp_file(
        tmp_path, f"{BOM}{HEADER},Rev_2018_1\r\nNorth,7,Acmé,,,Core,Cloud,1.5"
    )
    line = parse_revenue_lines(read_sheet_files(spark, str(tmp_path))).first()
    assert (line.account_name, line.amounts, line.reason) == ("Acmé", ["1.5"], None)


def test_conform_to_schema_casts_numeric_strings_and_rejects_invalid_values(spark):
    assert conform_to_schema(
        spark.sql("SELECT '12.5' AS Goal"), {"goal": "double"}, "goals"
    ).collect() == [(12.5,)]
    with pytest.raises(NumberFormatException):
        conform_to_schema(
            spark.sql("SELECT 'open' AS Goal"), {"goal": "double"}, "goals"
        ).collect()


def test_partitioned_jdbc_read_preserves_all_rows(spark):
    source_df = spark.range(100).selectExpr(
        "nullif(id % 50, 7) AS account",
        "if(id % 9 = 0, NULL, concat(' é', id)) AS name",
    )
    with embedded_database(spark) as database:
        database.append("accounts", source_df)
        stored_df = database.read("accounts", split_by="account")
        assert (
            stored_df.select(F.spark_partition_id()).distinct().count()
            == database.connections
        )
        assert_same_rows(stored_df, source_df)
        assert_same_rows(database.read("accounts", split_by="name"), source_df)
        database.append("accounts", source_df)
        assert (
            database.query("SELECT count(*) AS total FROM accounts").first()[0] == 200
        )
        with pytest.raises(Py4JJavaError, match="does not exist"):
            database.read("no_such_table")


@pytest.mark.parametrize(
    "account",
    ["if(id % 2 = 0, 7, id)", "string(id)"],
    ids=["one has half", "not a number"],
)
def test_jdbc_partitions_are_balanced_for_skewed_or_string_keys(spark, account):
    with embedded_database(spark) as database:
        database.append(
            "sales",
            spark.range(2000).selectExpr(
                f"{account} AS account", "id * 0.5D AS amount"
            ),
        )
        stored_df = database.read("sales", split_by="account")
        partition_sizes = [
            row["count"]
            for row in stored_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 2000 and max(partition_sizes) < 400


def test_database_loads_settings_and_omits_password_from_repr(spark, settings):
    assert Database.from_settings(spark) is None
    # The URL and password are dummy test values.
    settings(
        {
            "spark.quotacast.jdbc.url": "jdbc:example:plans",
            "spark.quotacast.jdbc.password": "made-up",
        }
    )
    database = Database.from_settings(spark)
    assert (database.url, database.options) == (
        "jdbc:example:plans",
        {"password": "made-up"},
    )
    assert "made-up" not in repr(database)
