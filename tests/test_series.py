from datetime import date
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from quotacast.functions.months import MonthRange
from quotacast.keys import SERIES_KEYS
from quotacast.operators.grouping import TASK_ROWS_SETTING
from quotacast.operators.series import (
    clamp_negative,
    limit_series,
    from_facts,
    from_wide,
    has_revenue,
    series_label,
    to_long,
)
from quotacast.plan_calendar import DEFAULT_CALENDAR
from quotacast.plans.forecasts import history_series
from tests.helpers import assert_same_rows

TWO_MONTHS = MonthRange(date(2016, 1, 1), 2)
WIDE_SCHEMA = "key string, rev_2016_01 double, rev_2016_02 double"


def test_from_wide_sums_by_key_and_treats_null_and_non_finite_as_zero(spark):
    df = spark.createDataFrame(
        [("a", 1.0, nan), ("a", 2.0, 5.0), (None, None, inf), ("A", -inf, 1.0)],
        WIDE_SCHEMA,
    )
    assert set(from_wide(df, ["key"], TWO_MONTHS).collect()) == {
        ("a", 3.0, 5.0),
        (None, 0.0, 0.0),
        ("A", 0.0, 1.0),
    }


def test_from_facts_keeps_series_with_only_out_of_range_facts(spark):
    facts = spark.createDataFrame(
        [
            ("a", 1.0, date(2016, 2, 29)),
            ("a", 2.0, date(2016, 2, 1)),
            ("b", 9.0, date(2016, 3, 1)),
        ],
        "key string, revenue double, revenue_date date",
    )
    assert set(from_facts(facts, ["key"], TWO_MONTHS).collect()) == {
        ("a", 0.0, 3.0),
        ("b", 0.0, 0.0),
    }


@pytest.mark.parametrize("count", [5_000, 20_000])
def test_partition_size_stays_bounded_as_fact_count_grows(spark, settings, count):
    settings({TASK_ROWS_SETTING: "500"})
    facts = spark.range(count).selectExpr(
        "id AS key", "1D AS revenue", "DATE'2016-01-01' AS revenue_date"
    )
    partition_counts_df = (
        from_facts(facts, ["key"], TWO_MONTHS).groupBy(F.spark_partition_id()).count()
    )
    partition_sizes = [row["count"] for row in partition_counts_df.collect()]
    assert sum(partition_sizes) == count and max(partition_sizes) < 600


def test_wide_to_long_round_trip_is_lossless(spark, data_dir):
    series = history_series(spark, data_dir)
    months = DEFAULT_CALENDAR.history
    facts = to_long(
        series, SERIES_KEYS, months, revenue=months.columns()
    ).withColumnRenamed("month_start", "revenue_date")
    assert_same_rows(from_facts(facts, SERIES_KEYS, months), series)


def test_offsetting_monthly_amounts_count_as_revenue(spark):
    df = spark.createDataFrame(
        [("cancels", 5.0, -5.0), ("residue", 1e-13, 0.0)], WIDE_SCHEMA
    )
    assert [row.key for row in df.filter(has_revenue(TWO_MONTHS)).collect()] == [
        "cancels"
    ]


def test_clamping_preserves_negative_keys(spark):
    df = spark.createDataFrame([(-7, -1.0)], "account bigint, forecast double")
    assert clamp_negative(df, ["forecast"]).collect() == [(-7, 0.0)]


def test_label_shows_null_keys_as_empty(spark):
    df = spark.createDataFrame(
        [("North", None, 7)], "region string, bu string, account bigint"
    )
    assert df.select(series_label(df.columns)).first()[0] == "North__7"


@pytest.mark.parametrize(
    ("count", "expected"),
    [(1, ["B"]), (2, ["B", "a", "a"]), (9, ["B", "None", "a", "a"])],
)
def test_limit_series_returns_complete_series_with_nulls_last(spark, count, expected):
    df = spark.createDataFrame([(None,), ("a",), ("B",), ("a",)], "key string")
    assert (
        sorted(str(row.key) for row in limit_series(df, ["key"], count).collect())
        == expected
    )
