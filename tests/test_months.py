from datetime import date

import pytest
from pyspark.sql import functions as F

from quotacast.functions.months import MonthRange, format_month_label, parse_month_label
from quotacast.plan_calendar import PlanCalendar


def test_month_range_spans_year_boundaries():
    months = MonthRange(date(2016, 11, 1), 3)
    assert months.columns() == ["rev_2016_11", "rev_2016_12", "rev_2017_01"]
    assert list(months.following(1)) == [date(2017, 2, 1)]
    assert months.hold_out(1) == (
        MonthRange(date(2016, 11, 1), 2),
        MonthRange(date(2017, 1, 1), 1),
    )
    assert months.year_before().last == date(2016, 1, 1)


def test_calendar_history_ends_where_the_plan_year_starts():
    calendar = PlanCalendar(plan_year=2021, history_length=30)
    assert (calendar.history.first, calendar.history.last) == (
        date(2018, 7, 1),
        date(2020, 12, 1),
    )
    assert calendar.history.following(12) == calendar.horizon


def test_month_range_is_inferred_from_unordered_column_names():
    assert MonthRange.of_columns(["Rev_2017_1", "Region", "rev_2016_12"]) == MonthRange(
        date(2016, 12, 1), 2
    )


@pytest.mark.parametrize(
    "columns",
    [["Region"], ["rev_2016_01", "rev_2016_03"], ["rev_2016_01", "Rev_2016_1"]],
)
def test_rejects_missing_non_contiguous_or_duplicate_months(columns):
    with pytest.raises(ValueError):
        MonthRange.of_columns(columns)


def test_cannot_hold_out_all_months():
    with pytest.raises(ValueError):
        MonthRange.of_year(2018).hold_out(12)


def test_parses_and_formats_month_labels(spark):
    labels = [
        "Rev_2016_01",
        "Rev_2016_1",
        "Rev_2017_12",
        "Rev_2016_13",
        "Rev_2016_0",
        "Rev_2016_01\n",
        "Total",
        None,
    ]
    month = parse_month_label(F.col("label"))
    df = spark.createDataFrame([(label,) for label in labels], "label string")
    rows = df.select(format_month_label(month)).collect()
    assert [row[0] for row in rows] == [
        "Rev_2016_01",
        "Rev_2016_01",
        "Rev_2017_12",
        *[None] * 5,
    ]
