"""Calendar month ranges and their column names and labels."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_MONTH_PATTERN = r"([0-9]{4})_(0?[1-9]|1[0-2])"


def month_ordinal(day: date) -> int:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return day.year * 12 + day.month - 1


def add_months(day: date, count: int) -> date:
    """Add ``count`` months to ``day`` and truncate to the first day of the month."""
    year, month = divmod(month_ordinal(day) + count, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class MonthRange:
    """A range of consecutive months, each represented by its first day.

    A wide DataFrame stores a measure as one column per month: ``rev_2017_12``, ``forecast_2018_01``.
    """

    first: date
    length: int

    def __post_init__(self) -> None:
        if self.first.day != 1 or self.length < 1:
            raise ValueError(
                f"Need a month's first day and a positive length, got {self.first} and {self.length}."
            )

    @classmethod
    def of_year(cls, year: int) -> MonthRange:
        return cls(date(year, 1, 1), 12)

    @classmethod
    def of_columns(cls, columns: Iterable[str]) -> MonthRange:
        """Infer the range from revenue column names, whose months must be unique and contiguous."""
        months = sorted(filter(None, map(month_of_header, columns)))
        if not months or months != list(cls(months[0], len(months))):
            raise ValueError(
                f"Need one revenue column for each of a run of months, got {list(map(str, months))}."
            )
        return cls(months[0], len(months))

    def __len__(self) -> int:
        return self.length

    def __iter__(self) -> Iterator[date]:
        return (add_months(self.first, offset) for offset in range(self.length))

    @property
    def last(self) -> date:
        return add_months(self.first, self.length - 1)

    def head(self, count: int) -> MonthRange:
        self.require(count)
        return MonthRange(self.first, count)

    def tail(self, count: int) -> MonthRange:
        self.require(count)
        return MonthRange(add_months(self.first, self.length - count), count)

    def following(self, count: int) -> MonthRange:
        return MonthRange(add_months(self.first, self.length), count)

    def preceding(self, count: int) -> MonthRange:
        return MonthRange(add_months(self.first, -count), count)

    def extended(self, count: int) -> MonthRange:
        return MonthRange(self.first, self.length + count)

    def year_before(self) -> MonthRange:
        return MonthRange(add_months(self.first, -12), self.length)

    def hold_out(self, count: int) -> tuple[MonthRange, MonthRange]:
        """Split into train and test ranges, holding out the last ``count`` months."""
        return self.head(self.length - count), self.tail(count)

    def columns(self, measure: str = "rev") -> list[str]:
        return [f"{measure}_{month:%Y_%m}" for month in self]

    def contain(self, date_expr: str) -> str:
        """Build a SQL predicate that tests whether a date is in this range. Supports predicate pushdown."""
        return f"({date_expr} >= DATE'{self.first}' AND {date_expr} < DATE'{add_months(self.first, self.length)}')"

    def offset_of(self, date_expr: str) -> str:
        """Build a SQL expression for a date's zero-based month offset from the start of this range."""
        return f"(year({date_expr}) * 12 + month({date_expr}) - {month_ordinal(self.first) + 1})"

    def require(self, count: int) -> None:
        if count > self.length:
            raise ValueError(f"Need {count} months, but there are only {self.length}.")


def month_of_header(header: str) -> date | None:
    """Parse the month from a column name such as ``Rev_2016_01`` or ``rev_2016_1``; return None otherwise."""
    match = re.fullmatch(f"[Rr]ev_{_YEAR_MONTH_PATTERN}", header)
    return date(int(match[1]), int(match[2]), 1) if match else None


def parse_month_label(label: Column) -> Column:
    """Parse the month from a label such as ``Rev_2016_01`` or ``Rev_2016_1``; return null otherwise."""
    return F.when(
        label.rlike(rf"\ARev_{_YEAR_MONTH_PATTERN}\z"), F.to_date(label, "'Rev_'yyyy_M")
    )


def format_month_label(month: Column) -> Column:
    return F.date_format(month, "'Rev_'yyyy_MM")
