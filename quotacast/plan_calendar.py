"""Configuration of the plan year and the history window."""

from __future__ import annotations

from dataclasses import dataclass

from quotacast.functions.months import MonthRange


@dataclass(frozen=True)
class PlanCalendar:
    plan_year: int = 2018
    history_length: int = 24

    @property
    def horizon(self) -> MonthRange:
        """The twelve months of the plan year."""
        return MonthRange.of_year(self.plan_year)

    @property
    def history(self) -> MonthRange:
        """The months used to fit forecast models, immediately preceding the plan year."""
        return self.horizon.preceding(self.history_length)

    @property
    def last_year(self) -> MonthRange:
        return self.history.tail(12)


DEFAULT_CALENDAR = PlanCalendar()
