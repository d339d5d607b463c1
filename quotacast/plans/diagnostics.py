"""Time series diagnostics and data quality jobs to run before planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotacast.keys import GROUP_KEYS, SERIES_KEYS
from quotacast.operators import diagnostics, quality
from quotacast.operators.dimensions import Dimensions
from quotacast.operators.series import series_label
from quotacast.plan_calendar import DEFAULT_CALENDAR, PlanCalendar
from quotacast.plans.forecasts import history_series
from quotacast.sources.tables import Inputs


def seasonal_decomposition(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Decompose each series into monthly trend, seasonal and remainder components.

    Trend and remainder are null for the first and last six months, where the centered one-year window is incomplete.
    """
    return diagnostics.decompose(
        history_series(spark, data_dir, calendar), SERIES_KEYS, calendar.history
    )


def adf_stationarity(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Run an augmented Dickey-Fuller unit root test on each series.

    A stationary series is mean-reverting, so a trend fitted to it is unreliable. The result is null
    for degenerate series that are too regular to test.
    """
    adf_results = diagnostics.dickey_fuller(
        history_series(spark, data_dir, calendar), SERIES_KEYS, calendar.history
    )
    return adf_results.drop("p_value", "critical_1pct", "critical_10pct")


def adf_significance(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the `adf_stationarity` test results with p-values and 1%, 5% and 10% critical values."""
    adf_results = diagnostics.dickey_fuller(
        history_series(spark, data_dir, calendar), SERIES_KEYS, calendar.history
    )
    return adf_results.drop("is_stationary")


def seasonality_screen(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Flag series with enough yearly seasonality to justify the more expensive seasonal model.

    Returns the squared residuals of a linear fit without and with month effects, the latter's ``slope``, and
    ``is_seasonal``.
    """
    return diagnostics.screen_seasonality(
        history_series(spark, data_dir, calendar), SERIES_KEYS, calendar.history
    )


def revenue_anomalies(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Detect months that deviate sharply from the model's prediction, such as one-off deals and credit notes.

    ``score`` is the signed residual scaled by the series' typical error. Only absolute scores above 3 are returned.
    """
    return diagnostics.detect_anomalies(
        history_series(spark, data_dir, calendar), SERIES_KEYS, calendar.history
    )


def skipped_zero_series(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """List the series excluded from forecasting because they have no revenue.

    ``reason`` is ``all_missing``, ``all_zero`` or ``rows_cancel``. These series remain in plans with targets of
    0.
    """
    skipped = quality.find_zero_series(
        Inputs(spark, data_dir, calendar).history(), SERIES_KEYS, calendar.history
    )
    return skipped.select(
        *SERIES_KEYS,
        series_label(SERIES_KEYS).alias("series_label"),
        "history_rows",
        "reason",
    )


def history_quality_profile(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Profile each month of the history: missing, zero and negative value counts, and total, min and max revenue.

    Rows are not deduplicated, so each month's five counts sum to the table's row count.
    """
    return quality.profile_months(
        Inputs(spark, data_dir, calendar).history(), calendar.history
    )


def repeated_series_keys(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Find duplicate series keys in the history, distinguishing exact duplicate rows from separate branches.

    Planning sums all rows of a series, so ``revenue_in_copies`` is the potential overcount from exact duplicates.
    """
    return quality.find_duplicate_keys(
        Inputs(spark, data_dir, calendar).history(), SERIES_KEYS, calendar.history
    )


def history_fact_reconciliation(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Reconcile the wide history with the fact table and return mismatches by series and month.

    ``status`` is ``only_history`` or ``only_facts`` if the series is in one source, or ``differs`` if it is in both.
    """
    inputs = Inputs(spark, data_dir, calendar)
    months = calendar.history
    facts = inputs.in_small_splits().facts().filter(months.contain("revenue_date"))
    fact_series = Dimensions.read(inputs).named_series(facts, months)
    return quality.reconcile(
        history_series(spark, data_dir, calendar), fact_series, SERIES_KEYS, months
    )


def goal_coverage_check(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Check each group for missing goals (which zero its targets), unallocatable goals and conflicting goals.

    ``status`` is the first of ``no_series``, ``no_goal``, ``conflicting_goals``, ``no_revenue``,
    ``repeated_goal`` and ``ok`` that applies.
    """
    goals = Inputs(spark, data_dir, calendar).goals()
    return quality.check_goal_coverage(
        history_series(spark, data_dir, calendar), goals, GROUP_KEYS, calendar.history
    )
