"""Lapse (churn) risk for active series, estimated by logistic regression on revenue trends."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotacast.functions.amounts import (
    HALF_CENT,
    double,
    mean,
    non_negative,
    safe_divide,
    weighted_sum,
)
from quotacast.functions.months import MonthRange
from quotacast.learning.convergence import require_converged
from quotacast.learning.folds import account_fold_expr
from quotacast.session import run_concurrently, materialize_with_metrics

# Fallback risk when the other folds contain no training examples.
_NEUTRAL_PROBABILITY = 0.5


def build_lapse_examples(
    series: DataFrame,
    keys: Sequence[str],
    history_months: MonthRange,
    outcome_months: int,
) -> DataFrame:
    """Build ``features`` and a ``lapsed`` label for series with a sale in the last quarter of ``history_months``.

    A series has lapsed if it has no sales in the following ``outcome_months``.
    """
    history_months.require(12 + 3)
    last_quarter = history_months.tail(3)
    outcome_window = history_months.following(outcome_months)
    sales_newest_first = (
        f"if({revenue} > {HALF_CENT}, {revenue}, NULL)"
        for revenue in reversed(last_quarter.columns())
    )
    summary_df = series.filter(_has_sales(last_quarter)).selectExpr(
        "*",
        f"coalesce({', '.join(sales_newest_first)}) AS last_sale",
        f"{_max_monthly_revenue(last_quarter)} AS best_now",
        f"{_max_monthly_revenue(last_quarter.preceding(3))} AS best_before",
        f"{_max_monthly_revenue(last_quarter.year_before())} AS best_year_ago",
        f"{_active_month_ratio(history_months.tail(12))} AS regularity",
    )
    features = [
        _active_month_ratio(history_months.tail(1)),
        _active_month_ratio(last_quarter),
        "regularity",
        "1 / (12 * regularity)",
        f"double({_has_sales(outcome_window.year_before())})",
        # Interaction term: a month without sales is a stronger signal for regular buyers than for infrequent ones.
        f"regularity * (1 - {_active_month_ratio(history_months.tail(1))})",
        _squared_revenue_decline("best_now", "last_sale"),
        _squared_revenue_decline("best_before", "last_sale"),
        _squared_revenue_decline("best_year_ago", "last_sale"),
        _squared_revenue_decline("best_before", "best_now"),
        _squared_revenue_decline("best_year_ago", "best_now"),
    ]
    return summary_df.selectExpr(
        *keys,
        f"NOT {_has_sales(outcome_window)} AS lapsed",
        f"array({', '.join(features)}) AS features",
    )


def _max_monthly_revenue(months: MonthRange) -> str:
    return f"greatest(0D, {', '.join(months.columns())})"


def _has_sales(months: MonthRange) -> str:
    return f"({_max_monthly_revenue(months)} > {HALF_CENT})"


def _active_month_ratio(months: MonthRange) -> str:
    return mean([f"double({revenue} > {HALF_CENT})" for revenue in months.columns()])


def _squared_revenue_decline(earlier: str, later: str) -> str:
    """Return the relative revenue decline, squared to downweight normal fluctuations."""
    return f"pow({non_negative(safe_divide(f'{earlier} - {later}', earlier))}, 2)"


def with_lapse_risk(
    examples: DataFrame, num_folds: int = 2, max_iterations: int = 1000
) -> DataFrame:
    """Replace ``features`` with ``risk``, scoring each account fold with a model trained on the other folds."""
    train_count_exprs = {
        f"outside_{fold}": f"count_if(fold != {fold})" for fold in range(num_folds)
    }
    folds_df, train_counts = materialize_with_metrics(
        examples.selectExpr("*", account_fold_expr(num_folds)), **train_count_exprs
    )
    train_cols = array_to_vector(F.col("features")).alias("features"), F.expr(
        "double(lapsed) AS label"
    )

    def fit_risk_expr(fold: int) -> str:
        if not train_counts[f"outside_{fold}"]:
            return double(_NEUTRAL_PROBABILITY)
        regression = LogisticRegression(
            family="binomial", regParam=1e-4, maxIter=max_iterations
        )
        model = regression.fit(folds_df.filter(f"fold != {fold}").select(*train_cols))
        require_converged(
            "The lapse model", model.summary.totalIterations, max_iterations
        )
        linear_term = weighted_sum(
            [f"features[{i}]" for i in range(model.numFeatures)],
            model.coefficients.toArray(),
        )
        # The intercept is infinite when all training labels are the same.
        return f"1 / (1 + exp(-double('{model.intercept}') - {linear_term}))"

    risk_exprs = run_concurrently(
        examples.sparkSession,
        *(partial(fit_risk_expr, fold) for fold in range(num_folds)),
    )
    return folds_df.selectExpr(
        "* EXCEPT (features, fold)", f"array({', '.join(risk_exprs)})[fold] AS risk"
    )
