"""Cold-start estimates of opening revenue for series without history, learned from earlier new series.

Log opening revenue is modelled as a global mean plus one effect per categorical feature. Each
effect is the category's mean deviation from the global mean, shrunk towards 0 for rare categories.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotacast.functions.amounts import HALF_CENT, double, non_negative, sum_amounts
from quotacast.functions.frames import aggregate
from quotacast.functions.months import MonthRange
from quotacast.learning.folds import account_fold_expr
from quotacast.operators.joins import join_on, broadcast_if_small
from quotacast.operators.series import has_revenue
from quotacast.session import materialize_with_metrics

# Number of zero-effect pseudo-observations added to each category.
_SHRINKAGE = 10


def select_cold_start_series(
    series: DataFrame,
    months: MonthRange,
    inactive_months: int = 3,
    opening_months: int = 6,
) -> DataFrame:
    """Select new series that started within ``months``, with their ``opening_revenue``, and series with no revenue.

    A new series has no sales in the first ``inactive_months`` and at least ``opening_months`` of
    history starting from its first sale.
    """
    revenue_cols = months.columns()
    when_clauses = (
        f"WHEN {amount} > {HALF_CENT} THEN {month}"
        for month, amount in enumerate(revenue_cols)
    )
    opening_revenue = sum_amounts(
        f"revenue[first_sale + {month}]" for month in range(opening_months)
    )
    is_new_series = (
        f"first_sale BETWEEN {inactive_months} AND {len(months) - opening_months}"
    )
    return (
        series.selectExpr(
            "*",
            f"CASE {' '.join(when_clauses)} END AS first_sale",
            f"array({', '.join(revenue_cols)}) AS revenue",
        )
        .filter(f"{is_new_series} OR NOT {has_revenue(months)}")
        .selectExpr(
            "*",
            f"if({is_new_series}, {non_negative(opening_revenue)}, NULL) AS opening_revenue",
        )
        .drop("first_sale", "revenue", *revenue_cols)
    )


def with_cold_start_estimate(
    series: DataFrame, feature_cols: Sequence[str], num_folds: int = 5
) -> DataFrame:
    """Add an out-of-fold ``estimate`` of ``opening_revenue``, fitted on new series in the other account folds."""
    oof_means = (
        f"coalesce(avg(if(fold != {fold}, log1p(opening_revenue), NULL)), 0D)"
        for fold in range(num_folds)
    )
    folds_df = series.selectExpr("*", account_fold_expr(num_folds))
    df, metrics = materialize_with_metrics(
        folds_df, means=f"struct({', '.join(oof_means)})"
    )
    global_mean = f"array({', '.join(map(double, metrics['means']))})[fold]"
    effects = broadcast_if_small(
        _compute_out_of_fold_effects(
            df.filter("opening_revenue IS NOT NULL"),
            feature_cols,
            num_folds,
            global_mean,
        )
    )
    for name in feature_cols:
        feature_effects = effects.filter(f"descriptor = '{name}'").selectExpr(
            f"value AS {name}", "fold", f"effect AS {name}_effect"
        )
        df = join_on(df, feature_effects, [name, "fold"], "left")
    log_estimate = sum_amounts(
        [global_mean, *(f"coalesce({name}_effect, 0D)" for name in feature_cols)]
    )
    return df.selectExpr(
        *series.columns, f"{non_negative(f'expm1({log_estimate})')} AS estimate"
    )


def _compute_out_of_fold_effects(
    train_df: DataFrame, feature_cols: Sequence[str], num_folds: int, global_mean: str
) -> DataFrame:
    """Compute each category's ``effect`` per fold, using only training rows from the other folds."""
    keys = ["descriptor", "value", "fold"]
    unpivoted_df = train_df.unpivot(
        ["fold", "opening_revenue"], list(feature_cols), "descriptor", "value"
    )
    fold_stats = aggregate(
        unpivoted_df,
        keys,
        "count(*) AS starters",
        "sum(log1p(opening_revenue)) AS logs",
    )
    oof_stats = fold_stats.selectExpr(
        "* EXCEPT (fold)",
        f"explode(array_remove(sequence(0, {num_folds - 1}), fold)) AS fold",
    )
    return aggregate(
        oof_stats,
        keys,
        f"sum(logs - starters * {global_mean}) / (sum(starters) + {_SHRINKAGE}) AS effect",
    )
