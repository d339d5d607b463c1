from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotacast.functions.months import MonthRange
from quotacast.keys import FACT_SERIES_KEYS, SERIES_KEYS
from quotacast.learning import cold_start, lapses, pooled, shapes
from quotacast.plans import learned
from quotacast.sources.store import Store
from tests.helpers import (
    assert_close,
    assert_same_rows,
    fit_holt,
    in_order,
    revenue_matrix,
    rmse,
    run_duckdb,
    series_frame,
)


def test_pooled_model_outperforms_per_series_linear_models(spark, data_dir):
    result = in_order(
        learned.pooled_forecast_model(spark, data_dir), [*SERIES_KEYS, "month_start"]
    )
    revenue = revenue_matrix(data_dir)
    actual, linear_forecasts, pooled_forecasts = (
        result[column].to_numpy().reshape(-1, 3)
        for column in ("actual", "linear_forecast", "pooled_forecast")
    )
    assert result.month_start[:3].tolist() == list(MonthRange(date(2017, 10, 1), 3))
    assert_close(actual, revenue[:, 21:])
    assert_close(linear_forecasts, fit_holt(revenue[:, :21].T)[3][:3].T)
    assert np.isfinite(pooled_forecasts).all()
    assert (
        len(revenue) < 2000
        or rmse(pooled_forecasts, actual).sum()
        < 0.9 * rmse(linear_forecasts, actual).sum()
    )


def test_holdout_months_do_not_leak_into_pooled_model(spark):
    revenue = np.random.default_rng(4).gamma(2, 50, (200, 24))
    forecasts = []
    for holdout in (revenue[:, 21:], revenue[:, 21:] * 9):
        series, months = series_frame(spark, np.hstack([revenue[:, :21], holdout]))
        forecasts.append(
            pooled.predict(
                series,
                pooled.train(series, months.head(21), 3),
                ["id"],
                months.head(21),
                3,
            )
        )
    assert_same_rows(*forecasts)


@pytest.mark.parametrize("level", [0, 50])
def test_pooled_model_handles_all_constant_series(spark, level):
    series, months = series_frame(spark, [[level] * 21] * 3)
    forecasts = pooled.predict(
        series, pooled.train(series, months, 3), ["id"], months, 3
    )
    assert_close(forecasts.toPandas().pooled_forecast, level, atol=0.01)


def test_clusters_are_compact_and_centroids_are_stored(spark, data_dir, tmp_path):
    result = in_order(
        learned.series_shape_clusters(spark, data_dir, str(tmp_path)), SERIES_KEYS
    )
    revenue = revenue_matrix(data_dir)
    non_constant = revenue[revenue.std(axis=1) >= 0.01]
    z_scores = (
        non_constant - non_constant.mean(axis=1, keepdims=True)
    ) / non_constant.std(axis=1, keepdims=True)
    assert set(result.cluster_id) == set(range(8))
    centroids = np.array(
        [z_scores[result.cluster_id == cluster].mean(axis=0) for cluster in range(8)]
    )
    distances = np.square(z_scores[:, None] - centroids).sum(axis=2)
    assert_close(result.squared_distance, distances[result.index, result.cluster_id])
    assert (distances.argmin(axis=1) == result.cluster_id).mean() >= 0.95
    assert (
        result.squared_distance.sum()
        <= 0.7 * np.square(z_scores - z_scores.mean(axis=0)).sum()
    )

    stored = in_order(
        Store(spark, str(tmp_path)).read(learned.SHAPE_CLUSTERS), ["cluster_id"]
    )
    assert stored.series_count.tolist() == np.bincount(result.cluster_id).tolist()
    assert_close(stored.filter(like="shape_"), centroids)


def test_shape_clustering_is_scale_invariant(spark):
    patterns = [np.arange(24), -np.arange(24), np.arange(24) % 12]
    series, months = series_frame(
        spark,
        [
            pattern * scale + 7.3
            for scale in (0.1, 1.7, 333.3, 1e5)
            for pattern in patterns
        ],
    )
    assignments = shapes.assign_clusters(shapes.with_shape(series, ["id"], months), 8)
    cluster_ids = in_order(assignments, ["id"]).cluster_id.tolist()
    assert sorted(cluster_ids[:3]) == [0, 1, 2] and cluster_ids == cluster_ids[:3] * 4


def test_lapse_risk_has_high_auc_and_is_calibrated(spark, data_dir):
    result = in_order(learned.lapse_risk_model(spark, data_dir), FACT_SERIES_KEYS)
    expected_labels = run_duckdb(
        data_dir,
        """
        WITH sales AS (SELECT master_account_id, product_id, bu_region_id, strftime(revenue_date, '%Y-%m') AS month
                       FROM revenue_facts WHERE isfinite(revenue) GROUP BY ALL HAVING sum(revenue) > 0.005)
        SELECT master_account_id, product_id, bu_region_id, NOT bool_or(month BETWEEN '2018-01' AND '2018-06') AS lapsed
        FROM sales GROUP BY ALL HAVING bool_or(month BETWEEN '2017-10' AND '2017-12')
        """,
    )
    assert result.drop(columns="risk").equals(
        in_order(expected_labels, FACT_SERIES_KEYS)
    )
    assert result.risk.between(0, 1).all()
    if len(result) >= 1000:
        num_lapsed = result.lapsed.sum()
        roc_auc = (result.risk.rank()[result.lapsed].mean() - (num_lapsed + 1) / 2) / (
            len(result) - num_lapsed
        )
        assert roc_auc > 0.9
        assert result.risk.mean() == pytest.approx(result.lapsed.mean(), abs=0.02)


@pytest.mark.parametrize("others_lapse", ["id % 3 = 0", "false"])
def test_account_labels_do_not_leak_into_own_lapse_risk(spark, others_lapse):
    examples = spark.range(400).selectExpr(
        "id",
        "id % 40 AS master_account_id",
        "array(id % 3 + id / 150D, 1D) AS features",
    )
    risks = [
        lapses.with_lapse_risk(
            examples.withColumn(
                "lapsed", F.expr(f"if(master_account_id = 5, {label}, {others_lapse})")
            )
        )
        for label in ("true", "false")
    ]
    assert_same_rows(
        *(risk.where("master_account_id = 5").select("id", "risk") for risk in risks)
    )
    assert all(risk.toPandas().risk.between(0, 1).all() for risk in risks)


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_cold_start_estimates_outperform_median_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = in_order(learned.cold_start_forecast(spark, data_dir), SERIES_KEYS)
    revenue = revenue_matrix(data_dir)
    start_months = (revenue > 0.005).argmax(axis=1)
    opening_revenue = np.array(
        [
            max(row[start : start + 6].sum(), 0) if 3 <= start <= 18 else np.nan
            for row, start in zip(revenue, start_months)
        ]
    )
    assert_close(
        result.opening_revenue,
        opening_revenue[
            ~np.isnan(opening_revenue) | (np.abs(revenue).max(axis=1) <= 1e-6)
        ],
    )
    assert np.isfinite(result.estimate).all() and (result.estimate >= 0).all()
    log_values = np.log1p(result[["opening_revenue", "estimate"]].dropna())
    model_mae, baseline_mae = (
        (log_values.opening_revenue - pred).abs().mean()
        for pred in (log_values.estimate, log_values.opening_revenue.median())
    )
    assert len(log_values) < 1000 or model_mae < 0.8 * baseline_mae


def test_account_opening_revenue_does_not_leak_into_own_estimate(spark):
    new_series = spark.range(400).selectExpr(
        "id", "id % 40 AS master_account_id", "string(id % 3) AS product"
    )
    estimates = [
        cold_start.with_cold_start_estimate(
            new_series.selectExpr(
                "*",
                f"double(if(master_account_id = 5, {revenue}, id)) AS opening_revenue",
            ),
            ["product"],
        )
        for revenue in (0, 1000000)
    ]
    assert_same_rows(
        *(
            estimate.where("master_account_id = 5").select("id", "estimate")
            for estimate in estimates
        )
    )


def test_fit_raises_when_max_iterations_is_reached(spark):
    series, months = series_frame(
        spark, np.random.default_rng(0).normal(size=(200, 24))
    )
    with pytest.raises(RuntimeError, match="did not converge"):
        shapes.assign_clusters(
            shapes.with_shape(series, ["id"], months), 8, max_iterations=2
        )
    examples = spark.range(400).selectExpr(
        "id AS master_account_id", "array(id / 9D) AS features", "id > 9 AS lapsed"
    )
    with pytest.raises(RuntimeError, match="did not converge"):
        lapses.with_lapse_risk(examples, max_iterations=2)


def test_pooled_model_training_includes_first_month(spark):
    revenue = np.random.default_rng(0).uniform(50, 150, size=(60, 21))
    # Reflect the first month's value about the second so that each series' weight stays nearly unchanged.
    reflected = np.column_stack([2 * revenue[:, 1] - revenue[:, 0], revenue[:, 1:]])
    original_coefs, reflected_coefs = (
        np.array(pooled.train(*series_frame(spark, rows), 3).first())
        for rows in (revenue, reflected)
    )
    assert np.abs(original_coefs - reflected_coefs).max() > 0.01
