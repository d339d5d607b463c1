"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from quotacast import session
from quotacast.operators.grouping import TASK_ROWS_SETTING
from quotacast.operators.joins import BROADCAST_LIMIT_SETTING
from quotacast.plans import backtests, diagnostics, forecasts, loading, stages
from tests.helpers import assert_same_rows


@pytest.fixture
def plan_of(capsys, settings):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.debug.maxToStringFields": "100",
        }
    )

    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_linear_forecast_uses_one_shuffle_two_sums_and_no_python_udfs(
    spark, sample_dir, plan_of
):
    plan = plan_of(stages.holt_linear_forecast(spark, sample_dir))
    assert (
        plan.count("Exchange"),
        plan.count("partial_sum"),
        plan.count("Python"),
    ) == (1, 2, 0)
    assert "account_name" not in plan


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (stages.holt_winters_forecast, 1),
        (stages.series_rmse, 1),
        (forecasts.tune_holt_weights, 1),
        (forecasts.forecast_intervals, 1),
        (forecasts.outlier_robust_forecast, 1),
        (diagnostics.adf_stationarity, 1),
        (diagnostics.revenue_anomalies, 1),
        (diagnostics.seasonal_decomposition, 1),
        (diagnostics.seasonality_screen, 1),
        (backtests.backtest_total_error, 2),
        (backtests.rolling_origin_backtest, 2),
        (backtests.worst_backtest_overlay, 2),
        (backtests.forecast_interval_coverage, 2),
        (backtests.group_smoothing_search, 3),
    ],
)
def test_model_is_fitted_once_in_arrow_batches(
    spark, sample_dir, plan_of, job, shuffles
):
    plan = plan_of(job(spark, sample_dir))
    assert (
        plan.count("Exchange"),
        plan.count("ArrowEvalPython"),
        plan.count("apply("),
    ) == (shuffles, 1, 1)


@pytest.mark.parametrize(
    "job",
    [
        backtests.backtest_on_booked_revenue,
        backtests.forecast_accuracy_by_horizon,
        backtests.forecast_interval_coverage,
    ],
)
def test_booked_series_partition_count_scales_with_fact_count(
    spark, tmp_path, plan_of, settings, job
):
    settings({TASK_ROWS_SETTING: "10"})
    ids = "id AS master_account_id", "1L AS product_id", "1L AS bu_region_id"
    dates = "DATE'2017-01-01' AS revenue_date", "TIMESTAMP_NTZ'2017-02-01' AS loaded_at"
    spark.range(5000).selectExpr(*ids, "1D AS revenue", *dates).write.parquet(
        f"{tmp_path}/revenue_facts.parquet"
    )
    assert re.search(
        r"hashpartitioning\(master_account_id[^)]*, 500\)",
        plan_of(job(spark, str(tmp_path))),
    )


def test_group_totals_are_broadcast_only_below_the_limit(
    spark, awkward_dir, plan_of, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    broadcast_df = stages.allocate_to_goal(spark, awkward_dir)
    assert "BroadcastHashJoin" in plan_of(
        broadcast_df
    ) and "hashpartitioning" not in plan_of(broadcast_df)
    settings({BROADCAST_LIMIT_SETTING: "100"})
    shuffled_df = stages.allocate_to_goal(spark, awkward_dir)
    assert "Broadcast" not in plan_of(shuffled_df) and "Window" not in plan_of(
        shuffled_df
    )
    assert_same_rows(shuffled_df, broadcast_df)


@pytest.mark.parametrize("job", [backtests.worst_backtest_overlay])
def test_top_n_limit_is_applied_before_the_shuffle(spark, sample_dir, plan_of, job):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(job(spark, sample_dir)))


@pytest.mark.parametrize(
    "job",
    [
        stages.forecast_all_series,
        forecasts.forecast_overlay,
        backtests.forecast_accuracy_by_horizon,
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(
    spark, sample_dir, plan_of, settings, job
):
    settings({"spark.sql.adaptive.enabled": "false"})
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(job(spark, sample_dir), "codegen")
    )
    assert max(map(int, method_sizes)) < 8000


@pytest.mark.parametrize("job", [loading.restate_revenue_upsert])
def test_read_after_upserts_requires_no_shuffle(spark, awkward_dir, plan_of, job):
    assert not re.search(r"\bExchange|Window|Sort", plan_of(job(spark, awkward_dir)))


@pytest.mark.parametrize("configured", [None, "hdfs:///shared"])
def test_checkpoint_dir_uses_config_or_warehouse_and_is_separate_from_outputs(
    spark, monkeypatch, configured
):
    config = {
        "spark.checkpoint.dir": configured,
        "spark.sql.warehouse.dir": "hdfs:///tables/",
    }
    checkpoint_dirs = [None]
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: checkpoint_dirs[-1]
    )
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    monkeypatch.setattr(
        type(spark.conf),
        "get",
        lambda conf, key, default=None: config.get(key, default),
    )
    assert session.get_checkpoint_dir(spark) == (
        configured or "hdfs:///tables/quotacast-checkpoints"
    )
    assert session.new_output_path(spark, "plan").startswith(
        "hdfs:///tables/quotacast-outputs/plan-"
    )
