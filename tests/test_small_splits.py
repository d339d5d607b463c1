"""Tests that read parallelism scales with the row count when facts are aggregated into series."""

import pytest
from pyspark.sql import functions as F

from quotacast.operators import series
from quotacast.operators.grouping import TASK_ROWS_SETTING, by_key_hash
from quotacast.plans import backtests
from quotacast.session import clone_session
from quotacast.sources.tables import Inputs
from tests.helpers import assert_same_rows

TASK_ROWS = 1000


@pytest.fixture
def facts_dir(spark, tmp_path, settings):
    """Write one fact file with small row groups and enough rows for four tasks per core."""
    settings(
        {
            TASK_ROWS_SETTING: str(TASK_ROWS),
            "spark.sql.files.openCostInBytes": "1",
            "parquet.block.row.count.limit": str(TASK_ROWS // 4),
        }
    )
    ids = (
        "xxhash64(id) AS master_account_id",
        "1L AS product_id",
        "id % 3 AS bu_region_id",
    )
    dates = "DATE'2017-01-01' AS revenue_date", "TIMESTAMP_NTZ'2017-02-01' AS loaded_at"
    df = spark.range(
        4 * TASK_ROWS * spark.sparkContext.defaultParallelism, numPartitions=1
    )
    df.selectExpr(*ids, "100 * rand(0) AS revenue", *dates).write.parquet(
        f"{tmp_path}/revenue_facts.parquet"
    )
    return str(tmp_path)


@pytest.fixture
def one_row_group_dir(spark, tmp_path):
    """Write 30 months of facts in a single row group, with null keys and amounts, duplicates and one hot key."""
    ids = (
        "if(id % 5 = 0, 7, nullif(id % 301, 3)) AS master_account_id",
        "1L AS product_id",
        "id % 2 AS bu_region_id",
    )
    dates = (
        "add_months(DATE'2016-01-01', id DIV 400) AS revenue_date",
        "TIMESTAMP_NTZ'2018-07-01' AS loaded_at",
    )
    df = spark.range(12 * TASK_ROWS).selectExpr(
        *ids, "double(nullif(id % 97, 5)) AS revenue", *dates
    )
    df.union(df.filter("revenue < 10")).coalesce(1).write.parquet(
        f"{tmp_path}/revenue_facts.parquet"
    )
    return str(tmp_path)


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize(
    "job",
    [
        backtests.backtest_on_booked_revenue,
        backtests.forecast_accuracy_by_horizon,
        backtests.forecast_interval_coverage,
    ],
)
def test_shuffle_input_partition_size_is_bounded(spark, facts_dir, monkeypatch, job):
    input_dfs = []
    monkeypatch.setattr(
        series,
        "by_key_hash",
        lambda df, keys: input_dfs.append(df) or by_key_hash(df, keys),
    )
    job(spark, facts_dir)
    assert max_partition_rows(*input_dfs) <= 1.5 * TASK_ROWS


@pytest.mark.parametrize(
    "job",
    [
        backtests.backtest_on_booked_revenue,
        backtests.forecast_accuracy_by_horizon,
        backtests.forecast_interval_coverage,
    ],
)
def test_large_row_group_is_split_before_the_shuffle(
    spark, one_row_group_dir, settings, monkeypatch, job
):
    expected = job(spark, one_row_group_dir)
    input_dfs = []
    repartition = type(expected).repartition
    monkeypatch.setattr(
        type(expected),
        "repartition",
        lambda *args: input_dfs.append(args[0]) or repartition(*args),
    )
    settings({TASK_ROWS_SETTING: str(TASK_ROWS)})
    result = job(spark, one_row_group_dir)
    assert max_partition_rows(*input_dfs) <= TASK_ROWS
    assert result.sparkSession is spark and not result.isEmpty()
    assert_same_rows(result, expected)


def test_small_row_groups_are_shuffled_without_a_copy(spark, facts_dir):
    facts = Inputs(spark, facts_dir).in_small_splits().facts()
    assert (
        by_key_hash(facts, ["master_account_id"]).inputFiles()
        == facts.inputFiles()
        != []
    )


def test_hash_partitioning_handles_empty_input(spark):
    assert by_key_hash(spark.range(0), ["id"]).isEmpty()


def test_small_splits_do_not_modify_caller_session(spark, facts_dir):
    original_conf = spark.conf.getAll
    facts = Inputs(spark, facts_dir).in_small_splits().facts()
    assert facts.sparkSession is spark and spark.conf.getAll == original_conf


def test_cloned_session_inherits_runtime_config(spark, settings):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo", TASK_ROWS_SETTING: "7"})
    conf = clone_session(spark, {TASK_ROWS_SETTING: "8"}).conf
    assert (conf.get("spark.sql.session.timeZone"), conf.get(TASK_ROWS_SETTING)) == (
        "Asia/Tokyo",
        "8",
    )
