"""Test that jobs use the supplied plan calendar."""

import pyarrow.parquet as pq
import pytest

from quotacast.plan_calendar import PlanCalendar
from quotacast.plans import backtests, diagnostics, forecasts, learned
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="module")
def a_decade_later(tmp_path_factory):
    data_dir = write_edge_case_tables(tmp_path_factory.mktemp("later"))
    for table_name in ("account_historical_revenue", "total_number"):
        table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        renamed_columns = [
            column.replace("rev_201", "rev_202") for column in table.column_names
        ]
        pq.write_table(
            table.rename_columns(renamed_columns), f"{data_dir}/{table_name}.parquet"
        )
    return data_dir


@pytest.mark.parametrize(
    "job",
    [
        forecasts.forecast_blend_weights,
        backtests.rolling_origin_backtest,
        backtests.backtest_against_naive,
        diagnostics.seasonal_decomposition,
        learned.lapse_risk_model,
    ],
)
def test_insufficient_history_raises_value_error(spark, awkward_dir, job):
    with pytest.raises(ValueError, match="months"):
        job(spark, awkward_dir, calendar=PlanCalendar(history_length=13))
