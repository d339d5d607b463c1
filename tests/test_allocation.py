import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from quotacast.operators.allocation import allocate
from quotacast.operators.series import clamp_negative
from quotacast.plans.backtests import backtest_methods
from quotacast.plans.stages import allocate_to_goal, attach_goals
from tests.helpers import assert_close, in_order

# Each case is (group, forecasts, expected targets, expected targets with negatives clamped to 0) for a goal of 200.
CASES = [
    ("plain", (10, 30), (20, 60), (20, 60)),
    ("plain", (20, 40), (40, 80), (40, 80)),
    ("no goal", (5, -1), (0, 0), (0, 0)),
    ("all zero", (0, 0), (0, 0), (0, 0)),
    ("months cancel", (5, -5), (0, 0), (40, 0)),
    ("months cancel", (10, 10), (100, 100), (80, 80)),
    ("series cancel", (4, 6), (0, 0), (80, 120)),
    ("series cancel", (-4, -6), (0, 0), (0, 0)),
    ("negative", (-10, -30), (50, 150), (0, 0)),
    (None, (1, 3), (50, 150), (50, 150)),
]


@pytest.mark.parametrize("clamp", [False, True])
def test_allocate_returns_expected_targets(spark, clamp):
    rows = [(i, case[0], *map(float, case[1])) for i, case in enumerate(CASES)]
    forecasts = spark.createDataFrame(
        rows, "id int, unit string, january double, february double"
    )
    units = {case[0] for case in CASES} - {"no goal"} | {"no series"}
    goals = spark.createDataFrame(
        [(unit, goal) for unit in units for goal in (200.0, 150.0, None)],
        "unit string, goal double",
    )
    weights = clamp_negative(forecasts, ["january", "february"]) if clamp else forecasts
    targets = in_order(
        allocate(
            weights, goals, ["unit"], ["january", "february"], ["first", "second"]
        ),
        ["id"],
    )
    assert_close(
        targets[["first", "second"]], [case[3 if clamp else 2] for case in CASES]
    )
    assert not np.signbit(targets[["first", "second"]].to_numpy()).any()
