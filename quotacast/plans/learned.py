"""Jobs that train models across series: pooled forecasting, shape clustering, lapse risk and cold-start estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotacast.keys import FACT_SERIES_KEYS, SERIES_KEYS
from quotacast.learning import cold_start, lapses, pooled, shapes
from quotacast.operators.backtest import HOLDOUT_MONTHS
from quotacast.operators.holt import LINEAR, STATE
from quotacast.operators.series import from_wide
from quotacast.plan_calendar import DEFAULT_CALENDAR, PlanCalendar
from quotacast.plans.forecasts import read_fact_series, history_series
from quotacast.session import materialize
from quotacast.sources.store import Store, Table
from quotacast.sources.tables import Inputs

POOLED_MODEL = Table("pooled_model")
SHAPE_CLUSTERS = Table("shape_clusters")


def pooled_forecast_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: PlanCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Train and store a single model for all series, and compare its holdout forecasts with the linear method's.

    The last three months are held out from both models. Returns ``actual`` and both forecasts by series and month.
    """
    train, test = calendar.history.hold_out(HOLDOUT_MONTHS)
    series = materialize(history_series(spark, data_dir, calendar))
    store = Store(spark, output_dir)
    store.commit(POOLED_MODEL.replace(pooled.train(series, train, HOLDOUT_MONTHS)))
    eval_df = LINEAR.with_state(series, train).selectExpr(
        "*", f"array({', '.join(test.columns())}) AS actuals"
    )
    return pooled.predict(
        eval_df,
        store.read(POOLED_MODEL),
        [*SERIES_KEYS, *STATE, "actuals"],
        train,
        HOLDOUT_MONTHS,
    ).selectExpr(
        *SERIES_KEYS,
        f"add_months(DATE'{train.last}', ahead) AS month_start",
        "actuals[ahead - 1] AS actual",
        "level + ahead * trend AS linear_forecast",
        "pooled_forecast",
    )


def series_shape_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = 8,
    calendar: PlanCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Cluster series by the shape of their history (e.g. growing, declining or seasonal) and store the centroids.

    Constant series have no shape and are excluded. Returns each remaining series' ``cluster_id`` and its
    ``squared_distance`` from the centroid.
    """
    months = calendar.history
    store = Store(spark, output_dir)
    shape_features = materialize(
        shapes.with_shape(
            history_series(spark, data_dir, calendar), SERIES_KEYS, months
        )
    )
    assignments = shapes.assign_clusters(shape_features, clusters)
    store.commit(SHAPE_CLUSTERS.replace(shapes.compute_centroids(assignments, months)))
    return shapes.with_centroid_distance(
        assignments, store.read(SHAPE_CLUSTERS), months
    ).drop("shape")


def lapse_risk_model(
    spark: SparkSession,
    data_dir: str,
    outcome_months: int = 6,
    calendar: PlanCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return the lapse (churn) risk as of year end and the actual outcome for each series active at that time.

    A series lapses if it has no sales in the next ``outcome_months``. A high ``risk`` indicates a target that
    depends on revenue that may be lost. To avoid leakage, no account is scored by a model trained on its own outcome.
    """
    series = read_fact_series(Inputs(spark, data_dir, calendar), outcome_months)
    return lapses.with_lapse_risk(
        lapses.build_lapse_examples(
            series, FACT_SERIES_KEYS, calendar.history, outcome_months
        )
    )


def cold_start_forecast(
    spark: SparkSession, data_dir: str, calendar: PlanCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Estimate the first six months of series with no revenue yet, and of past cold starts alongside their actuals.

    Planning assigns no target to series without revenue. The ``estimate`` is based on other accounts' past cold
    starts with the same region, business unit, product, industry or size.
    """
    months = calendar.history
    attribute_cols = ("industry", "account_size")
    history = Inputs(spark, data_dir, calendar).history()
    series = from_wide(
        history,
        SERIES_KEYS,
        months,
        *(f"min({column}) AS {column}" for column in attribute_cols),
    )
    estimates = cold_start.with_cold_start_estimate(
        cold_start.select_cold_start_series(series, months),
        ["region", "bu", "product", *attribute_cols],
    )
    return estimates.drop(*attribute_cols)
