"""Clustering of series by revenue shape, independent of scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotacast.functions.amounts import (
    differences,
    double,
    mean,
    alias_amounts,
    root_mean_square,
    sum_amounts,
)
from quotacast.functions.frames import aggregate, with_column_computed_once
from quotacast.functions.months import MonthRange
from quotacast.learning.convergence import require_converged
from quotacast.operators.joins import broadcast_if_small
from quotacast.session import materialize_with_metrics

# Series with a standard deviation below this are treated as constant and excluded.
_MIN_STDDEV = 0.01
# Round z-scores to multiples of 1 / scale so shapes differing only by floating-point error compare equal.
_SHAPE_ROUNDING_SCALE = 1e9


def with_shape(series: DataFrame, keys: Sequence[str], months: MonthRange) -> DataFrame:
    """Return the keys and ``shape`` (an array of monthly z-scores) of each non-constant series."""
    deviations = differences(months.columns(), ["centre"] * len(months))
    scale = double(_SHAPE_ROUNDING_SCALE)
    z_score = f"revenue -> rint((revenue - centre) / deviation * {scale}) / {scale}"
    with_mean_df = series.selectExpr("*", f"{mean(months.columns())} AS centre")
    non_constant_df = with_column_computed_once(
        with_mean_df, "deviation", F.expr(root_mean_square(deviations))
    ).filter(F.col("deviation") >= _MIN_STDDEV)
    return non_constant_df.selectExpr(
        *keys, f"transform(array({', '.join(months.columns())}), {z_score}) AS shape"
    )


def assign_clusters(
    shapes: DataFrame, num_clusters: int, seed: int = 0, max_iterations: int = 1000
) -> DataFrame:
    """Add ``cluster_id`` by running k-means on the distinct shapes, weighted by series count."""
    features = array_to_vector(F.col("shape"))
    distinct_shapes, metrics = materialize_with_metrics(
        aggregate(shapes, ["shape"], "count(*) AS weight"), shapes="count(*)"
    )
    if metrics["shapes"] < 2:
        return shapes.selectExpr("*", "0 AS cluster_id")
    k_means = KMeans(
        weightCol="weight",
        predictionCol="cluster_id",
        seed=seed,
        maxIter=max_iterations,
    )
    model = k_means.setK(min(num_clusters, metrics["shapes"])).fit(
        distinct_shapes.withColumn("features", features)
    )
    require_converged("The clustering", model.summary.numIter, max_iterations)
    return model.transform(shapes.withColumn("features", features)).drop("features")


def compute_centroids(clustered_df: DataFrame, months: MonthRange) -> DataFrame:
    """Compute each cluster's ``series_count`` and its centroid as ``shape_YYYY_MM`` columns."""
    mean_exprs = alias_amounts(
        (f"avg(shape[{month}])" for month in range(len(months))),
        months.columns("shape"),
    )
    return aggregate(
        clustered_df, ["cluster_id"], "count(*) AS series_count", *mean_exprs
    )


def with_centroid_distance(
    clustered_df: DataFrame, centroids: DataFrame, months: MonthRange
) -> DataFrame:
    """Add the ``squared_distance`` from each shape to its cluster centroid."""
    diffs = differences(
        [f"shape[{month}]" for month in range(len(months))], months.columns("shape")
    )
    distance = sum_amounts(f"pow({diff}, 2)" for diff in diffs)
    return clustered_df.join(broadcast_if_small(centroids), "cluster_id").selectExpr(
        *clustered_df.columns, f"{distance} AS squared_distance"
    )
