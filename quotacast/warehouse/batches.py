"""Split a backlog of uploads into batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_batch_predicates(sheets: DataFrame, max_batches: int) -> list[str]:
    """Return SQL predicates for at most ``max_batches`` similarly sized batches of sheets, in ``sheet_id`` order.

    Each sheet is in exactly one batch. Range predicates can be pushed down, so scans skip other batches' CSV text.
    """
    percentiles = [batch_no / max_batches for batch_no in range(1, max_batches + 1)]
    min_id, max_id, quantiles = sheets.agg(
        F.min("sheet_id"),
        F.max("sheet_id"),
        F.percentile_approx("sheet_id", percentiles),
    ).first()
    if min_id is None:
        return []
    upper_bounds = sorted(
        {*(end for end in quantiles[:-1] if min_id <= end < max_id), max_id}
    )
    lower_bounds = [min_id, *(end + 1 for end in upper_bounds)]
    return [
        f"sheet_id BETWEEN {start} AND {end}"
        for start, end in zip(lower_bounds, upper_bounds)
    ]
