"""DataFrame transformation helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and evaluate the SQL ``agg_exprs``, each of the form ``... AS name``."""
    return df.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator so that downstream filters do not each recompute it."""
    return df.select("*", F.explode(F.array(value)).alias(name))
