"""Vectorized Arrow UDFs that apply NumPy kernels to batches of series.

Used for calculations that need a matrix per series. Spark partitions the series and each kernel
call receives a batch as one matrix, which avoids per-row Python overhead.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import quotacast

Kernel = Callable[[np.ndarray], Mapping[str, np.ndarray]]

# Series per kernel call; keeps a kernel's working arrays within a few megabytes.
_BLOCK_ROWS = 2048

# Pickle kernels by value so executors need NumPy and PyArrow installed, but not this package.
cloudpickle.register_pickle_by_value(quotacast)


def apply_series_kernel(kernel: Kernel, columns: Sequence[str], schema: str) -> Column:
    """Apply ``kernel`` to ``columns``, which must be non-null doubles, and return a struct column.

    The kernel takes a matrix with a row per series and returns an array for each field of
    ``schema``: a vector for a scalar field and a matrix for an array field. NaN becomes null.
    """
    result_type = StructType.fromDDL(schema)
    field_names = result_type.fieldNames()
    num_columns = len(columns)

    def apply(batch: pa.Array) -> pa.Array:
        matrix = batch.flatten().to_numpy().reshape(len(batch), num_columns)
        results = [
            kernel(matrix[start : start + _BLOCK_ROWS])
            for start in range(0, len(batch), _BLOCK_ROWS)
        ]
        fields = [
            _to_arrow(np.concatenate([result[name] for result in results]))
            for name in field_names
        ]
        return pa.StructArray.from_arrays(fields, field_names)

    return F.arrow_udf(apply, result_type)(F.expr(f"array({', '.join(columns)})"))


def _to_arrow(values: np.ndarray) -> pa.Array:
    flat = pa.array(values.ravel(), from_pandas=True)
    if values.ndim == 1:
        return flat
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], flat
    )
