"""Batches of texts stored in one byte array for vectorized NumPy processing without per-word loops."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Bytes of text per kernel call. Working memory is a small multiple of this, or of a single longer text.
BLOCK_BYTES = 2 << 20


class TextBlock(NamedTuple):
    """Concatenated UTF-8 texts: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | Sequence[str | bytes | None]) -> TextBlock:
        """Build a block from ``texts``, treating nulls as empty strings."""
        if not isinstance(texts, pa.Array):
            texts = pa.array(texts, pa.large_binary())
        array = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    def blocks(self, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
        """Yield blocks of whole texts up to ``block_bytes`` each. A longer text gets its own block."""
        start = 0
        while start < self.size:
            end = max(
                start + 1,
                np.searchsorted(
                    self.offsets, self.offsets[start] + block_bytes, "right"
                )
                - 1,
            )
            offsets = self.offsets[start : end + 1]
            yield TextBlock(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])
            start = end


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the row lengths of a ragged array to offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each (start, count) pair."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def group_values_by_row(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, num_rows: int
) -> pa.Array:
    """Group ``values`` into ``num_rows`` lists by row index. ``row_indices`` must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


def apply_text_kernel(
    kernel: Callable[[TextBlock], Mapping[str, Sequence]], text_col: str, schema: str
) -> Column:
    """Apply ``kernel`` to ``text_col`` as an Arrow UDF and return a struct column. Null text is treated as empty.

    The kernel takes a block of whole texts and returns one value per text for each field of ``schema``.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def apply(texts: pa.Array) -> pa.Array:
        results = [kernel(block) for block in TextBlock.of(texts).blocks()]
        columns = [
            pa.concat_arrays(
                [_to_arrow_array(result[field.name], field.type) for result in results]
            )
            for field in fields
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    # Kernels are deterministic; asNondeterministic() only stops the optimizer from re-evaluating the UDF for a filter.
    return F.arrow_udf(apply, result_type).asNondeterministic()(
        F.col(text_col).cast("string")
    )


def _to_arrow_array(values: Sequence, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )
