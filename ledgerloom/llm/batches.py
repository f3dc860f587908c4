"""Arrow UDF helpers that process a column in bounded-size slices, regardless of Spark's batch size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Target slice size, in text bytes or list elements. Intermediate arrays can be tens of times larger.
SLICE_SIZE = 2 << 20


def apply_batch_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: Column
) -> Column:
    """Apply ``func`` to each slice of ``column``. It must return one value of SQL type ``return_type`` per input value."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, slices(batch))

    return F.arrow_udf(process_batches, return_type)(column)


def apply_scalar_udf(
    func: Callable, return_type: str, column: Column, shares_worker: bool = False
) -> Column:
    """Apply ``func`` to each value. Structs are passed in as dictionaries and returned as tuples.

    By default, results are streamed slice by slice, which requires a dedicated Python worker. With
    ``shares_worker``, a whole batch of results is buffered instead, which is cheaper when computing several columns.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_slice(values: pa.Array) -> pa.Array:
        return pa.array(list(map(func, values.to_pylist())), arrow_type)

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(map(process_slice, slices(batch))))

    return (
        F.arrow_udf(process_batch, return_type)(column)
        if shares_worker
        else apply_batch_udf(process_slice, return_type, column)
    )


def slices(values: pa.Array) -> Iterator[pa.Array]:
    """Return consecutive slices that exceed ``SLICE_SIZE`` by at most their last value. Values are never split."""
    _, start_indices = np.unique(
        lengths_to_offsets(_value_sizes(values))[:-1] // SLICE_SIZE, return_index=True
    )
    return (values[start:end] for start, end in pairwise([*start_indices, len(values)]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets into that buffer."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a data buffer and its offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _value_sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return np.full(len(values), values.nbytes // max(len(values), 1))
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy()
