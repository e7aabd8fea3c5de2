"""Utilities for processing text with NumPy in size-bounded batches, and for ragged arrays.

A ragged array is a pair of flat ``values`` and ``offsets`` arrays, where row i is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheetpress.tasks import Batches

# Keep slices small: intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2**20


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the replacement character."""
    return F.coalesce(F.make_valid_utf8(named(column).cast("string")), F.lit(""))


def named(column: str) -> Column:
    """Reference a column by its exact name, quoting it to allow dots and backticks."""
    return F.col("`" + column.replace("`", "``") + "`")


def get_passthrough_columns(
    keep: Sequence[str], result_columns: Sequence[str]
) -> list[str]:
    """Return the columns in ``keep`` that are not replaced by a result column."""
    return [name for name in keep if name.lower() not in result_columns]


def slice_batches(
    batches: Iterable[pa.RecordBatch], *columns: str, limit: int = SLICE_BYTES
) -> Batches:
    """Yield batch slices with up to ``limit`` bytes in ``columns``, plus at most one extra row."""
    for batch in batches:
        row_sizes = sum(
            pc.binary_length(batch[name]).to_numpy() + 1 for name in columns
        )
        starts = np.flatnonzero(
            np.diff(lengths_to_offsets(row_sizes)[:-1] // limit, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame,
    batch_fn: Callable[..., Sequence],
    result_ddl: str,
    keep: Sequence[str],
    texts: Sequence[str] = ("text",),
    limit: int = SLICE_BYTES,
    arguments: Sequence[Column] = (),
) -> DataFrame:
    """Apply ``batch_fn`` to the text columns of ``docs`` without a shuffle.

    The output has one row per input row: the ``keep`` columns, then those in ``result_ddl``.
    ``batch_fn`` receives a slice of each column in ``texts``, followed by each in ``arguments``,
    and must return one array per result column.
    """
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = to_arrow_schema(result_schema).types
    passthrough_names = get_passthrough_columns(keep, result_schema.names)
    inputs = {f"text_{i}": sanitize_text(name) for i, name in enumerate(texts)}
    text_aliases = list(inputs)
    inputs |= {f"argument_{i}": argument for i, argument in enumerate(arguments)}
    passthrough = {f"kept_{i}": named(name) for i, name in enumerate(passthrough_names)}
    input_aliases = list(inputs)
    passthrough_aliases = list(passthrough)
    output_names = [*passthrough_names, *result_schema.names]

    def process_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, *text_aliases, limit=limit):
            results = batch_fn(*batch.select(input_aliases).columns)
            columns = [
                pa.array(values, dtype)
                for values, dtype in zip(results, arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [*batch.select(passthrough_aliases).columns, *columns], output_names
            )

    projected_df = docs.select(
        [column.alias(name) for name, column in (inputs | passthrough).items()]
    )
    return projected_df.mapInArrow(
        process_batches,
        StructType(
            [docs.schema[name] for name in passthrough_names] + result_schema.fields
        ),
    )


def release_freed_memory() -> None:
    """Return unused allocator memory to the operating system.

    Arrow and NumPy use separate allocators. Each retains its peak allocation, which the other
    cannot use, and Python workers are reused for later jobs.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def ragged_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of a string or binary array as a ragged array, without copying them."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one value per row."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def reduce_rows(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each row of a ragged array with ``ufunc`` (sum by default). Empty rows yield zero."""
    is_nonempty = np.diff(offsets) > 0
    reduced = ufunc.reduceat(values, offsets[:-1][is_nonempty])
    result = np.zeros((len(is_nonempty), *values.shape[1:]), reduced.dtype)
    result[is_nonempty] = reduced
    return result


def take_rows(
    values: np.ndarray, offsets: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Gather the given rows into a new ragged array."""
    starts = offsets[row_indices]
    lengths = offsets[row_indices + 1] - starts
    new_offsets = lengths_to_offsets(lengths)
    return (
        values[
            np.repeat(starts - new_offsets[:-1], lengths) + np.arange(new_offsets[-1])
        ],
        new_offsets,
    )
