"""Helpers for text columns and for running small Python kernels on size-bounded Arrow batches."""

import pickle
import string
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Target input size per kernel call. Kernels need a few dozen bytes of working memory per byte of text.
SLICE_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]


def text_or_empty(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with the empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def slice_ranges(sizes: np.ndarray, limit: int = SLICE_BYTES) -> list[slice]:
    """Split rows into contiguous slices whose total size, excluding the last row, is below ``limit``."""
    bucket_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def get_byte_sizes(values: pa.Array) -> np.ndarray:
    """Return the byte size of each string or numeric list. Primitive values count as 0."""
    if pa.types.is_primitive(values.type):
        return np.zeros(len(values), np.int64)
    if pa.types.is_nested(values.type):
        return pc.list_value_length(values).fill_null(0).to_numpy() * np.int64(
            values.type.value_type.byte_width
        )
    return pc.binary_length(values).fill_null(0).to_numpy()


def split_batches(
    batches: Batches, column: str = "text", limit: int = SLICE_BYTES
) -> Batches:
    """Split large batches so that each holds about ``limit`` bytes of ``column``."""
    for batch in batches:
        for row_slice in slice_ranges(get_byte_sizes(batch[column]), limit):
            yield batch[row_slice]
    pa.default_memory_pool().release_unused()


def rebatch(
    batches: Batches, column: str = "text", limit: int = SLICE_BYTES
) -> Batches:
    """Like ``split_batches``, but also coalesce small batches, for kernels that benefit from more rows per call."""
    buffer, buffered_bytes = [], 0
    for batch in split_batches(batches, column, max(limit // 4, 1)):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= limit:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
    pa.default_memory_pool().release_unused()


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model together with its code. Each worker reuses one copy, including its caches, across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def ddl_to_arrow_type(spark_type: str) -> pa.DataType:
    return to_arrow_type(DataType.fromDDL(spark_type))


def make_batch_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that passes size-bounded slices of its input columns to ``kernel`` as Arrow arrays."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slice_ranges(
                sum(get_byte_sizes(column) for column in columns)
            ):
                yield kernel(*(column[row_slice] for column in columns))
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply_kernel, return_type)


def make_row_udf(
    func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` once per row with that row's Python values."""
    arrow_type = ddl_to_arrow_type(return_type)

    def kernel(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), arrow_type
        )

    return make_batch_udf(kernel, return_type)


def with_struct_fields(
    df: DataFrame, struct_col: Column, *field_names: str
) -> DataFrame:
    """Add the given struct fields as top-level columns, overwriting existing columns with the same names."""
    return df.withColumns({name: struct_col[name] for name in field_names})


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unflatten_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous ranges to start offsets followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def splitmix64(keys: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit keys with the bijective SplitMix64 function. Different seeds give uncorrelated results."""
    keys = keys.view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    keys = (keys ^ (keys >> 30)) * 0xBF58476D1CE4E5B9
    keys = (keys ^ (keys >> 27)) * 0x94D049BB133111EB
    return keys ^ (keys >> 31)
