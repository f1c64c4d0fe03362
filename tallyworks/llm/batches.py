"""Helpers for running vectorized code on a DataFrame's Arrow batches in bounded-size slices."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from itertools import pairwise
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.sources import storage
from tallyworks.sources.workspace import get_shared_folder

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]

# Vectorized code needs about 20 bytes of memory per byte of input text.
SLICE_BYTES = 2 * 1024 * 1024

_contexts_with_library: WeakSet[SparkContext] = WeakSet()
_distribution_lock = threading.Lock()


def _zip_library() -> bytes:
    buffer = io.BytesIO()
    folders = [("tallyworks", resources.files("tallyworks"))]
    with zipfile.ZipFile(buffer, "w") as archive:
        for prefix, folder in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{prefix}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
    return buffer.getvalue()


def _distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors so they can import it even if it isn't installed."""
    with _distribution_lock:
        if spark.sparkContext not in _contexts_with_library:
            path = f"{get_shared_folder(spark)}/tallyworks-tasks.zip"
            storage.write_bytes(spark, path, _zip_library())
            spark.sparkContext.addPyFile(path)
            _contexts_with_library.add(spark.sparkContext)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields column arrays in ``schema`` order."""
    _distribute_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in function(batch for batch in batches if batch.num_rows):
            arrays = [
                (
                    values.cast(dtype)
                    if isinstance(values, pa.Array)
                    else pa.array(values, dtype)
                )
                for values, dtype in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.record_batch(arrays, arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def make_arrow_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create a UDF from a function that maps an Arrow array to another of the same length."""
    _distribute_library(spark)

    def run(values: pa.Array) -> pa.Array:
        return function(values)

    return F.arrow_udf(run, return_type)


def slice_bounds(
    values: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Split a string or binary array into row ranges of about ``limit`` bytes of whole values."""
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(end_offsets // limit)) + 1
    return pairwise([0, *split_indices.tolist(), len(values)])


def slice_batches(
    batches: Batches, column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that each hold about ``limit`` bytes of ``column``."""
    for batch in batches:
        for start, end in slice_bounds(batch[column], limit):
            yield batch[start:end]


def rows_to_columns(
    rows: Iterable[Sequence], limit: int = SLICE_BYTES
) -> Iterator[Columns]:
    """Transpose rows into columnar batches of about ``limit`` bytes."""
    buffered_rows, size = [], 0
    for row in rows:
        buffered_rows.append(row)
        size += sum(
            8 + len(value) if isinstance(value, str | bytes) else 8 for value in row
        )
        if size >= limit:
            yield list(zip(*buffered_rows))
            buffered_rows, size = [], 0
    if buffered_rows:
        yield list(zip(*buffered_rows))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array with one element per segment delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return each segment's start offset, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_padded_matrix(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Stack ranges of at most ``width`` integers as the rows of a zero-padded matrix."""
    rows = sliding_window_view(np.append(values, np.zeros(width, values.dtype)), width)[
        starts
    ]
    return rows * np.tri(width + 1, width, -1, values.dtype).take(lengths, axis=0)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``; empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def split_segments(
    offsets: np.ndarray, chunk_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each segment into chunks of ``chunk_size``; its last chunk may be shorter.

    Returns the element offsets of all chunks, and each segment's offsets into the list of chunks.
    """
    first_chunk = lengths_to_offsets(-(-np.diff(offsets) // chunk_size))
    parents = offsets_to_parent_indices(first_chunk)
    starts = (
        offsets[parents] + (np.arange(len(parents)) - first_chunk[parents]) * chunk_size
    )
    return np.append(starts, offsets[-1]), first_chunk
