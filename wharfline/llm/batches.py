"""Helpers for processing Arrow batches in Python tasks and for distributing this library to the workers."""

import io
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from wharfline.storage import FreshFolder, shared_folder

# Word-level processing needs many times the memory of the raw text, so it runs on slices of this size.
SLICE_BYTES = 1 << 19
_shipped_application_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on Python workers where it is not installed. Runs once per application."""
    application_id = spark.sparkContext.applicationId
    if application_id in _shipped_application_ids:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    folder = FreshFolder(spark, f"{shared_folder(spark)}/library")
    zip_name = f"{package_dir.name}-modules.zip"
    folder.write_bytes(zip_name, zip_buffer.getvalue())
    folder.discard_on_exit()
    spark.sparkContext.addPyFile(f"{folder.path}/{zip_name}")
    _shipped_application_ids.add(application_id)


def iter_batch_ranges(
    sizes: np.ndarray, max_size: int, max_rows: int
) -> Iterator[tuple[int, int]]:
    """Yield consecutive (start, end) row ranges within both limits. A row over `max_size` gets its own range."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        max_end = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        end = min(max(max_end, start + 1), start + max_rows)
        yield start, end
        start = end


def rebatch(
    batches: Iterable[pa.RecordBatch],
    text_columns: Sequence[str],
    max_bytes: int,
    max_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by the byte size of their text columns, which drives a task's memory usage.

    The output batches depend only on row order, not on the input batch boundaries.
    """
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if pending is None else [pending, batch])
        sizes = sum(pc.binary_length(table[name]).to_numpy() for name in text_columns)
        for start, end in iter_batch_ranges(sizes, max_bytes, max_rows):
            pending = pa.concat_batches(table[start:end].to_batches())
            if end < len(table):
                yield pending
        del batch, table
    if pending is not None:
        yield pending


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Split non-null texts into consecutive slices of up to `SLICE_BYTES`. A longer text gets its own slice."""
    for start, end in iter_batch_ranges(
        pc.binary_length(texts).to_numpy(), SLICE_BYTES, len(texts)
    ):
        yield texts[start:end]


def release_memory() -> None:
    """Release this process's unused memory to the operating system.

    Spark reuses Python workers, where Arrow and NumPy have separate allocators. Both retain freed memory and neither
    can use the other's, so a worker would otherwise hold the peak allocations of earlier steps during later ones.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words on ASCII whitespace, lowercasing ASCII letters."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return pa.ListArray.from_arrays(
        sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
        tokens.values.filter(is_word),
    )


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the prefix sums of `sizes`, from 0 to the total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each slice of `values` into a binary value. Unlike arrays, Spark transfers these without conversion."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into a flat numeric array and the row offsets into that array."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize
