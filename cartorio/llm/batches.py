"""Utilities for processing Arrow batches in Python in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays use tens of bytes per byte of text, so the chunk size bounds worker memory.
_CHUNK_BYTES = 1 << 20


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    target_bytes: int = _CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` bytes in a binary column."""
    for batch in batches:
        for start, end in split_ranges_by_size(
            pc.binary_length(batch[column]).to_numpy(), target_bytes
        ):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by ``key`` into batches of about ``target_rows`` rows, keeping each key in one batch."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        key_offsets = np.flatnonzero(run_start_mask(batch[key].to_numpy()))
        for start, end in split_ranges_by_size(np.diff(key_offsets), target_rows):
            yield batch.slice(key_offsets[start], key_offsets[end] - key_offsets[start])
        pending = [batch.slice(key_offsets[-1])]
    yield from pending


def split_ranges_by_size(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Split items into contiguous index ranges whose total size exceeds ``target_size`` by at most one item."""
    starts = np.flatnonzero(
        run_start_mask(sizes_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def apply_arrow_udf(
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
    **inputs: Column
) -> Column:
    """Compute a struct column with an Arrow UDF. ``compute`` maps each input chunk to a dict of Arrow arrays."""

    def run(struct_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for fields in compute(
            split_batches_by_bytes(map(pa.RecordBatch.from_struct_array, struct_arrays))
        ):
            yield pa.record_batch(fields).to_struct_array()

    # Mark the UDF as nondeterministic so Spark doesn't evaluate it twice when filtering on its result.
    udf = F.arrow_udf(run, schema).asNondeterministic()
    return udf(F.struct(*[column.alias(name) for name, column in inputs.items()]))


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given consecutive group sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def to_list_array(
    values: np.ndarray | pa.Array, sizes: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Group consecutive values into an Arrow list array with the given list sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the size of each list, treating null lists as empty."""
    return (
        pc.list_flatten(lists).to_numpy(),
        pc.list_value_length(lists).fill_null(0).to_numpy(),
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value for each slice of ``data`` between consecutive offsets."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(data)],
    )


def flatten_binary_array(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
