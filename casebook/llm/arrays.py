"""Small NumPy and Arrow building blocks for the work inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Where each of the runs with these lengths starts, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of the runs with these lengths, the number of its run."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def iter_batch_slices(
    sizes: ArrayLike, max_size: int, max_rows: int = 8192
) -> Iterator[slice]:
    """Cut rows of these sizes into runs within both limits. A row above `max_size` is a run of its own."""
    bounds, start = lengths_to_offsets(sizes), 0
    while start < len(bounds) - 1:
        fitting = int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1
        stop = min(max(fitting, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def iter_group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct key in rising order, with the rising positions that hold it."""
    order = np.argsort(keys, kind="stable")
    for positions in (
        np.split(order, np.flatnonzero(np.diff(keys[order])) + 1) if len(keys) else ()
    ):
        yield int(keys[positions[0]]), positions


def chained(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The 64-bit hashes of sequences after one more element each."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15) + values
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the sets of each pair in place. Before and after, `roots` holds each element's lowest set member."""
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((above := roots[roots]) != roots).any():
            roots[:] = above


def to_list_array(lengths: ArrayLike, values: ArrayLike) -> pa.ListArray:
    """`values` cut into lists of these lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(bounds: np.ndarray, content: np.ndarray | bytes) -> pa.BinaryArray:
    """The byte strings that lie between consecutive `bounds` of `content`, which is not copied."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_offsets_and_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bounds and the content of strings without nulls; the reverse of `as_binaries`."""
    strings = strings.cast(pa.binary())
    _, offsets, content = strings.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return bounds - bounds[0], np.frombuffer(content, np.uint8)[bounds[0] : bounds[-1]]


def to_struct_array(**fields: ArrayLike) -> pa.StructArray:
    """Equally long arrays as the fields of one struct column."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
