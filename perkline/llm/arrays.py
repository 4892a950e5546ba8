"""NumPy and Arrow helpers for the rows that one task holds."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


def column_to_numpy(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """A column without nulls as an array."""
    return batch[column].to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths begin when laid end to end, and lastly where they all end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The members of the ranges ``[start, start + length)``, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The ``offsets_of`` the runs of rows in which no column changes."""
    edges = np.zeros(len(columns[0]) + 1, bool)
    edges[[0, -1]] = True
    for column in columns:
        edges[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(edges)


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices that each cost at most ``budget``, apart from their last item."""
    for start, stop in pairwise(run_offsets(lengths_to_offsets(costs)[:-1] // budget)):
        yield slice(start, stop)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit values, after which all bits depend on all others."""
    mixed = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(29))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries end to end, and their offsets. Null is empty."""
    packed = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(packed) + 1, packed.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of lists end to end, and their offsets."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``flat_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``flat_values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Batches:
    """The same rows in batches with about ``max_bytes`` in a text column. No text is cut."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy()
        for rows in slice_by_budget(sizes, max_bytes):
            yield batch[rows]


def rebatch_by_group(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Batches:
    """Rows sorted by numeric ``keys``, in batches that split no group. Callers bound the groups."""
    held = []
    for batch in batches:
        if batch.num_rows:
            last_group = run_offsets(*(column_to_numpy(batch, key) for key in keys))[-2]
            if last_group:
                yield pa.concat_batches([*held, batch[:last_group]])
                held = []
            elif held and any(held[0][key][0] != batch[key][0] for key in keys):
                yield pa.concat_batches(held)
                held = []
            held.append(batch[last_group:])
    if held:
        yield pa.concat_batches(held)
