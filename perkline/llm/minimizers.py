"""Segment texts by their minimizers (winnowing; Schleimer, Wilkerson and Aiken, SIGMOD 2003).

A window's minimizer is its k-gram (a shorter substring) with the smallest hash. It depends only on the
window's bytes, so identical windows have the same minimizer. Adjacent windows usually share a
minimizer, so they can be shuffled together as one *segment*.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from perkline.llm.arrays import run_offsets

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS_PER_CHUNK = 1 << 15


class MinimizerSegments(NamedTuple):
    """Parallel arrays of each segment's text index, start offset in the data, window count and minimizer."""

    owner: np.ndarray
    start: np.ndarray
    count: np.ndarray
    minimizer: np.ndarray


def doubling_steps(length: int, target_length: int) -> list[int]:
    """Return the offsets at which to combine substring pairs to grow ``length`` to ``target_length``."""
    steps = []
    while length < target_length:
        steps.append(min(length, target_length - length))
        length += steps[-1]
    return steps


def segment_by_minimizer(
    data: np.ndarray, offsets: np.ndarray, window: int, kgram_size: int
) -> MinimizerSegments:
    """Group the texts' sliding windows into maximal segments that share one minimizer occurrence.

    Identical windows never share a segment, since their minimizers are at the same relative offset.
    """
    chunk_changes = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(data) - window + 1, _WINDOWS_PER_CHUNK):
        changes = _find_minimizer_changes(
            data[start : start + _WINDOWS_PER_CHUNK + window - 1], window, kgram_size
        )
        chunk_changes.append(changes + [[start], [start], [0]])
    changes = np.concatenate(chunk_changes, axis=1)
    run_starts, _, minimizers = changes[:, run_offsets(changes[1])[:-1]]
    limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    bounds = np.sort(np.concatenate([run_starts, offsets, limits]))
    text_indices = np.searchsorted(offsets[:-1], bounds[:-1], side="right") - 1
    counts = np.diff(bounds)
    is_valid = (counts > 0) & (bounds[:-1] < limits[text_indices])
    starts = bounds[:-1][is_valid]
    minimizers = minimizers[np.searchsorted(run_starts, starts, side="right") - 1]
    return MinimizerSegments(
        text_indices[is_valid], starts, counts[is_valid], minimizers
    )


def _find_minimizer_changes(
    data: np.ndarray, window: int, kgram_size: int
) -> np.ndarray:
    """Return three rows: the windows where the minimizer changes, the new minimizer's position, and its hash."""
    width = max(size for size in (1, 2, 4, 8) if size <= kgram_size)
    hashes = (
        np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1)
        * _HASH_MULTIPLIER
    )
    for step in doubling_steps(width, kgram_size):
        hashes = (
            (hashes ^ (hashes >> np.uint64(31)))[:-step] + hashes[step:]
        ) * _HASH_MULTIPLIER
    # Pack the position into the low bits so the minimum also gives the argmin, with ties going to the leftmost.
    position_mask = np.uint64(2**32 - 1)
    minima = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    for step in doubling_steps(1, window - kgram_size + 1):
        minima = np.minimum(minima[:-step], minima[step:])
    run_starts = run_offsets(minima)[:-1]
    positions = (minima[run_starts] & position_mask).view(np.int64)
    return np.stack([run_starts, positions, hashes[positions].view(np.int64)])
