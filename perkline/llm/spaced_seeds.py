"""Word hashing and spaced seeds for approximate matching (Ma, Tromp and Li, 2002).

A mask such as ``1101`` hashes the words at its ``1`` positions and ignores the rest, so two passages
can share a seed despite a word substitution.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from perkline.llm.arrays import flatten_bytes, mix64

# Matches any non-ASCII character that is not a letter, mark or digit.
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"
_IS_WORD_BYTE = np.array([code > 127 or chr(code).isalnum() for code in range(256)])
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each lowercased alphanumeric word, and each text's offsets into the hashes."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(pc.fill_null(texts, "")), _NON_ASCII_SEPARATORS, " "
    )
    data, offsets = flatten_bytes(normalized)
    # Insert a zero separator before each text, and pad the end so any word can be read in 8-byte chunks.
    data = np.concatenate([np.insert(data, offsets[:-1], 0), np.zeros(8, np.uint8)])
    bounds = np.flatnonzero(np.diff(_IS_WORD_BYTE.take(data))) + 1
    starts = bounds[::2]
    lengths = bounds[1::2] - bounds[::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    pending = np.flatnonzero(lengths > 8)
    bytes_read = 8
    while len(pending):
        chunks = (
            uint64_view[starts[pending] + bytes_read]
            & _LOW_BYTE_MASKS[np.minimum(lengths[pending] - bytes_read, 8)]
        )
        hashes[pending] = mix64(hashes[pending] + chunks)
        bytes_read += 8
        pending = pending[lengths[pending] > bytes_read]
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))


def seed_hashes(
    word_hashes: np.ndarray, masks: Sequence[str]
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield each mask that fits the input with its seed hash at every start. Seeds may cross text boundaries."""
    for mask_idx, mask in enumerate(masks):
        if (count := len(word_hashes) - len(mask) + 1) > 0:
            multipliers = np.random.default_rng(mask_idx).integers(
                2**64, size=len(mask), dtype=np.uint64
            )
            seeds = np.zeros(count, np.uint64)
            for offset in _mask_positions(mask):
                seeds += word_hashes[offset : offset + count] * (
                    multipliers[offset] | np.uint64(1)
                )
            yield mask, seeds


def filter_starts_within_texts(
    starts: np.ndarray, length: int, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``starts`` whose next ``length`` words lie within a single text, and the indices of those texts."""
    text_idx = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = starts + length <= offsets[text_idx + 1]
    return starts[in_bounds], text_idx[in_bounds]


def is_lossless(masks: Sequence[str], window_size: int, substitutions: int) -> bool:
    """Return whether some mask placement avoids all substituted words, wherever they fall in the window."""
    placements = [
        {start + offset for offset in _mask_positions(mask)}
        for mask in masks
        for start in range(window_size - len(mask) + 1)
    ]
    return all(
        any(placement.isdisjoint(substituted) for placement in placements)
        for substituted in combinations(range(window_size), substitutions)
    )


def full_masks(window_size: int, substitutions: int) -> list[list[int]]:
    """Enumerate all minimal sets of matching word positions in a window, as offsets from the first match."""
    return [
        [0, *offsets]
        for offsets in combinations(
            range(1, window_size), window_size - substitutions - 1
        )
    ]


def _mask_positions(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]
