"""Bit-sliced Hamming distance search over 64-bit fingerprints, comparing 64 per machine word.

Fingerprints are transposed into bit planes: plane ``b`` holds bit ``b`` of every fingerprint. A single
XOR compares one query bit against a block of 64 fingerprints, and the 64 distances are accumulated
in parallel in counters that are also bit-sliced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from perkline.llm.arrays import slice_by_budget, concat_ranges

BITS = LANES = 64

# Number of (query, block) comparisons per chunk, and how often to prune those with no active lanes.
BLOCKS_PER_CHUNK = 1 << 14
PLANES_PER_CHECK = 8

_ALL_LANES = np.uint64(2**LANES - 1)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes: one row per bit, one word per block of 64 fingerprints."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    transposed = np.packbits(unpack_bits(padded).T, axis=1, bitorder="little")
    return np.ascontiguousarray(transposed).view("<u8")


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def find_near_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of index pairs ``i < j < stops[i]`` whose Hamming distance is at most ``max_distance``."""
    planes = to_bit_planes(fingerprints)
    queries = np.flatnonzero(np.arange(len(stops)) + 1 < stops)
    first_blocks = (queries + 1) // LANES
    n_blocks = (stops[queries] - 1) // LANES - first_blocks + 1
    for chunk in slice_by_budget(n_blocks, BLOCKS_PER_CHUNK):
        query_idx = np.repeat(queries[chunk], n_blocks[chunk])
        block_idx = concat_ranges(first_blocks[chunk], n_blocks[chunk])
        lane_masks = _lane_mask_from(
            query_idx + 1 - block_idx * LANES
        ) & ~_lane_mask_from(stops[query_idx] - block_idx * LANES)
        match_idx, match_masks = _compare_blocks(
            planes, fingerprints[query_idx], block_idx, lane_masks, max_distance
        )
        row, lane = np.nonzero(unpack_bits(match_masks))
        yield query_idx[match_idx[row]], block_idx[match_idx[row]] * LANES + lane


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane < LANES,
        _ALL_LANES << first_lane.clip(0, LANES - 1).astype(np.uint64),
        np.uint64(0),
    )


def _compare_blocks(
    planes: np.ndarray,
    queries: np.ndarray,
    block_idx: np.ndarray,
    lane_masks: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of (query, block) pairs with a match in ``lane_masks``, and masks of the matching lanes.

    Counters are biased so that they overflow exactly when a distance exceeds ``max_distance``.
    """
    counter_bits = max(max_distance.bit_length(), 1)
    bias = 2**counter_bits - 1 - max_distance
    counter = [
        np.full(len(lane_masks), _ALL_LANES * np.uint64(bias >> i & 1))
        for i in range(counter_bits)
    ]
    candidate_idx = np.arange(len(lane_masks))
    for bit in range(0, BITS, 2):
        first_diff, second_diff = (
            planes[plane, block_idx]
            ^ ((queries >> np.uint64(plane) & np.uint64(1)) * _ALL_LANES)
            for plane in (bit, bit + 1)
        )
        # A carry-save adder adds two planes to the counter's lowest bit; only the carry propagates.
        partial_sum = counter[0] ^ first_diff
        carry = (counter[0] & first_diff) | (partial_sum & second_diff)
        counter[0] = partial_sum ^ second_diff
        for i in range(1, counter_bits):
            counter[i], carry = counter[i] ^ carry, counter[i] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % PLANES_PER_CHECK == 0:
            active_idx = np.flatnonzero(lane_masks)
            candidate_idx, queries, block_idx, lane_masks, *counter = (
                column[active_idx]
                for column in (candidate_idx, queries, block_idx, lane_masks, *counter)
            )
            if not len(active_idx):
                break
    return candidate_idx, lane_masks
