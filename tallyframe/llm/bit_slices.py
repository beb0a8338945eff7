"""Bit-sliced Hamming distance search that compares one 64-bit fingerprint with 64 others per machine operation.

Fingerprints are transposed: word ``b`` of plane ``p`` holds bit ``p`` of the 64 fingerprints in block ``b``.
XOR with the query bit flags the mismatches, and carry-save adders count them across all 64 lanes in parallel.
"""

from collections.abc import Iterator

import numpy as np

from tallyframe.llm.arrays import balanced_slices, segment_ids, concat_ranges

_ALL_LANES = np.uint64(2**64 - 1)
_COMPARISON_BATCH_SIZE = 1 << 14

# Candidates share contiguous runs of bits, so each group's eight planes are strided across the fingerprint.
_BIT_PLANE_GROUPS = np.arange(64).reshape(8, 8).T.tolist()


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all index pairs ``i < j < ends[i]`` whose Hamming distance is at most ``radius``."""
    planes = to_bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    block_counts = np.where(starts < ends, (ends - 1) // 64 - starts // 64 + 1, 0)
    for batch in balanced_slices(block_counts, _COMPARISON_BATCH_SIZE):
        query_ids = batch.start + segment_ids(block_counts[batch])
        blocks = concat_ranges(starts[batch] // 64, block_counts[batch])
        lanes = _lane_mask_from(starts[query_ids] - 64 * blocks) & ~_lane_mask_from(
            ends[query_ids] - 64 * blocks
        )
        comparison_ids, lanes = _find_lanes_within_radius(
            planes, fingerprints[query_ids], blocks, lanes, radius
        )
        matches = np.flatnonzero(np.unpackbits(lanes.view(np.uint8), bitorder="little"))
        rows = comparison_ids[matches >> 6]
        yield query_ids[rows], 64 * blocks[rows] + (matches & 63)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into 64 bit planes, each with one word per block of 64 fingerprints."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % 64))
    bits = np.unpackbits(
        padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )


def _find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and matching lanes of query-block comparisons with any of ``lanes`` within ``radius``."""
    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    bias = (1 << width) - 1 - radius
    counter = [
        np.full(len(blocks), _ALL_LANES if bias >> bit & 1 else 0, np.uint64)
        for bit in range(width)
    ]
    comparison_ids = np.arange(len(blocks))
    for plane_group in _BIT_PLANE_GROUPS:
        differences = [
            planes[plane].take(blocks) ^ (queries >> plane & 1) * _ALL_LANES
            for plane in plane_group
        ]
        for left, right in zip(differences[::2], differences[1::2]):
            partial_sum = left ^ right
            carry = left & right | partial_sum & counter[0]
            counter[0] ^= partial_sum
            for bit in range(1, width):
                counter[bit], carry = counter[bit] ^ carry, counter[bit] & carry
            lanes = lanes & ~carry
        active = np.flatnonzero(lanes)
        comparison_ids, queries, blocks, lanes = (
            comparison_ids[active],
            queries[active],
            blocks[active],
            lanes[active],
        )
        counter = [bits[active] for bits in counter]
    return comparison_ids, lanes


def _lane_mask_from(start_lane: np.ndarray) -> np.ndarray:
    return np.where(
        start_lane < 64, _ALL_LANES << start_lane.clip(0, 63).astype(np.uint64), 0
    )
