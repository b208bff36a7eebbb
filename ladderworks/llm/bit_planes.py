"""Bit-sliced Hamming distance search over 64-bit fingerprints, computing 64 distances per machine word."""

import numpy as np

_LANES = 64
_LOW_LANE_MASKS = np.array([(1 << lanes) - 1 for lanes in range(_LANES + 1)], np.uint64)


def close_pairs(
    prints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs ``i < j < bucket_ends[i]`` whose ``prints`` (uint64) differ in at most ``radius`` bits.

    Each fingerprint probes the 64-lane blocks covering the rest of its bucket. A block's 64 distances are accumulated
    in vertical counters, and the block is pruned once all of them exceed the radius.
    """
    planes = _to_bit_planes(prints)
    probe, block = _candidate_blocks(bucket_ends)
    start_lane, end_lane = (
        np.clip(bound - _LANES * block, 0, _LANES)
        for bound in (probe + 1, bucket_ends[probe])
    )
    mask = _LOW_LANE_MASKS[end_lane] & ~_LOW_LANE_MASKS[start_lane]

    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    counter_bits = max(1, radius.bit_length())
    bias = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(probe), _LOW_LANE_MASKS[_LANES * (bias >> i & 1)])
        for i in range(counter_bits)
    ]

    for byte in range(8):
        probe_fingerprints = prints[probe]
        for bit in range(8 * byte, 8 * byte + 8, 2):
            diff_low, diff_high = (
                planes[i][block] ^ -(probe_fingerprints >> i & 1)
                for i in (bit, bit + 1)
            )
            mask &= ~_carry_save_add(counters, diff_low, diff_high)
        active = np.flatnonzero(mask)
        probe, block, mask, counters = (
            probe[active],
            block[active],
            mask[active],
            [plane[active] for plane in counters],
        )
        if not len(active):
            break

    matches, lane = np.nonzero(_unpack_bits(mask))
    return probe[matches], _LANES * block[matches] + lane


def _carry_save_add(
    counters: list[np.ndarray], a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Add two bits to each lane's counter in place with a carry-save adder. Return a mask of overflowed lanes."""
    partial_sum = a ^ b
    carry = (a & b) | (partial_sum & counters[0])
    counters[0] ^= partial_sum
    for bit in range(1, len(counters)):
        carry, counters[bit] = counters[bit] & carry, counters[bit] ^ carry
    return carry


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _to_bit_planes(prints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: bit ``l`` of ``planes[b][w]`` is bit ``b`` of fingerprint ``64 * w + l``."""
    bits = _unpack_bits(np.pad(prints, (0, -len(prints) % _LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def _candidate_blocks(bucket_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pair each position with every block that contains a later position in the same bucket."""
    positions = np.arange(len(bucket_ends))
    first_block = (positions + 1) // _LANES
    block_counts = np.where(
        bucket_ends > positions + 1, (bucket_ends - 1) // _LANES - first_block + 1, 0
    )
    probe = np.repeat(positions, block_counts)
    return (
        probe,
        first_block[probe]
        + np.arange(len(probe))
        - (np.cumsum(block_counts) - block_counts)[probe],
    )
