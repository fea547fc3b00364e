"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

A key with count ``c`` is inserted once for each level from 1 to ``1 + floor(log2(c))``. A lookup probes
successive levels until one is missing. Errors are one-sided: the level is overestimated for about
1% of keys and never underestimated.
"""

import numpy as np

from evenkeel.llm.arrays import GOLDEN_GAMMA, mix64

BITS_PER_ENTRY = 10
NUM_PROBES = 5

_MAX_LEVEL = 63
_LEVEL_SALTS = np.arange(_MAX_LEVEL + 1, dtype=np.uint64) * GOLDEN_GAMMA

# The estimated count for each level: the geometric mean of its minimum and maximum counts.
LEVEL_COUNTS = np.sqrt(
    2.0 ** np.arange(-1, _MAX_LEVEL) * (2.0 ** np.arange(_MAX_LEVEL + 1) - 1)
)


def build_filter(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Build a filter from distinct 64-bit keys and their counts, sized to the number of entries."""
    levels = np.frexp(counts)[1]
    bits = np.zeros(8 * (int(levels.sum()) * BITS_PER_ENTRY // 8 + 8), bool)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        hashes = mix64(keys + _LEVEL_SALTS[level])
        for probe in range(NUM_PROBES):
            bits[_get_bit_positions(hashes, probe, len(bits))] = True
    return np.packbits(bits, bitorder="little").tobytes()


def read_levels(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """Return the level of each key, or 0 if the key is not found."""
    bitmap = np.frombuffer(filter_bytes, np.uint8)
    levels = np.zeros(len(keys), np.uint8)
    candidates = np.arange(len(keys))
    for level in range(1, _MAX_LEVEL + 1):
        hashes = mix64(keys[candidates] + _LEVEL_SALTS[level])
        for probe in range(NUM_PROBES):
            positions = _get_bit_positions(hashes, probe, 8 * len(bitmap))
            hit_indices = np.flatnonzero(
                bitmap[positions >> 3] >> (positions & 7).astype(np.uint8) & 1
            )
            candidates = candidates[hit_indices]
            hashes = hashes[hit_indices]
        if not len(candidates):
            break
        levels[candidates] = level
    return levels


def _get_bit_positions(hashes: np.ndarray, probe: int, n_bits: int) -> np.ndarray:
    """Compute a probe's bit positions by double hashing with the two halves of each hash."""
    return (((hashes + (hashes << 32) * probe) >> 32) * n_bits >> 32).view(np.int64)
