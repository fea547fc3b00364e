"""Wu-Manber multi-pattern search, with words as the alphabet."""

from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc

from evenkeel.llm.arrays import GOLDEN_GAMMA, chunk_by_size, ranges
from evenkeel.llm.words import Words

BLOCK_WORDS = 2

# Each segment of this many words has its own cursor, and all cursors advance in one vectorized step.
_SEGMENT_WORDS = 128
_SLOTS_PER_BLOCK = 32
_COMPARISONS_PER_BATCH = 1 << 20


class WuManber:
    """Shift and hash tables for distinct patterns of ``length`` words that begin at ``starts`` in ``source``."""

    def __init__(self, source: Words, starts: np.ndarray, length: int):
        self.length = length
        self._source = source
        self._starts = starts
        self._block = min(BLOCK_WORDS, length)
        self._slot_bits = min(
            32, (_SLOTS_PER_BLOCK * min(len(source), length * len(starts))).bit_length()
        )
        # Shift table: the distance that aligns a window's last block with its rightmost position in any pattern.
        self._shifts = np.full(
            1 << self._slot_bits, length - self._block + 1, np.min_scalar_type(length)
        )
        for block_end in range(self._block - 1, length):
            self._shifts[self._slots(source, starts + block_end)] = (
                length - 1 - block_end
            )
        buckets = self._buckets_of(source, starts)
        self._bucket_order = np.argsort(buckets, kind="stable")
        self._buckets = buckets[self._bucket_order]

    def occurrences(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (start word indices, pattern indices) for all matches, including overlapping ones."""
        ends = self._stops(words)
        starts = ends - (self.length - 1)
        starts = starts[words.texts_of(starts) == words.texts_of(ends)]
        buckets = self._buckets_of(words, starts)
        bucket_starts = np.searchsorted(self._buckets, buckets)
        bucket_sizes = np.searchsorted(self._buckets, buckets, "right") - bucket_starts
        for batch in chunk_by_size(bucket_sizes, _COMPARISONS_PER_BATCH):
            positions = np.repeat(starts[batch], bucket_sizes[batch])
            pattern_ids = self._bucket_order[
                ranges(bucket_starts[batch], bucket_sizes[batch])
            ]
            for offset in range(self.length):
                is_match = pc.equal(
                    words.strings(positions + offset),
                    self._source.strings(self._starts[pattern_ids] + offset),
                )
                is_match = is_match.to_numpy(zero_copy_only=False)
                positions = positions[is_match]
                pattern_ids = pattern_ids[is_match]
            yield positions, pattern_ids

    def _stops(self, words: Words) -> np.ndarray:
        """Return the end positions of candidate matches. Words skipped by a shift are not hashed."""
        cursors = np.arange(self.length - 1, len(words), _SEGMENT_WORDS)
        limits = np.minimum(cursors + _SEGMENT_WORDS, len(words))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(words, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidate_ends)

    def _buckets_of(self, words: Words, starts: np.ndarray) -> np.ndarray:
        """Combine the hashes of each window's last and first blocks, so a common suffix does not inflate a bucket."""
        return self._slots(words, starts + self.length - 1) << 32 | self._slots(
            words, starts + self._block - 1
        )

    def _slots(self, words: Words, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(self._block):
            hashes = (hashes + words.hashes(ends - offset)) * GOLDEN_GAMMA
        return hashes >> 64 - self._slot_bits
