"""Shingle sets, bottom-k MinHash sketches, and near-duplicate clustering within a bounded block of texts."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from evenkeel.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    sizes_to_offsets,
    distinct,
    ranges,
    mix64,
)
from evenkeel.llm.tasks import Columns
from evenkeel.llm.words import Words


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: two texts match if their word shingle sets have Jaccard similarity >= ``threshold``.

    A sketch holds the ``sketch_size`` smallest 64-bit hashes of a set. ``miss_chance`` bounds the
    sketch filter's false negative rate for a pair exactly at the threshold; the rate is far lower above it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_chance: float = 1e-9

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )
        if self.tolerance >= self.sketch_size:
            raise ValueError(
                "the sketch is too small for this threshold and chance of a miss"
            )

    @cached_property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @cached_property
    def tolerance(self) -> int:
        """Maximum number of hashes in the union sketch that may appear in only one of two near duplicates.

        The union sketch is a uniform sample of the union, so a binomial tail bounds the mismatch count.
        """
        size = self.sketch_size
        similarity = self.ratio
        tail_prob = Fraction(0)
        for mismatches in range(size, 0, -1):
            tail_prob += (
                math.comb(size, mismatches)
                * (1 - similarity) ** mismatches
                * similarity ** (size - mismatches)
            )
            if tail_prob > self.miss_chance:
                return mismatches
        return 0

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A text shorter than a shingle yields one shingle."""
        words = Words.of(texts)
        padding = self.shingle_words - 1
        sizes = words.sizes
        offsets = sizes_to_offsets(words.sizes + padding)
        padded = np.zeros(offsets[-1] + padding, np.uint64)
        padded[ranges(offsets[:-1], sizes)] = words.hashes()
        shingles = np.zeros(offsets[-1], np.uint64)
        for shift in range(self.shingle_words):
            shingles = shingles * GOLDEN_GAMMA + padded[shift : shift + len(shingles)]
        shingles, counts = mix64(shingles).view(np.int64), np.maximum(
            sizes - padding, np.sign(sizes)
        )
        return [
            distinct(shingles[start : start + count])
            for start, count in zip(offsets.tolist(), counts.tolist())
        ]

    def sketch(self, texts: list[bytes]) -> Columns:
        """Return each text's shingle count, its sketch, and the minimum sketch overlap required for a match."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        hashes = np.concatenate([shingles[: self.sketch_size] for shingles in sets])
        min_set_overlap = -(-sizes * self.ratio.numerator // self.ratio.denominator)
        min_sketch_overlap = np.minimum(
            min_set_overlap, self.sketch_size - self.tolerance
        )
        return (
            sizes,
            to_list_array(
                hashes, sizes_to_offsets(np.minimum(sizes, self.sketch_size))
            ),
            min_sketch_overlap,
        )

    def merge_groups(
        self, texts: list[bytes], labels: np.ndarray, n_left: int
    ) -> np.ndarray:
        """Merge groups linked by near duplicates, assigning each merged group its smallest label.

        The first ``n_left`` texts are compared with the rest, or with each other if there are no more texts.
        Pairs already in the same group are skipped, so a block of exact duplicates costs one comparison per text.
        """
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        offsets = sizes_to_offsets(sizes)[:-1]
        lengths = np.minimum(sizes, self.sketch_size)
        _, shingle_ids, doc_freqs = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        max_overlap = np.add.reduceat(
            doc_freqs[shingle_ids] > 1, offsets, dtype=np.int64
        )
        sketches = np.full((len(sets), self.sketch_size), len(doc_freqs))
        sketches[np.arange(self.sketch_size) < lengths[:, None]] = shingle_ids[
            ranges(offsets, lengths)
        ]
        labels = labels.copy()
        in_query = np.zeros(len(doc_freqs), bool)
        for i in range(n_left):
            start = n_left if n_left < len(sets) else i + 1
            may_match = self._reaches(
                np.minimum(max_overlap[i], max_overlap[start:]),
                sizes[i] + sizes[start:],
            )
            candidates = start + np.flatnonzero(
                may_match & (labels[start:] != labels[i])
            )
            if len(candidates):
                mismatches = self._unshared(
                    sketches[i, : lengths[i]], sketches[candidates], lengths[candidates]
                )
                candidates = candidates[mismatches <= self.tolerance]
            if len(candidates):
                query_ids = shingle_ids[offsets[i] : offsets[i] + sizes[i]]
                in_query[query_ids] = True
                is_shared = in_query[
                    shingle_ids[ranges(offsets[candidates], sizes[candidates])]
                ]
                in_query[query_ids] = False
                overlap = np.add.reduceat(
                    is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
                )
                linked = np.append(
                    labels[
                        candidates[self._reaches(overlap, sizes[i] + sizes[candidates])]
                    ],
                    labels[i],
                )
                labels[np.isin(labels, linked)] = linked.min()
        return labels

    def _reaches(self, overlap: np.ndarray, total_sizes: np.ndarray) -> np.ndarray:
        return (
            overlap * self.ratio.denominator
            >= (total_sizes - overlap) * self.ratio.numerator
        )

    def _unshared(
        self, sketch: np.ndarray, candidates: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """For each candidate, count the hashes in the union sketch that appear in only one of the two sketches."""
        rank_in_sketch = np.searchsorted(sketch, candidates, "right")
        is_shared = sketch[rank_in_sketch - 1] == candidates
        rank_in_union = (
            np.arange(1, self.sketch_size + 1)
            + rank_in_sketch
            - np.cumsum(is_shared, axis=1)
        )
        union_size = np.minimum(
            len(sketch) + lengths - is_shared.sum(axis=1), self.sketch_size
        )
        return union_size - (is_shared & (rank_in_union <= self.sketch_size)).sum(
            axis=1
        )
