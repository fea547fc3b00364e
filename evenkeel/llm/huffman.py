"""Canonical, length-limited Huffman codes over token ids."""

from functools import cached_property

import numpy as np

from evenkeel.llm.arrays import sizes_to_offsets, get_element_positions, find_run_starts

BLOCK_TOKENS = 256

# A code must fit in a 32-bit window regardless of its bit offset within the first byte.
MAX_CODE_BITS = 25

_LENGTH_BITS = 5


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge. Unused ids get length 0."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"max_bits must be at most {MAX_CODE_BITS} and leave room for {len(used_ids)} codes"
        )
    ids_by_frequency = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[ids_by_frequency]
    packages = counts[:0]
    levels = []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(leaves))
        packages = weights[order[: len(weights) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(1, 2 * len(leaves) - 2)
    for is_leaf in reversed(levels):
        n_selected_leaves = int(is_leaf[:n_selected].sum())
        lengths[ids_by_frequency[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code for the given lengths, ordered by length and then id, most significant bit first."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._width = int(lengths.max(initial=1))
        self._ranked = np.argsort(lengths, kind="stable")[
            np.count_nonzero(lengths == 0) :
        ]
        self._spans = 1 << self._width - lengths[self._ranked].astype(np.int64)
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[self._ranked] = (
            sizes_to_offsets(self._spans)[:-1].view(np.uint64) << 64 - self._width
        )

    def encode(
        self, token_ids: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode documents with the token counts in ``sizes``, padding each to a byte boundary.

        Returns the encoded bytes, the documents' byte offsets, and each block's bit offset within its document.
        """
        doc_offsets = sizes_to_offsets(sizes)
        bit_offsets = sizes_to_offsets(self.lengths[token_ids])
        doc_indices, block_indices = get_element_positions(block_counts(sizes))
        block_offsets = (
            bit_offsets[doc_offsets[doc_indices] + block_indices * BLOCK_TOKENS]
            - bit_offsets[doc_offsets[doc_indices]]
        )
        byte_offsets = sizes_to_offsets((np.diff(bit_offsets[doc_offsets]) + 7) // 8)
        positions = bit_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - bit_offsets[doc_offsets[:-1]], sizes
        )
        # Each code is packed into the 32-bit word where it starts and may overflow into the next.
        run_starts = find_run_starts(positions >> 5)
        word_pairs = np.bitwise_or.reduceat(
            self._left_aligned[token_ids] >> (positions & 31).view(np.uint64),
            run_starts,
        )
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        word_indices = positions[run_starts] >> 5
        words[word_indices] = word_pairs >> 32
        words[word_indices + 1] |= word_pairs.astype(np.uint32)
        return (
            words.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            block_offsets,
        )

    def decode(
        self, data: bytes, block_offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode token ids from the blocks at the given bit offsets, with the token counts in ``sizes``.

        Blocks are independent, so they are decoded in lockstep with one vectorized table lookup per step.
        """
        padded = data + bytes(4 * BLOCK_TOKENS)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        positions = block_offsets.astype(np.int64)
        entries = np.empty((sizes.max(initial=0), len(positions)), np.uint32)
        for row in entries:
            row[:] = self._table[
                windows[positions >> 3]
                << (positions & 7).astype(np.uint32)
                >> 32 - self._width
            ]
            positions += row & (1 << _LENGTH_BITS) - 1
        return entries.T[np.arange(len(entries)) < sizes[:, None]] >> _LENGTH_BITS

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, mapping each lookahead bit pattern to the token id and length of its leading code."""
        entries = (self._ranked << _LENGTH_BITS | self.lengths[self._ranked]).astype(
            np.uint32
        )
        return np.resize(np.repeat(entries, self._spans), 1 << self._width)


def block_counts(sizes: np.ndarray) -> np.ndarray:
    """Return the number of blocks in each document."""
    return -(-sizes // BLOCK_TOKENS)


def block_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the number of tokens in each block of each document."""
    doc_indices, block_indices = get_element_positions(block_counts(sizes))
    return np.minimum(sizes[doc_indices] - block_indices * BLOCK_TOKENS, BLOCK_TOKENS)
