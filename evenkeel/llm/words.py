"""Vectorized tokenization of a batch of texts, with words stored as offsets into a shared buffer."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from evenkeel.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    sizes_to_offsets,
    get_element_positions,
    mix64,
)

# Word character classes: NOT_SPACE excludes ASCII whitespace, and ALPHANUMERIC also excludes ASCII punctuation.
NOT_SPACE = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
SPACE = r"[\x20\x09-\x0D]"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte offset ``origins[t]`` and at
    word index ``bounds[t]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[bytes], character: str = NOT_SPACE, lower: bool = True
    ) -> "Words":
        """Tokenize UTF-8 texts into runs of a character class, which must treat all non-ASCII bytes alike."""
        data = b" ".join([b"", *texts, b" " * 8])
        in_word = np.frombuffer(data.translate(_build_byte_table(character)), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        text_offsets = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        return cls(
            data.lower() if lower else data,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
            text_offsets,
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def texts_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def strings(self, word_indices: np.ndarray | None = None) -> pa.Array:
        return self._words_and_gaps.take(
            2 * (np.arange(len(self)) if word_indices is None else word_indices)
        )

    def numbered(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self, word_indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash of each selected word, computed in 8-byte chunks."""
        starts = self.starts[word_indices]
        lengths = self.ends[word_indices] - starts
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        hash_indices, chunk_indices = get_element_positions(
            (lengths[long_words] - 1) // 8
        )
        hash_indices = long_words[hash_indices]
        offsets = 8 * (chunk_indices + 1)
        tail_chunks = (
            chunks[starts[hash_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[hash_indices] - offsets, 8)]
        )
        np.add.at(
            hashes,
            hash_indices,
            mix64(mix64(tail_chunks) + offsets.view(np.uint64) * GOLDEN_GAMMA),
        )
        return mix64(hashes + lengths.view(np.uint64))

    def cut(self, max_bytes: int) -> "Words":
        """Return a copy in which words longer than ``max_bytes`` are split into multiple words."""
        part_counts = -((self.starts - self.ends) // max_bytes)
        word_indices, part_indices = get_element_positions(part_counts)
        starts = self.starts[word_indices] + part_indices * max_bytes
        ends = np.minimum(starts + max_bytes, self.ends[word_indices])
        return replace(
            self,
            starts=starts,
            ends=ends,
            bounds=sizes_to_offsets(part_counts)[self.bounds],
        )

    def code_points(self, text_indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets into ``data`` to code point offsets from the start of the given texts."""
        continuations = np.flatnonzero(np.frombuffer(self.data, np.uint8) >> 6 == 2)
        text_offsets = self.origins[text_indices]
        return (
            offsets
            - text_offsets
            - np.searchsorted(continuations, offsets)
            + np.searchsorted(continuations, text_offsets)
        )

    @cached_property
    def _words_and_gaps(self) -> pa.Array:
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return to_binary_array(np.frombuffer(self.data, np.uint8), boundaries)


@cache
def _build_byte_table(character: str) -> bytes:
    return bytes(bool(re.match(character, chr(byte))) for byte in range(256))
