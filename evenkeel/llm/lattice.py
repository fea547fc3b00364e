"""Word segmentation lattices over a byte-level subword vocabulary, with forward-backward inference."""

import base64
import math
import re
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from evenkeel.llm.arrays import sizes_to_offsets

# Piece probabilities are scaled by e^9 per byte. For words of up to MAX_WORD_BYTES and probabilities
# of at least MIN_PROBABILITY, this keeps every partial sum within the range of a double.
MAX_WORD_BYTES = 63
MIN_PROBABILITY = 1e-8
_LOG_BOOST = 9.0

_WORD_END = b"\n"


class Vocabulary:
    """A trie of subword pieces. Every byte that can occur in a word must be a piece, so any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = [piece for piece in pieces if piece and _WORD_END not in piece]
        transitions, terminal_nodes = {}, []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self._steps = pd.Index(np.fromiter(transitions, np.int64))
        self.piece_at = np.full(len(transitions) + 1, -1)
        self.piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    @classmethod
    def from_ranks(cls, path: str) -> "Vocabulary":
        """Load a ``.tiktoken`` rank file, keeping the pieces that can occur in a space-prefixed, lower-cased word."""
        with open(path, "rb") as rank_file:
            pieces = [
                base64.b64decode(line.split()[0]) for line in rank_file if line.strip()
            ]
        return cls(
            [piece for piece in pieces if re.fullmatch(rb" ?[a-z\x80-\xff]*", piece)]
        )

    def __len__(self) -> int:
        return len(self.pieces)

    def weights(self, probabilities: np.ndarray) -> np.ndarray:
        """Scale a (pieces, languages) probability matrix into lattice edge weights."""
        return (
            probabilities
            * np.exp(_LOG_BOOST * np.array([len(piece) for piece in self.pieces]))[
                :, None
            ]
        )

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each trie node by one byte, returning 0 where there is no transition."""
        return self._steps.get_indexer(nodes << 8 | next_bytes) + 1


class Lattice:
    """A lattice over a batch of space-prefixed words, with a state per byte boundary and an edge per matching piece.

    Edges are grouped by position in the word and by length. No two edges in a group share a state, so each
    group is one vectorised operation. The groups are in topological order, as the forward algorithm requires.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data = np.frombuffer(
            b" " + (_WORD_END + b" ").join(words.to_pylist()) + _WORD_END, np.uint8
        )
        self._lengths = pc.binary_length(words).to_numpy() + 1
        bounds = sizes_to_offsets(self._lengths + 1)
        self._firsts = bounds[:-1]
        self._lasts = bounds[1:] - 1
        self._n_states = bounds[-1]
        self._edges = []
        for position in range(self._lengths.max(initial=0)):
            sources = self._firsts[self._lengths > position] + position
            nodes = np.zeros(len(sources), np.int64)
            length = 0
            while len(sources):
                nodes = vocabulary.step(nodes, data[sources + length])
                active = np.flatnonzero(nodes > 0)
                sources = sources[active]
                nodes = nodes[active]
                length = length + 1
                piece_ids = vocabulary.piece_at[nodes]
                matched = np.flatnonzero(piece_ids >= 0)
                self._edges.append((sources[matched], length, piece_ids[matched]))

    def log_probabilities(self, weights: np.ndarray) -> np.ndarray:
        """Return the natural log probability per word and language, marginalised over all segmentations."""
        forward = self._forward(
            lambda _, piece_ids: weights.take(piece_ids, axis=0), weights.shape[1:]
        )
        return np.log(forward[self._lasts]) - _LOG_BOOST * self._lengths[:, None]

    def add_expected_counts(
        self,
        totals: np.ndarray,
        weights: np.ndarray,
        language_ids: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        """Add the expected piece counts to ``totals`` in place, given each word's language and count."""
        state_languages = np.repeat(language_ids, self._lengths + 1)
        forward = self._forward(
            lambda sources, piece_ids: weights[piece_ids, state_languages[sources]], ()
        )
        backward = np.zeros(self._n_states)
        backward[self._lasts] = 1.0
        scale = np.repeat(counts / forward[self._lasts], self._lengths + 1)
        for sources, length, piece_ids in reversed(self._edges):
            flat_indices = piece_ids * weights.shape[1] + state_languages[sources]
            suffix_weights = weights.take(flat_indices) * backward[sources + length]
            backward[sources] += suffix_weights
            np.add.at(
                totals.reshape(-1),
                flat_indices,
                forward[sources] * suffix_weights * scale[sources],
            )

    def _forward(
        self,
        weight_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
        shape: tuple[int, ...],
    ) -> np.ndarray:
        forward = np.zeros((self._n_states, *shape))
        forward[self._firsts] = 1.0
        # NumPy scatters rows much faster when each row is viewed as a single opaque value.
        row_dtype = np.dtype((np.void, forward.itemsize * math.prod(shape)))
        for sources, length, piece_ids in self._edges:
            targets = sources + length
            sums = forward.take(targets, axis=0) + forward.take(
                sources, axis=0
            ) * weight_fn(sources, piece_ids)
            forward.view(row_dtype).put(targets, sums.view(row_dtype))
        return forward
