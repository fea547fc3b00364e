"""Encode texts as token ids using a Hugging Face ``tokenizers`` vocabulary file."""

import os
import string
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from evenkeel.llm.arrays import to_binary_array, sizes_to_offsets
from evenkeel.llm.words import Words

# A worker clears its cache of encoded words once it exceeds this size.
MEMO_BYTES = 64 << 20

# A plain word is Latin-1 letters (defined here as text and as UTF-8) with at most one trailing punctuation mark.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_LETTER_SET = frozenset(_LETTERS)
_PUNCTUATION = ".,"
_PLAIN_WORD = rf"\A(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+[{_PUNCTUATION}]?\z"

_EMPTY_BINARY = pa.scalar(b"", pa.large_binary())


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


class TextEncoder:
    """Encodes texts without truncation, appending ``end_id`` to each and adding no other special tokens."""

    def __init__(self, path: str, end_id: int):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.end_id = end_id
        self.n_ids = max(end_id, *self._tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if self.n_ids <= 1 << 16 else "<u4")

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        ids, offsets = self._encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = array("I"), [0]
        for text in texts:
            ids.fromlist(self._ids_of(text.decode(errors="replace")))
            offsets.append(len(ids))
        return np.array(ids, self.dtype), np.array(offsets)

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class WordEncoder(TextEncoder):
    """A much faster, equivalent encoder for tokenizers that lowercase, drop whitespace and split off punctuation.

    These tokenizers encode words independently, so each worker encodes a word once and caches it. Plain words
    share a cache entry regardless of case and trailing punctuation, and go directly to the tokenizer's model.
    The constructor encodes a probe string to verify that the tokenizer is compatible.
    """

    def __init__(self, path: str, end_id: int):
        super().__init__(path, end_id)
        self._forget()
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._model_alphabet = str.maketrans(
            {letter: pre_tokenize(letter)[0][0] for letter in _LETTERS}
        )
        probe = f" Two  words,\tand\nmore. {_LETTERS}, {' '.join(_LETTERS)} it's 42!"
        if self._encode([probe.encode()])[0].tolist() != super()._ids_of(probe):
            raise ValueError(
                f"{path} does not encode word by word, ignoring case and white space; use a TextEncoder"
            )

    def _forget(self) -> None:
        self._known = self._known_ids = pa.array([], pa.large_binary())

    def _encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts, lower=False)
        vocabulary, word_indices = words.numbered()
        pieces = pa.concat_arrays(
            _split_trailing_punctuation(vocabulary)
        ).dictionary_encode()
        ids = self._remembered(pieces.dictionary).take(pieces.indices)
        encoded = pc.binary_join_element_wise(
            ids[: len(vocabulary)], ids[len(vocabulary) :], _EMPTY_BINARY
        ).take(word_indices)
        offsets = (
            sizes_to_offsets(pc.binary_length(encoded).to_numpy())[words.bounds]
            // self.dtype.itemsize
        )
        return np.frombuffer(encoded.buffers()[2], self.dtype, offsets[-1]), offsets

    def _remembered(self, wanted: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words as bytes. Cache misses are encoded and added to the cache."""
        if self._known.nbytes + self._known_ids.nbytes > MEMO_BYTES:
            self._forget()
        match_indices = pc.index_in(self._known, wanted)
        cache_indices = np.full(len(wanted), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        new_words = wanted.take(misses)
        self._known_ids = pa.concat_arrays(
            [self._known_ids, to_binary_array(*super()._encode(new_words.to_pylist()))]
        )
        self._known = pa.concat_arrays([self._known, new_words])
        return self._known_ids.take(cache_indices)

    def _ids_of(self, text: str) -> list[int]:
        if not text.islower() or not _LETTER_SET.issuperset(text):
            return super()._ids_of(text)
        model_input = text if text.isascii() else text.translate(self._model_alphabet)
        return [token.id for token in self._tokenizer.model.tokenize(model_input)]


def _split_trailing_punctuation(words: pa.Array) -> list[pa.Array]:
    """Split plain words into a lowercase stem and a punctuation suffix. Other words are unchanged, with no suffix."""
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
    plain_words = pc.if_else(is_plain, words, _EMPTY_BINARY)
    stems = pc.utf8_lower(
        pc.ascii_rtrim(plain_words.view(pa.large_string()), _PUNCTUATION)
    )
    suffixes = _EMPTY_BINARY
    for char in _PUNCTUATION:
        suffixes = pc.if_else(
            pc.ends_with(plain_words, char), pa.scalar(char, words.type), suffixes
        )
    return [pc.if_else(is_plain, stems.view(words.type), words), suffixes]
