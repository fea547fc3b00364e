"""Slot filler extraction and phrase matching for identifiers that have no recognisable format."""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from evenkeel.llm.arrays import mix64
from evenkeel.llm.mentions import (
    compute_context_keys,
    make_coverage_check,
    build_mentions,
    find_pattern_spans,
    hash_value,
)
from evenkeel.llm.sieve import Sieve
from evenkeel.llm.tasks import Columns, make_text_udf, with_struct_fields
from evenkeel.llm.words import ALPHANUMERIC, Words

# Same minimum as for candidate tokens. Shorter fillers are indistinguishable from ordinary words, e.g. "mailbox: full".
_MIN_CHARACTERS = 6

_PREFIX_BYTES = 8
_ASCII_WORD = bytes(bytes([byte]).isalnum() for byte in range(256))
_INSIDE_TOKEN = re.compile(rb"[_@.%+'-]+")
_INSIDE_NUMBER = re.compile(rb"[)/-]? ?[(/-]? ?")


@dataclass(frozen=True)
class Phrases:
    """Matcher that finds all occurrences of any number of phrases.

    Results may include a few false positives, which callers must remove by joining on the hash value.
    Matching ignores ASCII case. A match never starts or ends between two digits or cased letters.
    """

    heads: Sieve
    values: Sieve
    lengths: list[int]

    @classmethod
    def of(cls, df: DataFrame) -> "Phrases":
        """Build a matcher from the ``phrase`` column, which must hold UTF-8 bytes with ASCII letters lowercased."""
        df = df.select("phrase").filter(F.length("phrase") > 0)
        with_prefix_hashes = with_struct_fields(
            df,
            make_text_udf(df.sparkSession, _hash_prefixes, "head long")(col("phrase")),
        )
        lengths = [
            length for (length,) in df.select(F.length("phrase")).distinct().collect()
        ]
        return cls(
            Sieve.of(with_prefix_hashes, col("head")),
            Sieve.of(df, xxhash64("phrase")),
            lengths,
        )

    def mentions(self, texts: list[bytes]) -> Columns:
        """Return each text's matches as ``MENTIONS_TYPE``, excluding candidate tokens and matches within rule-based spans."""
        matches_by_row, spans = defaultdict(set), {}
        for row, start, end, _ in self._occurrences(texts):
            matches_by_row[row].add((start, end, None))
        for row, matches in matches_by_row.items():
            pattern_spans = find_pattern_spans(texts[row])
            is_covered = make_coverage_check(
                [span for span in pattern_spans if span[2]]
            )
            spans[row] = sorted(
                span
                for span in matches.difference(pattern_spans)
                if not is_covered(*span[:2])
            )
        return build_mentions(texts, spans)

    def counts(self, texts: list[bytes]) -> Columns:
        """Return the hashes of the matched phrases and their occurrence counts."""
        return np.unique(
            np.fromiter((match[3] for match in self._occurrences(texts)), np.int64),
            return_counts=True,
        )

    def _occurrences(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int]]:
        words = Words.of(texts)
        data, text_offsets = words.data, words.origins
        is_word_byte = np.frombuffer(data.translate(_ASCII_WORD), bool)
        is_boundary = ~(is_word_byte & np.roll(is_word_byte, 1))
        boundaries = np.flatnonzero(is_boundary[1 : text_offsets[-1]]) + 1
        prefixes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[boundaries]
        starts_by_prefix_size = {
            size: boundaries[
                self.heads.passes(
                    mix64(prefixes & np.uint64((1 << 8 * size) - 1)).view(np.int64)
                )
            ]
            for size in {min(length, _PREFIX_BYTES) for length in self.lengths}
        }
        for length in self.lengths:
            starts = starts_by_prefix_size[min(length, _PREFIX_BYTES)]
            starts = starts[
                starts + length
                < text_offsets[np.searchsorted(text_offsets, starts, "right")]
            ]
            starts = starts[is_boundary[starts + length]]
            hashes = np.array(
                [hash_value(data[start : start + length]) for start in starts.tolist()],
                np.int64,
            )
            rows = np.searchsorted(text_offsets, starts, "right") - 1
            candidates = np.column_stack([rows, starts - text_offsets[rows], hashes])
            for row, start, phrase_hash in candidates[
                self.values.passes(hashes)
            ].tolist():
                if not _splits_word(texts[row], start) and not _splits_word(
                    texts[row], start + length
                ):
                    yield row, start, start + length, phrase_hash


def slot_fillers(patterns: Sieve, texts: list[bytes]) -> Columns:
    """Extract the phrases in pattern slots that ``find_mentions`` skips, with the pattern keys for each occurrence.

    A phrase is a single token, a sequence of capitalised words or a number with several digit groups.
    """
    words = Words.of(texts, ALPHANUMERIC)
    context_keys = compute_context_keys(words)
    matches_by_row = defaultdict(list)
    for context_type, keys in enumerate(context_keys):
        positions = np.flatnonzero(patterns.passes(keys))
        for row, position in zip(words.texts_of(positions), positions):
            matches_by_row[row].append(
                (context_type, position - words.bounds[row], keys[position])
            )
    phrases, pattern_keys = [], []
    for row, matches in matches_by_row.items():
        word_slice = slice(words.bounds[row], words.bounds[row + 1])
        starts, ends = (
            (offsets[word_slice] - words.origins[row]).tolist()
            for offsets in (words.starts, words.ends)
        )
        is_covered = make_coverage_check(find_pattern_spans(texts[row]))
        for (start, end), slot_keys in _slots(
            texts[row], starts, ends, matches
        ).items():
            phrase = texts[row][start:end].lower()
            if (
                not is_covered(start, end)
                and len(phrase.decode(errors="replace")) >= _MIN_CHARACTERS
            ):
                phrases.append(phrase)
                pattern_keys.append(slot_keys)
    return phrases, pattern_keys


def _slots(
    text: bytes, starts: list[int], ends: list[int], matches: list[tuple]
) -> dict[tuple[int, int], list[int]]:
    """Map each slot's span to its pattern keys.

    A pattern may start a multi-word phrase, as in ``Dear Ann Lee``, but yields no slot in the middle of one.
    """

    def continues_phrase(position: int, step: int) -> bool:
        left, right = sorted([position, position + step])
        if left < 0 or right >= len(starts):
            return False
        separator = text[ends[left] : starts[right]]
        pair = [text[starts[i] : ends[i]] for i in (left, right)]
        is_number = all(word.isdigit() for word in pair) and _INSIDE_NUMBER.fullmatch(
            separator
        )
        is_name = separator == b" " and all(
            word[:4].decode(errors="replace")[0].isupper() for word in pair
        )
        return bool(is_number or is_name or _INSIDE_TOKEN.fullmatch(separator))

    slots = defaultdict(list)
    for context_type, position, key in matches:
        outer, slot, step = (
            (position, position - 2, -1)
            if context_type == 2
            else (position - context_type, position + 1, 1)
        )
        if 0 <= slot < len(starts) and not all(
            continues_phrase(i, step) for i in range(outer - step, slot, step)
        ):
            last = slot
            while continues_phrase(last, step):
                last += step
            slots[starts[min(slot, last)], ends[max(slot, last)]].append(key)
    return slots


def _hash_prefixes(phrases: list[bytes]) -> Columns:
    prefixes = np.array(
        [int.from_bytes(phrase[:_PREFIX_BYTES], "little") for phrase in phrases],
        np.uint64,
    )
    return (mix64(prefixes).view(np.int64),)


def _splits_word(text: bytes, offset: int) -> bool:
    adjacent_chars = (
        text[max(0, offset - 4) : offset].decode(errors="ignore")[-1:],
        text[offset : offset + 4].decode(errors="ignore")[:1],
    )
    return all(
        char.isdigit() or char.islower() or char.isupper() for char in adjacent_chars
    )
