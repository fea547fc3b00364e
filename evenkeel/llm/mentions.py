"""Extraction of identifier mentions from text: rule-based matches, unclassified candidates and their contexts."""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import xxhash

from evenkeel.llm.arrays import GOLDEN_GAMMA, mix64
from evenkeel.llm.tasks import Columns
from evenkeel.llm.words import ALPHANUMERIC, Words

_CONTEXTS_TYPE = "array<struct<key: long, wording: string>>"
MENTIONS_TYPE = f"array<struct<start: long, `end`: long, kind: string, value: long, contexts: {_CONTEXTS_TYPE}>>"

# Start and end byte offsets, and the kind (None if no rule matched).
Span = tuple[int, int, str | None]

# Same seed as Spark's xxhash64, so hashes computed in Python can be joined with those computed in Spark.
_SPARK_SEED = 42

_DIGIT_OR_AT_SIGN = re.compile(rb"[0-9@]")
_IDENTIFIER = re.compile(rb"[A-Za-z0-9][A-Za-z0-9_@.%+-]{4,}[A-Za-z0-9]")
_QUOTED_KEY = re.compile(rb"""(?<=["'])[A-Za-z0-9]{32,}(?=["'])""")
_NOT_DIGITS = bytes(byte for byte in range(256) if byte not in b"0123456789")
_LUHN_DOUBLED_DIGITS = bytes.maketrans(b"0123456789", b"0246813579")


def _is_email(found: re.Match) -> bool:
    return bool(found[1])


def _is_ip(found: re.Match) -> bool:
    return bool(found[1]) and all(
        int(b"0" + octet.lstrip(b"0")[:4]) <= 255 for octet in found[0].split(b".")
    )


def _is_card(found: re.Match) -> bool:
    digits = found[0].translate(None, _NOT_DIGITS)
    luhn_sum = sum(
        digits[-1::-2] + digits[-2::-2].translate(_LUHN_DOUBLED_DIGITS)
    ) - ord("0") * len(digits)
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: re.Match) -> bool:
    return 9 <= len(found[0].translate(None, _NOT_DIGITS)) <= 15


# Each rule is (kind, required byte, pattern, validator). The suffixes of the first two patterns are optional
# and validated afterwards, so a run without one is consumed in a single match rather than retried from each byte.
_RULES = (
    (
        "email",
        b"@",
        re.compile(rb"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        _is_email,
    ),
    ("ip", b".", re.compile(rb"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?"), _is_ip),
    ("card", b"", re.compile(rb"[0-9](?:[ -]?[0-9])+"), _is_card),
    ("phone", b"+", re.compile(rb"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
)
CHECKED_KINDS = tuple(rule[0] for rule in _RULES)


def find_mentions(texts: list[bytes]) -> Columns:
    """Return a ``MENTIONS_TYPE`` array per text. Candidates have a null kind; values are stored only as hashes.

    A candidate is an ASCII token of six or more characters with a digit or ``@``. See ``phrases`` for other formats.
    """
    return build_mentions(
        texts,
        {
            row: find_pattern_spans(text)
            for row, text in enumerate(texts)
            if _DIGIT_OR_AT_SIGN.search(text)
        },
    )


def build_mentions(texts: list[bytes], spans_by_row: dict[int, list[Span]]) -> Columns:
    """Build a ``MENTIONS_TYPE`` array per text from spans keyed by row index."""
    rows = list(spans_by_row)
    words = Words.of([texts[row] for row in rows], ALPHANUMERIC)
    flat_spans = [
        (text_id, *span)
        for text_id, row in enumerate(rows)
        for span in spans_by_row[row]
    ]
    mentions = [[] for _ in texts]
    if flat_spans:
        text_ids, starts, ends, kinds = zip(*flat_spans)
        text_ids = np.array(text_ids)
        keys = compute_context_keys(words)
        offsets = np.array([starts, ends]) + words.origins[text_ids]
        for text_id, kind, span, (start, end) in zip(
            text_ids, kinds, offsets.T, words.code_points(text_ids, offsets).T
        ):
            value_hash = hash_value(words.data[slice(*span)])
            contexts = list(_iter_contexts(words, keys, text_id, *span))
            mentions[rows[text_id]].append((start, end, kind, value_hash, contexts))
    return (mentions,)


def hash_value(lowercase_value: bytes) -> int:
    return int.from_bytes(
        xxhash.xxh64_digest(lowercase_value, _SPARK_SEED), "big", signed=True
    )


def make_coverage_check(spans: list[Span]) -> Callable[[int, int], bool]:
    """Return a predicate that checks whether a (start, end) range is contained in one of the spans."""
    intervals = sorted(span[:2] for span in spans)
    starts = [span[0] for span in intervals]
    max_ends = [0, *accumulate((span[1] for span in intervals), max)]
    return lambda start, end: max_ends[bisect_right(starts, start)] >= end


def compute_context_keys(words: Words) -> np.ndarray:
    """Return the keys of the contexts ``b _``, ``a b _`` and ``_ a b`` for each word ``b`` preceded by ``a``."""
    hashes = words.hashes()
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.bounds[:-1][words.sizes > 0]] = 1
    bigram_hashes = mix64(prev_hashes * GOLDEN_GAMMA + hashes)
    return np.stack([hashes, bigram_hashes, ~bigram_hashes]).view(np.int64)


def find_pattern_spans(text: bytes) -> list[Span]:
    """Return the spans matched by the built-in rules, followed by the candidate spans that do not overlap them."""
    spans = [
        (*match.span(), kind)
        for kind, required_byte, pattern, is_valid in _RULES
        if required_byte in text
        for match in pattern.finditer(text)
        if is_valid(match)
    ]
    secrets = (
        match
        for match in _QUOTED_KEY.finditer(text)
        if not match[0].isalpha() and not match[0].isdigit()
    )
    spans = sorted(spans + [(*match.span(), "secret") for match in secrets])
    starts = [span[0] for span in spans]
    max_ends = [0, *accumulate((span[1] for span in spans), max)]
    candidates = (
        match.span()
        for match in _IDENTIFIER.finditer(text)
        if _DIGIT_OR_AT_SIGN.search(match[0])
    )
    return spans + [
        (start, end, None)
        for start, end in candidates
        if max_ends[bisect_left(starts, end)] <= start
    ]


def _iter_contexts(
    words: Words, keys: np.ndarray, text_id: int, start: int, end: int
) -> Iterator[tuple[int, str]]:
    def format_context(*word_indices: int | None) -> str:
        parts = (
            b"_" if i is None else words.data[words.starts[i] : words.ends[i]]
            for i in word_indices
        )
        return b" ".join(parts).decode(errors="replace")

    prev_index = np.searchsorted(words.ends, start, "right") - 1
    next_index = np.searchsorted(words.starts, end)
    if prev_index >= words.bounds[text_id]:
        yield keys[0, prev_index], format_context(prev_index, None)
    if prev_index > words.bounds[text_id]:
        yield keys[1, prev_index], format_context(prev_index - 1, prev_index, None)
    if next_index + 1 < words.bounds[text_id + 1]:
        yield keys[2, next_index + 1], format_context(None, next_index, next_index + 1)
