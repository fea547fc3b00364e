"""Language identification with unigram models that marginalise over all segmentations.

Each language is modelled as a distribution over a fixed subword vocabulary. The probability of a text is
the sum over all of its segmentations into pieces. Pieces never cross word boundaries, so the sum
factorises over words, and both training and prediction operate on distinct words and their counts.
A word is a run of letters with A-Z lower-cased; runs longer than 63 bytes are split into several words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, when

from evenkeel.functions.expressions import column, named_struct
from evenkeel.llm.lattice import MAX_WORD_BYTES, MIN_PROBABILITY, Lattice, Vocabulary
from evenkeel.llm.tasks import (
    Columns,
    map_partitions,
    make_text_udf,
    iter_text_chunks,
    utf8,
    with_struct_fields,
)
from evenkeel.llm.words import Words
from evenkeel.session import materialize, scratch_scope

UNDETERMINED = "und"

# The model is broadcast at 8 bytes per (piece, language) pair, so at most 200 MB with 50,000 pieces.
MAX_LANGUAGES = 500

# Per-worker memory budget for cached word scores, and the per-entry overhead (key and hash table slot).
MEMO_BYTES = 64 << 20
_KEY_BYTES = 40

_LETTER = r"[A-Za-z\x80-\xFF]"
_PSEUDO_COUNT = 0.01
_LANGUAGE_BATCH_SIZE = 8


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained model. ``probabilities`` has shape (pieces, languages); ``priors`` are normalised word counts."""

    vocabulary: Vocabulary
    languages: list[str]
    probabilities: np.ndarray
    priors: np.ndarray


def train_identifier(
    docs: DataFrame,
    vocabulary: Vocabulary,
    iterations: int = 3,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageIdentifier:
    """Fit the piece probabilities to all labelled rows by expectation maximisation.

    The texts are scanned once to count words, and each iteration is a pass over those counts. Rows with
    a null label or no letters are ignored. Duplicate rows are counted each time they occur.
    """
    labelled = docs.select(
        column(label_column).cast("string").alias("language"),
        utf8(text_column).alias("text"),
    )
    partial_counts = map_partitions(
        labelled.dropna(), _count_words, "language string, word binary, n long"
    )
    with scratch_scope(docs.sparkSession):
        word_counts = materialize(
            partial_counts.groupBy("language", "word").agg(F.sum("n").alias("n")),
            "words",
        )
        totals = dict(
            word_counts.groupBy("language")
            .sum("n")
            .orderBy("language")
            .take(MAX_LANGUAGES + 1)
        )
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"{label_column} has more than {MAX_LANGUAGES} values")
        probabilities = np.full((len(vocabulary), len(totals)), 1 / len(vocabulary))
        for _ in range(iterations if totals else 0):
            expected = (
                _compute_expected_counts(
                    word_counts, vocabulary, list(totals), probabilities
                )
                + _PSEUDO_COUNT
            )
            probabilities = (
                expected
                / expected.sum(axis=0)
                * (1 - len(vocabulary) * MIN_PROBABILITY)
                + MIN_PROBABILITY
            )
    priors = np.array(list(totals.values())) / max(1, sum(totals.values()))
    return LanguageIdentifier(vocabulary, list(totals), probabilities, priors)


def identify_language(
    docs: DataFrame, identifier: LanguageIdentifier, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and ``score``, its posterior probability.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty.
    Ties are broken by language name in ascending order. Does not shuffle.
    """
    if not identifier.languages:
        return with_struct_fields(
            docs, named_struct(lang_pred=lit(UNDETERMINED), score=lit(0.0))
        )
    spark = docs.sparkSession
    broadcast_scorer = spark.sparkContext.broadcast(
        Scorer(identifier.vocabulary, identifier.probabilities)
    )
    labels = pa.array([*identifier.languages, UNDETERMINED])
    log_priors = np.log(identifier.priors)

    def predict(texts: list[bytes]) -> Columns:
        words = _tokenize_words(texts)
        log_joint = broadcast_scorer.value.log_likelihoods(words) + log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_words = words.sizes > 0
        return (
            labels.take(np.where(has_words, log_joint.argmax(axis=1), len(labels) - 1)),
            posterior * has_words,
        )

    text_or_empty = when(
        column(text_column).rlike(r"\p{L}"), utf8(text_column)
    ).otherwise(lit(b""))
    return with_struct_fields(
        docs,
        make_text_udf(spark, predict, "lang_pred string, score double")(text_or_empty),
    )


def _tokenize_words(texts: list[bytes]) -> Words:
    return Words.of(texts, _LETTER).cut(MAX_WORD_BYTES)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        labels = batch["language"].dictionary_encode()
        for rows, texts in iter_text_chunks(batch["text"]):
            words = _tokenize_words(texts)
            distinct_words, word_ids = words.numbered()
            language_ids = np.repeat(
                labels.indices[rows].to_numpy().astype(np.int64), words.sizes
            )
            packed_keys, counts = np.unique(
                language_ids << 32 | word_ids, return_counts=True
            )
            yield labels.dictionary.take(packed_keys >> 32), distinct_words.take(
                packed_keys & 0xFFFFFFFF
            ), counts


def _compute_expected_counts(
    word_counts: DataFrame,
    vocabulary: Vocabulary,
    languages: list[str],
    probabilities: np.ndarray,
) -> np.ndarray:
    """Compute the expected count per piece and language (E-step). Each task emits at most one row per pair."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(
        (vocabulary, vocabulary.weights(probabilities))
    )

    def accumulate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        local_vocabulary, weights = broadcast_model.value
        totals = np.zeros(weights.shape)
        for batch in batches:
            lattice = Lattice(local_vocabulary, batch["word"])
            lattice.add_expected_counts(
                totals, weights, batch["language"].to_numpy(), batch["n"].to_numpy()
            )
        yield np.flatnonzero(totals), totals[totals != 0]

    indexed = word_counts.withColumn(
        "language", array_position(lit(languages), col("language")) - 1
    )
    sums = (
        map_partitions(indexed, accumulate_counts, "cell long, n double")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    broadcast_model.destroy()
    expected = np.zeros(probabilities.shape)
    expected.put(sums[0].to_numpy(), sums[1].to_numpy())
    return expected


class Scorer:
    """Scores texts by summing word log probabilities, caching the first words seen by 64-bit hash.

    Frequent words tend to appear early, so few lattices need to be built afterwards. Once the cache
    reaches ``memo_bytes``, uncached words are recomputed on every call, with identical results.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        probabilities: np.ndarray,
        memo_bytes: int = MEMO_BYTES,
    ):
        n_languages = probabilities.shape[1]
        self._vocabulary = vocabulary
        self._weights = vocabulary.weights(probabilities)
        self._capacity = memo_bytes // (_KEY_BYTES + 8 * n_languages)
        self._known = pd.Index([], dtype=np.uint64)
        self._logs = np.zeros((n_languages, 0))

    def log_likelihoods(self, words: Words) -> np.ndarray:
        """Return the log likelihoods as an array of shape (texts, languages)."""
        word_ids, keys = pd.factorize(words.hashes())
        slots = self._known.get_indexer(keys)
        word_positions = np.zeros(len(keys), np.int64)
        word_positions[word_ids] = np.arange(len(word_ids))
        hits = np.flatnonzero(slots >= 0)
        misses = np.flatnonzero(slots < 0)
        n_free = self._capacity - len(self._known)
        sizes = words.sizes
        log_probs = np.zeros(len(keys))
        columns = []
        to_cache = []
        text_ids = np.repeat(np.arange(len(sizes)), sizes)
        for cached, computed in zip(
            self._logs,
            self._computed(words.strings(word_positions[misses])),
            strict=True,
        ):
            log_probs[hits], log_probs[misses] = cached[slots[hits]], computed
            columns.append(np.bincount(text_ids, log_probs[word_ids], len(sizes)))
            to_cache.append(computed[:n_free].copy())
        if n_free and len(misses):
            self._known, self._logs = self._known.append(
                pd.Index(keys[misses[:n_free]])
            ), np.hstack([self._logs, to_cache])
        return np.column_stack(columns)

    def _computed(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield one array of word log probabilities per language."""
        lattice = Lattice(self._vocabulary, words)
        for start in range(0, self._weights.shape[1], _LANGUAGE_BATCH_SIZE):
            batch_weights = np.ascontiguousarray(
                self._weights[:, start : start + _LANGUAGE_BATCH_SIZE]
            )
            yield from lattice.log_probabilities(batch_weights).T
