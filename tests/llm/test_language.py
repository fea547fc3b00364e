import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from evenkeel.llm.language import (
    MEMO_BYTES,
    Scorer,
    identify_language,
    train_identifier,
)
from evenkeel.llm.lattice import MAX_WORD_BYTES, MIN_PROBABILITY, Lattice, Vocabulary
from evenkeel.llm.queries import LANGUAGE_VOCABULARY_FILE, document_languages
from evenkeel.llm.tokenizing import resolve_vocabulary_path
from evenkeel.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df

VOCABULARY = Vocabulary([b" ", b"a", b"b", b" a", b"ab", b"ba", b"abab", b" bab"])
WORDS = [b"a", b"abab", b"bababab", b"bb"]
PROBABILITIES = np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY)), 2).T.copy()


def iter_segmentations(text):
    if not text:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if text.startswith(piece):
            yield from (
                [piece_id, *suffix_ids]
                for suffix_ids in iter_segmentations(text[len(piece) :])
            )


def test_lattice_sums_over_all_segmentations():
    lattice = Lattice(VOCABULARY, pa.array(WORDS))
    weights = VOCABULARY.weights(PROBABILITIES)
    languages = np.array([0, 1, 1, 0])
    counts = np.array([3, 1, 2, 5])
    word_probs = []
    expected = np.zeros(weights.shape)
    actual = np.zeros(weights.shape)
    for word, language, count in zip(WORDS, languages, counts):
        segmentations = [
            (Counter(ids), PROBABILITIES[ids].prod(axis=0))
            for ids in iter_segmentations(b" " + word)
        ]
        word_probs.append(sum(prob for _, prob in segmentations))
        for piece_counts, prob in segmentations:
            expected[list(piece_counts), language] += (
                count
                * np.array([*piece_counts.values()])
                * (prob / word_probs[-1])[language]
            )
    lattice.add_expected_counts(actual, weights, languages, counts)
    assert np.allclose(
        lattice.log_probabilities(weights), np.log(word_probs)
    ) and np.allclose(actual, expected)


def test_max_length_word_with_min_probability_does_not_underflow():
    weights = VOCABULARY.weights(np.full((len(VOCABULARY), 1), MIN_PROBABILITY))
    log_probs = Lattice(
        VOCABULARY, pa.array([b"b" * MAX_WORD_BYTES])
    ).log_probabilities(weights)
    assert log_probs[0, 0] == pytest.approx(
        (MAX_WORD_BYTES + 1) * math.log(MIN_PROBABILITY)
    )


@pytest.mark.parametrize("n_languages", [1, 11])
@pytest.mark.parametrize("memo_bytes", [0, 260, MEMO_BYTES])
def test_scores_are_independent_of_cache_state(n_languages, memo_bytes):
    probabilities = (
        np.random.default_rng(1)
        .dirichlet(np.ones(len(VOCABULARY)), n_languages)
        .T.copy()
    )
    scorer = Scorer(VOCABULARY, probabilities, memo_bytes)

    def brute_force_log_likelihoods(text):
        word_probs = (
            sum(
                probabilities[ids].prod(axis=0)
                for ids in iter_segmentations(b" " + word)
            )
            for word in text.split()
        )
        return sum(map(np.log, word_probs), np.zeros(n_languages))

    for texts in [
        [b""],
        [b"a abab a", b""],
        [b"abab"],
        [b"bb a b ba", b"aa bab bababab bb"],
        [b""],
    ] * 2:
        assert np.allclose(
            scorer.log_likelihoods(Words.of(texts)),
            list(map(brute_force_log_likelihoods, texts)),
        )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_ranks(resolve_vocabulary_path(LANGUAGE_VOCABULARY_FILE))


def test_identify_language_handles_edge_cases(spark, vocabulary):
    train_rows = [
        ("en", "the cat and the house"),
        ("de", "die Katze und das Häuschen"),
        (None, "le chat"),
        ("xx", None),
    ]
    train_rows += [("de2", train_rows[1][1])]
    identifier = train_identifier(
        with_conflicting_columns(
            make_df(spark, "lang string, text string", train_rows), "n"
        ),
        vocabulary,
    )
    texts = ["THE HOUSE!", "das Häuschen", "12 + 34 … 🙂", *EDGE_CASE_TEXTS]
    predictions = index_by_id(
        identify_language(
            with_conflicting_columns(documents(spark, texts), "score"), identifier
        )
    )
    assert identifier.languages == ["de", "de2", "en"]
    assert [predictions[doc_id]["lang_pred"][:2] for doc_id in range(2)] == ["en", "de"]
    assert predictions[1]["score"] == pytest.approx(0.5)
    for doc_id, text in enumerate(texts):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (predictions[doc_id]["lang_pred"] != "und")
            == has_letter
            == (0 < predictions[doc_id]["score"] <= 1)
        )
    assert identify_language(documents(spark, []), identifier).isEmpty()


def test_predicts_undetermined_without_usable_training_data(spark, vocabulary):
    identifier = train_identifier(
        make_df(spark, "lang string, text string", [("en", "42")]), vocabulary
    )
    predictions = identify_language(documents(spark, ["text", "text"]), identifier)
    assert to_multiset(predictions, "lang_pred", "score") == to_multiset(
        [("und", 0.0)] * 2
    )


def test_held_out_accuracy(spark, data_root):
    data_dir = data_root / "sf0.01"
    predictions = document_languages(spark, str(data_dir)).join(
        spark.read.parquet(str(data_dir / "documents.parquet")), "doc_id"
    )
    assert (
        predictions.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )
