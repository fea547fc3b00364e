import math
from collections import Counter

import numpy as np
import pytest

from evenkeel.llm.bloom import LEVEL_COUNTS, build_filter, read_levels
from evenkeel.llm.language_model import NgramModel, score_texts, train_ngram_model
from evenkeel.llm.queries import document_likelihoods
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import to_multiset, make_df

END_TOKEN = None
TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed % 9, 60) for seed in range(25)),
]
SCORING_TEXTS = [
    *TRAINING_TEXTS,
    generate_text(99, 60),
    " ".join(reversed(generate_text(1, 60).split())),
]


def ngrams(text, n):
    tokens = [END_TOKEN] * (n > 1) + tokenize_words(text) + [END_TOKEN]
    return [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]


def reference_scores(train_texts, order):
    """Return a reference scorer that applies the documented formula to quantised counts from a dictionary."""
    unigram_counts = Counter(ngram for text in train_texts for ngram in ngrams(text, 1))
    ngram_counts = Counter(
        ngram
        for text in train_texts
        for n in range(2, order + 1)
        for ngram in ngrams(text, n)
    )
    smoothed_total = unigram_counts.total() + 0.1 * (len(unigram_counts) + 1)

    def get_count(ngram):
        if len(ngram) == 1:
            return unigram_counts[ngram]
        return min(
            LEVEL_COUNTS[ngram_counts[ngram].bit_length()],
            get_count(ngram[1:]),
            get_count(ngram[:-1]),
        )

    def get_probability(ngram):
        if len(ngram) == 1:
            return (unigram_counts[ngram] + 0.1) / smoothed_total
        backoff = 4 * max(get_count(ngram[:-1]), 1) ** 0.75
        return (get_count(ngram) + backoff * get_probability(ngram[1:])) / (
            get_count(ngram[:-1]) + backoff
        )

    def score(text):
        tokens = [END_TOKEN, *tokenize_words(text), END_TOKEN]
        text_ngrams = Counter(
            tuple(tokens[max(0, end - order) : end])
            for end in range(2, len(tokens) + 1)
        )
        base_score, full_score = (
            sum(
                count * math.log10(get_probability(ngram[start:]))
                for ngram, count in text_ngrams.items()
            )
            for start in (-1, 0)
        )
        return (
            len(tokens) - 1,
            sum((token,) in unigram_counts for token in tokens[1:]),
            base_score,
            full_score,
        )

    return score


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 40_000, np.uint64)
    counts = np.append(rng.zipf(2, 19_999), 2**50)
    levels = read_levels(build_filter(keys[:20_000], counts), keys).astype(int)
    errors = levels - np.append(
        [int(count).bit_length() for count in counts], np.zeros(20_000)
    )
    assert errors.min() == 0 and (errors > 0).mean() < 0.015


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference(spark, order):
    model = train_ngram_model(
        with_conflicting_columns(documents(spark, TRAINING_TEXTS), "shard"), order
    )
    actual = index_by_id(
        score_texts(
            with_conflicting_columns(documents(spark, SCORING_TEXTS), "score", "id"),
            model,
        )
    )
    reference_scorer = reference_scores(TRAINING_TEXTS, order)
    n_exact_matches = 0
    for doc_id, text in enumerate(SCORING_TEXTS):
        n_tokens, n_known, base_score, full_score = reference_scorer(text)
        row = actual[doc_id]
        assert (row["n_tokens"], row["n_known"], row["base_score"]) == (
            n_tokens,
            n_known,
            pytest.approx(base_score),
        )
        assert row["score"] == pytest.approx(full_score, rel=0.05, abs=0.5)
        n_exact_matches += row["score"] == pytest.approx(full_score)
    assert n_exact_matches > len(SCORING_TEXTS) / 3


def test_scores_match_with_and_without_broadcast(spark, tmp_path):
    train_ngram_model(documents(spark, TRAINING_TEXTS), 3, str(tmp_path / "model"))
    model = NgramModel.from_table(spark.read.parquet(str(tmp_path / "model")))
    rows = [*enumerate(SCORING_TEXTS), (None, "x"), (3, "x"), (4, "far " * 1_100_000)]
    docs = make_df(spark, "doc_id long, text string", rows)
    assert to_multiset(score_texts(docs, model, max_broadcast_bytes=0)) == to_multiset(
        score_texts(docs, model)
    )


def test_handles_empty_training_and_scoring_input(spark):
    model = train_ngram_model(documents(spark, []))
    assert to_multiset(score_texts(documents(spark, ["a b"]), model)) == to_multiset(
        [(0, 3, 0, 0.0, 0.0)]
    )
    assert score_texts(documents(spark, []), model).isEmpty()


def test_ngram_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, data_root
):
    held_out = document_likelihoods(spark, str(data_root / "sf0.01")).filter("held_out")
    base_score, full_score = held_out.selectExpr(
        "sum(base_score)", "sum(score)"
    ).first()
    assert base_score < full_score < 0
