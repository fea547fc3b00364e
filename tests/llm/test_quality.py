from collections import Counter

from evenkeel.llm.quality import Rule, assess_quality, drop_low_quality
from evenkeel.llm.queries import document_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import to_multiset

CLEAN_TEXT = generate_text(1, 120)

# Synthetic low-quality texts, keyed by the rule each one must fail.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(2, 19),
    "repeated_passages": f"{generate_text(3, 30)} " * 3,
    "word_length": " ".join(
        f"the {generate_text(seed, 8).replace(' ', '')}" for seed in range(30)
    ),
    "symbols": CLEAN_TEXT.replace(" ", " | "),
    "few_letters": " ".join(f"the {number}" for number in range(10**8, 10**8 + 40)),
    "shouting": CLEAN_TEXT.upper(),
    "few_stop_words": " ".join(word for word in CLEAN_TEXT.split() if len(word) > 3),
    "stutter": " ".join(
        f"{word} {word} {word}" for word in generate_text(4, 12).split()
    ),
    "repeated_lines": CLEAN_TEXT + "\nmenu" * 6,
    "bullet_lines": "\n".join(f"- {generate_text(seed, 12)}" for seed in range(5)),
    "cut_off_lines": "\n".join(f"{generate_text(seed, 12)}..." for seed in range(5)),
}


def reference_metrics(text):
    words = tokenize_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_metrics_match_reference(spark):
    passage = generate_text(5, 9)
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        CLEAN_TEXT,
        "a " * 8,
        "a " * 9,
        f"{passage} b c {passage}",
        "a\r\na\n \n \na\nA",
    ]
    actual = index_by_id(assess_quality(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert actual[doc_id].items() >= reference_metrics(text).items()


def test_each_rule_rejects_low_quality_text_and_accepts_clean_text(spark):
    actual = index_by_id(
        assess_quality(
            documents(
                spark,
                [
                    *LOW_QUALITY_TEXTS.values(),
                    CLEAN_TEXT,
                    generate_text(6, 20),
                    generate_text(7, 50_000),
                ],
            )
        )
    )
    assert [
        rule in actual[doc_id]["failed_rules"]
        for doc_id, rule in enumerate(LOW_QUALITY_TEXTS)
    ] == [True] * len(LOW_QUALITY_TEXTS)
    assert [actual[doc_id]["kept"] for doc_id in sorted(actual)] == [False] * len(
        LOW_QUALITY_TEXTS
    ) + [True] * 3


def test_ratio_threshold_is_inclusive(spark):
    passage = generate_text(8, 15)
    rules = [Rule("repeats", "n_repeat_words", per="n_words", high=0.3)]
    texts = [
        f"{passage} {' '.join(map(str, range(n)))} {passage}" for n in (70, 69)
    ] + [None]
    assert to_multiset(
        drop_low_quality(documents(spark, texts), rules), "doc_id"
    ) == to_multiset([(0,), (2,)])


def test_filter_preserves_columns_and_duplicates_without_python_udf_or_shuffle(spark):
    docs = with_conflicting_columns(
        spark.range(2).selectExpr("0L AS doc_id", f"'{CLEAN_TEXT}' AS text"),
        "kept",
        "_quality",
    )
    filtered = drop_low_quality(docs)
    assert (
        to_multiset(filtered) == to_multiset(docs)
        and drop_low_quality(docs.limit(0)).isEmpty()
    )
    assert to_multiset(assess_quality(docs), "kept", "_quality") == to_multiset(
        [(True, "mine")] * 2
    )
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_quality_predictions_agree_with_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    predictions = document_quality(spark, str(data_dir)).join(
        spark.read.parquet(str(data_dir / "labels.parquet")), "doc_id"
    )
    counts = to_multiset(predictions.filter("NOT base_failed"), "quality", "kept")
    assert (
        counts[1, False] <= 0.01 * counts[1, True]
        and counts[0, True] <= 0.05 * counts[0, False]
    )
