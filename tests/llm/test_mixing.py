from collections import Counter

import pytest

from evenkeel.llm.mixing import Mixture, mix_sources, plan_mix
from tests.llm.corpus import generate_text, with_conflicting_columns, tokenize_words
from tests.support import to_multiset, make_df

DDL = "doc_id long, source string, text string"
MIXTURE = Mixture((3, 1, 2), scale=1.5, max_epochs=2)
SOURCES = {"hot": 150, "Zebra": 3, "é": 40, "": 25, "🙂": 30, "￮": 8, None: 20}
ROWS = [
    (
        1000 * source_index + doc_index,
        source,
        generate_text(doc_index, 5 + doc_index % 30).replace(" ", "\n ", 2),
    )
    for source_index, (source, count) in enumerate(SOURCES.items())
    for doc_index in range(count)
] + [
    (-1, "hot", None),
    (-2, "wordless", " "),
    (None, "hot", "no id"),
    (-3, "hot", "long " * 3000),
]


def reference_allocation(sizes, weights, budget, max_epochs):
    targets, unallocated = {}, set(sizes)
    while unallocated:
        words_per_weight = (budget - sum(targets.values())) / sum(
            weights[name] for name in unallocated
        )
        capped = {
            name
            for name in unallocated
            if weights[name] * words_per_weight > max_epochs * sizes[name]
        }
        targets |= {
            name: min(weights[name] * words_per_weight, max_epochs * sizes[name])
            for name in capped or unallocated
        }
        unallocated -= capped or set(unallocated)
    return targets


def test_plan_meets_target_word_count_per_source(spark, either_join):
    plan = plan_mix(make_df(spark, DDL, ROWS).repartition(5), MIXTURE).collect()
    sizes = Counter()
    n_sampled_words = Counter()
    n_truncated_docs = Counter()
    for _, source, text in ROWS:
        sizes[source] += len(tokenize_words(text))
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[rank % 3] for rank, name in enumerate(sorted_sources)}
    targets = reference_allocation(sizes, weights, 1.5 * sizes.total(), 2)
    assert to_multiset([row[:3] for row in plan]) == to_multiset(
        [(*row[:2], len(tokenize_words(row[2]))) for row in ROWS]
    )
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        n_sampled_words[row.source] += row.taken
        n_truncated_docs[row.source] += row.taken % max(row.size, 1) > 0
    assert (
        all(abs(n_sampled_words[name] - targets[name]) <= 0.5 for name in sizes)
        and max(n_truncated_docs.values()) == 1
    )


def test_mix_matches_plan_regardless_of_partitioning(spark):
    docs = make_df(spark, DDL, ROWS).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs = with_conflicting_columns(docs, "taken", "place", "row", "_epoch", "size")
    mixed = mix_sources(docs.repartition(2), MIXTURE, "epoch", "n_chars")
    texts_by_id = {doc_id: text for doc_id, _, text in ROWS}
    word_counts = Counter()
    for row in mixed.collect():
        assert texts_by_id[row.doc_id].startswith(row.text) and row.n_chars == len(
            row.text
        )
        assert row.epoch in (0, 1) and row.taken == row.place == row["_epoch"] == "mine"
        word_counts[row.doc_id] += len(tokenize_words(row.text))
    assert mixed.dtypes[:-1] == docs.dtypes
    assert word_counts == {
        row.doc_id: row.taken
        for row in plan_mix(docs.repartition(7), MIXTURE).collect()
        if row.taken
    }


def test_handles_named_weights_duplicate_rows_and_empty_input(spark):
    docs = make_df(
        spark,
        DDL,
        [(1, "a", "w " * 10)] * 4 + [(2, None, "w " * 20), (3, "unnamed", "w " * 40)],
    )
    mixture = Mixture({"a": 1, None: 1}, scale=1.0, max_epochs=3)
    assert to_multiset(plan_mix(docs, mixture), "doc_id", "taken") == to_multiset(
        [(1, 12)] * 4 + [(2, 50), (3, 0)]
    )
    assert mix_sources(docs.limit(0), MIXTURE).isEmpty()
    with pytest.raises(ValueError):
        Mixture((1, -1))
