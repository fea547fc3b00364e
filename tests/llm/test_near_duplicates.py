import itertools
import random

import numpy as np
import pytest

from evenkeel.llm.components import connected_components
from evenkeel.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from evenkeel.llm.sketches import SimilarityConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import to_multiset, make_df


def shingles(text, size):
    words = tokenize_words(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted([labels[src], labels[dst]])
        labels = (
            {node: low if label == high else label for node, label in labels.items()}
            if low < high
            else labels
        )
    return labels


def brute_force_clusters(texts, similarity):
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    pairs = itertools.combinations(
        [doc_id for doc_id, shingle_set in enumerate(shingle_sets) if shingle_set], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if len(shingle_sets[a] & shingle_sets[b])
        >= similarity.ratio * len(shingle_sets[a] | shingle_sets[b])
    ]
    labels = reference_components(range(len(shingle_sets)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in labels.items()
    ]


def make_edge_case_corpus():
    """Build a corpus with near-threshold variants, a transitive chain, boilerplate, duplicates and boundary cases."""
    base_text = generate_text(1, 150)
    chain_words = generate_text(2, 600).split()
    boilerplate = generate_text(3, 90)
    unique_words = [str(number) for number in range(22)]
    texts = [edited(base_text, seed, 1 + seed % 7) for seed in range(120)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        f"{boilerplate} {generate_text(100 + seed, 3 + seed)}" for seed in range(40)
    ]
    texts += [generate_text(4, 40)] * 25 + [
        generate_text(4, 40).upper().replace(" ", "\n\t")
    ]
    texts += [" ".join(unique_words[:size]) for size in (22, 19, 15)] + [
        "two words",
        "words two",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "block_shingles", "broadcast_limit"),
    [(SimilarityConfig(3, 0.85), 6000, "-1"), (SimilarityConfig(), 1 << 19, "10m")],
)
def test_near_duplicate_groups_match_brute_force(
    spark, setting, similarity, block_shingles, broadcast_limit
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    texts = make_edge_case_corpus()
    actual = find_near_duplicate_groups(
        documents(spark, texts), similarity, block_shingles=block_shingles
    )
    assert to_multiset(actual) == to_multiset(brute_force_clusters(texts, similarity))


def test_merge_groups_on_single_tile_matches_brute_force():
    texts = [text for text in make_edge_case_corpus() if tokenize_words(text)]
    similarity = SimilarityConfig(3, 0.85)
    actual = similarity.merge_groups(
        [text.encode() for text in texts], np.arange(len(texts)), len(texts)
    )
    assert actual.tolist() == [
        row[2] for row in brute_force_clusters(texts, similarity)
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    text_a = generate_text(5, 200)
    text_b = generate_text(6, 200)
    rows = [
        (7, text_a),
        (3, edited(text_a, 1, 1)),
        (None, text_a),
        (9, text_b),
        (9, text_b),
        (3, "alone"),
    ]
    rows += [(1, None)] * 2
    docs = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows), "doc", "_doc", "kept", "group"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated, "doc_id", "text") == to_multiset(
        [rows[1], (9, text_b), (3, "alone"), (1, None), (1, None)]
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("links_in_one_task", [0, 1000])
def test_connected_components_on_path_and_star_graphs(spark, links_in_one_task):
    shuffled_nodes = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *itertools.pairwise(range(40)),
        *itertools.pairwise(shuffled_nodes),
        *((999, leaf) for leaf in range(200, 300)),
    ]
    labels = reference_components(itertools.chain(*edges), edges)
    actual = connected_components(
        make_df(spark, "a long, b long", [*edges, (5, 5), (1, 0)]), links_in_one_task
    )
    assert to_multiset(actual) == to_multiset(
        [pair for pair in labels.items() if pair[0] != pair[1]]
    )


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(threshold=0.5, sketch_size=8)
