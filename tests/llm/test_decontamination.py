import random

import pytest

from evenkeel.llm.decontamination import (
    PART_BYTES,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import to_multiset, make_df

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark(spark, items):
    return make_df(spark, "item_id long, text string", list(enumerate(items)))


def brute_force_contamination(text, items, ngram_size):
    words = tokenize_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in enumerate(
        tokenize_words(item, WORD_PATTERN) for item in items
    ):
        size = min(ngram_size, len(item_words))
        item_ngrams = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if size
        }
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in item_ngrams:
                hit_positions.update(range(i, i + size))
                matched_item_ids.add(item_id)
    return len(words), hit_positions, sorted(matched_item_ids)


@pytest.mark.parametrize("part_bytes", [PART_BYTES, 300])
def test_contamination_matches_brute_force(spark, part_bytes):
    rng = random.Random(0)
    passage = generate_text(1, 30).split()

    def generate_ab_text(n_words):
        return " ".join(rng.choices(["a", "b"], k=n_words))

    items = [" ".join(passage)] * 2 + [
        None,
        "?!",
        "ÉCOLE",
        "and again",
        *map(generate_ab_text, (7, 9, 10, 11, 40)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(generate_ab_text, (3, 10, 50, 700)),
        " ".join(passage[:9]),
        " ".join(passage[9:18]),
    ]
    texts += [
        f"{generate_text(2, offset)} {', '.join(passage[5:15]).upper()}"
        for offset in range(0, 140, 7)
    ]
    actual = index_by_id(
        find_contamination(
            documents(spark, texts), benchmark(spark, items), part_bytes=part_bytes
        )
    )
    for doc_id, text in enumerate(texts):
        row, (n_words, hit_positions, item_ids) = actual[
            doc_id
        ], brute_force_contamination(text, items, 10)
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert [
            i
            for span in row["spans"]
            for i in range(span["first_word"], span["end_word"])
        ] == sorted(hit_positions)
        for span in row["spans"]:
            span_words = tokenize_words(text, WORD_PATTERN)[
                span["first_word"] : span["end_word"]
            ]
            assert (
                tokenize_words(text[span["start"] : span["end"]], WORD_PATTERN)
                == span_words
            )


def test_drop_contaminated_preserves_columns_duplicates_and_nulls(spark):
    rows = [(1, "a leaked answer"), (2, "clean"), (2, "clean"), (None, None)]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows), "spans", "_found", "item_id"
    )
    decontaminated = drop_contaminated(docs, benchmark(spark, ["Leaked answer!"]))
    assert decontaminated.columns == docs.columns and to_multiset(
        decontaminated, "doc_id", "text"
    ) == to_multiset(rows[1:])
    assert to_multiset(drop_contaminated(docs, benchmark(spark, []))) == to_multiset(
        docs
    )
    assert find_contamination(docs.limit(0), benchmark(spark, ["x"])).isEmpty()
