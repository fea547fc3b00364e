"""Synthetic text generators, edge-case inputs and a reference word tokenizer."""

import random
import re
import string

from pyspark.sql.functions import lit

from tests.support import make_df

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Two WORDS",
    "non breaking ÉCOLE İstanbul ΟΔΟΣ é ́a 漢字 🙂 nul\x00byte \x85  ",
    "it's <|endoftext|> a<|startoftext|>b 's 1234",
    "y" * 70_000,
    "again and " * 20_000,
]


def tokenize_words(text, pattern=r"[^\x20\x09-\x0D]+", lower=True):
    return re.findall(pattern, (text or "").translate(_LOWER) if lower else text or "")


def generate_text(seed, n_words):
    """Generate a line of random words with occasional stop words."""
    rng = random.Random(seed)

    def generate_word():
        return (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.2
            else "".join(rng.choices("aeioulmnrst", k=6))
        )

    return " ".join(generate_word() for _ in range(n_words))


def edited(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark, texts):
    return make_df(
        spark, "doc_id long, text string", list(enumerate(texts))
    ).repartition(3)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's own columns or require escaping."""
    return df.select(
        "*", *(lit("mine").alias(name) for name in (*names, "_fields", "odd.name`"))
    )


def index_by_id(df, key="doc_id"):
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
