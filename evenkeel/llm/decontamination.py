"""Detect benchmark contamination in documents by word n-gram matching.

Texts are tokenized into words: A-Z is lowercased, and ASCII punctuation and whitespace are delimiters.
Every word n-gram of a benchmark item is a search pattern; an item shorter than n words is a single pattern.
The search index is broadcast, so documents are scanned without a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    col,
    concat,
    greatest,
    lit,
    size,
    sort_array,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from evenkeel.functions.expressions import column, named_struct
from evenkeel.llm.arrays import to_list_array, sizes_to_offsets, distinct, ranges
from evenkeel.llm.tasks import Columns, make_text_udf, utf8, with_struct_fields
from evenkeel.llm.words import ALPHANUMERIC, Words
from evenkeel.llm.wu_manber import WuManber
from evenkeel.operators.frames import unique_column_name
from evenkeel.operators.running import add_running_sums
from evenkeel.session import materialize

# The index is about 15 times the size of its items. Benchmarks above this size are searched one part at a time.
PART_BYTES = 8 << 20

_SPAN_FIELDS = ("first_word", "end_word", "start", "end")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    text_column: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``spans``, ``item_ids``, ``n_hit`` and ``contaminated``, given a benchmark of (item_id, text).

    A word is a hit if it falls within any pattern match. ``spans`` holds the runs of hits as end-exclusive
    word and code point offsets; ``item_ids`` holds the sorted, distinct ids of the matched items.
    Null or empty documents and items have no words, and an empty benchmark matches nothing.
    Rows are searched independently, so duplicate rows get identical results.
    """
    matches_df, match_column = _search_documents(
        docs, benchmark, ngram_size, text_column, part_bytes
    )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    summary = {
        "item_ids": sort_array(array_distinct("item_ids")),
        "n_hit": n_hit,
        "contaminated": n_hit > 0,
    }
    return (
        with_struct_fields(matches_df, col(match_column))
        .drop(match_column)
        .withColumns(summary)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    text_column: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return the rows in which ``find_contamination`` finds no matches, with their columns unchanged."""
    matches_df, match_column = _search_documents(
        docs, benchmark, ngram_size, text_column, part_bytes
    )
    return matches_df.filter(size(col(match_column)["spans"]) == 0).drop(match_column)


class _BenchmarkIndex:
    """An index of benchmark items, with one matcher per pattern length so short items don't limit shift distances."""

    def __init__(self, items: pa.Table, ngram_size: int):
        self._ids = items["item_id"].combine_chunks()
        words = Words.of(items["text"].to_pylist(), ALPHANUMERIC)
        lengths = np.minimum(words.sizes, ngram_size)
        self._searches = []
        for length in distinct(lengths[lengths > 0]).tolist():
            mask = lengths == length
            starts = ranges(words.bounds[:-1][mask], words.sizes[mask] - length + 1)
            columns = [words.strings(starts + offset) for offset in range(length)]
            ngrams = pc.binary_join_element_wise(
                *columns, pa.scalar(b" ", pa.large_binary())
            )
            pattern_ids = ngrams.dictionary_encode().indices.to_numpy()
            matcher = WuManber(
                words, starts[np.unique(pattern_ids, return_index=True)[1]], length
            )
            self._searches.append(
                (
                    matcher,
                    *_group_distinct_values(
                        pattern_ids, words.texts_of(starts), pattern_ids.max() + 1
                    ),
                )
            )

    def search(self, texts: list[bytes]) -> Columns:
        words = Words.of(texts, ALPHANUMERIC)
        is_hit = np.zeros(len(words), bool)
        hit_texts = [np.zeros(0, int)]
        hit_items = [np.zeros(0, int)]
        for matcher, postings, posting_offsets in self._searches:
            for starts, pattern_ids in matcher.occurrences(words):
                for offset in range(matcher.length):
                    is_hit[starts + offset] = True
                pattern_ids, text_offsets = _group_distinct_values(
                    words.texts_of(starts), pattern_ids, len(texts)
                )
                sizes = posting_offsets[pattern_ids + 1] - posting_offsets[pattern_ids]
                hit_texts.append(
                    np.repeat(
                        np.arange(len(texts)),
                        np.diff(sizes_to_offsets(sizes)[text_offsets]),
                    )
                )
                hit_items.append(postings[ranges(posting_offsets[pattern_ids], sizes)])
        items, item_offsets = _group_distinct_values(
            np.concatenate(hit_texts), np.concatenate(hit_items), len(texts)
        )
        return (
            words.sizes,
            _spans(words, np.flatnonzero(is_hit)),
            to_list_array(self._ids.take(items), item_offsets),
        )


def _group_distinct_values(
    keys: np.ndarray, values: np.ndarray, n_keys: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values grouped by key, and the group offsets for each key in ``range(n_keys)``."""
    pairs = distinct(keys.astype(np.int64) << 32 | values)
    return pairs & 0xFFFFFFFF, np.searchsorted(pairs >> 32, np.arange(n_keys + 1))


def _spans(words: Words, hits: np.ndarray) -> pa.Array:
    text_indices = words.texts_of(hits)
    shifted_hits = hits + text_indices
    is_first = np.diff(shifted_hits, prepend=-2) > 1
    is_last = np.diff(shifted_hits, append=np.iinfo(np.int64).max) > 1
    first_words = hits[is_first]
    last_words = hits[is_last]
    text_indices = text_indices[is_first]
    starts, ends = words.code_points(
        text_indices, np.stack([words.starts[first_words], words.ends[last_words]])
    )
    offsets = words.bounds[text_indices]
    spans = pa.StructArray.from_arrays(
        [first_words - offsets, last_words + 1 - offsets, starts, ends], _SPAN_FIELDS
    )
    return to_list_array(spans, np.searchsorted(first_words, words.bounds))


def _search_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int,
    text_column: str,
    part_bytes: int,
) -> tuple[DataFrame, str]:
    """Return the documents with an added struct column of match results, and that column's name."""
    if ngram_size < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    match_column = unique_column_name(docs, "found")
    temp_column = unique_column_name(docs, "more")
    items = benchmark.select(
        column("item_id").alias("item_id"), utf8("text").alias("text")
    )
    span_ddl = ", ".join(f"`{field}`: long" for field in _SPAN_FIELDS)
    result_ddl = f"n_words long, spans array<struct<{span_ddl}>>, item_ids array<{items.dtypes[0][1]}>"

    def search_part(part: DataFrame) -> Column:
        broadcast_index = spark.sparkContext.broadcast(
            _BenchmarkIndex(part.toArrow(), ngram_size)
        )
        return make_text_udf(
            spark, lambda texts: broadcast_index.value.search(texts), result_ddl
        )(utf8(text_column))

    parts = _split_benchmark(items, part_bytes)
    matches_df = docs.withColumn(match_column, search_part(next(parts)))
    for part in parts:
        # Materialize between parts so that a task holds only one part's index in memory.
        matches_df = materialize(matches_df, "searched").withColumn(
            temp_column, search_part(part)
        )
        matches_df = matches_df.withColumn(
            match_column, _merge_matches(col(match_column), col(temp_column))
        ).drop(temp_column)
    return matches_df, match_column


def _split_benchmark(items: DataFrame, part_bytes: int) -> Iterator[DataFrame]:
    """Split the items into one or more parts, each exceeding ``part_bytes`` by at most one item."""
    item_bytes = (
        F.length("text") + zeroifnull(F.length(col("item_id").cast("string"))) + 1
    )
    total_bytes = items.agg(zeroifnull(F.sum(item_bytes))).first()[0]
    if total_bytes <= part_bytes:
        yield items
        return
    hashed_df = items.withColumn("place", xxhash64("item_id", "text"))
    cumulative_df = materialize(
        add_running_sums(hashed_df, [], ["place"], {"through": item_bytes}), "items"
    )
    for start in range(0, total_bytes, part_bytes):
        yield cumulative_df.filter(
            (col("through") - item_bytes).between(start, start + part_bytes - 1)
        )


def _merge_matches(left: Column, right: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        ends = {name: greatest(last[name], span[name]) for name in ("end_word", "end")}
        merged_span = named_struct(
            **{name: ends.get(name, last[name]) for name in _SPAN_FIELDS}
        )
        updated_spans = array_append(F.slice(acc, 1, size(acc) - 1), merged_span)
        return when(span["first_word"] <= last["end_word"], updated_spans).otherwise(
            array_append(acc, span)
        )

    spans = aggregate(
        sort_array(concat(left["spans"], right["spans"])),
        F.slice(left["spans"], 1, 0),
        merge_span,
    )
    return named_struct(
        n_words=left["n_words"],
        spans=spans,
        item_ids=concat(left["item_ids"], right["item_ids"]),
    )
