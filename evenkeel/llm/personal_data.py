"""Personal data (PII) detection by bootstrapping from the context of known identifiers.

Fixed rules provide the seeds: email and IP addresses, card and phone numbers, and long quoted keys. The
words next to each identifier-like string form its context patterns, such as ``token _`` or ``_ is my``.
Two steps alternate on the bipartite graph of patterns and distinct identifiers until convergence:

- a pattern becomes trusted for a kind if enough of its identifiers are known to be of that kind;
- an identifier matched by trusted patterns becomes known, with their combined confidence.

Patterns that mostly occur next to ordinary words across the corpus are filtered out first, so that
generic patterns such as ``the _`` cannot cause cascading false positives.

The initial graph contains the seeds and the ASCII tokens with a digit or ``@``. Trusted patterns then extract
more slot fillers from all texts: any token, a sequence of capitalised words or a number with several digit groups.
Fillers that mostly occur elsewhere are treated as ordinary words; the rest become known and iteration continues.
Values under six characters, or made of several lowercase words, are only matched in full if provided as seeds.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    exp,
    explode,
    greatest,
    inline,
    lit,
    log1p,
    monotonically_increasing_id,
    sort_array,
    struct,
    substr,
    substring,
    translate,
    when,
    xxhash64,
)

from evenkeel.functions.expressions import named_struct
from evenkeel.llm.mentions import MENTIONS_TYPE, compute_context_keys, find_mentions
from evenkeel.llm.phrases import Phrases, slot_fillers
from evenkeel.llm.sieve import Sieve
from evenkeel.llm.tasks import (
    Columns,
    map_partitions,
    make_text_udf,
    row_key,
    iter_text_chunks,
    utf8,
    with_struct_fields,
)
from evenkeel.llm.words import ALPHANUMERIC, Words
from evenkeel.operators.frames import unique_column_name
from evenkeel.operators.lookup import Lookup
from evenkeel.session import materialize

_BITMAP_BITS_PER_PATTERN = 1024


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a pattern.

    A pattern needs ``min_support`` known identifiers of one kind. The sum of their confidences, divided by
    the pattern's identifier count plus one, must reach ``min_confidence``. At least ``min_selectivity`` of its
    corpus occurrences must be next to an identifier. The same fraction of a slot filler's occurrences must
    be in the slots of trusted patterns.
    """

    min_support: int = 3
    min_confidence: float = 0.5
    min_selectivity: float = 0.5


@dataclass(frozen=True)
class PersonalDataResult:
    """The ``documents`` with their spans, and the trusted ``patterns`` (wording, kind, support, confidence)."""

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> PersonalDataResult:
    """Add ``spans``, a sorted array of (start, end, kind, confidence). Offsets are code points; end is exclusive.

    ``seeds`` may provide additional known identifiers in any format as (value, kind). Identifiers found outside
    the fixed rules get kinds such as ``email_like`` and are tagged wherever they occur. Rule-based spans are
    always kept and may overlap. Null or empty texts have no spans, and duplicate rows get identical spans.
    Ties between equally likely kinds go to the name that sorts last.
    """
    texts = docs.select(
        row_key(id_column, text_column).alias("doc"), utf8(text_column).alias("text")
    )
    mentions = materialize(_extract_mentions(texts, find_mentions), "mentions")
    rule_matches = mentions.filter("kind IS NOT NULL").withColumn(
        "confidence", lit(1.0)
    )
    known = rule_matches.select("value", "kind")
    if seeds is not None:
        lowercased = translate(
            "value", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
        ).cast("binary")
        seeds = materialize(
            seeds.dropna(subset=["value", "kind"]).select(
                lowercased.alias("phrase"), "kind"
            ),
            "seeds",
        )
        known = known.union(seeds.select(xxhash64("phrase"), "kind"))
        mentions = mentions.unionByName(_find_phrase_mentions(texts, seeds))
    known = Lookup.of(
        known.groupBy("value").agg(
            F.max("kind").alias("kind"), lit(1.0).alias("confidence")
        )
    )
    while True:
        known, trusted = _bootstrap_identifiers(
            _build_candidate_edges(texts, mentions, settings), known, settings
        )
        if (
            candidate_phrases := _find_candidate_phrases(
                texts, trusted, known, settings
            )
        ).isEmpty():
            break
        phrase_mentions = _find_phrase_mentions(texts, candidate_phrases)
        if (
            new_identifiers := _infer_new_identifiers(
                phrase_mentions.select("value", inline("contexts")).distinct(),
                trusted,
                known,
            )
        ).rows.isEmpty():
            break
        known = Lookup.of(known.rows.union(new_identifiers.rows))
        mentions = mentions.unionByName(phrase_mentions)

    inferred = known.join_to(
        mentions.filter("kind IS NULL").select("doc", "start", "end", "value"),
        ["value"],
    )
    inferred = inferred.withColumn("kind", concat("kind", lit("_like")))
    spans = sort_array(collect_set(struct("start", "end", "kind", "confidence")))
    spans_by_doc = Lookup.of(
        rule_matches.drop("contexts")
        .unionByName(inferred)
        .groupBy("doc")
        .agg(spans.alias("spans"))
    )
    join_key = unique_column_name(docs, "doc")
    spans_column = unique_column_name(docs, "spans")
    keyed = docs.withColumn(join_key, row_key(id_column, text_column))
    joined = keyed.join(
        spans_by_doc.hinted.toDF(join_key, spans_column), join_key, "left"
    )
    documents = joined.withColumn("spans", coalesce(spans_column, array())).drop(
        join_key, spans_column
    )
    return PersonalDataResult(documents, trusted.rows.drop("key"))


def redacted(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[kind]``. Overlapping spans are merged and use the first span's kind."""

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = substring(text, acc["end"] + 1, span["start"] - acc["end"])
        segment = when(
            span["start"] >= acc["end"],
            concat(preceding_text, lit("["), span["kind"], lit("]")),
        )
        return named_struct(
            text=concat_ws("", acc["text"], segment),
            end=greatest(acc["end"], span["end"].cast("int")),
        )

    def append_remainder(acc: Column) -> Column:
        return concat(acc["text"], substr(text, acc["end"] + 1))

    return aggregate(
        spans, named_struct(text=lit(""), end=lit(0)), redact_span, append_remainder
    )


def _extract_mentions(
    texts: DataFrame, extractor: Callable[[list[bytes]], Columns]
) -> DataFrame:
    with_mentions = with_struct_fields(
        texts,
        make_text_udf(texts.sparkSession, extractor, f"mentions {MENTIONS_TYPE}")(
            col("text")
        ),
    )
    return with_mentions.select("doc", inline("mentions"))


def _find_phrase_mentions(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Find the mentions of each ``phrase`` that ``find_mentions`` does not already return."""
    phrase_hashes = Lookup.of(
        phrases.select(xxhash64("phrase").alias("value")).distinct()
    )
    return materialize(
        phrase_hashes.join_to(
            _extract_mentions(texts, Phrases.of(phrases).mentions), ["value"]
        ),
        "mentions",
    )


def _find_candidate_phrases(
    texts: DataFrame, trusted: Lookup, known: Lookup, settings: BootstrapConfig
) -> DataFrame:
    """Return each unknown ``phrase`` with a high enough fraction of its occurrences in trusted pattern slots."""

    def scan_texts(func: Callable[[list[bytes]], Columns], schema: str) -> DataFrame:
        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return (
                func(chunk)
                for batch in batches
                for _, chunk in iter_text_chunks(batch["text"])
            )

        return map_partitions(texts.select("text"), process_partition, schema)

    pattern_filter = Sieve.of(trusted.rows, col("key"), _BITMAP_BITS_PER_PATTERN)
    slots = scan_texts(
        partial(slot_fillers, pattern_filter), "phrase binary, keys array<long>"
    )
    slots = materialize(
        slots.withColumn("slot", monotonically_increasing_id()), "slots"
    )
    slots = trusted.join_to(
        slots.select("phrase", "slot", explode("keys").alias("key")), ["key"]
    )
    candidates = slots.groupBy("phrase").agg(count_distinct("slot").alias("n_slots"))
    candidates = candidates.withColumn("value", xxhash64("phrase")).join(
        known.hinted, "value", "left_anti"
    )
    if (candidates := materialize(candidates, "fillers")).isEmpty():
        return candidates
    corpus_counts = (
        scan_texts(Phrases.of(candidates).counts, "value long, n long")
        .groupBy("value")
        .agg(F.sum("n").alias("n"))
    )
    is_selective = col("n_slots") >= settings.min_selectivity * col("n")
    return materialize(
        candidates.join(corpus_counts, "value").filter(is_selective), "fillers"
    )


def _build_candidate_edges(
    texts: DataFrame, mentions: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Build the (pattern ``key``, identifier ``value``) edges for patterns that could become trusted."""
    edges = (
        mentions.select("value", inline("contexts"))
        .groupBy("key", "wording", "value")
        .count()
    )
    edges = materialize(edges, "edges")
    patterns = edges.groupBy("key").agg(
        count("*").alias("n_values"), F.sum("count").alias("n_mentions")
    )
    patterns = materialize(
        patterns.filter(col("n_values") >= settings.min_support), "patterns"
    )
    pattern_stats = patterns.join(_occurrences(texts, patterns), "key")
    selective_patterns = pattern_stats.filter(
        col("n_mentions") >= settings.min_selectivity * col("n_occurrences")
    )
    return materialize(
        Lookup.of(selective_patterns.select("key", "n_values")).join_to(
            edges.drop("count"), ["key"]
        ),
        "edges",
    )


def _occurrences(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count the corpus occurrences of each pattern's words. May include a few false-positive keys."""
    pattern_filter = Sieve.of(patterns, col("key"), _BITMAP_BITS_PER_PATTERN)

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for _, chunk in iter_text_chunks(batch["text"]):
                for keys in compute_context_keys(Words.of(chunk, ALPHANUMERIC)):
                    yield np.unique(
                        keys[pattern_filter.passes(keys)], return_counts=True
                    )

    partial_counts = map_partitions(
        texts.select("text"), count_keys, "key long, n long"
    )
    return partial_counts.groupBy("key").agg(F.sum("n").alias("n_occurrences"))


def _bootstrap_identifiers(
    edges: DataFrame, known: Lookup, settings: BootstrapConfig
) -> tuple[Lookup, Lookup]:
    """Iterate to convergence and return all known identifiers (value, kind, confidence) and the final trusted patterns.

    The loop terminates because every iteration but the last adds at least one of the graph's identifiers.
    """
    while True:
        trusted = _select_trusted_patterns(edges, known, settings)
        if (
            new_identifiers := _infer_new_identifiers(edges, trusted, known)
        ).rows.isEmpty():
            return known, trusted
        known = Lookup.of(known.rows.union(new_identifiers.rows))


def _infer_new_identifiers(edges: DataFrame, trusted: Lookup, known: Lookup) -> Lookup:
    """Return the unknown identifiers matched by trusted patterns, as (value, kind, confidence)."""
    error_probability = exp(F.sum(log1p(-col("confidence"))))
    candidates = trusted.join_to(edges.select("key", "value"), ["key"]).groupBy(
        "value", "kind"
    )
    candidates = candidates.agg(F.round(1 - error_probability, 9).alias("confidence"))
    best = candidates.groupBy("value").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    return Lookup.of(
        best.join(known.hinted, "value", "left_anti").select(
            "value", "best.kind", "best.confidence"
        )
    )


def _select_trusted_patterns(
    edges: DataFrame, known: Lookup, settings: BootstrapConfig
) -> Lookup:
    confidence = F.round(F.sum("confidence") / (F.max("n_values") + 1), 9)
    pattern_scores = known.join_to(edges, ["value"]).groupBy("key", "wording", "kind")
    pattern_scores = pattern_scores.agg(
        count("*").alias("support"), confidence.alias("confidence")
    )
    is_trusted = (col("support") >= settings.min_support) & (
        col("confidence") >= settings.min_confidence
    )
    return Lookup.of(pattern_scores.filter(is_trusted))
