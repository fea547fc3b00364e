"""Predefined corpus jobs over a directory containing the ``documents``, ``pages`` and ``benchmark`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    nullif,
    sha2,
    size,
    sort_array,
    transform,
)

from evenkeel.functions.expressions import named_struct
from evenkeel.llm.decontamination import find_contamination
from evenkeel.llm.language import identify_language, train_identifier
from evenkeel.llm.language_model import score_texts, train_ngram_model
from evenkeel.llm.lattice import Vocabulary
from evenkeel.llm.mentions import CHECKED_KINDS
from evenkeel.llm.mixing import Mixture, plan_mix
from evenkeel.llm.near_duplicates import find_near_duplicate_groups
from evenkeel.llm.personal_data import find_personal_data
from evenkeel.llm.quality import assess_quality
from evenkeel.llm.sketches import SimilarityConfig
from evenkeel.llm.token_files import read_token_files, write_token_files
from evenkeel.llm.tokenizing import WordEncoder, resolve_vocabulary_path
from evenkeel.llm.warc import read_warc, write_warc
from evenkeel.session import new_scratch_path
from evenkeel.sources.dataset import Dataset
from evenkeel.sources.folders import HadoopDirectory

MIXTURE = Mixture(weights=(3, 1, 2), scale=1.5, max_epochs=2)
TOKENIZER, END_ID = "word_bpe_49k.json", 1
LANGUAGE_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Spark gives a scan task at least 4 MB, which takes seconds to process here. Small tables are repartitioned more finely.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 512 << 10


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a full table, repartitioning by its first column if it is too small for the scan to use all cores."""
    dataset = Dataset(spark, data_dir)
    n_cores = spark.sparkContext.defaultParallelism
    df = dataset.table(name)
    size_bytes = HadoopDirectory(spark, dataset.path(name)).size()
    n_partitions = min(n_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_partitions, df.columns[0])
        if n_partitions > 1 and size_bytes < n_cores * _MIN_SPLIT_BYTES
        else df
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to take from each document for a mixture 1.5 times the size of the corpus."""
    plan = plan_mix(read_corpus_table(spark, data_dir), MIXTURE)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and return an index of their contents."""
    return export_tokens(
        read_corpus_table(spark, data_dir), new_scratch_path(spark, "tokens")
    )


def export_tokens(docs: DataFrame, output_dir: str) -> DataFrame:
    """Write token files, then read back each document's start offset, token count and CRC-32 of its token ids."""
    write_token_files(
        docs, output_dir, WordEncoder(resolve_vocabulary_path(TOKENIZER), END_ID)
    )
    stored = read_token_files(docs.sparkSession, output_dir, packed=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read back the record metadata."""
    output_dir = new_scratch_path(spark, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), output_dir)
    return read_warc(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents and predict the language of every document."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(1, of=3)
    identifier = train_identifier(
        docs.filter(~held_out),
        Vocabulary.from_ranks(resolve_vocabulary_path(LANGUAGE_VOCABULARY_FILE)),
    )
    return identify_language(docs, identifier).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates using three-word shingles and a Jaccard similarity threshold of 0.85."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bigram model on 90% of the documents and score every document."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(0, of=10)
    model = train_ngram_model(docs.filter(~held_out))
    train_tokens = lit(model.totals.n_tokens).cast("long").alias("train_tokens")
    columns = (
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
    return score_texts(docs, model).select(*columns)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and summarise the matching items."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    n_items = size("item_ids").cast("long").alias("n_items")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and rule results. ``base_failed`` covers only ``too_short`` and ``repeated_passages``."""
    base_failed = arrays_overlap(
        "failed_rules", lit(["too_short", "repeated_passages"])
    ).alias("base_failed")
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return assess_quality(read_corpus_table(spark, data_dir)).select(
        "doc_id", *metric_columns, base_failed, "kept", failed_rules
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the format-validated spans, plus all spans as a string."""
    annotated_docs = find_personal_data(read_corpus_table(spark, data_dir)).documents

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    counts = (
        size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
        for kind in CHECKED_KINDS
    )
    digest = sha2(_format_spans(filter_spans(*CHECKED_KINDS)), 256).alias("base_sha256")
    return annotated_docs.select(
        "doc_id", *counts, digest, _format_spans(col("spans")).alias("spans")
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted by start and then by rule order."""

    def to_sortable_entry(span: Column) -> Column:
        rank = nullif(array_position(lit(list(CHECKED_KINDS)), span["kind"]), lit(0))
        text = concat_ws(":", span["kind"], span["start"], span["end"])
        return named_struct(
            start=span["start"],
            rank=coalesce(rank, lit(len(CHECKED_KINDS) + 1)),
            text=text,
        )

    return array_join(sort_array(transform(spans, to_sortable_entry))["text"], ",")
