"""Corpus pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages but
the last preserve the input columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.llm.decontamination import drop_contaminated
from evenkeel.llm.mixing import mix_sources
from evenkeel.llm.near_duplicates import drop_near_duplicates
from evenkeel.llm.quality import drop_low_quality
from evenkeel.llm.queries import MIXTURE, read_corpus_table, export_tokens
from evenkeel.llm.sketches import SimilarityConfig
from evenkeel.session import materialize, new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts count as too short."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the smallest id. Texts with no words are kept."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the dataset's benchmark. Texts with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, downsample or truncate documents so that each source reaches its target share.

    Upsampled copies keep their original id. Empty texts are dropped.
    """
    return mix_sources(
        docs, MIXTURE, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to token files in the shared scratch directory and return a manifest."""
    return export_tokens(docs, new_scratch_path(spark, "tokens"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
