"""Text scoring with an n-gram model whose counts are stored in log-frequency Bloom filters.

Texts are split on ASCII whitespace, with A-Z lower-cased, and terminated by an end token that also serves
as the context of the first word. N-grams are keyed by 64-bit hash, and the model is sharded by hash range.
Each shard holds exact unigram counts and a filter with the quantised counts of its higher-order n-grams.
No n-grams are pruned; the number of shards grows with the training data.

    P(w)     = (c(w) + 0.1) / (N + 0.1 (V + 1))
    P(w | h) = (c(h w) + m P(w | h without its first token)) / (c(h) + m),  m = 4 max(c(h), 1) ^ 0.75

The backoff weight ``m`` grows like the number of distinct words that follow a context (Heaps' law).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from evenkeel.functions.expressions import column
from evenkeel.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    sizes_to_offsets,
    distinct,
    from_binary_array,
    get_element_positions,
    find_run_starts,
    mix64,
)
from evenkeel.llm.bloom import LEVEL_COUNTS, build_filter, read_levels
from evenkeel.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    make_batch_builder,
    map_groups,
    map_partitions,
    make_text_udf,
    iter_text_chunks,
    utf8,
    with_struct_fields,
)
from evenkeel.llm.words import Words
from evenkeel.session import new_scratch_path

TEXT_BYTES_PER_SHARD = 16 << 20
MAX_BROADCAST_BYTES = 256 << 20

WORD_PSEUDO_COUNT = 0.1
BACKOFF_SCALE, BACKOFF_POWER = 4.0, 0.75

_END_TOKEN = np.uint64(1)
_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"

# Each shard is one row of a few megabytes, so Parquet must check sizes after every row and read few rows at a time.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class ModelStats:
    """Metadata needed for scoring: total and distinct training tokens, n-gram order and number of shards."""

    n_tokens: int
    n_distinct: int
    order: int
    n_shards: int


@dataclass(frozen=True)
class NgramModel:
    """A table of model shards, with its statistics and measured size in bytes."""

    shards: DataFrame
    totals: ModelStats
    size: int

    @classmethod
    def from_table(cls, shards: DataFrame) -> "NgramModel":
        """Load a model from a table written by ``train_ngram_model``."""
        aggregates = (
            F.sum("n_tokens"),
            F.sum("n_distinct"),
            F.max("order"),
            F.max("n_shards"),
            F.sum("size"),
        )
        n_tokens, n_distinct, order, n_shards, size = shards.agg(
            *map(zeroifnull, aggregates)
        ).first()
        totals = ModelStats(n_tokens, n_distinct, max(order, 1), max(n_shards, 1))
        return cls(shards.select("shard", "filter", "words", "counts"), totals, size)


def train_ngram_model(
    docs: DataFrame, order: int = 2, path: str | None = None, text_column: str = "text"
) -> NgramModel:
    """Count the n-grams of all texts and write the model to ``path`` (a scratch path by default).

    A null or empty text contributes only the end token, and duplicate rows are counted each time they
    occur. Counts are pre-aggregated per chunk before the shuffle, so frequent n-grams do not cause skew.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    texts = docs.select(utf8(text_column).alias("text"))
    min_shards = (
        _estimate_text_bytes(texts) * max(order - 1, 1) // TEXT_BYTES_PER_SHARD + 1
    )
    n_shards = max(min_shards, spark.sparkContext.defaultParallelism)
    counts = map_partitions(
        texts,
        partial(_count_ngrams, order, n_shards),
        "shard long, keys binary, counts binary",
    )
    schema = "shard long, filter binary, words binary, counts binary, n_tokens long, n_distinct long, size long"
    metadata_columns = {"order": lit(order), "n_shards": lit(n_shards)}
    shards = map_groups(counts, "shard", _build_shard, schema).withColumns(
        metadata_columns
    )
    path = path or new_scratch_path(spark, "model")
    shards.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(path)
    return NgramModel.from_table(spark.read.schema(shards.schema).parquet(path))


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's id, ``n_tokens``, ``n_known`` and the log10 probabilities ``base_score`` and ``score``.

    ``base_score`` uses unigrams only and ``score`` uses the full model. A null or empty text is scored as
    just the end token; null and duplicate ids are passed through. An empty model scores every text 0.
    Models of up to ``max_broadcast_bytes`` are broadcast to avoid a shuffle. For larger models, the
    lookup keys are shuffled to the shards instead, with identical results.
    """
    texts = docs.select(column(id_column).alias("id"), utf8(text_column).alias("text"))
    scored = (
        _score_by_broadcast(texts, model)
        if model.size <= max_broadcast_bytes
        else _score_by_shuffle(texts, model)
    )
    return scored.withColumnRenamed("id", id_column)


def _estimate_text_bytes(texts: DataFrame) -> int:
    return texts.agg(zeroifnull(F.sum(F.length("text") + 8))).first()[0]


def _hash_ngrams(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram keys, indexed by length and last token position, and the token count of each text.

    Unigram keys are odd and all other keys are even. An n-gram that would start before its text has key 0.
    """
    words = Words.of(texts)
    tokens = np.insert(words.hashes() | 1, words.bounds[1:], _END_TOKEN)
    sizes = words.sizes + 1
    keys = [tokens]
    positions = get_element_positions(sizes)[1]
    for length in range(2, order + 1):
        keys.append(
            (mix64(np.roll(keys[-1], 1) * GOLDEN_GAMMA + tokens) << 1)
            * (positions >= length - 2)
        )
    return np.stack(keys), sizes


def _split_by_shard(
    sorted_keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of the shards that the keys map to, and their boundaries in ``sorted_keys``."""
    shard_ids = ((sorted_keys >> 32) * n_shards >> 32).view(np.int64)
    run_starts = find_run_starts(shard_ids)
    return shard_ids[run_starts], np.append(run_starts, len(shard_ids))


def _count_ngrams(
    order: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"]):
            ngrams = _hash_ngrams(texts, order)[0]
            keys, counts = np.unique(ngrams[ngrams != 0], return_counts=True)
            shard_ids, bounds = _split_by_shard(keys, n_shards)
            yield shard_ids, to_binary_array(keys, bounds), to_binary_array(
                counts.astype(np.uint32), bounds
            )


def _build_shard(parts: pa.Table) -> Columns:
    keys = from_binary_array(parts["keys"], np.uint64)
    sort_order = np.argsort(keys)
    run_starts = find_run_starts(keys[sort_order])
    counts = np.add.reduceat(
        from_binary_array(parts["counts"], np.uint32)[sort_order],
        run_starts,
        dtype=np.int64,
    )
    keys = keys[sort_order[run_starts]]
    is_word = keys & 1 == 1
    blobs = (
        build_filter(keys[~is_word], counts[~is_word]),
        keys[is_word].tobytes(),
        counts[is_word].tobytes(),
    )
    row = (
        parts["shard"][0].as_py(),
        *blobs,
        counts[is_word].sum(),
        is_word.sum(),
        sum(map(len, blobs)),
    )
    return [[value] for value in row]


def _probe(shard: dict | None, keys: np.ndarray) -> np.ndarray:
    """Look up the exact count of each unigram and the quantisation level of each higher-order n-gram."""
    values = np.zeros(len(keys), np.int64)
    is_word = keys & 1 == 1
    if shard:
        values[~is_word] = read_levels(shard["filter"], keys[~is_word])
    if shard and shard["words"]:
        words = np.frombuffer(shard["words"], np.uint64)
        counts = np.frombuffer(shard["counts"], np.int64)
        indices = np.searchsorted(words, keys[is_word]) % len(words)
        values[is_word] = counts[indices] * (words[indices] == keys[is_word])
    return values


def _compute_scores(
    totals: ModelStats, ask: Callable[[np.ndarray], np.ndarray], texts: list[bytes]
) -> Columns:
    """Score texts, calling ``ask`` to look up their distinct n-gram keys (sorted ascending) in the shards."""
    ngrams, sizes = _hash_ngrams(texts, totals.order)
    keys, inverse = np.unique(ngrams, return_inverse=True)
    counts, *levels = ask(keys)[inverse.reshape(ngrams.shape)]
    base = (counts + WORD_PSEUDO_COUNT) / (
        totals.n_tokens + WORD_PSEUDO_COUNT * (totals.n_distinct + 1)
    )
    smoothed, ngram_counts = base, counts
    for level, key in zip(levels, ngrams[1:]):
        context_counts = np.roll(ngram_counts, 1) * (key != 0)
        # An n-gram cannot be more frequent than its prefix or suffix. This cap also corrects many Bloom filter errors.
        ngram_counts = np.minimum(
            LEVEL_COUNTS[level], np.minimum(context_counts, ngram_counts)
        )
        backoff = BACKOFF_SCALE * np.maximum(context_counts, 1) ** BACKOFF_POWER
        smoothed = (ngram_counts + backoff * smoothed) / (context_counts + backoff)
    starts = sizes_to_offsets(sizes)[:-1]
    return sizes, *(
        np.add.reduceat(values, starts)
        for values in (np.sign(counts), np.log10(base), np.log10(smoothed))
    )


def _score_by_broadcast(texts: DataFrame, model: NgramModel) -> DataFrame:
    spark, totals = texts.sparkSession, model.totals
    broadcasts = {
        row.shard: spark.sparkContext.broadcast(row.asDict())
        for row in model.shards.toLocalIterator(True)
    }

    def look_up(keys: np.ndarray) -> np.ndarray:
        shard_ids, bounds = _split_by_shard(keys, totals.n_shards)
        shards = (
            broadcasts[shard_id].value if shard_id in broadcasts else None
            for shard_id in shard_ids
        )
        return np.concatenate(list(map(_probe, shards, np.split(keys, bounds[1:-1]))))

    return with_struct_fields(
        texts,
        make_text_udf(spark, partial(_compute_scores, totals, look_up), _SCORES_SCHEMA)(
            col("text")
        ),
    ).drop("text")


def _score_by_shuffle(texts: DataFrame, model: NgramModel) -> DataFrame:
    """Hash texts into buckets, shuffle each bucket's distinct keys to their shards, and score from the responses.

    A bucket's sorted keys depend only on the texts it contains, so the responses can omit the keys.
    If the input is larger than the training data, the shards are replicated to keep their tasks small.
    """
    spark = texts.sparkSession
    totals = model.totals
    n_bytes = _estimate_text_bytes(texts)
    n_replicas = n_bytes // (totals.n_shards * TEXT_BYTES_PER_SHARD) + 1
    bucketed = texts.withColumn(
        "portion", pmod(xxhash64("id", "text"), lit(n_bytes // CHUNK_BYTES + 1))
    )
    response_ddl = "portion long, shard long, answers binary"
    score_ddl = f"id {texts.dtypes[0][1]}, {_SCORES_SCHEMA}"
    to_response_batch = make_batch_builder(spark, response_ddl)
    to_score_batch = make_batch_builder(spark, score_ddl)

    def build_requests(bucket: pa.Table) -> Columns:
        keys = distinct(
            _hash_ngrams(bucket["text"].to_pylist(), totals.order)[0].ravel()
        )
        shard_ids, bounds = _split_by_shard(keys, totals.n_shards)
        return (
            np.full(len(shard_ids), bucket["portion"][0].as_py()),
            shard_ids,
            to_binary_array(keys, bounds),
        )

    def probe_shard(requests: pa.Table, shard_table: pa.Table) -> pa.Table:
        shard = next(iter(shard_table.to_pylist()), None)
        values = [
            _probe(shard, np.frombuffer(keys, np.uint64)).tobytes()
            for keys in requests["keys"].to_pylist()
        ]
        return pa.table(
            to_response_batch(
                [requests["portion"].to_numpy(), requests["shard"].to_numpy(), values]
            )
        )

    def score_bucket(bucket: pa.Table, responses: pa.Table) -> pa.Table:
        values = from_binary_array(responses.sort_by("shard")["answers"], np.int64)
        scores = _compute_scores(totals, lambda _: values, bucket["text"].to_pylist())
        return pa.table(to_score_batch([bucket["id"].combine_chunks(), *scores]))

    all_requests = map_groups(
        bucketed, "portion", build_requests, "portion long, shard long, keys binary"
    )
    all_requests = all_requests.withColumn(
        "copy", (col("portion") % n_replicas).cast("int")
    ).groupBy("shard", "copy")
    replicas = model.shards.withColumn(
        "copy", explode(sequence(lit(0), lit(n_replicas - 1)))
    )
    all_responses = all_requests.cogroup(
        replicas.groupBy("shard", "copy")
    ).applyInArrow(probe_shard, response_ddl)
    grouped_texts = bucketed.toDF(*bucketed.columns).groupBy("portion")
    return grouped_texts.cogroup(all_responses.groupBy("portion")).applyInArrow(
        score_bucket, score_ddl
    )
