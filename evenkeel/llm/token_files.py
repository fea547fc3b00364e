"""Read and write token ids as Huffman-coded shard files, in ascending order of document id.

All shards share one code, built from corpus-wide token frequencies. Shard file layout (little-endian)::

    header  magic, token count of all earlier shards (u64), table size (u32), code length per token id (zlib)
    frame*  document count (u32), block count (u32), body size (u64), body CRC-32 (u32), then the body:
            document ids (i64), token count per document (i64), bit offset of each block (i64),
            document id null flags (u8), encoded bitstream
    end     a frame with zero documents

A block holds up to 256 tokens of one document and can be decoded independently from its bit offset.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from evenkeel.functions.expressions import column
from evenkeel.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    chunk_by_size,
)
from evenkeel.llm.files import is_finished, list_files, new_file, new_folder, open_file
from evenkeel.llm.huffman import (
    HuffmanCode,
    block_counts,
    block_sizes,
    compute_code_lengths,
)
from evenkeel.llm.tasks import (
    Columns,
    map_partitions,
    make_text_udf,
    iter_text_chunks,
    utf8,
    with_struct_fields,
)
from evenkeel.llm.tokenizing import TextEncoder
from evenkeel.operators.running import MAX_SLICES, SLICE, Cuts
from evenkeel.session import new_scratch_path, scratch_scope

MAGIC = b"EKTOKEN1"
FRAME_TOKENS = 1 << 20

_HEADER = struct.Struct("<8sQI")
_FRAME = struct.Struct("<IIQI")
_SORT_COLUMNS = ("doc_id", "checksum", "row_no")
_SAMPLES_PER_SHARD = 100

# The encoder scans its entire cache for every chunk of text, so use larger chunks than the default.
_TEXT_BYTES_PER_BATCH = 10 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    *,
    max_code_bits: int = 20,
    shard_bytes: int = 64 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each text without truncation and write the token ids to a new folder accessible to all executors.

    Null or empty text yields only the end token. Every row is written: null ids sort first, and rows
    with duplicate ids are ordered deterministically by content. Empty input produces no files.
    Texts are tokenized once, and only the compressed bytes are shuffled.
    """
    spark = docs.sparkSession
    texts = docs.select(
        column(id_column).cast("long").alias("doc_id"), utf8(text_column).alias("text")
    )
    with new_folder(folder), scratch_scope(spark):
        tokens = _tokenize(texts, encoder)
        counts = _count_token_ids(tokens, encoder.dtype, encoder.n_ids)
        code = HuffmanCode(compute_code_lengths(counts, max_code_bits))
        n_docs = tokens.count()
        target_shards = max(
            spark.sparkContext.defaultParallelism,
            int(counts @ code.lengths) // (8 * shard_bytes) + 1,
        )
        n_shards = min(target_shards, n_docs, MAX_SLICES)
        boundaries = Cuts.from_sample(
            tokens,
            _SORT_COLUMNS,
            n_shards,
            _SAMPLES_PER_SHARD * n_shards / max(n_docs, 1),
        )
        sharded = boundaries.assign(tokens)
        tokens_per_shard = dict(sharded.groupBy(SLICE).sum("n_tokens").collect())
        starts = sizes_to_offsets(
            [
                tokens_per_shard.get(shard_id, 0)
                for shard_id in range(boundaries.count + 1)
            ]
        )

        compress_udf = make_text_udf(
            spark,
            partial(_compress, code, encoder.dtype),
            "bits binary, checkpoints array<long>",
        )
        compressed = with_struct_fields(sharded, compress_udf(col("ids"))).drop("ids")
        ordered = compressed.repartitionById(
            boundaries.count + 1, SLICE
        ).sortWithinPartitions(*_SORT_COLUMNS)
        map_partitions(
            ordered, partial(_write_shard, folder, code.lengths, starts), "shard int"
        ).collect()


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array, or a binary value of little-endian uint32s if ``packed`` is set.
    Fails if the folder is incomplete or a file is corrupt or truncated.
    """
    if not is_finished(folder):
        raise FileNotFoundError(f"{folder} holds no finished token files")
    ddl = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            for doc_ids, start, offsets, ids in _read_shard(path):
                values = (
                    to_binary_array(ids.astype("<u4", copy=False), offsets)
                    if packed
                    else to_list_array(ids, offsets)
                )
                yield doc_ids, start + offsets[:-1], np.diff(offsets), values

    return map_partitions(list_files(spark, folder, "*.tokens"), read_partition, ddl)


def _tokenize(texts: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Tokenize texts and stage the raw ids in scratch storage. Row numbers let duplicate rows span shards."""
    spark = texts.sparkSession
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def encode_chunk(chunk: list[bytes]) -> Columns:
        ids, offsets = broadcast_encoder.value.encode(chunk)
        return np.diff(offsets), to_binary_array(ids, offsets)

    tokenize_udf = make_text_udf(
        spark, encode_chunk, "n_tokens long, ids binary", _TEXT_BYTES_PER_BATCH
    )
    tokens = with_struct_fields(texts, tokenize_udf(col("text"))).drop("text")
    tokens = tokens.withColumns(
        {"checksum": xxhash64("ids"), "row_no": monotonically_increasing_id()}
    )
    path = new_scratch_path(spark, "ids")
    tokens.write.option("parquet.enable.dictionary", False).parquet(
        path, compression="zstd"
    )
    return spark.read.schema(tokens.schema).parquet(path)


def _count_token_ids(tokens: DataFrame, dtype: np.dtype, n_ids: int) -> np.ndarray:
    """Count occurrences of each token id. Each task's output and the result hold at most one count per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partial_counts = np.zeros(n_ids, np.int64)
        for batch in batches:
            for _, documents in iter_text_chunks(batch["ids"]):
                partial_counts += np.bincount(
                    np.frombuffer(b"".join(documents), dtype), minlength=n_ids
                )
        yield np.flatnonzero(partial_counts), partial_counts[partial_counts > 0]

    totals = (
        map_partitions(tokens.select("ids"), count_partition, "id long, n long")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(n_ids, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _compress(code: HuffmanCode, dtype: np.dtype, documents: list[bytes]) -> Columns:
    sizes = np.array([len(document) // dtype.itemsize for document in documents])
    data, offsets, checkpoints = code.encode(
        np.frombuffer(b"".join(documents), dtype), sizes
    )
    return to_binary_array(data, offsets), to_list_array(
        checkpoints, sizes_to_offsets(block_counts(sizes))
    )


def _write_shard(
    folder: str,
    lengths: np.ndarray,
    starts: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard_id = first_batch[SLICE][0].as_py()
    code_table = zlib.compress(lengths)
    with new_file(f"{folder}/shard-{shard_id:05d}.tokens") as sink:
        sink.write(_HEADER.pack(MAGIC, starts[shard_id], len(code_table)) + code_table)
        for batch in chain([first_batch], batches):
            for row_slice in chunk_by_size(batch["n_tokens"].to_numpy(), FRAME_TOKENS):
                sink.write(_pack_frame(batch[row_slice]))
        sink.write(_FRAME.pack(0, 0, 0, 0))
    yield ([shard_id],)


def _pack_frame(batch: pa.RecordBatch) -> bytes:
    sizes = batch["n_tokens"].to_numpy()
    offsets = sizes_to_offsets(pc.binary_length(batch["bits"]).to_numpy())[:-1]
    checkpoints = batch["checkpoints"].flatten().to_numpy() + np.repeat(
        8 * offsets, block_counts(sizes)
    )
    index = np.concatenate(
        [batch["doc_id"].fill_null(0).to_numpy(), sizes, checkpoints]
    ).astype("<i8")
    is_null = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
    body = b"".join([index.tobytes(), is_null.tobytes(), *batch["bits"].to_pylist()])
    return _FRAME.pack(len(batch), len(checkpoints), len(body), zlib.crc32(body)) + body


def _read_shard(path: str) -> Iterator[tuple[pa.Array, int, np.ndarray, np.ndarray]]:
    """Yield (document ids, global token offset, document offsets, token ids) for each frame."""
    with open_file(path) as source:

        def read_exact(size: int) -> bytes:
            if size > source.size() - source.tell():
                raise ValueError(f"{path} is cut off")
            return source.read(size)

        magic, start, table_size = _HEADER.unpack(read_exact(_HEADER.size))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        code = HuffmanCode(
            np.frombuffer(zlib.decompress(read_exact(table_size)), np.uint8)
        )
        while any(frame_header := _FRAME.unpack(read_exact(_FRAME.size))):
            n_docs, n_blocks, size, checksum = frame_header
            body = read_exact(size)
            if zlib.crc32(body) != checksum:
                raise ValueError(f"{path} is damaged before byte {source.tell()}")
            index = np.frombuffer(body, "<i8", 2 * n_docs + n_blocks)
            doc_ids, sizes, checkpoints = np.split(index, [n_docs, 2 * n_docs])
            is_null = np.frombuffer(body, bool, n_docs, index.nbytes)
            ids = code.decode(
                body[index.nbytes + n_docs :], checkpoints, block_sizes(sizes)
            )
            yield pa.array(doc_ids, mask=is_null), start, sizes_to_offsets(sizes), ids
            start += len(ids)
