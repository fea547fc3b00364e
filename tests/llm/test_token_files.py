import heapq
import itertools
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from evenkeel.llm import tokenizing
from evenkeel.llm.huffman import (
    HuffmanCode,
    block_counts,
    block_sizes,
    compute_code_lengths,
)
from evenkeel.llm.queries import TOKENIZER, token_file_index
from evenkeel.llm.token_files import read_token_files, write_token_files
from evenkeel.llm.tokenizing import TextEncoder, WordEncoder, resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(resolve_vocabulary_path(TOKENIZER), 1)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@settings(deadline=None, max_examples=40, database=None)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6))
def test_length_limited_code_is_optimal(counts):
    candidates = itertools.product(range(1, 4), repeat=len(counts))
    min_cost = min(
        np.dot(counts, lengths)
        for lengths in candidates
        if sum(0.5**length for length in lengths) <= 1
    )
    lengths = compute_code_lengths(np.array(counts), 3)
    assert (
        np.dot(counts, lengths) == min_cost
        and lengths.max() <= 3
        and (0.5**lengths).sum() <= 1
    )


def test_large_length_limit_matches_standard_huffman_cost():
    counts = np.random.default_rng(0).integers(1, 500, 300)
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        cost += (merged := heapq.heappop(heap) + heapq.heappop(heap))
        heapq.heappush(heap, merged)
    assert counts @ compute_code_lengths(counts, 25) == cost


@pytest.mark.parametrize(
    "counts", [[0, 7], [2**power for power in range(40)], [1] * 70_000]
)
def test_blocks_decode_independently_from_checkpoints(counts):
    code = HuffmanCode(compute_code_lengths(np.array(counts), 25))
    sizes = np.array([1, 255, 256, 257, 1000])
    ids = np.random.default_rng(1).choice(np.flatnonzero(counts), sizes.sum())
    data, bounds, checkpoints = code.encode(ids, sizes)
    checkpoints = checkpoints + np.repeat(8 * bounds[:-1], block_counts(sizes))
    assert np.array_equal(
        code.decode(data.tobytes(), checkpoints, block_sizes(sizes)), ids
    )
    assert np.array_equal(
        code.decode(data.tobytes(), checkpoints[-1:], np.array([232])), ids[-232:]
    )


@settings(deadline=None, database=None)
@given(
    texts=st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(" \n'śΣ")),
        min_size=1,
        max_size=4,
    )
)
def test_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, bounds = encoder.encode([text.encode() for text in texts])
    assert [text_ids.tolist() for text_ids in np.split(ids, bounds[1:-1])] == list(
        map(ids_of, texts)
    )


def test_encoding_is_correct_after_cache_eviction(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 500)
    for seed in (1, 2, 1):
        assert encoder.encode([generate_text(seed, 50).encode()])[0].tolist() == ids_of(
            generate_text(seed, 50)
        )


def test_round_trip_preserves_all_rows_in_doc_id_order(
    spark, tmp_path, encoder, ids_of
):
    rows = [
        (-5 + 3 * i, text)
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(i, i * 9) for i in range(40))]
        )
    ]
    rows = [(None, "no id"), *rows, *[(2**62, "the same row")] * 30]
    output_dir = str(tmp_path / "with space")
    write_token_files(
        with_conflicting_columns(
            make_df(spark, "doc_id long, text string", rows[::-1]), "ids"
        ),
        output_dir,
        encoder,
    )
    stored = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    assert [(row.doc_id, row.ids) for row in stored] == [
        (doc_id, ids_of(text)) for doc_id, text in rows
    ]
    assert [row.start + row.n_tokens for row in stored] == list(
        itertools.accumulate(len(row.ids) for row in stored)
    )
    assert len(list((tmp_path / "with space").glob("*.tokens"))) > 1


def test_byte_bpe_tokenizer_empty_input_and_corrupt_shard(spark, tmp_path):
    path = resolve_vocabulary_path("byte_bpe_50k.json")
    text = "Keeps  its\nspacing "
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(path, 50256)
    docs = documents(spark, [text])
    text_encoder = TextEncoder(path, 50256)
    output_dir = tmp_path / "one"
    write_token_files(docs.limit(0), str(tmp_path / "none"), text_encoder)
    assert read_token_files(spark, str(tmp_path / "none")).isEmpty()
    write_token_files(docs, str(output_dir), text_encoder)
    assert (
        Tokenizer.from_file(path).decode(
            read_token_files(spark, str(output_dir)).first().ids
        )
        == text
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(output_dir), text_encoder)
    # Deliberately corrupt the last encoded byte.
    (shard,) = output_dir.glob("*.tokens")
    content = bytearray(shard.read_bytes())
    content[-21] ^= 1
    shard.write_bytes(content)
    with pytest.raises(Exception, match="is damaged"):
        read_token_files(spark, str(output_dir)).collect()


def test_token_file_index_has_expected_offsets_and_checksums(spark, data_root, ids_of):
    data_dir = data_root / "sf0.001"
    expected = []
    start = 0
    for doc_id, text in sorted(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    ):
        ids = np.array(ids_of(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_multiset(token_file_index(spark, str(data_dir))) == to_multiset(expected)
