import pytest

import corpus_pipeline
from evenkeel.llm import queries
from evenkeel.plain_sql import build_plain_sql
from evenkeel.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edited,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import to_multiset, connect_duckdb, make_df


@pytest.mark.parametrize(
    "job",
    [
        queries.archived_pages,
        queries.near_duplicate_documents,
        queries.benchmark_overlap,
    ],
)
def test_job_matches_reference_sql(spark, data_root, job):
    data_dir = data_root / "sf0.001"
    assert to_multiset(job(spark, str(data_dir))) == to_multiset(
        connect_duckdb(data_dir).sql(build_plain_sql(job.__name__)).fetchall()
    )


def run_stages(spark, docs, data_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(data_dir)))
        results.append(docs)
    return results


@pytest.fixture
def raw_documents(spark, tmp_path):
    benchmark_text = generate_text(50, 30)
    texts = [generate_text(seed, 200) for seed in range(6)]
    texts += [
        texts[0],
        edited(texts[1], 0, 1),
        f"{generate_text(7, 200)} {benchmark_text}",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (i, text, None, [None, "web"][i % 2], text and len(text) or 0)
        for i, text in enumerate(texts)
    ]
    make_df(spark, "item_id long, text string", [(1, benchmark_text)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    docs = make_df(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        [*rows, rows[2]],
    )
    return with_conflicting_columns(docs, "kept", "spans", "size", "ids")


def test_each_stage_transforms_rows_and_preserves_schema(
    spark, tmp_path, raw_documents
):
    filtered, deduplicated, decontaminated, mixed, stored = run_stages(
        spark, raw_documents, tmp_path
    )
    assert all(
        df.dtypes == raw_documents.dtypes
        for df in (filtered, deduplicated, decontaminated, mixed)
    )
    ids_by_stage = [
        sorted(row.doc_id for row in df.collect())
        for df in (filtered, deduplicated, decontaminated)
    ]
    assert ids_by_stage == [
        [0, 1, 2, 2, 3, 4, 5, 6, 7, 8],
        [0, 1, 2, 3, 4, 5, 8],
        [0, 1, 2, 3, 4, 5],
    ]
    assert (
        sum(len(tokenize_words(row.text)) for row in mixed.collect()) == 1.5 * 6 * 200
    )
    assert to_multiset(stored, "doc_id") == to_multiset(mixed, "doc_id")


def test_pipeline_returns_empty_when_all_documents_are_filtered_out(
    spark, tmp_path, raw_documents
):
    raw_documents.filter("doc_id > 8").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
