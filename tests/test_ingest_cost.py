"""Tests for the cost of reducing a batch during ingestion. All requests are synthetic."""

import re

from pyspark.sql import DataFrameWriter

from evenkeel.feed import admission
from evenkeel.feed.ingest import ingest
from evenkeel.feed.shadows import read_shadow
from evenkeel.functions import variants
from tests.support import (
    PARENTS,
    to_multiset,
    batch,
    delete,
    make_parent_child_plan,
    make_requests,
    upsert,
)


def test_batch_sort_uses_numeric_leading_key(spark, store, monkeypatch, capsys):
    partition_by = DataFrameWriter.partitionBy
    plan = make_parent_child_plan(spark)

    def partition_by_spy(writer, *columns):
        writer._df.explain()
        return partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", partition_by_spy)
    requests = make_requests(
        spark,
        *(batch("a", upsert(PARENTS, id=1, name=name)) for name in ("old", "new"))
    )
    snapshot = ingest(store.begin("ingest"), plan, requests)
    assert set(re.findall(r"Sort \[(\w+)#", capsys.readouterr().out)) == {"_lead"}
    assert to_multiset(
        read_shadow(snapshot, plan, PARENTS), "id", "name"
    ) == to_multiset([(1, "new")])


def test_key_values_are_written_once(spark, store, monkeypatch):
    partition_by = DataFrameWriter.partitionBy
    plan = make_parent_child_plan(spark)
    written_keys = []

    def partition_by_spy(writer, *columns):
        written_keys.append(to_multiset(writer._df, "key"))
        return partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", partition_by_spy)
    requests = make_requests(
        spark, batch("a", upsert(PARENTS, id=1, name="n"), delete(PARENTS, None))
    )
    snapshot = ingest(store.begin("ingest"), plan, requests)
    assert to_multiset([([],), (None,)]) in written_keys
    assert to_multiset(
        read_shadow(snapshot, plan, PARENTS), "id", "name"
    ) == to_multiset([(1, "n")])


def test_commit_times_of_regular_batches_are_not_parsed(spark, store, monkeypatch):
    parse_typed = variants.parse_typed
    plan = make_parent_child_plan(spark)
    parsed_schemas = []

    def parse_typed_spy(text, schema):
        parsed_schemas.append(schema.simpleString())
        return parse_typed(text, schema)

    monkeypatch.setattr(variants, "parse_typed", parse_typed_spy)
    admission._regular.cache_clear()
    snapshot = ingest(
        store.begin("ingest"),
        plan,
        make_requests(spark, batch("a", upsert(PARENTS, id=1, name="n"))),
    )
    assert [re.findall("ts_hlc|updated", schema) for schema in parsed_schemas] == [[]]
    assert to_multiset(
        read_shadow(snapshot, plan, PARENTS), "id", "name"
    ) == to_multiset([(1, "n")])


def test_ingest_caps_split_size_and_restores_config(spark, store, setting, monkeypatch):
    conf_key = "spark.sql.files.maxPartitionBytes"
    partition_by = DataFrameWriter.partitionBy
    observed_values = []

    def partition_by_spy(writer, *columns):
        observed_values.append(spark.conf.get(conf_key))
        return partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", partition_by_spy)
    for session_value in ("1g", "8k"):
        setting(conf_key, session_value)
        ingest(
            store.begin("ingest"),
            make_parent_child_plan(spark),
            make_requests(spark, batch("a", delete(PARENTS, 1))),
        )
        assert spark.conf.get(conf_key) == session_value
    assert observed_values == [str(16 << 20), "8k"]
