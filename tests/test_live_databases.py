"""Tests for JDBC reads and writes, using in-memory Derby databases embedded in the test JVM."""

import uuid

import pytest

from evenkeel.feed.admission import validate_events
from evenkeel.feed.shadows import materialize_latest_changes, build_shadows_from_changes
from evenkeel.reconcile.live import reconcile_databases
from evenkeel.reconcile.verdicts import evaluate_mappings
from evenkeel.session import JOB_FAILURES
from evenkeel.sources.database import Database, qualify_table_name
from evenkeel.verify.shards import read_sharded
from tests.support import (
    CHILDREN,
    PARENTS,
    to_multiset,
    batch,
    make_parent_child_plan,
    make_requests,
    upsert,
)

SETUP_STATEMENTS = (
    """CREATE TABLE "public"."parents" ("id" BIGINT PRIMARY KEY, "name" VARCHAR(20) NOT NULL UNIQUE,
       "size" BIGINT GENERATED ALWAYS AS (LENGTH("name")))""",
    """CREATE TABLE "public"."children" ("id" BIGINT PRIMARY KEY CHECK ("id" > 0),
       "parent_id" BIGINT REFERENCES "public"."parents", "born_at" TIMESTAMP)""",
    """INSERT INTO "public"."parents" ("id", "name") VALUES (1, 'old'), (50, 'gone')""",
    """INSERT INTO "public"."children" VALUES (1, 50, NULL)""",
)


@pytest.fixture
def server(spark, tmp_path):
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    databases = Database(
        f"jdbc:derby:memory:{uuid.uuid4().hex}-{{db_name}};create=true"
    )
    for db_name in ("db_a", "db_b"):
        with databases.named(db_name).transaction(spark) as execute:
            for statement in SETUP_STATEMENTS:
                execute(statement)
    return databases


def test_each_mapping_is_written_atomically(spark, server, monkeypatch):
    original_append = Database.append
    # Stage every row twice to simulate a task retry.
    monkeypatch.setattr(
        Database,
        "append",
        lambda self, df, table: original_append(self, df.union(df), table),
    )
    plan = make_parent_child_plan(spark)
    parents = upsert(PARENTS, id=1, name="newer", size=99), upsert(
        PARENTS, id=2, name="it's"
    )
    requests = make_requests(
        spark,
        *(batch("a", upsert(CHILDREN, id=2, parent_id=2)), batch("a", *parents)),
        *(batch("b", upsert(CHILDREN, id=-2, parent_id=2)), batch("b", *parents)),
    )
    shadows = build_shadows_from_changes(
        materialize_latest_changes(validate_events(requests, plan)), plan
    )
    mapping_results = evaluate_mappings(shadows, plan)
    report = reconcile_databases(shadows, mapping_results, plan, server)
    assert set(to_multiset(report, "mapping_id", "status")) == {
        ("a", "applied"),
        ("b", "rolled_back"),
        ("n", "definition"),
    }

    def read_rows(db_name, table_label):
        return to_multiset(
            server.named(db_name).read(spark, qualify_table_name(table_label))
        )

    assert read_rows("db_a", PARENTS) == to_multiset([(1, "newer", 5), (2, "it's", 4)])
    assert read_rows("db_a", CHILDREN) == to_multiset([(2, 2, None)])
    assert read_rows("db_b", PARENTS) == to_multiset([(1, "old", 3), (50, "gone", 4)])
    assert (
        server.named("db_b")
        .read(spark, "SYS.SYSTABLES")
        .filter("TABLETYPE = 'T'")
        .count()
        == 2
    )


def test_sharded_read_returns_every_row_once(spark, server):
    df, _ = read_sharded(spark, server, ["db_a", "db_b"], PARENTS, "id", ["size"], 4)
    assert df.rdd.getNumPartitions() == 8
    assert to_multiset(df) == to_multiset(
        [(1, 3, "db_a"), (50, 4, "db_a"), (1, 3, "db_b"), (50, 4, "db_b")]
    )
    with server.named("db_b").transaction(spark) as execute:
        execute(f"DROP TABLE {qualify_table_name(CHILDREN)}")
        execute(f"DROP TABLE {qualify_table_name(PARENTS)}")
    with pytest.raises(JOB_FAILURES):
        df.count()


def test_database_repr_hides_credentials():
    # The password is a dummy value.
    assert "hunter2" not in repr(
        Database("jdbc:x://u:hunter2@h/{db_name}", {"password": "hunter2"})
    )
