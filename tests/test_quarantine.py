"""Tests for quarantining requests when the rejections are too large to broadcast. Request bodies are synthetic."""

from evenkeel.feed.ingest import build_quarantine_records
from evenkeel.operators.lookup import BITMAP_WORDS, Lookup, prefilter_by_bitmap
from tests.support import to_multiset, make_df


def test_accepted_requests_are_filtered_out_before_shuffle(spark, setting, capsys):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    rejected_seqs = [-(2**63), -1, 0, 63, 64, 150, 2**63 - 1]
    colliding_seq = 150 + 64 * BITMAP_WORDS
    all_seqs = {*range(-200, 200), *rejected_seqs, colliding_seq}
    requests = make_df(
        spark,
        "request_seq bigint, body string",
        [(seq, f"body {seq}") for seq in all_seqs],
    )
    rejected = Lookup.of(
        make_df(
            spark,
            "request_seq bigint, stage string",
            [(seq, "store") for seq in rejected_seqs],
        )
    )

    quarantine_df = build_quarantine_records(requests, rejected)
    quarantine_df.explain()
    plan_below_shuffle = capsys.readouterr().out.partition(
        "Exchange hashpartitioning(request_seq"
    )[2]
    assert "LeftSemi" in plan_below_shuffle.partition("Exchange")[0]
    assert to_multiset(
        prefilter_by_bitmap(requests, rejected.rows, "request_seq"), "request_seq"
    ) == to_multiset((seq,) for seq in (*rejected_seqs, colliding_seq))
    assert to_multiset(quarantine_df) == to_multiset(
        (seq, f"body {seq}", "store") for seq in rejected_seqs
    )
