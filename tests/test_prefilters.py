"""Tests for filtering requests before parsing. The request bodies are synthetic."""

from evenkeel.feed.changes import prefilter_requests
from tests.support import NOTES, PARENTS, to_multiset, batch, make_requests, upsert


def test_prefilter_keeps_escaped_requests_only_if_table_name_could_match(spark):
    _, body = batch("a", upsert(PARENTS, id=1, name="n"))
    requests = make_requests(
        spark,
        ("a", body),
        ("a", body.replace("parents", "pare\\u006Ets")),
        batch("n", upsert(NOTES, text='two\nlines, "quoted" and accented: é')),
        batch("n", upsert("public.cafés", id=1)),
    )
    assert to_multiset(
        prefilter_requests(requests, PARENTS), "request_seq"
    ) == to_multiset([(1,), (2,)])
    assert (4,) in to_multiset(
        prefilter_requests(requests, "public.cafés"), "request_seq"
    )
