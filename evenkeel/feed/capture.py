"""Profile a captured stream and audit its delivery attempts, before any validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    inline,
    is_variant_null,
    lit,
    sha2,
    sort_array,
    transform,
    unhex,
    when,
)

from evenkeel.feed.messages import parse_bodies
from evenkeel.functions.expressions import first_match, is_true, let, named_struct
from evenkeel.functions.variants import (
    ROOT_PATH,
    as_array,
    as_fields,
    as_string,
    has_member,
)
from evenkeel.operators.running import SLICE, Cuts

_ENTRY_FIELDS = ("topic", "op", "resolved", "after", "before")


def profile_capture(requests: DataFrame) -> DataFrame:
    """Count ``requests``, ``entries`` and each ``header``, ``kind`` and ``topic`` per URL path.

    Each count includes the sequence number of the first matching request as a sample.
    """
    header_names = array_distinct(array_compact(col("headers.name")))
    is_watermark = has_member(col("document"), f"{ROOT_PATH}.resolved")
    payload = as_array(col("document"), path=f"{ROOT_PATH}.payload")
    entry_metrics = transform(
        payload, lambda entry: let(_extract_entry_fields(entry), _build_entry_metrics)
    )
    metrics = array(
        array(_build_metric("requests", lit(""))),
        transform(header_names, lambda name: _build_metric("header", name)),
        when(is_watermark, array(_build_metric("kind", lit("resolved")))).otherwise(
            flatten(entry_metrics)
        ),
    )
    return (
        parse_bodies(requests)
        .select("url_path", "request_seq", inline(flatten(array_compact(metrics))))
        .filter(col("item").isNotNull())
        .groupBy("url_path", "measure", "item")
        .agg(count("*").alias("occurrences"), F.min("request_seq").alias("sample_seq"))
    )


def audit_deliveries(requests: DataFrame) -> DataFrame:
    """Return one row per delivery (distinct URL path and body) with its attempts and their statuses.

    Only a hash of each body is shuffled. To avoid skew, attempts are pre-aggregated within ``request_seq``
    ranges, so an endlessly retried message reaches a single task only as partial aggregates.
    """
    seq = col("request_seq")
    status = col("reply_status")
    succeeded = is_true(status.between(200, 299))
    bucketed = Cuts.for_tasks(requests, ["request_seq"]).assign(requests)
    attempts = bucketed.withColumn("body_hash", unhex(sha2("body", 256)))
    partial_aggregates = attempts.groupBy("body_hash", "url_path", SLICE).agg(
        F.min(seq).alias("first_seq"),
        F.max(seq).alias("last_seq"),
        count("*").alias("attempts"),
        _concat_ordered(seq, coalesce(status.cast("string"), lit("none"))).alias(
            "statuses"
        ),
        count_if(succeeded).alias("successes"),
        F.min(when(~succeeded, seq)).alias("first_failure"),
        F.max(when(succeeded, seq)).alias("last_success"),
    )
    deliveries = partial_aggregates.groupBy("body_hash", "url_path").agg(
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        F.sum("attempts").alias("attempts"),
        _concat_ordered(col(SLICE), col("statuses")).alias("statuses"),
        F.sum("successes").alias("successes"),
        is_true(F.min("first_failure") < F.max("last_success")).alias("recovered"),
    )
    return deliveries.select(
        "first_seq",
        "url_path",
        "last_seq",
        "attempts",
        "statuses",
        "successes",
        "recovered",
    )


def _concat_ordered(sort_key: Column, text: Column) -> Column:
    return array_join(
        sort_array(collect_list(named_struct(order=sort_key, text=text)))["text"], ","
    )


def _build_metric(measure: str, item: Column) -> Column:
    return named_struct(measure=lit(measure), item=item)


def _extract_entry_fields(entry: Column) -> Column:
    """Extract an entry's fields, unwrapping the per-event ``payload`` envelope that some senders add."""
    return coalesce(
        as_fields(entry, *_ENTRY_FIELDS, path="$.payload"),
        as_fields(entry, *_ENTRY_FIELDS),
    )


def _build_entry_metrics(fields: Column) -> Column:
    topic = as_string(fields["topic"])
    op = as_string(fields["op"])
    has_after, has_before = (
        row.isNotNull() & ~is_variant_null(row)
        for row in (fields["after"], fields["before"])
    )
    kind = first_match(
        (fields["resolved"].isNotNull(), "resolved"),
        (op != "", op),
        (has_after & has_before, "u"),
        (has_after, "c_or_u"),
        (has_before, "d"),
        (fields.isNotNull(), "unknown"),
    )
    return array(
        _build_metric("entries", lit("")),
        _build_metric("topic", when(topic != "", topic)),
        _build_metric("kind", kind),
    )
