"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size

from evenkeel.llm.mentions import CHECKED_KINDS, find_mentions
from evenkeel.llm.personal_data import find_personal_data, redacted
from evenkeel.llm.queries import personal_data_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    digit_sums = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return 12 <= len(extract_digits(text)) <= 19 and sum(digit_sums) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


FRAGMENTS = [*"aé🙂@.- +(0", "256", "10.0.0.1", "4111 1111 1111 1111", "x@y.z", "+1555"]


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_mentions_match_reference_regexes(texts):
    for text, mentions in zip(
        texts, find_mentions([text.encode() for text in texts])[0]
    ):
        assert [
            mention[:3] for mention in mentions if mention[2] in CHECKED_KINDS
        ] == sorted(reference_spans(text))


def test_scans_long_character_runs_in_linear_time():
    (mentions,) = find_mentions(
        [b"a" * 500_000 + b"@ " + b"1" * 500_000 + b". " + b"0" * 5000 + b"1.2.3.4"]
    )[0]
    assert [mention[2] for mention in mentions if mention[2]] == ["ip"]


def test_bootstraps_patterns_from_seeds_and_ignores_common_words(spark):
    handles = [f"handle{i}x" for i in range(5)]
    texts = [
        f"{generate_text(i, 20)} mailbox: user{i}@example.org {generate_text(i + 50, 5)}"
        for i in range(30)
    ]
    texts += [
        f"{generate_text(i, 9)} the the{i}@example.org {generate_text(i + 90, 9)}"
        for i in range(10)
    ]
    texts += [f"mailbox: {handle}" for handle in handles] + [
        f"alias {handle}" for handle in handles
    ]
    texts += ["é alias second2hop.", "mailbox: full, the model9000"]
    result = find_personal_data(documents(spark, texts))
    masked = index_by_id(
        result.documents.withColumn("text", redacted(col("text"), col("spans")))
    )
    assert (
        masked[40]["text"] == "mailbox: [email_like]"
        and "mailbox: [email] " in masked[0]["text"]
    )
    assert [masked[50]["text"], masked[51]["text"]] == [
        "é alias [email_like].",
        texts[51],
    ]
    assert (
        0.5
        <= masked[50]["spans"][0]["confidence"]
        < masked[40]["spans"][0]["confidence"]
        < 1
    )
    assert {"mailbox _", "alias _"} <= {
        row.wording for row in result.patterns.collect()
    } - {"the _"}


def test_bootstrapping_iterates_until_convergence(spark):
    values_by_hop = [[f"user{i}@example.org" for i in range(40)]]
    values_by_hop += [[f"handle{hop}x{i}" for i in range(40)] for hop in range(7)]
    labels_by_hop = [[f"label{hop}{variant}" for variant in "ab"] for hop in "abcdefg"]
    texts = [
        f"{label}{group} {value}"
        for labels, known_values, new_values in zip(
            labels_by_hop, values_by_hop, values_by_hop[1:]
        )
        for label in labels
        for offset, group in enumerate("abcd")
        for value in known_values + new_values[offset::4]
    ]
    annotated = find_personal_data(documents(spark, texts)).documents
    assert annotated.filter(size("spans") != 1).count() == 0


def redact_texts(spark, texts, seeds=None):
    annotated = find_personal_data(documents(spark, texts), seeds).documents
    return [
        row[0]
        for row in annotated.orderBy("doc_id")
        .select(redacted(col("text"), col("spans")))
        .collect()
    ]


def test_trusted_patterns_detect_handles_names_and_spaced_numbers(spark):
    values = ["jsmith", "Émile O'Neil", "555 123 4567", "Ann Marie Lee", "mmuster"]
    cases = {f"mailbox: user{i}@example.org": "mailbox: [email]" for i in range(30)}
    cases |= {
        f"{label} {value}.": f"{label} [email_like]."
        for label in ("mailbox:", "alias")
        for value in values
    }
    cases |= {
        "alias secondhop": "alias [email_like]",
        "ask SecondHop": "ask [email_like]",
    }
    cases |= {
        text: text for text in ("mailbox: disabled", "it is disabled", "disabled again")
    }
    assert redact_texts(spark, cases) == list(cases.values())


def test_seeds_of_any_format_match_only_at_word_boundaries(spark):
    values = ["jo", "Ann Lee", "(555) 123 4567", "张三", ""]
    cases = {
        "Jo, enjoy the job, Joë. jo": "[id_like], enjoy the job, Joë. [id_like]",
        "“ann lee”": "“[id_like]”",
    }
    cases |= {
        "(555) 123 4567": "[id_like]",
        "请问张三吗": "请问[id_like]吗",
        "jo@example.org": "[email]",
    }
    cases |= {"Ann": "Ann", "Lee": "Lee"}
    seeds = make_df(
        spark, "value string, kind string", [(value, "id") for value in values]
    )
    assert redact_texts(spark, cases, seeds) == list(cases.values())


def test_handles_custom_seeds_and_edge_cases(spark):
    rows = [(i, f"badge AB-100{i}") for i in range(4)] + [
        (None, "1.2.3.4"),
        (None, "1.2.3.4"),
        (3, "other"),
    ]
    rows += [(9, text) for text in EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows),
        "spans",
        "doc",
        "_doc",
        "_spans",
    )
    seeds = make_df(
        spark,
        "value string, kind string",
        [(f"AB-100{i}", "badge") for i in range(3)] + [(None, None)],
    )
    annotated = find_personal_data(docs, seeds).documents
    expected = (
        [(i, ["badge_like"]) for i in range(4)]
        + [(None, ["ip"])] * 2
        + [(3, [])]
        + [(9, [])] * len(EDGE_CASE_TEXTS)
    )
    assert annotated.columns == docs.columns and to_multiset(
        annotated.select("doc_id", "spans.kind")
    ) == to_multiset(expected)
    assert find_personal_data(docs.limit(0)).documents.isEmpty()


def test_detects_injected_pii_without_false_positives(spark, data_root):
    data_dir = data_root / "sf0.01"
    actual = index_by_id(personal_data_spans(spark, str(data_dir)))
    for doc_id, text in (
        spark.read.parquet(str(data_dir / "documents.parquet"))
        .select("doc_id", "text")
        .collect()
    ):
        base_spans = [
            f"{kind}:{start}:{end}" for start, end, kind in reference_spans(text)
        ]
        secret_spans = [
            f"secret:{match.start(1)}:{match.end(1)}"
            for match in re.finditer('"([0-9a-fA-F]{40})"', text)
        ]
        assert (
            actual[doc_id]["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert sum(actual[doc_id][f"n_{kind}"] for kind in RULES) == len(base_spans)
        assert set(actual[doc_id]["spans"].split(",")) - {""} == {
            *base_spans,
            *secret_spans,
        }
