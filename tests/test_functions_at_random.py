"""Randomized tests comparing regex-heavy expressions with plain Python reference implementations."""

import json
import random
import re
from decimal import Decimal

from pyspark.sql.functions import col

from evenkeel.functions.equality import get_comparison
from evenkeel.functions.text import PASSWORD_PARAMETERS, redact_uris
from evenkeel.functions.variants import allow_duplicate_json_keys
from tests.support import evaluate

NUM_CASES = 5000


def reference_mask_urls(text):
    def mask_parameter(parameter):
        name, equals, _ = parameter.partition("=")
        return (
            f"{name}=redacted" if equals and name in PASSWORD_PARAMETERS else parameter
        )

    def mask_url(match):
        rest = match[2].rstrip(".,;)]}")
        authority, path, query, fragment = re.fullmatch(
            r"([^/?#]*)([^?]*\??)([^#]*)(.*)", rest
        ).groups()
        userinfo, at, host = authority.rpartition("@")
        if ":" in userinfo:
            authority = f"{userinfo.partition(':')[0]}:redacted{at}{host}"
        query = "&".join(map(mask_parameter, query.split("&")))
        return match[1] + authority + path + query + fragment + match[2][len(rest) :]

    return re.sub(r"""([A-Za-z][A-Za-z0-9+.-]*://)([^\s'"]*)""", mask_url, text)


def test_redact_uris_matches_reference(spark):
    rng = random.Random(1)
    tokens = [
        "a://",
        "b1://",
        "://",
        "u:p@",
        "?pwd=",
        "&pass=",
        "password",
        *":@/?#&=.,)]} \t\u00a0'\"x9é$\\",
    ]
    texts = [
        "".join(rng.choices(tokens, k=rng.randint(0, 14))) for _ in range(NUM_CASES)
    ]
    assert evaluate(spark, "x string", zip(texts), redact_uris(col("x"))) == [
        reference_mask_urls(text) for text in texts
    ]


def test_decimal_equality_matches_reference(spark):
    rng = random.Random(2)

    def generate_text():
        return rng.choice(["", "", "+", "-"]) + "".join(
            rng.choices("0001.", k=rng.randint(1, 5))
        )

    def normalize(text):
        return Decimal(text) if re.fullmatch(r"[+-]?\d+(\.\d+)?", text) else text

    pairs = [(generate_text(), generate_text()) for _ in range(NUM_CASES)]
    is_equal = get_comparison("numeric", "numeric").same(col("a"), col("b"))
    assert evaluate(spark, "a string, b string", pairs, is_equal) == [
        normalize(a) == normalize(b) for a, b in pairs
    ]


def test_json_equality_matches_reference(spark):
    rng = random.Random(3)
    similar_literals = [
        ["100", "100.0", "1e2", "1E+2", "10", '"100"', "1000e-1"],
        ["0", "-0", "0.0", "-0.00", "0e5", "false"],
        [
            "0.0000001",
            "1e-7",
            "0.00000010",
            "0.0000001" + "0" * 40,
            "0.0000001" + "0" * 40 + "1",
        ],
        [
            "9" * 20,
            "9" * 20 + ".0",
            "9" * 19 + "8",
            "9" * 38,
            "9" * 38 + ".0",
            "9" * 39,
            "9" * 38 + "8",
        ],
        ['"é/"', '"\\u00e9\\/"', '"e\\u0301/"', '"\\"1e2,"', "null", '"null"', "NaN"],
    ]

    def generate_document(first, second):
        members = [f'"a":{rng.choice(first)}', f'"\\u0062" : [{rng.choice(second)}]']
        return (
            "{" + ",".join(rng.sample(members, 2)) + "}"
            if second != first
            else rng.choice(first)
        )

    def parse_number(literal):
        return Decimal(literal), "number"

    def normalize(text):
        try:
            return [
                json.loads(
                    text,
                    parse_float=parse_number,
                    parse_int=parse_number,
                    parse_constant=int,
                )
            ]
        except ValueError:
            return text

    pairs = [
        (generate_document(*groups), generate_document(*groups))
        for groups in (rng.choices(similar_literals, k=2) for _ in range(NUM_CASES))
    ]
    allow_duplicate_json_keys(spark)
    is_equal = get_comparison("json", "jsonb").same(col("a"), col("b"))
    assert evaluate(spark, "a string, b string", pairs, is_equal) == [
        normalize(a) == normalize(b) for a, b in pairs
    ]
