import gzip
import hashlib
import io
import random

import pytest

from evenkeel.llm.warc import read_warc, restore_payloads, write_warc
from evenkeel.llm.warc_records import (
    DamagedRecordError,
    format_digest,
    pack_record,
    scan_records,
)
from tests.llm.corpus import index_by_id, with_conflicting_columns
from tests.support import to_multiset, make_df

DDL = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999


def test_round_trip_with_revisits(spark, tmp_path, either_join):
    random_text = random.Random(0).randbytes(200_000).hex()
    bodies = [
        LARGE,
        SMALL,
        None,
        "",
        SMALL,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        random_text,
        *[LARGE] * 30,
    ]
    rows = [
        (i, f"http://example.org/{i}" if i else "a b\r\nPage-ID: 7", html)
        for i, html in enumerate(bodies)
    ]
    write_warc(
        with_conflicting_columns(
            make_df(spark, DDL, rows), "payload", "original"
        ).repartition(3),
        str(tmp_path),
    )
    records = read_warc(spark, str(tmp_path))
    records_by_id = index_by_id(records, "page_id")
    restored_by_id = index_by_id(restore_payloads(records), "page_id")
    last_id = len(rows) - 1
    for page_id, _, html in rows:
        payload = (html or "").encode()
        row = records_by_id[page_id]
        is_revisit = html == LARGE and page_id != last_id
        assert (row["payload_bytes"], row["payload_digest"]) == (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
        )
        revisit = ("revisit", last_id, records_by_id[last_id]["record_id"], None)
        expected = revisit if is_revisit else ("response", None, None, payload)
        assert (
            row["record_type"],
            row["refers_to"],
            row["refers_to_record"],
            row["payload"],
        ) == expected
        assert restored_by_id[page_id]["payload"] == payload
        with open(row["path"].removeprefix("file:"), "rb") as archive:
            archive.seek(row["offset"])
            assert f"Page-ID: {page_id}\r\n".encode() in gzip.GzipFile(
                fileobj=archive
            ).read(500)
    assert records_by_id[0]["url"] == "a%20b%0D%0APage-ID:%207"


def test_null_ids_duplicate_rows_and_empty_input(spark, tmp_path):
    pages = make_df(
        spark,
        DDL,
        [(None, None, LARGE), (1, None, LARGE), (2, "u", LARGE), (2, "u", LARGE)],
    )
    write_warc(pages, str(tmp_path / "some"))
    actual = to_multiset(
        read_warc(spark, str(tmp_path / "some")), "page_id", "url", "refers_to"
    )
    assert actual == to_multiset(
        [(None, None, 2), (1, None, 2), (2, "u", None), (2, "u", None)]
    )
    write_warc(pages.limit(0), str(tmp_path / "none"))
    assert read_warc(spark, str(tmp_path / "none")).isEmpty()


VALID_RECORD = pack_record(
    {"WARC-Type": "resource", "WARC-Payload-Digest": format_digest(b"hello")}, b"hello"
)

# Deliberately corrupted records, each paired with the expected error message.
CORRUPT_RECORDS = [
    (
        gzip.compress(gzip.decompress(VALID_RECORD).replace(b"hello", b"jello")),
        "warc-block-digest",
    ),
    (
        pack_record({"WARC-Payload-Digest": format_digest(b"other")}, b"hello"),
        "warc-payload-digest",
    ),
    (
        gzip.compress(
            gzip.decompress(VALID_RECORD).replace(b"Length: 5", b"Length: 4")
        ),
        "Content-Length",
    ),
    (gzip.compress(b"not a record"), "no WARC header"),
    (VALID_RECORD[:-8] + bytes(8), "broken gzip member"),
]


@pytest.mark.parametrize(
    ("member", "complaint"),
    CORRUPT_RECORDS,
    ids=[message for _, message in CORRUPT_RECORDS],
)
def test_corrupt_record_does_not_affect_other_records(member, complaint):
    offsets, records = zip(
        *scan_records(
            io.BytesIO(VALID_RECORD + member + VALID_RECORD + VALID_RECORD[:30])
        )
    )
    assert offsets == (
        0,
        len(VALID_RECORD),
        len(VALID_RECORD + member),
        len(VALID_RECORD + member + VALID_RECORD),
    )
    assert records[0].payload == records[2].payload == b"hello"
    assert complaint in str(records[1]) and isinstance(records[3], DamagedRecordError)


def test_corrupt_record_fails_job_unless_reporting_is_enabled(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(CORRUPT_RECORDS[0][0] + VALID_RECORD)
    reported = to_multiset(
        read_warc(spark, str(tmp_path), report_damage=True), "payload", "damage"
    )
    assert reported == to_multiset(
        [(None, "warc-block-digest does not match"), (b"hello", None)]
    )
    with pytest.raises(Exception, match="at byte 0"):
        read_warc(spark, str(tmp_path)).collect()
