"""Serialize and parse WARC 1.1 records, one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

CHUNK_BYTES = 1 << 16

_GZIP_BITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"


class DamagedRecordError(ValueError):
    """A record has invalid compression, framing or digests."""


@dataclass(frozen=True)
class WarcRecord:
    """A parsed record: its WARC fields and HTTP headers, keyed by lowercase name, and its payload."""

    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes


def format_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def parse_digest(field: str) -> tuple[str, bytes]:
    """Parse a base32 or hex digest field into its algorithm name and digest bytes."""
    algorithm, _, value = field.partition(":")
    try:
        hasher = hashlib.new(algorithm.lower().replace("-", ""))
        is_hex = len(value.rstrip("=")) == 2 * hasher.digest_size
        return hasher.name, (
            bytes.fromhex(value)
            if is_hex
            else base64.b32decode(value + "=" * (-len(value) % 8), True)
        )
    except ValueError as error:
        raise DamagedRecordError(f"unreadable digest {field!r}") from error


def pack_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as one gzip member, omitting None fields and adding the block's digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    compressor = zlib.compressobj(wbits=_GZIP_BITS)
    return (
        compressor.compress(header.encode() + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


def scan_records(
    source: BinaryIO,
) -> Iterator[tuple[int, WarcRecord | DamagedRecordError]]:
    """Yield each gzip member's offset with either its validated record or a ``DamagedRecordError``.

    The file is decompressed in chunks, holding one record in memory at a time. After a corrupt member,
    scanning resumes at the next gzip header.
    """
    offset, pending = 0, b""
    while pending := pending or source.read(CHUNK_BYTES):
        try:
            member, pending = _inflate_member(source, pending)
        except (zlib.error, EOFError) as error:
            yield offset, DamagedRecordError(f"broken gzip member: {error}")
            pending = _seek_member(source, offset + 1)
        else:
            try:
                yield offset, _parse_record(member)
            except DamagedRecordError as parse_error:
                yield offset, parse_error
        offset = source.tell() - len(pending)


def _inflate_member(source: BinaryIO, pending: bytes) -> tuple[bytes, bytes]:
    """Decompress the member that starts with ``pending``. Return its content and any bytes read past its end."""
    decompressor = zlib.decompressobj(_GZIP_BITS)
    parts = [decompressor.decompress(pending)]
    while not decompressor.eof:
        chunk = source.read(CHUNK_BYTES)
        if not chunk:
            raise EOFError("the file ends inside it")
        parts.append(decompressor.decompress(chunk))
    return b"".join(parts), decompressor.unused_data


def _seek_member(source: BinaryIO, offset: int) -> bytes:
    """Scan from ``offset`` to the next gzip header and return the buffered bytes starting at that header."""
    source.seek(offset)
    buffer = b""
    while chunk := source.read(CHUNK_BYTES):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        if _GZIP_MAGIC in buffer:
            return buffer[buffer.index(_GZIP_MAGIC) :]
    return b""


def _parse_record(member: bytes) -> WarcRecord:
    header, _, rest = member.partition(_BLANK_LINE)
    fields = _parse_headers(header)
    if not header.startswith(b"WARC/1.") or not re.fullmatch(
        "[0-9]{1,18}", fields.get("content-length", "")
    ):
        raise DamagedRecordError("no WARC header with a Content-Length")
    length = int(fields["content-length"])
    if rest[length:] != _BLANK_LINE:
        raise DamagedRecordError("the record does not end where Content-Length says")
    block = rest[:length]
    _verify_digest(fields, "warc-block-digest", block)
    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    # Revisit, truncated and segmented records lack the full payload, so their payload digest cannot be verified.
    if fields.get("warc-type") != "revisit" and not fields.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _verify_digest(fields, "warc-payload-digest", payload)
    return WarcRecord(fields, _parse_headers(http_header), payload)


def _parse_headers(header: bytes) -> dict[str, str]:
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _verify_digest(fields: dict[str, str], name: str, content: bytes) -> None:
    if name in fields:
        algorithm, expected = parse_digest(fields[name])
        if hashlib.new(algorithm, content).digest() != expected:
            raise DamagedRecordError(f"{name} does not match")
