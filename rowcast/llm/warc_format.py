"""Serialise and parse individual WARC 1.1 records (ISO 28500)."""

import base64
import binascii
import hashlib
import re
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RECORD_END = b"\r\n\r\n"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VERSION_LINE = re.compile(rb"WARC/[0-9]+\.[0-9]+\r?\n")
_MAX_HEADER_BYTES = 64 << 20
_CHUNK_BYTES = 1 << 20


class WarcError(ValueError):
    """Raised when a WARC record is malformed, truncated or corrupt."""


class RecordHeader(NamedTuple):
    """A record's raw header bytes and its parsed fields, keyed by lowercase name."""

    raw: bytes
    fields: dict[str, str]


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a response record, or a revisit if `refers_to` is set. Both include HTTP headers."""
    digest = page["digest"]
    refers_to = page["refers_to"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % page["payload_bytes"]
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Page-ID": page["page_id"],
    }
    if refers_to is None:
        block += page["payload"]
    else:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(refers_to, digest)
        fields["WARC-Refers-To-Target-URI"] = _encode_target_uri(
            page["original"]["url"]
        )
        fields["WARC-Refers-To-Date"] = date
        fields["Refers-To-Page-ID"] = refers_to
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = len(block)
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + RECORD_END


def _encode_target_uri(url: bytes | None) -> str:
    """Percent-encode a URL as printable ASCII to prevent header injection."""
    return quote(url or "about:invalid", safe=string.punctuation)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{digest}').urn}>"


def read_header(stream: BinaryIO, resync: bool = False) -> RecordHeader | None:
    """Read the next record header, or return None at EOF.

    Leading blank lines are skipped. If `resync` is set, skip everything up to the next version line
    to recover from a corrupt record.
    """
    line = b"\n"
    while line in (b"\r\n", b"\n") or (
        resync and line and not _VERSION_LINE.match(line)
    ):
        line = stream.readline(_CHUNK_BYTES)
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise WarcError("a record does not start with WARC/")
    raw, fields, name = bytearray(line), {}, ""
    while (line := stream.readline(_MAX_HEADER_BYTES)) not in (b"\r\n", b"\n"):
        raw += line
        if not line or len(raw) > _MAX_HEADER_BYTES:
            raise WarcError("a header does not end")
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] = f"{fields[name]} {text.strip()}".lstrip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return RecordHeader(bytes(raw + line), fields)


def read_block(stream: BinaryIO, header: RecordHeader) -> Iterator[bytes]:
    """Yield a record's content block in chunks. Only Content-Length determines where it ends."""
    remaining = whole_number(header.fields.get("content-length"))
    if remaining is None or remaining < 0:
        raise WarcError("a record has no valid Content-Length")
    while remaining:
        chunk = stream.read(min(remaining, _CHUNK_BYTES))
        if not chunk:
            raise WarcError("the archive ends inside a record")
        remaining -= len(chunk)
        yield chunk
    if stream.readline(2).strip():
        raise WarcError("a record is longer than its Content-Length")


def extract_payload(
    header: RecordHeader, block: bytes
) -> tuple[bytes | None, int | None, str | None]:
    """Return a record's payload, length and SHA-1, validated against the declared digest.

    Revisit records have no payload, so the length and digest are those declared for the original.
    """
    http_fields = {}
    if header.fields.get("content-type", "").startswith("application/http"):
        http_header, _, block = block.partition(b"\r\n\r\n")
        lines = (line.partition(b":") for line in http_header.lower().split(b"\r\n"))
        http_fields = {name: value.strip() for name, _, value in lines}
    declared_digest = parse_payload_digest(header)
    if header.fields.get("warc-type") == "revisit":
        length = http_fields.get(b"content-length", b"")
        return (
            None,
            whole_number(length.decode()) if length.isdigit() else None,
            declared_digest,
        )
    digest = hashlib.sha1(block).hexdigest()
    skip_digest_check = (
        b"transfer-encoding" in http_fields or "warc-truncated" in header.fields
    )
    if declared_digest not in (None, digest) and not skip_digest_check:
        raise WarcError(
            f"the payload of {header.fields.get('warc-record-id')} fails its digest"
        )
    return block, len(block), digest


def whole_number(value: str | None) -> int | None:
    """Parse a field value as a signed 64-bit integer, or return None if it is invalid."""
    is_integer = re.fullmatch("-?[0-9]{1,32}", value or "")
    return int(value) if is_integer and -(1 << 63) <= int(value) < 1 << 63 else None


def parse_payload_digest(header: RecordHeader) -> str | None:
    """Parse the header's SHA-1 payload digest (base32 or hex) and return it as lowercase hex."""
    algorithm, _, value = (
        header.fields.get("warc-payload-digest", "").lower().partition(":")
    )
    if algorithm != "sha1":
        return None
    try:
        return (
            value
            if len(value) == 40
            else base64.b32decode(value.encode(), casefold=True).hex()
        )
    except binascii.Error:
        return None
