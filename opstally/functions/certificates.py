"""Parse X.509 certificate names and validity periods (RFC 5280). Signatures are not verified."""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    decode,
    lit,
    regexp_extract,
    regexp_replace,
    sha1,
    try_to_binary,
    upper,
)

from opstally.functions.basics import ColumnOrName
from opstally.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Standard short names of distinguished name attributes, keyed by OID.
ATTRIBUTE_NAMES = {
    "0.9.2342.19200300.100.1.1": "UID",
    "0.9.2342.19200300.100.1.25": "DC",
    "1.2.840.113549.1.9.1": "emailAddress",
    "2.5.4.3": "CN",
    "2.5.4.4": "SN",
    "2.5.4.5": "serialNumber",
    "2.5.4.6": "C",
    "2.5.4.7": "L",
    "2.5.4.8": "ST",
    "2.5.4.9": "street",
    "2.5.4.10": "O",
    "2.5.4.11": "OU",
    "2.5.4.12": "title",
    "2.5.4.13": "description",
    "2.5.4.15": "businessCategory",
    "2.5.4.17": "postalCode",
    "2.5.4.41": "name",
    "2.5.4.42": "GN",
    "2.5.4.43": "initials",
    "2.5.4.44": "generationQualifier",
    "2.5.4.46": "dnQualifier",
    "2.5.4.65": "pseudonym",
    "2.5.4.97": "organizationIdentifier",
}

# DER tags, and the encodings of the multi-byte string types.
_INTEGER = 0x02
_BITS = 0x03
_OID = 0x06
_UTC_TIME = 0x17
_GENERALIZED_TIME = 0x18
_SEQUENCE, _SET, _VERSION = 0x30, 0x31, 0xA0
_ENCODINGS_BY_TAG = {0x0C: "utf-8", 0x1C: "utf-32-be", 0x1E: "utf-16-be"}

# Characters that are backslash-escaped in attribute values, per RFC 2253.
_SPECIAL_CHARS_RE = re.compile(r'[,+"\\<>;]|\A[# ]| \Z')
_CONTROL_CHARS_RE = re.compile(r"[\x00-\x1f\x7f]")

_FIRST_PEM_BLOCK_PATTERN = (
    r"(?s)\A(?>.*?-----BEGIN CERTIFICATE-----)([^-]*+)-----END CERTIFICATE-----"
)
_CERTIFICATE_SCHEMA = "subject string, issuer string, valid_from timestamp, valid_to timestamp, error string"


def decode_first_pem_block(content: ColumnOrName) -> Column:
    """Decode the first CERTIFICATE block; empty or null if missing, truncated or not base64."""
    block = regexp_extract(decode(content, "ISO-8859-1"), _FIRST_PEM_BLOCK_PATTERN, 1)
    # Spark's base64 decoder rejects a line break after the padding.
    return try_to_binary(regexp_replace(block, r"\s++", ""), lit("base64"))


def sha1_fingerprint(der: ColumnOrName) -> Column:
    """Return the SHA-1 digest as colon-separated uppercase hex pairs."""
    return regexp_replace(upper(sha1(der)), r"..(?!\z)", "$0:")


def extract_certificate_fields(der: ColumnOrName) -> Column:
    """Return a struct with the subject, issuer and validity period, or ``error`` on failure."""
    return arrow_udf(_parse_certificate_batch, _CERTIFICATE_SCHEMA)(der)


def _parse_certificate_batch(blocks: pa.Array) -> pa.Array:
    str_type = pa.string()
    ts_type = pa.timestamp("us", "UTC")
    fields = {
        "subject": str_type,
        "issuer": str_type,
        "valid_from": ts_type,
        "valid_to": ts_type,
        "error": str_type,
    }
    return pa.array(map(read_certificate, blocks.to_pylist()), pa.struct(fields))


def read_certificate(der: bytes | None) -> dict:
    """Parse a DER certificate. Invalid input returns an ``error`` entry instead of raising."""
    if not der:
        return {"error": "no complete PEM CERTIFICATE block"}
    try:
        (certificate,) = _expect_tags(_parse_der_elements(der), _SEQUENCE)
        tbs_cert, _, _ = _expect_tags(
            _parse_der_elements(certificate), _SEQUENCE, _SEQUENCE, _BITS
        )
        fields = [
            field for field in _parse_der_elements(tbs_cert) if field[0] != _VERSION
        ]
        _, _, issuer, validity, subject, _ = _expect_tags(
            fields[:6], _INTEGER, *[_SEQUENCE] * 5
        )
        valid_from, valid_to = (
            _parse_der_time(*bound) for bound in _parse_der_elements(validity)
        )
        subject, issuer = (
            "\n".join(_format_name_attributes(name)) for name in (subject, issuer)
        )
    except ValueError as error:
        return {"error": f"not an X.509 certificate: {error}"}
    return {
        "subject": subject,
        "issuer": issuer,
        "valid_from": valid_from,
        "valid_to": valid_to,
    }


def _parse_der_elements(data: bytes) -> list[tuple[int, bytes]]:
    """Split ``data`` into DER elements, returned as ``(tag, content)`` pairs."""
    elements, offset = [], 0
    while offset + 2 <= len(data):
        tag = data[offset]
        length = data[offset + 1]
        start = offset + 2
        if length & 0x80:
            start += length & 0x7F
            length = int.from_bytes(data[offset + 2 : start], "big")
        offset = start + length
        elements.append((tag, data[start:offset]))
    if offset != len(data):
        raise ValueError("an element is cut off")
    return elements


def _expect_tags(elements: list[tuple[int, bytes]], *tags: int) -> list[bytes]:
    if tuple(tag for tag, _ in elements) != tags:
        raise ValueError("unexpected structure")
    return [content for _, content in elements]


def _parse_der_time(tag: int, content: bytes) -> datetime:
    text = content.decode("ascii")
    if tag == _UTC_TIME:
        text = ("19" if text >= "50" else "20") + text
    match = re.fullmatch(r"(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)Z", text)
    if not match or tag not in (_UTC_TIME, _GENERALIZED_TIME):
        raise ValueError("malformed validity")
    return datetime(*map(int, match.groups()), tzinfo=timezone.utc)


def _format_name_attributes(name: bytes) -> Iterator[str]:
    rdns = _parse_der_elements(name)
    for rdn in _expect_tags(rdns, *[_SET] * len(rdns)):
        for _, attribute in _parse_der_elements(rdn):
            attribute_type, (tag, content) = _parse_der_elements(attribute)
            oid = _decode_oid(*_expect_tags([attribute_type], _OID))
            value = _SPECIAL_CHARS_RE.sub(
                r"\\\g<0>", content.decode(_ENCODINGS_BY_TAG.get(tag, "latin-1"))
            )
            value = _CONTROL_CHARS_RE.sub(lambda match: f"\\{ord(match[0]):02X}", value)
            yield f"{ATTRIBUTE_NAMES.get(oid, oid)}={value}"


def _decode_oid(oid: bytes) -> str:
    arcs, arc = [], 0
    for byte in oid:
        arc = arc << 7 | byte & 0x7F
        if not byte & 0x80:
            arcs.append(arc)
            arc = 0
    first, *rest = arcs
    root_arc = min(first // 40, 2)
    return ".".join(map(str, [root_arc, first - 40 * root_arc, *rest]))
