"""Detects private keys and signed tokens by their structure rather than their entropy."""

import base64
import json
import re

# ASN.1 Distinguished Encoding Rules (DER) tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
# Encoded OIDs or OID prefixes: PKCS #1, DSA, elliptic curves, RFC 8410 curves.
_KEY_ALGORITHMS = tuple(
    map(bytes.fromhex, ["2a864886f70d0101", "2a8648ce380401", "2a8648ce3d0201", "2b65"])
)
# The password-based encryption schemes of PKCS #5 and PKCS #12.
_KEY_CIPHERS = tuple(map(bytes.fromhex, ["2a864886f70d0105", "2a864886f70d010c01"]))
_OPENSSH_MAGIC = b"openssh-key-v1\0"
_OPENSSH_KEY_TYPE = re.compile(rb"\0\0\0.(ssh|ecdsa|sk)-", re.DOTALL)
# Minimum signature length in RFC 7518 (HS256).
_SIGNATURE_BYTES = 32
PEM_START = b"-----BEGIN"
# OpenSSH keys have no length prefix, so cap them at five times the size of a 16,384-bit RSA key.
_MAX_OPENSSH_KEY_BYTES = 2**16


def from_base64(digits: str) -> bytes:
    """Decode unpadded standard or URL-safe base64, dropping any trailing partial byte."""
    decodable = digits[:-1] if len(digits) % 4 == 1 else digits
    return base64.urlsafe_b64decode(decodable + "==")


def max_key_length(header: bytes) -> int:
    """Return the maximum byte length of a key starting with ``header``, or 0 if it is not a key."""
    if header.startswith(_OPENSSH_MAGIC):
        return _MAX_OPENSSH_KEY_BYTES
    length_bytes = max(0, header[1] - 0x80)
    first_child = header[2 + length_bytes :]
    if (
        header[0] != _SEQUENCE
        or length_bytes > 3
        or not first_child.startswith((b"\2\1", b"\x30"))
    ):
        return 0
    return (
        2 + length_bytes + int.from_bytes(header[2 : 2 + length_bytes] or header[1:2])
    )


def detect_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the type and length of the private key at the start of ``data``, or None.

    All nested lengths must match exactly. Public keys and certificates are not treated as secrets.
    """
    try:
        return (
            _detect_openssh_key(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _detect_der_key(data)
        )
    except ValueError:
        return None


def detect_web_token(segments: list[str]) -> tuple[str, int] | None:
    """Return the type and segment count of a leading signed JWT or JWE, or None."""
    try:
        header = json.loads(from_base64(segments[0]))
    except (ValueError, RecursionError):
        return None
    if (
        len(segments) < 3
        or not isinstance(header, dict)
        or not isinstance(header.get("alg"), str)
    ):
        return None
    if "enc" in header:
        return ("jwe", 5) if len(segments) >= 5 and all(segments[2:5]) else None
    is_signed = (
        header["alg"] != "none" and len(from_base64(segments[2])) >= _SIGNATURE_BYTES
    )
    return ("jwt", 3) if is_signed else None


def _parse_der_element(data: bytes, offset: int) -> tuple[int, bytes, int]:
    """Return the tag, content and end offset of the DER element at ``offset``."""
    tag, length = data[offset : offset + 2]
    start = offset + 2
    if length == 0x80:
        raise ValueError("indefinite length")
    if length > 0x80:
        start += length - 0x80
        length = int.from_bytes(data[offset + 2 : start])
    if start + length > len(data):
        raise ValueError("an element is longer than what holds it")
    return tag, data[start : start + length], start + length


def _parse_der_children(content: bytes) -> tuple[list[int], list[bytes]]:
    tags, values, offset = [], [], 0
    while offset < len(content):
        tag, value, offset = _parse_der_element(content, offset)
        tags.append(tag)
        values.append(value)
    return tags, values


def _matches_oid(algorithm: bytes, oid_prefixes: tuple[bytes, ...]) -> bool:
    tags, values = _parse_der_children(algorithm)
    return tags[:1] == [_OBJECT_ID] and values[0].startswith(oid_prefixes)


def _detect_der_key(data: bytes) -> tuple[str, int] | None:
    tag, content, end = _parse_der_element(data, 0)
    if tag != _SEQUENCE:
        return None
    tags, values = _parse_der_children(content)
    if tags == [_SEQUENCE, _OCTETS] and _matches_oid(values[0], _KEY_CIPHERS):
        return "encrypted_key", end
    if tags[:1] != [_INTEGER] or values[0] not in (b"\0", b"\1"):
        return None
    if tags[1:3] == [_SEQUENCE, _OCTETS] and _matches_oid(values[1], _KEY_ALGORITHMS):
        return (
            ("pkcs8_key", end) if len(_parse_der_children(values[2])[0]) == 1 else None
        )
    if tags[:9] == [_INTEGER] * 9 and len(values[1]) >= 32:
        return "rsa_key", end
    if tags == [_INTEGER] * 6 and len(values[1]) >= 64:
        return "dsa_key", end
    if tags[1:2] == [_OCTETS] and values[0] == b"\1" and 20 <= len(values[1]) <= 72:
        return "ec_key", end
    return None


def _detect_openssh_key(data: bytes) -> tuple[str, int] | None:
    def skip_field(offset: int) -> int:
        end = offset + 4 + int.from_bytes(data[offset : offset + 4])
        if end > len(data):
            raise ValueError("a field is longer than the key")
        return end

    # Field order: cipher, KDF, KDF options, key count, public key, private key.
    count_offset = skip_field(skip_field(skip_field(len(_OPENSSH_MAGIC))))
    end = skip_field(skip_field(count_offset + 4))
    has_one_key = int.from_bytes(data[count_offset : count_offset + 4]) == 1
    is_key = has_one_key and _OPENSSH_KEY_TYPE.match(data, count_offset + 8)
    return ("openssh_key", end) if is_key else None
