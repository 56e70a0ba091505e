"""Structural validation to distinguish private keys and signed tokens from random bytes."""

from __future__ import annotations

import base64
import json

# ASN.1 tags.
INTEGER = 0x02
OCTET_STRING = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
CONSTRUCTED = 0x20
MAX_NESTING = 16
MIN_KEY_BYTES = 16
OPENSSH_MAGIC = b"openssh-key-v1\0"
# Valid signature lengths, in bytes, for each JSON Web Signature algorithm (RFC 7518, 8037 and 8812).
SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **{
        f"{family}{bits}": range(128, 2049)
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def from_base64(text: str) -> bytes | None:
    """Decode standard or URL-safe Base64, with or without padding. Return None for invalid input."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars=b"-_", validate=True
        )
    except ValueError:
        return None


def is_private_key(data: bytes) -> bool:
    """Return whether ``data`` is exactly one private key: PKCS #1, PKCS #8 (plain or encrypted), SEC 1, DSA or OpenSSH."""
    return _is_der_key(data) or _is_openssh_key(data)


def is_signed_jwt(header: str, payload: str, signature: str) -> bool:
    """Return whether the header specifies a known algorithm and the signature length is valid for it."""
    try:
        valid_lengths = SIGNATURE_BYTES[json.loads(from_base64(header))["alg"]]
    except (ValueError, TypeError, KeyError, RecursionError):
        return False
    return (
        from_base64(payload) is not None
        and len(from_base64(signature) or b"") in valid_lengths
    )


def _is_der_key(data: bytes) -> bool:
    outer_fields = _parse_der_fields(data) if data[:1] == bytes([SEQUENCE]) else None
    if not outer_fields or len(outer_fields) > 1:
        return False
    fields = _parse_der_fields(outer_fields[0][1])
    tags = [tag for tag, _ in fields]
    values = [value for _, value in fields]
    if max(map(len, values), default=0) < MIN_KEY_BYTES:
        return False
    if tags == [SEQUENCE, OCTET_STRING]:
        # A digest has the same structure as an encrypted key, but its algorithm takes no parameters.
        return [tag for tag, _ in _parse_der_fields(values[0])] == [OBJECT_ID, SEQUENCE]
    if tags[0] != INTEGER or values[0] not in (b"\0", b"\1"):
        return False
    is_pkcs8 = tags[1:3] == [SEQUENCE, OCTET_STRING] and values[1][:1] == bytes(
        [OBJECT_ID]
    )
    is_sec1 = values[0] == b"\1" and tags[1] == OCTET_STRING
    return is_pkcs8 or is_sec1 or tags[:9] == [INTEGER] * 9 or tags == [INTEGER] * 6


def _parse_der_fields(data: bytes, depth: int = 0) -> list[tuple[int, bytes]] | None:
    """Parse ``data`` into DER (tag, value) pairs. Return None if the lengths are inconsistent at any level."""
    fields, offset = [], 0
    while offset < len(data):
        if depth > MAX_NESTING or offset + 2 > len(data) or data[offset + 1] == 0x80:
            return None
        tag = data[offset]
        length = data[offset + 1]
        offset = offset + 2
        if length > 0x80:
            length, offset = (
                int.from_bytes(data[offset : offset + length - 0x80], "big"),
                offset + length - 0x80,
            )
        value = data[offset : offset + length]
        offset = offset + length
        if offset > len(data) or (
            tag & CONSTRUCTED and _parse_der_fields(value, depth + 1) is None
        ):
            return None
        fields.append((tag, value))
    return fields


def _is_openssh_key(data: bytes) -> bool:
    """Check the OpenSSH layout: magic bytes, cipher, KDF, KDF options, key count, public keys and private section."""
    if not data.startswith(OPENSSH_MAGIC):
        return False

    def skip_strings(offset: int, count: int) -> int:
        while count and offset <= len(data):
            offset = offset + 4 + int.from_bytes(data[offset : offset + 4], "big")
            count = count - 1
        return offset

    count_offset = skip_strings(len(OPENSSH_MAGIC), 3)
    num_keys = int.from_bytes(data[count_offset : count_offset + 4], "big")
    return num_keys > 0 and skip_strings(count_offset + 4, num_keys + 1) == len(data)
