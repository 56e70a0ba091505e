"""Secret detection using plaintext patterns and structural validation of encoded candidates."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from hazeloom.llm.key_formats import from_base64, is_private_key, is_signed_jwt
from hazeloom.llm.spans import Span, scan, search_with_prefilter

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "private_key", "signed_token", "basic_auth", "encoded_secret")
# Maximum number of nested encoding layers to decode.
MAX_DECODE_DEPTH = 3

_ASSIGNMENT_PREFIX = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
# Maps each base kind to (pattern, capture group, minimum length of that group).
_BASE_PATTERNS = {
    "assign": (
        re.compile(
            _ASSIGNMENT_PREFIX + r"""\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        8,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("[0-9a-f]{32,}"), 0, 32),
}
_PEM_BLOCK = re.compile(
    r"-----BEGIN ([A-Z0-9 ]{1,40})-----([A-Za-z0-9+/=\s\\]+)-----END \1-----"
)
_LINE_BREAKS = re.compile(r"\\[nr]|[\s\\]")
_JWT = re.compile(r"(?<![\w-])(e[wy][\w-]{14,})\.([\w-]*)\.([\w-]{43,})", re.ASCII)
_BASIC_AUTH = re.compile(r"\bBasic ([A-Za-z0-9+/]{8,}={0,2})")
_USER_AND_PASSWORD = re.compile(rb"[\w.@+-]+:[\x21-\x7e]{4,}")
_MULTILINE_BASE64 = re.compile(
    r"(?<![A-Za-z0-9+/])((?:[A-Za-z0-9+/]{60,76}\r?\n)+)[A-Za-z0-9+/]*={0,2}"
)
_BASE64_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{22,}={0,2}")
_HEX_BYTES = re.compile("(?:0x)?([0-9A-Fa-f]+)")
_PREFILTER_PATTERN = (
    f"(?i:{_ASSIGNMENT_PREFIX})|AKIA|-----BEGIN |Basic |[A-Za-z0-9+/_-]{{22}}"
)


def find_secrets(
    documents: DataFrame,
    passthrough_cols: Sequence[str] = ("doc_id",),
    redact: bool = False,
) -> DataFrame:
    """Add a ``spans`` column of detected secrets, sorted by start offset and then in ``KINDS`` order.

    Base spans are assignments to names such as ``password``, access key ids and long hex strings. Base64 and
    hex candidates are also reported if they decode to a private key, a signed token, a username and password,
    or text that itself contains a secret. With ``redact``, ``text`` is returned with secrets replaced by placeholders.

    Null or empty text has no spans and is left unchanged. Duplicate rows are preserved, and empty input gives
    empty output. Only ``passthrough_cols`` are retained, except those replaced by a result column. No shuffle
    is required.
    """
    return scan(
        documents,
        lambda texts: search_with_prefilter(texts, _PREFILTER_PATTERN, secrets_in),
        passthrough_cols,
        redact,
    )


def secrets_in(text: str, layers: int = MAX_DECODE_DEPTH) -> list[Span]:
    spans = [
        Span(kind, *match.span(), base=True)
        for kind, (pattern, group, min_length) in _BASE_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    max_end = 0
    for span in sorted(
        _find_validated_secrets(text, layers), key=lambda span: (span.start, -span.end)
    ):
        if span.end > max_end:
            spans.append(span)
            max_end = span.end
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _find_validated_secrets(text: str, layers: int) -> Iterator[Span]:
    for match in _JWT.finditer(text):
        if is_signed_jwt(*match.groups()):
            yield Span("signed_token", *match.span())
    for match in _BASIC_AUTH.finditer(text):
        if _USER_AND_PASSWORD.fullmatch(from_base64(match[1]) or b""):
            yield Span("basic_auth", *match.span(1))
    for start, end, decoded in _decode_candidates(text) if layers else ():
        if decoded and is_private_key(decoded):
            yield Span("private_key", start, end)
        elif decoded and _is_text_with_secret(decoded, layers - 1):
            yield Span("encoded_secret", start, end)


def _decode_candidates(text: str) -> Iterator[tuple[int, int, bytes | None]]:
    for match in _PEM_BLOCK.finditer(text):
        yield *match.span(), from_base64(_LINE_BREAKS.sub("", match[2]))
    for match in _MULTILINE_BASE64.finditer(text):
        # The text after the full lines may be a short final line or an unrelated word, so try with and without it.
        for candidate in {match[0].rstrip(), match[1].rstrip()}:
            yield match.start(), match.start() + len(candidate), from_base64(
                _LINE_BREAKS.sub("", candidate)
            )
    for match in _BASE64_TOKEN.finditer(text):
        hex_match = _HEX_BYTES.fullmatch(match[0])
        yield *match.span(), (
            bytes.fromhex(hex_match[1])
            if hex_match and len(hex_match[1]) % 2 == 0
            else from_base64(match[0])
        )


def _is_text_with_secret(data: bytes, layers: int) -> bool:
    try:
        return any(span.kind != "hex" for span in secrets_in(data.decode(), layers))
    except UnicodeDecodeError:
        return False
