"""Regex detectors for common PII formats, and minimal format validators for each kind of span."""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterator

from hazeloom.llm.spans import Span

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "person", "address")
TITLES = ("Mr.", "Mrs.", "Ms.", "Dr.", "Prof.", "Mr", "Mrs")
STREETS = ("Street", "Avenue", "Road", "Lane", "Drive")
# Any text that contains a base span matches this pattern.
PREFILTER_PATTERN = "[0-9@]"


def base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each base kind that pass that kind's validation."""
    numeric_spans = [
        Span(kind, *match.span(), base=True)
        for kind, (pattern, is_valid) in _NUMERIC_DETECTORS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return [*_find_emails(text), *numeric_spans]


def is_plausible(kind: str, text: str) -> bool:
    """Validate the text of a span predicted by the tagger. User-defined kinds have no validator and always pass."""
    return kind not in _VALIDATORS or bool(_VALIDATORS[kind](text))


def luhn_remainder(digits: str) -> int:
    weighted = (int(digit) << index % 2 for index, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in weighted) % 10


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from each domain for its local part, which is much faster than trying every word."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end(), base=True)
            search_start = domain.end()
        else:
            search_start = domain.start()


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_card(text: str) -> bool:
    return (
        13 <= len(_extract_digits(text)) <= 19
        and luhn_remainder(_extract_digits(text)) == 0
    )


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def _is_dotted_quad(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_host_ip(text: str) -> bool:
    try:
        return not ipaddress.ip_address(text).is_unspecified
    except ValueError:
        return False


_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The IP pattern also consumes bare runs of digits, which its validator then rejects. Otherwise the search
# would restart at every digit and take quadratic time on long runs.
_NUMERIC_DETECTORS: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "ip": (re.compile(r"[0-9][0-9]*(?:\.[0-9]+\.[0-9]+\.[0-9]+)?"), _is_dotted_quad),
    "card": (re.compile(r"[0-9](?:[\x20-]?[0-9])+"), _is_card),
    "phone": (re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), _is_phone),
}
_PHONE_FORMAT = re.compile(
    r"([+(]|0\d{1,4}[ ./-])[0-9 ()./-]+|(1-)?\d{3}[ .-]\d{3}[ .-]\d{4}"
)
_VALIDATORS: dict[str, Callable[[str], object]] = {
    "email": re.compile(
        r"[^\s@]+ ?(@|[\[(]at[\])]) ?\S+(\.| ?[\[(]dot[\])] ?)\w+", re.IGNORECASE
    ).match,
    "ip": _is_host_ip,
    "card": lambda text: re.fullmatch(r"[0-9 .-]+", text) and _is_card(text),
    "phone": lambda text: _PHONE_FORMAT.fullmatch(text) and _is_phone(text),
    "national_id": re.compile(r"\d{3}[ -]\d{2}[ -]\d{4}").fullmatch,
    "person": lambda text: text.istitle()
    and 1 < len(text.split()) < 6
    and text.split()[0] in TITLES,
    "address": lambda text: text[:1].isdigit()
    and any(word in STREETS for word in text.split()),
}
