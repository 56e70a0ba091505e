"""Generate training examples for an unlabelled corpus by injecting synthetic PII and hard negatives into its text."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from random import Random

from hazeloom.llm.pii_patterns import STREETS, TITLES, base_spans, luhn_remainder
from hazeloom.llm.span_tagger import Example
from hazeloom.llm.spans import Span

# In a template, 9 stands for a random digit and a name in braces is filled by ``_fill_placeholder``.
# The None key holds hard negatives: values that resemble PII but are not.
VALUE_TEMPLATES: dict[str | None, tuple[str, ...]] = {
    "email": (
        "{word}@{word}.{domain}",
        "{word}.{word}@{word}.{word}.{domain}",
        "{word}.99@{word}9.{word}.{domain}",
        "{word}_{word}99@{word}-{word}.{domain}",
        "{word} [at] {word} [dot] {domain}",
        "{word}.{word}(at){word}.{domain}",
    ),
    "ip": (*["{byte}.{byte}.{byte}.{byte}"] * 3, "2001:{hex}:{hex}::{hex}:{hex}"),
    "card": ("{card}", "{card}", "{spaced card}", "{dashed card}"),
    "phone": (
        "+1 (999) 999-9999",
        "+9 (999) 999-9999",
        "+99 99 9999 9999",
        "+99 9 99 99 99 99",
        "+1-999-999-9999",
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "099 9999 9999",
    ),
    "national_id": ("999-99-9999",),
    "person": ("{title} {Word}", "{title} {Word} {Word}"),
    "address": (
        "99 {Word} {street}",
        "999 {Word} {street}",
        "9999 {Word} {Word} {street}",
    ),
    None: (
        "2099-09-19",
        "19.09.2099",
        "19:59:09",
        "version 9.9.",
        "v9.99.9",
        "$9,999.99",
        "99%",
        "99",
        "1999",
        "999999",
        "9999999999",
        "ISBN 999-9-99-999999-9",
        "id={hex}{hex}{hex}{hex}",
        '"{hex}{hex}{hex}{hex}{hex}{hex}{hex}{hex}"',
        "{WORD}9{WORD}99",
        "{Word} {Word}",
        "{WORD} {Word} {Word} {Word},",
        "999 {Word} {word}",
        "{Word}. {Word}",
    ),
}
_PLACEHOLDER_CHOICES = {
    "domain": ("com", "org", "net", "de", "fr", "es", "io"),
    "title": TITLES,
    "street": STREETS,
}
_CARD_LENGTHS = (16, 16, 16, 16, 16, 16, 15, 14)
_PLAIN_PROSE = (
    "The office is closed on Monday. Please write to us, or call the number below if your question is urgent.\n"
    "Most people moved away. Maybe they did not like it. Do come by; my door is open. Prices vary from day to day."
)


def generate_synthetic_examples(
    snippets: Sequence[str], num_examples: int, seed: int = 0
) -> list[Example]:
    """Generate examples by inserting up to three consecutive fake values at a word boundary of a random snippet.

    PII already present in the snippet is labelled with the base patterns.
    """
    rng = Random(seed)
    snippets = [*snippets, *[_PLAIN_PROSE] * (1 + len(snippets) // 20)]
    kinds = [*VALUE_TEMPLATES, "phone", None, None, None]
    examples = []
    for _ in range(num_examples):
        snippet = rng.choice(snippets)
        insert_pos = rng.choice(
            [0, len(snippet), *(space.end() for space in re.finditer(r"\s", snippet))]
        )
        text, suffix = (
            snippet[:insert_pos] + " " * (insert_pos == len(snippet)),
            snippet[insert_pos:],
        )
        spans = base_spans(text)
        for kind in rng.choices(kinds, k=rng.choice((1, 1, 2, 3))):
            value = generate_fake_value(kind, rng)
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + rng.choice((" ", " ", " ", " ", ", ", ". ", "\n"))
        spans += [
            Span(span.kind, len(text) + span.start, len(text) + span.end)
            for span in base_spans(suffix)
        ]
        examples.append(((text + suffix).rstrip(), spans))
    return examples


def generate_fake_value(kind: str | None, rng: Random) -> str:
    return re.sub(
        r"9|\{([\w ]+)\}",
        lambda match: _fill_placeholder(match[1], rng),
        rng.choice(VALUE_TEMPLATES[kind]),
    )


def _fill_placeholder(placeholder: str | None, rng: Random) -> str:
    if placeholder is None:
        return rng.choice(string.digits)
    if placeholder in _PLACEHOLDER_CHOICES:
        return rng.choice(_PLACEHOLDER_CHOICES[placeholder])
    if placeholder == "byte":
        return str(rng.randrange(256))
    if placeholder == "hex":
        return f"{rng.getrandbits(16):04x}"
    if placeholder.endswith("card"):
        digits = "".join(rng.choices(string.digits, k=rng.choice(_CARD_LENGTHS) - 1))
        digits += str(-luhn_remainder(digits + "0") % 10)
        return {"card": "", "spaced card": " ", "dashed card": "-"}[placeholder].join(
            re.findall(".{1,4}", digits)
        )
    word = "".join(
        rng.choices(string.ascii_lowercase + "aeionrst" * 2, k=rng.randint(3, 8))
    )
    return {"word": word, "Word": word.title(), "WORD": word.upper()}[placeholder]
