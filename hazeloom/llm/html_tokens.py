"""Parse HTML into a well-formed tree of block elements and text nodes, merging inline markup into the text."""

from __future__ import annotations

import functools
import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

TEXT = "#text"
# Elements nested deeper than this become siblings of their parent, matching browser behaviour.
MAX_DEPTH = 128

# Tags grouped by their role in HTML.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("article center div form main section table tbody td tr".split())
_LANDMARKS = frozenset("article h1 main".split())
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE = frozenset(
    "a abbr b bdi bdo big body cite code data del dfn em font head html i ins kbd label mark nobr picture q s samp "
    "small span strike strong sub sup time tt u var".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button dialog footer form header menu nav object select svg video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
    "option": {"option"},
    **dict.fromkeys([*HEADINGS, "p"], HEADINGS),
}
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies foot footer header login masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo related replies reply search share side sidebar signup social sponsor sponsored "
    "subscribe widget".split()
)

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(iframe|noscript|script|style|template|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)([^>=]*(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*)*)(?:>|\Z)"""
    r"|<[!?][^>]*>?",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# The digits in "col2" distinguish paths, but those in "post-2" or "post2041" vary from page to page.
_STABLE_PART = re.compile("[A-Za-z]+(?:[0-9]{1,2}(?![0-9]))?")
# Matches names like "has-sidebar", which describe what an element contains rather than what it is.
_LAYOUT_FLAG = re.compile("(?:has|no|with|without)[-_A-Z]")
_ATTRIBUTE_PREFILTER = re.compile("(?:class|id|role|style) *=|hidden", re.IGNORECASE)


@dataclass(slots=True)
class Element:
    """A block element with ``children``, or a ``text`` node. ``label`` is the token used to align pages."""

    tag: str
    label: str
    furniture: bool = False
    children: list[Element] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0

    def walk(self) -> Iterator[Element]:
        yield self
        for child in self.children:
            yield from child.walk()

    def chars(self) -> int:
        return sum(len(element.text) for element in self.walk())


def parse_page(markup: str | None) -> Element:
    """Parse markup into a tree. Unclosed elements are closed and unmatched end tags ignored, so any input parses."""
    stack = [Element("main", "page")]
    text_buffer: list[str] = []
    link_chars, in_link = 0, False

    def flush_text() -> None:
        nonlocal link_chars
        if text := " ".join("".join(text_buffer).split()):
            stack[-1].children.append(
                Element(TEXT, TEXT, text=text, link_chars=min(link_chars, len(text)))
            )
        text_buffer.clear()
        link_chars = 0

    parts = [*_TOKEN.split(markup or ""), None, None, None, None]
    for text, closing, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            text_buffer.append(_unescape_html(text) if "&" in text else text)
            link_chars += in_link * len(text)
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not closing and "href" in attributes.lower()
        if tag in _VOID:
            text_buffer.append(" " if tag in ("br", "hr") else "")
        elif closing:
            if depth := next(
                (
                    depth
                    for depth in range(len(stack) - 1, 0, -1)
                    if stack[depth].tag == tag
                ),
                0,
            ):
                flush_text()
                del stack[depth:]
        else:
            label, is_boilerplate = _classify_tag(
                tag, attributes if _ATTRIBUTE_PREFILTER.search(attributes) else ""
            )
            if tag in ("html", "body") or (tag in _INLINE and not is_boilerplate):
                continue
            flush_text()
            while tag not in _INLINE and (
                stack[-1].tag == "p" or stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                stack.pop()
            stack[-1].children.append(element := Element(tag, label, is_boilerplate))
            if len(stack) < MAX_DEPTH and not (
                tag == "svg" and attributes.endswith("/")
            ):
                stack.append(element)
    flush_text()
    _finalize_element(stack[0], stack[0].chars(), in_article=False)
    return stack[0]


def _unescape_html(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Raised for numeric character references with thousands of digits.
        return html.unescape(re.sub(r"&#\d{100,};?", "�", text))


@functools.lru_cache(maxsize=1 << 12)
def _classify_tag(tag: str, attributes: str) -> tuple[str, bool]:
    """Return a label (the tag plus its first class, id or role, without serial numbers) and a boilerplate flag."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    words = map(
        str.lower,
        _NAME_PART.findall(
            " ".join(name for name in names if not _LAYOUT_FLAG.match(name))
        ),
    )
    has_boilerplate_word = tag not in HEADINGS and not _BOILERPLATE_WORDS.isdisjoint(
        words
    )
    label = ".".join([tag, *_STABLE_PART.findall(names[0])]) if names else tag
    return label[:64], tag in _BOILERPLATE_TAGS or is_hidden or has_boilerplate_word


def _finalize_element(element: Element, page_chars: int, in_article: bool) -> None:
    """Disambiguate unnamed containers by their first child's tag and clear false-positive boilerplate flags."""
    for child in element.children:
        if child.furniture and (
            landmarks := [node for node in child.walk() if node.tag in _LANDMARKS]
        ):
            if in_article and "header" in child.label:
                child.furniture, child.children = False, [
                    node for node in landmarks if node.tag == "h1"
                ]
            elif child.tag in CONTAINERS and any(
                not node.furniture for node in landmarks
            ):
                child.furniture = (
                    "comment" in child.label or 2 * child.chars() <= page_chars
                )
        if child.children:
            _finalize_element(
                child, page_chars, in_article or child.tag in ("article", "main")
            )
            if child.label in CONTAINERS:
                child.label += f":{child.children[0].tag}"
