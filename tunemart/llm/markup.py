"""Tokenize possibly malformed HTML into a balanced stream of block tags and text blocks."""

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Tags beyond this depth still end the current text block but do not open an element.
MAX_NESTING_DEPTH = 100

_NON_RENDERED_TAGS = "script|style|title|textarea|noscript|iframe|template"
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?"
    rf"|({_NON_RENDERED_TAGS})(?=[\s/>]).*?(?:</\1[^>]*>|\Z)"
    r"""|(/?[a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?)""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|id|role|hidden|style", re.IGNORECASE)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# In class names, short numbers distinguish layout columns, while long ones are usually page ids.
_SHORT_NUMBER_PATTERN = re.compile(r"(?<!\d)\d\d?(?!\d)")

_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
_IGNORED_TAGS = frozenset(
    "area base col embed hr img input link meta param source track wbr html head body".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that can appear inside a paragraph without closing it.
_PHRASING_TAGS = _INLINE_TAGS | frozenset(
    "button input label select option svg path math picture".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

# Tags, and words in a class, id or role, that indicate boilerplate rather than article content.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright cta disclaimer discussion "
    "disqus feedback foot footer gdpr header hidden login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo reactions recommended related "
    "replies reply respond responses share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar trending widget".split()
)
_INLINE_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement hidden promo sponsored".split()
)


class StartTag(NamedTuple):
    """An element's start tag, with the words from its class, id and role attributes."""

    tag: str
    words: frozenset[str]
    label: str


class TextBlock(NamedTuple):
    """A block of whitespace-normalised text and the number of its characters inside links."""

    text: str
    link_chars: int


END_TAG = None


def tokens(html: str) -> Iterator[StartTag | TextBlock | None]:
    """Yield start tags, text blocks and a matching ``END_TAG`` for every start tag.

    Scripts, styles and comments are dropped, and inline tags are flattened into the surrounding
    text. End tags that are optional in HTML or missing from a truncated page are inserted;
    unmatched end tags are ignored.
    """
    parts = iter(_MARKUP_PATTERN.split(html))
    open_tags = []
    text_buffer = [next(parts)]
    link_chars = 0
    in_link = False
    for _, name, attributes, trailing_text in zip(parts, parts, parts, parts):
        if name:
            is_closing = name[0] == "/"
            start = _start(name, _relevant_attributes(attributes))
            tag = start.tag
            if tag == "a":
                in_link = not is_closing and "href" in attributes.lower()
            if tag == "br":
                text_buffer.append(" ")
            elif tag not in _INLINE_TAGS or (
                tag in open_tags if is_closing else _is_inline_boilerplate(start)
            ):
                if text := " ".join("".join(map(unescape, text_buffer)).split()):
                    yield TextBlock(text, min(link_chars, len(text)))
                    in_link = False
                text_buffer, link_chars = [], 0
                for _ in range(_count_closed_elements(open_tags, tag, is_closing)):
                    open_tags.pop()
                    yield END_TAG
                skip_start = (
                    is_closing or tag in _IGNORED_TAGS or attributes.endswith("/")
                )
                if not skip_start and len(open_tags) < MAX_NESTING_DEPTH:
                    open_tags.append(tag)
                    yield start
        if trailing_text:
            text_buffer.append(trailing_text)
            link_chars += in_link and len(trailing_text)
    if text := " ".join("".join(map(unescape, text_buffer)).split()):
        yield TextBlock(text, min(link_chars, len(text)))
    yield from [END_TAG] * len(open_tags)


def _relevant_attributes(attributes: str) -> str:
    return (
        attributes
        if attributes and _RELEVANT_ATTRIBUTE_PATTERN.search(attributes)
        else ""
    )


@lru_cache(maxsize=4096)
def _start(name: str, attributes: str) -> StartTag:
    tag = name.lstrip("/").lower()
    words = set()
    numbers = []
    for key, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes):
        key, value = key.lower(), "".join(value_groups)
        # A heading's id is usually generated from its text, so it does not indicate its role.
        if key in ("class", "role") or (key == "id" and tag not in _HEADING_TAGS):
            words.update(word.lower() for word in _NAME_PART_PATTERN.findall(value))
            numbers += _SHORT_NUMBER_PATTERN.findall(value) if key == "class" else []
        elif key == "hidden" or (
            key == "style" and "display:none" in value.replace(" ", "")
        ):
            words.add("hidden")
    return StartTag(tag, frozenset(words), ".".join([tag, *sorted(words), *numbers]))


def _is_inline_boilerplate(start: StartTag) -> bool:
    return start.tag not in _IGNORED_TAGS and not start.words.isdisjoint(
        _INLINE_BOILERPLATE_WORDS
    )


def _count_closed_elements(open_tags: list[str], tag: str, is_closing: bool) -> int:
    if is_closing:
        return open_tags[::-1].index(tag) + 1 if tag in open_tags else 0
    n_closed = 0
    if tag not in _PHRASING_TAGS:
        for open_tag in reversed(open_tags):
            is_leaf = (
                open_tag == "p" or open_tag in _HEADING_TAGS or open_tag in _INLINE_TAGS
            )
            if not is_leaf and open_tag not in _IMPLIED_END_TAGS.get(tag, ()):
                break
            n_closed += 1
    return n_closed
