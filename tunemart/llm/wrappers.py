"""Wrapper induction: infer a union-free regular expression that matches all pages of a site.

Each page is parsed into a wrapper that matches that page. Two wrappers are merged by aligning them
(following Crescenzi, Mecca and Merialdo, 2001): mismatched texts become slots, consecutive repeats
become repeated groups, and terms present on only one side become optional.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher

from xxhash import xxh64_intdigest

from tunemart.llm.markup import END_TAG, StartTag, tokens

TEXT, GROUP = "#text", "#group"
# A text counts as template boilerplate once it appears unchanged in this many distinct articles.
WITNESSES = 3
# Stored wrappers are pruned to this many terms, dropping the rarest. No text is lost, because
# each page supplies its own terms.
MAX_TERMS = 2_000

_LONGEST_GROUP = 4
_ROOT = StartTag("body", frozenset(), "body")
_TEXT, _GROUP = (StartTag(tag, frozenset(), tag) for tag in (TEXT, GROUP))
# These tags are non-semantic, so they are disambiguated by the label of their first child.
_ANONYMOUS = frozenset({"div", "td"})
_LABEL_CHARS = 120


@dataclass(slots=True)
class Term:
    """A wrapper node (element, group or text), with counts over all ``pages`` that contain it."""

    label: str
    children: list["Term"]
    # The text hash if all occurrences are identical; otherwise None, which marks a slot.
    constant: int | None = None
    chars: int = 0
    link_chars: int = 0
    witnesses: Sequence[int] = ()
    pages: int = 1
    optional: bool = False
    repeated: bool = False
    # Only meaningful for single-page wrappers: the start tag and the text block indices.
    start: StartTag = _GROUP
    blocks: list[int] = field(default_factory=list)

    def walk(self) -> Iterator["Term"]:
        """Yield this term and all its descendants, depth first."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += term.children

    def pattern(self) -> str:
        """Render the term as a human-readable regular expression."""
        inner = "".join(child.pattern() for child in self.children)
        if self.label == TEXT:
            inner = "#slot" if self.constant is None else "#fixed"
        elif not self.label.startswith(GROUP):
            name = self.label.partition(">")[0]
            inner = f"<{name}>{inner}</{name.partition('.')[0]}>"
        quantifier = ["", "?", "+", "*"][self.optional + 2 * self.repeated]
        return f"({inner}){quantifier}" if quantifier else inner


def parse_page(html: str) -> tuple[Term, list[str]]:
    """Parse a page into its wrapper and ordered text blocks, omitting empty elements."""
    stack = [Term(_ROOT.label, [], start=_ROOT)]
    blocks = []
    headlines = []
    article_hashes = []
    for token in tokens(html):
        if isinstance(token, StartTag):
            stack.append(Term(token.label, [], start=token))
            continue
        if token is END_TAG:
            term = stack.pop()
            if not term.children and term.start.tag != "article":
                continue
            term.children = _collapse_repeats(term.children)
            if term.start.tag in _ANONYMOUS:
                term.label = f"{term.label}>{term.children[0].label[:_LABEL_CHARS]}"
        else:
            text_stats = _hash_text(token.text), len(token.text), token.link_chars
            term = Term(
                TEXT, [], *text_stats, article_hashes, start=_TEXT, blocks=[len(blocks)]
            )
            blocks.append(token.text)
            if stack[-1].start.tag == "h1":
                headlines.append(token.text)
        parent = stack[-1]
        parent.children.append(term)
        parent.chars += term.chars
        parent.link_chars += term.link_chars
    # Fingerprint the article by its headlines and longest block, so duplicates count only once.
    article_hashes.append(
        _hash_text(" ".join([*headlines, max(blocks, key=len, default="")]))
    )
    stack[0].children = _collapse_repeats(stack[0].children)
    return stack[0], blocks


def generalise(wrapper: Term, other: Term, same_page: bool = False) -> Term:
    """Merge ``other`` into ``wrapper`` in place so it matches both. Do not reuse ``other``."""
    wrapper.chars += other.chars
    wrapper.link_chars += other.link_chars
    wrapper.optional |= other.optional
    wrapper.repeated |= other.repeated
    if same_page:
        wrapper.blocks += other.blocks
    else:
        wrapper.pages += other.pages
    if wrapper.constant != other.constant:
        wrapper.constant, wrapper.witnesses = None, ()
    elif (
        wrapper.constant is not None
        and not same_page
        and len(wrapper.witnesses) < WITNESSES
    ):
        wrapper.witnesses = sorted({*wrapper.witnesses, *other.witnesses})
    if wrapper.children or other.children:
        merged = []
        for left, right in align_terms(wrapper.children, other.children):
            merged.append(
                generalise(left, right, same_page) if left and right else left or right
            )
            merged[-1].optional |= not (left and right)
        wrapper.children = merged
    return wrapper


def align_terms(
    left: list[Term], right: list[Term]
) -> list[tuple[Term | None, Term | None]]:
    """Align two term sequences by label, pairing unmatched terms with ``None``."""
    if _get_labels(left) == _get_labels(right):
        return list(zip(left, right))
    left, right = _match_repeated_groups(left, right), _match_repeated_groups(
        right, left
    )
    pairs = []
    for opcode, i1, i2, j1, j2 in SequenceMatcher(
        None, _get_labels(left), _get_labels(right)
    ).get_opcodes():
        if opcode == "equal":
            pairs += zip(left[i1:i2], right[j1:j2])
        else:
            pairs += [(term, None) for term in left[i1:i2]] + [
                (None, term) for term in right[j1:j2]
            ]
    return pairs


def prune_wrapper(wrapper: Term) -> None:
    """Prune the wrapper in place to the ``MAX_TERMS`` terms that appear on the most pages."""
    terms = sorted(wrapper.walk(), key=lambda term: -term.pages)
    if pruned_ids := set(map(id, terms[MAX_TERMS:])):
        for term in terms[:MAX_TERMS]:
            term.children = [
                child for child in term.children if id(child) not in pruned_ids
            ]


def serialize_wrapper(wrapper: Term) -> str:
    """Serialize a wrapper to JSON, first pruning it in place to bound the size."""

    def encode_term(term: Term) -> list:
        stats = [term.constant, term.chars, term.link_chars, term.witnesses, term.pages]
        return [
            term.label,
            list(map(encode_term, term.children)),
            *stats,
            term.optional,
            term.repeated,
        ]

    prune_wrapper(wrapper)
    return json.dumps(encode_term(wrapper), separators=(",", ":"))


def loads(serialized: str) -> Term:
    """Deserialize a wrapper from the JSON produced by ``serialize_wrapper``."""

    def decode_term(label: str, children: list, *rest) -> Term:
        return Term(label, [decode_term(*child) for child in children], *rest)

    return decode_term(*json.loads(serialized))


def _collapse_repeats(terms: list[Term]) -> list[Term]:
    """Collapse consecutive repeats into repeated terms or groups, shortest patterns first."""
    for size in range(1, _LONGEST_GROUP + 1):
        if len(terms) < 2 * size:
            break
        labels = _get_labels(terms)
        collapsed = []
        start = 0
        while start < len(terms):
            pattern = labels[start : start + size]
            end = start + size
            if labels[end : end + size] != pattern:
                collapsed.append(terms[start])
                start += 1
                continue
            collapsed.append(_group(terms[start:end]))
            while labels[end : end + size] == pattern:
                generalise(
                    collapsed[-1], _group(terms[end : end + size]), same_page=True
                )
                end += size
            collapsed[-1].repeated, start = True, end
        terms = collapsed
    return terms


def _match_repeated_groups(
    terms: list[Term], reference_terms: list[Term]
) -> list[Term]:
    """Group the subsequences of ``terms`` that match a repeated group in ``reference_terms``."""
    patterns = {
        term.label: _get_labels(term.children)
        for term in reference_terms
        if term.label.startswith(GROUP)
    }
    for pattern in filter(None, patterns.values()):
        labels, grouped, start = _get_labels(terms), [], 0
        while start < len(terms):
            size = (
                len(pattern) if labels[start : start + len(pattern)] == pattern else 1
            )
            grouped.append(_group(terms[start : start + size]))
            start += size
        terms = grouped
    return terms


def _group(terms: list[Term]) -> Term:
    if len(terms) == 1:
        return terms[0]
    return Term(
        f"{GROUP}({' '.join(_get_labels(terms))})",
        terms,
        chars=sum(term.chars for term in terms),
        link_chars=sum(term.link_chars for term in terms),
        pages=max(term.pages for term in terms),
    )


def _get_labels(terms: list[Term]) -> list[str]:
    return [term.label for term in terms]


def _hash_text(text: str) -> int:
    return xxh64_intdigest(text.encode())
