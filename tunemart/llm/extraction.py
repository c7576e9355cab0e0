"""Extract the main article text from web pages using per-host wrapper induction.

A wrapper identifies which texts belong to the host's template, which slots contain mostly links,
and where most of the variable text is. Tag and class names such as ``nav`` or ``comments`` cover
the cases that alignment cannot: boilerplate that varies between pages, and single-page hosts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    lower,
    regexp_extract,
    spark_partition_id,
    struct,
)

from tunemart.llm import wrappers
from tunemart.llm.markup import BOILERPLATE_TAGS, BOILERPLATE_WORDS
from tunemart.llm.rows import column_named
from tunemart.llm.tasks import rows_to_columns, map_partitions, split_batches
from tunemart.llm.wrappers import GROUP, TEXT, WITNESSES, Term
from tunemart.scaling.skew import skew_safe_join

_WRAPPER_FIELDS = "host string, part long, wrapper string, pattern string"
# Hosts a task buffers before flushing its wrappers, and partitions combined per first-level merge.
_MAX_HOSTS_IN_MEMORY = 1_000
_PARTS_PER_MERGE = 1_000
_PRUNE_INTERVAL_PAGES = 32

# Constant text on a smaller fraction of pages is more likely a stock phrase than template text.
_TEMPLATE_SHARE = 0.25
_LINK_DENSITY_THRESHOLD = 0.7
_BODY_TEXT_TAGS = frozenset(
    {TEXT, *"p h1 h2 h3 h4 h5 h6 pre blockquote li dt dd td th tr".split()}
)
_FLOW_TAGS = _BODY_TEXT_TAGS - {"td", "tr"} | {GROUP, "ul", "ol", "dl", "figure"}
_CONTENT_TAGS = frozenset({"article", "main"})
_ARTICLE_WORDS = frozenset({"article", "entry", "post", "story"})
_CONTENT_WORDS = _ARTICLE_WORDS | {"body", "content", "main", "text"}
_HEADING_WORDS = frozenset({"head", "header", "title"})
# (multiplier, offset) applied to the weight of an element whose tag or name marks it as content.
_TAG_BONUS, _WORD_BONUS = (4, 500), (2, 100)
# Weight multiplier that favours the region with the headline over others, such as comments.
_HEADLINE_BONUS = 4
# A headline region with less text than this is just a title block, e.g. a headline and byline.
_TITLE_CHARS = 200


class _Context(NamedTuple):
    page_chars: int
    host_pages: int
    in_content: bool


@dataclass(slots=True)
class _Region:
    """A candidate article region, weighted by the mean text length of its slots across the host."""

    term: Term
    parts: list["_Region"]
    weight: float
    has_headline: bool

    def blocks(self) -> list[int]:
        return self.term.blocks + [
            block for region in self.parts for block in region.blocks()
        ]

    def is_flow(self) -> bool:
        """Return whether the region is body text or a title block rather than a container."""
        is_title = (
            self.has_headline
            and self.weight < _TITLE_CHARS
            and not _content_bonus(self.term)
        )
        return is_title or self.term.start.tag in _FLOW_TAGS


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one ``wrapper`` and its ``pattern`` per ``host`` from (url, html) rows.

    Each task aligns the pages in its own partition, so only wrappers are shuffled. The partial
    wrappers are merged in two levels, so that a host spread across many partitions does not
    overload a single task.
    """

    def infer_partition(batches):
        by_host: dict[str, Term] = {}
        for batch in split_batches(batches, "html"):
            partition_id = batch["part"][0].as_py()
            for host, html in zip(batch["host"].to_pylist(), _decoded(batch["html"])):
                page, _ = wrappers.parse_page(html)
                by_host[host] = (
                    wrappers.generalise(by_host[host], page)
                    if host in by_host
                    else page
                )
                if by_host[host].pages % _PRUNE_INTERVAL_PAGES == 1:
                    wrappers.prune_wrapper(by_host[host])
                if len(by_host) == _MAX_HOSTS_IN_MEMORY:
                    yield rows_to_columns(
                        [
                            _serialize_wrapper(name, partition_id, term)
                            for name, term in by_host.items()
                        ]
                    )
                    by_host.clear()
        if by_host:
            yield rows_to_columns(
                [
                    _serialize_wrapper(name, partition_id, term)
                    for name, term in by_host.items()
                ]
            )

    input_df = pages.select(
        _host_column(), _html_column(), spark_partition_id().alias("part")
    )
    partial_df = map_partitions(input_df, infer_partition, _WRAPPER_FIELDS)
    merged_df = _merge_wrappers(partial_df, floor(col("part") / _PARTS_PER_MERGE))
    return _merge_wrappers(merged_df, lit(0)).drop("part")


def extract_main_text(
    pages: DataFrame,
    wrappers_df: DataFrame | None = None,
    keep_columns: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return ``keep_columns`` and the article ``text``, including the headline, per (url, html) row.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single
    space in document order. Wrappers are inferred from the pages unless ``wrappers_df`` is given.
    Content that a wrapper does not cover is classified using the page alone.

    Null or empty html produces an empty text. Pages without a usable url are grouped under an
    empty host name. Duplicate rows produce identical texts, and duplicate articles are not
    mistaken for template text. Columns outside ``keep_columns`` are ignored, and an existing
    ``text`` column is replaced.
    """
    wrappers_df = infer_wrappers(pages) if wrappers_df is None else wrappers_df
    passthrough = struct(
        *(column_named(name) for name in keep_columns if name.lower() != "text")
    )
    input_df = pages.select(passthrough.alias("kept"), _host_column(), _html_column())

    def extract_partition(batches):
        load_wrapper = lru_cache(_MAX_HOSTS_IN_MEMORY)(wrappers.loads)
        for batch in split_batches(batches, "html"):
            pairs = zip(_decoded(batch["html"]), batch["wrapper"].to_pylist())
            texts = [
                extract_page_text(html, serialized and load_wrapper(serialized))
                for html, serialized in pairs
            ]
            yield {"kept": batch["kept"], "text": texts}

    joined_df = skew_safe_join(
        input_df, wrappers_df.select("host", "wrapper"), "host", "left"
    ).drop("host")
    schema = f"{input_df.select('kept').schema.toDDL()}, text string"
    return map_partitions(joined_df, extract_partition, schema).select("kept.*", "text")


def extract_page_text(html: str, wrapper: Term | None = None) -> str:
    """Extract the article text from a single page."""
    page, blocks = wrappers.parse_page(html)
    wrapper = wrapper or page
    regions = _extract_regions(
        page, wrapper, _Context(page.chars, wrapper.pages, in_content=False)
    )
    selected = _find_article(page, regions, page.chars)
    return " ".join(
        blocks[block]
        for block in sorted(chain(*(region.blocks() for region in selected)))
    )


def _host_column() -> Column:
    host_pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
    url = lower(coalesce(col("url").cast("string"), lit("")))
    return regexp_extract(url, host_pattern, 1).alias("host")


def _html_column() -> Column:
    return coalesce(col("html").cast("string"), lit("")).cast("binary").alias("html")


def _decoded(pages: pa.Array) -> Iterator[str]:
    return (html.decode(errors="replace") for html in pages.to_pylist())


def _serialize_wrapper(host: str, partition_id: int, wrapper: Term) -> dict:
    serialized = wrappers.serialize_wrapper(wrapper)
    return {
        "host": host,
        "part": partition_id,
        "wrapper": serialized,
        "pattern": wrapper.pattern(),
    }


def _merge_wrappers(partial_df: DataFrame, merge_key: Column) -> DataFrame:
    """Merge partial wrappers by host and ``merge_key``, which becomes the new ``part``."""

    def merge_groups(batches):
        rows = chain.from_iterable(
            batch.to_pylist() for batch in split_batches(batches, "wrapper")
        )
        for key, group in groupby(rows, itemgetter("host", "into")):
            terms = (wrappers.loads(row["wrapper"]) for row in group)
            yield _serialize_wrapper(*key, reduce(_generalise_within_bounds, terms))

    def merge_partition(batches):
        rows = merge_groups(batches)
        while chunk := list(islice(rows, _MAX_HOSTS_IN_MEMORY)):
            yield rows_to_columns(chunk)

    partitioned_df = (
        partial_df.drop("pattern")
        .withColumn("into", merge_key)
        .repartition("host", "into")
    )
    sorted_df = partitioned_df.sortWithinPartitions("host", "into", "part", "wrapper")
    return map_partitions(sorted_df, merge_partition, _WRAPPER_FIELDS)


def _generalise_within_bounds(wrapper: Term, other: Term) -> Term:
    wrappers.prune_wrapper(wrappers.generalise(wrapper, other))
    return wrapper


def _extract_regions(parent: Term, wrapper: Term, context: _Context) -> list[_Region]:
    """Align a page's terms with the wrapper, filtering out template text, menus and boilerplate."""
    regions = []
    for wrapper_term, term in wrappers.align_terms(wrapper.children, parent.children):
        if term is None:
            continue
        wrapper_term = wrapper_term or term
        tag = term.start.tag
        if tag == TEXT:
            is_common = wrapper_term.pages >= _TEMPLATE_SHARE * context.host_pages
            if (
                len(wrapper_term.witnesses) < WITNESSES
                or not is_common
                or wrapper.repeated
            ):
                weight = (
                    wrapper_term.chars - wrapper_term.link_chars
                ) / wrapper_term.pages
                regions.append(_Region(term, [], weight, has_headline=False))
            continue
        is_article = tag in _CONTENT_TAGS or not term.start.words.isdisjoint(
            _ARTICLE_WORDS
        )
        child_context = context._replace(in_content=True) if is_article else context
        if _is_boilerplate(term, child_context):
            continue
        children = _extract_regions(term, wrapper_term, child_context)
        weight = sum(child.weight for child in children)
        has_headline = tag == "h1" or any(child.has_headline for child in children)
        is_empty_or_menu = not children or (
            not has_headline and _is_menu(wrapper_term, tag, children)
        )
        if is_empty_or_menu and tag not in _CONTENT_TAGS:
            continue
        if bonus := _content_bonus(term):
            weight = weight * bonus[0] + bonus[1]
        regions.append(_Region(term, children, weight, has_headline))
    return regions


def _content_bonus(term: Term) -> tuple[int, int] | None:
    tag, words, _ = term.start
    if tag in _CONTENT_TAGS:
        return _TAG_BONUS
    return (
        _WORD_BONUS if words & _CONTENT_WORDS and not words & _HEADING_WORDS else None
    )


def _is_menu(wrapper_term: Term, tag: str, children: list[_Region]) -> bool:
    """Return whether an element is link-dense across the host, and link-dense or all headings here."""
    if (
        tag in _BODY_TEXT_TAGS
        or wrapper_term.link_chars <= _LINK_DENSITY_THRESHOLD * wrapper_term.chars
    ):
        return False
    link_chars = sum(child.term.link_chars for child in children)
    only_headings = all(
        child.term.start.tag in ("h2", "h3", "h4", "h5", "h6") for child in children
    )
    return only_headings or link_chars > _LINK_DENSITY_THRESHOLD * sum(
        child.term.chars for child in children
    )


def _is_boilerplate(term: Term, context: _Context) -> bool:
    """Return whether an element has a boilerplate tag or name and does not enclose the article."""
    tag, words, _ = term.start
    if tag not in BOILERPLATE_TAGS and words.isdisjoint(BOILERPLATE_WORDS):
        return False
    subtree_tags = {node.start.tag for node in term.walk()}
    if {tag} & BOILERPLATE_TAGS | words & BOILERPLATE_WORDS == {
        "header"
    } and context.in_content:
        return "h1" not in subtree_tags
    has_body = "article" in subtree_tags or (
        "p" in subtree_tags and tag in ("div", "form", "section")
    )
    is_layout_container = (
        "h1" in subtree_tags and has_body and 2 * term.chars > context.page_chars
    )
    return not is_layout_container and "main" not in subtree_tags


def _find_article(
    parent: Term, regions: list[_Region], page_chars: int
) -> list[_Region]:
    """Recurse to the smallest element that contains both the headline and most of the text."""
    flow_regions = [region for region in regions if region.is_flow()]
    containers = [region for region in regions if not region.is_flow()]
    if parent.start.tag == "article" or not containers:
        return regions
    best = max(
        containers,
        key=lambda region: region.weight * _HEADLINE_BONUS**region.has_headline,
    )
    is_whole_page = parent.chars == page_chars and parent.start.tag != "main"
    if best.weight <= sum(
        region.weight for region in flow_regions if not region.has_headline
    ):
        return flow_regions if is_whole_page else regions
    inner_regions = _find_article(best.term, best.parts, page_chars)
    headlines = [
        region for region in regions if region.has_headline and not best.has_headline
    ]
    if is_whole_page:
        return [region for region in headlines if region.is_flow()] + inner_regions
    if headlines:
        return regions
    return (
        inner_regions
        if best.term.start.tag == "article"
        else flow_regions + inner_regions
    )
