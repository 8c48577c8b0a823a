"""Main text extraction from web pages, based on line-block text density.

Markup is stripped, along with any boilerplate identified by tags or attributes, such as menus,
footers and adverts. This leaves one line per text block, with blank lines between unrelated
containers. Text density is the sum of text lengths over a sliding window of lines. The main text
starts where the density rises sharply and ends where it drops back to zero.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from clubmart.llm.batches import make_text_udf
from clubmart.llm.columns import valid_text, with_struct_fields
from clubmart.llm.markup import tokenize_html

WINDOW_LINES = 3
# Density threshold in characters per window, capped at half the peak for pages with little text.
SURGE_CHARACTERS = 100

# HTML tags grouped by role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | set(
    "article body center div html main section".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = set(
    "address blockquote br caption dd details dl dt fieldset figcaption figure hgroup hr legend li "
    "ol p pre summary table tbody td tfoot th thead tr ul".split()
).union(_CONTAINER_TAGS, _HEADING_TAGS)
# Open blocks that each start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "disqus foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo recommended related replies reply respond share sharing side "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def extract_main_text(
    pages: DataFrame,
    window_lines: int = WINDOW_LINES,
    density_threshold: int = SURGE_CHARACTERS,
) -> DataFrame:
    """Add the main ``text`` of each page's ``html``, and its length in code points as ``n_chars``.

    Existing columns with these names are overwritten. Character references are decoded, whitespace
    within a block is collapsed, and blocks are joined by newlines in document order. Null, empty
    and boilerplate-only pages produce empty text. Unclosed and unmatched tags are tolerated at any
    depth. Duplicate rows are preserved, and no shuffle is required.
    """

    def extract(htmls: pa.Array) -> list[tuple]:
        texts = (
            main_text(html, window_lines, density_threshold)
            for html in htmls.to_pylist()
        )
        return [(text, len(text)) for text in texts]

    extract_udf = make_text_udf("text string, n_chars long", extract)
    return with_struct_fields(pages, extract_udf(valid_text("html")))


def main_text(
    html: str,
    window_lines: int = WINDOW_LINES,
    density_threshold: int = SURGE_CHARACTERS,
) -> str:
    """Extract the main text of one page."""
    regions = _split_into_regions(_extract_content_lines(html), window_lines)
    return "\n".join(
        line.text for line in _select_main_lines(regions, density_threshold)
    )


@dataclass(eq=False)
class _Element:
    tag: str
    names: str = ""
    parent: _Element | None = None
    # The nearest enclosing element of each kind, which may be this element.
    block: _Element | None = None
    container: _Element | None = None
    article: _Element | None = None
    is_unread: bool = False
    is_link: bool = False
    is_furniture: bool = False
    # Aggregated over this element and all its descendants.
    characters: int = 0
    has_landmark: bool = False


class _Line(NamedTuple):
    text: str
    block: _Element
    # Zero for a line with high link density, unless it is the headline.
    length: int


class _TextRegion(NamedTuple):
    """The lines between two zero-density gaps, and their peak density."""

    lines: list[_Line]
    peak: int


class _BlockTextParser:
    """Parses HTML into blocks, each a list of (text fragment, enclosing element) pairs."""

    def __init__(self, html: str):
        self._current = _Element("")
        self._current.block = self._current.container = self._current
        self._open_tags = Counter()
        self.elements = [self._current]
        self.blocks: list[list[tuple[str, _Element]]] = [[]]
        for token in tokenize_html(html.lstrip("\N{BYTE ORDER MARK}")):
            if isinstance(token, str):
                self._read(token)
            elif token.attributes is None:
                self._close(token.name)
            else:
                self._open(*token)

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS:
            self._break_line()
            while (
                open_tag := self._current.block.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
        elif tag == "a":
            self._close(tag)
        if tag not in _VOID_TAGS:
            self._current = _create_child_element(self._current, tag, attributes)
            self.elements.append(self._current)
            self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        while self._open_tags[tag]:
            closed, self._current = self._current, self._current.parent
            self._open_tags[closed.tag] -= 1
            if closed.tag in _BLOCK_TAGS:
                self._break_line()
            if closed.tag == tag:
                break

    def _read(self, text: str) -> None:
        if not self._current.is_unread:
            self.blocks[-1].append((text, self._current))
            if not self._current.is_link:
                self._current.characters += len(text.strip())

    def _break_line(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])


def _create_child_element(
    parent: _Element, tag: str, attributes: dict[str, str]
) -> _Element:
    child = _Element(tag, attributes.get("class") or "", parent)
    child.block = child if tag in _BLOCK_TAGS else parent.block
    # Treat a table cell that contains blocks as a layout container.
    enclosing_container = parent.block if parent.block.tag == "td" else parent.container
    child.container = child if tag in _CONTAINER_TAGS else enclosing_container
    is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
    child.article = parent.article or (child if is_article else None)
    child.is_link = parent.is_link or (tag == "a" and "href" in attributes)
    child.is_unread = parent.is_unread or tag in _IGNORED_TAGS
    child.has_landmark = tag in ("h1", "main")
    boilerplate_markers = {tag} & _BOILERPLATE_TAGS
    if attributes:
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        child.is_unread |= bool(is_hidden) and tag not in ("html", "body")
        if tag not in _HEADING_TAGS and tag not in ("html", "body", "main"):
            attr_text = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role")
            )
            boilerplate_markers |= _BOILERPLATE_KEYWORDS.intersection(
                map(str.lower, _NAME_WORD.findall(attr_text))
            )
    # Keep an article's header, which holds its headline. Treat nested articles as user comments.
    if parent.article:
        boilerplate_markers.discard("header")
    child.is_furniture = bool(boilerplate_markers) or (
        tag == "article" and parent.article is not None
    )
    return child


def _extract_content_lines(html: str) -> list[_Line]:
    parser = _BlockTextParser(html)
    root, *elements = parser.elements
    for element in reversed(elements):
        element.parent.characters += element.characters
        element.parent.has_landmark |= element.has_landmark
    for element in elements:
        # Page-level wrappers, such as an enclosing form or "with-sidebar" div, are not boilerplate.
        is_wrapper = element.has_landmark and 2 * element.characters > root.characters
        element.is_furniture = (
            element.parent.is_furniture or element.is_furniture > is_wrapper
        )

    lines = []
    for fragments in parser.blocks:
        fragments = [
            (data, element) for data, element in fragments if not element.is_furniture
        ]
        if text := " ".join("".join(data for data, _ in fragments).split()):
            link_chars = sum(
                len(data.strip()) for data, element in fragments if element.is_link
            )
            block = fragments[0][1].block
            is_prose = 3 * link_chars <= 2 * len(text) or block.tag == "h1"
            lines.append(_Line(text, block, len(text) * is_prose))
    return lines


def _in_related_containers(line: _Line, other_line: _Line) -> bool:
    """Check whether two lines share an article or container, or are in similar sibling ones."""
    if line.block.article or other_line.block.article:
        return line.block.article is other_line.block.article
    left = line.block.container
    right = other_line.block.container
    are_paragraphs = line.block is left and other_line.block is right
    are_similar = (left.parent, left.tag, left.names) == (
        right.parent,
        right.tag,
        right.names,
    )
    return left is right or (
        are_similar and bool(left.names or are_paragraphs or left.tag == "section")
    )


def _split_into_regions(lines: list[_Line], window_lines: int) -> list[_TextRegion]:
    """Sum text lengths over a sliding window of lines, and split wherever the sum is zero."""
    padded: list[_Line | None] = []
    for previous, line in zip([None, *lines], lines):
        if previous and not _in_related_containers(previous, line):
            padded += [None] * window_lines
        padded.append(line)
    prefix_sums = [0] * window_lines + list(
        accumulate(line.length if line else 0 for line in padded)
    )
    densities = [
        end - start for start, end in zip(prefix_sums, prefix_sums[window_lines:])
    ]
    regions = []
    for has_text, group in groupby(
        zip(padded, densities), key=lambda pair: pair[1] > 0
    ):
        if has_text:
            region_lines, region_densities = zip(*group)
            region_lines = [line for line in region_lines if line]
            while not region_lines[-1].length and region_lines[-1].block.tag != "p":
                region_lines.pop()
            regions.append(_TextRegion(region_lines, max(region_densities)))
    return regions


def _select_main_lines(
    regions: list[_TextRegion], density_threshold: int
) -> list[_Line]:
    """Return the lines of the top-scoring region, its headline, and related regions across gaps."""
    if not regions:
        return []
    threshold = min(density_threshold, max(region.peak for region in regions) / 2)
    scores = []
    headline_index = None
    headline_indices = {}
    for index, (lines, peak) in enumerate(regions):
        if any(line.block.tag == "h1" for line in lines):
            headline_index = index
        in_article = lines[0].block.article is not None
        is_candidate = peak >= threshold or in_article
        # Favour articles and the first candidate at or after a headline over text length alone.
        boost = (
            1
            + 9 * (headline_index is not None)
            + 90 * in_article * (1 + 9 * (headline_index == index))
        )
        scores.append(is_candidate * boost * sum(line.length for line in lines))
        if is_candidate:
            headline_indices[index], headline_index = headline_index, None

    main_index = scores.index(max(scores))
    first_line = regions[main_index].lines[0]
    related = [
        i
        for i, region in enumerate(regions)
        if _in_related_containers(first_line, region.lines[0])
    ]
    main_container = first_line.block.article or first_line.block.container
    main_lines = [
        line
        for index, (lines, _) in enumerate(
            regions[related[0] : related[-1] + 1], related[0]
        )
        if _in_related_containers(first_line, lines[0])
        or lines[0].block.container.parent is main_container
        for line in lines
    ]
    if (
        headline_indices[main_index] is not None
        and headline_indices[main_index] == related[0] - 1
    ):
        return [
            line
            for line in regions[headline_indices[main_index]].lines
            if line.block.tag == "h1"
        ] + main_lines
    return main_lines
