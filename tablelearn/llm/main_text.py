"""Main text extraction from web pages, based on line-level text density.

Stripping the markup leaves one line per text block, with blank lines in place of layout tags. Line
lengths are summed over a sliding window to give a text density curve. Body text appears as a dense
range: the density crosses a threshold where an article begins and drops to zero where it ends.

Pages are often minified, so lines are derived from tags rather than line breaks in the source.
Elements marked up as boilerplate (menus, ads, etc.) are removed along with scripts and styles,
unless they wrap the whole article, as a page-wide form or an unclosed menu does.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablelearn.llm.batches import as_strings, with_computed_columns

WINDOW_LINES = 3
DENSITY_THRESHOLD_CHARS = 80
# Minimum size, relative to the largest dense range, to keep a range outside the article container.
MIN_DENSE_RANGE_RATIO = 0.5
# Maximum number of nested boilerplate elements to unwrap when searching for the article.
MAX_WRAPPERS = 8

# HTML elements grouped by role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address blockquote br caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p "
    "pre summary td th tr ul".split()
)
_CONTENT_TAGS = frozenset("article main".split())
_CONTAINER_TAGS = frozenset("aside center div form section table".split())
_LAYOUT_TAGS = (
    _CONTENT_TAGS | _CONTAINER_TAGS | frozenset("body footer header nav".split())
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe menu nav noscript object script "
    "select style svg template textarea title video".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": (_BLOCK_TAGS | _LAYOUT_TAGS) - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Boilerplate keywords in a class, id or role, and qualifiers that cancel a match ("has-sidebar").
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice popup promo related replies share sidebar social sponsor "
    "sponsored subscribe".split()
)
_QUALIFIERS = frozenset("category has no tag with without".split())
# Keywords that identify an article's own header, which contains the headline.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{500,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def with_main_text(
    pages: DataFrame,
    window_lines: int = WINDOW_LINES,
    threshold_chars: int = DENSITY_THRESHOLD_CHARS,
    html_col: str = "html",
) -> DataFrame:
    """Add ``blocks``, the headings, paragraphs and other blocks of each page's main text.

    Blocks are in document order and trimmed, with character references decoded and whitespace
    collapsed. Null and boilerplate-only pages have no blocks. Malformed HTML is parsed on a
    best-effort basis. Each page is parsed in full, independently and without a shuffle, so
    duplicate rows are preserved and empty input returns an empty result.
    """

    def extract_blocks(page: str, extractor: _LineExtractor) -> list[str]:
        lines = extractor.lines_of(page)
        lengths = [line.length for line in lines]
        ranges = find_text_ranges(
            lengths, window_lines, threshold_chars, extractor.headline, extractor.story
        )
        return [
            line.text
            for start, stop in ranges
            for line in lines[start:stop]
            if line.length
        ]

    def has_enough_text(blocks: Sequence[str]) -> bool:
        return sum(map(len, blocks)) >= threshold_chars

    def extract_page(page: str) -> list[str]:
        extractor = _LineExtractor(window_lines)
        blocks = extract_blocks(page, extractor)
        if (
            extractor.headline is not None
            or has_enough_text(blocks)
            or not extractor.wrappers
        ):
            return blocks
        fallback_blocks = extract_blocks(
            page, _LineExtractor(window_lines, unmarked=extractor.wrappers)
        )
        return fallback_blocks if has_enough_text(fallback_blocks) else blocks

    def extract_batch(html_batch: pa.Array) -> list[list[list[str]]]:
        return [[extract_page(page) for page in as_strings(html_batch)]]

    return with_computed_columns(
        pages, [html_col], "blocks array<string>", extract_batch
    )


def find_text_ranges(
    lengths: Sequence[int],
    window: int,
    surge: int,
    headline: int | None = None,
    get_article_lines: Callable[[int, int], Collection[int]] = range,
) -> list[tuple[int, int]]:
    """Return the line ranges that contain body text, given the length of each line.

    Ranges are separated by at least ``window`` blank lines. A range is dense if its sliding window
    sum reaches the threshold ``surge``, or the page's maximum if that is lower. The range with the
    ``headline`` line always counts as dense and is kept regardless of size. ``get_article_lines``
    maps the largest range to the article's line indices. Dense ranges that overlap those lines are
    kept; the rest are kept only if they are large enough relative to the largest.
    """
    if not any(lengths):
        return []
    density = np.convolve([*lengths, 0], np.ones(window, int))
    headline_indices = (
        [headline] if headline in range(len(lengths)) and lengths[headline] else []
    )
    dense_indices = [
        *headline_indices,
        *np.flatnonzero(density >= min(surge, density.max())),
    ]
    gaps = [-1, *np.flatnonzero(density == 0).tolist()]
    spans = [
        (gaps[index - 1] + 1, gaps[index] - window + 1)
        for index in np.unique(np.searchsorted(gaps, dense_indices))
    ]
    sizes = {(start, stop): sum(lengths[start:stop]) for start, stop in spans}
    largest = max(spans, key=sizes.get)
    min_size = MIN_DENSE_RANGE_RATIO * sizes[largest]
    article_lines = {headline, *get_article_lines(*largest)}
    return [
        span
        for span in spans
        if sizes[span] >= min_size or not article_lines.isdisjoint(range(*span))
    ]


class _Line(NamedTuple):
    """A text block, its contribution to the text density, and its enclosing elements."""

    text: str = ""
    length: int = 0
    content: str = ""
    article: int = 0
    layout: int = 0


class _Element(NamedTuple):
    """An open element and the context inherited by its text.

    Element IDs (``number``) start at 1. ``block``, ``content``, ``article`` and ``layout`` are the
    innermost element of each kind, and ``marks`` holds the IDs of enclosing boilerplate elements.
    """

    tag: str = ""
    block: str = ""
    content: str = ""
    article: int = 0
    layout: int = 0
    marks: tuple[int, ...] = ()
    is_link: bool = False
    first_line: int = 0
    number: int = 0


class _LineExtractor(HTMLParser):
    """Parses one page into lines and records the line index of the ``headline``.

    Elements whose IDs are in ``unmarked`` are not treated as boilerplate.
    """

    def __init__(self, window: int, unmarked: Collection[int] = ()) -> None:
        super().__init__()
        self.headline: int | None = None
        self._window = window
        self._unmarked = unmarked
        self._elements = 0
        self._is_set_off = False
        self._lines: list[_Line] = []
        self._last_text = 0
        self._parts: list[str] = []
        self._link_chars = 0
        self._open = [_Element()]
        self._open_counts: Counter[str] = Counter()
        self._headings: list[_Element] = []
        self._layout_parents: dict[int, int] = {}
        self._certain_marks: set[int] = set()
        self._hidden_chars: Counter[tuple[int, ...]] = Counter()

    @property
    def wrappers(self) -> tuple[int, ...]:
        """IDs of the possibly misclassified headline wrappers that exclude the most text."""
        candidates = filter(
            self._certain_marks.isdisjoint,
            (heading.marks for heading in self._headings),
        )
        return max(
            candidates,
            key=lambda boilerplate_ids: self._hidden_chars[boilerplate_ids],
            default=(),
        )

    def lines_of(self, page: str) -> list[_Line]:
        """Parse a page into lines, blanking any outside the headline's article or main element.

        Articles next to or nested in one with a headline are also blanked, as teasers or comments.
        """
        # Unlike browsers, HTMLParser rejects unknown marked sections and overlong numeric references.
        self.feed(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", page.replace("<![", "<! [")))
        self.close()
        self._end_line()
        headlines = [heading for heading in self._headings if not heading.marks]
        if article_ids := {
            headline.article for headline in headlines if headline.article
        }:
            return [
                line if line.article in article_ids else _Line() for line in self._lines
            ]
        if any(headline.content for headline in headlines):
            return [line if line.content else _Line() for line in self._lines]
        return self._lines

    def story(self, start: int, stop: int) -> list[int]:
        """Return line indices in ``<main>`` or the common container of the headline and this range.

        The page root counts as that container only if it directly contains the headline.
        """
        subtree_ids = set()
        if self.headline in range(len(self._lines)) and self._lines[self.headline].text:
            headline = self._lines[self.headline]
            layout_ids = [
                line.layout
                for line in (headline, *self._lines[start:stop])
                if line.text
            ]
            # IDs follow document order, so an ancestor of the last element whose ID is no greater
            # than the first element's is a common ancestor of them all.
            container_id = max(layout_ids)
            first_id = min(layout_ids)
            while container_id > first_id:
                container_id = self._layout_parents[container_id]
            if container_id or not headline.layout:
                subtree_ids.add(container_id)
            for element_id, parent_id in self._layout_parents.items():
                if parent_id in subtree_ids:
                    subtree_ids.add(element_id)
        return [
            index
            for index, line in enumerate(self._lines)
            if line.length and (line.content == "main" or line.layout in subtree_ids)
        ]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block, ()):
            self.handle_endtag(self._open[-1].block)
        parent = self._open[-1]
        is_block = tag in _BLOCK_TAGS or tag in _LAYOUT_TAGS
        if is_block:
            self._end_line()
            self._leave_blanks(tag, parent)
        if tag in _VOID_TAGS:
            return
        self._elements += 1
        # A section is part of an article rather than its container, even if it holds the headline.
        if is_layout := tag in _LAYOUT_TAGS and tag not in ("body", "section"):
            self._layout_parents[self._elements] = parent.layout
        element = _Element(
            tag,
            block=tag if is_block else parent.block,
            content=tag if tag in _CONTENT_TAGS else parent.content,
            article=self._elements if tag == "article" else parent.article,
            layout=self._elements if is_layout else parent.layout,
            marks=self._marks(tag, dict(attrs), parent),
            is_link=tag == "a" or parent.is_link,
            first_line=len(self._lines),
            number=self._elements,
        )
        self._open.append(element)
        self._open_counts[tag] += 1
        if tag == "h1":
            self._headings.append(element)
            if not element.marks:
                self.headline, self._is_set_off = len(self._lines), False

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _LAYOUT_TAGS:
            self._end_line()
        while self._open_counts[tag]:
            if self._open[-1].tag == self._open[-1].block:
                self._end_line()
            closed = self._open.pop()
            self._open_counts[closed.tag] -= 1
            if self._is_gap_in_story(closed):
                del self._lines[closed.first_line - 1 :]
            elif not closed.marks:
                self._set_off_story(closed)
                self._leave_blanks(closed.tag, self._open[-1])
            if closed.tag == tag:
                if tag in _BOILERPLATE_TAGS and tag != "form":
                    self._certain_marks.add(closed.number)
                break

    def handle_data(self, data: str) -> None:
        if boilerplate_ids := self._open[-1].marks:
            self._hidden_chars[boilerplate_ids] += len(data.strip())
        else:
            self._parts.append(data)
            if self._open[-1].is_link:
                self._link_chars += len(" ".join(data.split()))

    def _marks(
        self, tag: str, attrs: dict[str, str | None], parent: _Element
    ) -> tuple[int, ...]:
        """Return the boilerplate element IDs that apply to the newly opened element."""
        if tag in ("html", "body", "main"):
            return () if tag == "main" else parent.marks
        if "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style") or ""):
            self._certain_marks.add(self._elements)
        elif self._elements in self._unmarked or not _is_boilerplate(
            tag, attrs, parent
        ):
            return parent.marks
        return (*parent.marks, self._elements)[:MAX_WRAPPERS]

    def _is_gap_in_story(self, closed: _Element) -> bool:
        """Return whether ``closed`` is a mid-article container with no text, e.g. an image or ad."""
        parent = self._open[-1]
        if (
            self.headline is None
            or self._is_set_off
            or parent.marks
            or parent.content == "article"
        ):
            return False
        is_mid_article = (
            parent.first_line <= self.headline <= self._last_text < closed.first_line
        )
        return (
            is_mid_article
            and closed.tag in _CONTAINER_TAGS
            and parent.tag not in ("", "html", "body")
        )

    def _end_line(self) -> None:
        """Flush buffered text to a line. Outside an article, a line of mostly links is blank."""
        if text := " ".join("".join(self._parts).split()):
            parent = self._open[-1]
            is_menu = parent.content != "article" and 2 * self._link_chars > len(text)
            length = 0 if is_menu else len(text)
            self._last_text = len(self._lines)
            self._lines.append(
                _Line(text, length, parent.content, parent.article, parent.layout)
            )
        self._parts, self._link_chars = [], 0

    def _set_off_story(self, closed: _Element) -> None:
        """Pad the innermost layout element with the headline and more text, as for an article."""
        if self.headline is None or self._is_set_off or closed.content == "article":
            return
        if (
            closed.tag in _LAYOUT_TAGS
            and closed.first_line <= self.headline < self._last_text
        ):
            padding = [_Line()] * self._window
            self._lines[closed.first_line :] = [
                *padding,
                *self._lines[closed.first_line :],
                *padding,
            ]
            self.headline, self._is_set_off = self.headline + self._window, True

    def _leave_blanks(self, tag: str, parent: _Element) -> None:
        """Append one blank line for a layout tag, or a full window at an article boundary."""
        if tag in _LAYOUT_TAGS and not parent.marks and parent.content != "article":
            self._lines += [_Line()] * (self._window if tag in _CONTENT_TAGS else 1)


def _is_boilerplate(tag: str, attrs: dict[str, str | None], parent: _Element) -> bool:
    """Return whether an element is boilerplate. Article headers hold the headline, so are exempt."""
    matches = {tag} & _BOILERPLATE_TAGS
    is_in_article = bool(parent.content)
    if attrs:
        for name in " ".join(
            attrs.get(key) or "" for key in ("class", "id", "role")
        ).split():
            tokens = [word.lower() for word in _NAME_WORD.findall(name)]
            if _QUALIFIERS.isdisjoint(tokens):
                matches.update(_BOILERPLATE_WORDS.intersection(tokens))
                is_in_article |= not _ARTICLE_WORDS.isdisjoint(tokens)
    return bool(matches - {"header"} if is_in_article else matches)
