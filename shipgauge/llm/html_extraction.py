"""Extract the main text of web pages using line-based text density.

Markup is stripped so that every block element ends a line. Text lengths are summed over a sliding
window of lines: the sum rises sharply where an article begins and drops to zero where it ends.
Elements marked up as boilerplate are removed along with their text, because an advert or a comment
next to the article is as dense as the article itself. Names can be misleading, though: a form or a
``sidebar-right`` that contains the page's headline and most of its text is a wrapper, and is kept.
"""

import re
from collections import Counter
from collections.abc import Container, Iterator
from functools import partial
from html import unescape
from itertools import accumulate, chain, groupby
from typing import NamedTuple

from pyspark.sql import DataFrame

from shipgauge.llm.documents import unwrap_rows, wrap_rows
from shipgauge.llm.tasks import apply_text_udf

# Tags that end a line, tags that have no content, and tags implicitly closed by a sibling.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CLOSED_BY_SIBLING = frozenset("dd dt li td th tr".split())
# Tags that never contain the article, and class, id and role keywords that suggest boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement alert breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer menu modal nav navbar navigation
    newsletter notice popup promo related replies share sidebar social sponsor sponsored
    subscribe""".split()
)
# Keywords that identify a site header, whose headline is the site name.
_SITE_HEADER_NAMES = frozenset(["banner", "masthead"])
# Confidence that an element is boilerplate, based on its markup.
_CONTENT, _SUSPECT, _CERTAIN = range(3)
# How strongly a tag indicates that its content is the article.
_TAG_PRIORITY = {"main": 1, "article": 2}
# Multiplier for such an element's text length when compared with a lower-priority block.
_PRIORITY_BONUS = 2

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
    | <[!?][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none")
_NAME = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*|([a-z0-9]+)")


class ElementContext(NamedTuple):
    """An open element and the context for its text, including state inherited from ancestors."""

    tag: str = ""
    block: str = ""
    furniture: int = _CONTENT
    link: bool = False
    prominence: int = 0


class Line(NamedTuple):
    """The text between two block tags, which is often empty."""

    text: str
    link_chars: int
    prominence: int


def extract_main_text(
    pages: DataFrame, window_lines: int = 6, surge_chars: int = 80, column: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's article, entities decoded and whitespace collapsed.

    A window of ``window_lines`` lines is dense if it reaches ``surge_chars`` characters, or the
    page's maximum if that is lower. Text around each dense window is kept, up to the nearest empty
    windows. A null or empty page yields an empty string. Unclosed and unmatched tags are tolerated.
    No shuffle is required.
    """
    extract = partial(main_text, window_lines=window_lines, surge_chars=surge_chars)
    text = apply_text_udf(
        lambda html: (extract(html.decode(errors="replace")),), "text string"
    )
    return unwrap_rows(wrap_rows(pages, column), text)


def main_text(html: str, window_lines: int, surge_chars: int) -> str:
    """Return the lines in a page's dense text blocks, joined by spaces."""
    elements = _OpenElements()
    lines = list(_iter_lines(html, elements))
    if wrapper_ids := elements.wrappers(surge_chars):
        lines = list(_iter_lines(html, _OpenElements(wrapper_ids)))
    main_priority = _main_block_priority(lines, window_lines)
    weights = [_line_weight(line, main_priority) for line in lines]
    dense_indices = chain.from_iterable(
        _find_dense_blocks(weights, window_lines, surge_chars)
    )
    return " ".join(
        lines[i].text for i in dense_indices if weights[i] and lines[i].text
    )


def _main_block_priority(lines: list[Line], window_lines: int) -> int:
    """Return the priority of the block with the most prose, giving higher priorities a bonus.

    A higher-priority element that loses may contain part of the article, so its lines still count.
    """
    # A link-only teaser must not outrank the page's text.
    candidates = [line for line in lines if _is_prose(line)] or [
        line for line in lines if line.text
    ]
    main_priority, *lower_priorities = sorted(
        {line.prominence for line in candidates} or {0}, reverse=True
    )
    prose_length = partial(_max_prose_length, lines, window_lines)
    for priority in lower_priorities:
        if prose_length(priority) > _PRIORITY_BONUS * prose_length(main_priority):
            main_priority = priority
    return main_priority


def _max_prose_length(lines: list[Line], window_lines: int, prominence: int) -> int:
    """Return the maximum prose length per element at a priority, or per dense block at priority 0."""
    weights = [
        _line_weight(line, 0) if line.prominence == prominence else 0 for line in lines
    ]
    if prominence:
        elements = groupby(
            range(len(lines)), key=lambda i: lines[i].prominence >= prominence
        )
        blocks = (block for _, block in elements)
    else:
        blocks = _find_dense_blocks(weights, window_lines, 1)
    return max(sum(weights[i] for i in block) for block in blocks)


def _line_weight(line: Line, main_priority: int) -> int:
    """Weight a line by length; 0 if outside the main element or, without one, if mostly links."""
    if line.prominence < main_priority:
        return 0
    if main_priority:
        # Give empty lines a small weight so that figures and tables do not split an article.
        return len(line.text) + 1
    return len(line.text) if _is_prose(line) else 0


def _is_prose(line: Line) -> bool:
    return 3 * line.link_chars < 2 * len(line.text)


def _find_dense_blocks(
    weights: list[int], window_lines: int, surge_chars: int
) -> Iterator[list[int]]:
    prefix_sums = list(accumulate(weights + [0] * (window_lines - 1), initial=0))
    window_sums = [
        after - before for before, after in zip(prefix_sums, prefix_sums[window_lines:])
    ]
    threshold = max(min(surge_chars, max(window_sums)), 1)
    for _, run in groupby(range(len(window_sums)), key=lambda i: window_sums[i] > 0):
        block = list(run)
        if any(window_sums[i] >= threshold for i in block):
            yield block


def _iter_lines(html: str, elements: "_OpenElements") -> Iterator[Line]:
    parts: list[str] = []
    link_chars = 0
    for text, is_closing, tag, attributes in _tokenize_html(html):
        context = elements.innermost
        elements.count(text)
        if text and not context.furniture:
            parts.append(unescape(text))
            link_chars += len(parts[-1].strip()) if context.link else 0
        if tag in _BLOCK_TAGS:
            yield Line(" ".join("".join(parts).split()), link_chars, context.prominence)
            parts, link_chars = [], 0
        if is_closing:
            elements.close(tag)
        elif (
            tag
            and tag not in _VOID_TAGS
            and not (tag == "svg" and attributes.endswith("/"))
        ):
            elements.open(tag, attributes)


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with its preceding text; comments and scripts have an empty tag name."""
    offset = 0
    for match in _MARKUP.finditer(html):
        closing, tag, attributes = match.group("closing", "tag", "attributes")
        yield html[offset : match.start()], bool(closing), (
            tag or ""
        ).lower(), attributes
        offset = match.end()
    yield html[offset:], True, "body", ""


class _WrapperCandidate(NamedTuple):
    """An open element that may be a wrapper, with the page's running counts at its start tag."""

    number: int
    depth: int
    chars: int
    headlines: int


class _OpenElements:
    """Stack of elements open at the current parse position, numbered in document order."""

    def __init__(self, wrapper_ids: Container[int] = ()):
        self._wrappers = wrapper_ids
        self._stack = [ElementContext()]
        self._counts = Counter()
        self._opened = 0
        # Counts of non-link characters and of headlines, keyed by boilerplate confidence.
        self._chars = Counter()
        self._headlines = Counter()
        self._suspects: list[_WrapperCandidate] = []
        self._chars_with_headline: dict[int, int] = {}

    @property
    def innermost(self) -> ElementContext:
        return self._stack[-1]

    def count(self, text: str) -> None:
        if text and not self.innermost.link:
            self._chars[self.innermost.furniture] += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and self.innermost.block == "p":
            self.close("p")
        if tag == "a" or (tag in _CLOSED_BY_SIBLING and self.innermost.block == tag):
            self.close(tag)
        parent = self.innermost
        self._opened += 1
        level = (
            _CONTENT
            if self._opened in self._wrappers
            else _classify_boilerplate(tag, attributes, parent)
        )
        if level == _SUSPECT:
            start_counts = self._chars[_SUSPECT], self._headlines[_SUSPECT]
            self._suspects.append(
                _WrapperCandidate(self._opened, len(self._stack), *start_counts)
            )
        # Ancestors of <main>, such as a form around the whole page, are only layout.
        effective_level = _CONTENT if tag == "main" else max(parent.furniture, level)
        self._headlines[effective_level] += tag == "h1"
        self._counts[tag] += 1
        self._stack.append(
            ElementContext(
                tag,
                tag if tag in _BLOCK_TAGS else parent.block,
                effective_level,
                parent.link or tag == "a",
                max(parent.prominence, _TAG_PRIORITY.get(tag, 0)),
            )
        )

    def close(self, tag: str) -> None:
        remaining = max(self._counts[tag] - 1, 0)
        while self._counts[tag] > remaining:
            self._counts[self._stack.pop().tag] -= 1
        self._measure_suspects(len(self._stack))

    def wrappers(self, min_chars: int) -> set[int]:
        """Return the ids of suspected boilerplate elements with a headline and most of the text.

        Call after parsing the whole page. The result is empty if a headline was already kept.
        """
        if self._headlines[_CONTENT]:
            return set()
        self._measure_suspects(0)
        threshold = max(min_chars, self._chars[_CONTENT])
        return {
            element_id
            for element_id, chars in self._chars_with_headline.items()
            if chars >= threshold
        }

    def _measure_suspects(self, min_depth: int) -> None:
        while self._suspects and self._suspects[-1].depth >= min_depth:
            candidate = self._suspects.pop()
            if self._headlines[_SUSPECT] > candidate.headlines:
                self._chars_with_headline[candidate.number] = (
                    self._chars[_SUSPECT] - candidate.chars
                )


def _classify_boilerplate(tag: str, attributes: str, parent: ElementContext) -> int:
    if tag in _BOILERPLATE_TAGS:
        return _CERTAIN
    if tag in ("html", "body"):
        return _CONTENT
    names = {tag}
    for attribute, value in _ATTRIBUTE.findall(attributes.lower()):
        if attribute == "hidden" or (attribute == "style" and _INVISIBLE.search(value)):
            return _CERTAIN
        if attribute in ("class", "id", "role"):
            names.update(_NAME.findall(value))
    # An article's header contains its headline; any other header is site boilerplate.
    if names & _SITE_HEADER_NAMES or ("header" in names and not parent.prominence):
        return _CERTAIN
    return _SUSPECT if tag == "form" or names & _BOILERPLATE_NAMES else _CONTENT
