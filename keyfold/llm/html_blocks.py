"""Parse an HTML page into a flat list of text blocks with shallow features for boilerplate classification."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Standard HTML tags, grouped by how they affect text extraction.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
PART_TAGS = frozenset("blockquote dl ol ul".split())
TEXT_TAGS = PART_TAGS | frozenset("figure h1 h2 h3 h4 h5 h6 p pre".split())
CLOSED_BY = {"p": BLOCK_TAGS, "li": {"li"}, "tr": {"tr"}}
CLOSED_BY |= dict.fromkeys(("dt", "dd"), {"dt", "dd"}) | dict.fromkeys(
    ("td", "th"), {"td", "th", "tr"}
)

# Tag names and class, id or role tokens that indicate article content or boilerplate.
ARTICLE_MARKERS = frozenset("article content entry main post story".split())
BOILERPLATE_MARKERS = frozenset(
    "ad ads advert advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog disqus footer form gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply respond search share sharing side "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

# Text next to a headline is treated as a byline rather than the article body if it has fewer words than this.
BYLINE_WORDS = 40

# Minimum non-link words in a paragraph. Shorter blocks may be a comment's author or date.
PARAGRAPH_WORDS = 10

_NAME_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_SPACE = re.compile(r"[^\S\x1c-\x1f]{2,}|[^\S\x1c-\x1f ]")


class BlockFeatures(NamedTuple):
    """Classifier features for one text block.

    ``in_story`` is true for the headline and for non-boilerplate blocks in the most likely main content element.

    The article may continue outside that element. For blocks there, ``part_words`` is the total non-link word count
    of the enclosing page part. It is 0 inside the main content and where the markup shows a block is unrelated to it.
    """

    words: int
    link_density: float
    previous_words: int
    previous_link_density: float
    next_words: int
    next_link_density: float
    in_story: bool
    in_furniture: bool
    part_words: int


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    container: "_Element | None" = None
    series: str | None = None
    unseen: bool = False
    link: bool = False
    marked_article: bool = False
    article: bool = False
    furniture: bool = False
    story: bool = False
    holds_headline: bool = False
    blocks: int = 0
    paragraphs: int = 0
    words: int = 0


class _Block(NamedTuple):
    text: str
    words: int
    link_density: float
    element: _Element | None

    @property
    def plain_words(self) -> int:
        return round(self.words * (1 - self.link_density))


class _BlockParser(HTMLParser):
    """Split text into blocks at block-level tags, tolerating unmatched and missing end tags at any nesting depth."""

    def __init__(self):
        super().__init__()
        self.blocks: list[_Block] = []
        self.elements = [_Element("")]
        self._current = self.elements[0]
        self._open = Counter()
        self._pieces = []
        self._linked_chars = 0
        self._owner = None
        self._line_is_empty = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while tag in CLOSED_BY.get(self._current.tag, ()):
            self.handle_endtag(self._current.tag)
        if tag in BLOCK_TAGS and not self._current.unseen:
            self.handle_endtag("p")
            self._end_block()
        if tag == "a":
            self.handle_endtag("a")
        if tag == "br":
            self._break_line()
        if tag not in VOID_TAGS:
            self._current = _create_child_element(self._current, tag, dict(attrs))
            self.elements.append(self._current)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open[tag]:
            closed, self._current = self._current, self._current.parent
            self._open[closed.tag] -= 1
            if closed.tag in BLOCK_TAGS and not closed.unseen:
                self._end_block()
            if closed.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            self._pieces.append(data)
            self._linked_chars += len(data.strip()) if self._current.link else 0
            if not data.isspace():
                self._owner, self._line_is_empty = self._owner or self._current, False

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do. The base class may reject it."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Flush the last block without emitting an unterminated trailing tag or comment as text."""
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            super().close()
        self._end_block()

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and a second consecutive one as a paragraph break."""
        if self._line_is_empty:
            self._end_block()
        self.handle_data(" ")
        self._line_is_empty = True

    def _end_block(self) -> None:
        if self._pieces and (text := _SPACE.sub(" ", "".join(self._pieces)).strip(" ")):
            link_density = min(self._linked_chars / len(text), 1.0)
            self.blocks.append(
                _Block(
                    text,
                    text.count(" ") + 1,
                    link_density,
                    self._owner or self._current,
                )
            )
        self._pieces, self._linked_chars, self._owner = [], 0, None


def _create_child_element(
    parent: _Element, tag: str, attributes: dict[str, str | None]
) -> _Element:
    markers, hidden = {tag}, tag in NON_CONTENT_TAGS
    if attributes:
        names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        markers.update(
            map(str.lower, _NAME_PARTS.findall(names))
            if tag in BLOCK_TAGS and tag != "body"
            else ()
        )
        hidden = (
            hidden
            or "hidden" in attributes
            or bool(_HIDING_STYLE.search(attributes.get("style") or ""))
        )
    return _Element(
        tag,
        parent,
        series=attributes.get("class") or (tag if tag == "section" else None),
        unseen=parent.unseen or hidden,
        link=parent.link or (tag == "a" and "href" in attributes),
        marked_article=not markers.isdisjoint(ARTICLE_MARKERS),
        article=parent.article or not markers.isdisjoint(ARTICLE_MARKERS),
        furniture=not markers.isdisjoint(BOILERPLATE_MARKERS),
        holds_headline=tag == "h1",
    )


def _propagate_markers(elements: list[_Element], blocks: list[_Block]) -> None:
    """Aggregate counts up the element tree and propagate boilerplate flags down.

    An element containing the headline and most of the words is a page wrapper, so its own boilerplate flag is ignored.
    """
    for block in blocks:
        block.element.blocks += 1
        block.element.paragraphs += block.plain_words >= PARAGRAPH_WORDS
        block.element.words += block.plain_words
    for element in reversed(elements[1:]):
        element.parent.blocks += element.blocks
        element.parent.paragraphs += element.paragraphs
        element.parent.words += element.words
        element.parent.holds_headline |= element.holds_headline
    headline_words = sum(element.words for element in elements if element.tag == "h1")
    for element in elements[1:]:
        wraps_page = (
            element.holds_headline
            and 2 * element.words > elements[0].words + headline_words
        )
        element.furniture = element.parent.furniture or (
            element.furniture and not wraps_page
        )


def _mark_main_content(
    elements: list[_Element], blocks: list[_Block], headline: _Block | None
) -> _Element:
    """Find and return the main content element, flagging it and its descendants.

    Select the container whose own blocks have the most non-link words, then expand to the enclosing article. Comments
    may be longer than the article, so containers inside a marked article rank first, followed by one that continues
    from the headline. A list, a blockquote or one of several similar sibling sections is only part of the content, so
    its parent is used. A block's container is the nearest element with multiple blocks, skipping any wrappers.
    """
    root = elements[0].container = elements[0]
    for element in elements[1:]:
        element.container = element if element.blocks > 1 else element.parent.container
    weights = Counter()
    for block in blocks:
        if not block.element.furniture:
            weights[block.element.container] += block.plain_words

    def continues_headline(element: _Element) -> bool:
        has_headline = headline is not None and headline.element.container is element
        return has_headline and (
            element.tag == "article"
            or weights[element] >= headline.words + BYLINE_WORDS
        )

    best = max(
        +weights,
        key=lambda el: (el.article, continues_headline(el), weights[el]),
        default=root,
    )
    similar_siblings = [
        el for el in weights if el.parent is best.parent and el.series == best.series
    ]
    is_partial = best.tag in PART_TAGS or (
        best.series and len(similar_siblings) > 1 and not continues_headline(best)
    )
    candidates = [best.parent if is_partial else best]
    while candidates[-1].article:
        candidates.append(candidates[-1].parent)
    main_content = max(
        candidates, key=lambda el: (el.tag == "article", el.marked_article)
    )
    main_content.story = True
    for element in elements[1:]:
        element.story |= element.parent.story
    return main_content


def _count_part_words(
    elements: list[_Element],
    blocks: list[_Block],
    headline: _Block | None,
    main_content: _Element,
) -> list[int]:
    """Return, for each block, the non-link word count of its page part outside the main content.

    The count is 0 for boilerplate, blocks before both the headline and the main content, blocks outside the main
    ``<article>`` (unless the headline is also outside it), and unmarked comment threads.
    """
    if main_content.tag == "article" and (headline is None or headline.element.story):
        return [0] * len(blocks)
    parts = _map_elements_to_parts(elements, main_content)
    entries = _find_thread_entries(elements, parts)
    start = (
        next(
            i
            for i, block in enumerate(blocks)
            if block is headline or block.element.story
        )
        if headline
        else 0
    )
    block_parts = [
        (
            None
            if i < start or block is headline or block.element.furniture
            else parts[block.element]
        )
        for i, block in enumerate(blocks)
    ]
    part_words, entry_words = Counter(), Counter()
    for part, block in zip(block_parts, blocks):
        part_words[part] += block.plain_words
        entry_words[part] += block.plain_words if block.element in entries else 0
    threads = {part for part in part_words if 2 * entry_words[part] > part_words[part]}
    # If the main content also wraps each paragraph separately, that structure does not indicate a comment thread.
    excluded = {None, main_content} | {
        part
        for part in threads - {None}
        if main_content not in threads and not part.marked_article
    }
    return [0 if part in excluded else part_words[part] for part in block_parts]


def _map_elements_to_parts(
    elements: list[_Element], node: _Element
) -> dict[_Element, _Element]:
    """Map each element to its page part: its outermost container alongside the main content element ``node``.

    Paragraphs without such a container map to their parent.
    """
    parts, ancestors = {node: node}, set()
    while node := node.parent:
        ancestors.add(node)
    for element in elements:
        is_part_root = element.tag not in TEXT_TAGS and element.parent in ancestors
        parts.setdefault(
            element,
            (
                element
                if is_part_root or element in ancestors
                else parts.get(element.parent)
            ),
        )
    return parts


def _find_thread_entries(
    elements: list[_Element], parts: dict[_Element, _Element]
) -> set[_Element]:
    """Return likely comment thread entries and their descendants.

    An entry is one of several similar sibling containers within a page part and has at most one paragraph.
    """
    containers = [
        el
        for el in elements
        if el.tag in ("article", "div") and el.blocks and not el.furniture
    ]
    sibling_counts = Counter(
        (el.parent, el.series) for el in containers if parts[el] is not el
    )
    entries = {
        el
        for el in containers
        if el.paragraphs <= 1 and sibling_counts[el.parent, el.series] > 1
    }
    for element in elements:
        if element.parent in entries:
            entries.add(element)
    return entries


def flatten(html: str) -> list[tuple[str, BlockFeatures]]:
    """Return each visible block's text and features in page order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Truncate numeric character references: Python rejects integers with thousands of digits, and no code point
    # needs more than seven.
    parser.feed(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", html))
    parser.close()
    _propagate_markers(parser.elements, parser.blocks)
    headline = _find_headline(parser.elements, parser.blocks)
    sentinel = _Block("", 0, 0.0, None)
    main_content = _mark_main_content(parser.elements, parser.blocks, headline)
    part_word_counts = _count_part_words(
        parser.elements, parser.blocks, headline, main_content
    )

    padded = [sentinel, *parser.blocks, sentinel]
    result = []
    for prev_block, block, next_block, part_words in zip(
        padded, padded[1:], padded[2:], part_word_counts
    ):
        text_features = [
            value
            for b in (block, prev_block, next_block)
            for value in (b.words, b.link_density)
        ]
        in_main_content = block is headline or (
            block.element.story and not block.element.furniture
        )
        result.append(
            (
                block.text,
                BlockFeatures(
                    *text_features, in_main_content, block.element.furniture, part_words
                ),
            )
        )
    return result


def _find_headline(elements: list[_Element], blocks: list[_Block]) -> _Block | None:
    """Return the first ``<h1>`` block, skipping boilerplate outside an article, such as the site name in the header."""
    headings = set()
    for element in elements:
        if element.tag == "h1" or element.parent in headings:
            headings.add(element)
    candidates = (block for block in blocks if block.element in headings)
    return next(
        (
            block
            for block in candidates
            if block.element.article or not block.element.furniture
        ),
        None,
    )
