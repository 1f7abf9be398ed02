"""Split a web page into blocks of visible text and extract markup features for each block."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements that start a block. TEXT_TAGS structure text; CONTAINER_TAGS structure the page.
TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption address summary "
    "table caption thead tbody tfoot tr th legend br hr".split()
)
CONTAINER_TAGS = frozenset(
    "html body main article section div td center details fieldset hgroup "
    "nav menu header footer aside form dialog".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "title script style noscript template svg iframe object canvas select textarea button".split()
)
AUTO_CLOSED_TAGS = frozenset("a li dt dd tr td th".split())

# Tags, and keywords in class, id and role attributes, that indicate boilerplate or an article.
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner masthead "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar "
    "header footer contentinfo copyright legal sidebar side aside complementary widget related "
    "recommended cookie cookies consent notice alert popup modal dialog newsletter subscribe "
    "signup login search share sharing social tags byline meta "
    "comment comments reply replies respond responses discussion".split()
)
ARTICLE_KEYWORDS = frozenset("article main content post entry story".split())

# When locating the article, article markup and a title each multiply a container's score by this.
SIGN_FACTOR = 6

BLOCK_FIELDS = (
    "text string, words int, link_density double, is_title boolean, in_furniture boolean, "
    "in_article boolean, is_article_marked boolean, container_share double"
)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")
_UNFINISHED_MARKUP = re.compile(r"<[A-Za-z/!]")


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element spanning blocks ``[first, stop)``, with its nearest container and article."""

    tag: str
    parent: "_Element | None"
    first: int = 0
    stop: int = 0
    container: "_Element | None" = None
    article: "_Element | None" = None
    is_hidden: bool = False
    is_link: bool = False
    is_furniture: bool = False
    holds_title: bool = False
    plain_words: int = 0


class _Block(NamedTuple):
    text: str
    words: int
    link_density: float
    element: _Element


class _PageParser(HTMLParser):
    """Collects blocks and elements, closing unclosed elements much as a browser does."""

    def __init__(self) -> None:
        super().__init__()
        self.current = _Element("", None)
        self.current.container = self.current
        self.elements, self.blocks = [self.current], []
        self._open_tags = Counter()
        self._parts = []
        self._linked_characters = 0

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            text = " ".join(words)
            link_density = self._linked_characters / (len(text) - len(words) + 1)
            self.blocks.append(_Block(text, len(words), link_density, self.current))
            self.current.plain_words += round(len(words) * (1 - link_density))
        self._parts, self._linked_characters = [], 0

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any elements still open inside it."""
        while True:
            element = self.current
            if element.tag in TEXT_TAGS or element.container is element:
                self._end_block()
            element.stop = len(self.blocks)
            self._open_tags[element.tag] -= 1
            if element.parent is not None:
                self.current = element.parent
                self.current.holds_title |= element.holds_title
                self.current.plain_words += element.plain_words
            if element.tag == tag:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in TEXT_TAGS or tag in CONTAINER_TAGS
        ends_paragraph = (
            is_block and tag != "br" and self.current.tag not in HIDDEN_TAGS
        )
        if ends_paragraph and self._open_tags["p"]:
            self._close("p")
        if tag in AUTO_CLOSED_TAGS and tag == self.current.tag:
            self._close(tag)
        if is_block and not self.current.is_hidden:
            self._end_block()
        if tag in VOID_TAGS:
            return
        parent = self.current
        attributes = {name: value or "" for name, value in attrs}
        element = self.current = _Element(
            tag, parent, len(self.blocks), article=parent.article
        )
        element.container = element if tag in CONTAINER_TAGS else parent.container
        element.is_link = parent.is_link or (tag == "a" and "href" in attributes)
        is_invisible = "hidden" in attributes or _INVISIBLE_STYLE.search(
            attributes.get("style", "")
        )
        element.is_hidden = parent.is_hidden or tag in HIDDEN_TAGS or bool(is_invisible)
        element.holds_title = tag in ("h1", "main")
        if is_block and tag not in ("html", "body"):
            attribute_text = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
            )
            tokens = {tag, *map(str.lower, _NAME_WORD.findall(attribute_text))}
            element.is_furniture = tag in BOILERPLATE_TAGS or not tokens.isdisjoint(
                BOILERPLATE_KEYWORDS
            )
            element.article = (
                parent.article if tokens.isdisjoint(ARTICLE_KEYWORDS) else element
            )
        self.elements.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close(tag)
        elif tag in TEXT_TAGS:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self.current.is_hidden:
            self._parts.append(data)
            if self.current.is_link:
                self._linked_characters += sum(map(len, data.split()))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        return self.parse_bogus_comment(i, report)

    def read(self, html: str) -> None:
        """Parse a full page, discarding any unterminated trailing tag or comment."""
        self.feed(_OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
        if not _UNFINISHED_MARKUP.match(self.rawdata):
            self.close()
        self._close("")


def split_blocks(html: str) -> list[tuple]:
    """Return a ``BLOCK_FIELDS`` tuple for each block of visible text, in document order.

    Containers are scored by their count of non-link, non-boilerplate words, boosted by article
    signals. ``container_share`` is the score of a block's container relative to the top score. The
    article is the nearest article-marked element enclosing the top container, or else that container.
    """
    parser = _PageParser()
    parser.read(html)
    root, *descendants = parser.elements
    for element in descendants:
        # Ignore names like "with-sidebar" on wrappers that contain the title and most of the text.
        is_wrapper = element.holds_title and 2 * element.plain_words > root.plain_words
        element.is_furniture &= not is_wrapper
        element.is_furniture |= element.parent.is_furniture

    scores = Counter({root: 0})
    for _, word_count, link_density, element in parser.blocks:
        scores[element.container] += (
            word_count * (1 - link_density) * (not element.is_furniture)
        )
    title_containers = {
        block.element.container for block in parser.blocks if block.element.tag == "h1"
    }
    for container in scores:
        scores[container] *= SIGN_FACTOR ** (
            (container in title_containers) + (container.article is not None)
        )
    ((top_container, top_score),) = scores.most_common(1)
    article = top_container.article or top_container
    return [
        (
            *block,
            element.tag == "h1",
            element.is_furniture,
            article.first <= index < article.stop,
            top_container.article is not None,
            scores[element.container] / (top_score or 1),
        )
        for index, (*block, element) in enumerate(parser.blocks)
    ]
