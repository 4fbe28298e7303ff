"""Parse HTML into lines of text with the standard library's streaming parser.

A line is a block of the rendered page, not a line of its source, which is often minified.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements grouped by their role in the HTML standard.
CONTAINER_TAGS = frozenset(
    "html body div section article main td center nav header footer aside form dialog menu".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre address figure figcaption "
    "table caption thead tbody tfoot tr th details summary fieldset legend".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas audio video "
    "button select textarea label".split()
)
# Open elements that a start tag implicitly closes, in addition to a paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# Tags, roles and class or id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("nav header footer aside form dialog menu".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright "
    "dialog discussion foot footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo recommended related replies reply respond "
    "search share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)

_NAME_TOKEN_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS_RE = re.compile(r"(?:^|\s)(?:has|no|with|tag|category)[-_]\S*")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Block:
    """A block element spanning lines ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    style_class: str
    is_furniture: bool
    container: Block | None
    first: int
    end: int = 0


@dataclass(slots=True)
class Line:
    """A line of text, its enclosing block, and the tag and link counts since the previous line."""

    text: str
    n_tags: int
    n_links: int
    link_chars: int
    block: Block


class LineParser(HTMLParser):
    """HTML parser that collects ``lines`` and ``blocks``, tolerating unclosed and unmatched tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Block("html", "", False, None, 0)]
        self._open_blocks = self.blocks[:]
        self._open: list[tuple[str, bool]] = []
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._n_unseen = self._n_tags = self._n_links = self._link_chars = 0

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self._end_line()
            for implied_tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                if self._open_blocks[-1].tag == implied_tag:
                    self._close(implied_tag)
        elif tag in ("br", "hr"):
            self._end_line()
        self._n_tags += 1
        if tag in VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        is_ignored = tag in IGNORED_TAGS or (
            bool(attributes) and _is_hidden(attributes)
        )
        self._open.append((tag, is_ignored))
        self._n_open[tag] += 1
        self._n_unseen += is_ignored
        self._n_links += tag == "a"
        if tag in BLOCK_TAGS:
            parent = self._open_blocks[-1]
            container = parent if parent.tag in CONTAINER_TAGS else parent.container
            is_boilerplate = tag in BOILERPLATE_TAGS or (
                bool(attributes) and _has_boilerplate_marker(tag, attributes)
            )
            self.blocks.append(
                Block(
                    tag,
                    attributes.get("class", ""),
                    is_boilerplate,
                    container,
                    len(self.lines),
                )
            )
            self._open_blocks.append(self.blocks[-1])

    def handle_endtag(self, tag):
        self._n_tags += 1
        if self._n_open[tag]:
            self._close(tag)
        elif tag in ("p", "br"):
            self._end_line()

    def handle_data(self, data):
        if not self._n_unseen:
            self._pieces.append(data)
            if self._n_open["a"]:
                self._link_chars += len(" ".join(data.split()))

    def close(self):
        super().close()
        self._end_line()
        for block in self._open_blocks:
            block.end = len(self.lines)

    def _close(self, tag: str) -> None:
        """Close elements up to ``tag``. An inline tag cannot close a block that began inside it."""
        while (
            tag in BLOCK_TAGS or self._n_unseen or self._open[-1][0] not in BLOCK_TAGS
        ):
            closed_tag, was_ignored = self._open.pop()
            if closed_tag in BLOCK_TAGS:
                self._end_line()
                self._open_blocks.pop().end = len(self.lines)
            self._n_open[closed_tag] -= 1
            self._n_unseen -= was_ignored
            if closed_tag == tag:
                return

    def _end_line(self) -> None:
        if self._n_unseen or not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        self._pieces.clear()
        if text:
            block = self._open_blocks[-1]
            self.lines.append(
                Line(text, self._n_tags, self._n_links, self._link_chars, block)
            )
            self._n_tags = self._n_links = self._link_chars = 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_RE.search(attributes.get("style", ""))
    )


def _has_boilerplate_marker(tag: str, attributes: dict[str, str]) -> bool:
    """Check an element's class, role and id for boilerplate keywords.

    Ids are checked only on containers and lists, since a heading's id usually repeats its text.
    """
    attr_names = ["class", "role"]
    if tag in CONTAINER_TAGS or tag in ("ul", "ol"):
        attr_names.append("id")
    attr_text = _STATE_CLASS_RE.sub(
        "", " ".join(attributes.get(name, "") for name in attr_names)
    )
    has_keyword = not BOILERPLATE_KEYWORDS.isdisjoint(
        map(str.lower, _NAME_TOKEN_RE.findall(attr_text))
    )
    return has_keyword and tag not in ("html", "body", "main", "h1")


def parse_page(html: str) -> tuple[list[Line], list[Block]]:
    """Parse a full page and return its lines and blocks in document order."""
    parser = LineParser()
    # Some versions of the parser raise on marked sections; browsers read them as comments.
    parser.feed(html.replace("<![", "<!_["))
    parser.close()
    return parser.lines, parser.blocks
