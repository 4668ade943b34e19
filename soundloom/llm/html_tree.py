"""Parse HTML into an element tree with the counts needed to compute text density."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Standard HTML tags, grouped by their role in text extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset("blockquote dl figure ol p pre table ul".split())
PROSE_CHILD_TAGS = frozenset(
    "caption dd dt figcaption li tbody td tfoot th thead tr".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
ARTICLE_TAGS = frozenset({"article", "main"})
BLOCK_TAGS = PROSE_TAGS | PROSE_CHILD_TAGS | BOILERPLATE_TAGS | ARTICLE_TAGS
BLOCK_TAGS |= frozenset(
    "address center details div fieldset hgroup legend section summary".split()
)

# Maps a start tag to the open elements it implicitly closes, whose end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies share sidebar social sponsor sponsored subscribe""".split()
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with counts aggregated over its subtree. Its text is the page's ``pieces[start:stop]``."""

    tag: str
    parent: "Element | None"
    start: int
    stop: int = 0
    unseen: bool = False
    furniture: bool = False
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    titles: int = 0
    paragraphs: int = 0
    has_main: bool = False


class ParsedPage(HTMLParser):
    """A parsed page with ``elements`` in document order (body first) and text fragments in ``pieces``.

    A ``None`` entry in ``pieces`` separates two blocks. Missing and unmatched end tags are handled
    much as browsers handle them. Parsing is iterative, so there is no limit on nesting depth.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("body", None, 0)]
        self.pieces = []
        self._open, self._open_blocks, self._open_tags = (
            self.elements[:],
            self.elements[:],
            Counter(),
        )
        self.feed(html.removeprefix("\ufeff"))
        self.close()
        while len(self._open) > 1:
            self._pop()
        self.elements[0].stop = len(self.pieces)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr") and not self._open[-1].unseen:
            self.pieces.append(None)
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag == "a":
            self.handle_endtag(tag)
        elif tag in BLOCK_TAGS and not self._open[-1].unseen:
            while (
                innermost_tag := self._open_blocks[-1].tag
            ) == "p" or innermost_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(innermost_tag)
            self.pieces.append(None)
        parent = self._open[-1]
        is_hidden = parent.unseen or tag in NON_TEXT_TAGS
        element = Element(
            tag, parent, len(self.pieces), unseen=is_hidden, has_main=tag == "main"
        )
        self._classify(element, dict(attrs))
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self.pieces.append(data)
            element.chars += len(data.strip())

    def _classify(self, element: Element, attrs: dict[str, str | None]) -> None:
        boilerplate_markers = {element.tag} & BOILERPLATE_TAGS
        if attrs:
            element.unseen |= "hidden" in attrs or bool(
                _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
            )
            attr_text = " ".join(
                attrs.get(name) or "" for name in ("class", "id", "role")
            )
            if element.tag not in HEADING_TAGS:
                boilerplate_markers |= _BOILERPLATE_KEYWORDS.intersection(
                    map(str.lower, _WORD_PATTERN.findall(attr_text))
                )
        # A header inside an article contains its title, so it does not count as boilerplate.
        if "header" in boilerplate_markers and any(
            self._open_tags[tag] for tag in ARTICLE_TAGS
        ):
            boilerplate_markers.remove("header")
        element.furniture = bool(boilerplate_markers)

    def _pop(self) -> Element:
        """Close the innermost element and add its counts to those of its parent."""
        element = self._open.pop()
        tag, parent = element.tag, element.parent
        self._open_tags[tag] -= 1
        element.stop = len(self.pieces)
        if tag in BLOCK_TAGS:
            self._open_blocks.pop()
        if element.unseen:
            return element
        if tag in BLOCK_TAGS:
            self.pieces.append(None)
        if tag == "a":
            element.link_chars = element.chars
        parent.chars += element.chars
        parent.link_chars += element.link_chars
        # Inline formatting such as emphasis is part of the prose, so it should not lower text density.
        parent.tags += element.tags + (tag in BLOCK_TAGS or tag == "a")
        parent.links += element.links + (tag == "a")
        parent.paragraphs += element.paragraphs + (tag == "p")
        parent.has_main |= element.has_main
        if not (element.furniture and tag in BOILERPLATE_TAGS - {"form"}):
            parent.titles += element.titles + (tag == "h1")
        return element
