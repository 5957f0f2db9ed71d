"""Parse an HTML page into leaf blocks: the runs of text between block-level tags."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element categories: void (no content), not rendered as text, and block-level.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in tags, classes, ids and roles that usually identify each page part.
PART_KEYWORDS = {
    "content": "article content entry main post prose story",
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination toolbar",
    "header": "banner head header masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "advert": "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored",
    "form": "fieldset form login newsletter search signup subscribe",
    "comments": "comment commentlist comments discussion replies reply respond responses thread",
    "extras": "byline meta share sharing social tags",
}

BOILERPLATE_PARTS = frozenset(
    f"part:{part}" for part in PART_KEYWORDS if part != "content"
)

_KEYWORD_TO_PART = {
    word: part for part, words in PART_KEYWORDS.items() for word in words.split()
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names such as "has-sidebar", "tag-social" or "comments-open" denote a state or topic, not a part.
_QUALIFIER_PATTERN = re.compile(
    r"^(has|no|with|without|category|tag)[-_A-Z]|[-_](open|closed|enabled|disabled)$"
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_CONTAINER_TAGS = frozenset(
    "article aside body div footer form header html main nav section td".split()
)


class Element:
    """A DOM element. ``chars`` counts the non-link characters in it and its descendants.

    An inline element promoted to a block gets the ``tag`` "div"; ``written`` keeps the original.
    """

    def __init__(
        self,
        tag: str,
        parent: "Element | None",
        parts: frozenset[str],
        hidden: bool,
        inline: bool,
    ):
        self.written = tag
        self.parent = parent
        self.parts = parts
        self.tag = tag if inline or tag in BLOCK_TAGS else "div"
        self.hidden = hidden or bool(parent and parent.hidden)
        self.in_link = tag == "a" or bool(parent and parent.in_link)
        self.block = parent.block if inline else self
        self.container = self if self.tag in _CONTAINER_TAGS else parent.container
        self.chars, self.has_headline = 0, False


class Block(NamedTuple):
    text: str
    element: Element
    link_chars: int


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.current = Element("html", None, frozenset(), hidden=False, inline=False)
        self.elements = [self.current]
        self.blocks = []
        self.open_tags = Counter()
        self.pending, self.link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while (
                self.current.block.tag == "p"
                or self.current.block.tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self.close_through(self.current.block.tag)
        elif tag == "br":
            self.pending.append(" ")
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = dict(attrs)
        inline = tag not in BLOCK_TAGS
        parts = _infer_page_parts(tag, attributes)
        style = attributes.get("style") or ""
        hidden = (
            tag in NON_RENDERED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(style)
        )
        if inline and parts - {"content"}:
            # Boilerplate between blocks becomes its own block. Within one, only ads are dropped.
            inline = self.in_running_text()
            hidden = hidden or (inline and "advert" in parts and tag != "a")
        self.current = Element(tag, self.current, parts, bool(hidden), inline)
        self.elements.append(self.current)
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if self.open_tags[tag]:
            self.close_through(tag)

    def handle_data(self, data: str) -> None:
        if not self.current.hidden:
            self.pending.append(data)
            self.link_chars += len(data.strip()) if self.current.in_link else 0

    def in_running_text(self) -> bool:
        block = self.current.block
        return block is not block.container or any(map(str.strip, self.pending))

    def close_through(self, tag: str) -> None:
        while True:
            element = self.current
            if element.block is element:
                self.end_block()
            self.current = element.parent
            self.open_tags[element.written] -= 1
            if element.written == tag:
                return

    def end_block(self) -> None:
        if self.pending and (text := " ".join("".join(self.pending).split())):
            self.blocks.append(
                Block(text, self.current.block, min(self.link_chars, len(text)))
            )
        self.pending, self.link_chars = [], 0


def _infer_page_parts(tag: str, attributes: dict[str, str | None]) -> frozenset[str]:
    """Infer page parts from an element's tag, class, id and role.

    Headings use only their tag and class, because a heading's id just repeats its text.
    """
    is_heading, words = tag in _HEADING_TAGS, tag.split("-")
    for attribute in ("class",) if is_heading else ("class", "id", "role"):
        for name in (attributes.get(attribute) or "").split():
            if not _QUALIFIER_PATTERN.search(name):
                words += map(str.lower, _NAME_WORD_PATTERN.findall(name))
    parts = frozenset(
        _KEYWORD_TO_PART[word] for word in words if word in _KEYWORD_TO_PART
    )
    return parts - {"header"} if is_heading else parts


def _preprocess_html(html: str) -> str:
    """Rewrite markup the parser may reject: marked sections and overlong character references."""
    cleaned_html = html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<!_[")
    return _LONG_CHAR_REF_PATTERN.sub(r"&#\1", cleaned_html)


class Page:
    """A parsed page with its leaf ``blocks`` in document order and character references decoded.

    Unclosed and unmatched tags are tolerated. Content a browser would not render as text is omitted.
    """

    def __init__(self, html: str):
        parser = _BlockParser()
        parser.feed(_preprocess_html(html))
        parser.close()
        parser.end_block()
        self.blocks = parser.blocks
        self.elements = parser.elements
        root, *elements = self.elements
        self.own_chars = Counter()
        self.own_link_chars = Counter()
        for text, element, link_chars in self.blocks:
            element.chars += len(text) - link_chars
            element.has_headline = element.tag == "h1"
            self.own_chars[element.container] += len(text) - link_chars
            self.own_link_chars[element.container] += link_chars
        for element in reversed(elements):
            element.parent.chars += element.chars
            element.parent.has_headline |= element.has_headline or element.tag == "main"
        self.chars = max(root.chars, 1)
        self.ancestry = {root: frozenset()}
        for element in elements:
            self.ancestry[element] = self._ancestry(element)

    def _ancestry(self, element: Element) -> frozenset[str]:
        """Return the block tags and page parts of an element and its ancestors.

        A wrapper containing the headline and most of the text is not boilerplate, even if named
        "sidebar-left". An article's header is not treated as the site header.
        """
        inherited = self.ancestry[element.parent]
        if element.block is not element and not element.parts:
            return inherited
        is_content_wrapper = element.has_headline and 2 * element.chars > self.chars
        parts = element.parts & {"content"} if is_content_wrapper else element.parts
        if "in:article" in inherited or (
            element.has_headline and "part:content" in inherited
        ):
            parts -= {"header"}
        return inherited.union(
            [f"in:{element.tag}"], (f"part:{part}" for part in parts)
        )
