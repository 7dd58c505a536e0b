"""Parse an HTML page into text blocks and their tag paths."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup li main menu nav ol p pre section summary table td
    th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open blocks that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Boilerplate elements are identified by tag or by a keyword in their class, ID or role.
_BOILERPLATE_TAGS = frozenset(
    """aside button canvas dialog footer form iframe menu nav noscript object script select style
    svg template textarea title""".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sharing sidebar
    social sponsor sponsored subscribe toolbar widget""".split()
)
# Names like ``has-sidebar`` or ``tag-social`` do not mean the element itself is boilerplate.
_MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Path(NamedTuple):
    """The last node in a path of block tags. Path 0 is the page root."""

    parent: int
    tag: str
    names: str
    in_article: bool


class Block(NamedTuple):
    """A text segment delimited by block tags or line breaks."""

    path: int
    text: str
    link_chars: int


class _Element(NamedTuple):
    tag: str
    path: int
    is_furniture: bool
    in_header: bool


class Page(HTMLParser):
    """Parser that collects non-boilerplate text ``blocks`` and their ``paths``, parents first.

    Tolerates unclosed and unmatched tags, and collapses whitespace within each block.
    """

    def __init__(self, html: str) -> None:
        super().__init__()
        self.paths = [Path(0, "", "", False)]
        self.blocks = []
        self._numbers: dict[Path, int] = {}
        self._stack = [_Element("", 0, False, False)]
        self._open = Counter()
        self._pieces, self._link_chars = [], 0
        # Marked sections are comments in HTML, but HTMLParser would stop at an unknown one.
        self.feed(html.replace("<![", "<!_["))
        # Unparsed input is either text that may end in a character reference, or truncated markup.
        if not self.rawdata.startswith("<"):
            self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """Close any implicitly ended elements, then open the new element."""
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        if tag in _VOID_TAGS:
            return
        while tag in _BLOCK_TAGS and (open_tag := self.paths[self._stack[-1].path].tag):
            if (
                open_tag != "p"
                and open_tag not in HEADINGS
                and open_tag not in _IMPLIED_END_TAGS.get(tag, ())
            ):
                break
            self.handle_endtag(open_tag)

        parent, attributes = self._stack[-1], dict(attrs)
        words = (
            _words(attributes) if attrs and tag not in ("html", "body", "main") else []
        )
        path_id = parent.path
        in_article = self.paths[parent.path].in_article
        if tag in _BLOCK_TAGS:
            is_article = tag in ("article", "main") or attributes.get("role") in (
                "article",
                "main",
            )
            path_id = self._number(
                Path(path_id, tag, " ".join(words), in_article or is_article)
            )
        is_header = tag == "header" or "header" in words
        is_boilerplate = (
            (parent.is_furniture and tag != "main")
            or tag in _BOILERPLATE_TAGS
            or not (
                _BOILERPLATE_KEYWORDS.isdisjoint(words)
                or tag in HEADINGS
                and "class" not in attributes
            )
            or (is_header and not in_article)
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
        )
        self._stack.append(
            _Element(tag, path_id, is_boilerplate, parent.in_header or is_header)
        )
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close an element and any unclosed descendants."""
        if tag in _BLOCK_TAGS:
            self._end_block()
        open_count = self._open[tag]
        while open_count and self._open[tag] == open_count:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self._end_block()
            self._open[self._stack.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        """Collect non-boilerplate text, keeping only headings within an article header."""
        element = self._stack[-1]
        if not element.is_furniture and (
            not element.in_header or self.paths[element.path].tag in HEADINGS
        ):
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._open["a"] else 0

    def _number(self, path: Path) -> int:
        if path not in self._numbers:
            self._numbers[path] = len(self.paths)
            self.paths.append(path)
        return self._numbers[path]

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(Block(self._stack[-1].path, text, self._link_chars))
        self._pieces, self._link_chars = [], 0


def _words(attributes: dict[str, str | None]) -> list[str]:
    names = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role")
    ).split()
    tokenized = ([word.lower() for word in _NAME_WORD.findall(name)] for name in names)
    return [
        word
        for words in tokenized
        if _MODIFIER_KEYWORDS.isdisjoint(words)
        for word in words
    ]
