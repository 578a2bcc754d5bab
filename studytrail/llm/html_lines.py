"""Parse a web page into lines of text using the standard library's event-based HTML parser.

A line is the text between two block boundaries. Each line records its tag count, link text length
and enclosing element. Elements only hold ancestor references; no full DOM tree is built.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tag categories.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary ul".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "article aside body br center details dialog div fieldset footer form header hr html main menu "
    "nav search section table tbody td tfoot th thead tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_ARTICLE_TAGS = frozenset(["article", "main"])
_ROOT_TAGS = frozenset(["html", "body", "main"])

# Maps a start tag to the elements it implicitly closes when they are the innermost open element.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert alertdialog aside banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer discussion foot footer gdpr header legal login masthead menu menubar modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply
    search share sharing side sidebar signup social sponsor sponsored subscribe teaser toolbar
    topbar widget""".split()
)
# A name such as has-sidebar or tag-social describes the page, not the element.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning lines ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    parent: Element | None = None
    first: int = 0
    end: int = 0
    kind: int = 0
    """Structural hash, shared by elements with the same tag and class under matching ancestors."""
    is_unseen: bool = False
    is_furniture: bool = False
    """Whether this element itself is marked up as boilerplate, such as a menu, ad or comment."""
    is_article: bool = False
    in_article: bool = False
    container: Element | None = None
    """The nearest layout ancestor of a paragraph, list or inline element."""


class Line(NamedTuple):
    """The text between two block boundaries."""

    text: str
    tags: int
    link_characters: int
    element: Element


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible lines and its elements, with parents ordered before their children."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    return parser.lines, parser.elements


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("")]
        self._innermost = self.elements[0]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._tags = self._link_characters = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        if tag in _BLOCK_TAGS and not self._is_inside_unseen_inline():
            self._end_line()
            if tag != "br":
                while (
                    self._innermost.tag == "p"
                    or self._innermost.tag in _IMPLIED_END_TAGS.get(tag, ())
                ):
                    self._leave()
        self._tags += 1
        if tag == "a":
            self._in_link = "href" in attributes
        if tag not in _VOID_TAGS:
            self._enter(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._open[tag]:
            while self._leave().tag != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._innermost.is_unseen:
            self._parts.append(data)
            if self._in_link:
                self._link_characters += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # If the page is truncated inside a tag or comment, don't emit the remainder as text.
        if re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_line()
        while self._innermost.parent:
            self._leave()
        self._innermost.end = len(self.lines)

    def _is_inside_unseen_inline(self) -> bool:
        return self._innermost.is_unseen and self._innermost.tag not in _BLOCK_TAGS

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._innermost
        is_inline = tag not in _BLOCK_TAGS
        is_article = bool(_ARTICLE_TAGS & {tag, attributes.get("role")})
        is_reply = tag == "article" and self._open[tag] > 0
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or is_reply
            or _has_boilerplate_name(tag, attributes)
        )
        # Inside a code block, a class such as "comment" is only syntax highlighting.
        is_inline_boilerplate = is_inline and is_boilerplate and not self._open["pre"]
        is_skipped = (
            tag in _SKIPPED_TAGS or is_inline_boilerplate or _is_hidden(attributes)
        )
        if is_inline and not is_skipped and not self._open[tag]:
            return
        self._innermost = Element(
            tag,
            parent,
            first=len(self.lines),
            kind=hash((parent.kind, tag, self._name_of(tag, attributes))),
            is_unseen=is_skipped or parent.is_unseen,
            is_furniture=is_boilerplate,
            is_article=is_article,
            in_article=is_article or parent.in_article,
            container=(
                (parent.container or parent) if is_inline or tag in PROSE_TAGS else None
            ),
        )
        self.elements.append(self._innermost)
        self._open[tag] += 1

    def _name_of(self, tag: str, attributes: dict[str, str | None]) -> object:
        """Return a key that distinguishes siblings. Top-level keys are unique, except for sections."""
        if tag == "section":
            return attributes.get("class")
        if self._innermost.tag in ("", "body"):
            return len(self.elements)
        return attributes.get("class"), attributes.get("id")

    def _leave(self) -> Element:
        element = self._innermost
        if element.tag in _BLOCK_TAGS and not element.is_unseen:
            self._end_line()
            self._in_link = False
        element.end = len(self.lines)
        self._open[element.tag] -= 1
        self._innermost = element.parent
        return element

    def _end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.lines.append(
                Line(text, self._tags, self._link_characters, self._innermost)
            )
            self._tags = 0
        self._parts.clear()
        self._link_characters = 0


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )


def _has_boilerplate_name(tag: str, attributes: dict[str, str | None]) -> bool:
    if tag in _ROOT_TAGS:
        return False
    # A heading's id is just a slug of its text, such as related-work.
    attributes_to_check = {"class"} if tag in HEADINGS else {"class", "id", "role"}
    for attribute in attributes.keys() & attributes_to_check:
        for name in (attributes[attribute] or "").split():
            words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
            if words & _BOILERPLATE_WORDS and not words & _MODIFIER_WORDS:
                return True
    return False
