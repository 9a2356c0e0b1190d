"""A lenient, single-pass HTML parser that produces one line of text per block element."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# HTML element categories.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = set("article center div main td".split())
BLOCK_TAGS = (CONTAINER_TAGS | HEADING_TAGS).union(
    "address aside blockquote body caption dd details dialog dl dt fieldset figcaption".split(),
    "figure footer form header hgroup hr legend li menu nav ol p pre section summary".split(),
    "table th tr ul".split(),
)
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header label menu nav object select svg "
    "template video".split()
)
BOILERPLATE_KEYWORDS = set(
    "ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <[!?][^>]*>?
      | <(?P<closing>/?)(?P<name>[a-zA-Z][^\s/>]*)
         (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?|\Z", re.I) for name in RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_CONTENT_MODIFIER_PATTERN = re.compile(r"(?:^|[-_])(?:has|with|no|tag|category)[-_]")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass(eq=False)
class Container:
    """A layout container spanning the lines from ``first_line`` to ``end_line`` (exclusive)."""

    parent: Container | None
    style: str
    first_line: int
    end_line: int = 0
    is_article: bool = False


class Line(NamedTuple):
    """The text of one block. ``length`` is 0 if it is mostly link text."""

    text: str
    length: int
    box: Container
    in_main: bool
    block: str

    @property
    def is_headline(self) -> bool:
        return self.block == "h1"


def strip_markup(page: str, trust_labels: bool = True) -> list[Line]:
    """Return the page's text blocks in order, excluding scripts, styles and boilerplate.

    If ``trust_labels`` is false, an element's class, id and role do not mark it as boilerplate.
    """
    reader = _LineReader(BOILERPLATE_KEYWORDS if trust_labels else set())
    for token_type, value, attributes in _tokens(page):
        if token_type == "text":
            reader.add_text(value)
        elif token_type == "start":
            reader.start(value, attributes)
        else:
            reader.end(value)
    return reader.finish()


def _tokens(page: str) -> Iterator[tuple[str, str, str]]:
    position = 0
    while tag := _MARKUP_PATTERN.search(page, position):
        if tag.start() > position:
            yield "text", page[position : tag.start()], ""
        position = tag.end()
        name = (tag["name"] or "").lower()
        if tag["closing"]:
            yield "end", name, ""
        elif name in RAW_TEXT_TAGS and not _is_self_closing(tag["attributes"]):
            position = _RAW_TEXT_END_PATTERNS[name].search(page, position).end()
        elif name:
            yield "start", name, tag["attributes"]
    yield "text", page[position:], ""


def _is_self_closing(attributes: str) -> bool:
    return attributes == "/" or attributes.endswith((" /", '"/', "'/"))


def _get_boilerplate_reasons(
    name: str, attributes: dict[str, str], keywords: set[str]
) -> frozenset[str]:
    """Return the reasons an element counts as boilerplate, or an empty set if there are none."""
    if name in ("html", "body"):
        return frozenset()
    labels = " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split()
    words = {
        word.lower()
        for label in labels
        if not _CONTENT_MODIFIER_PATTERN.search(label)
        for word in _NAME_WORD_PATTERN.findall(label)
    }
    reasons = (words & keywords) | ({name} & BOILERPLATE_TAGS)
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    ):
        reasons.add("hidden")
    return frozenset(reasons)


class _Element(NamedTuple):
    """An open element and its inherited state.

    ``block`` is the stack depth of the nearest block element. ``furniture`` holds the reasons the
    element counts as boilerplate.
    """

    name: str
    block: int
    box: Container
    furniture: frozenset[str] = frozenset()
    in_link: bool = False
    in_main: bool = False


class _LineReader:
    """Tracks the stack of open elements, implicitly closing those with omitted end tags."""

    def __init__(self, boilerplate_keywords: set[str]):
        self._furniture_words = boilerplate_keywords
        self._lines: list[Line] = []
        self._open = [_Element("", 0, Container(None, "", 0))]
        self._open_names = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._after_break = False

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if not element.furniture:
            text = html.unescape(text)
            self._pieces.append(text)
            self._linked += len(text.strip()) if element.in_link else 0
            self._after_break &= text.isspace()

    def start(self, name: str, attribute_text: str) -> None:
        if name == "br":
            self._line_break()
        if name in BLOCK_TAGS:
            self._end_line()
            while self._block_name() in {"p", *IMPLIED_END_TAGS.get(name, ())}:
                self._close_from(self._open[-1].block)
        if name not in VOID_TAGS and not _is_self_closing(attribute_text):
            matches = _ATTRIBUTE_PATTERN.findall(attribute_text)
            self._open.append(
                self._element(name, {key.lower(): "".join(v) for key, *v in matches})
            )
            self._open_names[name] += 1

    def end(self, name: str) -> None:
        if name in HEADING_TAGS and self._block_name() in HEADING_TAGS:
            name = self._block_name()
        if name in BLOCK_TAGS:
            self._end_line()
        if self._open_names[name]:
            depths = reversed(range(len(self._open)))
            self._close_from(
                next(depth for depth in depths if self._open[depth].name == name)
            )

    def finish(self) -> list[Line]:
        self._end_line()
        self._close_from(0)
        return self._lines

    def _element(self, name: str, attributes: dict[str, str]) -> _Element:
        parent = self._open[-1]
        container = parent.box
        is_main = "main" in (name, attributes.get("role"))
        reasons = parent.furniture | _get_boilerplate_reasons(
            name, attributes, self._furniture_words
        )
        if name == "article" and container.is_article:
            reasons |= {"comment"}
        is_article_in_form = name == "article" and reasons == {"form"}
        is_article_heading = (
            name in HEADING_TAGS and container.is_article and reasons == {"header"}
        )
        if is_main or is_article_in_form or is_article_heading:
            reasons = frozenset()
        if name in CONTAINER_TAGS and not container.is_article:
            css_class = attributes.get("class", "")
            container = Container(
                container, css_class, len(self._lines), is_article=name == "article"
            )
        block_depth = len(self._open) if name in BLOCK_TAGS else parent.block
        in_link = parent.in_link or (name == "a" and "href" in attributes)
        return _Element(
            name, block_depth, container, reasons, in_link, parent.in_main or is_main
        )

    def _block_name(self) -> str:
        return self._open[self._open[-1].block].name

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as the end of the block."""
        if self._after_break:
            self._end_line()
        self._pieces.append(" ")
        self._after_break = True

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1]
            block = self._block_name()
            is_prose = block == "h1" or (block == "p" and element.box.is_article)
            length = len(text) if is_prose or 2 * self._linked <= len(text) else 0
            self._lines.append(Line(text, length, element.box, element.in_main, block))
        self._pieces, self._linked = [], 0

    def _close_from(self, depth: int) -> None:
        for element in self._open[depth:]:
            self._open_names[element.name] -= 1
            element.box.end_line = len(self._lines)
        del self._open[depth:]
