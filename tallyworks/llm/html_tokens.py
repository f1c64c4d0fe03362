"""Tokenize an HTML page into a sequence of tags and text runs, tolerating malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Groups of HTML element names.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dt figcaption li p pre".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    """address article aside body br caption center details dialog div dl fieldset figure footer
    form header hr html main menu nav ol section summary table tbody td tfoot th thead tr ul
    """.split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset("iframe noscript script style textarea title".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_LIST_CONTAINER_TAGS = frozenset("div dl ol section table td ul".split())

# Keywords in a class, id or role that commonly mark the boilerplate around an article.
_BOILERPLATE_HINTS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sidebar social
    sponsor sponsored subscribe widget
    """.split()
)

_ARTICLE_HINTS = frozenset("article entry post story".split())
# Modifier classes describe an element's context or topic, not the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![\w-])(?:category|has|no|tag|with)[-_][\w-]*+"
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <[!?][^>]*+>?
      | <(/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*+>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_WORD_CHAR_PATTERN = re.compile(r"\w")
# Used to estimate word counts for writing systems that don't separate words with spaces.
_CHARS_PER_WORD = 12


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the tokens ``[first, end)``, with totals for its subtree."""

    name: str
    parent: "Element | None"
    first: int
    end: int = 0
    block: "Element | None" = None
    hints: frozenset[str] = frozenset()
    in_article: bool = False
    is_furniture: bool = False
    has_headline: bool = False
    links: int = 0
    plain_words: int = 0


class Token(NamedTuple):
    """An element's tag or a text run within it; a whitespace-only run has zero words."""

    position: int
    element: Element
    text: str | None = None
    words: int = 0
    in_link: bool = False


class Page(NamedTuple):
    """A parsed page, with tokens in document order and elements in start-tag order."""

    tokens: list[Token]
    elements: list[Element]


def _extract_hints(attributes: str) -> frozenset[str]:
    hints = set()
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "itemprop", "role"):
            parts = _NAME_PART_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", value))
            hints.update(part.lower() for part in parts)
            hints.add(f"{name}=" + value.strip("\"'").lower())
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "")
        ):
            hints.add("not shown")
    return frozenset(hints)


class _PageParser:
    """Tracks open elements and closes them implicitly when end tags are missing."""

    def __init__(self) -> None:
        self._current = root = Element("", None, 0)
        root.block = root
        self._open: Counter[str] = Counter()
        self.page = Page([], [root])

    def _looks_like_furniture(self, element: Element) -> bool:
        name, hints = element.name, element.hints
        if name in ("html", "body"):
            return False
        if (
            "header" in (name, *hints)
            and name not in HEADING_TAGS
            and not element.in_article
        ):
            return True
        is_comment = name == "article" and self._open["article"] > 0
        has_boilerplate_hint = "not shown" in hints or not hints.isdisjoint(
            _BOILERPLATE_HINTS
        )
        return name in _BOILERPLATE_TAGS or is_comment or has_boilerplate_hint

    def _close_current(self) -> None:
        element = self._current
        parent = self._current.parent
        element.end = len(self.page.tokens)
        parent.has_headline |= element.has_headline
        parent.links += element.links
        parent.plain_words += element.plain_words
        self._open[element.name] -= 1
        self._current = parent

    def open(self, name: str, attributes: str, position: int) -> None:
        enclosing_tag = self._current.block.name
        if (
            name in BLOCK_TAGS
            and name != "br"
            and (
                enclosing_tag == "p" or enclosing_tag == name in _IMPLICITLY_CLOSED_TAGS
            )
        ):
            self.close(enclosing_tag, position)
        hints = _extract_hints(attributes)
        element = Element(name, self._current, len(self.page.tokens), hints=hints)
        element.block = element if name in BLOCK_TAGS else self._current.block
        is_article = name != "body" and not _ARTICLE_HINTS.isdisjoint((name, *hints))
        element.in_article = is_article or name == "main" or self._current.in_article
        element.is_furniture = self._looks_like_furniture(element)
        element.has_headline, element.links = name in ("h1", "main"), int(name == "a")
        self.page.tokens.append(Token(position, element))
        self.page.elements.append(element)
        self._open[name] += 1
        self._current = element
        if name in _VOID_TAGS or name == "svg" and attributes.endswith("/"):
            self._close_current()

    def close(self, name: str, position: int) -> None:
        if self._open[name]:
            while self._current.name != name:
                self._close_current()
            self.page.tokens.append(Token(position, self._current))
            self._close_current()

    def text(self, raw_text: str, position: int) -> None:
        if not raw_text:
            return
        text = html.unescape(
            _OVERSIZED_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", raw_text)
        )
        parts, in_link = text.split(), self._open["a"] > 0
        n_words = max(len(parts), sum(map(len, parts)) // _CHARS_PER_WORD)
        self.page.tokens.append(Token(position, self._current, text, n_words, in_link))
        if not in_link and _WORD_CHAR_PATTERN.search(text):
            self._current.plain_words += n_words

    def finish(self) -> Page:
        while self._current.parent:
            self._close_current()
        root, *descendants = self.page.elements
        root.end = len(self.page.tokens)
        for element in descendants:
            is_menu = (
                element.name in _LIST_CONTAINER_TAGS
                and element.links > 1
                and not element.plain_words
            )
            # A wrapper around the headline and most of the text isn't boilerplate, whatever its name.
            is_wrapper = (
                element.has_headline and 2 * element.plain_words > root.plain_words
            )
            is_wrapper |= element.has_headline and element.name in ("article", "main")
            is_boilerplate = (element.is_furniture or is_menu) and not is_wrapper
            element.is_furniture = is_boilerplate or element.parent.is_furniture
        return self.page


def tokenize_page(markup: str | None) -> Page:
    """Tokenize a page in one pass, skipping comments, scripts and styles."""
    markup = markup or ""
    parser = _PageParser()
    position = 0
    while match := _MARKUP_PATTERN.search(markup, position):
        parser.text(markup[position : match.start()], position)
        position = match.end()
        is_closing, name, attributes = match.groups()
        if name is None:
            continue
        name = name.lower()
        if is_closing:
            parser.close(name, match.start())
        elif name in _RAW_TEXT_TAGS:
            position = _END_TAG_PATTERNS[name].search(markup, position).end()
        else:
            parser.open(name, attributes, match.start())
    parser.text(markup[position:], position)
    return parser.finish()
