"""Strip a page's markup and return its text as lines.

Pages may be minified or arbitrarily indented, so source line breaks are ignored. Each block of
text becomes one line, which records whether the layout separates it from the previous line.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from html import unescape
from itertools import chain

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)[^>]*+>?|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# Tags grouped by layout role: void elements, containers and text blocks.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTAINER_TAGS = set(
    "article aside body center dialog div footer form header main nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 li "
    "menu ol p pre summary table th tr ul".split()
)
_SUBHEADINGS = {"h2", "h3", "h4", "h5", "h6"}
_ARTICLE_TAGS = {"article", "h1", "h2", "main"}
# Maps each start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "a": {"a"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and words in a class, id or role, that identify boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer label menu nav object select svg template "
    "video".split()
)
_COMMENT_WORDS = set(
    "comment commentlist comments disqus replies reply respond responses".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | set(
    "ad ads adsbygoogle advert advertisement advertising adverts alertdialog aside banner "
    "breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright dialog "
    "disclaimer foot footer gdpr masthead menu menubar modal nav navbar navigation newsletter "
    "notice pager pagination popup promo recommended related share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar trending widget".split()
)
# Captions that introduce a boilerplate container.
_BOILERPLATE_CAPTION = re.compile(
    r"(?:(?:[0-9]+ |reader |user )?(?:comments?|replies|responses)(?: \([0-9]+\))?"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories)|most (?:popular|read)"
    r"|you m(?:ay|ight) also like|advertisement|sponsored(?: content| links)?):?",
    re.IGNORECASE,
)
# A word in a class or id may end in digits. Letters between digits indicate a generated name.
_NAME_WORD = re.compile(r"(?<![a-z0-9])[a-z]++(?=[0-9]*+(?![a-z]))")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_HOME_LINK = re.compile(r"(?:https?://[^/]++)?/(?:index\.\w+)?")
_STATE_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")
_ARTICLE_NAME = re.compile(
    r"(?:article|entry|post|story)(?:[-_]*(?:body|content|text))?"
)
_MIN_MENU_LINKS = 3


@dataclass
class Line:
    """A block of text.

    ``landmarks`` counts which of these enclose it: a main element, an article, a headline's
    container. Lines with the same ``flow`` form continuous text, even if they are not adjacent.
    """

    text: str
    links: int
    linked_chars: int
    landmarks: int
    flow: tuple | None
    is_set_apart: bool = False


@dataclass
class _Element:
    tag: str
    names: tuple[str, ...] = ()
    parent: _Element | None = None
    block: _Element | None = None
    box: _Element | None = None
    article: _Element | None = None
    in_main: bool = False
    in_headed_box: bool = False
    is_marked: bool = False
    is_furniture: bool = False
    is_comments: bool = False
    holds_headline: bool = False
    holds_story: bool = False
    first_line: int = 0
    chars: int = 0

    @property
    def is_page(self) -> bool:
        return self.tag in ("#root", "html", "body")


def extract_page_lines(html: str) -> list[Line]:
    """Return a page's lines in order, excluding menus and elements marked as boilerplate."""
    parser = _PageParser()
    position = 0
    for markup in _MARKUP.finditer(html):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["rest"])
    parser.add_text(html[position:])
    return parser.finish()


class _PageParser:
    """Tracks tag nesting, tolerating malformed HTML, and splits the text into lines."""

    def __init__(self) -> None:
        root = _Element("#root")
        root.block = root.box = root
        self._current = root
        self._elements: list[_Element] = []
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[tuple[str, _Element, bool]] = []
        self._blocks: list[tuple[_Element, list[tuple[str, _Element, bool]]]] = []

    def add_text(self, text: str) -> None:
        if text:
            text = (
                unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._current.chars += len(text.strip())
            self._pieces.append((text, self._current, self._open_tags["a"] > 0))

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in _VOID_TAGS or (
            raw_attrs.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            self.add_text(" " if tag in ("br", "hr") else "")
            return
        if tag in _BLOCK_TAGS:
            self._end_line()
            if self._current.block.tag == "p":
                self.close("p")
        while self._current.tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
            self.close(self._current.tag)
        self._current = _create_child_element(self._current, tag, raw_attrs)
        self._current.first_line = len(self._blocks)
        self._elements.append(self._current)
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            if (
                self._current.tag in _BLOCK_TAGS
                and tag not in _BLOCK_TAGS | _BOILERPLATE_TAGS | {"a"}
            ):
                return
            self._open_tags[self._current.tag] -= 1
            self._current = self._current.parent

    def finish(self) -> list[Line]:
        self._end_line()
        self._settle_marks()
        lines = [
            (block, _build_line(block, text_nodes))
            for block, text_nodes in self._blocks
        ]
        links_per_list: Counter[int] = Counter()
        for block, line in lines:
            links_per_list[_get_list_id(block)] += line.links * _is_mostly_links(line)

        content_lines = []
        prev_block = None
        has_gap = False
        for block, line in lines:
            is_menu = (
                _is_mostly_links(line)
                and links_per_list[_get_list_id(block)] >= _MIN_MENU_LINKS
            )
            if is_menu or not line.text:
                has_gap = True
                continue
            if prev_block is not None and _get_layout_key(
                prev_block
            ) != _get_layout_key(block):
                follows_headline = prev_block.tag == "h1" and not has_gap
                line.is_set_apart = not follows_headline
            content_lines.append(line)
            prev_block, has_gap = block, False
        return content_lines

    def _end_line(self) -> None:
        if any(not text.isspace() for text, _, _ in self._pieces):
            self._blocks.append((self._current.block, self._pieces))
        self._pieces = []

    def _settle_marks(self) -> None:
        """Classify boilerplate, exempting wrappers that contain the headline and most of the text.

        If no content remains, retry with a subheading or article element counting as a headline.
        """
        for element in reversed(self._elements):
            element.box.in_headed_box |= element.tag == "h1" and element.holds_headline
            element.parent.chars += element.chars
            element.parent.holds_headline |= element.holds_headline
            element.parent.holds_story |= element.holds_story
        self._mark_captioned_boxes()
        self._pass_marks_down(lambda element: element.holds_headline)
        if not self._shows_content():
            self._pass_marks_down(
                lambda element: element.holds_story and not element.is_comments
            )

    def _mark_captioned_boxes(self) -> None:
        """Mark containers that consist of, or start with, a caption like "3 comments"."""
        for line_index, (block, text_nodes) in enumerate(self._blocks):
            container = block.box
            is_caption = block.tag in _SUBHEADINGS or block.chars == container.chars
            is_content = (
                container.is_page
                or container.holds_headline
                or container is container.article
            )
            if container.first_line == line_index and is_caption and not is_content:
                caption = "".join(text for text, _, _ in text_nodes).strip()
                container.is_marked |= (
                    _BOILERPLATE_CAPTION.fullmatch(caption) is not None
                )

    def _pass_marks_down(self, is_essential: Callable[[_Element], bool]) -> None:
        for element in self._elements:
            has_most_text = 2 * element.chars > self._elements[0].parent.chars
            can_be_wrapper = (
                element.tag not in _BOILERPLATE_TAGS and element.tag != "header"
            )
            is_wrapper = can_be_wrapper and has_most_text and is_essential(element)
            is_marked = element.is_marked and not is_wrapper
            element.is_furniture = is_marked or element.parent.is_furniture
            element.in_headed_box |= element.parent.in_headed_box

    def _shows_content(self) -> bool:
        """Check for a heading, an article (even if empty) or non-link text outside boilerplate."""
        article_elements = (
            element for element in self._elements if element.tag in _ARTICLE_TAGS
        )
        text_elements = (
            element
            for _, text_nodes in self._blocks
            for text, element, is_link in text_nodes
            if not is_link and any(map(str.isalpha, text))
        )
        return not all(
            element.is_furniture for element in chain(article_elements, text_elements)
        )


def _create_child_element(parent: _Element, tag: str, raw_attrs: str) -> _Element:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attrs)
    }
    labels = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    names = (
        tuple(re.sub(r"(?<=[a-z])(?=[A-Z])", "-", labels).lower().split())
        if raw_attrs
        else ()
    )
    semantic_names = " ".join(
        name for name in names if not name.startswith(_STATE_PREFIXES)
    )
    words = set(_NAME_WORD.findall(semantic_names)) if semantic_names else set()

    element = _Element(tag, tuple(attributes.get("class", labels).split()), parent)
    element.block = element if tag in _BLOCK_TAGS else parent.block
    element.box = element if tag in _CONTAINER_TAGS else parent.box
    element.in_main = (
        parent.in_main or tag == "main" or attributes.get("role") == "main"
    )
    element.holds_headline = tag in ("h1", "main")
    element.holds_story = tag in _ARTICLE_TAGS
    element.article = parent.article
    if element.is_page:
        return element

    is_article = tag == "article" or any(map(_ARTICLE_NAME.fullmatch, names))
    element.article = parent.article or (element if is_article else None)
    in_content = element.article is not None or element.in_main
    # Inside the content, a header contains the headline and a nested article is a reader comment.
    is_banner = (tag == "header" or "header" in words) and not in_content
    is_nested = (
        tag == "article"
        and parent.article is not None
        and parent.article.tag == "article"
    )
    element.is_marked = (
        tag in _BOILERPLATE_TAGS
        or tag == "form"
        or (element.block.tag != "pre" and not words.isdisjoint(_BOILERPLATE_WORDS))
        or is_banner
        or is_nested
        or "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    )
    element.is_comments = not words.isdisjoint(_COMMENT_WORDS)
    # Outside the content, an h1 that links to the home page is the site name.
    may_be_logo = tag == "a" and element.block.tag == "h1" and not in_content
    if may_be_logo and _HOME_LINK.fullmatch(attributes.get("href", "")):
        element.block.holds_headline, element.block.is_marked = False, True
    return element


def _build_line(block: _Element, text_nodes: list[tuple[str, _Element, bool]]) -> Line:
    content = [
        (text, is_link)
        for text, element, is_link in text_nodes
        if not element.is_furniture
    ]
    link_lengths = [
        len(text.strip()) for text, is_link in content if is_link and not text.isspace()
    ]
    text = " ".join("".join(text for text, _ in content).split())
    landmarks = block.in_main + block.in_headed_box + (block.article is not None)
    return Line(
        text, len(link_lengths), sum(link_lengths), landmarks, _get_flow_key(block)
    )


def _is_mostly_links(line: Line) -> bool:
    """Check whether links exceed two thirds of the line, ignoring a separator after each link."""
    return 3 * line.linked_chars > 2 * (len(line.text) - 3 * line.links)


def _get_list_id(block: _Element) -> int:
    return id(block.parent if block.tag in ("div", "li", "td") else block)


def _get_layout_key(block: _Element) -> tuple:
    """Return a key shared by lines in one article, or else by same-layout lines in a container."""
    if block.article is not None:
        return (id(block.article),)
    if block.tag in _CONTAINER_TAGS:
        return id(block.parent.box), block.in_headed_box, *block.names
    return (id(block.box),)


def _get_flow_key(block: _Element) -> tuple | None:
    """Return a key shared by lines with one layout key, or in matching sections under a headline.

    Top-level blocks without a container of their own belong to no flow and return None.
    """
    container = block.parent.box if block.tag in _CONTAINER_TAGS else block.box
    if container.is_page:
        return None
    outer = container.parent.box
    is_section = block.tag not in _CONTAINER_TAGS and (
        container.tag == "section" or bool(container.names)
    )
    if is_section and (outer.in_main or outer.in_headed_box) and not outer.is_page:
        return id(outer), container.tag, container.names
    return _get_layout_key(block)
