"""Parse possibly malformed HTML into text blocks, each with a reference to its enclosing container."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

# Matches a comment, raw-text element, tag or declaration. Each may be truncated by the end of the input.
_MARKUP_PATTERN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^>]*/>|.*?(?:</\1\b[^<>]*>|\Z))"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|[!?/][^>]*(?:>|\Z))",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    r"\s(?:class|id|role|style|hidden|itemprop|aria-label)\b", re.IGNORECASE
)
_WORD_CHAR_PATTERN = re.compile(r"\w")

# HTML elements grouped by layout role. Unlisted elements are treated as inline.
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog button select template svg canvas object".split()
)
_CONTAINER_TAGS = _BOILERPLATE_TAGS | frozenset(
    "main article section div center table td ul ol dl blockquote figure pre".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_BREAK_TAGS = (_CONTAINER_TAGS | HEADING_TAGS).union(
    "html head body p hgroup li dt dd tr th thead tbody tfoot caption figcaption address"
    " details summary fieldset legend br hr".split()
)
_NEVER_BOILERPLATE_TAGS = frozenset(
    "html body area base br col embed hr img input link meta param source track wbr".split()
)
# Maps an unclosed element to the start tags that cannot nest inside it and so implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_BREAK_TAGS - {"br"},
    "li": {"li"},
    "td": {"td", "th", "tr"},
    "header": {"main"},
    "nav": {"main"},
    "aside": {"main"},
}

# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search dialog alertdialog alert menu".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertisements advertising adverts banner breadcrumb breadcrumbs comment"
    " comments consent cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pager"
    " pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe toolbar"
    " widget".split()
)
# Keywords that mark a header as article content, as in "entry-header".
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Subheadings that introduce a comment section or a list of related articles.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?:reader )?comments(?: \(\d+\))?|\d+ (?:comments?|repl(?:y|ies)|responses?)|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)",
    re.IGNORECASE,
)
# Keywords for page state rather than layout, as in "has-sidebar". Classes and ids containing them are ignored.
_STATE_WORDS = frozenset(
    "has with without no is open closed enabled disabled tag category".split()
)
# Outside an article, a container with at least this many links and no other words is a menu, whatever its class or id.
_MENU_LINK_THRESHOLD = 3


class Container(NamedTuple):
    """An element that contains blocks. ``step`` is its tag and class names, normalized to match across a site."""

    parent: int
    tag: str
    step: str
    furniture: bool


class Block(NamedTuple):
    """Text between two block boundaries, with HTML entities decoded and whitespace collapsed.

    ``tag`` is the start tag that opened the block, or empty if the block follows an end tag.
    """

    container: int
    tag: str
    text: str
    link_chars: int


class Page(NamedTuple):
    """Containers and blocks in document order. Container 0 is the document root."""

    containers: list[Container]
    blocks: list[Block]


def _tokenize_name(name: str) -> set[str]:
    return set(re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", name).lower()))


def _classify_element(
    tag: str, attribute_text: str, open_tags: Counter[str]
) -> tuple[str, bool]:
    """Return an element's DOM path segment and whether the element is boilerplate.

    A header inside ``article`` or ``main``, or with an article keyword in its class or id, counts as content. Some
    classes and ids are not used as boilerplate signals: those on ``main`` describe the surrounding layout, a heading's
    id repeats its text, and those inside ``pre`` are for syntax highlighting.
    """
    exempt = {"header"} if open_tags["article"] or open_tags["main"] else set()
    if not attribute_text:
        return tag, tag in _BOILERPLATE_TAGS and tag not in exempt
    attributes = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    classes = attributes.get("class", "").split()
    element_id = attributes.get("id", "").split()
    words_by_name = {
        name: words
        for name in classes + element_id
        if not (words := _tokenize_name(name)) & _STATE_WORDS
    }
    signal_names = (
        []
        if tag == "main" or open_tags["pre"]
        else classes if tag in HEADING_TAGS else classes + element_id
    )
    if any(words & _ARTICLE_WORDS for words in words_by_name.values()):
        exempt = {"header"}
    is_boilerplate = (
        (tag in _BOILERPLATE_TAGS and tag not in exempt)
        or "hidden" in attributes
        or attributes.get("role") in _BOILERPLATE_ROLES
        or any(
            attributes.get(label, "").lower() in _BOILERPLATE_WORDS
            for label in ("itemprop", "aria-label")
        )
        or "display:none" in attributes.get("style", "").replace(" ", "").lower()
        or any(
            (words_by_name[name] - exempt) & _BOILERPLATE_WORDS
            for name in signal_names
            if name in words_by_name
        )
    )
    normalized_names = {
        re.sub(r"\d+", "0", name.lower())
        for name in classes or element_id
        if name in words_by_name
    }
    return ".".join([tag, *sorted(normalized_names)]), is_boilerplate


def _unescape_html(text: str) -> str:
    """Decode HTML entities, truncating long numeric references as ``html.unescape`` fails on thousands of digits."""
    return html.unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )


class _PageBuilder:
    """Builds a ``page`` from text and tag events received in document order."""

    def __init__(self) -> None:
        self.page = Page([Container(-1, "", "", False)], [])
        self._current, self._open_tags = 0, Counter()
        self._block_tag = ""
        self._pieces = []
        self._link_chars = 0
        # Index of the container where the currently open link started, if any.
        self._link_owner: int | None = None
        # Running counts of links and non-link text runs, and a stack of (link, text run, block) counts
        # recorded at the start of each open container.
        self._links = 0
        self._wordings = 0
        self._counts_at_start = []

    def add_text(self, text: str) -> None:
        self._pieces.append(text)
        if self._link_owner is not None:
            self._link_chars += len(text)
        elif _WORD_CHAR_PATTERN.search(text):
            self._wordings += 1

    def start_tag(self, tag: str, attribute_text: str) -> None:
        containers = self.page.containers
        if tag == "a" and "href" in attribute_text.lower():
            self._link_owner, self._links = self._current, self._links + 1
        if tag in _BLOCK_BREAK_TAGS:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(containers[self._current].tag, ()):
                self._close_container()
            self._block_tag = self._block_tag if tag == "br" else tag
        is_tracked = tag in _CONTAINER_TAGS or self._open_tags.get(tag)
        if (
            is_tracked
            or tag not in _NEVER_BOILERPLATE_TAGS
            and _RELEVANT_ATTRIBUTE_PATTERN.search(attribute_text)
        ):
            path_segment, is_boilerplate = _classify_element(
                tag, attribute_text, self._open_tags
            )
            if (is_tracked or is_boilerplate) and not attribute_text.endswith("/"):
                self.end_block()
                containers.append(
                    Container(self._current, tag, path_segment, is_boilerplate)
                )
                self._current = len(containers) - 1
                self._open_tags[tag] += 1
                self._counts_at_start.append(
                    (self._links, self._wordings, len(self.page.blocks))
                )

    def end_tag(self, tag: str) -> None:
        if tag == "a":
            self._link_owner = None
        if tag in _BLOCK_BREAK_TAGS:
            self.end_block()
            self._block_tag = ""
        if self._open_tags.get(tag):
            self.end_block()
            while self.page.containers[self._current].tag != tag:
                self._close_container()
            self._close_container()

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.page.blocks.append(
                Block(
                    self._current,
                    self._block_tag,
                    text,
                    min(self._link_chars, len(text)),
                )
            )
        self._pieces, self._link_chars = [], 0

    def _close_container(self) -> None:
        container, (start_links, start_text_runs, first_block_idx) = (
            self.page.containers[self._current],
            self._counts_at_start.pop(),
        )
        is_menu = (
            self._links - start_links >= _MENU_LINK_THRESHOLD
            and self._wordings == start_text_runs
            and not self._open_tags["article"]
        )
        if is_menu or self._is_headed_as_furniture(first_block_idx):
            self.page.containers[self._current] = container._replace(furniture=True)
        if self._link_owner == self._current:
            self._link_owner = None
        self._open_tags[container.tag] -= 1
        self._current = container.parent

    def _is_headed_as_furniture(self, first_block_idx: int) -> bool:
        """Return whether the current container starts with its own boilerplate subheading, such as "12 comments"."""
        if first_block_idx == len(self.page.blocks) or self.page.containers[
            self._current
        ].tag in ("article", "main"):
            return False
        block = self.page.blocks[first_block_idx]
        is_own_subheading = (
            block.container == self._current
            and block.tag in HEADING_TAGS
            and block.tag != "h1"
        )
        return is_own_subheading and bool(
            _BOILERPLATE_HEADING_PATTERN.fullmatch(block.text)
        )


def parse_page(markup: str) -> Page:
    """Parse HTML in a single pass. An end tag closes any open descendants, and unmatched end tags are ignored."""
    builder = _PageBuilder()
    parts = iter([*_MARKUP_PATTERN.split(markup), None, None, None, None])
    for text, _, closing, tag, attribute_text in zip(parts, parts, parts, parts, parts):
        if text:
            builder.add_text(_unescape_html(text))
        if closing:
            builder.end_tag(tag.lower())
        elif tag:
            builder.start_tag(tag.lower(), attribute_text)
    builder.end_block()
    return builder.page
