"""A lenient HTML parser that splits a page into text blocks within a tree of scored containers.

Unclosed and unmatched tags are tolerated as they are in browsers. Parsing takes linear time in the page size.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Elements without content, elements whose content is not page text, and elements that do not break a block.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TAGS = "script style title textarea noscript noframes iframe".split()
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr picture "
    "q rp rt ruby s samp select small source span strike strong sub sup svg time tt u var wbr".split()
)
# Elements that hold part of an article but are never selected as the main content container.
TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 header hgroup li ol p pre summary "
    "tbody tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICITLY_CLOSED_BY |= {"tr": {"td", "th", "tr"}, "option": {"option"}}

# Boilerplate indicators: tags, ARIA roles, and keywords in a class or id.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_WORDS = re.compile(
    "ads?|adv|advert.*|adsbygoogle|alert|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|copyright|crumbs|"
    "discussion|disqus|foot|footer|gdpr|login|masthead|menu|menubar|modal|nav|navbar|navigation|newsletter|notices?|"
    "pager|pagination|popup|promo|promoted|promotion|recommended|related|replies|reply|respond|share|sharing|side|"
    "sidebar|signup|social|sponsor|sponsored|subscribe|toolbar|topbar|widgets?"
)
# Keywords in a class or id that indicate a header or the main content.
HEADER_WORDS = frozenset("head header".split())
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Classes that describe a layout or a topic, not the element's own role: "has-sidebar", "tag-cookies".
MODIFIER = re.compile("(?:has|with|without|no|is|tag|category)[-_]", re.IGNORECASE)

# Matches tags in linear time, even if a quote or the tag itself is never closed.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    rf"|<({'|'.join(RAW_TAGS)})(?![^\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# A container propagates this fraction of its weight to its parent. Its score is boosted if it is marked as content, or
# if it is the innermost container with both a title and a body (text several times as long as the title).
INHERITED_SHARE = 0.6
CONTENT_BOOST = 2.0
TITLE_BOOST = 3.5
BODY_TO_TITLE_RATIO = 3
MENU_LINK_DENSITY = 0.8
MAX_PATH_DEPTH = 8


class ElementTraits(NamedTuple):
    """Features parsed from a start tag. ``step`` is the path segment: the tag and its classes with numbers stripped."""

    step: str
    furniture: bool = False
    may_wrap_page: bool = False
    header: bool = False
    content: int = 0


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its range of text blocks and its scoring metrics."""

    tag: str
    traits: ElementTraits
    parent: "Element | None"
    first_block: int
    end_block: int = 0
    holds_main: bool = False
    holds_title: bool = False
    in_content: bool = False
    in_header: bool = False
    dropped: bool = False
    title_weight: float = 0.0
    weight: float = 0.0
    n_chars: int = 0
    n_link_chars: int = 0
    n_links: int = 0

    @property
    def path(self) -> str:
        """The trailing DOM path segments, e.g. ``div.page>article.post``; shared by pages with the same template."""
        segments, element = [], self
        while element.parent and len(segments) < MAX_PATH_DEPTH:
            segments.append(element.traits.step)
            element = element.parent
        return ">".join(reversed(segments))

    @property
    def score(self) -> float:
        """Heuristic score; higher means more likely to be the main content container."""
        return (
            self.weight
            * CONTENT_BOOST**self.traits.content
            * (TITLE_BOOST if self.title_weight else 1)
        )


class Block(NamedTuple):
    """Contiguous text with no intervening block-level tags."""

    text: str
    element: Element
    n_link_chars: int


class Page:
    """A parsed page. ``containers`` lists the candidate main content elements in document order."""

    def __init__(self, source: str, traits_cache: dict[tuple[str, str], ElementTraits]):
        """Parse ``source``, using ``traits_cache`` to reuse parsed start tags across pages."""
        self._known_traits = traits_cache
        self._elements = [Element("", ElementTraits(""), None, 0)]
        self._open = [self._elements[0]]
        self._n_open = Counter()
        self._blocks: list[Block] = []
        self._pieces = []
        self._n_link_chars = 0
        self._skipped = []
        self._in_link = self._after_break = False
        self._read(source)
        self._measure()
        self.containers = [
            e
            for e in self._elements
            if not (e.dropped or e.in_header or e.tag in TEXT_BLOCK_TAGS)
        ]

    def best_container(self) -> Element:
        """Return the highest-scoring container, based on this page alone."""
        return max(self.containers, key=lambda element: element.score)

    def text_of(self, containers: list[Element]) -> str:
        """Return the text of the non-boilerplate blocks in ``containers``, one block per line."""
        block_indices, max_end = [], 0
        for container in containers:
            block_indices += range(
                max(container.first_block, max_end), container.end_block
            )
            max_end = max(max_end, container.end_block)
        return "\n".join(
            block.text
            for block in map(self._blocks.__getitem__, block_indices)
            if _should_keep(block.element)
        )

    def _read(self, source: str) -> None:
        parts = MARKUP.split(source)
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag:
                tag = tag.lower()
                if tag == "br":
                    self._line_break()
                elif tag in INLINE_TAGS:
                    self._inline_tag(tag, attributes, closing=bool(slash))
                elif (
                    tag in ("html", "head", "body")
                    or self._skipped
                    and self._skipped[0] in ("select", "svg")
                ):
                    pass
                elif slash:
                    self._end_tag(tag)
                else:
                    self._start_tag(tag, attributes)
            if text:
                self._add_text(text)
        self._end_block()
        while self._open:
            self._close()

    def _add_text(self, text: str) -> None:
        if not self._skipped:
            self._pieces.append(html.unescape(text))
            self._after_break &= text.isspace()
            self._n_link_chars += len(text.strip()) if self._in_link else 0

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace. Two in a row form a blank line and end the block."""
        if self._after_break:
            self._end_block()
        self._pieces.append(" ")
        self._after_break = True

    def _inline_tag(self, tag: str, attributes: str, closing: bool) -> None:
        """Track links and skip inline boilerplate until its end tag or the block's end, without splitting the block."""
        if tag == "a":
            self._in_link = not closing and "href" in attributes.lower()
            self._open[-1].n_links += self._in_link
        if (
            tag in VOID_TAGS
            or attributes.endswith("/")
            or self._skipped
            and self._skipped[0] != tag
        ):
            return
        if closing:
            del self._skipped[-1:]
        elif self._skipped or tag != "a" and self._traits(tag, attributes).furniture:
            self._skipped.append(tag)

    def _start_tag(self, tag: str, attributes: str) -> None:
        self._end_block()
        while self._open[-1].tag == "p" or self._open[
            -1
        ].tag in IMPLICITLY_CLOSED_BY.get(tag, ()):
            self._close()
        if tag not in VOID_TAGS:
            element = Element(
                tag, self._traits(tag, attributes), self._open[-1], len(self._blocks)
            )
            self._elements.append(element)
            self._open.append(element)
            self._n_open[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if self._n_open[tag] or tag == "p":
            self._end_block()
            self._in_link = False
        while self._n_open[tag] and self._close() != tag:
            pass

    def _close(self) -> str:
        element = self._open.pop()
        element.end_block = len(self._blocks)
        self._n_open[element.tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self._blocks.append(
                Block(text, self._open[-1], min(self._n_link_chars, len(text)))
            )
        self._pieces, self._n_link_chars, self._skipped = [], 0, []

    def _traits(self, tag: str, attributes: str) -> ElementTraits:
        if (tag, attributes) not in self._known_traits:
            self._known_traits[tag, attributes] = _parse_traits(tag, attributes)
        return self._known_traits[tag, attributes]

    def _measure(self) -> None:
        """Aggregate text metrics bottom-up, flag boilerplate top-down, then weight the remaining text bottom-up."""
        n_page_chars = sum(len(block.text) for block in self._blocks)
        for text, element, n_link_chars in self._blocks:
            element.n_chars += len(text)
            element.n_link_chars += n_link_chars
        for element in reversed(self._elements[1:]):
            parent = element.parent
            parent.n_chars += element.n_chars
            parent.n_link_chars += element.n_link_chars
            parent.n_links += element.n_links
            element.holds_main |= (
                element.tag == "main"
                or element.holds_title
                and 2 * element.n_chars > n_page_chars
            )
            parent.holds_main |= element.holds_main or _is_article_title(element)
            parent.holds_title |= element.holds_title or element.tag == "h1"

        for element in self._elements[1:]:
            parent, traits = element.parent, element.traits
            element.in_content = parent.in_content or traits.content > 0
            element.in_header = (
                parent.in_header
                or traits.header
                and (parent.in_content or not element.holds_main)
            )
            is_boilerplate = traits.furniture and not (
                traits.may_wrap_page and element.holds_main
            )
            element.dropped = parent.dropped or is_boilerplate or _is_menu(element)

        for text, element, n_link_chars in self._blocks:
            element.weight += len(text) - n_link_chars if _should_keep(element) else 0
        for element in reversed(self._elements[1:]):
            element.parent.weight += element.weight * (
                1 if element.tag in TEXT_BLOCK_TAGS else INHERITED_SHARE
            )
            title_weight = (
                element.weight if element.tag == "h1" else element.title_weight
            )
            if element.weight < BODY_TO_TITLE_RATIO * title_weight:
                element.parent.title_weight = max(
                    element.parent.title_weight, title_weight
                )


def _should_keep(element: Element) -> bool:
    """Return whether to keep the element's text. Within headers, only article headings are kept."""
    return not element.dropped and (
        not element.in_header or element.in_content and element.tag in HEADINGS
    )


def _is_article_title(element: Element) -> bool:
    parent = element.parent
    return (
        element.tag == "h1"
        and (parent.parent if parent.traits.header else parent).traits.content > 0
    )


def _is_menu(element: Element) -> bool:
    """Detect menus by link count and link density, excluding paragraphs and content containers."""
    is_link_dense = (
        element.n_links > 1
        and element.n_link_chars >= MENU_LINK_DENSITY * element.n_chars
    )
    return (
        is_link_dense
        and element.tag != "p"
        and not (element.holds_main or element.traits.content)
    )


def _parse_traits(tag: str, attributes: str) -> ElementTraits:
    attrs = {
        name.lower(): "".join(value) for name, *value in ATTRIBUTE.findall(attributes)
    }
    classes = [
        name for name in attrs.get("class", "").split() if not MODIFIER.match(name)
    ]
    names = " ".join([*classes, attrs.get("id", "") if tag not in HEADINGS else ""])
    words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", names)}
    selectors = [f".{name}" for name in classes] or [
        f"#{name}" for name in attrs.get("id", "").split()
    ]
    segment = tag + "".join(
        sorted(
            {re.sub(r"[-_]?\d+", "", selector).lower()[:40] for selector in selectors}
        )[:4]
    )

    role = attrs.get("role", "").lower()
    style = attrs.get("style", "").replace(" ", "").lower()
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or "display:none" in style
    )
    is_boilerplate = (
        is_hidden
        or role in BOILERPLATE_ROLES
        or tag in BOILERPLATE_TAGS
        and tag != "form"
    )
    is_likely_boilerplate = tag == "form" or any(
        BOILERPLATE_WORDS.fullmatch(word) for word in words
    )
    is_header = (
        tag == "header" or tag not in HEADINGS and not words.isdisjoint(HEADER_WORDS)
    )
    has_content_markup = (
        tag in ("article", "main")
        or role in ("article", "main")
        or attrs.get("itemprop") == "articleBody"
    )
    content_level = (
        2
        if has_content_markup
        else int(
            not (words.isdisjoint(CONTENT_WORDS) or is_header or is_likely_boilerplate)
        )
    )
    return ElementTraits(
        segment,
        is_boilerplate or is_likely_boilerplate,
        not is_boilerplate,
        is_header,
        content_level,
    )
