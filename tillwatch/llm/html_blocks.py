"""Parse an HTML page into text blocks annotated with features from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Every construct can match to the end of the page, so even malformed HTML is parsed in linear time.
_MARKUP_PATTERN = re.compile(
    r"""
      <!-- (?: -?> | .*? (?: --!?> | \Z ) )
    | < (script|style|textarea|title) (?=[\s>]) .*? (?: </\1 (?=[\s/>]) [^>]*+ >? | \Z )
    | < (?P<closes>/?) (?P<tag>[a-z][^\s/>]*+)
        (?P<attributes> (?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+ ) >?
    | <[!?/] [^>]*+ >?
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{99,};?")

_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}

# Block-level elements: paragraphs, grouping elements and page containers.
_PARAGRAPH_TAGS = frozenset("p pre li dd dt td th caption figcaption".split()) | set(
    _HEADING_LEVELS
)
_GROUP_TAGS = frozenset("blockquote dl figure ol table tbody tfoot thead tr ul".split())
_CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div fieldset footer form header hr legend main"
    " menu nav section summary".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _GROUP_TAGS | _CONTAINER_TAGS

# Void elements have no end tag; the content of hidden elements is excluded from the page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline
    comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer discussion disqus foot footer gdpr login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply respond search
    share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())
_HINT_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+\d*|[A-Z]+\d*|\d\w*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ |reader )?(comments?|commentaires?|kommentare?|comentarios?|leave a reply)[\W\d]*",
    re.IGNORECASE,
)

# As in browsers, elements nested deeper than this become siblings.
_MAX_DEPTH = 256


@dataclass(eq=False, slots=True)
class Element:
    """A node in the element tree. The root represents both ``html`` and ``body``."""

    tag: str
    parent: "Element | None" = None
    depth: int = 0
    owner: "Element | None" = None
    container: "Element | None" = None
    classes: str = ""
    is_unseen: bool = False
    in_link: bool = False
    in_article: bool = False
    in_main: bool = False
    in_header: bool = False
    is_furniture: bool = False
    holds_title: bool = False
    holds_main: bool = False
    n_chars: int = 0


@dataclass(slots=True)
class Block:
    """The text between two block boundaries.

    Attributes:
        element: The innermost enclosing block-level element.
        link_chars: The number of characters inside links.
        in_article: Whether the markup identifies the block as article content.
        is_furniture: Whether the markup identifies it as boilerplate, e.g. a menu, ad or comment.
    """

    text: str
    element: Element
    link_chars: int
    in_article: bool = False
    is_furniture: bool = False

    @property
    def container(self) -> Element:
        """The nearest enclosing container element, skipping paragraphs, lists and tables."""
        return self.element.container

    @property
    def heading_level(self) -> int:
        """The heading level from 1 to 6, or 0 if the block is not a heading."""
        return _HEADING_LEVELS.get(self.element.tag, 0)

    @property
    def is_paragraph(self) -> bool:
        """Whether the block's element has a paragraph-like tag."""
        return self.element.tag in _PARAGRAPH_TAGS

    def shared_depth(self, other: "Block") -> int:
        """Return the depth of the two blocks' lowest common ancestor."""
        node, other_node = self.element, other.element
        while node is not other_node:
            if node.depth < other_node.depth:
                node, other_node = other_node, node
            node = node.parent
        return node.depth


def extract_blocks(html: str) -> list[Block]:
    """Return a page's visible text blocks in document order."""
    parser = _BlockParser()
    parser.read(html)
    _propagate_boilerplate_flags(parser.elements)
    _mark_boilerplate(parser.blocks)
    _mark_article(
        [block for block in parser.blocks if not block.is_furniture], parser.elements
    )
    return parser.blocks


def _mark_boilerplate(blocks: list[Block]) -> None:
    """Flag blocks in boilerplate elements, comment sections and headers (except article titles)."""
    comments_heading = None
    for block in blocks:
        element = block.element
        if (
            comments_heading
            and block.shared_depth(comments_heading) < comments_heading.container.depth
        ):
            comments_heading = None
        if block.heading_level > 1 and _COMMENTS_HEADING_PATTERN.fullmatch(block.text):
            comments_heading = comments_heading or block
        is_title = block.heading_level and (element.in_article or element.in_main)
        in_masthead = element.in_header and not is_title
        block.is_furniture = (
            element.is_furniture or in_masthead or comments_heading is not None
        )


def _mark_article(blocks: list[Block], elements: list[Element]) -> None:
    """If the markup identifies an article, flag all blocks outside it as boilerplate."""
    n_chars = _count_non_link_chars(blocks)
    for flag in ("in_article", "in_main"):
        candidates = [block for block in blocks if getattr(block.element, flag)]
        # An article element with no title and only a small share of the text is just a teaser.
        if 5 * _count_non_link_chars(candidates) > n_chars or any(
            b.heading_level == 1 for b in candidates
        ):
            for block in blocks:
                block.in_article = getattr(block.element, flag)
                block.is_furniture = not block.in_article
            return

    # Fall back to an element containing the page's only title and most of its text. Skip elements
    # that have a sibling with the same tag and classes, since the article may continue there.
    titles = [block for block in blocks if block.heading_level == 1]
    if len(titles) == 1:
        sibling_counts = Counter(
            (element.parent, element.tag, element.classes) for element in elements
        )
        ancestor = titles[0].container
        while ancestor.parent and (
            2 * ancestor.n_chars <= n_chars
            or sibling_counts[ancestor.parent, ancestor.tag, ancestor.classes] > 1
        ):
            ancestor = ancestor.parent
        for block in blocks:
            block.is_furniture = block.shared_depth(titles[0]) < ancestor.depth


def _count_non_link_chars(blocks: list[Block]) -> int:
    return sum(len(block.text) - block.link_chars for block in blocks)


def _propagate_boilerplate_flags(elements: list[Element]) -> None:
    """Propagate flags to descendants, except from wrappers like ``<div class="with-sidebar">``."""
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.n_chars += element.n_chars
        element.parent.holds_title |= element.holds_title
        element.holds_main |= element.tag == "article" and element.holds_title
        element.parent.holds_main |= element.holds_main
    for element in descendants:
        is_content_wrapper = element.holds_title and 2 * element.n_chars > root.n_chars
        if element.tag not in _BOILERPLATE_TAGS and (
            element.holds_main or is_content_wrapper
        ):
            element.is_furniture = False
        element.is_furniture |= element.parent.is_furniture
        is_header = element.in_header and not element.holds_main
        element.in_header = is_header or element.parent.in_header


def _apply_attribute(element: Element, name: str, value: str) -> None:
    if name == "href":
        element.in_link = True
    elif name == "hidden" or (name == "style" and _HIDDEN_STYLE_PATTERN.search(value)):
        element.is_unseen = True
    elif (name, value) == ("role", "main"):
        element.holds_main = True
    elif (name, value) == ("itemprop", "articleBody"):
        element.in_article = True
    # Ignore heading ids: they are generated from the heading text and do not indicate its role.
    elif name in ("class", "role") or (
        name == "id" and element.owner.tag not in _HEADING_LEVELS
    ):
        element.classes += value if name == "class" else ""
        words = {word.lower() for word in _HINT_WORD_PATTERN.findall(value)}
        element.in_header |= "header" in words and element.tag in _CONTAINER_TAGS
        if not words.isdisjoint(_BOILERPLATE_WORDS):
            element.is_furniture = True
            element.is_unseen |= element.tag in ("ins", "small", "span")


class _BlockParser:
    """Splits HTML into text blocks while tracking the stack of open elements."""

    def __init__(self):
        root = Element("body")
        root.owner = root.container = root
        self.elements = [root]
        self.blocks: list[Block] = []
        self._top = root
        self._open = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_line_break = False

    def read(self, html: str) -> None:
        """Parse a complete HTML page."""
        offset = 0
        for match in _MARKUP_PATTERN.finditer(html):
            self._text(html[offset : match.start()])
            offset = match.end()
            if match["closes"]:
                self._end_tag(match["tag"].lower())
            elif match["tag"]:
                self._start_tag(match["tag"].lower(), match["attributes"])
        self._text(html[offset:])
        self._end_block()

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag == "br":
            if self._after_line_break:
                self._end_block()
            self._parts.append(" ")
            self._after_line_break = True
        elif tag == "a":
            self._end_tag("a")
        elif tag in _BLOCK_TAGS:
            if (
                self._top.owner.tag == "p"
                and self._top.owner.is_unseen == self._top.is_unseen
            ):
                self._end_tag("p")
            while self._top.owner.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end_tag(self._top.owner.tag)
            if not self._top.is_unseen:
                self._end_block()
        is_empty = tag in _VOID_TAGS or (
            tag in _HIDDEN_TAGS and attributes.endswith("/")
        )
        if not is_empty and tag not in ("html", "head", "body"):
            self._push(tag, attributes)

    def _end_tag(self, tag: str) -> None:
        if self._open[tag]:
            while self._pop() != tag:
                pass

    def _text(self, raw_text: str) -> None:
        if raw_text and not self._top.is_unseen:
            text = unescape(_OVERLONG_CHAR_REF_PATTERN.sub("&#xFFFD;", raw_text))
            self._parts.append(text)
            self._after_line_break &= text.isspace()
            if self._top.in_link:
                self._link_chars += len(" ".join(text.split()))

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.blocks.append(Block(text, self._top.owner, self._link_chars))
            self._top.owner.n_chars += len(text) - self._link_chars
        self._parts, self._link_chars, self._after_line_break = [], 0, False

    def _push(self, tag: str, attributes: str) -> None:
        if self._top.depth == _MAX_DEPTH:
            self._pop()
        parent = self._top
        element = Element(tag, parent, parent.depth + 1)
        element.owner = element if tag in _BLOCK_TAGS else parent.owner
        element.container = element if tag in _CONTAINER_TAGS else parent.container
        element.is_unseen = parent.is_unseen or tag in _HIDDEN_TAGS
        element.in_link = parent.in_link
        element.in_header = tag == "header"
        element.in_article = parent.in_article or tag == "article"
        element.is_furniture = tag in _BOILERPLATE_TAGS or tag == "form"
        element.holds_title = tag == "h1"
        element.holds_main = tag == "main"
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
            _apply_attribute(element, name.lower(), value.strip("\"'"))
        element.in_main = parent.in_main or element.holds_main
        self.elements.append(element)
        self._open[tag] += 1
        self._top = element

    def _pop(self) -> str:
        element = self._top
        if element.tag in _BLOCK_TAGS and not element.is_unseen:
            self._end_block()
        self._open[element.tag] -= 1
        self._top = element.parent
        return element.tag
