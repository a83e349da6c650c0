"""Parse an HTML page into a compact layout tree, with text blocks assigned to its leaves.

Inner nodes are container elements, labelled by tag and class. Each has one leaf per block type
it contains, such as ``p`` or ``h1``, so long and short articles produce the same tree. The parser
is as lenient as a browser, runs in a single pass, and has no nesting depth limit.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# HTML tag categories.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas datalist label object select svg template video".split()
)
_LANDMARK_TAGS = set("aside dialog footer header menu nav".split())
_CONTAINER_TAGS = _LANDMARK_TAGS | set(
    "article center div fieldset form main section table td".split()
)
_PROSE_TAGS = set("p h1 h2 h3 h4 h5 h6 pre blockquote".split())
_ITEM_TAGS = set(
    "address caption dd details dl dt figcaption figure li ol summary th tr ul".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _PROSE_TAGS | _ITEM_TAGS | {"hr"}

# Open elements that each start tag implicitly closes. Any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = set(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies respond search share sharing sidebar social sponsor sponsored
    subscribe toolbar widget""".split()
)
# Class names containing these words describe something other than the element itself.
_QUALIFIERS = {"category", "has", "no", "tag", "with"}
# A header with one of these prefixes is an article header rather than the site header.
_CONTENT_KEYWORDS = {"article", "entry", "post", "story"}

_LINK_DENSITY_THRESHOLD = 0.7

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_SERIAL_NUMBER_PATTERN = re.compile(r"[-_][0-9]{3,}")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Page(NamedTuple):
    """A parsed page: its layout tree, and the leaf index and text of each block.

    The tree is serialized as ``<parent> <label>`` lines in document order.
    """

    tree: str
    leaves: list[int]
    texts: list[str]


@dataclass(eq=False)
class _Box:
    """A container element in the layout tree."""

    number: int
    parent: "_Box | None"
    is_furniture: bool = False
    is_landmark: bool = False
    has_headline: bool = False
    has_main: bool = False
    n_characters: int = 0
    leaves: dict[str, int] = field(default_factory=dict)


class _Element(NamedTuple):
    """An open element, with the state its text inherits and the innermost ``block`` tag."""

    tag: str
    box: _Box
    kind: str = "text"
    is_link: bool = False
    is_hidden: bool = False
    block: str | None = None


def _parse_attributes(markup: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(markup)
    }


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    hidden_by_style = _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    return bool(tag in _HIDDEN_TAGS or "hidden" in attributes or hidden_by_style)


def _extract_boilerplate_keywords(tag: str, attributes: dict[str, str]) -> set[str]:
    """Return the boilerplate keywords in an element's tag, class, role and id.

    Ids are ignored on prose elements because heading ids are derived from the heading text.
    """
    keys = ("class", "role") if tag in _PROSE_TAGS else ("class", "role", "id")
    keywords = {tag} & (_LANDMARK_TAGS | {"form"})
    for name in " ".join(attributes.get(key, "") for key in keys).split():
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        is_article_header = words[-1:] == ["header"] and words[0] in _CONTENT_KEYWORDS
        if words and _QUALIFIERS.isdisjoint(words) and not is_article_header:
            keywords |= {words[0], words[-1]} & _BOILERPLATE_KEYWORDS
    return keywords


class _PageParser:
    """Builds a page's layout tree and text blocks from a stream of tags and text."""

    def __init__(self):
        self.nodes = ["-1 body"]
        self.boxes = [_Box(0, None)]
        self.blocks: list[tuple[_Box, int, str]] = []
        self._open = [_Element("body", self.boxes[0])]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces, self._links = [], []

    def text(self, markup: str) -> None:
        if markup and not self._open[-1].is_hidden:
            self._pieces.append(decode_references(markup))
            if self._open[-1].is_link:
                self._links.append(len(self._pieces[-1].strip()))

    def start(self, tag: str, markup: str) -> None:
        if tag == "br":
            self._break_line()
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while (
                block := self._open[-1].block
            ) == "p" or block in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(block)
        elif tag == "a":
            self.end(tag)
        is_empty = (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAGS
            and markup.endswith("/")
            and tag != "a"
        )
        if not (is_empty or tag in ("html", "head", "body")):
            self._open.append(self._element(tag, _parse_attributes(markup)))
            self._depths[tag].append(len(self._open) - 1)

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        element = self._open[depth]
        # Closing an inline element inside a block, as in <b><p></b>, does not end the block.
        if tag in _BLOCK_TAGS or element.is_hidden or self._open[-1].box is element.box:
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()

    def end_block(self) -> None:
        text = " ".join("".join(self._pieces).split())
        link_lengths = self._links
        self._pieces, self._links = [], []
        if not text:
            return
        _, box, kind, *_ = self._open[-1]
        is_menu = sum(link_lengths) + 3 * (
            len(link_lengths) - 1
        ) >= _LINK_DENSITY_THRESHOLD * len(text)
        if is_menu and (len(link_lengths) > 2 or kind not in _PROSE_TAGS):
            kind = "links"
        if kind not in box.leaves:
            box.leaves[kind] = self._add_node(box, f"#{kind}")
        if kind != "links":
            box.n_characters += len(text)
            box.has_headline |= kind == "h1"
            self.blocks.append((box, box.leaves[kind], text))

    def _break_line(self) -> None:
        """Treat a single line break as whitespace, and end the block on two in a row."""
        if "".join(self._pieces[-2:]).rstrip(" \t\r\n").endswith("\v"):
            self.end_block()
        self._pieces.append("\v")

    def _add_node(self, parent: _Box, label: str) -> int:
        self.nodes.append(f"{parent.number} {label}")
        return len(self.nodes) - 1

    def _element(self, tag: str, attributes: dict[str, str]) -> _Element:
        _, box, kind, is_link, is_hidden, block = self._open[-1]
        is_code = self._depths["pre"] or self._depths["code"]
        keywords = set() if is_code else _extract_boilerplate_keywords(tag, attributes)
        if self._depths["article"] or self._depths["main"]:
            keywords.discard("header")
        is_hidden = is_hidden or _is_hidden(tag, attributes)
        if tag not in _BLOCK_TAGS:
            is_link = is_link or "href" in attributes
            return _Element(tag, box, kind, is_link, is_hidden or any(keywords), block)
        if tag in _CONTAINER_TAGS or keywords:
            names = _SERIAL_NUMBER_PATTERN.sub(
                "", attributes.get("class") or attributes.get("id", "")
            )
            node_id = self._add_node(box, ".".join([tag, *names.split()[:2]]))
            box = _Box(
                node_id,
                box,
                is_furniture=any(keywords),
                is_landmark=tag in _LANDMARK_TAGS,
            )
            is_article = tag == "article" and not keywords
            box.has_main = (
                is_article or tag == "main" or attributes.get("role") == "main"
            )
            self.boxes.append(box)
        kind = "text" if tag in _CONTAINER_TAGS and tag != "td" else tag
        return _Element(tag, box, kind, is_link, is_hidden, block=tag)

    def furniture(self) -> set[_Box]:
        """Return boilerplate containers that do not wrap the article, and their descendants."""
        for box in reversed(self.boxes[1:]):
            box.parent.n_characters += box.n_characters
            box.parent.has_headline |= box.has_headline
            box.parent.has_main |= box.has_main
        boilerplate = set()
        for box in self.boxes[1:]:
            has_most_text = 2 * box.n_characters > self.boxes[0].n_characters
            wraps_article = box.has_headline and (
                box.has_main or has_most_text and not box.is_landmark
            )
            if box.parent in boilerplate or box.is_furniture and not wraps_article:
                boilerplate.add(box)
        return boilerplate


def decode_references(markup: str) -> str:
    """Decode HTML character references, including numeric ones too long to parse as integers."""
    if "&#" in markup:
        markup = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", markup)
    return unescape(markup)


def parse_page(html: str | None) -> Page:
    """Return a page's layout and visible text blocks, excluding menus and marked boilerplate."""
    parser = _PageParser()
    html = (html or "").removeprefix("\N{BYTE ORDER MARK}")
    pos = 0
    while match := _MARKUP_PATTERN.search(html, pos):
        parser.text(html[pos : match.start()])
        pos = match.end()
        tag = (match["tag"] or "").lower()
        if match["end"]:
            parser.end(tag)
        elif tag in _RAW_TEXT_TAGS and not match["attributes"].endswith("/"):
            end_tag = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(html, pos)
            pos = end_tag.start() if end_tag else len(html)
        elif tag:
            parser.start(tag, match["attributes"])
    parser.text(html[pos:])
    parser.end_block()
    boilerplate = parser.furniture()
    blocks = [
        (leaf, text) for box, leaf, text in parser.blocks if box not in boilerplate
    ]
    return Page(
        "\n".join(parser.nodes),
        [leaf for leaf, _ in blocks],
        [text for _, text in blocks],
    )
