"""Parse a web page into text blocks and the tags between them, with the features used to score each."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# HTML elements grouped by layout role.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE = frozenset("blockquote br figcaption figure hgroup p pre".split())
_LISTS = frozenset("caption dd dl dt li ol table tbody td tfoot th thead tr ul".split())
_CONTAINERS = frozenset(
    "address body center details div fieldset form head header hr html section summary".split()
)
_ARTICLES = frozenset({"article", "main"})
# Elements, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_BLOCKS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE = _BOILERPLATE_BLOCKS | set(
    "audio button canvas label noscript object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr login masthead
    menu modal nav navbar navigation newsletter notice overlay pager pagination popular popup promo recommended
    related replies reply responses search share sharing side sidebar signup social sponsor sponsored subscribe tags
    toolbar topbar trending widget""".split()
)
# Boilerplate that usually surrounds an article and rarely appears inside it.
_PAGE_LAYOUT = frozenset({"footer", "header", "nav"})
_ARTICLE_WORDS = frozenset("article articlebody content entry main post story".split())
# In class names such as `has-sidebar` and `tag-social`, the part after the prefix does not describe the element.
_QUALIFIER = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")

_BLOCKS = _HEADINGS | _PROSE | _LISTS | _CONTAINERS | _ARTICLES | _BOILERPLATE_BLOCKS
_TAGS_BY_KIND = {
    "heading": _HEADINGS,
    "prose": _PROSE,
    "list": _LISTS,
    "box": _CONTAINERS,
    "article": _ARTICLES,
}
_KIND_BY_TAG = {name: kind for kind, names in _TAGS_BY_KIND.items() for name in names}
# Elements with optional end tags that a start tag implicitly closes, and the scope elements that prevent this.
_TERMS, _CELLS = {"dd", "dt"}, {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": _TERMS,
    "dt": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": {"tr", *_CELLS},
}
_SCOPES = (_BLOCKS | _BOILERPLATE) - {"address", "div", "p"}

_ATTRIBUTES = r"""(?:[^>=/]++|/(?!>)|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+"""
_MARKUP = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        |(?P<raw>script|style|title|textarea|iframe|noembed|noframes)(?=[\s/>]){_ATTRIBUTES}
            (?:/>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
        |[!?][^>]*+>?
        |(?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?P<closed>/?)>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Python's int() rejects strings with thousands of digits. Eight digits are enough to detect an invalid code point.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A text block with feature counts for its words and inline tags, and for the tags that precede it.

    A feature is ("word" or "tag", kind, zone). The zone is "inside" or "outside" the page's article markup,
    or "unmarked" if the page has none. Blocks beyond the content around the main heading are "outside".
    """

    text: str
    features: Counter
    before: Counter


class _Element(NamedTuple):
    name: str = ""
    kind: str = "box"
    zone: str = "outside"
    is_link: bool = False
    is_furniture: bool = False
    start: int = -1
    scope: str = ""
    first_block: int = 0


def parse_blocks(html: str) -> list[Block]:
    """Parse a page's visible blocks, tolerating malformed HTML. A boilerplate element counts as one tag with no text.

    Some sites wrap their article in a form or a misleading class. If the first h1 or article is inside such a
    wrapper and no other is visible, the wrapper is treated as content, provided it holds most of the page's text.
    """
    parser = _BlockParser(html)
    if parser.wrappers and not parser.sees_content:
        fallback = _BlockParser(html, parser.wrappers)
        if sum(len(block.text) for block in fallback.blocks) > 2 * sum(
            len(block.text) for block in parser.blocks
        ):
            parser = fallback
    main_range = _find_main_content_range(parser)
    is_marked = any(
        zone == "inside"
        for index in main_range
        for _, _, zone in parser.blocks[index].features
    )
    return [
        (
            block
            if is_marked and index in main_range
            else _with_zone(block, "unmarked" if index in main_range else "outside")
        )
        for index, block in enumerate(parser.blocks)
    ]


def _find_main_content_range(parser: _BlockParser) -> range:
    """Return the block range of the longest article that contains an h1 and over a tenth of the words.

    Fall back to the smallest element with an h1 and over a third of the words, then to the whole page.
    Words in links and headings are not counted.
    """
    counts = (
        _count_words(block.features, ("prose", "list", "box", "article"))
        for block in parser.blocks
    )
    prefix_sums = [0, *accumulate(counts)]

    def word_fraction(blocks: range) -> float:
        return (prefix_sums[blocks.stop] - prefix_sums[blocks.start]) / max(
            prefix_sums[-1], 1
        )

    if articles := [
        blocks
        for name, blocks in parser.headed
        if name == "article" and word_fraction(blocks) > 0.1
    ]:
        return max(articles, key=word_fraction)
    candidates = (
        blocks for _, blocks in parser.headed if word_fraction(blocks) > 1 / 3
    )
    return min(candidates, key=len, default=range(len(parser.blocks)))


def _count_words(features: Counter, kinds: tuple[str, ...]) -> int:
    return sum(
        count
        for (token_type, kind, _), count in features.items()
        if token_type == "word" and kind in kinds
    )


def _with_zone(block: Block, zone: str) -> Block:
    updated = Block(block.text, Counter(), Counter())
    for old_counts, new_counts in zip(block[1:], updated[1:], strict=True):
        for (token_type, kind, _), count in old_counts.items():
            new_counts[token_type, kind, zone] += count
    return updated


class _BlockParser:
    """Single-pass HTML parser. `headed` lists the tag name and block range of each element that contains an h1.

    `wrappers` holds the start offsets of the first h1 or article and its ancestors. Elements that start at one of
    `content_offsets` are exempt from the form and keyword boilerplate heuristics.
    """

    def __init__(self, html: str, content_offsets: Collection[int] = ()):
        self.blocks = []
        self.headed = []
        self.wrappers = set()
        self.sees_content = False
        self._last_heading = -1
        self._opened = content_offsets
        self._open = [_Element()]
        self._open_names = Counter()
        self._parts = []
        self._features = Counter()
        self._before = Counter()
        offset = 0
        for markup in _MARKUP.finditer(html):
            self._text(html[offset : markup.start()])
            offset = markup.end()
            if markup["slash"]:
                self._end_tag(markup["name"].lower())
            elif markup["name"]:
                self._start_tag(
                    markup["name"].lower(),
                    markup["attributes"],
                    markup.start(),
                    bool(markup["closed"]),
                )
        self._text(html[offset:])
        self._end_block()

    def _text(self, text: str) -> None:
        parent = self._open[-1]
        if text and not parent.is_furniture:
            self._parts.append(
                unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
            )
            if count := len(self._parts[-1].split()):
                is_link = parent.is_link and parent.kind != "heading"
                self._features[
                    "word", "link" if is_link else parent.kind, parent.zone
                ] += count

    def _start_tag(
        self, name: str, attributes: str, start: int, is_self_closing: bool
    ) -> None:
        if name == "a":
            self._end_tag(name)
        while self._open[-1].scope in _IMPLIED_END_TAGS.get(name, ()):
            self._end_tag(self._open[-1].scope)
        if (
            name in _BLOCKS
            and name != "br"
            and self._open_names["p"]
            and not self._is_in_inline_furniture()
        ):
            self._end_tag("p")
        element = self._element(name, attributes, start)
        if name == "h1" or name in _ARTICLES:
            self.sees_content |= not element.is_furniture
            self.wrappers = self.wrappers or {
                node.start for node in (*self._open, element)
            }
        self._count_tag(element)
        if name == "h1" and not element.is_furniture:
            self._last_heading = len(self.blocks)
        if name not in _VOID and not (
            is_self_closing and name not in _BLOCKS and name != "a"
        ):
            self._open.append(element._replace(first_block=len(self.blocks)))
            self._open_names[name] += 1

    def _end_tag(self, name: str) -> None:
        """Close the element and any unclosed descendants."""
        if not self._open_names[name]:
            if name in _BLOCKS and not self._open[-1].is_furniture:
                self._end_block()
            return
        while True:
            element = self._open.pop()
            self._open_names[element.name] -= 1
            if element.name == name:
                break
        if not element.is_furniture:
            self._count_tag(element)
            if element.first_block <= self._last_heading:
                self.headed.append((name, range(element.first_block, len(self.blocks))))

    def _is_in_inline_furniture(self) -> bool:
        return any(
            self._open_names[name] for name in _BOILERPLATE - _BOILERPLATE_BLOCKS
        )

    def _count_tag(self, element: _Element) -> None:
        parent = self._open[-1]
        if parent.is_furniture:
            return
        if element.name in _BLOCKS:
            self._end_block()
            boilerplate_kind = "frame" if element.name in _PAGE_LAYOUT else "furniture"
            self._before[
                "tag",
                boilerplate_kind if element.is_furniture else element.kind,
                parent.zone,
            ] += 1
        else:
            self._features["tag", "inline", parent.zone] += 1

    def _end_block(self) -> None:
        if self._parts or self._features:
            if text := " ".join("".join(self._parts).split()):
                if _count_words(self._features, ("link",)) > 0.8 * (
                    text.count(" ") + 1
                ):
                    self._features["tag", "block of links", self._open[-1].zone] += 1
                self.blocks.append(Block(text, self._features, self._before))
                self._before = Counter()
            else:
                self._before.update(self._features)
            self._parts, self._features = [], Counter()

    def _element(self, name: str, attributes: str, start: int) -> _Element:
        parent = self._open[-1]
        hints, is_hidden = (
            _parse_attribute_hints(attributes)
            if attributes and name not in ("html", "body")
            else (set(), False)
        )
        is_header = (
            parent.zone == "outside"
            and (name == "header" or "header" in hints)
            and not hints & _ARTICLE_WORDS
        )
        # Some hints are unreliable: heading ids repeat the heading text, and classes in code blocks name syntax tokens.
        use_hints = (
            name != "main" and name not in _HEADINGS and not self._open_names["pre"]
        )
        is_likely_boilerplate = name == "form" or (
            use_hints and not hints.isdisjoint(_BOILERPLATE_WORDS)
        )
        is_boilerplate = (
            name in _BOILERPLATE
            or is_header
            or is_hidden
            or (is_likely_boilerplate and start not in self._opened)
        )
        is_article = name in _ARTICLES or (
            name in _CONTAINERS and not hints.isdisjoint(_ARTICLE_WORDS)
        )
        return _Element(
            name,
            _KIND_BY_TAG.get(name, parent.kind),
            "inside" if is_article else parent.zone,
            parent.is_link or name == "a",
            parent.is_furniture or is_boilerplate,
            start,
            name if name in _SCOPES else parent.scope,
        )


def _parse_attribute_hints(attributes: str) -> tuple[set[str], bool]:
    """Return the keywords in an element's class, id, role and itemprop, and whether the element is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    words = {
        word.lower()
        for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", _QUALIFIER.sub("", names))
    }
    style = values.get("style", "").replace(" ", "").lower()
    is_hidden = "display:none" in style or "visibility:hidden" in style
    return words, is_hidden or "hidden" in values or values.get("aria-hidden") == "true"
