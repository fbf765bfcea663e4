"""Parse a web page into a flat list of text blocks and compute shallow features for classifying them.

The features follow Kohlschütter, Fankhauser and Nejdl, "Boilerplate detection using shallow text features" (2010).
"""

import html
import re
import sys
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate

FEATURES = (
    *("words", "link_density"),
    *("words_before", "link_density_before"),
    *("words_after", "link_density_after"),
    *(
        "heading",
        "is_paragraph",
        "after_title",
        "beside_title",
        "in_article",
        "furniture",
    ),
)

# Ternary feature values. _UNKNOWN means the page lacks the element that the feature refers to.
_NO, _UNKNOWN, _YES = range(3)

# HTML tags grouped by their role in a page.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "iframe",
    "noscript",
    "noframes",
)
_NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())
_HEADING_RANKS = {f"h{level}": 7 - level for level in range(1, 7)}
# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs byline comment comments complementary "
    "consent contentinfo cookie cookies footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sidebar signup social sponsor sponsored subscribe "
    "widget".split()
)
# Position and container words, ignored when matching so that "top-ad-box" matches but "social-history" does not.
_LAYOUT_KEYWORDS = frozenset(
    "area bar block body bottom box btn button buttons col container content form global inner item items left links "
    "list main page panel post posts primary reader right secondary section site slot text top unit user wrap "
    "wrapper".split()
)
_ADVERT_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)

_MARKUP_RE = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <[!?][^>]*+>?
    | <(?P<closes>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_RES = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Decimal character references with eight or more significant digits are always out of range, so truncating is safe.
_LONG_CHARREF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class _Region:
    """An element marked as boilerplate. The marking is ignored if it wraps the article, as a page-wide form does."""

    parent: "_Region | None"
    words: int = 0
    has_title: bool = False
    has_main: bool = False


@dataclass(slots=True)
class _Element:
    """A non-inline element spanning the blocks from ``first_block`` (inclusive) to ``end_block`` (exclusive)."""

    tag: str
    parent: "_Element | None" = None
    first_block: int = 0
    end_block: int = sys.maxsize
    is_hidden: bool = False
    in_article: bool = False
    region: _Region | None = None


@dataclass(slots=True)
class _Block:
    text: str
    words: int
    link_density: float
    element: _Element


def _unescape_html(text: str) -> str:
    return html.unescape(_LONG_CHARREF_RE.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(source)
    }


def _is_invisible(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _INVISIBLE_STYLE_RE.search(attributes.get("style", ""))
    )


def _matches_keywords(attributes: dict[str, str], keywords: frozenset[str]) -> bool:
    """Return whether any class, id or role contains one of ``keywords`` and no other words except layout words."""
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    word_sets = (
        {word.lower() for word in _NAME_WORD_RE.findall(name)} - _LAYOUT_KEYWORDS
        for name in names
    )
    return any(words and words <= keywords for words in word_sets)


class _BlockParser:
    """Splits a page into text blocks at non-inline tags. Unclosed and unmatched tags are tolerated."""

    def __init__(self, source: str):
        self.blocks: list[_Block] = []
        self.regions: list[_Region] = []
        self._open = [_Element("")]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._in_link, self._linked_words = False, 0
        # Stack holding the tag of the enclosing hidden inline element, plus one entry per nested open tag of that name.
        self._muted_by: list[str] = []
        self._muted_depth = 0
        pos = 0
        while markup := _MARKUP_RE.search(source, pos):
            self._text(source[pos : markup.start()])
            pos = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["closes"]:
                self._end(tag)
            elif tag in _RAW_TEXT_END_RES and not markup["attributes"].endswith("/"):
                pos = _RAW_TEXT_END_RES[tag].search(source, pos).end()
            elif tag:
                self._start(tag, markup["attributes"])
        self._text(source[pos:])
        self._end_block()

    def _text(self, source: str) -> None:
        if source and not self._open[-1].is_hidden and not self._muted_by:
            self._pieces.append(_unescape_html(source))
            if self._in_link:
                self._linked_words += len(self._pieces[-1].split())

    def _end_block(self) -> None:
        if self._pieces and (words := "".join(self._pieces).split()):
            element = self._open[-1]
            self.blocks.append(
                _Block(
                    " ".join(words),
                    len(words),
                    min(self._linked_words / len(words), 1),
                    element,
                )
            )
            if element.region:
                element.region.words += len(words)
        self._pieces, self._linked_words = [], 0

    def _start_inline(self, tag: str, source: str) -> None:
        attributes = (
            _parse_attributes(source)
            if source and not source.endswith(('"/', "'/", " /"))
            else {}
        )
        if tag == "a":
            self._in_link = "href" in attributes
        if self._muted_by:
            self._muted_by += [tag] * (tag == self._muted_by[0])
        elif attributes and (
            _is_invisible(attributes) or _matches_keywords(attributes, _ADVERT_KEYWORDS)
        ):
            self._muted_by, self._muted_depth = [tag], len(self._open)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _INLINE_TAGS:
            self._start_inline(tag, attributes)
        elif tag == "br":
            self._text(" ")
        elif tag == "hr":
            self._end_block()
        elif tag not in _VOID_TAGS:
            self._end_block()
            if (
                self._open[-1].tag == "p"
                or self._open[-1].tag == tag in _IMPLICITLY_CLOSED_TAGS
            ):
                self._end(self._open[-1].tag)
            if not attributes.endswith("/"):
                self._open.append(self._child(tag, attributes))
                self._open_tags[tag] += 1

    def _child(self, tag: str, source: str) -> _Element:
        parent = self._open[-1]
        attributes = (
            _parse_attributes(source) if source and tag not in ("html", "body") else {}
        )
        is_main = tag == "main" or attributes.get("role") == "main"
        element = _Element(tag, parent, len(self.blocks), region=parent.region)
        element.is_hidden = (
            parent.is_hidden
            or tag in _NON_PROSE_TAGS
            or bool(attributes)
            and _is_invisible(attributes)
        )
        element.in_article = parent.in_article or is_main or tag == "article"
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or attributes
            and _matches_keywords(attributes, _BOILERPLATE_KEYWORDS)
        )
        is_article_header = parent.in_article and (
            tag == "header" or "header" in attributes.get("class", "")
        )
        if is_boilerplate and not is_main and not is_article_header:
            element.region = _Region(parent.region)
            self.regions.append(element.region)
        if element.region:
            element.region.has_main |= is_main
            element.region.has_title |= tag == "h1"
        return element

    def _end(self, tag: str) -> None:
        if self._muted_by[-1:] == [tag]:
            self._muted_by.pop()
        if tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            self._end_block()
            self._in_link, closed_tag = False, None
            while closed_tag != tag:
                self._open[-1].end_block = len(self.blocks)
                closed_tag = self._open.pop().tag
                self._open_tags[closed_tag] -= 1
            if len(self._open) < self._muted_depth:
                self._muted_by = []

    def furniture(self) -> list[bool]:
        """Return whether each block is marked up as boilerplate, such as a menu, advert or comment."""
        for region in reversed(self.regions):
            if region.parent:
                region.parent.words += region.words
                region.parent.has_main |= region.has_main
                region.parent.has_title |= region.has_title
        page_words = sum(block.words for block in self.blocks)

        def wraps_article(region: _Region) -> bool:
            return region.has_main or region.has_title and 2 * region.words > page_words

        return [
            bool(block.element.region) and not wraps_article(block.element.region)
            for block in self.blocks
        ]


def _in_article_flags(blocks: list[_Block], boilerplate_flags: list[bool]) -> list[int]:
    """Return whether each block is inside an article element.

    Article elements containing neither the title nor most of the words are treated as teasers, giving ``_UNKNOWN``.
    """
    content_blocks = [
        block
        for block, is_boilerplate in zip(blocks, boilerplate_flags)
        if not is_boilerplate
    ]
    article_blocks = [block for block in content_blocks if block.element.in_article]
    has_most_words = 2 * sum(block.words for block in article_blocks) > sum(
        block.words for block in content_blocks
    )
    if has_most_words or any(block.element.tag == "h1" for block in article_blocks):
        return [_YES if block.element.in_article else _NO for block in blocks]
    return [_UNKNOWN] * len(blocks)


def _title_features(
    blocks: list[_Block], boilerplate_flags: list[bool]
) -> list[tuple[int, int]]:
    """Return whether each block is at or after the page title, and whether it is inside the title's container.

    The container is the article element around the title or, failing that, the smallest ancestor that contains most of
    the non-boilerplate text after the title.
    """
    title_index = next(
        (
            i
            for i, block in enumerate(blocks)
            if block.element.tag == "h1" and not boilerplate_flags[i]
        ),
        None,
    )
    if title_index is None:
        return [(_UNKNOWN, _UNKNOWN)] * len(blocks)
    container = blocks[title_index].element
    cumulative_words = list(
        accumulate(
            block.words * (i > title_index and not boilerplate_flags[i])
            for i, block in enumerate(blocks)
        )
    )
    midpoint = bisect_right(cumulative_words, cumulative_words[-1] / 2)
    while container.parent and (
        container.parent.in_article
        or not container.in_article
        and container.end_block <= midpoint
    ):
        container = container.parent
    inside_flag = (
        _YES
        if container.first_block > 0 or container.end_block < len(blocks)
        else _UNKNOWN
    )
    container_range = range(container.first_block, container.end_block)
    return [
        (
            _YES if i >= title_index else _NO,
            inside_flag if i in container_range else _NO,
        )
        for i in range(len(blocks))
    ]


def extract_text_blocks(source: str) -> tuple[list[str], list[tuple[float, ...]]]:
    """Return a page's visible text blocks, with entities decoded and whitespace collapsed, and their ``FEATURES``."""
    parser = _BlockParser(source)
    blocks = parser.blocks
    boilerplate_flags = parser.furniture()
    text_stats = [
        (0, 0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0),
    ]
    tag_features = (
        (_HEADING_RANKS.get(block.element.tag, 0), block.element.tag == "p")
        for block in blocks
    )
    markup_features = zip(
        _in_article_flags(blocks, boilerplate_flags), boilerplate_flags
    )
    feature_groups = zip(
        text_stats[1:],
        text_stats,
        text_stats[2:],
        tag_features,
        _title_features(blocks, boilerplate_flags),
        markup_features,
    )
    return [block.text for block in blocks], [
        sum(features, ()) for features in feature_groups
    ]
