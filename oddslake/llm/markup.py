"""Split HTML into lines of text at block elements and line breaks, and classify the lines using their markup.

The parser accepts any input and runs in linear time. Unclosed elements end when their parent does.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import accumulate
from typing import NamedTuple

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_TOKEN_RE = re.compile(
    rf"<(?P<code>script|style|textarea)(?=[\s/>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</(?P=code)\s*>|\Z)"
    r"|<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"
    rf"|<(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?"
    r"|(?P<text>.[^<]*+)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Truncates numeric character references: eight digits is already out of range, and int() rejects thousands of digits.
_LONG_CHAR_REF_RE = re.compile(r"(?<=&#)0*([0-9]{1,8})[0-9]*")

# HTML tags by category: void, inline, prose, hidden and boilerplate.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym audio b bdi bdo big button canvas cite code data del dfn em font i iframe img input ins kbd label "
    "mark math nobr noscript object picture q rp rt ruby s samp select small source span strike strong sub sup svg "
    "template time tt u var video wbr".split()
)
_PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 header li ol p pre section table tbody td tfoot "
    "th thead tr ul".split()
)
_HIDDEN_END_TAG_RE = re.compile(
    "(?i)</(audio|button|canvas|datalist|iframe|noscript|object|select|svg|template|title|video)"
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}, "body": {"title", "head"}}

# Keywords in an element's class, id or role that mark it as boilerplate or as main content.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus foot footer gdpr header masthead menu menubar "
    "modal nav navbar navigation newsletter notice pagination popup promo recommended related replies reply search "
    "share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
_MAIN_CONTENT_KEYWORDS = _ARTICLE_KEYWORDS | {"content", "main"}
# Modifier classes such as has-sidebar and tag-social describe the page rather than the element itself.
_MODIFIER_CLASS_RE = re.compile(
    r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*"
)


class Line(NamedTuple):
    """The text of one block.

    `is_prose` flags the prose of a marked-up article. `bond` is the number of ancestors shared with the previous line.
    """

    text: str
    is_prose: bool
    bond: int


@dataclass(slots=True)
class _Element:
    """An HTML element spanning the blocks in [`first`, `end`). Elements styled alike have the same `style` hash."""

    tag: str
    first: int = 0
    end: int = 0
    style: int = 0
    is_article: bool = False
    is_furniture: bool = False
    is_closed: bool = False
    in_article: bool = False
    in_link: bool = False
    is_unseen: bool = False


class _Block(NamedTuple):
    text: str
    own_chars: int
    style: int
    bond: int


class _Page:
    """A parsed page, with its text `blocks` in document order and its non-empty block-level `elements`."""

    def __init__(self, html: str) -> None:
        self.blocks: list[_Block] = []
        self.elements: list[_Element] = []
        self._open = [_Element("")]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._own_chars = self._bond = 0
        # An unclosed embedded object or form control must not hide the rest of the page.
        last_end_tag_pos = {
            match[1].lower(): match.start()
            for match in _HIDDEN_END_TAG_RE.finditer(html)
        }
        for token in _TOKEN_RE.finditer(html):
            text, closing_slash, tag, attributes = token.group(
                "text", "closes", "tag", "attributes"
            )
            if text:
                self._add(text)
            elif closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(
                    tag.lower(),
                    attributes,
                    last_end_tag_pos.get(tag.lower(), 0) > token.start(),
                )
        self._break()
        while len(self._open) > 1:
            self._pop()

    def _add(self, text: str) -> None:
        if not self._open[-1].is_unseen:
            self._pieces.append(
                unescape(_LONG_CHAR_REF_RE.sub(r"\1", text) if "&#" in text else text)
            )
            self._own_chars += (
                0
                if self._open[-1].in_link
                else len(self._pieces[-1].strip(" \t\r\n\xa0|/>»·•,-"))
            )

    def _break(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                _Block(text, self._own_chars, self._open[-1].style, self._bond)
            )
            self._bond = len(self._open)
        self._pieces, self._own_chars = [], 0

    def _start(self, tag: str, attributes: str, is_hidden_tag: bool) -> None:
        if tag not in _INLINE_TAGS and (
            tag == "body" or self._open[-1].tag == "p" or not self._open[-1].is_unseen
        ):
            self._break()
            if tag != "br":
                self._end("p")
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(self._open[-1].tag)
        if (
            tag not in _VOID_TAGS
            and not attributes.endswith(("'/", '"/', " /"))
            and attributes != "/"
        ):
            self._open.append(
                _build_element(
                    tag, attributes, self._open[-1], len(self.blocks), is_hidden_tag
                )
            )
            self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and not self._open[-1].is_unseen:
            self._break()
        if self._open_tags[tag]:
            while self._open[-1].tag != tag:
                self._pop()
            self._pop().is_closed = True

    def _pop(self) -> _Element:
        element = self._open[-1]
        if element.tag not in _INLINE_TAGS and not element.is_unseen:
            self._break()
            element.end = len(self.blocks)
            if element.first < element.end:
                self.elements.append(element)
        self._open_tags[self._open.pop().tag] -= 1
        self._bond = min(self._bond, len(self._open))
        return element


def _build_element(
    tag: str, attributes: str, parent: _Element, first_block: int, is_hidden_tag: bool
) -> _Element:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(attributes)
    }
    keywords = set()
    if attrs and tag not in ("html", "body"):
        # Ignore a heading's id, which only repeats its text.
        keyword_attrs = (
            ("class", "role", "itemprop")
            if re.fullmatch("h[1-6]", tag)
            else ("class", "role", "itemprop", "id")
        )
        attr_text = " ".join(attrs.get(name, "") for name in keyword_attrs)
        keywords = set(
            re.findall(
                "[a-z]+",
                _MODIFIER_CLASS_RE.sub(
                    "", re.sub("(?<=[a-z])(?=[A-Z])", "-", attr_text).lower()
                ),
            )
        )
    # A header inside an article contains the headline, so it is not boilerplate.
    in_article = (
        parent.in_article
        or tag in ("article", "main")
        or bool(keywords & _ARTICLE_KEYWORDS)
    )
    boilerplate_markers = (
        keywords & _BOILERPLATE_KEYWORDS | {tag} & _BOILERPLATE_TAGS
    ) - ({"header"} if in_article else set())
    is_article = tag in ("article", "main") or (
        tag in ("div", "section", "td") and bool(keywords & _MAIN_CONTENT_KEYWORDS)
    )
    has_hidden_attr = "hidden" in attrs or "display:none" in attrs.get(
        "style", ""
    ).replace(" ", "")
    inherits_style = tag in _INLINE_TAGS or (
        tag in _PROSE_TAGS and "class" not in attrs
    )
    return _Element(
        tag,
        first_block,
        style=(
            parent.style
            if inherits_style
            else hash((parent.style, tag, attrs.get("class")))
        ),
        is_article=is_article and not boilerplate_markers,
        is_furniture=bool(boilerplate_markers),
        in_article=in_article,
        in_link=parent.in_link or (tag == "a" and "href" in attrs),
        is_unseen=is_hidden_tag
        or parent.is_unseen
        or (has_hidden_attr and tag not in ("html", "body")),
    )


def extract_lines(html: str, use_markup: bool = True) -> list[Line]:
    """Extract a page's visible lines, decoding character references and collapsing whitespace.

    With `use_markup`, drop lines that the markup identifies as boilerplate: those in menus, adverts, comments and
    similar elements, those outside a marked-up article, and link-dense lines that are not article prose.
    """
    page = _Page(html)
    if not use_markup:
        return [Line(block.text, False, 0) for block in page.blocks]
    content_mask = _non_boilerplate_mask(page)
    headlines = [
        element.first
        for element in page.elements
        if element.tag == "h1" and content_mask[element.first]
    ]
    prose_indices: set[int] = set()
    if article := _find_article_element(page, content_mask, headlines):
        article_indices = [
            index for index in range(article.first, article.end) if content_mask[index]
        ]
        chars_by_style: Counter[int] = Counter()
        for index in article_indices:
            chars_by_style[page.blocks[index].style] += page.blocks[index].own_chars
        body_styles = article.style, max(chars_by_style, key=chars_by_style.__getitem__)
        article_headlines = set(headlines).intersection(article_indices)
        prose_indices = article_headlines | {
            index
            for index in article_indices
            if page.blocks[index].style in body_styles
        }
        preceding_headline = (
            []
            if article_headlines
            else [index for index in headlines if index < article.first][-1:]
        )
        selected_indices = {*preceding_headline, *article_indices}
        content_mask = [index in selected_indices for index in range(len(content_mask))]
    lines, shared_depth = [], 0
    for index, block in enumerate(page.blocks):
        shared_depth = min(shared_depth, block.bond)
        if index in prose_indices or (
            content_mask[index] and 5 * block.own_chars > len(block.text)
        ):
            lines.append(Line(block.text, index in prose_indices, shared_depth))
            shared_depth = len(html)
    return lines


def _non_boilerplate_mask(page: _Page) -> list[bool]:
    """Return a mask that is true for blocks outside all boilerplate elements, such as menus and footers.

    A boilerplate element that covers most of the page is ignored if it is unclosed or contains the headline, because
    it then wraps the article, as a page-wide form does.
    """
    cumulative_chars = [0, *accumulate(block.own_chars for block in page.blocks)]
    landmarks = [element.first for element in page.elements if element.tag == "h1"]
    landmarks = _prefix_counts(
        landmarks or [element.first for element in page.elements if element.is_article],
        page,
    )
    depth_deltas = [0] * len(cumulative_chars)
    for element in page.elements:
        if element.is_furniture:
            start, end = element.first, element.end
            contains_landmark = landmarks[end] > landmarks[start]
            is_large = (
                2 * (cumulative_chars[end] - cumulative_chars[start])
                > cumulative_chars[-1]
                and end - start > 1
            )
            if not (is_large and (contains_landmark or not element.is_closed)):
                depth_deltas[start] += 1
                depth_deltas[end] -= 1
    return [depth == 0 for depth in accumulate(depth_deltas[:-1])]


def _find_article_element(
    page: _Page, content_mask: list[bool], headlines: list[int]
) -> _Element | None:
    """Return the element marked up as the main content, or None if no candidate qualifies.

    Prefer the largest `article` with a headline or most of the text, then the innermost other candidate with both,
    then the largest candidate with more than a third of the text.
    """
    cumulative_chars = [
        0,
        *accumulate(
            block.own_chars * keep for block, keep in zip(page.blocks, content_mask)
        ),
    ]
    cumulative_headlines = _prefix_counts(headlines, page)

    def text_fraction(element: _Element) -> float:
        return (cumulative_chars[element.end] - cumulative_chars[element.first]) / max(
            cumulative_chars[-1], 1
        )

    def has_headline(element: _Element) -> bool:
        return cumulative_headlines[element.end] > cumulative_headlines[element.first]

    candidates = sorted(
        (element for element in page.elements if element.is_article),
        key=text_fraction,
        reverse=True,
    )
    ranked = (
        *(
            element
            for element in candidates
            if element.tag == "article"
            and (has_headline(element) or text_fraction(element) > 1 / 2)
        ),
        *(
            element
            for element in reversed(candidates)
            if has_headline(element) and text_fraction(element) > 1 / 2
        ),
        *(element for element in candidates if text_fraction(element) > 1 / 3),
    )
    return ranked[0] if ranked else None


def _prefix_counts(block_indices: list[int], page: _Page) -> list[int]:
    """Return the number of `block_indices` before each block, followed by the total for the page."""
    counts = Counter(block_indices)
    return [0, *accumulate(counts[index] for index in range(len(page.blocks)))]
