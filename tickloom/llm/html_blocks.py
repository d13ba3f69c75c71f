"""Parse HTML, including malformed markup, into text blocks and their tag paths."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags grouped by their HTML semantics.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark math "
    "nobr picture q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
# Maps a start tag to the open elements that it implicitly closes when they are innermost.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}

# Keywords in classes, ids and ARIA roles that indicate boilerplate.
_AD_KEYWORDS = frozenset("ad ads advert advertisement promo sponsor sponsored".split())
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | frozenset(
    "alert alertdialog aside banner complementary consent contentinfo copyright dialog disclaimer "
    "discussion disqus foot gdpr masthead menu modal nav navbar navigation notice pager pagination "
    "popup rail recommended related replies reply responses search share sharebar sharing side "
    "signup social subscribe toolbar widget".split()
)
# These indicate boilerplate even as substrings of a longer word, as in "commentlist".
_BOILERPLATE_PATTERN = re.compile(
    "adsby|advert|breadcrumb|comment(?!ary)|cookie|footer|newsletter|sidebar"
)
# Class names for inline screen-reader-only text and inline notices.
_HIDDEN_CLASS_KEYWORDS = [
    frozenset(name.split("-"))
    for name in ("cookie-notice", "screen-reader", "sr-only", "visually-hidden")
]
_ARTICLE_KEYWORDS = frozenset("article entry main post story".split())
# Class names with these prefixes describe a layout or a topic, as in "has-sidebar".
_QUALIFIERS = frozenset("category has no tag with without".split())
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Auto-generated ids such as "ad3f", and auto-generated name suffixes, as in "css-1ad3x".
_GENERATED_ID_PATTERN = re.compile("[0-9a-f-]{4,}")
_GENERATED_SUFFIX_PATTERN = re.compile("[0-9][0-9A-Za-z]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class TagPath:
    """A path of block elements from the root, shared by elements with the same tags and classes.

    `is_chrome` (boilerplate) and `is_header` come from the last element's own markup; `inherit`
    combines them with the ancestors' flags to set `in_chrome` and `in_header`.
    """

    parent: TagPath | None = None
    tag: str = ""
    is_chrome: bool = False
    is_header: bool = False
    in_article: bool = False
    in_chrome: bool = False
    in_header: bool = False
    elements: int = 0
    children: dict[tuple, TagPath] = field(default_factory=dict, repr=False)

    def inherit(self) -> None:
        if self.parent:
            self.in_chrome = self.is_chrome or self.parent.in_chrome
            self.in_header = self.is_header or self.parent.in_header

    def lineage(self) -> list[TagPath]:
        """Return this path and its ancestors, innermost first."""
        paths = [self]
        while paths[-1].parent:
            paths.append(paths[-1].parent)
        return paths


class Block(NamedTuple):
    """Text between two block boundaries. `container` identifies its element's parent block."""

    path: TagPath
    container: int
    text: str
    link_chars: int


class _Element(NamedTuple):
    tag: str
    path: TagPath
    number: int = 0
    container: int = 0
    is_hidden: bool = False
    is_link: bool = False


def parse_blocks(html: str) -> tuple[list[TagPath], list[Block]]:
    """Return all tag paths, parents before children, and the visible blocks in document order."""
    parser = _BlockParser()
    # Browsers treat marked sections as comments; Python's parser raises on unknown ones.
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser.paths, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.paths, self.blocks = [TagPath()], []
        self._open = [_Element("", self.paths[0])]
        self._open_tags = Counter()
        self._texts = []
        self._link_chars = 0
        self._elements = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.end_block()
            return
        attributes = {name: value or "" for name, value in attrs}
        is_block = _is_block(tag)
        if is_block:
            self._close_implied(tag)
        parent = self._open[-1]
        is_hidden = (
            parent.is_hidden
            or tag in _NON_CONTENT_TAGS
            or bool(attrs)
            and _should_skip_element(tag, attributes)
        )
        is_link = (
            parent.is_link
            or tag == "a"
            and _is_navigation_link(attributes.get("href"), parent.path)
        )
        location = parent.path, parent.number, parent.container
        if is_block and not parent.is_hidden:
            self.end_block()
            self._elements += 1
            location = (
                self._step(parent.path, tag, attributes),
                self._elements,
                parent.number,
            )
        self._open.append(_Element(tag, *location, is_hidden, is_link))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        # Browsers insert an implied start tag for an unmatched </br> or </p>.
        if (
            tag in ("br", "p")
            and not self._open_tags[tag]
            and not self._open[-1].is_hidden
        ):
            self.end_block()
        while self._open_tags[tag]:
            if self._open[-1].number != self._open[-2].number:
                if tag in _INLINE_TAGS and tag not in ("a", "button"):
                    return
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not (element := self._open[-1]).is_hidden:
            self._texts.append(data)
            self._link_chars += len(" ".join(data.split())) if element.is_link else 0

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                element = self._open[-1]
                self.blocks.append(
                    Block(element.path, element.container, text, self._link_chars)
                )
            self._texts, self._link_chars = [], 0

    def _close_implied(self, tag: str) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while self._open[-1].tag not in _NON_CONTENT_TAGS:
            innermost_tag = self._open[-1].path.tag
            if (
                innermost_tag not in ("p", "head")
                and innermost_tag not in tags_to_close
            ):
                return
            self.handle_endtag(innermost_tag)

    def _step(self, parent: TagPath, tag: str, attributes: dict[str, str]) -> TagPath:
        words = (
            frozenset()
            if tag in ("html", "body")
            else _extract_label_words(tag, attributes)
        )
        if (tag, words) not in parent.children:
            has_boilerplate_label = bool(
                words & _BOILERPLATE_KEYWORDS
                or _BOILERPLATE_PATTERN.search(" ".join(words))
            )
            parent.children[tag, words] = TagPath(
                parent,
                tag,
                is_chrome=tag in _BOILERPLATE_TAGS or has_boilerplate_label,
                is_header=tag == "header" or "header" in words,
                in_article=parent.in_article
                or not _ARTICLE_KEYWORDS.isdisjoint({tag, *words}),
            )
            self.paths.append(parent.children[tag, words])
        parent.children[tag, words].elements += 1
        return parent.children[tag, words]


def _is_block(tag: str) -> bool:
    return tag not in _INLINE_TAGS and tag not in _NON_CONTENT_TAGS


def _is_navigation_link(href: str | None, path: TagPath) -> bool:
    """Return whether `href` is a navigation link. Fragments in headings count as self-links."""
    return href is not None and not (path.tag in HEADINGS and href.startswith("#"))


def _extract_label_words(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Extract the author-written words from an element's class, id and role.

    Heading ids are ignored because they only repeat the heading text.
    """
    if not attributes:
        return frozenset()
    has_generated_id = tag != "div" and _GENERATED_ID_PATTERN.fullmatch(
        attributes.get("id", "")
    )
    attribute_names = (
        ("class", "role")
        if tag in HEADINGS or has_generated_id
        else ("class", "id", "role")
    )
    labels = _GENERATED_SUFFIX_PATTERN.sub(
        "", " ".join(attributes.get(name, "") for name in attribute_names)
    )
    tokenized_labels = [
        [word.lower() for word in _WORD_PATTERN.findall(label)]
        for label in labels.split()
    ]
    return frozenset(
        word
        for words in tokenized_labels
        for word in words
        if words[0] not in _QUALIFIERS
    )


def _should_skip_element(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether an element is hidden or is inline boilerplate.

    Inline elements are filtered here because they have no tag path of their own to classify.
    """
    if tag in _INLINE_TAGS and (words := _extract_label_words(tag, attributes)):
        if words & _AD_KEYWORDS or any(
            keywords <= words for keywords in _HIDDEN_CLASS_KEYWORDS
        ):
            return True
    has_hidden_attribute = (
        "hidden" in attributes or attributes.get("aria-hidden") == "true"
    )
    return (
        has_hidden_attribute
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )
