"""Split a page into text blocks: the runs of visible text between block-level tags."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from tillwatch.llm.pages.markup import tokenize_html

# Void elements (no end tag), inline elements, and elements whose text is never page content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q
    rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
NON_CONTENT_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
# Structural tags. Semantic tags, which indicate purpose, are mapped to roles instead.
PATH_TAGS = (
    "h1 h2 h3 h4 p li ul ol dl table td blockquote pre figure section div".split()
)

# Semantic role of a page section -> (tags, keywords in class, id and role attributes).
ROLES = {
    "main": ("main", "main content"),
    "article": ("article", "article articlebody post entry story"),
    "menu": (
        "nav menu",
        "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination",
    ),
    "header": ("header", "header masthead topbar"),
    "footer": ("footer", "footer contentinfo copyright colophon"),
    "sidebar": (
        "aside",
        "sidebar aside complementary widget related recommended share social",
    ),
    "notice": (
        "dialog",
        "notice cookie cookies consent gdpr alert dialog modal popup banner",
    ),
    "advert": (
        "",
        "ad ads adsbygoogle advert advertisement advertising sponsor sponsored promo",
    ),
    "form": ("form fieldset label", "form search newsletter subscribe signup login"),
    "comments": (
        "",
        "comment comments commentlist reply replies respond responses discussion",
    ),
}
CONTENT_ROLES = frozenset({"main", "article"})

_TAG_TO_ROLE = {tag: role for role, (tags, _) in ROLES.items() for tag in tags.split()}
_WORD_TO_ROLE = {
    word: role for role, (_, words) in ROLES.items() for word in words.split()
}
# Each start tag implicitly closes the listed elements when they are the innermost open block.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dd", "dt"),
    "dd": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DESCRIPTIVE_CLASS = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class Element:
    """A block-level element. `tags` and `roles` accumulate along its path from the root."""

    tag: str
    parent: Element | None
    depth: int
    tags: frozenset[str]
    roles: frozenset[str]
    characters: int = 0
    has_headline: bool = False


class Block(NamedTuple):
    """A text block. `fork` is the depth of its lowest common ancestor with the previous block."""

    text: str
    element: Element
    fork: int
    link_share: float


class _OpenElement(NamedTuple):
    tag: str
    block: Element
    is_hidden: bool
    is_link: bool


def extract_blocks(html: str) -> list[Block]:
    """Return a full page's text blocks in order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    for token in tokenize_html(html):
        if isinstance(token, str):
            parser.add_text(token)
        elif token.attributes is None:
            parser.end(token.name)
        else:
            parser.start(*token)
    parser.end_leaf()
    return parser.blocks


class _BlockParser:
    """Tracks the stack of open elements and collects a page's text blocks."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [
            _OpenElement(
                "", Element("", None, 0, frozenset(), frozenset()), False, False
            )
        ]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_characters = self._fork = 0

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        is_block = tag not in INLINE_TAGS and tag not in NON_CONTENT_TAGS
        if is_block:
            for implied_tag in (
                () if tag in VOID_TAGS else ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            ):
                self._end_if_innermost(implied_tag)
            if not self._open[-1].is_hidden:
                self.end_leaf()
        elif tag == "a":
            self.end(tag)
        if tag in VOID_TAGS:
            return
        parent = self._open[-1]
        block = _child(parent.block, tag, attributes) if is_block else parent.block
        is_hidden = (
            parent.is_hidden or tag in NON_CONTENT_TAGS or _is_hidden(attributes)
        )
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        self._places[tag].append(len(self._open))
        self._open.append(_OpenElement(tag, block, is_hidden, is_link))

    def end(self, tag: str) -> None:
        if not self._places.get(tag):
            return
        stack_index = self._places[tag][-1]
        closing = self._open[stack_index]
        current = self._open[-1].block
        if tag in INLINE_TAGS and closing.block is not current:
            return
        if self._open[stack_index - 1].block is not current and not closing.is_hidden:
            self.end_leaf()
        while len(self._open) > stack_index:
            self._places[self._open.pop().tag].pop()
        self._fork = min(self._fork, self._open[-1].block.depth)

    def add_text(self, data: str) -> None:
        if not self._open[-1].is_hidden:
            self._pieces.append(data)
            self._link_characters += len(data.strip()) * self._open[-1].is_link

    def _end_if_innermost(self, tag: str) -> None:
        """Close the innermost block if it matches `tag`, unless in a hidden child such as `svg`."""
        current = self._open[-1]
        if current.block.tag == tag:
            if self._open[self._places[tag][-1]].is_hidden == current.is_hidden:
                self.end(tag)

    def end_leaf(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1].block
            link_density = min(self._link_characters / len(text), 1.0)
            self.blocks.append(Block(text, element, self._fork, link_density))
            self._fork = element.depth
            for container in filter(None, (element, element.parent)):
                container.characters += len(text) - self._link_characters
                container.has_headline |= element.tag == "h1"
        self._pieces, self._link_characters = [], 0


def _child(parent: Element, tag: str, attributes: dict[str, str]) -> Element:
    roles = {_TAG_TO_ROLE.get(tag)}
    if attributes and tag not in ("html", "body"):
        names = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        words = _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", names))
        roles.update(_WORD_TO_ROLE.get(word.lower()) for word in words)
    roles.discard(None)
    # Entire pages are often wrapped in a form, or in a container named after its sidebar.
    inherited_roles = frozenset() if tag == "main" else parent.roles
    if roles & CONTENT_ROLES:
        inherited_roles -= {"form"}
    tags = parent.tags | {tag} if tag in PATH_TAGS else parent.tags
    # Boilerplate roles take precedence: "post-comments" indicates comments, not a post.
    own_roles = roles - CONTENT_ROLES or roles
    return Element(tag, parent, parent.depth + 1, tags, inherited_roles | own_roles)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDING_STYLE.search(attributes.get("style", ""))
    )
