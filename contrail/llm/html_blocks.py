"""Flat text blocks of HTML pages."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.DOTALL)
_NAMES = re.compile(r"(?:\b(?:class|id|role))\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)

#: Elements that don't end the block of text around them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
#: Elements whose content isn't text of the page.
HIDDEN = frozenset("script style noscript template svg math iframe object canvas audio video title head select textarea button".split())
RAW = frozenset("script style title textarea iframe noscript template svg".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that hold one block and end with it.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6".split())

#: Elements and words in class, id or role names that mark the surroundings of an article.
SURROUNDINGS = frozenset("nav footer aside form header menu dialog".split())
SURROUNDING_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus footer "
    "form header masthead menu modal nav navbar navigation newsletter notice notices popup promo promotion related reply replies respond "
    "search share sharing sidebar signup social sponsor sponsored sponsors subscribe toolbar widget contentinfo complementary".split()
)


class Block(NamedTuple):
    text: str
    words: int
    linked: int  # words inside links
    article: bool  # inside an article or main element
    surrounding: bool  # inside an element that marks an article's surroundings
    heading: bool


def _surrounds(name: str, attributes: str, article: bool) -> bool:
    """Whether an element marks an article's surroundings; a header inside an article is the article's own."""
    own = {"header"} if article else set()
    if name in SURROUNDINGS - own:
        return True
    if name in ("body", "html", "main") or "=" not in attributes:
        return False
    return any(part in SURROUNDING_NAMES - own for value in _NAMES.findall(attributes) for part in re.split(r"[^a-z]+", value.lower()))


def text_blocks(html: str) -> list[Block]:
    """The runs of text between block elements, in page order, with white space reduced to single spaces.

    Scripts, styles and other hidden elements are left out; unclosed elements end with the
    element around them.
    """
    blocks: list[Block] = []
    open_: list[tuple[str, bool, bool]] = []  # name, in an article, in surroundings
    parts: list[str] = []
    links: list[str] = []
    link = heading = False
    at = 0

    def end() -> None:
        if parts:
            words = "".join(parts).split()
            if words:
                article, surrounding = open_[-1][1:] if open_ else (False, False)
                blocks.append(Block(" ".join(words), len(words), min(len(words), len("".join(links).split())), article, surrounding, heading))
            parts.clear()
            links.clear()

    def add(text: str) -> None:
        if text:
            text = unescape(text) if "&" in text else text
            parts.append(text)
            if link:
                links.append(text + " ")

    while tag := _TAG.search(html, at):
        add(html[at : tag.start()])
        at = tag.end()
        if tag[2] is None:
            continue
        closing, name = tag[1], tag[2].lower()
        if name in HIDDEN and not closing and not tag[3].endswith("/"):
            if name in RAW or name not in ("head",):
                close = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(html, at)
                at = close.end() if close else len(html) if name in RAW else at
            continue
        if name == "br":
            parts.append(" ")
            continue
        if name == "a":
            link = not closing
        if name not in INLINE:
            end()
            link = link and name == "a"
            heading = not closing and len(name) == 2 and name[0] == "h" and name[1].isdigit()
        if name in INLINE or name == "hr" or name in VOID:
            continue
        if open_ and open_[-1][0] in PARAGRAPHS and (not closing or name == open_[-1][0]):
            open_.pop()  # the next block ends a paragraph or heading, closed or not
            if closing:
                continue
        article, surrounding = open_[-1][1:] if open_ else (False, False)
        if name in PARAGRAPHS:
            if not closing and _surrounds(name, tag[3], article):
                open_.append((name, article, True))
        elif closing:
            for k in range(len(open_) - 1, -1, -1):
                if open_[k][0] == name:
                    del open_[k:]
                    break
        else:
            open_.append((name, article or name in ("article", "main"), surrounding or _surrounds(name, tag[3], article)))
    add(html[at:])
    end()
    return blocks
