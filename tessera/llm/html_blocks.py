"""Split HTML into its leaf blocks: runs of text between block-level tags."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

# Elements that do not end a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr img br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Opening one of these ends an open element of its group, unless a listed container stands between.
CLOSES = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",)}
SCOPE = frozenset("ul ol dl table article section div body aside nav main header footer form select blockquote figure".split())
CLOSES_P = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav "
                     "ol p pre section table ul".split())
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg)\b.*?(?:</\1\s*+>|\Z)|<[!?][^>]*+>
    |<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-z][^\s/>]*+)([^>]*+)>""", re.S | re.I | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Block(NamedTuple):
    path: tuple[tuple[str, str], ...]   # (tag, class, id and role) of each open element, outermost first
    text: str                           # decoded, white space turned into single spaces
    linked: float                       # share of the text inside links


def leaf_blocks(page: str | None) -> list[Block]:
    """The non-empty blocks of a page in order.  Scripts, styles, comments and
    markup are left out; unclosed and stray tags are tolerated."""
    page = page or ""
    blocks: list[Block] = []
    path: list[tuple[str, str]] = []
    held: list[str] = []
    linked = at = 0

    def close() -> None:
        nonlocal linked
        if held:
            text = " ".join("".join(held).split())
            if text:
                blocks.append(Block(tuple(e for e in path if e[0] not in INLINE), text, min(1.0, linked / len(text))))
        held.clear()
        linked = 0

    def leave(tags: tuple[str, ...], scope: frozenset[str] = frozenset()) -> None:
        for i in range(len(path) - 1, -1, -1):
            if path[i][0] in tags:
                del path[i:]
                return
            if path[i][0] in scope:
                return

    def add(text: str) -> None:
        nonlocal linked
        if text:
            decoded = html.unescape(text)
            held.append(decoded)
            if any(e[0] == "a" for e in path):
                linked += len(decoded)

    for token in TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        ends, tag, attributes = (token[2], token[3], token[4]) if token[3] else (token[5], token[6], token[7])
        if not tag:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            close()
        elif tag == "br":
            held.append(" ")
        if ends:
            leave((tag,))
            continue
        if tag in CLOSES_P:
            leave(("p",), SCOPE)
        if tag in CLOSES and tag != "p":
            leave(CLOSES[tag], SCOPE)
        if tag not in VOID:
            path.append((tag, " ".join(next(filter(None, m), "") for m in NAMES.findall(attributes)).lower()))
    add(page[at:])
    close()
    return blocks
