"""Reading a web page into a tree of block elements with the text inside each.

Made for pages as they are found: unclosed and misnested tags, text cut off in the middle
of a tag, scripts that contain tags. Comments, scripts, styles, the head and other
parts that are never shown are left out.
"""

from __future__ import annotations

import re
from typing import NamedTuple

#: Elements that stay inside a line of text; all others begin a new block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup; it is skipped up to the end tag.
RAW = frozenset("script style title noscript iframe textarea template svg".split())
#: An element that is closed by the start of one of the same group inside the given parents.
CLOSED_BY_NEXT = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("table",), "th": ("table",),
                  "option": ("select",)}
SAME_GROUP = {"dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th")}

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(>|\Z)"""
                   r"""|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(>|\Z)|[^<]+|<""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
NAME_PART = re.compile(r"[a-z]+")


class Node(NamedTuple):
    """A block element: place of its parent, tag, depth, attribute text and words of its class, id and role."""

    parent: int
    tag: str
    depth: int
    attributes: str
    names: frozenset


class Tree(NamedTuple):
    """Nodes in page order (the page itself first), and pieces of text: (node, number of its block, text, inside a link)."""

    nodes: list[Node]
    pieces: list[tuple[int, int, str, bool]]


def name_words(attributes: str) -> frozenset:
    if not attributes or "=" not in attributes:
        return frozenset()
    return frozenset(w for m in NAMES.finditer(attributes) for w in NAME_PART.findall((m[1] or m[2] or m[3] or "").lower()))


def read_page(html: str) -> Tree:
    nodes, pieces = [Node(-1, "page", 0, "", frozenset())], []
    open_tags, open_nodes = ["page"], [0]  # inline elements stand here with the node around them
    block, links, at = 0, 0, 0

    def close_to(place: int) -> None:
        nonlocal links
        links -= open_tags[place:].count("a")
        del open_tags[place:], open_nodes[place:]

    while at < len(html):
        token = TOKEN.match(html, at)
        at = token.end()
        tag = token[2] or token[6]
        if tag is None:
            if (text := token[0])[0] != "<" or text == "<":
                pieces.append((open_nodes[-1], block, text, links > 0))
            continue
        if not (token[4] or token[8]):
            break  # cut off inside a tag
        tag, closing, attributes = tag.lower(), token[1] or token[5], token[3] or token[7] or ""
        if tag not in INLINE:
            block += 1
        elif tag == "br":
            pieces.append((open_nodes[-1], block, " ", False))
        if closing:
            for place in range(len(open_tags) - 1, 0, -1):
                if open_tags[place] == tag:
                    close_to(place)
                    break
                if tag in INLINE and open_tags[place] not in INLINE:
                    break  # an inline end tag closes nothing outside its block
            continue
        if tag == "svg" and attributes.endswith("/"):
            continue  # empty; the other elements of RAW do not close themselves, a slash in them is ignored
        if tag in RAW or tag == "head":
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.IGNORECASE).search(html, at)
            if tag != "head" or end:
                at = end.end() if end else len(html)
            continue
        if tag not in INLINE:
            groups, until = SAME_GROUP.get(tag, (tag,)), CLOSED_BY_NEXT.get(tag)
            for place in range(len(open_tags) - 1, 0, -1):
                if open_tags[place] == "p" or until and open_tags[place] in groups:
                    close_to(place)
                    break
                if open_tags[place] not in INLINE and (not until or open_tags[place] in until):
                    break
            if tag not in VOID:
                nodes.append(Node(open_nodes[-1], tag, nodes[open_nodes[-1]].depth + 1, attributes, name_words(attributes)))
        if tag not in VOID and not attributes.endswith("/"):
            links += tag == "a"
            open_tags.append(tag)
            open_nodes.append(open_nodes[-1] if tag in INLINE else len(nodes) - 1)
    return Tree(nodes, pieces)
