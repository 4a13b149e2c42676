"""Split an HTML page into its leaf blocks of text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

#: Start of markup; a tag without angle brackets in its attributes is matched as a whole.
MARKUP = re.compile(r"""<(?:(/?)([a-zA-Z][\w:-]*+)(?:((?:[^"'<>]++|"[^"<>]*+"|'[^'<>]*+')*+)>)?|(!--)|[!?])""")
#: Elements whose content is no text of the page, and how they end.
HIDDEN = {name: re.compile(rf"</{name}\s*>", re.I) for name in (
    "script style noscript template title textarea select iframe svg").split()}
COMMENT_END = re.compile("-->")
QUOTE_OR_END = re.compile("[\"'>]")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements inside a line of text; they don't end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark
meter output q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements without content of their own.
VOID = frozenset("area base br col embed hr img input link meta param source track".split())
#: A path names so many of the outermost and of the innermost open elements.
PATH_ENDS = 32


class Block(NamedTuple):
    #: Open elements from the outermost, each followed by its class, id and role names;
    #: those in the middle of very deep nesting are left out.
    path: tuple[str, ...]
    text: str


def _element(name: str, attributes: str) -> tuple[str, ...]:
    if not attributes:
        return (name,)
    named = [w.lower() for found in NAMES.findall(attributes) for w in re.split(r"[\s_-]+", "".join(found))]
    return (name, *(f".{w}" for w in named if w))


class Tag(NamedTuple):
    start: int
    end: int
    #: Lower case; empty for comments, declarations and hidden elements.
    name: str
    closes: bool
    attributes: str


def _tag_end(html: str, at: int) -> int:
    """Where the tag's ``>`` stands, outside of quotes; -1 if there is none."""
    while found := QUOTE_OR_END.search(html, at):
        if found[0] == ">":
            return found.start()
        at = html.find(found[0], found.end()) + 1
        if not at:
            break
    return -1


def tags(html: str) -> Iterator[Tag]:
    """The page's markup in order, in time linear in its length.

    Comments and hidden elements that never end reach to the page's end.  Once a
    tag's quotes run to the page's end, later tags end at their first ``>``; where no
    ``>`` follows, the rest is text.
    """
    at, quotes = 0, True
    while found := MARKUP.search(html, at):
        start, closes, name = found.start(), bool(found[1]), (found[2] or "").lower()
        if found[4] or name in HIDDEN and not closes:
            ending = (HIDDEN[name] if name else COMMENT_END).search(html, found.end(2) if name else found.end())
            at = ending.end() if ending else len(html)
            yield Tag(start, at, "", False, "")
            continue
        if found[3] is not None:
            at = found.end()
            yield Tag(start, at, name, closes, found[3])
            continue
        end = _tag_end(html, found.end()) if quotes and name else -1
        if end < 0:
            quotes = quotes and not name
            end = html.find(">", found.end())
            if end < 0:
                return
        at = end + 1
        yield Tag(start, at, name, closes, html[found.end():end])


def leaf_blocks(html: str) -> list[Block]:
    """Blocks with text, in page order, with references decoded and single spaces.

    Scripts, styles, comments and titles hold no blocks.  A paragraph ends where
    another block begins; unclosed and unopened elements are tolerated.
    """
    blocks: list[Block] = []
    open_: list[tuple[str, tuple[str, ...]]] = []
    names: Counter[str] = Counter()
    text: list[str] = []

    def close_block() -> None:
        words = unescape("".join(text)).split()
        text.clear()
        if words:
            inner = open_[max(PATH_ENDS, len(open_) - PATH_ENDS):]
            path = tuple(w for _, e in open_[:PATH_ENDS] + inner for w in e)
            blocks.append(Block(path, " ".join(words)))

    at = 0
    for tag in tags(html):
        text.append(html[at:tag.start])
        at = tag.end
        if not tag.name or tag.name in INLINE:
            continue
        if tag.name in VOID:
            text.append(" ")
            continue
        close_block()
        if tag.closes:
            while names[tag.name]:
                name, _ = open_.pop()
                names[name] -= 1
                if name == tag.name:
                    break
        else:
            if open_ and open_[-1][0] == "p":
                open_.pop()
                names["p"] -= 1
            open_.append((tag.name, _element(tag.name, tag.attributes)))
            names[tag.name] += 1
    text.append(html[at:])
    close_block()
    return blocks
