"""Blocks of a web page: runs of text between block-level tags, each with the tags around it."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
             "sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head iframe noscript object script select style svg template textarea title".split())
#: A start tag of the first kind ends an open tag of the second, up to the nearest tag of the third.
ENDED = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
         "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    text: str            #: white space is one space each
    path: list[str]      #: tags around it and the words of their classes, ids and roles, the innermost last
    links: float = 0.0   #: share of its characters that are links
    place: float = 0.0   #: from 0 for the first block of a page to nearly 1 for the last


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, list[str]]] = []
        self.depth: Counter[str] = Counter()
        self.blocks: list[Block] = []
        self._empty_block()

    def _empty_block(self) -> None:
        self.texts: list[str] = []
        self.linked, self.path = 0, []

    def end_block(self) -> None:
        text = " ".join("".join(self.texts).split())
        if text:
            self.blocks.append(Block(text, self.path, min(1.0, self.linked / len(text))))
        self._empty_block()

    def _leave(self, at: int) -> None:
        """Close the tag at this depth and all inside it."""
        for tag, _ in self.open[at:]:
            self.depth[tag] -= 1
        del self.open[at:]

    def _last(self, tags: set[str], within: set[str]) -> int | None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in tags:
                return at
            if self.open[at][0] in within:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.texts.append(" ")
        if tag not in INLINE:
            self.end_block()
            ended, within = ENDED.get(tag, ({"p"}, set()))
            if any(self.depth[t] > 0 for t in ended) and (at := self._last(ended, within)) is not None:
                self._leave(at)
        if tag not in EMPTY:
            named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            self.open.append((tag, [tag, *(f".{w.lower()}" for w in NAME.findall(named))]))
            self.depth[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.depth[tag] > 0:
            at = self._last({tag}, set())
            if tag in INLINE:
                self.depth[tag] -= 1
                del self.open[at]
            else:
                self._leave(at)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in EMPTY:
            self.handle_endtag(tag)

    def handle_data(self, data: str) -> None:
        if any(self.depth[t] > 0 for t in UNSEEN):
            return
        if not self.path and not data.isspace():
            self.path = [word for _, words in self.open[-NEAR:] for word in words]
        self.texts.append(data)
        if self.depth["a"] > 0:
            self.linked += len(data.strip())


NEAR = 12    #: tags around a block that are part of its path


def page_blocks(html: str | None) -> list[Block]:
    """Blocks of a page in their order. Scripts, styles, comments in the markup and the head give none."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    for at, block in enumerate(reader.blocks):
        block.place = at / len(reader.blocks)
    return reader.blocks
