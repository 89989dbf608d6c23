"""Cutting a web page into its text blocks, each with the path of elements above it."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that run within a line of text; all others start and end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q",
          "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
UNSEEN = {"head", "script", "style", "template", "noscript", "title", "iframe", "object", "svg"}
# What a start tag ends when its end tag was left out.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}, "body": {"head"}}
_SCOPES = {"ul", "ol", "dl", "table", "select", "html"}


@dataclass
class Block:
    path: list[str]  # tags and the words of class, id and role, outermost first
    text: str
    linked: int  # characters inside links


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, list[str]]] = []
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = 0

    def finish(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append(Block([w for tag, words in self.open if tag not in INLINE for w in words], text, self.linked))
        self.parts, self.linked = [], 0

    def _end(self, tags: set[str]) -> None:
        """Closes the innermost of ``tags`` and what is open in it, within the present list or table."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                del self.open[i:]
                return
            if self.open[i][0] in _SCOPES:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        elif tag not in INLINE:
            self.finish()
            self._end(ENDS.get(tag, set()))
            self._end({"p"})
        if tag not in VOID:
            named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
            self.open.append((tag, [tag, *re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower())]))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.finish()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not any(tag in UNSEEN for tag, _ in self.open):
            self.parts.append(data)
            if any(tag == "a" for tag, _ in self.open):
                self.linked += len(data)


def blocks(html: str | None) -> list[Block]:
    """The visible text blocks of a whole page in order, with white space made single; none for null or empty."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.finish()
    return reader.blocks
