"""Cut a web page into its leaf blocks of text, each with the tags around it."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

#: Markup of any kind. ``loose`` is the name of a tag whose quotes don't close, which ends
#: at the next >. Hidden text that never ends hides the rest of the page.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|(?P<endless_comment>\Z))"
    r"|<(?P<hidden>script|style|noscript|template|title|iframe|object)\b[^>]*>.*?"
    r"(?:</(?P=hidden)\s*>|(?P<endless>\Z))"
    r"|<svg\b[^>]*(?<!/)>.*?(?:</svg\s*>|(?P<endless_svg>\Z))"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)"
    r"(?P<names>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?(?P<loose>[a-zA-Z][a-zA-Z0-9:-]*)[^>]*>"
    r"|<[!?/][^>]*>", re.DOTALL | re.IGNORECASE)
#: The same for the rest of a page after such a tag: quotes mean nothing any more.
_UNQUOTED = re.compile(_TOKEN.pattern.replace(r"|\"[^\"]*\"|'[^']*'", "|[\"']"), _TOKEN.flags)
_OPEN_COMMENT = re.compile(r"<!--.*", re.DOTALL)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))",
                    re.IGNORECASE)
_PART = re.compile(r"[a-z]+")
_VOID = frozenset("area base br col embed hr img input link meta source track wbr svg".split())
_INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark
    q s samp small span strike strong sub sup time tt u var wbr br svg""".split())
#: Elements that a new one of the same group closes when its end tag is missing.
_CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
           "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


@dataclass
class Block:
    """White space in ``text`` is single spaces; ``around`` are tags and their names."""

    text: str
    around: tuple[tuple[str, str], ...]
    linked: float  # share of the text inside links


def blocks(html: str) -> list[Block]:
    """The non-empty leaf blocks of a page, in order.

    Missing end tags are made up for: a new block ends an open paragraph, a new
    list item the one before. Character references are decoded; scripts,
    styles, the title, comments and other text that is never shown are left out. The time
    grows with the length of a page, however broken its markup is.
    """
    found: list[Block] = []
    open_: list[tuple[str, str]] = []
    parts: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            size = sum(map(len, parts))
            around = tuple(x for x in open_ if x[0] not in _INLINE)
            found.append(Block(text, around, linked / size))
        parts.clear()
        linked = 0

    def close(tags: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        for i in range(len(open_) - 1, -1, -1):
            if open_[i][0] in tags:
                del open_[i:]
                return
            if open_[i][0] in within:
                return

    at, pattern = 0, _TOKEN
    last = html.rfind(">") + 1  # no markup is complete after it
    while token := pattern.search(html, at, last):
        if token["loose"]:
            pattern = _UNQUOTED
            token = pattern.match(html, token.start(), last)
        if token.start() > at:
            parts.append(html[at:token.start()])
            if any(tag == "a" for tag, _ in open_):
                linked += token.start() - at
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            if "" in token.group("endless", "endless_comment", "endless_svg"):
                at = len(html)
                break
            continue
        if tag not in _INLINE:
            flush()
        elif tag == "br":
            parts.append(" ")
        if token["end"]:
            close((tag,))
        elif tag not in _VOID:
            if tag not in _INLINE:
                close(("p",), ("table", "li", "button", "td", "th"))
            if tag in _CLOSES:
                close(_CLOSES[tag], ("ul", "ol", "dl", "table", "select"))
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(token["names"]))
            open_.append((tag, " ".join(_PART.findall(names.lower()))))
    parts.append(_OPEN_COMMENT.sub("", html[at:]))
    flush()
    return found
