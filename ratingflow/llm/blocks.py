"""Text blocks of web pages, with the elements that each one lies in."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

#: Elements that begin and end a block of text.
BLOCK = frozenset(
    "html head title body header footer nav main article section aside div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd "
    "table caption thead tbody tfoot tr td th form fieldset legend button select option blockquote pre figure figcaption "
    "address details summary dialog noscript iframe hr center".split())
#: Elements whose content is no text of the page.
UNSEEN = frozenset("script style template textarea svg".split())
#: Open elements that an element of this name ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|"
    r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))?)*+)(?:>|\Z)", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)|'([^']*)|([^\s>]+))", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def marks(tag: str, attributes: str) -> list[str]:
    """What an element says about its content: its name, and the words of its class, id and role.

    The first letters of longer words stand beside them, so that forms of one word have something in common.
    """
    words = [w.lower() for found in _NAMES.findall(attributes) for w in _WORD.findall("".join(found))]
    return [f"<{tag}", *words, *(w[:5] + "-" for w in words if len(w) > 5)]


@dataclass
class Paths:
    """Different element paths, each as its parent's number and what the last element adds."""

    parent: list[int] = field(default_factory=lambda: [0])
    added: list[list[str]] = field(default_factory=lambda: [[]])
    known: dict[tuple[int, str, str], int] = field(default_factory=dict)

    def below(self, path: int, tag: str, attributes: str) -> int:
        key = path, tag, attributes
        if key not in self.known:
            self.known[key] = len(self.parent)
            self.parent.append(path)
            self.added.append(marks(tag, attributes))
        return self.known[key]


@dataclass
class Block:
    path: int
    text: str
    #: Share of the characters that are links.
    linked: float


def text_blocks(page: str, paths: Paths) -> list[Block]:
    """The blocks of a page in order, with character references decoded and white space as single spaces.

    Markup may be cut off, unclosed or wrongly nested.  Comments, scripts and styles give no text.
    """
    blocks: list[Block] = []
    stack = [("", 0)]
    parts: list[str] = []
    link = linked = 0
    at = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            linked += len(text) * (link > 0)

    def close() -> None:
        nonlocal parts, linked
        if parts:
            raw = "".join(parts)
            text = " ".join(html.unescape(raw).split())
            if text:
                blocks.append(Block(stack[-1][1], text, linked / len(raw)))
            parts, linked = [], 0

    while found := _MARKUP.search(page, at):
        add(page[at:found.start()])
        at = found.end()
        ending, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in UNSEEN and not ending:
            if not attributes.endswith("/"):
                end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(page, at)
                at = end.end() if end else len(page)
        elif tag == "a":
            link = 0 if ending else 1
        elif tag == "br":
            add("\n")
        elif tag in BLOCK:
            close()
            link = 0
            if not ending:
                while stack[-1][0] == "p" or stack[-1][0] in ENDS.get(tag, ()):
                    stack.pop()
                if tag != "hr":
                    stack.append((tag, paths.below(stack[-1][1], tag, attributes)))
            elif any(name == tag for name, _ in stack):
                while stack.pop()[0] != tag:
                    pass
    add(page[at:])
    close()
    return blocks
