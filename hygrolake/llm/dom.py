"""A forgiving HTML tree, and the text blocks of chosen parts of it."""

from __future__ import annotations

from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style noscript template head title svg iframe object canvas".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
HEAD_PARTS = frozenset("base link meta noframes noscript script style template title".split())
# Elements that a new one of the listed kinds ends, up to the nearest of the elements that hold them.
ENDED_BY = {
    "p": (BLOCKS, BLOCKS - {"p"} | {"button"}),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "tbody", "tfoot"}, {"table"}),
    "td": ({"td", "th", "tr"}, {"table"}),
    "th": ({"td", "th", "tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
}


class Node:
    """An element; ``parts`` holds its text and child elements in order."""

    __slots__ = ("tag", "names", "labelled", "parent", "parts", "number", "holds_blocks")

    def __init__(self, tag: str, attributes: list, parent: Node | None):
        self.tag, self.parent, self.parts, self.number = tag, parent, [], 0
        self.names, self.labelled, self.holds_blocks = "", False, False
        for name, value in attributes:
            if name in ("class", "id", "role", "itemprop"):
                self.names += f" {value or ''}"
            elif name == "data-keep":
                self.labelled = True

    def children(self) -> list[Node]:
        return [part for part in self.parts if isinstance(part, Node)]


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Node("html", [], None)

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if self.open.tag == "head" and tag not in HEAD_PARTS:
            self._end("head", ())  # its end tag may be left out
        if tag in ("html", "body") and self.open.parent is None:
            self.open.names += Node(tag, attributes, None).names
            return
        for old, (new, holders) in ENDED_BY.items():
            if tag in new:
                self._end(old, holders)
        node = Node(tag, attributes, self.open)
        self.open.parts.append(node)
        if tag not in VOID:
            self.open = node

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._end(tag, ())

    def handle_data(self, data: str) -> None:
        if self.open.tag == "head" and data.strip():
            self._end("head", ())
        self.open.parts.append(data)

    def _end(self, tag: str, holders) -> None:
        """Close the innermost open ``tag`` and all inside it, unless one of ``holders`` is met first."""
        node = self.open
        while node.parent is not None and node.tag != tag:
            if node.tag in holders:
                return
            node = node.parent
        if node.parent is not None:
            self.open = node.parent


def parse(html: str) -> Node:
    """The element tree of a page; unclosed and misplaced tags are tolerated."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.root


def text_blocks(root: Node, kept) -> list[str]:
    """Text of the elements for which ``kept`` holds, one entry per block, white space made single."""
    blocks, now = [], []

    def close() -> None:
        if text := " ".join("".join(now).split()):
            blocks.append(text)
        now.clear()

    todo: list = [root]
    while todo:
        part = todo.pop()
        if part is None:
            close()
        elif isinstance(part, str):
            now.append(part)
        elif part.tag == "br":
            now.append(" ")
        elif part.tag not in HIDDEN and kept(part):
            if part.tag in BLOCKS:
                close()
                todo.append(None)
            todo += reversed(part.parts)
    close()
    return blocks
