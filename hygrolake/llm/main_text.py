"""The main text of web pages, chosen element by element.

Boosted trees score every element by its text density, links, names, depth and
neighbours.  A tree-wide decision then picks the most likely consistent choice:
nothing inside a rejected element is kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hygrolake.llm.boosting import BoostedTrees
from hygrolake.llm.dom import HIDDEN, INLINE, Node, parse, text_blocks
from hygrolake.llm.sample_pages import PageWriter

LEARNED_PAGES = 600  # the bound on what the trees are fitted to
NAME_PART = re.compile(r"[A-Za-z][a-z]*")
CONTENT_NAMES = frozenset("article body content entry main post story text".split())
OTHER_NAMES = frozenset(
    "ad ads advert alert aside banner bar bottom breadcrumb branding comment comments consent cookie copyright discussion footer form gdpr header masthead "
    "menu nav navbar newsletter notice promo reader recommended related responses search share sidebar signup social sponsored subscribe widget".split()
)
STATES = ("has-", "with-", "no-", "is-", "without-")
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre td dd dt".split())
TAG_KINDS = [
    frozenset("article main".split()),
    frozenset("nav footer aside header form button select label dialog menu".split()),
    frozenset("p blockquote pre".split()),
    frozenset("h1 h2 h3 h4 h5 h6".split()),
    frozenset("ul ol li dl dt dd table tbody tr td th".split()),
    frozenset("div section".split()),
]


def elements(root: Node) -> list[Node]:
    """All visible elements to decide on, parents before children, numbered in page order.

    Links and other inline elements inside a block of text have the number of that block and share its fate.
    """
    every, todo = [], [root]
    while todo:
        node = todo.pop()
        every.append(node)
        todo += [child for child in reversed(node.children()) if child.tag not in HIDDEN]
    for node in reversed(every):
        if node.parent and (node.holds_blocks or node.tag not in INLINE):
            node.parent.holds_blocks = True
    found = []
    for node in every:
        follows = node.parent and node.tag in INLINE and not node.holds_blocks and not node.parent.holds_blocks
        node.number = node.parent.number if follows else len(found)
        if not follows:
            found.append(node)
    return found


def own_text(node: Node) -> tuple[int, int, int]:
    """Characters, characters in links, and sentence ends of an element and the inline elements that follow it."""
    size = linked = ends = 0
    todo = [(node, node.tag == "a")]
    while todo:
        part, in_link = todo.pop()
        for inner in part.parts:
            if isinstance(inner, str):
                length = len(inner.strip())
                size += length
                linked += length * in_link
                ends += inner.count(".") + inner.count("!") + inner.count("?")
            elif inner.number == node.number and inner.tag not in HIDDEN:
                todo.append((inner, in_link or inner.tag == "a"))
    return size, linked, ends


def name_signs(node: Node) -> tuple[bool, bool]:
    """Whether an element's names speak of content, and of anything else.

    A block of text is judged by whole names only: ``share-price`` is no share
    button.  Names that tell a page's state, such as ``has-sidebar``, say nothing.
    """
    names = [name for name in node.names.split() if not name.lower().startswith(STATES)]
    if node.tag in TEXT_TAGS:
        parts = {name.lower() for name in names}
    else:
        parts = {part.lower() for name in names for part in NAME_PART.findall(name)}
    return bool(CONTENT_NAMES & parts), bool(OTHER_NAMES & parts)


def features(nodes: list[Node]) -> np.ndarray:
    """One row of numbers per element."""
    count = len(nodes)
    parent = np.array([n.parent.number if n.parent else 0 for n in nodes])
    text = np.ones((count, 4))  # characters, those in links, sentence ends, elements
    kinds = np.zeros((count, len(TAG_KINDS) + 2))
    for i, node in enumerate(nodes):
        text[i, :3] = own_text(node)
        kinds[i, :-2] = [node.tag in kind for kind in TAG_KINDS]
        if node.names and i:  # names of the page itself only describe its layout
            kinds[i, -2:] = name_signs(node)
    # What holds an article is no header or side bar, whatever its name.
    holds = (kinds[:, 0] + kinds[:, -2] > 0) & (kinds[:, -1] == 0)
    for i in range(count - 1, 0, -1):
        if holds[i]:
            holds[parent[i]] = True
    kinds[holds, -1] = 0
    above = np.zeros((count, 3))  # depth, and whether an ancestor has a content or another name
    for i in range(1, count):
        above[i] = above[parent[i]] + (1, 0, 0)
        above[i, 1] = max(above[i, 1], kinds[parent[i], 0], kinds[parent[i], -2])
        above[i, 2] = max(above[i, 2], kinds[parent[i], 1] and not holds[parent[i]], kinds[parent[i], -1])
    for i in range(count - 1, 0, -1):
        text[parent[i]] += text[i]
    size, links, ends, inner = text.T
    siblings = np.bincount(parent[1:], minlength=count)[parent]
    around = size[parent] - size
    before = np.concatenate([[0], size[:-1]])
    return np.column_stack(
        [
            np.log1p(size), links / np.maximum(size, 1), ends / np.maximum(size, 1) * 100, size / inner, size / max(size[0], 1),
            np.log1p(inner), np.arange(count) / count, siblings, np.log1p(around / np.maximum(siblings, 1)), np.log1p(before), above, kinds,
        ]
    )


def choose(nodes: list[Node], log_odds: np.ndarray) -> np.ndarray:
    """The most likely choice in which every kept element lies in kept ones only."""
    gain = log_odds.copy()  # of keeping an element, with the best choice inside it, over rejecting it whole
    for i in range(len(nodes) - 1, 0, -1):
        if gain[i] > 0:
            gain[nodes[i].parent.number] += gain[i]
    kept = gain > 0
    for i in range(1, len(nodes)):
        kept[i] &= kept[nodes[i].parent.number]
    return kept


def is_kept(node: Node) -> bool:
    """Whether an element of a labelled page belongs to its main text or holds it."""
    return node.labelled or node.parent is None


def learn_model(pages: int = LEARNED_PAGES, seed: int = 1) -> BoostedTrees:
    """Fit the trees to ``pages`` labelled pages."""
    writer = PageWriter(seed)
    trees = [elements(parse(writer.page())) for _ in range(pages)]
    labels = [[is_kept(node) for node in nodes] for nodes in trees]
    return BoostedTrees().fit(np.concatenate([features(nodes) for nodes in trees]), np.concatenate(labels).astype(float))


def main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    """The main text of each page, blocks separated by an empty line."""
    trees = [elements(parse(html)) for html in pages]
    odds = model.log_odds(np.concatenate([features(nodes) for nodes in trees]))
    texts = []
    for nodes, own in zip(trees, np.split(odds, np.cumsum([len(nodes) for nodes in trees])[:-1])):
        kept = choose(nodes, own)
        texts.append("\n\n".join(text_blocks(nodes[0], lambda node: kept[node.number])))
    return texts


def extract_main_text(pages: DataFrame, model: BoostedTrees, *, html_col: str = "html") -> DataFrame:
    """``pages`` with the column ``text``, replacing one of that name.

    The whole page is read, whatever its length.  A null or empty page, and one
    without main text, has an empty text.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([text for start in range(0, len(batch), 200) for text in main_texts(batch[start : start + 200].tolist(), model)], dtype=object)

    return pages.withColumn("text", extract.asNondeterministic()(F.coalesce(F.col(html_col), F.lit(""))))
