"""Token counts of whole documents, however long, by overlapping chunks.

The library behind a vocabulary works on one text at a time, so a huge document
would cost it memory in proportion.  Here such a document is encoded in chunks
that overlap, each with the offsets of its tokens.  Two chunks are spliced
where both have a token ending at the same white space and agree on every token
from there to the end of a stretch of text; if no such place exists, the
overlap is doubled and the chunk encoded again.  A word longer than a chunk is
encoded whole.

Texts of at most one chunk need no splicing.  Their words recur, so the library
encodes only the words that it has not met lately.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CHUNK = 16_384  # characters
OVERLAP = 256
PROVEN = 4  # equal tokens on which a splice must rest
WHITE = " \n\t\r"
WORD, NO_WORD = re.compile(f"[^{WHITE}]+"), re.compile(f"[{WHITE}]")
HELD_CHARACTERS = 5_000_000  # of remembered words, per worker process


class WordCounts(dict):
    """Number of tokens of each word met lately."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.held = tokenizer, 0
        size = lambda text: len(tokenizer.encode(text, add_special_tokens=False))
        if size("a  b\n") != size("a") + size("b"):
            raise ValueError("white space has tokens of its own in this vocabulary")

    def count(self, text: str) -> int:
        """Number of tokens of a text; its new words are encoded together."""
        if self.held > HELD_CHARACTERS:
            self.clear()
            self.held = 0
        words = WORD.findall(text)
        if new := list({word for word in words if word not in self}):
            joined = " ".join(new)
            begins = [begin for begin, _ in self.tokenizer.encode(joined, add_special_tokens=False).offsets]
            bounds = np.cumsum([0, *(len(word) + 1 for word in new)])
            self.update(zip(new, np.diff(np.searchsorted(begins, bounds)).tolist()))
            self.held += len(joined)
        return sum(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def load(path: str) -> WordCounts:
    """The vocabulary at ``path``, without truncation or padding, read once per worker process."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return WordCounts(tokenizer)


def _splice(text: str, left: list, right: list, start: int) -> tuple[int, int] | None:
    """Numbers of tokens to keep of ``left`` and to skip of ``right``, or None where they don't agree.

    Both are (id, begin, end) triples in positions of the document.  A splice
    needs white space before a token that both have, and ``PROVEN`` equal
    tokens from there on: vocabularies of this kind never let a token or its
    context reach across white space.
    """
    place = {token: i for i, token in enumerate(left) if token[1] > start}
    for skip, token in enumerate(right):
        keep = place.get(token)
        if keep is None or text[token[1] - 1] not in WHITE:
            continue
        proof = left[keep : keep + PROVEN]
        if len(proof) == PROVEN and proof == right[skip : skip + PROVEN]:
            return keep, skip
    return None


def count_tokens(words: WordCounts, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of the whole text, as the library counts them when it gets it whole."""
    if len(text) <= chunk:
        return words.count(text)

    def encoded(start: int, end: int) -> list:
        found = words.tokenizer.encode(text[start:end], add_special_tokens=False)
        return [(i, a + start, b + start) for i, (a, b) in zip(found.ids, found.offsets)]

    begin, end, total = 0, chunk, 0
    left = encoded(begin, end)
    while end < len(text):
        stop, wide, at = min(len(text), end + chunk), overlap, None
        while at is None and wide <= chunk:
            start = max(begin, end - wide)
            right = encoded(start, stop)
            at = _splice(text, left, right, start)
            wide *= 2
        if at:
            total, left, end = total + at[0], right[at[1] :], stop
            begin = left[0][1]
        else:
            # A word longer than a chunk, or white space alone: go on behind it, at least twice as far.
            white = NO_WORD.search(text, end)
            end = min(len(text), (white.start() if white else len(text)) + max(chunk, end - begin))
            left = encoded(begin, end)
    return total + len(left)


def count_documents(
    docs: DataFrame, *, vocabulary: str, limit: int, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK
) -> DataFrame:
    """Count the tokens of every whole text.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).  A null text
    counts as empty.  ``vocabulary`` is the path of a ``tokenizers`` file that
    every executor can read and that has no tokens for white space; no begin, end or padding tokens are counted.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = load(vocabulary)
        for batch in batches:
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].array,
                    "n_bytes": batch["n_bytes"].array,
                    "n_tokens": [count_tokens(words, text, chunk) for text in batch["text"]],
                }
            )

    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counted = texts.mapInPandas(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
