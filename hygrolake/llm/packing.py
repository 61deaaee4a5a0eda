"""Training sequences of bounded length, packed in document order.

The documents of a partition form one stream of tokens.  Dynamic programming
chooses where to cut it: every sequence costs the padding it needs, and every
cut costs more the deeper it goes into a text (nothing between documents, a
little after a sentence, most inside one).  A sequence whose length is a power
of two needs no padding.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hygrolake.llm import byte_bpe
from hygrolake.llm.batches import in_slices

SENTENCE_CUT, INNER_CUT = 2.0, 6.0  # penalties, in tokens of padding
EXTRA_SEQUENCE = 4.0  # keeps short sequences rare
STRIDE = 16  # a text may be cut every so many tokens, wherever its sentences end
BLOCK = 1 << 18  # tokens planned together
SENTENCE_END = re.compile(rb"[.!?][\"')\]]*$|\n")


def cut_places(ends: np.ndarray, sentence_ends: np.ndarray, stride: int = STRIDE) -> tuple[np.ndarray, np.ndarray]:
    """Positions where the stream may be cut, 0 first, and the penalty of each."""
    total = int(ends[-1])
    penalty = np.full(total + 1, np.inf)
    penalty[::stride] = INNER_CUT
    penalty[sentence_ends] = SENTENCE_CUT
    penalty[ends] = penalty[0] = 0
    places = np.flatnonzero(np.isfinite(penalty))
    return places, penalty[places]


def plan_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """The cheapest cuts: ends of sequences of at most ``length`` tokens that cover the stream in order.

    The best start for a padded sequence is the window minimum of cost plus
    position, kept in a queue whose values only rise.  Of the shorter powers of
    two, which need no padding either, only the largest is tried.
    """
    half = 1 << ((length - 1).bit_length() - 1)
    before = np.searchsorted(places, places - half)
    unpadded = np.where(places[before] == places - half, before, -1).tolist()
    oldest = np.searchsorted(places, places - length).tolist()
    place, extra = places.tolist(), (penalties + EXTRA_SEQUENCE).tolist()
    cost, source = [0.0] * len(place), [0] * len(place)
    keys, numbers = deque([0.0]), deque([0])  # cost + position of places, and their numbers
    for i in range(1, len(place)):
        here = place[i]
        while numbers[0] < oldest[i]:
            keys.popleft()
            numbers.popleft()
        low, best = keys[0] + length - here, numbers[0]
        if (j := unpadded[i]) >= 0 and cost[j] <= low:
            low, best = cost[j], j
        cost[i], source[i] = low + extra[i], best
        key = cost[i] + here
        while keys and keys[-1] >= key:
            keys.pop()
            numbers.pop()
        keys.append(key)
        numbers.append(i)
    cuts, i = [], len(place) - 1
    while i:
        cuts.append(place[i])
        i = source[i]
    return cuts[::-1]


def _pieces(ids: list, texts: list[np.ndarray], sentence_end: np.ndarray, length: int, first: int) -> list[tuple]:
    """Rows of one block of documents; sequences are numbered from ``first``."""
    stream = np.concatenate(texts)
    ends = np.cumsum([len(t) for t in texts])
    cuts = plan_cuts(*cut_places(ends, np.flatnonzero(sentence_end[stream]) + 1), length)
    rows, begin, document, start = [], 0, 0, 0
    for number, cut in enumerate(cuts):
        at = begin
        while at < cut:
            stop = min(cut, int(ends[document]))
            rows.append((ids[document], start, stop - at, stream[at:stop].tobytes(), len(texts[document]), first + number, at - begin))
            start += stop - at
            at = stop
            if at == ends[document]:
                document, start = document + 1, 0
        begin = cut
    return rows


def pack_documents(
    docs: DataFrame, *, vocabulary: str, length: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    A document is the ids of its whole text followed by ``end_id``; a null text
    counts as empty and is just that id.  Returns one row per piece:
    ``doc_id``, ``start`` (its document's ids before it), ``length``, ``ids``
    (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id``
    and ``offset`` (its place in the sequence).  Each id lies in exactly one
    piece and pieces fill a sequence without gaps.  Every partition is packed
    alone, so nothing is shuffled and a retried task gives the same sequences.
    """
    columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = byte_bpe.load(vocabulary)
        sentence_end = np.array([bool(SENTENCE_END.search(token)) for token in bpe.token_bytes])
        sequence = TaskContext.get().partitionId() << 40
        ids, texts, held = [], [], 0

        def packed() -> pd.DataFrame:
            nonlocal sequence, held
            rows = pd.DataFrame(_pieces(ids, texts, sentence_end, length, sequence), columns=columns)
            sequence, held = int(rows["sequence_id"].iloc[-1]) + 1, 0
            ids.clear()
            texts.clear()
            return rows.astype({"doc_id": "Int64"})

        for batch in in_slices(batches, "text"):
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append(np.append(bpe.encode(text), np.uint32(end_id)))
                held += len(texts[-1])
                if held >= BLOCK:
                    yield packed()
        if texts:
            yield packed()

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return texts.mapInPandas(pack, schema)
