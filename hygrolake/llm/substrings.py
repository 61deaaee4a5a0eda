"""Passages that repeat an earlier document, found by factoring documents against the corpus.

Every document is a chain of runs: consecutive windows of words that share one
anchor, the smallest hash of a short word group inside them.  Copies of a
passage have the same anchors, so each run refers to the earliest document that
holds it, as the factors of a relative Lempel-Ziv parse refer to a reference.
A run that is equal as a whole is a duplicate at once.  At the ends of a factor
the runs agree only in part; there, and only there, windows are compared one by
one.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from hygrolake.llm.batches import in_slices
from hygrolake.session import new_run_dir, reliable_checkpoint

WINDOW = 20  # words
GRAM = 8  # words whose hash may become an anchor; fewer would often repeat by chance
BASE = 0x9E3779B97F4A7C15
NO_ID = -(2**63)
WORD = re.compile(r"[^ \t-\r]+")


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class WordHashes:
    """Hashes of any stretch of a document's words."""

    def __init__(self, words: list[bytes]):
        count = len(words)
        room = 1 << max(12, count.bit_length())
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, count)
        self.inverse = _powers(pow(BASE, -1, 2**64), room)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(BASE, room)[:count], dtype=np.uint64)])

    def stretch(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the words from each ``start`` up to its ``end``."""
        mixed = (self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))

    def windows(self, size: int) -> np.ndarray:
        start = np.arange(max(0, len(self.sums) - size))
        return self.stretch(start, start + size)


def runs_of(hashes: WordHashes, window: int = WINDOW, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, first window and number of windows of each run."""
    anchors = hashes.windows(gram)
    wanted, reach = window - gram + 1, 1
    if len(anchors) < wanted:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    while reach < wanted:
        step = min(reach, wanted - reach)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        reach += step
    start = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    count = np.diff(np.append(start, len(anchors)))
    return anchors[start].view(np.int64), hashes.stretch(start, start + count + window - 1).view(np.int64), start, count


@F.pandas_udf(BinaryType())
def packed(texts: pd.Series) -> pd.Series:
    """Texts compressed for the shuffle."""
    press = zstandard.ZstdCompressor()
    return texts.map(lambda text: press.compress(text.encode()))


def unpacked(data: bytes) -> str:
    return zstandard.ZstdDecompressor().decompress(data).decode()


def _anchors(texts: DataFrame, window: int) -> DataFrame:
    """Each document's anchors, once."""

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches, "text"):
            found = [np.unique(runs_of(WordHashes(text.encode().split()), window)[0]) for text in batch["text"]]
            yield pd.DataFrame({"anchor": np.concatenate(found)})

    return texts.select("text").mapInPandas(anchors, "anchor long")


def _runs(texts: DataFrame, window: int) -> DataFrame:
    """All runs of all documents."""

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches, "text"):
            found = [runs_of(WordHashes(text.encode().split()), window) for text in batch["text"]]
            sizes = [len(f[0]) for f in found]
            anchor, content, start, count = (np.concatenate(column) for column in zip(*found))
            place, version = (np.repeat(batch[c].to_numpy(), sizes) for c in ("place", "version"))
            yield pd.DataFrame({"place": place, "version": version, "anchor": anchor, "content": content, "start": start, "count": count})

    return texts.mapInPandas(runs, "place long, version int, anchor long, content long, start int, count int")


def _window_rows(texts: DataFrame, unsettled: DataFrame, window: int) -> DataFrame:
    """The windows of the ``unsettled`` runs, one row each."""

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                found = []
                for row in batch.iloc[first : first + 500].itertuples(index=False):
                    hashes = WordHashes(unpacked(row.text).encode().split()).windows(window).view(np.int64)
                    counts = [run["count"] for run in row.runs]
                    start = np.concatenate([np.arange(run["start"], run["start"] + run["count"]) for run in row.runs])
                    anchor = np.repeat([run["anchor"] for run in row.runs], counts)
                    found.append(pd.DataFrame({"place": row.place, "version": row.version, "anchor": anchor, "content": hashes[start], "start": start}))
                yield pd.concat(found)

    by_document = unsettled.groupBy("place", "version").agg(F.collect_list(F.struct("anchor", "start", "count")).alias("runs"))
    joined = texts.withColumn("text", packed("text")).join(by_document, ["place", "version"]).select("place", "version", "text", "runs")
    return joined.mapInPandas(windows, "place long, version int, anchor long, content long, start int")


def _stored(rows: DataFrame) -> DataFrame:
    """The same rows from a table in the shared work folder, which takes a third of a checkpoint's room."""
    path = new_run_dir(rows.sparkSession, "passages") + "/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _later(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose content an earlier document has too, and the earliest document of each content."""
    first = reliable_checkpoint(rows.groupBy("anchor", "content").agg(F.min("place").alias("first")))
    return rows.join(first, ["anchor", "content"]).where(F.col("place") > F.col("first")), first


def covered_words(text: str, ranges: list, window: int) -> tuple[list[bytes], np.ndarray]:
    """A text's words, and which of them a repeated window covers.

    ``ranges`` holds (first window, number of windows) known from earlier
    documents; windows that repeat an earlier one of the same text are found here.
    """
    words = text.encode().split()
    change = np.zeros(len(words) + 1, np.int64)
    hashes = WordHashes(words).windows(window)
    if len(hashes):
        repeated = np.ones(len(hashes), bool)
        repeated[np.unique(hashes, return_index=True)[1]] = False
        for start, count in ranges:
            repeated[start : start + count] = True
        start = np.flatnonzero(repeated)
        np.add.at(change, start, 1)
        np.add.at(change, start + window, -1)
    return words, np.cumsum(change[:-1]) > 0


def without_words(text: str, removed: np.ndarray) -> str:
    """The text without its removed words; what stays keeps its own white space."""
    spans = [match.span() for match in WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(removed.astype(np.int8), prepend=1, append=1))
    return "".join(text[0 if a == 0 else spans[a][0] : spans[b][0] if b < len(spans) else len(text)] for a, b in zip(edges[::2], edges[1::2]))


def _known_ranges(texts: DataFrame, window: int) -> DataFrame:
    """``ranges`` of windows that an earlier document has too, for each ``place`` and ``version`` with any."""
    runs = _runs(texts, window)
    shared = reliable_checkpoint(_anchors(texts, window).groupBy("anchor").count().where("count > 1").select("anchor"))
    runs = _stored(runs.join(shared, "anchor"))
    whole, first = _later(runs)
    # Runs of different content under one anchor may still have windows in common.
    mixed = reliable_checkpoint(first.groupBy("anchor").count().where("count > 1").select("anchor"))
    earliest = runs.join(first, ["anchor", "content"]).where(F.col("place") == F.col("first")).drop("content", "first")
    windows = _stored(_window_rows(texts, earliest.join(mixed, "anchor"), window))
    single, _ = _later(windows)
    found = whole.select("place", "version", "start", "count").unionByName(single.select("place", "version", "start", F.lit(1).alias("count")))
    return reliable_checkpoint(found.groupBy("place", "version").agg(F.collect_set(F.struct("start", "count")).alias("ranges")))


def remove_repeats(
    docs: DataFrame, *, window: int = WINDOW, keep_space: bool = False, id_col: str = "doc_id", text_col: str = "text", cut_col: str = "cut"
) -> DataFrame:
    """Remove every word that lies in ``window`` consecutive words which also start earlier in the corpus.

    Earlier means in a document of smaller id, or further to the front of the
    same one.  Returns the rows of ``docs``; in place of the text, and of any
    column named ``cut_col``, they have the struct ``cut_col``: ``n_words``,
    ``n_removed`` and ``text``, the kept words with one space between them or,
    with ``keep_space``, with their own white space.  A null text has no words.  A null id counts as smaller
    than any other; rows of equal id are versions of one document, and neither
    comes earlier.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    place = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    ranges = _known_ranges(docs.select(place.alias("place"), F.hash(text).alias("version"), text.alias("text")), window)

    @F.pandas_udf("n_words long, n_removed long, text string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, known in batches:
            rows = []
            for own, found in zip(map(unpacked, texts), known):
                words, removed = covered_words(own, [(r["start"], r["count"]) for r in found] if found is not None else [], window)
                if keep_space:
                    kept = without_words(own, removed) if removed.any() else own
                else:
                    kept = b" ".join(itertools.compress(words, ~removed)).decode()
                rows.append((len(words), int(removed.sum()), kept))
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])

    names = [c for c in docs.columns if c not in (cut_col, text_col)]
    # The other columns travel in one struct, so that none of their names can clash with those used here.
    keyed = docs.select(F.struct(*names).alias("row"), packed(text).alias("text"), place.alias("place"), F.hash(text).alias("version"))
    joined = keyed.join(ranges, ["place", "version"], "left")
    return joined.select("row.*", cut.asNondeterministic()("text", "ranges").alias(cut_col))
