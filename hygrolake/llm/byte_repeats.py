"""Removal of byte strings that occur more than once in a corpus, by suffix sorting in blocks.

Sorting every suffix of a corpus would cost many times its size.  Two cheap
passes find what must be sorted: windows of text are grouped into stretches that
share an anchor, the smallest hash of a short byte group inside them.  Equal
windows have equal anchors, so an anchor that occurs once has no repeats.  The
other anchors are the buckets of the suffix sort.  Each bucket is small, equal
stretches enter it once with their number, and a task sorts one block of buckets
at a time (see :mod:`hygrolake.llm.suffix_sort`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hygrolake.llm.batches import in_slices
from hygrolake.llm.substrings import packed
from hygrolake.llm.suffix_sort import window_ranks
from hygrolake.session import new_run_dir, reliable_checkpoint

GRAM = 32  # bytes whose hash may become an anchor
NO_ID = -(2**63)
SLICE = 100_000  # characters handled together; more would leave the processor's cache
BLOCK = 150_000  # bytes sorted together, if no single bucket has more
BUCKET = 3_200_000  # bytes that one anchor's stretches may have; beyond, windows are counted by their hashes, over many tasks
STRETCHES_AT_ONCE = 5000  # handed on together
REPEATED = "anchor long, content long, first_window int, windows int"


def _gram_hashes(raw: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on."""
    hashed, factor = (raw.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 0xD6E8FEB86659FD93
    step = 1
    while step < GRAM:
        hashed = hashed[step:] * np.uint64(factor) + hashed[:-step]
        factor, step = factor * factor % 2**64, 2 * step
    return (hashed ^ (hashed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)


def _sliding(smallest_or_largest, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of every ``width`` consecutive values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = smallest_or_largest(values[:-step], values[step:])
        reach += step
    return values


def anchors_of(texts: list[bytes], length: int) -> np.ndarray:
    """The hash at every place that is the anchor of some window; a text that repeats itself has it several times."""
    data = b"".join(texts)
    if len(data) < length:
        return np.zeros(0, np.int64)
    width = length - GRAM + 1
    hashes = _gram_hashes(np.frombuffer(data, np.uint8))
    smallest = np.pad(_sliding(np.minimum, hashes, width), width - 1)
    return hashes[hashes == _sliding(np.maximum, smallest, width)].view(np.int64)


def stretches(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Number of the text, anchor, first window and number of windows of each stretch.

    A stretch has at most as many windows as can share one place in the text,
    so text that repeats one short pattern is cut as well.
    """
    wanted = length - GRAM + 1
    sizes = np.array([len(text) for text in texts])
    ends = np.cumsum(sizes)
    if not len(ends) or ends[-1] < length:
        return (np.zeros(0, np.int64),) * 4
    anchors = _sliding(np.minimum, _gram_hashes(np.frombuffer(b"".join(texts), np.uint8)), wanted)
    new = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
    first, last = ends - sizes, ends - length + 1  # windows of each text, those of short texts left out
    long = sizes >= length
    new[first[long]] = new[last[long]] = True
    start = np.flatnonzero(new)
    start, count = start[:-1], np.diff(start)
    text = np.searchsorted(ends, start, "right")
    inside = long[text] & (start < last[text])
    start, count, text = start[inside], count[inside], text[inside]
    if (parts := -(-count // wanted)).max(initial=0) > 1:
        number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        start, text = np.repeat(start, parts) + number * wanted, np.repeat(text, parts)
        count = np.minimum(wanted, np.repeat(count, parts) - number * wanted)
    return text, anchors[start].view(np.int64), start - first[text], count


def _anchors(texts: DataFrame, length: int) -> DataFrame:
    """All anchors, once for each of their places."""

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches, "text", SLICE):
            yield pd.DataFrame({"anchor": anchors_of([text.encode() for text in batch["text"]], length)})

    return texts.select("text").mapInPandas(anchors, "anchor long")


def _stretches(texts: DataFrame, length: int) -> DataFrame:
    """Every stretch with a hash of its bytes."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches, "text", SLICE):
            data = [text.encode() for text in batch["text"]]
            text, anchor, start, count = stretches(data, length)
            spans = zip(text.tolist(), start.tolist(), (start + count + length - 1).tolist())
            content = np.fromiter((xxhash.xxh64_intdigest(data[t][a:b]) for t, a, b in spans), np.uint64, len(text)).view(np.int64)
            place, version = (batch[c].to_numpy()[text] for c in ("place", "version"))
            yield pd.DataFrame({"anchor": anchor, "content": content, "place": place, "version": version, "start": start, "count": count})

    return texts.mapInPandas(rows, "anchor long, content long, place long, version long, start int, count int")


def _with_bytes(kinds: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """``anchor``, ``content``, ``copies`` and the ``data`` of every kind of stretch, read where it first occurs."""
    wanted = ["anchor", "content", "copies", "start", "count"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        press, numbers, data = zstandard.ZstdDecompressor(), [], []

        def rows() -> pd.DataFrame:
            anchor, content, copies = map(np.concatenate, zip(*numbers))
            return pd.DataFrame({"anchor": anchor, "content": content, "copies": copies, "data": data})

        for batch in batches:
            for text, anchor, content, copies, start, count in zip(*(batch[c] for c in ["text", *wanted])):
                text = press.decompress(text)
                numbers.append((anchor, content, copies))
                data += [text[a:b] for a, b in zip(start.tolist(), (start + count + length - 1).tolist())]
                if len(data) >= STRETCHES_AT_ONCE:
                    yield rows()
                    numbers, data = [], []
        if data:
            yield rows()

    rows = kinds.select("anchor", "content", "copies", "first.*")
    by_text = rows.groupBy("place", "version").agg(F.collect_list(F.struct(*wanted)).alias("w")).select("place", "version", *(F.col(f"w.{c}") for c in wanted))
    joined = texts.select("place", "version", packed("text").alias("text")).join(by_text, ["place", "version"])
    return joined.select("text", *wanted).mapInPandas(cut, "anchor long, content long, copies long, data binary")


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of true values."""
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2] - edges[::2]


def repeated_windows(data: list[bytes], copies: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Windows that occur more than once among some stretches, each counted with its copies: stretch, first window, number of windows."""
    sizes = np.array([len(d) for d in data])
    counts = sizes - length + 1
    stretch = np.repeat(np.arange(len(data)), counts)
    number = np.arange(len(stretch)) - (np.cumsum(counts) - counts)[stretch]
    ranks = window_ranks(np.frombuffer(b"".join(data), np.uint8), (np.cumsum(sizes) - sizes)[stretch] + number, length)
    repeated = np.bincount(ranks, copies[stretch])[ranks] > 1
    start = np.flatnonzero(repeated & ((number == 0) | ~np.append(False, repeated[:-1])))
    end = np.flatnonzero(repeated & (np.append(number[1:] == 0, True) | ~np.append(repeated[1:], False)))
    return stretch[start], number[start], end - start + 1


def _sorted_buckets(kinds: DataFrame, length: int) -> DataFrame:
    """The repeated windows of every kind of stretch, found by sorting one block of buckets at a time."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, last = [], 0, None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if size >= BLOCK and row.anchor != last:
                    yield pd.DataFrame(held)
                    held, size = [], 0
                held.append(row)
                size, last = size + len(row.data), row.anchor
        if held:
            yield pd.DataFrame(held)

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(batches):
            stretch, first, windows = repeated_windows(block["data"].tolist(), block["copies"].to_numpy(), length)
            yield block[["anchor", "content"]].iloc[stretch].assign(first_window=first, windows=windows)

    return kinds.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(sort, REPEATED)


def _counted_windows(kinds: DataFrame, length: int) -> DataFrame:
    """The same for crowded buckets: each window is a row, and rows of equal hashes are counted over many tasks."""

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                hashes = [xxhash.xxh64_intdigest(row.data[i : i + length]) for i in range(len(row.data) - length + 1)]
                window = np.array(hashes, np.uint64).view(np.int64)
                yield pd.DataFrame({"anchor": row.anchor, "content": row.content, "copies": row.copies, "start": range(len(window)), "window": window})

    rows = reliable_checkpoint(kinds.mapInPandas(windows, "anchor long, content long, copies long, start int, window long"))
    repeated = rows.groupBy("window").agg(F.sum("copies").alias("total")).where("total > 1").select("window")
    return rows.join(repeated, "window").select("anchor", "content", F.col("start").alias("first_window"), F.lit(1).alias("windows"))


def _repeated_ranges(texts: DataFrame, length: int, bucket: int) -> DataFrame:
    """``starts`` and ``counts`` of repeated windows for each ``place`` and ``version`` with any."""
    shared = reliable_checkpoint(_anchors(texts, length).groupBy("anchor").count().where("count > 1").select("anchor"))
    path = new_run_dir(texts.sparkSession, "byte-repeats") + "/stretches"
    _stretches(texts, length).join(shared, "anchor").write.parquet(path)
    found = texts.sparkSession.read.parquet(path)
    kinds = found.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("place", "version", "start", "count")).alias("first"))
    kinds = reliable_checkpoint(kinds.withColumn("kinds", F.count("*").over(Window.partitionBy("anchor"))))
    # Where all stretches of a bucket are equal, there is nothing to sort: every window has its copies.
    equal, busy = F.expr("kinds = 1 and copies > 1"), F.col("kinds") > bucket // (2 * length)
    repeated = _sorted_buckets(_with_bytes(kinds.where(~equal & ~busy), texts, length), length)
    if not kinds.where(busy).isEmpty():
        repeated = repeated.unionByName(_counted_windows(_with_bytes(kinds.where(busy & ~equal), texts, length), length))
    whole = kinds.where(equal).select("anchor", "content", F.lit(0).alias("first_window"), F.col("first.count").alias("windows"))
    repeated = reliable_checkpoint(repeated.unionByName(whole))
    placed = found.join(repeated, ["anchor", "content"]).select("place", "version", (F.col("start") + F.col("first_window")).alias("start"), "windows")
    ranges = placed.groupBy("place", "version").agg(F.collect_set(F.struct("start", "windows")).alias("r"))
    return ranges.select("place", "version", F.col("r.start").alias("starts"), F.col("r.windows").alias("counts"))


def covered_bytes(size: int, starts: np.ndarray | None, counts: np.ndarray | None, length: int) -> np.ndarray:
    """Which bytes of a text lie in a window of the given ranges."""
    change = np.zeros(size + 1, np.int64)
    if starts is not None:
        np.add.at(change, starts, 1)
        np.add.at(change, starts + counts + length - 1, -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeated_bytes(
    docs: DataFrame, *, length: int = 400, id_col: str = "doc_id", text_col: str = "text", bucket: int = BUCKET
) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts anywhere else in the corpus.

    Texts count as UTF-8, strings never reach across documents, and every
    occurrence is removed, the first one too.  Returns one row per row of
    ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (start and
    length of each maximal removed run) and ``kept``, the bytes left over, which
    may cut a character in two.  A null text is empty.  Rows that are equal in
    id and text are still two documents, so they lose all their long strings.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    place = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    texts = docs.select(place.alias("place"), F.xxhash64(text).alias("version"), text.alias("text"))
    ranges = _repeated_ranges(texts, length, bucket)

    @F.pandas_udf("n_bytes long, n_removed long, spans array<struct<start:long,length:long>>, kept binary")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        press = zstandard.ZstdDecompressor()
        for rows, starts, counts in batches:
            done = []
            for data, start, count in zip(map(press.decompress, rows), starts, counts):
                removed = covered_bytes(len(data), start, count, length)
                kept = np.frombuffer(data, np.uint8)[~removed].tobytes()
                spans = [{"start": a, "length": n} for a, n in zip(*(edge.tolist() for edge in runs(removed)))]
                done.append((len(data), len(data) - len(kept), spans, kept))
            yield pd.DataFrame(done, columns=["n_bytes", "n_removed", "spans", "kept"])

    keyed = docs.select(F.col(id_col).cast("long").alias("doc_id"), place.alias("place"), F.xxhash64(text).alias("version"), packed(text).alias("text"))
    joined = keyed.join(ranges, ["place", "version"], "left")
    return joined.select("doc_id", cut.asNondeterministic()("text", "starts", "counts").alias("cut")).select("doc_id", "cut.*")
