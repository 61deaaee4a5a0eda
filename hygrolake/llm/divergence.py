"""How the words of each source differ from those of the other sources of its language.

A translation table turns a text into lower-case words and blanks in one pass
over its bytes, and a counter per document gives word frequencies and document
counts.  Only counts travel: one row per language, source and word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hygrolake.session import reliable_checkpoint

# Letters and all bytes of other characters stay, A-Z in lower case; everything else separates words.
WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))
HELD_WORDS = 500_000  # counts that a task keeps before it hands them on
ONE_DOC = 1 << 36  # kept counts are occurrences plus this for every document, so that one look-up adds both
SCALE = 1_000_000_000
SMOOTHING = 5


def count_words(docs: DataFrame) -> DataFrame:
    """``n`` occurrences and ``docs`` containing documents per ``lang``, ``source`` and ``term``, in parts to be added up.

    ``docs`` has ``lang``, ``source`` and the ``text`` as bytes.  A row without term stands for each group.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = defaultdict(lambda: defaultdict(int))

        def rows() -> Iterator[pd.DataFrame]:
            for (lang, source), counts in found.items():
                both = np.fromiter(counts.values(), np.int64, len(counts))
                terms = [None, *(term.decode() for term in counts)]
                yield pd.DataFrame({"lang": lang, "source": source, "term": terms, "n": np.append(0, both % ONE_DOC), "docs": np.append(0, both // ONE_DOC)})

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                counts = found[lang, source]
                for word, n in Counter(text.translate(WORDS).split()).items():
                    counts[word] += n + ONE_DOC
            if sum(map(len, found.values())) > HELD_WORDS:
                yield from rows()
                found.clear()
        yield from rows()

    return docs.mapInPandas(count, "lang string, source string, term string, n long, docs long")


def _share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a word in billionths, rounded down, plus one."""
    scaled = (count + SMOOTHING).cast("decimal(28,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", scaled, (total + SMOOTHING * terms).cast("decimal(28,0)")) + 1


def _distances(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """Summed differences of the shares of all kept words, per pair ``a``, ``b`` of source numbers of a ``lang``.

    Words that a source lacks are never stored: they all have the share of a word that occurs nowhere.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                absent = np.asarray(rows["absent"].iloc[0], np.int64)
                for first in range(0, len(rows), 1000):
                    some = rows["found"].iloc[first : first + 1000]
                    shares = np.tile(absent, (len(some), 1))
                    for row, found in zip(shares, some):
                        for cell in found:
                            row[cell["number"]] = cell["share"]
                    sums = total.setdefault(lang, np.zeros((len(absent), len(absent)), np.int64))
                    for number, own in enumerate(shares.T):
                        sums[number] += np.abs(shares - own[:, None]).sum(0)
        for lang, sums in total.items():
            a, b = np.indices(sums.shape)
            yield pd.DataFrame({"lang": lang, "a": a.ravel(), "b": b.ravel(), "value": sums.ravel()})

    absent = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("number", "absent"))).alias("every"))
    words = cells.groupBy("lang", "term").agg(F.collect_list(F.struct("number", "share")).alias("found"))
    rows = words.join(absent, "lang").select("lang", "found", F.col("every.absent").alias("absent"))
    return rows.mapInPandas(measure, "lang string, a int, b int, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def audit_sources(
    docs: DataFrame, *, min_docs: int = 30, top: int = 50, text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """Compare the word shares of every source with those of its language's other sources and of the whole language.

    Words are runs of letters, case ignored in A-Z; a language keeps those in
    at least ``min_docs`` of its documents.  Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank`` (from 1, by descending value,
    then by item): the part ``pair`` holds every other source of the language
    and the summed difference of all shares, the part ``term`` the ``top``
    words that the source uses more than its language does.  Shares are
    smoothed and counted in billionths, in exact integers.  Null texts,
    languages and sources are empty strings; a source without kept words has
    only pairs.  A language's sources are compared in memory, which takes room
    for as many numbers as the result has pairs.
    """
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    texts = docs.select(blank(lang_col).alias("lang"), blank(source_col).alias("source"), blank(text_col).cast("binary").alias("text"))
    # Tasks have added up their counts, so rows go straight to their words, and few words are common enough to stay.
    counts = count_words(texts).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    word = Window.partitionBy("lang", "term")
    counts = counts.select("lang", "term", "source", "n", F.sum("n").over(word).alias("lang_n"), F.sum("docs").over(word).alias("docs"))
    counts = reliable_checkpoint(counts.where(F.col("term").isNull() | (F.col("docs") >= min_docs)).drop("docs"))
    cells = counts.where("term is not null")
    langs = cells.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n")).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where("term is null").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = groups.na.fill(0, ["total", "terms", "lang_total"]).select("lang", "source", "total", "terms", "lang_total", number.alias("number"))
    # Without any kept word there is no share to compute.
    absent = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms")))
    groups = reliable_checkpoint(groups.withColumn("absent", absent))
    shares = cells.join(groups, ["lang", "source"]).select(
        "lang",
        "source",
        "term",
        "number",
        _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_share"),
    )
    shares = reliable_checkpoint(shares)

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))

    own, other = groups.select("lang", "source", F.col("number").alias("a")), groups.select("lang", F.col("source").alias("item"), F.col("number").alias("b"))
    pairs = own.join(other, "lang").where("a <> b").join(_distances(shares, groups), ["lang", "a", "b"], "left").na.fill(0, ["value"])
    above = shares.where("share > lang_share").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    return ranked(pairs, "pair").unionByName(ranked(above, "term").where(F.col("rank") <= top))
