"""Language of a document by the rank order of its most frequent n-grams.

A profile is a language's most frequent n-grams, most frequent first.  A
document gets the language whose ranks are least out of place beside its own.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hygrolake.llm.batches import in_slices
from hygrolake.session import reliable_checkpoint

UNKNOWN = "und"
GRAMS = (1, 2, 3)
PROFILE = 400  # n-grams per language
COMPARED = 300  # n-grams per document
LEARNED_PER_LANGUAGE = 5_000  # documents; the bound on what profiles are learned from


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text as numbers, and how often each occurs.

    Letters count in lower case; whatever stands between words counts as one space.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    letter = _letters()[points]
    points = np.where(letter, points, 0)[letter | np.concatenate([[True], letter[:-1]])]
    points = np.concatenate([[0], points, [0]]) if len(points) and points[-1] else np.concatenate([[0], points])
    grams = [np.zeros(0, np.int64)]
    code = np.zeros(len(points), np.int64)
    for size in range(1, max(GRAMS) + 1):
        code = code[: len(points) - size + 1] << 21 | points[size - 1 :]
        if size in GRAMS:
            grams.append(code[code > 0])
    return np.unique(np.concatenate(grams), return_counts=True)


def most_frequent(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams, in order; ties by n-gram."""
    if len(codes) > 4 * size:
        enough = counts >= np.partition(counts, -size)[-size]
        codes, counts = codes[enough], counts[enough]
    return codes[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(docs: DataFrame, *, learn: Column, text_col: str, lang_col: str, per_language: int = LEARNED_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """Profiles of all languages among the rows where ``learn`` holds.

    A language is a distinct value of ``lang_col``; there should be hundreds at
    most.  All rows are counted; of a language with more than ``per_language``
    documents, about that many are learned from, chosen by their texts' hashes.
    """
    known = docs.where(learn & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")
    )
    sizes = {row.lang: row["count"] for row in known.groupBy("lang").count().orderBy("lang").collect()}
    if not sizes:
        return {}
    chance = F.element_at(F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)]), F.col("lang"))
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003.0 < chance)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches, "text"):
            for lang, texts in batch.groupby("lang")["text"]:
                codes, counts = gram_counts("\n".join(texts))
                yield pd.DataFrame({"lang": lang, "gram": codes, "n": counts})

    counted = sample.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    grams = reliable_checkpoint(counted)
    top = {lang: grams.where(F.col("lang") == lang).orderBy(F.desc("n"), "gram").limit(PROFILE).collect() for lang in sizes}
    return {lang: np.array([row.gram for row in rows], np.int64) for lang, rows in top.items()}


class Profiles:
    """Compares documents with every language at once."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.languages = list(profiles)
        self.grams = np.unique(np.concatenate([np.zeros(0, np.int64), *profiles.values()]))
        self.ranks = np.full((len(profiles), len(self.grams) + 1), -1)
        for row, grams in zip(self.ranks, profiles.values()):
            row[np.searchsorted(self.grams, grams)] = np.arange(len(grams))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and a score from 0 (another is as near) to 1."""
        ranked = most_frequent(*gram_counts(text), COMPARED) if text else ()
        if not len(ranked) or not self.languages:
            return UNKNOWN, 0.0
        found = np.searchsorted(self.grams, ranked)
        found[(found == len(self.grams)) | (self.grams[np.minimum(found, len(self.grams) - 1)] != ranked)] = len(self.grams)
        ranks = self.ranks[:, found]
        distance = np.where(ranks < 0, PROFILE, np.abs(ranks - np.arange(len(ranked)))).sum(1)
        order = np.argsort(distance, kind="stable")
        if len(order) == 1:
            return self.languages[0], 1.0 - float(distance[0]) / (PROFILE * len(ranked))
        return self.languages[order[0]], 1.0 - float(distance[order[0]]) / max(1.0, float(distance[order[1]]))


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], *, text_col: str = "text", language_col: str = "language") -> DataFrame:
    """``docs`` with the struct ``language_col`` (``name``, ``score``), which replaces a column of that name.

    The whole text is compared.  A null text and one without letters get
    ``und`` and score 0, as does every text when there are no profiles.
    """

    @F.pandas_udf("name string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = Profiles(profiles)
        for texts in batches:
            yield pd.DataFrame([known.predict(text) for text in texts], columns=["name", "score"])

    return docs.withColumn(language_col, predict.asNondeterministic()(F.col(text_col)))
