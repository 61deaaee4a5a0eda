"""Bottom-k sketches of word shingles.

A sketch is the sorted array of the k smallest 64-bit hashes among a text's
distinct shingles.  Sketches of parts merge into the sketch of the whole, and
estimate resemblance, containment and the number of distinct shingles.  All of
it is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
HASH_RANGE = 2.0**64


def with_sketch(df: DataFrame, text_col: str, out: str, *, shingle: int = SHINGLE_WORDS, k: int = SKETCH_SIZE) -> DataFrame:
    """Add ``out``: the bottom-k sketch of ``text_col``.

    Words are runs of characters other than white space.  A text with fewer
    than ``shingle`` words has one shingle, its whole word sequence; a null
    text or one without words has an empty sketch.
    """
    words = f"_{out}_words"
    df = df.withColumn(words, F.transform(F.filter(F.split(F.col(text_col), r"\s+"), lambda w: w != ""), lambda w: F.xxhash64(w)))
    hashes = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - shingle, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(F.col(words), i + n) for n in range(shingle)]),
    )
    sketch = F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)
    empty = F.array().cast("array<long>")
    return df.withColumn(out, F.when(F.size(words) > 0, sketch).otherwise(empty)).drop(words)


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of both parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of distinct shingles that both texts have, of all that either has.

    Two empty sketches resemble each other fully, an empty one and any other not at all.
    """
    both = merge(a, b, k)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    reach = (F.element_at(sketch, -1).cast("double") + HASH_RANGE / 2) / HASH_RANGE
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise((k - 1) / reach)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 for an empty ``a``."""
    union = distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), resemblance(a, b, k) * union / distinct_shingles(a, k)))


def merge_groups(df: DataFrame, group_col: str, sketch_col: str, k: int = SKETCH_SIZE) -> DataFrame:
    """One sketch per group (``group_col``, ``sketch``), for groups of any size.

    Tasks drop repeated hashes and all but their k smallest per group before
    anything is shuffled.
    """
    hashes = df.select(group_col, F.explode(sketch_col).alias("hash")).distinct()
    lowest = F.row_number().over(Window.partitionBy(group_col).orderBy("hash"))
    kept = hashes.withColumn("place", lowest).where(F.col("place") <= k)
    return kept.groupBy(group_col).agg(F.sort_array(F.collect_list("hash")).alias("sketch"))


def fingerprint_text(sketch: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal, in order."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.hex(h))), " ")
