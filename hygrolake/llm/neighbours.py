"""Each document beside the next one in descending id order, without one global sort in a single task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOWEST = -(2**63)


def with_next_text(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", accuracy: int = 10_000) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``: the text after it in descending id order; after the last, the first.

    Ids are cut into ranges at quantiles that are ids of the table, so the
    first document of every range is known beforehand.  Copied to the end of
    the range before, it lets each range find its neighbours alone.  Null ids
    come last, null texts are empty, and equal ids follow in the order of
    their texts' hashes.  A single document is its own neighbour.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(LOWEST)).alias("place"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / ranges for i in range(1, ranges + 1)]
    quantiles, highest = rows.agg(F.percentile_approx("place", steps, accuracy), F.max("place")).first()
    tops = sorted({*(quantiles or []), highest or 0})
    known = F.array(*[F.lit(t) for t in tops])
    # The range of a row: how many range tops lie below its id, found in two steps.  The top range comes first in the order.
    step = math.isqrt(len(tops)) + 1
    coarse = F.size(F.filter(F.array(*[F.lit(t) for t in tops[step - 1 :: step]], F.lit(highest or 0)), lambda t: t < F.col("place")))
    place = coarse * step + F.size(F.filter(F.slice(known, coarse * step + 1, step), lambda t: t < F.col("place")))
    before = F.when(place == len(tops) - 1, F.lit(-1)).otherwise(place + 1)
    copies = F.when(F.array_contains(known, F.col("place")), F.array(place, before)).otherwise(F.array(place))
    dealt = rows.select("*", F.posexplode(copies).alias("copy", "range"))
    # The very first document closes the lowest range, after all of its own rows.
    closing = F.col("range") == -1
    dealt = dealt.select(
        "doc_id", "place", "text", "copy", F.when(closing, 0).otherwise(F.col("range")).alias("range"), closing.alias("closing")
    )
    order = Window.partitionBy("range").orderBy("closing", F.desc("place"), F.xxhash64("text"))
    return dealt.withColumn("next_text", F.lead("text").over(order)).where("copy = 0").select("doc_id", "text", "next_text")
