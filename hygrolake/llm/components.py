"""Connected components of a graph that only ever exists as a DataFrame.

Rounds of two steps turn every component into a star around its smallest
node: first each node's larger neighbours, then its smaller ones, are linked to
the smallest neighbour.  The number of rounds grows with the logarithm of the
longest path.  Each round is written to the checkpoint folder, so a lost
executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hygrolake.session import reliable_checkpoint


def _relink(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node of its neighbourhood."""
    if larger:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    # Written out, so that the join below can split the links of a node that has very many.
    lowest = reliable_checkpoint(links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low")))
    joined = links.join(lowest, "a")
    if larger:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(lowest.select("a", F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, for every node that has a link.

    ``links`` has two columns of one comparable type, ``a`` and ``b``; their
    order, repeated links and links of a node to itself do not matter.
    """
    links = reliable_checkpoint(links.where("a <> b").distinct())
    state = None
    while True:
        links = reliable_checkpoint(_relink(links, larger=True))
        links = reliable_checkpoint(_relink(links, larger=False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
