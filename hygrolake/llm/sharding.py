"""Byte-bounded shards by extendible hashing.

A document's 64-bit hash decides its shard.  A directory entry is a prefix of
hash bits; an entry that holds more than the byte limit is split on its next
bit, all others stay as shallow as they are.  Only sizes travel: the text is
read once for its length and hash, and never shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hygrolake.session import reliable_checkpoint

HASH_BITS = 64


def _prefix(bits: int):
    """The first ``bits`` bits of the hash as a number."""
    return F.lit(0).cast("long") if bits == 0 else F.expr(f"shiftrightunsigned(hash, {HASH_BITS - bits})")


def _directory(rows: DataFrame, start: int, stop: int, limit: int) -> DataFrame:
    """Entries of depth ``start`` to ``stop`` bits that need no further split, one row per ``cell`` of ``stop`` bits.

    An entry is complete when its bytes fit the limit or when all its rows
    share one hash, which no further bit can separate.
    """
    cells = rows.groupBy(_prefix(stop).alias("cell")).agg(
        F.sum("bytes").alias("bytes"), F.count("*").alias("docs"), F.min("hash").alias("low"), F.max("hash").alias("high")
    )
    levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(start), F.lit(stop)))).withColumn(
        "prefix", F.when(F.col("depth") == 0, F.lit(0).cast("long")).otherwise(F.expr(f"shiftrightunsigned(cell, {stop} - depth)"))
    )
    complete = (
        levels.groupBy("depth", "prefix")
        .agg(F.sum("bytes").alias("shard_bytes"), F.sum("docs").alias("shard_docs"), F.min("low").alias("low"), F.max("high").alias("high"))
        .where((F.col("shard_bytes") <= limit) | (F.col("low") == F.col("high")))
    )
    shallowest = F.min_by(F.struct("depth", "prefix", "shard_bytes", "shard_docs"), "depth").alias("entry")
    return levels.select("cell", "depth", "prefix").join(complete, ["depth", "prefix"]).groupBy("cell").agg(shallowest)


def shard_documents(
    docs: DataFrame, *, limit_bytes: int, id_col: str = "doc_id", text_col: str = "text", spare_bits: int = 3
) -> DataFrame:
    """Assign every document to a shard of at most ``limit_bytes`` bytes of UTF-8 text.

    Returns one row per input row: ``doc_id``, ``bytes``, ``shard`` (the
    entry's bits as text, empty for the undivided root), ``depth``,
    ``shard_bytes``, ``shard_docs`` and ``fits``.  The hash covers id and
    text, so one id with many texts still splits.  Null texts count as empty.
    ``fits`` is false only where no split can help: a single document above
    the limit, or fully identical rows that exceed it together.  An empty
    table gives an empty result.

    ``spare_bits`` is how many bits beyond an even division are tried at once;
    entries still too large go through another pass with further bits.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = reliable_checkpoint(
        docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("bytes"), F.xxhash64(F.col(id_col), text).alias("hash"))
    )
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    start, done = 0, None
    stop = min(HASH_BITS - 1, max(1, math.ceil(math.log2(max(1, total / limit_bytes))) + spare_bits))
    while True:
        directory = reliable_checkpoint(_directory(rows, start, stop, limit_bytes))
        keyed = rows.withColumn("cell", _prefix(stop))
        placed = keyed.join(directory, "cell").select("doc_id", "bytes", "entry.*")
        done = placed if done is None else done.unionByName(placed)
        rest = keyed.select("cell").distinct().join(directory, "cell", "left_anti")
        if stop == HASH_BITS or rest.isEmpty():
            break
        rows = reliable_checkpoint(keyed.join(directory, "cell", "left_anti").drop("cell"))
        start, stop = stop + 1, min(HASH_BITS, stop + 8)
    return done.select(
        "doc_id",
        "bytes",
        F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(bin(prefix), depth, '0')")).alias("shard"),
        "depth",
        "shard_bytes",
        "shard_docs",
        (F.col("shard_bytes") <= limit_bytes).alias("fits"),
    )
