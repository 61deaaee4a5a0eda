"""The prefix trie of conversations: which openings they share, and what storing each opening once would save.

Conversations become sequences of turn numbers, sorted into ranges over many
tasks.  A task lays a slice of them out as a padded matrix.  Where a column
first differs from the row above, a node starts, and sums between such places
give the figures of all nodes of all depths together.  Only nodes at the edges
of slices can have more members elsewhere; their parts are added up at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hygrolake.session import reliable_checkpoint

SLICE_CELLS = 1 << 21  # of one padded matrix, unless a single conversation is longer
LOWEST = -(2**63)  # pads short rows, so that they sort first
NODE = (
    "depth long, key long, parent_key long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string, open boolean"
)


def sequence_nodes(
    turns: list[np.ndarray], sizes: list[np.ndarray], conv_ids: np.ndarray, copies: np.ndarray, ends: np.ndarray, following: np.ndarray | None
) -> pd.DataFrame:
    """All trie nodes of some distinct sequences, in any order; ``following`` is the sequence after them in a longer table, if any.

    Nodes that may have members before or after these sequences are ``open``.
    """
    lengths = np.array([len(t) for t in turns]) + 1  # the root is a turn that all begin with
    inside = np.arange(lengths.max()) < lengths[:, None]
    matrix, width = np.full(inside.shape, LOWEST), np.zeros(inside.shape, np.int64)
    matrix[:, 0] = 0
    matrix[:, 1:][inside[:, 1:]], width[:, 1:][inside[:, 1:]] = np.concatenate(turns), np.concatenate(sizes)
    order = np.lexsort(matrix.T[::-1])
    matrix, width, inside, lengths = matrix[order], width[order], inside[order], lengths[order]
    conv_ids, copies, ends = conv_ids[order], copies[order], ends[order]

    changed = np.ones(matrix.shape, bool)
    changed[1:] = np.logical_or.accumulate(matrix[1:] != matrix[:-1], axis=1)
    next_shares = 0  # leading turns, the root included, that the row after the last one shares with it
    if following is not None:
        both = min(lengths[-1] - 1, len(following))
        next_shares = 1 + int(np.logical_and.accumulate(matrix[-1, 1 : both + 1] == following[:both]).sum())
    shared = np.append((~changed[1:]).sum(1), next_shares)
    last_of_node = inside & (np.arange(inside.shape[1]) >= shared[:, None])

    # Cells in order of depth, then row: the members of a node lie together and begin at a changed cell.
    cells = inside.T
    starts = np.flatnonzero(changed.T[cells])
    total = lambda values: np.add.reduceat(np.broadcast_to(values, inside.shape).T[cells].astype(np.int64), starts)
    from_here = lambda values: values[:, ::-1].cumsum(1)[:, ::-1]
    depth, row = (place[starts] for place in np.nonzero(cells))
    node_at = np.zeros(inside.shape, np.int64)
    node_at.T[cells] = np.cumsum(changed.T[cells]) - 1
    parent = node_at[row, np.maximum(depth - 1, 0)]
    is_open = np.zeros(len(starts), bool)
    is_open[node_at[0, : lengths[0]]] = is_open[node_at[-1, :next_shares]] = True

    factors = np.cumprod(np.full(inside.shape[1], 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)
    hashed = np.cumsum(matrix.view(np.uint64) * factors, axis=1, dtype=np.uint64)
    key = ((hashed ^ (hashed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)).view(np.int64)[row, depth]
    lowest = np.minimum.reduceat(np.broadcast_to(conv_ids[:, None], inside.shape).T[cells], starts)
    return pd.DataFrame(
        {
            "depth": depth,
            "key": key,
            "parent_key": key[parent],
            "conv_id": lowest,
            "parent_conv_id": pd.Series(lowest[parent], dtype="Int64").mask(is_open[parent]),
            "n_convs": total(copies[:, None]),
            "n_children": total(np.pad(last_of_node[:, 1:], ((0, 0), (0, 1)))),
            "n_leaves": total((shared < lengths)[:, None]),
            # Every member's text from this depth on, less each node's text once.
            "saved_tokens": total(from_here(width * (copies[:, None] - last_of_node))),
            "ends_sha256": np.where(lengths[row] == depth + 1, ends[row], None),
            "open": is_open,
        }
    )


def _ends(sequences: DataFrame) -> DataFrame:
    """``ends_sha256`` of each ``key``: a digest of the ids of all its conversations, however many, read in order."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, state = None, None
        for batch in batches:
            done = []
            keys, ids = batch["key"].to_numpy(), batch["conv_id"].tolist()
            bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for start, end in zip(bounds, bounds[1:]):
                joined = ",".join(map(str, ids[start:end])).encode()
                if state is not None and keys[start] == last:
                    state.update(b"," + joined)
                    continue
                if state is not None:
                    done.append((last, state.hexdigest()))
                last, state = int(keys[start]), hashlib.sha256(joined)
            yield pd.DataFrame(done, columns=["key", "ends_sha256"])
        if state is not None:
            yield pd.DataFrame({"key": [last], "ends_sha256": [state.hexdigest()]})

    rows = sequences.select("key", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
    return rows.mapInPandas(digest, "key long, ends_sha256 string")


def conversation_nodes(
    turns: DataFrame,
    *,
    id_col: str = "conv_id",
    place_col: str = "place",
    role_col: str = "role",
    text_col: str = "text",
    slice_cells: int = SLICE_CELLS,
) -> DataFrame:
    """Every node of the trie of conversations: each distinct sequence of the first turns of any of them.

    ``turns`` has one row per turn; ``place_col`` orders the turns of a
    conversation, ties by the turns' hashes.  A row without place adds no turn,
    so it can stand for a conversation that has none.  Null roles and texts are
    empty, and turns are equal if role and text are.  Rows without id take no
    part; an empty table has no nodes.

    Returns per node: ``conv_id`` (its smallest member), ``depth`` (0 for the
    root), ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes in its subtree, itself included),
    ``saved_tokens`` (over its subtree, the characters of each node's last text
    times its members but one) and ``ends_sha256`` (of the comma-joined ids of
    the conversations that end here).  A conversation's turns are numbers of 16
    bytes and must fit a task together.
    """
    spark = turns.sparkSession
    blank = lambda name: F.coalesce(F.col(name), F.lit(""))
    turn = F.struct(F.col(place_col).alias("place"), F.xxhash64(blank(role_col), blank(text_col)).alias("turn"), F.length(blank(text_col)).alias("size"))
    rows = turns.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("conv_id"), F.when(F.col(place_col).isNotNull(), turn).alias("t"))
    sequences = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    sequences = reliable_checkpoint(sequences.select("conv_id", F.xxhash64("t.turn").alias("key"), F.col("t.turn").alias("turns"), F.col("t.size").alias("sizes")))
    distinct = sequences.groupBy("key").agg(
        F.first("turns").alias("turns"), F.first("sizes").alias("sizes"), F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")
    )
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = distinct.join(_ends(sequences), "key").drop("key").repartitionByRange(shards, "turns").sortWithinPartitions("turns")
    ordered = reliable_checkpoint(ordered)
    # The first sequence of every shard, which tells the shard before where its last nodes end.
    firsts = {r.shard: np.array(r.first, np.int64) for r in ordered.groupBy(F.spark_partition_id().alias("shard")).agg(F.min("turns").alias("first")).collect()}

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def of_slice(rows: list, following: np.ndarray | None) -> pd.DataFrame:
            turns, sizes, conv_ids, copies, ends = zip(*rows)
            return sequence_nodes(list(turns), list(sizes), np.array(conv_ids), np.array(copies), np.array(ends, object), following)

        held, longest = [], 0
        for batch in batches:
            for row in zip(*(batch[c] for c in ("turns", "sizes", "conv_id", "copies", "ends_sha256"))):
                if held and (len(held) + 1) * (max(longest, len(row[0])) + 1) > slice_cells:
                    yield of_slice(held, row[0])
                    held, longest = [], 0
                held.append(row)
                longest = max(longest, len(row[0]))
        if held:
            later = [shard for shard in firsts if shard > TaskContext.get().partitionId()]
            yield of_slice(held, firsts[min(later)] if later else None)

    found = reliable_checkpoint(ordered.mapInPandas(nodes, NODE))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = found.where("open").groupBy("depth", "key").agg(
        F.min("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256")
    )
    merged = reliable_checkpoint(merged)
    parents = merged.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("parent_key"), F.col("conv_id").alias("open_parent"))
    every = found.where("not open").drop("open").unionByName(merged, allowMissingColumns=True)
    return every.join(parents, ["depth", "parent_key"], "left").select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "open_parent")).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
