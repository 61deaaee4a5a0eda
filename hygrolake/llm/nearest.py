"""Exact top-k search by inner product, with a KD-tree in every shard of vectors.

Each batch of rows that a task reads is a shard.  Median splits sort it into
boxes; the best score that a box can offer a query bounds the search.  Queries
open their boxes best first and stop when none is left that could beat the k-th
score they have.  That score is handed on from shard to shard.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hygrolake.session import reliable_checkpoint

QUERIES_AT_ONCE = 16_384  # the bound on the queries sent to all tasks together
LEAF_ROWS = 256
LARGEST = 2**62  # components and scores must stay below this
NO_SCORE = -LARGEST


def quantize(vectors: DataFrame, *, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector``: every component times ``scale``, rounded down.

    Rows without id take no part, nor do vectors that are null or empty or hold
    a null, NaN or infinity.  A component of 2**62 or more ends the job with an error.
    """
    finite = F.forall(vector_col, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < math.inf), F.lit(False)))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & finite)
    too_large = F.raise_error(F.lit("a vector's component is too large for integer scores"))
    scaled = F.transform(vector_col, lambda x: x.cast("double") * scale)
    whole = F.transform(scaled, lambda x: F.when(F.abs(x) < float(LARGEST), F.floor(x)).otherwise(too_large))
    return rows.select(F.col(id_col).cast("long").alias("vec_id"), whole.alias("vector"))


def leaves(rows: np.ndarray, size: int = LEAF_ROWS) -> list[np.ndarray]:
    """Row numbers of the KD-tree's leaves: halves at the median of the widest dimension, again and again."""
    done, todo = [], [np.arange(len(rows))]
    while todo:
        part = todo.pop()
        if len(part) <= size:
            done.append(part)
            continue
        own = rows[part]
        order = np.argpartition(own[:, np.argmax(own.max(0) - own.min(0))], len(part) // 2)
        todo += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
    return done


def _scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer inner products; in floating point where every sum is exact there too, in unbounded integers where 64 bits might not do."""
    largest = int(np.abs(queries).max(initial=0)) * int(np.abs(rows).max(initial=0)) * rows.shape[1]
    if largest < 2**53:
        return (queries.astype(float) @ rows.T.astype(float)).astype(np.int64)
    return queries @ rows.T if largest < LARGEST else queries.astype(object) @ rows.T.astype(object)


class TopK:
    """The best rows so far of a set of queries of one length."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self._clear()
        self.floor = np.full(len(ids), NO_SCORE)  # no k-th score is below this

    def _clear(self) -> None:
        self.scores = np.full((len(self.ids), self.k), NO_SCORE)
        self.found = np.zeros((len(self.ids), self.k), np.int64)

    def for_task(self) -> TopK:
        """The same queries without any rows found.

        The floor stays shared: what one task finds bounds the k-th score of
        the whole table, so later tasks of the same process may start from it.
        """
        own = copy.copy(self)
        own._clear()
        return own

    def _offer(self, who: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        scores = _scores(self.queries[who], rows)
        if scores.dtype == object:
            if np.abs(scores).max(initial=0) >= LARGEST:
                raise OverflowError("the inner product of two vectors does not fit 62 bits")
            scores = scores.astype(np.int64)
        scores[self.ids[who][:, None] == ids] = NO_SCORE
        better = (scores >= self.floor[who][:, None]).any(1)
        who, scores = who[better], scores[better]
        every = np.concatenate([self.scores[who], scores], axis=1)
        names = np.concatenate([self.found[who], np.broadcast_to(ids, scores.shape)], axis=1)
        best = np.lexsort((names, -every), axis=-1)[:, : self.k]
        self.scores[who], self.found[who] = np.take_along_axis(every, best, 1), np.take_along_axis(names, best, 1)
        self.floor[who] = np.maximum(self.floor[who], self.scores[who, -1])

    def search(self, ids: np.ndarray, rows: np.ndarray) -> None:
        """Search one shard."""
        boxes = leaves(rows)
        low, high = (np.array([edge(rows[b], axis=0) for b in boxes]) for edge in (np.min, np.max))
        bounds = _scores(np.maximum(self.queries, 0), high) + _scores(np.minimum(self.queries, 0), low)
        bounds = np.clip(bounds, NO_SCORE, LARGEST).astype(np.int64)  # beyond lies no score
        order = np.argsort(-bounds, axis=1)
        active = np.arange(len(self.ids))
        for turn in range(len(boxes)):
            box = order[active, turn]
            hopeful = bounds[active, box] >= self.floor[active]
            active, box = active[hopeful], box[hopeful]
            if not len(active):
                break
            for b in np.unique(box):
                self._offer(active[box == b], ids[boxes[b]], rows[boxes[b]])

    def rows(self) -> pd.DataFrame:
        query, place = np.nonzero(self.scores > NO_SCORE)
        return pd.DataFrame({"query_id": self.ids[query], "vec_id": self.found[query, place], "score": self.scores[query, place]})


def _search_block(vectors: DataFrame, queries: list[TopK]) -> DataFrame:
    shared = vectors.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [best.for_task() for best in shared.value]  # a worker process keeps the shared value between tasks
        for batch in batches:
            sizes = batch["vector"].map(len).to_numpy()
            for best in found:
                same = sizes == best.queries.shape[1]
                if same.any():
                    best.search(batch["vec_id"].to_numpy()[same], np.stack(batch["vector"].to_numpy()[same]))
        yield from (best.rows() for best in found)

    return vectors.mapInPandas(search, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, queries: DataFrame, *, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``vector`` (integers, see :func:`quantize`).
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id, and a query with fewer candidates has fewer rows.  Rows with
    the query's own id or a vector of another length are no candidates.
    Queries are sent out in blocks of bounded size, and vectors are never
    shuffled.
    """
    queries = queries.distinct()
    blocks = math.ceil(queries.count() / QUERIES_AT_ONCE * 1.1)
    results = []
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        sizes = own["vector"].map(len)
        tops = [TopK(g["vec_id"].to_numpy(), np.stack(g["vector"].to_numpy()).astype(np.int64), k) for _, g in own.groupby(sizes)]
        found = _search_block(vectors, tops)
        results.append(reliable_checkpoint(found) if blocks > 1 else found)
    if not results:
        return queries.selectExpr("vec_id query_id", "1 rank", "vec_id", "0L score")
    every = results[0]
    for more in results[1:]:
        every = every.unionByName(more)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
