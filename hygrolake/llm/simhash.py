"""Near-duplicate documents by SimHash, searched with unequal pigeonholes.

Two 64-bit fingerprints that differ in few bits must be close on at least one
part of their bits.  Bits that tend to be set together go into one part, and
every part gets its own radius, chosen by dynamic programming so that the
expected number of candidates is smallest.  Candidates are verified on all
bits.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hygrolake.llm.components import connected_components
from hygrolake.session import reliable_checkpoint

BITS = 64
SEED = 42
CROWDED = 4096  # distinct fingerprints under one signature beyond which pairs are no longer compared one by one
PARTS = (2, 3, 4)


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text as an unsigned number; 0 without words.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  A bit is set when it is set in over half of the shingles'
    hashes, repeated shingles included.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = zip(*[words[i:] for i in range(shingle)]) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, parts), itertools.repeat(SEED)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 65_536):
        block = hashes[start : start + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_documents(docs: DataFrame, *, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text_hash`` and ``bits`` (the fingerprint as a signed long) of every row."""

    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t, shingle) for t in batch["text"]), np.uint64, len(batch))
            yield batch[["doc_id", "text_hash"]].assign(bits=bits.view(np.int64))

    text = F.col(text_col)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    return texts.mapInPandas(prints, "doc_id long, text_hash long, bits long")


def _bit_pairs(prints: DataFrame) -> np.ndarray:
    """How often each two bits are set together, counted over all fingerprints."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            set_bits = (batch["bits"].to_numpy()[:, None] >> np.arange(BITS)) & 1
            total += set_bits.T.astype(np.float32) @ set_bits.astype(np.float32)
        a, b = np.indices(total.shape)
        yield pd.DataFrame({"a": a.ravel(), "b": b.ravel(), "n": total.ravel().astype(np.int64)})

    counts = np.zeros((BITS, BITS))
    for row in prints.select("bits").mapInPandas(count, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n")).collect():
        counts[row.a, row.b] = row.n
    return counts


def group_bits(together: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Deal the bits into ``parts`` groups of nearly equal size, each grown from the bits most correlated with it."""
    share = together / max(total, 1)
    ones = np.diag(share)
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-12))
    related = np.abs(share - np.outer(ones, ones)) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    for left in range(parts, 0, -1):
        group = [min(free)]
        free.discard(group[0])
        while len(group) < math.ceil((len(free) + len(group)) / left) and free:
            best = max(sorted(free), key=lambda bit: related[bit, group].sum())
            group.append(best)
            free.discard(best)
        groups.append(sorted(group))
    return groups


def allot_radii(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """The cheapest radius per part, -1 meaning that a part isn't searched.

    ``costs[part][radius + 1]`` is the expected work.  Radii that add up to
    ``distance - parts + 1`` find every pair within ``distance``: were all
    parts further apart than their radius, the whole would exceed it.
    """
    goal = distance - len(costs) + 1
    best = {0: (0.0, [])}
    for part in costs:
        reached: dict[int, tuple[float, list[int]]] = {}
        for (total, (cost, radii)), radius in itertools.product(best.items(), range(-1, len(part) - 1)):
            option = (cost + part[radius + 1], [*radii, radius])
            if total + radius not in reached or option < reached[total + radius]:
                reached[total + radius] = option
        best = reached
    return best[goal]


def _mask(bits: Iterable[int]) -> int:
    """The number with these bits set, as a signed long."""
    number = sum(1 << bit for bit in bits)
    return number - (number >> (BITS - 1) << BITS)


def _masks(bits: list[int], radius: int) -> list[int]:
    """All ways to flip at most ``radius`` of ``bits``."""
    return [_mask(chosen) for size in range(radius + 1) for chosen in itertools.combinations(bits, size)]


def _plan(prints: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """The parts to search and their radii, from bit correlations and value counts over all fingerprints."""
    total = prints.count()
    together = _bit_pairs(prints)
    options = []
    for parts in (p for p in PARTS if p <= distance + 1):
        groups = group_bits(together, total, parts)
        shares = [F.struct(F.lit(i).alias("part"), F.col("bits").bitwiseAND(F.lit(_mask(g))).alias("value")) for i, g in enumerate(groups)]
        values = prints.select(F.explode(F.array(*shares)).alias("v")).groupBy("v.part", "v.value").count()
        same = {r.part: float(r.pairs) for r in values.groupBy("part").agg(F.sum(F.col("count") * F.col("count")).alias("pairs")).collect()}
        costs = []
        for i, group in enumerate(groups):
            # Signatures to write, and candidates: those with equal values, and for each flip as many as chance brings.
            chance = total * total / 2.0 ** len(group)
            balls = [sum(math.comb(len(group), n) for n in range(r + 1)) for r in range(distance + 1)]
            costs.append([0.0, *(total * b * 4.0 + same.get(i, 0.0) + chance * (b - 1) for b in balls)])
        cost, radii = allot_radii(costs, distance)
        options.append((cost, [(g, r) for g, r in zip(groups, radii) if r >= 0]))
    return min(options, key=lambda o: o[0])[1]


def _crowded_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links that connect all of ``prints`` within ``distance`` as their pairs would, with rows in proportion to their number.

    Two fingerprints within ``distance`` meet at a point that is at most
    ``distance // 2`` flips from one and the rest from the other.  Whatever
    lies that near to a point with such a centre is within ``distance`` of
    the centre.
    """
    every = list(range(BITS))
    near, far = _masks(every, distance // 2), _masks(every, distance - distance // 2)
    points = lambda masks: F.explode(F.transform(F.array(*[F.lit(m) for m in masks]), lambda m: m.bitwiseXOR(F.col("bits"))))
    centres = prints.select("bits", points(near).alias("point")).groupBy("point").agg(F.min("bits").alias("a"))
    return prints.select(F.col("bits").alias("b"), points(far).alias("point")).join(centres, "point").select("a", "b").where("a <> b").distinct()


def near_links(prints: DataFrame, *, distance: int, crowded: int = CROWDED) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints ``bits`` whose components are those of all pairs within ``distance`` bits."""
    plan = _plan(prints, distance)

    def part_signatures(number: int, group: list[int], radius: int):
        value = F.col("bits").bitwiseAND(F.lit(_mask(group)))
        flips = F.array(*[F.lit(m) for m in _masks(group, radius)])
        return F.transform(flips, lambda m: F.struct(F.lit(number).alias("part"), value.bitwiseXOR(m).alias("value")))

    def signatures(widened: bool) -> DataFrame:
        parts = [part_signatures(i, group, radius if widened else 0) for i, (group, radius) in enumerate(plan)]
        return prints.select("bits", F.explode(F.concat(*parts)).alias("s")).select("bits", "s.part", "s.value")

    stored, asked = signatures(False), signatures(True)
    busy = reliable_checkpoint(stored.groupBy("part", "value").count().where(F.col("count") > crowded).select("part", "value"))
    links = None
    if not busy.isEmpty():
        # Whatever meets at a crowded signature is linked without pairs, and leaves the signature.
        members = asked.join(busy, ["part", "value"]).select("bits").distinct()
        links = _crowded_links(reliable_checkpoint(members), distance)
        stored = stored.join(busy, ["part", "value"], "left_anti")
    a, b = stored.withColumnRenamed("bits", "a"), asked.withColumnRenamed("bits", "b")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    pairs = a.join(b, (a.part == b.part) & (a.value == b.value) & (F.col("a") != F.col("b")) & close).select("a", "b")
    return pairs if links is None else pairs.unionByName(links)


def _grouped(docs: DataFrame, *, shingle: int, distance: int, id_col: str, text_col: str, crowded: int = CROWDED) -> DataFrame:
    """``doc_id``, ``text_hash``, ``bits``, ``root`` and ``component_id`` of every row.

    ``root`` is a fingerprint of the group and never null, so it tells groups
    apart that have no id.
    """
    rows = reliable_checkpoint(fingerprint_documents(docs, shingle=shingle, id_col=id_col, text_col=text_col))
    prints = reliable_checkpoint(rows.groupBy("bits").agg(F.min("doc_id").alias("first")))
    roots = connected_components(near_links(prints.select("bits"), distance=distance, crowded=crowded))
    linked = reliable_checkpoint(
        prints.join(roots, prints.bits == roots.node, "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    )
    groups = reliable_checkpoint(linked.groupBy("root").agg(F.min("first").alias("component_id")))
    return rows.join(linked.join(groups, "root").select("bits", "root", "component_id"), "bits")


def near_duplicates(
    docs: DataFrame, *, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text", crowded: int = CROWDED
) -> DataFrame:
    """The group of near-duplicates of every document.

    Fingerprints at most ``distance`` bits apart are linked, and a group is
    what links connect.  Returns one row per input row: ``doc_id``,
    ``text_hash``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` of the group.  Null ids stay null
    and never name a group that has another id.  Null and empty texts have
    fingerprint zero and are linked like any other.
    """
    rows = _grouped(docs, shingle=shingle, distance=distance, id_col=id_col, text_col=text_col, crowded=crowded)
    return rows.select("doc_id", "text_hash", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, *, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group: that of the smallest id, then the smallest text hash.

    Rows equal in id and text are one document, and groups of the same
    ``component_id`` are one group.  All columns stay.
    """
    rows = _grouped(docs, shingle=shingle, distance=distance, id_col=id_col, text_col=text_col)
    # Groups without any id have only their root to tell them apart.
    group = F.struct("component_id", F.when(F.col("component_id").isNull(), F.col("root")).alias("root"))
    found = reliable_checkpoint(rows.select("doc_id", "text_hash", group.alias("group")))
    sizes = found.groupBy("group").agg(F.min(F.struct("doc_id", "text_hash")).alias("kept"), F.count("*").alias("size"))
    # Only groups of several documents lose any, so only their losers are looked up.
    winners = reliable_checkpoint(sizes.where("size > 1"))
    losers = (
        found.join(winners, "group")
        .where(~F.struct("doc_id", "text_hash").eqNullSafe(F.col("kept")))
        .select(F.col("doc_id").alias("lost_id"), F.col("text_hash").alias("lost_hash"))
        .distinct()
    )
    matches = docs[id_col].cast("long").eqNullSafe(losers["lost_id"]) & (F.xxhash64(docs[text_col]) == losers["lost_hash"])
    kept = docs.join(losers, matches, "left_anti")
    repeats = found.groupBy("doc_id", "text_hash").count().where("count > 1")
    return kept if repeats.isEmpty() else kept.dropDuplicates([id_col, text_col])
