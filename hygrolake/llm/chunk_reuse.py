"""BPE encoding that reuses the tokens of passages met before.

A rolling hash over the last bytes decides where a text is cut, so copies of a
passage are cut alike wherever they stand.  Each chunk is encoded once and its
ids are kept.  Where two chunks join, the tokens between the last safe boundary
of one and the first safe boundary of the next may be wrong; that stretch is
encoded again.  A safe boundary is a space between two other characters: no
token reaches across it, so ids on both sides then agree exactly with those of
the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hygrolake.llm import byte_bpe
from hygrolake.llm.batches import in_slices

WINDOW_STEPS = (1, 2, 4, 8)  # the hash covers 16 bytes
MULTIPLIER = 0x9E3779B1
MEAN_CHUNK = 1024
SAFE_BOUNDARY = re.compile(r"(?<=\S) (?=\S)")


def cut_points(data: bytes, mean_chunk: int = MEAN_CHUNK) -> list[int]:
    """Offsets at which to cut UTF-8 ``data``: where the hash of the 16 bytes before is a multiple of ``mean_chunk`` and a character begins."""
    raw = np.frombuffer(data, np.uint8)
    if len(raw) <= 16:
        return []
    hashed, factor = (raw.astype(np.uint32) + np.uint32(1)) * np.uint32(0x85EBCA6B), MULTIPLIER
    for step in WINDOW_STEPS:
        hashed = hashed[step:] + hashed[:-step] * np.uint32(factor)
        factor = factor * factor % 2**32
    # hashed[i] covers data[i:i + 16]; a cut there falls before byte i + 16.
    found = np.flatnonzero((hashed[:-1] >> np.uint32(8)) % np.uint32(mean_chunk) == 0) + 16
    return found[(raw[found] & 0xC0) != 0x80].tolist()


class ChunkEncoder:
    """Encodes whole texts chunk by chunk; keeps the ids of recent chunks, up to ``kept_bytes`` of text."""

    def __init__(self, bpe: byte_bpe.ByteBpe, mean_chunk: int = MEAN_CHUNK, kept_bytes: int = 16_000_000):
        self.bpe, self.mean_chunk, self.kept_bytes = bpe, mean_chunk, kept_bytes
        self.chunks: dict[bytes, tuple[str, np.ndarray, str] | None] = {}
        self.held = self.reused = 0

    def _learn(self, chunk: bytes) -> None:
        """Encode a new chunk: keep the text before its first safe boundary, the ids up to its last, and the text after."""
        if self.held > self.kept_bytes:
            self.chunks, self.held = {}, 0
        text = chunk.decode()
        first = SAFE_BOUNDARY.search(text)
        last = text.rfind(" ")
        while last > 0 and not SAFE_BOUNDARY.match(text, last):
            last = text.rfind(" ", 0, last)
        self.chunks[chunk] = None
        if first and last > first.start():
            head, tail = text[: first.start()], text[last:]
            ids = self.bpe.encode(text)
            bounds = len(head.encode()), len(chunk) - len(tail.encode())
            begin, end = np.searchsorted(np.cumsum(self.bpe.token_sizes[ids]), bounds, "right")
            self.chunks[chunk] = head, ids[begin:end], tail
        self.held += len(chunk)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text, equal to those of encoding it at once."""
        data = text.encode()
        cuts = [0, *cut_points(data, self.mean_chunk), len(data)]
        ids, unsettled = [], []
        for start, end in zip(cuts, cuts[1:]):
            chunk = data[start:end]
            if chunk in self.chunks:
                self.reused += 1
            else:
                self._learn(chunk)
            if parts := self.chunks[chunk]:
                head, inner, tail = parts
                ids += [self.bpe.encode("".join(unsettled) + head), inner]
                unsettled = [tail]
            else:
                unsettled.append(chunk.decode())
        return np.concatenate([*ids, self.bpe.encode("".join(unsettled))])


def encode_documents(docs: DataFrame, *, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    Returns one row per input row: ``doc_id``, ``ids`` (little-endian unsigned
    32-bit integers) and ``decoded`` (the text that the ids give back).  A null
    text counts as empty and has no tokens.  ``vocabulary`` is the path of a
    byte-level ``tokenizers`` file that every executor can read.  Each worker
    process encodes a shared chunk once while it remembers it; texts are never
    shuffled.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = byte_bpe.load(vocabulary)
        encoder = ChunkEncoder(bpe)
        for batch in in_slices(batches, "text"):
            ids = [encoder.encode(text) for text in batch["text"]]
            decoded = [bpe.decode_bytes(i).decode("utf-8", "replace") for i in ids]
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "ids": [i.tobytes() for i in ids], "decoded": decoded})

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInPandas(encode, "doc_id long, ids binary, decoded string")
