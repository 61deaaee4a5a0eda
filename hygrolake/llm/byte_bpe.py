"""Byte-level BPE from a ``tokenizers`` vocabulary file.

Token ids equal those of the ``tokenizers`` library for the same file; the
merging itself is done by ``tiktoken``, which is several times faster.
"""

from __future__ import annotations

import json
import re
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How this kind of vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONG_RUN = 50_000  # characters; `tiktoken` runs out of stack on much longer runs of white space
LONG_WHITE_SPACE = re.compile(rf"\s{{{LONG_RUN}}}")


def _byte_of_character() -> dict[str, int]:
    """Vocabulary files write each byte as one printable character: itself, or the next free one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encodes and decodes whole texts with one vocabulary."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        split = stored["pre_tokenizer"]
        if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True) or stored.get("normalizer"):
            raise ValueError(f"{path} does not split texts as byte-level vocabularies do")
        self.path = path
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        letters = _byte_of_character()
        ranks = {bytes(letters[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.special = list(special)
        known = {i: token for token, i in ranks.items()} | {i: token.encode() for token, i in special.items()}
        self.token_bytes = [known.get(i, b"") for i in range(max(known) + 1)]
        self.token_sizes = np.array([len(b) for b in self.token_bytes], np.int64)

    @cached_property
    def library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; strings of special tokens become those tokens."""
        if len(text) >= LONG_RUN and LONG_WHITE_SPACE.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4")
        if any(token in text for token in self.special):
            return np.array(self.encoding.encode(text, allowed_special="all"), "<u4")
        return np.array(self.encoding.encode_ordinary(text), "<u4")

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        """UTF-8 of the decoded text, special tokens included."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """The vocabulary at ``path``, read once per worker process."""
    return ByteBpe(path)
