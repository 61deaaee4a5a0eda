"""Smaller pieces of the batches that Spark hands to Python."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

SLICE_CHARACTERS = 4_000_000


def in_slices(batches: Iterator[pd.DataFrame], text_col: str, characters: int = SLICE_CHARACTERS) -> Iterator[pd.DataFrame]:
    """The same rows in order, in frames of about ``characters`` of text (at least one row), so that memory stays bounded."""
    for batch in batches:
        if len(batch):
            part = batch[text_col].str.len().fillna(0).cumsum().to_numpy(np.int64) // characters
            for start in (starts := np.flatnonzero(np.diff(part, prepend=-1))):
                following = starts[starts > start]
                yield batch.iloc[start : following[0] if len(following) else len(batch)]
