"""Lexicographic ranks of many long windows of one text, by difference-cover suffix sorting.

Windows are first ordered by their first ``PERIOD`` bytes.  Repeated passages
make nearly all of them tie there, and comparing on would read every tied
window to its end.  Instead, the suffixes at a sample of positions are ranked
beforehand.  The sample is a difference cover: for any two windows there is a
shift of less than ``PERIOD`` bytes that puts both on sampled positions, where
their ranks tell the order.  So a window costs a few numbers of memory, however
long the ties are.
"""

from __future__ import annotations

import numpy as np

PERIOD = 13
COVER = np.array([0, 1, 3, 9])  # every difference modulo 13 lies between two of these
TAIL = 24  # bytes at the end of a window that the sampled rank may not reach
RANK_BITS = 21  # three ranks share one number
MOST_BYTES = (1 << RANK_BITS) * PERIOD // len(COVER) - 4 * PERIOD  # of text sorted at once

# _SHIFT[a, b]: the smallest shift that puts positions of remainders a and b on the sample.
_SAMPLED = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
_SHIFT = np.array([[next(s for s in range(PERIOD) if _SAMPLED[a + s] and _SAMPLED[b + s]) for b in range(PERIOD)] for a in range(PERIOD)])
_COLUMN = {remainder: i for i, remainder in enumerate(COVER.tolist())}


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Ranks from 1 of numbers; equal ones share a rank."""
    order = np.argsort(keys)
    in_order = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.concatenate([[True], in_order[1:] != in_order[:-1]])) if len(keys) else 0
    return ranks


def _string_ranks(padded: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Ranks of the strings of ``length`` bytes, at least eight, from each position."""
    eight = lambda place: np.lib.stride_tricks.sliding_window_view(padded, 8)[place].view(">u8")[..., 0].astype(np.uint64)
    ranks, reach = _ranks(eight(at)), 8
    while reach < length:
        # The next five bytes fit one number with the rank so far.
        reach = min(reach + 5, length)
        ranks = _ranks(ranks.astype(np.uint64) << np.uint64(40) | eight(at + reach - 8) & np.uint64(2**40 - 1))
    return ranks


def _sample_ranks(padded: np.ndarray, size: int, periods: int) -> np.ndarray:
    """Ranks of the strings of ``periods * PERIOD`` bytes at the sampled positions, by position // PERIOD and place in the cover."""
    at = np.arange(size // PERIOD + 1) * PERIOD + COVER[:, None]
    ranks = _string_ranks(padded, at.ravel(), PERIOD).reshape(at.shape)
    reach = 1
    while reach < periods:
        step = min(reach, periods - reach)
        following = np.zeros_like(ranks)
        following[:, :-step] = ranks[:, step:]
        ranks = _ranks((ranks << 32 | following).ravel()).reshape(at.shape)
        reach += step
    return ranks


def window_ranks(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` bytes, how many of the windows sort before it; equal windows have equal ranks.

    ``text`` holds bytes, at most ``MOST_BYTES``, and every window lies inside
    it.  ``length`` is at least 40 and there are fewer windows than 2**21.
    """
    if len(text) > MOST_BYTES or len(starts) >> RANK_BITS or length < PERIOD + TAIL:
        raise ValueError("too much text to sort at once, or windows too short")
    padded = np.concatenate([text, np.zeros(4 * PERIOD, np.uint8)])
    sampled = _sample_ranks(padded, len(text) + PERIOD, (length - PERIOD + 1) // PERIOD)
    heads, tails = _string_ranks(padded, starts, PERIOD), _string_ranks(padded, starts + length - TAIL, TAIL)
    base = heads << 2 * RANK_BITS | tails
    order = np.argsort(base)
    remainders = starts[order] % PERIOD
    classes, keys = [], []
    for a in range(PERIOD):
        own = order[remainders == a]
        period, kept = starts[own] // PERIOD, base[own]
        classes.append(own)
        # The rank at each shift that puts this remainder on the sample, between the ranks of the first and the last bytes.
        keys.append({s: kept | sampled[_COLUMN[(a + s) % PERIOD]][period + (a + s) // PERIOD] << RANK_BITS for s in set(_SHIFT[a].tolist())})
    in_order = [{shift: np.sort(values) for shift, values in of_class.items()} for of_class in keys]
    before = np.zeros(len(starts), np.int64)
    for a, own in enumerate(classes):
        before[own] = sum(np.searchsorted(in_order[b][shift], keys[a][shift]) for b, shift in enumerate(_SHIFT[a].tolist()))
    return before
