"""Sampled positions that equal windows of symbols always share.

Exact search for repeated windows would have to move one row per symbol between
machines. Instead, every window of ``length`` symbols names one *anchor*: the
leftmost of its ``gram``-symbol substrings with the smallest hash. The choice
depends on the window's content alone, so equal windows name equal grams at equal
offsets, and neighbouring windows mostly name the same anchor. About two anchors
per ``length - gram`` symbols stand for all windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SHIFT = np.uint64(32)
_STIR = np.uint64(0xD6E8FEB86659FD93)
#: Low bits of a gram's hash that make room for its position; ties go to the left.
_PLACE_BITS = np.uint64((1 << 24) - 1)


def stir(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> _SHIFT)
    values *= _STIR
    values ^= values >> _SHIFT
    return values


def _weight(size: int) -> np.uint64:
    """An odd factor for joining two parts of ``size`` symbols; 3 modulo 4 keeps most bits."""
    return np.uint64((0x9E3779B97F4A7C15 * (2 * size + 1)) & 0xFFFFFFFFFFFFFFFC | 3)


def gram_sums(symbols: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """For each of the rising ``lengths``: a hash of so many symbols from each position.

    Built by doubling: the value for 2m symbols joins two values for m symbols; a
    length between two powers joins two parts that overlap.
    """
    out, power, size = [], symbols, 1
    for length in lengths:
        while size * 2 <= length:
            left = power[:-size] * _weight(size) if len(power) > size else power[:0]
            left += power[size:]
            power, size = left, size * 2
        if size == length:
            out.append(power)
        else:
            step = length - size
            left = power[:-step] * _weight(length) if len(power) > step else power[:0]
            left += power[step:]
            out.append(left)
    return out


@dataclass
class AnchorRuns:
    """Runs of neighbouring windows that share an anchor, one array entry per run."""

    anchor: np.ndarray  #: position of the shared gram
    first: np.ndarray  #: start of the run's first window
    last: np.ndarray  #: start of the run's last window
    gram: np.ndarray  #: hash of the shared gram
    context: np.ndarray  #: hash of all symbols that the run's windows cover


def anchor_runs(symbols: np.ndarray, ends: np.ndarray, length: int, gram: int) -> AnchorRuns:
    """Anchors of all windows in documents laid end to end.

    ``ends`` holds the end of each document; no window crosses one. At most 2^24
    symbols are taken at a time.
    """
    grams, windows = gram_sums(symbols, (gram, length))
    grams = stir(grams)
    best = (grams & ~_PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    span, size = length - gram + 1, 1
    while size < span and len(best):
        step = min(size, span - size)
        best = np.minimum(best[:-step], best[step:]) if len(best) > step else best[:0]
        size += step
    at = (best & _PLACE_BITS).astype(np.int64)
    whole = np.ones(len(at), bool)  # windows that end inside the document where they start
    for end in ends[:-1]:
        whole[max(0, end - length + 1) : end] = False
    starts = np.flatnonzero(whole)
    at = at[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(starts)) - 1 if len(heads) else heads
    first, last, anchor = starts[heads], starts[tails], at[heads]
    # The first and the last window overlap in the gram, so together they cover the run.
    reach = ((anchor - first) << 20 | (last - first)).astype(np.uint64)
    context = stir(stir(windows[first]) * np.uint64(3) + stir(windows[last] ^ stir(reach)))
    return AnchorRuns(anchor, first, last, grams[anchor], context)
