"""Suffix sorting in two stages, with numpy.

A suffix is *rising* if it is smaller than the one that starts behind it, and
*falling* if it is larger. Only the rising suffixes are sorted directly. The
falling ones follow by scanning the buckets of first characters in order: when
a suffix is reached, a falling one that starts just before it is next in its
own bucket.
"""

from __future__ import annotations

import numpy as np


def _rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than its successor. The last one counts as rising."""
    step = np.sign(np.diff(text.astype(np.int16), append=255 + 1))
    # Within a run of one character the next different character decides.
    turn = np.where(step != 0, np.arange(len(text)), len(text))
    following = np.minimum.accumulate(turn[::-1])[::-1]
    return step[following] > 0


def _sorted_directly(text: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """``places`` in the order of the ``depth`` characters from each of them."""
    padded = np.concatenate([text, np.zeros(depth + 8, np.uint8)])
    words = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
    # Sort by as many characters at a time as fit in one number beside the rank so far.
    chars = (64 - len(places).bit_length()) // 8
    rank = np.zeros(len(places), np.uint64)
    order = np.arange(len(places))
    for at in range(0, depth, chars):
        take = min(chars, depth - at)
        key = rank << np.uint64(8 * take) | words[places + at].astype(np.uint64) >> np.uint64(64 - 8 * take)
        order = np.argsort(key)
        new = np.diff(key[order], prepend=key[order[:1]]) != 0
        rank[order] = np.cumsum(new).astype(np.uint64)
    return places[order]


def suffix_order(text: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The starts of the ``wanted`` suffixes of ``text`` (bytes), sorted.

    ``wanted`` is a mask. Suffixes are sorted by ``depth`` characters at least;
    those that agree so far may come in any order.
    """
    if not len(text):
        return np.zeros(0, np.int64)
    rising = _rising(text)
    # A falling suffix is placed by its successor, so take in all up to the next rising one.
    next_rising = np.minimum.accumulate(np.where(rising, np.arange(len(text)), len(text) - 1)[::-1])[::-1]
    starts = np.flatnonzero(wanted)
    reach = np.zeros(len(text) + 1, np.int64)
    np.add.at(reach, starts, 1)
    np.add.at(reach, next_rising[starts] + 1, -1)
    taken = np.cumsum(reach[:-1]) > 0

    direct = _sorted_directly(text, np.flatnonzero(taken & rising), depth)
    ends = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []
    for char in range(256):
        # In each bucket the falling suffixes come first. One that starts with
        # the same character twice is placed by another of this bucket.
        queue, falling = induced[char], []
        while queue:
            part = np.concatenate(queue)
            falling.append(part)
            before = part[part > 0] - 1
            before = before[taken[before] & ~rising[before] & (text[before] == char)]
            queue = [before] if len(before) else []
        bucket = np.concatenate([*falling, direct[ends[char]:ends[char + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[taken[before] & ~rising[before] & (text[before] > char)]
        before = before[np.argsort(text[before], kind="stable")]
        firsts = text[before]
        for later in np.unique(firsts).tolist():
            a, b = np.searchsorted(firsts, [later, later + 1])
            induced[later].append(before[a:b])
    order = np.concatenate(out)
    return order[wanted[order]]


def common_with_previous(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix shares its first ``length`` characters with the one before it in ``order``."""
    padded = np.concatenate([text, np.zeros(length + 8, np.uint8)])
    words = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
    same = np.zeros(len(order), bool)
    pairs = np.arange(1, len(order))
    for at in [*range(0, length - 8, 8), max(0, length - 8)]:
        unused = np.uint64(8 * max(0, 8 - length))
        pairs = pairs[words[order[pairs] + at] >> unused == words[order[pairs - 1] + at] >> unused]
    same[pairs] = True
    return same
