"""The compressed index against counting by hand, on random sequences made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from basketry.llm.fm_index import BitVector, FMIndex


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 300])
def test_ones_before_each_place(size):
    bits = np.random.default_rng(size).random(size) < 0.4
    assert BitVector(bits).rank(np.arange(size + 1)).tolist() == [int(bits[:i].sum()) for i in range(size + 1)]


@pytest.mark.parametrize("size,symbols,longest", [(1, 1, 1), (40, 1, 7), (200, 3, 5), (500, 60, 13), (130, 2, 13)])
def test_matching_statistics_match_counting(size, symbols, longest):
    text = np.random.default_rng(size).integers(1, symbols + 1, size)
    text[size // 2:] = text[:size - size // 2]
    ends = np.arange(longest, size + 1)
    lengths, places = FMIndex(text, longest).matching_statistics(text, ends, longest)
    words = text.tolist()
    seen = {}
    for end, length, place in zip(ends.tolist(), lengths.tolist(), places.tolist()):
        counts = [sum(words[i:i + n] == words[end - n:end] for i in range(size - n + 1)) for n in range(1, longest + 1)]
        assert length == sum(c > 1 for c in counts)
        assert seen.setdefault((length, place), words[end - length:end]) == words[end - length:end]
    assert len(seen) == len({(len(w), *w) for w in seen.values()})
