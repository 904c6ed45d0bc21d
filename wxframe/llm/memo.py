"""A bounded per-worker cache for work that repeats word by word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class Memo(dict):
    """Maps a word to its computed value, computing it on first use.

    Holds at most ``limit`` words; a full cache is emptied and fills again with the words in
    use, so it bounds memory and never changes a result. Words longer than ``longest`` are
    computed each time and not kept.
    """

    def __init__(self, compute: Callable, limit: int = 600_000, longest: int = 48):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, word):
        value = self.compute(word)
        if len(word) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value


def joined(found: list[bytes], words: np.ndarray, ends: np.ndarray, width: int) -> list[bytes]:
    """Put together what was found for each word of some texts.

    ``found`` has the values of the different words, each of whole items of ``width`` bytes.
    ``words`` numbers the words of all texts, one text after the other, cut at ``ends``.
    """
    sizes = np.fromiter(map(len, found), np.int64, len(found)) // width
    # Every word's place among the items of the different words, and among those of the texts.
    places = np.cumsum(sizes) - sizes
    after = np.concatenate(([0], np.cumsum(sizes[words])))
    items = np.frombuffer(b"".join(found), f"V{width}")
    raw = items[np.arange(after[-1]) + np.repeat(places[words] - after[:-1], sizes[words])].tobytes()
    cuts = (after[ends] * width).tolist()
    return [raw[a:b] for a, b in zip(cuts, cuts[1:])]
