"""Suffix sorting in two stages, for finding strings that occur more than once in a block."""

from __future__ import annotations

import numpy as np


def _words(block: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that orders like the bytes."""
    padded = np.concatenate([block, np.zeros(8, np.uint8)]).astype(np.uint64)
    pair = padded[:-1] << np.uint64(8) | padded[1:]
    four = pair[:-2] << np.uint64(16) | pair[2:]
    return (four[:-4] << np.uint64(32) | four[4:])[: len(block)]


def _at(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    return np.where(places < len(words), words[np.minimum(places, len(words) - 1)], 0)


def _sorted_directly(places: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """``places`` ordered by the first ``depth`` bytes found there, eight at a time.

    Only runs of equal prefixes are looked at again.
    """
    keys = words[places]
    order = np.argsort(keys, kind="stable")
    places, keys = places[order], keys[order]
    same = np.concatenate([[False], keys[1:] == keys[:-1]])
    for at in range(8, depth, 8):
        tied = np.flatnonzero(same | np.concatenate([same[1:], [False]]))
        if not len(tied):
            break
        run = np.cumsum(~same[tied])
        keys = _at(words, places[tied] + at)
        # Runs that go on alike, as copies do, are in order already.
        mixed = np.zeros(run[-1] + 1, bool)
        mixed[run[1:][(keys[1:] != keys[:-1]) & (run[1:] == run[:-1])]] = True
        part = np.flatnonzero(mixed[run])
        order = part[np.lexsort((keys[part], run[part]))]
        places[tied[part]], keys[part] = places[tied[order]], keys[order]
        same[tied[1:]] &= keys[1:] == keys[:-1]
    return places


def suffix_array(block: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``block`` in the order of their suffixes, exact for the first ``depth`` bytes.

    A suffix smaller than its successor is sorted directly. Every other suffix follows from its
    successor: going through the buckets of first bytes from the smallest on, each suffix found
    puts the one before it next in that one's bucket.
    """
    n = len(block)
    if not n:
        return np.empty(0, np.int64)
    change = np.concatenate([np.flatnonzero(block[1:] != block[:-1]), [n - 1]])
    nearest = np.repeat(change, np.diff(change, prepend=-1))  # the last byte of the run of equal bytes
    rising = np.zeros(n, bool)
    inner = nearest < n - 1
    rising[inner] = block[nearest[inner]] < block[nearest[inner] + 1]

    first = _sorted_directly(np.flatnonzero(rising), _words(block), depth)
    starts = np.searchsorted(block[first], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[block[n - 1]].append(np.array([n - 1]))
    out = []

    def induce(found: np.ndarray) -> None:
        before = found[found > 0] - 1
        before = before[~rising[before]]
        byte = block[before]
        order = np.argsort(byte, kind="stable")
        before, byte = before[order], byte[order]
        cuts = np.flatnonzero(np.diff(byte)) + 1
        for part in np.split(before, cuts) if len(before) else ():
            waiting[block[part[0]]].append(part)

    for byte in range(256):
        while waiting[byte]:  # suffixes of this bucket can put others into it
            found = np.concatenate(waiting[byte])
            waiting[byte] = []
            out.append(found)
            induce(found)
        direct = first[starts[byte] : starts[byte + 1]]
        if len(direct):
            out.append(direct)
            induce(direct)
    return np.concatenate(out)


def repeated_starts(block: np.ndarray, usable: np.ndarray, origin: np.ndarray, length: int) -> np.ndarray:
    """Marks each usable position whose next ``length`` bytes also start at another origin.

    Equal strings are neighbours in the suffix array, so comparing neighbours finds them all.
    Positions with the same ``origin`` are the same place of the corpus, seen twice.
    """
    order = suffix_array(block, length)
    order = order[usable[order]]
    marks = np.zeros(len(block), bool)
    if len(order) < 2:
        return marks
    words = _words(block)
    alike = np.arange(len(order) - 1)
    for at in [*range(0, length - 8, 8), length - 8]:
        alike = alike[words[order[alike] + at] == words[order[alike + 1] + at]]
    same = np.zeros(len(order), bool)
    same[alike + 1] = True
    starts = np.flatnonzero(~same)
    from_ = origin[order]
    several = np.minimum.reduceat(from_, starts) != np.maximum.reduceat(from_, starts)
    marks[order[several[np.cumsum(~same) - 1]]] = True
    return marks
