"""A compressed FM-index over a sequence of numbers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class Bits:
    """Packed bits with the number of ones before any place."""

    def __init__(self, flags: np.ndarray):
        padded = np.zeros((len(flags) // 64 + 1) * 64, bool)
        padded[:len(flags)] = flags
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words)))[:-1].astype(np.int32)
        self.zeros = len(flags) - int(flags.sum())

    def ones(self, places: np.ndarray) -> np.ndarray:
        word, bit = places >> 6, (places & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class WaveletTree:
    """How often a number occurs before a place, with one bit per number and level."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for level in reversed(range(max(1, int(values.max(initial=0)).bit_length()))):
            high = (values >> level) & 1 == 1
            self.levels.append((level, Bits(high)))
            values = np.concatenate([values[~high], values[high]])

    def count_before(self, values: np.ndarray, places: np.ndarray) -> np.ndarray:
        first = np.zeros_like(places)
        for level, bits in self.levels:
            high = (values >> level) & 1 == 1
            ones, ones_first = bits.ones(places), bits.ones(first)
            places = np.where(high, bits.zeros + ones, places - ones)
            first = np.where(high, bits.zeros + ones_first, first - ones_first)
        return places - first


class FMIndex:
    """Index of ``text`` (numbers from 0) for patterns of up to ``longest`` numbers.

    Suffixes are ordered by their first ``longest`` numbers, then by place, so the
    first suffix that starts with a full-length pattern is its first occurrence.
    """

    def __init__(self, text: np.ndarray, longest: int):
        ranks, width, known = text.astype(np.int64), 1, {1: text.astype(np.int64)}
        while width < longest:
            step = min(width, longest - width)
            # The next ``step`` numbers may be a shorter run than the ranks cover.
            tail = known[max(w for w in known if w <= step)]
            step = max(w for w in known if w <= step)
            after = np.zeros(len(text), np.int64)
            after[:len(text) - width] = tail[width:] + 1
            ranks = np.unique(ranks * (int(tail.max(initial=0)) + 2) + after, return_inverse=True)[1]
            width += step
            known[width] = ranks
        self.text = text
        self.places = np.argsort(ranks, kind="stable")
        self.tree = WaveletTree(text[self.places - 1])
        self.starts = np.append(0, np.cumsum(np.bincount(text)))

    def first_occurrences(self, places: np.ndarray, length: int) -> np.ndarray:
        """Where ``text[place:place + length]`` first occurs, for every place.

        Backward search narrows the range of suffixes number by number; a pattern
        whose range holds one suffix occurs only at its own place.
        """
        result, going = places.copy(), np.arange(len(places))
        last = self.text[places + length - 1]
        low, high = self.starts[last], self.starts[last + 1]
        for step in range(length - 2, -1, -1):
            more = high - low > 1
            going, low, high = going[more], low[more], high[more]
            value = self.text[places[going] + step]
            low = self.starts[value] + self.tree.count_before(value, low)
            high = self.starts[value] + self.tree.count_before(value, high)
        result[going] = self.places[low]
        return result
