"""A compressed full-text index over words: a Burrows-Wheeler transform in a wavelet matrix."""

from __future__ import annotations

import numpy as np


class _Bits:
    """A bit vector in 64-bit words, with the number of ones before each word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.r_[bits, np.zeros(64 + -len(bits) % 64, bool)], bitorder="little")
        self.words = packed.view(np.uint64)
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)][:-1]

    def ones(self, ends: np.ndarray) -> np.ndarray:
        """How many ones stand before each of ``ends``."""
        low = (np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1)
        at = ends >> 6
        return self.before[at] + np.bitwise_count(self.words[at] & low)


class WordIndex:
    """An index over ``text``, an array of word numbers, for patterns of up to ``longest`` words."""

    def __init__(self, text: np.ndarray, longest: int):
        names, text = np.unique(text, return_inverse=True)
        text = np.r_[text + 1, 0]  # word 0 ends the text, and comes before its start
        self.text, size, kinds = text, len(text), len(names) + 1
        # Suffixes sorted by their first words, twice as many each time.
        rank, step = text.astype(np.int64), 1
        while True:
            following = np.r_[rank[step:] + 1, np.zeros(min(step, size), np.int64)]
            key = rank * (size + 1) + following
            self.suffixes = np.argsort(key, kind="stable")
            ordered = key[self.suffixes]
            rank = np.empty(size, np.int64)
            rank[self.suffixes] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])
            step *= 2
            if step >= longest:
                break
        column = text[self.suffixes - 1]  # the word before each suffix
        self.levels: list[tuple[int, _Bits, int]] = []
        for level in reversed(range(max(1, (kinds - 1).bit_length()))):
            ones = (column >> level & 1).astype(bool)
            self.levels.append((level, _Bits(ones), int(len(ones) - ones.sum())))
            column = np.r_[column[~ones], column[ones]]
        # From a word's place in the lowest level to its place among the sorted suffixes.
        first = np.zeros(kinds, np.int64)
        starts = np.flatnonzero(np.r_[True, column[1:] != column[:-1]])
        first[column[starts]] = starts
        counts = np.bincount(text, minlength=kinds)
        self.shift = np.cumsum(counts) - counts - first

    def _extend(self, ends: np.ndarray, words: np.ndarray) -> np.ndarray:
        """One step of backward search: the new ends of intervals when ``words`` come before."""
        for level, bits, zeros in self.levels:
            ones = bits.ones(ends)
            ends = np.where(words >> level & 1, zeros + ones, ends - ones)
        return self.shift[words] + ends

    def earlier(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Which of the text's passages of ``length`` words at ``starts`` also begin earlier in it.

        All are searched at once, from their last word to their first.  One
        that only its own place matches is left at that point.
        """
        left = np.arange(len(starts))
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.text))
        for offset in range(length - 1, -1, -1):
            words = self.text[starts[left] + offset]
            low, high = self._extend(low, words), self._extend(high, words)
            several = high - low > 1
            left, low, high = left[several], low[several], high[several]
        found = np.zeros(len(starts), bool)
        if len(left):
            intervals, which = np.unique(low, return_inverse=True)
            ends = high[np.unique(low, return_index=True)[1]]
            edges = np.stack([intervals, ends], axis=1).ravel()
            first = np.minimum.reduceat(np.r_[self.suffixes, len(self.text)], edges)[::2]
            found[left] = first[which] < starts[left]
        return found
