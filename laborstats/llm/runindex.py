"""A run-length index over texts: their Burrows-Wheeler transform in runs, sampled at the runs' ends."""

from __future__ import annotations

import numpy as np


class RunIndex:
    """Finds the passages that several places of some texts share.

    ``text`` holds the texts one after another, each closed by a 0; its other
    values are from 1 to 511.  Sorted by what follows them, places with the same
    value before them stand in runs, and repetitive texts have few runs.  Only at
    the ends of a run is it kept where in the text the place lies, and how many
    values it shares with its neighbour in the next run.  Any other match starts
    one value to the right of a match one longer, so these samples tell them all.
    """

    def __init__(self, text: np.ndarray):
        self.size = len(text)
        closed = np.flatnonzero(text == 0)
        longest = int(np.diff(np.r_[-1, closed]).max(initial=1))
        key, step = np.zeros(self.size, np.int64), 7
        for i in range(step):
            key[:max(self.size - i, 0)] |= text[i:].astype(np.int64) << 9 * (step - 1 - i)
        ranks = []  # of places, by their next 7, 14, 28 and so on values
        while True:
            order = np.argsort(key)
            ordered = key[order]
            rank = np.empty(self.size, np.int32)
            rank[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])
            ranks.append((step, rank))
            if step >= longest:
                break
            key = rank * np.int64(self.size + 1)
            key[:-step] += rank[step:] + 1
            step *= 2
        before = text[order - 1]
        edge = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0))
        self.runs = len(edge) + 1
        self.last, self.first = order[edge], order[edge + 1]  # of a run, and of the one after it
        ends = closed[np.searchsorted(closed, np.stack([self.last, self.first]))]
        self.shared = np.minimum(_shared(text, ranks, self.last, self.first),
                                 (ends - [self.last, self.first]).min(axis=0))

    def matches(self) -> np.ndarray:
        """For each place of the text, the length of its longest match with another place."""
        reach = np.zeros(self.size, np.int64)
        for samples in (self.last, self.first):
            np.maximum.at(reach, samples, samples + self.shared)
        places = np.arange(self.size)
        return np.maximum(np.maximum.accumulate(reach) - places, 0)


def _shared(text: np.ndarray, ranks: list[tuple[int, np.ndarray]], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many values from ``a`` and from ``b`` on are the same, at least up to where the texts end."""
    size, done = len(text), np.zeros(len(a), np.int64)
    for step, rank in reversed(ranks):
        x, y = np.minimum(a + done, size - 1), np.minimum(b + done, size - 1)
        done += step * (rank[x] == rank[y])
    on = np.ones(len(a), bool)
    for _ in range(ranks[0][0] - 1):
        x, y = np.minimum(a + done, size - 1), np.minimum(b + done, size - 1)
        on &= text[x] == text[y]
        done += on
    return done
