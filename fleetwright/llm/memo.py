"""A bounded cache for memoising per-word computations."""

from __future__ import annotations

from collections.abc import Callable, Sized


class WordCache(dict):
    """A cache where ``cache[word]`` computes missing values and a hit is a plain dict lookup.

    Words longer than ``longest`` are not cached. When the cache is full, the newest half of its
    entries is evicted, because the frequent words in a corpus tend to appear early.
    """

    def __init__(self, compute: Callable, capacity: int = 340_000, longest: int = 64):
        super().__init__()
        self.compute = compute
        self.capacity = capacity
        self.longest = longest

    def __missing__(self, word: Sized):
        value = self.compute(word)
        if len(word) <= self.longest:
            if len(self) >= self.capacity:
                for _ in range(self.capacity // 2):
                    self.popitem()
            self[word] = value
        return value
