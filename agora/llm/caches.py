"""A memory of recent results that stays within a bound without ever starting over."""

from __future__ import annotations

from typing import Generic, TypeVar

K = TypeVar("K")
V = TypeVar("V")


class Recent(Generic[K, V]):
    """Keeps at least the last ``size`` entries used, and at most twice as many.

    Entries live in two halves.  When the new half is full it becomes the old one, and
    what was in the old one and not asked for since is forgotten.
    """

    def __init__(self, size: int):
        self.size = size
        self.new: dict[K, V] = {}
        self.old: dict[K, V] = {}

    def get(self, key: K) -> V | None:
        found = self.new.get(key)
        if found is None and key in self.old:
            found = self.old[key]
            self.put(key, found)
        return found

    def put(self, key: K, value: V) -> None:
        if len(self.new) >= self.size:
            self.old, self.new = self.new, {}
        self.new[key] = value
