"""Best-fit placement: each item enters the open bin whose remaining room fits it most tightly."""

from __future__ import annotations

from bisect import bisect_left, insort

_LEAF = 256


class RoomTree:
    """Bins by remaining room in a balanced two-level tree: sorted leaves under their largest keys."""

    def __init__(self) -> None:
        self.leaves: list[list[tuple[int, int]]] = []
        self.largest: list[tuple[int, int]] = []

    def add(self, room: int, bin_id: int) -> None:
        key = (room, bin_id)
        if not self.leaves:
            self.leaves, self.largest = [[key]], [key]
            return
        at = min(bisect_left(self.largest, key), len(self.leaves) - 1)
        leaf = self.leaves[at]
        insort(leaf, key)
        self.largest[at] = leaf[-1]
        if len(leaf) > _LEAF:
            half = len(leaf) // 2
            self.leaves[at:at + 1] = [leaf[:half], leaf[half:]]
            self.largest[at:at + 1] = [leaf[half - 1], leaf[-1]]

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the (room, bin) with the least room that still holds ``size``."""
        at = bisect_left(self.largest, (size, -1))
        if at == len(self.leaves):
            return None
        leaf = self.leaves[at]
        found = leaf.pop(bisect_left(leaf, (size, -1)))
        if leaf:
            self.largest[at] = leaf[-1]
        else:
            del self.leaves[at], self.largest[at]
        return found


def best_fit(sizes: list[int], capacity: int) -> tuple[list[int], int]:
    """The bin of each item, given in descending order of size, and the number of bins.

    An item larger than the capacity gets a bin of its own.
    """
    rooms, bins, used = RoomTree(), [], 0
    for size in sizes:
        room, bin_id = rooms.take(size) or (capacity, used)
        used = max(used, bin_id + 1)
        bins.append(bin_id)
        if room > size:
            rooms.add(room - size, bin_id)
    return bins, used
