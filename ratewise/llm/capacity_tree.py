"""A segment tree over bin capacities, for best-fit packing."""

from __future__ import annotations


class CapacityTree:
    """Open bins by free room; finds the bin with the least room that still fits, in log steps."""

    def __init__(self, most: int):
        self.leaves = 1 << max(most, 1).bit_length()
        self.most = most
        self.count = [0] * (2 * self.leaves)
        self.bins: dict[int, list[int]] = {}

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, room: int, bin_: int) -> None:
        if room > 0:
            self.bins.setdefault(room, []).append(bin_)
            self._add(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, bin) of the fullest bin with room for ``size``; None if there is none."""
        if size > self.most:
            return None
        node = size + self.leaves
        if not self.count[node]:
            # Up to the first right neighbour that holds a bin, then down its left side.
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.bins[room].pop()
