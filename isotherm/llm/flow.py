"""Minimum-cost flow on a small network."""

from __future__ import annotations

import heapq


class Network:
    """Directed network with whole-number capacities and costs that are not negative."""

    def __init__(self, nodes: int):
        self.out: list[list[int]] = [[] for _ in range(nodes)]
        self.to: list[int] = []
        self.room: list[int] = []
        self.cost: list[int] = []

    def edge(self, a: int, b: int, room: int, cost: int = 0) -> int:
        """Add an edge and return its number; the next number is its way back."""
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            self.out[x].append(len(self.to))
            self.to.append(y)
            self.room.append(r)
            self.cost.append(c)
        return len(self.to) - 2

    def used(self, edge: int) -> int:
        return self.room[edge ^ 1]

    def send(self, source: int, sink: int) -> int:
        """Send as much as possible at the least cost, along cheapest paths with node prices."""
        price, total = [0] * len(self.out), 0
        while True:
            far = [float("inf")] * len(self.out)
            far[source], by, open_ = 0, {}, [(0, source)]
            while open_:
                d, x = heapq.heappop(open_)
                if d > far[x]:
                    continue
                for e in self.out[x]:
                    if self.room[e] and (new := d + self.cost[e] + price[x] - price[self.to[e]]) < far[self.to[e]]:
                        far[self.to[e]], by[self.to[e]] = new, e
                        heapq.heappush(open_, (new, self.to[e]))
            if sink not in by:
                return total
            price = [p + min(d, far[sink]) for p, d in zip(price, far, strict=True)]
            path, x = [], sink
            while x != source:
                path.append(by[x])
                x = self.to[by[x] ^ 1]
            room = min(self.room[e] for e in path)
            for e in path:
                self.room[e] -= room
                self.room[e ^ 1] += room
            total += room
