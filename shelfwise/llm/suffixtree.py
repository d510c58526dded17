"""Suffix trees that tell how far any two suffixes agree, in constant time."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """The suffix tree of whole numbers above 0, built from left to right (Ukkonen).

    A 0 is added at the end, so every suffix has a leaf and shorter ones sort
    first. A tour of the tree lists the depth of each leaf and of the node
    passed between two leaves; the least depth between two leaves is how many
    numbers their suffixes share. ``places[i]`` is the leaf of suffix ``i`` in the
    tour, so it orders the suffixes too. About 300 bytes a number are held.
    """

    def __init__(self, numbers: np.ndarray):
        self.places: list[int] = [0] * (len(numbers) + 1)
        self._at = np.zeros(0, np.int64)
        self._lows = self._least(self._tour(*self._grow([*numbers.tolist(), 0])))
        self._at = np.array(self.places)

    @staticmethod
    def _grow(numbers: list[int]) -> tuple[dict[int, int], int, list[int], list[int]]:
        """Edges by node and first number; each node's depth and suffix (-1: inner node)."""
        size, width = len(numbers), max(numbers) + 1
        first, stop, link, depth, suffix = [0], [0], [0], [0], [-1]
        edges: dict[int, int] = {}
        # The active point: ``along`` numbers down the edge of ``numbers[edge]`` below ``node``.
        node = edge = along = waiting = 0
        for i, number in enumerate(numbers):
            waiting += 1
            unlinked = 0
            while waiting:
                if not along:
                    edge = i
                key = node * width + numbers[edge]
                below = edges.get(key)
                parent = node
                if below is not None:
                    begin = first[below]
                    if along >= stop[below] - begin:
                        edge += stop[below] - begin
                        along -= stop[below] - begin
                        node = below
                        continue
                    if numbers[begin + along] == number:
                        along += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    parent = edges[key] = len(first)
                    first.append(begin)
                    stop.append(begin + along)
                    link.append(0)
                    depth.append(depth[node] + along)
                    suffix.append(-1)
                    first[below] = begin + along
                    edges[parent * width + numbers[begin + along]] = below
                    key = parent * width + number
                edges[key] = len(first)
                first.append(i)
                stop.append(size)
                link.append(0)
                depth.append(size - i + waiting - 1)
                suffix.append(i - waiting + 1)
                if unlinked:
                    link[unlinked] = parent
                unlinked = parent if below is not None else 0
                waiting -= 1
                if node:
                    node = link[node]
                elif along:
                    along -= 1
                    edge = i - waiting + 1
        return edges, width, depth, suffix

    def _tour(self, edges: dict[int, int], width: int, depth: list[int], suffix: list[int]) -> np.ndarray:
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        order = np.argsort(keys)
        children = np.fromiter(edges.values(), np.int64, len(edges))[order].tolist()
        bounds = np.searchsorted(keys[order] // width, np.arange(len(depth) + 1)).tolist()
        tour, stack, places = [], [0], self.places
        while stack:
            node = stack.pop()
            if node < 0:
                tour.append(depth[~node])
            elif suffix[node] >= 0:
                places[suffix[node]] = len(tour)
                tour.append(depth[node])
            else:
                again = ~node
                for k in range(bounds[node + 1] - 1, bounds[node], -1):
                    stack.append(children[k])
                    stack.append(again)
                stack.append(children[bounds[node]])
        return np.array(tour, dtype=np.int32)

    @staticmethod
    def _least(depths: np.ndarray) -> list[np.ndarray]:
        """The least of every 1, 2, 4, ... neighbours, by the first of them."""
        lows = [depths]
        while len(lows[-1]) > 1 << (len(lows) - 1):
            step = 1 << (len(lows) - 1)
            lows.append(np.minimum(lows[-1][:-step], lows[-1][step:]))
        return lows

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many numbers the suffixes at ``one`` and ``other`` share; they must differ."""
        low, high = np.minimum(self._at[one], self._at[other]), np.maximum(self._at[one], self._at[other])
        level = np.frexp(high - low + 1)[1] - 1
        out = np.zeros(len(low), dtype=np.int64)
        for k in np.unique(level).tolist():
            here = level == k
            lows = self._lows[k]
            out[here] = np.minimum(lows[low[here]], lows[high[here] - (1 << k) + 1])
        return out
