"""Longest common extensions in a sequence, from its suffix tree.

The tree is built in one pass by Ukkonen's method.  A tour of the tree lists
the leaves in the order of their suffixes, and the depth that the tour climbs
back to between two leaves is what their suffixes share.  A table of minima
over stretches of that list answers any question about two suffixes at once.
"""

from __future__ import annotations

import numpy as np


class SuffixTree:
    def __init__(self, values: list[int]):
        """``values`` are numbers from 1; the end of the sequence sorts before all of them."""
        self._edges = self._built([*values, 0])
        self.rank, shared = self._tour(*self._edges)
        self.minima = [shared]
        while 2 << len(self.minima) - 1 <= len(shared):
            last, step = self.minima[-1], 1 << len(self.minima) - 1
            self.minima.append(np.minimum(last[:-step], last[step:]))

    def opposite_rank(self) -> np.ndarray:
        """The rank of each suffix when greater values sort first; the end still sorts before all of them."""
        parent, child, value, depth = self._edges
        return self._tour(parent, child, np.where(value == 0, 0, value.max() + 1 - value), depth)[0]

    def _built(self, text: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Parent, child and first value of each edge, and the depth of each inner node."""
        size, width, edges = len(text), max(text) + 1, {}
        begin, end, link, depth = [0], [0], [0], [0]
        self._leaves = []
        node = waiting = length = edge = 0
        for i, value in enumerate(text):
            made = 0
            waiting += 1
            while waiting:
                if not length:
                    edge = i
                key = node * width + text[edge]
                child = edges.get(key)
                if child is None:
                    top = node
                else:
                    start = begin[child]
                    span = end[child] - start
                    if length >= span:
                        node, edge, length = child, edge + span, length - span
                        continue
                    if text[start + length] == value:
                        length += 1
                        if made:
                            link[made] = node
                        break
                    top = len(begin)
                    begin.append(start)
                    end.append(start + length)
                    link.append(0)
                    depth.append(depth[node] + length)
                    edges[key] = top
                    begin[child] = start + length
                    edges[top * width + text[start + length]] = child
                    key = top * width + value
                if made:
                    link[made] = top
                made = top if child is not None else 0
                leaf = len(begin)
                edges[key] = leaf
                self._leaves.append(leaf)
                begin.append(i)
                end.append(size)
                link.append(0)
                depth.append(0)
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        return keys // width, np.fromiter(edges.values(), np.int64, len(edges)), keys % width, np.array(depth)

    def _tour(self, parent: np.ndarray, child: np.ndarray, value: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each suffix, and how many values each shares with the one before it, by rank (0 for the first)."""
        nodes = len(depth)
        by_value = np.lexsort((-value, parent))
        children = child[by_value].tolist()
        first = np.searchsorted(parent[by_value], np.arange(nodes + 1)).tolist()
        visited, stack = [], [0]
        while stack:
            node = stack.pop()
            visited.append(node)
            stack += children[first[node]:first[node + 1]]
        visited = np.array(visited)
        above, eldest = np.zeros(nodes, np.int64), np.zeros(nodes, bool)
        above[child] = parent
        # Children are stacked from the last to the first, so the eldest closes its parent's stretch.
        eldest[child[by_value[np.append(np.diff(parent[by_value]) != 0, True)]]] = eldest[0] = True
        place = np.empty(nodes, np.int64)
        place[visited] = np.arange(nodes)
        rank = np.empty(len(self._leaves), np.int64)
        rank[np.argsort(place[self._leaves])] = np.arange(len(rank))
        return rank, np.append(0, depth[above[visited[~eldest[visited]]]])

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many values the suffixes from the different places ``a`` and ``b`` share."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b)
        level = np.frexp((high - low + 1).astype(float))[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << int(k)) + 1])
        return found
