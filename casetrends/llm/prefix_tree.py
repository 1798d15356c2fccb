"""A tree of ordered n-gram sets that is searched for all sets similar to a given one."""

from __future__ import annotations

import numpy as np


class PrefixTree:
    """Sets stored along shared paths, each edge holding a run of n-grams.

    The sets are arrays in one global order without repeats. Searching follows
    the tree once per probe: sets with a common beginning share the overlap
    counted along it, and a subtree is left as soon as even a full match of what
    remains of its sets and of the probe could not reach the similarity.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        self.root = self._grow(sets, list(range(len(sets))), 0)

    def _grow(self, sets, members, start):
        # A node: run of n-grams, depth after it, smallest and largest set below, sets ending here, children.
        root = ([], 0, 0, 0, [], [])
        todo = [(root, members, start)]
        while todo:
            parent, group, at = todo.pop()
            by_next: dict[int, list[int]] = {}
            for m in group:
                if self.sizes[m] > at:
                    by_next.setdefault(int(sets[m][at]), []).append(m)
            for same in by_next.values():
                first = sets[same[0]]
                end = min(int(self.sizes[m]) for m in same)
                for m in same[1:]:
                    differ = np.flatnonzero(first[at:end] != sets[m][at:end])
                    end = at + int(differ[0]) if len(differ) else end
                sizes = self.sizes[same]
                node = (first[at:end], end, int(sizes.min()), int(sizes.max()), [m for m in same if self.sizes[m] == end], [])
                parent[5].append(node)
                if len(node[4]) < len(same):
                    todo.append((node, same, end))
        return root

    def similar(self, probe: np.ndarray, percent: int) -> list[int]:
        """Positions of the sets whose Jaccard similarity with ``probe`` is at least ``percent`` / 100."""
        n = len(probe)
        order = np.argsort(probe)
        ordered = probe[order]
        found = []
        todo = [(child, 0, n) for child in self.root[5]]
        while todo:
            (run, depth, least, most, ending, children), overlap, left = todo.pop()
            at = np.minimum(np.searchsorted(ordered, run), n - 1)
            hits = order[at[ordered[at] == run]]
            if len(hits):
                overlap += len(hits)
                left = n - 1 - int(hits[-1])
            for m in ending:
                if overlap * (100 + percent) >= percent * (n + depth):
                    found.append(m)
            if children and (overlap + min(left, most - depth)) * (100 + percent) >= percent * (n + least):
                todo.extend((child, overlap, left) for child in children)
        return found
