"""A hierarchical navigable small-world graph over one shard of vectors, as flat arrays.

Searches and insertions run for many vectors at once: each step extends every
search by its best open candidates with a few array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Neighbours per node above the ground layer (twice as many on it), and candidates kept while inserting.
LINKS = 16
BUILD_WIDTH = 96

_AT_ONCE = 256
_STEP = 4


def _best_first(vectors, near, queries, entries, width):
    """Walks the layer ``near`` from ``entries`` towards each query. Ids and similarities, best first, -1 where none."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(vectors) + 1), dtype=bool)
    seen[:, -1] = True
    ids = np.full((n, width), -1, dtype=np.int64)
    sims = np.full((n, width), -np.inf, dtype=np.float32)
    done = np.ones((n, width), dtype=bool)
    k = min(width, entries.shape[1])
    ids[:, :k] = entries[:, :k]
    seen[rows, ids] = True
    real = ids >= 0
    sims[real] = np.einsum("ij,ij->i", vectors[ids[real]], queries[np.nonzero(real)[0]])
    done[real] = False
    while True:
        order = np.argsort(np.where(done, np.inf, -sims), axis=1, kind="stable")[:, :_STEP]
        live = ~done[rows, order]
        if not live.any():
            break
        done[rows, order] = True
        found = np.where(live[:, :, None], near[ids[rows, order]], -1).reshape(n, -1)
        found = np.sort(np.where(seen[rows, found], -1, found), axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        seen[rows, found] = True
        real = found >= 0
        new = np.full(found.shape, -np.inf, dtype=np.float32)
        new[real] = np.einsum("ij,ij->i", vectors[found[real]], queries[np.nonzero(real)[0]])
        ids, sims, done = (np.concatenate(x, axis=1) for x in ((ids, found), (sims, new), (done, ~real)))
        best = np.argsort(-sims, axis=1, kind="stable")[:, :width]
        ids, sims, done = ids[rows, best], sims[rows, best], done[rows, best]
    return ids, sims


def _spread(vectors, ids, sims, most):
    """Up to ``most`` of each row's candidates (best first), preferring those not closer to a chosen one than to the row's vector."""
    n, width = ids.shape
    chosen = np.full((n, most), -1, dtype=np.int64)
    count = np.zeros(n, dtype=np.int64)
    closest = np.full((n, width), -np.inf, dtype=np.float32)
    points = vectors[ids]
    taken = np.zeros((n, width), dtype=bool)
    for j in range(width):
        pick = np.flatnonzero((ids[:, j] >= 0) & (count < most) & (closest[:, j] < sims[:, j]))
        if len(pick):
            chosen[pick, count[pick]] = ids[pick, j]
            count[pick] += 1
            taken[pick, j] = True
            closest[pick] = np.maximum(closest[pick], np.einsum("ijk,ik->ij", points[pick], points[pick, j]))
    for j in range(width):  # fill up with the best of the rest
        pick = np.flatnonzero((ids[:, j] >= 0) & (count < most) & ~taken[:, j])
        chosen[pick, count[pick]] = ids[pick, j]
        count[pick] += 1
    return chosen


@dataclass
class NeighbourGraph:
    """Vectors of one length (so that a larger inner product is a smaller distance) and their neighbours by layer."""

    vectors: np.ndarray
    layers: list[np.ndarray]
    entry: int

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 0) -> NeighbourGraph:
        n = len(vectors)
        level = np.floor(-np.log(np.random.default_rng(seed).uniform(1e-9, 1, n)) / np.log(LINKS)).astype(int)
        order = np.argsort(-level, kind="stable")
        graph = cls(vectors, [np.full((n, LINKS * (1 + (k == 0))), -1, dtype=np.int64) for k in range(level.max() + 1)], int(order[0]))
        at = 1
        while at < n:
            batch = order[at : at + min(_AT_ONCE, at)]
            graph._insert(batch, level[batch])
            at += len(batch)
        return graph

    def _insert(self, batch, level):
        entries = np.full((len(batch), 1), self.entry)
        among = self.vectors[batch] @ self.vectors[batch].T
        np.fill_diagonal(among, -np.inf)
        for k in range(len(self.layers) - 1, -1, -1):
            here = level >= k
            width = BUILD_WIDTH if here.any() else 1
            ids, sims = _best_first(self.vectors, self.layers[k], self.vectors[batch], entries, width)
            entries = ids[:, :8]
            if here.any():
                mates = np.where(here[None, :], among, -np.inf)[here]
                near = np.argsort(-mates, axis=1)[:, :LINKS]
                mate_sims = np.take_along_axis(mates, near, axis=1)
                ids = np.concatenate((ids[here], np.where(np.isfinite(mate_sims), batch[near], -1)), axis=1)
                sims = np.concatenate((sims[here], mate_sims), axis=1)
                best = np.argsort(-sims, axis=1, kind="stable")
                ids, sims = np.take_along_axis(ids, best, axis=1), np.take_along_axis(sims, best, axis=1)
                self._link(k, batch[here], _spread(self.vectors, ids, sims, LINKS))

    def _link(self, k, nodes, chosen):
        """Stores the new nodes' neighbours and the ways back; a full list keeps a well-spread choice."""
        near = self.layers[k]
        near[nodes, : chosen.shape[1]] = chosen
        to, source = chosen.ravel(), np.repeat(nodes, chosen.shape[1])
        to, source = to[to >= 0], source[to >= 0]
        order = np.argsort(to, kind="stable")
        to, source = to[order], source[order]
        ends, first, count = np.unique(to, return_index=True, return_counts=True)
        back = np.full((len(ends), count.max(initial=0)), -1, dtype=np.int64)
        back[np.repeat(np.arange(len(ends)), count), np.arange(len(to)) - np.repeat(first, count)] = source
        for i in range(0, len(ends), 1024):
            end = ends[i : i + 1024]
            ids = np.sort(np.concatenate((near[end], back[i : i + 1024]), axis=1), axis=1)
            ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
            sims = np.where(ids >= 0, np.einsum("ijk,ik->ij", self.vectors[ids], self.vectors[end]), -np.inf)
            best = np.argsort(-sims, axis=1, kind="stable")
            near[end] = _spread(self.vectors, np.take_along_axis(ids, best, axis=1), np.take_along_axis(sims, best, axis=1), near.shape[1])

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """The ``width`` nearest nodes found for each query, best first, -1 where there are fewer."""
        found = []
        for i in range(0, len(queries), _AT_ONCE):
            part = queries[i : i + _AT_ONCE]
            entries = np.full((len(part), 1), self.entry)
            for near in self.layers[:0:-1]:
                entries = _best_first(self.vectors, near, part, entries, 8)[0]
            found.append(_best_first(self.vectors, self.layers[0], part, entries, width)[0])
        return np.concatenate(found) if found else np.zeros((0, width), dtype=np.int64)
