"""A directed neighbour graph with robust pruning in numpy, built and searched many vectors at a time.

Vectors are inserted in growing batches.  A greedy search of the graph so far
proposes the neighbours of each new vector; pruning then keeps the nearest
one and drops every candidate that lies closer to it, by the factor `ALPHA`,
than to the vector itself, and so on.  That leaves near neighbours in all
directions and some long edges.  New vectors are offered to their neighbours,
which prune in the same way.  Searches start from a central vector.
"""

from __future__ import annotations

import numpy as np

DEGREE, BUILD_BEAM, ALPHA = 32, 64, 1.2
STEP, BLOCK = 8, 512


def _once(ids: np.ndarray) -> np.ndarray:
    """Rows sorted, repeats within a row replaced by -1."""
    ids = np.sort(ids, axis=1)
    ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
    return ids


class PrunedGraph:
    """Neighbours by inner product.

    Vectors get one more component that brings them all to the same length, so
    that between them a large inner product means a small distance, while
    their inner product with a query, which has a zero there, stays as it is.
    """

    def __init__(self, vectors: np.ndarray):
        length = np.einsum("ij,ij->i", vectors, vectors)
        self.reach = float(length.max())
        self.vectors = np.hstack([vectors, np.sqrt(np.maximum(self.reach - length, 0))[:, None]]).astype(np.float32)
        n = len(vectors)
        self.links = np.full((n, DEGREE), -1, np.int32)
        done = min(n, 2 * DEGREE)
        self.start = int((self.vectors[:done] @ self.vectors.mean(0)).argmax())
        self._connect(np.arange(done), np.tile(np.arange(done), (done, 1)))
        while done < n:
            # Batches double, so that all of them together prune each node's links a bounded number of times.
            new = np.arange(done, min(n, 2 * done))
            self._connect(new, self._proposed(new))
            done = new[-1] + 1
        # Once more for those inserted early or together, whose neighbours were not all there.
        self._connect(np.arange(n), np.hstack([self._proposed(np.arange(n)), self.links]))

    def _proposed(self, nodes: np.ndarray) -> np.ndarray:
        return np.concatenate([self.search(self.vectors[nodes[a: a + BLOCK]], BUILD_BEAM)[0] for a in range(0, len(nodes), BLOCK)])

    def _connect(self, nodes: np.ndarray, candidates: np.ndarray) -> None:
        self.links[nodes] = self._pruned(nodes, candidates)
        source, target = np.repeat(nodes, DEGREE), self.links[nodes].ravel()
        source, target = source[target >= 0], target[target >= 0]
        # Each neighbour looks at the nearest of those that chose it.
        like = np.einsum("ij,ij->i", self.vectors[source], self.vectors[target])
        order = np.lexsort((-like, target))
        source, target = source[order], target[order]
        chosen, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        offered = np.full((len(chosen), DEGREE), -1, np.int64)
        use = place < DEGREE
        offered[np.repeat(np.arange(len(chosen)), count)[use], place[use]] = source[use]
        self.links[chosen] = self._pruned(chosen, np.hstack([self.links[chosen], offered]))

    def _pruned(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Up to DEGREE neighbours of each node out of its candidates (-1: none)."""
        out = np.full((len(nodes), DEGREE), -1, np.int32)
        for a in range(0, len(nodes), BLOCK):
            own = nodes[a: a + BLOCK]
            ids = _once(np.where(candidates[a: a + BLOCK] == own[:, None], -1, candidates[a: a + BLOCK]))
            there = self.vectors[ids]
            away = np.where(ids >= 0, self.reach - np.einsum("ijk,ik->ij", there, self.vectors[own]), np.inf)
            order = np.argsort(away, axis=1)[:, : BUILD_BEAM + DEGREE]
            ids, away = np.take_along_axis(ids, order, 1), np.take_along_axis(away, order, 1)
            there = self.vectors[ids]
            # Half squared distances, so the factor applies squared.
            among = ALPHA ** 2 * (self.reach - there @ there.transpose(0, 2, 1))
            open_, kept = np.isfinite(away), np.zeros(away.shape, bool)
            for j in range(ids.shape[1]):
                take = open_[:, j] & (kept.sum(1) < DEGREE)
                kept[:, j] = take
                open_ &= ~(take[:, None] & (among[:, j] <= away))
            row, column = np.nonzero(kept)
            out[a + row, (np.cumsum(kept, 1) - 1)[row, column]] = ids[row, column]
        return out

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The `width` vectors with the largest inner products that a beam search finds; -1 and -inf pad.

        Each turn expands the STEP best vectors of the beam that were not expanded yet.
        """
        n, width = len(queries), min(width, len(self.vectors))
        ids, like = np.full((n, width), -1, np.int64), np.full((n, width), -np.inf, np.float32)
        waiting, seen = np.zeros((n, width), bool), np.zeros((n, len(self.vectors)), bool)
        live, fresh = np.arange(n), np.full((n, 1), self.start)
        while len(live):
            fresh = np.where(seen[live[:, None], fresh], -1, fresh)
            row, column = np.nonzero(fresh >= 0)
            seen[live[row], fresh[row, column]] = True
            near = np.full(fresh.shape, -np.inf, np.float32)
            near[row, column] = np.einsum("ij,ij->i", self.vectors[fresh[row, column]], queries[live[row]])
            pool = np.hstack([like[live], near])
            best = np.argpartition(-pool, width - 1, axis=1)[:, :width]
            like[live] = np.take_along_axis(pool, best, 1)
            ids[live] = np.take_along_axis(np.hstack([ids[live], fresh]), best, 1)
            waits = np.take_along_axis(np.hstack([waiting[live], fresh >= 0]), best, 1)
            order = np.argsort(np.where(waits, -like[live], np.inf), axis=1)[:, :STEP]
            expand = np.take_along_axis(waits, order, 1)
            np.put_along_axis(waits, order, False, 1)
            waiting[live] = waits
            nodes = np.where(expand, np.take_along_axis(ids[live], order, 1), -1)
            more = expand.any(1)
            live, nodes = live[more], nodes[more]
            fresh = _once(np.where(nodes[:, :, None] >= 0, self.links[nodes], -1).reshape(len(live), nodes.shape[1] * DEGREE))
        return ids, like

    def scan(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The same from a comparison with every vector."""
        like = queries @ self.vectors.T
        ids = np.argpartition(-like, min(width, like.shape[1]) - 1, axis=1)[:, :width]
        return ids, np.take_along_axis(like, ids, 1)
