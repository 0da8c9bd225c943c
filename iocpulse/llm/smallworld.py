"""A hierarchical navigable small-world graph in numpy, built and searched many vectors at a time."""

from __future__ import annotations

import numpy as np

DEGREE, BUILD_BEAM, STEP = 32, 48, 8
_SHRINK = 16
# The widest beam of a search, and the most similarities that a scan holds at once.
WIDEST, SCANNED = 512, 1 << 22


class SmallWorld:
    """Layers of neighbour lists over unit vectors.

    Vectors come in random order and layer k holds the first n / 16^k of them,
    which is the usual random choice of levels.  `links[k]` has one row of
    neighbours per vector of the layer, -1 where there is none.
    """

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray] | None = None):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        self.links = links or []
        if links is None:
            sizes = [len(vectors)]
            while sizes[-1] > 4 * _SHRINK * DEGREE:
                sizes.append(-(-sizes[-1] // _SHRINK))
            for size in reversed(sizes):
                self._add_layer(size)

    def _add_layer(self, size: int) -> None:
        upper = self.links
        layer = np.full((size, DEGREE), -1, np.int32)
        done = 0
        while done < size:
            end = min(size, done + min(2048, max(4 * DEGREE, done)))
            new = np.arange(done, end)
            own = self.vectors[done:end] @ self.vectors[done:end].T
            np.fill_diagonal(own, -np.inf)
            k = min(len(new) - 1, BUILD_BEAM)
            near = np.argpartition(-own, k - 1, axis=1)[:, :k] if k else np.zeros((len(new), 0), int)
            ids, like = near + done, np.take_along_axis(own, near, 1)
            if done:
                old, old_like = self._beam(self.vectors[new], layer[:done], self._entries(self.vectors[new], upper, done), BUILD_BEAM)
                ids, like = np.hstack([ids, old]), np.hstack([like, old_like])
            layer[new] = self._diverse(ids, like)
            self._link_back(layer, new)
            done = end
        self.links = [layer, *upper]

    def _entries(self, queries: np.ndarray, upper: list[np.ndarray], below: int) -> np.ndarray:
        """A starting point for each query, found by descending through the upper layers."""
        at = np.zeros((len(queries), 1), np.int64)
        for layer in reversed(upper):
            at = self._beam(queries, layer, at, 4)[0]
            at = np.where(at < 0, 0, at)
        return np.where(at < below, at, 0)

    def _diverse(self, ids: np.ndarray, like: np.ndarray) -> np.ndarray:
        """Up to DEGREE neighbours of each row: first those closer to the row than to any one already chosen."""
        order = np.argsort(-like, axis=1)[:, : BUILD_BEAM + DEGREE]
        ids, like = np.take_along_axis(ids, order, 1), np.take_along_axis(like, order, 1)
        vectors = self.vectors[ids]
        among = vectors @ vectors.transpose(0, 2, 1)
        nearest, chosen = np.full(like.shape, -np.inf, np.float32), np.zeros(like.shape, bool)
        for j in range(ids.shape[1]):
            take = (nearest[:, j] < like[:, j]) & np.isfinite(like[:, j])
            chosen[:, j] = take
            np.maximum(nearest, among[:, j], out=nearest, where=take[:, None])
        rank = np.argsort(np.where(np.isfinite(like), ~chosen, 2), axis=1, kind="stable")[:, :DEGREE]
        picked = np.where(np.isfinite(np.take_along_axis(like, rank, 1)), np.take_along_axis(ids, rank, 1), -1)
        out = np.full((len(ids), DEGREE), -1, np.int32)
        out[:, : picked.shape[1]] = picked
        return out

    def _link_back(self, layer: np.ndarray, new: np.ndarray) -> None:
        """Offers every new vector to its neighbours, which keep the most useful ones."""
        target, source = layer[new].ravel(), np.repeat(new, DEGREE)
        target, source = target[target >= 0], source[target >= 0]
        like = np.einsum("ij,ij->i", self.vectors[target], self.vectors[source])
        order = np.lexsort((-like, target))
        target, source, like = target[order], source[order], like[order]
        nodes, first = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        use = place < DEGREE
        row = np.searchsorted(nodes, target[use])
        for a in range(0, len(nodes), 2048):
            part = nodes[a: a + 2048]
            ids = np.full((len(part), 2 * DEGREE), -1, np.int64)
            ids[:, :DEGREE] = layer[part]
            mine = (row >= a) & (row < a + len(part))
            ids[row[mine] - a, DEGREE + place[use][mine]] = source[use][mine]
            ids = _without_repeats(ids)
            sims = np.einsum("ijk,ik->ij", self.vectors[ids], self.vectors[part])
            layer[part] = self._diverse(ids, np.where(ids >= 0, sims, -np.inf))

    def _beam(self, queries: np.ndarray, layer: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The `width` most similar vectors that a best-first walk finds, with their similarities; -1 and -inf pad."""
        n = len(queries)
        ids, like = np.full((n, width), -1, np.int64), np.full((n, width), -np.inf, np.float32)
        open_ = np.zeros((n, width), bool)
        seen = np.zeros((n, len(layer)), bool)
        active, fresh = np.arange(n), _without_repeats(np.where(start < len(layer), start, -1))
        while len(active):
            rows = np.arange(len(active))[:, None]
            fresh = np.where((fresh >= 0) & ~seen[active[:, None], fresh], fresh, -1)
            keep = fresh >= 0
            seen[np.broadcast_to(active[:, None], fresh.shape)[keep], fresh[keep]] = True
            sims = np.where(keep, (self.vectors[fresh] @ queries[active][:, :, None])[:, :, 0], -np.inf)
            all_ids, all_like = np.hstack([ids[active], fresh]), np.hstack([like[active], sims])
            all_open = np.hstack([open_[active], keep])
            best = np.argpartition(-all_like, width - 1, axis=1)[:, :width]
            ids[active], like[active] = all_ids[rows, best], all_like[rows, best]
            waiting = np.where(all_open[rows, best], like[active], -np.inf)
            step = min(STEP, width)
            nxt = np.argpartition(-waiting, step - 1, axis=1)[:, :step]
            use = np.isfinite(np.take_along_axis(waiting, nxt, 1))
            opened = all_open[rows, best]
            opened[rows, nxt] = False
            open_[active] = opened
            more = use.any(1)
            nodes = np.where(use, ids[active][rows, nxt], -1)[more]
            active = active[more]
            fresh = np.where(nodes[:, :, None] >= 0, layer[nodes], -1).reshape(len(active), nodes.shape[1] * DEGREE)
            fresh = _without_repeats(fresh)
        return ids, like

    def search(self, queries: np.ndarray, least: float, width: int, block: int = 1024):
        """Pairs (query, vector) with a similarity of at least `least`, a bounded number at a time.

        A full beam is widened until it is not; queries that fill a beam of
        `WIDEST` are compared with every vector.
        """
        for a in range(0, len(queries), block):
            todo, beam = np.arange(a, min(a + block, len(queries))), min(width, len(self.vectors))
            while len(todo) and beam <= WIDEST:
                part = queries[todo]
                ids, like = self._beam(part, self.links[0], self._entries(part, self.links[1:], len(self.vectors)), beam)
                hit = like >= least
                full = hit.all(1) & (beam < len(self.vectors))
                q, k = np.nonzero(hit & ~full[:, None])
                yield todo[q], ids[q, k]
                todo, beam = todo[full], 4 * beam if 4 * beam <= WIDEST else WIDEST + 1
            for q, v in self.scan(queries[todo], least):
                yield todo[q], v

    def scan(self, queries: np.ndarray, least: float, width: int = 0):
        """The same pairs as `search`, from a comparison with every vector."""
        block = max(1, SCANNED // len(self.vectors))
        for a in range(0, len(queries), block):
            q, v = np.nonzero(queries[a: a + block] @ self.vectors.T >= least)
            yield q + a, v


def _without_repeats(ids: np.ndarray) -> np.ndarray:
    """Each row sorted, repeated entries set to -1."""
    ids = np.sort(ids, axis=1)
    ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
    return ids
