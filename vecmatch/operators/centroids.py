"""Nearest of many centroids: tiles of neighbouring centroids, most of which distance bounds rule out.

Centroids are split at medians into tiles of bounded size.  A vector compares itself with
the tile whose centre is nearest first, and then only with tiles that may hold a centroid as
near: by the triangle inequality none is nearer than the centre's distance less the tile's
radius.  Memory follows the tile size and not the number of centroids.
"""

from __future__ import annotations

import numpy as np

from vecmatch.operators.knn import exact_squares, not_below, screened

# Most centroids in a tile.
TILE = 1 << 10
# Most elements of one matrix of vectors by centroids.
_ELEMENTS = 1 << 22


def _nearest_in(X: np.ndarray, C: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest row of C for each row of X (ties: lowest index) and its squared distance.

    A matrix product finds the near candidates; they are re-scored exactly as
    sum((x - c)^2), so ties between equal centroids resolve exactly.
    """
    squares, room = screened(X, C, np.einsum("ij,ij->i", X, X), np.einsum("ij,ij->i", C, C))
    limit = not_below(squares.min(axis=1) + 2 * room, squares.dtype)
    rows, columns = np.divmod(np.flatnonzero(squares <= limit[:, None]), len(C))
    exact = exact_squares(X, C, rows, columns)
    best = np.minimum.reduceat(exact, np.searchsorted(rows, np.arange(len(X))))
    hits = np.flatnonzero(exact == best[rows])
    return columns[hits[np.searchsorted(rows[hits], np.arange(len(X)))]], best


class CentroidTiles:
    """Rows of ``centroids`` in tiles; ``first`` is the number of the first row among all centroids."""

    def __init__(self, centroids: np.ndarray, first: int = 0, tile: int | None = None):
        self.first = first
        parts, self.tiles = [np.arange(len(centroids))], []
        while parts:
            rows = parts.pop()
            if len(rows) <= (tile or TILE):
                self.tiles.append(np.sort(rows))
                continue
            widest = int(np.argmax(centroids[rows].var(axis=0)))
            order = np.argpartition(centroids[rows, widest], len(rows) // 2)
            parts += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
        self.members = [centroids[rows] for rows in self.tiles]
        self.centres = np.array([m.mean(axis=0) for m in self.members])
        self.radii = np.array([np.sqrt(((m - c) ** 2).sum(axis=1).max()) for m, c in zip(self.members, self.centres)])

    def nearest(self, X: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each row of X (ties: lowest number) and its squared distance."""
        label, sq = np.zeros(len(X), np.int64), np.zeros(len(X))
        rows = max(1, _ELEMENTS // max(len(self.tiles), max(map(len, self.tiles))))
        for lo in range(0, len(X), rows):
            label[lo : lo + rows], sq[lo : lo + rows] = self._nearest(X[lo : lo + rows])
        return label, sq

    def _nearest(self, X: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        label, best = np.full(len(X), np.iinfo(np.int64).max), np.full(len(X), np.inf)

        def compare(t: int, rows: np.ndarray) -> None:
            if len(rows):
                own, sq = _nearest_in(X[rows], self.members[t])
                own = self.tiles[t][own] + self.first
                better = (sq < best[rows]) | ((sq == best[rows]) & (own < label[rows]))
                label[rows[better]], best[rows[better]] = own[better], sq[better]

        if len(self.tiles) == 1:
            compare(0, np.arange(len(X)))
            return label, best
        xsq, csq = np.einsum("ij,ij->i", X, X), np.einsum("ij,ij->i", self.centres, self.centres)
        away = np.sqrt(np.maximum(0, xsq[:, None] + csq[None, :] - 2.0 * (X @ self.centres.T)))
        home = away.argmin(axis=1)
        for t in range(len(self.tiles)):
            compare(t, np.flatnonzero(home == t))
        # The slack covers the rounding of the product above.
        least = away - self.radii - 1e-6 * (np.sqrt(xsq.max()) + np.sqrt(csq.max()) + self.radii.max())
        for t in np.argsort(least.min(axis=0)):
            compare(t, np.flatnonzero((least[:, t] <= np.sqrt(best)) & (home != t)))
        return label, best
