"""NumPy kernel for the weighted k-center-with-outliers solver on a bounded set.

It runs inside one Spark task on a point set whose size is bounded by the
solver's parameters (a coreset of ``num_buckets * (k+z+1)`` weighted points),
never on raw input.  Points are in a given order that breaks every tie.

Distances match the Spark expressions bit for bit: squared differences are
added coordinate by coordinate, left to right, then square-rooted; balls are
open and are tested on the distance itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Point sets up to this size keep their full distance matrix between steps.
MATRIX_POINTS = 4096
CHUNK_ROWS = 512

# Rows that one step of a task takes together.
PIECE_ROWS = 500_000


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in tables of about ``PIECE_ROWS``, whose memory is bounded and which hold many neighbours."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= PIECE_ROWS:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


def by_group(piece: pa.Table) -> Iterator[tuple[str, np.ndarray]]:
    """Each group ``_g`` of a piece with the places of its rows."""
    groups = piece["_g"].combine_chunks().dictionary_encode()
    codes = groups.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    return zip(groups.dictionary.to_pylist(), np.split(order, np.cumsum(np.bincount(codes))[:-1]))


def pair_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between every row of ``a`` and every row of ``b``."""
    total = None
    for i in range(a.shape[1]):
        d = a[:, i][:, None] - b[:, i][None, :]
        total = d * d if total is None else total + d * d
    return np.sqrt(total)


class _Distances:
    """Row blocks of the distance matrix, cached when the set is small."""

    def __init__(self, coords: np.ndarray):
        self.coords = coords
        self.n = coords.shape[0]
        self.full = pair_distances(coords, coords) if self.n <= MATRIX_POINTS else None

    def row(self, i: int) -> np.ndarray:
        if self.full is not None:
            return self.full[i]
        return pair_distances(self.coords[i : i + 1], self.coords)[0]

    def ball_sums(self, weights: np.ndarray, radius: float) -> np.ndarray:
        """For every point, the total of ``weights`` strictly within ``radius``."""
        if self.full is not None:
            return (self.full < radius) @ weights
        return _grid_ball_sums(self.coords, weights, radius)


# Neighbouring points that look for their nearest site together.
BLOCK_POINTS = 128


def nearest_sites(coords: np.ndarray, sites: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every point its nearest site, the earlier one on ties, and the distance to it.

    Points near each other form a block, which is compared only with the sites
    that may be the nearest of one of its points.
    """
    nearest, distance = np.zeros(len(coords), np.int64), np.zeros(len(coords))
    strips = max(1, round((len(coords) / BLOCK_POINTS) ** 0.5))
    strip = np.empty(len(coords), np.int64)
    strip[np.argsort(coords[:, 0], kind="stable")] = np.arange(len(coords)) * strips // max(1, len(coords))
    order = np.lexsort((coords[:, min(1, coords.shape[1] - 1)], strip))
    begins = np.arange(0, len(coords), BLOCK_POINTS)
    if not len(begins):
        return nearest, distance
    low, high = np.minimum.reduceat(coords[order], begins), np.maximum.reduceat(coords[order], begins)
    to_middle = pair_distances((low + high) / 2, sites)
    extent = np.sqrt(((high - low) ** 2).sum(axis=1)) + np.abs(low).max(axis=1) * 1e-14
    too_far = to_middle > (to_middle.min(axis=1) * (1 + 1e-9) + extent * (1 + 1e-9))[:, None]
    for begin, far in zip(begins, too_far):
        rows, near = order[begin : begin + BLOCK_POINTS], np.flatnonzero(~far)
        apart = pair_distances(coords[rows], sites[near])
        first = apart.argmin(axis=1)
        nearest[rows], distance[rows] = near[first], apart[np.arange(len(rows)), first]
    return nearest, distance


# Cells are this much wider than the radius, so rounding cannot hide a pair.
_CELL_SLACK = 1.0 + 1e-9


def _grid_ball_sums(coords: np.ndarray, weights: np.ndarray, radius: float) -> np.ndarray:
    """Ball sums through a grid on the first two coordinates: each cell is
    compared with its 3x3 neighbourhood only, in blocks of bounded size."""
    n, dim = coords.shape
    cell = radius * _CELL_SLACK
    cx = np.floor(coords[:, 0] / cell).astype(np.int64)
    cy = np.floor(coords[:, 1] / cell).astype(np.int64) if dim >= 2 else np.zeros(n, dtype=np.int64)
    order = np.lexsort((cy, cx))
    keys = np.stack([cx[order], cy[order]], axis=1)
    starts = np.flatnonzero(np.r_[True, np.any(keys[1:] != keys[:-1], axis=1)])
    ends = np.r_[starts[1:], n]
    where = {(int(keys[s, 0]), int(keys[s, 1])): (s, e) for s, e in zip(starts, ends)}
    out = np.zeros(n, dtype=np.float64)
    for (ax, ay), (s, e) in where.items():
        rows = order[s:e]
        near = [order[b0:b1] for dx in (-1, 0, 1) for dy in ((-1, 0, 1) if dim >= 2 else (0,))
                if (b := where.get((ax + dx, ay + dy))) is not None for b0, b1 in [b]]
        cols = np.concatenate(near)
        for r0 in range(0, len(rows), CHUNK_ROWS):
            block = rows[r0 : r0 + CHUNK_ROWS]
            d = pair_distances(coords[block], coords[cols])
            out[block] = (d < radius) @ weights[cols]
    return out


def first_guess(coords: np.ndarray, m: int) -> tuple[float, int, int]:
    """Half the least distance among the first ``m`` distinct locations.

    Returns ``(radius, n_used, n_distinct_seen)``; the radius is 0 when only
    one location exists.
    """
    seen: dict[tuple, int] = {}
    for i in range(coords.shape[0]):
        key = tuple(coords[i].tolist())
        if key not in seen:
            seen[key] = i
            if len(seen) == m:
                break
    idx = np.array(sorted(seen.values()), dtype=np.int64)
    if len(idx) < 2:
        return 0.0, len(idx), len(idx)
    d = pair_distances(coords[idx], coords[idx])
    iu = np.triu_indices(len(idx), 1)
    return float(d[iu].min()) / 2.0, len(idx), len(idx)


def greedy_cover(
    dist: _Distances, weights: np.ndarray, k: int, radius: float, alpha: float
) -> tuple[list[int], list[float], list[float]]:
    """One radius guess: picks, their ball weights and the uncovered weight after each."""
    ball_r = (1 + 2 * alpha) * radius
    cover_r = (3 + 4 * alpha) * radius
    uncovered = np.ones(dist.n, dtype=bool)
    picks: list[int] = []
    balls: list[float] = []
    left: list[float] = []
    w = weights.astype(np.float64)
    while len(picks) < k and w[uncovered].sum() > 0:
        sums = dist.ball_sums(np.where(uncovered, w, 0.0), ball_r)
        best = int(np.argmax(sums))
        picks.append(best)
        balls.append(float(sums[best]))
        uncovered &= ~(dist.row(best) < cover_r)
        left.append(float(w[uncovered].sum()))
    return picks, balls, left


def solve(
    coords: np.ndarray, weights: np.ndarray, k: int, z: float, alpha: float
) -> tuple[list[int], float, float, int]:
    """Weighted k-center with outliers by greedy covers under a doubling radius.

    Returns ``(pick positions, initial_radius, final_radius, n_guesses)``.
    """
    if k < 1 or z < 0:
        raise ValueError("k must be at least 1 and z at least 0")
    n = coords.shape[0]
    if n == 0:
        return [], 0.0, 0.0, 0
    r0, _, n_loc = first_guess(coords, k + int(z) + 1)
    if n_loc < 2:
        return [0], 0.0, 0.0, 1
    dist = _Distances(coords)
    w = weights.astype(np.float64)
    total = float(w.sum())
    r = r0
    guesses = 1
    while True:
        cover_r = (3 + 4 * alpha) * r
        bound = dist.ball_sums(w, cover_r).max()
        if total - k * bound <= z:
            picks, _, left = greedy_cover(dist, w, k, r, alpha)
            if (left[-1] if left else total) <= z:
                return picks, r0, r, guesses
        r = r * 2
        guesses += 1
        if not np.isfinite(r):
            raise ArithmeticError("radius search did not converge")


def further_picks(
    distance: np.ndarray, ids: np.ndarray, coords: np.ndarray, low: np.ndarray, high: np.ndarray, size: int
) -> tuple[list[int], list[float], float]:
    """Up to ``size`` further picks of a farthest-first traversal, from a summary of the points by cells.

    Each cell is known by its farthest point (its ``distance`` to the nearest
    pick so far, its id and ``coords``; ties to the lowest id) and by its extent
    from ``low`` to ``high``.  That point stays the farthest of its cell until a
    pick comes closer to it; from then on there is only an upper bound, and
    picking ends where such a cell might hold the next pick.  Returns the rows of
    the picks, their distances, and the largest distance that may be left.
    """
    left, known = distance.copy(), np.ones(len(distance), bool)
    alone = (low == high).all(axis=1)  # all points of the cell share one location
    picks: list[int] = []
    reached: list[float] = []
    while len(picks) < size:
        best = left[known].max(initial=0.0)
        if not best > left[~known].max(initial=0.0):
            break
        ties = np.flatnonzero(known & (left == best))
        row = int(ties[np.argmin(ids[ties])])
        picks.append(row)
        reached.append(float(best))
        site = coords[row : row + 1]
        to_farthest = pair_distances(site, coords)[0]
        to_corner = pair_distances(site, np.where(np.abs(site - low) > np.abs(site - high), low, high))[0]
        known &= alone | (to_farthest >= left)
        left = np.where(alone, np.minimum(left, to_farthest), np.where(known, left, np.minimum(left, to_corner)))
    return picks, reached, float(left.max(initial=0.0))


# Points are taken in strips of this many or more, at most this many strips at a time.
STRIP_POINTS, MOST_STRIPS = 64, 512
# Room for rounding, as a share of the radius, where a point is taken or left without measuring its distance.
EDGE_SLACK = 1e-7


def ball_weights(coords: np.ndarray, weights: np.ndarray, centers: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each of ``centers``, the total of ``weights`` strictly within its radius.

    Points lie in strips along the first axis.  In a strip a ball covers one run of
    points whole, and distances are taken only at both ends of it; beyond two
    dimensions they are taken for the whole run.
    """
    total, dim = np.zeros(len(centers), weights.dtype), coords.shape[1]
    across = coords[:, 1] if dim > 1 else np.zeros(len(coords))
    far = centers[:, 1] if dim > 1 else np.zeros(len(centers))
    order = np.argsort(across, kind="stable")
    for strip in np.array_split(order, min(MOST_STRIPS, max(1, len(order) // STRIP_POINTS))):
        if not len(strip):
            continue
        low, high = across[strip[0]] - far, across[strip[-1]] - far
        nearest = np.maximum(0.0, np.maximum(low, -high))
        met = np.flatnonzero(nearest < radii)
        if not len(met):
            continue
        strip = strip[np.argsort(coords[strip, 0], kind="stable")]
        along, own, running = coords[strip, 0], weights[strip], np.concatenate([[0], np.cumsum(weights[strip])])
        x, r = centers[met, 0], radii[met]
        farthest = np.maximum(np.abs(low[met]), np.abs(high[met]))
        slack = r * EDGE_SLACK + np.abs(x) * 1e-14
        outer = np.sqrt(np.maximum(0.0, r * r - nearest[met] ** 2)) + slack
        inner = np.sqrt(np.maximum(0.0, r * r - farthest ** 2)) - slack
        begin, end = np.searchsorted(along, x - outer), np.searchsorted(along, x + outer, "right")
        sure = (inner > 0) & (farthest < r) & (dim <= 2)
        first = np.where(sure, np.searchsorted(along, x - inner), end)
        last = np.where(sure, np.searchsorted(along, x + inner, "right"), end)
        total[met] += running[last] - running[first]
        for start, stop in ((begin, first), (last, end)):
            length = stop - start
            for part in np.array_split(np.arange(len(met)), 1 + int(length.sum()) // 2_000_000):
                n = length[part]
                which = np.repeat(part, n)
                if len(which):
                    rows = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n) + start[which]
                    apart = None
                    for i in range(dim):
                        d = coords[strip[rows], i] - centers[met[which], i]
                        apart = d * d if apart is None else apart + d * d
                    inside = np.sqrt(apart) < r[which]
                    np.add.at(total, met[which[inside]], own[rows[inside]])
    return total


# Distances that are measured in one step.
STEP_DISTANCES = 4_000_000


def two_nearest(coords: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every point its nearest center, the earlier one on ties, and the distances to the nearest two (infinite if there is no second)."""
    apart = pair_distances(centers, coords)
    every = np.arange(len(coords))
    nearest = apart.argmin(axis=0)
    first = apart[nearest, every]
    apart[nearest, every] = np.inf
    return nearest, first, apart.min(axis=0)


class LargestByCenter:
    """The ``n`` largest distances of every center, from distances that come in pieces."""

    def __init__(self, n_centers: int, n: int):
        self.n, self.least = n, np.full(n_centers, -1.0)
        self.center, self.distance = np.zeros(0, np.int64), np.zeros(0)

    def add(self, center: np.ndarray, distance: np.ndarray) -> None:
        larger = distance > self.least[center]
        center, distance = np.concatenate([self.center, center[larger]]), np.concatenate([self.distance, distance[larger]])
        order = np.lexsort((-distance, center))
        center, distance = center[order], distance[order]
        rank = np.arange(len(center)) - np.searchsorted(center, center)
        last = rank == self.n - 1
        self.least[center[last]] = distance[last]
        self.center, self.distance = center[rank < self.n], distance[rank < self.n]
