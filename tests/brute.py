"""Plain-Python brute-force versions of the clustering rules, for small inputs.

Points are lists of ``(point_id, coords)`` in the order that breaks ties.
Distances add squared differences coordinate by coordinate, then take the
square root, exactly as the library does.
"""

from __future__ import annotations

import math


def dist(a, b) -> float:
    s = 0.0
    for x, y in zip(a, b):
        s = s + (x - y) * (x - y)
    return math.sqrt(s)


def farthest_first(points, k):
    picks = [0]
    pick_d = [None]
    while len(picks) < k:
        best, best_d = None, -1.0
        for i, (_, c) in enumerate(points):
            d = min(dist(c, points[j][1]) for j in picks)
            if d > best_d:
                best, best_d = i, d
        if best_d <= 0:
            break
        picks.append(best)
        pick_d.append(best_d)
    return picks, pick_d


def assign(points, centers):
    """Index of the nearest center (ties to the earlier) and the distance."""
    out = []
    for _, c in points:
        ds = [dist(c, cc) for cc in centers]
        m = min(ds)
        out.append((ds.index(m), m))
    return out


def greedy(points, weights, k, r, alpha):
    ball, cover = (1 + 2 * alpha) * r, (3 + 4 * alpha) * r
    unc = [True] * len(points)
    picks, balls, left = [], [], []
    while len(picks) < k and sum(w for w, u in zip(weights, unc) if u) > 0:
        best, best_w = None, -1
        for i, (_, c) in enumerate(points):
            bw = sum(weights[j] for j, (_, y) in enumerate(points) if unc[j] and dist(c, y) < ball)
            if bw > best_w:
                best, best_w = i, bw
        picks.append(best)
        balls.append(best_w)
        for j, (_, y) in enumerate(points):
            if unc[j] and dist(points[best][1], y) < cover:
                unc[j] = False
        left.append(sum(w for w, u in zip(weights, unc) if u))
    return picks, balls, left


def first_guess(points, m):
    locs = []
    for _, c in points:
        if tuple(c) not in {tuple(x) for x in locs}:
            locs.append(c)
        if len(locs) == m:
            break
    if len(locs) < 2:
        return 0.0, len(locs)
    return min(dist(a, b) for i, a in enumerate(locs) for b in locs[i + 1 :]) / 2, len(locs)


def kcenter(points, weights, k, z, alpha):
    r0, n_loc = first_guess(points, k + z + 1)
    if n_loc < 2:
        return [0], 0.0, 0.0, 1
    r, g = r0, 1
    while True:
        picks, _, left = greedy(points, weights, k, r, alpha)
        if (left[-1] if left else sum(weights)) <= z:
            return picks, r0, r, g
        r, g = r * 2, g + 1


def coreset(points, size, num_buckets):
    """Per bucket (point_id mod num_buckets): picks in order and their weights."""
    out = {}
    for b in range(num_buckets):
        pts = sorted([p for p in points if p[0] % num_buckets == b])
        if not pts:
            continue
        picks, _ = farthest_first(pts, size)
        owners = assign(pts, [pts[i][1] for i in picks])
        weights = [sum(1 for o, _ in owners if o == j) for j in range(len(picks))]
        out[b] = [(pts[i][0], pts[i][1], w) for i, w in zip(picks, weights)]
    return out
