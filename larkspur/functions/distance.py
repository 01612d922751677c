"""Euclidean distance and nearest-center expressions on ``array<double>`` columns.

Distances are the square root of the sum of squared coordinate differences,
added in coordinate order, in double precision.  When the dimension is known
the sum is written out term by term, which keeps it inside whole-stage code
generation; otherwise it is a higher-order ``aggregate`` over ``zip_with``.
Arrays of different lengths raise an error rather than giving NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Center lists up to this size are written out as one expression per center;
# larger lists use a higher-order function over a literal array.
UNROLL_CENTERS = 64


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _length_guard(a: Column, b: Column, value: Column) -> Column:
    return F.when(F.size(a) != F.size(b), F.raise_error(F.lit("coordinate arrays differ in length"))).otherwise(
        value
    )


def squared_distance(a, b, dim: int | None = None) -> Column:
    """Sum of squared differences of two array columns, in coordinate order."""
    a, b = _col(a), _col(b)
    if dim is not None:
        total = None
        for i in range(dim):
            d = F.get(a, i) - F.get(b, i)
            term = d * d
            total = term if total is None else total + term
        return _length_guard(a, b, F.when(F.size(a) != F.lit(dim), F.raise_error(
            F.lit(f"expected {dim} coordinates"))).otherwise(total))
    sq = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return _length_guard(a, b, F.aggregate(sq, F.lit(0.0), lambda s, v: s + v))


def euclidean_distance(a, b, dim: int | None = None) -> Column:
    """L2 distance between two array columns (or literal arrays)."""
    return F.sqrt(squared_distance(a, b, dim))


def literal_point(coords: Sequence[float]) -> Column:
    """An ``array<double>`` literal."""
    return F.array(*[F.lit(float(x)) for x in coords])


def distance_to_site(coords, site: Sequence[float]) -> Column:
    """Distance from an array column to one fixed site, written out per coordinate."""
    coords = _col(coords)
    dim = len(site)
    total = None
    for i, s in enumerate(site):
        d = F.get(coords, i) - F.lit(float(s))
        term = d * d
        total = term if total is None else total + term
    guarded = F.when(F.size(coords) != F.lit(dim), F.raise_error(
        F.lit(f"expected {dim} coordinates"))).otherwise(total)
    return F.sqrt(guarded)


def nearest_center(coords, centers: Sequence[tuple[int, Sequence[float]]]) -> Column:
    """Struct ``(distance, center_index)`` of the nearest of a few fixed centers.

    Ties in distance go to the lower ``center_index``.  ``centers`` are
    ``(center_index, coords)`` pairs already collected from a table of checked
    size.  Up to ``UNROLL_CENTERS`` centers, the distances are written out as
    an array of doubles whose minimum and first position give the answer,
    which keeps the generated code small enough for whole-stage code
    generation; larger lists use a higher-order function over a literal array.  NULL when there
    are no centers.
    """
    coords = _col(coords)
    if not centers:
        return F.lit(None).cast("struct<distance:double,center_index:int>")
    centers = sorted(centers)
    if len(centers) == 1:
        i, c = centers[0]
        return F.struct(distance_to_site(coords, c).alias("distance"), F.lit(int(i)).alias("center_index"))
    if len(centers) <= UNROLL_CENTERS:
        dists = F.array(*[distance_to_site(coords, c) for _, c in centers])
        return _first_minimum(dists, [i for i, _ in centers])
    dim = len(centers[0][1])
    lit_centers = F.array(*[literal_point(c) for _, c in centers])
    dists = F.transform(lit_centers, lambda c: euclidean_distance(coords, c, dim))
    return _first_minimum(dists, [i for i, _ in centers])


def _first_minimum(dists: Column, index: list[int]) -> Column:
    """Struct of the least array element and the index label of its first position."""
    least = F.array_min(dists)
    pos = F.array_position(dists, least)
    labels = F.array(*[F.lit(int(i)) for i in index])
    return F.struct(least.alias("distance"), F.element_at(labels, pos.cast("int")).alias("center_index"))
