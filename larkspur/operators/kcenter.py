"""k-center clustering, with and without outliers, as loops of Spark jobs.

Every loop keeps only small state on the driver (at most ``k`` or ``size``
picks per group, plus a few scalars) and derives everything else from the
cached point table and that state, so lineage does not grow with the loop and
no step holds a group's points in one task.

- Farthest-first traversal: several picks per job.  Each grid cell is known by
  its farthest point and its extent, and picks go on while no other cell can
  hold a point farther away.
- Greedy cover for one radius guess: per pick, a grid bounds the ball weights of
  all candidates (:mod:`larkspur.operators.ball_bounds`).  Cells whose bound reaches
  the best weight that is certain are cut into smaller ones until only the best is left.
- Radius search: starts at the initial radius and doubles.  A guess is
  skipped when more than ``k + z`` locations are too far apart to share a pick, or when even ``k`` balls of the covering radius, each as heavy as the
  heaviest one may be, could not leave at most ``z`` uncovered; this never
  changes the answer.
- The distributed (coreset) solver: round one is farthest-first per bucket,
  round two runs the NumPy kernel on the combined coreset, whose size is
  bounded by ``num_buckets * (k+z+1)``.

Groups (zones) are solved side by side in the same jobs: every join and
aggregate is keyed by the group, so one large group is spread over many tasks.
Duplicated locations are merged into one weighted point first; since all
points of a location have the same ball weight and the lowest id wins ties,
the answer is unchanged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import add, or_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.operators import geometry, kernels
from larkspur.operators.ball_bounds import ball_bounds, ball_cells, cells_around, heaviest_ball_at_most, reaches
from larkspur.session import work_dir

DEFAULT_DIM = 2
COORDS_TYPE = T.ArrayType(T.DoubleType())


def _check_kz(k: int, z: float) -> None:
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    if z < 0:
        raise ValueError(f"z must be at least 0, got {z}")


def group_key(by: Sequence[str]) -> Column:
    """A non-NULL string that is equal exactly when all ``by`` values are equal.

    NULL is a value of its own, distinct from every string.
    """
    if not by:
        return F.lit("")
    parts = [
        F.when(F.col(c).isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), F.col(c).cast("string")))
        for c in by
    ]
    return F.concat_ws("\u0001", *parts)


# ---------------------------------------------------------------- loop tables

# A reliable checkpoint cuts the lineage of a loop table every this many steps.
CHECKPOINT_EVERY = 8


def coord_cols(dim: int) -> list[str]:
    return [f"_c{i}" for i in range(dim)]


def _split_coords(coords: str, dim: int) -> list[Column]:
    return [F.get(F.col(coords), i).alias(f"_c{i}") for i in range(dim)]


def _dist_to_literal(site: Sequence[float], prefix: str = "") -> Column:
    total = None
    for i, v in enumerate(site):
        d = F.col(f"{prefix}_c{i}") - F.lit(float(v))
        total = d * d if total is None else total + d * d
    return F.sqrt(total)


def _dist_cols(dim: int, left: str = "", right: str = "r") -> Column:
    total = None
    for i in range(dim):
        d = F.col(f"{left}_c{i}") - F.col(f"{right}_c{i}")
        total = d * d if total is None else total + d * d
    return F.sqrt(total)


def _dist_to_group_site(sites: dict[str, Sequence[float]], dim: int) -> Column:
    """Distance from each row to the one site of its group ``_g`` (NULL if none)."""
    if len(sites) == 1:
        (g, site), = sites.items()
        return F.when(F.col("_g") == F.lit(g), _dist_to_literal(site))
    lookup = F.create_map(
        *[x for g, site in sites.items() for x in (F.lit(g), F.array(*[F.lit(float(v)) for v in site]))]
    )
    site_col = F.element_at(lookup, F.col("_g"))
    total = None
    for i in range(dim):
        d = F.col(f"_c{i}") - F.get(site_col, i)
        total = d * d if total is None else total + d * d
    return F.sqrt(total)


spread = geometry.spread


class _LoopTable:
    """A per-step table: persisted, with a reliable checkpoint every few steps.

    The previous step's table is released only after the next action has
    read it, so nothing is recomputed.
    """

    def __init__(self, df: DataFrame):
        work_dir(df.sparkSession)
        self.df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._old: list[DataFrame] = []
        self._steps = 0

    def replace(self, df: DataFrame) -> None:
        self._steps += 1
        if self._steps % CHECKPOINT_EVERY == 0:
            df = df.checkpoint(eager=True)
        else:
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._old.append(self.df)
        self.df = df

    def settle(self) -> None:
        """Release tables that later steps no longer read."""
        for old in self._old:
            old.unpersist()
        self._old = []

    def close(self) -> None:
        self.settle()
        self.df.unpersist()


# ---------------------------------------------------------------- farthest-first


#: A round looks closely at points farther than this part of the largest distance left, in cells with sides of the second part.
FAR_PART, CELL_PART = 1 / 10, 1 / 128


def _lowering(latest: dict[str, tuple[np.ndarray, float, int]], cs: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Lowers ``_d`` to the distance of the nearest of the latest picks; rows of groups without any are left out.

    ``latest`` has the picks of a group, the largest distance that is left and the number of picks still missing.
    """
    nearest_sites, pieces, by_group = kernels.nearest_sites, kernels.pieces, kernels.by_group

    def lower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            coords = np.column_stack([piece[c].to_numpy() for c in cs])
            before = piece["_d"].to_numpy()
            for g, rows in by_group(piece):
                if g in latest:
                    sites, reach, missing = latest[g]
                    distance = np.fmin(before[rows], nearest_sites(coords[rows], sites)[1])
                    own = piece.select(["_g", "point_id", *cs]).take(pa.array(rows)).append_column("_d", pa.array(distance))
                    own = own.append_column("_reach", pa.array(np.full(len(rows), reach))).append_column("_missing", pa.array(np.full(len(rows), missing, np.int32)))
                    yield from own.combine_chunks().to_batches()

    return lower


def _farthest_first_loop(pts: DataFrame, size: int, dim: int) -> dict[str, list[tuple[int, list, float | None]]]:
    """Farthest-first picks per group ``_g`` of ``(_g, point_id, coords)``.

    A round lowers each point's distance by the latest picks, keeps the farthest
    point and the extent of every grid cell, and takes all picks that these make
    certain, at least one.  The cells of a group, whose number depends on its
    picks and not on its points, meet in one task.  Returns, per group,
    ``(point_id, coords, pick_distance)`` in pick order.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(kernels)
    further_picks, cs = kernels.further_picks, coord_cols(dim)
    low, high = [f"_low{c}" for c in cs], [f"_high{c}" for c in cs]
    extent = [F.min(c).alias(n) for c, n in zip(cs, low)] + [F.max(c).alias(n) for c, n in zip(cs, high)]
    points = spread(pts.select("_g", "point_id", *_split_coords("coords", dim), F.lit(None).cast("double").alias("_d")))

    picks, latest = {}, {}
    for r in points.groupBy("_g").agg(F.min(F.struct("point_id", *cs)).alias("first"), *extent).collect():
        site = [float(r["first"][c]) for c in cs]
        picks[r["_g"]] = [(int(r["first"]["point_id"]), site, None)]
        latest[r["_g"]] = [site], math.hypot(*[max(x - r[a], r[b] - x) for x, a, b in zip(site, low, high)])

    def pick(cells: pd.DataFrame) -> pd.DataFrame:
        ids, coords = cells["point_id"].to_numpy(), cells[cs].to_numpy(np.float64)
        rows, distances, reach = further_picks(
            cells["_d"].to_numpy(), ids, coords, cells[low].to_numpy(), cells[high].to_numpy(), int(cells["_missing"].iloc[0])
        )
        return pd.DataFrame({"_g": cells["_g"].iloc[:1], "ids": [ids[rows].tolist()], "sites": [coords[rows].tolist()], "distances": [distances], "reach": [reach]})

    lowered_schema = ", ".join(["_g string, point_id bigint", *[f"{c} double" for c in cs], "_d double, _reach double, _missing int"])
    table = None
    try:
        while latest := {g: (sites, reach) for g, (sites, reach) in latest.items() if reach > 0 and len(picks[g]) < size}:
            lower = _lowering({g: (np.array(sites, np.float64), reach, size - len(picks[g])) for g, (sites, reach) in latest.items()}, cs)
            lowered = (table.df if table else points).select("_g", "point_id", *cs, "_d").mapInArrow(lower, lowered_schema)
            if table:
                table.replace(lowered)
            else:
                table = _LoopTable(lowered)
            cell = F.when(F.col("_d") > F.col("_reach") * FAR_PART, F.struct(*[F.floor(F.col(c) / (F.col("_reach") * CELL_PART)) for c in cs[:2]]))
            farthest = F.max(F.struct("_d", (-F.col("point_id")).alias("neg_id"), *cs)).alias("far")
            cells = table.df.groupBy("_g", "_missing", cell.alias("_cell")).agg(farthest, *extent)
            cells = cells.select("_g", "_missing", "far._d", (-F.col("far.neg_id")).alias("point_id"), *[f"far.{c}" for c in cs], *low, *high)
            found = cells.groupBy("_g").applyInPandas(pick, "_g string, ids array<bigint>, sites array<array<double>>, distances array<double>, reach double")
            latest = {}
            for r in found.collect():
                picks[r["_g"]] += zip(r["ids"], r["sites"], r["distances"])
                latest[r["_g"]] = r["sites"], r["reach"]
            table.settle()
    finally:
        if table:
            table.close()
    return picks


def _prepared(points: DataFrame, by: Sequence[str] = (), extra: Sequence[str] = ()) -> DataFrame:
    cols = ["point_id", "coords", *extra]
    return points.select(group_key(by).alias("_g"), *[F.col(c) for c in by], *cols)


def farthest_first(points: DataFrame, k: int, dim: int = DEFAULT_DIM) -> DataFrame:
    """``(center_index, point_id, coords, pick_distance)`` of farthest-first traversal.

    Starts at the lowest point_id; each next pick is the point farthest from
    its nearest pick, ties to the lowest id; stops after ``k`` picks or when
    every point sits on a pick.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    spark = points.sparkSession
    pts = _prepared(points).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        picks = _farthest_first_loop(pts, k, dim).get("", [])
    finally:
        pts.unpersist()
    rows = [(i, pid, c, d) for i, (pid, c, d) in enumerate(picks)]
    return spark.createDataFrame(
        rows, "center_index int, point_id bigint, coords array<double>, pick_distance double"
    )


def farthest_first_summary(points: DataFrame, k: int, dim: int = DEFAULT_DIM) -> DataFrame:
    """One row ``(k, n_centers, radius)``: farthest-first centers and the largest
    distance from any point to its nearest center."""
    centers = farthest_first(points, k, dim)
    radius = geometry.assign_to_centers(points, centers).agg(F.max("distance").alias("radius"))
    return radius.select(
        F.lit(k).cast("int").alias("k"), F.lit(centers.count()).cast("int").alias("n_centers"), "radius"
    )


# ---------------------------------------------------------------- coresets


CORESET_FIELDS = [
    T.StructField("bucket", T.IntegerType()),
    T.StructField("center_index", T.IntegerType()),
    T.StructField("point_id", T.LongType()),
    T.StructField("coords", COORDS_TYPE),
    T.StructField("weight", T.LongType()),
]


def weighted_coreset(
    points: DataFrame,
    size: int,
    num_buckets: int,
    by: Sequence[str] = (),
    dim: int = DEFAULT_DIM,
    weight_col: str | None = None,
) -> DataFrame:
    """Round one of the distributed solver.

    ``bucket = pmod(point_id, num_buckets)``.  Within each bucket (of each
    ``by`` group): farthest-first picks up to ``size`` points from the lowest
    point_id, then every point is assigned to its nearest pick (ties to the
    earlier pick) and a pick's weight is the number of points assigned to it.
    Output columns: ``by`` columns, ``bucket``, ``center_index``, ``point_id``,
    ``coords``, ``weight``.  With ``weight_col`` a pick's weight is the total
    weight of its points instead of their number.

    Buckets of any size are traversed side by side.
    """
    return weighted_coresets(points, [size], num_buckets, by, dim, weight_col)[0]


def weighted_coresets(
    points: DataFrame, sizes: Sequence[int], num_buckets: int, by: Sequence[str] = (), dim: int = DEFAULT_DIM, weight_col: str | None = None
) -> list[DataFrame]:
    """A :func:`weighted_coreset` for each of ``sizes``.

    The first picks of a traversal do not depend on how many follow, so one
    traversal up to the largest size serves all of them.
    """
    if min(sizes) < 1 or num_buckets < 1:
        raise ValueError("size and num_buckets must be at least 1")
    spark = points.sparkSession
    keys = [*by, "bucket"]
    w = F.col(weight_col).cast("bigint") if weight_col else F.lit(1).cast("bigint")
    bucket = F.pmod(F.col("point_id"), F.lit(num_buckets)).cast("int")
    base = points.select(*by, "point_id", "coords", w.alias("_w"), bucket.alias("bucket"))
    pts = base.select(group_key(keys).alias("_g"), *keys, "point_id", "coords", "_w").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        picks = _farthest_first_loop(pts.select("_g", "point_id", "coords"), max(sizes), dim)
        sites = {g: np.array([c for _, c, _ in own], np.float64) for g, own in picks.items()}
        nearest_sites, pieces, by_group, cs = kernels.nearest_sites, kernels.pieces, kernels.by_group, coord_cols(dim)

        def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for piece in pieces(batches):
                coords, weight = np.column_stack([piece[c].to_numpy() for c in cs]), piece["_w"].fill_null(0).to_numpy()
                for g, rows in by_group(piece):
                    for size in sizes:
                        nearest = nearest_sites(coords[rows], sites[g][:size])[0]
                        totals = np.zeros(size, np.int64)
                        np.add.at(totals, nearest, weight[rows])
                        met = np.unique(nearest)
                        yield pa.RecordBatch.from_pydict({
                            "_size": np.full(len(met), size, np.int32), "_g": [g] * len(met), "center_index": met.astype(np.int32), "weight": totals[met]})

        owned = spread(pts).select("_g", "_w", *_split_coords("coords", dim)).mapInArrow(own, "_size int, _g string, center_index int, weight bigint")
        weights = owned.groupBy("_size", "_g", "center_index").agg(F.sum("weight").alias("weight")).collect()
        values = {r["_g"]: [r[c] for c in keys] for r in pts.select("_g", *keys).dropDuplicates(["_g"]).collect()}
    finally:
        pts.unpersist()
    rows = {size: [] for size in sizes}
    for r in weights:
        rows[r["_size"]].append((*values[r["_g"]], r["center_index"], *picks[r["_g"]][r["center_index"]][:2], r["weight"]))
    return [spark.createDataFrame(rows[size], T.StructType([base.schema[c] for c in by] + CORESET_FIELDS)) for size in sizes]


# ---------------------------------------------------------------- greedy covers


def weighted_locations(
    points: DataFrame, by: Sequence[str] = (), weight_col: str | None = None
) -> DataFrame:
    """Merge points at the same location: ``(_g, by..., point_id, coords, weight)``.

    ``point_id`` is the lowest id at the location and ``weight`` the total
    weight there (1 per point without ``weight_col``).  Weights below 1 raise.
    """
    w = F.col(weight_col) if weight_col else F.lit(1)
    src = points.select(group_key(by).alias("_g"), *by, "point_id", "coords", w.cast("bigint").alias("weight"))
    if weight_col:
        src = src.withColumn(
            "weight",
            F.when(F.col("weight") >= 1, F.col("weight")).otherwise(
                F.raise_error(F.lit("weights must be at least 1"))
            ),
        )
    return src.groupBy("_g", *by, "coords").agg(
        F.min("point_id").alias("point_id"), F.sum("weight").alias("weight")
    )


class _Search:
    """Driver-side state of the radius search of one group (a few scalars and <= k picks)."""

    def __init__(self, r0: float, total: float, use_bound: bool):
        self.r0 = r0
        self.r = r0
        self.total = total
        self.guesses = 1
        self.picks: list[dict] = []
        self.bound = use_bound
        self.done = False


def _group_value(values: dict[str, float]) -> Column:
    """Per-row value of the row's group ``_g`` from a small literal map (NULL if absent)."""
    if len(values) == 1:
        (g, v), = values.items()
        return F.when(F.col("_g") == F.lit(g), F.lit(float(v)))
    lookup = F.create_map(*[x for g, v in values.items() for x in (F.lit(g), F.lit(float(v)))])
    return F.element_at(lookup, F.col("_g"))


# Cell diagonal, as a share of the radius, of the grid that bounds ball weights.
PICK_DETAIL = 0.05

# The most grid cells that are sent to every task instead of moving the locations to them.
MAX_BROADCAST_CELLS = 200_000

# The most cells whose balls are weighed together, and how many parts the side of a cell is cut into where a closer look is needed.
MAX_WEIGHED_CELLS, CELL_CUTS = 50_000, 4

# Up to this many picks are compared one by one in compiled code.
FEW_PICKS = 16

# More leading cells than this are first looked at in larger ones.
MANY_CELLS = 5_000

# This many locations or fewer are weighed one by one.
FEW_LOCATIONS = 2_000

# Cells along the widest side of a group, in the grid that locations far from each other are taken from.
WIDTH_CELLS = 8_192

def _ball_weights(rows: DataFrame, balls: dict[str, tuple[np.ndarray, np.ndarray]], dim: int) -> dict[str, np.ndarray]:
    """Per group, the weight of ``rows`` strictly within each ball, given as centers and radii."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(kernels)
    weigh, pieces, cs, names = kernels.ball_weights, kernels.pieces, coord_cols(dim), list(balls)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(len(balls[g][1]), np.int64) for g in names]
        for piece in pieces(batches):
            own, weight = piece["_at"].to_numpy(), piece["weight"].to_numpy()
            coords = np.column_stack([piece[c].to_numpy() for c in cs])
            for i in np.unique(own):
                mine = own == i
                totals[i] += weigh(coords[mine], weight[mine], *balls[names[i]])
        for i, total in enumerate(totals):
            met = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"_at": np.full(len(met), i, np.int32), "ball": met.astype(np.int32), "weight": total[met]})

    at = F.lit(0) if len(names) == 1 else F.element_at(F.create_map(*[F.lit(x) for pair in zip(names, range(len(names))) for x in pair]), F.col("_g"))
    heavy = rows.filter((F.col("weight") > 0) & F.col("_g").isin(names)).select(at.cast("int").alias("_at"), "weight", *cs)
    sums = heavy.mapInArrow(add_up, "_at int, ball int, weight bigint").groupBy("_at", "ball").agg(F.sum("weight").alias("weight"))
    found = {g: np.zeros(len(radii), np.int64) for g, (_, radii) in balls.items()}
    for i, ball, weight in sums.collect():
        found[names[i]][ball] = weight
    return found


def _ring_sums(rows: DataFrame, balls: dict[str, tuple[np.ndarray, np.ndarray]], dim: int) -> dict[str, np.ndarray]:
    """Like :func:`_ball_weights`, for balls of about one radius around centers near each other.

    Rows that all balls of a group hold are added up once, and only rows that some
    of its balls hold and others do not are compared with each ball.
    """
    rings = []
    for g, (centers, radii) in balls.items():
        middle = (centers.min(axis=0) + centers.max(axis=0)) / 2
        apart = np.sqrt(((centers - middle) ** 2).sum(axis=1))
        room = (np.abs(centers).max() + radii.max()) * 1e-12
        rings.append((g, middle.tolist(), float((radii - apart).min() - room), float((radii + apart).max() + room)))
    rings = rows.sparkSession.createDataFrame(rings, "_g string, _middle array<double>, _all double, _some double")
    apart = F.sqrt(reduce(add, [(F.col(c) - F.get("_middle", i)) * (F.col(c) - F.get("_middle", i)) for i, c in enumerate(coord_cols(dim))]))
    placed = rows.filter("weight > 0").join(F.broadcast(rings), "_g").withColumn("_apart", apart)
    inside = {g: w for g, w in placed.filter("_apart < _all").groupBy("_g").agg(F.sum("weight")).collect()}
    on_ring = _ball_weights(placed.filter("_apart >= _all and _apart <= _some"), balls, dim)
    return {g: weights + inside.get(g, 0) for g, weights in on_ring.items()}


def _heaviest_of(candidates: DataFrame, rows: DataFrame, radii: dict[str, float], detail: float, dim: int) -> list[tuple] | None:
    """``(_g, (weight, -point_id, *coords))``: of each group's candidates the one with the heaviest ball, ties to the lowest id.

    The candidates are looked at in cells.  The ball of a cell's first location
    is weighed, and so is one that is wider by the extent of the cell, which no ball of
    the cell can outweigh.  Only cells that may hold a better candidate are cut into
    smaller ones.  None if these are too many.
    """
    cs, best, kept, few = coord_cols(dim), {}, [], False
    extent = [f(c).alias(f"{name}{c}") for name, f in (("_low", F.min), ("_high", F.max)) for c in cs]
    try:
        while True:
            x, y = (F.col("point_id"), F.lit(0).cast("bigint")) if few else ball_cells(F.col("_r"), detail, dim)
            cells = candidates.groupBy("_g", x.alias("_x"), y.alias("_y")).agg(F.min(F.struct("point_id", *cs)).alias("first"), F.count("*").alias("n"), *extent)
            found = cells.select("_g", "_x", "_y", "n", "first.*", *[f"{name}{c}" for name in ("_low", "_high") for c in cs]).limit(MAX_WEIGHED_CELLS + 1).toPandas()
            if len(found) > MAX_WEIGHED_CELLS:
                return None
            balls, own = {}, dict(list(found.groupby("_g")))
            for g, part in own.items():
                first = part[cs].to_numpy(np.float64)
                sides = np.maximum(first - part[[f"_low{c}" for c in cs]].to_numpy(), part[[f"_high{c}" for c in cs]].to_numpy() - first)
                wider = radii[g] + np.sqrt((sides * sides).sum(axis=1)) * (1 + 1e-9) + np.abs(first).max() * 1e-14
                many = part["n"].to_numpy() > 1
                balls[g] = np.concatenate([first, first[many]]), np.concatenate([np.full(len(part), radii[g]), wider[many]])
            weights, unsure, n_unsure = _ring_sums(rows, balls, dim), [], 0
            for g, part in own.items():
                ids, own_weight, many = part["point_id"].to_numpy(), weights[g][: len(part)], part[part["n"] > 1]
                top = np.lexsort((ids, -own_weight))[0]
                best[g] = max(best.get(g, (-1,)), (int(own_weight[top]), -int(ids[top]), *map(float, part[cs].to_numpy()[top])))
                most = weights[g][len(part):]
                better = (most > best[g][0]) | ((most == best[g][0]) & (many["point_id"].to_numpy() < -best[g][1]))
                unsure += many.loc[better, ["_g", "_x", "_y"]].itertuples(index=False, name=None)
                n_unsure += int(many.loc[better, "n"].sum())
            if not unsure:
                return list(best.items())
            unsure = candidates.sparkSession.createDataFrame(pd.DataFrame(unsure, columns=["_g", "_x", "_y"]), "_g string, _x bigint, _y bigint")
            placed = candidates.withColumn("_x", x).withColumn("_y", y)
            candidates = placed.join(F.broadcast(unsure), ["_g", "_x", "_y"], "left_semi").drop("_x", "_y").persist(StorageLevel.MEMORY_AND_DISK)
            kept.append(candidates)
            few = n_unsure <= FEW_LOCATIONS
            detail /= CELL_CUTS
    finally:
        for df in kept:
            df.unpersist()


def _heaviest_balls(table: DataFrame, radii: dict[str, float], ball_f: float, alpha: float | None, dim: int) -> DataFrame:
    """``(_g, b)``: the pick of each group with the uncovered weight ``bw`` of its ball, its ``neg_id`` and coordinates.

    Exact distances are taken only for the locations of cells whose upper bound
    reaches the best lower bound, and only to the cells on the rim of their balls.
    ``alpha`` allows for nearly the heaviest ball: then any location of the cell
    with the largest upper bound will do, since its ball reaches ``2 * alpha``
    radii further than the bound.
    """
    cs = coord_cols(dim)
    detail = PICK_DETAIL if alpha is None else alpha * (1 - 1e-6)
    radius = _group_value({g: (ball_f if alpha is None else 1.0) * r for g, r in radii.items()})
    rows = table.withColumn("_r", radius).filter(F.col("_r").isNotNull()).withColumn("weight", F.when(F.col("_cov"), 0).otherwise(F.col("weight")))
    bounds = ball_bounds(rows, detail, dim).persist(StorageLevel.MEMORY_AND_DISK)
    best = bounds.groupBy("_g").agg(F.max("at_least").alias("least"), F.max(F.struct("at_most", "_x", "_y")).alias("top")).collect()
    x, y = ball_cells(F.col("_r"), detail, dim)
    placed = rows.withColumn("_x", x).withColumn("_y", y)
    pick = F.max(F.struct("bw", (-F.col("point_id")).alias("neg_id"), *cs)).alias("b")
    if alpha is not None:
        top_x, top_y = (_group_value({r["_g"]: r["top"][c] for r in best}) for c in ("_x", "_y"))
        chosen = placed.filter((F.col("_x") == top_x) & (F.col("_y") == top_y)).groupBy("_g").agg(F.min(F.struct("point_id", *cs)).alias("_p"))
        sites = {r["_g"]: (r["_p"]["point_id"], [r["_p"][c] for c in cs]) for r in chosen.collect()}
        ball = _group_value({g: ball_f * r for g, r in radii.items()})
        near = _dist_to_group_site({g: site for g, (_, site) in sites.items()}, dim) < ball
        weights = rows.groupBy("_g").agg(F.sum(F.when(near, F.col("weight")).otherwise(0)).alias("bw"))
        bounds.unpersist()
        known = rows.sparkSession.createDataFrame([(g, i, *site) for g, (i, site) in sites.items()], ", ".join(["_g string", "point_id bigint", *[f"{c} double" for c in cs]]))
        return weights.join(known, "_g").groupBy("_g").agg(pick)
    leading = bounds.filter(F.col("at_most") >= _group_value({r["_g"]: r["least"] for r in best}))
    n_leading = leading.count()
    if n_leading <= MAX_BROADCAST_CELLS:
        near_best = placed.join(F.broadcast(leading.select("_g", "_x", "_y")), ["_g", "_x", "_y"], "left_semi").select("_g", "_r", "point_id", *cs).persist(StorageLevel.MEMORY_AND_DISK)
        coarser = detail if n_leading <= MANY_CELLS else detail * CELL_CUTS
        found = _heaviest_of(near_best, rows, {g: ball_f * r for g, r in radii.items()}, coarser, dim)
        near_best.unpersist()
        if found is not None:
            bounds.unpersist()
            return rows.sparkSession.createDataFrame(found, f"_g string, b struct<bw: bigint, neg_id: bigint, {', '.join(f'{c}: double' for c in cs)}>")
    rim = cells_around(leading.select("_g", "_x", "_y"), *reaches(detail, dim), dim)
    # Spark takes the rim for no larger than the leading cells, though it has hundreds of cells for each.
    rim_cells = n_leading * math.pi * (reaches(detail, dim)[1] ** 2 - max(0.0, reaches(detail, dim)[0]) ** 2)
    way = "broadcast" if rim_cells <= MAX_BROADCAST_CELLS else "merge"
    open_sites = placed.filter("weight > 0").select("_g", F.col("_x").alias("_nx"), F.col("_y").alias("_ny"), "weight", *[F.col(c).alias("r" + c) for c in cs])
    around = open_sites.join(rim.hint(way), ["_g", "_nx", "_ny"]).drop("_nx", "_ny")
    candidates = placed.select("_g", "_x", "_y", "_r", "point_id", *cs).join(leading.select("_g", "_x", "_y", "at_least").hint(way), ["_g", "_x", "_y"])
    on_rim = candidates.join(around.hint("merge"), ["_g", "_x", "_y"], "left")
    added = F.sum(F.when(_dist_cols(dim) < F.col("_r"), F.col("weight")).otherwise(0))
    weights = on_rim.groupBy("_g", "point_id", *cs, "at_least").agg(added.alias("_added")).withColumn("bw", F.col("at_least") + F.col("_added"))
    return weights.groupBy("_g").agg(pick)


def _skip_hopeless_guesses(locs: DataFrame, states: dict[str, _Search], n_apart: int, cover_f: float, dim: int) -> None:
    """Double each group's radius past the guesses that ``n_apart`` locations far from each other rule out.

    Of locations that are two cover radii or more apart, a pick covers at most one.
    So with more than ``k + z`` of them, a weight above ``z`` is left after ``k`` picks.
    Any such locations will do, so they are sought among one for each cell of a grid.
    """
    waiting = [g for g, st in states.items() if not st.done]
    if not waiting:
        return
    own = locs.filter(F.col("_g").isin(waiting)).select("_g", "point_id", "coords", *_split_coords("coords", dim))
    widths = [F.max(c) - F.min(c) for c in coord_cols(dim)]
    side = _group_value({r["_g"]: (r["width"] or 1.0) / WIDTH_CELLS for r in own.groupBy("_g").agg(F.greatest(*widths, F.lit(0.0)).alias("width")).collect()})
    cell = F.struct(*[F.floor(F.col(c) / side) for c in coord_cols(dim)[:2]])
    some = own.groupBy("_g", cell.alias("_cell")).agg(F.min(F.struct("point_id", "coords")).alias("first")).select("_g", "first.*").persist(StorageLevel.MEMORY_AND_DISK)
    picks = _farthest_first_loop(some, n_apart, dim)
    some.unpersist()
    for g in waiting:
        st, apart = states[g], picks[g][-1][2] if len(picks[g]) == n_apart else 0.0
        while apart and 2 * cover_f * st.r * (1 + 1e-9) < apart:
            st.r *= 2
            st.guesses += 1
            _check_finite(st.r)


def _with_covered(base: DataFrame, states: dict[str, _Search], cover_f: float, dim: int) -> DataFrame:
    """The locations of the groups in ``states``; ``_cov`` tells whether the picks of the group's current guess cover them."""
    cs = coord_cols(dim)
    known = base.sparkSession.createDataFrame(pa.table({
        "_g": pa.array(list(states), pa.string()),
        "_cover": pa.array([float(cover_f * st.r) for st in states.values()], pa.float64()),
        "_sites": pa.array([[p["coords"] for p in st.picks] for st in states.values()], pa.list_(pa.list_(pa.float64()))),
    }))

    def near(site: Column) -> Column:
        return F.coalesce(F.sqrt(reduce(add, [(F.col(c) - F.get(site, i)) * (F.col(c) - F.get(site, i)) for i, c in enumerate(cs)])) < F.col("_cover"), F.lit(False))

    most = max(len(st.picks) for st in states.values())
    covered = F.exists("_sites", near) if most > FEW_PICKS else reduce(or_, [near(F.get("_sites", i)) for i in range(most)], F.lit(False))
    return base.join(F.broadcast(known), "_g").select("_g", "point_id", *cs, "weight", (F.col("_pre") | covered).alias("_cov"))


def _greedy_search(
    locs: DataFrame,
    k: int,
    z: float,
    alpha: float,
    dim: int,
    fixed_radius: float | None = None,
    factors: tuple[float, float] | None = None,
    nearly: bool = False,
) -> dict[str, _Search]:
    """Radius search with greedy covers for every group ``_g`` of locations.

    ``locs`` has ``_g, point_id, coords, weight``.  Which locations are covered
    follows from the picks of their group's current guess, so every step reads the
    one cached table and plans do not grow.  Each step first bounds the ball weights of all
    locations cell by cell; exact distances are taken only for candidates whose
    bound reaches the heaviest ball that is certain.  With ``nearly`` the
    candidates are those of one cell, of which each holds at least as much within
    the ball radius as any location within the guess itself.

    With ``fixed_radius`` only one greedy cover per group is run at that radius.
    ``factors`` are the ball and cover radius in units of the guess.  Locations
    whose column ``covered`` is true are covered from the start of every guess.
    """
    ball_f, cover_f = factors or (1 + 2 * alpha, 3 + 4 * alpha)
    cs = coord_cols(dim)
    covered_at_first = F.col("covered") if "covered" in locs.columns else F.lit(False)
    sites = locs.select("_g", "point_id", *_split_coords("coords", dim), "weight", covered_at_first.alias("_pre"))
    n_parts = max(locs.sparkSession.sparkContext.defaultParallelism, int(locs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    base = sites.repartitionByRange(n_parts, "_g", *cs).persist(StorageLevel.MEMORY_AND_DISK)  # neighbours share a task, which adds up their cells
    try:
        stats = base.groupBy("_g").agg(
            F.sum("weight").alias("w"), F.count(F.lit(1)).alias("n"), F.min(F.struct("point_id", *cs)).alias("s")
        ).collect()
        if fixed_radius is None:
            r0 = {
                r["_g"]: float(r["initial_radius"])
                for r in geometry.initial_radius_by_group(
                    locs.select("_g", "point_id", "coords"), ["_g"], k + int(z) + 1, dim
                ).collect()
            }
        states: dict[str, _Search] = {}
        for r in stats:
            g = r["_g"]
            if fixed_radius is None and int(r["n"]) == 1:
                st = _Search(0.0, float(r["w"]), False)
                st.picks = [dict(point_id=int(r["s"]["point_id"]), coords=[float(r["s"][c]) for c in cs],
                                 ball_weight=float(r["w"]), uncovered_weight=0.0)]
                st.done = True
            else:
                radius = fixed_radius if fixed_radius is not None else r0[g]
                st = _Search(radius, float(r["w"]), fixed_radius is None)
            states[g] = st
        if fixed_radius is not None and fixed_radius <= 0:
            for st in states.values():
                st.done = True
            return states

        if fixed_radius is None:
            _skip_hopeless_guesses(locs, states, k + int(z) + 1, cover_f, dim)
        while live := {g: st for g, st in states.items() if not st.done}:
            bounded = {g: st for g, st in live.items() if st.bound}
            if bounded:
                side = base.withColumn("_r", _group_value({g: cover_f * st.r for g, st in bounded.items()})).filter(F.col("_r").isNotNull())
                heaviest = {r["_g"]: float(r["at_most"]) for r in heaviest_ball_at_most(side, dim).collect()}
                unsure = [g for g, st in bounded.items() if st.total - k * heaviest.get(g, 0.0) <= z]
                if unsure:  # a closer look costs less than a greedy cover that fails
                    closer = ball_bounds(side.filter(F.col("_g").isin(unsure)), PICK_DETAIL, dim)
                    heaviest |= {r["_g"]: float(r["m"]) for r in closer.groupBy("_g").agg(F.max("at_most").alias("m")).collect()}
                for g, st in bounded.items():
                    if st.total - k * heaviest.get(g, 0.0) > z:
                        st.r *= 2
                        st.guesses += 1
                        _check_finite(st.r)
                    else:
                        st.bound = False
                continue
            totals = _with_covered(base, live, cover_f, dim).groupBy("_g").agg(F.sum(F.when(F.col("_cov"), 0).otherwise(F.col("weight"))).alias("open"))
            uncovered = {r["_g"]: float(r["open"]) for r in totals.collect()}
            picking = {}
            for g, st in live.items():
                u = uncovered[g]
                if st.picks:
                    st.picks[-1]["uncovered_weight"] = u
                if u > 0 and len(st.picks) < k:
                    picking[g] = st
                elif fixed_radius is not None or u <= z:
                    st.done = True
                else:
                    st.r *= 2
                    st.guesses += 1
                    st.picks = []
                    _check_finite(st.r)
                    picking[g] = st
            if picking:
                for g, b in _heaviest_balls(_with_covered(base, picking, cover_f, dim), {g: st.r for g, st in picking.items()}, ball_f, alpha if nearly else None, dim).collect():
                    states[g].picks.append(dict(point_id=-int(b["neg_id"]), coords=[float(b[c]) for c in cs], ball_weight=float(b["bw"]), uncovered_weight=None))
        return states
    finally:
        base.unpersist()


def _check_finite(r: float) -> None:
    if not np.isfinite(r):
        raise ArithmeticError("radius search did not converge")


def expansion_sites(points: DataFrame, centers: DataFrame, n_sites: int, radius: float, dim: int = DEFAULT_DIM) -> DataFrame:
    """``(site_rank, point_id, coords, newly_served, still_unserved)``: where to open the next sites.

    A point is served when a center or a chosen site lies strictly within
    ``radius``.  Each time the point with the most unserved points that near is
    chosen, ties to the lowest id, whether it is served itself or not; this stops
    after ``n_sites`` sites or when every point is served.
    """
    if n_sites < 1:
        raise ValueError(f"n_sites must be at least 1, got {n_sites}")
    spark = points.sparkSession
    locs = weighted_locations(points)
    unserved = geometry.uncovered_points(locs, centers, radius).withColumn("_open", F.lit(True))
    locs = locs.join(unserved, "point_id", "left").withColumn("covered", F.col("_open").isNull()).drop("_open").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = _greedy_search(locs, n_sites, 0, 0.0, dim, fixed_radius=radius, factors=(1.0, 1.0)).get("")
    finally:
        locs.unpersist()
    rows = [
        (i, p["point_id"], p["coords"], int(p["ball_weight"]), int(p["uncovered_weight"]))
        for i, p in enumerate(found.picks if found else [], 1)
    ]
    return spark.createDataFrame(
        rows, "site_rank int, point_id bigint, coords array<double>, newly_served bigint, still_unserved bigint")


def kcenter_outliers_at_scale(points: DataFrame, k: int, z: int, alpha: float = 0.05, dim: int = DEFAULT_DIM) -> DataFrame:
    """k-center with ``z`` outliers where each pick is nearly the densest ball.

    As :func:`kcenter_outliers`, but any pick will do whose ball of radius
    ``(1 + 2 * alpha) * r`` holds at least as much uncovered weight as the
    heaviest ball of radius ``r``.  Such a pick comes from sums over grid cells;
    exact distances are taken only for the points of one cell.  One row a pick,
    with its ``ball_weight`` and the ``uncovered_weight`` after it.
    """
    _check_kz(k, z)
    if alpha <= 0:
        raise ValueError(f"alpha must be above 0, got {alpha}")
    locs = weighted_locations(points).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = _greedy_search(locs, k, z, alpha, dim, nearly=True).get("")
    finally:
        locs.unpersist()
    rows = [
        (i, p["point_id"], int(p["ball_weight"]), int(p["uncovered_weight"]), found.r0, found.r, found.guesses)
        for i, p in enumerate(found.picks if found else [])
    ]
    return points.sparkSession.createDataFrame(
        rows, "center_index int, point_id bigint, ball_weight bigint, uncovered_weight bigint, initial_radius double, final_radius double, n_guesses int")


def greedy_cover(
    points: DataFrame, k: int, radius: float, alpha: float = 0.0, weight_col: str | None = None,
    dim: int = DEFAULT_DIM,
) -> DataFrame:
    """One radius guess: ``(center_index, point_id, ball_weight, uncovered_weight)``.

    Up to ``k`` times, picks the point whose open ball of radius
    ``(1+2*alpha)*radius`` holds the most uncovered weight (ties to the lowest
    id; covered points are candidates too), then covers every point strictly
    within ``(3+4*alpha)*radius`` of it.  Stops early when nothing is left.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    spark = points.sparkSession
    locs = weighted_locations(points, (), weight_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        st = _greedy_search(locs, k, 0, alpha, dim, fixed_radius=radius).get("")
    finally:
        locs.unpersist()
    rows = [
        (i, p["point_id"], int(p["ball_weight"]), int(p["uncovered_weight"]))
        for i, p in enumerate(st.picks if st else [])
    ]
    return spark.createDataFrame(
        rows, "center_index int, point_id bigint, ball_weight bigint, uncovered_weight bigint"
    )


def kcenter_outliers_by_group(
    points: DataFrame,
    by: Sequence[str],
    k: int,
    z: float,
    alpha: float = 0.0,
    weight_col: str | None = None,
    dim: int = DEFAULT_DIM,
) -> DataFrame:
    """Weighted k-center with ``z`` outliers, separately for each ``by`` group.

    Per group: the first guess is half the least distance among its first
    ``k+z+1`` distinct locations (by point_id); each guess runs a greedy cover
    from scratch; the first guess leaving uncovered weight at most ``z`` wins,
    otherwise the radius doubles.  Output: ``by`` columns, ``center_index``,
    ``point_id``, ``coords``, ``initial_radius``, ``final_radius``, ``n_guesses``.
    """
    _check_kz(k, z)
    spark = points.sparkSession
    locs = weighted_locations(points, by, weight_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        states = _greedy_search(locs, k, z, alpha, dim)
        keys = {r["_g"]: [r[c] for c in by] for r in locs.select("_g", *by).dropDuplicates(["_g"]).collect()}
    finally:
        locs.unpersist()
    rows = []
    for g, st in states.items():
        for i, p in enumerate(st.picks):
            rows.append((*keys[g], i, p["point_id"], p["coords"], st.r0, st.r, st.guesses))
    schema = T.StructType(
        [T.StructField(points.schema[c].name, points.schema[c].dataType) for c in by]
        + [
            T.StructField("center_index", T.IntegerType()),
            T.StructField("point_id", T.LongType()),
            T.StructField("coords", COORDS_TYPE),
            T.StructField("initial_radius", T.DoubleType()),
            T.StructField("final_radius", T.DoubleType()),
            T.StructField("n_guesses", T.IntegerType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def kcenter_outliers(
    points: DataFrame, k: int, z: float, alpha: float = 0.0, weight_col: str | None = None,
    dim: int = DEFAULT_DIM,
) -> DataFrame:
    """Weighted k-center with ``z`` outliers over the whole table (one group)."""
    return kcenter_outliers_by_group(points, (), k, z, alpha, weight_col, dim)


# ---------------------------------------------------------------- distributed solver

SOLUTION_FIELDS = [
    T.StructField("center_index", T.IntegerType()),
    T.StructField("point_id", T.LongType()),
    T.StructField("coords", COORDS_TYPE),
    T.StructField("initial_radius", T.DoubleType()),
    T.StructField("final_radius", T.DoubleType()),
    T.StructField("n_guesses", T.IntegerType()),
]


def solve_coreset(
    coreset: DataFrame, k: int, z: float, alpha: float = 2.0, by: Sequence[str] = ()
) -> DataFrame:
    """Round two: the weighted solver on each group's combined coreset.

    The coreset is ordered by ``(bucket, center_index)``, which picks the
    locations of the first guess and breaks every tie.  Each group's coreset
    has at most ``num_buckets * (k+z+1)`` rows, so it is solved in one task by
    the NumPy kernel.
    """
    _check_kz(k, z)
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(kernels)
    by = list(by)
    schema = T.StructType([coreset.schema[c] for c in by] + SOLUTION_FIELDS)
    solve = kernels.solve

    def round_two(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["bucket", "center_index"], kind="stable").reset_index(drop=True)
        if pdf.empty:
            return pd.DataFrame({f.name: [] for f in schema.fields})
        coords = np.stack([np.asarray(c, dtype=np.float64) for c in pdf["coords"]])
        picks, r0, r, guesses = solve(coords, pdf["weight"].to_numpy(np.float64), k, z, alpha)
        out = {c: [pdf[c].iloc[0]] * len(picks) for c in by}
        out.update(
            center_index=list(range(len(picks))),
            point_id=[int(pdf["point_id"].iloc[p]) for p in picks],
            coords=[list(map(float, coords[p])) for p in picks],
            initial_radius=[r0] * len(picks),
            final_radius=[r] * len(picks),
            n_guesses=[guesses] * len(picks),
        )
        return pd.DataFrame(out)

    src = coreset.select(*by, "bucket", "center_index", "point_id", "coords", "weight")
    keys = by if by else [F.lit(0).alias("_one")]
    if not by:
        src = src.withColumn("_one", F.lit(0))
        return src.groupBy("_one").applyInPandas(
            lambda pdf: round_two(pdf.drop(columns=["_one"])), schema
        )
    return src.groupBy(*keys).applyInPandas(round_two, schema)


def mr_kcenter_outliers(
    points: DataFrame, k: int, z: int, num_buckets: int, by: Sequence[str] = (), dim: int = DEFAULT_DIM,
    alpha: float = 2.0,
) -> DataFrame:
    """k-center with outliers at scale: coresets of ``k+z+1`` per bucket, then round two."""
    _check_kz(k, z)
    if num_buckets < 1:
        raise ValueError(f"num_buckets must be at least 1, got {num_buckets}")
    coreset = weighted_coreset(points, k + z + 1, num_buckets, by, dim)
    return solve_coreset(coreset, k, z, alpha, by)


def kcenter_summary(points: DataFrame, solution: DataFrame, z: int) -> DataFrame:
    """One row: ``n_points, n_centers, z, initial_radius, final_radius, n_guesses, objective``."""
    spark = points.sparkSession
    sol = solution.select("center_index", "coords", "initial_radius", "final_radius", "n_guesses").collect()
    centers = sorted((int(r["center_index"]), list(r["coords"])) for r in sol)
    n_points = points.count()
    objective = geometry.kcenter_objective(points, centers, z).first()["objective"] if n_points else None
    first = sol[0] if sol else None
    row = (
        n_points,
        len(centers),
        int(z),
        first["initial_radius"] if first else None,
        first["final_radius"] if first else None,
        first["n_guesses"] if first else None,
        objective,
    )
    return spark.createDataFrame(
        [row],
        "n_points bigint, n_centers int, z int, initial_radius double, final_radius double, "
        "n_guesses int, objective double",
    )
