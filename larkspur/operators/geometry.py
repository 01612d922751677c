"""Distance joins, nearest-center assignment and scoring of center sets.

Points are DataFrames with ``point_id`` (long) and ``coords``
(``array<double>``).  Centers are small DataFrames with ``center_index`` and
``coords``.  Few of them are collected and written into the plan as literals, so
the points are scanned once and never shuffled to meet them; more are joined over
a grid (:func:`nearest_by_grid`).  Both ways give the same answer.

Range (radius) joins never become nested loops: both sides are placed on a
grid whose cells are slightly wider than the radius, one side is copied to
its 3x3 neighbour cells, the sides meet in an equi-join on the cell, and the
exact test ``distance < radius`` (on the distance, never its square) runs on
the matched pairs only.  Dense cells are split by adaptive skew-join handling.
Copied points are never broadcast: Spark estimates them by the size of their
compressed files, which says little about the rows that the driver would hold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.functions.distance import (
    distance_to_site,
    euclidean_distance,
    nearest_center,
)
from larkspur.operators import kernels
from larkspur.session import new_output_path, work_dir, write_table

# The most center rows that are collected into a query plan as literals; more are joined.
MAX_LITERAL_CENTERS = 500

# Cells are this much wider than the radius, so rounding in the cell
# arithmetic can never place two points closer than the radius two cells apart.
CELL_SLACK = 1.0 + 1e-9

# The most ball centers that are sent to every task instead of moving the points to them.
MAX_BROADCAST_CENTERS = 10_000

DEFAULT_DIM = 2


def collect_centers(
    centers: DataFrame, index_col: str = "center_index", coords_col: str = "coords", max_centers: int = MAX_LITERAL_CENTERS,
) -> list[tuple[int, list[float]]] | None:
    """``(center_index, coords)`` pairs of a center table, or None if it has more than ``max_centers`` rows."""
    rows = centers.select(index_col, coords_col).limit(max_centers + 1).collect()
    if len(rows) > max_centers:
        return None
    if any(r[1] is None for r in rows):
        raise ValueError("a center has NULL coordinates")
    return sorted((int(r[0]), [float(x) for x in r[1]]) for r in rows)


def collect_center_sets(
    centers: DataFrame, set_col: str = "set_id", max_centers: int = MAX_LITERAL_CENTERS
) -> dict[str, list[tuple[int, list[float]]]] | None:
    """Center sets keyed by ``set_col``, or None if the table has more than ``max_centers`` rows."""
    rows = centers.select(set_col, "center_index", "coords").limit(max_centers + 1).collect()
    if len(rows) > max_centers:
        return None
    sets: dict[str, list[tuple[int, list[float]]]] = {}
    for s, i, c in rows:
        sets.setdefault(s, []).append((int(i), [float(x) for x in c]))
    return {s: sorted(v) for s, v in sorted(sets.items(), key=lambda kv: (kv[0] is None, kv[0]))}


def distance_to_point(points: DataFrame, site: Sequence[float]) -> DataFrame:
    """``(point_id, distance)`` from every point to one fixed site."""
    return points.select("point_id", distance_to_site("coords", site).alias("distance"))


def nearest_by_grid(points: DataFrame, centers: DataFrame, keys: Sequence[str] = (), dim: int = DEFAULT_DIM) -> DataFrame:
    """``points`` with the ``distance`` and ``center_index`` of the nearest of any number of centers.

    Points meet the centers of their own grid cell and its neighbours.  A center
    found closer than the side of a cell is the nearest one; points without
    one go on to cells of twice the side, which few of them need more than once or
    twice.  Ties go to the lower index.  Rows only meet where ``keys`` are equal;
    points without any center there are left out.
    """
    keys = list(keys)
    work_dir(points.sparkSession)
    sites = centers.groupBy(*keys, "coords").agg(F.min("center_index").alias("center_index")).persist()
    reach = sites.groupBy(*keys).agg(F.count("*").alias("n"), *[
        (F.max(F.get("coords", i)) - F.min(F.get("coords", i))).alias(f"w{i}") for i in range(min(dim, 2))
    ]).agg(F.max("n"), *[F.max(f"w{i}") for i in range(min(dim, 2))]).first()
    side = max([w / (reach[0] or 1) ** (1 / min(dim, 2)) for w in reach[1:] if w] or [1.0])
    least = F.min(F.struct("distance", "center_index")).alias("_near")
    waiting = points.join(sites.select(*keys).distinct(), keys, "left_semi") if keys else points
    waiting = waiting.withColumn("_row", F.struct(*points.columns)).select(*keys, "coords", "_row")
    found = None
    while sites.head(1):
        x, y = grid_cell("coords", side * CELL_SLACK, dim)
        steps = F.array(*[F.lit(step) for step in (-1, 0, 1)])
        around = sites.withColumn("_dx", F.explode(steps)).withColumn("_dy", F.explode(steps if dim > 1 else F.array(F.lit(0))))
        around = around.select(*keys, F.col("coords").alias("_site"), "center_index", (x + F.col("_dx")).alias("_cx"), (y + F.col("_dy")).alias("_cy"))
        places = waiting.select(*keys, "coords").distinct().withColumn("_cx", x).withColumn("_cy", y)
        near = places.join(around, [*keys, "_cx", "_cy"]).withColumn("distance", euclidean_distance("coords", "_site", dim)).groupBy(*keys, "coords").agg(least)
        met = waiting.join(near.where(F.col("_near.distance") < side), [*keys, "coords"], "left").checkpoint()
        done = met.where("_near IS NOT NULL").select("_row.*", "_near.*")
        found = done if found is None else found.unionByName(done)
        waiting = met.where("_near IS NULL").select(*keys, "coords", "_row")
        if waiting.isEmpty():
            break
        side *= 2
    sites.unpersist()
    return points.limit(0).select("*", F.lit(0.0).alias("distance"), F.lit(0).alias("center_index")) if found is None else found


def assign_to_centers(points: DataFrame, centers: DataFrame | list) -> DataFrame:
    """``(point_id, center_index, distance)`` of each point's nearest center.

    Ties go to the lower ``center_index``.  ``centers`` is a DataFrame or an
    already collected list of ``(center_index, coords)``.
    """
    cs = centers if isinstance(centers, list) else collect_centers(centers)
    if cs is None:
        return nearest_by_grid(points.select("point_id", "coords"), centers).select("point_id", "center_index", "distance")
    near = nearest_center("coords", cs)
    return points.select(
        "point_id",
        near["center_index"].alias("center_index"),
        near["distance"].alias("distance"),
    )


def center_weights(points: DataFrame, centers: DataFrame) -> DataFrame:
    """``(center_index, weight)``: points nearest to each center, zeros kept."""
    counts = assign_to_centers(points, centers).groupBy("center_index").agg(F.count(F.lit(1)).alias("n"))
    idx = centers.select("center_index").distinct()
    return idx.join(counts, "center_index", "left").select(
        "center_index", F.coalesce("n", F.lit(0)).cast("bigint").alias("weight")
    )


def uncovered_points(points: DataFrame, centers: DataFrame | list, radius: float) -> DataFrame:
    """Points with no center strictly closer than ``radius``."""
    far = F.col("distance").isNull() | (F.col("distance") >= F.lit(float(radius)))
    return assign_to_centers(points, centers).filter(far).select("point_id")


def find_outliers(points: DataFrame, centers: DataFrame | list, z: int) -> DataFrame:
    """The ``z`` points farthest from their nearest center, ties to the lower id."""
    if z < 0:
        raise ValueError(f"z must be at least 0, got {z}")
    assigned = assign_to_centers(points, centers)
    return assigned.orderBy(F.col("distance").desc(), F.col("point_id").asc()).limit(z)


def kth_largest_distance(distances: DataFrame, z: int, col: str = "distance") -> DataFrame:
    """One row ``objective``: the (z+1)-th largest value, repeats counted.

    A bounded top-(z+1) (``TakeOrderedAndProject``), never a full sort.  The
    smallest value if there are z or fewer rows; NULL with no rows.
    """
    if z < 0:
        raise ValueError(f"z must be at least 0, got {z}")
    top = distances.select(col).orderBy(F.col(col).desc()).limit(z + 1)
    return top.agg(F.min(col).alias("objective"))


def kcenter_objective(points: DataFrame, centers: DataFrame | list, z: int) -> DataFrame:
    """``objective``: the (z+1)-th largest nearest-center distance (unweighted)."""
    return kth_largest_distance(assign_to_centers(points, centers), z)


def approx_kcenter_objective(
    points: DataFrame, centers: DataFrame, z: int, accuracy: int = 10_000
) -> DataFrame:
    """``est_objective``: a nearest-center distance of rank z+1, within n/accuracy.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per task, so there
    is neither a sort nor a top-(z+1) buffer; the result is one of the actual
    distances.
    """
    if z < 0:
        raise ValueError(f"z must be at least 0, got {z}")
    assigned = assign_to_centers(points, centers).select("distance")
    n = assigned.count()
    if n == 0:
        return points.sparkSession.range(1).select(F.lit(None).cast("double").alias("est_objective"))
    q = max(0.0, (n - z) / n) if z < n else 0.0
    return assigned.agg(F.percentile_approx("distance", q, accuracy).alias("est_objective"))


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least the session's default parallelism before heavy per-row work.

    Large inputs already have many partitions and pass through unchanged.
    """
    n = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n) if df.rdd.getNumPartitions() < n else df


def nearest_in_sets(points: DataFrame, centers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``(set_id, point_id, center_index, distance)``: nearest center per set.

    Columns named in ``keep`` are carried along from the points.  Center
    tables too large to be written into the plan are joined, one row per set.
    """
    keep = list(keep)
    points = spread(points.select("point_id", "coords", *keep))
    center_sets = collect_center_sets(centers)
    if center_sets is None:
        # The result has a row for each set and point, so each point is copied once for each set.
        copies = points.crossJoin(F.broadcast(centers.select("set_id").distinct()))
        return nearest_by_grid(copies, centers, ["set_id"]).select("set_id", "point_id", *keep, "center_index", "distance")
    names = list(center_sets)
    per_set = points.select(
        "point_id",
        *keep,
        *[nearest_center("coords", center_sets[s]).alias(f"_n{i}") for i, s in enumerate(names)],
    )
    stacked = F.array(
        *[F.struct(F.lit(s).alias("set_id"), F.col(f"_n{i}").alias("near")) for i, s in enumerate(names)]
    )
    return per_set.select("point_id", *keep, F.explode(stacked).alias("s")).select(
        F.col("s.set_id").alias("set_id"),
        "point_id",
        *keep,
        F.col("s.near.center_index").alias("center_index"),
        F.col("s.near.distance").alias("distance"),
    )


def center_set_objectives(points: DataFrame, centers: DataFrame, z: int) -> DataFrame:
    """Per center set: ``n_centers``, ``max_distance`` and the z-outlier ``objective``.

    The top z+1 distances per set come from a window limit that Spark applies
    inside each task before the shuffle, so only (z+1) rows per set and task move.
    """
    if z < 0:
        raise ValueError(f"z must be at least 0, got {z}")
    near = nearest_in_sets(points, centers)
    w = Window.partitionBy("set_id").orderBy(F.col("distance").desc())
    top = near.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= z + 1)
    agg = top.groupBy("set_id").agg(
        F.max("distance").alias("max_distance"), F.min("distance").alias("objective")
    )
    sizes = centers.groupBy("set_id").agg(F.count(F.lit(1)).cast("int").alias("n_centers"))
    return sizes.join(agg, "set_id", "left").select("set_id", "n_centers", "max_distance", "objective")


def _two_nearest_by_set(points: DataFrame, centers: DataFrame, z: int) -> DataFrame:
    """``(set_id, center_index, second, distance, n)`` from every task.

    Rows with a ``distance`` are the z+1 largest distances to the nearest or the
    ``second`` nearest center among the points nearest to a center; rows with ``n`` count these points.
    """
    cloudpickle.register_pickle_by_value(kernels)
    sets: dict[str, list] = {}
    for s, i, site in centers.select("set_id", "center_index", "coords").collect():
        sets.setdefault(s, []).append((i, site[:DEFAULT_DIM]))
    sets = {s: ([i for i, _ in sorted(own)], np.array([site for _, site in sorted(own)], np.float64)) for s, own in sets.items()}
    two_nearest, largest, pieces, step_distances = kernels.two_nearest, kernels.LargestByCenter, kernels.pieces, kernels.STEP_DISTANCES

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {s: (np.zeros(len(index), np.int64), largest(len(index), z + 1), largest(len(index), z + 1)) for s, (index, _) in sets.items()}
        for piece in pieces(batches):
            coords = np.column_stack([c.to_numpy() for c in piece.columns])
            for s, (index, sites) in sets.items():
                counts, first, second = found[s]
                step = max(1, step_distances // len(index))
                for begin in range(0, len(coords), step):
                    nearest, to_first, to_second = two_nearest(coords[begin:begin + step], sites)
                    counts += np.bincount(nearest, minlength=len(index))
                    first.add(nearest, to_first)
                    if len(index) > 1:
                        second.add(nearest, to_second)
        for s, (counts, first, second) in found.items():
            index = np.array(sets[s][0], np.int32)
            for is_second, center, distance, n in (
                (False, first.center, first.distance, None), (True, second.center, second.distance, None), (None, np.arange(len(index)), None, counts),
            ):
                yield pa.RecordBatch.from_arrays([
                    pa.array([s] * len(center), pa.string()), pa.array(index[center]), pa.array([is_second] * len(center), pa.bool_()),
                    pa.nulls(len(center), pa.float64()) if distance is None else pa.array(distance), pa.nulls(len(center), pa.int64()) if n is None else pa.array(n),
                ], names=["set_id", "center_index", "second", "distance", "n"])

    placed = points.select(*[F.get("coords", i).alias(f"_c{i}") for i in range(DEFAULT_DIM)]).where("_c0 IS NOT NULL AND _c1 IS NOT NULL")
    return spread(placed).mapInArrow(measure, "set_id string, center_index int, second boolean, distance double, n bigint")


def closure_impact(points: DataFrame, centers: DataFrame, z: int) -> DataFrame:
    """Per center row, what its closure alone does: ``n_moved``, ``objective_before`` and ``objective_after``.

    ``n_moved`` counts the points nearest to it.  The objectives are the
    (z+1)-th largest distance to the nearest center of the set, with and without
    it.  One pass finds the two nearest centers of every point and set: without its
    center a point has the second distance, and all other points keep the first.
    Of both, only the z+1 largest of each center can matter, and each task passes on no more.
    """
    if z < 0:
        raise ValueError(f"z must be at least 0, got {z}")
    pairs = write_table(_two_nearest_by_set(points, centers, z), new_output_path(points.sparkSession, "two-nearest"))
    moved = pairs.groupBy("set_id", "center_index").agg(F.sum("n").alias("n_moved"))
    farthest = Window.partitionBy("set_id", "center_index", "second").orderBy(F.desc("distance"))
    top = pairs.where("distance IS NOT NULL").drop("n").withColumn("_rank", F.row_number().over(farthest)).where(F.col("_rank") <= z + 1).drop("_rank")
    closed = centers.select("set_id", F.col("center_index").alias("closed"))
    kept = closed.join(top.withColumnRenamed("center_index", "_own"), "set_id").select("set_id", "closed", "distance", "second", (F.col("_own") == F.col("closed")).alias("own"))
    ways = kept.select("set_id", "closed", "distance", F.explode(F.array(
        F.when(~F.col("second"), "before"), F.when(F.col("second") == F.col("own"), "after"))).alias("when")).where("when IS NOT NULL")
    ranked = ways.withColumn("_rank", F.row_number().over(Window.partitionBy("set_id", "closed", "when").orderBy(F.desc("distance"))))
    objectives = ranked.where(F.col("_rank") <= z + 1).groupBy("set_id", F.col("closed").alias("center_index")).agg(
        F.min(F.when(F.col("when") == "before", F.col("distance"))).alias("objective_before"),
        F.min(F.when(F.col("when") == "after", F.col("distance"))).alias("objective_after"),
    )
    return centers.select("set_id", "center_index").join(moved, ["set_id", "center_index"], "left").join(objectives, ["set_id", "center_index"], "left").select(
        "set_id", "center_index", F.coalesce("n_moved", F.lit(0).cast("long")).alias("n_moved"), "objective_before", "objective_after")


def center_set_loads(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Per depot row: ``weight``, the points whose nearest depot of its set it is."""
    counts = (
        nearest_in_sets(points, centers)
        .groupBy("set_id", "center_index")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        centers.select("set_id", "center_index")
        .join(counts, ["set_id", "center_index"], "left")
        .select("set_id", "center_index", F.coalesce("n", F.lit(0)).cast("bigint").alias("weight"))
    )


def center_set_uncovered(points: DataFrame, centers: DataFrame, radius: float) -> DataFrame:
    """Per center set: ``n_uncovered`` (no depot strictly within radius) and ``n_points``."""
    near = nearest_in_sets(points, centers)
    counts = near.groupBy("set_id").agg(
        F.sum(F.when(F.col("distance") >= F.lit(float(radius)), 1).otherwise(0)).cast("bigint").alias(
            "n_uncovered"
        ),
        F.count(F.lit(1)).cast("bigint").alias("n_points"),
    )
    return centers.select("set_id").distinct().join(counts, "set_id", "left").fillna(0, ["n_uncovered", "n_points"])


def center_set_uncovered_by_zone(points: DataFrame, centers: DataFrame, radius: float) -> DataFrame:
    """Per center set and zone (NULL zone is one group): ``n_uncovered`` and ``n_points``.

    Shows where a candidate depot set leaves pickups outside the service radius.
    """
    near = nearest_in_sets(points, centers, keep=["zone"])
    return near.groupBy("set_id", "zone").agg(
        F.sum(F.when(F.col("distance") >= F.lit(float(radius)), 1).otherwise(0)).cast("bigint").alias(
            "n_uncovered"
        ),
        F.count(F.lit(1)).cast("bigint").alias("n_points"),
    )


def grid_cell(coords: str, cell: float, dim: int) -> list:
    """Integer cell coordinates of the first (up to) two dimensions."""
    axes = [F.floor(F.get(F.col(coords), i) / F.lit(cell)).cast("bigint") for i in range(min(dim, 2))]
    if len(axes) == 1:
        axes.append(F.lit(0).cast("bigint"))
    return axes


def radius_pairs(
    left: DataFrame,
    right: DataFrame,
    radius: float,
    keys: Sequence[str] = (),
    dim: int = DEFAULT_DIM,
    few_right: bool = False,
) -> DataFrame:
    """All pairs closer than ``radius``: grid equi-join, then the exact test.

    ``left`` and ``right`` carry ``coords`` plus any other columns, which come
    out prefixed ``l_`` and ``r_``; rows only pair when the columns in ``keys``
    (present on both sides, unprefixed in the output) are equal.  Output also
    has ``distance``.  With ``few_right`` the right side is sent to every task;
    else both sides are shuffled.
    """
    cell = float(radius) * CELL_SLACK
    lcols = [c for c in left.columns if c not in keys]
    rcols = [c for c in right.columns if c not in keys]
    lx, ly = grid_cell("coords", cell, dim)
    l = left.select(
        *keys, *[F.col(c).alias("l_" + c) for c in lcols], lx.alias("_cx"), ly.alias("_cy")
    )
    rx, ry = grid_cell("coords", cell, dim)
    offsets = [(dx, dy) for dx in (-1, 0, 1) for dy in ((-1, 0, 1) if dim >= 2 else (0,))]
    neighbours = F.array(*[F.struct((rx + dx).alias("_cx"), (ry + dy).alias("_cy")) for dx, dy in offsets])
    r = right.select(*keys, *[F.col(c).alias("r_" + c) for c in rcols], F.explode(neighbours).alias("_c")).select(
        *keys, *["r_" + c for c in rcols], "_c._cx", "_c._cy"
    )
    joined = l.join(r.hint("broadcast" if few_right else "merge"), [*keys, "_cx", "_cy"])
    dist = euclidean_distance("l_coords", "r_coords", dim)
    return (
        joined.withColumn("distance", dist)
        .filter(F.col("distance") < F.lit(float(radius)))
        .drop("_cx", "_cy")
    )


def radius_join(points: DataFrame, radius: float, dim: int = DEFAULT_DIM) -> DataFrame:
    """``(left_id, right_id, distance)`` for ordered pairs closer than ``radius``.

    Every point pairs with itself; a radius of 0 or less gives no rows.
    """
    pts = points.select("point_id", "coords")
    if radius <= 0:
        return pts.sparkSession.createDataFrame([], "left_id bigint, right_id bigint, distance double")
    pairs = radius_pairs(pts, pts, radius, dim=dim)
    return pairs.select(
        F.col("l_point_id").alias("left_id"), F.col("r_point_id").alias("right_id"), "distance"
    )


def neighbor_counts(points: DataFrame, radius: float, dim: int = DEFAULT_DIM) -> DataFrame:
    """``(point_id, n_neighbors)``: points strictly within ``radius``, itself included.

    Points at one location are counted as one weighted site, so a location
    with many points costs no more pairs than any other.
    """
    pts = points.select("point_id", "coords")
    if radius <= 0:
        return pts.select("point_id", F.lit(0).cast("bigint").alias("n_neighbors"))
    sites = pts.groupBy("coords").agg(F.count(F.lit(1)).alias("weight"))
    pairs = radius_pairs(sites, sites, radius, dim=dim)
    counts = pairs.groupBy(F.col("l_coords").alias("coords")).agg(F.sum("r_weight").alias("n_neighbors"))
    return pts.join(counts.hint("merge"), "coords").select("point_id", "n_neighbors")


def densest_ball(
    points: DataFrame, radius: float, dim: int = DEFAULT_DIM, candidates: DataFrame | None = None
) -> DataFrame:
    """The candidate whose open ball holds the most point weight (ties to the lowest id).

    Candidates are the points themselves unless a ``candidates`` table of
    ``(point_id, coords)`` is given; points weigh 1 unless they have ``weight``.
    """
    weight = F.sum("weight") if "weight" in points.columns else F.count(F.lit(1))
    sites = points.groupBy("coords").agg(F.min("point_id").alias("point_id"), weight.alias("weight"))
    few = False if candidates is None else None
    counts = ball_weights(sites if candidates is None else candidates, sites, radius, candidate_keys=("point_id",), dim=dim, few=few)
    return counts.orderBy(F.col("ball_weight").desc(), F.col("point_id").asc()).limit(1)


def ball_weights(
    candidates: DataFrame,
    points: DataFrame,
    radius: float,
    candidate_keys: Sequence[str] = ("set_id", "center_index"),
    dim: int = DEFAULT_DIM,
    few: bool | None = None,
) -> DataFrame:
    """Per candidate: ``ball_weight``, the weight of points strictly within ``radius``.

    Points without a ``weight`` column weigh 1.  Candidates with an empty ball
    get 0.  Candidates are copied to their neighbour cells, points stay as they are.
    Whether the candidates are ``few`` enough to be sent to every task is counted
    unless it is given.
    """
    keys = list(candidate_keys)
    cand = candidates.select(*keys, "coords")
    pts = points.select("coords", (F.col("weight") if "weight" in points.columns else F.lit(1)).alias("weight"))
    if radius <= 0:
        return cand.select(*keys, F.lit(0).cast("bigint").alias("ball_weight"))
    if few is None:
        few = cand.limit(MAX_BROADCAST_CENTERS + 1).count() <= MAX_BROADCAST_CENTERS
    pairs = radius_pairs(pts, cand, radius, dim=dim, few_right=few)
    sums = pairs.groupBy(*[F.col("r_" + k).alias(k) for k in keys]).agg(F.sum("l_weight").alias("w"))
    return cand.join(sums.hint("merge"), keys, "left").select(
        *keys, F.coalesce("w", F.lit(0)).cast("bigint").alias("ball_weight")
    )


def distinct_point_locations(points: DataFrame) -> DataFrame:
    """``(first_point_id, coords, multiplicity)`` per exact location.

    Locations are grouped on the coordinate array (0.0 and -0.0 are equal); the
    partial aggregate keeps a hot location from reaching one task whole.
    """
    return points.groupBy("coords").agg(
        F.min("point_id").alias("first_point_id"),
        F.count(F.lit(1)).alias("multiplicity"),
    ).select("first_point_id", "coords", "multiplicity")


def initial_radius(points: DataFrame, k: int, z: int, dim: int = DEFAULT_DIM) -> DataFrame:
    """One row ``(n_used, initial_radius)``: half the least distance among the
    first ``k+z+1`` distinct locations in point_id order (0 for one location).

    The first locations come from a bounded top-(k+z+1), and only those
    ``(k+z+1)`` rows are paired.
    """
    if k < 1 or z < 0:
        raise ValueError("k must be at least 1 and z at least 0")
    m = k + z + 1
    first = (
        distinct_point_locations(points)
        .orderBy("first_point_id")
        .limit(m)
        .select(F.lit(0).alias("_g"), F.col("first_point_id").alias("point_id"), "coords")
    )
    return initial_radius_by_group(first, ["_g"], m, dim).select("n_used", "initial_radius")


def initial_radius_by_group(
    locations: DataFrame, group_cols: Sequence[str], m: int, dim: int = DEFAULT_DIM, order_col: str = "point_id"
) -> DataFrame:
    """Per group: ``n_used`` and half the least distance among its first ``m``
    locations in ``order_col`` order (rows of ``locations`` are distinct sites).
    """
    g = list(group_cols)
    w = Window.partitionBy(*g).orderBy(order_col)
    first = locations.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= m)
    a = first.select(*g, F.col("_rn").alias("_a"), F.col("coords").alias("_ca"))
    b = first.select(*g, F.col("_rn").alias("_b"), F.col("coords").alias("_cb"))
    pairs = a.join(b, g).filter(F.col("_a") < F.col("_b"))
    mins = pairs.groupBy(*g).agg(F.min(euclidean_distance("_ca", "_cb", dim)).alias("_d"))
    counts = first.groupBy(*g).agg(F.count(F.lit(1)).cast("int").alias("n_used"))
    return counts.join(mins, g, "left").select(
        *g, "n_used", (F.coalesce(F.col("_d"), F.lit(0.0)) / 2).alias("initial_radius")
    )
