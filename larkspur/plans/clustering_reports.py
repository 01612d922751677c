"""k-center reports over the ``pickups`` table and the raw ``pickup_text`` lines.

Each ``*_report(spark, tables_dir, ...)`` runs one solver of
:mod:`larkspur.operators.kcenter` with the parameters a depot planner would
start from, and scores or explains its solution.  The ``*_job`` functions run
the whole chain from raw text: parse with a declared schema, quarantine bad
lines, write the points, solve, write the centers and a one-row summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions.distance import nearest_center
from larkspur.operators import geometry, kcenter
from larkspur.plans.pickup_reports import depot_set, pickups
from larkspur.session import new_output_path, write_table
from larkspur.sources import point_text


def farthest_first_report(spark: SparkSession, tables_dir: str, k: int = 16) -> DataFrame:
    return kcenter.farthest_first(pickups(spark, tables_dir), k)


def farthest_first_summary_report(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    return kcenter.farthest_first_summary(pickups(spark, tables_dir), k)


def weighted_coreset_report(
    spark: SparkSession, tables_dir: str, size: int = 29, num_buckets: int = 16
) -> DataFrame:
    return kcenter.weighted_coreset(pickups(spark, tables_dir), size, num_buckets)


def greedy_cover_report(
    spark: SparkSession, tables_dir: str, k: int = 8, radius: float = 0.02, alpha: float = 0.0
) -> DataFrame:
    return kcenter.greedy_cover(pickups(spark, tables_dir), k, radius, alpha)


def kcenter_outliers_report(spark: SparkSession, tables_dir: str, k: int = 8, z: int = 20) -> DataFrame:
    return kcenter.kcenter_outliers(pickups(spark, tables_dir), k, z, alpha=0.0)


def kcenter_outliers_at_scale_report(spark: SparkSession, tables_dir: str, k: int = 8, z: int = 20, alpha: float = 0.05) -> DataFrame:
    """The sequential solution for tables of any size, each pick being nearly the densest ball."""
    return kcenter.kcenter_outliers_at_scale(pickups(spark, tables_dir), k, z, alpha)


def depot_expansion_plan_report(
    spark: SparkSession, tables_dir: str, set_id: str = "baseline_8", n_sites: int = 5, radius: float = 0.03
) -> DataFrame:
    """Where to open the next depots: each site brings the most unserved pickups within the service radius."""
    return kcenter.expansion_sites(pickups(spark, tables_dir), depot_set(spark, tables_dir, set_id), n_sites, radius)


def kcenter_outliers_by_group_report(
    spark: SparkSession, tables_dir: str, k: int = 4, z: int = 10
) -> DataFrame:
    sol = kcenter.kcenter_outliers_by_group(pickups(spark, tables_dir), ["zone"], k, z, alpha=0.0)
    return sol.select("zone", "center_index", "point_id", "initial_radius", "final_radius", "n_guesses")


def weighted_kcenter_distinct_locations_report(
    spark: SparkSession, tables_dir: str, k: int = 8, z: int = 20
) -> DataFrame:
    """Solve on distinct locations weighted by multiplicity; same answer as on raw points."""
    locs = geometry.distinct_point_locations(pickups(spark, tables_dir)).select(
        F.col("first_point_id").alias("point_id"), "coords", F.col("multiplicity").alias("weight")
    )
    return kcenter.kcenter_outliers(locs, k, z, alpha=0.0, weight_col="weight")


def mr_kcenter_outliers_report(
    spark: SparkSession, tables_dir: str, k: int = 8, z: int = 20, num_buckets: int = 16
) -> DataFrame:
    return kcenter.mr_kcenter_outliers(pickups(spark, tables_dir), k, z, num_buckets)


def _solution_centers(solution: DataFrame) -> list[tuple[int, list[float]]] | DataFrame:
    centers = geometry.collect_centers(solution)
    return solution if centers is None else centers


def kcenter_summary_report(
    spark: SparkSession, tables_dir: str, k: int = 8, z: int = 20, num_buckets: int = 16
) -> DataFrame:
    pts = pickups(spark, tables_dir)
    return kcenter.kcenter_summary(pts, kcenter.mr_kcenter_outliers(pts, k, z, num_buckets), z)


def solution_assignments(points: DataFrame, centers: list | DataFrame, z: int) -> DataFrame:
    """``(point_id, center_index, distance, is_outlier)``: the z farthest are outliers."""
    assigned = geometry.assign_to_centers(points, centers)
    outliers = geometry.find_outliers(points, centers, z).select("point_id", F.lit(True).alias("_out"))
    return assigned.join(F.broadcast(outliers), "point_id", "left").select(
        "point_id", "center_index", "distance", F.coalesce("_out", F.lit(False)).alias("is_outlier")
    )


def solution_outliers_report(
    spark: SparkSession, tables_dir: str, k: int = 8, z: int = 20, num_buckets: int = 16
) -> DataFrame:
    pts = pickups(spark, tables_dir)
    centers = _solution_centers(kcenter.mr_kcenter_outliers(pts, k, z, num_buckets))
    return geometry.find_outliers(pts, centers, z)


def solution_drift(rows: DataFrame, cutoff: str, k: int, z: int, num_buckets: int) -> DataFrame:
    """How sites chosen on the pickups before ``cutoff`` serve the later ones, one row per calendar month.

    ``rows`` needs ``point_id``, ``coords`` and ``pickup_time``.  The sites are
    written as a table.  ``n_beyond`` counts the pickups farther from every site
    than ``base_objective``, the distance that all but ``z`` of the earlier
    pickups keep to.  Without earlier pickups there are no sites and the figures
    are NULL.
    """
    spark = rows.sparkSession
    is_past = F.col("pickup_time") < F.lit(cutoff).cast("timestamp_ntz")
    past = rows.where(is_past).select("point_id", "coords")
    sites = kcenter.mr_kcenter_outliers(past, k, z, num_buckets).select("center_index", "point_id", "coords")
    stored = write_table(sites, new_output_path(spark, "sites-before-cutoff"))
    centers = sorted((r["center_index"], list(r["coords"])) for r in stored.collect())
    base = F.lit(geometry.kcenter_objective(past, centers, z).first()["objective"] if centers else None).cast("double")
    distance = nearest_center("coords", centers)["distance"] if centers else F.lit(None).cast("double")
    later = rows.where(~is_past).select(F.trunc("pickup_time", "month").alias("month"), distance.alias("distance"))
    return later.groupBy("month").agg(
        F.count("*").alias("n_points"),
        F.avg("distance").alias("mean_distance"),
        F.sum((F.col("distance") > base).cast("bigint")).alias("n_beyond"),
        F.first(base).alias("base_objective"),
    )


def kcenter_solution_drift_report(
    spark: SparkSession, tables_dir: str, cutoff: str = "2024-01-01", k: int = 8, z: int = 20, num_buckets: int = 16
) -> DataFrame:
    """Whether the sites chosen on past pickups still fit later demand, month by month."""
    return solution_drift(pickups(spark, tables_dir), cutoff, k, z, num_buckets)


def solution_assignments_report(
    spark: SparkSession, tables_dir: str, k: int = 8, z: int = 20, num_buckets: int = 16
) -> DataFrame:
    pts = pickups(spark, tables_dir)
    centers = _solution_centers(kcenter.mr_kcenter_outliers(pts, k, z, num_buckets))
    return solution_assignments(pts, centers, z)


def solution_cluster_sizes_report(
    spark: SparkSession, tables_dir: str, k: int = 8, z: int = 20, num_buckets: int = 16
) -> DataFrame:
    pts = pickups(spark, tables_dir)
    sol = kcenter.mr_kcenter_outliers(pts, k, z, num_buckets).select("center_index", "point_id", "coords")
    rows = sol.collect()
    centers = sorted((int(r["center_index"]), list(r["coords"])) for r in rows)
    sizes = (
        solution_assignments(pts, centers, z)
        .groupBy("center_index")
        .agg(
            F.count(F.lit(1)).alias("n_assigned"),
            F.sum(F.col("is_outlier").cast("bigint")).alias("n_outliers"),
        )
    )
    ids = spark.createDataFrame([(int(r["center_index"]), int(r["point_id"])) for r in rows],
                                "center_index int, point_id bigint")
    return ids.join(sizes, "center_index", "left").select(
        "center_index",
        "point_id",
        F.coalesce("n_assigned", F.lit(0)).cast("bigint").alias("n_assigned"),
        F.coalesce("n_outliers", F.lit(0)).cast("bigint").alias("n_outliers"),
    )


def objective_by_group(points: DataFrame, solution: DataFrame, by: Sequence[str], z: int) -> DataFrame:
    """Per group: the (z+1)-th largest distance from a group point to the group's nearest center."""
    key = kcenter.group_key(by)
    centers = solution.groupBy(key.alias("_g")).agg(F.collect_list("coords").alias("_centers"))
    near = points.select(key.alias("_g"), "coords").join(centers, "_g").select(
        "_g",
        F.array_min(
            F.transform("_centers", lambda c: geometry.euclidean_distance(F.col("coords"), c, 2))
        ).alias("distance"),
    )
    w = Window.partitionBy("_g").orderBy(F.col("distance").desc())
    return (
        near.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= z + 1)
        .groupBy("_g")
        .agg(F.min("distance").alias("objective"))
    )


def mr_kcenter_outliers_by_zone_report(
    spark: SparkSession, tables_dir: str, k: int = 4, z: int = 10, num_buckets: int = 4
) -> DataFrame:
    pts = pickups(spark, tables_dir)
    sol = write_table(
        kcenter.mr_kcenter_outliers(pts, k, z, num_buckets, by=["zone"]), new_output_path(spark, "zone_centers")
    )
    obj = objective_by_group(pts, sol, ["zone"], z)
    return sol.select(kcenter.group_key(["zone"]).alias("_g"), "*").join(obj, "_g", "left").select(
        "zone", "center_index", "point_id", "initial_radius", "final_radius", "n_guesses", "objective"
    )


def _run_mr(points: DataFrame, k: int, z: int, coreset: DataFrame) -> dict:
    coreset = write_table(coreset, new_output_path(points.sparkSession, "coreset"))
    sol = kcenter.solve_coreset(coreset, k, z, 2.0).collect()
    centers = sorted((int(r["center_index"]), list(r["coords"])) for r in sol)
    objective = geometry.kcenter_objective(points, centers, z).first()["objective"] if centers else None
    first = sol[0] if sol else None
    return dict(
        coreset_size=coreset.count(),
        n_centers=len(centers),
        initial_radius=first["initial_radius"] if first else None,
        final_radius=first["final_radius"] if first else None,
        n_guesses=first["n_guesses"] if first else None,
        objective=objective,
    )


def kcenter_k_sweep_report(
    spark: SparkSession, tables_dir: str, ks: Sequence[int] = (2, 4, 8, 16, 32), z: int = 20,
    num_buckets: int = 16,
) -> DataFrame:
    pts = pickups(spark, tables_dir).select("point_id", "coords").cache()
    try:
        rows = []
        for k, coreset in zip(ks, kcenter.weighted_coresets(pts, [k + z + 1 for k in ks], num_buckets)):
            r = _run_mr(pts, k, z, coreset)
            rows.append((k, r["n_centers"], r["initial_radius"], r["final_radius"], r["n_guesses"], r["objective"]))
    finally:
        pts.unpersist()
    return spark.createDataFrame(
        rows, "k int, n_centers int, initial_radius double, final_radius double, n_guesses int, objective double"
    )


def kcenter_z_sweep_report(
    spark: SparkSession, tables_dir: str, zs: Sequence[int] = (0, 10, 100, 1000), k: int = 8,
    num_buckets: int = 16,
) -> DataFrame:
    pts = pickups(spark, tables_dir).select("point_id", "coords").cache()
    try:
        rows = []
        for z, coreset in zip(zs, kcenter.weighted_coresets(pts, [k + z + 1 for z in zs], num_buckets)):
            r = _run_mr(pts, k, z, coreset)
            rows.append((z, r["n_centers"], r["initial_radius"], r["final_radius"], r["n_guesses"], r["objective"]))
    finally:
        pts.unpersist()
    return spark.createDataFrame(
        rows, "z int, n_centers int, initial_radius double, final_radius double, n_guesses int, objective double"
    )


def coreset_bucket_sweep_report(
    spark: SparkSession, tables_dir: str, buckets: Sequence[int] = (1, 4, 16, 64), k: int = 8, z: int = 20
) -> DataFrame:
    pts = pickups(spark, tables_dir).select("point_id", "coords").cache()
    try:
        rows = []
        for nb in buckets:
            r = _run_mr(pts, k, z, kcenter.weighted_coreset(pts, k + z + 1, nb))
            rows.append((nb, r["coreset_size"], r["n_centers"], r["final_radius"], r["n_guesses"], r["objective"]))
    finally:
        pts.unpersist()
    return spark.createDataFrame(
        rows,
        "num_buckets int, coreset_size bigint, n_centers int, final_radius double, n_guesses int, objective double",
    )


def _job_points(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = spark.read.schema(point_text.LINE_SCHEMA_POINTS).parquet(f"{tables_dir}/pickup_text.parquet")
    rejected = write_table(point_text.pickup_text_quarantine(lines), new_output_path(spark, "pickup_quarantine"))
    pts = write_table(point_text.read_points(lines), new_output_path(spark, "points"))
    return pts, rejected


def kcenter_outliers_job(
    spark: SparkSession, tables_dir: str, k: int = 8, z: int = 20, alpha: float = 0.0
) -> DataFrame:
    """Raw point text -> points -> sequential-method solution -> one-row summary."""
    if k < 1 or z < 0:
        raise ValueError("k must be at least 1 and z at least 0")
    pts, _ = _job_points(spark, tables_dir)
    sol = write_table(kcenter.kcenter_outliers(pts, k, z, alpha), new_output_path(spark, "centers"))
    first = sol.orderBy("center_index").first()
    centers = _solution_centers(sol)
    n_points = pts.count()
    objective = geometry.kcenter_objective(pts, centers, z).first()["objective"] if n_points else None
    row = (n_points, len(centers), k, z, first["initial_radius"] if first else None,
           first["final_radius"] if first else None, first["n_guesses"] if first else None, objective)
    summary = spark.createDataFrame(
        [row],
        "n_points bigint, n_centers int, k int, z int, initial_radius double, final_radius double, "
        "n_guesses int, objective double",
    )
    return write_table(summary, new_output_path(spark, "kcenter_summary"))


def mr_kcenter_outliers_job(
    spark: SparkSession, tables_dir: str, k: int = 8, z: int = 20, num_buckets: int = 16
) -> DataFrame:
    """Raw point text -> points -> coreset table -> round two -> one-row summary."""
    if k < 1 or z < 0 or num_buckets < 1:
        raise ValueError("k must be at least 1, z at least 0 and num_buckets at least 1")
    pts, _ = _job_points(spark, tables_dir)
    coreset = write_table(kcenter.weighted_coreset(pts, k + z + 1, num_buckets), new_output_path(spark, "coreset"))
    sol = write_table(kcenter.solve_coreset(coreset, k, z, 2.0), new_output_path(spark, "centers"))
    first = sol.orderBy("center_index").first()
    centers = _solution_centers(sol)
    n_points = pts.count()
    objective = geometry.kcenter_objective(pts, centers, z).first()["objective"] if n_points else None
    row = (n_points, coreset.count(), len(centers), k, z, num_buckets,
           first["initial_radius"] if first else None, first["final_radius"] if first else None,
           first["n_guesses"] if first else None, objective)
    summary = spark.createDataFrame(
        [row],
        "n_points bigint, coreset_size bigint, n_centers int, k int, z int, num_buckets int, "
        "initial_radius double, final_radius double, n_guesses int, objective double",
    )
    return write_table(summary, new_output_path(spark, "mr_kcenter_summary"))
