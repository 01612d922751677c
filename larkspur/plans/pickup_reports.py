"""Reports over pickup points and candidate depot sets.

``pickups`` holds ``(point_id, coords, zone, pickup_time)`` with two planar
coordinates per point; ``depots`` holds candidate center sets as
``(set_id, center_index, coords, depot_name)``.  Each ``*_report`` reads the
tables from ``tables_dir`` and applies one operator of
:mod:`larkspur.operators.geometry`; the ``*_SQL`` constants state the same
results in SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators import geometry
from larkspur.session import new_output_path, write_table
from larkspur.sources import point_text
from larkspur.sources.tables import read_table


def pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pickups")


def depot_set(spark: SparkSession, tables_dir: str, set_id: str) -> DataFrame:
    return read_table(spark, tables_dir, "depots").filter(F.col("set_id") == set_id)


def euclidean_distance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance from every pickup to the single-depot candidate site."""
    site = geometry.collect_centers(
        depot_set(spark, tables_dir, "single").filter(F.col("center_index") == 0), max_centers=1
    )
    if not site:
        raise ValueError("no depot row with set_id 'single' and center_index 0")
    return geometry.distance_to_point(pickups(spark, tables_dir), site[0][1])


def radius_join_report(spark: SparkSession, tables_dir: str, radius: float = 0.0002) -> DataFrame:
    return geometry.radius_join(pickups(spark, tables_dir), radius)


def uncovered_points_report(
    spark: SparkSession, tables_dir: str, set_id: str = "baseline_8", radius: float = 0.03
) -> DataFrame:
    return geometry.uncovered_points(pickups(spark, tables_dir), depot_set(spark, tables_dir, set_id), radius)


def assign_to_centers_report(spark: SparkSession, tables_dir: str, set_id: str = "baseline_8") -> DataFrame:
    return geometry.assign_to_centers(pickups(spark, tables_dir), depot_set(spark, tables_dir, set_id))


def initial_radius_report(spark: SparkSession, tables_dir: str, k: int = 8, z: int = 20) -> DataFrame:
    return geometry.initial_radius(pickups(spark, tables_dir), k, z)


def ball_weights_report(spark: SparkSession, tables_dir: str, radius: float = 0.01) -> DataFrame:
    depots = read_table(spark, tables_dir, "depots")
    return geometry.ball_weights(depots, pickups(spark, tables_dir), radius)


def center_weights_report(spark: SparkSession, tables_dir: str, set_id: str = "baseline_8") -> DataFrame:
    return geometry.center_weights(pickups(spark, tables_dir), depot_set(spark, tables_dir, set_id))


def densest_ball_report(spark: SparkSession, tables_dir: str, radius: float = 0.0005) -> DataFrame:
    return geometry.densest_ball(pickups(spark, tables_dir), radius)


def find_outliers_report(
    spark: SparkSession, tables_dir: str, set_id: str = "baseline_8", z: int = 100
) -> DataFrame:
    return geometry.find_outliers(pickups(spark, tables_dir), depot_set(spark, tables_dir, set_id), z)


def kcenter_objective_report(
    spark: SparkSession, tables_dir: str, set_id: str = "baseline_8", z: int = 100
) -> DataFrame:
    return geometry.kcenter_objective(pickups(spark, tables_dir), depot_set(spark, tables_dir, set_id), z)


def approx_kcenter_objective_report(
    spark: SparkSession, tables_dir: str, set_id: str = "baseline_8", z: int = 1000
) -> DataFrame:
    return geometry.approx_kcenter_objective(
        pickups(spark, tables_dir), depot_set(spark, tables_dir, set_id), z
    )


def depot_closure_impact_report(spark: SparkSession, tables_dir: str, z: int = 100) -> DataFrame:
    """For every depot of every candidate set, what its closure would do."""
    return geometry.closure_impact(pickups(spark, tables_dir), read_table(spark, tables_dir, "depots"), z)


def depot_set_objectives_report(spark: SparkSession, tables_dir: str, z: int = 100) -> DataFrame:
    return geometry.center_set_objectives(pickups(spark, tables_dir), read_table(spark, tables_dir, "depots"), z)


def depot_loads_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geometry.center_set_loads(pickups(spark, tables_dir), read_table(spark, tables_dir, "depots"))


def depot_uncovered_pickups_report(spark: SparkSession, tables_dir: str, radius: float = 0.03) -> DataFrame:
    return geometry.center_set_uncovered(
        pickups(spark, tables_dir), read_table(spark, tables_dir, "depots"), radius
    )


def depot_zone_uncovered_report(spark: SparkSession, tables_dir: str, radius: float = 0.03) -> DataFrame:
    return geometry.center_set_uncovered_by_zone(
        pickups(spark, tables_dir), read_table(spark, tables_dir, "depots"), radius
    )


def distinct_point_locations_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geometry.distinct_point_locations(pickups(spark, tables_dir))


def pickup_neighbor_counts_report(spark: SparkSession, tables_dir: str, radius: float = 0.0005) -> DataFrame:
    return geometry.neighbor_counts(pickups(spark, tables_dir), radius)


def _point_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(point_text.LINE_SCHEMA_POINTS).parquet(f"{tables_dir}/pickup_text.parquet")


def read_points_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points of every valid landing line with stable ids, written as a table."""
    pts = point_text.read_points(_point_lines(spark, tables_dir))
    return write_table(pts, new_output_path(spark, "read_points"))


def pickup_text_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected point line with its reason, written as a table."""
    bad = point_text.pickup_text_quarantine(_point_lines(spark, tables_dir))
    return write_table(bad, new_output_path(spark, "pickup_quarantine"))


def _dist(a: str, b: str) -> str:
    return (
        f"sqrt(({a}[1] - {b}[1]) * ({a}[1] - {b}[1]) + ({a}[2] - {b}[2]) * ({a}[2] - {b}[2]))"
    )


EUCLIDEAN_DISTANCE_TO_SINGLE_DEPOT_SQL = f"""
SELECT p.point_id, {_dist('p.coords', 's.coords')} AS distance
FROM pickups AS p,
     (SELECT coords FROM depots WHERE set_id = 'single' AND center_index = 0) AS s
"""

PICKUP_PAIRS_WITHIN_0_0002_SQL = f"""
SELECT a.point_id AS left_id, b.point_id AS right_id, {_dist('a.coords', 'b.coords')} AS distance
FROM pickups AS a JOIN pickups AS b
  ON b.coords[1] > a.coords[1] - 0.0003 AND b.coords[1] < a.coords[1] + 0.0003
 AND b.coords[2] > a.coords[2] - 0.0003 AND b.coords[2] < a.coords[2] + 0.0003
WHERE {_dist('a.coords', 'b.coords')} < 0.0002
"""

_BASELINE_NEAREST_SQL = f"""
SELECT point_id, center_index, distance FROM (
  SELECT p.point_id, d.center_index, {_dist('p.coords', 'd.coords')} AS distance,
         row_number() OVER (PARTITION BY p.point_id
                            ORDER BY {_dist('p.coords', 'd.coords')}, d.center_index) AS rn
  FROM pickups AS p, depots AS d WHERE d.set_id = 'baseline_8'
) WHERE rn = 1
"""

UNCOVERED_BY_BASELINE_8_SQL = f"""
SELECT point_id FROM ({_BASELINE_NEAREST_SQL}) WHERE distance >= 0.03
"""

ASSIGN_TO_BASELINE_8_SQL = _BASELINE_NEAREST_SQL

INITIAL_RADIUS_K8_Z20_SQL = f"""
WITH loc AS (SELECT min(point_id) AS point_id, coords FROM pickups GROUP BY coords),
first AS (SELECT * FROM loc ORDER BY point_id LIMIT 29)
SELECT CAST((SELECT count(*) FROM first) AS INTEGER) AS n_used,
       coalesce((SELECT min({_dist('a.coords', 'b.coords')}) FROM first AS a JOIN first AS b
                 ON a.point_id < b.point_id), 0.0) / 2 AS initial_radius
"""

BALL_WEIGHTS_0_01_SQL = f"""
SELECT d.set_id, d.center_index, CAST(count(p.point_id) AS BIGINT) AS ball_weight
FROM depots AS d LEFT JOIN pickups AS p ON {_dist('d.coords', 'p.coords')} < 0.01
GROUP BY d.set_id, d.center_index
"""

CENTER_WEIGHTS_BASELINE_8_SQL = f"""
SELECT d.center_index, CAST(count(a.point_id) AS BIGINT) AS weight
FROM depots AS d LEFT JOIN ({_BASELINE_NEAREST_SQL}) AS a ON a.center_index = d.center_index
WHERE d.set_id = 'baseline_8'
GROUP BY d.center_index
"""

_NEIGHBOUR_COUNTS_0_0005_SQL = f"""
SELECT a.point_id, CAST(count(*) AS BIGINT) AS n_neighbors
FROM pickups AS a JOIN pickups AS b
  ON b.coords[1] > a.coords[1] - 0.0006 AND b.coords[1] < a.coords[1] + 0.0006
 AND b.coords[2] > a.coords[2] - 0.0006 AND b.coords[2] < a.coords[2] + 0.0006
WHERE {_dist('a.coords', 'b.coords')} < 0.0005
GROUP BY a.point_id
"""

PICKUP_NEIGHBOR_COUNTS_0_0005_SQL = _NEIGHBOUR_COUNTS_0_0005_SQL

DENSEST_BALL_0_0005_SQL = f"""
SELECT point_id, n_neighbors AS ball_weight FROM ({_NEIGHBOUR_COUNTS_0_0005_SQL})
ORDER BY n_neighbors DESC, point_id LIMIT 1
"""

FIND_100_OUTLIERS_BASELINE_8_SQL = f"""
SELECT point_id, center_index, distance FROM ({_BASELINE_NEAREST_SQL})
ORDER BY distance DESC, point_id LIMIT 100
"""

KCENTER_OBJECTIVE_BASELINE_8_Z100_SQL = f"""
SELECT min(distance) AS objective FROM (
  SELECT distance FROM ({_BASELINE_NEAREST_SQL}) ORDER BY distance DESC LIMIT 101)
"""

_ALL_SETS_NEAREST_SQL = f"""
SELECT set_id, point_id, center_index, distance FROM (
  SELECT d.set_id, p.point_id, d.center_index, {_dist('p.coords', 'd.coords')} AS distance,
         row_number() OVER (PARTITION BY d.set_id, p.point_id
                            ORDER BY {_dist('p.coords', 'd.coords')}, d.center_index) AS rn
  FROM pickups AS p, depots AS d
) WHERE rn = 1
"""

DEPOT_SET_OBJECTIVES_Z100_SQL = f"""
WITH ranked AS (
  SELECT set_id, distance,
         row_number() OVER (PARTITION BY set_id ORDER BY distance DESC) AS rn
  FROM ({_ALL_SETS_NEAREST_SQL})
)
SELECT s.set_id, s.n_centers, r.max_distance, r.objective
FROM (SELECT set_id, CAST(count(*) AS INTEGER) AS n_centers FROM depots GROUP BY set_id) AS s
LEFT JOIN (SELECT set_id, max(distance) AS max_distance, min(distance) AS objective
           FROM ranked WHERE rn <= 101 GROUP BY set_id) AS r ON r.set_id = s.set_id
"""

DEPOT_CLOSURE_IMPACT_Z100_SQL = f"""
WITH nearest AS (
  {_ALL_SETS_NEAREST_SQL}
), without AS (
  SELECT c.set_id, c.center_index, p.point_id, min({_dist('p.coords', 'd.coords')}) AS distance
  FROM depots AS c JOIN depots AS d ON d.set_id = c.set_id AND d.center_index <> c.center_index, pickups AS p
  GROUP BY c.set_id, c.center_index, p.point_id
), after AS (
  SELECT set_id, center_index, min(distance) AS objective FROM (
    SELECT *, row_number() OVER (PARTITION BY set_id, center_index ORDER BY distance DESC) AS rn FROM without
  ) WHERE rn <= 101 GROUP BY set_id, center_index
), before AS (
  SELECT set_id, min(distance) AS objective FROM (
    SELECT *, row_number() OVER (PARTITION BY set_id ORDER BY distance DESC) AS rn FROM nearest
  ) WHERE rn <= 101 GROUP BY set_id
)
SELECT d.set_id, d.center_index,
       (SELECT count(*) FROM nearest AS n WHERE n.set_id = d.set_id AND n.center_index = d.center_index) AS n_moved,
       b.objective AS objective_before, a.objective AS objective_after
FROM depots AS d LEFT JOIN before AS b ON b.set_id = d.set_id
LEFT JOIN after AS a ON a.set_id = d.set_id AND a.center_index = d.center_index
"""

DEPOT_LOADS_SQL = f"""
SELECT d.set_id, d.center_index, CAST(count(a.point_id) AS BIGINT) AS weight
FROM depots AS d LEFT JOIN ({_ALL_SETS_NEAREST_SQL}) AS a
  ON a.set_id = d.set_id AND a.center_index = d.center_index
GROUP BY d.set_id, d.center_index
"""

DEPOT_UNCOVERED_PICKUPS_0_03_SQL = f"""
SELECT set_id, CAST(count(*) FILTER (WHERE distance >= 0.03) AS BIGINT) AS n_uncovered,
       CAST(count(*) AS BIGINT) AS n_points
FROM ({_ALL_SETS_NEAREST_SQL}) GROUP BY set_id
"""

DEPOT_ZONE_UNCOVERED_0_03_SQL = f"""
SELECT a.set_id, p.zone, CAST(count(*) FILTER (WHERE a.distance >= 0.03) AS BIGINT) AS n_uncovered,
       CAST(count(*) AS BIGINT) AS n_points
FROM ({_ALL_SETS_NEAREST_SQL}) AS a JOIN pickups AS p USING (point_id)
GROUP BY a.set_id, p.zone
"""

DISTINCT_POINT_LOCATIONS_SQL = """
SELECT min(point_id) AS first_point_id, coords, CAST(count(*) AS BIGINT) AS multiplicity
FROM pickups GROUP BY coords
"""

# The parse of every point line, in SQL: values and the first failed check.
POINT_LINES_PARSED_SQL = r"""
WITH body AS (
  SELECT source_file, line_no, line,
         regexp_replace(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END,
                        ',+$', '') AS b
  FROM pickup_text
), fields AS (
  SELECT *, CASE WHEN b = '' THEN []::VARCHAR[] ELSE list_transform(string_split(b, ','), lambda s: trim(s, ' ')) END AS f
  FROM body
), checked AS (
  SELECT *, len(f) AS n,
         list_bool_and(list_transform(f, lambda s:
            regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            OR regexp_full_match(s, '[+-]?(NaN|Infinity)'))) AS numeric,
         list_transform(f, lambda s: TRY_CAST(s AS DOUBLE)) AS v
  FROM fields
)
SELECT source_file, line_no, line, v AS coords,
       CASE WHEN n = 0 THEN 'blank'
            WHEN NOT numeric THEN 'number'
            WHEN NOT list_bool_and(list_transform(v, lambda x: x IS NOT NULL AND isfinite(x))) THEN 'non_finite'
            WHEN n <> 2 THEN 'dimension'
       END AS reason
FROM checked
"""

READ_POINTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY source_file, line_no) - 1 AS BIGINT) AS point_id, coords,
       source_file, line_no
FROM ({POINT_LINES_PARSED_SQL}) WHERE reason IS NULL
"""

PICKUP_TEXT_QUARANTINE_SQL = f"""
SELECT source_file, line_no, line, reason FROM ({POINT_LINES_PARSED_SQL}) WHERE reason IS NOT NULL
"""
