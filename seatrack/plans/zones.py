"""Visits of vessels to sea zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrack.functions.geometry import point
from seatrack.operators import sequencing, spatial
from seatrack.operators.trajectories import DAY_US
from seatrack.plans import sqlgeom
from seatrack.plans.common import load
from seatrack.session import cut_lineage


def zone_visits(positions: DataFrame, areas: DataFrame) -> DataFrame:
    """When each vessel (mmsi) was inside each zone, and how fast it sailed there.

    A visit is a longest run of a vessel's consecutive points in the zone, without a
    silence of over a day. Edges belong to a zone, holes don't. Each place is looked up
    once, however often vessels report from it. Points off the globe are left out.
    """
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    order = ["timestamp", "ship_id"]
    points = positions.where(valid).select("mmsi", *order, "longitude", "latitude", "speed_over_ground")
    points = cut_lineage(sequencing.position_in_range(points, "mmsi", order).drop("n"), "numbered-points")
    places = points.select("longitude", "latitude").distinct().withColumn("id", F.monotonically_increasing_id())
    places = cut_lineage(places, "places")  # fixes the ids
    found = spatial.lines_in_polygons(places.select("id", F.array(point("longitude", "latitude")).alias("coordinates")), areas)
    inside = cut_lineage(points.join(places.join(found, "id"), ["longitude", "latitude"]).select("mmsi", "area_id", "k", "timestamp", "speed_over_ground"), "points-in-zones")

    key, day = ["mmsi", "area_id"], sequencing.day_bucket("timestamp")
    inside = sequencing.neighbours(inside, key, ["timestamp", "k"], day, ["k", "timestamp"], nxt=False)
    stays = (F.col("prev_k") == F.col("k") - 1) & (F.unix_micros("timestamp") - F.unix_micros("prev_timestamp") <= DAY_US)
    inside = cut_lineage(inside.withColumn("enters", (~F.coalesce(stays, F.lit(False))).cast("int")), "visits")
    inside = sequencing.running_total(inside, key, ["timestamp", "k"], day, F.col("enters"), "visit_no", include_current=True)
    speed = F.when(~F.isnan("speed_over_ground"), F.col("speed_over_ground"))
    visits = inside.groupBy(*key, "visit_no").agg(
        F.min("timestamp").alias("enter_dt"), F.max("timestamp").alias("leave_dt"), F.count("*").alias("points"),
        F.avg(speed).alias("mean_speed"), F.max(speed).alias("max_speed"))
    return visits.join(areas.select("area_id", "depth"), "area_id").select(
        *key, "visit_no", "depth", "enter_dt", "leave_dt", "points", "mean_speed", "max_speed")


def run_zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of the stored points' vessels to all depth zones."""
    return zone_visits(load(spark, data_dir, "positions"), load(spark, data_dir, "depth_areas"))


_ON_EDGE = f"(({sqlgeom.cross('x1', 'y1', 'x2', 'y2', 'x', 'y')}) = 0 AND {sqlgeom.on_bounds('x1', 'y1', 'x2', 'y2', 'x', 'y')})"

ZONE_VISITS_SQL = f"""
WITH p AS (
  SELECT mmsi, timestamp, longitude AS x, latitude AS y, CASE WHEN NOT isnan(speed_over_ground) THEN speed_over_ground END AS speed,
         row_number() OVER (PARTITION BY mmsi ORDER BY timestamp, ship_id) AS k
  FROM positions WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
e AS {sqlgeom.edges_of("(SELECT area_id, unnest(rings) AS ring FROM depth_areas)", "area_id, ring", "ring")},
i AS (
  SELECT x, y, area_id FROM (SELECT DISTINCT x, y FROM p) CROSS JOIN (SELECT area_id, x1, y1, x2, y2 FROM e) GROUP BY ALL
  HAVING bool_or({_ON_EDGE}) OR sum(CASE WHEN (y1 > y) <> (y2 > y) AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1) THEN 1 ELSE 0 END) % 2 = 1
),
v AS (SELECT p.*, area_id, lag(k) OVER w AS prev_k, lag(timestamp) OVER w AS prev FROM p JOIN i USING (x, y) WINDOW w AS (PARTITION BY mmsi, area_id ORDER BY k)),
n AS (
  SELECT *, sum(CASE WHEN prev_k = k - 1 AND timestamp - prev <= INTERVAL 24 HOUR THEN 0 ELSE 1 END) OVER (PARTITION BY mmsi, area_id ORDER BY k) AS visit_no FROM v
)
SELECT mmsi, area_id, CAST(visit_no AS BIGINT) AS visit_no, any_value(depth) AS depth, min(timestamp) AS enter_dt, max(timestamp) AS leave_dt,
       count(*) AS points, avg(speed) AS mean_speed, max(speed) AS max_speed
FROM n JOIN depth_areas USING (area_id) GROUP BY mmsi, area_id, visit_no
"""
