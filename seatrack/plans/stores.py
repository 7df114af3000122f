"""Jobs that reshape the stored tracks: the earlier store of single points moved
into monthly segments, and stored months rearranged by area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrack.functions.geometry import line_bounds
from seatrack.operators import trajectories
from seatrack.operators.search import BOUNDS
from seatrack.plans.common import load
from seatrack.plans.tracks import TRAJECTORY_OUTPUT, arrivals_sql, gaps_sql, routes_sql
from seatrack.session import cut_lineage, run_folder
from seatrack.sources.tables import without_stored, write_trajectories

MIGRATED_OUTPUT = ["mmsi", "segment_no", *TRAJECTORY_OUTPUT[1:]]


def segments_of_points(points: DataFrame, nav_status: DataFrame, stored: DataFrame, min_points: int = 500) -> DataFrame:
    """Segments of the stored points that no stored segment holds yet.

    A point is known by vessel (mmsi) and time. A vessel's last, shorter segment is
    kept, so every point lands in one. Status ids become the dictionary's texts.
    """
    known = stored.select("mmsi", F.explode("timestamps").alias("timestamp"))
    codes = nav_status.where("id != 0").select(F.col("id").alias("navigational_status"), F.col("code").alias("navigational_status_text"))
    fresh = without_stored(points, known, ["mmsi", "timestamp"]).join(codes, "navigational_status", "left").select(
        "mmsi", "timestamp", "ship_id", "latitude", "longitude", F.nanvl("speed_over_ground", F.lit(None).cast("double")).alias("speed_over_ground"),
        "course_over_ground", "heading", "navigational_status_text")
    cut = trajectories.segment_points(fresh, min_points, keep_tail=True, order=["timestamp", "ship_id"])
    packed = cut_lineage(trajectories.assemble_trajectories(cut), "packed-points")
    packed = trajectories.detect_arrivals(trajectories.flag_gaps(packed), status_col="navigational_status_text")
    routes = trajectories.assign_routes(packed, order=["start_dt", "segment_no"])
    return routes.withColumn("route_id", F.col("route_key")).drop("route_key", "route_no")


def migrate_points(points: DataFrame, nav_status: DataFrame, root: str) -> DataFrame:
    """Add the segments of an earlier point store to ``<root>/trajectories``.

    Stored segments stay as they are. Points that are already in one are left out, so
    a second run, or one after a run that stopped half-way, adds only what is missing.
    Returns the segments that came from points, as stored.
    """
    spark = points.sparkSession
    path = f"{root.rstrip('/')}/trajectories"
    # Written first: the append must not list the files that it adds.
    built = segments_of_points(points, nav_status, spark.read.parquet(path).select("mmsi", "timestamps"))
    built = cut_lineage(built.withColumn("id", F.xxhash64("mmsi", "start_dt", "segment_no")), "migrated")
    write_trajectories(built, root, keys=("mmsi", "start_dt", "segment_no"))
    return spark.read.schema(built.schema).parquet(path).where("segment_no IS NOT NULL")


def run_migrate_point_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored points as segments, added to a store that holds the given segments."""
    root = run_folder(spark, "migration")
    load(spark, data_dir, "trajectories").write.partitionBy("year_month").parquet(f"{root}/trajectories")
    return migrate_points(load(spark, data_dir, "positions"), load(spark, data_dir, "nav_status"), root).select(*MIGRATED_OUTPUT)


MIGRATE_POINT_STORE_SQL = f"""
WITH known AS (SELECT DISTINCT mmsi, unnest(timestamps) AS timestamp FROM trajectories),
p AS (
  SELECT p.*, n.code AS text, row_number() OVER (PARTITION BY p.mmsi ORDER BY p.timestamp, p.ship_id) - 1 AS k
  FROM positions p LEFT JOIN nav_status n ON n.id = p.navigational_status AND n.id != 0
  WHERE NOT EXISTS (SELECT 1 FROM known WHERE known.mmsi = p.mmsi AND known.timestamp = p.timestamp)
),
t AS (
  SELECT mmsi, k // 501 AS id, min(timestamp) AS start_dt, max(timestamp) AS end_dt,
         arg_min({{'lon': longitude, 'lat': latitude}}, k) AS origin, arg_max({{'lon': longitude, 'lat': latitude}}, k) AS destination,
         CAST(count(*) AS INTEGER) AS count, list({{'lon': longitude, 'lat': latitude}} ORDER BY k) AS coordinates,
         list(timestamp ORDER BY k) AS timestamps,
         list(CASE WHEN NOT isnan(speed_over_ground) THEN speed_over_ground END ORDER BY k) AS speed_over_ground,
         list(course_over_ground ORDER BY k) AS course_over_ground, list(heading ORDER BY k) AS heading,
         list(text ORDER BY k) AS navigational_status_text, strftime(min(timestamp), '%Y_%m') AS year_month
  FROM p GROUP BY ALL
),
g AS ({gaps_sql('t')}),
a AS ({arrivals_sql('g', 'navigational_status_text', "'Anchor', 'Moored'")}),
r AS ({routes_sql('a')})
SELECT mmsi, id AS segment_no, start_dt, end_dt, origin, destination, count, coordinates, timestamps, speed_over_ground,
       course_over_ground, heading, navigational_status_text, missing_data, missing_data_info, arrived, route_key AS route_id, year_month
FROM r
"""


def area_code() -> Column:
    """Place of a segment on a curve through the map that keeps near places together: the
    bits of its middle's longitude and latitude in turn. Needs the bounds columns."""
    def spread(low: str, high: str, reach: float) -> Column:
        middle = F.greatest(F.least((F.col(low) + F.col(high)) / 2, F.lit(reach)), F.lit(-reach))
        bits = F.floor((middle + reach) / (2 * reach) * 65535).cast("long")
        for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
        return bits
    return spread("min_lon", "max_lon", 180.0).bitwiseOR(F.shiftleft(spread("min_lat", "max_lat", 90.0), 1))


def arrange_by_area(traj: DataFrame, path: str, segments_per_file: int = 10_000) -> DataFrame:
    """Write stored segments anew to ``path``, by month and, within a month, by area.

    Each file then covers a small area, and the bounds columns let area searches skip
    the others. Bounds leave out points without a full position; a segment without any
    has null bounds and is kept. ``path`` must be new: the earlier store is only read, so it
    stays in use until the caller changes over, and a run that stops harms nothing.
    """
    valid = F.filter("coordinates", lambda p: p["lon"].isNotNull() & p["lat"].isNotNull() & ~F.isnan(p["lon"]) & ~F.isnan(p["lat"]))
    rows = traj.drop(*BOUNDS).withColumns(dict(zip(BOUNDS, line_bounds(valid))))
    order = ["year_month", "_area", "id"]
    rows = rows.withColumn("_area", area_code()).repartitionByRange(*order).sortWithinPartitions(*order).drop("_area")
    rows.write.option("maxRecordsPerFile", segments_per_file).partitionBy("year_month").parquet(path)
    return traj.sparkSession.read.schema(rows.schema).parquet(path)


ARRANGED_OUTPUT = ["id", "mmsi", "route_id", "start_dt", "end_dt", "count", "coordinates", "year_month", *BOUNDS]


def run_arrange_store_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored segments, read back from a store arranged by month and area."""
    return arrange_by_area(load(spark, data_dir, "trajectories"), f"{run_folder(spark, 'by-area')}/trajectories").select(*ARRANGED_OUTPUT)


ARRANGE_STORE_BY_AREA_SQL = """
WITH t AS (
  SELECT *, list_filter(coordinates, lambda p: p.lon IS NOT NULL AND p.lat IS NOT NULL AND NOT isnan(p.lon) AND NOT isnan(p.lat)) AS v
  FROM trajectories
)
SELECT id, mmsi, route_id, start_dt, end_dt, count, coordinates, year_month,
       list_min(list_transform(v, lambda p: p.lon)) AS min_lon, list_min(list_transform(v, lambda p: p.lat)) AS min_lat,
       list_max(list_transform(v, lambda p: p.lon)) AS max_lon, list_max(list_transform(v, lambda p: p.lat)) AS max_lat
FROM t
"""
