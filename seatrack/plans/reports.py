"""Reports for fleet, port and data staff: distances sailed, port stays, the
state of deliveries, and voyages as SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatrack.functions.geometry import haversine_m, point
from seatrack.functions.status import register_sql_functions
from seatrack.functions.text import file_month
from seatrack.functions.times import year_month
from seatrack.operators import cleaning, intervals, ports, sequencing, trajectories
from seatrack.plans import sqlgeom
from seatrack.plans.analytics import LONG_VOYAGES_SQL, long_voyages
from seatrack.plans.common import load
from seatrack.plans.tracks import arrivals_sql
from seatrack.plans.voyages import nearest_port_sql
from seatrack.session import cut_lineage


def vessel_daily_distance(positions: DataFrame) -> DataFrame:
    """Points and metres sailed per vessel (mmsi) and UTC day.

    A leg between two consecutive points counts wholly on the day of its first
    point, however long it takes. Points off the globe are left out.
    """
    sound = positions.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    rows = sound.select("mmsi", "timestamp", "ship_id", point("longitude", "latitude").alias("p"))
    legs = sequencing.neighbours(rows, ["mmsi"], ["timestamp", "ship_id"], sequencing.hour_bucket("timestamp"), ["p"], prev=False)
    metres = F.when(F.col("next_p").isNotNull(), haversine_m(F.col("p"), F.col("next_p"))).otherwise(0.0)
    return legs.groupBy("mmsi", F.to_date("timestamp").alias("day")).agg(F.count("*").alias("points"), F.sum(metres).alias("distance_m"))


def run_vessel_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance each vessel sails per UTC day."""
    return vessel_daily_distance(load(spark, data_dir, "positions"))


VESSEL_DAILY_DISTANCE_SQL = f"""
WITH p AS (
  SELECT mmsi, timestamp, longitude AS x, latitude AS y, lead(longitude) OVER w AS nx, lead(latitude) OVER w AS ny
  FROM positions WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  WINDOW w AS (PARTITION BY mmsi ORDER BY timestamp, ship_id)
)
SELECT mmsi, CAST(timestamp AS DATE) AS day, count(*) AS points,
       sum(CASE WHEN nx IS NULL THEN 0 ELSE {sqlgeom.haversine_m('x', 'y', 'nx', 'ny')} END) AS distance_m
FROM p GROUP BY ALL
"""

#: A vessel is under way above this speed in knots, unless it reports itself at anchor (1) or moored (5).
UNDER_WAY_KNOTS = 1.5


def port_dwell_times(traj: DataFrame, port_table: DataFrame) -> DataFrame:
    """How long each arriving segment's vessel stays at the port it reached.

    The stay ends when any stored segment of the vessel next shows it under
    way. Per vessel only one row per day is put in order, and the points of the
    arrival's own day are looked at one by one.
    """
    arrivals = trajectories.detect_arrivals(traj).where("arrived").select("id", "mmsi", F.col("end_dt").alias("arrival_dt"), "destination")
    arrivals = (ports.nearest_port(arrivals, "destination", ["id"], port_table).where("port IS NOT NULL")
                .select("id", "mmsi", "port", "arrival_dt", F.to_date("arrival_dt").alias("day")))
    arrivals = cut_lineage(arrivals, "arrivals")

    seen = traj.select("mmsi", "navigational_status", "speed_over_ground", F.posexplode("timestamps").alias("k", "moved_dt"))
    status, speed = F.get("navigational_status", F.col("k")), F.get("speed_over_ground", F.col("k"))
    moves = seen.where(~status.isin(1, 5) & ~F.isnan(speed) & (speed > UNDER_WAY_KNOTS)).select("mmsi", "moved_dt", F.to_date("moved_dt").alias("day"))
    same_day = (arrivals.join(moves, ["mmsi", "day"]).where("moved_dt > arrival_dt").groupBy("id").agg(F.min("moved_dt").alias("same_day")))
    days = (moves.unionByName(arrivals.select("mmsi", F.lit(None).cast("timestamp").alias("moved_dt"), "day"))
            .groupBy("mmsi", "day").agg(F.min("moved_dt").alias("first")))
    later = Window.partitionBy("mmsi").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    days = days.select("mmsi", "day", F.min("first").over(later).alias("later_day"))
    out = arrivals.join(days, ["mmsi", "day"]).join(same_day, "id", "left").withColumn("departure_dt", F.coalesce("same_day", "later_day"))
    return out.select("id", "mmsi", "port", "arrival_dt", "departure_dt",
                      ((F.unix_micros("departure_dt") - F.unix_micros("arrival_dt")) / 1e6).alias("dwell_seconds"))


def run_port_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time between each arrival at a port and the vessel's next departure."""
    return port_dwell_times(load(spark, data_dir, "trajectories"), load(spark, data_dir, "ports"))


PORT_DWELL_TIMES_SQL = f"""
WITH a AS (SELECT id, mmsi, end_dt, destination FROM ({arrivals_sql('trajectories', 'navigational_status', '1, 5')}) WHERE arrived),
p AS {nearest_port_sql('a', 'id', 'destination', 'port')},
m AS (
  SELECT mmsi, t FROM (
    SELECT mmsi, unnest(timestamps) AS t, unnest(navigational_status) AS s, unnest(speed_over_ground) AS v FROM trajectories
  ) WHERE s NOT IN (1, 5) AND v > {UNDER_WAY_KNOTS} AND NOT isnan(v)
),
d AS (SELECT a.id, min(m.t) AS t FROM a JOIN m ON m.mmsi = a.mmsi AND m.t > a.end_dt GROUP BY a.id)
SELECT a.id, a.mmsi, p.port, a.end_dt AS arrival_dt, d.t AS departure_dt, (epoch_us(d.t) - epoch_us(a.end_dt)) / 1e6 AS dwell_seconds
FROM a JOIN p ON p.id = a.id LEFT JOIN d ON d.id = a.id
"""


def delivery_report(raw: DataFrame) -> DataFrame:
    """One row per delivered file: its month, what became of its lines, and the
    vessels and times of the lines that were kept.

    Every line is repeated, incomplete, unparsable or kept, so the four counts
    add up. A file whose name has no date takes the month of its first kept line.
    """
    lines = (raw.groupBy(*cleaning.LINE_KEY).agg(F.count("*").alias("copies"))
             .groupBy("source_file").agg(F.sum("copies").alias("lines"), F.count("*").alias("different")))
    timed = cleaning.time_reports(raw)
    kept = F.col("timestamp").isNotNull()
    found = timed.groupBy(F.col("source_file").alias("file")).agg(
        F.count("*").alias("complete"), F.count("timestamp").alias("kept"), F.count_distinct(F.when(kept, F.col("mmsi"))).alias("vessels"),
        F.min("timestamp").alias("first_dt"), F.max("timestamp").alias("last_dt"),
        F.min_by(year_month(F.col("timestamp")), F.when(kept, F.col("row_index"))).alias("first_month"))

    def number(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    named = file_month(F.col("source_file"))
    return lines.join(found, F.col("source_file") == F.col("file"), "left").select(
        "source_file", F.when(named != "Unknown", named).otherwise(F.coalesce("first_month", F.lit("Unknown"))).alias("month"),
        F.col("lines").cast("long"), (F.col("lines") - F.col("different")).cast("long").alias("repeated_lines"),
        (F.col("different") - number("complete")).alias("incomplete_lines"), (number("complete") - number("kept")).alias("unparsable_lines"),
        number("kept").alias("kept_lines"), number("vessels").alias("vessels"), "first_dt", "last_dt")


def run_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each delivered file brought."""
    return delivery_report(load(spark, data_dir, "ais_reports"))


def register_voyage_views(voyages: DataFrame, points: DataFrame, nav_status: DataFrame, hours: float = 8, min_points: int = 20) -> None:
    """Offer SQL users the views ``long_voyages`` and ``voyage_points`` (with the
    reported status as text), and both status rules as functions."""
    long_voyages(voyages, points, hours, min_points).createOrReplaceTempView("long_voyages")
    codes = nav_status.select(F.col("id").alias("_id"), F.col("code").alias("reported"))
    columns = ["timestamp", "latitude", "longitude", "speed_over_ground", "navigational_status"]
    inside = intervals.points_in_intervals(voyages.select("voyage_id", "ship_id", "start_dt", "end_dt"), points, closed_end=True, point_cols=columns)
    inside = inside.join(codes, F.col("p_navigational_status") == F.col("_id"), "left")
    inside.select("voyage_id", "ship_id", *[F.col(f"p_{c}").alias(c) for c in columns[:-1]], "reported").createOrReplaceTempView("voyage_points")
    register_sql_functions(voyages.sparkSession)


def run_voyage_views_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The points of long voyages with both validated statuses, asked for in SQL."""
    register_voyage_views(*(load(spark, data_dir, t) for t in ("voyages", "positions", "nav_status")))
    return spark.sql("""
        SELECT p.*, validate_status_by_speed(reported, speed_over_ground) AS status_by_speed,
               validate_status_by_report(reported, speed_over_ground) AS status_by_report
        FROM voyage_points p LEFT SEMI JOIN long_voyages l ON p.voyage_id = l.voyage_id""")


VOYAGE_VIEWS_SQL = f"""
WITH s AS (
  SELECT v.voyage_id, v.ship_id, p.timestamp, p.latitude, p.longitude, p.speed_over_ground, n.code AS reported
  FROM voyages v JOIN positions p ON p.ship_id = v.ship_id AND p.timestamp BETWEEN v.start_dt AND v.end_dt
  LEFT JOIN nav_status n ON n.id = p.navigational_status
  WHERE v.voyage_id IN (SELECT voyage_id FROM ({LONG_VOYAGES_SQL}))
)
SELECT * FROM s
"""
