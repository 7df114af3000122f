"""Analytics over stored voyages: their points, lines, resampled tracks,
ports and route statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatrack.functions.geometry import wkt
from seatrack.operators import intervals, ports, trajectories
from seatrack.plans.common import load
from seatrack.plans.tracks import arrivals_sql
from seatrack.plans.voyages import nearest_port_sql, with_ports
from seatrack.session import run_folder


def run_voyage_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored voyage with the vessel's points in its closed interval."""
    return intervals.voyage_points(load(spark, data_dir, "voyages"), load(spark, data_dir, "positions"))


VOYAGE_POINTS_SQL = """
SELECT v.voyage_id, v.ship_id, p.timestamp, p.latitude, p.longitude, p.speed_over_ground
FROM voyages v JOIN positions p ON p.ship_id = v.ship_id AND p.timestamp BETWEEN v.start_dt AND v.end_dt
"""


def run_voyage_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of points in each stored voyage's closed interval."""
    return intervals.voyage_point_counts(load(spark, data_dir, "voyages"), load(spark, data_dir, "positions"))


VOYAGE_POINT_COUNTS_SQL = """
SELECT v.voyage_id, count(p.timestamp) AS point_count
FROM voyages v LEFT JOIN positions p ON p.ship_id = v.ship_id AND p.timestamp BETWEEN v.start_dt AND v.end_dt
GROUP BY v.voyage_id
"""


def run_voyage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored voyage's track as a time-ordered line."""
    return intervals.voyage_lines(load(spark, data_dir, "voyages"), load(spark, data_dir, "positions"))


VOYAGE_LINES_SQL = """
WITH a AS (
  SELECT v.voyage_id, count(*) AS n, list({'lon': p.longitude, 'lat': p.latitude} ORDER BY p.timestamp) AS line
  FROM voyages v JOIN positions p ON p.ship_id = v.ship_id AND p.timestamp BETWEEN v.start_dt AND v.end_dt
  GROUP BY v.voyage_id
)
SELECT v.voyage_id, coalesce(a.n, 0) AS point_count,
       CASE WHEN a.n IS NOT NULL THEN a.line WHEN v.destination IS NULL THEN [v.origin]
            ELSE [v.origin, v.destination] END AS line
FROM voyages v LEFT JOIN a ON v.voyage_id = a.voyage_id
"""


def run_resample_voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean position and speed of each stored voyage per 5-minute bucket."""
    return intervals.resample_voyages(load(spark, data_dir, "voyages"), load(spark, data_dir, "positions"),
                                      [("5min", 5)]).select(
        "voyage_id", "bucket_start", "mean_lat", "mean_lon", "mean_sog", "points")


def _resample_sql(bucket: str, label: str | None = None) -> str:
    tag = f"'{label}' AS resolution_type, " if label else ""
    return f"""
SELECT {tag}voyage_id, b AS bucket_start, avg(latitude) AS mean_lat, avg(longitude) AS mean_lon,
       avg(speed_over_ground) AS mean_sog, count(*) AS points
FROM (SELECT v.voyage_id, p.latitude, p.longitude, p.speed_over_ground, {bucket} AS b
      FROM voyages v JOIN positions p ON p.ship_id = v.ship_id AND p.timestamp BETWEEN v.start_dt AND v.end_dt)
GROUP BY voyage_id, b
"""


def _minute_bucket(width: int) -> str:
    return (f"date_trunc('hour', p.timestamp) + to_minutes(CAST(minute(p.timestamp) // {width} * {width} AS BIGINT))")


RESAMPLE_VOYAGES_SQL = _resample_sql(_minute_bucket(5))


def run_resample_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored voyages resampled at 1 min, 5 min, 30 min and 1 hour in one table."""
    return intervals.resample_voyages(load(spark, data_dir, "voyages"), load(spark, data_dir, "positions"),
                                      intervals.RESOLUTIONS, tag=True).select(
        "resolution_type", "voyage_id", "bucket_start", "mean_lat", "mean_lon", "mean_sog", "points")


RESAMPLE_ALL_SQL = " UNION ALL ".join([
    _resample_sql("date_trunc('minute', p.timestamp)", "1min"),
    _resample_sql(_minute_bucket(5), "5min"),
    _resample_sql(_minute_bucket(30), "30min"),
    _resample_sql("date_trunc('hour', p.timestamp)", "1hr"),
])


def run_ships_with_voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vessels with stored voyages, in ascending order."""
    return load(spark, data_dir, "voyages").select("ship_id").distinct().orderBy("ship_id")


SHIPS_WITH_VOYAGES_SQL = "SELECT DISTINCT ship_id FROM voyages ORDER BY ship_id"


def voyages_for_ships(voyages: DataFrame, k: int | None = 3, ship_ids: list[int] | None = None) -> DataFrame:
    """Each vessel's first ``k`` voyages by (start_dt, voyage_id), ranked 1..k.

    The rank limit is applied per task before the shuffle, so a vessel with
    very many voyages sends only its first ``k`` from each task.
    """
    if ship_ids is not None:
        voyages = voyages.where(F.col("ship_id").isin(list(ship_ids)))
    w = Window.partitionBy("ship_id").orderBy("start_dt", "voyage_id")
    ranked = voyages.withColumn("rank", F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select("ship_id", F.col("rank").cast("int"), "voyage_id", "start_dt", "end_dt")


def run_voyages_for_ships(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first three stored voyages of every vessel."""
    return voyages_for_ships(load(spark, data_dir, "voyages"), 3)


VOYAGES_FOR_SHIPS_SQL = """
SELECT ship_id, CAST(rank AS INTEGER) AS rank, voyage_id, start_dt, end_dt FROM (
  SELECT *, row_number() OVER (PARTITION BY ship_id ORDER BY start_dt, voyage_id) AS rank FROM voyages
) WHERE rank <= 3
"""


def _duration_seconds() -> F.Column:
    return F.floor((F.unix_micros("end_dt") - F.unix_micros("start_dt")) / 1_000_000).cast("long")


def voyages_min_duration(voyages: DataFrame, minutes: int = 30) -> DataFrame:
    """Voyages lasting at least ``minutes``, ordered by voyage id then ship."""
    v = voyages.withColumn("duration_seconds", _duration_seconds())
    return (v.where(F.unix_micros("end_dt") - F.unix_micros("start_dt") >= minutes * 60_000_000)
            .select("voyage_id", "ship_id", "duration_seconds").orderBy("voyage_id", "ship_id"))


def run_voyages_min_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored voyages of at least 30 minutes."""
    return voyages_min_duration(load(spark, data_dir, "voyages"), 30)


VOYAGES_MIN_DURATION_SQL = """
SELECT voyage_id, ship_id, CAST((epoch_us(end_dt) - epoch_us(start_dt)) // 1000000 AS BIGINT) AS duration_seconds
FROM voyages WHERE end_dt - start_dt >= INTERVAL 30 MINUTE ORDER BY voyage_id, ship_id
"""


def long_voyages(voyages: DataFrame, points: DataFrame, hours: float = 90 * 24, min_points: int = 1000) -> DataFrame:
    """Voyages at least ``hours`` long with more than ``min_points`` points,
    longest first."""
    counts = intervals.voyage_point_counts(voyages, points)
    v = voyages.join(counts, "voyage_id").withColumn("duration_seconds", _duration_seconds())
    return (v.where((F.unix_micros("end_dt") - F.unix_micros("start_dt") >= int(hours * 3_600_000_000))
                    & (F.col("point_count") > min_points))
            .select("voyage_id", "ship_id", "duration_seconds", "point_count")
            .orderBy(F.col("duration_seconds").desc(), "voyage_id"))


def run_long_voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored voyages of at least 8 hours and more than 20 points."""
    return long_voyages(load(spark, data_dir, "voyages"), load(spark, data_dir, "positions"), 8, 20)


LONG_VOYAGES_SQL = f"""
SELECT c.voyage_id, v.ship_id, CAST((epoch_us(v.end_dt) - epoch_us(v.start_dt)) // 1000000 AS BIGINT) AS duration_seconds,
       c.point_count
FROM ({VOYAGE_POINT_COUNTS_SQL}) c JOIN voyages v ON c.voyage_id = v.voyage_id
WHERE v.end_dt - v.start_dt >= INTERVAL 8 HOUR AND c.point_count > 20
ORDER BY duration_seconds DESC, voyage_id
"""


def export_voyages(voyages: DataFrame, points: DataFrame, path: str | None = None) -> DataFrame:
    """Voyages with ship, duration, point count, times and the track as WKT;
    written as CSV files with a header when ``path`` is given."""
    lines = intervals.voyage_lines(voyages, points)
    out = (voyages.join(lines, "voyage_id")
           .select("voyage_id", "ship_id", _duration_seconds().alias("duration_seconds"), "point_count",
                   "start_dt", "end_dt", wkt(F.col("line")).alias("wkt")))
    if path is not None:
        out.write.mode("overwrite").option("header", True).csv(path)
    return out


def run_export_voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored voyages exported with their tracks as well-known text."""
    path = f"{run_folder(spark, 'export_voyages')}/voyages_csv"
    out = export_voyages(load(spark, data_dir, "voyages"), load(spark, data_dir, "positions"), path)
    return out


EXPORT_VOYAGES_SQL = f"""
WITH l AS ({VOYAGE_LINES_SQL})
SELECT v.voyage_id, v.ship_id, CAST((epoch_us(v.end_dt) - epoch_us(v.start_dt)) // 1000000 AS BIGINT) AS duration_seconds,
       l.point_count, v.start_dt, v.end_dt,
       CASE WHEN len(l.line) = 1 THEN 'POINT(' ELSE 'LINESTRING(' END
         || array_to_string(list_transform(l.line, lambda p: CAST(p.lon AS VARCHAR) || ' ' || CAST(p.lat AS VARCHAR)), ', ')
         || ')' AS wkt
FROM voyages v JOIN l ON v.voyage_id = l.voyage_id
"""


def run_nearest_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest port within 10 km of each stored voyage's origin and destination."""
    v = load(spark, data_dir, "voyages").select("voyage_id", "origin", "destination")
    return with_ports(v, load(spark, data_dir, "ports"), ["voyage_id"]).select(
        "voyage_id", "origin_port", "origin_port_distance", "destination_port", "destination_port_distance")


NEAREST_PORTS_SQL = f"""
WITH o AS {nearest_port_sql("voyages", "voyage_id", "origin", "origin_port")},
d AS {nearest_port_sql("voyages", "voyage_id", "destination", "destination_port")}
SELECT v.voyage_id, o.origin_port, o.origin_port_distance, d.destination_port, d.destination_port_distance
FROM voyages v LEFT JOIN o ON v.voyage_id = o.voyage_id LEFT JOIN d ON v.voyage_id = d.voyage_id
"""


def voyage_port_pairs(voyages: DataFrame, port_table: DataFrame) -> DataFrame:
    """Voyage counts, vessels and mean duration per rule and port pair."""
    v = with_ports(voyages.select("voyage_id", "voyage_model_id", "ship_id", "start_dt", "end_dt",
                                  "origin", "destination"), port_table, ["voyage_id"])
    return (v.where(F.col("origin_port").isNotNull() & F.col("destination_port").isNotNull())
            .groupBy("voyage_model_id", "origin_port", "destination_port")
            .agg(F.count(F.lit(1)).alias("voyages"), F.countDistinct("ship_id").alias("ships"),
                 F.avg((F.unix_micros("end_dt") - F.unix_micros("start_dt")) / 1_000_000).alias("mean_duration_seconds")))


def run_voyage_port_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route statistics between port pairs of stored voyages."""
    return voyage_port_pairs(load(spark, data_dir, "voyages"), load(spark, data_dir, "ports"))


VOYAGE_PORT_PAIRS_SQL = f"""
WITH n AS ({NEAREST_PORTS_SQL})
SELECT v.voyage_model_id, n.origin_port, n.destination_port, count(*) AS voyages, count(DISTINCT v.ship_id) AS ships,
       avg((epoch_us(v.end_dt) - epoch_us(v.start_dt)) / 1000000.0) AS mean_duration_seconds
FROM voyages v JOIN n ON v.voyage_id = n.voyage_id
WHERE n.origin_port IS NOT NULL AND n.destination_port IS NOT NULL
GROUP BY v.voyage_model_id, n.origin_port, n.destination_port
"""


def port_arrivals_by_month(traj: DataFrame, port_table: DataFrame) -> DataFrame:
    """Arrivals (segments ending stopped after moving) per month of their end
    and nearest port of their last point; no port in range counts as null."""
    arrived = trajectories.detect_arrivals(traj).where(F.col("arrived"))
    a = ports.nearest_port(arrived.select("id", "mmsi", "end_dt", "destination"), "destination", ["id"],
                           port_table, prefix="port")
    return (a.groupBy(F.date_format("end_dt", "yyyy_MM").alias("year_month"), "port")
            .agg(F.count(F.lit(1)).alias("arrivals"), F.countDistinct("mmsi").alias("vessels")))


def run_port_arrivals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vessel arrivals per port and month from stored segments."""
    return port_arrivals_by_month(load(spark, data_dir, "trajectories"), load(spark, data_dir, "ports"))


PORT_ARRIVALS_BY_MONTH_SQL = f"""
WITH a AS (SELECT * FROM ({arrivals_sql('trajectories', 'navigational_status', '1, 5')}) WHERE arrived),
n AS {nearest_port_sql("a", "id", "destination", "port")}
SELECT strftime(a.end_dt, '%Y_%m') AS year_month, n.port, count(*) AS arrivals, count(DISTINCT a.mmsi) AS vessels
FROM a LEFT JOIN n ON a.id = n.id GROUP BY 1, 2
"""
