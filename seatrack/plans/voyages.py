"""Voyage queries over stored points: status rules, detection rules, the
multi-rule model run and the earlier voyage job with ports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrack.functions.status import MOVING, STATIONARY, UNDER_WAY, VAGUE, status_by_report, status_by_speed
from seatrack.operators import intervals, ports, trajectories, voyages
from seatrack.plans.common import load
from seatrack.session import cut_lineage, run_folder
from seatrack.sources.tables import read_stored

MODELS = [
    (1, "slow-point voyages: a moving slow report followed by a stop, full track, at least 2 hours and 6 points"),
    (2, "status change: a slow vessel's validated status enters or leaves Engine"),
    (3, "state machine on status and speed changes"),
    (4, "status change between Engine and a stop followed by at least 30 minutes of silence"),
]


def _q(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def points_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return voyages.with_status_text(load(spark, data_dir, "positions"), load(spark, data_dir, "nav_status"))


_STATUS_SQL = """
SELECT p.*, n.code AS s, p.speed_over_ground AS v FROM positions p
LEFT JOIN nav_status n ON p.navigational_status = n.id
"""

_BY_SPEED_SQL_EXPR = f"""CASE WHEN v IS NULL THEN 'unknown'
  WHEN s IN ({_q(UNDER_WAY + VAGUE + ['unknown'])}) THEN CASE WHEN v > 0.5 THEN 'Engine' ELSE 'Anchor' END
  WHEN s IN ({_q(STATIONARY)}) THEN CASE WHEN v <= 0.5 THEN s ELSE 'unknown' END
  ELSE 'unknown' END"""

_BY_REPORT_SQL_EXPR = f"""CASE WHEN s IN ({_q(UNDER_WAY)}) THEN 'Engine'
  WHEN s IN ({_q(STATIONARY)}) THEN s
  WHEN s IN ({_q(VAGUE)}) THEN CASE WHEN v IS NULL THEN 'unknown' WHEN v > 0.2 THEN 'Engine' ELSE 'Anchor' END
  ELSE 'unknown' END"""


def run_validate_status_by_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored point's status corrected by speed (first rule set)."""
    p = points_with_status(spark, data_dir)
    return p.select("ship_id", "timestamp", status_by_speed(F.col("status"), F.col("speed_over_ground")).alias("status"))


VALIDATE_STATUS_BY_SPEED_SQL = f"SELECT ship_id, timestamp, {_BY_SPEED_SQL_EXPR} AS status FROM ({_STATUS_SQL})"


def run_validate_status_by_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored point's status corrected by report first (second rule set)."""
    p = points_with_status(spark, data_dir)
    return p.select("ship_id", "timestamp",
                    status_by_report(F.col("status"), F.col("speed_over_ground")).alias("status"))


VALIDATE_STATUS_BY_REPORT_SQL = f"SELECT ship_id, timestamp, {_BY_REPORT_SQL_EXPR} AS status FROM ({_STATUS_SQL})"


def run_voyages_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voyages from the open/close state machine on status and speed."""
    return voyages.voyages_by_state(points_with_status(spark, data_dir))


VOYAGES_BY_STATE_SQL = f"""
WITH p AS (
  SELECT ship_id, timestamp, v, coalesce(s IN ('Engine', 'Sailing'), false) AS moving FROM ({_STATUS_SQL})
), q AS (
  SELECT *, lag(moving) OVER w AS pm, lag(v) OVER w AS pv, row_number() OVER w AS rn
  FROM p WINDOW w AS (PARTITION BY ship_id ORDER BY timestamp)
), f AS (
  SELECT *,
    (moving AND NOT (CASE WHEN rn = 1 THEN false ELSE pm END))
      OR coalesce(v > 0.1 AND (CASE WHEN rn = 1 THEN 0.0 ELSE pv END) <= 0.1, false) AS st,
    (NOT moving) OR coalesce(v <= 0.1, false) AS en
  FROM q
), g AS (
  SELECT *, coalesce(sum(CASE WHEN en THEN 1 ELSE 0 END) OVER (PARTITION BY ship_id ORDER BY timestamp
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS grp FROM f
)
SELECT ship_id, min(CASE WHEN st THEN timestamp END) AS start_dt, max(CASE WHEN en THEN timestamp END) AS end_dt
FROM g GROUP BY ship_id, grp
HAVING min(CASE WHEN st THEN timestamp END) IS NOT NULL AND max(CASE WHEN en THEN timestamp END) IS NOT NULL
"""


def run_voyages_by_slow_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-point voyages found among slow reports."""
    return voyages.voyages_by_slow_points(points_with_status(spark, data_dir))


VOYAGES_BY_SLOW_POINTS_SQL = f"""
WITH slow AS (
  SELECT ship_id, timestamp, s, {{'lon': longitude, 'lat': latitude}} AS geom,
         lead(timestamp) OVER w AS next_ts, lead(s) OVER w AS next_s
  FROM ({_STATUS_SQL}) WHERE speed_over_ground < 0.3 WINDOW w AS (PARTITION BY ship_id ORDER BY timestamp)
), starts AS (
  SELECT * FROM slow WHERE s IN ({_q(MOVING)}) AND next_s IS NOT NULL AND next_s NOT IN ({_q(MOVING)})
), d AS (
  SELECT ship_id, timestamp AS start_dt, next_ts AS end_dt, geom AS origin,
         lead(geom) OVER (PARTITION BY ship_id ORDER BY timestamp) AS destination FROM starts
)
SELECT * FROM d WHERE end_dt IS NOT NULL AND destination IS NOT NULL
"""


def voyage_segments(points: DataFrame, min_hours: float = 2.0, min_points: int = 5) -> DataFrame:
    """Slow-point voyages with their full track (all points, any speed, in
    ``[start_dt, end_dt)``), kept when at least ``min_hours`` long and with
    more than ``min_points`` points."""
    v = voyages.voyages_by_slow_points(points)
    pairs = intervals.points_in_intervals(v, points, closed_end=False, point_cols=["timestamp", "geom"])
    tracks = (pairs.groupBy("ship_id", "start_dt")
              .agg(F.array_sort(F.collect_list(F.struct(F.col("p_timestamp").alias("t"),
                                                        F.col("p_geom").alias("p")))).alias("_pts")))
    out = v.join(tracks, ["ship_id", "start_dt"], "left").select(
        *voyages.VOYAGE_COLUMNS,
        F.coalesce(F.size("_pts"), F.lit(0)).cast("int").alias("count"),
        ((F.unix_micros("end_dt") - F.unix_micros("start_dt")) / 1_000_000).cast("long").alias("duration_seconds"),
        F.coalesce(F.transform("_pts", lambda x: x["p"]), F.array().cast("array<struct<lon:double,lat:double>>")).alias("ais_data"),
        F.coalesce(F.transform("_pts", lambda x: x["t"]), F.array().cast("array<timestamp>")).alias("ais_timestamps"))
    return out.where((F.col("duration_seconds") >= int(min_hours * 3600)) & (F.col("count") > min_points))


def store_voyage_rules(by_rule: dict[int, DataFrame], path: str) -> DataFrame:
    """Replace the rows of each given rule in the voyage table at ``path`` (partitioned
    by rule) and return the table; rules not given keep their stored rows.

    The rules are unioned into one plan and written once, so scans and
    exchanges they share are computed once. Where the table exists already, the
    partitions of rules that no longer find a voyage are overwritten by nothing.
    """
    rows = None
    for model_id, df in by_rule.items():
        part = df.withColumn("voyage_model_id", F.lit(model_id).cast("int"))
        rows = part if rows is None else rows.unionByName(part)
    rows = rows.withColumn("voyage_id", F.xxhash64("voyage_model_id", "ship_id", "start_dt"))
    if read_stored(rows.sparkSession, path) is not None:
        rows = cut_lineage(rows, "voyage-rules")
        found = {r["voyage_model_id"] for r in rows.select("voyage_model_id").distinct().collect()}
        for model_id in by_rule.keys() - found:
            rows.where("false").drop("voyage_model_id").write.mode("overwrite").parquet(f"{path}/voyage_model_id={model_id}")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("voyage_model_id").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)  # also reads a table without voyages


def run_voyage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full voyage records from slow-point voyages, stored as rule 1."""
    segs = voyage_segments(points_with_status(spark, data_dir))
    path = f"{run_folder(spark, 'voyages')}/voyage_segments"
    return store_voyage_rules({1: segs}, path).select(
        "ship_id", "start_dt", "end_dt", "origin", "destination", "count", "duration_seconds",
        "ais_data", "ais_timestamps")


VOYAGE_SEGMENTS_SQL = f"""
WITH v AS ({VOYAGES_BY_SLOW_POINTS_SQL}),
j AS (
  SELECT v.ship_id, v.start_dt, p.timestamp AS t, {{'lon': p.longitude, 'lat': p.latitude}} AS pt
  FROM v JOIN positions p ON p.ship_id = v.ship_id AND p.timestamp >= v.start_dt AND p.timestamp < v.end_dt
), a AS (
  SELECT ship_id, start_dt, count(*) AS n, list(pt ORDER BY t) AS ais_data, list(t ORDER BY t) AS ais_timestamps
  FROM j GROUP BY ship_id, start_dt
)
SELECT v.ship_id, v.start_dt, v.end_dt, v.origin, v.destination, CAST(coalesce(a.n, 0) AS INTEGER) AS count,
       CAST((epoch_us(v.end_dt) - epoch_us(v.start_dt)) // 1000000 AS BIGINT) AS duration_seconds,
       coalesce(a.ais_data, []) AS ais_data, coalesce(a.ais_timestamps, []) AS ais_timestamps
FROM v LEFT JOIN a ON v.ship_id = a.ship_id AND v.start_dt = a.start_dt
WHERE epoch_us(v.end_dt) - epoch_us(v.start_dt) >= 7200000000 AND coalesce(a.n, 0) > 5
"""


def run_voyages_by_status_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intervals where a slow vessel's validated status enters or leaves Engine."""
    return voyages.voyages_by_status_change(points_with_status(spark, data_dir))


VOYAGES_BY_STATUS_CHANGE_SQL = f"""
WITH k AS (
  SELECT ship_id, timestamp, {{'lon': longitude, 'lat': latitude}} AS geom, ({_BY_REPORT_SQL_EXPR}) = 'Engine' AS e
  FROM ({_STATUS_SQL}) WHERE speed_over_ground < 0.3
), n AS (
  SELECT *, lag(e) OVER w AS pe, lead(timestamp) OVER w AS nt, lead(geom) OVER w AS ng
  FROM k WINDOW w AS (PARTITION BY ship_id ORDER BY timestamp)
)
SELECT ship_id, timestamp AS start_dt, nt AS end_dt, geom AS origin, ng AS destination
FROM n WHERE e <> coalesce(pe, false) AND nt IS NOT NULL
"""


def run_voyages_missing_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engine/stop status changes followed by at least 30 minutes of silence."""
    return voyages.voyages_missing_data(points_with_status(spark, data_dir))


VOYAGES_MISSING_DATA_SQL = f"""
WITH k AS (
  SELECT ship_id, timestamp, {{'lon': longitude, 'lat': latitude}} AS geom, {_BY_SPEED_SQL_EXPR} AS st
  FROM ({_STATUS_SQL})
), n AS (
  SELECT *, lag(st) OVER w AS ps, lead(timestamp) OVER w AS nt, lead(geom) OVER w AS ng
  FROM k WINDOW w AS (PARTITION BY ship_id ORDER BY timestamp)
)
SELECT ship_id, timestamp AS start_dt, nt AS end_dt, geom AS origin, ng AS destination FROM n
WHERE st <> ps AND ((st = 'Engine' AND ps IN ('Moored', 'Anchor')) OR (ps = 'Engine' AND st IN ('Moored', 'Anchor')))
  AND epoch_us(nt) - epoch_us(timestamp) >= 1800000000
"""


def run_models(spark: SparkSession, points: DataFrame, root: str, models: list[int] = (1, 2, 3, 4)) -> DataFrame:
    """Run the chosen rules, store each rule's voyages (replacing that rule's
    earlier rows) and the model table, and return the stored voyages."""
    rules = {1: lambda: voyage_segments(points).select(*voyages.VOYAGE_COLUMNS),
             2: lambda: voyages.voyages_by_status_change(points),
             3: lambda: voyages.voyages_by_state(points).withColumns(
                 {"origin": F.lit(None).cast("struct<lon:double,lat:double>"),
                  "destination": F.lit(None).cast("struct<lon:double,lat:double>")}),
             4: lambda: voyages.voyages_missing_data(points)}
    path = f"{root}/voyages"
    stored = store_voyage_rules({m: rules[m]().select(*voyages.VOYAGE_COLUMNS) for m in models}, path)
    spark.createDataFrame(MODELS, "voyage_model_id int, description string").write.mode("overwrite").parquet(
        f"{root}/voyage_models")
    return stored


def run_run_voyage_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four rules' voyages in one stored table tagged by rule."""
    stored = run_models(spark, points_with_status(spark, data_dir), run_folder(spark, "voyage_models"))
    return stored.select(F.col("voyage_model_id").cast("int"), "ship_id", "start_dt", "end_dt")


RUN_VOYAGE_MODELS_SQL = f"""
SELECT 1 AS voyage_model_id, ship_id, start_dt, end_dt FROM ({VOYAGE_SEGMENTS_SQL})
UNION ALL SELECT 2, ship_id, start_dt, end_dt FROM ({VOYAGES_BY_STATUS_CHANGE_SQL})
UNION ALL SELECT 3, ship_id, start_dt, end_dt FROM ({VOYAGES_BY_STATE_SQL})
UNION ALL SELECT 4, ship_id, start_dt, end_dt FROM ({VOYAGES_MISSING_DATA_SQL})
"""

DERIVED_OUTPUT = ["voyage_model_id", "ship_id", "start_dt", "end_dt", "count", "duration_seconds",
                  "origin_port", "origin_port_distance", "destination_port", "destination_port_distance"]


def with_ports(df: DataFrame, port_table: DataFrame, keys: list[str]) -> DataFrame:
    """Nearest port within 10 km of each row's origin and destination."""
    out = ports.nearest_port(df, "origin", keys, port_table, prefix="origin_port")
    return ports.nearest_port(out, "destination", keys, port_table, prefix="destination_port")


def derive_voyages(spark: SparkSession, points: DataFrame, port_table: DataFrame, root: str) -> DataFrame:
    """The earlier voyage job: slow-point voyages with tracks and nearest
    ports, stored as rule 1 of the voyage table (replacing earlier rule-1
    rows); resampled views are registered over the result."""
    keys = ["ship_id", "start_dt"]
    segs = cut_lineage(voyage_segments(points), "voyage-tracks")
    ends = with_ports(segs.select(*keys, "origin", "destination"), port_table, keys)
    segs = segs.join(ends.drop("origin", "destination"), keys)  # the tracks move once, after the ports are known
    path = f"{root}/voyage_segments"
    stored = store_voyage_rules({1: segs}, path)
    stored.createOrReplaceTempView("voyage_segments")
    for label, minutes in intervals.RESOLUTIONS:
        intervals.resample_voyages(stored, points, [(label, minutes)]).createOrReplaceTempView(f"voyage_resample_{label}")
    intervals.resample_voyages(stored, points, intervals.RESOLUTIONS, tag=True).createOrReplaceTempView(
        "voyage_resample_all")
    return stored


def run_derive_voyages_with_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored points to voyage records with tracks and nearest ports."""
    stored = derive_voyages(spark, points_with_status(spark, data_dir), load(spark, data_dir, "ports"),
                            run_folder(spark, "derived_voyages"))
    return stored.select(F.col("voyage_model_id").cast("int"), *DERIVED_OUTPUT[1:])


def nearest_port_sql(table: str, key: str, point_col: str, prefix: str) -> str:
    """For each row of ``table``, the nearest port within 10 km of ``point_col``."""
    from seatrack.plans.sqlgeom import haversine_m
    d = haversine_m(f"t.{point_col}.lon", f"t.{point_col}.lat", "p.geometry.lon", "p.geometry.lat")
    return f"""(
  SELECT {key}, arg_min(name, (d, name, glon, glat)) AS {prefix}, min(d) AS {prefix}_distance FROM (
    SELECT {", ".join("t." + k.strip() for k in key.split(","))}, p.name, p.geometry.lon AS glon,
           p.geometry.lat AS glat, {d} AS d
    FROM {table} t JOIN ports p ON true WHERE t.{point_col} IS NOT NULL
  ) WHERE d <= 10000 GROUP BY {key}
)"""


DERIVE_VOYAGES_WITH_PORTS_SQL = f"""
WITH v AS ({VOYAGE_SEGMENTS_SQL}),
o AS {nearest_port_sql("v", "ship_id, start_dt", "origin", "origin_port")},
d AS {nearest_port_sql("v", "ship_id, start_dt", "destination", "destination_port")}
SELECT 1 AS voyage_model_id, v.ship_id, v.start_dt, v.end_dt, v.count, v.duration_seconds,
       o.origin_port, o.origin_port_distance, d.destination_port, d.destination_port_distance
FROM v LEFT JOIN o ON v.ship_id = o.ship_id AND v.start_dt = o.start_dt
LEFT JOIN d ON v.ship_id = d.ship_id AND v.start_dt = d.start_dt
"""


def run_estimate_missing_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated positions at every full five minutes of reporting silences of 30
    minutes to a day, so that tracks can be followed through them."""
    return trajectories.positions_in_silences(load(spark, data_dir, "positions"))


ESTIMATE_MISSING_TRACKS_SQL = """
WITH n AS (
  SELECT mmsi, timestamp AS t0, latitude AS y0, longitude AS x0,
         lead(timestamp) OVER w AS t1, lead(latitude) OVER w AS y1, lead(longitude) OVER w AS x1
  FROM positions WHERE NOT isnan(latitude) AND NOT isnan(longitude) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  WINDOW w AS (PARTITION BY mmsi ORDER BY timestamp, ship_id)
), m AS (
  SELECT *, unnest(range(epoch_us(t0) // 300000000 + 1, (epoch_us(t1) + 299999999) // 300000000)) * 300000000 AS us
  FROM n WHERE epoch_us(t1) - epoch_us(t0) BETWEEN 1800000000 AND 86400000000
), f AS (SELECT *, (us - epoch_us(t0)) / (epoch_us(t1) - epoch_us(t0)) AS share FROM m)
SELECT mmsi, make_timestamp(us) AS timestamp,
       greatest(least(y0, y1), least(greatest(y0, y1), y0 + (y1 - y0) * share)) AS latitude,
       greatest(least(x0, x1), least(greatest(x0, x1), x0 + (x1 - x0) * share)) AS longitude,
       t0 AS silence_start, t1 AS silence_end
FROM f
"""
