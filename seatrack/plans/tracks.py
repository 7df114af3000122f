"""Trajectory queries: cutting and packing tracks, gaps, arrivals, routes,
and the current ingest job that stores monthly segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrack.operators import cleaning, dimensions, search, trajectories
from seatrack.plans import sqlgeom
from seatrack.plans.common import load
from seatrack.plans.ingest import CLEAN_REPORTS_SQL, store_new_ships
from seatrack.session import cut_lineage, run_folder
from seatrack.sources.tables import append_new, read_stored, write_trajectories

GATE = (14.0, 57.0, 16.0, 57.0)
GATE_MONTHS = ["2023_03", "2023_04", "2023_05"]
GATE_SPEED = 2.0


def run_segment_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reports of each vessel's full 501-point segments, with k and segment_no."""
    clean, _ = cleaning.clean_reports(load(spark, data_dir, "ais_reports"))
    columns = ["source_file", "row_index", "mmsi", "timestamp"]
    return trajectories.segment_points(clean.select(*columns), min_points=500, keep_tail=False).select(*columns, "segment_no", "k")


def segments_sql(size: int, keep: str) -> str:
    """Cleaned reports numbered per vessel and cut into segments of ``size``."""
    return f"""
WITH c AS ({CLEAN_REPORTS_SQL}),
n AS (SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY timestamp, source_file, row_index) - 1 AS k,
             count(*) OVER (PARTITION BY mmsi) AS total FROM c)
SELECT *, k // {size} AS segment_no FROM n WHERE {keep}
"""

SEGMENT_POINTS_SQL = f"""
SELECT source_file, row_index, mmsi, timestamp, segment_no, k
FROM ({segments_sql(501, "k // 501 < total // 501")})
"""


def run_assemble_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every segment of every vessel (tails included) packed into one row."""
    clean, _ = cleaning.clean_reports(load(spark, data_dir, "ais_reports"))
    seg = trajectories.segment_points(clean.select(*trajectories.TRACK_COLUMNS), min_points=500, keep_tail=True)
    return trajectories.assemble_trajectories(seg, status_cols=()).select(
        "mmsi", "segment_no", "start_dt", "end_dt", "origin", "destination", "count", "duration_seconds",
        "coordinates", "timestamps", "speed_over_ground", "course_over_ground", "heading",
        "min_lon", "min_lat", "max_lon", "max_lat", "year_month")


ASSEMBLE_TRAJECTORIES_SQL = f"""
WITH s AS ({segments_sql(501, "true")})
SELECT mmsi, segment_no, min(timestamp) AS start_dt, max(timestamp) AS end_dt,
       arg_min({{'lon': longitude, 'lat': latitude}}, k) AS origin,
       arg_max({{'lon': longitude, 'lat': latitude}}, k) AS destination,
       CAST(count(*) AS INTEGER) AS count,
       CAST(epoch(max(timestamp)) - epoch(min(timestamp)) AS BIGINT) AS duration_seconds,
       list({{'lon': longitude, 'lat': latitude}} ORDER BY k) AS coordinates,
       list(timestamp ORDER BY k) AS timestamps,
       list(speed_over_ground ORDER BY k) AS speed_over_ground,
       list(course_over_ground ORDER BY k) AS course_over_ground,
       list(heading ORDER BY k) AS heading,
       min(longitude) AS min_lon, min(latitude) AS min_lat, max(longitude) AS max_lon, max(latitude) AS max_lat,
       strftime(min(timestamp), '%Y_%m') AS year_month
FROM s GROUP BY mmsi, segment_no
"""


def gate_crossings(clean: DataFrame, gate=GATE, months=GATE_MONTHS, speed: float = GATE_SPEED,
                   min_points: int = 50) -> DataFrame:
    """Full segments of ``min_points + 1`` points that cross the gate in the
    given months and reach ``speed`` somewhere along them."""
    seg = trajectories.segment_points(clean, min_points=min_points, keep_tail=False)
    traj = trajectories.assemble_trajectories(seg, status_cols=())
    return search.trajectories_any_speed(traj, gate, months, speed)


def run_gate_crossings_from_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which vessel segments crossed the gate at 2 knots or more in March to May."""
    clean, _ = cleaning.clean_reports(load(spark, data_dir, "ais_reports"))
    return gate_crossings(clean).select("mmsi", "segment_no", "start_dt", "end_dt", "count")


GATE_CROSSINGS_FROM_REPORTS_SQL = f"""
WITH s AS ({segments_sql(51, "k // 51 < total // 51")}),
e AS (SELECT *, lead(longitude) OVER w AS nlon, lead(latitude) OVER w AS nlat
      FROM s WINDOW w AS (PARTITION BY mmsi, segment_no ORDER BY k)),
g AS (
  SELECT mmsi, segment_no, min(timestamp) AS start_dt, max(timestamp) AS end_dt,
         CAST(count(*) AS INTEGER) AS count,
         bool_or(nlon IS NOT NULL AND {sqlgeom.edge_meets_box("longitude", "latitude", "nlon", "nlat", 14.0, 57.0, 16.0, 57.0)}) AS hit,
         coalesce(bool_or(speed_over_ground >= 2.0), false) AS fast
  FROM e GROUP BY mmsi, segment_no
)
SELECT mmsi, segment_no, start_dt, end_dt, count FROM g
WHERE hit AND fast AND strftime(start_dt, '%Y_%m') IN ('2023_03', '2023_04', '2023_05')
"""


def gaps_sql(table: str, key: str = "id") -> str:
    """Gap flag and JSON detail of each row's ``timestamps`` list."""
    return f"""
WITH g AS (
  SELECT *,
    list_filter(generate_series(1, len(timestamps) - 1),
                lambda i: epoch_us(timestamps[i + 1]) - epoch_us(timestamps[i]) > {27 * 86400 * 1000000}) AS long_gaps,
    list_filter(generate_series(1, len(timestamps) - 1),
                lambda i: epoch_us(timestamps[i + 1]) - epoch_us(timestamps[i]) > {86400 * 1000000}) AS day_gaps
  FROM {table}
)
SELECT * EXCLUDE (long_gaps, day_gaps), len(day_gaps) > 0 AS missing_data,
  CASE WHEN len(day_gaps) = 0 THEN '{{}}'
       ELSE CAST(json_object('indices', list_concat(long_gaps, day_gaps), 'gap_duration',
            CASE WHEN len(long_gaps) > 0 THEN 'more than 27 day' ELSE 'more than a day' END) AS VARCHAR) END
    AS missing_data_info
FROM g
"""


def arrivals_sql(table: str, status_col: str, stationary: str) -> str:
    """Arrival flag of each row from its status and speed lists."""
    def mode(lst):
        return (f"(SELECT x FROM (SELECT unnest({lst}) AS x) WHERE x IS NOT NULL "
                f"GROUP BY x ORDER BY count(*) DESC, x LIMIT 1)")
    return f"""
WITH b AS (
  SELECT *, list_slice({status_col}, greatest(count // 2 - 10, 0) + 1, least(count // 2 + 10, count)) AS _ms,
         list_slice(speed_over_ground, greatest(count // 2 - 10, 0) + 1, least(count // 2 + 10, count)) AS _mv,
         list_slice({status_col}, greatest(count - 20, 0) + 1, count) AS _ts,
         list_slice(speed_over_ground, greatest(count - 20, 0) + 1, count) AS _tv
  FROM {table}
)
SELECT * EXCLUDE (_ms, _mv, _ts, _tv),
  coalesce(speed_over_ground IS NOT NULL
    AND NOT coalesce({mode("_ms")} IN ({stationary}), false) AND list_avg(_mv) > 1.5
    AND coalesce({mode("_ts")} IN ({stationary}), false) AND list_avg(_tv) < 0.3, false) AS arrived
FROM b
"""


def routes_sql(table: str) -> str:
    """Route number and key of each row from the arrivals before it."""
    return f"""
WITH r AS (
  SELECT *, coalesce(sum(CASE WHEN arrived THEN 1 ELSE 0 END) OVER (PARTITION BY mmsi ORDER BY start_dt, id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS route_no FROM {table}
)
SELECT *, mmsi || '_' || strftime(min(start_dt) OVER (PARTITION BY mmsi, route_no), '%Y-%m-%d %H:%M:%S') AS route_key
FROM r
"""


FLAG_GAPS_SQL = f"SELECT id, missing_data, missing_data_info FROM ({gaps_sql('trajectories')})"

DETECT_ARRIVALS_SQL = f"SELECT id, arrived FROM ({arrivals_sql('trajectories', 'navigational_status', '1, 5')})"

ASSIGN_ROUTES_SQL = f"""
WITH a AS ({arrivals_sql('trajectories', 'navigational_status', '1, 5')})
SELECT id, mmsi, CAST(route_no AS BIGINT) AS route_no, route_key FROM ({routes_sql('a')})
"""


def run_flag_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap flag and JSON gap detail of each stored segment."""
    traj = load(spark, data_dir, "trajectories")
    return trajectories.flag_gaps(traj).select("id", "missing_data", "missing_data_info")


def run_detect_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each stored segment ends with the vessel stopped after moving."""
    traj = load(spark, data_dir, "trajectories")
    return trajectories.detect_arrivals(traj).select("id", "arrived")


def run_assign_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route number and key of each stored segment from the arrivals before it."""
    traj = trajectories.detect_arrivals(load(spark, data_dir, "trajectories"))
    return trajectories.assign_routes(traj).select("id", "mmsi", F.col("route_no").cast("long"), "route_key")


def run_merge_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored route as one complete voyage row."""
    return trajectories.merge_routes(load(spark, data_dir, "trajectories"))


MERGE_ROUTES_SQL = """
SELECT mmsi, route_id, arg_min(start_dt, (start_dt, id)) AS start_dt, arg_max(end_dt, (start_dt, id)) AS end_dt,
       arg_min(origin, (start_dt, id)) AS origin, arg_max(destination, (start_dt, id)) AS destination,
       count(*) AS segments, sum(count) AS count,
       flatten(list(coordinates ORDER BY start_dt, id)) AS coordinates,
       flatten(list(timestamps ORDER BY start_dt, id)) AS timestamps
FROM trajectories GROUP BY mmsi, route_id
"""


def run_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reporting gap over a day per vessel in the stored points."""
    return trajectories.gap_report(load(spark, data_dir, "positions"))


GAP_REPORT_SQL = """
WITH p AS (SELECT ship_id, mmsi, timestamp, lag(timestamp) OVER (PARTITION BY ship_id ORDER BY timestamp) AS prev
           FROM positions)
SELECT ship_id, mmsi, prev AS gap_start, timestamp AS gap_end,
       CASE WHEN timestamp - prev > INTERVAL 27 DAY THEN 'month' ELSE 'day' END AS gap_type,
       CAST(floor(epoch_us(timestamp) - epoch_us(prev)) // 1000000 AS BIGINT) AS gap_seconds
FROM p WHERE epoch_us(timestamp) - epoch_us(prev) > 86400000000
"""


def run_point_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive stored points of each vessel as legs."""
    return trajectories.point_legs(load(spark, data_dir, "positions"))


POINT_LEGS_SQL = """
WITH p AS (
  SELECT ship_id, timestamp, {'lon': longitude, 'lat': latitude} AS pt, speed_over_ground, course_over_ground,
         heading, navigational_status,
         lead(timestamp) OVER w AS next_ts, lead({'lon': longitude, 'lat': latitude}) OVER w AS next_pt
  FROM positions WINDOW w AS (PARTITION BY ship_id ORDER BY timestamp)
)
SELECT ship_id, timestamp AS start_dt, next_ts AS end_dt, [pt, next_pt] AS line, speed_over_ground,
       course_over_ground, heading, navigational_status
FROM p WHERE next_ts IS NOT NULL
"""


def run_scan_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored segments of a set of months (repeats and empty months allowed)."""
    traj = load(spark, data_dir, "trajectories")
    months = ["2023_02", "2023_02", "2023_11", "2024_05"]
    return search.scan_months(traj, months).select("id", "mmsi", "start_dt", "count", "year_month")


SCAN_MONTHS_SQL = """
SELECT id, mmsi, start_dt, count, year_month FROM trajectories
WHERE year_month IN ('2023_02', '2023_11', '2024_05')
"""

TRAJECTORY_OUTPUT = [
    "mmsi", "start_dt", "end_dt", "origin", "destination", "count", "coordinates", "timestamps",
    "speed_over_ground", "course_over_ground", "heading", "navigational_status_text", "missing_data",
    "missing_data_info", "arrived", "route_id", "year_month",
]


def build_trajectories(clean: DataFrame, min_points: int = 500) -> DataFrame:
    """Full segments with gap flags, arrivals and route ids, ready to store.

    ``id`` is a hash of the natural key (mmsi, start_dt), so it does not depend
    on insert order.
    """
    seg = trajectories.segment_points(clean, min_points=min_points, keep_tail=False)
    traj = trajectories.assemble_trajectories(seg, status_cols=("navigational_status_text",))
    # The packed segments (one row per 501 reports) are written once: the
    # route numbering below reads them in three branches, which would
    # otherwise each rerun the point-level numbering and packing.
    traj = cut_lineage(traj.withColumn("id", F.xxhash64("mmsi", "start_dt")), "packed_segments")
    traj = trajectories.flag_gaps(traj)
    traj = trajectories.detect_arrivals(traj, status_col="navigational_status_text")
    traj = trajectories.assign_routes(traj).withColumn("route_id", F.col("route_key"))
    return traj.drop("route_key", "route_no", "segment_no")


def ingest_trajectories(spark: SparkSession, raw: DataFrame, ships: DataFrame | None, root: str,
                        min_points: int = 500) -> DataFrame:
    """The current ingest job over a batch of raw lines.

    Cleans and quarantines lines, keeps the cleaned reports (the backfill
    job rebuilds vessels from them), stores new vessels, and writes full
    segments by month under ``<root>/trajectories``. Segments whose
    (mmsi, start_dt) is already stored are skipped, so a rerun adds nothing.
    """
    # Cleaned once and materialised in the shared folder: rejects, stored
    # reports, vessels and segments all read it, and a lost executor does
    # not send the job back to the raw lines.
    clean, rejects = cleaning.split_timed(cut_lineage(cleaning.time_reports(raw), "timed_reports"))
    append_new(rejects, f"{root}/rejects", cleaning.LINE_KEY, cleaning.LINE_KEY, unique=True)
    append_new(clean, f"{root}/clean_reports", cleaning.LINE_KEY, cleaning.LINE_KEY, partition_by=["year_month"], unique=True)
    built_ships = dimensions.build_ships(clean)
    if ships is not None:
        store_new_ships(spark, built_ships, ships, f"{root}/ships")
    else:
        append_new(built_ships, f"{root}/ships", ["mmsi"], ["mmsi"], unique=True)
    built = build_trajectories(clean, min_points)
    path = write_trajectories(built, root)
    stored = read_stored(spark, path)
    return stored if stored is not None else spark.createDataFrame([], built.schema)


INGEST_REPORTS_TO_TRAJECTORIES_SQL = f"""
WITH s AS ({segments_sql(501, "k // 501 < total // 501")}),
t AS (
  SELECT mmsi, segment_no AS id, min(timestamp) AS start_dt, max(timestamp) AS end_dt,
         arg_min({{'lon': longitude, 'lat': latitude}}, k) AS origin,
         arg_max({{'lon': longitude, 'lat': latitude}}, k) AS destination,
         CAST(count(*) AS INTEGER) AS count,
         list({{'lon': longitude, 'lat': latitude}} ORDER BY k) AS coordinates,
         list(timestamp ORDER BY k) AS timestamps,
         list(speed_over_ground ORDER BY k) AS speed_over_ground,
         list(course_over_ground ORDER BY k) AS course_over_ground,
         list(heading ORDER BY k) AS heading,
         list(navigational_status_text ORDER BY k) AS navigational_status_text,
         strftime(min(timestamp), '%Y_%m') AS year_month
  FROM s GROUP BY mmsi, segment_no
),
g AS ({gaps_sql('t')}),
a AS ({arrivals_sql('g', 'navigational_status_text', "'Anchor', 'Moored'")}),
r AS ({routes_sql('a')})
SELECT mmsi, start_dt, end_dt, origin, destination, count, coordinates, timestamps, speed_over_ground,
       course_over_ground, heading, navigational_status_text, missing_data, missing_data_info, arrived,
       route_key AS route_id, year_month
FROM r
"""


def run_ingest_reports_to_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reports to stored monthly trajectory segments."""
    out = ingest_trajectories(spark, load(spark, data_dir, "ais_reports"), load(spark, data_dir, "ships"),
                              run_folder(spark, "trajectories"))
    return out.select(*TRAJECTORY_OUTPUT)
