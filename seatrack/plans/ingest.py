"""Ingest queries: raw delivered report lines to cleaned reports, vessels,
statuses and stored points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrack.functions.text import file_month
from seatrack.operators import cleaning, dimensions
from seatrack.plans.common import load
from seatrack.session import cut_lineage, run_folder
from seatrack.sources.tables import append_new, first_per_key, read_stored

CLEAN_OUTPUT = [
    "source_file", "row_index", "mmsi", "timestamp", "latitude", "longitude",
    "navigational_status_text", "speed_over_ground", "course_over_ground", "heading", "imo",
    "type_of_ship_and_cargo", "type_of_ship", "type_of_cargo", "draught", "ship_name",
    "destination", "year_month",
]

# Station time text to wall-clock time, in plain SQL.
WALL_TIME_SQL_EXPR = r"""try_strptime(
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    base_station_time_stamp, '^(.*?)\.\d{1,6}', '\1'), '\s+[A-Za-z]+$', ''),
    '\bmaj\b', 'May', 'g'), '\bMaj\b', 'May', 'g'), '\bokt\b', 'Oct', 'g'), '\bOkt\b', 'Oct', 'g'),
  '%d %b %Y %H:%M:%S')"""

# Wall time read as Europe/Berlin time: a nonexistent time goes to the UTC hour
# start of the shifted instant, an ambiguous one to standard time.
LOCALIZED_SQL_EXPR = """CASE
  WHEN timezone('Europe/Berlin', timezone('Europe/Berlin', wall)) <> wall
    THEN date_trunc('hour', timezone('Europe/Berlin', wall))
  WHEN timezone('Europe/Berlin', timezone('Europe/Berlin', wall) + INTERVAL 1 HOUR) = wall
    THEN timezone('Europe/Berlin', wall) + INTERVAL 1 HOUR
  ELSE timezone('Europe/Berlin', wall) END"""

DROP_INCOMPLETE_SQL = """
SELECT source_file, row_index, mmsi, draught FROM ais_reports
WHERE type_of_ship_and_cargo IS NOT NULL AND type_of_ship IS NOT NULL
  AND type_of_cargo IS NOT NULL AND draught IS NOT NULL
"""

CAST_COLUMNS_SQL = r"""
SELECT source_file, row_index, regexp_replace(mmsi, '\.0$', '') AS mmsi,
       regexp_replace(imo, '\.0$', '') AS imo,
       CAST(trunc(type_of_ship_and_cargo) AS INTEGER) AS type_of_ship_and_cargo,
       CAST(trunc(type_of_ship) AS INTEGER) AS type_of_ship,
       CAST(trunc(type_of_cargo) AS INTEGER) AS type_of_cargo
FROM ais_reports
"""

PARSE_TIMESTAMPS_SQL = f"""
SELECT source_file, row_index, {WALL_TIME_SQL_EXPR} AS wall_time FROM ais_reports
"""

LOCALIZE_TIMESTAMPS_SQL = f"""
WITH p AS (SELECT source_file, row_index, {WALL_TIME_SQL_EXPR} AS wall FROM ais_reports)
SELECT source_file, row_index, {LOCALIZED_SQL_EXPR} AS timestamp FROM p
"""

CLEAN_REPORTS_SQL = rf"""
WITH d AS (
  SELECT * FROM ais_reports
  WHERE type_of_ship_and_cargo IS NOT NULL AND type_of_ship IS NOT NULL
    AND type_of_cargo IS NOT NULL AND draught IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_file, row_index) = 1
), p AS (SELECT *, {WALL_TIME_SQL_EXPR} AS wall FROM d),
l AS (SELECT *, {LOCALIZED_SQL_EXPR} AS ts FROM p WHERE wall IS NOT NULL)
SELECT source_file, row_index, regexp_replace(mmsi, '\.0$', '') AS mmsi, ts AS timestamp,
       latitude, longitude, navigational_status_text,
       CASE WHEN NOT isfinite(speed_over_ground) AND NOT isinf(speed_over_ground) THEN NULL
            ELSE speed_over_ground END AS speed_over_ground,
       course_over_ground, heading, regexp_replace(imo, '\.0$', '') AS imo,
       CAST(trunc(type_of_ship_and_cargo) AS INTEGER) AS type_of_ship_and_cargo,
       CAST(trunc(type_of_ship) AS INTEGER) AS type_of_ship,
       CAST(trunc(type_of_cargo) AS INTEGER) AS type_of_cargo,
       draught, ship_name, destination, strftime(ts, '%Y_%m') AS year_month,
       size_a, size_b, size_c, size_d, navigational_status, country_ais
FROM l
"""

CLEAN_REPORTS_OUTPUT_SQL = f"""
SELECT {", ".join(CLEAN_OUTPUT)} FROM ({CLEAN_REPORTS_SQL})
"""

STREAM_CLEAN_REPORTS_SQL = f"""
SELECT source_file, row_index, mmsi, timestamp, latitude, longitude, navigational_status_text, speed_over_ground
FROM ({CLEAN_REPORTS_SQL})
"""

PROJECT_POSITIONS_SQL = f"""
SELECT source_file, row_index, mmsi, timestamp, {{'lon': longitude, 'lat': latitude}} AS geom,
       navigational_status_text, speed_over_ground, course_over_ground, heading, country_ais, destination
FROM ({CLEAN_REPORTS_SQL})
"""

BUILD_SHIPS_SQL = f"""
SELECT mmsi, imo, ship_name, type_of_ship_and_cargo, type_of_ship, type_of_cargo, draught,
       size_a, size_b, size_c, size_d, CAST(timestamp AS DATE) AS valid_from, DATE '9999-12-31' AS valid_to
FROM ({CLEAN_REPORTS_SQL})
QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY timestamp, source_file, row_index) = 1
"""

BUILD_NAV_STATUS_SQL = """
WITH new AS (
  SELECT DISTINCT navigational_status_text AS code FROM ais_reports
  WHERE navigational_status_text IS NOT NULL
    AND navigational_status_text NOT IN (SELECT code FROM nav_status)
)
SELECT id, code, description FROM nav_status
UNION ALL
SELECT CAST((SELECT max(id) FROM nav_status) + row_number() OVER (ORDER BY code) AS INTEGER), code, code FROM new
"""

ATTACH_SHIP_KEYS_SQL = """
SELECT r.source_file, r.row_index, r.mmsi, coalesce(s.ship_id, 0) AS ship_id
FROM ais_reports r LEFT JOIN ships s ON r.mmsi = s.mmsi
"""

ENCODE_STATUS_SQL = """
SELECT r.source_file, r.row_index, CAST(coalesce(n.id, 0) AS INTEGER) AS status_id,
       r.navigational_status AS feed_code
FROM ais_reports r LEFT JOIN nav_status n ON r.navigational_status_text = n.code
"""

SOURCE_MONTH_SQL = r"""
WITH f AS (SELECT DISTINCT source_file FROM ais_reports),
m AS (SELECT source_file,
        regexp_extract(source_file, '\b((?:19|20)\d{2})[-_.]?(\d{2})[-_.]?(\d{2})', ['y', 'm', 'd']) AS g
      FROM f)
SELECT source_file,
       CASE WHEN g.y <> '' AND try_strptime(g.y || '-' || g.m || '-' || g.d, '%Y-%m-%d') IS NOT NULL
            THEN g.y || '_' || g.m ELSE 'Unknown' END AS month
FROM m
"""

INGEST_REPORTS_TO_POINTS_SQL = f"""
WITH c AS ({CLEAN_REPORTS_SQL}),
k AS (
  SELECT coalesce(s.ship_id, 0) AS ship_id, c.*, CAST(coalesce(n.id, 0) AS INTEGER) AS status_id
  FROM c LEFT JOIN ships s ON c.mmsi = s.mmsi
  LEFT JOIN nav_status n ON c.navigational_status_text = n.code
)
SELECT ship_id, timestamp, mmsi, latitude, longitude, speed_over_ground, course_over_ground,
       heading, status_id AS navigational_status, destination
FROM k QUALIFY row_number() OVER (PARTITION BY ship_id, timestamp ORDER BY source_file, row_index) = 1
"""


def run_drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reports with all type codes and draught present."""
    raw = load(spark, data_dir, "ais_reports")
    return cleaning.drop_incomplete(raw).select("source_file", "row_index", "mmsi", "draught")


def run_cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reports with stored identity text and integer type codes."""
    raw = load(spark, data_dir, "ais_reports")
    return cleaning.cast_columns(raw).select(
        "source_file", "row_index", "mmsi", "imo", "type_of_ship_and_cargo", "type_of_ship", "type_of_cargo")


def run_parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wall-clock time of each raw report's station time."""
    raw = load(spark, data_dir, "ais_reports")
    return cleaning.parse_timestamps(raw).select("source_file", "row_index", "wall_time")


def run_localize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC instant of each raw report's station time read as Europe/Berlin time."""
    raw = load(spark, data_dir, "ais_reports")
    return cleaning.localize_timestamps(cleaning.parse_timestamps(raw)).select(
        "source_file", "row_index", "timestamp")


def clean_and_store(spark: SparkSession, raw: DataFrame, root: str) -> tuple[DataFrame, str, str]:
    """Clean raw lines and store the cleaned reports by month and the rejects.

    Returns the stored cleaned table read back, and both paths.
    """
    clean, rejects = cleaning.split_timed(cut_lineage(cleaning.time_reports(raw), "timed_reports"))
    clean_path, rejects_path = f"{root}/clean_reports", f"{root}/rejects"
    append_new(clean, clean_path, cleaning.LINE_KEY, cleaning.LINE_KEY, partition_by=["year_month"], unique=True)
    append_new(rejects, rejects_path, cleaning.LINE_KEY, cleaning.LINE_KEY, unique=True)
    return spark.read.schema(clean.schema).parquet(clean_path), clean_path, rejects_path


def run_clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reports, stored by month with unparsable lines quarantined."""
    raw = load(spark, data_dir, "ais_reports")
    stored, _, _ = clean_and_store(spark, raw, run_folder(spark, "clean_reports"))
    return stored.select(*CLEAN_OUTPUT)


def run_project_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement columns and the position point of each cleaned report."""
    clean, _ = cleaning.clean_reports(load(spark, data_dir, "ais_reports"))
    return cleaning.project_positions(clean)


SHIP_OUTPUT = ["mmsi", "imo", "ship_name", "type_of_ship_and_cargo", "type_of_ship", "type_of_cargo",
               "draught", "size_a", "size_b", "size_c", "size_d", "valid_from", "valid_to"]


def store_new_ships(spark: SparkSession, built: DataFrame, ships: DataFrame, path: str) -> None:
    """Store a vessel register: the existing rows, plus built rows for new mmsi only."""
    if read_stored(spark, path) is None:
        ships.write.mode("append").parquet(path)
    stored = spark.read.schema(ships.schema).parquet(path)
    new = built.select(*[F.col(c) if c in built.columns else F.lit(None).cast(t).alias(c)
                       for c, t in ((f.name, f.dataType) for f in stored.schema.fields)])
    append_new(new, path, ["mmsi"], ["mmsi"], unique=True)


def run_build_ships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vessel attributes from each mmsi's first cleaned report; new vessels are
    appended to a copy of the register, whose stored rows win."""
    clean, _ = cleaning.clean_reports(load(spark, data_dir, "ais_reports"))
    built = cut_lineage(dimensions.build_ships(clean), "built-ships")
    store_new_ships(spark, built, load(spark, data_dir, "ships"), f"{run_folder(spark, 'ships')}/ships")
    return built.select(*SHIP_OUTPUT)


def run_build_nav_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status dictionary extended with unseen report texts."""
    return dimensions.build_nav_status(load(spark, data_dir, "ais_reports"), load(spark, data_dir, "nav_status"))


def run_attach_ship_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw report with its register ship id (0 when unregistered)."""
    raw = load(spark, data_dir, "ais_reports").select("source_file", "row_index", "mmsi")
    return dimensions.attach_ship_keys(raw, load(spark, data_dir, "ships")).select(
        "source_file", "row_index", "mmsi", "ship_id")


def run_encode_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw report's status dictionary id and the feed's own code."""
    raw = load(spark, data_dir, "ais_reports").select(
        "source_file", "row_index", "navigational_status_text", "navigational_status")
    return dimensions.encode_status(raw, load(spark, data_dir, "nav_status")).select(
        "source_file", "row_index", "status_id", F.col("navigational_status").alias("feed_code"))


def run_source_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month named in each delivered file's name, or Unknown."""
    files = load(spark, data_dir, "ais_reports").select("source_file").distinct()
    return files.select("source_file", file_month(F.col("source_file")).alias("month"))


POINT_OUTPUT = ["ship_id", "timestamp", "mmsi", "latitude", "longitude", "speed_over_ground",
                "course_over_ground", "heading", "navigational_status", "destination"]


def reports_to_points(clean: DataFrame, ships: DataFrame, nav_status: DataFrame) -> DataFrame:
    """One point per (ship_id, timestamp) with ship and status ids resolved;
    among reports sharing a key the first by (source_file, row_index) wins."""
    keyed = dimensions.encode_status(dimensions.attach_ship_keys(clean, ships), nav_status)
    keyed = keyed.withColumn("navigational_status", F.col("status_id"))
    cols = POINT_OUTPUT + ["source_file", "row_index"]
    return first_per_key(keyed.select(*cols), ["ship_id", "timestamp"], ["source_file", "row_index"])


def ingest_points(spark: SparkSession, raw: DataFrame, ships: DataFrame, nav_status: DataFrame,
                  root: str) -> DataFrame:
    """The earlier ingest job: clean, resolve ids and append new points to
    ``<root>/points``; stored points win and a rerun adds nothing."""
    clean, _ = cleaning.clean_reports(raw)
    points = reports_to_points(clean, ships, nav_status).select(*POINT_OUTPUT)
    path = f"{root}/points"
    append_new(points, path, ["ship_id", "timestamp"], ["ship_id"])
    return spark.read.schema(points.schema).parquet(path)


def run_ingest_reports_to_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reports to stored points, one per vessel and second."""
    out = ingest_points(spark, load(spark, data_dir, "ais_reports"), load(spark, data_dir, "ships"),
                        load(spark, data_dir, "nav_status"), run_folder(spark, "points"))
    return out.select(*POINT_OUTPUT)
