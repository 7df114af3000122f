"""Who sent a report: the versions of each vessel's identity data, and vessels that
send under the same identity told apart by their tracks."""

from __future__ import annotations

from collections.abc import Iterator
from math import asin, cos, radians, sin, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatrack.functions.geometry import EARTH_RADIUS_M, haversine_m, point
from seatrack.operators import cleaning, sequencing
from seatrack.operators.trajectories import REPORT_ORDER
from seatrack.plans.common import load
from seatrack.plans.ingest import CLEAN_REPORTS_SQL
from seatrack.session import cut_lineage

IDENTITY = ["imo", "ship_name", "type_of_ship"]


def vessel_history(clean: DataFrame) -> DataFrame:
    """One row per version of a vessel's identity data, with its dates.

    A new version begins when a report gives another imo, name or ship type than the
    last one known. Case and white space make no difference; a value that is missing, or
    given for the first time, changes nothing.
    """
    def tidy(name: str) -> F.Column:
        text = F.trim(F.regexp_replace(F.upper(name), r"\s+", " "))
        return F.when(text != "", text).alias(name)
    rows = cut_lineage(clean.where("mmsi IS NOT NULL").select("mmsi", *REPORT_ORDER, tidy("imo"), tidy("ship_name"), "type_of_ship"), "identities")
    day = sequencing.day_bucket("timestamp")
    rows = sequencing.last_known(rows, ["mmsi"], REPORT_ORDER, day, IDENTITY)
    changed = F.lit(False)
    for name in IDENTITY:
        changed = changed | F.coalesce(F.col(name) != F.col(f"last_{name}"), F.lit(False))
    rows = cut_lineage(rows.select("mmsi", *REPORT_ORDER, changed.alias("changed"), *(F.coalesce(n, f"last_{n}").alias(n) for n in IDENTITY)), "changes")
    rows = sequencing.running_total(rows, ["mmsi"], REPORT_ORDER, day, F.col("changed").cast("int"), "before", include_current=True)
    # Within a version each value is either not known yet or always the same.
    versions = rows.groupBy("mmsi", (F.col("before") + 1).alias("version")).agg(
        *(F.max(n).alias(n) for n in IDENTITY), F.to_date(F.min("timestamp")).alias("valid_from"), F.count("*").alias("reports"))
    following = F.lead("valid_from").over(Window.partitionBy("mmsi").orderBy("version"))
    return versions.select("mmsi", "version", *IDENTITY, "valid_from", F.coalesce(following, F.lit("9999-12-31").cast("date")).alias("valid_to"), "reports")


def run_vessel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each reporting vessel's identity data."""
    return vessel_history(cleaning.clean_reports(load(spark, data_dir, "ais_reports"))[0])


VESSEL_HISTORY_SQL = rf"""
WITH c AS (
  SELECT mmsi, timestamp, source_file, row_index, type_of_ship,
         nullif(trim(regexp_replace(upper(imo), '\s+', ' ', 'g')), '') AS imo, nullif(trim(regexp_replace(upper(ship_name), '\s+', ' ', 'g')), '') AS ship_name
  FROM ({CLEAN_REPORTS_SQL}) WHERE mmsi IS NOT NULL
), l AS (
  SELECT *, last_value(imo IGNORE NULLS) OVER w AS i, last_value(ship_name IGNORE NULLS) OVER w AS s, last_value(type_of_ship IGNORE NULLS) OVER w AS t
  FROM c WINDOW w AS (PARTITION BY mmsi ORDER BY timestamp, source_file, row_index ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), v AS (
  SELECT *, 1 + sum(CASE WHEN imo != i OR ship_name != s OR type_of_ship != t THEN 1 ELSE 0 END)
                OVER (PARTITION BY mmsi ORDER BY timestamp, source_file, row_index) AS version
  FROM l
), g AS (
  SELECT mmsi, CAST(version AS BIGINT) AS version, arg_max_null(coalesce(imo, i), (timestamp, source_file, row_index)) AS imo,
         arg_max_null(coalesce(ship_name, s), (timestamp, source_file, row_index)) AS ship_name,
         arg_max_null(coalesce(type_of_ship, t), (timestamp, source_file, row_index)) AS type_of_ship,
         CAST(min(timestamp) AS DATE) AS valid_from, count(*) AS reports
  FROM v GROUP BY ALL
)
SELECT mmsi, version, imo, ship_name, type_of_ship, valid_from,
       coalesce(lead(valid_from) OVER (PARTITION BY mmsi ORDER BY version), DATE '9999-12-31') AS valid_to, reports
FROM g
"""

#: A report belongs to a track if it lies within this distance plus what this speed covers in the time between.
SLACK_M, TOP_KNOTS = 1000.0, 60.0
_M_PER_US = TOP_KNOTS * 1852 / 3_600_000_000


def _metres(lon_a: float, lat_a: float, lon_b: float, lat_b: float) -> float:
    a, b = radians(lat_a), radians(lat_b)
    half = sin((b - a) / 2) ** 2 + cos(a) * cos(b) * sin((radians(lon_b) - radians(lon_a)) / 2) ** 2
    return 2 * EARTH_RADIUS_M * asin(min(1.0, sqrt(half)))


def _follow_tracks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the tracks of reports that come in order of vessel and time. Only the
    latest report of each track of the present vessel is held."""
    vessel, tracks = None, []
    for batch in batches:
        numbers = []
        for mmsi, us, lon, lat, *before in zip(*(batch.column(c).to_pylist() for c in ("mmsi", "us", "longitude", "latitude", "prev_us", "prev_longitude", "prev_latitude"))):
            if mmsi != vessel:
                vessel, tracks = mmsi, [tuple(before)]
            reach = [(_metres(x, y, lon, lat), k) for k, (t, x, y) in enumerate(tracks)]
            fitting = [(d, k) for d, k in reach if d <= SLACK_M + _M_PER_US * (us - tracks[k][0])]
            k = min(fitting)[1] if fitting else len(tracks)
            tracks[k:k + 1] = [(us, lon, lat)]
            numbers.append(k + 1)
        columns = [batch.column(c) for c in ("source_file", "row_index", "mmsi", "timestamp", "latitude", "longitude")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(numbers, pa.int64())], ["source_file", "row_index", "mmsi", "timestamp", "latitude", "longitude", "track_no"])


def separate_identities(clean: DataFrame) -> DataFrame:
    """Each report with the number of its track among those of its mmsi.

    A report joins the nearest track that it can have come from, or starts a new one.
    Up to the first report that can't follow the one before, a vessel has one track; these
    reports, nearly all, are numbered at once. Only the rest of such a vessel's reports is
    followed one by one, as each choice depends on those before.
    Reports without a vessel or a valid position are left out.
    """
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180) & F.col("mmsi").isNotNull()
    rows = cut_lineage(clean.where(valid).select("source_file", "row_index", "mmsi", "timestamp", "latitude", "longitude", F.unix_micros("timestamp").alias("us")), "positions")
    rows = cut_lineage(sequencing.neighbours(rows, ["mmsi"], REPORT_ORDER, sequencing.hour_bucket("timestamp"), ["us", "longitude", "latitude"], nxt=False), "followed")
    metres = haversine_m(point("prev_longitude", "prev_latitude"), point("longitude", "latitude"))
    # A millimetre to spare: the exact choice is made when the tracks are followed.
    jumps = rows.where(metres > SLACK_M - 0.001 + _M_PER_US * (F.col("us") - F.col("prev_us")))
    first = jumps.groupBy("mmsi").agg(F.min(F.struct(*REPORT_ORDER)).alias("first"))
    rows = rows.join(first, "mmsi", "left").withColumn("mixed", F.coalesce(F.struct(*REPORT_ORDER) >= F.col("first"), F.lit(False))).drop("first")
    out = ["source_file", "row_index", "mmsi", "timestamp", "latitude", "longitude"]
    kind = "source_file string, row_index long, mmsi string, timestamp timestamp, latitude double, longitude double, track_no long"
    mixed = rows.where("mixed").repartition("mmsi").sortWithinPartitions("mmsi", *REPORT_ORDER).mapInArrow(_follow_tracks, kind)
    return rows.where("NOT mixed").select(*out, F.lit(1).cast("long").alias("track_no")).unionByName(mixed)


def run_separate_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The track of each cleaned report among those sent under its identity."""
    return separate_identities(cleaning.clean_reports(load(spark, data_dir, "ais_reports"))[0])
