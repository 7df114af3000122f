"""Incremental ingest: each delivery of report files joins the stored segments.

A data set keeps what each delivery brought in folders of its own:
``reports``, ``segments`` and ``resumed``, all under ``delivery=<name>``. The
last step of a delivery adds its name to the ``delivered`` table. Until then
nothing of it counts, so a delivery that stops half-way is simply run again,
and no stored file is ever changed.

Segments are cut by count, so a new report moves the boundaries after it, but
none before. A vessel's segments that end before its earliest new report stay as
stored; its track is resumed after them. ``resumed`` holds that earliest time
per vessel, and stored segments that end at or after it in older deliveries are
displaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatrack.functions.text import file_month
from seatrack.functions.times import year_month
from seatrack.operators import cleaning, dimensions, sequencing, trajectories
from seatrack.plans.common import load
from seatrack.plans.ingest import store_new_ships
from seatrack.plans.tracks import TRAJECTORY_OUTPUT
from seatrack.session import cut_lineage, run_folder
from seatrack.sources.tables import append_new, read_stored, without_stored


def _delivered(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """Rows of a table that finished deliveries stored, with their number."""
    done, rows = read_stored(spark, f"{root}/delivered"), read_stored(spark, f"{root}/{table}")
    if done is None or rows is None:
        return None
    return rows.join(done.select("delivery", "number"), "delivery")


def stored_segments(spark: SparkSession, root: str) -> DataFrame | None:
    """The current segments of a data set: those that no later delivery displaced."""
    segments, resumed = _delivered(spark, root, "segments"), _delivered(spark, root, "resumed")
    if segments is None:
        return None
    later = Window.partitionBy("mmsi").orderBy("number").rowsBetween(1, Window.unboundedFollowing)
    limits = resumed.select(F.col("mmsi").alias("_mmsi"), F.col("number").alias("_number"), F.min("from_dt").over(later).alias("_limit"))
    same = F.col("mmsi").eqNullSafe(F.col("_mmsi")) & (F.col("number") == F.col("_number"))
    return segments.join(limits, same).where("_limit IS NULL OR end_dt < _limit").drop("_mmsi", "_number", "_limit", "delivery", "number")


def _open_tracks(resumed: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Where each vessel's track goes on: the end of its last segment that stays,
    how many points at that very time the segments hold, and its open route."""
    if stored is None:
        return resumed.select(F.col("mmsi").alias("_mmsi"), F.lit(None).cast("timestamp").alias("_end"), F.lit(0).alias("_used"), F.lit(None).cast("timestamp").alias("_route_start"))
    kept = stored.join(resumed.select(F.col("mmsi").alias("_mmsi"), "from_dt"), F.col("mmsi").eqNullSafe(F.col("_mmsi"))).where("end_dt < from_dt")
    at_end = F.size(F.filter("timestamps", lambda t: t == F.col("end_dt")))
    ends = kept.groupBy("mmsi", "end_dt").agg(
        F.sum(at_end).alias("used"), F.max_by(F.struct("arrived", "route_start"), F.struct("start_dt", "segment_no")).alias("last"))
    last = ends.groupBy("mmsi").agg(F.max_by(F.struct("end_dt", "used", "last"), "end_dt").alias("l"))
    last = last.select(F.col("mmsi").alias("_of"), F.col("l.end_dt").alias("_end"), F.col("l.used").alias("_used"),
                       F.when(~F.col("l.last.arrived"), F.col("l.last.route_start")).alias("_route_start"))
    return (resumed.select(F.col("mmsi").alias("_mmsi")).join(last, F.col("_mmsi").eqNullSafe(F.col("_of")), "left")
            .select("_mmsi", "_end", F.coalesce("_used", F.lit(0)).alias("_used"), "_route_start"))


def _resumed_segments(reports: DataFrame, tracks: DataFrame, min_points: int) -> DataFrame:
    """Full segments of the reports after each vessel's last segment that stays."""
    reports = reports.select(*trajectories.TRACK_COLUMNS, "navigational_status_text")
    rest = (reports.join(tracks, F.col("mmsi").eqNullSafe(F.col("_mmsi"))).where("_end IS NULL OR timestamp >= _end"))
    numbered = sequencing.position(rest, ["mmsi"], trajectories.REPORT_ORDER, sequencing.hour_bucket("timestamp"))
    open_points = numbered.where("k >= _used").select(*reports.columns)
    cut = trajectories.segment_points(open_points, min_points=min_points, keep_tail=False)
    packed = trajectories.assemble_trajectories(cut, status_cols=("navigational_status_text",))
    packed = cut_lineage(packed.withColumn("id", F.xxhash64("mmsi", "start_dt")), "resumed-segments")
    flagged = trajectories.detect_arrivals(trajectories.flag_gaps(packed), status_col="navigational_status_text")
    routes = trajectories.assign_routes(flagged, order=["start_dt", "segment_no"])
    # The first route goes on with the one that was open, if any.
    starts = routes.groupBy(F.col("mmsi").alias("_key"), F.col("route_no").alias("_no")).agg(F.min("start_dt").alias("_first"))
    opened = tracks.select("_mmsi", F.col("_route_start").alias("_open"))
    starts = (starts.join(opened, F.col("_key").eqNullSafe(F.col("_mmsi")))
              .select("_key", "_no", F.coalesce(F.when(F.col("_no") == 0, F.col("_open")), F.col("_first")).alias("route_start")))
    out = routes.join(starts, F.col("mmsi").eqNullSafe(F.col("_key")) & (F.col("route_no") == F.col("_no")))
    return (out.withColumn("route_id", trajectories.route_key(F.col("mmsi"), F.col("route_start")))
            .drop("_key", "_no", "route_key", "route_no"))


def ingest_delivery(spark: SparkSession, raw: DataFrame, root: str, ships: DataFrame | None = None, min_points: int = 500) -> None:
    """Add a delivery of raw lines to the data set at ``root``.

    Lines that are stored already are ignored, so a repeated delivery adds
    nothing. Lines with unparsable times go to ``rejects`` and new vessels to
    ``ships``, which starts from the register given. One delivery runs at a time.
    """
    name = uuid.uuid4().hex
    clean, rejects = cleaning.split_timed(cut_lineage(cleaning.time_reports(raw), "timed-reports"))
    append_new(rejects, f"{root}/rejects", cleaning.LINE_KEY, cleaning.LINE_KEY, unique=True)
    known = _delivered(spark, root, "reports")
    fresh = clean if known is None else without_stored(clean, known, cleaning.LINE_KEY)
    fresh.write.partitionBy("year_month").parquet(f"{root}/reports/delivery={name}")
    fresh = spark.read.schema(clean.schema).parquet(f"{root}/reports/delivery={name}")
    if fresh.isEmpty():
        return
    built = cut_lineage(dimensions.build_ships(fresh), "built-ships")
    if ships is not None:
        store_new_ships(spark, built, ships, f"{root}/ships")
    else:
        append_new(built, f"{root}/ships", ["mmsi"], ["mmsi"], unique=True)

    resumed = cut_lineage(fresh.groupBy("mmsi").agg(F.min("timestamp").alias("from_dt")), "resumed")
    tracks = cut_lineage(_open_tracks(resumed, stored_segments(spark, root)), "open-tracks")
    reports = fresh if known is None else known.select(*fresh.columns).unionByName(fresh)
    # Months before all open tracks aren't read; a vessel without a stored segment needs them all.
    first_month = tracks.agg(F.min(F.coalesce(year_month(F.col("_end")), F.lit("")))).first()[0]
    reports = reports.where(F.col("year_month") >= first_month)
    _resumed_segments(reports, tracks, min_points).write.partitionBy("year_month").parquet(f"{root}/segments/delivery={name}")
    resumed.write.parquet(f"{root}/resumed/delivery={name}")
    done = read_stored(spark, f"{root}/delivered")
    number = 0 if done is None else done.agg(F.max("number")).first()[0] + 1
    spark.range(1).select(F.lit(name).alias("delivery"), F.lit(number).alias("number")).coalesce(1).write.mode("append").parquet(f"{root}/delivered")


def run_ingest_new_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored segments after the files of each month arrived as one delivery."""
    raw, ships, root = load(spark, data_dir, "ais_reports"), load(spark, data_dir, "ships"), run_folder(spark, "deliveries")
    month = file_month(F.col("source_file"))
    months = sorted(r[0] for r in raw.select(month).distinct().collect())  # "Unknown" sorts last
    for one in months:
        ingest_delivery(spark, raw.where(month == one), root, ships)
    return stored_segments(spark, root).select(*TRAJECTORY_OUTPUT)
