"""Points within voyage intervals: a bucketed interval join.

Each interval is listed once per day bucket it overlaps and each point once,
in its own bucket; an equi-join on (vessel, bucket) followed by the exact
time comparison then finds every (interval, point) pair. A vessel's long
history is split across many (vessel, day) keys instead of one, and no
interval is compared with points of days it does not cover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatrack.functions.geometry import point


def _day(ts) -> F.Column:
    return F.date_trunc("day", ts)


def points_in_intervals(intervals: DataFrame, points: DataFrame, key: str = "ship_id",
                        start: str = "start_dt", end: str = "end_dt", closed_end: bool = True,
                        point_cols: list[str] = ("timestamp", "latitude", "longitude", "speed_over_ground")
                        ) -> DataFrame:
    """Pairs of interval rows and points of the same vessel with
    ``start <= timestamp <= end`` (``< end`` when not ``closed_end``).
    The point columns come back prefixed ``p_``."""
    days = F.sequence(_day(F.col(start)), _day(F.col(end)), F.expr("INTERVAL 1 DAY"))
    iv = intervals.withColumn("_day", F.explode(days))
    pts = points.select(F.col(key).alias("_pkey"), *[F.col(c).alias(f"p_{c}") for c in point_cols])
    pts = pts.withColumn("_pday", _day(F.col("p_timestamp")))
    cond = (iv[key] == pts["_pkey"]) & (iv["_day"] == pts["_pday"]) & (pts["p_timestamp"] >= iv[start])
    cond = cond & ((pts["p_timestamp"] <= iv[end]) if closed_end else (pts["p_timestamp"] < iv[end]))
    return iv.join(pts, cond).drop("_day", "_pkey", "_pday")


def voyage_points(voyages: DataFrame, points: DataFrame, voyage_id: int | None = None) -> DataFrame:
    """Each voyage's points in its closed interval (optionally one voyage)."""
    if voyage_id is not None:
        voyages = voyages.where(F.col("voyage_id") == voyage_id)
    pairs = points_in_intervals(voyages.select("voyage_id", "ship_id", "start_dt", "end_dt"), points)
    return pairs.select("voyage_id", "ship_id", F.col("p_timestamp").alias("timestamp"),
                        F.col("p_latitude").alias("latitude"), F.col("p_longitude").alias("longitude"),
                        F.col("p_speed_over_ground").alias("speed_over_ground"))


def voyage_point_counts(voyages: DataFrame, points: DataFrame) -> DataFrame:
    """Number of points in each voyage's closed interval, 0 when none."""
    counts = (points_in_intervals(voyages.select("voyage_id", "ship_id", "start_dt", "end_dt"), points,
                                  point_cols=["timestamp"])
              .groupBy("voyage_id").agg(F.count(F.lit(1)).alias("point_count")))
    return (voyages.select("voyage_id").join(counts, "voyage_id", "left")
            .select("voyage_id", F.coalesce(F.col("point_count"), F.lit(0)).cast("long").alias("point_count")))


def voyage_lines(voyages: DataFrame, points: DataFrame) -> DataFrame:
    """Each voyage's time-ordered line of its points; origin to destination
    (or just origin) when it has none."""
    pairs = points_in_intervals(voyages.select("voyage_id", "ship_id", "start_dt", "end_dt"), points,
                                point_cols=["timestamp", "latitude", "longitude"])
    lines = (pairs.groupBy("voyage_id")
             .agg(F.array_sort(F.collect_list(F.struct(
                 F.col("p_timestamp").alias("t"), point("p_longitude", "p_latitude").alias("p")))).alias("_pts"))
             .select("voyage_id", F.transform("_pts", lambda x: x["p"]).alias("_line"),
                     F.size("_pts").cast("long").alias("_n")))
    v = voyages.select("voyage_id", "origin", "destination").join(lines, "voyage_id", "left")
    fallback = F.when(F.col("destination").isNull(), F.array("origin")).otherwise(F.array("origin", "destination"))
    return v.select("voyage_id", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("point_count"),
                    F.when(F.col("_n").isNull(), fallback).otherwise(F.col("_line")).alias("line"))


RESOLUTIONS = [("1min", 1), ("5min", 5), ("30min", 30), ("1hr", 60)]


def bucket_start(ts: F.Column, minutes: int) -> F.Column:
    """Start of the ``minutes``-wide bucket within the hour holding ``ts``."""
    hour = F.date_trunc("hour", ts)
    if minutes == 60:
        return hour
    return hour + F.make_dt_interval(F.lit(0), F.lit(0), (F.floor(F.minute(ts) / minutes) * minutes).cast("int"))


def resample_voyages(voyages: DataFrame, points: DataFrame,
                     resolutions: list[tuple[str, int]] = (("5min", 5),), tag: bool = False) -> DataFrame:
    """Mean latitude, longitude and speed per voyage and time bucket.

    All resolutions are computed from one join and one aggregation: each
    point is listed once per resolution with its bucket start.
    """
    pairs = points_in_intervals(voyages.select("voyage_id", "ship_id", "start_dt", "end_dt"), points)
    buckets = F.array(*[F.struct(F.lit(label).alias("resolution_type"),
                                 bucket_start(F.col("p_timestamp"), m).alias("bucket_start"))
                        for label, m in resolutions])
    b = pairs.withColumn("_b", F.explode(buckets)).select(
        "voyage_id", F.col("_b")["resolution_type"].alias("resolution_type"),
        F.col("_b")["bucket_start"].alias("bucket_start"), "p_latitude", "p_longitude", "p_speed_over_ground")
    out = b.groupBy("resolution_type", "voyage_id", "bucket_start").agg(
        F.avg("p_latitude").alias("mean_lat"), F.avg("p_longitude").alias("mean_lon"),
        F.avg("p_speed_over_ground").alias("mean_sog"), F.count(F.lit(1)).alias("points"))
    return out if tag else out.drop("resolution_type")
