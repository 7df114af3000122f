"""Voyage detection rules over stored points.

Points carry a dictionary status id; rules work on the status text (joined
from the status dictionary, null for 0 or an unknown id). Every rule needs
each vessel's points in time order; the previous and next point come from
``seatrack.operators.sequencing.neighbours``, which stays parallel for a
vessel with a very long history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatrack.functions.geometry import point
from seatrack.functions.status import MOVING, STATIONARY, status_by_report, status_by_speed
from seatrack.operators import sequencing
from seatrack.operators.dimensions import decode_status

VOYAGE_COLUMNS = ["ship_id", "start_dt", "end_dt", "origin", "destination"]


def with_status_text(points: DataFrame, nav_status: DataFrame) -> DataFrame:
    """Points with ``status`` (text of the stored id) and ``geom`` (point)."""
    p = decode_status(points, nav_status, "navigational_status", "status")
    return p.withColumn("geom", point("longitude", "latitude"))


def _hour(ts: str = "timestamp"):
    return sequencing.hour_bucket(ts)


def voyages_by_state(points: DataFrame, moving: list[str] = ("Engine", "Sailing"),
                     threshold: float = 0.1) -> DataFrame:
    """Open/close state machine per vessel.

    A start row is moving after not moving, or faster than ``threshold``
    after not faster (before the first point: not moving, speed 0). An end
    row is not moving or not faster than the threshold; null comparisons are
    false. Start is tested first, so one row can open and close a voyage.
    Every end row leaves the machine closed, so a voyage is, within the rows
    after an end row up to the next end row, the first start row and that
    end row. A voyage still open after the last point is not emitted.
    """
    p = points.select("ship_id", "timestamp", "status", "speed_over_ground")
    is_moving = F.coalesce(F.col("status").isin(*moving), F.lit(False))
    p = p.withColumn("_moving", is_moving)
    n = sequencing.neighbours(p, ["ship_id"], ["timestamp"], _hour(), ["_moving", "speed_over_ground"], nxt=False)
    first = F.col("prev__moving").isNull()
    prev_moving = F.when(first, F.lit(False)).otherwise(F.col("prev__moving"))
    prev_speed = F.when(first, F.lit(0.0)).otherwise(F.col("prev_speed_over_ground"))
    v = F.col("speed_over_ground")
    start = (F.col("_moving") & ~prev_moving) | F.coalesce((v > threshold) & (prev_speed <= threshold), F.lit(False))
    end = ~F.col("_moving") | F.coalesce(v <= threshold, F.lit(False))
    flagged = n.withColumns({"_start": start, "_end": end})
    grouped = sequencing.running_total(flagged, ["ship_id"], ["timestamp"], _hour(),
                                       F.col("_end").cast("int"), "_closed_before")
    return (grouped.groupBy("ship_id", "_closed_before")
            .agg(F.min(F.when(F.col("_start"), F.col("timestamp"))).alias("start_dt"),
                 F.max(F.when(F.col("_end"), F.col("timestamp"))).alias("end_dt"))
            .where(F.col("start_dt").isNotNull() & F.col("end_dt").isNotNull())
            .select("ship_id", "start_dt", "end_dt"))


def voyages_by_slow_points(points: DataFrame, moving: list[str] = tuple(MOVING),
                           threshold: float = 0.3) -> DataFrame:
    """Voyage starts among slow reports.

    Among points slower than ``threshold`` (in time order per vessel), a
    moving status followed by a non-null, non-moving one starts a voyage
    that ends at that next slow report. The destination is the position of
    the vessel's next voyage start. Voyages without an end time or
    destination are dropped.
    """
    slow = points.where(F.col("speed_over_ground") < threshold).select("ship_id", "timestamp", "status", "geom")
    n = sequencing.neighbours(slow, ["ship_id"], ["timestamp"], _hour(), ["timestamp", "status"], prev=False)
    starts = n.where(F.col("status").isin(*moving) & F.col("next_status").isNotNull()
                     & ~F.col("next_status").isin(*moving))
    starts = starts.select("ship_id", "timestamp", F.col("next_timestamp").alias("end_dt"), "geom")
    m = sequencing.neighbours(starts, ["ship_id"], ["timestamp"], sequencing.day_bucket("timestamp"),
                              ["geom"], prev=False)
    return (m.select("ship_id", F.col("timestamp").alias("start_dt"), "end_dt",
                     F.col("geom").alias("origin"), F.col("next_geom").alias("destination"))
            .where(F.col("end_dt").isNotNull() & F.col("destination").isNotNull()))


def voyages_by_status_change(points: DataFrame, threshold: float = 0.3,
                             report_threshold: float = 0.2) -> DataFrame:
    """Intervals starting where a slow vessel's validated status enters or
    leaves Engine (second rule set), each ending at the next slow report."""
    slow = points.where(F.col("speed_over_ground") < threshold)
    slow = slow.withColumn("_engine", status_by_report(F.col("status"), F.col("speed_over_ground"),
                                                      report_threshold) == "Engine")
    slow = slow.select("ship_id", "timestamp", "geom", "_engine")
    n = sequencing.neighbours(slow, ["ship_id"], ["timestamp"], _hour(), ["_engine", "timestamp", "geom"])
    prev_engine = F.coalesce(F.col("prev__engine"), F.lit(False))
    return (n.where((F.col("_engine") != prev_engine) & F.col("next_timestamp").isNotNull())
            .select("ship_id", F.col("timestamp").alias("start_dt"), F.col("next_timestamp").alias("end_dt"),
                    F.col("geom").alias("origin"), F.col("next_geom").alias("destination")))


def voyages_missing_data(points: DataFrame, min_gap_minutes: int = 30, threshold: float = 0.5) -> DataFrame:
    """Status changes between Engine and a stop (either way, first rule set)
    followed by a silence of at least ``min_gap_minutes`` before the next report."""
    p = points.withColumn("_s", status_by_speed(F.col("status"), F.col("speed_over_ground"), threshold))
    p = p.select("ship_id", "timestamp", "geom", "_s")
    n = sequencing.neighbours(p, ["ship_id"], ["timestamp"], _hour(), ["_s", "timestamp", "geom"])
    s, ps = F.col("_s"), F.col("prev__s")
    change = (s != ps) & (((s == "Engine") & ps.isin(*STATIONARY)) | ((ps == "Engine") & s.isin(*STATIONARY)))
    silent = (F.unix_micros("next_timestamp") - F.unix_micros("timestamp")) >= min_gap_minutes * 60_000_000
    return (n.where(change & silent)
            .select("ship_id", F.col("timestamp").alias("start_dt"), F.col("next_timestamp").alias("end_dt"),
                    F.col("geom").alias("origin"), F.col("next_geom").alias("destination")))
