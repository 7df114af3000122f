"""Trajectory segments: cutting tracks, packing points, gaps, arrivals, routes.

A segment is a run of consecutive reports of one vessel packed into one row
with index-aligned arrays. Cutting is count based (``min_points + 1`` points
per segment) in event-time order, so the result does not depend on how the
input was split into files. Per-vessel ordering uses the bucketed helpers of
``seatrack.operators.sequencing`` so a vessel with a huge history is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatrack.functions import times
from seatrack.functions.geometry import line_bounds
from seatrack.operators import sequencing

REPORT_ORDER = ["timestamp", "source_file", "row_index"]
SEGMENT_ORDER = ["start_dt", "id"]
# What a packed segment needs of each report. Numbering writes the reports once, so
# select these first where the others aren't used.
TRACK_COLUMNS = ["mmsi", *REPORT_ORDER, "longitude", "latitude", "speed_over_ground", "course_over_ground", "heading"]
DAY_US = 86_400_000_000
STATIONARY_CODES = [1, 5]
STATIONARY_TEXTS = ["Anchor", "Moored"]


def segment_points(clean: DataFrame, min_points: int = 500, keep_tail: bool = False,
                   key: str = "mmsi", order: list[str] = REPORT_ORDER) -> DataFrame:
    """Number each vessel's reports ``k = 0, 1, ...`` in event-time order and
    cut them into segments of ``min_points + 1`` points (``segment_no = k div
    (min_points + 1)``). Without ``keep_tail`` a vessel's last, shorter segment
    is left out."""
    size = min_points + 1
    numbered = sequencing.position_in_range(clean, key, order, out="k", total="_n")
    numbered = numbered.withColumn("segment_no", F.floor(F.col("k") / size).cast("long"))
    if not keep_tail:
        numbered = numbered.where(F.col("segment_no") < F.floor(F.col("_n") / size))
    return numbered.drop("_n")


def _field(name: str):
    return lambda p: p[name]


def _array_of(points: Column, field: str, present: bool, dtype: T.DataType) -> Column:
    if not present:
        return F.lit(None).cast(T.ArrayType(dtype))
    return F.transform(points, _field(field))


def assemble_trajectories(segmented: DataFrame, key: str = "mmsi",
                          status_cols: tuple[str, ...] = ("navigational_status_text",),
                          with_bounds: bool = True) -> DataFrame:
    """One row per (vessel, segment_no): first and last time and point, count,
    duration, the line and the aligned per-point arrays.

    A motion column missing from the input gives a null array; null values
    stay as null elements. Bounds columns (min/max lon and lat) let searches
    prune by plain column filters that reach the Parquet scan.
    """
    motion = {"speed_over_ground": T.DoubleType(), "course_over_ground": T.DoubleType(),
              "heading": T.DoubleType()}
    status_cols = tuple(c for c in status_cols if c in segmented.columns)
    fields = [F.col("k"), F.col("timestamp").alias("ts"),
              F.col("longitude").alias("lon"), F.col("latitude").alias("lat")]
    fields += [F.col(c) for c in motion if c in segmented.columns]
    fields += [F.col(c) for c in status_cols]
    grouped = segmented.groupBy(key, "segment_no").agg(
        F.array_sort(F.collect_list(F.struct(*fields))).alias("_pts"))
    pts = F.col("_pts")
    coords = F.transform(pts, lambda p: F.struct(p["lon"].alias("lon"), p["lat"].alias("lat")))
    n = F.size(pts)
    first, last = F.get(pts, 0), F.get(pts, n - 1)
    cols = {
        key: F.col(key), "segment_no": F.col("segment_no"),
        "start_dt": first["ts"], "end_dt": last["ts"],
        "origin": F.get(coords, 0), "destination": F.get(coords, n - 1),
        "count": n.cast("int"),
        "duration_seconds": times.whole_seconds_between(first["ts"], last["ts"]),
        "coordinates": coords,
        "timestamps": F.transform(pts, lambda p: p["ts"]),
    }
    for c, dtype in motion.items():
        cols[c] = _array_of(pts, c, c in segmented.columns, dtype)
    for c in status_cols:
        cols[c] = F.transform(pts, _field(c))
    out = grouped.select(*[v.alias(k) for k, v in cols.items()])
    if with_bounds:
        b = line_bounds(F.col("coordinates"))
        out = out.withColumns(dict(zip(["min_lon", "min_lat", "max_lon", "max_lat"], b)))
    return out.withColumn("year_month", times.year_month(F.col("start_dt")))


def gap_indices(ts: Column, min_us: int) -> Column:
    """0-based positions of the elements that follow a gap longer than ``min_us``."""
    def after_gap(t, i):
        prev = F.get(ts, i - 1)
        return F.when((i > 0) & (F.unix_micros(t) - F.unix_micros(prev) > F.lit(min_us)), i)
    return F.filter(F.transform(ts, after_gap), lambda x: x.isNotNull())


def flag_gaps(traj: DataFrame, day_gap_days: int = 1, month_gap_days: int = 27) -> DataFrame:
    """Add ``missing_data`` and its JSON detail ``missing_data_info``.

    The detail lists the positions after gaps over ``month_gap_days`` and then
    those after gaps over ``day_gap_days`` (so a long gap appears twice), and
    names the larger size class. No gap gives ``{}``. Both limits are strict.
    """
    long_gaps = gap_indices(F.col("timestamps"), month_gap_days * DAY_US)
    day_gaps = gap_indices(F.col("timestamps"), day_gap_days * DAY_US)
    info = F.to_json(F.struct(
        F.concat(long_gaps, day_gaps).alias("indices"),
        F.when(F.size(long_gaps) > 0, F.lit(f"more than {month_gap_days} day"))
        .otherwise(F.lit("more than a day")).alias("gap_duration")))
    has_gap = F.coalesce(F.size(day_gaps) > 0, F.lit(False))
    return traj.withColumns({"missing_data": has_gap,
                             "missing_data_info": F.when(has_gap, info).otherwise(F.lit("{}"))})


def _array_mode(values: Column) -> Column:
    """Most frequent non-null element, ties to the smallest; null when none."""
    distinct = F.array_distinct(F.filter(values, lambda x: x.isNotNull()))
    counted = F.transform(distinct, lambda v: F.struct(
        (-F.size(F.filter(values, lambda x: x == v))).alias("neg_count"), v.alias("value")))
    return F.get(F.array_sort(counted), 0)["value"]


def _array_mean(values: Column) -> Column:
    """Mean of the non-null elements; null when there are none."""
    kept = F.filter(values, lambda x: x.isNotNull())
    total = F.aggregate(kept, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(kept) > 0, total / F.size(kept))


def detect_arrivals(traj: DataFrame, status_col: str = "navigational_status",
                    stationary: list | None = None, stop_speed: float = 0.3,
                    moving_speed: float = 1.5, window: int = 10, tail: int = 20,
                    out: str = "arrived") -> DataFrame:
    """Add ``arrived``: moving in the middle of the segment and stopped at its end.

    The middle is positions ``[n div 2 - window, n div 2 + window)`` clipped to
    the array and the tail the last ``tail`` positions. The middle must have a
    non-stationary modal status and mean speed above ``moving_speed``; the tail
    a stationary modal status and mean speed below ``stop_speed``. Modes skip
    nulls and break ties to the smallest value; means skip nulls and a missing
    mean fails. Stationary defaults to feed codes 1 and 5, or the texts
    Anchor and Moored for a text status column.
    """
    if stationary is None:
        is_text = isinstance(traj.schema[status_col].dataType.elementType, T.StringType)
        stationary = STATIONARY_TEXTS if is_text else STATIONARY_CODES
    status, speed = F.col(status_col), F.col("speed_over_ground")
    n = F.size(F.col("timestamps"))
    lo = F.greatest(F.floor(n / 2) - window, F.lit(0)).cast("int")
    hi = F.least(F.floor(n / 2) + window, n).cast("int")
    mid_len = F.greatest(hi - lo, F.lit(0))
    t_lo = F.greatest(n - tail, F.lit(0)).cast("int")
    t_len = (n - t_lo).cast("int")

    def safe_slice(arr, start, length, dtype):
        return F.when(length > 0, F.slice(arr, start + 1, F.greatest(length, F.lit(1)))).otherwise(
            F.array().cast(T.ArrayType(dtype)))

    st_type = traj.schema[status_col].dataType.elementType
    mid_status = _array_mode(safe_slice(status, lo, mid_len, st_type))
    tail_status = _array_mode(safe_slice(status, t_lo, t_len, st_type))
    mid_speed = _array_mean(safe_slice(speed, lo, mid_len, T.DoubleType()))
    tail_speed = _array_mean(safe_slice(speed, t_lo, t_len, T.DoubleType()))
    stat = F.array(*[F.lit(v) for v in stationary])
    mid_moving = ~F.coalesce(F.array_contains(stat, mid_status), F.lit(False))
    tail_stopped = F.coalesce(F.array_contains(stat, tail_status), F.lit(False))
    arrived = (mid_moving & (mid_speed > moving_speed) & tail_stopped & (tail_speed < stop_speed))
    return traj.withColumn(out, F.coalesce(speed.isNotNull() & arrived, F.lit(False)))


def route_key(vessel: Column, start: Column) -> Column:
    return F.concat(vessel, F.lit("_"), F.date_format(start, "yyyy-MM-dd HH:mm:ss"))


def assign_routes(traj: DataFrame, arrived_col: str = "arrived", key: str = "mmsi",
                  order: list[str] = SEGMENT_ORDER) -> DataFrame:
    """Add ``route_no`` and ``route_key``: consecutive segments of a vessel
    share a route up to and including one that arrives.

    ``route_no`` counts the vessel's arriving segments strictly before this
    one; ``route_key`` is the mmsi, '_' and the start time of the route's first
    segment, or null for a null mmsi.
    """
    numbered = sequencing.running_total(traj, [key], order, sequencing.day_bucket(order[0]),
                                        F.col(arrived_col).cast("int"), "route_no")
    starts = (numbered.groupBy(F.col(key).alias("_key"), F.col("route_no").alias("_no"))
              .agg(F.min(order[0]).alias("_route_start")))
    out = numbered.join(starts, F.col(key).eqNullSafe(F.col("_key")) & (F.col("route_no") == F.col("_no")))
    return out.withColumn("route_key", route_key(F.col(key), F.col("_route_start"))).drop("_key", "_no", "_route_start")


def merge_routes(traj: DataFrame, route_col: str = "route_id", key: str = "mmsi") -> DataFrame:
    """One row per route: the segments' lines and timestamps concatenated in
    (start_dt, id) order, the first start and origin, the last end and
    destination, the number of segments and the total point count."""
    seg = F.struct("start_dt", "id", "end_dt", "origin", "destination", "count", "coordinates", "timestamps")
    g = traj.groupBy(key, route_col).agg(F.array_sort(F.collect_list(seg)).alias("_s"))
    s = F.col("_s")
    n = F.size(s)
    return g.select(
        key, route_col,
        F.get(s, 0)["start_dt"].alias("start_dt"), F.get(s, n - 1)["end_dt"].alias("end_dt"),
        F.get(s, 0)["origin"].alias("origin"), F.get(s, n - 1)["destination"].alias("destination"),
        n.cast("long").alias("segments"),
        F.aggregate(s, F.lit(0).cast("long"), lambda acc, x: acc + x["count"]).alias("count"),
        F.flatten(F.transform(s, lambda x: x["coordinates"])).alias("coordinates"),
        F.flatten(F.transform(s, lambda x: x["timestamps"])).alias("timestamps"))


def gap_report(points: DataFrame, key: str = "ship_id", day_gap_days: int = 1,
               month_gap_days: int = 27) -> DataFrame:
    """One row per reporting gap over ``day_gap_days`` per vessel, across
    segment boundaries: both times, ``day`` or ``month`` and the seconds."""
    n = sequencing.neighbours(points.select(key, "mmsi", "timestamp"), [key], ["timestamp"],
                              sequencing.hour_bucket("timestamp"), ["timestamp"], nxt=False)
    diff = F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")
    return (n.where(diff > day_gap_days * DAY_US)
            .select(key, "mmsi", F.col("prev_timestamp").alias("gap_start"),
                    F.col("timestamp").alias("gap_end"),
                    F.when(diff > month_gap_days * DAY_US, "month").otherwise("day").alias("gap_type"),
                    F.floor(diff / 1_000_000).cast("long").alias("gap_seconds")))


def positions_in_silences(points: DataFrame, least_minutes: int = 30, most_hours: int = 24, step_minutes: int = 5) -> DataFrame:
    """Positions on the straight line between two consecutive reports of a vessel, at
    every full ``step_minutes`` of the UTC clock strictly between them.

    Only silences of ``least_minutes`` to ``most_hours`` (both included) are filled;
    longer ones are missing data. Reports without a valid position are left out first.
    """
    minute = 60_000_000
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)  # NaN counts as larger
    n = sequencing.neighbours(points.where(valid).select("mmsi", "timestamp", "ship_id", "latitude", "longitude"), ["mmsi"], ["timestamp", "ship_id"],
                              sequencing.day_bucket("timestamp"), ["timestamp", "latitude", "longitude"], prev=False)
    start, end, step = F.unix_micros("timestamp"), F.unix_micros("next_timestamp"), step_minutes * minute
    n = n.where((end - start).between(least_minutes * minute, most_hours * 60 * minute))
    n = n.withColumn("_mark", F.explode(F.sequence(F.floor(start / step) + 1, F.ceil(end / step) - 1))).withColumn("_us", F.col("_mark") * step)
    share = (F.col("_us") - start) / (end - start)

    def between(a: str) -> Column:
        one, two = F.col(a), F.col(f"next_{a}")
        return F.greatest(F.least(one, two), F.least(F.greatest(one, two), one + (two - one) * share)).alias(a)
    return n.select("mmsi", F.timestamp_micros("_us").alias("timestamp"), between("latitude"), between("longitude"),
                    F.col("timestamp").alias("silence_start"), F.col("next_timestamp").alias("silence_end"))


def point_legs(points: DataFrame, key: str = "ship_id") -> DataFrame:
    """One row per consecutive pair of a vessel's points: both times, the
    two-point line and the first point's motion values."""
    from seatrack.functions.geometry import point
    base = points.select(key, "timestamp", point("longitude", "latitude").alias("p"),
                         "speed_over_ground", "course_over_ground", "heading", "navigational_status")
    n = sequencing.neighbours(base, [key], ["timestamp"], sequencing.hour_bucket("timestamp"),
                              ["timestamp", "p"], prev=False)
    return (n.where(F.col("next_timestamp").isNotNull())
            .select(key, F.col("timestamp").alias("start_dt"), F.col("next_timestamp").alias("end_dt"),
                    F.array("p", "next_p").alias("line"),
                    "speed_over_ground", "course_over_ground", "heading", "navigational_status"))
