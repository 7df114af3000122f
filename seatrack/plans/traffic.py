"""Traffic studies: density per grid cell, meetings at sea, complete voyages from
port to port, and how far stored voyages can be trusted."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatrack.functions.geometry import EARTH_RADIUS_M, haversine_m, point
from seatrack.operators import intervals, ports, trajectories
from seatrack.plans import sqlgeom
from seatrack.plans.analytics import VOYAGE_POINT_COUNTS_SQL
from seatrack.plans.common import load
from seatrack.plans.tracks import arrivals_sql, routes_sql
from seatrack.plans.voyages import nearest_port_sql
from seatrack.session import cut_lineage, run_folder


def line_cells(lines: DataFrame, keys: list[str], line: str, size: float) -> DataFrame:
    """The distinct grid cells (cell_x, cell_y) that each line crosses.

    A cell holds its lower and left edges only. Points that are null or off the
    globe are left out, which joins their neighbours. An edge is followed column
    by column, through the rows that it passes there.
    """
    sound = F.filter(line, lambda p: p["lon"].between(-180, 180) & p["lat"].between(-90, 90))
    points = lines.select(*keys, sound.alias("p")).where(F.size("p") > 0)
    ends = F.when(F.size("p") > 1, F.slice("p", 2, F.size("p"))).otherwise(F.col("p"))
    starts = F.slice("p", 1, F.greatest(F.size("p") - 1, F.lit(1)))
    edge = points.select(*keys, F.explode(F.array_distinct(F.arrays_zip(starts.alias("a"), ends.alias("b")))).alias("e"))
    # From west to east, in cells.
    a, b = F.least("e.a", "e.b"), F.greatest("e.a", "e.b")
    edge = edge.select(*keys, *((end[axis] / size).alias(name) for end, axis, name in ((a, "lon", "x0"), (a, "lat", "y0"), (b, "lon", "x1"), (b, "lat", "y1"))))
    column = edge.select("*", F.explode(F.sequence(F.floor("x0"), F.floor("x1"))).alias("cell_x"))

    def height(x) -> F.Column:
        return F.col("y0") + (x - F.col("x0")) * (F.col("y1") - F.col("y0")) / (F.col("x1") - F.col("x0"))
    ends_here = F.col("x1") < F.col("cell_x") + 1
    column = column.withColumns({"enter": F.when(F.col("cell_x") <= F.col("x0"), F.col("y0")).otherwise(height(F.col("cell_x"))),
                                 "leave": F.when(ends_here, F.col("y1")).otherwise(height(F.col("cell_x") + 1)), "ends_here": ends_here})
    # The point where a rising edge leaves a column belongs to the next one.
    top = F.when(F.col("ends_here") | (F.col("leave") <= F.col("enter")), F.floor(F.greatest("enter", "leave"))).otherwise(
        F.greatest(F.ceil("leave") - 1, F.floor("enter")))
    return column.select(*keys, "cell_x", F.explode(F.sequence(F.floor(F.least("enter", "leave")), top)).alias("cell_y")).distinct()


def route_density_grid(traj: DataFrame, size: float = 0.125) -> DataFrame:
    """Distinct vessels and segments that cross each grid cell in each month."""
    cells = line_cells(traj, ["year_month", "mmsi", "id"], "coordinates", size)
    vessels = cells.groupBy("year_month", "cell_x", "cell_y", "mmsi").agg(F.count("*").alias("n"))
    return vessels.groupBy("year_month", "cell_x", "cell_y").agg(F.count("mmsi").alias("vessels"), F.sum("n").alias("segments"))


def run_route_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly traffic density over the stored segments."""
    return route_density_grid(load(spark, data_dir, "trajectories"))


def vessel_encounters(positions: DataFrame, metres: float = 1852.0, minutes: int = 5, moving_knots: float = 0.5) -> DataFrame:
    """Pairs of vessels that came close at the same time, per UTC day.

    A meeting is a pair of points at most ``metres`` and ``minutes`` apart, of
    which one is moving. The sphere is cut into cubes, which need no care at the
    poles or the date line. A moving point looks only into its own cube and time
    slot; every point is listed in those that it can reach. Two moored vessels
    are never compared.
    """
    side, slot = 4 * metres, 120 * minutes
    lat, lon = F.radians("latitude"), F.radians("longitude")
    rows = positions.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).select(
        "mmsi", "timestamp", point("longitude", "latitude").alias("p"), (F.unix_micros("timestamp") / 1e6).alias("t"),
        (~F.isnan("speed_over_ground") & (F.col("speed_over_ground") > moving_knots)).alias("moving"),
        *((EARTH_RADIUS_M * v).alias(n) for v, n in ((F.cos(lat) * F.cos(lon), "x"), (F.cos(lat) * F.sin(lon), "y"), (F.sin(lat), "z"))))
    rows = rows.withColumn("moving", F.coalesce("moving", F.lit(False)))
    axes = (("x", side, metres + 1), ("y", side, metres + 1), ("z", side, metres + 1), ("t", slot, 60 * minutes + 1))
    movers = rows.where("moving").select(F.col("mmsi").alias("m"), F.col("timestamp").alias("m_time"), F.col("p").alias("m_p"),
                                         *(F.floor(F.col(a) / width).alias(f"c{a}") for a, width, _ in axes))
    others = rows
    for a, width, reach in axes:
        others = others.withColumn(f"c{a}", F.explode(F.sequence(F.floor((F.col(a) - reach) / width), F.floor((F.col(a) + reach) / width))))
    # Two moving points would find each other twice.
    once = (F.col("m") != F.col("mmsi")) & (~F.col("moving") | (F.col("m") < F.col("mmsi")))
    near_in_time = F.abs(F.unix_micros("m_time") - F.unix_micros("timestamp")) <= minutes * 60_000_000
    pairs = movers.join(others, [f"c{a}" for a, _, _ in axes]).where(once & near_in_time)
    pairs = pairs.withColumn("d", haversine_m(F.col("m_p"), F.col("p"))).where(F.col("d") <= metres)
    first = F.least("m_time", "timestamp")
    return pairs.groupBy(F.least("m", "mmsi").alias("mmsi_a"), F.greatest("m", "mmsi").alias("mmsi_b"), F.to_date(first).alias("day")).agg(
        F.count("*").alias("meetings"), F.min(first).alias("first_dt"), F.min("d").alias("min_distance_m"))


def run_vessel_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meetings of vessels in the stored points."""
    return vessel_encounters(load(spark, data_dir, "positions"))


VESSEL_ENCOUNTERS_SQL = f"""
WITH p AS (
  SELECT mmsi, timestamp AS t, longitude AS x, latitude AS y, coalesce(speed_over_ground > 0.5 AND NOT isnan(speed_over_ground), false) AS moving
  FROM positions WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), m AS (
  SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, least(a.t, b.t) AS first, {sqlgeom.haversine_m('a.x', 'a.y', 'b.x', 'b.y')} AS d
  FROM p a JOIN p b ON b.t BETWEEN a.t - INTERVAL 5 MINUTE AND a.t + INTERVAL 5 MINUTE AND a.mmsi < b.mmsi AND (a.moving OR b.moving)
)
SELECT mmsi_a, mmsi_b, CAST(first AS DATE) AS day, count(*) AS meetings, min(first) AS first_dt, min(d) AS min_distance_m
FROM m WHERE d <= 1852 GROUP BY ALL
"""


def verify_voyages(voyages: DataFrame, positions: DataFrame) -> DataFrame:
    """For each voyage its points, the other rules that found a voyage of the
    vessel at the same time, and the seconds that those voyages cover.

    Vessel 0 is unknown, so its voyages confirm nothing. Voyages meet by vessel
    and day; a pair counts on the first day that both share.
    """
    known = voyages.where("ship_id != 0").select("voyage_id", "ship_id", "voyage_model_id", "start_dt", "end_dt")
    days = known.withColumn("day", F.explode(F.sequence(F.to_date("start_dt"), F.to_date("end_dt"))))
    other = days.select("ship_id", "day", F.col("voyage_model_id").alias("rule"), F.col("start_dt").alias("o_start"), F.col("end_dt").alias("o_end"))
    begin, end = F.greatest("start_dt", "o_start"), F.least("end_dt", "o_end")
    shared = (days.join(other, ["ship_id", "day"]).where((F.col("rule") != F.col("voyage_model_id")) & (begin <= end) & (F.col("day") == F.to_date(begin)))
              .select("voyage_id", "rule", F.unix_micros(begin).alias("begin"), F.unix_micros(end).alias("end")))
    earlier = Window.partitionBy("voyage_id").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.col("end") - F.greatest("begin", F.coalesce(F.max("end").over(earlier), F.col("begin"))), F.lit(0))
    found = shared.withColumn("covered", covered).groupBy("voyage_id").agg(
        F.countDistinct("rule").alias("other_rules"), (F.sum("covered") / 1e6).alias("confirmed_seconds"))
    return (voyages.select("voyage_id", "ship_id", "voyage_model_id").join(intervals.voyage_point_counts(voyages, positions), "voyage_id")
            .join(found, "voyage_id", "left").select("voyage_id", "ship_id", "voyage_model_id", "point_count",
                                                     F.coalesce("other_rules", F.lit(0)).alias("other_rules"), F.coalesce("confirmed_seconds", F.lit(0.0)).alias("confirmed_seconds")))


def run_verify_voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored voyage checked against reports and other rules."""
    return verify_voyages(load(spark, data_dir, "voyages"), load(spark, data_dir, "positions"))


VERIFY_VOYAGES_SQL = f"""
WITH s AS (
  SELECT v.voyage_id, o.voyage_model_id AS rule, epoch_us(greatest(v.start_dt, o.start_dt)) AS b, epoch_us(least(v.end_dt, o.end_dt)) AS e
  FROM voyages v JOIN voyages o ON v.ship_id = o.ship_id AND v.voyage_model_id != o.voyage_model_id AND v.start_dt <= o.end_dt AND o.start_dt <= v.end_dt
  WHERE v.ship_id != 0
), w AS (
  SELECT *, max(e) OVER (PARTITION BY voyage_id ORDER BY b, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM s
), f AS (
  SELECT voyage_id, count(DISTINCT rule) AS other_rules, sum(greatest(e - greatest(b, coalesce(reached, b)), 0)) / 1e6 AS confirmed_seconds FROM w GROUP BY voyage_id
)
SELECT v.voyage_id, v.ship_id, v.voyage_model_id, c.point_count, coalesce(f.other_rules, 0) AS other_rules, coalesce(f.confirmed_seconds, 0) AS confirmed_seconds
FROM voyages v JOIN ({VOYAGE_POINT_COUNTS_SQL}) c USING (voyage_id) LEFT JOIN f USING (voyage_id)
"""


def complete_voyages(traj: DataFrame, ships: DataFrame, port_table: DataFrame) -> DataFrame:
    """One row per route that ended in an arrival, with its ports and whole track.

    Ports are looked up for the two ends alone, and the tracks join last. A
    vessel that the register lacks has ship_id 0.
    """
    routes = trajectories.assign_routes(trajectories.detect_arrivals(traj)).select(
        "mmsi", F.col("route_no").cast("long").alias("route_no"), "id", "start_dt", "end_dt", "origin", "destination", "coordinates", "arrived")
    routes = cut_lineage(routes, "routes")
    key, order = ["mmsi", "route_no"], F.struct("start_dt", "id")
    ends = routes.groupBy(*key).agg(
        F.bool_or("arrived").alias("complete"), F.min("start_dt").alias("start_dt"), F.max_by("end_dt", order).alias("end_dt"),
        F.min_by("origin", order).alias("origin"), F.max_by("destination", order).alias("destination")).where("complete")
    ends = cut_lineage(ends.drop("complete"), "route-ends")
    both = ends.select(*key, F.explode(F.create_map(F.lit("origin"), F.col("origin"), F.lit("destination"), F.col("destination"))).alias("side", "p"))
    found = ports.nearest_port(both, "p", [*key, "side"], port_table).groupBy(*key).agg(
        *(F.max(F.when(F.col("side") == side, F.col(c))).alias(c.replace("port", f"{side}_port")) for side in ("origin", "destination") for c in ("port", "port_distance")))
    tracks = routes.join(ends.select(*key), key).groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("start_dt", "id", "coordinates"))).alias("s"))
    tracks = tracks.select(*key, F.flatten(F.transform("s", lambda x: x["coordinates"])).alias("ais_data"))
    return (ends.join(found, key).join(ships.select("mmsi", "ship_id"), "mmsi", "left").join(tracks, key)
            .select(*key, F.coalesce("ship_id", F.lit(0)).alias("ship_id"), "start_dt", "end_dt", "origin", "destination",
                    "origin_port", "origin_port_distance", "destination_port", "destination_port_distance", "ais_data"))


def run_complete_voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete voyages of the stored segments, written as a table of their own.
    Writing again replaces the table."""
    found = complete_voyages(*(load(spark, data_dir, name) for name in ("trajectories", "ships", "ports")))
    path = f"{run_folder(spark, 'voyages')}/complete_voyages"
    found.write.mode("overwrite").parquet(path)
    return spark.read.schema(found.schema).parquet(path)


COMPLETE_VOYAGES_SQL = f"""
WITH a AS ({arrivals_sql('trajectories', 'navigational_status', '1, 5')}),
r AS (SELECT * FROM ({routes_sql('a')})),
v AS (
  SELECT mmsi, CAST(route_no AS BIGINT) AS route_no, min(start_dt) AS start_dt, arg_max(end_dt, (start_dt, id)) AS end_dt,
         arg_min(origin, (start_dt, id)) AS origin, arg_max(destination, (start_dt, id)) AS destination,
         flatten(list(coordinates ORDER BY start_dt, id)) AS ais_data
  FROM r GROUP BY ALL HAVING bool_or(arrived)
),
o AS {nearest_port_sql("v", "mmsi, route_no", "origin", "origin_port")},
d AS {nearest_port_sql("v", "mmsi, route_no", "destination", "destination_port")}
SELECT v.mmsi, v.route_no, coalesce(s.ship_id, 0) AS ship_id, v.start_dt, v.end_dt, v.origin, v.destination,
       o.origin_port, o.origin_port_distance, d.destination_port, d.destination_port_distance, v.ais_data
FROM v LEFT JOIN ships s ON s.mmsi = v.mmsi LEFT JOIN o ON v.mmsi = o.mmsi AND v.route_no = o.route_no
LEFT JOIN d ON v.mmsi = d.mmsi AND v.route_no = d.route_no
"""
