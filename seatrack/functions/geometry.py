"""Planar and spherical geometry as Spark column expressions.

A point is ``struct<lon:double,lat:double>`` (longitude is x), a line is an
array of points and a polygon is an array of closed rings. Everything here is a
built-in expression, so it runs inside whole-stage code generation or, for the
array forms, as higher-order functions; no Python runs on the workers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
LINE = T.ArrayType(POINT)
RINGS = T.ArrayType(LINE)

# Mean Earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6371008.8


def point(lon: Column | str, lat: Column | str) -> Column:
    """Build a point from longitude and latitude columns."""
    return F.struct(F.col(lon).alias("lon") if isinstance(lon, str) else lon.alias("lon"),
                    F.col(lat).alias("lat") if isinstance(lat, str) else lat.alias("lat"))


def edges(line: Column) -> Column:
    """Consecutive point pairs ``struct<a:point,b:point>`` of a line.

    A one-point line gives one zero-length edge, so it is tested as that point;
    an empty or null line gives no edges.
    """
    n = F.size(line)
    pairs = F.zip_with(F.slice(line, 1, F.greatest(n - 1, F.lit(1))),
                       F.slice(line, 2, F.greatest(n - 1, F.lit(1))),
                       lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    single = F.array(F.struct(F.get(line, 0).alias("a"), F.get(line, 0).alias("b")))
    return (F.when(line.isNull() | (n == 0), F.array().cast(T.ArrayType(T.StructType([
        T.StructField("a", POINT), T.StructField("b", POINT)]))))
            .when(n == 1, single)
            .otherwise(pairs))


def line_bounds(line: Column) -> tuple[Column, Column, Column, Column]:
    """min_lon, min_lat, max_lon, max_lat of a line (null for an empty line)."""
    lons = F.transform(line, lambda p: p["lon"])
    lats = F.transform(line, lambda p: p["lat"])
    return F.array_min(lons), F.array_min(lats), F.array_max(lons), F.array_max(lats)


def _cross(ax: Column, ay: Column, bx: Column, by: Column, cx: Column, cy: Column) -> Column:
    """z of (b - a) x (c - a): > 0 when c is left of a->b, 0 when collinear."""
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def edge_meets_box(a: Column, b: Column, min_lon, min_lat, max_lon, max_lat) -> Column:
    """True when the closed edge a-b meets the closed box.

    The bounds must overlap and the four corners must not all lie strictly on
    one side of the edge's line. This also holds for boxes of zero height or
    width (gate lines) and for zero-length edges.
    """
    x0, y0, x1, y1 = (F.lit(v) if not isinstance(v, Column) else v for v in (min_lon, min_lat, max_lon, max_lat))
    ax, ay, bx, by = a["lon"], a["lat"], b["lon"], b["lat"]
    overlap = ((F.least(ax, bx) <= x1) & (F.greatest(ax, bx) >= x0)
               & (F.least(ay, by) <= y1) & (F.greatest(ay, by) >= y0))
    c = [_cross(ax, ay, bx, by, cx, cy) for cx, cy in ((x0, y0), (x0, y1), (x1, y0), (x1, y1))]
    all_left = (c[0] > 0) & (c[1] > 0) & (c[2] > 0) & (c[3] > 0)
    all_right = (c[0] < 0) & (c[1] < 0) & (c[2] < 0) & (c[3] < 0)
    return overlap & ~all_left & ~all_right


def line_meets_box(line: Column, min_lon, min_lat, max_lon, max_lat) -> Column:
    """True when some edge (or the single point) of the line meets the closed box."""
    return F.exists(edges(line), lambda e: edge_meets_box(e["a"], e["b"], min_lon, min_lat, max_lon, max_lat))


def _on_segment_bounds(ax, ay, bx, by, px, py) -> Column:
    return ((px >= F.least(ax, bx)) & (px <= F.greatest(ax, bx))
            & (py >= F.least(ay, by)) & (py <= F.greatest(ay, by)))


def segments_meet(p1: Column, p2: Column, q1: Column, q2: Column) -> Column:
    """True when closed segments p1-p2 and q1-q2 share at least one point.

    Proper crossings, touching end points and collinear overlaps all count;
    zero-length segments behave as points.
    """
    ax, ay, bx, by = p1["lon"], p1["lat"], p2["lon"], p2["lat"]
    cx, cy, dx, dy = q1["lon"], q1["lat"], q2["lon"], q2["lat"]
    d1 = _cross(cx, cy, dx, dy, ax, ay)
    d2 = _cross(cx, cy, dx, dy, bx, by)
    d3 = _cross(ax, ay, bx, by, cx, cy)
    d4 = _cross(ax, ay, bx, by, dx, dy)
    proper = ((((d1 > 0) & (d2 < 0)) | ((d1 < 0) & (d2 > 0)))
              & (((d3 > 0) & (d4 < 0)) | ((d3 < 0) & (d4 > 0))))
    touch = (((d1 == 0) & _on_segment_bounds(cx, cy, dx, dy, ax, ay))
             | ((d2 == 0) & _on_segment_bounds(cx, cy, dx, dy, bx, by))
             | ((d3 == 0) & _on_segment_bounds(ax, ay, bx, by, cx, cy))
             | ((d4 == 0) & _on_segment_bounds(ax, ay, bx, by, dx, dy)))
    return proper | touch


def point_segment_distance(p: Column, a: Column, b: Column) -> Column:
    """Planar distance from point p to the closed segment a-b (a point if a = b)."""
    px, py, ax, ay, bx, by = p["lon"], p["lat"], a["lon"], a["lat"], b["lon"], b["lat"]
    vx, vy = bx - ax, by - ay
    length2 = vx * vx + vy * vy
    t = F.when(length2 == 0, F.lit(0.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.try_divide((px - ax) * vx + (py - ay) * vy, length2))))
    return F.hypot(px - (ax + t * vx), py - (ay + t * vy))


def segment_distance(p1: Column, p2: Column, q1: Column, q2: Column) -> Column:
    """Planar distance between two closed segments: 0 when they meet, else the
    least distance from an end point of one to the other segment."""
    return F.when(segments_meet(p1, p2, q1, q2), F.lit(0.0)).otherwise(
        F.least(point_segment_distance(p1, q1, q2), point_segment_distance(p2, q1, q2),
                point_segment_distance(q1, p1, p2), point_segment_distance(q2, p1, p2)))


def ring_edges(rings: Column) -> Column:
    """All edges of all rings of a polygon, flattened."""
    return F.flatten(F.transform(rings, lambda r: edges(r)))


def point_in_rings(p: Column, rings: Column) -> Column:
    """Even-odd containment over all rings, with the boundary counted as inside."""
    px, py = p["lon"], p["lat"]
    all_edges = ring_edges(rings)

    def crosses(e):
        ax, ay, bx, by = e["a"]["lon"], e["a"]["lat"], e["b"]["lon"], e["b"]["lat"]
        straddles = (ay > py) != (by > py)
        x_at = ax + (bx - ax) * F.try_divide(py - ay, by - ay)
        return straddles & (px < x_at)

    def on_edge(e):
        ax, ay, bx, by = e["a"]["lon"], e["a"]["lat"], e["b"]["lon"], e["b"]["lat"]
        return (_cross(ax, ay, bx, by, px, py) == 0) & _on_segment_bounds(ax, ay, bx, by, px, py)

    crossings = F.aggregate(all_edges, F.lit(0), lambda acc, e: acc + F.when(crosses(e), 1).otherwise(0))
    return (crossings % 2 == 1) | F.exists(all_edges, on_edge)


def haversine_m(p: Column, q: Column, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points on a sphere."""
    lat1, lat2 = F.radians(p["lat"]), F.radians(q["lat"])
    dlat = lat2 - lat1
    dlon = F.radians(q["lon"]) - F.radians(p["lon"])
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2.0 * radius_m) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def planar_distance(p: Column, q: Column) -> Column:
    """Distance in degrees between two points, longitude as x."""
    return F.hypot(p["lon"] - q["lon"], p["lat"] - q["lat"])


def plain_number(value: Column) -> Column:
    """Shortest decimal text of a double that reads back the same, without an exponent."""
    text = value.cast("string")
    plain = F.regexp_replace(text.cast("decimal(38,30)").cast("string"), "0+$", "")
    return F.when(text.contains("E-"), plain).otherwise(text)


def wkt(line: Column) -> Column:
    """Well-known text of a line: LINESTRING(lon lat, ...), or POINT for one point."""
    coords = F.transform(line, lambda p: F.concat(plain_number(p["lon"]), F.lit(" "), plain_number(p["lat"])))
    body = F.array_join(coords, ", ")
    return F.when(F.size(line) == 1, F.concat(F.lit("POINT("), body, F.lit(")"))).otherwise(
        F.concat(F.lit("LINESTRING("), body, F.lit(")")))
