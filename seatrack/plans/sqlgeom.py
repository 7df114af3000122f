"""Plain-SQL spellings of the geometry predicates, for reference queries.

They restate the rules of ``seatrack.functions.geometry`` over scalar
columns so that a reference query can test edges row by row.
"""

from __future__ import annotations


def cross(ax, ay, bx, by, cx, cy) -> str:
    return f"(({bx}) - ({ax})) * (({cy}) - ({ay})) - (({by}) - ({ay})) * (({cx}) - ({ax}))"


def edge_meets_box(ax, ay, bx, by, x0, y0, x1, y1) -> str:
    """Closed edge against closed box: bounds overlap and the corners are not
    all strictly on one side."""
    cs = [cross(ax, ay, bx, by, cx, cy) for cx, cy in ((x0, y0), (x0, y1), (x1, y0), (x1, y1))]
    overlap = (f"least({ax}, {bx}) <= {x1} AND greatest({ax}, {bx}) >= {x0} AND "
               f"least({ay}, {by}) <= {y1} AND greatest({ay}, {by}) >= {y0}")
    left = " AND ".join(f"({c}) > 0" for c in cs)
    right = " AND ".join(f"({c}) < 0" for c in cs)
    return f"({overlap} AND NOT ({left}) AND NOT ({right}))"


def on_bounds(ax, ay, bx, by, px, py) -> str:
    return (f"({px} >= least({ax}, {bx}) AND {px} <= greatest({ax}, {bx}) AND "
            f"{py} >= least({ay}, {by}) AND {py} <= greatest({ay}, {by}))")


def segments_meet(ax, ay, bx, by, cx, cy, dx, dy) -> str:
    d1 = cross(cx, cy, dx, dy, ax, ay)
    d2 = cross(cx, cy, dx, dy, bx, by)
    d3 = cross(ax, ay, bx, by, cx, cy)
    d4 = cross(ax, ay, bx, by, dx, dy)
    proper = (f"((({d1}) > 0 AND ({d2}) < 0) OR (({d1}) < 0 AND ({d2}) > 0)) AND "
              f"((({d3}) > 0 AND ({d4}) < 0) OR (({d3}) < 0 AND ({d4}) > 0))")
    touch = " OR ".join([
        f"(({d1}) = 0 AND {on_bounds(cx, cy, dx, dy, ax, ay)})",
        f"(({d2}) = 0 AND {on_bounds(cx, cy, dx, dy, bx, by)})",
        f"(({d3}) = 0 AND {on_bounds(ax, ay, bx, by, cx, cy)})",
        f"(({d4}) = 0 AND {on_bounds(ax, ay, bx, by, dx, dy)})"])
    return f"(({proper}) OR {touch})"


def point_segment_distance(px, py, ax, ay, bx, by) -> str:
    l2 = f"((({bx}) - ({ax})) * (({bx}) - ({ax})) + (({by}) - ({ay})) * (({by}) - ({ay})))"
    t = (f"(CASE WHEN {l2} = 0 THEN 0.0 ELSE least(1.0, greatest(0.0, "
         f"((({px}) - ({ax})) * (({bx}) - ({ax})) + (({py}) - ({ay})) * (({by}) - ({ay}))) / {l2})) END)")
    return (f"sqrt(power(({px}) - (({ax}) + {t} * (({bx}) - ({ax}))), 2) + "
            f"power(({py}) - (({ay}) + {t} * (({by}) - ({ay}))), 2))")


def segment_distance(ax, ay, bx, by, cx, cy, dx, dy) -> str:
    return (f"(CASE WHEN {segments_meet(ax, ay, bx, by, cx, cy, dx, dy)} THEN 0.0 ELSE least("
            f"{point_segment_distance(ax, ay, cx, cy, dx, dy)}, {point_segment_distance(bx, by, cx, cy, dx, dy)}, "
            f"{point_segment_distance(cx, cy, ax, ay, bx, by)}, {point_segment_distance(dx, dy, ax, ay, bx, by)}) END)")


def haversine_m(lon1, lat1, lon2, lat2, radius: float = 6371008.8) -> str:
    h = (f"power(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
         f"cos(radians({lat2})) * power(sin((radians({lon2}) - radians({lon1})) / 2), 2)")
    return f"({2.0 * radius} * asin(least(1.0, sqrt({h}))))"


def edges_of(table_sql: str, id_cols: str, line_col: str) -> str:
    """Rows (ids, x1, y1, x2, y2) for every edge of every line; a one-point
    line gives one zero-length edge."""
    return f"""(
  WITH p AS (
    SELECT {id_cols}, unnest({line_col}) AS c, unnest(generate_series(1, len({line_col}))) AS i,
           len({line_col}) AS n
    FROM {table_sql}
  ), q AS (
    SELECT *, lead(c) OVER (PARTITION BY {id_cols} ORDER BY i) AS d FROM p
  )
  SELECT {id_cols}, c.lon AS x1, c.lat AS y1, coalesce(d.lon, c.lon) AS x2, coalesce(d.lat, c.lat) AS y2
  FROM q WHERE d IS NOT NULL OR n = 1
)"""
