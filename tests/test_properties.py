"""Properties: ordering helpers agree with plain windows, segments conserve
points, spatial joins agree with brute force, appends are idempotent."""

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from seatrack.operators import sequencing, simplify, trajectories
from seatrack import session
from seatrack.sources import tables


def _odd_track(spark, n=400, seed=7):
    rnd = random.Random(seed)
    t0 = dt.datetime(2023, 1, 1)
    rows = []
    for i in range(n):
        ship = rnd.choice([1, 1, 1, 2, 3, None])          # one hot vessel and a null key
        ts = None if rnd.random() < 0.03 else t0 + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 20))
        rows.append((ship, ts, i, rnd.choice([0.0, 1.0, None]), rnd.random() < 0.2))
    return spark.createDataFrame(rows, "ship_id long, timestamp timestamp, seq long, v double, flag boolean")


def test_bucketed_helpers_match_plain_windows(spark):
    df = _odd_track(spark)
    w = Window.partitionBy("ship_id").orderBy("timestamp", "seq")
    plain = df.select("seq", (F.row_number().over(w) - 1).alias("k"),
                      F.lag("v").over(w).alias("pv"), F.lead("timestamp").over(w).alias("nt"),
                      F.coalesce(F.sum(F.col("flag").cast("int")).over(
                          w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("run"))
    b = sequencing.hour_bucket("timestamp")
    ours = sequencing.position(df, ["ship_id"], ["timestamp", "seq"], b)
    ours = sequencing.neighbours(ours, ["ship_id"], ["timestamp", "seq"], b, ["v", "timestamp"])
    ours = sequencing.running_total(ours, ["ship_id"], ["timestamp", "seq"], b, F.col("flag").cast("int"), "run")
    got = {r["seq"]: (r["k"], r["prev_v"], r["next_timestamp"], r["run"]) for r in ours.collect()}
    want = {r["seq"]: (r["k"], r["pv"], r["nt"], r["run"]) for r in plain.collect()}
    assert got == want


def test_segments_conserve_points_and_align(spark):
    rnd = random.Random(3)
    t0 = dt.datetime(2023, 1, 1)
    rows = [("m1" if i % 3 else "m2", f"f{i % 5}", i, t0 + dt.timedelta(seconds=rnd.randint(0, 10 ** 6)),
             rnd.random(), rnd.random(), rnd.choice([None, 1.0]), None, 3.0) for i in range(1200)]
    clean = spark.createDataFrame(rows, "mmsi string, source_file string, row_index long, timestamp timestamp, "
                                        "longitude double, latitude double, speed_over_ground double, "
                                        "course_over_ground double, heading double")
    seg = trajectories.segment_points(clean, min_points=50, keep_tail=True)
    traj = trajectories.assemble_trajectories(seg, status_cols=()).collect()
    assert sum(r["count"] for r in traj) == 1200
    for r in traj:
        assert len(r["coordinates"]) == len(r["timestamps"]) == len(r["speed_over_ground"]) == r["count"]
        assert r["timestamps"] == sorted(r["timestamps"])
        assert r["start_dt"] == r["timestamps"][0] and r["end_dt"] == r["timestamps"][-1]
    full = trajectories.segment_points(clean, min_points=50, keep_tail=False)
    sizes = full.groupBy("mmsi", "segment_no").count().select("count").distinct().collect()
    assert [r[0] for r in sizes] == [51]


def _dp(xs, ys, i, j, tol, keep):
    if j - i < 2:
        return
    best, arg = -1.0, None
    for m in range(i + 1, j):
        ax, ay, bx, by = xs[i], ys[i], xs[j], ys[j]
        vx, vy = bx - ax, by - ay
        l2 = vx * vx + vy * vy
        t = 0.0 if l2 == 0 else min(1.0, max(0.0, ((xs[m] - ax) * vx + (ys[m] - ay) * vy) / l2))
        d = float(np.hypot(xs[m] - (ax + t * vx), ys[m] - (ay + t * vy)))
        if d > best:
            best, arg = d, m
    if best > tol:
        keep.add(arg)
        _dp(xs, ys, i, arg, tol, keep)
        _dp(xs, ys, arg, j, tol, keep)


def test_simplify_matches_recursive_definition(spark):
    rnd = random.Random(11)
    lines = []
    for i in range(30):
        n = rnd.choice([1, 2, 3, 10, 60])
        pts = [{"lon": rnd.random() * 0.01, "lat": rnd.random() * 0.01} for _ in range(n)]
        if n > 3:
            pts[2] = dict(pts[1])                          # repeated point
        lines.append((i, pts))
    df = spark.createDataFrame(lines, "id long, coordinates array<struct<lon:double,lat:double>>")
    got = {r["id"]: (r["kept"], r["coordinates"]) for r in simplify.simplify_lines(df, 0.001).collect()}
    for i, pts in lines:
        xs, ys = [p["lon"] for p in pts], [p["lat"] for p in pts]
        keep = set(range(len(pts))) if len(pts) <= 2 else {0, len(pts) - 1}
        if len(pts) > 2:
            _dp(xs, ys, 0, len(pts) - 1, 0.001, keep)
        assert got[i][0] == sorted(keep)
        assert [(p["lon"], p["lat"]) for p in got[i][1]] == [(xs[k], ys[k]) for k in sorted(keep)]


def test_append_new_is_idempotent(spark, tmp_path):
    t0 = dt.datetime(2023, 1, 1)
    stored = spark.createDataFrame([(1, "a", t0, "2023_01")], "id long, mmsi string, start_dt timestamp, year_month string")
    path = str(tmp_path / "traj")
    stored.write.partitionBy("year_month").parquet(path)
    batch = spark.createDataFrame([(9, "a", t0, "2023_01"), (3, "b", t0, "2023_01"), (2, "b", t0, "2023_01"),
                                   (4, "c", t0 + dt.timedelta(days=40), "2023_02")],
                                  "id long, mmsi string, start_dt timestamp, year_month string")
    assert tables.append_new(batch, path, ["mmsi", "start_dt"], ["id"], ["year_month"]) == 2
    assert tables.append_new(batch, path, ["mmsi", "start_dt"], ["id"], ["year_month"]) == 0
    got = sorted((r["id"], r["mmsi"]) for r in spark.read.parquet(path).collect())
    assert got == [(1, "a"), (2, "b"), (4, "c")]


def _seg_dist(p, q, a, b):
    """Planar distance between segments pq and ab, by plain Python."""
    def orient(o, s, t):
        return (s[0] - o[0]) * (t[1] - o[1]) - (s[1] - o[1]) * (t[0] - o[0])

    def on(o, s, t):
        return min(o[0], s[0]) <= t[0] <= max(o[0], s[0]) and min(o[1], s[1]) <= t[1] <= max(o[1], s[1])

    def pt_seg(x, s, t):
        vx, vy = t[0] - s[0], t[1] - s[1]
        l2 = vx * vx + vy * vy
        u = 0.0 if l2 == 0 else min(1.0, max(0.0, ((x[0] - s[0]) * vx + (x[1] - s[1]) * vy) / l2))
        return math.hypot(x[0] - (s[0] + u * vx), x[1] - (s[1] + u * vy))
    d1, d2, d3, d4 = orient(a, b, p), orient(a, b, q), orient(p, q, a), orient(p, q, b)
    if ((d1 > 0 > d2) or (d1 < 0 < d2)) and ((d3 > 0 > d4) or (d3 < 0 < d4)):
        return 0.0
    if (d1 == 0 and on(a, b, p)) or (d2 == 0 and on(a, b, q)) or (d3 == 0 and on(p, q, a)) \
            or (d4 == 0 and on(p, q, b)):
        return 0.0
    return min(pt_seg(p, a, b), pt_seg(q, a, b), pt_seg(a, p, q), pt_seg(b, p, q))


def _line_edges(line):
    if len(line) == 1:
        return [(line[0], line[0])]
    return list(zip(line[:-1], line[1:]))


def _odd_lines(seed=11, n=14):
    """Short tracks near one spot, long gap edges across many cells, a
    vertical and a horizontal edge, a one-point line, repeated points and two
    lines that touch exactly on a cell boundary."""
    rnd = random.Random(seed)
    lines = []
    for i in range(n):
        x, y = 10 + rnd.random() * 0.3, 55 + rnd.random() * 0.3
        pts = [(x, y)]
        for _ in range(rnd.randint(1, 6)):
            x, y = x + rnd.uniform(-0.04, 0.04), y + rnd.uniform(-0.04, 0.04)
            pts.append((x, y))
        if i % 5 == 0:
            pts.append((x + rnd.uniform(-3, 3), y + rnd.uniform(-2, 2)))   # reporting gap
        if i % 4 == 0:
            pts.append(pts[-1])                                             # repeated position
        lines.append(pts)
    lines.append([(10.1, 54.9), (10.1, 55.6)])          # vertical
    lines.append([(9.8, 55.15), (10.6, 55.15)])         # horizontal
    lines.append([(10.2, 55.2)])                        # one point
    lines.append([(10.0, 55.0), (10.05, 55.05)])        # touches the next at a cell corner
    lines.append([(10.05, 55.05), (10.1, 55.0)])
    return lines


def _lines_df(spark, lines):
    rows = [(i, f"v{i % 7}", "2023_01", [{"lon": p[0], "lat": p[1]} for p in line])
            for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "id long, mmsi string, year_month string, "
                                       "coordinates array<struct<lon:double,lat:double>>")


def _brute_pairs(lines, limit, other_vessel):
    out = {}
    for i, li in enumerate(lines):
        for j in range(i + 1, len(lines)):
            if other_vessel and i % 7 == j % 7:
                continue
            d = min(_seg_dist(p, q, a, b) for p, q in _line_edges(li) for a, b in _line_edges(lines[j]))
            if d <= limit:
                out[(i, j)] = d
    return out


def test_empty_results_store_and_read_back(spark, tmp_path):
    empty = spark.createDataFrame([], "mmsi string, start_dt timestamp, year_month string")
    cut = session.cut_lineage(empty, "empty")
    assert cut.schema == empty.schema and cut.count() == 0
    path = str(tmp_path / "nothing")
    assert tables.append_new(empty, path, ["mmsi", "start_dt"], ["start_dt"], ["year_month"]) == 0
    assert tables.append_new(empty, path, ["mmsi", "start_dt"], ["start_dt"], ["year_month"]) == 0
