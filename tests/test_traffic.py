"""Grid cells of lines against exact fractions, and encounters against all pairs
of points. All lines and positions are made up for the tests."""

import datetime as dt
import random
from fractions import Fraction
from math import asin, cos, floor, radians, sin, sqrt

import pytest

from seatrack.plans.traffic import line_cells, route_density_grid, vessel_encounters

LINE = "array<struct<lon:double,lat:double>>"


def exact_cells(line):
    """Cells at every crossing of a grid line and between each two of them."""
    cells = set()
    for a, b in zip(line, line[1:] or line):
        (x0, y0), (x1, y1) = ([Fraction(v) * 8 for v in p] for p in (a, b))
        cuts = {Fraction(0), Fraction(1)}
        for start, end in ((x0, x1), (y0, y1)):
            low, high = sorted((start, end))
            cuts |= {(k - start) / (end - start) for k in range(floor(low), floor(high) + 1) if start != end and low <= k <= high}
        cuts = sorted(cuts)
        for t in cuts + [(s + e) / 2 for s, e in zip(cuts, cuts[1:])]:
            cells.add((floor(x0 + t * (x1 - x0)), floor(y0 + t * (y1 - y0))))
    return cells


def test_cells_of_a_line_are_exact(spark):
    pick = random.Random(4)
    lines = [[(pick.randrange(-32, 32) / 32, pick.randrange(-32, 32) / 32) for _ in range(pick.choice((1, 2, 2, 3)))] for _ in range(300)]
    # Slopes that divide evenly, so that corners are met exactly in floating point as well.
    lines = [line for line in lines if all(a[0] == b[0] or ((b[1] - a[1]) / (b[0] - a[0]) * 16).is_integer() for a, b in zip(line, line[1:]))]
    assert len(lines) > 60
    got = {}
    for r in line_cells(spark.createDataFrame(list(enumerate(lines)), f"id int, line {LINE}"), ["id"], "line", 0.125).collect():
        got.setdefault(r.id, set()).add((r.cell_x, r.cell_y))
    assert got == {k: exact_cells(line) for k, line in enumerate(lines)}


def test_density_counts_vessels_and_segments_once(spark):
    there_and_back = [(0.01, 0.01), (0.2, 0.01), (0.01, 0.01)]
    rows = [("2023_01", "a", 1, there_and_back), ("2023_01", "a", 2, [(0.0, 0.0)]), ("2023_01", "b", 3, [None, (float("nan"), 0.0), (0.1, 0.1), (200.0, 0.0)]),
            ("2023_02", "b", 4, [])]
    got = route_density_grid(spark.createDataFrame(rows, f"year_month string, mmsi string, id long, coordinates {LINE}")).collect()
    assert sorted(map(tuple, got)) == [("2023_01", 0, 0, 2, 3), ("2023_01", 1, 0, 1, 1)]


def test_encounters_equal_all_pairs_of_points(spark):
    pick = random.Random(7)
    midnight = dt.datetime(2023, 5, 2)
    rows = []
    for lon, lat, width in ((180.0, 55.0, 0.05), (10.0, 89.99, 20.0), (12.0, 57.0, 0.05)):
        for _ in range(120):
            x = lon + pick.uniform(-width, width)
            rows.append((f"v{pick.randrange(6)}", midnight + dt.timedelta(seconds=pick.randrange(-1500, 1500)), min(lat + pick.uniform(-0.03, 0.03), 90.0),
                         x - 360 if x > 180 else x, pick.choice((None, float("nan"), 0.0, 0.5, 3.0))))
    rows.append(("v9", midnight, float("nan"), 12.0, 5.0))

    expected: dict = {}
    for i, (a, a_time, a_lat, a_lon, a_speed) in enumerate(rows[:-1]):
        for b, b_time, b_lat, b_lon, b_speed in rows[i + 1:-1]:
            if a == b or abs(a_time - b_time) > dt.timedelta(minutes=5) or 3.0 not in (a_speed, b_speed):
                continue
            half = sin(radians(b_lat - a_lat) / 2) ** 2 + cos(radians(a_lat)) * cos(radians(b_lat)) * sin(radians(b_lon - a_lon) / 2) ** 2
            metres = 2 * 6371008.8 * asin(sqrt(half))
            if metres <= 1852:
                first = min(a_time, b_time)
                expected.setdefault((min(a, b), max(a, b), first.date()), []).append((first, metres))
    assert len({day for *_, day in expected}) == 2
    got = vessel_encounters(spark.createDataFrame(rows, "mmsi string, timestamp timestamp, latitude double, longitude double, speed_over_ground double")).collect()
    assert {(r.mmsi_a, r.mmsi_b, r.day): (r.meetings, r.first_dt) for r in got} == {k: (len(v), min(v)[0]) for k, v in expected.items()}
    for r in got:
        assert r.min_distance_m == pytest.approx(min(m for _, m in expected[r.mmsi_a, r.mmsi_b, r.day]), abs=1e-3)
