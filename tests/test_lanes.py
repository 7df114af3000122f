"""Lanes against a comparison of all pairs of voyages. The voyages are made up for the test."""

import datetime as dt
import random
from math import hypot

import pyarrow as pa
import pytest
from seatrack.plans import lanes
from seatrack.plans.lanes import sailing_lanes
from tests.test_places import PORTS, closure

START = dt.datetime(2023, 5, 1)


def gap(p, a, b):
    """Distance of a point to an edge."""
    dx, dy = b[0] - a[0], b[1] - a[1]
    t = max(0, min(1, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / (dx * dx + dy * dy))) if dx or dy else 0
    return hypot(p[0] - a[0] - t * dx, p[1] - a[1] - t * dy)


@pytest.mark.parametrize("block_points", [lanes.BLOCK_POINTS, 60])
def test_lanes_match_all_pairs(spark, monkeypatch, block_points):
    monkeypatch.setattr(lanes, "BLOCK_POINTS", block_points)  # with 60, voyages between two ports fill several blocks
    pick, voyages, positions, lines = random.Random(9), [], [], {}
    for n in range(1, 61):
        back, bend, steps = n % 4 == 0, pick.choice((0.0, 0.12, 0.5, -0.4)), pick.choice((1, 2, 9, 30))
        line = [(10 + 2 * k / steps, 55 + bend * 4 * k / steps * (1 - k / steps) + pick.gauss(0, 0.015)) for k in range(steps + 1)]
        if steps == 1:
            line = [(11.0, 55 + bend)]
        line = line[::-1] if back else line
        ends = [(10.0, 55.0), (12.0, 55.0)][::-1 if back else 1]
        ship = 0 if n == 50 else n // 2 + 1
        begin = START + dt.timedelta(days=n)
        voyages.append((n, ship, begin, begin + dt.timedelta(hours=10), ends[0], None if n == 51 else ends[1]))
        if n != 52:
            positions += [(ship, begin + dt.timedelta(minutes=15 * k), *p) for k, p in enumerate(line)]
        if n not in (50, 51, 52):
            lines[n] = (back, line)
    positions += [(2, START + dt.timedelta(days=2, minutes=7), 10.5, float("nan")), (2, START + dt.timedelta(days=2, minutes=8), 200.0, 55.0)]

    def follows(one, two):
        return all(min(gap(p, a, b) for a, b in zip(two, two[1:] or two)) <= 0.1 for p in one)
    links = [(m, n) for m in lines for n in lines if m < n and lines[m][0] == lines[n][0] and follows(lines[m][1], lines[n][1]) and follows(lines[n][1], lines[m][1])]
    lane = closure(lines, links)
    assert 4 < len(set(lane.values())) < len(lines) - 10
    ports = spark.createDataFrame([("West", (10.0, 55.0)), ("East", (12.0, 55.0))], PORTS)
    voyages = spark.createDataFrame(voyages, "voyage_id long, ship_id long, start_dt timestamp, end_dt timestamp, origin struct<lon:double,lat:double>, destination struct<lon:double,lat:double>")
    positions = spark.createDataFrame(positions, "ship_id long, timestamp timestamp, longitude double, latitude double").selectExpr("*", "1D AS speed_over_ground")
    got = {r.voyage_id: tuple(r)[1:] for r in sailing_lanes(voyages, positions, ports).collect()}
    assert got == {n: (*(("East", "West") if lines[n][0] else ("West", "East")), lane[n], sum(v == lane[n] for v in lane.values())) for n in lines}
    assert sailing_lanes(voyages.limit(0), positions, ports).count() == 0
