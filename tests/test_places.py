"""Stop places against a comparison of all pairs, and linked groups. All positions are made up for the tests."""

import random
from math import asin, cos, radians, sin, sqrt

from seatrack.operators.groups import linked_groups
from seatrack.plans.places import stop_places

SCHEMA = "mmsi string, longitude double, latitude double, speed_over_ground double"
PORTS = "name string, geometry struct<lon:double,lat:double>"


def metres(a, b):
    half = sin(radians(b[1] - a[1]) / 2) ** 2 + cos(radians(a[1])) * cos(radians(b[1])) * sin(radians(b[0] - a[0]) / 2) ** 2
    return 2 * 6371008.8 * asin(min(1, sqrt(half)))


def closure(nodes, links):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        low, high = sorted((top(a), top(b)))
        root[high] = low
    return {n: top(n) for n in nodes}


def test_linked_groups_match_a_closure(spark):
    pick = random.Random(2)
    links = [(pick.randrange(90), pick.randrange(90)) for _ in range(50)] + [(k, k + 1) for k in range(200, 260)] + [(300 + k * 37 % 41, 300 + (k + 1) * 37 % 41) for k in range(40)]
    want = closure({n for link in links for n in link}, links)
    got = {r.node: r.group for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got.keys() == want.keys() and len(set(got.values())) == len(set(want.values())) == len({(got[n], want[n]) for n in want})


def test_places_match_all_pairs(spark):
    pick, rows = random.Random(5), []
    centres = [(11.9, 57.7), (-179.999, 10.0), (0.0, 89.998), (5.0, -89.9999), (12.0, 0.0), (30.0, 71.0)]
    for lon, lat in centres:
        stretch = 1 / max(cos(radians(lat)), 1e-5)
        for _ in range(110):
            x = lon + pick.gauss(0, 0.011) * stretch
            rows.append((f"v{pick.randrange(12)}", (x + 180) % 360 - 180, max(-90.0, min(90.0, lat + pick.gauss(0, 0.011))), 0.1))
    rows += rows[:5] + [("v1", 180.0, 10.0, 0.0), (None, 11.9, 57.7, 0.0)]
    odd = [("v1", 11.9, 57.7, None), ("v2", 11.9, 57.7, float("nan")), ("v3", 11.9, 57.7, 0.3), ("v4", float("nan"), 57.7, 0.1), ("v5", 11.9, 91.0, 0.1)]
    near = [[k for k, other in enumerate(rows) if metres(row[1:3], other[1:3]) <= 500] for row in rows]
    busy = {k for k, others in enumerate(near) if len({rows[n][0] for n in others} - {None}) >= 3}
    places: dict = {}
    for k, root in closure(busy, [(k, n) for k in busy for n in near[k] if n in busy]).items():
        places.setdefault(root, []).append(rows[k])
    want = []
    for members in sorted(places.values(), key=lambda m: min(r[1:3] for r in m)):
        centre = tuple(sum(r[axis] for r in members) / len(members) for axis in (1, 2))
        want.append((len(want) + 1, *(round(c, 7) for c in centre), len(members), len({r[0] for r in members} - {None}), "Home" if metres(centre, (11.9, 57.7)) <= 10_000 else None))
    assert 6 < len(want) and len(busy) < len(rows) - 50 and any(w[5] for w in want)
    ports = spark.createDataFrame([("Home", (11.9, 57.7))], PORTS)
    got = stop_places(spark.createDataFrame(rows + odd, SCHEMA).repartition(4), ports).orderBy("place_no").collect()
    assert [(r.place_no, round(r.longitude, 7), round(r.latitude, 7), *tuple(r)[3:]) for r in got] == want
    assert stop_places(spark.createDataFrame([], SCHEMA), ports).count() == 0
