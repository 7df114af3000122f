"""Moved and rearranged stores, identity versions and mixed tracks. All vessels and
positions are made up for the tests."""

import datetime as dt
import random
from math import asin, cos, radians, sin, sqrt

from pyspark.sql import functions as F

from seatrack.operators.search import trajectories_in_bbox
from seatrack.plans.identities import separate_identities, vessel_history
from seatrack.plans.stores import arrange_by_area, migrate_points
from seatrack.plans.zones import zone_visits

START = dt.datetime(2023, 5, 1)
REPORT = "mmsi string, timestamp timestamp, source_file string, row_index long"


def test_a_second_migration_adds_nothing(spark, sf_tiny, tmp_path):
    root = str(tmp_path)
    traj, positions, codes = (spark.read.parquet(f"{sf_tiny}/{name}.parquet") for name in ("trajectories", "positions", "nav_status"))
    traj.write.partitionBy("year_month").parquet(f"{root}/trajectories")
    moved = migrate_points(positions, codes, root)
    first = sorted(map(str, moved.select("mmsi", "segment_no", "count").collect()))
    known = traj.select("mmsi", F.explode("timestamps").alias("timestamp"))
    assert moved.agg(F.sum("count")).first()[0] == positions.join(known, ["mmsi", "timestamp"], "left_anti").count()
    again = migrate_points(positions, codes, root)
    assert sorted(map(str, again.select("mmsi", "segment_no", "count").collect())) == first
    stored = spark.read.schema(traj.schema).parquet(f"{root}/trajectories")
    assert stored.count() == traj.count() + len(first)
    assert stored.join(traj.select("id"), "id").select(traj.columns).exceptAll(traj).count() == 0


def test_arranged_files_cover_small_areas(spark, tmp_path):
    pick = random.Random(3)
    places = [(12.0, 57.0), (-60.0, -30.0), (120.0, 20.0), (12.0, -40.0)]
    rows = []
    for k in range(400):
        lon, lat = places[k % 4]
        line = [(lon + pick.random(), lat + pick.random()) for _ in range(3)]
        rows.append((k, "2023_05", [*line, None, (float("nan"), 1.0)] if k % 7 == 0 else line))
    rows += [(400, "2023_05", []), (401, "2023_05", [(float("nan"), 2.0)]), (402, "2023_06", [(500.0, 95.0)])]
    traj = spark.createDataFrame(rows, "id long, year_month string, coordinates array<struct<lon:double,lat:double>>")
    store = arrange_by_area(traj, str(tmp_path / "one"), segments_per_file=50)
    assert store.count() == len(rows)
    box = (12.0, 57.0, 13.0, 58.0)
    hits = trajectories_in_bbox(store, box)
    assert {r.id for r in hits.collect()} == set(range(0, 400, 4))
    file = F.input_file_name().alias("file")
    files = store.groupBy(file).agg(F.min("min_lon").alias("west"), F.max("max_lon").alias("east"), F.min("min_lat").alias("south"), F.max("max_lat").alias("north"))
    assert files.where("west <= 13 AND east >= 12 AND south <= 58 AND north >= 57").count() <= files.count() / 2
    again = arrange_by_area(store, str(tmp_path / "two"))
    assert sorted(map(str, again.collect())) == sorted(map(str, store.collect()))


def test_only_real_changes_start_a_version(spark):
    day = dt.timedelta(days=1)
    given = [(None, "Anna ", 70), ("1", " anna", None), (None, "ANNA", 70), ("1", "  ", 70), ("2", None, 70), (None, "Anna  Maria", 70), ("2", "anna\tmaria", 70), ("2", "Anna", 80)]
    rows = [("v", START + k * day, "f", k, *values) for k, values in enumerate(given)] + [(None, START, "f", 99, "1", "x", 1), ("w", START, "f", 100, None, None, None)]
    got = vessel_history(spark.createDataFrame(rows, f"{REPORT}, imo string, ship_name string, type_of_ship int")).orderBy("mmsi", "version").collect()
    last = dt.date(9999, 12, 31)
    assert [tuple(r) for r in got] == [
        ("v", 1, "1", "ANNA", 70, dt.date(2023, 5, 1), dt.date(2023, 5, 5), 4), ("v", 2, "2", "ANNA", 70, dt.date(2023, 5, 5), dt.date(2023, 5, 6), 1),
        ("v", 3, "2", "ANNA MARIA", 70, dt.date(2023, 5, 6), dt.date(2023, 5, 8), 2), ("v", 4, "2", "ANNA", 80, dt.date(2023, 5, 8), last, 1),
        ("w", 1, None, None, None, dt.date(2023, 5, 1), last, 1)]


def test_mixed_tracks_equal_a_plain_walk(spark):
    pick = random.Random(8)
    rows = []
    for mmsi, homes in (("a", [(10.0, 50.0)]), ("b", [(10.0, 50.0), (14.0, 55.0)]), ("c", [(179.9, 0.0), (-179.9, 0.0), (0.0, 89.0)])):
        for k in range(150):
            lon, lat = pick.choice(homes if k > 20 else homes[:1])
            rows.append((mmsi, START + dt.timedelta(seconds=60 * pick.randrange(400)), f"f{pick.randrange(3)}", len(rows), lon + pick.uniform(0, 0.006), lat + pick.uniform(0, 0.006)))
    rows += [("a", START, "f", 9000, None, 50.0), ("a", START, "f", 9001, float("nan"), 50.0), (None, START, "f", 9002, 10.0, 50.0), ("a", START, "f", 9003, 10.0, 91.0)]

    def metres(a, b):
        half = sin(radians(b[1] - a[1]) / 2) ** 2 + cos(radians(a[1])) * cos(radians(b[1])) * sin(radians(b[0] - a[0]) / 2) ** 2
        return 2 * 6371008.8 * asin(sqrt(half))
    expected, tracks = {}, {}
    for mmsi, when, file, index, lon, lat in sorted(rows[:-4], key=lambda r: r[:4]):
        own = tracks.setdefault(mmsi, {})
        near = sorted((metres(p, (lon, lat)), no) for no, (t, p) in own.items() if metres(p, (lon, lat)) <= 1000 + 60 * 1852 * (when - t).total_seconds() / 3600)
        no = near[0][1] if near else len(own) + 1
        own[no] = (when, (lon, lat))
        expected[file, index] = no
    assert len(tracks["a"]) == 1 and len(tracks["b"]) > 1 and len(tracks["c"]) > 1
    frame = spark.createDataFrame(rows, f"{REPORT}, longitude double, latitude double").repartition(5)
    assert {(r.source_file, r.row_index): r.track_no for r in separate_identities(frame).collect()} == expected


def test_silences_and_holes_end_a_visit(spark):
    hours = [0, 1, 2, 26, 51, 52, 53]  # a silence of exactly a day, then one of 25 hours
    places = [(0.0, 0.0), (1.0, 1.0), (1.0, 1.0), (1.0, 1.0), (1.0, 1.0), (5.0, 5.0), (10.0, 3.0)]
    speeds = [None, float("nan"), 4.0, 2.0, None, 1.0, 3.0]
    rows = [("v", 1, START + dt.timedelta(hours=h), *p, s) for h, p, s in zip(hours, places, speeds)] + [("v", 1, START, float("nan"), 1.0, 9.0)]
    points = spark.createDataFrame(rows, "mmsi string, ship_id long, timestamp timestamp, longitude double, latitude double, speed_over_ground double")
    square = [[(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0), (0.0, 0.0)], [(4.0, 4.0), (6.0, 4.0), (6.0, 6.0), (4.0, 6.0), (4.0, 4.0)]]
    zones = spark.createDataFrame([(7, 200, square)], "area_id long, depth int, rings array<array<struct<lon:double,lat:double>>>")
    got = zone_visits(points, zones).orderBy("visit_no").collect()
    assert [(r.visit_no, r.points, r.mean_speed, r.max_speed) for r in got] == [(1, 4, 3.0, 4.0), (2, 1, None, None), (3, 1, 3.0, 3.0)]
