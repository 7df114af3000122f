"""Hand-worked cases, including values exactly on thresholds."""

import datetime as dt

from pyspark.sql import functions as F

from seatrack.functions import geometry as G
from seatrack.functions.text import column_name, file_month
from seatrack.operators import cleaning, intervals, search, trajectories, voyages

T = dt.datetime


def test_station_times_parse_and_localize(spark):
    rows = [("01 jan 2018 00:00:00.000 UTC", T(2017, 12, 31, 23, 0)),
            ("01 maj 2023 12:00:00.999 CEST", T(2023, 5, 1, 10, 0)),
            ("26 mar 2023 02:30:00", T(2023, 3, 26, 1, 0)),      # does not exist in Berlin
            ("29 okt 2023 02:30:00", T(2023, 10, 29, 1, 30)),    # occurs twice: standard time
            ("1 Okt 2023 10:00:00.123456 CET", T(2023, 10, 1, 8, 0)),
            ("not available", None), ("", None), (None, None), ("31 feb 2023 00:00:00", None)]
    df = spark.createDataFrame([(r[0],) for r in rows], "base_station_time_stamp string")
    out = cleaning.localize_timestamps(cleaning.parse_timestamps(df)).collect()
    assert [r["timestamp"] for r in out] == [r[1] for r in rows]
    assert out[1]["wall_time"] == T(2023, 5, 1, 12, 0)


def test_cast_columns_strips_float_suffix(spark):
    df = spark.createDataFrame([("249465000", "9114763.0", "80.0", "18.0", "0.0"),
                                ("2.0", None, None, "x", "7")],
                               "mmsi string, imo string, type_of_ship_and_cargo string, type_of_ship string, type_of_cargo string")
    out = cleaning.cast_columns(df).collect()
    assert (out[0]["mmsi"], out[0]["imo"], out[0]["type_of_ship_and_cargo"], out[0]["type_of_cargo"]) == (
        "249465000", "9114763", 80, 0)
    assert (out[1]["mmsi"], out[1]["imo"], out[1]["type_of_ship"], out[1]["type_of_cargo"]) == ("2", None, None, 7)


def test_file_month(spark):
    names = {"rx00/ais-2023-03-14.csv": "2023_03", "rx00/export 2023.03.14.csv": "2023_03",
             "rx00/aisdk_20230314.csv": "Unknown", "rx00/misc_export.csv": "Unknown",
             "rx01/ais-2023-02-30.csv": "Unknown", "2019_12_01 dump.csv": "2019_12"}
    df = spark.createDataFrame([(k,) for k in names], "f string")
    got = {r["f"]: r["m"] for r in df.select("f", file_month(F.col("f")).alias("m")).collect()}
    assert got == names


def test_column_names():
    assert column_name("Speed over ground") == "speed_over_ground"
    assert column_name("RateOfTurn") == "rate_of_turn"
    assert column_name("Country (AIS)") == "country_ais"
    assert column_name("ETA-day") == "eta_day"


def test_gap_flags(spark):
    days = [0, 1, 3, 31, 58]
    ts = [T(2023, 1, 1) + dt.timedelta(days=d) for d in days]
    df = spark.createDataFrame([(1, ts), (2, ts[:2]), (3, [T(2023, 1, 1), T(2023, 1, 2, 0, 0, 1)])],
                               "id long, timestamps array<timestamp>")
    out = {r["id"]: r for r in trajectories.flag_gaps(df).collect()}
    assert out[1]["missing_data"] and out[1]["missing_data_info"] == '{"indices":[3,2,3,4],"gap_duration":"more than 27 day"}'
    assert not out[2]["missing_data"] and out[2]["missing_data_info"] == "{}"   # exactly one day is no gap
    assert out[3]["missing_data_info"] == '{"indices":[1],"gap_duration":"more than a day"}'


def test_speed_array_filters(spark):
    df = spark.createDataFrame([(1, [3.0, None]), (2, [1.0, None]), (3, []), (4, None), (5, [2.0])],
                               "id int, speed_over_ground array<double>")
    anyf = {r["id"]: r["v"] for r in df.select("id", search.reaches_speed(2.0).alias("v")).collect()}
    minf = {r["id"]: r["v"] for r in df.select("id", search.never_below(2.0).alias("v")).collect()}
    assert anyf == {1: True, 2: False, 3: False, 4: False, 5: True}
    assert minf == {1: True, 2: False, 3: True, 4: True, 5: True}


def _line(*pts):
    return [{"lon": float(x), "lat": float(y)} for x, y in pts]


def test_gate_cases(spark):
    lines = {1: _line((11.75, 57.4), (11.75, 57.6)), 2: _line((11.8, 57.5), (12, 58)),
             3: _line((11, 57.5), (12, 57.5)), 4: _line((11.6, 57.45), (11.75, 57.7)),
             5: _line((11.75, 57.5)), 6: _line((11.75, 57.6))}
    df = spark.createDataFrame(list(lines.items()), "id int, coordinates array<struct<lon:double,lat:double>>")
    hit = {r["id"] for r in df.where(G.line_meets_box(F.col("coordinates"), 11.7, 57.5, 11.8, 57.5)).collect()}
    assert hit == {1, 2, 3, 5}


def _points(spark, rows):
    return spark.createDataFrame(rows, "ship_id long, timestamp timestamp, status string, speed_over_ground double, "
                                       "longitude double, latitude double").withColumn(
        "geom", G.point("longitude", "latitude"))


def test_state_machine(spark):
    seq = [("Moored", 0.0), ("Sailing", 5.0), ("Sailing", 6.0), ("Moored", 0.0), ("Moored", 2.0),
           ("Sailing", 0.0), ("Sailing", 4.0), ("Sailing", 4.0)]
    t0 = T(2023, 1, 1)
    rows = [(1, t0 + dt.timedelta(minutes=i), s, v, float(i), 0.0) for i, (s, v) in enumerate(seq)]
    out = sorted((r["start_dt"], r["end_dt"]) for r in voyages.voyages_by_state(_points(spark, rows)).collect())
    m = [t0 + dt.timedelta(minutes=i) for i in range(8)]
    assert out == [(m[1], m[3]), (m[4], m[4]), (m[5], m[5])]


def _model_track(spark):
    t0 = T(2023, 1, 1)
    rows = []
    for h in range(16):
        if h in (0, 8):
            s, v = "Engine", 0.1
        elif h in (7, 15):
            s, v = "Moored", 0.0
        else:
            s, v = "Engine", 10.0
        rows.append((1, t0 + dt.timedelta(hours=h), s, v, float(h), 0.0))
    return _points(spark, rows), [t0 + dt.timedelta(hours=h) for h in range(16)]


def test_sql_model_track(spark):
    pts, h = _model_track(spark)
    slow = voyages.voyages_by_slow_points(pts).collect()
    assert [(r["start_dt"], r["end_dt"], r["destination"]["lon"]) for r in slow] == [(h[0], h[7], 8.0)]
    change = sorted((r["start_dt"], r["end_dt"]) for r in voyages.voyages_by_status_change(pts).collect())
    assert change == [(h[0], h[7]), (h[7], h[8]), (h[8], h[15])]
    missing = sorted((r["start_dt"], r["end_dt"]) for r in voyages.voyages_missing_data(pts).collect())
    assert missing == [(h[1], h[2]), (h[7], h[8]), (h[9], h[10])]
    v = spark.createDataFrame([(1, 1, h[0], h[7])], "voyage_id long, ship_id long, start_dt timestamp, end_dt timestamp")
    counts = intervals.voyage_point_counts(v, pts.select("ship_id", "timestamp")).collect()
    assert counts[0]["point_count"] == 8


def test_bucket_starts(spark):
    df = spark.createDataFrame([(T(2023, 1, 1, 10, 37, 45),)], "t timestamp")
    got = [df.select(intervals.bucket_start(F.col("t"), m)).first()[0] for _, m in intervals.RESOLUTIONS]
    assert got == [T(2023, 1, 1, 10, 37), T(2023, 1, 1, 10, 35), T(2023, 1, 1, 10, 30), T(2023, 1, 1, 10, 0)]


def test_arrival_rule_on_threshold(spark):
    n = 60
    status = [0] * 40 + [5] * 20
    speed = [2.0] * 40 + [0.0] * 20
    below = speed[:]
    below[20:40] = [1.5] * 20          # middle mean exactly 1.5 is not moving
    df = spark.createDataFrame([(1, [T(2023, 1, 1)] * n, status, speed), (2, [T(2023, 1, 1)] * n, status, below),
                                (3, [T(2023, 1, 1)] * n, status, None)],
                               "id long, timestamps array<timestamp>, navigational_status array<int>, "
                               "speed_over_ground array<double>")
    got = {r["id"]: r["arrived"] for r in trajectories.detect_arrivals(df).collect()}
    assert got == {1: True, 2: False, 3: False}


def test_silences_are_filled_between_the_bounds(spark):
    at = dt.datetime(2023, 1, 1, 10)
    rows = [("a", 0, 10.0), ("a", 30, 40.0), ("a", 59, 50.0),              # 30 minutes on marks, then 29 minutes
            ("b", 2, 0.0), ("b", 2 + 1440, 14.4), ("b", 3 + 2 * 1440, 0.0),  # a day, then a minute more
            ("c", 0, 1.0), ("c", 20, 99.0), ("c", 40, 3.0), ("c", 41, float("nan"))]
    points = spark.createDataFrame([(m, at + dt.timedelta(minutes=t), 1, lat, 2.0) for m, t, lat in rows],
                                   "mmsi string, timestamp timestamp, ship_id long, latitude double, longitude double")
    got = {(r.mmsi, (r.timestamp - at).seconds // 60 + 1440 * (r.timestamp - at).days): round(r.latitude, 9) for r in trajectories.positions_in_silences(points).collect()}
    want = {("a", t): 10.0 + t for t in (5, 10, 15, 20, 25)} | {("c", t): 1 + t / 20 for t in range(5, 40, 5)}
    assert got == want | {("b", t): round((t - 2) / 100, 9) for t in range(5, 1442, 5)}
