"""Stores that are written again: null keys, rules that find nothing, late
deliveries, and text that needs quoting. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seatrack.functions.geometry import wkt
from seatrack.operators.ports import nearest_port
from seatrack.operators.trajectories import assign_routes
from seatrack.plans.backfill import backfill_reports
from seatrack.plans.deliveries import ingest_delivery, stored_segments
from seatrack.plans.tracks import ingest_trajectories
from seatrack.plans.voyages import store_voyage_rules
from seatrack.sources.feeds import read_feed_folder
from seatrack.sources.tables import append_new, rows_in_touch

POINT = "struct<lon:double,lat:double>"


def test_appending_null_keys_twice_adds_nothing(spark, tmp_path):
    rows = spark.createDataFrame([(None, 1), ("a", None), ("a", 2)], "mmsi string, k int")
    assert [append_new(rows, str(tmp_path / "t"), ["mmsi", "k"], ["k"]) for _ in range(3)] == [3, 0, 0]


def test_a_days_batch_reads_only_what_it_can_touch(spark, tmp_path):
    day = dt.datetime(2023, 1, 1)
    rows = spark.createDataFrame([(f"v{k % 3}", day + dt.timedelta(days=k), f"2023_{1 + k // 28:02d}") for k in range(168)],
                                 "mmsi string, start_dt timestamp, year_month string")
    path = str(tmp_path / "t")
    rows.write.partitionBy("year_month").parquet(path)
    batch = rows.where("start_dt = '2023-03-05'")
    touched = rows_in_touch(spark.read.parquet(path), batch, ["mmsi", "start_dt"], ["year_month"])
    plan = touched._jdf.queryExecution().executedPlan().toString()
    assert "2023_03" in plan.split("PartitionFilters:")[1].split("]")[0] and "PushedFilters: [IsNotNull(mmsi), IsNotNull(start_dt), GreaterThanOrEqual(mmsi" in plan
    assert touched.collect() == batch.select(*touched.columns).collect()
    assert append_new(batch.unionByName(batch.withColumn("mmsi", F.lit("new"))), path, ["mmsi", "start_dt"], ["mmsi"], ["year_month"]) == 1


def test_a_rule_that_finds_nothing_clears_its_voyages(spark, tmp_path):
    day = dt.datetime(2023, 1, 1)
    some = spark.createDataFrame([(1, day)], "ship_id long, start_dt timestamp")
    path = str(tmp_path / "voyages")
    store_voyage_rules({1: some, 2: some}, path)
    store_voyage_rules({1: some.limit(0)}, path)
    assert [r.voyage_model_id for r in spark.read.parquet(path).collect()] == [2]


def test_routes_of_an_unknown_vessel(spark):
    day = dt.datetime(2023, 1, 1)
    rows = spark.createDataFrame([(None, k, day + dt.timedelta(days=k), k == 0) for k in range(3)], "mmsi string, id long, start_dt timestamp, arrived boolean")
    assert sorted((r.id, r.route_no, r.route_key) for r in assign_routes(rows).collect()) == [(0, 0, None), (1, 1, None), (2, 1, None)]


def test_ports_across_the_date_line(spark):
    ports = spark.createDataFrame([("east", (179.99, 10.0)), ("far", (0.0, 10.0))], f"name string, geometry {POINT}")
    rows = spark.createDataFrame([(1, (-179.99, 10.0)), (2, (179.98, 10.0)), (3, (90.0, 0.0))], f"id long, p {POINT}")
    assert {r.id: r.port for r in nearest_port(rows, "p", ["id"], ports).collect()} == {1: "east", 2: "east", 3: None}


def test_lines_as_text_have_no_exponents(spark):
    row = spark.createDataFrame([([(0.0005, -0.00000012), (12.5, 0.0)],)], f"line array<{POINT}>")
    assert row.select(wkt(row["line"])).first()[0] == "LINESTRING(0.0005 -0.00000012, 12.5 0.0)"


def test_quotes_backslashes_and_long_headers(spark, tmp_path):
    extra = "x" * 70_000
    (tmp_path / "a.csv").write_text(f'mmsi,"Ship name",destination,{extra}\n1,"THE ""X"" BOAT","back\\",7\n', encoding="utf-8")
    row = read_feed_folder(spark, str(tmp_path)).first()
    assert (row.ship_name, row.destination, row[extra]) == ('THE "X" BOAT', "back\\", "7")


def test_late_deliveries_equal_one_full_ingest(spark, sf_small, tmp_path):
    raw = spark.read.parquet(f"{sf_small}/ais_reports.parquet").where("mmsi IS NOT NULL").limit(3000).cache()
    early = raw.where("pmod(xxhash64(source_file), 3) > 0")
    columns = ["mmsi", "start_dt", "end_dt", "count", "route_id", "year_month"]

    def rows(df):
        return sorted(map(repr, df.select(*columns).collect()))
    whole = rows(ingest_trajectories(spark, raw, None, str(tmp_path / "whole"), min_points=20))
    root = str(tmp_path / "late")
    ingest_trajectories(spark, early, None, root, min_points=20)
    assert rows(backfill_reports(spark, raw, root, min_points=20)) == whole
    assert rows(backfill_reports(spark, raw, root, min_points=20)) == whole


def test_deliveries_in_any_order_equal_one_full_ingest(spark, sf_small, tmp_path, monkeypatch):
    raw = spark.read.parquet(f"{sf_small}/ais_reports.parquet").limit(3000)
    raw = raw.withColumn("mmsi", F.when(F.col("mmsi") != raw.first().mmsi, F.col("mmsi"))).cache()  # one vessel without an identity
    columns = ["mmsi", "start_dt", "end_dt", "coordinates", "missing_data", "arrived", "route_id", "year_month"]

    def rows(df):
        return sorted(map(repr, df.select(*columns).collect()))
    whole = rows(ingest_trajectories(spark, raw, None, str(tmp_path / "whole"), min_points=20))
    root = str(tmp_path / "parts")

    def deliver(part):
        ingest_delivery(spark, raw.where(F.pmod(F.xxhash64("source_file"), F.lit(3)) == part), root, min_points=20)
    deliver(2)
    before = rows(stored_segments(spark, root))
    with monkeypatch.context() as stopped:  # a delivery that stops before its segments are stored
        stopped.setattr("seatrack.plans.deliveries._resumed_segments", None)
        with pytest.raises(TypeError):
            deliver(0)
    assert rows(stored_segments(spark, root)) == before
    for part in (0, 1, 0):
        deliver(part)
    assert rows(stored_segments(spark, root)) == whole
