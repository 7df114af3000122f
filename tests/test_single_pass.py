"""Jobs over reports read and write no more than they need. The reports are made up for the test."""

import datetime as dt
import glob

import pytest

from seatrack.operators import sequencing
from seatrack.plans import deliveries, ingest, tracks

RAW = ("source_file string, row_index long, base_station_time_stamp string, mmsi string, latitude double, longitude double, navigational_status_text string, "
       "speed_over_ground double, course_over_ground double, heading double, imo string, type_of_ship_and_cargo double, type_of_ship double, type_of_cargo double, "
       "draught double, size_a double, size_b double, size_c double, size_d double, ship_name string, destination string")


def raw_reports(spark, vessels=3, reports=510):
    start = dt.datetime(2023, 4, 1)
    rows = [("ais-2023-04-01.csv", v * reports + k, (start + dt.timedelta(hours=k)).strftime("%d %b %Y %H:%M:%S"), f"v{v}", 55.0, 10 + k / 1000, "Engine",
             9.0, 1.0, 2.0, "i", 70.0, 7.0, 0.0, 5.0, 1.0, 1.0, 1.0, 1.0, "made up", "Nowhere") for v in range(vessels) for k in range(reports)]
    return spark.createDataFrame(rows, RAW)


@pytest.fixture
def folder(spark, tmp_path):
    raw_reports(spark).write.parquet(str(tmp_path / "ais_reports.parquet"))
    ships = "ship_id long, mmsi string, imo string, valid_from date, valid_to date"
    spark.createDataFrame([(1, "v0", None, dt.date(2020, 1, 1), dt.date(2030, 1, 1))], ships).write.parquet(str(tmp_path / "ships.parquet"))
    return str(tmp_path)


def test_vessels_are_built_once(spark, folder):
    built = ingest.run_build_ships(spark, folder)
    assert built.count() == 3
    assert not [f for f in built.inputFiles() if "ais_reports" in f]


@pytest.fixture
def ranged(monkeypatch):
    """The columns of each table of reports that is written while they are numbered."""
    seen, cut = [], sequencing.cut_lineage
    monkeypatch.setattr(sequencing, "cut_lineage", lambda df, name: seen.append(set(df.columns) - {"_place"}) or cut(df, name))
    return seen


def test_segment_points_numbers_only_its_columns(spark, folder, ranged):
    assert tracks.run_segment_points(spark, folder).count() == 3 * 501
    assert ranged == [{"source_file", "row_index", "mmsi", "timestamp"}]


def test_packing_numbers_only_track_columns(spark, folder, ranged):
    assert tracks.run_assemble_trajectories(spark, folder).count() == 6
    assert len(ranged) == 1 and not ranged[0] & {"imo", "ship_name", "destination", "size_a"}


def test_deliveries_number_only_track_columns(spark, tmp_path, ranged):
    deliveries.ingest_delivery(spark, raw_reports(spark), str(tmp_path))
    assert deliveries.stored_segments(spark, str(tmp_path)).count() == 3
    assert len(ranged) == 1 and not ranged[0] & {"imo", "ship_name", "destination", "size_a"}
