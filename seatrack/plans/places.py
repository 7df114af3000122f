"""Places where vessels regularly stop, found from their reports alone."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrack.functions.geometry import EARTH_RADIUS_M, haversine_m, point
from seatrack.operators import sequencing
from seatrack.operators.groups import linked_groups
from seatrack.operators.ports import nearest_port
from seatrack.plans.common import load
from seatrack.session import cut_lineage

STOP_SPEED = 0.3
#: Points this near each other, in metres, belong together.
REACH_M = 500.0
LEAST_VESSELS = 3
#: Height and greatest width of a grid cell, small enough for all points of a cell to be near each other.
CELL_M = 200.0
_HEIGHT = math.degrees(CELL_M / EARTH_RADIUS_M)
_ROW_IDS = 1 << 20  # more than the columns of any row


def _cosines(row: Column) -> tuple[Column, Column]:
    """Cosine of a row's latitude where the row is longest and where it is shortest."""
    south, north = row * _HEIGHT - 90, (row + 1) * _HEIGHT - 90
    low = F.when((south <= 0) & (north >= 0), 0.0).otherwise(F.least(F.abs(south), F.abs(north)))
    high = F.least(F.greatest(F.abs(south), F.abs(north)), F.lit(90.0))
    return F.cos(F.radians(low)), F.greatest(F.cos(F.radians(high)), F.lit(1e-9))


def _columns(row: Column) -> Column:
    """Number of cells in a row around the globe."""
    return F.greatest(F.ceil(_cosines(row)[0] * 360 / _HEIGHT), F.lit(1))


def _cell(longitude: Column, latitude: Column) -> Column:
    row = F.floor((latitude + 90) / _HEIGHT)
    return row * _ROW_IDS + F.pmod(F.floor((longitude + 180) / 360 * _columns(row)), _columns(row))


def _cells_around(cells: DataFrame) -> DataFrame:
    """(cell, other) for all pairs of used cells that can hold near points, each cell with itself too."""
    row, column = F.floor(F.col("cell") / _ROW_IDS), F.col("cell") % _ROW_IDS
    rows = math.ceil(REACH_M / CELL_M)
    near = cells.select("cell", row.alias("row"), (column / _columns(row)).alias("west"), ((column + 1) / _columns(row)).alias("east"),
                        F.explode(F.sequence(row - rows, row + rows)).alias("to"))
    # The greatest difference in longitude that the reach allows between the two rows, as a share of the globe.
    shortest = F.sqrt(_cosines(F.col("row"))[1] * _cosines(F.col("to"))[1])
    turn = F.asin(F.least(F.lit(1.0), math.sin(REACH_M / 2 / EARTH_RADIUS_M) / shortest)) / math.pi + 1e-9
    count = _columns(F.col("to"))
    span = F.sequence(F.floor((F.col("west") - turn) * count), F.floor((F.col("east") + turn) * count))
    near = near.select("cell", "to", F.explode(F.array_distinct(F.transform(span, lambda c: F.pmod(c, count)))).alias("column"))
    return near.select("cell", (F.col("to") * _ROW_IDS + F.col("column")).alias("other")).join(cells.select(F.col("cell").alias("other")), "other")


def _busy(spots: DataFrame, around: DataFrame) -> DataFrame:
    """Spots with enough vessels near them.

    All points of a cell are near each other, so a cell with enough vessels needs no
    look at its points. In the others, points are compared with those of further
    vessels only, and only where there are enough vessels in the cells around.
    """
    vessels = cut_lineage(spots.select("cell", "mmsi").distinct(), "vessels-of-cells")
    cells = vessels.groupBy("cell").agg(F.count("mmsi").alias("own"))
    crowded = cells.where(F.col("own") >= LEAST_VESSELS).select("cell")
    open_cells = around.join(cells.where(F.col("own") < LEAST_VESSELS), "cell")
    further = open_cells.join(vessels.withColumnRenamed("cell", "other"), "other").join(vessels, ["cell", "mmsi"], "left_anti")
    enough = further.groupBy("cell", "own").agg(F.countDistinct("mmsi").alias("more")).where(F.col("own") + F.col("more") >= LEAST_VESSELS)
    further = further.select("cell", "other", "mmsi").join(enough.select("cell", "own"), "cell")
    there = spots.select(F.col("cell").alias("other"), "mmsi", point("longitude", "latitude").alias("there"))
    here = spots.select("cell", "longitude", "latitude").distinct()
    met = further.join(there, ["other", "mmsi"]).join(here, "cell").where(haversine_m(point("longitude", "latitude"), F.col("there")) <= REACH_M)
    met = met.groupBy("cell", "longitude", "latitude", "own").agg(F.countDistinct("mmsi").alias("more")).where(F.col("own") + F.col("more") >= LEAST_VESSELS)
    return spots.join(crowded, "cell", "left_semi").unionByName(spots.join(met, ["cell", "longitude", "latitude"], "left_semi"))


def _touching_cells(busy: DataFrame, around: DataFrame) -> DataFrame:
    """(a, b) for cells with busy points near each other, enough of them to link all that belong together.

    One point of each cell settles most pairs. The points of two cells are compared
    only if these links leave the cells in different groups.
    """
    one = busy.groupBy("cell").agg(F.min(point("longitude", "latitude")).alias("spot"))
    first, second = (one.select(F.col("cell").alias(end), F.col("spot").alias(f"spot_{end}")) for end in ("a", "b"))
    pairs = around.where("cell < other").select(F.col("cell").alias("a"), F.col("other").alias("b")).join(first, "a").join(second, "b")
    pairs = cut_lineage(pairs.select("a", "b", (haversine_m(F.col("spot_a"), F.col("spot_b")) <= REACH_M).alias("near")), "cell-pairs")
    links = pairs.where("near").select("a", "b")
    groups = linked_groups(links)
    left = pairs.where("NOT near")
    for end in ("a", "b"):
        left = left.join(groups.select(F.col("node").alias(end), F.col("group").alias(f"group_{end}")), end, "left")
    left = left.where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b"))
    spots = busy.select("cell", point("longitude", "latitude").alias("spot")).distinct()
    first, second = (spots.select(F.col("cell").alias(end), F.col("spot").alias(f"spot_{end}")) for end in ("a", "b"))
    found = left.select("a", "b").join(first, "a").join(second, "b").where(haversine_m(F.col("spot_a"), F.col("spot_b")) <= REACH_M)
    return links.unionByName(found.select("a", "b").distinct())


def stop_places(positions: DataFrame, ports: DataFrame) -> DataFrame:
    """Places where at least three vessels stopped, with the nearest port within 10 km.

    A stop is a report below 0.3 knots. It is busy if stops of three vessels or more
    lie within 500 m, its own included; busy stops that are within 500 m of each other,
    also through others, make one place. Numbers follow each place's westernmost stop.
    Reports without a speed or off the globe don't count.
    """
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    stops = positions.where(valid & (F.col("speed_over_ground") < STOP_SPEED))
    spots = stops.groupBy("longitude", "latitude", "mmsi").agg(F.count("*").alias("n"))
    spots = cut_lineage(spots.withColumn("cell", _cell(F.col("longitude"), F.col("latitude"))), "stops")
    around = cut_lineage(_cells_around(spots.select("cell").distinct()), "cells-around")
    busy = cut_lineage(_busy(spots, around), "busy-stops")
    groups = linked_groups(_touching_cells(busy, around)).withColumnRenamed("node", "cell")

    def mean(column: str) -> Column:
        return F.sum(F.col(column) * F.col("n")) / F.sum("n")
    places = busy.join(groups, "cell", "left").groupBy(F.coalesce("group", "cell").alias("place")).agg(
        F.min(F.struct("longitude", "latitude")).alias("first"), mean("longitude").alias("longitude"), mean("latitude").alias("latitude"),
        F.sum("n").alias("points"), F.countDistinct("mmsi").alias("vessels"))
    places = sequencing.position_in_range(places.withColumn("all", F.lit(0)), "all", ["first"])
    places = nearest_port(places.withColumn("centre", point("longitude", "latitude")), "centre", ["place"], ports)
    return places.select((F.col("k") + 1).alias("place_no"), "longitude", "latitude", "points", "vessels", "port")


def run_find_stop_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop places of all stored positions."""
    return stop_places(load(spark, data_dir, "positions"), load(spark, data_dir, "ports"))
