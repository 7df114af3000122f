"""Lanes: the ways that vessels take between two ports."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrack.operators import intervals
from seatrack.operators.groups import linked_groups
from seatrack.operators.near_lines import alike_lines
from seatrack.plans.analytics import with_ports
from seatrack.plans.common import load
from seatrack.session import cut_lineage

#: Greatest distance, in degrees, between the lines of voyages that took the same way.
LANE_WIDTH = 0.1
#: Points of lines that one block of voyages between two ports holds on average.
BLOCK_POINTS = 500_000
_PORTS = ["origin_port", "destination_port"]


def sailing_lanes(voyages: DataFrame, positions: DataFrame, ports: DataFrame) -> DataFrame:
    """Voyages grouped by the way they took: voyage_id, both ports, lane_id (the lowest
    voyage_id of the lane) and lane_voyages.

    Two voyages between the same ports are alike if no point of either is further than
    0.1 degrees from the other's line; chains of alike voyages make a lane. Voyages
    without a port at an end, without points or of an unknown vessel (ship_id 0) are
    left out, as are points off the globe.

    The lines between two ports are compared in blocks. A block returns just enough
    alike pairs to hold its lanes together, so these grow with the voyages, not with
    their pairs.
    """
    known = with_ports(voyages.where("ship_id != 0"), ports, ["voyage_id"]).where("origin_port IS NOT NULL AND destination_port IS NOT NULL")
    known = cut_lineage(known.select("voyage_id", "ship_id", "start_dt", "end_dt", *_PORTS), "voyages-with-ports")
    valid = positions.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    points = intervals.voyage_points(known, valid).groupBy("voyage_id").agg(F.sort_array(F.collect_list(F.struct("timestamp", "longitude", "latitude"))).alias("points"))
    lines = points.select("voyage_id", F.col("points.longitude").alias("lon"), F.col("points.latitude").alias("lat"))
    lines = cut_lineage(lines.join(known.select("voyage_id", *_PORTS).distinct(), "voyage_id"), "voyage-tracks")

    pieces = lines.groupBy(*_PORTS).agg(F.ceil(F.sum(F.size("lon")) / BLOCK_POINTS).cast("int").alias("pieces"))
    dealt = lines.join(pieces, _PORTS).withColumn("piece", F.pmod(F.xxhash64("voyage_id"), "pieces").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    blocks = dealt.select(*_PORTS, F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high"), "piece", F.col("voyage_id").alias("id"), "lon", "lat")

    def compare(block: pa.Table) -> pa.Table:
        return alike_lines(block, LANE_WIDTH)
    alike = blocks.groupBy(*_PORTS, "low", "high").applyInArrow(compare, "a long, b long")

    groups = linked_groups(cut_lineage(alike, "alike-voyages")).withColumnRenamed("node", "voyage_id")
    taken = lines.select("voyage_id", *_PORTS).join(groups, "voyage_id", "left").withColumn("group", F.coalesce("group", "voyage_id"))
    lanes = taken.groupBy("group").agg(F.min("voyage_id").alias("lane_id"), F.count("*").alias("lane_voyages"))
    return taken.join(lanes, "group").select("voyage_id", *_PORTS, "lane_id", "lane_voyages")


def run_sailing_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lanes of all stored voyages."""
    return sailing_lanes(*(load(spark, data_dir, name) for name in ("voyages", "positions", "ports")))
