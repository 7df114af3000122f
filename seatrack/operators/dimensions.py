"""Vessel and status dimensions, and the lookups that attach their keys.

Dimension tables are small next to the reports, but the vessel register grows
with the data. So no broadcast is forced: Spark broadcasts a side only while
its size is under ``spark.sql.autoBroadcastJoinThreshold``, which AQE checks
again at run time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHIP_ATTRIBUTES = ["imo", "ship_name", "type_of_ship_and_cargo", "type_of_ship", "type_of_cargo",
                   "draught", "size_a", "size_b", "size_c", "size_d"]
OPEN_END = dt.date(9999, 12, 31)


def ship_id_for(mmsi) -> F.Column:
    """Stable vessel key for a vessel first seen in the reports: a hash of its mmsi."""
    return F.abs(F.xxhash64(mmsi))


def build_ships(clean: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per mmsi from its earliest report by (timestamp, source_file, row_index).

    Attributes are copied as they are, nulls included. With ``existing``, only
    mmsi values it lacks are returned, so stored rows are never changed.
    """
    attrs = [c for c in SHIP_ATTRIBUTES if c in clean.columns]
    first = clean.groupBy("mmsi").agg(
        F.min_by(F.struct(*attrs, "timestamp"),
                 F.struct("timestamp", "source_file", "row_index")).alias("r"))
    ships = first.select(
        ship_id_for(F.col("mmsi")).alias("ship_id"), "mmsi",
        *[F.col("r")[c].alias(c) for c in attrs],
        F.to_date(F.col("r")["timestamp"]).alias("valid_from"),
        F.lit(OPEN_END).alias("valid_to"))
    if existing is not None:
        known = existing.select(F.col("mmsi").alias("_known"))
        ships = ships.join(known, F.col("mmsi").eqNullSafe(F.col("_known")), "left_anti")
    return ships


def build_nav_status(reports: DataFrame, existing: DataFrame,
                     text_col: str = "navigational_status_text") -> DataFrame:
    """The status dictionary extended with report texts it does not hold.

    New codes get ids after the current maximum, in alphabetical order; their
    description is the code itself. The set of new codes is at most the
    vocabulary of the feed, so numbering them in one window is cheap.
    """
    new = (reports.select(F.col(text_col).alias("code")).where(F.col("code").isNotNull()).distinct()
           .join(existing.select("code"), "code", "left_anti"))
    top = existing.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    numbered = (new.withColumn("id", (F.lit(top) + F.row_number().over(Window.orderBy("code"))).cast("int"))
                .select("id", "code", F.col("code").alias("description")))
    return existing.select("id", "code", "description").unionByName(numbered)


def attach_ship_keys(reports: DataFrame, ships: DataFrame) -> DataFrame:
    """Add ``ship_id`` by exact mmsi; 0 for an unregistered vessel."""
    keys = ships.select(F.col("mmsi").alias("_ship_mmsi"), F.col("ship_id").alias("_ship_id"))
    return (reports.join(keys, reports["mmsi"] == keys["_ship_mmsi"], "left")
            .withColumn("ship_id", F.coalesce(F.col("_ship_id"), F.lit(0)).cast("long"))
            .drop("_ship_mmsi", "_ship_id"))


def encode_status(reports: DataFrame, nav_status: DataFrame,
                  text_col: str = "navigational_status_text") -> DataFrame:
    """Add ``status_id``: the dictionary id of the status text, 0 when null or
    unknown. The feed's own numeric code stays in ``navigational_status``."""
    codes = nav_status.select(F.col("code").alias("_code"), F.col("id").alias("_status_id"))
    return (reports.join(codes, reports[text_col] == codes["_code"], "left")
            .withColumn("status_id", F.coalesce(F.col("_status_id"), F.lit(0)).cast("int"))
            .drop("_code", "_status_id"))


def decode_status(points: DataFrame, nav_status: DataFrame, id_col: str = "navigational_status",
                  out: str = "status") -> DataFrame:
    """Add the status text of a dictionary id (null for 0 or an unknown id)."""
    codes = nav_status.select(F.col("id").alias("_sid"), F.col("code").alias("_scode"))
    return (points.join(codes, points[id_col] == codes["_sid"], "left")
            .withColumnRenamed("_scode", out).drop("_sid"))
