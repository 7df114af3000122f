"""Nearest port within a radius, on the sphere.

Ports are spread over a latitude/longitude grid whose cells are at least the
search radius in latitude; each port is listed in every cell its radius can
reach (wider in longitude towards the poles). A point then looks only at the
ports of its own cell, an equi-join, and the exact great-circle distance
settles the rest.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatrack.functions.geometry import EARTH_RADIUS_M, haversine_m


def _cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("long")


def port_cells(ports: DataFrame, radius_m: float, cell_deg: float, name_col: str = "name",
               geom_col: str = "geometry") -> DataFrame:
    """Ports listed once per grid cell within ``radius_m`` of them."""
    dlat = math.degrees(radius_m / EARTH_RADIUS_M)
    lat = F.col("_pgeom")["lat"]
    lon = F.col("_pgeom")["lon"]
    reach = F.least(F.abs(lat) + F.lit(dlat), F.lit(89.999))
    dlon = F.least(F.lit(dlat) / F.cos(F.radians(reach)), F.lit(180.0))
    # A port near longitude 180 also reaches cells beyond it, at the other end.
    turns = F.array(*map(F.lit, (-360.0, 0.0, 360.0)))
    xs = F.flatten(F.transform(turns, lambda t: F.sequence(_cell(lon - dlon + t, cell_deg), _cell(lon + dlon + t, cell_deg))))
    xs = F.array_distinct(F.filter(xs, lambda x: x.between(math.floor(-180 / cell_deg), math.floor(180 / cell_deg))))
    ys = F.sequence(_cell(lat - F.lit(dlat), cell_deg), _cell(lat + F.lit(dlat), cell_deg))
    return (ports.select(F.col(name_col).alias("_port"), F.col(geom_col).alias("_pgeom"))
            .withColumn("_cx", F.explode(xs)).withColumn("_cy", F.explode(ys)))


def nearest_port(df: DataFrame, point_col: str, key_cols: list[str], ports: DataFrame,
                 radius_m: float = 10_000.0, prefix: str = "port") -> DataFrame:
    """Add ``<prefix>`` (name) and ``<prefix>_distance`` (metres) of the nearest
    port within ``radius_m`` of ``point_col``; ties go to the smaller name,
    then the smaller position. Rows with no port in range, or a null point,
    get nulls. ``key_cols`` must identify the rows of ``df``.
    """
    cell_deg = max(math.degrees(radius_m / EARTH_RADIUS_M), 1e-6)
    pc = port_cells(ports, radius_m, cell_deg)
    pts = (df.select(*key_cols, F.col(point_col).alias("_pt"))
           .where(F.col("_pt").isNotNull())
           .withColumns({"_cx": _cell(F.col("_pt")["lon"], cell_deg), "_cy": _cell(F.col("_pt")["lat"], cell_deg)}))
    cand = pts.join(pc, ["_cx", "_cy"]).withColumn("_d", haversine_m(F.col("_pt"), F.col("_pgeom")))
    best = (cand.where(F.col("_d") <= radius_m)
            .groupBy(*key_cols)
            .agg(F.min(F.struct("_d", "_port", F.col("_pgeom")["lon"].alias("_lo"),
                                F.col("_pgeom")["lat"].alias("_la"))).alias("_m"))
            .select(*key_cols, F.col("_m")["_port"].alias(prefix), F.col("_m")["_d"].alias(f"{prefix}_distance")))
    return df.join(best, key_cols, "left")
