"""Map layers: ports, sea-depth polygons and nautical features.

Layers arrive as line-delimited GeoJSON (one feature per line, as map
converters emit them) or, for ports and other point lists, as CSV with
coordinate columns. Loading a layer replaces the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatrack.functions.geometry import point

_COORD = T.ArrayType(T.DoubleType())
_GEOMETRY_SCHEMAS = {
    "Point": T.StructType([T.StructField("coordinates", _COORD)]),
    "LineString": T.StructType([T.StructField("coordinates", T.ArrayType(_COORD))]),
    "Polygon": T.StructType([T.StructField("coordinates", T.ArrayType(T.ArrayType(_COORD)))]),
    "MultiPolygon": T.StructType([T.StructField("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(_COORD))))]),
}
LAYER_PROPERTIES = {
    "ports": {"name": "string", "scalerank": "int", "country": "string"},
    "depth_areas": {"area_id": "long", "depth": "int"},
    "map_features": {"osm_id": "long", "kind": "string", "name": "string", "waterway": "string",
                     "harbour": "string", "wetland": "string"},
}


def _pt(c: F.Column) -> F.Column:
    return F.struct(F.get(c, 0).alias("lon"), F.get(c, 1).alias("lat"))


def _line(c: F.Column) -> F.Column:
    return F.transform(c, _pt)


def read_geojson_lines(spark: SparkSession, path: str, properties: dict[str, str]) -> DataFrame:
    """Features of line-delimited GeoJSON: the chosen properties plus the
    geometry type and its raw JSON."""
    props = T.StructType([T.StructField(k, T.StringType()) for k in properties])
    schema = T.StructType([T.StructField("properties", props),
                           T.StructField("geometry", T.StructType([T.StructField("type", T.StringType())]))])
    text = spark.read.text(path)
    parsed = text.select(F.from_json("value", schema).alias("f"), F.get_json_object("value", "$.geometry").alias("g"))
    return parsed.select(*[F.col("f.properties")[k].try_cast(t).alias(k) for k, t in properties.items()],
                         F.col("f.geometry.type").alias("geometry_type"), F.col("g").alias("geometry_json"))


def geojson_layer(spark: SparkSession, path: str, layer: str) -> DataFrame:
    """A layer's rows from line-delimited GeoJSON.

    Ports are points; depth areas are polygons, one row per polygon part, as
    closed rings (outer first); map features keep lines and points as a
    ``way`` line (one point for a point).
    """
    f = read_geojson_lines(spark, path, LAYER_PROPERTIES[layer])
    g, gt = F.col("geometry_json"), F.col("geometry_type")

    def coords(kind):
        return F.from_json(g, _GEOMETRY_SCHEMAS[kind])["coordinates"]

    keys = list(LAYER_PROPERTIES[layer])
    if layer == "ports":
        return f.select("name", _pt(coords("Point")).alias("geometry"), "scalerank", "country")
    if layer == "depth_areas":
        parts = F.when(gt == "Polygon", F.array(coords("Polygon"))).otherwise(coords("MultiPolygon"))
        rows = f.select(*keys, F.posexplode(parts).alias("part", "rings"))
        return rows.select("area_id", "depth", F.transform("rings", _line).alias("rings"))
    if layer == "map_features":
        way = F.when(gt == "Point", F.array(_pt(coords("Point")))).otherwise(_line(coords("LineString")))
        return f.select("osm_id", "kind", way.alias("way"), "name", "waterway", "harbour", "wetland")
    raise ValueError(f"unknown layer {layer}")


def load_map_layer(spark: SparkSession, path: str, layer: str, target: str) -> DataFrame:
    """Replace the stored layer at ``target`` with the features at ``path``."""
    geojson_layer(spark, path, layer).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def load_point_csv(spark: SparkSession, path: str, x: str = "longitude", y: str = "latitude") -> DataFrame:
    """Any CSV with coordinate columns as a point table.

    The coordinate columns are the first whose names start with ``x`` and
    ``y`` (case-insensitive), so ``lon``/``longitude`` style prefixes work.
    Adds ``gid``, a unique row id, and ``geom``, the point.
    """
    df = spark.read.option("header", True).option("escape", '"').csv(path)

    def find(prefix):
        for c in df.columns:
            if c.lower().startswith(prefix.lower()):
                return c
        raise ValueError(f"no column starting with {prefix!r} in {df.columns}")

    xc, yc = find(x), find(y)
    return df.select(F.monotonically_increasing_id().alias("gid"), *df.columns,
                     point(F.col(xc).try_cast("double"), F.col(yc).try_cast("double")).alias("geom"))


def nautical_features(features: DataFrame) -> DataFrame:
    """Lines tagged as waterways and points tagged as harbours (empty tags
    count as tagged; case is kept), with the tag value."""
    line = (F.col("kind") == "line") & F.col("waterway").isNotNull()
    pnt = (F.col("kind") == "point") & F.col("harbour").isNotNull()
    return (features.where(line | pnt)
            .select("osm_id", "kind", "name", F.when(line, F.col("waterway")).otherwise(F.col("harbour")).alias("tag"),
                    "way"))
