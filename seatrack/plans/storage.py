"""Queries about stored tables and map layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatrack.plans.common import load
from seatrack.session import use_utc
from seatrack.sources import layers, tables

STAT_TABLES = ["ais_reports", "positions", "trajectories", "voyages", "ships"]


def run_table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, files and bytes of the stored tables, largest first."""
    use_utc(spark)
    return tables.table_stats(spark, {t: f"{data_dir.rstrip('/')}/{t}.parquet" for t in STAT_TABLES})


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in STAT_TABLES)


def run_nautical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waterway lines and harbour points of the map features."""
    return layers.nautical_features(load(spark, data_dir, "map_features"))


NAUTICAL_FEATURES_SQL = """
SELECT osm_id, kind, name, CASE WHEN kind = 'line' AND waterway IS NOT NULL THEN waterway ELSE harbour END AS tag, way
FROM map_features
WHERE (kind = 'line' AND waterway IS NOT NULL) OR (kind = 'point' AND harbour IS NOT NULL)
"""
