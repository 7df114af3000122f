"""Helpers shared by the ready-made queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatrack.session import use_utc
from seatrack.sources.tables import read_table


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table of the data folder, with the session pinned to UTC."""
    use_utc(spark)
    return read_table(spark, data_dir, name)
