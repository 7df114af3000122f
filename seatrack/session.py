"""Session settings the jobs rely on, and a shared scratch location.

Timestamps are instants; every job renders and truncates them in UTC, so the
session time zone is pinned to UTC before a job builds its plan.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # The JVM leaves larger generated methods to its interpreter; Spark splits
    # stages beyond this size instead, which is about 3x faster on the spatial joins.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "seatrack", **conf: str) -> SparkSession:
    """Create or get a session with the settings above; extra settings override them."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, as all stored timestamps are UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, taken from ``spark.checkpoint.dir``.

    When the setting is absent in a local session, a fresh folder is made and
    registered as the checkpoint folder, so checkpoints and written
    intermediate tables land in the same place. On a cluster, where machines
    share no such folder, that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="seatrack-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/seatrack-runs/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table in a new folder under the shared
    checkpoint root and return the table read back.

    Like a reliable checkpoint it survives the loss of executors, but it
    computes ``df`` once (an eager RDD checkpoint computes it twice, once to
    count and once to save), stays columnar and lets later scans prune
    columns and push filters.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    # The schema is given so that an empty result (no data files) reads back.
    return spark.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local folders can be listed with ``os``."""
    return path[len("file:"):] if path.startswith("file:") else path


def is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


__all__ = [
    "RECOMMENDED_CONF",
    "build_session",
    "use_utc",
    "shared_root",
    "run_folder",
    "cut_lineage",
    "local_path",
    "is_local",
]
