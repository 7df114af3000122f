"""Backfilling late report files into stored trajectories.

Segments are cut by count, so one late report shifts every later boundary of
its vessel. The job therefore rebuilds every segment of each vessel the late
files touch, from all of that vessel's cleaned reports, and replaces those
vessels' rows in the month partitions where they had or now have segments.
Other vessels and months are not rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrack.operators import cleaning, dimensions
from seatrack.plans.tracks import build_trajectories
from seatrack.session import cut_lineage
from seatrack.sources.tables import append_new, new_rows, read_stored


def backfill_reports(spark: SparkSession, raw: DataFrame, root: str, min_points: int = 500) -> DataFrame:
    """Merge late raw lines into the data set at ``root`` (as written by
    ``ingest_trajectories``) and return the stored trajectories.

    Lines already stored are ignored, so rerunning a backfill changes nothing.
    """
    clean_path, traj_path = f"{root}/clean_reports", f"{root}/trajectories"
    clean, rejects = cleaning.clean_reports(raw)
    stored_clean = read_stored(spark, clean_path)
    # The new lines are materialised in the checkpoint folder: once they are
    # appended to the cleaned table, recomputing them from the table would
    # find nothing new.
    fresh = cut_lineage(new_rows(clean, stored_clean, cleaning.LINE_KEY, cleaning.LINE_KEY), "fresh_reports")
    touched = cut_lineage(fresh.select("mmsi").distinct(), "touched_vessels")
    if touched.limit(1).count() == 0:
        return read_stored(spark, traj_path)
    append_new(rejects, f"{root}/rejects", cleaning.LINE_KEY, cleaning.LINE_KEY, unique=True)
    append_new(dimensions.build_ships(fresh), f"{root}/ships", ["mmsi"], ["valid_from"], unique=True)
    reports = fresh if stored_clean is None else stored_clean.select(*fresh.columns).unionByName(fresh)
    rebuilt = build_trajectories(_of(reports, touched, "left_semi"), min_points)
    _replace_segments(spark, rebuilt, touched, traj_path)
    # Last, so that a run that dies before this finds the same new lines again.
    append_new(fresh, clean_path, cleaning.LINE_KEY, cleaning.LINE_KEY, partition_by=["year_month"], unique=True)
    return spark.read.schema(rebuilt.schema).parquet(traj_path)


def _of(rows: DataFrame, vessels: DataFrame, how: str) -> DataFrame:
    """Rows of the given vessels (or of all others); a null mmsi is a vessel too."""
    vessels = vessels.select(F.col("mmsi").alias("_vessel"))
    return rows.join(vessels, F.col("mmsi").eqNullSafe(F.col("_vessel")), how)


def _replace_segments(spark: SparkSession, rebuilt: DataFrame, touched: DataFrame, path: str) -> None:
    """Put the rebuilt segments of the touched vessels in the place of their
    stored ones, month by month; other months stay as they are."""
    current = read_stored(spark, path)
    if current is None:
        append_new(rebuilt, path, ["mmsi", "start_dt"], ["start_dt"], partition_by=["year_month"])
        return
    rebuilt = cut_lineage(rebuilt.select(*current.columns), "rebuilt")
    months = _of(current, touched, "left_semi").select("year_month").union(rebuilt.select("year_month")).distinct()
    months = cut_lineage(months, "touched-months")  # read again after the stored files are replaced
    kept = _of(current.join(months, "year_month", "left_semi"), touched, "left_anti")
    new = cut_lineage(kept.unionByName(rebuilt), "months")
    (new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year_month").parquet(path))
    # A month that lost its last segment gets no new partition above; write it empty.
    for row in months.join(new.select("year_month").distinct(), "year_month", "left_anti").collect():
        new.limit(0).drop("year_month").write.mode("overwrite").parquet(f"{path}/year_month={row.year_month}")

