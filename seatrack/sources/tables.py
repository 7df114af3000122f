"""Stored tables: Parquet folders, month partitions and idempotent appends.

Segments are stored under a data-set root as ``<root>/<table>/year_month=...``
so a month list becomes partition pruning. Appends are idempotent: a row
whose natural key is already stored is skipped and the stored row wins, so a
replayed batch adds nothing. Parquet appends are not atomic; a job that dies
mid-write is rerun and the key check drops what already landed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as ``<folder>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_stored(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """A stored Parquet folder, or None when nothing is stored there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the one that is smallest in ``order``.

    Written as an aggregate so that partial aggregation runs before the
    shuffle and a key with many copies is reduced map-side.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys]
    g = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), F.struct(*order)).alias("_first"))
    return g.select(*keys, *[F.col("_first")[c].alias(c) for c in rest]).select(*df.columns)


def without_stored(rows: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key ``stored`` lacks. Nulls are equal here, so a row with a
    null in its key is found again like any other."""
    known = stored.select(*[F.col(k).alias(f"_stored_{k}") for k in keys])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_stored_{k}")) for k in keys])
    return rows.join(known, same, "left_anti")


def new_rows(batch: DataFrame, stored: DataFrame | None, keys: Sequence[str],
             order: Sequence[str], unique: bool = False) -> DataFrame:
    """Rows of ``batch`` whose key is not stored, one per key (first in ``order``).

    With ``unique`` the caller promises the batch already holds one row per
    key, and the per-key reduction (a shuffle of the whole batch) is skipped.
    """
    fresh = batch if unique else first_per_key(batch, keys, order)
    if stored is None:
        return fresh
    return without_stored(fresh, stored, keys)


def rows_in_touch(stored: DataFrame, batch: DataFrame, keys: Sequence[str], partition_by: Sequence[str] = ()) -> DataFrame:
    """The part of ``stored`` that can hold keys of ``batch``.

    One small job over the batch's key columns finds which partitions it falls in and
    the range of every key column. As plain filters these let Spark skip the other
    partitions, and row groups by their statistics. A key must always fall in the
    same partition, as a month does that follows from the key or from the line it names.
    """
    bounds = [f(k).alias(f"{name}_{i}") for i, k in enumerate(keys) for name, f in (("low", F.min), ("high", F.max), ("null", lambda k: F.bool_or(F.col(k).isNull())))]
    found = batch.agg(F.collect_set(F.struct(F.lit(0).alias("_"), *partition_by)).alias("partitions"), *bounds).first()
    for i, key in enumerate(keys):
        inside = F.col(key).between(F.lit(found[f"low_{i}"]), F.lit(found[f"high_{i}"])) if found[f"low_{i}"] is not None else F.lit(False)
        stored = stored.where(inside | F.col(key).isNull() if found[f"null_{i}"] else inside)
    for column in partition_by:
        values = {row[column] for row in found["partitions"]}
        among = F.col(column).isin([v for v in values if v is not None])
        stored = stored.where(among | F.col(column).isNull() if None in values else among)
    return stored


def append_new(batch: DataFrame, path: str, keys: Sequence[str], order: Sequence[str],
               partition_by: Sequence[str] = (), unique: bool = False, cluster_by: Sequence[F.Column] = ()) -> int:
    """Append to the Parquet table at ``path`` only rows whose key it lacks.

    Only stored rows that can share a key with the batch are read (see
    :func:`rows_in_touch`), so a day's batch costs the same however much is stored. The
    stored keys are listed when the plan is built, so the files this write adds
    are not read by it. Returns the number of rows added (the table's row count after
    less before, both answered from Parquet footers, assuming no other writer at the
    same time). Running it again with the same batch adds nothing. ``cluster_by``
    orders the new rows by range, within the partitions, right before they are written.
    """
    spark = batch.sparkSession
    stored = read_stored(spark, path, batch.schema)
    before = stored.count() if stored is not None else 0
    fresh = new_rows(batch, rows_in_touch(stored, batch, keys, partition_by) if before else None, keys, order, unique)
    if cluster_by:
        fresh = fresh.repartitionByRange(*partition_by, *cluster_by).sortWithinPartitions(*partition_by, *cluster_by)
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    after = read_stored(spark, path, batch.schema)
    return (after.count() if after is not None else 0) - before


def write_trajectories(segments: DataFrame, root: str, table: str = "trajectories",
                       keys: Sequence[str] = ("mmsi", "start_dt"),
                       order: Sequence[str] = ("start_dt",)) -> str:
    """Store segments by month under a data-set root, skipping stored keys.

    Each month's new rows are sorted by position cell as the last step before
    the write, so that bounds filters skip row groups.
    """
    path = f"{root.rstrip('/')}/{table}"
    cells = [F.floor(F.col(c)) for c in ("min_lon", "min_lat") if c in segments.columns]
    append_new(segments, path, list(keys), list(order), partition_by=["year_month"], cluster_by=cells)
    return path


def human_size(total: F.Column) -> F.Column:
    """Readable binary size: bytes, kB, MB, GB or TB (the unit moves up once
    the value reaches 10 of the next unit), rounded half up."""
    t = total.cast("double")
    kb, mb, gb, tb = 1024.0, 1024.0 ** 2, 1024.0 ** 3, 1024.0 ** 4

    def fmt(div, unit):
        return F.concat(F.round(t / div).cast("long").cast("string"), F.lit(f" {unit}"))
    return (F.when(t < 10 * kb, F.concat(total.cast("string"), F.lit(" bytes")))
            .when(t < 10 * mb, fmt(kb, "kB"))
            .when(t < 10 * gb, fmt(mb, "MB"))
            .when(t < 10 * tb, fmt(gb, "GB"))
            .otherwise(fmt(tb, "TB")))


def table_stats(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Rows, data files and stored bytes per named table, largest first.

    Row counts come from Parquet footers; file sizes from a file listing
    (the binary-file source reads no file content when only path and length
    are selected).
    """
    parts = []
    for name, path in tables.items():
        rows = (spark.read.parquet(path).groupBy(F.lit(name).alias("table_name"))
                .agg(F.count(F.lit(1)).alias("row_count")))
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .option("pathGlobFilter", "*.parquet").load(path)
                 .groupBy(F.lit(name).alias("table_name"))
                 .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("total_bytes")))
        parts.append(rows.join(files, "table_name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.select("table_name", F.col("row_count").cast("long"), F.col("files").cast("long"),
                       F.col("total_bytes").cast("long"), human_size(F.col("total_bytes")).alias("size_text"))
            .orderBy(F.col("total_bytes").desc(), "table_name"))


def conform_table(df: DataFrame, schema) -> DataFrame:
    """Bring a table of an older layout to ``schema``: columns are selected in
    the schema's order, cast to its types (``try_cast``, so a bad value becomes
    null), missing ones added as typed nulls and extra ones dropped."""
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
