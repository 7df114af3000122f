"""Per-vessel ordering work that stays parallel when one vessel is huge.

A plain ``Window.partitionBy(vessel)`` puts a vessel's whole history in one
task; a vessel that sends a third of all reports would then serialise the job.
These helpers split each key's rows into time buckets (hours by default),
do the ordered work inside ``(key, bucket)`` windows and stitch the buckets
together through a small per-bucket summary: counts for positions and running
sums, first and last rows for neighbours. The summary is one row per key and
bucket, aggregated map-side, so the only per-key window runs on it.

The bucket expression must be monotone in the order (for example a truncation
of the first order column), so that bucket order equals row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatrack.session import cut_lineage

_B = "_seq_bucket"


def hour_bucket(ts: str | Column) -> Column:
    return F.date_trunc("hour", F.col(ts) if isinstance(ts, str) else ts)


def day_bucket(ts: str | Column) -> Column:
    return F.date_trunc("day", F.col(ts) if isinstance(ts, str) else ts)


def _join_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Join on ``cols`` treating nulls as equal, keeping one copy of each."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols],
                     *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, "inner").drop(*[f"_r_{c}" for c in cols])


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                  value: Column, out: str, include_current: bool = False) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows before this one in
    ``order`` (and this row too if ``include_current``). Nulls add nothing."""
    keys, order = list(keys), list(order)
    b = df.withColumn(_B, bucket).withColumn("_seq_v", F.coalesce(value.cast("long"), F.lit(0)))
    sums = b.groupBy(*keys, _B).agg(F.sum("_seq_v").alias("_seq_n"))
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, _B, F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_off"))
    end = 0 if include_current else -1
    local = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    b = b.withColumn("_seq_local", F.coalesce(F.sum("_seq_v").over(local), F.lit(0)))
    out_df = _join_on(b, offsets, [*keys, _B])
    return out_df.withColumn(out, F.col("_seq_off") + F.col("_seq_local")).drop(
        _B, "_seq_v", "_seq_local", "_seq_off")


def position(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
             out: str = "k") -> DataFrame:
    """Add ``out``: the 0-based position of each row within its key in ``order``.
    ``order`` must be a total order within the key for the result to be stable."""
    return running_total(df, keys, order, bucket, F.lit(1), out, include_current=False)


def neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
               cols: Sequence[str], prev: bool = True, nxt: bool = True) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>`` for each column in ``cols``: the values
    of the row before and after this one within its key, as ``lag``/``lead``
    over the key's whole history would give (null at the ends)."""
    keys, order, cols = list(keys), list(order), list(cols)
    row = F.struct(*[F.col(c) for c in cols])
    b = df.withColumn(_B, bucket).withColumn("_seq_row", row)
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    if prev:
        b = b.withColumn("_seq_lag", F.lag("_seq_row").over(w))
    if nxt:
        b = b.withColumn("_seq_lead", F.lead("_seq_row").over(w))
    rank = F.struct(*[F.col(o) for o in order])
    ends = b.groupBy(*keys, _B).agg(
        F.min_by("_seq_row", rank).alias("_seq_first"),
        F.max_by("_seq_row", rank).alias("_seq_last"))
    wb = Window.partitionBy(*keys).orderBy(_B)
    summary = ends.select(
        *keys, _B,
        F.lag("_seq_last").over(wb).alias("_seq_prev_bucket"),
        F.lead("_seq_first").over(wb).alias("_seq_next_bucket"))
    j = _join_on(b, summary, [*keys, _B])
    drop = [_B, "_seq_row", "_seq_prev_bucket", "_seq_next_bucket"]
    if prev:
        p = F.when(F.col("_seq_lag").isNull(), F.col("_seq_prev_bucket")).otherwise(F.col("_seq_lag"))
        j = j.withColumn("_seq_p", p)
        j = j.withColumns({f"prev_{c}": F.col("_seq_p")[c] for c in cols})
        drop += ["_seq_lag", "_seq_p"]
    if nxt:
        n = F.when(F.col("_seq_lead").isNull(), F.col("_seq_next_bucket")).otherwise(F.col("_seq_lead"))
        j = j.withColumn("_seq_n", n)
        j = j.withColumns({f"next_{c}": F.col("_seq_n")[c] for c in cols})
        drop += ["_seq_lead", "_seq_n"]
    return j.drop(*drop)


def last_known(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, cols: Sequence[str]) -> DataFrame:
    """Add ``last_<c>`` for each column in ``cols``: its last non-null value in the rows
    before this one within its key, null if there is none."""
    keys, order = list(keys), list(order)
    b = df.withColumn(_B, bucket)
    rank = F.struct(*order)
    ends = b.groupBy(*keys, _B).agg(*(F.max_by(c, F.when(F.col(c).isNotNull(), rank)).alias(c) for c in cols))
    earlier = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, _B, *(F.last(c, ignorenulls=True).over(earlier).alias(f"_seq_{c}") for c in cols))
    local = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumns({f"last_{c}": F.last(c, ignorenulls=True).over(local) for c in cols})
    j = _join_on(b, carried, [*keys, _B])
    return j.withColumns({f"last_{c}": F.coalesce(f"last_{c}", f"_seq_{c}") for c in cols}).drop(_B, *(f"_seq_{c}" for c in cols))


def position_in_range(df: DataFrame, key: str, order: Sequence[str], out: str = "k", total: str = "n") -> DataFrame:
    """Add ``out``, the 0-based position of each row within its key in ``order``, and
    ``total``, the number of the key's rows, with one shuffle of the rows.

    The rows are ranged by key and order over all partitions, so a key with a huge
    history spreads over several, and written once in that order. A row's place in
    its partition plus the key's rows in the partitions before give its position.
    ``order`` must be a total order within the key for the result to be stable.
    """
    place = F.monotonically_increasing_id()  # the partition's number, then the row's number in it
    ranged = df.repartitionByRange(key, *order).sortWithinPartitions(key, *order).withColumn("_place", place)
    ranged = cut_lineage(ranged, "ranged-rows").withColumn("_part", F.shiftrightunsigned("_place", 33))
    parts = ranged.groupBy(key, "_part").agg(F.min("_place").alias("_first"), F.count("*").alias("_count"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(key, "_part", "_first", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_before"),
                         F.sum("_count").over(Window.partitionBy(key)).alias(total))
    return (_join_on(ranged, parts, [key, "_part"]).withColumn(out, F.col("_before") + F.col("_place") - F.col("_first"))
            .drop("_place", "_part", "_first", "_before"))
