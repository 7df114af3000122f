"""Balanced shards by histogram sort.

Exact byte counts below candidate boundaries are refined until every boundary
is near enough to its share; then the rows move once, already in their final
order. The key starts with a hash of the text, so equal texts stand together. A
boundary within a group of equal texts moves to the group's nearer edge, unless the
group is so large that this would unbalance the shards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatrack.llm.splitters import KEY_BITS, split_points, unit_key
from seatrack.session import cut_lineage

#: Low bits of the key, which tell rows of one group apart.
_ROW_BITS = 22
#: Groups up to this share of a shard are never cut.
WHOLE_GROUP = 0.1


def _at_group_edges(weights: DataFrame, cuts: list[int], largest: float) -> list[int]:
    """Cuts moved out of groups that weigh ``largest`` at most."""
    group = F.shiftright("key", _ROW_BITS)
    below = [F.sum(F.when(F.col("key") < cut, F.col("weight")).otherwise(0)).alias(f"below_{i}") for i, cut in enumerate(cuts)]
    found = weights.where(group.isin([cut >> _ROW_BITS for cut in cuts])).groupBy(group.alias("group")).agg(F.sum("weight").alias("weight"), *below).collect()
    held = {row["group"]: row for row in found}
    moved = []
    for i, cut in enumerate(cuts):
        row = held.get(cut >> _ROW_BITS)
        if row and row["weight"] <= largest:
            cut = (row["group"] + (2 * row[f"below_{i}"] > row["weight"])) << _ROW_BITS
        moved.append(cut)
    return moved


def balanced_shards(rows: DataFrame, shards: int, size: str, group: str | Column, row: str | Column, tolerance: float = 0.002) -> DataFrame:
    """``rows`` with shard (0 to ``shards`` - 1) and slot (0, 1, ... in each shard).

    Shards have nearly equal sums of the column ``size``: each boundary is off
    by ``tolerance`` of a shard at most, or by half a row where single rows are
    larger, and by half a group (``WHOLE_GROUP``) where it would cut one. Rows of one
    ``group`` stand together; ``row`` orders them. Sizes must not be null. Columns of
    ``rows`` called shard or slot are replaced. Empty input gives an empty result.
    """
    grouped = F.shiftright(unit_key(group), _ROW_BITS)
    key = F.shiftleft(grouped, _ROW_BITS) + F.shiftright(unit_key(row), KEY_BITS - _ROW_BITS)
    rows = cut_lineage(rows.withColumn("__key", key), "keys")
    weights = rows.select(F.col("__key").alias("key"), F.col(size).alias("weight"))
    total = weights.agg(F.sum("weight")).first()[0] or 0
    cuts = split_points(weights, [total * k / shards for k in range(1, shards)], tolerance * total / shards) if total else []
    cuts = _at_group_edges(weights, cuts, WHOLE_GROUP * total / shards) if cuts else []
    shard = reduce(lambda n, cut: n + F.when(F.col("__key") >= cut, 1).otherwise(0), cuts, F.lit(0))

    order = ["shard", "__key", row]
    placed = cut_lineage(rows.withColumn("shard", shard).repartitionByRange(*order).sortWithinPartitions(*order), "shards")
    # Files and the rows in them are in order, so their counts number all rows.
    placed = placed.select("*", F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    files = placed.groupBy("__file", "shard").agg(F.count("*").alias("count"), F.min("__row").alias("__first"))
    earlier = Window.partitionBy("shard").orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("__before", F.coalesce(F.sum("count").over(earlier), F.lit(0))).drop("count")
    return (placed.join(files, ["__file", "shard"]).withColumn("slot", F.col("__before") + F.col("__row") - F.col("__first"))
            .drop("__file", "__row", "__first", "__before", "__key"))
