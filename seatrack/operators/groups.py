"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatrack.session import cut_lineage


def _follow(parents: DataFrame) -> DataFrame:
    """Point every node at the end of its chain of parents, halving the chains each time."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("_above"))
        moved = cut_lineage(parents.join(above, "parent").select("node", F.col("_above").alias("parent"), (F.col("_above") != F.col("parent")).alias("_moved")), "chains")
        parents = moved.drop("_moved")
        if moved.where("_moved").isEmpty():
            return parents


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, group) for each node of ``links`` (a, b), where ``group`` is a node that all
    linked ones share.

    Every node takes its smallest neighbour as parent; groups that still touch are
    then joined in the same way. Only joins and aggregates on the links are used, so
    a group of any size stays spread over the tasks.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = cut_lineage(both, "links")
    parents = _follow(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("parent")))
    while True:
        ends = [parents.select(F.col("node").alias(end), F.col("parent").alias(f"_{end}")) for end in ("a", "b")]
        touching = cut_lineage(both.join(ends[0], "a").join(ends[1], "b").where("_a != _b").select(F.col("_a").alias("a"), F.col("_b").alias("b")).distinct(), "touching")
        if touching.isEmpty():
            return parents.withColumnRenamed("parent", "group")
        joined = touching.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("_joined"))
        parents = _follow(parents.join(joined, "node", "left").select("node", F.coalesce("_joined", "parent").alias("parent")))
